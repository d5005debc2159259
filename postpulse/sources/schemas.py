"""Declared schemas of the input and intermediate tables.

Reading with a declared schema avoids an inference pass over the data and pins the
types every later job relies on.
"""

from pyspark.sql import types as T

RAW_POSTS = T.StructType([
    T.StructField("target", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Posts as CSV files hold them: the landing time is the collector's own.
CSV_POSTS = T.StructType([f for f in RAW_POSTS.fields if f.name != "ingested_at"])

PREDICT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("text", T.StringType()),
])

LEXICON_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

LEMMA_FORMS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

TOPICS = T.StructType([
    T.StructField("keyword_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

ENRICHED_COLUMNS = ("filtered_text", "lemmatized_text", "sentiment", "content_type")

LABELLED_POSTS = T.StructType(
    list(RAW_POSTS.fields)
    + [T.StructField(name, T.StringType()) for name in ENRICHED_COLUMNS]
)

IDENTITY_COLUMNS = ("id", "user", "flag")

CLEANED_POSTS = T.StructType(
    [f for f in LABELLED_POSTS.fields if f.name not in IDENTITY_COLUMNS]
)

SCHEMAS = {
    "raw_posts": RAW_POSTS,
    "predict_requests": PREDICT_REQUESTS,
    "lexicon_terms": LEXICON_TERMS,
    "lemma_forms": LEMMA_FORMS,
    "topics": TOPICS,
}
