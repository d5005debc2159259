"""Named feature queries: tokens, hashed term frequencies, IDF, term rankings, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.codes import is_positive
from postpulse.functions.lexicon import LOWERED, with_lowered
from postpulse.functions.sequences import pad_sequence, token_ids
from postpulse.functions.text import non_empty_tokens, tokenize
from postpulse.operators import features as feats
from postpulse.operators import terms
from postpulse.operators.split import part_of
from postpulse.plans.inputs import lexicons
from postpulse.plans.sql_common import full_lower, sentiment
from postpulse.sources import tables

# Tokens of a text in DuckDB, as the feature tokenizer splits them (empty tokens dropped).
def tokens_sql(text_expr: str) -> str:
    return (
        "list_filter(regexp_split_to_array(" + full_lower(text_expr)
        + ", '[ \\t\\n\\x{0B}\\f\\r]'), lambda x: x <> '')"
    )


def _tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = tables.raw_posts(spark, tables_dir).filter(F.col("text").isNotNull())
    return posts.withColumn("words", tokenize("text"))


def top_terms_by_sentiment(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words found in the most posts of each sentiment."""
    posts = with_lowered(tables.raw_posts(spark, tables_dir))
    lexicon = lexicons(spark, tables_dir)["sentiment"]
    labelled = posts.select(
        lexicon.label(LOWERED, lowered=True).alias("sentiment"),
        non_empty_tokens(tokenize("text")).alias("tokens"),
    )
    counts = terms.post_token_counts(labelled, "tokens", ("sentiment",))
    return terms.top_tokens_per_group(counts, "sentiment", k)


TOP_TERMS_BY_SENTIMENT_SQL = (
    f"WITH p AS (SELECT {sentiment('text')} AS sentiment, list_distinct({tokens_sql('text')}) AS toks "
    "FROM raw_posts WHERE text IS NOT NULL), "
    "c AS (SELECT sentiment, unnest(toks) AS token FROM p), "
    "n AS (SELECT sentiment, token, count(*) AS n_posts FROM c GROUP BY ALL), "
    "r AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY n_posts DESC, token ASC) "
    "AS INTEGER) AS rank, token, n_posts FROM n) SELECT * FROM r WHERE rank <= 20"
)


def hash_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post and hash bucket, the number of the post's tokens in that bucket."""
    return feats.hash_terms(_tokenized(spark, tables_dir), "words", ("id", "ingested_at"))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of every hash bucket found in the posts."""
    return feats.idf_weights(_tokenized(spark, tables_dir), "words")


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnormalized TF-IDF weight of every (post, bucket), IDF fitted on the whole table."""
    weighted = feats.tfidf(hash_terms(spark, tables_dir), idf_weights(spark, tables_dir))
    return weighted.select("id", "ingested_at", "bucket", "tf", "weight")


def hash_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash buckets shared by two or more distinct words."""
    return terms.bucket_collisions(_tokenized(spark, tables_dir), "words")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, about 1% relative error)."""
    tokenized = _tokenized(spark, tables_dir).select(non_empty_tokens("words").alias("tokens"))
    return terms.vocabulary_estimate(tokenized, "tokens", rsd=0.01)


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """About the ``k`` words found in the most posts, with estimates of their post counts.

    One pass with a sketch of bounded size per task, whatever the vocabulary.
    """
    tokenized = _tokenized(spark, tables_dir).select(non_empty_tokens("words").alias("tokens"))
    return terms.approx_top_tokens(tokenized, "tokens", k)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test part of every post id with text, 80 / 20, by a seeded hash of the id."""
    posts = tables.raw_posts(spark, tables_dir).filter(F.col("text").isNotNull())
    return posts.select("id").distinct().select("id", part_of(["id"], seed=42, test_fraction=0.2).alias("part"))


def encode_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-length word-id sequences of every post with text, and a positive-versus-rest label."""
    posts = with_lowered(tables.raw_posts(spark, tables_dir).filter(F.col("text").isNotNull()))
    lexicon = lexicons(spark, tables_dir)["sentiment"]
    return posts.select(
        "id",
        pad_sequence(token_ids(non_empty_tokens(tokenize("text")))).alias("sequence"),
        is_positive(lexicon.label(LOWERED, lowered=True)).alias("label"),
    )
