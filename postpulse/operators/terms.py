"""Term statistics: keyword hits, widespread words, vocabulary size and hash collisions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.lexicon import LOWERED, collect_terms, is_single_word, with_lowered, word_pattern, word_runs
from postpulse.operators.features import NUM_FEATURES, hash_terms

# Tokens that a task counts when it looks for the most frequent ones.
TRACKED_TOKENS = 100_000


def term_hits(posts: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """For every lexicon row, the posts holding its term as a substring and as a whole word.

    The terms found in a post are exploded and counted by term, so that only partial counts
    are shuffled and the plan is the same for every lexicon. Terms without hits have 0.
    Whole words are looked up among the post's word runs; a phrase needs a regular
    expression, which is tried only where the phrase occurs.
    """
    listed = sorted({row[4] for row in collect_terms(terms)} - {None})
    tests = F.from_json(
        F.lit(json.dumps([{"term": t, "phrase": None if is_single_word(t) else word_pattern([t])} for t in listed])),
        "array<struct<term:string,phrase:string>>",
    )
    texts = with_lowered(posts.select(text_col), text_col).withColumn("_words", word_runs(F.col(LOWERED)))
    lowered = F.col(LOWERED)
    found = F.filter(tests, lambda t: lowered.contains(t["term"]))
    whole = lambda t: F.when(t["phrase"].isNull(), F.array_contains("_words", t["term"])).otherwise(F.rlike(lowered, t["phrase"]))
    hits = texts.select(F.explode(F.transform(found, lambda t: F.struct(t["term"].alias("term"), whole(t).alias("whole")))).alias("hit"))
    counts = hits.groupBy("hit.term").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("hit.whole").alias("n_words"))
    return terms.join(counts, "term", "left").select(
        "term_id", "task", "label", "term",
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
    )


def post_token_counts(df: DataFrame, tokens_col: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per group and token, the number of rows whose token list holds the token."""
    exploded = df.select(*group_cols, F.explode(F.array_distinct(F.col(tokens_col))).alias("token"))
    return exploded.groupBy(*group_cols, "token").agg(F.count(F.lit(1)).alias("n_posts"))


def word_counts_by_side(df: DataFrame, words_col: str, sides: dict[str, Column]) -> DataFrame:
    """``word`` and, for each side (column name -> condition), the rows that hold the word."""
    held = df.select(*[side.alias(name) for name, side in sides.items()], F.explode(F.array_distinct(words_col)).alias("word"))
    return held.groupBy("word").agg(*[F.count_if(name).alias(name) for name in sides])


def top_tokens_per_group(counts: DataFrame, group_col: str, k: int = 20) -> DataFrame:
    """The ``k`` tokens of each group with the highest ``n_posts``, ties by token.

    The rank filter is planned as a window group limit, which keeps only the leading
    ``k`` rows of each group per partition before the rows are shuffled by group.
    """
    order = Window.partitionBy(group_col).orderBy(F.col("n_posts").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select(group_col, "rank", "token", "n_posts")
    )


def approx_top_tokens(df: DataFrame, tokens_col: str, k: int = 100, tracked: int = TRACKED_TOKENS) -> DataFrame:
    """About the ``k`` tokens held by the most rows, with ``n_posts``, from sketches of ``tracked`` tokens.

    A count is off by at most a few parts of ``tracked`` of all (row, token) pairs, and exact
    while the vocabulary is smaller than that.
    """
    held = df.select(F.explode(F.array_distinct(tokens_col)).alias("token"))
    top = held.agg(F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF("token", "n_posts")


def vocabulary_estimate(df: DataFrame, tokens_col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens, relative error ``rsd``."""
    tokens = df.select(F.explode(F.col(tokens_col)).alias("token"))
    return tokens.agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("n_distinct"))


def bucket_collisions(df: DataFrame, tokens_col: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Hash buckets holding two or more distinct tokens, with the tokens in code-point order."""
    vocabulary = df.select(F.explode(F.col(tokens_col)).alias("token")).distinct()
    hashed = hash_terms(vocabulary.withColumn("_alone", F.array("token")), "_alone", ("token",), num_features)
    return (
        hashed.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.array_sort(F.collect_list("token")).alias("tokens"))
        .filter(F.col("n_tokens") >= 2)
    )
