"""Named topic queries: posts per user-supplied topic and their sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.lexicon import LOWERED, with_lowered
from postpulse.operators import trends
from postpulse.operators.change_points import periods_of
from postpulse.operators.topics import collect_topics, match_topics
from postpulse.plans.inputs import labelled_posts, lexicons
from postpulse.plans.sql_common import full_lower, posted_at, sentiment
from postpulse.sources import tables


def _topic_rows(spark: SparkSession, tables_dir: str, with_sentiment: bool) -> DataFrame:
    posts = with_lowered(tables.raw_posts(spark, tables_dir))
    if with_sentiment:
        lexicon = lexicons(spark, tables_dir)["sentiment"]
        posts = posts.withColumn("sentiment", lexicon.label(LOWERED, lowered=True))
    topic_map = collect_topics(tables.topics(spark, tables_dir))
    return match_topics(posts, topic_map, LOWERED).drop(LOWERED)


def topic_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (post, topic) where the post mentions any of the topic's keywords."""
    return _topic_rows(spark, tables_dir, False).select("id", "topic", "text")


TOPICS_CTE = (
    "kw AS (SELECT DISTINCT lower(trim(topic)) AS topic, lower(trim(keyword)) AS keyword FROM topics "
    "WHERE lower(trim(keyword)) <> ''), "
    f"tp AS (SELECT DISTINCT p.rid, kw.topic FROM (SELECT *, row_number() OVER () AS rid, {full_lower('text')} AS lt "
    "FROM raw_posts) p JOIN kw ON contains(p.lt, kw.keyword))"
)

TOPIC_POSTS_SQL = (
    f"WITH {TOPICS_CTE}, p AS (SELECT *, row_number() OVER () AS rid FROM raw_posts) "
    "SELECT p.id, tp.topic, p.text FROM tp JOIN p ON p.rid = tp.rid"
)


def topic_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (topic, UTC day, sentiment); posts with unreadable dates left out."""
    rows = trends.with_post_day(_topic_rows(spark, tables_dir, True))
    return (
        rows.filter(F.col("day").isNotNull())
        .groupBy("topic", "day", "sentiment")
        .agg(F.count(F.lit(1)).alias("count"))
    )


TOPIC_TREND_SQL = (
    f"WITH {TOPICS_CTE}, p AS (SELECT *, row_number() OVER () AS rid, CAST({posted_at('date')} AS DATE) AS day, "
    f"{sentiment('text')} AS sentiment FROM raw_posts) "
    "SELECT tp.topic, p.day, p.sentiment, count(*) AS count FROM tp JOIN p ON p.rid = tp.rid "
    "WHERE p.day IS NOT NULL GROUP BY ALL"
)


def topic_sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each sentiment among each topic's posts."""
    counts = _topic_rows(spark, tables_dir, True).groupBy("topic", "sentiment").agg(F.count(F.lit(1)).alias("count"))
    return trends.with_share(counts, ["topic"], "share")


TOPIC_SENTIMENT_DISTRIBUTION_SQL = (
    f"WITH {TOPICS_CTE}, p AS (SELECT *, row_number() OVER () AS rid, {sentiment('text')} AS sentiment "
    "FROM raw_posts), c AS (SELECT tp.topic, p.sentiment, count(*) AS count FROM tp JOIN p ON p.rid = tp.rid "
    "GROUP BY ALL) SELECT topic, sentiment, count, count / sum(count) OVER (PARTITION BY topic) AS share FROM c"
)


def topic_peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest UTC day of each topic (earliest on ties), with its sentiment mix.

    Topic spikes can sit far from the corpus-wide peak. Counts per (topic, day,
    sentiment) are aggregated first; the per-topic ranking then sorts one row per
    topic and day.
    """
    counts = topic_trend(spark, tables_dir)
    per_day = counts.groupBy("topic", "day").agg(
        F.sum("count").alias("count"),
        *[F.coalesce(F.sum(F.when(F.col("sentiment") == label, F.col("count"))), F.lit(0)).alias(label.lower())
          for label in ("Positive", "Negative", "Neutral")],
    )
    order = Window.partitionBy("topic").orderBy(F.col("count").desc(), F.col("day").asc())
    return (
        per_day.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .select("topic", "day", "count", "positive", "negative", "neutral")
    )


TOPIC_PEAK_DAYS_SQL = (
    f"WITH {TOPICS_CTE}, p AS (SELECT *, row_number() OVER () AS rid, CAST({posted_at('date')} AS DATE) AS day, "
    f"{sentiment('text')} AS sentiment FROM raw_posts), "
    "d AS (SELECT tp.topic, p.day, count(*) AS count, "
    "count(*) FILTER (WHERE p.sentiment = 'Positive') AS positive, "
    "count(*) FILTER (WHERE p.sentiment = 'Negative') AS negative, "
    "count(*) FILTER (WHERE p.sentiment = 'Neutral') AS neutral "
    "FROM tp JOIN p ON p.rid = tp.rid WHERE p.day IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY count DESC, day ASC) AS rk FROM d) "
    "SELECT topic, day, count, positive, negative, neutral FROM r WHERE rk = 1"
)


def topic_opinion_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods between lasting changes of opinion, per topic and, under a null topic, overall.

    A day's balance is its share of positive posts less that of negative ones.
    """
    overall = trends.day_label_counts(labelled_posts(spark, tables_dir), "sentiment").filter("day is not null")
    counts = topic_trend(spark, tables_dir).unionByName(overall.withColumn("topic", F.lit(None).cast("string")))
    signed = F.when(F.col("sentiment") == "Positive", F.col("count")).when(F.col("sentiment") == "Negative", -F.col("count")).otherwise(0)
    daily = counts.groupBy("topic", "day").agg((F.sum(signed) / F.sum("count")).alias("balance"))
    return periods_of(daily, "topic", "balance")
