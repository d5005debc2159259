"""Named validation queries over the raw posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.dates import parse_post_instant
from postpulse.operators.validation import duplicate_ids, invalid_dates, late_rows
from postpulse.plans.labelling import WHITE_SPACE_RE2
from postpulse.plans.sql_common import posted_at
from postpulse.sources import tables


def invalid_post_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose date is missing or cannot be read, with the reason."""
    return invalid_dates(tables.raw_posts(spark, tables_dir)).select("id", "date", "reason")


INVALID_POST_DATES_SQL = (
    f"SELECT id, date, CASE WHEN date IS NULL OR regexp_full_match(date, '{WHITE_SPACE_RE2}*') THEN 'missing' "
    f"ELSE 'malformed' END AS reason FROM raw_posts WHERE ({posted_at('date')}) IS NULL"
)


def duplicate_post_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with more than one row, how many distinct rows and codes they carry."""
    return duplicate_ids(tables.raw_posts(spark, tables_dir)).select(
        "id", "n_rows", "n_distinct", "n_targets", "conflicting"
    )


DUPLICATE_POST_IDS_SQL = (
    "WITH d AS (SELECT target, id, date, flag, \"user\", text, ingested_at, count(*) AS copies FROM raw_posts "
    "GROUP BY ALL) SELECT id, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct, "
    "count(DISTINCT target) AS n_targets, count(DISTINCT target) > 1 AS conflicting FROM d GROUP BY id "
    "HAVING sum(copies) > 1"
)


def late_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that landed more than a day behind the newest post already received."""
    posts = tables.raw_posts(spark, tables_dir).select(
        "id", "ingested_at", parse_post_instant("date").alias("posted_at")
    )
    return late_rows(posts, "posted_at", "ingested_at", "1 day").select("id", "posted_at", "ingested_at", "mark")


LATE_POSTS_SQL = (
    f"WITH p AS (SELECT id, ingested_at, {posted_at('date')} AS posted_at FROM raw_posts), "
    "q AS (SELECT *, max(posted_at) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND "
    "INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 1 DAY AS mark FROM p WHERE posted_at IS NOT NULL) "
    "SELECT id, posted_at, ingested_at, mark FROM q WHERE mark IS NOT NULL AND posted_at < mark"
)


def dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: its latest landed copy, how many copies landed and whether codes conflict.

    The latest copy is the largest ``(ingested_at, target, date, flag, user, text)``
    tuple, so ties resolve the same way on every run. All three aggregates combine
    map-side, so an id with very many copies sends one partial row per task.
    """
    posts = tables.raw_posts(spark, tables_dir)
    latest = F.max(F.struct("ingested_at", "target", "date", "flag", "user", "text")).alias("_latest")
    per_id = posts.groupBy("id").agg(
        latest,
        F.count(F.lit(1)).alias("n_copies"),
        (F.size(F.collect_set("target")) > 1).alias("conflicting"),
    )
    return per_id.select(
        F.col("_latest.target").alias("target"), "id", "_latest.date", "_latest.flag", "_latest.user",
        "_latest.text", "_latest.ingested_at", "n_copies", "conflicting",
    )


DEDUP_POSTS_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS LAST, "
    "target DESC NULLS LAST, date DESC NULLS LAST, flag DESC NULLS LAST, \"user\" DESC NULLS LAST, "
    "text DESC NULLS LAST) AS rk, count(*) OVER (PARTITION BY id) AS n_copies, "
    "count(DISTINCT target) OVER (PARTITION BY id) > 1 AS conflicting FROM raw_posts) "
    "SELECT target, id, date, flag, \"user\", text, ingested_at, n_copies, conflicting FROM r WHERE rk = 1"
)
