"""Validation operators: unreadable dates, repeated ids, late arrivals and blank requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.dates import parse_post_instant
from postpulse.functions.text import is_blank


def invalid_dates(posts: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows whose date cannot be read, with reason ``missing`` (null or blank) or ``malformed``."""
    return (
        posts.filter(parse_post_instant(date_col).isNull())
        .withColumn("reason", F.when(is_blank(date_col), F.lit("missing")).otherwise(F.lit("malformed")))
    )


def duplicate_ids(posts: DataFrame, key: str = "id", target_col: str = "target") -> DataFrame:
    """Ids with more than one row: rows, distinct rows and distinct target codes per id.

    Two aggregations, both with map-side partial aggregation: identical rows collapse
    into one counted row first, told apart by 128 bits of hash, then rows roll up per id.
    Texts are not shuffled, and an id holding a large share of the table only sends its
    partial counts.
    """
    # Hashes pass over nulls, so the places of nulls are hashed as well.
    values = [*posts.columns, *[F.col(name).isNull() for name in posts.columns]]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash_{seed}") for seed in (1, 2)]
    distinct_rows = posts.groupBy(key, target_col, *hashes).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.size(F.collect_set(target_col)).cast("bigint").alias("n_targets"),
    )
    return per_id.filter(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_targets") > 1)


def late_rows(
    posts: DataFrame,
    event_col: str = "posted_at",
    arrival_col: str = "ingested_at",
    delay: str = "1 day",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Rows whose event time is more than ``delay`` behind the newest event already received.

    For each row, ``mark`` is the largest event time among rows that arrived strictly
    earlier, minus ``delay``; the row is late when its event time is below the mark.
    Rows with a null event time are left out and do not move the mark.

    This is a running maximum in arrival order, computed without a global sort:

    1. rows collapse to one row per distinct arrival instant (map-side partial max), so
       any number of rows landing at the same instant cost one row from here on;
    2. instants are cut into fixed arrival-time buckets; the running maximum over
       earlier buckets comes from a table with one row per bucket, and the running
       maximum inside a bucket from a window partitioned by bucket;
    3. the newest event by the end of each hour of arrival, a broadcast table of 24 rows a
       day, rules out nearly all rows that are in time;
    4. each remaining row picks up the mark of its instant through an equi-join, where
       adaptive execution splits an instant holding a large share of the rows.
    """
    hour = F.floor(F.col("_arrival") / F.lit(3_600_000_000)).alias("_hour")
    rows = posts.filter(F.col(event_col).isNotNull()).withColumn("_arrival", F.unix_micros(F.col(arrival_col)))
    instants = (
        rows.groupBy("_arrival").agg(F.max(event_col).alias("_instant_max"))
        .withColumn("_bucket", F.floor(F.col("_arrival") / F.lit(bucket_seconds * 1_000_000)))
    )
    earlier_buckets = (
        instants.groupBy("_bucket").agg(F.max("_instant_max").alias("_bucket_max"))
        .select(
            "_bucket",
            F.max("_bucket_max").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ).alias("_before_bucket"),
        )
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("_arrival").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        instants.withColumn("_in_bucket", F.max("_instant_max").over(in_bucket))
        .join(earlier_buckets, "_bucket", "left")
        .select(
            "_arrival",
            (F.greatest(F.col("_in_bucket"), F.col("_before_bucket")) - F.expr(f"INTERVAL {delay}")).alias("mark"),
        )
        .filter(F.col("mark").isNotNull())
    )
    until = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = (
        rows.groupBy(hour).agg(F.max(event_col).alias("_hour_max"))
        .select("_hour", (F.max("_hour_max").over(until) - F.expr(f"INTERVAL {delay}")).alias("_highest_mark"))
    )
    perhaps_late = (
        rows.withColumn("_hour", hour).join(F.broadcast(hours), "_hour")
        .filter(F.col(event_col) < F.col("_highest_mark")).drop("_hour", "_highest_mark")
    )
    return (
        perhaps_late.join(marks, "_arrival")
        .filter(F.col(event_col) < F.col("mark"))
        .drop("_arrival")
    )


def blank_rows(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text is null, empty or only white space."""
    return df.filter(is_blank(text_col))


def non_blank_rows(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text holds at least one character that is not white space."""
    return df.filter(~is_blank(text_col))
