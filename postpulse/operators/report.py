"""The trend report: every table behind the report's charts from one pass over the posts.

The posts are counted once per ``(day, sentiment, content_type)``; that table holds at
most one row per calendar day and label pair, is checkpointed, and every report table is a
roll-up of it. The row-level data is therefore scanned once, however many report tables
are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators import trends
from postpulse.operators.labels import exclude_labels, filter_labels
from postpulse.plans.workspace import shared_dir

REPORTS = (
    "daily_volume", "peak_sentiment", "sentiment_trend", "content_type_counts", "content_type_trend", "totals",
)


def report_tables(
    posts: DataFrame,
    days: int = 3,
    trend_labels=("Positive", "Negative"),
    excluded_types=("Personal",),
) -> dict[str, DataFrame]:
    """The report's tables by name, from posts with ``day``, ``sentiment`` and ``content_type``."""
    shared_dir(posts.sparkSession)
    # The tables share these few rows, which are kept as they are now.
    counts = posts.groupBy("day", "sentiment", "content_type").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    daily = trends.day_totals(counts)
    window = trends.peak_window_days(daily, days)
    in_window = trends.in_window(counts, window)

    def roll(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("count").alias("count"))

    content_counts = roll(counts, "content_type")
    totals = trends.corpus_totals(daily)
    return {
        "daily_volume": daily,
        "peak_sentiment": roll(in_window, "sentiment", "start_day", "end_day"),
        "sentiment_trend": filter_labels(roll(in_window, "sentiment", "day"), trend_labels),
        "content_type_counts": trends.percent_share(content_counts, "content_type"),
        "content_type_trend": exclude_labels(roll(in_window, "content_type", "day"), excluded_types),
        "totals": totals,
    }


def report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All report tables as one ``(report, day, label, count, share)`` table."""
    null_day = F.lit(None).cast("date")
    null_share = F.lit(None).cast("double")

    def tagged(name: str, day, label, count, share) -> DataFrame:
        return tables[name].select(
            F.lit(name).alias("report"), day.alias("day"), label.cast("string").alias("label"),
            count.cast("bigint").alias("count"), share.alias("share"),
        )

    totals = tables["totals"].filter(F.col("n_posts") > 0)
    parts = [
        tagged("daily_volume", F.col("day"), F.lit(None), F.col("count"), null_share),
        tagged("peak_sentiment", null_day, F.col("sentiment"), F.col("count"), null_share),
        tagged("sentiment_trend", F.col("day"), F.col("sentiment"), F.col("count"), null_share),
        tagged("content_type_counts", null_day, F.col("content_type"), F.col("count"), F.col("share_pct")),
        tagged("content_type_trend", F.col("day"), F.col("content_type"), F.col("count"), null_share),
        totals.select(
            F.lit("totals").alias("report"), null_day.alias("day"),
            F.explode(F.array(
                F.struct(F.lit("n_days").alias("label"), F.col("n_days").alias("count")),
                F.struct(F.lit("n_posts").alias("label"), F.col("n_posts").alias("count")),
            )).alias("t"),
        ).select("report", "day", "t.label", F.col("t.count").cast("bigint").alias("count"), null_share.alias("share")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
