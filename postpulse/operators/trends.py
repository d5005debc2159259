"""Daily trends, the busiest day and the window of days around it.

Every report here is built from a per-day count table: one scan of the posts, a partial
(map-side) count per ``(day, label)`` and a shuffle of at most one row per day and label
per task. Peak detection, ranking and windowing then work on that small table, so the
row-level data is read once and never sorted or collected, and a hot day or label costs
no more than any other (partial counts absorb skew).

The window around the peak is at most ``2 * days + 1`` rows, built from the single
peak row, so broadcasting it for a join is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.dates import parse_post_instant, utc_day

DAY = "day"
COUNT = "count"


def with_post_day(df: DataFrame, date_col: str = "date", instant_col: str | None = None, day_col: str = DAY) -> DataFrame:
    """Append the UTC day (and, if ``instant_col`` is given, the instant) of each post's date text."""
    instant = parse_post_instant(date_col)
    if instant_col:
        return df.withColumn(instant_col, instant).withColumn(day_col, utc_day(instant_col))
    return df.withColumn(day_col, utc_day(instant))


def daily_volume(posts: DataFrame, day_col: str = DAY) -> DataFrame:
    """Posts per day; rows with a null day form one group of their own."""
    return posts.groupBy(F.col(day_col).alias(DAY)).agg(F.count(F.lit(1)).alias(COUNT))


def day_label_counts(posts: DataFrame, label_col: str, day_col: str = DAY) -> DataFrame:
    """Posts per ``(day, label)``; the null day is kept as its own group."""
    return posts.groupBy(F.col(day_col).alias(DAY), F.col(label_col)).agg(F.count(F.lit(1)).alias(COUNT))


def day_totals(counts: DataFrame) -> DataFrame:
    """Roll a ``(day, label, count)`` table up to ``(day, count)``."""
    return counts.groupBy(DAY).agg(F.sum(COUNT).alias(COUNT))


def rank_days(daily: DataFrame) -> DataFrame:
    """Non-null days by descending count, earliest first on ties, with a 1-based rank.

    The input holds one row per calendar day, so the unpartitioned window sorts a
    table whose size is bounded by the calendar, not by the data.
    """
    order = Window.orderBy(F.col(COUNT).desc(), F.col(DAY).asc())
    return (
        daily.filter(F.col(DAY).isNotNull())
        .select(F.row_number().over(order).cast("int").alias("rank"), DAY, COUNT)
    )


def peak_day(daily: DataFrame) -> DataFrame:
    """The busiest non-null day and its count; earliest day on ties; no row when there is none."""
    return (
        daily.filter(F.col(DAY).isNotNull())
        .orderBy(F.col(COUNT).desc(), F.col(DAY).asc())
        .limit(1)
        .select(DAY, COUNT)
    )


def peak_window_days(daily: DataFrame, days: int = 3) -> DataFrame:
    """One row per day of the window around the peak: ``day, peak, start_day, end_day``.

    At most ``2 * days + 1`` rows.
    """
    peak = peak_day(daily).select(F.col(DAY).alias("peak"))
    return peak.select(
        F.explode(F.sequence(F.date_sub("peak", days), F.date_add("peak", days))).alias(DAY),
        "peak",
        F.date_sub("peak", days).alias("start_day"),
        F.date_add("peak", days).alias("end_day"),
    )


def in_window(df: DataFrame, window_days: DataFrame, day_col: str = DAY) -> DataFrame:
    """Rows of ``df`` whose day is in the window, with the window columns appended.

    The window side has at most a handful of rows, so it is broadcast and the join
    streams ``df`` without a shuffle.
    """
    w = window_days.withColumnRenamed(DAY, "_window_day")
    return df.join(F.broadcast(w), F.col(day_col) == F.col("_window_day"), "inner").drop("_window_day")


def peak_window_posts(posts: DataFrame, days: int = 3, day_col: str = DAY) -> DataFrame:
    """Posts within ``days`` days either side of the busiest day, both ends included."""
    window = peak_window_days(daily_volume(posts, day_col), days)
    return in_window(posts, window, day_col).drop("peak")


def counts_in_window(counts: DataFrame, days: int = 3) -> DataFrame:
    """The rows of a ``(day, label, count)`` table in the peak window, with the window's columns.

    The peak is found with window functions over the count table, whose size is bounded by
    days and labels, so the posts behind it are scanned once.
    """
    total = F.sum(COUNT).over(Window.partitionBy(DAY))
    busiest = F.max(F.struct("_total", (-F.unix_date(DAY)).alias("back"))).over(Window.partitionBy())
    return (
        counts.filter(F.col(DAY).isNotNull())
        .withColumn("_total", total)
        .withColumn("peak", F.date_from_unix_date(-busiest["back"]))
        .drop("_total")
        .withColumns({"start_day": F.date_sub("peak", days), "end_day": F.date_add("peak", days)})
        .filter(F.col(DAY).between(F.col("start_day"), F.col("end_day")))
    )


def window_label_counts(counts: DataFrame, label_col: str, days: int = 3) -> DataFrame:
    """Posts per label inside the peak window, from a ``(day, label, count)`` table."""
    return (
        counts_in_window(counts, days)
        .groupBy(label_col, "start_day", "end_day")
        .agg(F.sum(COUNT).alias(COUNT))
        .select(label_col, COUNT, "start_day", "end_day")
    )


def window_day_label_counts(counts: DataFrame, label_col: str, days: int = 3) -> DataFrame:
    """The ``(day, label, count)`` rows inside the peak window."""
    return counts_in_window(counts, days).select(label_col, DAY, COUNT)


def period_of(day: Column, peak: Column) -> Column:
    return F.when(day < peak, F.lit("before")).when(day == peak, F.lit("peak")).otherwise(F.lit("after"))


def shift_around_peak(counts: DataFrame, label_col: str, days: int = 3) -> DataFrame:
    """Label mix in the days before the peak, on the peak day and in the days after."""
    per_period = (
        counts_in_window(counts, days)
        .withColumn("period", period_of(F.col(DAY), F.col("peak")))
        .groupBy("period", label_col)
        .agg(F.sum(COUNT).alias(COUNT))
    )
    return with_share(per_period, ["period"], "share")


def with_share(df: DataFrame, group_cols: list[str], share_col: str = "share", total_col: str | None = None) -> DataFrame:
    """Append each row's share of its group's total count (an unrounded fraction).

    Applied to aggregated rows only, so each window partition is one small group.
    """
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    total = F.sum(COUNT).over(w)
    out = df.withColumn(share_col, F.col(COUNT) / total)
    if total_col:
        out = out.withColumn(total_col, total)
    return out


def share_percent_tenths(count: Column, total: Column) -> Column:
    """``100 * count / total`` rounded half away from zero to one decimal, exactly.

    Integer arithmetic avoids the binary rounding error of doubles near ``.x5``.
    """
    tenths = F.floor((F.lit(2000) * count + total) / (F.lit(2) * total))
    return (tenths / F.lit(10.0)).cast("double")


def percent_share(counts: DataFrame, label_col: str) -> DataFrame:
    """Each label's percentage of all rows, to one decimal (half away from zero)."""
    total = F.sum(COUNT).over(Window.partitionBy())
    return counts.select(label_col, COUNT, share_percent_tenths(F.col(COUNT), total).alias("share_pct"))


def top_days_with_mix(counts: DataFrame, label_col: str, labels: dict[str, str], k: int = 3) -> DataFrame:
    """The ``k`` busiest days, each with the count of every label in ``labels`` (label -> column)."""
    daily = counts.filter(F.col(DAY).isNotNull()).groupBy(DAY).agg(
        F.sum(COUNT).alias(COUNT),
        *[F.coalesce(F.sum(F.when(F.col(label_col) == label, F.col(COUNT))), F.lit(0)).alias(name)
          for label, name in labels.items()],
    )
    order = Window.orderBy(F.col(COUNT).desc(), F.col(DAY).asc())
    return (
        daily.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", DAY, COUNT, *labels.values())
    )


def series_by_label(trend: DataFrame, label_col: str) -> DataFrame:
    """One row per label with its ``(day, count)`` pairs in ascending day order.

    Each label's list holds at most one element per calendar day of the window.
    """
    return trend.groupBy(label_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(DAY).alias(DAY), F.col(COUNT).alias(COUNT)))).alias("series")
    )


def corpus_totals(daily: DataFrame) -> DataFrame:
    """Number of day groups (the null day counting as one) and number of posts."""
    return daily.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.sum(COUNT), F.lit(0)).cast("bigint").alias("n_posts"),
    )
