"""Report queries against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duck

from postpulse.plans import reports

QUERIES = sorted(name[:-4].lower() for name in dir(reports) if name.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, folder, name):
    tables_dir = data_dir(folder)
    con = duck(tables_dir)
    df = getattr(reports, name)(spark, tables_dir)
    assert_same_rows(df, con, getattr(reports, name.upper() + "_SQL"))


def test_label_series_is_ordered_trend(spark):
    tables_dir = data_dir("sf0.001")
    series = reports.label_series(spark, tables_dir).collect()
    trend = reports.content_type_trend(spark, tables_dir).collect()
    flat = sorted((r.content_type, e.day, e["count"]) for r in series for e in r.series)
    assert flat == sorted((r.content_type, r.day, r["count"]) for r in trend)
    for r in series:
        days = [e.day for e in r.series]
        assert days == sorted(days)


def test_peak_is_earliest_of_ties_and_ignores_null_day(spark):
    from pyspark.sql import functions as F

    from postpulse.operators import trends

    daily = spark.createDataFrame(
        [(None, 100), ("2024-01-13", 46), ("2024-01-06", 46), ("2024-01-07", 3)], "day string, count long"
    ).withColumn("day", F.to_date("day"))
    assert [tuple(r) for r in trends.peak_day(daily).collect()] == [(__import__("datetime").date(2024, 1, 6), 46)]
    empty = daily.limit(0)
    assert trends.peak_day(empty).collect() == []
    assert trends.peak_window_days(empty).collect() == []


def test_window_keeps_three_days_not_four(spark):
    import datetime

    from postpulse.operators import trends

    peak = datetime.date(2024, 4, 12)
    days = [peak + datetime.timedelta(days=d) for d in range(-4, 5)]
    rows = [(d,) for d in days] + [(peak,)] * 5
    posts = spark.createDataFrame(rows, "day date")
    kept = sorted(r.day for r in trends.peak_window_posts(posts, 3).select("day").distinct().collect())
    assert kept == days[1:-1]
