"""Trend counts kept up to date batch by batch, against counting all current posts at once."""

from __future__ import annotations

import datetime

import pytest
from conftest import data_dir, rows_of

from postpulse.operators.enrich import enrich
from postpulse.operators.lemmatize import collect_lemmas
from postpulse.operators.trends import with_post_day
from postpulse.plans import trend_tables
from postpulse.plans.inputs import lexicons
from postpulse.sources import tables
from postpulse.sources.schemas import RAW_POSTS


@pytest.fixture(scope="module")
def rules(spark):
    folder = data_dir("odd")
    return lexicons(spark, folder), collect_lemmas(tables.lemma_forms(spark, folder))


def counted_at_once(posts, rules):
    """Counts of the current posts, each found by sorting all rows in Python."""
    current = {}
    for row in posts.collect():
        rank = (row.ingested_at, row.date is not None, (row.date or "").encode(), row.text is not None, (row.text or "").encode())
        if row.id not in current or rank > current[row.id][0]:
            current[row.id] = (rank, row)
    chosen = posts.sparkSession.createDataFrame([tuple(row) for _, row in current.values()], posts.schema)
    return with_post_day(enrich(chosen, *rules)).groupBy(*trend_tables.TREND).count()


def test_stored_counts_equal_one_count(spark, rules, tmp_path):
    week = tables.read_table(spark, data_dir("odd"), "raw_posts").filter("ingested_at between '2024-04-10' and '2024-04-16'")
    week.write.parquet(str(tmp_path / "raw_posts.parquet"))
    for name in ("lexicon_terms", "lemma_forms"):
        tables.read_table(spark, data_dir("odd"), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = trend_tables.refresh_trend_tables(spark, str(tmp_path))
    assert got.columns == ["day", "sentiment", "content_type", "count"]
    assert rows_of(got.collect()) == rows_of(counted_at_once(week, rules).collect())


def made_up_posts(spark, rows):
    """Made-up deliveries (id, day of May on which it landed, day of May on which it was posted, text)."""
    return spark.createDataFrame(
        [
            (0, i, posted and f"Wed May {posted:02} 10:00:00 PDT 2024", "NO_QUERY", "someone", text, datetime.datetime(2024, 5, landed, 12))
            for i, landed, posted, text in rows
        ],
        RAW_POSTS,
    )


def test_new_versions_repeats_and_failures(spark, tmp_path, rules, monkeypatch):
    store = str(tmp_path / "store")
    first = made_up_posts(spark, [(1, 2, 1, "great"), (1, 2, 1, "great"), (2, 2, None, None), (3, 2, 1, "awful"), (3, 2, 1, "great")])
    second = made_up_posts(spark, [(1, 3, 2, "awful"), (4, 3, 2, "great")])
    stored = lambda: rows_of(trend_tables.read_trends(spark, store).collect())
    assert stored() == []
    trend_tables.refresh_trends(first, store, *rules)
    assert stored() == rows_of(counted_at_once(first, rules).collect())

    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("the cluster went away")

        broken.setattr(trend_tables.runs, "record_run", fail)
        with pytest.raises(OSError):
            trend_tables.refresh_trends(second, store, *rules)
    assert stored() == rows_of(counted_at_once(first, rules).collect())

    both = rows_of(counted_at_once(first.union(second), rules).collect())
    for batch in (second, second, first, first.limit(0)):
        trend_tables.refresh_trends(batch, store, *rules)
        assert stored() == both


def test_days_are_utc_and_reach_the_scan(spark):
    posts = trend_tables.landed_on(tables.read_table(spark, data_dir("sf0.001"), "raw_posts"), datetime.date(2024, 4, 12))
    assert {r.ingested_at.date() for r in posts.select("ingested_at").collect()} <= {datetime.date(2024, 4, 12)}
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ingested_at" in plan


def test_stored_posts_are_not_shuffled(spark):
    """Only stored rows that a batch may replace go on; those of its own ids all do."""
    stored = spark.range(200_000).selectExpr("id", "timestamp_seconds(id) AS ingested_at")
    found = trend_tables._perhaps_in(stored, stored.filter("id % 1000 = 7").union(stored.limit(5)))
    assert "hashpartitioning(id" not in found._jdf.queryExecution().executedPlan().toString()
    ids = {row.id for row in found.collect()}
    assert ids >= {*range(7, 200_000, 1000)} and len(ids) < 400


def test_deliveries_hold_each_post_once(spark, tmp_path):
    posts = made_up_posts(spark, [(1, 3, 1, "great"), (2, 2, 1, "awful"), (1, 2, 1, "great"), (1, 2, 1, "great")])
    batches = trend_tables.deliveries(posts, str(tmp_path / "batches"))
    assert [sorted(row.id for row in batch.collect()) for batch in batches] == [[1, 1, 2], [1]]
