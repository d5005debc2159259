"""Batch jobs: enrichment, column dropping, lossless CSV export and the trend report."""

from __future__ import annotations

import datetime
import os

import pandas as pd
import pytest
from conftest import data_dir, rows_of
from test_labelling import python_clean, python_label

from postpulse.plans import jobs
from postpulse.sources.schemas import CLEANED_POSTS, LABELLED_POSTS


@pytest.fixture(scope="module")
def odd_tables():
    return data_dir("odd")


def test_enrich_follows_rules(spark, odd_tables):
    from postpulse.operators.lemmatize import collect_lemmas
    from postpulse.plans.inputs import lexicons
    from postpulse.sources import tables

    labelled = jobs.enrich_posts(spark, odd_tables)
    raw = tables.raw_posts(spark, odd_tables)
    assert labelled.schema == LABELLED_POSTS
    assert rows_of(labelled.select(*raw.columns).collect()) == rows_of(raw.collect())
    lemmas = collect_lemmas(tables.lemma_forms(spark, odd_tables))
    lex = lexicons(spark, odd_tables)
    rules = {task: [(r.label, r.terms) for r in lex[task].rules] for task in lex}
    for r in labelled.collect():
        assert r.filtered_text == python_clean(r.text)
        words = r.filtered_text.split() if r.filtered_text is not None else []
        want = " ".join(lemmas.get(w, w) for w in words) if words else None
        assert r.lemmatized_text == want
        assert r.sentiment == python_label(r.lemmatized_text, rules["sentiment"], "Neutral")
        assert r.content_type == python_label(r.lemmatized_text, rules["content_type"], "General")


def test_drop_identity_columns(spark, odd_tables):
    cleaned = jobs.drop_identity_columns(spark, odd_tables)
    labelled = jobs.enrich_posts(spark, odd_tables)
    assert cleaned.schema == CLEANED_POSTS
    assert rows_of(cleaned.collect()) == rows_of(labelled.drop("id", "user", "flag").collect())


def test_csv_export_round_trips(spark, odd_tables):
    back = jobs.export_labelled_csv(spark, odd_tables)
    labelled = jobs.enrich_posts(spark, odd_tables)
    assert back.schema == LABELLED_POSTS
    assert rows_of(back.collect()) == rows_of(labelled.collect())


def test_csv_files_do_not_grow_with_the_table(spark, scratch_dir, monkeypatch):
    from postpulse.sources import csv

    monkeypatch.setattr(csv, "ROWS_PER_FILE", 40)
    path = os.path.join(scratch_dir, "csv_of_many_files")
    csv.write_csv(spark.range(200).coalesce(1), path)
    back = csv.read_csv(spark, path, spark.range(1).schema)
    assert len(back.inputFiles()) == 5 and sorted(row.id for row in back.collect()) == list(range(200))


def test_csv_round_trip_of_awkward_values(spark, scratch_dir):
    from postpulse.sources import csv

    values = ["a\nb", 'say "hi", ok', "", None, " pad ", "\\N", "tab\there\r\nx", '"', "null", "é 😀"]
    df = spark.createDataFrame(
        [(i, v, datetime.datetime(2024, 1, 1, 1, 2, 3, 456789)) for i, v in enumerate(values)],
        "i int, t string, ts timestamp",
    )
    path = os.path.join(scratch_dir, "awkward_csv")
    csv.write_csv(df, path, num_files=3)
    back = csv.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def brute_force_report(cleaned: pd.DataFrame) -> list[tuple]:
    rows = []
    daily = cleaned.groupby("day", dropna=False).size()
    for day, n in daily.items():
        rows.append(("daily_volume", None if pd.isna(day) else day, None, int(n), None))
    real = daily[[not pd.isna(d) for d in daily.index]]
    if len(real):
        peak = sorted(real.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        lo, hi = peak - datetime.timedelta(days=3), peak + datetime.timedelta(days=3)
        win = cleaned[[d is not None and not pd.isna(d) and lo <= d <= hi for d in cleaned["day"]]]
        for s, n in win.groupby("sentiment").size().items():
            rows.append(("peak_sentiment", None, s, int(n), None))
        for (s, d), n in win.groupby(["sentiment", "day"]).size().items():
            if s in ("Positive", "Negative"):
                rows.append(("sentiment_trend", d, s, int(n), None))
        for (c, d), n in win.groupby(["content_type", "day"]).size().items():
            if c.lower() != "personal":
                rows.append(("content_type_trend", d, c, int(n), None))
    total = len(cleaned)
    for c, n in cleaned.groupby("content_type").size().items():
        rows.append(("content_type_counts", None, c, int(n), ((2000 * int(n) + total) // (2 * total)) / 10.0))
    if total:
        rows.append(("totals", None, "n_days", len(daily), None))
        rows.append(("totals", None, "n_posts", total, None))
    return rows


def test_trend_report_matches_brute_force(spark, odd_tables):
    from postpulse.functions.dates import parse_post_day

    cleaned = jobs.drop_identity_columns(spark, odd_tables)
    local = cleaned.select(parse_post_day("date").alias("day"), "sentiment", "content_type").toPandas()
    got = rows_of(jobs.trend_report(spark, odd_tables).collect())
    want = rows_of(brute_force_report(local))
    assert got == want


def test_lemma_label_changes_sum_to_rows(spark, odd_tables):
    df = jobs.lemma_label_changes(spark, odd_tables)
    from postpulse.sources import tables

    n = tables.raw_posts(spark, odd_tables).count()
    for task in ("sentiment", "content_type"):
        assert sum(r["count"] for r in df.filter(df.task == task).collect()) == n


def test_polarity_counts_file(spark, scratch_dir):
    path = jobs.run_polarity_counts(spark, data_dir("sf0.001"), os.path.join(scratch_dir, "polarity"))
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    lines = [line.split("\t") for line in text.strip().split("\n")]
    assert [code for code, _ in lines] == ["0", "2", "4"]
    assert lines[1][1] == "0"
