"""Words, authors, alerts, sessions and CSV sources against plain definitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text
from postpulse.operators.influence import author_influence
from postpulse.plans import jobs
from postpulse.sources import csv
from postpulse.sources.schemas import CSV_POSTS


def words_by_row(df, *others):
    return [(set((r.clean or "").split()), *r[1:]) for r in df.select(clean_text("text").alias("clean"), *others).collect()]


def influence_of(posts):
    """PageRank by its definition, with the handles' own names only."""
    handles, links = set(), defaultdict(set)
    for user, text in posts:
        names = set(re.findall(r"@(\w+)", re.sub(r"https?://\S*", "", (text or "").lower())))
        handles |= names | ({user.lower()} if user is not None else set())
        if user is not None:
            links[user.lower()] |= names - {user.lower()}
    score = dict.fromkeys(handles, 1 / len(handles))
    for _ in range(200):
        idle = sum(s for h, s in score.items() if not links[h])
        new = dict.fromkeys(handles, (0.15 + 0.85 * idle) / len(handles))
        for author, names in links.items():
            for name in names:
                new[name] += 0.85 * score[author] / len(names)
        score = new
    return score, Counter(name for names in links.values() for name in names)


def test_influence_of_a_small_network(spark):
    # Made-up posts with cycles, a self-mention, a URL, nulls and repeats.
    posts = [
        ("Ann", "hi @bob and @Cy"), ("ann", "@bob again"), ("bob", "@cy!"), ("cy", "@ann @dee_1"), ("dee_1", "@dee_1"),
        ("eve", "see http://x.org/@ann"), ("eve", None), (None, "@zed @ann"), ("fay", "@ @@bob"), ("fay", "@@bob"),
    ]
    want, mentions = influence_of(posts)
    got = author_influence(spark.createDataFrame(posts, "user string, text string")).collect()
    assert {r.handle: r.mentioned_by for r in got} == {h: mentions[h] for h in want}
    assert {r.handle: r.influence for r in got} == pytest.approx(want, rel=1e-4)
    assert author_influence(spark.createDataFrame([], "user string, text string")).collect() == []


def test_influence_of_stored_authors(spark):
    posts = spark.read.parquet(data_dir("sf0.001") + "/raw_posts.parquet").select("user", "text")
    want, _ = influence_of(posts.collect())
    got = author_influence(posts).collect()
    assert len(got) == len(want) and sum(r.influence for r in got) == pytest.approx(1)
    assert {r.handle: r.influence for r in got} == pytest.approx(want, rel=1e-3)


def test_csv_sources_with_different_columns(spark, tmp_path):
    # Made-up texts that are hard to keep in CSV.
    texts = [None, "", " a ", 'say "hi", \\ you\\', "two\nlines\r\nand\rmore", "\x00", "null", "é ü", '"', "\\", "\t"]
    rows = [(4, i, None, "NO_QUERY", "ann", text) for i, text in enumerate(texts)]
    posts = spark.createDataFrame(rows, CSV_POSTS)
    csv.write_csv(posts.select("text", "id", "target", "user", "date", "flag"), str(tmp_path / "whole"))
    csv.write_csv(posts.select("user", F.lit("x").alias("extra"), "text", "target"), str(tmp_path / "short"))
    paths = [str(tmp_path / name) for name in ("whole", "short")]
    out = jobs.run_label_csv(spark, paths, data_dir("sf0.001"), str(tmp_path / "labelled"))
    labelled = spark.read.parquet(out)
    assert labelled.columns == [*CSV_POSTS.names, "filtered_text", "lemmatized_text", "sentiment", "content_type"]
    assert [r.text for r in labelled.filter("id is not null").orderBy("id").collect()] == texts
    key = lambda text: (text is not None, text or "")
    assert sorted((r.text for r in labelled.filter("id is null").collect()), key=key) == sorted(texts, key=key)
