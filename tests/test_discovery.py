"""Topics, keywords and shifts found in the posts, against planted ones and brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from postpulse.operators.change_points import period_starts
from postpulse.operators.similar_words import neighbour_counts, similar_words
from postpulse.plans import reports, topics


def likelihood(texts, weights):
    """Mean log-likelihood per word under the best mixture of topics for each text."""
    total = 0.0
    for rows in (np.array([weights[w] for w in text]) for text in texts):
        mixture = np.full(rows.shape[1], 1 / rows.shape[1])
        for _ in range(50):
            parts = rows * mixture
            mixture = (parts / parts.sum(axis=1, keepdims=True)).mean(axis=0)
        total += np.log(rows @ mixture).sum()
    return total / sum(map(len, texts))


def test_words_in_the_surroundings_of_keywords_are_suggested(spark):
    """Posts made up for the test: "brew" and "pour" precede only drinks, the rest is noise."""
    rng = random.Random(3)
    noise = [f"n{i}" for i in range(40)]
    texts = [[rng.choice(["brew", "pour"]), rng.choice(["tea", "cocoa", "mokka"]), rng.choice(["warm", "sweet"])] for _ in range(600)]
    texts += [rng.choices([*noise, "tea", "goal"], k=9) for _ in range(900)]
    df = spark.createDataFrame([(t,) for t in texts] + [([],), (None,)], "words array<string>")
    keywords = spark.createDataFrame([("drinks", "tea"), ("drinks", "cocoa"), ("sport", "goal"), ("none", "absent")], "group string, word string")
    got = similar_words(df, "words", keywords).orderBy("group", "rank").collect()
    found = {g: [r.word for r in got if r.group == g] for g in ("drinks", "sport", "none")}
    assert found["drinks"][0] == "mokka" and len(found["drinks"]) == len(set(found["sport"])) == 10 and not found["none"]
    assert not {"tea", "cocoa"} & set(found["drinks"]) and "goal" not in found["sport"]
    assert all(a.similarity >= b.similarity for a, b in itertools.pairwise(got) if a.group == b.group)
    few = similar_words(df.filter(F.size("words") == 3), "words", keywords).collect()
    assert sorted(r.word for r in few) == ["brew", "mokka", "pour", "sweet", "warm"]


def test_suggestions_come_from_written_counts(spark):
    """Made-up texts; no step of the result reads them again."""
    words = F.array(F.lit("hot"), F.when(F.col("id") % 2 == 1, "tea").otherwise("cocoa"), F.lit("now"))
    keywords = spark.createDataFrame([("drinks", "tea")], "group string, word string")
    got = similar_words(spark.range(100).select(words.alias("words")), "words", keywords)
    assert [r.word for r in got.orderBy("rank").collect()] == ["cocoa", "hot", "now"]
    assert "Range (" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_neighbour_counts(spark):
    """Each pair of near words is found from both sides."""
    texts = [["a", "b", "a", "c"], ["a", "b"], ["c"], [], None]
    want = Counter((t[i], j - i, t[j]) for t in texts if t for i in range(len(t)) for j in range(len(t)) if 0 < abs(i - j) <= 2)
    got = neighbour_counts(spark.createDataFrame([(t,) for t in texts], "words array<string>"), "words").collect()
    assert {(r.word, r.place, r.neighbour): r.n for r in got} == want and len(got) == len(want)


def best_cut(values):
    """The best of all cuts, each of which is tried."""
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * math.log(n) if n > 1 else 0
    cuts = []
    for mask in range(1 << (n - 1)):
        starts = [0] + [i + 1 for i in range(n - 1) if mask >> i & 1]
        parts = np.split(values, starts[1:])
        cuts.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts), len(parts), starts))
    least = min(c[0] for c in cuts)
    return min(c[1:] for c in cuts if c[0] <= least + 1e-9)[1]


def test_periods_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(11)
    series = [np.repeat(rng.integers(0, 4, 4), rng.integers(1, 4, 4)) / 4 + rng.integers(-1, 2) * rng.normal(0, 0.05, 1) for _ in range(40)]
    series += [rng.integers(0, 3, rng.integers(1, 11)) / 2 for _ in range(60)] + [rng.normal(0, 1, 10) for _ in range(20)]
    series += [np.full(9, 1 / 3), np.array([0.5])]
    assert [period_starts(s) for s in series] == [best_cut(s) for s in series]
    assert period_starts(np.array([])) == []
    long = np.concatenate([rng.normal(m, 0.1, 150) for m in (0, 1, 0.2)])
    assert period_starts(long) == [0, 150, 300]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_opinion_shifts(spark, folder):
    tables_dir = data_dir(folder)
    days = defaultdict(lambda: defaultdict(dict))
    for r in topics.topic_trend(spark, tables_dir).collect():
        days[r.topic][r.day][r.sentiment] = r["count"]
    for r in reports.daily_sentiment_counts(spark, tables_dir).filter("day is not null").collect():
        days[None][r.day][r.sentiment] = r["count"]
    want = set()
    for topic, series in days.items():
        dates = sorted(series)
        values = np.array([(c.get("Positive", 0) - c.get("Negative", 0)) / sum(c.values()) for c in map(series.get, dates)])
        starts = period_starts(values)
        for a, b in itertools.pairwise([*starts, len(dates)]):
            want.add((topic, dates[a], dates[b - 1], b - a, round(float(values[a:b].mean()), 9)))
    got = topics.topic_opinion_shifts(spark, tables_dir).collect()
    assert {(*r[:4], round(r.balance, 9)) for r in got} == want and len(got) == len(want)
