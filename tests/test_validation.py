"""Repeated ids told apart by hashes, and late rows near the edges of hours."""

from __future__ import annotations

import datetime
import random

from postpulse.operators.validation import duplicate_ids, late_rows


def test_swapped_nulls_are_different_rows(spark):
    rows = [(1, 0, None, "x"), (1, 0, "x", None), (1, 0, "x", None), (2, None, None, None), (2, None, None, None), (3, 4, "a", "b")]
    got = duplicate_ids(spark.createDataFrame(rows, "id long, target int, date string, text string")).collect()
    assert sorted((r.id, r.n_rows, r.n_distinct, r.n_targets, r.conflicting) for r in got) == [(1, 3, 2, 1, False), (2, 2, 1, 0, False)]


def test_late_rows_equal_a_replay(spark):
    draw, start = random.Random(4), datetime.datetime(2024, 5, 1)
    rows = []
    for i in range(400):
        arrival = start + datetime.timedelta(minutes=draw.randrange(0, 6 * 1440, 15))
        delay = datetime.timedelta(minutes=draw.choice([1, 30, 1430, 1440, 1450, 3000]))
        rows.append((i, draw.random() > 0.05 and arrival - delay or None, arrival))
    want = set()
    for i, posted, arrival in rows:
        earlier = [p for _, p, a in rows if p and a < arrival]
        if posted and earlier and posted < max(earlier) - datetime.timedelta(days=1):
            want.add(i)
    posts = spark.createDataFrame(rows, "id int, posted_at timestamp, ingested_at timestamp")
    assert want and {r.id for r in late_rows(posts).collect()} == want
