"""Near copies and connected components, against brute force."""

import os
import random

import pytest
from conftest import data_dir

from postpulse.llm.components import connected_components
from postpulse.llm.copies import group_copies


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words)} - {()} if len(words) < 5 else set(zip(*[words[i:] for i in range(5)]))


def brute_force(rows):
    """The size and component of each row, from all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in rows}
    root, by_shingle = {i: i for i in sets}, {}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        common = {}
        for shingle in s:
            for j in by_shingle.setdefault(shingle, []):
                common[j] = common.get(j, 0) + 1
            by_shingle[shingle].append(i)
        for j, n in common.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                low, high = sorted([find(i), find(j)])
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_copies():
    """Chains and stars of edited copies, texts around a shared passage, and odd rows."""
    draw = random.Random(3)
    word = lambda: draw.choice("abcdefghijklmnop") + str(draw.randrange(3000))
    rows, passage = [], [word() for _ in range(60)]
    for length in (5, 12, 40, 150, 600):
        base = [word() for _ in range(length)]
        current = base
        for i in range(60):
            current = list(base if i % 2 else current)
            for _ in range(draw.randrange(1 + length // 30)):
                current[draw.randrange(length)] = word()
            rows.append(" ".join(current))
    rows += [" ".join([word() for _ in range(draw.randrange(90))] + passage) for _ in range(80)]
    rows += [None, "", " \n ", "one", "one", "ONE", "one two", "one two three four five", "é è", "É è", "x " * 5000, "x " * 4000]
    return [(1000 - i, t) for i, t in enumerate(rows)]


def grouped(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in group_copies(df).collect()}


def test_edited_copies(spark):
    rows = made_up_copies()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as set_key", "2 as prefix")
    assert grouped(df) == brute_force(rows)


def test_edited_copies_in_many_blocks(spark, monkeypatch):
    from postpulse.llm import copies

    rows = made_up_copies()
    monkeypatch.setattr(copies, "BLOCK_SHINGLES", 2_000)
    assert grouped(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_stored_documents(spark, folder):
    df = spark.read.parquet(os.path.join(data_dir(folder), "documents.parquet"))
    assert grouped(df) == brute_force([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()])


def test_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, group_copies(df).collect()), key=str) == [(3, 2, 3), (None, 2, None)]
    assert group_copies(df.limit(0)).count() == 0


def test_components(spark):
    draw = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(draw.randrange(400, 600), draw.randrange(400, 600)) for _ in range(90)]
    edges += [(7, 7), (9, None), (100, 101)]
    root = {n: n for e in edges for n in e if n is not None}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        if b is not None:
            low, high = sorted([find(a), find(b)])
            root[high] = low
    got = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((n, find(n)) for n in root if find(n) != n)
