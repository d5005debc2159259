"""Quality rules, languages, licences, benchmark items and mixing."""

import os
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from postpulse.llm import contamination, language, licences, mixing, quality


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def counts(text):
    text = text or ""
    words, space = text.encode().split(), " \t\n\r\x0b\x0c"
    lines = [line for line in text.split("\n") if line.encode().split()]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(8)}
    return (
        len(words), sum(c not in space for c in text), sum(c in "#*$%&|<>" for c in text),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(covered),
    )


def test_counts_match_their_definition(spark):
    stored = [r.text for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).collect()]
    odd = [None, "", " ", "a\n\na\n a\n", "é\u00a0b\x85c\x1cd", "x " * 700, "a b c d e f g h " * 2, "a\rb\rb <|>"]
    got = quality.count_texts(frame(spark, stored + odd)).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in quality.COUNTS[:5]) for r in got] == [counts(t) for t in stored + odd]


def test_learned_rules_keep_good_documents(spark, folder):
    rows = quality.document_quality(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    judged = rows.join(labels, "doc_id").filter("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = {r[0]: r[1] for r in judged}
    assert share[1] > 0.97 and share[0] < 0.25


def test_rules_need_both_kinds_of_label(spark):
    docs, labels = frame(spark, ["a b", "c d"]), spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    assert quality.fit_rules(docs, labels) == []
    assert quality.count_texts(docs).select(quality.verdict([]).alias("kept")).distinct().collect() == [(True,)]


def test_rules_find_a_threshold():
    values = {"a": np.arange(300.0), "b": np.arange(300.0) % 7}
    rules = quality.learn_rules(values, np.arange(300) > 200)
    assert [c.feature for rule in rules for c in rule] == ["a"] and rules[0][0].above


def test_languages_of_held_out_documents(spark, folder):
    rows = language.document_languages(spark, folder).join(spark.read.parquet(os.path.join(folder, "documents.parquet")), "doc_id")
    tested = rows.filter("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("ambiguous").cast("int")))
    right, ambiguous = tested.first()
    assert right > 0.98 and ambiguous < 0.01


def test_mixed_and_unknown_languages_are_ambiguous(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    texts = {}
    for row in docs.filter(language.held_out() & F.col("text").rlike("[a-z]{2}")).select("lang", "text").orderBy("doc_id").collect():
        texts.setdefault(row.lang, []).append(row.text)
    halves = [a[:n] + "\n" + b[:n] for a, b in zip(texts["en"], texts["de"]) for n in [min(len(a), len(b))]]
    share = lambda model, some: language.identify_languages(frame(spark, some), model).agg(F.avg(F.col("ambiguous").cast("int"))).first()[0]
    learned = docs.filter(~language.held_out())
    model = language.fit_languages(learned)
    assert share(model, halves) > 0.95 and share(model, texts["en"] + texts["de"]) < 0.01
    assert share(language.fit_languages(learned.filter("lang != 'es'")), texts["es"]) > 0.95


def test_texts_without_letters_and_labels(spark):
    texts = [None, "", "12 !?", "the house", "das Haus", "the " * 300_000]
    labelled = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 3, "en").when(F.col("doc_id") == 4, "de"))
    model = language.fit_languages(labelled)
    got = language.identify_languages(labelled.withColumn("score", F.lit("x")), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en", "de", "en"] and all(0 <= r.score <= 1 for r in got)
    none = language.fit_languages(labelled.filter("lang = 'xx'"))
    assert {r.lang_pred for r in language.identify_languages(labelled, none).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 4, 5, 6, 40])
def test_codewords_differ(languages):
    code = language.codewords(languages)
    assert len({tuple(row) for row in code.tolist()}) == languages


def test_licences(spark):
    mit = " ".join(s.capitalize() + "." for s, i in licences.SENTENCES.items() if i in ("mit-grant", "mit-condition"))
    texts = [None, "", "No licence here.", "Hi\nLicensed under the Apache License, Version 2.0.\nBye", mit.replace(" the ", "\nthe "), "All rights reserved!"]
    texts.append("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: x")
    got = licences.find_licences(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [[], [], [], ["Apache-2.0"], ["MIT"], ["All-Rights-Reserved"], []]
    assert got[-1].fragments == ["bsd-grant"]
    assert all(licences.HINT.search(s) for s in licences.SENTENCES if s[:3] not in ("lic",))


def items_in(docs, items):
    """Items of which most runs of five plain words are in a text."""
    plain = lambda t: "".join(c if ord(c) > 127 or c.isalnum() else " " for c in t.lower()).encode().split()
    runs = lambda t: set(zip(*[plain(t)[i:] for i in range(5)]))
    wanted = {i: runs(t) for i, t in items}
    return {(d, i) for d, t in docs for r in [runs(t or "")] for i, w in wanted.items() if len(w & r) >= 0.7 * len(w)}


def test_benchmark_items_in_stored_documents(spark, folder):
    docs, items = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "benchmark"))
    want = items_in(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    got = contamination.contaminated_documents(spark, folder).collect()
    assert want and {(r.doc_id, r.item_id) for r in got} == want


def test_benchmark_items_in_several_indexes(spark):
    items = [(f"i{n}", " ".join(f"w{n * 1000 + k}" for k in range(20 + 40 * n))) for n in range(9)] + [(None, None), ("short", "a b c")]
    items[3] = ("i3", items[3][1].replace("w", "ñw"))
    docs = ["x y " * 90 + items[i][1].upper().replace(" ", "!! ") + " z" * i for i in range(9)] + [None, "", "a b c"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_benchmark_items(frame(spark, docs), benchmark, index_chars=4000).orderBy("doc_id").collect()
    assert [[i.item_id for i in r["items"]] for r in found] == [[f"i{n}"] for n in range(9)] + [[], [], ["short"]]
    whole = contamination.find_benchmark_items(frame(spark, docs), benchmark).orderBy("doc_id").collect()
    assert [[(i.item_id, round(i.score, 9)) for i in r["items"]] for r in whole] == [[(i.item_id, round(i.score, 9)) for i in r["items"]] for r in found]
    assert contamination.find_benchmark_items(frame(spark, docs), benchmark.limit(0)).filter("size(items) > 0").count() == 0


def test_short_and_unspaced_benchmark_items(spark):
    """Items made up for the test: under eight words, or without spaces."""
    items = [("capital", "What is the capital of France? Paris."), ("ja", "京都は日本の古い都です。金閣寺はどこにありますか。答えは京都です。"), ("th", "เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร"), ("one", "Xyzzy!"), ("none", "?!")]
    docs = [
        "Quiz: what is the capital of FRANCE -- Paris! Next one.", "What is the capital of France? It was Paris.", "The capital of France is Paris",
        "昨日の問題。京都は日本の古い都です。金閣寺はどこにありますか。答えは京都です。おわり", "東京は日本の新しい都です。どこにありますか。",
        "ถามว่า เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร ใช่ไหม", "say xyzzy now", "?!",
    ]
    found = contamination.find_benchmark_items(frame(spark, docs), spark.createDataFrame(items, "item_id string, text string"))
    assert [[i.item_id for i in r["items"]] for r in found.orderBy("doc_id").collect()] == [["capital"], [], [], ["ja"], [], ["th"], ["one"], []]


def test_mixture_has_the_target_weights(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 40_000, "a").when(F.col("id") < 50_000, "b").alias("source"), F.lit("text").alias("text")
    )
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0)], "source string, weight double")
    size = lambda df: {r.source: r["count"] for r in df.groupBy("source").count().collect()}
    got = size(mixing.mix_sources(docs, weights))
    assert abs(got["a"] - 15_000) < 600 and abs(got["b"] - 30_000) < 900 and abs(got[None] - 15_000) < 600
    mixed = mixing.mix_sources(docs.withColumn("copy", F.lit("x")), weights)
    repeats = mixed.filter("source = 'b'").groupBy("doc_id").count().groupBy("count").count().collect()
    assert abs({r[0]: r[1] for r in repeats}[3] / 10_000 - np.exp(-3) * 27 / 6) < 0.02
    assert mixed.groupBy("doc_id", "copy").count().filter("count > 1").count() == 0
    assert size(mixing.mix_sources(docs, weights.filter("source = 'a'"))).keys() == {"a"}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_many_sources_are_joined_in_parts(spark, monkeypatch):
    docs = frame(spark, ["some text"] * 400).withColumn("source", (F.col("doc_id") % 20).cast("string"))
    rows = lambda: sorted((r.doc_id, r.copy) for r in mixing.mix_sources(docs).collect())
    before = rows()
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 3)
    assert rows() == before


def test_mean_of_a_million_repetitions_and_missing_ids(spark):
    """Made up for the test: one tiny source next to a large one, and rows without an id."""
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "y" * 1_000_000)], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "source string, weight double")
    assert abs(mixing.mix_sources(docs, weights).count() - 1_000_001) < 6_000
    unnamed = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a").alias("source"), F.col("id").cast("string").alias("text"))
    kept = mixing.mix_sources(unnamed)
    assert abs(kept.count() - 4000) < 400 and 2200 < kept.select("text").distinct().count() < 2850


def test_texts_are_drawn_from_any_number(spark):
    texts = spark.range(20_000).select(F.col("id").cast("string").alias("text"))
    share = lambda size, wanted: texts.filter(language.is_drawn(F.col("text"), F.lit(size), wanted)).count()
    assert share(20_000_000_000, 10_000_000_000) == pytest.approx(10_000, rel=0.05) and share(20_000_000_000, 1000) == 0 and share(5, 1000) == 20_000
