"""Base forms learned from a lemma table."""

from __future__ import annotations

import pytest
from conftest import data_dir

from postpulse.operators.lemmatize import collect_lemmas
from postpulse.operators.word_endings import base_forms, held_out_share
from postpulse.plans import jobs
from postpulse.sources import tables

LEMMAS = {"hated": "hate", "hating": "hate", "rating": "rate", "rated": "rate", "calls": "call", "tips": "tip", "was": "be"}


def test_base_forms(spark):
    words = ["dated", "date", "dating", "walls", "wall", "this", "rate", "tips", "12", "was", "s", "ünders", "ünder", "hatings"]
    df = spark.createDataFrame([(w, 1) for w in words], "form string, posts int")
    got = {r.form: r.lemma for r in base_forms(df.union(df.limit(0)), LEMMAS).collect()}
    want = {w: w for w in words if w not in LEMMAS} | {"dated": "date", "dating": "date", "walls": "wall", "ünders": "ünder"}
    assert got == want
    assert {r.lemma for r in base_forms(df, {}).collect()} == set(words)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extended_table(spark, folder):
    tables_dir = data_dir(folder)
    lemmas = collect_lemmas(tables.lemma_forms(spark, tables_dir))
    words = {r.form: r.posts for r in jobs.corpus_words(spark, tables_dir).collect()}
    rows = jobs.extend_lemma_table(spark, tables_dir).collect()
    assert {r.form: r.posts for r in rows} == {w: n for w, n in words.items() if w not in lemmas} and len(rows) == len({r.form for r in rows})
    assert all(r.lemma for r in rows)
    assert all(r.lemma == r.form for r in rows if r.form in lemmas.values() or not any(c.isalpha() for c in r.form))
    assert {r.form: r.lemma for r in rows}["shows"] == "show"


def test_held_out_forms_get_their_lemma(spark):
    tables_dir = data_dir("sf0.01")
    assert held_out_share(jobs.corpus_words(spark, tables_dir), collect_lemmas(tables.lemma_forms(spark, tables_dir))) > 0.55
