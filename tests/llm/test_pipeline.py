"""The corpus pipeline from end to end."""

import os

import pytest
from conftest import data_dir

import corpus_pipeline
from postpulse.llm import contamination, copies, secrets


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_stages_take_effect(spark, folder):
    tables = data_dir(folder)
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    out = corpus_pipeline.run(spark, tables).cache()
    assert out.columns == [*documents.columns, "copy"]
    once = out.dropDuplicates(["doc_id"])
    assert once.count() > 300
    assert copies.group_copies(once).filter("doc_id != component_id").count() == 0
    items = spark.read.parquet(os.path.join(tables, "benchmark.parquet"))
    assert contamination.find_benchmark_items(once, items).filter("size(items) > 0").count() == 0
    assert secrets.find_secrets(once).filter("size(secrets) > 0").count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(4, text, 1), (4, text, 2), (7, text + " more", 3), (None, text, 4), (9, "another text", 5), (9, "another text", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count int")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 9]


def test_empty_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    items = spark.createDataFrame([], "item_id long, text string")
    none.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
