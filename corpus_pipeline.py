"""Prepare a training corpus: keep known languages, drop copies and leaks, hide secrets, mix.

Each stage takes the session, the documents that the stage before it left, and the folder
of tables, and returns documents. Stages are written and read again, so that a lost
executor costs one stage at most.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import components, contamination, copies, language, mixing, secrets, texts
from postpulse.plans.workspace import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and those whose language is ambiguous."""
    found = language.language_of(spark, language.fit_languages(docs), F.col("text"))
    return docs.filter((found["lang_pred"] != language.UNDETERMINED) & ~found["ambiguous"])


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; null ids stay.

    Of rows that repeat both id and text, one stays.
    """
    grouped = components.written(copies.group_copies(docs))
    extra = grouped.filter("doc_id != component_id").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    repeated = grouped.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_benchmark_items(docs, texts.read_table(spark, tables_dir, "benchmark"), out_col="_items")
    return found.filter(F.size("_items") == 0).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count their characters anew."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source weighs the square root of its size."""
    return mixing.mix_sources(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_copy),
    ("benchmark items", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture made from the documents in ``sf_dir``; stages go to the session's shared folder."""
    docs = texts.read_table(spark, sf_dir, "documents")
    folder = posixpath.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
