"""Readers for the tables of a data folder, one Parquet table per name."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema when it has one.

    The declared schema is applied by name, so Parquet column pruning and filter
    pushdown still reach the scan.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-repartition a scan that yields fewer partitions than the cluster has cores.

    Parquet splits follow row groups, so a small table written as one row group is read
    by a single task however many splits are planned, and every per-row text operator
    downstream then runs on one core. Spreading such a scan over the cores costs one
    shuffle of a small table; a large input already yields many partitions and is left
    as it is. Hashing on high-cardinality keys keeps the layout deterministic on retry.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the RDD layer leave the layout to Spark.
        return df
    if partitions >= target:
        return df
    return df.repartition(target * 2, *[F.col(k) for k in keys])


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "raw_posts"), ("id", "ingested_at"))


def predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "predict_requests"), ("request_id", "requested_at"))


def lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon_terms")


def lemma_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lemma_forms")


def topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topics")
