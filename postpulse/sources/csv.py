"""Headered CSV that reads back exactly what was written.

Spark's default CSV options lose data: they trim spaces, turn empty strings into null,
cut timestamps to milliseconds and split rows at embedded newlines on read. The options
here keep every value: null is written as an unquoted empty field and the empty string
as ``""``; on read, only the unquoted empty field maps to null (the reader's null marker
is a phrase between characters that Unicode keeps out of texts). Reads use a declared schema and multi-line parsing. Writes stay parallel, one
file or more per partition: a multi-line file is read by a single task, so files have a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Rows of one file.
ROWS_PER_FILE = 200_000

NO_VALUE = "\ufdd0 no value \ufdd1"

READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "nullValue": NO_VALUE, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write a new folder ``path`` of headered CSV files, each of up to ``ROWS_PER_FILE`` rows.

    ``num_files`` repartitions first (a shuffle) when a given number of parts is wanted.
    """
    if num_files is not None:
        df = df.repartition(num_files)
    df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV folder written by ``write_csv``; types are inferred only without a schema."""
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_sources(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Headered CSV folders with different columns as one table of ``schema``.

    Columns are matched by name. One that a folder lacks is null; one that ``schema`` lacks
    is left out. The files of a folder share one header; another one ends the job.
    """
    rows = spark.createDataFrame([], schema)
    for path in paths:
        header = spark.read.options(**READ_OPTIONS).csv(path).columns
        found = StructType([schema[name] if name in schema.names else StructField(name, StringType()) for name in header])
        source = spark.read.options(**READ_OPTIONS, enforceSchema="false").schema(found).csv(path)
        rows = rows.unionByName(source.select(*[c for c in header if c in schema.names]), allowMissingColumns=True)
    return rows
