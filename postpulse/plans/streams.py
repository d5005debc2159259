"""Named streaming queries: the raw posts of a data folder read as a stream.

Each function streams ``raw_posts`` into a sink below the session's shared job folder,
with its checkpoint beside it, runs until every available row is processed and returns
the sink table. Running again resumes from the checkpoint: rows already processed are
neither lost nor counted twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.plans.inputs import lexicons
from postpulse.plans.sql_common import POSTS_CTE
from postpulse.plans.workspace import job_dir
from postpulse.sources.schemas import RAW_POSTS
from postpulse.sources.tables import table_path
from postpulse.streaming import posts as streams


def _paths(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    base = job_dir(spark, job, tables_dir)
    return posixpath.join(base, "table"), posixpath.join(base, "checkpoint")


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream over the raw_posts table, whether it is one Parquet file or a folder of parts.

    A file stream reads folders, so a single-file table streams from its folder with
    a file-name filter.
    """
    path = table_path(tables_dir, "raw_posts")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")):
        return streams.read_posts(spark, posixpath.dirname(path.rstrip("/")), file_name=posixpath.basename(path))
    return streams.read_posts(spark, path)


def _counts(spark: SparkSession, tables_dir: str, job: str, task: str | None) -> DataFrame:
    sink, checkpoint = _paths(spark, job, tables_dir)
    lexicon = lexicons(spark, tables_dir)[task] if task else None
    counts = streams.daily_counts_stream(_source(spark, tables_dir), lexicon)
    streams.run(streams.publish_each_trigger(counts, sink, checkpoint))
    return streams.read_counts(spark, sink)


def stream_label_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment, content type and UTC day of every post, appended by a restartable stream."""
    sink, checkpoint = _paths(spark, "stream_label_posts", tables_dir)
    labelled = streams.label_stream(_source(spark, tables_dir), lexicons(spark, tables_dir))
    streams.run(streams.append_to_table(labelled, sink, checkpoint))
    return spark.read.parquet(sink)


def stream_unique_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post once, although the collector delivers some again; appended by a restartable stream."""
    sink, checkpoint = _paths(spark, "stream_unique_posts", tables_dir)
    streams.run(streams.append_to_table(streams.unique_posts_stream(_source(spark, tables_dir)), sink, checkpoint))
    return spark.read.schema(RAW_POSTS).parquet(sink)


def stream_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running posts per UTC day and sentiment, kept as streaming state."""
    return _counts(spark, tables_dir, "stream_sentiment_counts", "sentiment").select("day", "sentiment", "count")


def stream_content_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running posts per UTC day and content type, kept as streaming state."""
    return _counts(spark, tables_dir, "stream_content_type_counts", "content_type").select("day", "content_type", "count")


def stream_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running posts per UTC day; the current busiest day is its top row by count."""
    return _counts(spark, tables_dir, "stream_daily_volume", None).select("day", F.col("count"))


# DuckDB statements of the results: the streams end equal to the batch computation.
STREAM_LABEL_POSTS_SQL = f"WITH {POSTS_CTE} SELECT id, ingested_at, day, sentiment, content_type FROM posts"

STREAM_DAILY_VOLUME_SQL = (
    f"WITH {POSTS_CTE} SELECT day, count(*) AS count FROM posts WHERE day IS NOT NULL GROUP BY day"
)
