"""Structured Streaming versions of the labelling and daily counting jobs.

Posts arrive as Parquet files in a landing folder and are read in file order (the
collector lands them in arrival order). Progress and state live in a checkpoint folder,
so a stopped query resumes where it left off:

* labelled rows go to a Parquet file sink, whose commit log makes every row land
  exactly once, even when a batch is replayed after a failure;
* running counts per UTC day and label are kept as streaming state (one row per day and
  label, so the state stays small) and each trigger publishes the complete counts as a
  new run of the sink table (``postpulse.sources.runs``), which makes a replayed batch
  harmless; ``read_counts`` reads the newest run.

With a watermark, the counts are emitted per finished day window in append mode and
posts that arrive more than the allowed delay behind the newest post are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.dates import parse_post_instant, utc_day
from postpulse.functions.lexicon import LOWERED, Lexicon, with_lowered
from postpulse.sources import runs
from postpulse.sources.schemas import RAW_POSTS


def read_posts(spark: SparkSession, folder: str, file_name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw posts from the Parquet files landing in ``folder``.

    ``file_name`` restricts the stream to files of that name (a glob pattern).
    """
    reader = spark.readStream.schema(RAW_POSTS).format("parquet")
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def with_event_time(posts: DataFrame) -> DataFrame:
    """Append ``posted_at`` and its UTC ``day``."""
    return posts.withColumn("posted_at", parse_post_instant("date")).withColumn("day", utc_day("posted_at"))


def label_stream(posts: DataFrame, lexicons: dict[str, Lexicon]) -> DataFrame:
    """Sentiment, content type and UTC day of every arriving post (stateless)."""
    labelled = with_lowered(with_event_time(posts))
    return labelled.select(
        "id", "ingested_at", "day",
        lexicons["sentiment"].label(LOWERED, lowered=True).alias("sentiment"),
        lexicons["content_type"].label(LOWERED, lowered=True).alias("content_type"),
    )


def daily_counts_stream(posts: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Running posts per UTC day (and label, with a lexicon); unreadable dates left out."""
    rows = with_event_time(posts).filter(F.col("posted_at").isNotNull())
    keys = [F.col("day")]
    if lexicon is not None:
        rows = with_lowered(rows)
        keys.append(lexicon.label(LOWERED, lowered=True).alias(lexicon.task))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def windowed_counts_stream(posts: DataFrame, lexicon: Lexicon, delay: str = "1 day") -> DataFrame:
    """Posts per UTC day window and label, with posts later than ``delay`` dropped.

    Meant for append mode: a day's counts are emitted once the watermark passes the end
    of the day, and are final from then on. Spark drops a row as late when its event time
    is behind the watermark of the previous trigger.
    """
    rows = with_lowered(with_event_time(posts).filter(F.col("posted_at").isNotNull()))
    return (
        rows.withWatermark("posted_at", delay)
        .groupBy(F.window("posted_at", "1 day").alias("w"), lexicon.label(LOWERED, lowered=True).alias(lexicon.task))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(utc_day(F.col("w.start")).alias("day"), lexicon.task, "count")
    )


def _first_rows(key: str, time: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that keeps the earliest row of each key of a partition."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is not None:
            rows = rows.sort_by([(key, "ascending"), (time, "ascending")])
            keys = rows[key].to_numpy()
            yield from rows.take(np.flatnonzero(np.append([True], keys[1:] != keys[:-1])[: len(keys)])).to_batches()

    return keep


def unique_posts_stream(posts: DataFrame, key: str = "id", time: str = "ingested_at", remembered: str = "7 days") -> DataFrame:
    """Each arriving post once: copies that land within ``remembered`` of the first are dropped.

    Spark's deduplication keeps whichever copy of a trigger comes first in a partition, so the
    earliest one is chosen before. That holds a partition of one trigger in memory; limit the
    files per trigger when catching up. Ids are forgotten once the watermark has passed them.
    """
    earliest = posts.repartition(key).mapInArrow(_first_rows(key, time), posts.schema)
    return earliest.withWatermark(time, remembered).dropDuplicatesWithinWatermark([key])


def append_to_table(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet table, exactly once; returns the started query."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def publish_each_trigger(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """After every trigger, publish the complete result of a streaming aggregation to ``sink``."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        runs.write_parquet(batch, sink)

    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete result published to ``sink``."""
    return spark.read.parquet(runs.latest(spark, sink))


def run(query) -> None:
    """Wait for a started query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
