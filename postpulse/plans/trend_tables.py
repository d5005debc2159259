"""Nightly job: bring stored trend counts up to date with the posts of one day's deliveries.

The store keeps a narrow row for each post version that became current and the counts of
current posts. A refresh reads its batch and the store, never an earlier batch: it finds the
posts whose version changes, writes only those, and moves their counts. Both tables of a
refresh become visible together, so a failed one leaves nothing behind and can run again.

Command line::

    python -m postpulse.plans.trend_tables --tables DIR --landed YYYY-MM-DD --store STORE
"""

from __future__ import annotations

import argparse
import datetime
import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.lexicon import Lexicon
from postpulse.operators.enrich import enrich
from postpulse.operators.lemmatize import collect_lemmas
from postpulse.operators.trends import with_post_day
from postpulse.plans.inputs import lexicons
from postpulse.plans.workspace import new_job_dir
from postpulse.sources import runs, tables

TREND = ("day", "sentiment", "content_type")
_TREND_FIELDS = "day date, sentiment string, content_type string"
STORED_COUNTS = f"{_TREND_FIELDS}, count bigint"
#: ``was`` holds the place in the trends of the version that a row replaces, null for a new post.
STORED_POSTS = f"id bigint, ingested_at timestamp, {_TREND_FIELDS}, was struct<{_TREND_FIELDS}>"
#: Size of the bitmap of a batch's ids, in words of 64 bits.
BITMAP_WORDS = 1 << 19


def newest_versions(posts: DataFrame) -> DataFrame:
    """One row per id: the one that landed last; of several, that with the greatest date, then text."""
    newest = posts.groupBy("id").agg(F.max(F.struct("ingested_at", "date", "text")).alias("newest"))
    return newest.select("id", "newest.*")


def _read(spark: SparkSession, refreshes: list[str], table: str, schema: str) -> DataFrame:
    """The rows of ``table`` that the given refreshes wrote."""
    paths = [posixpath.join(refresh, table) for refresh in refreshes]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_trends(spark: SparkSession, store: str) -> DataFrame:
    """Current posts per day, sentiment and content type, as of the last refresh."""
    return _read(spark, runs.recorded(spark, store)[:1], "counts", STORED_COUNTS)


def _perhaps_in(stored_posts: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of all ids in ``batch``, and of few others.

    The ids of the batch are marked in a bitmap of fixed size, by hash. It goes to the stored
    rows, so that these need not be shuffled to find the few that a batch replaces.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(64 * BITMAP_WORDS))
    place, bit = F.floor(slot / 64).alias("place"), (slot % 64).cast("int").alias("bit")
    marks = batch.select(place, bit).groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    found = stored_posts.withColumns({"place": place, "bit": bit}).join(F.broadcast(marks), "place")
    return found.filter(F.getbit("marks", "bit") == 1).drop("place", "bit", "marks")


def refresh_trends(batch: DataFrame, store: str, lexicons: dict[str, Lexicon], lemmas: dict[str, str]) -> None:
    """Take the posts of ``batch`` into ``store``.

    A batch holds all posts that landed in its time. Batches may come in any order and more
    than once: a post is replaced only by a version that landed later.
    """
    spark = batch.sparkSession
    earlier = runs.recorded(spark, store)
    labelled = with_post_day(enrich(newest_versions(batch), lexicons, lemmas)).select("id", "ingested_at", *TREND)
    known = _perhaps_in(_read(spark, earlier, "posts", STORED_POSTS), batch) if earlier else _read(spark, [], "posts", STORED_POSTS)
    known = known.groupBy("id").agg(F.max(F.struct("ingested_at", F.struct(*TREND).alias("place"))).alias("known"))
    changed = (
        labelled.join(known, "id", "left")
        .filter(F.col("known").isNull() | (F.col("ingested_at") > F.col("known.ingested_at")))
        .select("id", "ingested_at", *TREND, F.col("known.place").alias("was"))
    )

    def save(run: str) -> None:
        changed.write.parquet(posixpath.join(run, "posts"))
        moved = _read(spark, [run], "posts", STORED_POSTS)
        arrived = moved.select(*TREND, F.lit(1).alias("count"))
        left = moved.filter("was is not null").select("was.*", F.lit(-1).alias("count"))
        before = _read(spark, earlier[:1], "counts", STORED_COUNTS)
        counts = before.union(arrived).union(left).groupBy(*TREND).agg(F.sum("count").alias("count"))
        counts.filter("count > 0").write.parquet(posixpath.join(run, "counts"))

    runs.write(spark, store, save, replace=True)


def landed_on(posts: DataFrame, day: datetime.date) -> DataFrame:
    """The posts that landed on a UTC day, by a range that reaches the scan."""
    start = int(datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc).timestamp())
    at = F.col("ingested_at")
    return posts.filter((at >= F.timestamp_seconds(F.lit(start))) & (at < F.timestamp_seconds(F.lit(start + 86_400))))


def run_refresh_trends(spark: SparkSession, tables_dir: str, batches: Iterable[DataFrame], store: str) -> None:
    """Take in ``batches`` one after the other, by the keyword lists and lemmas of ``tables_dir``."""
    lists, lemmas = lexicons(spark, tables_dir), collect_lemmas(tables.lemma_forms(spark, tables_dir))
    for batch in batches:
        refresh_trends(batch, store, lists, lemmas)


def deliveries(posts: DataFrame, path: str) -> list[DataFrame]:
    """The posts of each UTC day of landing, oldest first, from one pass over ``posts``.

    They are written to a folder a day below ``path``, so that no batch is searched for in the whole table.
    """
    landed = posts.withColumn("landed", F.floor(F.unix_seconds("ingested_at") / 86_400))
    landed.write.partitionBy("landed").parquet(path)
    written = posts.sparkSession.read.parquet(path)
    days = [row.landed for row in written.select("landed").distinct().orderBy("landed").collect()]
    return [posts.sparkSession.read.schema(posts.schema).parquet(posixpath.join(path, f"landed={day}")) for day in days]


def refresh_trend_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend counts after one refresh for each day on which posts landed, oldest first."""
    posts = tables.read_table(spark, tables_dir, "raw_posts").select("id", "ingested_at", "date", "text")
    store = new_job_dir(spark, "trend_tables", tables_dir)
    run_refresh_trends(spark, tables_dir, deliveries(posts, new_job_dir(spark, "deliveries", tables_dir)), store)
    return read_trends(spark, store)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postpulse.plans.trend_tables", description="Take one day's deliveries into the trends.")
    parser.add_argument("--tables", required=True)
    parser.add_argument("--landed", required=True, type=datetime.date.fromisoformat)
    parser.add_argument("--store", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("postpulse-trend-tables").getOrCreate()
    batch = landed_on(tables.read_table(spark, args.tables, "raw_posts"), args.landed)
    run_refresh_trends(spark, args.tables, [batch], args.store)


if __name__ == "__main__":
    main()
