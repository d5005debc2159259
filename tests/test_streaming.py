"""Streaming jobs equal their batch counterparts, including across a stop and restart."""

from __future__ import annotations

import datetime
import itertools
import os
import tempfile
from collections import defaultdict

from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from postpulse.plans import reports
from postpulse.plans import streams as streams_plans
from postpulse.plans.inputs import labelled_posts, lexicons
from postpulse.sources import tables
from postpulse.streaming import jobs
from postpulse.streaming import posts as streams


def stage(spark, tables_dir: str, landing: str, parts: int, first: int, last: int) -> None:
    """Write raw posts into ``landing`` as arrival-ordered files ``first .. last - 1`` of ``parts``."""
    posts = tables.raw_posts(spark, tables_dir)
    ranked = posts.withColumn("_slot", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at")))
    for i in range(first, last):
        ranked.filter(F.col("_slot") == i + 1).drop("_slot").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(landing, f"arrival={i:03d}")
        )


def test_label_stream_survives_restart(spark):
    tables_dir = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-labels-")
    landing, sink, checkpoint = (os.path.join(work, x) for x in ("landing", "sink", "checkpoint"))
    lex = lexicons(spark, tables_dir)
    stage(spark, tables_dir, landing, 4, 0, 2)
    source = streams.read_posts(spark, landing, max_files_per_trigger=1)
    streams.run(streams.append_to_table(streams.label_stream(source, lex), sink, checkpoint))
    first = spark.read.parquet(sink).count()
    stage(spark, tables_dir, landing, 4, 2, 4)
    source = streams.read_posts(spark, landing, max_files_per_trigger=1)
    streams.run(streams.append_to_table(streams.label_stream(source, lex), sink, checkpoint))
    got = spark.read.parquet(sink)
    batch = labelled_posts(spark, tables_dir, ("sentiment", "content_type")).select(
        "id", "ingested_at", "day", "sentiment", "content_type"
    )
    assert 0 < first < got.count()
    assert rows_of(got.select(*batch.columns).collect()) == rows_of(batch.collect())


def test_count_stream_survives_restart(spark):
    tables_dir = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-counts-")
    landing, sink, checkpoint = (os.path.join(work, x) for x in ("landing", "sink", "checkpoint"))
    lexicon = lexicons(spark, tables_dir)["sentiment"]
    for first, last in ((0, 3), (3, 5)):
        stage(spark, tables_dir, landing, 5, first, last)
        counts = streams.daily_counts_stream(streams.read_posts(spark, landing, max_files_per_trigger=2), lexicon)
        streams.run(streams.publish_each_trigger(counts, sink, checkpoint))
    got = streams.read_counts(spark, sink).select("day", "sentiment", "count")
    want = reports.daily_sentiment_counts(spark, tables_dir)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_watermark_drops_only_late_rows(spark):
    import datetime
    import time

    from postpulse.sources.schemas import RAW_POSTS

    work = tempfile.mkdtemp(prefix="stream-late-")
    landing, sink, checkpoint = (os.path.join(work, x) for x in ("landing", "sink", "checkpoint"))
    lexicon = lexicons(spark, data_dir("sf0.001"))["sentiment"]
    t = datetime.datetime
    batches = [
        [(4, 1, "Mon Apr 01 10:00:00 PDT 2024", "f", "u", "love", t(2024, 4, 1, 18))],
        [(4, 2, "Thu Apr 04 10:00:00 PDT 2024", "f", "u", "love", t(2024, 4, 4, 18))],
        [(4, 5, "Thu Apr 04 12:00:00 PDT 2024", "f", "u", "love", t(2024, 4, 4, 20))],
        # Made-up late arrival: posted on 1 April, landing after the 4 April post.
        [(0, 3, "Mon Apr 01 11:00:00 PDT 2024", "f", "u", "sad", t(2024, 4, 5, 1))],
        [(4, 4, "Mon Apr 08 10:00:00 PDT 2024", "f", "u", "love", t(2024, 4, 8, 18))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_POSTS).coalesce(1).write.parquet(os.path.join(landing, f"arrival={i}"))
        time.sleep(1.1)
    source = streams.read_posts(spark, landing, max_files_per_trigger=1)
    query = streams.windowed_counts_stream(source, lexicon, "1 day").writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    ).outputMode("append").trigger(availableNow=True).start(sink)
    streams.run(query)
    got = {(r.day, r.sentiment, r["count"]) for r in spark.read.parquet(sink).collect()}
    assert (datetime.date(2024, 4, 1), "Positive", 1) in got
    assert (datetime.date(2024, 4, 4), "Positive", 2) in got
    assert all(s != "Negative" for _, s, _ in got)


def test_named_stream_reads_a_folder_table(spark, scratch_dir):
    from postpulse.plans import streams as named

    folder = os.path.join(scratch_dir, "folder_tables")
    for name in ("raw_posts", "lexicon_terms"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.mode(
            "overwrite"
        ).parquet(os.path.join(folder, f"{name}.parquet"))
    got = named.stream_daily_volume(spark, folder)
    want = reports.daily_volume(spark, data_dir("sf0.001")).filter(F.col("day").isNotNull())
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_named_streams_rerun_from_checkpoint(spark):
    from postpulse.plans import streams as named

    tables_dir = data_dir("sf0.001")
    first = rows_of(named.stream_sentiment_counts(spark, tables_dir).collect())
    again = rows_of(named.stream_sentiment_counts(spark, tables_dir).collect())
    assert first == again == rows_of(reports.daily_sentiment_counts(spark, tables_dir).collect())
    labelled = named.stream_label_posts(spark, tables_dir).count()
    assert named.stream_label_posts(spark, tables_dir).count() == labelled == tables.raw_posts(spark, tables_dir).count()


def test_streaming_job_entry_points(spark):
    from postpulse.streaming import jobs as stream_jobs

    tables_dir = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-jobs-")
    landing = os.path.join(work, "landing")
    stage(spark, tables_dir, landing, 3, 0, 3)
    lexicon = os.path.join(tables_dir, "lexicon_terms.parquet")
    streams.run(stream_jobs.counts_job(
        spark, landing + "/*", lexicon, "content_type", os.path.join(work, "counts"), os.path.join(work, "ck1")
    ))
    got = streams.read_counts(spark, os.path.join(work, "counts")).select("day", "content_type", "count")
    assert rows_of(got.collect()) == rows_of(reports.daily_content_type_counts(spark, tables_dir).collect())
    streams.run(stream_jobs.counts_job(
        spark, landing + "/*", None, None, os.path.join(work, "volume"), os.path.join(work, "ck2")
    ))
    volume = streams.read_counts(spark, os.path.join(work, "volume"))
    want = reports.daily_volume(spark, tables_dir).filter(F.col("day").isNotNull())
    assert rows_of(volume.collect()) == rows_of(want.collect())


def test_unique_posts_across_restarts(spark):
    tables_dir = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-unique-")
    landing, sink, checkpoint = (os.path.join(work, x) for x in ("landing", "sink", "checkpoint"))
    for first, last in ((0, 3), (3, 6)):
        stage(spark, tables_dir, landing, 6, first, last)
        streams.run(jobs.unique_job(spark, landing, sink, checkpoint, max_files_per_trigger=1))
    posts = tables.raw_posts(spark, tables_dir)
    rows, kept = posts.collect(), spark.read.schema(posts.schema).parquet(sink).collect()
    assert {r.id for r in kept} == {r.id for r in rows} and set(map(tuple, kept)) <= set(map(tuple, rows))
    times = defaultdict(list)
    for r in sorted(kept, key=lambda r: r.ingested_at):
        times[r.id].append(r.ingested_at)
    first = {}
    for r in rows:
        first[r.id] = min(first.get(r.id, r.ingested_at), r.ingested_at)
    assert len(rows) > len(kept) and all(t[0] == first[i] for i, t in times.items())
    assert all(b - a > datetime.timedelta(days=7) for t in times.values() for a, b in itertools.pairwise(t))


def test_unique_posts_of_one_trigger(spark):
    kept = streams_plans.stream_unique_posts(spark, data_dir("sf0.001"))
    again = streams_plans.stream_unique_posts(spark, data_dir("sf0.001"))
    ids = tables.raw_posts(spark, data_dir("sf0.001")).select("id").distinct().count()
    assert kept.count() == again.count() == ids
