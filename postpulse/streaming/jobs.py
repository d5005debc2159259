"""Streaming jobs with their own entry points: landing folder in, sink table out.

Each job keeps its progress in ``checkpoint``; starting it again with the same
checkpoint resumes after the last committed batch. With ``once=True`` the job
processes what has landed and stops; otherwise it keeps running.

Command line::

    python -m postpulse.streaming.jobs labels   --landing DIR --lexicon LEXICON --sink SINK --checkpoint CK
    python -m postpulse.streaming.jobs counts   --landing DIR --lexicon LEXICON --task sentiment --sink SINK --checkpoint CK
    python -m postpulse.streaming.jobs volume   --landing DIR --sink SINK --checkpoint CK
    python -m postpulse.streaming.jobs unique   --landing DIR --sink SINK --checkpoint CK
    python -m postpulse.streaming.jobs windowed --landing DIR --lexicon LEXICON --delay "1 day" --sink SINK --checkpoint CK
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from postpulse.functions.lexicon import load_lexicons
from postpulse.sources.schemas import LEXICON_TERMS
from postpulse.streaming import posts as streams


def _lexicons(spark: SparkSession, lexicon_table: str):
    return load_lexicons(spark.read.schema(LEXICON_TERMS).parquet(lexicon_table))


def label_job(spark, landing: str, lexicon_table: str, sink: str, checkpoint: str, once: bool = True):
    """Append the labels of every landed post to ``sink``, exactly once."""
    labelled = streams.label_stream(streams.read_posts(spark, landing), _lexicons(spark, lexicon_table))
    return streams.append_to_table(labelled, sink, checkpoint, available_now=once)


def unique_job(spark, landing: str, sink: str, checkpoint: str, once: bool = True, max_files_per_trigger: int | None = None):
    """Append every landed post to ``sink`` once, without the copies that land within a week."""
    source = streams.read_posts(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return streams.append_to_table(streams.unique_posts_stream(source), sink, checkpoint, available_now=once)


def counts_job(spark, landing: str, lexicon_table: str | None, task: str | None, sink: str, checkpoint: str,
               once: bool = True):
    """Publish the running posts per UTC day (and label of ``task``) to ``sink`` after each trigger."""
    lexicon = _lexicons(spark, lexicon_table)[task] if task else None
    counts = streams.daily_counts_stream(streams.read_posts(spark, landing), lexicon)
    return streams.publish_each_trigger(counts, sink, checkpoint, available_now=once)


def windowed_job(spark, landing: str, lexicon_table: str, sink: str, checkpoint: str, delay: str = "1 day",
                 task: str = "sentiment", once: bool = True, max_files_per_trigger: int | None = None):
    """Append final per-day label counts once each day closes; posts later than ``delay`` are dropped."""
    source = streams.read_posts(spark, landing, max_files_per_trigger=max_files_per_trigger)
    counts = streams.windowed_counts_stream(source, _lexicons(spark, lexicon_table)[task], delay)
    writer = counts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(sink)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postpulse.streaming.jobs", description="Run a postpulse streaming job.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("labels", "counts", "volume", "unique", "windowed"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--sink", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
        if name not in ("volume", "unique"):
            p.add_argument("--lexicon", required=True)
        if name in ("counts", "windowed"):
            p.add_argument("--task", choices=["sentiment", "content_type"], default="sentiment")
        if name == "windowed":
            p.add_argument("--delay", default="1 day")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"postpulse-stream-{args.job}").getOrCreate()
    once = not args.continuous
    if args.job == "labels":
        query = label_job(spark, args.landing, args.lexicon, args.sink, args.checkpoint, once)
    elif args.job == "counts":
        query = counts_job(spark, args.landing, args.lexicon, args.task, args.sink, args.checkpoint, once)
    elif args.job == "unique":
        query = unique_job(spark, args.landing, args.sink, args.checkpoint, once)
    elif args.job == "volume":
        query = counts_job(spark, args.landing, None, None, args.sink, args.checkpoint, once)
    else:
        query = windowed_job(spark, args.landing, args.lexicon, args.sink, args.checkpoint, args.delay, args.task, once)
    streams.run(query)


if __name__ == "__main__":
    main()
