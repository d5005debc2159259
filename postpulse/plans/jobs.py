"""Batch jobs with their own entry points, and the named queries that run them.

Each ``run_*`` function takes input and output locations and returns where its result lies.
That is the output location itself, which must not exist yet. With ``replace``, readers find
the new result in place of the earlier one, which stays in its folder: no job deletes
anything. The functions named after queries take ``(spark, tables_dir)``, run the jobs into
the session's shared job folder and return the written table as read back.

Command line::

    python -m postpulse.plans.jobs enrich   --tables DIR --out LABELLED
    python -m postpulse.plans.jobs csv      --tables DIR --csv FOLDER [FOLDER ...] --out LABELLED
    python -m postpulse.plans.jobs drop     --labelled LABELLED --out CLEANED
    python -m postpulse.plans.jobs report   --cleaned CLEANED --out REPORT
    python -m postpulse.plans.jobs polarity --tables DIR --out COUNTS_TSV
    python -m postpulse.plans.jobs lemmas   --tables DIR --out LEMMAS
    python -m postpulse.plans.jobs export   --labelled LABELLED --out CSV_FOLDER

Add ``--replace`` to publish a new result at a location that holds one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions.lexicon import LOWERED, with_lowered
from postpulse.functions.text import clean_words
from postpulse.operators.counts import pair_counts
from postpulse.operators.enrich import enrich
from postpulse.operators.lemmatize import collect_lemmas
from postpulse.operators.report import report_rows, report_tables
from postpulse.operators.terms import post_token_counts
from postpulse.operators.trends import with_post_day
from postpulse.operators.word_endings import base_forms, held_out_share
from postpulse.plans.inputs import lexicons
from postpulse.plans.reports import polarity_counts
from postpulse.plans.workspace import new_job_dir, stored
from postpulse.sources import csv, runs, tables
from postpulse.sources.schemas import CLEANED_POSTS, CSV_POSTS, IDENTITY_COLUMNS, LABELLED_POSTS


def corpus_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``form`` and ``posts`` for each distinct word of the cleaned posts."""
    return post_token_counts(
        tables.raw_posts(spark, tables_dir).select(clean_words("text").alias("words")), "words"
    ).toDF("form", "posts")


def extend_lemma_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base forms for the words of the posts that the lemma table lacks, learned from its endings."""
    lemmas = collect_lemmas(tables.lemma_forms(spark, tables_dir))
    return base_forms(corpus_words(spark, tables_dir), lemmas).select("form", "lemma", "posts")


def run_extend_lemmas(spark: SparkSession, tables_dir: str, output_path: str, replace: bool = False) -> float:
    """Write the base forms that the lemma table lacks; the share of listed forms that the rules get right.

    Each listed form is tested with rules learned without it.
    """
    runs.write(spark, output_path, extend_lemma_table(spark, tables_dir).write.parquet, replace)
    return held_out_share(corpus_words(spark, tables_dir), collect_lemmas(tables.lemma_forms(spark, tables_dir)))


def labelled_posts_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled posts of a data folder, as a lazy plan."""
    posts = tables.raw_posts(spark, tables_dir)
    lemmas = collect_lemmas(tables.lemma_forms(spark, tables_dir))
    return enrich(posts, lexicons(spark, tables_dir), lemmas)


def run_enrich_posts(spark: SparkSession, tables_dir: str, output_path: str, replace: bool = False) -> str:
    """Preprocessing job: raw posts in, labelled posts out (Parquet, written in parallel)."""
    return runs.write(spark, output_path, labelled_posts_frame(spark, tables_dir).write.parquet, replace)


def run_label_csv(spark: SparkSession, csv_paths: list[str], tables_dir: str, output_path: str, replace: bool = False) -> str:
    """Preprocessing job for headered CSV folders, whose columns may differ.

    The keyword lists and lemmas are read from ``tables_dir``.
    """
    posts = csv.read_csv_sources(spark, [runs.current(spark, path) for path in csv_paths], CSV_POSTS)
    labelled = enrich(posts, lexicons(spark, tables_dir), collect_lemmas(tables.lemma_forms(spark, tables_dir)))
    return runs.write(spark, output_path, labelled.write.parquet, replace)


def read_posts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The posts that a job wrote last at ``path``."""
    return spark.read.schema(schema).parquet(runs.current(spark, path))


def run_drop_identity_columns(
    spark: SparkSession, labelled_path: str, output_path: str, columns=IDENTITY_COLUMNS, replace: bool = False
) -> str:
    """Second job: the labelled table without identifying columns (absent names are ignored)."""
    cleaned = read_posts(spark, labelled_path, LABELLED_POSTS).drop(*columns)
    return runs.write(spark, output_path, cleaned.write.parquet, replace)


def run_trend_report(
    spark: SparkSession, cleaned_path: str, output_path: str | None = None, replace: bool = False
) -> dict[str, DataFrame]:
    """Trend report job: every report table from one pass over the cleaned posts.

    Returns the tables by name; with ``output_path`` also writes them as one tagged table.
    """
    cleaned = read_posts(spark, cleaned_path, CLEANED_POSTS)
    report = report_tables(with_post_day(cleaned.select("date", "sentiment", "content_type")))
    if output_path:
        runs.write(spark, output_path, report_rows(report).write.parquet, replace)
    return report


def run_polarity_counts(spark: SparkSession, tables_dir: str, output_path: str, replace: bool = False) -> str:
    """Counts per polarity code as a tab-separated ``code<TAB>count`` file (three rows)."""
    counts = polarity_counts(spark, tables_dir).orderBy("target").coalesce(1)
    return runs.write(spark, output_path, counts.write.option("sep", "\t").option("header", "false").csv, replace)


def run_export_labelled_csv(spark: SparkSession, labelled_path: str, output_path: str, replace: bool = False) -> str:
    """Write the labelled table as a folder of headered CSV files that read back losslessly."""
    labelled = read_posts(spark, labelled_path, LABELLED_POSTS)
    return runs.write(spark, output_path, lambda path: csv.write_csv(labelled, path), replace)


def cleaned_posts_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled posts without identifying columns, as a lazy plan."""
    return labelled_posts_frame(spark, tables_dir).drop(*IDENTITY_COLUMNS)


def enrich_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table written by the preprocessing job."""
    path = run_enrich_posts(spark, tables_dir, new_job_dir(spark, "labelled_posts", tables_dir))
    return spark.read.schema(LABELLED_POSTS).parquet(path)


def drop_identity_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table; labelling and column dropping share one pass and one written copy."""
    return stored(cleaned_posts_frame(spark, tables_dir), "cleaned_posts", tables_dir)


def export_labelled_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table written as CSV and read back with its schema."""
    path = new_job_dir(spark, "labelled_csv", tables_dir)
    csv.write_csv(labelled_posts_frame(spark, tables_dir), path)
    return csv.read_csv(spark, path, LABELLED_POSTS)


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report table, tagged by report, computed from the cleaned posts."""
    posts = cleaned_posts_frame(spark, tables_dir).select("date", "sentiment", "content_type")
    return report_rows(report_tables(with_post_day(posts)))


def lemma_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (task, label of raw text, label of enriched text)."""
    lex = lexicons(spark, tables_dir)
    labelled = with_lowered(labelled_posts_frame(spark, tables_dir), "text")
    pairs = labelled.groupBy(
        lex["sentiment"].label(LOWERED, lowered=True).alias("raw_sentiment"),
        F.col("sentiment"),
        lex["content_type"].label(LOWERED, lowered=True).alias("raw_content_type"),
        F.col("content_type"),
    ).agg(F.count(F.lit(1)).alias("count"))
    tasks = {task: (f"raw_{task}", task) for task in ("sentiment", "content_type")}
    return pair_counts(pairs, tasks, ("raw_label", "enriched_label"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postpulse.plans.jobs", description="Run a postpulse batch job.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, inputs in (
        ("enrich", ["--tables"]), ("csv", ["--tables"]), ("drop", ["--labelled"]), ("report", ["--cleaned"]),
        ("polarity", ["--tables"]), ("export", ["--labelled"]), ("lemmas", ["--tables"]),
    ):
        p = sub.add_parser(name)
        for flag in inputs:
            p.add_argument(flag, required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--replace", action="store_true")
    sub.choices["csv"].add_argument("--csv", required=True, nargs="+")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"postpulse-{args.job}").getOrCreate()
    if args.job == "enrich":
        run_enrich_posts(spark, args.tables, args.out, replace=args.replace)
    elif args.job == "csv":
        run_label_csv(spark, args.csv, args.tables, args.out, replace=args.replace)
    elif args.job == "drop":
        run_drop_identity_columns(spark, args.labelled, args.out, replace=args.replace)
    elif args.job == "report":
        run_trend_report(spark, args.cleaned, args.out, replace=args.replace)
    elif args.job == "polarity":
        run_polarity_counts(spark, args.tables, args.out, replace=args.replace)
    elif args.job == "lemmas":
        print(f"right on held-out forms: {run_extend_lemmas(spark, args.tables, args.out, replace=args.replace):.1%}")
    elif args.job == "export":
        run_export_labelled_csv(spark, args.labelled, args.out, replace=args.replace)


if __name__ == "__main__":
    main()
