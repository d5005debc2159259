"""Shared inputs of the named queries: the posts of a data folder, labelled and dated.

Every helper returns a lazy ``DataFrame``; nothing runs until the caller asks for rows.
The lexicon table is read once per call to build the label expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.lexicon import LOWERED, Lexicon, load_lexicons, with_lowered
from postpulse.operators.trends import with_post_day
from postpulse.sources import tables


def lexicons(spark: SparkSession, tables_dir: str) -> dict[str, Lexicon]:
    """The sentiment and content-type lexicons of a data folder."""
    return load_lexicons(tables.lexicon_terms(spark, tables_dir))


def labelled_posts(
    spark: SparkSession,
    tables_dir: str,
    tasks: tuple[str, ...] = ("sentiment",),
    text_col: str = "text",
    match: str = "substring",
    with_day: bool = True,
) -> DataFrame:
    """``raw_posts`` with the requested labels of its raw text and, optionally, its UTC day."""
    posts = tables.raw_posts(spark, tables_dir)
    if tasks:
        lex = lexicons(spark, tables_dir)
        posts = with_lowered(posts, text_col)
        posts = posts.withColumns({task: lex[task].label(LOWERED, match, lowered=True) for task in tasks}).drop(LOWERED)
    if with_day:
        posts = with_post_day(posts)
    return posts


def dated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``raw_posts`` with its UTC day."""
    return with_post_day(tables.raw_posts(spark, tables_dir))
