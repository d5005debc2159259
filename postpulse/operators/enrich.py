"""Enrichment of raw posts: cleaned text, lemmas, sentiment and content type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postpulse.functions.lexicon import LOWERED, SUBSTRING, Lexicon, with_lowered
from postpulse.functions.text import clean_text
from postpulse.operators.lemmatize import lemmatize_clean_text


def enrich(
    posts: DataFrame,
    lexicons: dict[str, Lexicon],
    lemmas: dict[str, str],
    text_col: str = "text",
    match: str = SUBSTRING,
) -> DataFrame:
    """Append ``filtered_text``, ``lemmatized_text``, ``sentiment`` and ``content_type``.

    Every row and input column is kept. Labels are taken from the lemmatized text, so a
    post whose text cleans to nothing is Neutral and General.
    """
    df = posts.withColumn("filtered_text", clean_text(text_col))
    df = df.withColumn("lemmatized_text", lemmatize_clean_text("filtered_text", lemmas))
    df = with_lowered(df, "lemmatized_text")
    return df.withColumns({
        "sentiment": lexicons["sentiment"].label(LOWERED, match, lowered=True),
        "content_type": lexicons["content_type"].label(LOWERED, match, lowered=True),
    }).drop(LOWERED)
