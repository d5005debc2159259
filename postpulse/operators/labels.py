"""Labelling operators: sentiment and content type from keyword lexicons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.codes import decode_sentiment, encode_sentiment, is_positive


def filter_labels(df: DataFrame, labels, col: str = "sentiment") -> DataFrame:
    """Rows whose label equals one of ``labels`` exactly (case-sensitive)."""
    return df.filter(F.col(col).isin(list(labels)))


def exclude_labels(df: DataFrame, labels, col: str = "content_type") -> DataFrame:
    """Rows whose label is none of ``labels``, compared ignoring case; null labels drop out."""
    lowered = [label.lower() for label in labels]
    if not lowered:
        return df.filter(F.col(col).isNotNull())
    return df.filter(~F.lower(F.col(col)).isin(lowered))


def encode_labels(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """Append the class code, the decoded name and the positive-versus-rest flag."""
    return df.withColumns({
        "code": encode_sentiment(col),
        "decoded": decode_sentiment(encode_sentiment(col)),
        "is_positive": is_positive(col),
    })
