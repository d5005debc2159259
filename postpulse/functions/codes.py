"""Fixed class codes of the sentiment labels.

The codes are fixed rather than learned from label frequencies, so a model trained on
one table scores another consistently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class code of each sentiment name; anything else is code 3.
SENTIMENT_CODES = {"Negative": 0, "Neutral": 1, "Positive": 2}
OTHER_CODE = 3
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_sentiment(label: Column | str) -> Column:
    """Negative 0, Neutral 1, Positive 2; anything else, null included, 3."""
    label = _col(label)
    expr = None
    for name, code in SENTIMENT_CODES.items():
        expr = F.when(label == name, F.lit(code)) if expr is None else expr.when(label == name, F.lit(code))
    return expr.otherwise(F.lit(OTHER_CODE)).cast("int")


def decode_sentiment(code: Column | str) -> Column:
    """0, 1 and 2 back to their names; anything else Unknown."""
    code = _col(code)
    expr = None
    for name, value in SENTIMENT_CODES.items():
        expr = F.when(code == value, F.lit(name)) if expr is None else expr.when(code == value, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN))


def is_positive(label: Column | str) -> Column:
    """1 for exactly Positive, else 0 (Neutral and null included)."""
    return F.when(_col(label) == "Positive", F.lit(1)).otherwise(F.lit(0)).cast("int")
