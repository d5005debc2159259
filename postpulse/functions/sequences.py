"""Fixed-length integer word sequences for sequence classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token ids run from 1 to VOCABULARY - 1; 0 pads.
VOCABULARY = 10000
LENGTH = 100


def token_ids(tokens: Column | str, vocabulary: int = VOCABULARY) -> Column:
    """Map each token to an id in ``1 .. vocabulary - 1`` by hashing; equal tokens, equal ids."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(tokens, lambda t: (F.pmod(F.xxhash64(t), F.lit(vocabulary - 1)) + 1).cast("int"))


def pad_sequence(ids: Column | str, length: int = LENGTH) -> Column:
    """Keep the last ``length`` items, or append zeros up to ``length``."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    n = F.size(ids)
    return F.when(n >= length, F.slice(ids, -length, length)).otherwise(
        F.concat(ids, F.array_repeat(F.lit(0), F.lit(length) - n))
    ).cast("array<int>")
