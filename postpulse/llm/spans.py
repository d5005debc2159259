"""Columns that summarize the spans found in a text.

A span is a struct of ``kind``, ``start`` and ``end`` (code points, end exclusive), with
further fields as the finder likes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, in order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digest(spans: Column, kinds: list[str]) -> Column:
    """SHA-256, in lower-case hex, of the joined spans of ``kinds``."""
    return F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256)
