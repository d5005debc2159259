"""Parsing of post date text such as ``Mon Apr 06 22:19:45 PDT 2009``.

The text is fixed width (28 characters), so one regular expression validates it and
fixed-position substrings pull out the fields. The zone name decides the offset
(PST -08:00, PDT -07:00) whatever the season, which matches how the corpus was
written. ``try_make_timestamp`` rejects impossible days such as 30 February, and
the UTC day is taken from epoch seconds, so nothing depends on the session time
zone and nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order; their 1-based position is the month.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Zone names the corpus uses and their fixed UTC offsets.
ZONE_OFFSETS = {"PST": "-08:00", "PDT": "-07:00"}

POST_DATE_PATTERN = (
    r"^\p{L}{3} (" + "|".join(MONTHS) + r") [0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] ("
    + "|".join(ZONE_OFFSETS) + r") [0-9]{4}\z"
)

SECONDS_PER_DAY = 86400


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_post_instant(text: Column | str) -> Column:
    """UTC instant described by a post date, or null when it is malformed."""
    text = F.col(text) if isinstance(text, str) else text
    valid = text.rlike(POST_DATE_PATTERN)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 5, 3)).cast("int")
    zone = F.substring(text, 21, 3)
    offset = F.when(zone == "PST", F.lit(ZONE_OFFSETS["PST"])).otherwise(F.lit(ZONE_OFFSETS["PDT"]))
    instant = F.try_make_timestamp(
        years=_field(text, 25, 4),
        months=month,
        days=_field(text, 9, 2),
        hours=_field(text, 12, 2),
        mins=_field(text, 15, 2),
        secs=_field(text, 18, 2),
        timezone=offset,
    )
    return F.when(valid, instant)


def utc_day(instant: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int"))


def parse_post_day(text: Column | str) -> Column:
    """UTC calendar day of a post date text, or null when it is malformed."""
    return utc_day(parse_post_instant(text))
