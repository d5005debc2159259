"""Topic matching: posts that mention user-supplied topics through their keywords.

The topic table is configuration typed by users. Names and keywords are trimmed and
lower-cased, blank keywords are ignored and repeated keywords count once. Each topic
is an entry of a literal array that is filtered by substring tests over the lower-cased
text, and the matching topics of a post are exploded into rows, so the match needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.lexicon import LOWERED, with_lowered

MAX_KEYWORDS = 20000


def collect_topics(topics: DataFrame, max_keywords: int = MAX_KEYWORDS) -> dict[str, tuple[str, ...]]:
    """``topic -> keywords`` after normalizing names and keywords."""
    rows = topics.select("topic", "keyword").limit(max_keywords + 1).collect()
    if len(rows) > max_keywords:
        raise ValueError(f"topic table has more than {max_keywords} keywords")
    out: dict[str, set[str]] = {}
    for r in rows:
        if r.topic is None or r.keyword is None:
            continue
        topic = r.topic.strip().lower()
        keyword = r.keyword.strip().lower()
        if keyword:
            out.setdefault(topic, set()).add(keyword)
    return {t: tuple(sorted(k)) for t, k in sorted(out.items())}


def match_topics(df: DataFrame, topics: dict[str, tuple[str, ...]], text_col: str = "text", out_col: str = "topic") -> DataFrame:
    """One row per (input row, matching topic); rows matching no topic drop out."""
    if not topics:
        return df.withColumn(out_col, F.lit(None).cast("string")).limit(0)
    table = F.array(*[
        F.struct(F.lit(topic).alias("topic"), F.array(*[F.lit(k) for k in keywords]).alias("keywords"))
        for topic, keywords in topics.items()
    ])
    lowered = F.col(LOWERED)
    matching = F.filter(table, lambda t: F.exists(t["keywords"], lambda k: lowered.contains(k)))
    return with_lowered(df, text_col).withColumn(out_col, F.explode(matching["topic"])).drop(LOWERED)
