"""Influence of authors in the network of mentions, as PageRank over DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import URL_PATTERN
from postpulse.plans.workspace import shared_dir

DAMPING = 0.85
# Steps between two checkpoints, after which the scores' largest relative change is checked.
STEPS = 3
TOLERANCE = 1e-5

MENTIONED_NAME = r"@([\p{L}\p{Nd}_]+)"


def mentioned_names(text: Column | str) -> Column:
    """The lower-cased names that a text mentions, each once; mentions inside URLs don't count."""
    lowered = F.lower(F.col(text) if isinstance(text, str) else text)
    return F.array_distinct(F.regexp_extract_all(F.regexp_replace(lowered, URL_PATTERN, ""), F.lit(MENTIONED_NAME), F.lit(1)))


def author_influence(posts: DataFrame, user_col: str = "user", text_col: str = "text") -> DataFrame:
    """``handle``, ``mentioned_by`` (authors that mention it) and ``influence`` of every handle.

    Each author passes influence on to the handles they mention, in equal parts; authors who
    mention nobody pass theirs on to everyone. Null users write no links. With an equal
    start for everyone, that last part and the constant one raise all scores alike, so scores
    are found without them and scaled to a sum of 1 at the end.
    """
    shared_dir(posts.sparkSession)
    author = F.lower(F.col(user_col)).alias("author")
    named = posts.select(author, F.explode_outer(mentioned_names(text_col)).alias("handle")).distinct().checkpoint()
    handles = named.select(F.col("author").alias("handle")).union(named.select("handle")).dropna().distinct()
    links = named.filter("author != handle")
    fan_out = links.groupBy("author").agg((F.lit(DAMPING) / F.count("*")).alias("part"))
    links = links.join(fan_out, "author").checkpoint()
    known = handles.join(links.groupBy("handle").agg(F.count("*").alias("mentioned_by")), "handle", "left")
    scores = known.select("handle", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"), F.lit(1.0).alias("score")).checkpoint()
    change = 1.0
    while change > TOLERANCE:
        for _ in range(STEPS):
            given = links.join(scores.select(F.col("handle").alias("author"), "score"), "author")
            received = given.groupBy("handle").agg(F.sum(F.col("part") * F.col("score")).alias("received"))
            scores = scores.join(received, "handle", "left").select(
                "handle", "mentioned_by", (1 + F.coalesce("received", F.lit(0.0))).alias("score"), F.col("score").alias("before")
            )
        scores = scores.checkpoint()
        change = scores.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0] or 0.0
    total = scores.agg(F.sum("score")).scalar()
    return scores.select("handle", "mentioned_by", (F.col("score") / total).alias("influence"))
