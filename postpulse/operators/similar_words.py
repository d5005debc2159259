"""Words that stand in the same surroundings as given keywords.

A surrounding is a word at a certain distance, such as "drink" one place before. A word's
similarity to a group of keywords is the chance to meet one of them by this walk: take one of
the word's surroundings at random, then another word that stands in that surrounding. It is 1
if the word shares all its surroundings with the keywords alone, and the words need never
occur together. Everything is counted with partial aggregation; no vectors are trained, and
no vocabulary is held on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.components import written

# Places before and after a word that belong to its surroundings.
DISTANCE = 2
# Occurrences added to each surrounding, so that those seen only once or twice prove little.
DOUBT = 1.0
# Rarer words are not suggested.
LEAST_OCCURRENCES = 5


def neighbour_counts(texts: DataFrame, words_col: str, distance: int = DISTANCE) -> DataFrame:
    """``word``, ``place``, ``neighbour`` and how often, ``n``, for all words up to ``distance`` places apart.

    Words are counted with those behind them only; the same counts tell what stands before a word.
    """
    words, places = F.col(words_col), range(1, distance + 1)
    behind = [F.slice(words, F.lit(place + 1), F.size(words)) for place in places]
    rows = texts.select(F.inline(F.arrays_zip(words, *behind))).toDF("word", *map(str, places))
    entries = F.array(*[F.struct(F.lit(place).alias("place"), F.col(str(place)).alias("neighbour")) for place in places])
    counts = written(
        rows.select("word", F.inline(entries)).filter("neighbour is not null").groupBy("word", "place", "neighbour").agg(F.count("*").alias("n"))
    )
    return counts.union(counts.select("neighbour", -F.col("place"), "word", "n"))


def similar_words(texts: DataFrame, words_col: str, keywords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most similar to the keywords of each group: ``group``, ``rank``, ``word``, ``similarity``.

    ``keywords`` has the columns ``group`` and ``word`` and is configuration of a checked size.
    Groups of which no keyword occurs in the texts get nothing; the others never get their own
    keywords. Words without any common surrounding have similarity 0 and fill up the list, the
    most frequent first.
    """
    # Both are read several times below, and far smaller than the texts.
    counts = written(texts.select(F.explode(words_col).alias("word")).groupBy("word").agg(F.count("*").alias("occurrences")))
    pairs = neighbour_counts(texts, words_col)
    surrounding = ["place", "neighbour"]
    # How often each surrounding holds any word, and a keyword of each group.
    every = pairs.groupBy(*surrounding).agg(F.sum("n").alias("all"))
    hits = pairs.join(F.broadcast(keywords), "word").groupBy(*surrounding, "group").agg(F.sum("n").alias("hits"))
    met = F.col("n") * F.col("hits") / (F.col("all") - F.col("n") + DOUBT)
    walked = pairs.join(hits.join(every, surrounding), surrounding).groupBy("group", "word").agg(F.sum(met).alias("met"))
    sizes = pairs.groupBy("word").agg(F.sum("n").alias("size"))
    scored = walked.join(sizes, "word").select("group", "word", (F.col("met") / F.col("size")).alias("similarity"))

    known = keywords.join(counts, "word").groupBy("group").count().collect()
    longest = max((row["count"] for row in known), default=0)
    groups = F.array(*[F.lit(row["group"]) for row in known]).cast("array<string>")
    frequent = counts.orderBy(F.col("occurrences").desc(), "word").limit(k + longest)
    filler = frequent.select(F.explode(groups).alias("group"), "word", F.lit(0.0).alias("similarity"))
    candidates = scored.union(filler).groupBy("group", "word").agg(F.max("similarity").alias("similarity"))
    candidates = candidates.join(F.broadcast(keywords), ["group", "word"], "left_anti").join(counts, "word")
    order = Window.partitionBy("group").orderBy(F.col("similarity").desc(), F.col("occurrences").desc(), "word")
    return (
        candidates.filter(F.col("occurrences") >= LEAST_OCCURRENCES)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("group", "rank", "word", "similarity")
    )
