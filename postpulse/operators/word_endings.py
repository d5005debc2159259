"""Base forms of words that a lemma table lacks, by the endings that change in the table.

From each pair of the table, such as "hating" and "hate", one learns that "ing" gives way to
"e" after "at", "t" or anything; from "hate" itself, that a word in "e" may stay. For a new word,
the longest known ending decides, provided that the result is a word, too. Irregular pairs and
changes seen only once teach nothing. The table is configuration, so the rules are few; the
words and their results stay distributed.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_ENDING = 6
LEAST_PAIRS = 2


def ending_rules(lemmas: dict[str, str]) -> list[tuple[str, int, str]]:
    """For each known ending, how many letters to cut and what to add instead."""
    changes = {}
    for form, lemma in lemmas.items():
        shared = len(os.path.commonprefix([form, lemma]))
        if 2 * shared >= len(lemma):
            changes[form] = (len(form) - shared, lemma[shared:])
    seen = Counter((form[len(form) - cut :], added) for form, (cut, added) in changes.items())
    votes: dict[str, Counter] = defaultdict(Counter)
    for form, (cut, added) in changes.items():
        if seen[form[len(form) - cut :], added] >= LEAST_PAIRS:
            for size in range(max(cut, 1), min(LONGEST_ENDING, len(form)) + 1):
                votes[form[-size:]][cut, added] += 1
    for lemma in set(lemmas.values()):
        for size in range(1, min(LONGEST_ENDING, len(lemma)) + 1):
            votes[lemma[-size:]][0, ""] += 1
    return [(ending, *max(found, key=lambda change: (found[change], change))) for ending, found in votes.items()]


def base_forms(words: DataFrame, lemmas: dict[str, str]) -> DataFrame:
    """``words`` (with a unique column ``form``) that are no form of the table, with their ``lemma``.

    A word stays as it is if no rule leads to another word of the table or of ``words``, if it
    is a base form already or if it has no letter.
    """
    spark = words.sparkSession
    table = F.broadcast(spark.createDataFrame(list(lemmas.items()), "form string, listed string"))
    bases = spark.createDataFrame([(lemma,) for lemma in set(lemmas.values())], "base string")
    rules = spark.createDataFrame(ending_rules(lemmas), "ending string, cut int, added string")
    missing = words.join(table, "form", "left_anti")
    sizes = F.sequence(F.lit(1), F.least(F.length("form"), F.lit(LONGEST_ENDING)))
    changed = (
        missing.filter(F.col("form").rlike(r"\p{L}")).join(F.broadcast(bases), F.col("form") == F.col("base"), "left_anti")
        .select("form", F.explode(sizes).alias("size")).withColumn("ending", F.expr("right(form, size)"))
        .join(F.broadcast(rules), "ending")
        .select("form", "size", F.concat(F.expr("left(form, length(form) - cut)"), "added").alias("candidate"))
        .filter("candidate != ''")
    )
    known = words.select(F.col("form").alias("candidate")).union(bases).distinct()
    chosen = changed.join(known, "candidate").groupBy("form").agg(F.max_by("candidate", "size").alias("candidate"))
    listed = table.withColumnRenamed("form", "candidate")
    chosen = chosen.join(listed, "candidate", "left").select("form", F.coalesce("listed", "candidate").alias("lemma"))
    return missing.join(chosen, "form", "left").withColumn("lemma", F.coalesce("lemma", "form"))


def held_out_share(words: DataFrame, lemmas: dict[str, str], parts: int = 5) -> float:
    """The share of listed forms that get their listed lemma from the other parts of the table."""
    forms, right = sorted(lemmas), 0
    for part in range(parts):
        held = {form: lemmas[form] for form in forms[part::parts]}
        rest = {form: lemma for form, lemma in lemmas.items() if form not in held}
        tested = words.select("form").union(words.sparkSession.createDataFrame([(f,) for f in held], "form string")).distinct()
        found = base_forms(tested, rest).filter(F.col("form").isin(list(held))).collect()
        right += sum(held[r.form] == r.lemma for r in found)
    return right / max(len(forms), 1)
