"""Table-driven lemmatizing: each word is replaced by its base form from a lemma table.

The lemma table is configuration. It is read once, checked against ``max_forms`` and
compiled into a literal hash table: an array of small maps, indexed by the CRC-32 of the
form. The replacement runs per row inside Spark with no join and no shuffle, and a lookup
takes the same time in a table of any size.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import is_blank, split_words

MAX_FORMS = 200000


def collect_lemmas(lemma_forms: DataFrame, max_forms: int = MAX_FORMS) -> dict[str, str]:
    """``form -> lemma`` from a lemma table, after checking its size."""
    rows = lemma_forms.select("form", "lemma").limit(max_forms + 1).collect()
    if len(rows) > max_forms:
        raise ValueError(f"lemma table has more than {max_forms} forms")
    return {r.form: r.lemma for r in rows if r.form is not None and r.lemma is not None}


def lemmatize_words(words: Column, lemmas: dict[str, str]) -> Column:
    """Replace each listed form in a word array by its lemma, keeping order and length."""
    if not lemmas:
        return words
    slots: list[dict[str, str]] = [{} for _ in lemmas]
    for form, lemma in lemmas.items():
        slots[zlib.crc32(form.encode()) % len(slots)][form] = lemma
    table = F.from_json(F.lit(json.dumps(slots)), "array<map<string,string>>")
    slot = lambda word: F.get(table, (F.crc32(word) % len(slots)).cast("int"))
    return F.transform(words, lambda word: F.coalesce(slot(word)[word], word))


def lemmatize_text(text: Column | str, lemmas: dict[str, str]) -> Column:
    """Lemmatized text: words split at white space, replaced, joined by single spaces.

    Null, empty or white-space-only text gives null.
    """
    return F.when(~is_blank(text), F.array_join(lemmatize_words(split_words(text), lemmas), " "))


def lemmatize_clean_text(text: Column | str, lemmas: dict[str, str]) -> Column:
    """``lemmatize_text`` for a result of ``clean_text``, in less time: single spaces are its only white space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text != "", F.array_join(lemmatize_words(F.split(text, " "), lemmas), " "))
