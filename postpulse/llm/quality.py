"""Learn quality rules from labelled texts and apply them as Spark expressions.

Each text is described by counts. Sequential covering turns the counts of labelled texts
into an ordered decision list: a rule grows by the threshold condition that best separates
poor from good texts, is pruned on texts that it has not seen, and takes away what it
covers before the next rule is grown. The list reads as nested ``CASE WHEN`` branches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper", "n_marks",
]
#: What the rules may test: a count, or one count over another.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "capitals": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}
# Labelled texts that the rules are learned from at most, the ones with the smallest hashes.
TRAINING_ROWS = 20_000
WINDOW = 8


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


_SYMBOL, _UPPER, _MARK = _flags(b"#*$%&|<>"), _flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags(b"!?")


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """Words that lie in a run of ``size`` words which occurs twice or more."""
    runs = texts.windows(words, size)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    if not len(starts):
        return 0
    change = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique(starts)
    change[starts] += 1
    change[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def describe(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; all zero for none."""
    if not text:
        return (0,) * len(COUNTS)
    codes = np.frombuffer(text, np.uint8)
    words = texts.word_hashes(text, fold=False)
    chars = np.count_nonzero((codes & 0xC0 != 0x80) & ~texts._SPACE[codes])
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen = np.bincount(codes, minlength=256)
    return (
        len(words), chars, int(seen[_SYMBOL].sum()), len(lines) - len(set(lines)), repeated_words(words), len(lines),
        len(np.unique(words)), int(seen[_UPPER].sum()), int(seen[_MARK].sum()),
    )


def count_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``COUNTS`` of each whole text; existing columns of these names are replaced."""
    schema = ", ".join(f"{name} long" for name in COUNTS)
    run = texts.per_text(lambda: describe, schema, pa.struct([(name, pa.int64()) for name in COUNTS]))
    return texts.append(docs, run(F.col(text_col)), COUNTS)


class Condition(NamedTuple):
    feature: str
    above: bool  # the value is over the threshold, else at most the threshold
    threshold: float


def feature(name: str) -> Column:
    count, per = FEATURES[name]
    return F.col(count) / F.greatest(F.col(per), F.lit(1)) if per else F.col(count).cast("double")


def _holds(rule: list[Condition], values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for c in rule:
        rows = rows[(values[c.feature][rows] > c.threshold) == c.above]
    return rows


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, rows: np.ndarray) -> list[Condition]:
    """Add the condition with the largest information gain until only poor texts are covered."""
    rule: list[Condition] = []
    while 0 < poor[rows].sum() < len(rows):
        before = np.log2(poor[rows].mean())
        best, gain = None, 1e-9
        for name, column in values.items():
            order = np.argsort(column[rows], kind="stable")
            value, hits = column[rows][order], np.cumsum(poor[rows][order])
            cuts = np.flatnonzero(value[1:] > value[:-1])
            for above in (False, True):
                p = hits[-1] - hits[cuts] if above else hits[cuts]
                n = len(rows) - cuts - 1 if above else cuts + 1
                gains = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
                if len(gains) and gains.max() > gain:
                    at = int(gains.argmax())
                    middle = float(value[cuts[at]] + value[cuts[at] + 1]) / 2
                    best, gain = Condition(name, above, middle), gains[at]
        if best is None:
            break
        rule.append(best)
        rows = _holds([best], values, rows)
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.95) -> list[list[Condition]]:
    """The rules that find poor texts, in the order in which they were learned.

    Two of three texts grow a rule and the third prunes it. Learning ends when the pruned
    rule is right for less than ``precision`` of the texts that it covers.
    """
    left, rules = np.arange(len(poor)), []
    while poor[left].any():
        prune = left[2::3]
        rule = _grow(values, poor, np.setdiff1d(left, prune))
        worth = []
        for length in range(1, len(rule) + 1):
            covered = poor[_holds(rule[:length], values, prune)]
            worth.append((2 * covered.sum() - len(covered)) / max(len(covered), 1))
        if not worth or max(worth) <= 0:
            break
        rule = rule[: int(np.argmax(worth)) + 1]
        covered = _holds(rule, values, left)
        if poor[covered].mean() < precision:
            break
        rules.append(rule)
        left = np.setdiff1d(left, covered)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """False where a rule finds a poor text, else true."""
    branches = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            value = feature(c.feature)
            test &= value > c.threshold if c.above else value <= c.threshold
        branches = branches.when(test, F.lit(False))
    return branches.otherwise(F.lit(True))


def fit_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS
) -> list[list[Condition]]:
    """Learn rules from ``docs`` and ``labels`` (``id_col``, ``quality`` 1 or 0).

    At most ``max_rows`` labels are used. Null ids and labels are left out; without poor or
    without good texts there is no rule.
    """
    chosen = (
        labels.select(F.col(id_col), "quality").dropna().orderBy(F.xxhash64(id_col), "quality").limit(max_rows)
    )
    counted = count_texts(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
    rows = counted.select(F.xxhash64(id_col).alias("place"), "quality", *[feature(f).alias(f) for f in FEATURES]).toPandas()
    rows = rows.sort_values(["place", *FEATURES], kind="stable")
    poor = (rows["quality"] == 0).to_numpy()
    if not 0 < poor.sum() < len(poor):
        return []
    return learn_rules({name: rows[name].to_numpy() for name in FEATURES}, poor)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the base rules and whether it is kept.

    A document fails with fewer than 20 words or with over 30 % of its words in repeated
    runs; the learned rules judge the others.
    """
    docs = texts.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = fit_rules(docs, texts.read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return count_texts(docs).select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept")
    )
