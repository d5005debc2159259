"""Keyword lexicons compiled into native Spark label expressions.

A lexicon is a configuration table of ``(task, label, priority, term)`` rows. For one
task, the labels are tried in priority order and the first label with any term in the
text wins; with no hit the task's default label applies. Terms match either as a
plain substring of the lower-cased text (anywhere, even inside a longer word) or as a
whole word or phrase (the characters on both sides are not letters, digits or
underscore).

The rows are read once on the driver and turned into a ``CASE WHEN`` over
``contains`` tests (substring) or one regular expression per label (whole word), so
labelling stays inside whole-stage code generation with no Python UDF and no join.
Lexicons are configuration, not data: their size is checked against ``max_terms``
before anything is collected.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fallback label of each task when no term hits.
DEFAULT_LABELS = {"sentiment": "Neutral", "content_type": "General"}

# Largest lexicon compiled into an expression.
MAX_TERMS = 5000

SUBSTRING = "substring"
WORD = "word"

# Characters that may not touch a whole-word match.
WORD_CHAR = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class LabelRule:
    label: str
    priority: int
    terms: tuple[str, ...]


@dataclass(frozen=True)
class Lexicon:
    """The labels of one task, in the order they are tried, and the fallback label."""

    task: str
    rules: tuple[LabelRule, ...]
    default: str

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(r.label for r in self.rules)

    def label(self, text: Column | str, match: str = SUBSTRING, lowered: bool = False) -> Column:
        """The label of ``text``; null text gets the default label.

        Pass ``lowered=True`` when ``text`` is already lower-cased (see ``with_lowered``).
        """
        return label_column(self, text, match, lowered)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_pattern(terms: tuple[str, ...] | list[str]) -> str:
    """Java regex that finds any of ``terms`` standing as a whole word or phrase."""
    alternatives = "|".join(r"\Q" + t.replace(r"\E", r"\E\\E\Q") + r"\E" for t in terms)
    return f"(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def is_single_word(term: str) -> bool:
    """True when every character of ``term`` is a letter, digit or underscore."""
    return bool(term) and all(ch.isalnum() or ch == "_" for ch in term)


def word_runs(lowered: Column) -> Column:
    """Maximal runs of letters, digits and underscores of a lower-cased text.

    A single-word term stands as a whole word exactly when it equals one of these runs.
    """
    return F.split(lowered, WORD_CHAR.replace("[", "[^", 1) + "+")


def contains_any(
    lowered: Column,
    terms: tuple[str, ...] | list[str],
    match: str = SUBSTRING,
    words: Column | None = None,
) -> Column:
    """True when the (already lower-cased) text holds any of ``terms``.

    Terms are tested one after the other in an array, so the expression stays small for a
    lexicon of any length. Whole-word tests of single-word terms look each of the text's
    word runs (``words``, computed once per row by the caller) up in the hashed term set;
    only terms holding other characters, such as phrases, need a regular expression.
    """
    if not terms:
        return F.lit(False)
    if match == SUBSTRING:
        return F.exists(F.array(*[F.lit(t) for t in terms]), lambda t: lowered.contains(t))
    if match != WORD:
        raise ValueError(f"match must be {SUBSTRING!r} or {WORD!r}, not {match!r}")
    single = [t for t in terms if is_single_word(t)]
    phrases = [t for t in terms if not is_single_word(t)]
    tests = []
    if single:
        words = word_runs(lowered) if words is None else words
        tests.append(F.exists(words, lambda w: w.isin(single)))
    if phrases:
        tests.append(lowered.rlike(word_pattern(phrases)))
    return functools.reduce(operator.or_, tests)


LOWERED = "_lowered"


def with_lowered(df: DataFrame, text_col: str = "text", out_col: str = LOWERED) -> DataFrame:
    """Append the lower-cased text as its own column.

    Labels test many terms against the same text; a separate projection makes Spark
    lower-case each text once instead of once per term (subexpression elimination
    stops at the short-circuit ``OR`` and ``CASE`` branches).
    """
    return df.withColumn(out_col, F.lower(F.col(text_col)))


def label_column(lexicon: Lexicon, text: Column | str, match: str = SUBSTRING, lowered: bool = False) -> Column:
    """``CASE`` over the lexicon's labels in priority order, never null."""
    rules = list(lexicon.rules)
    # Trailing labels equal to the fallback can never change the result.
    while rules and rules[-1].label == lexicon.default:
        rules.pop()
    lower_text = _col(text) if lowered else F.lower(_col(text))
    words = word_runs(lower_text) if match == WORD else None
    result = None
    for rule in rules:
        cond = contains_any(lower_text, rule.terms, match, words)
        result = F.when(cond, F.lit(rule.label)) if result is None else result.when(cond, F.lit(rule.label))
    if result is None:
        return F.lit(lexicon.default)
    return result.otherwise(F.lit(lexicon.default))


def collect_terms(terms: DataFrame, max_terms: int = MAX_TERMS) -> list[tuple]:
    """The rows of a lexicon table, after checking that it is small enough."""
    rows = (
        terms.select("term_id", "task", "label", "priority", "term")
        .limit(max_terms + 1)
        .collect()
    )
    if len(rows) > max_terms:
        raise ValueError(
            f"lexicon has more than {max_terms} terms; raise max_terms if it really is configuration"
        )
    return [tuple(r) for r in rows]


def build_lexicon(rows: list[tuple], task: str, default: str | None = None) -> Lexicon:
    """Group ``(term_id, task, label, priority, term)`` rows of one task into a ``Lexicon``."""
    by_label: dict[str, tuple[int, list[str]]] = {}
    for _term_id, row_task, label, priority, term in rows:
        if row_task != task or term is None or term == "":
            continue
        prio, terms = by_label.setdefault(label, (priority, []))
        by_label[label] = (min(prio, priority), terms)
        if term not in terms:
            terms.append(term)
    rules = tuple(
        LabelRule(label, prio, tuple(sorted(terms)))
        for label, (prio, terms) in sorted(by_label.items(), key=lambda kv: (kv[1][0], kv[0]))
    )
    return Lexicon(task=task, rules=rules, default=default or DEFAULT_LABELS.get(task, "Unknown"))


def load_lexicon(terms: DataFrame, task: str, default: str | None = None, max_terms: int = MAX_TERMS) -> Lexicon:
    """Read the lexicon of one task from a ``lexicon_terms`` table."""
    return build_lexicon(collect_terms(terms.filter(F.col("task") == task), max_terms), task, default)


def load_lexicons(terms: DataFrame, max_terms: int = MAX_TERMS) -> dict[str, Lexicon]:
    """Sentiment and content-type lexicons from one read of a ``lexicon_terms`` table."""
    rows = collect_terms(terms, max_terms)
    return {task: build_lexicon(rows, task) for task in DEFAULT_LABELS}

