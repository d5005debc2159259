"""Find personal data with regular expressions, checksums and context words.

Expressions propose spans, checksums confirm card numbers (Luhn) and bank accounts
(modulo 97), and words near a span raise its score. E-mail addresses, IP addresses, card
and phone numbers are always reported; the other kinds need a score of ``MIN_SCORE``.
Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import spans, texts


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backwards = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an IBAN (capital letters and digits) leaves 1 when divided by 97."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substring(turned, at, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), add) == 1


class Kind(NamedTuple):
    name: str
    pattern: str
    hint: str  # a cheap expression that every text with a match satisfies
    valid: Callable[[Column], Column]
    score: float
    context: str  # words that raise the score


#: The patterns start only where a run of their characters starts, so that a long run
#: without a match costs no more than its length.
BASE = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda v: F.lit(True),
        0.8,
        "mail|contact|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ".",
        lambda v: v.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"),
        0.5,
        "ip|host|server|address|client",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
        "",
        lambda v: passes_luhn(_digits(v)),
        0.7,
        "card|visa|credit|debit|karte|tarjeta|carte",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda v: F.length(_digits(v)).between(10, 15),
        0.6,
        "phone|tel|call|mobile|fax|whatsapp",
    ),
]
MORE = [
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
        "",
        lambda v: passes_mod_97(F.regexp_replace(v, " ", "")),
        0.7,
        "iban|bank|account|konto|cuenta|compte",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "-",
        lambda v: F.lit(True),
        0.3,
        "ssn|social security|tax id",
    ),
]
KINDS = [*BASE, *MORE]
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.2
MIN_SCORE = 0.5


# Running totals are taken in blocks of this many matches, and contexts are cut from pieces of
# this many characters, so that the time for a text grows with its length.
BLOCK = 256


def _totals(sizes: Column) -> Column:
    """The sums of the first 0, 1, 2, ... of a few numbers."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)))


def _ends(sizes: Column) -> Column:
    """The running total at each of any number of sizes; pass a stored column, which is read often."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")),
        lambda i: _totals(F.slice(sizes, i * BLOCK + 1, F.lit(BLOCK))),
    )
    before = F.slice(_totals(F.transform(blocks, lambda b: F.element_at(b, -1))), F.lit(1), F.size(blocks))
    moved = F.zip_with(blocks, before, lambda b, start: F.transform(F.slice(b, F.lit(2), F.lit(BLOCK)), lambda end: start + end))
    return F.when(F.size(sizes) > 0, F.flatten(moved)).otherwise(F.expr("cast(array() as array<int>)"))


def _cut(pieces: Column, start: Column, length: Column) -> Column:
    """Up to ``BLOCK`` characters of a text that is cut in pieces."""
    at = F.floor(start / BLOCK).cast("int")
    both = F.concat(*[F.coalesce(F.get(pieces, at + i), F.lit("")) for i in (0, 1)])
    return F.substring(both, start % BLOCK + 1, length)


def _spans(pieces: Column, kind: Kind, order: int, found: Column, ends: Column) -> Column:
    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        around = F.concat(_cut(pieces, first, s["start"] - first), F.lit(" "), _cut(pieces, s["end"], F.lit(CONTEXT_CHARS)))
        near = F.lower(around).rlike(rf"\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), s["end"].alias("end"), score.alias("score")
        )

    located = F.zip_with(found, ends, lambda v, end: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")))
    everything = F.transform(F.filter(located, lambda s: kind.valid(s["value"])), scored)
    kept = everything if order < len(BASE) else F.filter(everything, lambda s: s["score"] >= MIN_SCORE)
    none = F.expr("cast(array() as array<struct<start:int,order:int,kind:string,end:int,score:double>>)")
    return F.when(F.size(found) > 0, kept).otherwise(none)


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """``docs`` with an array of (start, order, kind, end, score) for each whole text.

    Spans are ordered by start, then kind; null texts have none. An existing ``out_col``
    is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    no_strings = F.expr("cast(array() as array<string>)")
    found, sizes, ends = ({kind: f"_{kind.name}_{part}" for kind in KINDS} for part in ("found", "sizes", "ends"))

    def match_sizes(kind: Kind) -> Column:
        """The characters from the end of the match before to the end of each match."""
        values = F.col(found[kind])
        gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(values))
        return F.when(F.size(values) > 0, F.zip_with(values, gaps, lambda v, gap: F.length(v) + F.length(gap))).otherwise(
            F.expr("cast(array() as array<int>)")
        )

    matched = docs.drop(out_col).withColumns(
        {
            found[kind]: F.when(text.contains(kind.hint), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(no_strings)
            for kind in KINDS
        }
    )
    any_found = F.greatest(*[F.size(name) for name in found.values()]) > 0
    pieces = F.when(any_found, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))).otherwise(no_strings)
    measured = matched.withColumns({"_pieces": pieces, **{sizes[kind]: match_sizes(kind) for kind in KINDS}})
    located = measured.withColumns({ends[kind]: _ends(F.col(sizes[kind])) for kind in KINDS})
    everything = F.concat(*[_spans(F.col("_pieces"), kind, i, F.col(found[kind]), F.col(ends[kind])) for i, kind in enumerate(KINDS)])
    return located.withColumn(out_col, F.array_sort(everything)).drop("_pieces", *found.values(), *sizes.values(), *ends.values())


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the spans and the spans."""
    docs = texts.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs)
    personal, base = F.col("personal_data"), [kind.name for kind in BASE]
    return found.select(
        "doc_id",
        *[spans.count(personal, name).alias(f"n_{name}") for name in base],
        spans.digest(personal, base).alias("base_sha256"),
        spans.joined(personal).alias("spans"),
        F.transform(personal, lambda s: s["score"]).alias("scores"),
    )
