"""Identify languages with error-correcting output codes.

Each language has a codeword of bits. For each bit a binary classifier over hashed n-grams
tells the languages with a 1 from those with a 0. A text gets the language whose codeword
lies nearest to the classifiers' margins, where a classifier counts for a language as much
as it was right about it on labelled texts that it was not fitted on. A text is ambiguous if
its language leads the next one by much less per n-gram than on such labelled texts: it then
mixes languages, or is in one that was not learned.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts

UNDETERMINED = "und"
BUCKETS = 1 << 14
# Labelled texts of a language that the classifiers are fitted on, on average, at most.
TEXTS_PER_LANGUAGE = 4_000
# Tasks that count n-grams of the labelled texts; each returns one vector per language and fold.
COUNTING_TASKS = 8
# The n-grams at one place depend on each other; their log-odds count by this factor.
DAMPING = 0.2
# A text's lead over the usual one. Where a quarter of a text is in the next language, half is left.
AMBIGUOUS_BELOW = 0.5
PIECE_CHARS = 1 << 20

_SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hash bucket has an n-gram of two to four bytes, letters only."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(text), PIECE_CHARS):
        spaced = b" " + b" ".join(text[at : at + PIECE_CHARS].lower().encode().translate(_SPACED).split()) + b" "
        gram = np.frombuffer(spaced, np.uint8).astype(np.uint32)
        codes = gram
        for size in (2, 3, 4):
            codes = (codes[:-1] << np.uint32(8)) | gram[size - 1 :]
            hashed = (codes + np.uint32(size)) * np.uint32(2654435761)
            counts += np.bincount(hashed >> np.uint32(18), minlength=BUCKETS)
    return counts


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language; rows differ in about half of the bits.

    Up to five languages get every split into two groups, more a random code, the one of
    100 whose nearest rows are farthest apart.
    """
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << max(languages - 1, 0)))
        return 1 - 2 * ((splits[None, :] >> np.arange(languages)[:, None]) & 1)
    bits, random = math.ceil(10 * math.log2(languages)), np.random.default_rng(5)
    best, apart = np.empty(0), -1
    for _ in range(100):
        code = random.choice([-1, 1], (languages, bits))
        code = code[:, np.abs(code.sum(0)) < languages]
        distances = (code.shape[1] - code @ code.T) / 2 + np.eye(languages) * bits
        if distances.min() > apart:
            best, apart = code, distances.min()
    return best


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits, log-odds of a bit's 1 against its 0
    trust: np.ndarray  # languages x bits, summing to 1 for each language
    usual_lead: np.ndarray  # by language, per n-gram, on texts not fitted on; 0 if there were none


def _weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Log-odds per bucket and bit; every language counts alike within its group."""
    smooth = counts + 0.5
    shares = smooth / smooth.sum(1, keepdims=True)
    groups = [(code == side).astype(float) for side in (1, -1)]
    means = [shares.T @ (g / np.maximum(g.sum(0), 1)) for g in groups]
    return np.where(groups[0].any(0) & groups[1].any(0), np.log(np.maximum(means[0], 1e-12) / np.maximum(means[1], 1e-12)), 0)


def _margins(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return counts @ weights * DAMPING


def _losses(margins: np.ndarray, code: np.ndarray, trust: np.ndarray) -> np.ndarray:
    return (trust * np.logaddexp(0, -code * margins)).sum(1) * code.shape[1]


def decode(counts: np.ndarray, model: Model) -> tuple[str, float]:
    """The language with the smallest weighted loss and its share, 1 at most, of the usual lead over the next."""
    losses = _losses(_margins(counts, model.weights), model.code, model.trust)
    best = int(losses.argmin())
    usual = model.usual_lead[best] * counts.sum()
    lead = np.delete(losses, best).min(initial=np.inf) - losses[best]
    return model.languages[best], float(min(lead / usual, 1)) if usual > 0 else 1.0


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for lang, fold, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            key = (lang, fold)
            sums[key] = sums.get(key, 0) + ngram_counts(text)
    for (lang, fold), counts in sums.items():
        packed = zlib.compress(counts.tobytes(), 1)
        yield pa.RecordBatch.from_pydict({"lang": [lang], "fold": pa.array([fold], pa.int32()), "counts": [packed]})


def is_drawn(text: Column, size: Column, wanted: int) -> Column:
    """Whether a text is among the about ``wanted`` ones drawn from ``size``, by its hash."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 30)) < F.lit(float(wanted << 30)) / size


def fit_languages(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = TEXTS_PER_LANGUAGE
) -> Model:
    """Fit the classifiers on labelled texts.

    Of each language about ``per_language`` texts are drawn by the hash of the text. Rows
    without a label or a letter are left out. The labels are taken to be a closed set, of
    some hundred values at most. Without labelled texts every text is undetermined.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = labelled.join(F.broadcast(sizes), "lang").filter(is_drawn(F.col("text"), F.col("size"), per_language))
    folds = drawn.select("lang", F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(4)).cast("int").alias("fold"), "text")
    counted = folds.repartition(COUNTING_TASKS, "text").mapInArrow(_count_languages, "lang string, fold int, counts binary")
    sums: dict[tuple[str, int], np.ndarray] = {}
    for row in counted.toLocalIterator():
        key = (row.lang, row.fold)
        sums[key] = sums.get(key, 0) + np.frombuffer(zlib.decompress(row.counts), np.int64)
    languages = sorted({lang for lang, _ in sums})
    code = codewords(len(languages))
    zero = np.zeros(BUCKETS, dtype=np.int64)
    parts = np.array([[sums.get((lang, fold), zero) for fold in range(4)] for lang in languages]).reshape(-1, 4, BUCKETS)
    right, margins = np.full(code.shape, 0.5), []
    for fold in range(4):
        weights = _weights(parts.sum(1) - parts[:, fold], code)
        size = np.maximum(parts[:, fold].sum(1, keepdims=True), 1)
        # How surely a text of 50 n-grams of the language falls on the right side.
        margins.append(_margins(parts[:, fold] / size * 50, weights))
        right += 1 / (1 + np.exp(-code * margins[-1]))
    trust, usual = right / right.sum(1, keepdims=True), np.zeros(len(languages))
    for at in range(len(languages) if len(languages) > 1 else 0):
        # Long texts of 1,000 n-grams, from folds that others could be fitted for.
        losses = [_losses(20 * margins[f][at], code, trust) for f in range(4) if 0 < parts[at, f].sum() < parts[at].sum()]
        usual[at] = max(np.mean([np.delete(x, at).min() - x[at] for x in losses]) / 1000, 0) if losses else 0
    return Model(languages, code, _weights(parts.sum(1), code), trust, usual)


_NAMES = ["lang_pred", "score", "ambiguous"]


def language_of(spark: SparkSession, model: Model, text: Column, ambiguous_below: float = AMBIGUOUS_BELOW) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each whole text.

    Null texts and texts without a letter are ``und`` with score 0 and not ambiguous.
    """
    shared = spark.sparkContext.broadcast(model)

    def kernel():
        fitted = shared.value

        def identify(text: bytes | None) -> tuple[str, float, bool]:
            letters = text.decode() if text else ""
            if not fitted.languages or not any(map(str.isalpha, letters)):
                return UNDETERMINED, 0.0, False
            lang, score = decode(ngram_counts(letters), fitted)
            return lang, score, score < ambiguous_below

        return identify

    arrow = pa.struct(list(zip(_NAMES, [pa.string(), pa.float64(), pa.bool_()], strict=True)))
    return texts.per_text(kernel, "lang_pred string, score double, ambiguous boolean", arrow)(text)


def identify_languages(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with the fields of ``language_of``; existing columns of these names are replaced."""
    return texts.append(docs, language_of(docs.sparkSession, model, F.col(text_col)), _NAMES)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for testing: one in three, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = texts.read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.filter(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
