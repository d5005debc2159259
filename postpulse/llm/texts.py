"""Shared pieces of the corpus operators: table reading, text kernels and word hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Words are hashed to 64 bits with NumPy on the UTF-8 bytes, so a
kernel handles a text in a few array operations; two different words of a corpus share a
hash with a probability near 2**-64.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes hashed at once; longer texts are cut at white space into pieces of about this size.
PIECE_BYTES = 1 << 18

_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def per_text(kernel: Callable[[], Callable[[bytes | None], tuple]], schema: str, arrow: pa.DataType):
    """A column function that runs a Python kernel on the UTF-8 bytes of each text.

    ``kernel`` is called once per task and returns the function applied to each text;
    that function returns one value per field of ``schema``.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = kernel()
        for texts in batches:
            rows = [apply(text.as_py()) for text in texts.cast(pa.large_binary())]
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in arrow]
            yield pa.StructArray.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], fields=list(arrow)
            )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, schema)


def append(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of a struct column appended.

    Columns of ``df`` that have one of these names are replaced.
    """
    held = "_result"
    while held in df.columns:
        held += "_"
    kept = df.drop(*names).columns
    return df.withColumn(held, result).select(
        *[F.col(f"`{c}`") for c in kept], *[F.col(held)[n].alias(n) for n in names]
    )


def _power(kind: str, length: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse modulo 2**64, from 0 to ``length``."""
    have = _powers.get(kind)
    if have is None or len(have) <= length:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(length, PIECE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.multiply.accumulate(steps)
    return have


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of SplitMix64)."""
    x = hashes.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    inside = np.zeros(len(codes) + 2, dtype=bool)
    np.logical_not(_SPACE[codes], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _hash_piece(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(codes)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(letters[codes] * _power("up", len(codes))[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(codes))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes, fold: bool = True) -> np.ndarray:
    """One 64-bit hash per word, in order; ``fold`` makes A-Z equal to a-z."""
    codes = np.frombuffer(text, dtype=np.uint8)
    letters = _FOLDED if fold else _LETTERS
    if len(codes) <= PIECE_BYTES:
        return _hash_piece(codes, letters)
    pieces, start = [], 0
    while start < len(codes):
        end = min(start + PIECE_BYTES, len(codes))
        while end < len(codes) and not _SPACE[codes[end]]:
            end += 1
        pieces.append(_hash_piece(codes[start:end], letters))
        start = end
    return np.concatenate(pieces)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; none when there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    powers = _power("up", size)
    total = words[:count] * powers[1]
    for i in range(1, size):
        total += words[i : i + count] * powers[i + 1]
    return mix(total)


def postings(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The positions of the postings of some terms; a term's lie between two of ``starts``."""
    sizes = starts[terms + 1] - starts[terms]
    return np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``size`` lower-cased words.

    A text with fewer words gives one hash of its whole sequence; one without words, none.
    """
    words = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if 0 < len(words) < size:
        return windows(words, len(words)) ^ np.uint64(len(words))
    return np.unique(windows(words, size))
