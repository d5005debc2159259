"""Find benchmark items in training documents.

The items are the documents of a small BM25 index; every passage of the training texts is
a query. As in block-max WAND, a passage is skipped if the best scores of its words can't
reach the threshold, then blocks of items are skipped by the best scores within the block,
and only the rest is scored. Items found this way are verified: enough of the word runs of
their question and of their answer must occur in the document, or the whole item if it is short.

Scripts that put no spaces between words are cut into characters, which then count as words.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts

K1, B = 1.2, 0.75
# Words of a text that are looked up at once.
LOOKUP_WORDS = 64 * 48
# Items are indexed in parts of about this many words. A passage has twice as many and
# starts every so many words, so each run of this length lies within a passage.
PART_WORDS = 48
BLOCK_PARTS = 8
# A part is retrieved with this share of the score that it would give itself.
MIN_SCORE = 0.5
RUN_WORDS = 5
MIN_QUESTION, MIN_ANSWER = 0.5, 0.3
# Shorter items must occur as they are, from the first word to the last.
MIN_WORDS = 8
# Thai to Khmer, Chinese, Japanese; their punctuation separates words.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])|[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]")
# Code points of the items in one index, which is broadcast; more items take more passes.
INDEX_CHARS = 5_000_000


class Weights(NamedTuple):
    """Over all items: the number of parts, their mean length and, by sorted word, the parts that hold it."""

    parts: int
    mean_words: float
    words: np.ndarray
    holds: np.ndarray


class Index(NamedTuple):
    """Postings are sorted by word; a word's postings lie between two of its ``starts``."""

    items: list  # id, question runs and answer runs of each item, and its words if it is short
    owner: np.ndarray  # the item of each part
    words: np.ndarray
    starts: np.ndarray
    parts: np.ndarray
    scores: np.ndarray
    best: np.ndarray  # by word
    block_starts: np.ndarray
    blocks: np.ndarray
    block_best: np.ndarray


def _plain_words(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words without punctuation, so that neither hides a word."""
    plain = text.decode().lower()
    if not plain.isascii():
        plain = UNSPACED.sub(r" \1 ", plain)
    return texts.word_hashes(plain.encode().translate(_PLAIN))


_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _runs(words: np.ndarray) -> np.ndarray:
    return np.unique(texts.windows(words, RUN_WORDS))


def split_answer(text: str) -> tuple[str, str]:
    """An item's last sentence as its answer, if both it and the rest have a run of words."""
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    question, answer = " ".join(sentences[:-1]), sentences[-1]
    return (question, answer) if min(len(question.split()), len(answer.split())) >= RUN_WORDS + 2 else (text, "")


def _cut(words: np.ndarray) -> list[np.ndarray]:
    return np.array_split(words, -(-len(words) // PART_WORDS)) if len(words) else []


def weigh_words(items: DataFrame) -> DataFrame:
    """``word`` and ``size`` of each distinct word of each part of the items, with ``part`` to tell the parts apart."""
    kernel = lambda: lambda text: ([part.view(np.int64) for part in _cut(_plain_words(text))] if text else [],)
    cut = texts.per_text(kernel, "parts array<array<long>>", pa.struct([("parts", pa.list_(pa.list_(pa.int64())))]))
    parts = items.select("group", F.explode(cut(F.concat_ws(" ", "text", "answer"))["parts"]).alias("words"))
    return parts.select("group", F.size("words").alias("size"), F.explode(F.array_prepend(F.array_distinct("words"), F.lit(None))).alias("word"))


def build_index(items: list[tuple], weights: Weights) -> Index:
    """Index items given as (id, question, answer)."""
    kept, owner, parts = [], [], []
    for name, question, answer in items:
        q, a = (_plain_words((part or "").encode()) for part in (question, answer))
        words = np.concatenate([q, a])
        for part in _cut(words):
            owner.append(len(kept))
            parts.append(part)
        if len(words):
            kept.append((name, _runs(q), _runs(a), words if len(words) < MIN_WORDS else None))
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    flat = np.concatenate([np.empty(0, np.uint64), *parts])
    number = np.repeat(np.arange(len(parts)), sizes)
    vocabulary, word = np.unique(flat, return_inverse=True)
    pairs, times = np.unique(word * max(len(parts), 1) + number, return_counts=True)
    word, part = np.divmod(pairs, max(len(parts), 1))
    starts = np.searchsorted(word, np.arange(len(vocabulary) + 1))
    holds = weights.holds[np.searchsorted(weights.words, vocabulary)]
    idf = np.log1p((weights.parts - holds + 0.5) / (holds + 0.5))
    length = sizes[part] / max(weights.mean_words, 1)
    scores = idf[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * length))
    scores = scores / np.bincount(part, scores, len(parts))[part]
    most = np.maximum.reduceat if len(scores) else lambda values, _: values
    block_keys, first = np.unique(word * max(len(parts), 1) + part // BLOCK_PARTS, return_index=True)
    block_word, block = np.divmod(block_keys, max(len(parts), 1))
    return Index(
        kept, np.array(owner, dtype=np.int64), vocabulary, starts, part, scores,
        most(scores, starts[:-1]), np.searchsorted(block_word, np.arange(len(vocabulary) + 1)), block, most(scores, first),
    )


def retrieve(index: Index, words: np.ndarray, min_score: float = MIN_SCORE) -> dict[int, float]:
    """The items that some passage of up to ``LOOKUP_WORDS`` words retrieves, with their best part's score."""
    at = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    known = np.flatnonzero(index.words[at] == words)
    if not len(known):
        return {}
    # A word lies in the passage that starts with its stretch of words and in the one before.
    stretch, size = known // PART_WORDS, len(index.words)
    pairs = np.unique(np.concatenate([stretch * size, np.maximum(stretch - 1, 0) * size]) + np.tile(at[known], 2))
    passage, term = np.divmod(pairs, size)
    hopeful = (np.bincount(passage, index.best[term]) >= min_score)[passage]
    passage, term = passage[hopeful], term[hopeful]

    def add_up(starts: np.ndarray, of: np.ndarray, values: np.ndarray, number: int, open_: np.ndarray | None = None):
        """Sums of the postings' values by passage and, below ``number``, block or part."""
        where = texts.postings(starts, term)
        owner = np.repeat(passage, starts[term + 1] - starts[term])
        if open_ is not None:
            left = np.flatnonzero(open_[owner, of[where] // BLOCK_PARTS])
            where, owner = where[left], owner[left]
        rows = int(passage[-1]) + 1 if len(passage) else 0
        return np.bincount(owner * number + of[where], values[where], rows * number).reshape(rows, number)

    blocks = -(-len(index.owner) // BLOCK_PARTS)
    open_blocks = add_up(index.block_starts, index.blocks, index.block_best, blocks) >= min_score
    if not open_blocks.any():
        return {}
    scores = add_up(index.starts, index.parts, index.scores, len(index.owner), open_blocks).max(0)
    found: dict[int, float] = {}
    for part in np.flatnonzero(scores >= min_score):
        item = int(index.owner[part])
        found[item] = max(found.get(item, 0), float(scores[part]))
    return found


def _share(runs: np.ndarray, among: np.ndarray) -> float:
    return float(np.isin(runs, among).mean()) if len(runs) else 1.0


def search(index: Index, text: bytes | None) -> list[tuple]:
    """The verified items of one text as (id, score, question overlap, answer overlap)."""
    words = _plain_words(text) if text and index.items else np.empty(0, np.uint64)
    found: dict[int, float] = {}
    for at in range(0, len(words), LOOKUP_WORDS):
        for item, score in retrieve(index, words[at : at + LOOKUP_WORDS + PART_WORDS]).items():
            found[item] = max(found.get(item, 0), score)
    hits = []
    if found:
        runs = _runs(words)
        for item, score in sorted(found.items()):
            name, question, answer, short = index.items[item]
            if short is not None:
                overlaps = (float(texts.windows(short, len(short))[0] in texts.windows(words, len(short))),) * 2
            else:
                overlaps = _share(question, runs), _share(answer, runs)
            if overlaps[0] >= MIN_QUESTION and overlaps[1] >= MIN_ANSWER:
                hits.append((name, score, *overlaps))
    return hits


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", answer_col: str | None = None, index_chars: int = INDEX_CHARS, out_col: str = "items",
) -> DataFrame:
    """``docs`` with an array, ``out_col``, of the benchmark items in each whole text.

    An entry has ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``. Without
    ``answer_col`` an item's last sentence is its answer. Case and punctuation don't matter.
    Items over ``index_chars`` in total are dealt to several indexes and as many passes, which
    find the same, as words are weighed over all items. Null texts have no items; null items
    and those without a word are never found. An existing ``out_col`` is replaced.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    named = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"), answer.alias("answer")).filter("text is not null")
    size = named.agg(F.sum(F.length("text") + F.coalesce(F.length("answer"), F.lit(0)))).first()[0] or 0
    groups = -(-size // index_chars) or 1
    kind = items.schema[item_id_col].dataType.simpleString()
    entry = f"array<struct<item_id:{kind},score:double,question_overlap:double,answer_overlap:double>>"
    arrow_id = named.select("id").limit(0).toArrow().schema.field("id").type
    arrow = pa.list_(
        pa.struct([("item_id", arrow_id), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
    )
    named = named.withColumn("group", F.pmod(F.xxhash64("text"), F.lit(groups)))
    words = weigh_words(named)
    parts, mean_words = words.filter("word is null").agg(F.count("*"), F.coalesce(F.avg("size"), F.lit(0.0))).first()
    holds = words.filter("word is not null").groupBy("word").agg(F.count("*").alias("holds"))
    result = docs.drop(out_col).withColumn(out_col, F.expr(f"cast(array() as {entry})"))
    for group in range(groups):
        rows = named.filter(F.col("group") == group).orderBy("id", "text").collect()
        known = holds.join(words.filter(F.col("group") == group).select("word").distinct(), "word").toArrow()
        hashes = known["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        weights = Weights(parts, mean_words, hashes[order], known["holds"].to_numpy()[order])
        index = build_index([(r.id, r.text, r.answer) if answer_col else (r.id, *split_answer(r.text)) for r in rows], weights)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def kernel(shared=shared):
            return lambda text: (search(shared.value, text),)

        run = texts.per_text(kernel, f"items {entry}", pa.struct([("items", arrow)]))
        result = result.withColumn(out_col, F.concat(out_col, run(F.col(text_col))["items"]))
    return result


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item in each document, with its score and overlaps."""
    docs = texts.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, texts.read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.*")
