"""Encode texts as byte-pair tokens and decode them again.

Merging never joins two bytes that stand side by side in no token of the vocabulary, so a
text can be cut between them. The fragments, mostly single words, are encoded on their own
and each worker remembers them: a corpus costs one lookup per word, and only new fragments
are merged. The result equals that of encoding the whole text.

The vocabulary is a byte-level BPE file in the JSON format of the ``tokenizers`` library.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts
from postpulse.llm.secrets import SPLIT

CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
# Fragments that a worker remembers before it starts anew.
REMEMBERED = 1 << 19
# Words up to this length are merged by looking at all pairs each time.
SHORT_BYTES = 100
NEVER = 1 << 31
_built: dict[str, Vocabulary] = {}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else one from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary(dict):
    """Token ids, packed as 32-bit integers, of every fragment met so far."""

    def __init__(self, file: bytes) -> None:
        content = json.loads(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        as_bytes = {token: bytes(letters[c] for c in token) for token in ids}
        by_id = {ids[token]: value for token, value in as_bytes.items()} | {i: token.encode() for token, i in self.special.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.starts, self.bytes = np.cumsum([0, *map(len, tokens)]), np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = [ids.get(letter) for letter, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.words = regex.compile(SPLIT)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.cuts = self._certain_cuts([*as_bytes.values(), *[c.encode() for c in CONTRACTIONS]])

    @staticmethod
    def _certain_cuts(tokens: list[bytes]) -> np.ndarray:
        """Whether a text may be cut between two bytes, by the first byte times 256 plus the second.

        Characters stay whole. White space stays with what follows, and an apostrophe with
        what precedes it, because the splitting into words looks at both.
        """
        cuts = np.ones((256, 256), dtype=bool)
        for token in tokens:
            codes = np.frombuffer(token, np.uint8)
            cuts[codes[:-1], codes[1:]] = False
        cuts[list({chr(c).encode()[-1] for c in range(1 << 16) if chr(c).isspace()})] = False
        cuts[:, [ord("'"), *range(0x80, 0xC0)]] = False
        return cuts.ravel()

    def __missing__(self, fragment: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = [i for word in self.words.findall(fragment.decode()) for i in self.merge(word.encode())]
        packed = self[fragment] = array("i", ids).tobytes()
        return packed

    def merge(self, word: bytes) -> list[int]:
        """Merge the bytes of a word, always the pair listed first, from left to right."""
        if len(word) > SHORT_BYTES:
            return self._merge_long(word)
        ids, rank_of = [*map(self.of_byte.__getitem__, word)], self.ranks.get
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != NEVER:
            at = ranks.index(rank)
            ids[at : at + 2] = [self.merged[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), NEVER)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """As ``merge``, with the pairs in a heap, so that the time hardly exceeds a proportion to the length."""
        size, ranks = len(word), self.ranks
        # The place behind the last byte holds no id, so that nothing merges with it.
        ids, after, before = [*map(self.of_byte.__getitem__, word), None], [*range(1, size + 1), size], [size, *range(size)]
        heap = [rank << 32 | i for i, pair in enumerate(zip(ids, ids[1:])) if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if ranks.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right], after[left] = self.merged[rank], None, after[right]
            before[after[left]] = left
            for start in (before[left], left):
                if (rank := ranks.get((ids[start], ids[after[start]]))) is not None:
                    heapq.heappush(heap, rank << 32 | start)
        return [i for i in ids if i is not None]

    def encode(self, text: bytes) -> bytes:
        """The packed ids of a text without special tokens."""
        codes = np.frombuffer(text, np.uint8)
        at = np.flatnonzero(self.cuts[codes[:-1].astype(np.uint16) << 8 | codes[1:]]) + 1
        bounds = [0, *at.tolist(), len(text)]
        return b"".join([self[text[a:b]] for a, b in zip(bounds, bounds[1:])])

    def encode_all(self, text: bytes | None) -> tuple[np.ndarray]:
        """The ids of a text in which special tokens may stand."""
        packed, start, text = [], 0, text or b""
        if any(token.encode() in text for token in self.special):
            whole = text.decode()
            for found in self.specials.finditer(whole):
                packed += [self.encode(whole[start : found.start()].encode()), np.int32(self.special[found[0]]).tobytes()]
                start = found.end()
            text = whole[start:].encode()
        return (np.frombuffer(b"".join([*packed, self.encode(text)]), np.int32),)

    def decode(self, ids: np.ndarray) -> str:
        known = ids[(ids >= 0) & (ids < len(self.starts) - 1)].astype(np.int64)
        return self.bytes[texts.postings(self.starts, known)].tobytes().decode("utf-8", "replace")


def _vocabulary(file: bytes) -> Vocabulary:
    """The vocabulary of a file, built once in each Python worker."""
    key = hashlib.sha256(file).hexdigest()
    if key not in _built:
        _built[key] = Vocabulary(file)
    return _built[key]


def _shared_file(spark: SparkSession, path: str | None):
    with open(path or default_vocabulary(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every text; null and empty texts have none.

    Strings of special tokens in a text become these tokens. A column named ``out_col`` is
    replaced. ``vocabulary`` is a file on the driver's disk, ``byte_bpe_50k.json`` in the
    folder ``TOKENIZER_DIR`` by default.
    """
    file = _shared_file(docs.sparkSession, vocabulary)
    encode = texts.per_text(
        lambda: _vocabulary(file.value).encode_all, f"`{out_col}` array<int>", pa.struct([(out_col, pa.list_(pa.int32()))])
    )
    return texts.append(docs, encode(F.col(text_col)), [out_col])


def decode_ids(df: DataFrame, vocabulary: str | None = None, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``df`` with the text that an array of token ids stands for; null for a null array.

    Ids that the vocabulary lacks are left out, and bytes that are no UTF-8 become U+FFFD.
    """
    file = _shared_file(df.sparkSession, vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of = _vocabulary(file.value).decode
        for batch in batches:
            yield pa.array([text_of(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None for ids in batch], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn(out_col, F.arrow_udf(decode, "string")(F.col(ids_col)))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the tokens of every document, and the digest of the text decoded from them."""
    encoded = encode_texts(texts.read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return decode_ids(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
