"""Find secrets: passwords and keys by their form, random strings by how badly they tokenize.

A byte-pair vocabulary is learned from written language and code, so it needs few tokens
for words and names and many for random characters. A long string with few characters per
token is therefore reported as a secret, unless it is a known digest, a UUID, a number or a
row of neighbouring characters.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import spans, texts

#: The kinds found by form, in the order in which spans of one start are listed.
FORMS = ["assign", "access", "hex"]
RANDOM = "random"

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ASSIGNED_CHARS = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
CANDIDATE_CHARS = 20
# A UUID, or characters between two of "+/_=-".
PIECE = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+")
# Longer pieces are judged in parts. A secret has a random part of some length; shorter ones are abbreviations.
PART_CHARS, RANDOM_PART_CHARS = 64, 8
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hex.
DIGEST_CHARS = {32, 40, 56, 64, 96, 128}
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
# Random text has 1.3 to 1.7 characters per token, by its alphabet; words have 2.5 and more.
CHARS_PER_TOKEN = 2.0

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECRETS = "array<struct<kind:string,start:int,end:int,chars_per_token:double>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("chars_per_token", pa.float64())])
_encodings: dict[int, object] = {}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoding(vocabulary: bytes):
    """The tokenizer of a rank file, built once in each Python worker."""
    key = hash(vocabulary)
    if key not in _encodings:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        _encodings[key] = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[key]


def is_known(piece: str) -> bool:
    """Whether a piece is a digest, a UUID or mostly a row like ``abcdef``."""
    if "-" in piece or len(piece) in DIGEST_CHARS and DIGEST.fullmatch(piece):
        return True
    steps = np.abs(np.diff(np.frombuffer(piece.encode(), np.uint8).astype(int)))
    return len(piece) >= RANDOM_PART_CHARS and 2 * int((steps <= 1).sum()) > len(piece)


def count_tokens(encoding, candidate: str) -> int:
    """The tokens of a string; capitals count as small letters if these need fewer."""
    forms = {candidate, candidate.lower()} if candidate.isupper() else {candidate}
    return min(len(encoding.encode_ordinary(form)) for form in forms)


def best_stretches(scores: list[float]) -> list[tuple[int, int]]:
    """The separate stretches of highest sum, as first and end index (Ruzzo and Tompa's method).

    These are the stretch with the highest sum, then those of what lies before and after it.
    """
    # Open stretches: first and end index, sums before and after, and the last one before that starts lower.
    done, open_, total = [], [], 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, low, at = i, before, len(open_) - 1
        while True:
            while at >= 0 and open_[at][2] >= low:
                at = open_[at][4]
            if at < 0:
                # Nothing that follows can be joined to the stretches so far.
                done += open_
                open_ = []
                break
            if open_[at][3] >= total:
                break
            first, low, lower = open_[at][0], open_[at][2], open_[at][4]
            del open_[at:]
            at = lower
        open_.append((first, i + 1, low, total, at))
    return [(first, end) for first, end, *_ in done + open_]


def random_stretches(run: str, encoding, chars_per_token: float) -> list[tuple[int, int, float]]:
    """Start, end and characters per token of the random strings in a run of key characters.

    Words before or after a random string, as in a path or an assignment, don't hide it.
    """
    parts, scores = [], []
    for m in PIECE.finditer(run):
        known = is_known(m[0])
        for start in range(m.start(), m.end(), PART_CHARS):
            end = min(start + PART_CHARS, m.end())
            tokens = 0 if known else count_tokens(encoding, run[start:end])
            score = tokens * chars_per_token - (end - start)
            parts.append((start, end, tokens))
            # Nothing makes up for a known piece; numbers count neither way.
            scores.append(-float(len(run)) * chars_per_token if known else min(score, 0) if run[start:end].isdigit() else score)
    found = []
    for first, last in best_stretches(scores):
        start, end = parts[first][0], parts[last - 1][1]
        longest = max(e - s for (s, e, _), score in zip(parts[first:last], scores[first:last], strict=True) if score > 0)
        if end - start >= CANDIDATE_CHARS and longest >= RANDOM_PART_CHARS:
            found.append((start, end, sum(e - s for s, e, _ in parts[first:last]) / sum(t for _, _, t in parts[first:last])))
    return found


def scan(text: str, encoding, chars_per_token: float) -> list[tuple]:
    """The secrets of one text as (kind, start, end, characters per token), by start."""
    found = [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    by_form = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        start = m.start()
        while at < len(by_form) and by_form[at][1] <= start:
            at += 1
        # What the forms leave of the run is tested.
        gaps, k = [], at
        while k < len(by_form) and by_form[k][0] < m.end():
            gaps.append((start, by_form[k][0]))
            start, k = max(start, by_form[k][1]), k + 1
        for first, end in [*gaps, (start, m.end())]:
            if end - first >= CANDIDATE_CHARS:
                found += [(RANDOM, first + s, first + e, ratio) for s, e, ratio in random_stretches(text[first:end], encoding, chars_per_token)]
    kinds = [*FORMS, RANDOM]
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def hide(text: str, found: list[tuple], mark: str) -> str:
    """``text`` with ``mark`` for each of the spans found; overlapping ones get one mark."""
    parts, at = [], 0
    for _, start, end, _ in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _scanner(spark: SparkSession, vocabulary: str | None, chars_per_token: float) -> Callable[[], Callable[[str], list[tuple]]]:
    """A function that, called in a task, gives the function that scans a text."""
    with open(vocabulary or default_vocabulary(), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def scanner():
        encoding = _encoding(ranks.value)
        return lambda text: scan(text, encoding, chars_per_token)

    return scanner


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    vocabulary: str | None = None,
    chars_per_token: float = CHARS_PER_TOKEN,
    out_col: str = "secrets",
) -> DataFrame:
    """``docs`` with an array of the secrets in each whole text; empty for null texts.

    ``vocabulary`` is the path of a tiktoken rank file that the driver can open; its fixed
    content (about 1 MB) is broadcast. An existing ``out_col`` is replaced.
    """
    scanner = _scanner(docs.sparkSession, vocabulary, chars_per_token)

    def kernel():
        secrets_of = scanner()
        return lambda text: (secrets_of(text.decode()) if text else [],)

    run = texts.per_text(kernel, f"{out_col} {SECRETS}", pa.struct([(out_col, pa.list_(_SPAN))]))
    return texts.append(docs, run(F.col(text_col)), [out_col])


def redact(
    docs: DataFrame, text_col: str = "text", mark: str = "[secret]", vocabulary: str | None = None, chars_per_token: float = CHARS_PER_TOKEN
) -> DataFrame:
    """``docs`` with each secret in its texts replaced by ``mark``; other columns and null texts stay."""
    scanner = _scanner(docs.sparkSession, vocabulary, chars_per_token)

    def kernel():
        secrets_of = scanner()

        def clean(text: bytes | None) -> tuple[str | None]:
            whole = None if text is None else text.decode()
            return (whole and hide(whole, secrets_of(whole), mark),)

        return clean

    run = texts.per_text(kernel, "clean string", pa.struct([("clean", pa.string())]))
    return docs.withColumn(text_col, run(F.col(text_col))["clean"])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the spans and the spans."""
    found = find_secrets(texts.read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")
    return found.select(
        "doc_id",
        *[spans.count(secrets, kind).alias(f"n_{kind}") for kind in FORMS],
        spans.digest(secrets, FORMS).alias("base_sha256"),
        spans.joined(secrets).alias("spans"),
        spans.count(secrets, RANDOM).alias("n_random"),
    )
