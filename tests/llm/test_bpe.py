"""Byte-pair encoding against the tokenizers library."""

import hashlib
import os
import random
import time

import pytest
from conftest import data_dir

from postpulse.llm import bpe

# Made-up texts: white space before words, contractions, special tokens and characters of several bytes.
TEXTS = [
    None, "", " ", "\n\n x", "it's  they'LL we'll", "!!'s", "a<|endoftext|> b<|endoftext|>", "<|endoftext|", "né 漢字　かな x\x1c\x85y",
    "²½٣12", "🙂‍🙂", "qzxqzx", "a" * 5000, "ab " * 100_000, "\t\r\n\x0b\x0c",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.default_vocabulary())


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.default_vocabulary(), "rb") as file:
        return bpe.Vocabulary(file.read())


def test_tokens_equal_those_of_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    rows = bpe.decode_ids(bpe.encode_texts(docs)).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [r.decoded for r in rows] == [t or "" for t in TEXTS]
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_random_texts(library, vocabulary):
    pieces = [*"ab zq'sretvmdl019!?.-\n\t\r\x0b\x0c\x1c\x85\xa0é漢か   Ж٣²🙂", "  ", "'re", "\n\n", "ing", "<|endoftext|>"]
    rng = random.Random(7)
    made = ["".join(rng.choices(pieces, k=rng.randint(0, 16))) for _ in range(20_000)]
    made += ["".join(chr(rng.choice([rng.randint(0, 0x2FF), rng.randint(0xE000, 0x1FFFF)])) for _ in range(5)) for _ in range(20_000)]
    got = [vocabulary.encode_all(t.encode())[0].tolist() for t in made]
    assert got == [e.ids for e in library.encode_batch(made, add_special_tokens=False)]


def test_long_words_take_time_in_proportion(vocabulary, library):
    word = "".join(random.Random(1).choices("abcdefgh", k=1 << 19))
    taken = []
    for size in (1 << 17, 1 << 19):
        start = time.process_time()
        ids = vocabulary.merge(word[:size].encode())
        taken.append(time.process_time() - start)
    assert ids == library.encode(word, add_special_tokens=False).ids
    assert taken[1] < 10 * taken[0]


def test_ids_without_a_token(spark, library):
    hi = library.encode("hi", add_special_tokens=False).ids
    df = spark.createDataFrame([([-1, *hi, None, 10**6],), ([],), (None,)], "token_ids array<int>")
    assert [r.decoded for r in bpe.decode_ids(df).collect()] == ["hi", "", None]


def test_documents(spark, library):
    folder = data_dir("sf0.001")
    rows = bpe.document_tokens(spark, folder).collect()
    stored = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(rows) == len(stored)
    for r in rows:
        ids = library.encode(stored[r.doc_id], add_special_tokens=False).ids
        want = len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == want
