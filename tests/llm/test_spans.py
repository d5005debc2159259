"""Secrets and personal data, against plain statements of the base rules."""

import hashlib
import os
import random
import re
import string
import time

import pytest
from conftest import data_dir

from postpulse.llm import personal_data, secrets

# All keys, numbers and addresses here are made up for the tests.
ODD = [
    None,
    "",
    "password=token:abcdefgh secret: short1 API_KEY = 'abcd.efgh' ſecret=abcdefgh1",
    "Ünï token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\" AKIAABCDEFGHIJKL AKIAshort",
    "mail a@b.c.d_x@y.z and ..@-.- 1.2.3.4.5.6.7.8 999.1.1.1 00255.0.0.1 12.34.56",
    "4539 1488 0343 6467, 4539-1488-0343-6468; 4539148803436467 12 4111111111111111 x5555555555554444",
    "+1 (555) 010-9999 +49 30 123456 +1+2025550123 +44 20 7946 0958 0958 0958",
    "a" * 300_000 + "@" + "1" * 300_000,
    "+1 555 010 9999\n" * 500,
]


def scan(text, kinds):
    found = []
    for order, (kind, pattern, flags, valid) in enumerate(kinds):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", flags) if valid(m)]
    return [s for _, _, s in sorted(found)]


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m[0])


SECRETS = [
    (
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.I | re.A,
        lambda m: len(m[2]) >= 8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 32),
]
PERSONAL = [
    ("email", r"(?<![A-Za-z0-9._%+-]{50})[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 0, lambda m: True),
    ("ip", r"[0-9]{1,50}(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 0, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", 0, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0, lambda m: 10 <= len(digits(m)) <= 15),
]


@pytest.fixture(scope="module")
def docs(spark):
    stored = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text")
    return stored.union(spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))


def check(rows, kinds, column):
    names = [k[0] for k in kinds]
    for row in rows:
        want = scan(row.text, kinds)
        got = [f"{s.kind}:{s.start}:{s.end}" for s in row[column]]
        assert [s for s in got if s.split(":")[0] in names] == want, row.doc_id
        assert [s.start for s in row[column]] == sorted(s.start for s in row[column])


def test_secrets_have_every_base_span(docs):
    check(secrets.find_secrets(docs).collect(), SECRETS, "secrets")


def test_personal_data_has_every_base_span(docs):
    check(personal_data.find_personal_data(docs).collect(), PERSONAL, "personal_data")


def test_random_strings_are_secrets_but_names_and_digests_are_not(spark):
    # Made-up random strings first, then names, a UUID and an upper-case digest.
    texts = [
        "use kJ8vQz2xW9pLm4RtYb7NcXs1 here",
        "x 9fQ2-Zk7_Lp0Xw3Vr8Tn5Bd1Mc6 y",
        "getUserAccountBalanceForRegion2024",
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha256(b"x").hexdigest().upper(),
        "the_quick_brown_fox_jumps_over_lazy_dogs_2",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[s.kind for s in r.secrets] for r in secrets.find_secrets(df).orderBy("doc_id").collect()]
    assert found == [["random"], ["random"], [], [], [], []]


ALPHABETS = {
    "base 32": string.ascii_uppercase + "234567",
    "small letters and digits": string.ascii_lowercase + string.digits,
    "capitals and digits": string.ascii_uppercase + string.digits,
    "letters and digits": string.ascii_letters + string.digits,
    "base 64": string.ascii_letters + string.digits + "+/",
    "base 64 for URLs": string.ascii_letters + string.digits + "-_",
}


@pytest.fixture(scope="module")
def encoding():
    with open(secrets.default_vocabulary(), "rb") as f:
        return secrets._encoding(f.read())


def recall(encoding, alphabet, text="{}"):
    """The share of 500 made-up random keys that are covered by a random span."""
    draw, found = random.Random(8), 0
    for _ in range(500):
        key = "".join(draw.choice(ALPHABETS[alphabet]) for _ in range(draw.randrange(24, 41)))
        spans = secrets.scan(text.format(key), encoding, secrets.CHARS_PER_TOKEN)
        start = text.index("{}")
        # A few characters at an end may look like a word.
        found += any(s[0] == "random" and s[1] <= start + 6 and s[2] >= start + len(key) - 6 for s in spans)
    return found / 500


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_random_keys_of_each_alphabet_are_secrets(encoding, alphabet):
    assert recall(encoding, alphabet) > 0.98


@pytest.mark.parametrize("before", ["/services/integration/webhook/production/", "production_database_connection_credential="])
@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_words_do_not_hide_a_random_key(encoding, alphabet, before):
    assert recall(encoding, alphabet, before + "{}/settings/general") > 0.98


def test_only_the_random_piece_is_reported(encoding):
    # A made-up key between words; then names, a number and a UUID in a path.
    key = "kJ8vQz2xW9pLm4RtYb7NcXs1"
    text = f"/integration/webhook/{key}/production/settings"
    assert [text[s[1] : s[2]] for s in secrets.scan(text, encoding, 2.0)] == [key]
    names = ["SQL_GROUPED_AGG_PANDAS_UDF", "/users/123e4567-e89b-12d3-a456-426614174000/orders/2024-01-02-000017", "a_b_c_d_e_f_g_h_i_j_k_l"]
    assert [secrets.scan(name, encoding, 2.0) for name in names] == [[], [], []]


def test_redacted_texts_have_no_secrets_and_keep_the_rest(docs):
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns
    assert secrets.find_secrets(clean).filter("size(secrets) > 0").count() == 0
    before = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    for row in clean.collect():
        if not before[row.doc_id].secrets:
            assert row.text == before[row.doc_id].text
        else:
            assert row.text.startswith(before[row.doc_id].text[: before[row.doc_id].secrets[0].start] + "[secret]")


def test_bank_accounts_need_a_checksum_and_tax_numbers_a_context(spark):
    # A published example account and made-up numbers.
    texts = ["DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "ssn 123-45-6789", "part 123-45-6789"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "text as personal_data")
    found = [[s.kind for s in r.personal_data] for r in personal_data.find_personal_data(df).orderBy("doc_id").collect()]
    assert found == [["iban"], [], ["ssn"], []]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(none).count() == personal_data.find_personal_data(none).count() == 0


def test_long_runs_take_time_in_proportion():
    """Random characters made up for the test, in one run without white space."""
    encoding = secrets._encoding(open(secrets.default_vocabulary(), "rb").read())
    made = random.Random(4).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789+/_-", k=1 << 20)
    taken = []
    for size in (1 << 18, 1 << 20):
        start = time.process_time()
        secrets.scan("".join(made[:size]), encoding, secrets.CHARS_PER_TOKEN)
        taken.append(time.process_time() - start)
    assert taken[1] < 8 * taken[0]


def test_best_stretches_equal_repeated_search():
    """The stretch with the highest sum, then those before and after it, found by trying all."""

    def plain(scores, start=0):
        stretches = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        total, _, a, b = max(stretches, default=(0, 0, 0, 0), key=lambda s: (s[0], s[1], -s[2]))
        return plain(scores[:a], start) + [(start + a, start + b)] + plain(scores[b:], start + b) if total > 0 else []

    rng = random.Random(2)
    for _ in range(400):
        scores = [rng.choice([-1, 1]) * (rng.random() + 0.01) for _ in range(rng.randint(0, 14))]
        assert sorted(secrets.best_stretches(scores)) == plain(scores)


def test_hidden_spans():
    assert secrets.hide("abcdefgh", [("a", 1, 3, None), ("b", 2, 5, None), ("c", 6, 7, None)], "*") == "a*f*h"
    assert secrets.hide("", [], "*") == ""


def test_long_log_of_personal_data(spark):
    lines = [f"é😀 {i} call client 10.0.{i % 256}.{i // 256 % 256} mail user{i}@example.com\n" for i in range(10_000)]
    found = {}
    for text in ("".join(lines[:1_000]), "".join(lines)):
        df = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        row = personal_data.find_personal_data(df).first()
        found[len(text)] = time.monotonic() - start
        check([row], PERSONAL, "personal_data")
        assert all(s.score > personal_data.BASE[s.order].score for s in row.personal_data)
    short, long = found.values()
    assert long < 10 * short
