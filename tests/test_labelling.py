"""Row-level queries: labels, dates, text preparation, topics and validation."""

from __future__ import annotations

import datetime

import pytest
import regex
from conftest import data_dir, rows_of

from postpulse.plans import topics, validation


# Plain-Python statement of the labelling rule, used to check the compiled expressions.
def python_label(text, rules, default, by_word=False):
    if text is None:
        return default
    lowered = text.lower()
    for label, terms in rules:
        for term in terms:
            if by_word:
                pattern = r"(?<![\p{L}\p{N}_])" + regex.escape(term) + r"(?![\p{L}\p{N}_])"
                if regex.search(pattern, lowered):
                    return label
            elif term in lowered:
                return label
    return default


EDGE_TEXTS = [
    None, "", "LOVE and hate", "dislike", "unhappy", "a little", "not bad", "average", "whatever", "meh",
    "okay", "lol", "meme", "silly joke", "show", "news of a sale", "coupon for me", "not  bad", "i'm fine",
    "İstanbul", "ΣΟΦΟΣ", "ＬＯＶＥ", "lo​ve", "loved it", "NOT BAD!!",
]

EXPECTED = {
    # text: (sentiment, content type, sentiment by word, content type by word)
    None: ("Neutral", "General", "Neutral", "General"),
    "": ("Neutral", "General", "Neutral", "General"),
    "LOVE and hate": ("Positive", "General", "Positive", "General"),
    "dislike": ("Positive", "Personal", "Negative", "General"),
    "unhappy": ("Positive", "General", "Neutral", "General"),
    "a little": ("Positive", "Personal", "Neutral", "General"),
    "not bad": ("Negative", "General", "Negative", "General"),
    "average": ("Negative", "General", "Neutral", "General"),
    "whatever": ("Negative", "Informational", "Neutral", "General"),
    "meh": ("Negative", "Personal", "Negative", "General"),
    "okay": ("Neutral", "General", "Neutral", "General"),
    "lol": ("Neutral", "Humor", "Neutral", "Humor"),
    "meme": ("Neutral", "Personal", "Neutral", "Humor"),
    "silly joke": ("Neutral", "Personal", "Neutral", "Humor"),
    "show": ("Neutral", "Informational", "Neutral", "General"),
    "news of a sale": ("Neutral", "Informational", "Neutral", "Informational"),
    "coupon for me": ("Neutral", "Promotional", "Neutral", "Promotional"),
}


def test_labels_follow_the_rule(spark):
    from postpulse.functions.lexicon import WORD
    from postpulse.plans.inputs import lexicons

    lex = lexicons(spark, data_dir("sf0.001"))
    df = spark.createDataFrame([(t,) for t in EDGE_TEXTS], "text string")
    rows = df.select(
        "text",
        lex["sentiment"].label("text").alias("s"),
        lex["content_type"].label("text").alias("c"),
        lex["sentiment"].label("text", WORD).alias("sw"),
        lex["content_type"].label("text", WORD).alias("cw"),
    ).collect()
    for r in rows:
        got = (r.s, r.c, r.sw, r.cw)
        want = tuple(
            python_label(r.text, [(rule.label, rule.terms) for rule in lex[task].rules], lex[task].default, by_word)
            for task, by_word in (("sentiment", False), ("content_type", False), ("sentiment", True), ("content_type", True))
        )
        assert got == want, r.text
        if r.text in EXPECTED:
            assert got == EXPECTED[r.text], r.text


DATE_CASES = [
    ("Mon Apr 06 22:19:45 PDT 2009", datetime.datetime(2009, 4, 7, 5, 19, 45)),
    ("Mon Jan 01 22:19:45 PST 2024", datetime.datetime(2024, 1, 2, 6, 19, 45)),
    ("Mon Jan 01 22:19:45 PDT 2024", datetime.datetime(2024, 1, 2, 5, 19, 45)),
    ("Tue Apr 06 22:19:45 PDT 2009", datetime.datetime(2009, 4, 7, 5, 19, 45)),
    ("Thu Feb 29 23:00:00 PST 2024", datetime.datetime(2024, 3, 1, 7, 0, 0)),
    ("Mon Feb 30 22:19:45 PST 2009", None),
    ("Fri Apr 31 10:00:00 PDT 2024", None),
    ("Mon Apr 06 25:19:45 PDT 2009", None),
    ("Mon Apr 06 22:60:45 PDT 2009", None),
    ("Mon Apr 06 22:19:45 XYZ 2009", None),
    ("Mon apr 06 22:19:45 PDT 2009", None),
    ("Mon Apr 06  22:19:45 PDT 2009", None),
    ("2024-04-06T22:19:45Z", None),
    ("N/A", None),
    ("", None),
    ("junk", None),
    (None, None),
]


def test_post_dates(spark):
    from pyspark.sql import functions as F

    from postpulse.functions.dates import parse_post_day, parse_post_instant

    df = spark.createDataFrame([(d,) for d, _ in DATE_CASES], "date string")
    got = df.select("date", parse_post_instant("date").alias("ts"), parse_post_day("date").alias("day")).collect()
    for row, (_, want) in zip(got, DATE_CASES):
        assert row.ts == want, row.date
        assert row.day == (want.date() if want else None)
    # The UTC day does not move with the session time zone.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        day = df.select(parse_post_day("date").alias("d")).filter(F.col("d").isNotNull()).first().d
        assert day == datetime.date(2009, 4, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Plain-Python statement of the cleaning rule.
def python_clean(text):
    if text is None:
        return None
    t = text.lower()
    t = regex.sub(r"https?://[^\p{White_Space}]*", "", t)
    t = regex.sub(r"@[\p{L}\p{N}_]+", "", t)
    t = regex.sub(r"[^\p{L}\p{M}\p{Nd}'\p{White_Space}]", " ", t)
    t = regex.sub(r"\p{White_Space}+", " ", t)
    return t.strip(" ")


def test_clean_text_edge_cases(spark):
    from postpulse.functions.text import clean_text

    cases = {
        "RT @bob_1: LOVE it!! http://t.example/a1 &amp; more": "rt love it amp more",
        "İ": "i̇",
        "tab\there\r\nnext": "tab here next",
        "zero​width": "zero width",
        "   ": "",
        "don't": "don't",
        "café": "café",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.c for r in df.select("t", clean_text("t").alias("c")).collect()}
    assert got == cases


def test_clean_text_takes_two_passes(spark):
    """Made-up texts in which URLs, mentions and gaps meet; one pass drops, the other one closes gaps."""
    from postpulse.functions.text import clean_text

    texts = ["@http://a.b c", "@bobhttps://a.b c", "@bobhttp c", "@@bob_1@eve", "@http:/a", "a@https://x@bob\u2003@bob", "a - b", " ,a,  b . ", "a ", "'", None]
    cleaned = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_text("t").alias("c"))
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 2
    assert [r.c for r in cleaned.collect()] == [python_clean(t) for t in texts]


def test_lemmatize(spark):
    from postpulse.operators.lemmatize import lemmatize_text

    lemmas = {"loved": "love", "was": "be", "tips": "tip"}
    df = spark.createDataFrame([("i loved it was tips",), ("",), ("   ",), (None,), ("unknown 42 слово",)], "t string")
    got = [r.l for r in df.select(lemmatize_text("t", lemmas).alias("l")).collect()]
    assert got == ["i love it be tip", None, None, None, "unknown 42 слово"]


def test_tokenize(spark):
    from postpulse.functions.text import tokenize

    df = spark.createDataFrame([(" A  b\tC, ",), ("",), ("  ",), ("x\x0by\x0c",)], "t string")
    got = [r.w for r in df.select(tokenize("t").alias("w")).collect()]
    assert got == [["", "a", "", "b", "c,"], [""], [], ["x", "y"]]


def test_tokenize_matches_mllib(spark):
    from pyspark.ml.feature import Tokenizer

    from postpulse.sources import tables

    posts = tables.raw_posts(spark, data_dir("odd")).filter("text is not null")
    ours = posts.select("id", "text").withColumn("ours", __import__("postpulse.functions.text", fromlist=["tokenize"]).tokenize("text"))
    both = Tokenizer(inputCol="text", outputCol="mllib").transform(ours).collect()
    assert all(r.ours == r.mllib for r in both)


def test_late_rows_edge_cases(spark):
    from postpulse.operators.validation import late_rows

    t = datetime.datetime
    rows = [
        (1, t(2024, 4, 10), t(2024, 4, 10, 0, 0)),
        (2, t(2024, 4, 8, 23), t(2024, 4, 10, 0, 0)),     # same arrival as row 1: not affected by it
        (3, t(2024, 4, 8, 23), t(2024, 4, 10, 0, 1)),     # late: behind 2024-04-09
        (4, None, t(2024, 4, 10, 0, 2)),                  # no event time: left out
        (5, t(2024, 4, 9, 1), t(2024, 4, 10, 3, 0)),      # not late
        (6, t(2024, 4, 1), t(2024, 4, 12, 0, 0)),         # late, in a later bucket
    ]
    df = spark.createDataFrame(rows, "id long, posted_at timestamp, ingested_at timestamp")
    got = {r.id: r.mark for r in late_rows(df).collect()}
    assert got == {3: t(2024, 4, 9), 6: t(2024, 4, 9)}


def test_duplicate_ids_counts(spark):
    from postpulse.operators.validation import duplicate_ids

    rows = [(1, 0, "a"), (1, 0, "a"), (1, 4, "a"), (2, 0, None), (2, 0, None), (3, 4, "x")]
    df = spark.createDataFrame(rows, "id long, target int, text string")
    got = {r.id: (r.n_rows, r.n_distinct, r.n_targets, r.conflicting) for r in duplicate_ids(df).collect()}
    assert got == {1: (3, 2, 2, True), 2: (2, 1, 1, False)}


def test_clean_text_stop_words(spark):
    from postpulse.functions.text import clean_text

    df = spark.createDataFrame([("The cat, the HAT!",), (None,), ("the",)], "t string")
    got = [r.c for r in df.select(clean_text("t", stop_words=["the"]).alias("c")).collect()]
    assert got == ["cat hat", None, ""]


def test_large_lexicon_labels_follow_the_rule(spark):
    from postpulse.functions.lexicon import WORD, build_lexicon

    # Made-up lexicon: the real terms plus filler words.
    real = spark.read.parquet(data_dir("sf0.001") + "/lexicon_terms.parquet").collect()
    rows = [(r.term_id, r.task, r.label, r.priority, r.term) for r in real]
    extra = [(10_000 + i, "sentiment", label, prio, f"zz{label.lower()}{i}")
             for label, prio in (("Positive", 1), ("Negative", 2)) for i in range(2000)]
    lexicon = build_lexicon(rows + extra, "sentiment")
    assert all(len(rule.terms) > 2000 for rule in lexicon.rules[:2])
    texts = EDGE_TEXTS + ["a zznegative3 day", "xzzpositive70x", "zzpositive70"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select("text", lexicon.label("text").alias("s"), lexicon.label("text", WORD).alias("w")).collect()
    rules = [(rule.label, rule.terms) for rule in lexicon.rules]
    for r in got:
        assert r.s == python_label(r.text, rules, "Neutral"), r.text
        assert r.w == python_label(r.text, rules, "Neutral", by_word=True), r.text


def test_many_topics_match_like_few(spark):
    from postpulse.operators import topics as topic_ops

    posts = spark.read.parquet(data_dir("odd") + "/raw_posts.parquet").select("id", "text")
    base = topic_ops.collect_topics(spark.read.parquet(data_dir("odd") + "/topics.parquet"))
    # Made-up filler topics.
    many = dict(base, **{f"filler{i}": (f"zzfiller{i}",) for i in range(1000)})
    few = rows_of(topic_ops.match_topics(posts, base).select("id", "topic").collect())
    got = rows_of(topic_ops.match_topics(posts, many).select("id", "topic").collect())
    assert got == few


def test_words_of_an_expression_work_it_out_once(spark):
    """Cleaning a text is the costly part of splitting it, so the plan holds it only once."""
    from postpulse.functions.text import clean_text, split_words

    posts = spark.createDataFrame([(" Great\u2003day, @you! ",), ("",), (" \t",), (None,)], "text string")
    words = posts.select(split_words(clean_text("text")).alias("words"))
    assert words._jdf.queryExecution().optimizedPlan().toString().count("https?") == 1
    assert [row.words for row in words.collect()] == [["great", "day"], [], [], None]
