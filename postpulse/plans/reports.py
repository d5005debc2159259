"""Named report queries over the posts of a data folder.

Each function takes ``(spark, tables_dir)`` and returns a lazy ``DataFrame``. Days are UTC
calendar days of the post date text; labels come from the lexicon applied to the raw
text. Every ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators import trends
from postpulse.operators.counts import counts_for_codes
from postpulse.operators.labels import exclude_labels, filter_labels
from postpulse.plans.inputs import dated_posts, labelled_posts
from postpulse.plans.sql_common import PEAK_CTE, POSTS_CTE
from postpulse.sources import tables

# Labels of the per-label trend, compared case-sensitively.
TREND_LABELS = ("Positive", "Negative")
# Content types left out of the content-type trend, compared ignoring case.
TREND_EXCLUDED_TYPES = ("Personal",)
# Days either side of the peak day that belong to the peak window.
WINDOW_DAYS = 3
# Polarity codes of the corpus: 0 negative, 2 neutral, 4 positive.
POLARITY_CODES = (0, 2, 4)


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC day; posts whose date cannot be read form one null-day group."""
    return trends.daily_volume(dated_posts(spark, tables_dir))


DAILY_VOLUME_SQL = f"WITH {POSTS_CTE} SELECT day, count(*) AS count FROM posts GROUP BY day"


def rank_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days by descending volume, earliest first on ties, with a 1-based rank."""
    return trends.rank_days(trends.daily_volume(dated_posts(spark, tables_dir)))


RANK_DAYS_SQL = (
    f"WITH {POSTS_CTE}, daily AS (SELECT day, count(*) AS count FROM posts WHERE day IS NOT NULL GROUP BY day) "
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, day ASC) AS INTEGER) AS rank, day, count FROM daily"
)


def peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest UTC day and its number of posts."""
    return trends.peak_day(trends.daily_volume(dated_posts(spark, tables_dir)))


PEAK_DAY_SQL = (
    f"WITH {POSTS_CTE}, {PEAK_CTE} SELECT day, count FROM daily WHERE day IS NOT NULL "
    "ORDER BY count DESC, day ASC LIMIT 1"
)


def peak_window_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts dated within three days either side of the busiest day."""
    posts = dated_posts(spark, tables_dir).select("id", "date", "day", "text")
    return trends.peak_window_posts(posts, WINDOW_DAYS).select("id", "date", "day", "text", "start_day", "end_day")


PEAK_WINDOW_POSTS_SQL = f"WITH {POSTS_CTE}, {PEAK_CTE} SELECT id, date, day, text, start_day, end_day FROM win"


def _label_counts(spark: SparkSession, tables_dir: str, task: str) -> DataFrame:
    """Posts per ``(day, label)`` of one task: at most one row per calendar day and label, whatever the data size."""
    posts = labelled_posts(spark, tables_dir, (task,))
    return trends.day_label_counts(posts, task)


def _sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _label_counts(spark, tables_dir, "sentiment")


def _content_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _label_counts(spark, tables_dir, "content_type")


def peak_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment mix in the week around the busiest day, as posts per sentiment.

    One scan of the posts: they are counted per ``(day, sentiment)``, and the peak,
    the window and the per-sentiment totals all come from that small table.
    """
    return trends.window_label_counts(_sentiment_counts(spark, tables_dir), "sentiment", WINDOW_DAYS)


PEAK_SENTIMENT_SQL = (
    f"WITH {POSTS_CTE}, {PEAK_CTE} SELECT sentiment, count(*) AS count, start_day, end_day "
    "FROM win GROUP BY sentiment, start_day, end_day"
)


def sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per day for the Positive and the Negative label inside the peak window."""
    counts = _sentiment_counts(spark, tables_dir)
    return filter_labels(trends.window_day_label_counts(counts, "sentiment", WINDOW_DAYS), TREND_LABELS)


SENTIMENT_TREND_SQL = (
    f"WITH {POSTS_CTE}, {PEAK_CTE} SELECT sentiment, day, count(*) AS count FROM win "
    "WHERE sentiment IN ('Positive', 'Negative') GROUP BY sentiment, day"
)


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of day groups (the null day counting as one) and number of posts."""
    return trends.corpus_totals(trends.daily_volume(dated_posts(spark, tables_dir)))


CORPUS_TOTALS_SQL = (
    f"WITH {POSTS_CTE}, daily AS (SELECT day, count(*) AS count FROM posts GROUP BY day) "
    "SELECT count(*) AS n_days, CAST(COALESCE(sum(count), 0) AS BIGINT) AS n_posts FROM daily"
)


def content_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per content type over the whole table."""
    posts = labelled_posts(spark, tables_dir, ("content_type",), with_day=False)
    return posts.groupBy("content_type").agg(F.count(F.lit(1)).alias("count"))


CONTENT_TYPE_COUNTS_SQL = f"WITH {POSTS_CTE} SELECT content_type, count(*) AS count FROM posts GROUP BY content_type"


def content_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each content type's percentage of all posts, to one decimal, half away from zero."""
    return trends.percent_share(content_type_counts(spark, tables_dir), "content_type")


CONTENT_TYPE_SHARE_SQL = (
    f"WITH {POSTS_CTE}, c AS (SELECT content_type, count(*) AS count FROM posts GROUP BY content_type) "
    "SELECT content_type, count, "
    "CAST((2000 * count + sum(count) OVER ()) // (2 * sum(count) OVER ()) AS DOUBLE) / 10.0 AS share_pct FROM c"
)


def content_type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per content type and day inside the peak window, without the Personal type."""
    counts = _content_type_counts(spark, tables_dir)
    return exclude_labels(trends.window_day_label_counts(counts, "content_type", WINDOW_DAYS), TREND_EXCLUDED_TYPES)


CONTENT_TYPE_TREND_SQL = (
    f"WITH {POSTS_CTE}, {PEAK_CTE} SELECT content_type, day, count(*) AS count FROM win "
    "WHERE lower(content_type) <> 'personal' GROUP BY content_type, day"
)


def label_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content-type trend of the peak window as one date-ordered series per type."""
    return trends.series_by_label(content_type_trend(spark, tables_dir), "content_type")


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each sentiment over the whole table."""
    posts = labelled_posts(spark, tables_dir, ("sentiment",), with_day=False)
    counts = posts.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))
    return trends.with_share(counts, [], "share")


SENTIMENT_DISTRIBUTION_SQL = (
    f"WITH {POSTS_CTE}, c AS (SELECT sentiment, count(*) AS count FROM posts GROUP BY sentiment) "
    "SELECT sentiment, count, count / sum(count) OVER () AS share FROM c"
)


def daily_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per day and sentiment over the whole span; null days left out."""
    return _sentiment_counts(spark, tables_dir).filter(F.col("day").isNotNull()).select("day", "sentiment", "count")


DAILY_SENTIMENT_COUNTS_SQL = (
    f"WITH {POSTS_CTE} SELECT day, sentiment, count(*) AS count FROM posts WHERE day IS NOT NULL "
    "GROUP BY day, sentiment"
)


def daily_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sentiment's share of each day's posts."""
    counts = daily_sentiment_counts(spark, tables_dir)
    return trends.with_share(counts, ["day"], "share", total_col="day_total").select(
        "day", "sentiment", "count", "day_total", "share"
    )


DAILY_SENTIMENT_SHARE_SQL = (
    f"WITH {POSTS_CTE}, c AS (SELECT day, sentiment, count(*) AS count FROM posts WHERE day IS NOT NULL "
    "GROUP BY day, sentiment) SELECT day, sentiment, count, sum(count) OVER (PARTITION BY day) AS day_total, "
    "count / sum(count) OVER (PARTITION BY day) AS share FROM c"
)


def daily_content_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per day and content type over the whole span; null days left out."""
    return _content_type_counts(spark, tables_dir).filter(F.col("day").isNotNull()).select("day", "content_type", "count")


DAILY_CONTENT_TYPE_COUNTS_SQL = (
    f"WITH {POSTS_CTE} SELECT day, content_type, count(*) AS count FROM posts WHERE day IS NOT NULL "
    "GROUP BY day, content_type"
)


def sentiment_shift_around_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment mix in the three days before the peak, on the peak day and in the three after."""
    return trends.shift_around_peak(_sentiment_counts(spark, tables_dir), "sentiment", WINDOW_DAYS).select(
        "period", "sentiment", "count", "share"
    )


SENTIMENT_SHIFT_AROUND_PEAK_SQL = (
    f"WITH {POSTS_CTE}, {PEAK_CTE}, c AS (SELECT CASE WHEN day < peak THEN 'before' WHEN day = peak THEN 'peak' "
    "ELSE 'after' END AS period, sentiment, count(*) AS count FROM win GROUP BY 1, 2) "
    "SELECT period, sentiment, count, count / sum(count) OVER (PARTITION BY period) AS share FROM c"
)


def top_peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest days, each with its sentiment mix."""
    labels = {"Positive": "positive", "Negative": "negative", "Neutral": "neutral"}
    return trends.top_days_with_mix(_sentiment_counts(spark, tables_dir), "sentiment", labels, k=3)


TOP_PEAK_DAYS_SQL = (
    f"WITH {POSTS_CTE}, d AS (SELECT day, count(*) AS count, "
    "count(*) FILTER (WHERE sentiment = 'Positive') AS positive, "
    "count(*) FILTER (WHERE sentiment = 'Negative') AS negative, "
    "count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral FROM posts WHERE day IS NOT NULL GROUP BY day), "
    "r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, day ASC) AS INTEGER) AS rank, * FROM d) "
    "SELECT rank, day, count, positive, negative, neutral FROM r WHERE rank <= 3"
)


def content_type_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of sentiment against content type over the whole table."""
    posts = labelled_posts(spark, tables_dir, ("sentiment", "content_type"), with_day=False)
    return posts.groupBy("sentiment", "content_type").agg(F.count(F.lit(1)).alias("count"))


CONTENT_TYPE_BY_SENTIMENT_SQL = (
    f"WITH {POSTS_CTE} SELECT sentiment, content_type, count(*) AS count FROM posts GROUP BY sentiment, content_type"
)


def lexicon_agreement_with_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (polarity code, lexicon sentiment) with the share of each code's posts."""
    posts = labelled_posts(spark, tables_dir, ("sentiment",), with_day=False)
    counts = posts.groupBy("target", "sentiment").agg(F.count(F.lit(1)).alias("count"))
    return trends.with_share(counts, ["target"], "share_of_target")


LEXICON_AGREEMENT_WITH_POLARITY_SQL = (
    f"WITH {POSTS_CTE}, c AS (SELECT target, sentiment, count(*) AS count FROM posts GROUP BY target, sentiment) "
    "SELECT target, sentiment, count, count / sum(count) OVER (PARTITION BY target) AS share_of_target FROM c"
)


def polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per polarity code 0, 2 and 4; codes without posts get 0."""
    return counts_for_codes(tables.raw_posts(spark, tables_dir), "target", POLARITY_CODES)


POLARITY_COUNTS_SQL = (
    "SELECT c.target, count(p.target) AS count FROM (VALUES (0), (2), (4)) c(target) "
    "LEFT JOIN raw_posts p ON p.target = c.target GROUP BY c.target"
)


def posts_in_date_range(spark: SparkSession, tables_dir: str, start: str = "2024-04-01", end: str = "2024-04-07") -> DataFrame:
    """Posts whose UTC day lies in ``[start, end]``; null days never match."""
    posts = dated_posts(spark, tables_dir)
    return posts.filter(F.col("day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).select("id", "date", "day")


POSTS_IN_DATE_RANGE_SQL = (
    f"WITH {POSTS_CTE} SELECT id, date, day FROM posts WHERE day BETWEEN DATE '2024-04-01' AND DATE '2024-04-07'"
)


def posts_with_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose lexicon sentiment is Positive or Negative."""
    posts = labelled_posts(spark, tables_dir, ("sentiment",), with_day=False)
    return filter_labels(posts, TREND_LABELS).select("id", "text", "sentiment")


POSTS_WITH_SENTIMENT_SQL = (
    f"WITH {POSTS_CTE} SELECT id, text, sentiment FROM posts WHERE sentiment IN ('Positive', 'Negative')"
)


def preview_posts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A repeatable preview: the first ``n`` posts by id and then every other column."""
    posts = tables.raw_posts(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in ("id", "ingested_at", "target", "date", "flag", "user", "text")]
    return posts.orderBy(*order).limit(n)


PREVIEW_POSTS_SQL = (
    "SELECT * FROM raw_posts ORDER BY id ASC NULLS FIRST, ingested_at ASC NULLS FIRST, target ASC NULLS FIRST, "
    "date ASC NULLS FIRST, flag ASC NULLS FIRST, \"user\" ASC NULLS FIRST, text ASC NULLS FIRST LIMIT 5"
)


def top_authors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most posts, their share of all posts and their sentiment mix.

    Spam accounts that post templated texts in bulk skew every trend; this report shows
    how much. Posts are counted per author with map-side partial counts (a prolific
    author costs one partial row per task), the top ``k`` are taken per partition before
    one merge, and the total comes from a scalar subquery rather than a window.
    """
    posts = labelled_posts(spark, tables_dir, ("sentiment",), with_day=False)
    total = tables.raw_posts(spark, tables_dir).select(F.count(F.lit(1))).scalar()
    per_user = posts.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_posts"),
        *[F.count(F.when(F.col("sentiment") == label, F.lit(1))).alias(label.lower())
          for label in ("Positive", "Negative", "Neutral")],
    )
    top = per_user.orderBy(F.col("n_posts").desc(), F.col("user").asc()).limit(k)
    order = Window.orderBy(F.col("n_posts").desc(), F.col("user").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "user", "n_posts",
        (F.col("n_posts") / total).alias("share"), "positive", "negative", "neutral",
    )


TOP_AUTHORS_SQL = (
    f"WITH {POSTS_CTE}, u AS (SELECT \"user\", count(*) AS n_posts, "
    "count(*) FILTER (WHERE sentiment = 'Positive') AS positive, "
    "count(*) FILTER (WHERE sentiment = 'Negative') AS negative, "
    "count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral FROM posts GROUP BY \"user\"), "
    "r AS (SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, \"user\" ASC) AS INTEGER) AS rank, * FROM u) "
    "SELECT rank, \"user\", n_posts, n_posts / (SELECT count(*) FROM raw_posts) AS share, positive, negative, "
    "neutral FROM r WHERE rank <= 20"
)
