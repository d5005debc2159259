"""Shared fragments of the DuckDB statements that the tests compare the queries with.

Each query module composes its DuckDB statements from these fragments into a top-level
constant beside the query. The SQL reads the tables as views named after them.
"""

# Full Unicode lower-casing in DuckDB, whose lower() maps characters one to one: dotted
# capital I becomes i plus a combining dot, and a capital sigma ending a word becomes
# the final sigma.
FULL_LOWER = (
    "lower(regexp_replace(replace({t}, '\u0130', 'i' || chr(775)), "
    "'(\\p{{L}})\u03a3($|[^\\p{{L}}])', '\\1\u03c2\\2', 'g'))"
)


def full_lower(text_expr: str) -> str:
    return FULL_LOWER.format(t=text_expr)


MONTH_ALTERNATION = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# UTC instant of a post date text, null when malformed ({d} is the date expression).
POSTED_AT = (
    "CASE WHEN regexp_full_match({d}, '\\p{{L}}{{3}} (" + MONTH_ALTERNATION + ") [0-9]{{2}} "
    "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] (PST|PDT) [0-9]{{4}}') "
    "THEN try_strptime(substr({d}, 5, 15) || ' ' || substr({d}, 25, 4), '%b %d %H:%M:%S %Y') "
    "+ CASE substr({d}, 21, 3) WHEN 'PST' THEN INTERVAL 8 HOUR ELSE INTERVAL 7 HOUR END END"
)

# Label of a text by substring match: the label of the lowest priority among hits.
LABEL_SUBSTRING = (
    "COALESCE((SELECT arg_min(l.label, l.priority) FROM lexicon_terms l "
    "WHERE l.task = '{task}' AND contains({lt}, l.term)), '{default}')"
)

WORD_CHAR_RE2 = "[\\p{{L}}\\p{{N}}_]"

# True when term {term} stands as a whole word in lower-cased text {lt}. The text is split
# at the term; between pieces i and i + 1 lies an occurrence, whose neighbours are the
# last character of piece i and the first of piece i + 1 (or, for an empty piece, the
# adjacent occurrence of the term itself, or nothing at either end of the text).
SPLIT = "string_split({lt}, {term})"
BEFORE = (
    "CASE WHEN " + SPLIT + "[i] <> '' THEN right(" + SPLIT + "[i], 1) WHEN i = 1 THEN '' "
    "ELSE right({term}, 1) END"
)
AFTER = (
    "CASE WHEN " + SPLIT + "[i + 1] <> '' THEN left(" + SPLIT + "[i + 1], 1) "
    "WHEN i + 1 = len(" + SPLIT + ") THEN '' ELSE left({term}, 1) END"
)
WORD_HIT = (
    "(contains({lt}, {term}) AND len(list_filter(range(1, len(" + SPLIT + ")), "
    "lambda i: NOT regexp_full_match(" + BEFORE + ", '" + WORD_CHAR_RE2 + "') "
    "AND NOT regexp_full_match(" + AFTER + ", '" + WORD_CHAR_RE2 + "'))) > 0)"
)

# Label of a text by whole-word match.
LABEL_WORD = (
    "COALESCE((SELECT arg_min(l.label, l.priority) FROM lexicon_terms l "
    "WHERE l.task = '{task}' AND " + WORD_HIT.replace("{term}", "l.term") + "), '{default}')"
)


def word_hit(lowered_expr: str, term_expr: str) -> str:
    return WORD_HIT.format(lt=lowered_expr, term=term_expr)


def posted_at(date_expr: str) -> str:
    return POSTED_AT.format(d=date_expr)


def sentiment(text_expr: str, by_word: bool = False) -> str:
    template = LABEL_WORD if by_word else LABEL_SUBSTRING
    return template.format(task="sentiment", lt=full_lower(text_expr), default="Neutral")


def content_type(text_expr: str, by_word: bool = False) -> str:
    template = LABEL_WORD if by_word else LABEL_SUBSTRING
    return template.format(task="content_type", lt=full_lower(text_expr), default="General")


# Posts with instant, UTC day, sentiment and content type of the raw text.
POSTS_CTE = (
    "posts AS (SELECT *, CAST(posted_at AS DATE) AS day FROM (SELECT p.*, "
    + posted_at("p.date") + " AS posted_at, "
    + sentiment("p.text") + " AS sentiment, "
    + content_type("p.text") + " AS content_type FROM raw_posts p))"
)

# Busiest non-null day, earliest on ties, and its window bounds.
PEAK_CTE = (
    "daily AS (SELECT day, count(*) AS count FROM posts GROUP BY day), "
    "peak AS (SELECT day AS peak, day - 3 AS start_day, day + 3 AS end_day FROM daily "
    "WHERE day IS NOT NULL ORDER BY count DESC, day ASC LIMIT 1), "
    "win AS (SELECT posts.*, peak.peak, peak.start_day, peak.end_day FROM posts JOIN peak "
    "ON posts.day BETWEEN peak.start_day AND peak.end_day)"
)
