"""Allow or block URLs by host and path rules, looked up by hash.

Each URL is expanded into its host suffixes, each with the folders that lead to its path.
Short digest prefixes of these expressions are joined with those of the rules; the few
hits are confirmed by full digest and by the rest of the rule's path. The longest rule
wins. Spark broadcasts a small rule list by itself and shuffles a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts

#: Verdict, host and path of each rule.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
DEFAULT_VERDICT = "allow"
PREFIX_CHARS = 8  # hex characters of a digest, 32 bits

_RULE = "struct<weight:struct<rule:int,host:int>,rule:string,verdict:string>"


def _after_scheme(url: Column) -> Column:
    return F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _prefix(digest: Column) -> Column:
    return F.substring(digest, 1, PREFIX_CHARS)


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def expressions(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """The host suffixes that start at a label, each followed by the folders that lead to the path.

    The empty folder is one of them, so that a rule whose path has no slash is found.
    Nothing is made that is longer, in labels or folders, than the longest rule.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.greatest(F.size(labels) - most_labels + 1, F.lit(1)), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    parts = F.split(_folder(path), "/")
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_folders))),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(folders, lambda p: F.concat(h, F.lit(" "), p))))


def judge_urls(
    urls: DataFrame, rules: DataFrame, url_col: str = "url", id_col: str = "page_id", default: str = DEFAULT_VERDICT
) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. The longest rule wins; of equally long
    ones that with the longer host, then ``block`` over ``allow``. A URL that no rule
    fits gets ``default`` and a null rule, as do null URLs and those without ``://``.
    Rows may repeat and ids may be null. Existing columns of these names are replaced.
    """
    parts = urls.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}
    )
    key = F.sha2(F.concat(F.col("host"), F.lit(" "), _folder(F.col("path"))), 256)
    listed = rules.select(
        _prefix(key).alias("prefix"),
        key.alias("rule_digest"),
        F.col("path").alias("rule_path"),
        F.struct(
            F.struct((F.length("host") + F.length("path")).alias("rule"), F.length("host").alias("host")).alias("weight"),
            F.concat(F.col("host"), F.col("path")).alias("rule"),
            F.col("verdict"),
        )
        .cast(_RULE)
        .alias("match"),
    )
    most = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    wanted = expressions(F.col("host"), F.col("path"), most[0] or 0, most[1] or 0)
    digest = F.sha2(F.col("expression"), 256)
    hits = (
        parts.filter(F.col("host") != "")
        .select(id_col, url_col, "path", F.explode(wanted).alias("expression"))
        .select(id_col, url_col, "path", digest.alias("digest"))
        .withColumn("prefix", _prefix(F.col("digest")))
        .join(listed, "prefix")
        .filter((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    )
    order = F.struct("match.weight", F.col("match.verdict") == "block", "match.rule")
    best = hits.groupBy(F.col(id_col).alias("_id"), F.col(url_col).alias("_url")).agg(F.max_by("match", order).alias("_match"))
    joined = parts.join(best, parts[id_col].eqNullSafe(F.col("_id")) & (parts[url_col] == F.col("_url")), "left")
    return joined.select(
        *[parts[c] for c in parts.columns],
        F.col("_match.rule").alias("rule"),
        F.coalesce("_match.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = texts.read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
