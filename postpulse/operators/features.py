"""Hashed term-frequency and TF-IDF features as rows of ``(row, bucket, weight)``.

Keeping features as rows (rather than vectors) makes them joinable and testable with
SQL. The IDF table has at most one row per bucket, a bound set by the feature width,
so it is broadcast to weight the term rows without shuffling them.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 10000


def _hashed(df: DataFrame, tokens_col: str, num_features: int) -> DataFrame:
    """``df`` with ``_hashed``, a struct of the ``indices`` and ``values`` of its hashed tokens."""
    vectors = HashingTF(inputCol=tokens_col, outputCol="_vector", numFeatures=num_features).transform(df)
    return vectors.withColumn("_hashed", F.unwrap_udt("_vector")).drop("_vector")


def hash_terms(df: DataFrame, tokens_col: str, keep: tuple[str, ...] = (), num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per (input row, bucket) with the number of the row's tokens in that bucket."""
    pairs = F.explode(F.arrays_zip("_hashed.indices", "_hashed.values"))
    return _hashed(df.select(*keep, tokens_col), tokens_col, num_features).select(*keep, pairs.alias("_term")).select(
        *keep, F.col("_term.indices").alias("bucket"), F.col("_term.values").alias("tf")
    )


def idf_weights(df: DataFrame, tokens_col: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """``bucket``, ``doc_freq`` and ``idf``, ``ln((N + 1) / (doc_freq + 1))``, of each bucket in use.

    One pass counts the ``N`` documents, those without tokens too, along with the buckets:
    bucket -1 stands for the document itself.
    """
    found = F.explode(F.array_prepend("_hashed.indices", F.lit(-1)))
    counts = _hashed(df.select(tokens_col), tokens_col, num_features).select(found.alias("bucket")).groupBy("bucket")
    documents = F.max(F.when(F.col("bucket") == -1, F.col("doc_freq"))).over(Window.partitionBy())
    return (
        counts.agg(F.count(F.lit(1)).alias("doc_freq"))
        .withColumn("idf", F.log((documents + 1.0) / (F.col("doc_freq") + 1.0)))
        .filter("bucket >= 0")
    )


def tfidf(terms: DataFrame, idf: DataFrame) -> DataFrame:
    """Weight every term row by its bucket's IDF; no normalization."""
    return terms.join(F.broadcast(idf.select("bucket", "idf")), "bucket").withColumn("weight", F.col("tf") * F.col("idf"))
