"""Mix sources to target weights by repeating or leaving out documents at random.

Every source gets a mean number of repetitions, its target share of the mixture over its
share of the corpus. Each document draws a count from the Poisson distribution with that
mean, by inverting it at a uniform number hashed from the document's id and a seed. The
copies are then shuffled over the whole output. Runs with one seed give the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts

# Larger means are drawn as the sum of several counts with equal means of this size at most.
LARGEST_MEAN = 500.0
# Sources up to this number are joined as a broadcast table (about 1 KB each).
BROADCAST_SOURCES = 10_000
# Parts that a source is dealt to where there are more sources.
SALTS = 64


def uniform(seed: Column, *keys: Column) -> Column:
    """A number from 0 to below 1, hashed from the keys."""
    return F.shiftrightunsigned(F.xxhash64(seed, *keys), 11) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... until it reaches 1.

    The terms are summed from their logarithms, so that a large mean doesn't underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def add(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(mean / k)
        total = done["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(done["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda done: done["steps"])
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, source_col: str, text_col: str, weights: DataFrame | None, power: float) -> DataFrame:
    """``source`` and the mean number of repetitions, ``rate``, that gives it its weight.

    Sizes are the code points of whole texts. Without ``weights`` (``source``, ``weight``)
    a source weighs its size to ``power``, which lifts small sources. Sources that
    ``weights`` leaves out have rate 0.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0)).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        w = weights.select(F.col("source").alias("_source"), "weight")
        weighed = sizes.join(w, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    share = F.col("weight") / weighed.agg(F.sum("weight")).scalar()
    rate = share * weighed.agg(F.sum("size")).scalar() / F.col("size")
    return weighed.select("source", F.when(F.col("size") > 0, rate).otherwise(0.0).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    power: float = 0.5,
    seed: int = 17,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The mixture: ``docs`` repeated to the weights of their sources, in random order.

    The output is about as large as the input. ``copy`` numbers the repetitions of a
    document from 1; an existing column of that name is replaced. Null is a source like any
    other. Rows that share an id share their count; rows without one share it with equal texts.
    Sources without text are left out.
    """
    rates = repetition_rates(docs, source_col, text_col, weights, power).select(
        F.col("source").alias("_source"), F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int").alias("_draws"), "rate"
    )
    rates = rates.select("_source", "_draws", poisson_steps(F.col("rate") / F.col("_draws")).alias("_steps"))
    same = F.col(source_col).eqNullSafe(F.col("_source"))
    docs = docs.drop("copy")
    if docs.select(source_col).distinct().limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        joined = docs.join(F.broadcast(rates), same)
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        salted = docs.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int"))
        joined = salted.join(rates.withColumn("_part", salts), same & (F.col("_salt") == F.col("_part")))
    key = [F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))]
    count = F.aggregate(
        F.sequence(F.lit(0), F.col("_draws") - 1), F.lit(0),
        lambda total, draw: total + F.size(F.filter("_steps", lambda step: step <= uniform(F.lit(seed) - draw, *key))),
    )
    copies = joined.withColumn("_count", count).filter("_count > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_count"))))
    place = F.xxhash64(F.lit(seed + 1), *key, F.col("copy"))
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").select(*docs.columns, "copy")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, mixed so that each source weighs the square root of its size."""
    return mix_sources(texts.read_table(spark, tables_dir, "documents"))
