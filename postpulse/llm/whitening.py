"""Whiten embeddings: turn them to their principal components, each of variance one.

Covariances come from variances alone. For two dimensions, Var(a + b) - Var(a) - Var(b) is
twice their covariance, so it is enough to add up the squares of every dimension and of every
sum of two. The components are whole numbers, and so are all sums: the covariances don't
depend on the order in which tasks finish, and nothing is lost to rounding before the
eigenvectors are computed, from one matrix with a row per dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts, vectors
from postpulse.llm.components import written

# Vectors whose squares are added up at once.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """The principal components of ``count`` distinct vectors, by falling variance.

    ``sums`` holds the sum of each dimension, ``axes`` a unit vector per row, ``variances``
    their variances and ``total`` the sum of all variances. ``error`` is the largest entry of
    the difference between the covariance of the whitened vectors, as measured, and the identity.
    """

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0


def pair_squares(rows: np.ndarray) -> list[int]:
    """The sums of squares of all dimensions and sums of two, in the order of an upper triangle.

    The diagonal holds the squares of the dimensions themselves.
    """
    if len(rows) * (2 * int(np.abs(rows).max(initial=0))) ** 2 >= 1 << 63:
        rows = rows.astype(object)
    sums = []
    for i in range(rows.shape[1]):
        others = rows[:, i:] + rows[:, i : i + 1]
        others[:, 0] = rows[:, i]
        sums += (others * others).sum(axis=0).tolist()
    return sums


def _square_sums(fitted: DataFrame, centre: list[int]) -> dict[int, int]:
    """``pair_squares`` of the centred vectors, by place; one partial row per task and place."""
    dims = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * (dims * (dims + 1) // 2)
        for batch in batches:
            rows = vectors.matrix(batch.column(0), dims) - np.array(centre, np.int64)
            for start in range(0, len(rows), ROWS):
                total = [a + b for a, b in zip(total, pair_squares(rows[start : start + ROWS]))]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total, pa.decimal128(38, 0))], ["place", "squares"])

    found = fitted.select("x").mapInArrow(add, "place int, squares decimal(38,0)").groupBy("place").agg(F.sum("squares"))
    return {place: int(squares) for place, squares in found.collect()}


def fit_whitening(df: DataFrame, x_col: str = "x", components: int | None = None) -> Whitening | None:
    """Fit on each distinct vector of whole numbers once; None if there is none.

    The driver receives two numbers per dimension and one per pair of dimensions, whatever
    the number of rows. Shorter vectors count as ending in zeros. The sums are exact for
    numbers up to 2**40.
    """
    fitted = written(df.select(F.col(x_col).alias("x")).distinct())
    places = fitted.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
    sums = [int(r.s) for r in places.orderBy("place").collect()]
    count = fitted.count()
    if not count:
        return None
    centre = [(2 * s + count) // (2 * count) for s in sums]
    rest = [s - count * c for s, c in zip(sums, centre)]
    squares, dims, place = _square_sums(fitted, centre), len(sums), 0
    variance: dict[tuple[int, int], Fraction] = {}
    for i in range(dims):
        for j in range(i, dims):
            moved = rest[i] + (rest[j] if j > i else 0)
            variance[i, j] = Fraction(count * squares[place] - moved * moved, count * count)
            place += 1
    covariance = np.zeros((dims, dims))
    for i, j in variance:
        both = variance[i, i] if i == j else (variance[i, j] - variance[i, i] - variance[j, j]) / 2
        covariance[i, j] = covariance[j, i] = float(both)
    values, axes = np.linalg.eigh(covariance) if dims else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1][:components], axes.T[::-1][:components]
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]) if dims else np.zeros(0)
    # What rounding leaves of a variance of zero is no variance.
    values = np.where(values > 1e-12 * max(values, default=0.0), values, 0.0)
    model = Whitening(count, sums, axes * signs[:, None], values, float(np.trace(covariance)))
    return replace(model, error=_identity_error(whiten(fitted, model), int((values > 0).sum())))


def _identity_error(whitened: DataFrame, components: int) -> float:
    entry = lambda i: F.col("whitened")[i]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(entry(i), entry(j)) for i, j in pairs]).first() if pairs else []
    return max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs)), default=0.0)


def whiten(df: DataFrame, model: Whitening, x_col: str = "x", out_col: str = "whitened", deviation_col: str = "deviation") -> DataFrame:
    """``df`` with its vectors on the components of ``model``, and how far each lies from the mean.

    ``whitened`` has an entry per component, null where the component has no variance.
    ``deviation`` is the squared distance from the mean times the squared number of fitted
    vectors, a whole number.
    """
    count, dims = model.count, len(model.sums)
    centre = [(2 * s + count) // (2 * count) for s in model.sums]
    rest = [s - count * c for s, c in zip(model.sums, centre)]
    with np.errstate(divide="ignore"):
        scale = np.where(model.variances > 0, 1 / np.sqrt(model.variances), np.nan)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shift = np.array([r / count for r in rest])
        for batch in batches:
            near = vectors.matrix(batch, dims) - np.array(centre, np.int64)
            found = (near - shift) @ model.axes.T * scale
            exact = near.astype(object) * count - np.array(rest, object)
            lengths = (exact * exact).sum(axis=1).tolist() if dims else [0] * len(near)
            flat = pa.array(found.ravel(), from_pandas=True)
            offsets = np.arange(len(near) + 1, dtype=np.int32) * len(model.variances)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, flat), pa.array(lengths, pa.decimal128(38, 0))], ["w", "d"])

    project.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    result = F.arrow_udf(project, "w array<double>, d decimal(38,0)")(F.col(x_col))
    held = df.drop(out_col, deviation_col).withColumn("_projected", result)
    return held.withColumns({out_col: F.col("_projected.w"), deviation_col: F.col("_projected.d")}).drop("_projected")


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """The first components of every embedding, with the share of variance that each explains.

    Embeddings that are null or hold a null or infinite entry are left out. A deviation that
    exceeds the range of a long is null.
    """
    rows = vectors.with_scaled(texts.read_table(spark, tables_dir, "embeddings"), "embedding").select("vec_id", "x")
    model = fit_whitening(rows, components=components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    found = whiten(rows, model)
    explained = F.array(*[F.lit(float(v / model.total) if model.total else None) for v in model.variances]).cast("array<double>")
    parts = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.error).alias("identity_error"),
    )
