"""Counts over a fixed list of codes, listing codes without rows as zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counts_for_codes(df: DataFrame, col: str, codes) -> DataFrame:
    """Rows per code in ``codes``; every listed code appears, with 0 when it has no rows.

    The data side is reduced to one partial count per code before the shuffle, and the
    code list is joined to the (at most ``len(codes)``-row) result, so nothing about
    the join grows with the data. Rows with other codes are not counted.
    """
    codes = list(codes)
    counted = (
        df.filter(F.col(col).isin(codes))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spark = df.sparkSession
    listed = spark.createDataFrame([(c,) for c in codes], f"{col} int")
    return (
        listed.join(counted, col, "left")
        .select(F.col(col).cast("int").alias(col), F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    )


def pair_counts(combos: DataFrame, pairs: dict[str, tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Rows per task and pair of labels, from counts of all labels together.

    ``pairs`` has the two label columns of each task; ``names`` are their names in the result.
    """
    tasks = [
        F.struct(F.lit(task).alias("task"), F.col(a).alias(names[0]), F.col(b).alias(names[1]), "count")
        for task, (a, b) in pairs.items()
    ]
    rows = combos.select(F.explode(F.array(*tasks)).alias("row")).select("row.*")
    return rows.groupBy("task", *names).agg(F.sum("count").alias("count"))
