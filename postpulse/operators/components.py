"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.plans.workspace import shared_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the session's shared folder, which outlives lost executors."""
    path = posixpath.join(shared_dir(df.sparkSession), f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _largest_first(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smallest_first(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node points to one smaller node that points nowhere itself."""
    ends = edges.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.filter("down > 1 or down = 1 and up = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node that isn't itself the smallest.

    ``edges`` has two columns of one orderable type. The edges are rewritten in turn until
    every node points to the smallest one; the rounds needed grow with the logarithm of the
    longest path. Loops and repeated edges are harmless, edges with a null are left out.
    """
    a, b = edges.columns
    edges = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = written(edges.distinct())
    while not _are_stars(edges):
        edges = written(_smallest_first(written(_largest_first(edges))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
