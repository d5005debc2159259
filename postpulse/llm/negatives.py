"""Find hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are stored by dimension. For each anchor the dimensions are read in the order of its
largest components. What the dimensions still unread can add to a score lies between bounds
that follow from their minima and maxima, so most rows are out of the running before all
dimensions are read; the scores of the others are exact.

Anchors and rows are dealt into blocks of a bounded size, and each pair of blocks is a group
of its own: neither a common label nor a large table makes one task larger.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm import vectors
from postpulse.llm.components import written

# Rows, and anchors, in a block at most (on average; blocks are dealt by hash).
BLOCK_ROWS = 1 << 18
# Rows that are scanned together: few at first, to learn what scores to beat.
FIRST_ROWS, MOST_ROWS = 1 << 10, 1 << 14
FOUND = "anchor_id long, bound long, id long, score long"


class Block:
    """Rows stored by dimension and sorted by label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels, self.columns = ids[order], labels[order], np.ascontiguousarray(rows[order].T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def places(self, label: int, same: bool) -> list[tuple[int, int]]:
        """Where the rows with this label lie, or all others."""
        start, end = np.searchsorted(self.labels, [label, label + 1])
        return [(start, end)] if same else [(0, start), (end, len(self.ids))]

    def search(self, anchor: np.ndarray, own_id: int, places: list[tuple[int, int]], windows: list[tuple], keep: int) -> list[tuple]:
        """For each window of scores, both ends included, the ``keep`` first rows, without the anchor's own.

        Returns window number, id and score of each. Higher scores come first, then smaller ids.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        ends = np.sort([weights * self.least[order], weights * self.most[order]], axis=0)
        below, above = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
        steps = sorted({len(order) * part // 8 for part in (0, 4, 5, 6, 7, 8)})
        floors, found = [low for low, _ in windows], [[] for _ in windows]
        highest = max((high for _, high in windows), default=-math.inf)
        for start, end in _pieces(places):
            left, scores = np.arange(start, end), np.zeros(end - start, anchor.dtype)
            for first, last in zip(steps, steps[1:]):
                read = order[first:last]
                values = self.columns[read, start:end] if len(left) == end - start else self.columns[read[:, None], left]
                scores = scores + weights[first:last] @ values
                open_ = (scores + above[last] >= min(floors)) & (scores + below[last] <= highest)
                left, scores = left[open_], scores[open_]
                if not len(left):
                    break
            for w, (_, high) in enumerate(windows if len(left) else []):
                inside = (scores >= floors[w]) & (scores <= high) & (self.ids[left] != own_id)
                if inside.any():
                    best = np.lexsort((self.ids[left[inside]], -scores[inside]))[:keep]
                    rows = zip((-scores[inside][best]).tolist(), self.ids[left[inside]][best].tolist())
                    found[w] = sorted([*found[w], *rows])[:keep]
                    if len(found[w]) == keep:
                        floors[w] = -found[w][-1][0]
        return [(w, i, int(-score)) for w, rows in enumerate(found) for score, i in rows]


def _pieces(places: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    size = FIRST_ROWS
    for start, end in places:
        while start < end:
            yield start, min(start + size, end)
            start, size = start + size, min(2 * size, MOST_ROWS)


def _exact_type(anchors: pa.ChunkedArray, rows: pa.ChunkedArray, dims: int) -> type:
    """The fastest type in which no sum of products loses a digit."""
    largest = [int(np.abs(v.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)).max(initial=0)) for v in (anchors, rows)]
    bound = dims * largest[0] * largest[1]
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def _search_blocks(anchors: DataFrame, rows: DataFrame, dims: int, same: bool, keep: int) -> DataFrame:
    """The rows found for each anchor in each of its windows, best first, over all blocks."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            dtype = _exact_type(left["x"], right["x"], dims)
            block = Block(right["id"].to_numpy(), right["label"].to_numpy(), vectors.matrix(right["x"], dims, dtype))
            queries = vectors.matrix(left["x"], dims, dtype)
            for i, label, bounds, anchor in zip(left["id"].to_pylist(), left["label"].to_pylist(), left["bounds"].to_pylist(), queries):
                windows = [(b["low"], b["high"]) for b in bounds]
                found += [(i, bounds[w]["bound"], n, s) for w, n, s in block.search(anchor, i, block.places(label, same), windows, keep)]
        columns = zip(*found) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "bound", "id", "score"])

    pairs = [df.groupBy("anchor_block", "row_block") for df in (anchors, rows)]
    best = Window.partitionBy("anchor_id", "bound").orderBy(F.col("score").desc(), "id")
    found = pairs[0].cogroup(pairs[1]).applyInArrow(search, FOUND)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep)


def hard_negatives(
    df: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of another label.

    A score is the inner product with the anchor, of components turned into whole numbers by
    ``floor(scale * c)``. A negative scores between ``least_percent`` and ``most_percent`` of
    the positive: closer ones may well be positives that are labelled wrongly. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to smaller ids.

    Rows take no part if the id, the label, the vector or a component is null or not finite.
    Shorter vectors count as ending in zeros. If an anchor's id repeats, its smallest row is
    the anchor, and none of its rows is its partner; other repeated rows count each.
    """
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        vectors.scaled(vector_col, scale).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).filter("id is not null and label is not null and x is not null")
    largest = F.max(F.array_max(F.transform("x", F.abs)))
    count, anchor_count, dims, size = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("x")), largest).first()
    # The narrowest type that holds every component keeps the shuffled blocks small.
    kind = "short" if (size or 0) < 1 << 15 else "int" if size < 1 << 31 else "long"
    rows = rows.withColumn("x", F.col("x").cast(f"array<{kind}>"))
    row_blocks = max(math.ceil(count / BLOCK_ROWS), 2 * df.sparkSession.sparkContext.defaultParallelism)
    anchor_blocks = max(math.ceil(anchor_count / BLOCK_ROWS), 1)
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = rows.select("id", "label", "x", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))

    anchors = written(rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*"))
    whole = F.array(F.struct(F.lit(0).alias("bound"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    deal = lambda df: df.withColumns({"anchor_block": block(anchor_blocks), "row_block": every(row_blocks)})
    closest = _search_blocks(deal(anchors.withColumn("bounds", whole)), dealt, dims or 0, True, positives)
    closest = written(closest.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    score = F.col("positive_score")
    window = F.struct(
        score.alias("bound"), F.ceil(score * least_percent / F.lit(100)).alias("low"), F.floor(score * most_percent / F.lit(100)).alias("high")
    )
    bounds = closest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(window).alias("bounds"))
    found = _search_blocks(deal(anchors.join(bounds, "id")), dealt, dims or 0, False, negatives)
    found = found.select("anchor_id", F.col("bound").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return closest.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
