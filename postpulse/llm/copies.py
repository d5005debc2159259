"""Join documents whose sets of word n-grams are alike, and group near copies.

Two documents are linked when the Jaccard similarity of their shingle sets is at least 80 %.
Shingles are put in one order, rare ones first. If two sets are that similar, then the first
``n / 5 + m`` shingles of each have at least ``m`` in common. A document's prefix is
lengthened, and ``m`` raised with it, the more candidates its shingles are expected to give.
Few documents have enough shared shingles to be read again; these meet in groups around the
document that shares most, where pairs with enough matches are verified on whole sets.

Nothing grows with the square of a group of copies: equal sets are one set, groups are dealt
to tasks in blocks, and a block reports only the links that connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.llm import texts
from postpulse.llm.components import connected_components, written

SIMILARITY_PERCENT = 80
# Counters of the frequency estimate, an array of 2 MB that is broadcast.
COUNTER_BITS = 18
COUNTER_PARTS = 64
# A prefix has at least this many percent of a set as required matches, and at most four times as many.
MATCH_PERCENT = 5
# Shingles in a block of a group; a task holds two blocks.
BLOCK_SHINGLES = 2_000_000


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0).cast(pa.large_binary()):
            if text.is_valid:
                words = texts.word_hashes(text.as_py())
                counts += np.bincount(_counter(texts.windows(words, 5)), minlength=len(counts))
    parts = [part.tobytes() for part in np.split(counts, COUNTER_PARTS)]
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(COUNTER_PARTS), pa.int32()), "counts": parts})


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    if sums:
        yield pa.RecordBatch.from_pydict({"part": pa.array(sums, pa.int32()), "counts": [s.tobytes() for s in sums.values()]})


def shingle_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many shingles of all documents fall to each counter; each counter serves many shingles."""
    schema = "part int, counts binary"
    counted = docs.select(text_col).mapInArrow(_count_shingles, schema)
    total = np.zeros((COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS), dtype=np.int64)
    for row in counted.repartition(COUNTER_PARTS, "part").mapInArrow(_add_counts, schema).collect():
        total[row.part] += np.frombuffer(row.counts, np.int64)
    return total.reshape(-1)


def order_shingles(text: bytes | None, frequencies: np.ndarray, usual: float) -> tuple[np.ndarray, int, int]:
    """A text's shingles from rare to frequent, the length of its prefix and the matches it requires."""
    shingles = texts.shingles(text)
    size = len(shingles)
    if not size:
        return shingles, 0, 0
    frequency = frequencies[_counter(shingles)]
    order = np.argsort(frequency, kind="stable")
    free = size - -(-size * SIMILARITY_PERCENT // 100)
    # The candidates expected from the shortest prefix, in doublings over the usual number.
    cost = np.log2(max(frequency[order[: free + 1]].mean() / usual, 1))
    matches = 1 + size * MATCH_PERCENT * (1 + min(int(cost), 3)) // 100
    return shingles[order], free + matches, matches


def _sketch(docs: DataFrame, text_col: str, shared) -> DataFrame:
    """``docs`` with the size and hash of each shingle set and its prefix."""

    def kernel():
        frequencies, usual = shared.value

        def sketch(text: bytes | None) -> tuple:
            ordered, prefix, _ = order_shingles(text, frequencies, usual)
            key = texts.mix(np.array([texts.mix(ordered).sum(dtype=np.uint64) + np.uint64(len(ordered))])).view(np.int64)[0]
            return len(ordered), int(key), ordered[:prefix].view(np.int64)

        return sketch

    names = ["n_shingles", "set_key", "prefix"]
    arrow = pa.struct([("n_shingles", pa.int64()), ("set_key", pa.int64()), ("prefix", pa.list_(pa.int64()))])
    run = texts.per_text(kernel, "n_shingles long, set_key long, prefix array<long>", arrow)
    return texts.append(docs, run(F.col(text_col)), names)


def _groups(sets: DataFrame) -> DataFrame:
    """``set_key`` and ``hub``: the groups in which each set meets all that may be like it.

    A set must share ``need`` shingles of its prefix with each of its partners. It may
    therefore stay away from the groups that it shares less than half of that with.
    """
    need = 1 + F.floor(F.col("n_shingles") * (SIMILARITY_PERCENT * MATCH_PERCENT) / 10_000)
    listed = sets.select("set_key", need.alias("need"), F.size("prefix").alias("length"), F.explode("prefix").alias("shingle"))
    shared = listed.groupBy("shingle").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).filter("low != high")
    met = written(listed.join(shared.select("shingle"), "shingle").distinct())
    share = F.count("*") / F.first("length")
    enough = met.groupBy("set_key", "need").agg(share.alias("share"), F.count("*").alias("shared")).filter("shared >= need")
    near = met.select("set_key", "shingle", "need").join(enough.select("set_key", "share"), "set_key")
    hubs = near.groupBy("shingle").agg(F.max(F.struct("share", "set_key"))["set_key"].alias("hub"))
    visits = near.join(hubs, "shingle").groupBy("set_key", "need", "hub").agg(F.count("*").alias("matches"))
    fewest = Window.partitionBy("set_key").orderBy("matches", "hub")
    return (
        visits.withColumn("passed", F.sum("matches").over(fewest.rowsBetween(Window.unboundedPreceding, 0)))
        .filter(2 * F.col("passed") > F.col("need") - 1)
        .select("set_key", "hub")
    )


def link_sets(sets: list[np.ndarray], prefixes: np.ndarray, matches: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links between similar sets do.

    The set that shares most is compared first. A set that is connected with it by then
    needs no comparison of its own, since the others compare themselves with it.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, term, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    in_prefix = np.arange(len(owner)) - begin[owner] < prefixes[owner]

    def index(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_term = chosen[np.argsort(term[chosen], kind="stable")]
        return np.searchsorted(term[by_term], np.arange(len(times) + 1)), owner[by_term]

    full, short = index(np.arange(len(owner))), index(np.flatnonzero(in_prefix))
    common = lambda where, terms: np.bincount(where[1][texts.postings(where[0], terms)], minlength=len(sets))
    group, links = np.arange(len(sets)), []
    hub = int(np.argmax(np.add.reduceat(times[term], begin[:-1]) / sizes))
    for i in [hub, *np.delete(np.arange(len(sets)), hub)]:
        if i != hub and group[i] == group[hub]:
            continue
        terms = term[begin[i] : begin[i + 1]]
        hopeful = (common(short, terms[: prefixes[i]]) >= np.minimum(matches, matches[i])) & (group != group[i])
        if hopeful.any():
            overlap = common(full, terms)
            alike = hopeful & (100 * overlap >= SIMILARITY_PERCENT * (sizes + sizes[i] - overlap))
            for j in np.flatnonzero(alike):
                if group[j] != group[i]:
                    links.append((int(i), int(j)))
                    group[group == group[j]] = group[i]
    return links


def _link_block(rows: pa.Table) -> pa.Table:
    keys, first = np.unique(rows["set_key"].to_numpy(), return_index=True)
    ordered = rows["ordered"].take(pa.array(first))
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in ordered]
    links = link_sets(sets, rows["length"].to_numpy()[first], rows["matches"].to_numpy()[first]) if len(sets) > 1 else []
    a, b = (keys[[pair[side] for pair in links]] if links else np.empty(0, np.int64) for side in (0, 1))
    return pa.table({"a": a, "b": b})


def _links(docs: DataFrame, sets: DataFrame, firsts: DataFrame, id_col: str, text_col: str, shared) -> DataFrame:
    """Pairs of set keys that connect all similar sets."""
    groups = written(_groups(sets))
    wanted = groups.select("set_key").distinct().join(firsts, "set_key").select("set_key", F.col("first").alias("_first"))
    read = docs.select(id_col, text_col).join(wanted, F.col(id_col) == F.col("_first")).select("set_key", text_col)

    def kernel():
        frequencies, usual = shared.value

        def order(text: bytes | None) -> tuple:
            ordered, prefix, matches = order_shingles(text, frequencies, usual)
            return ordered.tobytes(), len(ordered), prefix, matches

        return order

    names = ["ordered", "size", "length", "matches"]
    arrow = pa.struct(list(zip(names, [pa.binary(), pa.int64(), pa.int64(), pa.int64()], strict=True)))
    run = texts.per_text(kernel, "ordered binary, size long, length long, matches long", arrow)
    ordered = written(texts.append(read, run(F.col(text_col)), names).drop(text_col))

    members = groups.join(ordered.select("set_key", "size"), "set_key")
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = groups.join(blocks, "hub").select("set_key", "hub", own.alias("own"), other.alias("other"))
    tasks = dealt.select("set_key", "hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return tasks.join(ordered, "set_key").groupBy("hub", "i", "j").applyInArrow(_link_block, "a long, b long")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    Documents are in one component when a chain of links connects them; it is named by its
    smallest id. A text without words has no shingles and is alone; a text of under five
    words has one, its whole sequence. Rows with a null id are counted but not linked and
    have a null component. Equal ids should have equal texts. Sets are told apart by 64-bit
    hashes.
    """
    frequencies = shingle_frequencies(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((frequencies, max(float(np.median(frequencies)), 1.0)))
    sets = written(_sketch(docs.select(id_col, text_col), text_col, shared).drop(text_col))
    linkable = sets.filter((F.col("n_shingles") > 0) & F.col(id_col).isNotNull())
    firsts = written(linkable.groupBy("set_key").agg(F.min(id_col).alias("first")))
    links = _links(docs, linkable, firsts, id_col, text_col, shared)
    name = lambda side: firsts.select(F.col("set_key").alias(side), F.col("first").alias(f"first_{side}"))
    named = links.join(name("a"), "a").join(name("b"), "b").select("first_a", "first_b")
    components = connected_components(named)
    placed = firsts.join(components, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id")
    )
    alone = sets.filter(F.col("n_shingles") == 0).select(id_col, "n_shingles", F.col(id_col).alias("component_id"))
    unnamed = sets.filter((F.col("n_shingles") > 0) & F.col(id_col).isNull())
    unnamed = unnamed.select(id_col, "n_shingles", F.col(id_col).alias("component_id"))
    return linkable.join(placed, "set_key").select(id_col, "n_shingles", "component_id").union(alone).union(unnamed)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document's shingle set and the group of near copies that it is in."""
    return group_copies(texts.read_table(spark, tables_dir, "documents"))
