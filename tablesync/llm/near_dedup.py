"""Near-duplicate detection with an LSH forest.

A text is the set of its distinct five-word shingles.  Its signature holds one
minimum per hash function, so two signatures agree in each place with the
probability that the sets' similarity gives.  The forest is a number of trees,
each an order of all documents by their signatures, read from another place on.
Documents whose readings start alike form a region of the tree.  In it, those next
to each other share the longest prefix, as deep as the region is crowded; similar
neighbours are put in one group first.  The groups are then compared by whole
signatures, so that no link is lost whose ends do not lie side by side.

Documents with equal sets are reduced to one before the search.  What the search
returns is not pairs but clusters: the documents that a chain of similar
signatures connects.  Inside a cluster all full sets are compared.  Both steps
return a link from the first document of a group to each other one, so a crowd
of texts with a common passage, or a large group of copies, adds as many rows as
it has members, and hides nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import measured, settle, without
from tablesync.llm.components import connected_components
from tablesync.llm.word_hashes import hash_words, mix, run_hashes

SHINGLE = 5
MIN_PERCENT = 75
SIGNATURE = 64
TREES = 16
# Signature places that two documents must share at the start of a tree's reading to meet there.
DEPTH = 2
# Places of the whole signature that a pair must share before its texts are compared.  Of
# pairs with just the similarity asked for, about one in 20,000 shares fewer.
LEAST_AGREEING = 34
# Texts hashed at a time.
ROWS = 500


class Blocks(NamedTuple):
    """How a group of documents is dealt out to tasks, in blocks of which every two meet once.

    Blocks stay at the ``least`` size, which spreads the work, until there are
    ``many``; then they grow up to the ``largest`` size, which saves copies of rows.
    """

    least: int
    many: int
    largest: int


SIGNATURE_BLOCKS = Blocks(500, 8, 4000)
SET_BLOCKS = Blocks(64, 8, 2000)

_FUNCTIONS = np.random.default_rng(7).integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Shingles hashed by all functions at a time, small enough for a processor's cache.
_GROUP = 1 << 16

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
_LINK = "a long, b long"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is a single shingle."""
    for start in range(0, len(texts), ROWS):
        words = hash_words(texts.slice(start, ROWS), fold_case=True)
        for begin, end in zip(words.ptr[:-1], words.ptr[1:]):
            own = words.hashes[begin:end]
            if 0 < len(own) < SHINGLE:
                yield mix(run_hashes(own, len(own)) + np.uint64(len(own)))
            else:
                shingles = np.sort(run_hashes(own, SHINGLE))
                yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if len(shingles) else shingles


def _signatures(sets: list[np.ndarray]) -> list[bytes]:
    """16 bits of the minimum of each non-empty set under every hash function."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    minima = np.stack([np.minimum.reduceat(values * f, starts) >> np.uint64(16) for f in _FUNCTIONS], axis=1)
    return [row.tobytes() for row in minima.astype(np.uint16)]


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text that has words: the size and two checksums of its set, and its signature."""
    for batch in batches:
        rows: list[tuple] = []
        signatures: list[bytes] = []
        group: list[np.ndarray] = []
        held = 0
        for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
            if not len(shingles):
                continue
            sums = np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).view(np.int64)
            rows.append((doc_id, len(shingles), *sums.tolist()))
            group.append(shingles)
            held += len(shingles)
            if held > _GROUP:
                signatures += _signatures(group)
                group, held = [], 0
        if group:
            signatures += _signatures(group)
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([*columns, pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text that has words."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())
            rows = pa.RecordBatch.from_arrays([part.column(0), sets], names=["doc_id", "value"])
            yield rows.filter(pc.greater(pc.binary_length(sets), 0))


class Likeness(NamedTuple):
    """How the rows of a cell compare.

    ``alike`` tells which of the rows ``rest`` are like row ``x``; rows with one
    number in ``group`` are known to be connected by alike ones.
    """

    alike: Callable[[int, np.ndarray], np.ndarray]
    group: np.ndarray


def _by_signature(values: list[bytes]) -> Likeness:
    """Whole signatures that agree in enough places, neighbours in the tree's order first."""
    places = np.frombuffer(b"".join(values), np.uint16).reshape(-1, SIGNATURE)
    order = np.array(sorted(range(len(values)), key=values.__getitem__))
    apart = np.count_nonzero(places[order[1:]] == places[order[:-1]], axis=1) < LEAST_AGREEING
    group = np.empty(len(values), np.int64)
    group[order] = np.cumsum(np.append(False, apart))
    return Likeness(lambda x, rest: np.count_nonzero(places[rest] == places[x], axis=1) >= LEAST_AGREEING, group)


class _Prefixes:
    """Which texts have a shingle among their rarest ones: ``owner`` by ``number``, sorted."""

    def __init__(self, numbers: np.ndarray, owner: np.ndarray):
        order = np.argsort(numbers, kind="stable")
        self.numbers, self.owner = numbers[order], owner[order]

    def holders(self, wanted: np.ndarray) -> np.ndarray:
        first, last = (np.searchsorted(self.numbers, wanted, side) for side in ("left", "right"))
        n = last - first
        return self.owner[np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())]


def _by_set(values: list[bytes]) -> Likeness:
    """Full shingle sets that are similar enough.

    With each text's shingles put in order from rare to common, two texts with
    enough in common share one near the start of both: among the first quarter
    of the larger text and the first seventh of the smaller one.  Only such pairs
    are compared, so texts that share a passage but no more cost next to nothing.
    """
    sizes = np.array([len(v) // 8 for v in values])
    owner = np.repeat(np.arange(len(values)), sizes)
    _, numbers, counts = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ranks = rank[numbers]
    ranks = ranks[np.lexsort((ranks, owner))]
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(ranks)) - starts[owner]
    # At least three quarters of the larger text, and six sevenths of the smaller one, must be in common.
    as_larger, as_smaller = sizes + 1 + (-3 * sizes // 4), sizes + 1 + (-6 * sizes // 7)
    larger, smaller = (_Prefixes(ranks[place < n[owner]], owner[place < n[owner]]) for n in (as_larger, as_smaller))
    own = np.zeros(len(counts), bool)

    def alike(x: int, rest: np.ndarray) -> np.ndarray:
        mine = ranks[starts[x] : starts[x] + sizes[x]]
        likely = np.zeros(len(values), bool)
        likely[smaller.holders(mine[: as_larger[x]])] = True
        likely[larger.holders(mine[: as_smaller[x]])] = True
        found = np.zeros(len(rest), bool)
        own[mine] = True
        for i in np.flatnonzero(likely[rest]):
            y = rest[i]
            common = np.count_nonzero(own[ranks[starts[y] : starts[y] + sizes[y]]])
            found[i] = 100 * common >= MIN_PERCENT * (sizes[x] + sizes[y] - common)
        own[mine] = False
        return found

    return Likeness(alike, np.arange(len(values)))


def _chains(likeness: Likeness) -> Iterator[tuple[int, np.ndarray]]:
    """The first row of every chain of alike rows, with others of the chain; each other row comes once."""
    group = likeness.group
    rest = np.arange(len(group))
    while len(rest) > 1:
        first, reached = int(rest[0]), []
        near = group[rest] == group[first]
        while True:
            members, rest = rest[near], rest[~near]
            reached += members.tolist()
            if len(others := members[members != first]):
                yield first, others
            near = np.zeros(len(rest), bool)
            while reached and len(rest) and not near.any():
                near = likeness.alike(reached.pop(), rest)
            if not near.any():
                break
            near = np.isin(group[rest], group[rest[near]])


def _link_cells(compare: Callable[[list[bytes]], Likeness]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links the alike rows of each cell, in sorted rows of (cell, doc_id, value)."""

    def links(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        docs = rows["doc_id"].to_numpy()
        firsts, others = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start > 1:
                for first, near in _chains(compare(rows["value"].slice(start, end - start).to_pylist())):
                    firsts.append(np.full(len(near), docs[start + first]))
                    others.append(docs[start + near])
        if firsts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (firsts, others)], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            cells = rows["cell"].to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1])
            yield from links(rows, bounds)
            # The last cell may go on in the next batch.
            held = rows.slice(bounds[-1]).to_batches()
        if held:
            rows = pa.Table.from_batches(held).combine_chunks()
            yield from links(rows, np.array([0, len(rows)]))

    return run


def _links(members: DataFrame, values: DataFrame, blocks: Blocks, compare: Callable[[list[bytes]], Likeness]) -> DataFrame:
    """Links (a, b) that connect the documents of each ``key`` whose values are alike, directly or by a chain.

    ``members`` has (key, turn, doc_id), ``values`` has (doc_id, value), which is
    read from byte ``turn`` on and then from its start.  A key with many documents is compared in several tasks.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    size = F.greatest(F.lit(blocks.least), F.least(F.col("n") / blocks.many, F.lit(blocks.largest)))
    numbered = members.join(sizes, "key").withColumn("blocks", F.ceil(F.col("n") / size)).withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.xxhash64("key", F.least("own", i), F.greatest("own", i)))
    dealt = numbered.select("doc_id", "turn", F.explode(meetings).alias("cell")).join(values, "doc_id")
    turned = F.concat(F.substring("value", F.col("turn") + 1, F.length("value")), F.substring("value", F.lit(1), F.col("turn")))
    dealt = dealt.select("cell", "doc_id", F.when(F.col("turn") > 0, turned).otherwise(F.col("value")).alias("value"))
    return dealt.repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(_link_cells(compare), _LINK)


def _clusters(sketches: DataFrame) -> DataFrame:
    """The documents that chains of similar signatures connect: (key, doc_id)."""
    step = 2 * SIGNATURE // TREES
    starts = [
        F.struct(F.xxhash64(F.lit(tree), F.substring("signature", tree * step + 1, 2 * DEPTH)).alias("key"), F.lit(tree * step).alias("turn"))
        for tree in range(TREES)
    ]
    met = sketches.select(F.explode(F.array(*starts)).alias("region"), "doc_id").select("region.key", "region.turn", "doc_id")
    likely = _links(met, sketches.select("doc_id", F.col("signature").alias("value")), SIGNATURE_BLOCKS, _by_signature)
    return settle(connected_components(likely).select(F.col("root").alias("key"), F.lit(0).alias("turn"), F.col("node").alias("doc_id")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that a chain of links connects: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when their sets' common part is at least 75 % of
    their union.  ``component_id`` is the smallest id in the group.  Texts that
    are null or have no words are in no row, nor are rows without an id.  Rows
    that repeat an id are one document, linked by any of its texts.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    sketches = settle(texts.mapInArrow(_sketch, _SKETCH))
    same = sketches.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    members = settle(sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(same, ["set_a", "set_b", "n_shingles"]).select("doc_id", "n_shingles", "first_id"))
    firsts = members.where("doc_id = first_id").groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    distinct = sketches.join(firsts, "doc_id", "left_semi").select("doc_id", "signature")
    clusters = _clusters(distinct)
    named = measured(clusters.select(F.col("doc_id").alias("named")), 16)
    sets = texts.join(named, F.col("doc_id") == F.col("named"), "left_semi").mapInArrow(_sets, "doc_id long, value binary")
    links = _links(clusters, sets, SET_BLOCKS, _by_set)
    copies = members.where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    roots = connected_components(links.union(copies))
    sizes = members.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: the size of its shingle set, its group, and whether it is the one of its group to keep.

    A document without words or text has an empty set and is a group of its own.
    """
    groups = near_duplicates(docs).withColumnRenamed("doc_id", "member")
    joined = docs.select("doc_id").join(groups, F.col("doc_id") == F.col("member"), "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, without those that have a near duplicate with a smaller id."""
    groups = near_duplicates(docs)
    return without(docs, F.col("doc_id"), settle(groups.where("doc_id != component_id").select("doc_id")))
