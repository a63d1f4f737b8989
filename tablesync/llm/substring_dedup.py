"""Removal of passages that an earlier document already holds, found by fixed-block anchors.

Every document is cut into blocks of ``BLOCK`` words side by side, which form
the index, and every run of ``BLOCK`` words at any place is a probe.  A passage
of at least ``WINDOW`` = 2 * BLOCK - 1 words covers a whole block of each
document that holds it, so a block that no other document's probe meets lies in
no shared passage.  Around the blocks that are met, all windows of ``WINDOW``
words are compared exactly, by hash; a window whose words start in a document
with a smaller id is removed.  The removed windows of a passage overlap, so the
whole repeat goes, up to its last word.

Probes are reduced to distinct hashes in each task before they are shuffled.  A
chance match of hashes only means that a block is looked at more closely.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.common import measured, packed, row_key, settle
from tablesync.llm.word_hashes import hash_words, run_hashes

BLOCK = 7
WINDOW = 2 * BLOCK - 1
# The end of a span that takes in a whole text.
ALL_WORDS = (1 << 31) - 1
# Words whose hashes a task holds before it passes them on.
TASK_WORDS = 1_500_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(batches: Iterable[pa.RecordBatch], columns: int) -> Iterator[list[tuple]]:
    """Documents as (word hashes, other columns), grouped up to about ``TASK_WORDS`` words."""
    group, held = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            words = hash_words(part.column(0), fold_case=False)
            others = [part.column(i).to_pylist() for i in range(1, columns)]
            for i, rest in enumerate(zip(*others)):
                own = words.hashes[words.ptr[i] : words.ptr[i + 1]]
                if len(own) >= WINDOW:
                    group.append((own.copy(), *rest))
                    held += len(own)
            if held >= TASK_WORDS:
                yield group
                group, held = [], 0
    if group:
        yield group


def _probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of ``BLOCK`` words of many documents: how many hold one (2 stands for more), and whether it is a block."""
    for group in _texts(batches, 2):
        runs = [run_hashes(words, BLOCK) for words, _ in group]
        found, n_docs = np.unique(np.concatenate([np.unique(r) for r in runs]), return_counts=True)
        is_block = np.zeros(len(found), bool)
        is_block[np.searchsorted(found, np.concatenate([r[::BLOCK] for r in runs]))] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(np.minimum(n_docs, 2).astype(np.int32)), pa.array(is_block)],
            names=["hash", "n_docs", "is_block"],
        )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every document, by their place among its blocks."""
    for group in _texts(batches, 2):
        blocks = [run_hashes(words, BLOCK)[::BLOCK] for words, _ in group]
        sizes = [len(b) for b in blocks]
        keys = np.repeat(np.array([key for _, key in group], np.int64), sizes)
        places = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(blocks).view(np.int64)), pa.array(keys), pa.array(places)], names=["hash", "key", "place"]
        )


def _met_blocks(texts: DataFrame) -> DataFrame:
    """The places of each document's blocks that another document's probe meets: ``key, places``."""
    # Tasks have reduced their probes already, so the rows are dealt out before they are grouped, not grouped twice.
    probes = texts.mapInArrow(_probes, "hash long, n_docs int, is_block boolean").repartition("hash")
    # A block's own document is one of those that hold it.
    shared = probes.groupBy("hash").agg(F.sum("n_docs").alias("n_docs"), F.max("is_block").alias("is_block")).where("is_block AND n_docs > 1")
    blocks = texts.mapInArrow(_blocks, "hash long, key long, place int")
    met = blocks.join(measured(settle(shared.select("hash")), 16), "hash", "left_semi")
    return met.groupBy("key").agg(F.collect_list("place").alias("places"))


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around met blocks: those settled within the task, and those to compare with other tasks'.

    A window that starts in several documents of the task is removed from all
    but the first, so each task passes on a window for a single document.
    """
    for group in _texts(batches, 4):
        hashes, docs, starts = [], [], []
        for n, (words, _, _, places) in enumerate(group):
            near = np.unique((np.array(places, np.int64)[:, None] * BLOCK - np.arange(BLOCK)).ravel())
            near = near[(near >= 0) & (near <= len(words) - WINDOW)]
            hashes.append(run_hashes(words, WINDOW)[near])
            docs.append(np.full(len(near), n))
            starts.append(near)
        hashes, docs, starts = map(np.concatenate, (hashes, docs, starts))
        ids = np.array([doc_id for _, _, doc_id, _ in group], np.int64)
        keys = np.array([key for _, key, _, _ in group], np.int64)
        order = np.lexsort((ids[docs], hashes))
        hashes, docs, starts = hashes[order], docs[order], starts[order]
        fresh = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
        first = ids[docs][np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(hashes) else ids[docs]
        later = ids[docs] > first
        ask = ~later
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hashes[ask].view(np.int64)),
                pa.array(ids[docs[ask]]),
                pa.array(keys[docs[ask]]),
                pa.array(starts[ask].astype(np.int32)),
                pa.nulls(int(ask.sum()), pa.list_(pa.int32())),
            ],
            names=["window", "doc_id", "key", "start", "starts"],
        )
        gone = np.flatnonzero(later)[np.argsort(docs[later], kind="stable")]
        owners, cuts = np.unique(docs[gone], return_index=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys[owners]),
                pa.array(ids[owners]),
                pa.array(keys[owners]),
                pa.nulls(len(owners), pa.int32()),
                pa.ListArray.from_arrays(pa.array(np.append(cuts, len(gone)).astype(np.int32)), pa.array(starts[gone].astype(np.int32))),
            ],
            names=["window", "doc_id", "key", "start", "starts"],
        )


def _spans(starts: np.ndarray) -> np.ndarray:
    """Window starts as joined word spans: start, end, start, end ..."""
    starts = np.unique(starts)
    apart = np.flatnonzero(np.diff(starts) > WINDOW) + 1
    return np.stack([starts[np.append(0, apart)], starts[np.append(apart - 1, len(starts) - 1)] + WINDOW], axis=1).ravel()


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [_spans(np.array(x, np.int32)) for x in batch.column("starts").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, pa.list_(pa.int32()))], names=["key", "spans"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """Documents with repeated passages: ``key`` and ``spans``, the word ranges to remove (start, end, ..., end excluded).

    ``key`` is :func:`row_key` of ``doc_id`` and ``text``.  A null id counts as
    larger than all others.  Rows that repeat an id never remove each other's
    words.  Documents of fewer than ``WINDOW`` words are in no row.
    """
    biggest = (1 << 63) - 1
    texts = docs.select("text", row_key("doc_id", "text").alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(biggest)).alias("doc_id")).where("text IS NOT NULL")
    # Of equal texts, the first document stands for all in the search.
    whole = settle(
        texts.select("key", "doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    )
    firsts = whole.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copied = whole.join(measured(settle(firsts), 32), ["a", "b"]).where("doc_id > first_id")
    copies = measured(settle(copied.select("key").distinct()), 16)
    own = texts.join(copies, "key", "left_anti")
    met = settle(_met_blocks(own.select("text", "key")))
    near = own.join(measured(met, 32 + 4 * F.size("places")), "key").select("text", "key", "doc_id", "places")
    windows = near.mapInArrow(_windows, "window long, doc_id long, key long, start int, starts array<int>")
    earliest = F.min("doc_id").over(Window.partitionBy("window", F.col("start").isNull()))
    removed = (
        windows.withColumn("earliest", earliest)
        .where("start IS NULL OR doc_id > earliest")
        .groupBy("key")
        .agg(F.flatten(F.collect_list(F.coalesce("starts", F.array("start")))).alias("starts"))
        .mapInArrow(_joined, "key long, spans array<int>")
    )
    return removed.union(copies.select("key", F.array(F.lit(0), F.lit(ALL_WORDS)).alias("spans")))


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            words = (text or "").encode().split()
            kept = _without(words, spans)
            rows.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        ) if rows else batch.slice(0, 0)


def _without(words: list, spans: list[int] | None) -> list:
    """The words outside all spans; a text of fewer than ``WINDOW`` words loses none."""
    if not spans or len(words) < WINDOW:
        return words
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2]):
        kept += words[at:start]
        at = end
    return kept + words[at:]


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without their repeated words, white space between other words unchanged."""
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            if spans:
                starts = [m.start() for m in _WORD.finditer(text)]
                if len(starts) >= WINDOW:
                    places = [0, *starts[1:], len(text)]  # white space goes with the word before it
                    text = "".join(_without([text[a:b] for a, b in zip(places, places[1:])], spans))
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], names=["key", "cut_text"])


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many are removed, and a digest of those kept.

    Every row of ``docs`` gives one row; a null text has no words.
    """
    found = settle(find_repeats(docs))
    rows = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    joined = rows.join(measured(found, 32 + 4 * F.size("spans")), "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_report, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without passages that an earlier one holds; those left without a word are dropped.

    ``n_chars``, if there is such a column, is counted anew for shortened texts.
    """
    found = settle(find_repeats(docs))
    rows = docs.select("text", row_key("doc_id", "text").alias("key"))
    hit = rows.join(measured(found, 32 + 4 * F.size("spans")), "key").select("key", "text", "spans").dropDuplicates(["key"])
    cut = hit.mapInArrow(_cut, "key long, cut_text string")
    joined = packed(docs, key=row_key("doc_id", "text"), text=F.col("text")).join(cut, "key", "left")
    shortened = F.coalesce(F.col("cut_text") != F.col("text"), F.lit(False))
    emptied = shortened & (F.trim(F.translate("cut_text", "\t\n\x0b\x0c\r", " ")) == "")
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns["text"] = F.when(shortened, F.col("cut_text")).otherwise(F.col("text"))
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(shortened, F.length("cut_text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return joined.where(~emptied).select(*[column.alias(c) for c, column in columns.items()])
