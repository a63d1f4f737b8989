"""Spelling variants of frequent words, by blocked products of letter counts.

Words that differ by one inserted, deleted or replaced letter have letter counts
whose squared distance is at most two, and lengths that are equal or next to each
other.  The distances of all words of a block come from one matrix product (the
Gram matrix of their letter counts), and only pairs within that distance are
compared letter by letter.

A block holds words of two adjacent lengths that agree before and after an open
stretch of places, in which alone they may differ.  Blocks start with one half of
the word open; a crowded block is halved again, down to a single open place, so
no block grows with the vocabulary for long and no hot beginning or ending of
words is gathered in one task.  The place where two words first differ lies in
one open stretch only, so every pair comes out exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import ascii_lower, measured, settle

RUN = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# How much more frequent a word must be to count as the right form of another.
MORE_FREQUENT = 5
# A block with more words is halved, as long as more than one place is open.
CROWDED = 2000
# Rows of a matrix product.
TILE = 1000
# a to z, then the 64 letters from U+00C0 on.
_LETTERS = 26 + 64

_BLOCKED = ["length", "first", "last", "word", "n"]


def count_words(docs: DataFrame) -> DataFrame:
    """The vocabulary of ``docs`` (text): ``word, n`` for words that are long and frequent enough.

    Words are the longest runs of Latin letters, with A to Z lower-cased.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), 0)).alias("run")).where(F.length("run") >= LEAST_LETTERS)
    return words.groupBy(ascii_lower(F.col("run")).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def _letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter, a row per word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    column = np.where(letters < 128, letters - 97, letters - 0xC0 + 26)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * _LETTERS + column, minlength=len(words) * _LETTERS).reshape(-1, _LETTERS).astype(float)


def first_edit(a: str, b: str) -> int | None:
    """Where ``a`` first differs from ``b``, which is as long or one letter longer, if one edit is all; else None."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    same_length = len(a) == len(b)
    return at if a != b and a[at + same_length :] == b[at + 1 :] else None


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Both directions of every near pair in whole blocks: ``word, near, near_n``."""
    words, ns = rows["word"].to_pylist(), rows["n"].to_numpy()
    block, length, first, last = (rows[c].to_numpy() for c in ("block", "length", "first", "last"))
    counts = _letter_counts(words)
    squares = (counts * counts).sum(axis=1)
    own_length = np.array([len(w) for w in words])
    shorter = np.flatnonzero(own_length == length)
    found: list[tuple[int, int]] = []
    for start in range(0, len(shorter), TILE):
        tile = shorter[start : start + TILE]
        distances = squares[tile][:, None] + squares - 2 * counts[tile] @ counts.T
        likely = (distances <= 2) & (block[tile][:, None] == block)
        for i, j in zip(*(at.tolist() for at in np.nonzero(likely))):
            a = int(tile[i])
            # Of two words of one length, each meets the other; the second meeting is left out.
            if own_length[j] > own_length[a] or j > a:
                at = first_edit(words[a], words[j])
                if at is not None and first[a] <= min(at, length[a] - 1) < last[a]:
                    found += [(a, j), (j, a)]
    one, other = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in one], pa.string()), pa.array([words[i] for i in other], pa.string()), pa.array(ns[other], pa.int64())],
        names=["word", "near", "near_n"],
    )


def _compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the words of each block, in rows sorted by block; small blocks share a matrix product."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([*held, batch]).combine_chunks()
        blocks = rows["block"].to_numpy()
        ends = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        start = 0
        while len(ends) and start < ends[-1]:
            # As many whole blocks as fit in a tile, but one at least.
            end = int(ends[max(np.searchsorted(ends, start + TILE, "right") - 1, np.searchsorted(ends, start, "right"))])
            yield _compare(rows.slice(start, end - start))
            start = end
        # The last block may go on in the next batch.
        held = rows.slice(start).to_batches()
    if held:
        yield _compare(pa.Table.from_batches(held).combine_chunks())


def _open_halves(rows: DataFrame) -> DataFrame:
    """Each row twice, with the first and the second half of its open places open."""
    middle = F.floor((F.col("first") + F.col("last") + 1) / 2).cast("int")
    halves = F.array(F.struct(F.col("first"), middle.alias("last")), F.struct(middle.alias("first"), F.col("last")))
    return rows.select("length", "word", "n", F.explode(halves).alias("open")).select("length", "open.first", "open.last", "word", "n")


def _with_block(rows: DataFrame) -> DataFrame:
    """Adds ``block``: a hash of what a word holds before and after its open places, counted in the shorter length."""
    before = F.substring("word", F.lit(1), F.col("first"))
    after = F.col("length") - F.col("last")
    end = F.substring("word", F.length("word") - after + 1, after)
    return rows.select(F.xxhash64("length", "first", "last", before, end).alias("block"), *_BLOCKED)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: for each word of ``vocabulary`` (word, n) all others at one edit, with their counts."""
    lengths = F.array(F.length("word") - 1, F.length("word"))
    rows = vocabulary.select(F.explode(lengths).alias("length"), "word", "n")
    rows = rows.select("length", F.lit(0).alias("first"), F.col("length").alias("last"), "word", "n")
    blocks = []
    while True:
        rows = settle(_with_block(_open_halves(rows)))
        sizes = rows.groupBy("block").agg(F.count(F.lit(1)).alias("size"), F.max(F.col("last") - F.col("first")).alias("open"))
        crowded = settle(sizes.where((F.col("size") > CROWDED) & (F.col("open") > 1)).select("block"))
        if crowded.isEmpty():
            break
        crowded = measured(crowded, 8)
        blocks.append(rows.join(crowded, "block", "left_anti"))
        rows = rows.join(crowded, "block", "left_semi")
    dealt = reduce(DataFrame.union, blocks, rows).repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(_compare_blocks, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``forms`` (word, form) from each word ends.

    Each pass doubles the steps taken.  Counts grow with every step, so paths are short and never return.
    """
    reached = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        onwards = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = settle(reached.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        reached = further.select("word", "root")
        if further.where("next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The right form of every frequent word in ``docs`` (text): ``word, form, root, n, n_near, form_n``.

    ``n`` is the word's count and ``n_near`` the number of frequent words at one
    edit.  ``form`` is the most frequent of these (of equal ones the first by code
    points), if it has at least five times the word's count, ``form_n`` its count;
    else both are null.  ``root`` is the last word on the way from form to form, or
    the word itself.  Null and empty texts have no words; repeated rows count again.
    """
    vocabulary = settle(count_words(docs))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    nearest = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    counted = vocabulary.join(nearest, "word", "left")
    right = -F.col("best.order") >= MORE_FREQUENT * F.col("n")
    words = settle(
        counted.select(
            "word", F.when(right, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(right, -F.col("best.order")).alias("form_n")
        )
    )
    roots = _roots(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
