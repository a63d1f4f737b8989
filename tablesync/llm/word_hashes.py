"""Hashing the words of many texts at once, straight from Arrow buffers.

Words are the longest runs without ASCII white space.  A word's hash is a
polynomial over its bytes modulo 2**64, taken as a difference of running sums,
so that a whole block of texts is hashed by a few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_RANDOM = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE_VALUES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Hashes of all words of a batch; text ``i`` owns ``hashes[ptr[i]:ptr[i + 1]]``."""

    hashes: np.ndarray
    ptr: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)]), dtype=np.uint64) for b in (_BASE, inverse))


_POWERS = _powers(2 * BLOCK)


def _block_end(data: np.ndarray, begin: int, end: int) -> int:
    """Where to cut a block so that no word is split: after white space near its end, or at the next one."""
    if end - begin <= BLOCK:
        return end
    spaces = np.flatnonzero(_IS_SPACE[data[begin : begin + BLOCK]])
    if len(spaces):
        return begin + int(spaces[-1]) + 1
    at = begin + BLOCK
    while at < end:
        spaces = np.flatnonzero(_IS_SPACE[data[at : at + BLOCK]])
        if len(spaces):
            return at + int(spaces[0]) + 1
        at += BLOCK
    return end


def hash_words(texts: pa.Array, fold_case: bool) -> Words:
    """Hash the words of each text; ``fold_case`` reads A to Z as a to z.  Null texts have no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin, last = int(offsets[0]), int(offsets[-1])
    while begin < last:
        end = _block_end(data, begin, last)
        block = data[begin:end]
        n = len(block)
        power, inverse = _POWERS if n <= 2 * BLOCK else _powers(n)
        inside = ~_IS_SPACE[block]
        edge = np.zeros(n + 1, bool)
        edge[0] = edge[n] = True
        lo, hi = np.searchsorted(offsets, (begin, end))
        edge[offsets[lo:hi] - begin] = True
        starts = inside & edge[:n]
        starts[1:] |= inside[1:] & ~inside[:-1]
        ends = inside & edge[1:]
        ends[:-1] |= inside[:-1] & ~inside[1:]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[block] * power[:n], dtype=np.uint64)])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        places.append(starts + begin)
        begin = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words of one text, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _PLACE_VALUES[0]
    for j in range(1, size):
        total += words[j : j + n] * _PLACE_VALUES[j]
    return mix(total)
