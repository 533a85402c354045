"""Words of whole Arrow string columns as flat NumPy arrays.

A word is a run of characters other than the ASCII white space ``\\x20`` and
``\\x09-\\x0D``. Words are hashed to 64 bits by one pass of vector arithmetic
over the column's bytes, without making a Python object per word: a word's hash
is a difference of prefix sums of ``table[byte] * BASE ** position``, shifted
back to the word's start. Equal words hash equally in every batch and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For ``translated``: A-Z in small letters.
SMALL_LETTERS = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, max_bytes: int = 256_000) -> Iterator[tuple[int, int, pa.Array]]:
    """``(start, length, texts)`` of runs of rows with at most ``max_bytes`` of text each,
    or a single row where one text is longer; ``texts`` is ``plain``."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    start, total = 0, 0
    for row, size in enumerate([*sizes, max_bytes + 1]):
        if row > start and total + size > max_bytes:
            yield start, row - start, plain(column.slice(start, row - start))
            start, total = row, 0
        total += size


def offsets_of(column: pa.Array) -> np.ndarray:
    """Byte offsets of a large_string array without nulls (one more than its rows)."""
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]


def plain(column: pa.Array) -> pa.Array:
    """The column as large_string with empty texts in place of nulls."""
    return column.cast(pa.large_string()).fill_null("")


def translated(column: pa.Array, table: np.ndarray) -> pa.Array:
    """``column`` (from ``plain``) with every byte replaced by ``table``'s entry for it.
    The table must leave the bytes of other than ASCII characters as they are."""
    offsets = offsets_of(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[data]))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``column`` (from ``plain``), text after text, and
    the offsets of each text's words in that array."""
    offsets = offsets_of(column)
    first, last = int(offsets[0]), int(offsets[-1])
    if last == first:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[first:last]
    bounds = offsets - first
    space = IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = ~space[edges]
    starts = np.flatnonzero(begins)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.where(space, np.uint64(0), BYTE_CODES[data]) * _powers(BASE, len(data)), out=sums[1:])
    # White space adds nothing, so a word may be taken to reach to the next word.
    ends = np.append(starts[1:], len(data))
    hashes = mixed((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, with each text's
    offsets. A text with words but fewer than ``size`` has one shingle of them all."""
    counts = np.diff(offsets)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(shingles)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    at = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], shingles)
    short = np.repeat(np.where(counts < size, counts, size), shingles)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * BASE + (padded[at + k] if not (short <= k).any() else np.where(short > k, padded[at + k], np.uint64(0)))
    return mixed(total), out_offsets


def stretch_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row of the whole array, in the same time for any ``size``."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(BASE, len(words)), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * _powers(BASE_INVERSE, len(words) - size + 1))
