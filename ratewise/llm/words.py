"""Words, shingles and lines of many texts at once, as NumPy arrays.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  The functions work on the
UTF-8 buffer of an Arrow string column, a block of a few rows at a time, so
memory follows the block size and the longest single text.  Hashes are 64 bits
wide and depend on the text alone, never on the batch it came in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_rng = np.random.default_rng(20240229)
#: One random odd number for each byte value, and the multipliers of the polynomial hashes.
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), list(SPACES))
WORD_CODES = np.where(IS_SPACE, np.uint64(0), BYTE_CODES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Block:
    """Consecutive rows: their UTF-8 bytes and where each row begins and ends in them."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of a string column in blocks of about ``block_bytes``; null reads as the empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1 + column.offset)[column.offset:]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1)
        yield Block(raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    out = np.full(n, BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of each span of ``codes`` from one start to the next; zero codes at a span's end do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(codes))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(codes[starts[0]:] * powers(int(lengths.max()))[place], starts - starts[0]))


@dataclass
class Words:
    """The words of a block: hash and first byte of each, and each row's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def words(block: Block, lower: bool = False) -> Words:
    data = LOWER[block.data] if lower else block.data
    inside = ~IS_SPACE[data]
    first = np.ones(len(data) + 1, bool)
    first[1:len(data)] = ~inside[:-1]
    first[block.bounds] = True
    starts = np.flatnonzero(inside & first[:-1])
    return Words(span_hashes(WORD_CODES[data], starts), starts, np.searchsorted(starts, block.bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, np.uint64(size), np.uint64)
    for k in range(size):
        out = out * BASE + hashes[k:k + n]
    return mix(out)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's set of ``size``-word shingles over lower-cased (A-Z) words, as sorted distinct hashes.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    for block in blocks(column):
        found = words(block, lower=True)
        runs = windows(found.hashes, size)
        for a, b in zip(found.bounds[:-1], found.bounds[1:]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                yield windows(found.hashes[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)
