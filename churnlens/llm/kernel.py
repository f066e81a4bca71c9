"""Vectorised work on the UTF-8 bytes of Arrow string columns, used inside Spark tasks.

Texts are handled in blocks of about 128 kilobytes, so that the working arrays
of one block stay small however many rows Spark puts into a batch. A text is
never split over two blocks. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 128 << 10
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, U64)
_inverse = np.ones(1, U64)

#: One random odd number for each byte value.
BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 63, 256, U64) * U64(2) + U64(1)

#: Bytes that separate words: the space and the controls from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and every other byte to itself.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    h = (h ^ (h >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column one after the other, and the n + 1 bounds of its rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: (first row, bytes, bounds of its rows)."""
    data, bounds = flat(texts)
    row, n = 0, len(bounds) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def _grown(table: np.ndarray, step: int, n: int) -> np.ndarray:
    """Powers of an odd number, extended to n entries by doubling."""
    while len(table) < n:
        table = np.concatenate([table, table * U64(pow(step, len(table), 1 << 64))])
    return table


class SpanHash:
    """Hashes of any spans of one byte array in constant time each, from one prefix sum.

    Equal spans have equal hashes wherever they stand; different spans collide
    with a chance of about 2**-64.
    """

    def __init__(self, data: np.ndarray):
        global _powers, _inverse
        n = len(data)
        _powers, _inverse = _grown(_powers, _BASE, n), _grown(_inverse, pow(_BASE, -1, 1 << 64), n + 1)
        self.sums = np.zeros(n + 1, U64)
        np.cumsum(BYTE_CODES[data] * _powers[:n], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of this width, by its start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * _inverse[:n]) if n > 0 else np.zeros(0, U64)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the number of words before it (n + 1 entries).

    A word is a longest run of bytes that are no separators; it never crosses a row's end.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(IS_SPACE[data], out=inside[: len(data)])
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    firsts = bounds[:-1]
    edge[firsts] = inside[firsts]
    starts = np.flatnonzero(edge)
    last = np.zeros(len(data) + 1, bool)
    last[1:] = inside[:-1] & ~inside[1:]
    cut = bounds[1:-1]
    cut = cut[cut > 0]
    last[cut] = inside[cut - 1]
    return starts, np.flatnonzero(last), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as sorted hashes; a row with fewer words has its whole sequence as one."""
    low = SpanHash(ASCII_LOWER[data])
    starts, ends, firsts = words(data, bounds)
    tokens = low.spans(starts, ends)
    rolled = tokens
    for k in range(1, width):
        rolled = mix(rolled[: len(tokens) - k] * U64(3) + tokens[k:])
    for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            yield np.array([xxhash.xxh3_64_intdigest(tokens[a:b].tobytes())], U64)
        else:
            yield tokens[:0]
