"""Words of text batches and their rolling hashes, computed on whole byte buffers.

An Arrow string column is one UTF-8 buffer with offsets, so words are found by
looking bytes up in a table and hashed by prefix sums of a polynomial, without
making a Python string per word. Separators are ASCII, hence never part of a
multi-byte character. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 18
PART_BYTES = 3 << 20
PART_ROWS = 2048
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NON_LETTERS = bytes(b for b in range(0x80) if not chr(b).isalnum())

BYTE_BASE = 0x9E3779B97F4A7C15 | 5
WORD_BASE = 0xD6E8FEB86659FD95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(size, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE * 2, 1 << int(n).bit_length())
    up, down = _powers(base, size)
    return up[:n], down[:n]


@lru_cache(maxsize=4)
def byte_values(lower: bool) -> np.ndarray:
    """A random value per byte; with ``lower`` A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        values[65:91] = values[97:123]
    return values


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each begins; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def release_memory() -> None:
    """Hand memory that finished work left free back to the system.

    A Python worker lives on from job to job, and its allocators keep the most that any of them needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def parts(batch: pa.RecordBatch, text: str, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text, a row at least."""
    release_memory()
    sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes + most // PART_ROWS, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of a batch in order: byte spans, and the first word of every text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self.starts), np.uint64)
        values, a = byte_values(lower), 0
        while a < len(out):
            low = self.starts[a]
            b = max(a + 1, int(np.searchsorted(self.starts, low + SLICE)))
            part = values[self.data[low: self.ends[b - 1]]]
            up, down = powers(BYTE_BASE, len(part))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * up, out=total[1:])
            s = self.starts[a:b] - low
            out[a:b] = (total[self.ends[a:b] - low] - total[s]) * down[s]
            a = b
        return mix(out)


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators, never reaching over two texts."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    if not len(word):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    begins, closes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    cut = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[cut] = word[cut]
    cut = cut[cut > 0] - 1
    closes[cut] = word[cut]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def rolling_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every window of ``length`` words within one text.

    Returns the index of each window's first word and the window's hash.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(WORD_BASE, len(hashes))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=total[1:])
    whole = np.ones(n, bool)
    last = np.zeros(len(hashes) + length + 1, np.int32)  # windows that reach over a text's end
    ends = first[1:]
    np.add.at(last, np.maximum(ends - length + 1, first[:-1]), 1)
    np.add.at(last, ends, -1)
    whole = np.cumsum(last[:n]) == 0
    at = np.flatnonzero(whole)
    return at, mix((total[at + length] - total[at]) * down[at])
