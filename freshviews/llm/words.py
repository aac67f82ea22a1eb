"""Words of many texts at once, as numpy arrays.

An Arrow column of texts is one run of bytes plus row offsets. The functions
here find and hash all words of a chunk of whole rows with a few array passes,
so no Python code runs per word. Hashes are 64-bit; word and window hashes
come from prefix sums of a polynomial in an odd base, which makes any window
length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that one chunk holds at least before it ends; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

#: True for the bytes of a word: all but space and the five controls from tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: True for letters, digits and every byte of a non-ASCII character, so punctuation separates words.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Chunk:
    """Rows ``first_row`` to ``first_row + len(offsets) - 1`` of a column: their bytes and where each starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Byte ranges and hashes of a chunk's words; row ``r`` has the words ``first[r]`` to ``first[r + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and its row offsets; nulls count as empty."""
    column = pc.fill_null(column.cast(pa.binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(column: pa.Array) -> Iterator[Chunk]:
    """Cut a column into chunks of whole rows, so working memory doesn't grow with the batch."""
    data, offsets = flat(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES * 2)
        tables = []
        for base in (_BASE, _INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers = tuple(tables)
    return _powers


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every given range; equal content gives equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(chunk: Chunk, letters: np.ndarray = NOT_SPACE) -> Words:
    """All maximal runs of ``letters`` in the chunk; no word crosses a row."""
    inside = letters[chunk.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = np.unique(chunk.offsets)
    edges = edges[(edges > 0) & (edges < len(inside))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(start, end, range_hashes(chunk.data, start, end), np.searchsorted(start, chunk.offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``size`` words within one row."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(len(last)) + size <= last)
    return at, range_hashes(words.hash, at, at + size)


def list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """One list for each row from its values laid end to end."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)
