"""Hashes of words and of word or byte windows for whole batches of texts, as numpy vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
FACTOR = 0x9E3779B97F4A7C15 | 1
CHUNK_BYTES = 3_000_000
#: Bytes that separate words: blank, tab and line ends.
SPACES = (0x20, *range(0x09, 0x0E))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (the finaliser of splitmix64)."""
    values = (values ^ values >> U(30)) * U(0xBF58476D1CE4E5B9)
    values = (values ^ values >> U(27)) * U(0x94D049BB133111EB)
    return values ^ values >> U(31)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    up, down = np.full(n, FACTOR, U), np.full(n, pow(FACTOR, -1, 1 << 64), U)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U), np.cumprod(down, dtype=U)


def range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:stop]`` for each range, in constant time each after one pass."""
    up, down = _powers(1 << int(len(values)).bit_length())
    sums = np.concatenate([np.zeros(1, U), np.cumsum(values * up[: len(values)], dtype=U)])
    return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(U))


@lru_cache(maxsize=2)
def byte_values(fold_case: bool = False) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=U) * U(FACTOR))
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


def text_bytes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, UTF-8 bytes, borders of the rows in them) for parts of a string column.

    Null counts as empty.  Only a single longer text exceeds ``CHUNK_BYTES``.
    """
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    borders = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(borders, borders[row] + CHUNK_BYTES, "right")) - 1)
        yield row, last, data[borders[row] : borders[last]], borders[row : last + 1] - borders[row]
        row = last


def words_of(data: np.ndarray, borders: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, ...]:
    """(hash, first byte, byte after it) of each word, and the borders of the texts among the words."""
    table = np.ones(257, bool)
    table[list(SPACES)] = table[256] = False
    inside = np.concatenate([table[data], [False]])
    before = np.concatenate([[False], inside[:-1]])
    before[borders] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[borders[1:] - 1] = False
    stops = np.flatnonzero(inside & ~after) + 1
    hashes, table = np.zeros(len(starts), U), byte_values(fold_case)
    first = 0
    while first < len(starts):  # in parts, as a long text's hashes take eight times its size
        last = max(first + 1, int(np.searchsorted(stops, starts[first] + CHUNK_BYTES, "right")))
        part, a = slice(first, last), starts[first]
        hashes[part] = range_hashes(table[data[a : stops[last - 1]]], starts[part] - a, stops[part] - a)
        first = last
    return hashes, starts, stops, np.searchsorted(starts, borders)


def windows_of(borders: np.ndarray, size: int) -> np.ndarray:
    """First places of all windows of ``size`` values that cross no border."""
    n = int(borders[-1])
    room = np.repeat(borders[1:], np.diff(borders)) - np.arange(n)
    return np.flatnonzero(room >= size)
