"""Texts of Arrow batches as flat byte arrays, and the words, lines and hashes found in them.

The operators of this package run inside ``mapInArrow``: Spark deals out the rows, and each task works
on the UTF-8 bytes of many texts at once with numpy. White space is ASCII white space (space, tab to
carriage return) and a word is a run of anything else.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)


def unused_name(columns: list[str], name: str) -> str:
    """``name``, longer by underscores if a column already begins with it."""
    while any(column.lower().startswith(name) for column in columns):
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64) + _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_BYTE_VALUES = BYTE_VALUES[_LOWER]
_BASE = int(mix(np.array([7]))[0]) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose texts hold about ``limit`` bytes, so that memory stays
    bounded by the limit or by the longest single text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (one more offset than texts). Null: empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def count_by_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n of a number modulo 2^64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class RangeHashes:
    """64-bit hashes of any byte ranges of an array, by differences of one running polynomial sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> None:
        self._down = _powers(_INVERSE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(_BASE, len(data))[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of many texts: byte range and text number of each, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edge = offsets[inside[offsets] & inside[offsets + 1]]  # one text ends in a word and the next begins with one
    starts[edge] = ends[edge] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)
