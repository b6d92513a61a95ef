"""Vectorised word scanning of Arrow string columns.

Texts stay in the Arrow buffers Spark hands over: words are found with byte masks and
hashed with prefix sums, so no Python object is made per word. A hash is a 64-bit sum of bytes,
each multiplied by a random number of its place in the word; sequences of words are hashed from
the word hashes in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPAN = 1 << 20
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII byte that is neither digit nor letter ends a word; other bytes belong to words.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of a run of texts: byte bounds, the text each belongs to, and their hashes."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the text bounds of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    if len(column) == 0 or bounds is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each; a longer text makes a range of its own."""
    _, offsets = buffers(column)
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _place_factors(count: int) -> np.ndarray:
    """A random factor for each place in a word."""
    return mix(mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


_FACTORS = _place_factors(_SPAN)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans are in ascending order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        base = start[low]
        high = max(int(np.searchsorted(end, base + _SPAN, side="right")), low + 1)
        stop = end[high - 1]
        size = int(stop - base)
        s, e = start[low:high] - base, end[low:high] - base
        place = np.arange(size) - np.repeat(s, np.diff(s, append=size))
        factors = _FACTORS if size <= _SPAN else _place_factors(size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base:stop] + np.uint64(1)) * factors[place], out=total[1:])
        out[low:high] = mix(total[e] - total[s])
        low = high
    return out


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, hashed: bool = True) -> Words:
    """Maximal runs of non-separator bytes within each text."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    begins[bounds] = inside[bounds]
    ends[bounds - 1] = inside[bounds - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, end, text, hash_spans(data, start, end) if hashed else np.zeros(0, np.uint64))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by first word; bounds of texts are not regarded."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count] * _FACTORS[0]
    for i in range(1, size):
        total += hashes[i : i + count] * _FACTORS[i]
    return mix(total)


def covered(length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in any of the half-open ranges."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, start, 1)
    np.subtract.at(change, end, 1)
    return np.cumsum(change[:-1]) > 0
