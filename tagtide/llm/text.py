"""Words of Arrow text columns as numpy arrays, and XXH64 over many byte ranges at once.

A text column is seen as one array of UTF-8 bytes plus the byte position where
each text begins.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import as_strided

# Texts are handled in runs of about this many bytes, which bounds the arrays of a task.
SLICE_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(members: Iterable[int]) -> np.ndarray:
    """A 256-entry table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = byte_set(b" \t\n\x0b\x0c\r")
# Everything in ASCII but letters and digits.
NOT_ALNUM = byte_set(b for b in range(128) if not chr(b).isalnum())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the positions where its texts begin, plus the end."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
           ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield runs of rows with about ``limit`` bytes of text, their bytes and text bounds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
            yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = WHITE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the number of words before each text (and in all)."""
    inside = ~separator[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between successive bounds; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


_P = [np.uint64(x) for x in (0, 11400714785074694791, 14029467366897019727, 1609587929392839161,
                             9650029242287828579, 2870177450012600261)]


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of every byte range ``starts[i]:ends[i]``.

    Ranges under 32 bytes are hashed together, eight bytes at a time; longer
    ones go to the xxhash library one by one.
    """
    size = (ends - starts).astype(np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    window = as_strided(padded, (len(data) + 1, 8), (1, 1))
    h = size.astype(np.uint64) + np.uint64(seed) + _P[5]
    short = size < 32
    for k in range(3):
        i = np.flatnonzero(short & (size >= 8 * k + 8))
        lane = window[starts[i] + 8 * k].view("<u8").ravel() * _P[2]
        h[i] = _turn(h[i] ^ (_turn(lane, 31) * _P[1]), 27) * _P[1] + _P[4]
    at = starts + (size & ~7)
    i = np.flatnonzero(short & (size & 4 > 0))
    h[i] = _turn(h[i] ^ (window[at[i]].view("<u4")[:, 0].astype(np.uint64) * _P[1]), 23) * _P[2] + _P[3]
    at[i] += 4
    for k in range(3):
        i = np.flatnonzero(short & ((size & 3) > k))
        h[i] = _turn(h[i] ^ (padded[at[i] + k].astype(np.uint64) * _P[5]), 11) * _P[1]
    h ^= h >> np.uint64(33)
    h *= _P[2]
    h ^= h >> np.uint64(29)
    h *= _P[3]
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(~short):
        h[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes(), seed)
    return h


def word_hashes(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = WHITE
                ) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word with A-Z lower-cased, and the number of words before each text."""
    starts, ends, first = word_spans(data, bounds, separator)
    return xxh64(LOWER[data], starts, ends), first
