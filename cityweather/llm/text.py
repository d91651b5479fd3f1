"""Vectorised text primitives on Arrow string columns: chunks, word spans, 64-bit hashes.

Texts are handled as one flat byte array per chunk, so the cost per word is a
few numpy operations, not a Python call. A chunk ends at a document boundary
once it holds ``CHUNK_BYTES`` or ``CHUNK_ROWS`` documents. Memory is therefore bounded by
the chunk size or by the longest single document, whichever is larger.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 10
#: bytes hashed with one table of powers
WINDOW = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def lean(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, which returns its freed memory to the system when the task ends.

    Spark keeps Python workers for later tasks, and allocators keep what they once had.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES, chunk_rows: int = CHUNK_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, document offsets) for runs of rows; a null text is an empty one.

    ``offsets`` has one entry more than the run has documents and starts at 0.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + chunk_rows, len(column))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64, for one window of bytes."""
    steps = np.full(WINDOW, _BASE, dtype=np.uint64)
    back = np.full(WINDOW, pow(_BASE, -1, 2**64), dtype=np.uint64)
    steps[0] = back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _long_sum(data: np.ndarray) -> int:
    """Hash sum of one span that is longer than a window."""
    total = 0
    for at in range(0, len(data), WINDOW):
        part = _BYTE_CODES[data[at : at + WINDOW]]
        total += int((part * _powers()[0][: len(part)]).sum()) * pow(_BASE, at, 2**64)
    return total % 2**64


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal contents wherever they stand.

    The spans stand in order and don't overlap.
    """
    hashes = np.zeros(len(starts), dtype=np.uint64)
    powers, inverse = _powers()
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = first + int(np.searchsorted(ends[first : first + WINDOW], base + WINDOW, side="right"))
        if last == first:
            hashes[first] = _long_sum(data[base : ends[first]])
            first += 1
            continue
        part = _BYTE_CODES[data[base : ends[last - 1]]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        begin = np.minimum(starts[first:last] - base, WINDOW - 1)
        hashes[first:last] = (sums[ends[first:last] - base] - sums[starts[first:last] - base]) * inverse[begin]
        first = last
    return mix(hashes + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document index of every run of bytes other than those ``between`` marks, by default ASCII white space."""
    solid = ~between[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    # a document boundary also ends a word
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def lower_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the index of its document."""
    starts, ends, docs = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), docs
