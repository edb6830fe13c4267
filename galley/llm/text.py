"""Whole texts of an Arrow batch as numpy arrays of bytes and word spans.

Tasks work on the UTF-8 bytes of many documents at once, so that splitting and
counting are a few array operations instead of a Python loop over words. All
separators are ASCII bytes, which never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; a longer document is worked on alone.
CHUNK_BYTES = 4 << 20


def byte_table(*values: int) -> np.ndarray:
    """A table of 256 flags, true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


SPACES = byte_table(0x20, *range(0x09, 0x0E))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) in a row and each one's bounds;
    null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Spans:
    """Runs of bytes (words or lines) of several documents.

    Run i is ``data[starts[i]:ends[i]]``; those of document d are numbered
    ``first[d]`` to ``first[d + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def per_document(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The number of the document that each run lies in."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_document())


def runs(inside: np.ndarray, bounds: np.ndarray) -> Spans:
    """Maximal runs of true flags, cut at the documents' bounds."""
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    begins[heads] = inside[heads]
    finishes[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds))


def strings(data: np.ndarray, inside: np.ndarray, spans: Spans) -> pa.LargeStringArray:
    """The runs as strings; ``inside`` flags the bytes that belong to them."""
    ends = np.zeros(len(spans) + 1, np.int64)
    np.cumsum(spans.ends - spans.starts, out=ends[1:])
    return pa.LargeStringArray.from_buffers(len(spans), pa.py_buffer(ends), pa.py_buffer(data[inside]))


def count_in(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are true in each document."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))
