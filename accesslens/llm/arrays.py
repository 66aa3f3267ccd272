"""Arrow text columns as numpy arrays, in bounded slices.

The operators look at texts as flat arrays over a slice of rows, so the work
per character is done by numpy. A slice holds a few megabytes of text (or one
longer text), which bounds the memory of a task whatever the batch size is.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yields (rows, bytes, offsets): text i is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and byte offsets as code points and code-point offsets."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, starts[offsets]


@functools.cache
def lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles uint64 values one to one, so that their low bits can be used as hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words_of(data: np.ndarray, offsets: np.ndarray,
             inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends and the text of each word.

    ``inside`` says for each of the 256 byte values whether it belongs to a
    word. No word goes on from one text into the next.
    """
    flags = np.zeros(len(data) + 1, bool)
    flags[:-1] = inside[data]
    begins = flags[:-1].copy()
    begins[1:] &= ~flags[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = flags[cuts]
    starts = np.flatnonzero(begins)
    ends = flags[:-1] & ~flags[1:]
    inner = cuts[cuts > 0] - 1
    ends[inner] = flags[inner]
    stops = np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(offsets, starts, "right") - 1


class SpanHash:
    """64-bit hashes of any spans of an array, in a few steps each; equal spans have equal hashes."""

    def __init__(self, values: np.ndarray) -> None:
        n = len(values) + 2
        self.back = _powers(int(_INVERSE), n)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(int(_BASE), n)[:len(values)], out=self.total[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hash of each ``[start, stop)``."""
        sums = (self.total[stops] - self.total[starts]) * self.back[starts]
        return mix(sums + (stops - starts).astype(np.uint64))

    def without(self, starts: np.ndarray, stops: np.ndarray, dropped: np.ndarray) -> np.ndarray:
        """The hash that each ``[start, stop)`` has once the value at ``dropped`` is taken out."""
        sums = ((self.total[dropped] - self.total[starts]) * self.back[starts]
                + (self.total[stops] - self.total[dropped + 1]) * self.back[starts + 1])
        return mix(sums + (stops - starts - 1).astype(np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes."""
    return SpanHash(_BYTE_KEYS[data]).of(starts, stops)


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_CACHED_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _CACHED_POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= 4 * SLICE_BYTES:
            _CACHED_POWERS[base] = known
    return known[:n]


def filter_rows(docs: DataFrame, keep: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray],
                max_bytes: int = SLICE_BYTES) -> DataFrame:
    """The rows of ``docs`` for which ``keep(rows, bytes, offsets)`` of their texts is true, with all columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, max_bytes=max_bytes):
            yield rows.filter(pa.array(keep(rows, data, offsets), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
