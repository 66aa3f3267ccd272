"""Removal of long passages that repeat across documents.

Every run of byte strings is filed under the smallest hash of a short gram
inside it, so equal strings meet under one key wherever they stand. Keys that
only one text has are dropped early. For each other key a suffix array sorts
the strings; neighbours with a common prefix of the full length form an
interval, which holds all occurrences of one repeated string, and every
occurrence outside the interval's smallest document is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.arrays import hash_spans, mix, text_slices

MIN_BYTES = 50
GRAM = 20
GROUP_BYTES = 1 << 20
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_LAST = (1 << 63) - 1


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - (width - size)], values[width - size:])


def _words(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(max(len(data) - 7, 0), f"{order}u8", np.ascontiguousarray(data), strides=(1,))


def _short(keys: np.ndarray) -> np.ndarray:
    """Keys as they are shuffled to find the shared ones: 48 bits, as a chance match only costs a search."""
    return keys >> np.uint64(16)


def string_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last place of each run of neighbouring strings filed under the same key.

    A string is ``length`` bytes of one text; its key depends on nothing else.
    """
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words, count = _words(data), n - GRAM + 1
    grams = np.zeros(count, np.uint64)
    for at in (*range(0, GRAM - 8, 8), GRAM - 8):
        grams = (grams ^ words[at:at + count]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(31)
    keys = np.append(_sliding(mix(grams), length - GRAM + 1, np.minimum), _NONE)
    for end in offsets[1:-1].tolist():
        keys[max(end - length + 1, 0):end] = _NONE
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lasts = np.append(firsts[1:], len(keys)) - 1
    real = keys[firsts] != _NONE
    return keys[firsts[real]], firsts[real], lasts[real]


def repeated_strings(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Whether the string at each start also starts in a text with a smaller owner.

    The suffixes are sorted by their first ``length`` bytes. Below that depth
    intervals of the common-prefix tree are too short, and deeper ones hold
    only strings that this depth has already put together.
    """
    words = _words(data, ">")
    columns = [words[starts + at] for at in (*range(0, length - 8, 8), length - 8)]
    order = np.lexsort(columns[::-1])
    differs = np.zeros(len(order), bool)
    differs[0] = True
    for column in columns:
        column = column[order]
        differs[1:] |= column[1:] != column[:-1]
    intervals = np.flatnonzero(differs)
    smallest = np.minimum.reduceat(owners[order], intervals)
    out = np.empty(len(order), bool)
    out[order] = np.repeat(smallest, np.diff(np.append(intervals, len(order)))) < owners[order]
    return out


def _removed_spans(owners: np.ndarray, data: np.ndarray, offsets: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, start and end of the spans to remove from segments that share a key."""
    # Of equal segments one of the smallest owner is searched. Those of larger
    # owners are removed whole, and the others lose what the searched one loses.
    same = hash_spans(data, offsets[:-1], offsets[1:])
    order = np.lexsort((owners, same))
    new = np.append(True, same[order][1:] != same[order][:-1])
    heads = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    whole = order[owners[heads] < owners[order]]
    begin = np.flatnonzero(new)
    left = order[begin]
    equal = np.add.reduceat((owners[heads] == owners[order]).astype(np.int64), begin)
    # The starts of the strings of the other segments.
    sizes = np.diff(offsets)[left] - length + 1
    base = np.cumsum(sizes) - sizes
    group = np.repeat(np.arange(len(left)), sizes)
    inner = np.arange(len(group)) - np.repeat(base, sizes)
    hit = repeated_strings(data, offsets[left[group]] + inner, owners[left[group]], length)
    group, inner = group[hit], inner[hit]
    cut = np.ones(len(group), bool)
    cut[1:] = (group[1:] != group[:-1]) | (inner[1:] != inner[:-1] + 1)
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(group)) - 1 if len(first) else first
    times = equal[group[first]]
    span = np.repeat(np.arange(len(first)), times)
    segment = order[begin[group[first]][span] + np.arange(len(span)) - np.repeat(np.cumsum(times) - times, times)]
    return (np.concatenate([whole, segment]), np.concatenate([np.zeros(len(whole), np.int64), inner[first][span]]),
            np.concatenate([np.diff(offsets)[whole], inner[last][span] + length]))


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole keys, a megabyte of segments or one key each, from rows sorted by key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        keys, at = batch["key"].to_numpy(), 0
        if held and held[-1]["key"][-1].as_py() != keys[0] and size >= GROUP_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
        bytes_to = np.cumsum(np.diff(np.frombuffer(batch["segment"].cast(pa.large_binary()).buffers()[1], np.int64)[
            batch["segment"].offset:][:len(batch) + 1]))
        for end in ends.tolist():
            done = size + int(bytes_to[end - 1]) - (int(bytes_to[at - 1]) if at else 0)
            if done >= GROUP_BYTES and end < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(at, end - at)])
                held, size, at = [], 0, end
        if at < len(keys):
            held.append(batch.slice(at))
            size += int(bytes_to[-1]) - (int(bytes_to[at - 1]) if at else 0)
    if held:
        yield pa.Table.from_batches(held)


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text) without strings of earlier documents.

    A byte goes if some string of ``length`` bytes that covers it also starts
    in a document with a smaller doc_id; strings are judged on the input. A
    null text is empty, a null doc_id comes after all others, and rows with
    the same doc_id do not count as earlier than each other. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and
    ``removed`` (the spans as start and end).
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') as text").withColumn("text_key", F.xxhash64("text"))
    owner = F.coalesce("doc_id", F.lit(_LAST))
    firsts = texts.groupBy("text_key").agg(F.min(owner).alias("owner"))

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found, starts, _ = string_runs(data, offsets, length)
            row = np.searchsorted(offsets, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(_short(found).view(np.int64)), pa.array(rows["text_key"].to_numpy()[row])], ["key", "text_key"])

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = (batch.filter(pc.invert(batch["later"])) for batch in batches)
        for rows, data, offsets in text_slices(earliest):
            found, starts, lasts = string_runs(data, offsets, length)
            row = np.searchsorted(offsets, starts, "right") - 1
            keep = np.isin(_short(found), rows["keys"].flatten().to_numpy().view(np.uint64))
            found, starts, lasts, row = found[keep], starts[keep], lasts[keep], row[keep]
            sizes = lasts + length - starts
            ends = np.append(0, np.cumsum(sizes))
            content = data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
            segment = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(rows["owner"].to_numpy()[row]), pa.array(rows["text_key"].to_numpy()[row]),
                 pa.array((starts - offsets[row]).astype(np.int32)), segment], ["key", "owner", "text_key", "start", "segment"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            content = table["segment"].combine_chunks()
            content = (content.chunk(0) if isinstance(content, pa.ChunkedArray) else content).cast(pa.large_binary())
            offsets = np.frombuffer(content.buffers()[1], np.int64)[content.offset:content.offset + len(content) + 1]
            data = np.frombuffer(content.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            which, first, last = _removed_spans(table["owner"].to_numpy(), data, offsets - offsets[0], length)
            start = table["start"].to_numpy()[which]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["text_key"].to_numpy()[which]), pa.array((start + first).astype(np.int32)),
                 pa.array((start + last).astype(np.int32))], ["text_key", "first", "last"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            out, later = [], rows["later"].to_pylist()
            for i, spans in enumerate(rows["spans"]):
                text = data[offsets[i]:offsets[i + 1]]
                gone: list[list[int]] = []
                if later[i] and len(text) >= length:
                    gone = [[0, len(text)]]
                elif spans.is_valid:
                    spans = spans.values
                    for a, b in sorted(zip(spans.field("first").to_pylist(), spans.field("last").to_pylist(), strict=True)):
                        if gone and a <= gone[-1][1]:
                            gone[-1][1] = max(gone[-1][1], b)
                        else:
                            gone.append([a, b])
                rest, at = hashlib.sha256(), 0
                for a, b in gone:
                    rest.update(text[at:a])
                    at = b
                rest.update(text[at:])
                out.append((len(text), sum(b - a for a, b in gone), len(gone), rest.hexdigest(), gone))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], *(pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    filed = texts.select("text_key", "text").mapInArrow(keys, "key bigint, text_key bigint")
    filed = filed.selectExpr("text_key", "key", "min(text_key) over (partition by key) as low",
                             "max(text_key) over (partition by key) as high")
    shared = filed.where("low <> high").groupBy("text_key").agg(F.collect_set("key").alias("keys"))
    # Later copies of a text are dropped in the search, not by the join, so that
    # both joins read one shuffle of the texts.
    shared = texts.join(shared.join(firsts, "text_key"), "text_key")
    spans = (shared.select("text_key", "owner", "keys", "text", (owner > F.col("owner")).alias("later"))
             .mapInArrow(segments, "key bigint, owner bigint, text_key bigint, start int, segment binary")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(search, "text_key bigint, first int, last int")
             .groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return (texts.join(firsts.join(spans, "text_key", "left"), "text_key")
            .select("doc_id", "text", (owner > F.col("owner")).alias("later"), "spans")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
                             "removed array<array<int>>"))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier documents hold."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("removed")
