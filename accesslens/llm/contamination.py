"""Benchmark passages inside documents.

A window as long as a benchmark item slides over every text, and the weighted
similarity of their five-word shingles says whether the item is there. The
shingles that a text shares with the benchmark name the items that could
reach the similarity. For each of these, every shared shingle adds its weight
to the windows that it lies in, so all windows are compared exactly in one
pass. Texts without a single shingle of any item are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.arrays import SpanHash, filter_rows, hash_spans, text_slices, words_of

SHINGLE = 5
SIMILARITY = 0.8
_ROUNDING = 1e-9
ITEMS_PER_PASS = 2000  # bounds the index that is sent to the executors
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_INSIDE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Items(NamedTuple):
    """An index over the shingles of some benchmark items."""

    ids: list
    sizes: np.ndarray          # shingles of each item
    totals: np.ndarray         # their weight
    shingles: np.ndarray       # distinct shingles of all items, sorted
    weights: np.ndarray        # of each shingle; one that many items share weighs less
    counts: list[np.ndarray]   # item -> its count of each shingle that it has
    members: list[np.ndarray]  # item -> the places of those shingles
    starts: np.ndarray         # shingle -> start of its holders
    holders: np.ndarray        # the items that have each shingle
    times: np.ndarray          # and how often


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each run of five words, in order."""
    low = _LOWER[data]
    starts, stops, text = words_of(low, offsets, _INSIDE)
    if len(starts) < SHINGLE:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    spans, at = SpanHash(hash_spans(low, starts, stops)), np.arange(len(starts) - SHINGLE + 1)
    at = at[text[at] == text[at + SHINGLE - 1]]
    return spans.of(at, at + SHINGLE), text[at]


def index_items(ids: list, texts: list[str]) -> Items:
    """Indexes benchmark items; those of fewer than five words are left out."""
    (_, data, offsets), = text_slices([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})], max_bytes=1 << 62)
    hashes, text = _shingles(data, offsets)
    shingles, place = np.unique(hashes, return_inverse=True)
    known, sizes = np.unique(text, return_counts=True)
    ends = np.cumsum(sizes)
    members, counts = [], []
    for end, size in zip(ends.tolist(), sizes.tolist(), strict=True):
        member, count = np.unique(place[end - size:end], return_counts=True)
        members.append(member)
        counts.append(count)
    owner = np.repeat(np.arange(len(known)), [len(m) for m in members])
    flat = np.concatenate([*members, np.zeros(0, np.int64)]).astype(np.int64)
    times = np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64)
    by_shingle = np.argsort(flat, kind="stable")
    holders = np.bincount(flat, minlength=len(shingles))
    weights = np.log1p(len(known) / np.maximum(holders, 1))
    totals = np.bincount(owner, times * weights[flat], len(known))
    return Items([ids[i] for i in known], sizes, totals, shingles, weights, counts, members,
                 np.concatenate([[0], np.cumsum(holders)]), owner[by_shingle], times[by_shingle])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range and the place in it of every element of some ranges."""
    which = np.repeat(np.arange(len(starts)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _matches(hashes: np.ndarray, items: Items) -> dict[int, tuple[float, int]]:
    """Item -> best similarity and first word of its windows, for the shingles of one text."""
    place = np.minimum(np.searchsorted(items.shingles, hashes), len(items.shingles) - 1)
    at = np.flatnonzero(items.shingles[place] == hashes)
    at = at[np.argsort(place[at], kind="stable")]
    place = place[at]
    # No window shares more with an item than the whole text does.
    known, own = np.unique(place, return_counts=True)
    which, inner = _ranges(items.starts[known], items.starts[known + 1] - items.starts[known])
    entry = items.starts[known][which] + inner
    shared = np.bincount(items.holders[entry], np.minimum(own[which], items.times[entry]) * items.weights[known][which],
                         len(items.sizes))
    found: dict[int, tuple[float, int]] = {}
    for i in np.flatnonzero(shared >= (SIMILARITY - _ROUNDING) * items.totals).tolist():
        member, count, size = items.members[i], items.counts[i], int(items.sizes[i])
        weight, begin = items.weights[member], np.searchsorted(place, member)
        which, inner = _ranges(begin, np.searchsorted(place, member, "right") - begin)
        last = at[begin[which] + inner]
        # A shingle counts for the windows that begin from ``first`` to ``last``:
        # those that hold it, and not already as many equal ones as the item has.
        first = np.maximum(last - size + 1, 0)
        more = np.flatnonzero(inner >= count[which])
        first[more] = np.maximum(first[more], last[more - count[which[more]]] + 1)
        begins, turn = np.unique(np.concatenate([first, last + 1]), return_inverse=True)
        sums = np.cumsum(np.bincount(turn, np.concatenate([weight[which], -weight[which]])))
        best = int(begins[np.argmax(sums >= sums.max() - _ROUNDING)])
        inside = np.bincount(which[(last >= best) & (last < best + size)], minlength=len(member))
        similarity = float((np.minimum(inside, count) * weight).sum() / (count * weight).sum())
        if similarity >= SIMILARITY:
            found[i] = (similarity, best)
    return found


def _search(data: np.ndarray, offsets: np.ndarray, items: Items) -> Iterator[tuple[int, dict[int, tuple[float, int]]]]:
    """The matches of each text that has any."""
    hashes, text = _shingles(data, offsets)
    if not len(hashes) or not len(items.shingles):
        return
    # A small table of the low bits settles most shingles before the exact look-up.
    table = np.zeros(1 << 20, bool)
    table[items.shingles & np.uint64((1 << 20) - 1)] = True
    maybe = np.flatnonzero(table[hashes & np.uint64((1 << 20) - 1)])
    hit = np.unique(text[maybe[np.isin(hashes[maybe], items.shingles)]])
    for i in hit.tolist():
        a, b = np.searchsorted(text, [i, i + 1])
        if found := _matches(hashes[a:b], items):
            yield i, found


def item_passes(benchmark: DataFrame) -> Iterator[Items]:
    """Indexes of at most about ``ITEMS_PER_PASS`` items of ``benchmark`` (item_id, text) each."""
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    passes = -(-rows.count() // ITEMS_PER_PASS)
    for i in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).orderBy("item_id", "text").collect()
        yield index_items([r[0] for r in part], [r[1] for r in part])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``similarity`` (0.8 to 1) and
    ``first_word`` (where the passage begins, in words from 0). Null texts and
    null items match nothing, as do items of fewer than five words. A large
    benchmark is searched in several passes over the documents.
    """
    schema = "doc_id bigint, item_id bigint, similarity double, first_word int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for rows, data, offsets in text_slices(batches):
                out = [(rows["doc_id"][i].as_py(), known.ids[item], similarity, first)
                       for i, found in _search(data, offsets, known) for item, (similarity, first) in sorted(found.items())]
                columns = zip(*out, strict=True) if out else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32()), strict=True)],
                    ["doc_id", "item_id", "similarity", "first_word"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that contain no benchmark item."""
    for items in item_passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, shared=shared) -> np.ndarray:
            keep = np.ones(len(rows), bool)
            keep[[i for i, _ in _search(data, offsets, shared.value)]] = False
            return keep

        docs = filter_rows(docs, clean)
    return docs


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark passages in all documents."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
