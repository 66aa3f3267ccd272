"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint is cut into blocks. Two fingerprints that differ in at most d
bits agree in all but d of the blocks, so they meet under the key made of
those blocks. Under each key the fingerprints are compared by Hamming
distance and only a spanning forest of the links found is passed on.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.arrays import text_slices
from accesslens.operators.components import component_ids
from accesslens.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
SPARE_BLOCKS = 3  # blocks that must agree; more make keys rarer and more numerous


def simhash(text: bytes, words: int) -> int:
    """The 64-bit fingerprint of a text: a bit is set if more than half of the shingles' hashes have it.

    Shingles are runs of ``words`` blank-separated words with A-Z lower-cased;
    a shorter text is one shingle and a text without words gives 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = list(itertools.accumulate(map(len, parts), lambda end, size: end + size + 1))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[words - 1:] or ends[-1:], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], "<u8")
    totals = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * totals > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; null texts have no words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            buffer = data.tobytes()
            bits = [simhash(buffer[a:b], words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, bits bigint")


def _block_masks(max_bits: int) -> list[int]:
    """A mask for every choice of the blocks that agree."""
    n = max_bits + SPARE_BLOCKS
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(blocks, SPARE_BLOCKS)]


def _forest(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (by position) that connect what chains of close fingerprints connect, without listing all pairs."""
    links, rest = [], np.arange(len(bits))
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(bits[rest] ^ bits[reached.pop()]) <= max_bits
            found, rest = rest[near], rest[~near]
            links += [(root, x) for x in found]
            reached += found.tolist()
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``prints`` (doc_id, distinct bits) that connect
    everything within ``max_bits`` of each other."""
    masks = np.array(_block_masks(max_bits), np.uint64)

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, bits = rows["doc_id"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
            for i, mask in enumerate(masks):
                key = (bits & mask) * np.uint64(0x9E3779B97F4A7C15)
                key = (key ^ (key >> np.uint64(29))) * np.uint64(2 * i + 1)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids), pa.array(bits.view(np.int64))],
                                                 ["key", "doc_id", "bits"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for rows in itertools.chain(batches, [None]):
            if rows is not None:
                new = [rows[c].to_numpy() for c in ("key", "doc_id", "bits")]
                carried = new if carried is None else [np.concatenate(x) for x in zip(carried, new, strict=True)]
            if carried is None or not len(carried[0]):
                continue
            key, ids, bits = carried
            cuts = np.flatnonzero(np.diff(key)) + 1
            full = len(key) if rows is None else int(cuts[-1]) if len(cuts) else 0
            carried = [x[full:] for x in carried]
            starts = np.concatenate([[0], cuts[cuts < full]]) if full else np.zeros(0, np.int64)
            sizes = np.diff(np.append(starts, full))
            pairs = starts[sizes == 2]
            close = np.bitwise_count(bits[pairs].view(np.uint64) ^ bits[pairs + 1].view(np.uint64)) <= max_bits
            a, b = [ids[pairs[close]]], [ids[pairs[close] + 1]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                if found := _forest(bits[start:start + size].view(np.uint64), max_bits):
                    left, right = np.array(found).T + start
                    a.append(ids[left])
                    b.append(ids[right])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    keyed = prints.select("doc_id", "bits").mapInArrow(keys, "key bigint, doc_id bigint, bits bigint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")


def group_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    The component is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Equal
    fingerprints are joined first, so a large group of copies is one node. A
    null doc_id counts only if no other document has the same fingerprint.
    """
    prints = checkpointed(fingerprint(docs, words))
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    known = nodes.where("first_id is not null").selectExpr("first_id as doc_id", "bits")
    # A repeated doc_id may have several fingerprints; it links them.
    groups = component_ids(close_links(known, max_bits).distinct()).withColumnRenamed("node", "first_id")
    nodes = nodes.join(groups, "first_id", "left").selectExpr("bits", "coalesce(component_id, first_id) as component_id")
    return prints.join(nodes, "bits").select("doc_id", "bits", "component_id")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = group_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
