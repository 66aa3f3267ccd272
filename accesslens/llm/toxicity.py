"""Toxicity scores by the nearest labelled examples.

Texts are compared by exact TF-IDF cosine over the letter groups (four bytes
in a row) that tell toxic from harmless examples. The examples lie in an
inverted index cut into blocks, with each letter group's largest weight in
each block. A search visits the blocks in order of the similarity they could
hold at most and ends when no block can improve its nearest examples, so it
finds exactly what a full comparison would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.arrays import text_slices
from accesslens.llm.sampling import bounded_sample, held_out
from accesslens.session import checkpointed

EXAMPLES_PER_LABEL = 5000
TERMS = 512
MIN_ASSOCIATION = 15.0  # chi-squared; below it a letter group tells little
NEIGHBOURS = 15
BLOCK = 64
TOXIC_FROM = 0.3
BUCKETS = 1 << 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the four bytes from each place on, and whether they lie in one text."""
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, bool)
    low = _LOWER[data]
    grams = np.ndarray(len(low) - 3, np.uint32, low, strides=(1,)) * np.uint32(2654435761) >> np.uint32(12)
    inside = np.ones(len(low), bool)
    for back in (1, 2, 3):
        inside[np.maximum(offsets[1:] - back, 0)] = False
    return grams, inside[:len(grams)]


def _term_counts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of the terms in ``table`` (bucket to term, or -1), by text."""
    grams, inside = _grams(data, offsets)
    terms = table[grams]
    places = np.flatnonzero((terms >= 0) & inside)
    texts = np.searchsorted(offsets, places, "right") - 1
    found, counts = np.unique(texts * BUCKETS + terms[places], return_counts=True)
    return found // BUCKETS, found % BUCKETS, counts


class Examples(NamedTuple):
    """Labelled examples as an inverted index in blocks of ``BLOCK`` examples."""

    table: np.ndarray     # bucket of a letter group -> term, or -1
    idf: np.ndarray       # by term
    weights: np.ndarray   # block x term x example of the block
    largest: np.ndarray   # term x block
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray     # how many labelled documents each example stands for
    without: float        # share of toxic documents among those with none of the terms


def vectors(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1; zero for a text with none of the terms."""
    texts, terms, counts = _term_counts(data, offsets, table)
    out = np.zeros((len(offsets) - 1, len(idf)), np.float32)
    out[texts, terms] = (1 + np.log(counts)) * idf[terms]
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length == 0, 1, length)


def nearest(queries: np.ndarray, index: Examples, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Cosines and positions of the ``k`` nearest examples of every query, position -1 for none."""
    best = np.zeros((len(queries), k), np.float32)
    who = np.full((len(queries), k), -1)
    bounds = queries @ index.largest + 1e-6
    order = np.argsort(-bounds, axis=1, kind="stable")
    active = np.arange(len(queries))
    for turn in range(order.shape[1]):
        blocks = order[active, turn]
        keep = bounds[active, blocks] > np.maximum(best[active].min(1), 2e-6)
        active, blocks = active[keep], blocks[keep]
        if not len(active):
            break
        for block in np.unique(blocks):
            rows = active[blocks == block]
            cosines = np.hstack([best[rows], queries[rows] @ index.weights[block]])
            places = np.tile(np.arange(BLOCK) + block * BLOCK, (len(rows), 1))
            places = np.hstack([who[rows], places])
            top = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
            best[rows], who[rows] = np.take_along_axis(cosines, top, 1), np.take_along_axis(places, top, 1)
    return best, np.where(best > 1e-6, who, -1)


def _choose_terms(examples: DataFrame, sizes: dict[int, int]) -> np.ndarray:
    """The table of the letter groups whose presence depends most on the label."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for rows, data, offsets in text_slices(batches):
            grams, inside = _grams(data, offsets)
            places = np.flatnonzero(inside)
            pairs = np.unique((np.searchsorted(offsets, places, "right") - 1) * BUCKETS + grams[places])
            labels = rows["toxic"].to_numpy()[pairs // BUCKETS]
            for label in (0, 1):
                seen[label] += np.bincount(pairs[labels == label] % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, seen[0][found], seen[1][found])],
                                         ["bucket", "harmless", "toxic"])

    counts = (examples.select("toxic", "text").mapInArrow(count, "bucket bigint, harmless bigint, toxic bigint")
              .groupBy("bucket").agg(F.sum("harmless").alias("a"), F.sum("toxic").alias("b")))
    n0, n1 = float(sizes.get(0, 0)), float(sizes.get(1, 0))
    a, b, n = F.col("a"), F.col("b"), n0 + n1
    chi = n * F.pow(b * n0 - a * n1, 2) / ((a + b) * (n - a - b + 0.5) * max(n0, 1.0) * max(n1, 1.0))
    chosen = (counts.withColumn("chi", chi).where(F.col("chi") >= MIN_ASSOCIATION).where(b * n0 > a * n1)
              .orderBy(F.desc("chi"), "bucket").limit(TERMS).collect())
    table = np.full(BUCKETS, -1, np.int32)
    table[[r["bucket"] for r in chosen]] = np.arange(len(chosen))
    return table


def _document_frequencies(docs: DataFrame, table: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and how many of them have each term."""
    n = int(table.max()) + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n + 1, np.int64)
        for rows, data, offsets in text_slices(batches):
            seen[:n] += np.bincount(_term_counts(data, offsets, table)[1], minlength=n)
            seen[n] += len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 1)), pa.array(seen)], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").sum("n").collect()
    found = np.zeros(n + 1, np.int64)
    for term, total in rows:
        found[term] = total
    return int(found[n]), found[:n]


def learn_examples(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> Examples:
    """Builds the index from about ``per_label`` documents of each label of ``labels`` (doc_id, toxic).

    Held-out documents and null labels are not used. The index has a fixed
    size; the document frequencies in its weights are those of all ``docs``.
    """
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id"))))
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    picked = bounded_sample(known, "toxic", "doc_id", per_label).dropDuplicates(["doc_id"])
    # per_label bounds the broadcast side.
    examples = checkpointed(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    sizes = {r[0]: r[1] for r in examples.groupBy("toxic").count().collect()}
    table = _choose_terms(examples, sizes)
    n, frequency = _document_frequencies(docs, table)
    idf = np.log((n + 1) / (frequency + 1)).astype(np.float32) + 1

    def embed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            made = vectors(data, offsets, table, idf)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["toxic"], pa.array([np.flatnonzero(v).tolist() for v in made], pa.list_(pa.int32())),
                 pa.array([v[v > 0].tolist() for v in made], pa.list_(pa.float32()))],
                ["doc_id", "toxic", "terms", "weights"])

    rows = examples.mapInArrow(embed, "doc_id bigint, toxic int, terms array<int>, weights array<float>").collect()
    share = {label: totals[label] / size for label, size in sizes.items()}
    bare = [r for r in rows if not r["terms"]]
    weight = sum(share[r["toxic"]] for r in bare)
    without = sum(share[r["toxic"]] for r in bare if r["toxic"]) / weight if weight else 0.0
    # Examples with the same leading term lie together, which keeps the blocks' bounds low.
    rows = sorted((r for r in rows if r["terms"]),
                  key=lambda r: (r["terms"][int(np.argmax(r["weights"]))], r["terms"], r["doc_id"]))
    blocks = -(-len(rows) // BLOCK)
    weights = np.zeros((blocks, len(idf), BLOCK), np.float32)
    for i, r in enumerate(rows):
        weights[i // BLOCK, r["terms"], i % BLOCK] = r["weights"]
    toxic = np.array([r["toxic"] for r in rows], np.float32)
    return Examples(table, idf, weights, weights.max(2, initial=0).T.copy(), np.array([r["doc_id"] for r in rows], np.int64),
                    toxic, np.array([share[r["toxic"]] for r in rows], np.float32), without)


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``evidence`` for every row of ``docs``.

    The score is the share of toxic votes among the nearest examples, each
    weighted by its squared cosine and by the documents it stands for.
    ``evidence`` lists the nearest toxic examples. A text with none of the
    terms, null and empty texts included, gets the share of toxic documents
    among such texts.
    """
    index = docs.sparkSession.sparkContext.broadcast(examples)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for rows, data, offsets in text_slices(batches):
            scores, evidence = np.full(len(rows), known.without), [[] for _ in range(len(rows))]
            made = vectors(data, offsets, known.table, known.idf)
            asked = np.flatnonzero(made.any(1))
            if len(asked) and len(known.ids):
                cosines, who = nearest(made[asked], known)
                votes = np.where(who >= 0, cosines ** 2 * known.votes[who], 0)
                total = votes.sum(1)
                found = np.where(total > 0, (votes * known.toxic[who]).sum(1) / np.where(total > 0, total, 1), known.without)
                scores[asked] = np.clip(found, 0, 1)
                for i, near in zip(asked.tolist(), who, strict=True):
                    near = near[near >= 0]
                    evidence[i] = known.ids[near[known.toxic[near] == 1][:3]].tolist()
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(scores, pa.float64()), pa.array((scores >= TOXIC_FROM).astype(np.int32)),
                 pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "predicted", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, score double, predicted int, evidence array<bigint>")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    examples = learn_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, examples).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence")
