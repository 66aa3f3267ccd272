"""Exact nearest vectors by inner product, from an impact-ordered index.

Components are whole numbers. In each block of vectors, a component's posting
belongs to a segment by its impact (how large it is, in steps of four). For a
block of queries the segments are added up from the highest impact down. What
the open segments can still add to a pair is bounded by the sizes of both
vectors. Once few pairs can still reach a query's best scores, those are
scored exactly and all others are proven to be out.

Queries pass through the cluster in blocks of a fixed size, each compared with
all vectors where they are stored; only each partition's best matches move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.session import work_dir

SCALE = 256
TOP = 5
# Numbers of a query block that is sent to every executor: 32 MB.
QUERY_NUMBERS = 1 << 22
# Queries and vectors compared at a time in a task.
QUERIES, VECTORS = 1024, 4096
# Pairs scored exactly at a time, and the share of open pairs from which on segments are left aside.
EXACT_PAIRS, FEW_OPEN = 1 << 15, 0.002
# Larger components are held at this bound, so that scores fit a 64-bit number.
LARGEST = 1 << 26
NO_ID = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min

# Each query's five best other rows, for a small table.
NEAREST_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_sum(list_transform(range(1, len(q.v) + 1), lambda i: q.v[i] * c.v[i])) AS BIGINT) AS score
    FROM whole q JOIN whole c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
), ranked AS (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
           vec_id, score
    FROM pairs
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""


def whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part, and their components as whole numbers; short vectors are filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    usable = pc.is_valid(column).to_numpy(zero_copy_only=False).copy()
    usable[rows[~np.isfinite(values)]] = False
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.nan_to_num(values)
    return usable, np.clip(np.floor(SCALE * out[usable]), -LARGEST, LARGEST)


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _first_of_each(group: np.ndarray, ids: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` places of each group, by ``order`` and then id; a repeated row counts once."""
    places = np.lexsort((ids, order, group))
    keys = np.stack([group[places], order[places], ids[places]])
    places = places[np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))[:len(places)]]
    ordered = group[places]
    return places[np.arange(len(places)) - np.searchsorted(ordered, ordered) < n]


class ImpactIndex:
    """A block of vectors as posting segments in descending order of impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int) -> None:
        """Of equal vectors only the ``copies`` smallest ids are kept, as no others can be among the best."""
        rows = np.ascontiguousarray(np.column_stack([vectors, np.zeros(len(vectors))]) + 0.0)
        value = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_inverse=True)[1]
        keep = _first_of_each(value, ids, np.zeros(len(ids), np.int64), copies)
        self.ids, self.vectors = ids[keep], vectors[keep]
        impact = np.ceil(np.log2(np.abs(self.vectors) + 1) / 2).astype(np.int8)
        self.segments = []
        for level in range(int(impact.max(initial=0)), 0, -1):
            part = np.where(impact == level, self.vectors, 0)
            rest = np.where(impact < level, self.vectors, 0)
            self.segments.append((part.astype(np.float32), np.sqrt((rest ** 2).sum(1))))
        self.sizes = np.sqrt((self.vectors ** 2).sum(1))

    def possible(self, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The (query, vector) pairs that may be among a query's ``k`` best, given the scores they must reach."""
        weights = queries.astype(np.float32)
        sizes = np.sqrt((queries ** 2).sum(1))[:, None]
        total = np.zeros((len(queries), len(self.ids)), np.float32)
        # Rounding of the single-precision sums, generously.
        slack = sizes * self.sizes * 1e-5 + 1
        open_pairs = np.ones(total.shape, bool)
        for part, rest in self.segments:
            total += weights @ part.T
            reach = sizes * rest + slack
            open_pairs = total + reach >= least[:, None]
            if np.count_nonzero(open_pairs) <= FEW_OPEN * open_pairs.size:
                return np.nonzero(open_pairs)
        if len(self.ids) > k:
            surely = np.partition(total - slack, len(self.ids) - k, 1)[:, len(self.ids) - k]
            open_pairs &= total + slack >= surely[:, None]
        return np.nonzero(open_pairs)

    def exact(self, queries: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
        """The inner product of each pair in whole numbers."""
        queries, vectors = queries.astype(np.int64), self.vectors.astype(np.int64)
        parts = [np.einsum("ij,ij->i", queries[q[i:i + EXACT_PAIRS]], vectors[v[i:i + EXACT_PAIRS]])
                 for i in range(0, len(q), EXACT_PAIRS)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


class BestMatches:
    """The ``k`` best scores of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.own, self.queries, self.k = ids, queries, k
        self.ids = np.full((len(ids), k), NO_ID)
        self.scores = np.full((len(ids), k), NO_SCORE)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        width = max(vectors.shape[1], self.queries.shape[1])
        self.queries = _widened(self.queries, width)
        index = ImpactIndex(ids, _widened(vectors, width), self.k + 1)
        for a in range(0, len(self.own), QUERIES):
            here = slice(a, a + QUERIES)
            # One place more, as the query itself may be among the vectors.
            q, v = index.possible(self.queries[here], self.scores[here, -1].astype(float), self.k + 1)
            other = self.own[here][q] != index.ids[v]
            q, v = q[other], v[other]
            self._merge(here, q, index.ids[v], index.exact(self.queries[here], q, v))

    def _merge(self, here: slice, q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        n = len(self.own[here])
        q = np.concatenate([np.repeat(np.arange(n), self.k), q])
        ids = np.concatenate([self.ids[here].ravel(), ids])
        scores = np.concatenate([self.scores[here].ravel(), scores])
        best = _first_of_each(q, ids, ~scores, self.k)
        place = np.arange(len(best)) - np.searchsorted(q[best], q[best])
        self.ids[here], self.scores[here] = NO_ID, NO_SCORE
        self.ids[here][q[best], place], self.scores[here][q[best], place] = ids[best], scores[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` rows of ``vectors`` closest to each query.

    Both tables have ``vec_id`` and ``embedding``. Components x count as
    floor(256 x), scores are whole inner products, and ties go to the smaller
    id. Rows with a query's own id are no matches of it. Vectors that are null
    or hold a null or non-finite component take no part; of vectors of
    different lengths, the shorter one counts as filled up with zeros. A query
    that comes twice is answered once, a match that comes twice is listed once,
    and an id with several different vectors gets one list for each. Rows without an id can be matches, after
    all others of the same score. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    queries = queries.select(F.col("vec_id").cast("bigint"), "embedding").where(
        "vec_id is not null and embedding is not null").distinct()
    count, width = queries.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    blocks = -(-count * max(width or 1, 1) // QUERY_NUMBERS)
    path = work_dir(spark, "nearest")
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)) == i).toArrow()
        usable, numbers = whole_numbers(block["embedding"])
        sent = spark.sparkContext.broadcast((block["vec_id"].to_numpy()[usable], numbers))
        _matches(vectors, sent, k).write.mode("append").parquet(path)
        sent.destroy()
    return spark.read.schema(schema).parquet(path)


def _matches(vectors: DataFrame, sent: Broadcast, k: int) -> DataFrame:
    """The best matches of one block of queries (ids and components) among all vectors."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(*sent.value, k)
        for batch in batches:
            for a in range(0, len(batch), VECTORS):
                part = batch.slice(a, VECTORS)
                fits, found = whole_numbers(part["embedding"])
                if fits.any():
                    best.add(pc.fill_null(part["vec_id"], int(NO_ID)).to_numpy()[fits], found)
        q, place = np.nonzero(best.scores > NO_SCORE)
        ids = best.ids[q, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(q.astype(np.int64)), pa.array(best.own[q]), pa.array(ids, mask=ids == NO_ID),
             pa.array(best.scores[q, place])], ["query", "query_id", "vec_id", "score"])

    found = vectors.mapInArrow(search, "query bigint, query_id bigint, vec_id bigint, score bigint")
    found = found.distinct()
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
