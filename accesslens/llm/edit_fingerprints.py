"""Document fingerprints from a randomised edit embedding.

All texts are walked with the same coins: at step t the walk writes down the
letter it stands on, and a coin that depends on t and the letter says whether
it moves on. After an insertion or a deletion two walks soon meet again, so
texts that are a few edits apart write almost the same sequence: edit
distance has become Hamming distance. A fingerprint samples that sequence at
128 steps, one hexadecimal digit each. The sampled steps depend on the text's
length so that a slightly longer text keeps almost all of them.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.arrays import code_points, mix, text_slices
from accesslens.session import checkpointed

DIGITS = 128
BANDS = 16
LIKENESS = 0.8
PERIOD = 4096  # the coins repeat after so many steps
SLICE = 8 << 20
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


@functools.cache
def _stays() -> np.ndarray:
    """Steps that the walk stays on a letter of each of 256 classes, by step of arrival."""
    coins = np.random.default_rng(1).integers(0, 2, (256, PERIOD), np.int8)
    coins[:, -1] = 1
    stays = np.empty((256, PERIOD), np.int32)
    wait = np.ones(256, np.int32)
    for step in range(PERIOD - 1, -1, -1):
        wait = np.where(coins[:, step] == 1, 1, wait + 1)
        stays[:, step] = wait
    return stays.ravel()


@functools.cache
def _jumps() -> np.ndarray:
    """Per digit, the rising steps at which a growing text changes the step it samples."""
    rng = np.random.default_rng(2)
    out = np.full((DIGITS, 72), np.iinfo(np.int64).max)
    for row in out:
        step = 0
        for i in range(len(row)):
            row[i] = step
            step = int((step + 1) / (1 - rng.random()))
            if step > 1 << 50:
                break
    return out


def sampled_steps(lengths: np.ndarray) -> np.ndarray:
    """The sampled steps, uniform over about two steps a letter, for texts of these lengths."""
    steps, spans = _jumps(), np.maximum(2 * lengths, 1)
    last = np.zeros((len(lengths), DIGITS), np.int64)
    for column in steps.T:
        last = np.where(column < spans[:, None], column, last)
    return last


def _walk(letters: np.ndarray, begins: np.ndarray, lengths: np.ndarray, clock: np.ndarray) -> np.ndarray:
    """The step of arrival at every letter of the spans, in one flat array; ``clock`` ends past the last."""
    times = np.zeros(len(letters), np.int64)
    stays, order = _stays(), np.argsort(-lengths, kind="stable")
    now, at, sizes = clock[order], begins[order], lengths[order]
    live = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
    for i, n in enumerate(live.tolist()):
        places, moment = at[:n] + i, now[:n]
        times[places] = moment
        moment += stays[letters[places] + (moment & (PERIOD - 1))]
    clock[order] = now
    return times


def _digits(chars: np.ndarray) -> np.ndarray:
    slots = np.arange(DIGITS, dtype=np.uint64) << np.uint64(32)
    return (mix(chars.astype(np.uint64) + slots + np.uint64(1)) >> np.uint64(60)).astype(np.uint8)


def _sample(points: np.ndarray, times: np.ndarray, begins: np.ndarray, lengths: np.ndarray,
            ends: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The letters the walks stand on at the given steps; 0x110000 before the span or past its end."""
    out = np.full(steps.shape, 0x110000, np.int64)
    for i, (a, n) in enumerate(zip(begins.tolist(), lengths.tolist(), strict=True)):
        if n:
            place = np.searchsorted(times[a:a + n], steps[i], "right") - 1
            out[i] = np.where((place >= 0) & (steps[i] < ends[i]), points[a + np.maximum(place, 0)], 0x110000)
    return out


def fingerprints(points: np.ndarray, bounds: np.ndarray, tails: tuple[np.ndarray, np.ndarray] | None = None,
                 ) -> tuple[np.ndarray, np.ndarray | None]:
    """Digits of every text, and of the text whose last quarter is replaced by its tail."""
    classes = (mix(points.astype(np.uint64)) >> np.uint64(56)).astype(np.int64) * PERIOD
    begins, lengths = bounds[:-1], np.diff(bounds)
    ends = np.zeros(len(lengths), np.int64)
    times = _walk(classes, begins, lengths, ends)
    own = _digits(_sample(points, times, begins, lengths, ends, sampled_steps(lengths)))
    if tails is None:
        return own, None
    tail_points, tail_bounds = tails
    kept, added = lengths - lengths // 4, np.diff(tail_bounds)
    steps = sampled_steps(kept + added)
    middle = ends.copy()
    cut = lengths > kept
    middle[cut] = times[(begins + kept)[cut]]
    head = _sample(points, times, begins, kept, middle, steps)
    classes = (mix(tail_points.astype(np.uint64)) >> np.uint64(56)).astype(np.int64) * PERIOD
    ends = middle.copy()
    times = _walk(classes, tail_bounds[:-1], added, ends)
    rest = _sample(tail_points, times, tail_bounds[:-1], added, ends, steps)
    return own, _digits(np.where(steps < middle[:, None], head, rest))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal digits, less what chance gives, from 0 (unrelated) to 1 (equal)."""
    return np.clip(((a == b).mean(1) * 16 - 1) / 15, 0, 1)


def _strings(digits: np.ndarray) -> pa.Array:
    flat = _HEX[digits].tobytes()
    return pa.array([flat[i:i + DIGITS].decode() for i in range(0, len(flat), DIGITS)], pa.string())


FIELDS = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
EDGE = FIELDS + ", edge string, place int, text string"


def _compare(ids: pa.Array, texts: pa.Array, following: pa.Array) -> list[pa.Array]:
    """The FIELDS of texts, each followed by the text at the same place of ``following``."""
    n = len(ids)
    both = pa.concat_arrays([texts.cast(pa.string()), following.cast(pa.string())])
    (_, data, offsets), = text_slices([pa.RecordBatch.from_arrays([both], ["text"])], max_bytes=1 << 62)
    points, bounds = code_points(data, offsets)
    lengths, own = np.diff(bounds), bounds[:n + 1]
    sizes = np.minimum(lengths[:n] // 4, lengths[n:])
    tail_bounds = np.concatenate([[0], np.cumsum(sizes)])
    tail = points[np.repeat(bounds[n:-1] - tail_bounds[:-1], sizes) + np.arange(tail_bounds[-1])]
    mine, edited = fingerprints(points[:own[-1]], own, (tail, tail_bounds))
    # Texts follow each other, so all but the last one's follower are known already.
    last, _ = fingerprints(points[bounds[-2]:], bounds[-2:] - bounds[-2])
    kept = (own[:-1] + lengths[:n] - lengths[:n] // 4).tolist()
    hashes = [hashlib.sha256((points[a:b].tobytes() + tail[c:d].tobytes()).decode("utf-32-le").encode()).hexdigest()
              for a, b, c, d in zip(own[:-1].tolist(), kept, tail_bounds[:-1].tolist(), tail_bounds[1:].tolist(),
                                    strict=True)]
    return [ids, pa.array(lengths[:n], pa.int64()), pa.array(hashes), _strings(mine), _strings(edited),
            pa.array(likeness(mine, edited)), pa.array(likeness(mine, np.concatenate([mine[1:], last])))]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (doc_id, text), of its edited text and its likeness to the next.

    The edited text ends in the beginning of the next document instead of its
    own last quarter. Documents follow each other by doc_id (then text, for
    repeated ids; null ids first), and the first follows the last. A null text
    counts as empty. The texts are sorted in one shuffle; only the outermost
    documents of each partition are matched up afterwards.
    """
    names = [f.split()[0] for f in EDGE.split(", ")]

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        place, before = TaskContext.get().partitionId(), None

        def edge(kind: str, row: pa.RecordBatch) -> pa.RecordBatch:
            blank = [pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())]
            return pa.RecordBatch.from_arrays([row["doc_id"], *blank, pa.array([kind]), pa.array([place], pa.int32()),
                                               row["text"].cast(pa.string())], names)

        for rows, _, _ in text_slices(batches, max_bytes=SLICE):
            if before is None:
                yield edge("first", rows.slice(0, 1))
                run = rows
            else:
                run = pa.Table.from_batches([before, rows]).combine_chunks().to_batches()[0]
            if len(run) > 1:
                out = _compare(run["doc_id"][:-1], run["text"][:-1].fill_null(""), run["text"][1:].fill_null(""))
                none = [pa.nulls(len(run) - 1, t) for t in (pa.string(), pa.int32(), pa.string())]
                yield pa.RecordBatch.from_arrays([*out, *none], names)
            before = run.slice(len(run) - 1)
        if before is not None:
            yield edge("last", before)

    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(len(rows)):
                row = rows.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    _compare(row["doc_id"], row["text"].fill_null(""), row["next_text"].fill_null("")), names[:7])

    ordered = docs.select("doc_id", "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = checkpointed(ordered.mapInArrow(walk, EDGE))
    # One row per partition: its last document and the first of the next partition.
    ends = (rows.where("edge is not null").groupBy("place").pivot("edge", ["first", "last"])
            .agg(F.first(F.struct("doc_id", "text"))))
    ends = ends.selectExpr(
        "last.doc_id", "last.text",
        "coalesce(lead(first) over (order by place), first_value(first) over (order by place)).text as next_text")
    return rows.where("edge is null").select(*names[:7]).unionByName(ends.mapInArrow(close, FIELDS))


def _bands() -> list[Column]:
    """Hashes of ``BANDS`` samples of a fingerprint's digits; every digit is in one of them."""
    places = np.random.default_rng(3).permutation(DIGITS).reshape(BANDS, -1)
    return [F.xxhash64(F.lit(i), *[F.substring("fingerprint", int(p) + 1, 1) for p in row])
            for i, row in enumerate(places)]


def _packed() -> Column:
    """The fingerprint as longs of 16 digits each."""
    return F.array(*[F.conv(F.substring("fingerprint", i + 1, 16), 16, -10).cast("bigint")
                     for i in range(0, DIGITS, 16)])


def _alike(a: str, b: str) -> Column:
    """Whether two packed fingerprints have a likeness of at least ``LIKENESS``."""
    other = F.lit(0)
    for i in range(DIGITS // 16):
        bits = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        other += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return ((DIGITS - other) * 16 / DIGITS - 1) / 15 >= LIKENESS


def add_earlier_like(prints: DataFrame) -> DataFrame:
    """Adds ``like_id`` to ``prints`` (doc_id, fingerprint): an earlier document with a fingerprint like its own.

    Documents with equal fingerprints are searched for once. Two different
    fingerprints are compared if they agree in one of their bands, which all
    but a few of those with a likeness of ``LIKENESS`` do, and more above it.
    Each is first compared with the earliest document of each of its bands;
    that settles large groups of near copies with one comparison a band. Those
    still without a match are compared with every earlier document of their
    bands. ``like_id`` is null where none is found and for a null doc_id.
    """
    known = (prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    bands = known.select("first_id", F.explode(F.array(*_bands())).alias("band"))
    shared = (bands.groupBy("band").agg(F.min("first_id").alias("earliest"), F.max("first_id").alias("latest"))
              .where("earliest < latest").drop("latest"))
    members = checkpointed(bands.join(shared, "band"))
    own = known.select("first_id", "fingerprint", _packed().alias("digits"))
    earlier = own.select(F.col("first_id").alias("like_id"), F.col("digits").alias("like_digits"))

    def matches(pairs: DataFrame) -> DataFrame:
        return pairs.where(_alike("digits", "like_digits")).groupBy("fingerprint").agg(F.min("like_id").alias("like_id"))

    tries = members.where("earliest < first_id").selectExpr("first_id", "earliest as like_id").distinct()
    found = checkpointed(matches(tries.join(own, "first_id").join(earlier, "like_id")))
    asking = members.where("earliest < first_id").join(own, "first_id").join(found, "fingerprint", "left_anti")
    # The earliest of each band has been tried.
    others = members.where("earliest < first_id").selectExpr("band", "first_id as like_id").join(earlier, "like_id")
    more = matches(asking.join(others, "band").where("like_id < first_id"))
    likes = (known.join(found.unionByName(more), "fingerprint", "left")
             .select("fingerprint", "first_id", F.col("like_id").alias("other_id")))
    copy = F.when(F.col("first_id") < F.col("doc_id"), F.col("first_id"))
    return (prints.join(likes, "fingerprint", "left")
            .select(*prints.columns, F.when(F.col("doc_id").isNotNull(), F.coalesce("other_id", copy)).alias("like_id")))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Edit fingerprints of every document, with an earlier similar document where there is one."""
    return add_earlier_like(compare_with_next(spark.read.parquet(f"{sf_dir}/documents.parquet")))
