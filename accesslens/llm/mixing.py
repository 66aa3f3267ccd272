"""Document rates that bring a corpus to a target mix of domains.

A classifier learned from labelled documents says how likely each document
belongs to each domain. With these soft memberships, a projected-gradient
least-squares fit finds for every document a rate of at least zero (how often
to sample it), so that the expected tokens of each domain match its target
share and the rates stay as close to one as the targets allow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from accesslens.llm.arrays import hash_spans, text_slices, words_of
from accesslens.llm.sampling import bounded_sample, held_out
from accesslens.session import checkpointed

TARGETS = {"good": 0.95, "poor": 0.05}
EXAMPLES_PER_DOMAIN = 5000
MAX_STEPS = 500
TOLERANCE = 1e-6
_WORD = np.array([b not in b" \t\r\n\x0b\x0c" for b in range(256)])


def _classes() -> np.ndarray:
    """A class from 0 to 15 for each byte: white space, digits, letters by case, common marks, the rest."""
    out = np.full(256, 15, np.int64)
    for i, group in enumerate((b" ", b"\t\r\n", b"0123456789", bytes(range(97, 123)), bytes(range(65, 91)),
                               bytes(range(128, 256)), b".", b",", b"!?", b"|", b"#$%&*", b"()[]{}<>", b"'\"", b"-_", b":;/")):
        out[list(group)] = i
    return out


_CLASS = _classes()
FEATURES = 258


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and its features: how often one kind of character
    follows another, how many words repeat the one before, and the length."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    out = np.zeros((n, FEATURES), np.float32)
    kinds, text = _CLASS[data], np.repeat(np.arange(n), sizes)
    pairs = (text[1:] * 256 + kinds[:-1] * 16 + kinds[1:])[text[1:] == text[:-1]]
    out[:, :256] = np.bincount(pairs, minlength=n * 256).reshape(n, 256) / np.maximum(sizes, 1)[:, None]
    starts, stops, text = words_of(data, offsets, _WORD)
    words = np.bincount(text, minlength=n)
    hashes = hash_spans(data, starts, stops)
    again = text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
    out[:, 256] = np.bincount(again, minlength=n) / np.maximum(words, 1)
    out[:, 257] = np.log1p(words)
    return words, out


def learn_domains(docs: DataFrame, labels: DataFrame, per_domain: int = EXAMPLES_PER_DOMAIN) -> tuple[list[str], np.ndarray]:
    """Domain names and the weights of a softmax over ``text_features`` and a constant.

    ``labels`` has doc_id and domain; about ``per_domain`` of each domain are
    used, none of them held out. The shares of the domains among all labelled
    documents enter the posteriors, not those of the sample.
    """
    known = labels.select("doc_id", "domain").where("doc_id is not null and domain is not null")
    known = known.where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    totals = {r[0]: r[1] for r in known.groupBy("domain").count().collect()}
    names = sorted(totals)
    if len(names) < 2:
        return names, np.zeros((len(names), FEATURES + 1))
    picked = bounded_sample(known, "domain", "doc_id", per_domain)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found = text_features(data, offsets)[1].astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(names.index(x)) for x in rows["domain"].to_pylist()], pa.float64()),
                 pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), FEATURES).cast(pa.list_(pa.float64()))],
                ["label", "features"])

    # per_domain bounds the broadcast side.
    examples = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("domain", "text")
    examples = examples.mapInArrow(features, "label double, features array<double>")
    examples = checkpointed(examples.select("label", array_to_vector("features").alias("features")))
    sizes = {int(r[0]): r[1] for r in examples.groupBy("label").count().collect()}
    if not sizes:
        return names, np.zeros((len(names), FEATURES + 1))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=50).fit(examples)
    weights = np.hstack([model.coefficientMatrix.toArray(), model.interceptVector.toArray()[:, None]])
    weights[:, -1] += [np.log(totals[name] / sizes.get(i, 1)) for i, name in enumerate(names[:len(weights)])]
    return names[:len(weights)], weights


def _posteriors(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text and how likely it belongs to each domain."""
    words, features = text_features(data, offsets)
    scores = features @ weights[:, :-1].T + weights[:, -1]
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return words, odds / odds.sum(1, keepdims=True)


def memberships(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``shares`` (the domain posteriors) of every row of ``docs``."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            words, shares = _posteriors(data, offsets, weights)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(words, pa.int64()),
                 pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), shares.shape[1]).cast(pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "shares"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, n_tokens bigint, shares array<double>")


def fit_rates(members: DataFrame, targets: np.ndarray) -> DataFrame:
    """Adds ``rate`` to ``members`` (doc_id, n_tokens, shares), as ``fit_moves`` finds it."""
    return fit_moves(members, targets)[0]


def fit_moves(members: DataFrame, targets: np.ndarray) -> tuple[DataFrame, list[np.ndarray]]:
    """``members`` (doc_id, n_tokens, shares) with their ``rate``, and the moves that lead to it from one.

    The expected tokens of domain k are the sum of rate x n_tokens x
    shares[k]; they are fitted to ``targets[k]`` of all tokens. Each step sums
    one number per domain over the cluster, scales the misfit by the domains'
    overlap and moves every rate against it, not below zero. Where targets
    cannot be met, as no document is surely outside a domain, the fit ends at
    the nearest mix. It raises if the rates do not settle.
    """
    k = len(targets)
    tokens = F.col("n_tokens").cast("double")
    share = [F.col("shares")[i] for i in range(k)]
    first = members.agg(F.sum(tokens), *[F.sum(tokens * a * b) for a in share for b in share]).first()
    total = first[0] or 0.0
    state = members.withColumn("rate", F.lit(1.0))
    moves: list[np.ndarray] = []
    if not total:
        return state, moves
    overlap = np.linalg.pinv(np.array(first[1:]).reshape(k, k) / total, rcond=1e-9)
    before = None
    for step in range(MAX_STEPS):
        mass = np.array(state.agg(*[F.sum(tokens * F.col("rate") * s) for s in share]).first()) / total
        misfit = mass - targets
        if np.abs(misfit).max() < TOLERANCE or before is not None and np.abs(mass - before).max() < TOLERANCE / 10:
            return state, moves
        before = mass
        move = overlap @ misfit
        moves.append(move)
        state = state.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - sum(float(m) * s for m, s in zip(move, share, strict=True))))
        if step % 8 == 7:
            state = checkpointed(state)
    raise RuntimeError(f"the rates did not settle in {MAX_STEPS} steps; the misfit is {misfit}")


def mix_domains(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domains`` (posterior by name) and ``rate`` of every row of ``docs``.

    ``targets`` are scaled to a sum of one; domains without a target get none.
    Null and empty texts have no tokens. Without labels every rate is one.
    """
    names, weights = learn_domains(docs, labels)
    wanted = np.array([targets.get(name, 0.0) for name in names])
    if not wanted.sum():
        members = memberships(docs, np.zeros((1, FEATURES + 1)))
        return members.select("doc_id", "n_tokens", F.create_map().cast("map<string,double>").alias("domains"),
                              F.lit(1.0).alias("rate"))
    fitted = fit_rates(checkpointed(memberships(docs, weights)), wanted / wanted.sum())
    domains = F.map_from_arrays(F.array(*map(F.lit, names)), "shares")
    return fitted.select("doc_id", "n_tokens", domains.alias("domains"), "rate")


def add_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with all its rows and columns, and ``n_tokens`` and ``rate`` as ``mix_domains`` finds them.

    A rate depends on nothing but the text and the moves of the fit, so it is
    found in place: ids may be null or stand more than once.
    """
    docs = docs.drop("n_tokens", "rate")
    names, weights = learn_domains(docs, labels)
    wanted, moves = np.array([targets.get(name, 0.0) for name in names]), []
    if wanted.sum():
        moves = fit_moves(checkpointed(memberships(docs, weights)), wanted / wanted.sum())[1]
    else:
        weights = np.zeros((1, FEATURES + 1))

    def rated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            words, shares = _posteriors(data, offsets, weights)
            rate = np.ones(len(rows))
            for move in moves:
                rate = np.maximum(rate - shares @ move, 0.0)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(words, pa.int64()), pa.array(rate, pa.float64())],
                                             [*rows.schema.names, "n_tokens", "rate"])

    return docs.mapInArrow(rated, StructType([*docs.schema, StructField("n_tokens", LongType()), StructField("rate", DoubleType())]))


def quality_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: ``good`` or ``poor`` quality."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling rates of all documents for a corpus of 95% good text by tokens."""
    return mix_domains(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                       quality_domains(spark.read.parquet(f"{sf_dir}/labels.parquet")), TARGETS)
