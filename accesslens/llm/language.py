"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. Three consecutive
letters are bound into one vector: the product of the first letter's vector
rotated twice, the second's rotated once and the third's as it is. A text is
the sum (bundle) of the vectors of all its trigrams, a language the sum of
the unit vectors of its example texts. The language whose centred vector has
the highest cosine with the text's is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.arrays import code_points, filter_rows, lower_letters, text_slices
from accesslens.llm.sampling import bounded_sample, held_out

DIMENSIONS = 1024
SLICE = 1 << 19
# Texts times kinds of trigrams that are counted at a time.
MOST_COUNTS = 1 << 23
UNKNOWN = "und"
# The cosine of vectors that have nothing in common is 1 / sqrt(DIMENSIONS) off zero on average;
# four times that is hardly ever reached by letters in no known language.
MIN_SCORE = 4 / DIMENSIONS ** 0.5
# Texts with fewer letters can score lower in their own language too.
TELLING_LETTERS = 30
_LETTERS: dict[int, np.ndarray] = {}


def _letter(point: int) -> np.ndarray:
    if point not in _LETTERS:
        bits = np.random.default_rng([20, point]).integers(0, 2, DIMENSIONS, np.int8)
        _LETTERS[point] = 2 * bits - 1
    return _LETTERS[point]


def letter_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of letters in each text."""
    points, bounds = code_points(data, offsets)
    return np.diff(np.concatenate([[0], np.cumsum(lower_letters()[points] > 0)])[bounds])


def text_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One bundled trigram vector per text; zero for a text without letters."""
    points, bounds = code_points(data, offsets)
    letters = lower_letters()[points]
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    places = np.concatenate([[0], np.cumsum(keep)])[bounds]
    letters = letters[keep]
    out = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    if len(letters) < 3:
        return out
    alphabet, index = np.unique(letters, return_inverse=True)
    size = len(alphabet)
    grams = (index[:-2] * size + index[1:-1]) * size + index[2:]
    owner = np.repeat(np.arange(len(places) - 1), np.diff(places))
    whole = owner[:-2] == owner[2:]
    kinds, which = np.unique(grams[whole], return_inverse=True)
    if len(out) > 1 and len(out) * len(kinds) > MOST_COUNTS:
        # Many short texts in a large alphabet: half of them at a time.
        half = len(out) // 2
        cut = offsets[half]
        return np.concatenate([text_vectors(data[:cut], offsets[:half + 1]),
                               text_vectors(data[cut:], offsets[half:] - cut)])
    counts = owner[:-2][whole] * len(kinds) + which
    counts = np.bincount(counts, minlength=len(out) * len(kinds)).reshape(len(out), len(kinds))
    vectors = np.stack([_letter(int(p)) for p in alphabet])
    once, twice = np.roll(vectors, 1, 1), np.roll(vectors, 2, 1)
    for first in range(0, len(kinds), 8192):
        part = kinds[first:first + 8192]
        bound = twice[part // size // size] * once[part // size % size] * vectors[part % size]
        out += np.sqrt(counts[:, first:first + 8192], dtype=np.float32) @ bound.astype(np.float32)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length == 0, 1, length)


def learn_profiles(examples: DataFrame) -> dict[str, np.ndarray]:
    """The bundled vector of each language in ``examples`` (text, lang)."""

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows, data, offsets in text_slices(batches, max_bytes=SLICE):
            vectors, langs = _unit(text_vectors(data, offsets)), np.array(rows["lang"].to_pylist())
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()),
             "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    parts = examples.select("text", "lang").mapInArrow(bundle, "lang string, vector array<double>")
    summed = (parts.select("lang", F.posexplode("vector").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")))
    return {r["lang"]: np.array([x["value"] for x in r["v"]]) for r in summed.collect()}


class Identifier:
    """Compares texts with the language profiles."""

    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        langs = sorted(profiles)
        table = _unit(np.stack([profiles[x] for x in langs])) if langs else np.zeros((1, DIMENSIONS))
        centre = table.mean(0) if len(langs) > 1 else np.zeros(DIMENSIONS)
        self.names = np.array([*langs, UNKNOWN], object)
        self.centre = centre.astype(np.float32)
        self.table = _unit(table - centre).astype(np.float32)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        known = (letter_counts(data, offsets) > 0) & (len(self.names) > 1)
        cosines = _unit(_unit(text_vectors(data, offsets)) - self.centre) @ self.table.T
        best = np.where(known, cosines.argmax(1), len(self.names) - 1)
        return self.names[best], np.where(known, np.clip(cosines.max(1), 0, 1), 0).astype(np.float64)


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) for every row of ``docs``.

    Null texts and texts without a letter get ``und`` and score 0, as does
    every text if there are no profiles. Equal scores go to the language that
    sorts first. Other columns of ``docs`` are not looked at.
    """
    compare = Identifier(profiles)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, max_bytes=SLICE):
            langs, scores = compare(data, offsets)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(langs, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, profiles: dict[str, np.ndarray], min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in one of the languages.

    Texts without a letter go, and those that are no nearer to any language
    than ``min_score``, which chance alone can give. Texts of fewer than
    ``TELLING_LETTERS`` letters are too short to tell and stay.
    """
    compare = Identifier(profiles)

    def known(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        langs, scores = compare(data, offsets)
        return (langs != UNKNOWN) & ((scores >= min_score) | (letter_counts(data, offsets) < TELLING_LETTERS))

    return filter_rows(docs, known, SLICE)


def profiles_of(docs: DataFrame, per_language: int = 4000) -> dict[str, np.ndarray]:
    """Learns from at most about ``per_language`` labelled documents of each language,
    none of them held out."""
    rows = docs.select("doc_id", "text", "lang").where("text is not null").where(~held_out(F.col("doc_id")))
    return learn_profiles(bounded_sample(rows, "lang", "doc_id", per_language))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, with the held-out fold marked."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(docs, profiles_of(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
