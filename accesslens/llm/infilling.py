"""Fill-in-the-middle training texts: each text is cut twice and its middle moved to the end.

A text's units are words with the white space before them, and white space at
the end. The ends of the units form a boundary set, in which both cuts are
looked up by number. Which texts are changed, and where they are cut, follows
from a hash of the document's id, so every run gives the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.arrays import text_slices, words_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

SEED = 42
CHANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

# A container covers 65,536 offsets; from 4,096 members on a bitmap is smaller than a list.
CONTAINER_BITS = 16
LIST_LIMIT = 4096


class _Listed:
    """Few members: their places in order."""

    def __init__(self, places: np.ndarray) -> None:
        self.places = places.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class _Bitmap:
    """Many members: one bit for each place, and the members up to each byte."""

    def __init__(self, places: np.ndarray) -> None:
        bits = np.zeros(1 << CONTAINER_BITS, bool)
        bits[places] = True
        self.bytes = np.packbits(bits, bitorder="little")
        self.upto = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int32)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.upto, k, "right"))
        within = k - (int(self.upto[at - 1]) if at else 0)
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bytes[at:at + 1], bitorder="little"))[within])


class _Runs:
    """Members in long rows: where each run starts, and the members before it."""

    def __init__(self, places: np.ndarray, starts: np.ndarray) -> None:
        self.first = places[starts].astype(np.uint16)
        self.before = starts.astype(np.int32)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


def _container(places: np.ndarray) -> _Listed | _Bitmap | _Runs:
    """The smallest of the three forms for these places: 2 bytes a member, 8 kB, or 6 bytes a run."""
    starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    if 6 * len(starts) < min(2 * len(places), 2 * LIST_LIMIT):
        return _Runs(places, starts)
    return _Listed(places) if len(places) <= LIST_LIMIT else _Bitmap(places)


class BoundarySet:
    """Ascending offsets, kept in containers by their upper bits, with the members before each container."""

    def __init__(self, offsets: np.ndarray) -> None:
        upper = offsets >> CONTAINER_BITS
        starts = np.flatnonzero(np.diff(upper, prepend=-1))
        self.size = len(offsets)
        self.before = starts
        self.upper = upper[starts]
        self.containers = [_container(part & ((1 << CONTAINER_BITS) - 1))
                           for part in np.split(offsets, starts[1:])] if self.size else []

    def __len__(self) -> int:
        return self.size

    def select(self, k: int) -> int:
        """The offset with ``k`` members before it."""
        if not 0 <= k < self.size:
            raise IndexError(k)
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return (int(self.upper[at]) << CONTAINER_BITS) + self.containers[at].select(k - int(self.before[at]))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2^32 that depend only on the seed and the id (null: no digits)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def move_middles(docs: DataFrame, seed: int = SEED, changed: int = CHANGED_PERCENT,
                 suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row of ``docs``.

    ``n`` counts the text's units. ``changed`` percent of the texts are cut;
    ``suffix_first`` percent of these put the suffix before the prefix (form
    ``spm``), the others the prefix first (``psm``). Empty and null texts, and
    texts that hold one of the marks, stay as they are (``plain``) and have no
    prefix and middle. Rows are handled one by one, so repeated ids are cut
    alike; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            yield _move(rows["doc_id"], data, offsets)

    def _move(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        _, stops, owners = words_of(data, offsets, _IN_WORD)
        words = np.searchsorted(owners, np.arange(len(ids) + 1))
        buffer, out = data.tobytes(), []
        for i, doc_id in enumerate(ids.to_pylist()):
            start, stop = int(offsets[i]), int(offsets[i + 1])
            text = buffer[start:stop]
            ends = stops[words[i]:words[i + 1]] - start
            if text and not _IN_WORD[text[-1]]:
                ends = np.append(ends, len(text))
            n = len(ends)
            a, b, change, order = _draws(seed, doc_id)
            if not text or change % 100 >= changed or any(m in text for m in MARKS):
                out.append((n, "plain", None, None, text))
                continue
            bounds = BoundarySet(ends)
            low, high = (bounds.select(k - 1) if k else 0 for k in sorted((a % (n + 1), b % (n + 1))))
            prefix, middle, suffix = text[:low], text[low:high], text[high:]
            p, s, m = MARKS
            spm = order % 100 < suffix_first
            out.append((n, "spm" if spm else "psm", len(prefix.decode()), len(middle.decode()),
                        b"".join((s, suffix, p, prefix, m, middle) if spm else (p, prefix, s, suffix, m, middle))))
        n, form, before, inside, texts = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(inside, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` made ``output`` from."""
    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, right, 1), left, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def document_infills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is cut, with hashes of its training text and of the text rebuilt from it."""
    made = move_middles(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
