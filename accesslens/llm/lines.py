"""Near-duplicate lines across documents, by a deletion-neighbourhood join.

Two lines are near duplicates if one word inserted, deleted or replaced turns
one into the other. Such lines have a variant in common: the line itself or
the line without one word. Variants are joined as hashes. As most long lines
have no near duplicate, only those that share their first or last half with
another line (as all near duplicates do) emit their variants; short lines have
few variants and always emit them. In lines of one to three words a changed
word means another line, so these only repeat a line if they are equal to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.arrays import SpanHash, hash_spans, text_slices, words_of
from accesslens.session import checkpointed

MIN_NEAR_WORDS = 4  # shorter lines must be equal to count as duplicates
SHORT_WORDS = 8     # lines of up to so many words emit their variants without a look at their halves
ALWAYS = 1          # stands for the halves of a short line
_BLANKS = b" \t\r\n\x0b\x0c"
_INSIDE = np.array([b not in _BLANKS for b in range(256)])
PLACE = "struct<doc_id: bigint, line_no: int>"


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, number, first and last word of every line with words, and the words' hashes."""
    starts, stops, text = words_of(data, offsets, _INSIDE)
    words = hash_spans(data, starts, stops)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    line = breaks[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) if len(first) else first
    return text[first], (line[first] - breaks[offsets[text[first]]]).astype(np.int32), first, last, words


def _array(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def _line_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        text, number, first, last, words = _lines(data, offsets)
        spans, size = SpanHash(words), last - first
        short = np.where(size >= MIN_NEAR_WORDS, ALWAYS, 0).astype(np.uint64)
        # A line and one with a word more share a half of the shorter one's size.
        halves = [np.where(size >= from_size, h, short)
                  for half, from_size in ((size // 2, SHORT_WORDS), ((size - 1) // 2, SHORT_WORDS + 1))
                  for h in (spans.of(first, first + half), spans.of(last - half, last) * np.uint64(3))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_id"].take(pa.array(text))), pa.array(number), _array(spans.of(first, last)),
             pa.FixedSizeListArray.from_arrays(_array(np.stack(halves, 1).ravel()), 4).cast(pa.list_(pa.int64()))],
            ["doc_id", "line_no", "line_key", "halves"])


def _variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The deletion neighbourhood of the chosen lines: each line whole and without each of its words."""
    for rows, data, offsets in text_slices(batches):
        text, number, first, last, words = _lines(data, offsets)
        chosen = rows["lines"]
        wanted = np.repeat(np.arange(len(rows)), chosen.value_lengths().to_numpy()) << 32 | chosen.flatten().to_numpy()
        keep = np.isin(text.astype(np.int64) << 32 | number, wanted)
        text, number, first, last = text[keep], number[keep], first[keep], last[keep]
        spans, size = SpanHash(words), last - first
        line = np.repeat(np.arange(len(first)), size)
        dropped = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
        keys = spans.without(first[line], last[line], first[line] + dropped)
        owner = np.concatenate([line, np.arange(len(first))])
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"].take(pa.array(text[owner])), pa.array(number[owner]),
             _array(np.concatenate([keys, spans.of(first, last)])),
             pa.array(np.concatenate([dropped, np.full(len(first), -1)]).astype(np.int32))],
            ["doc_id", "line_no", "variant", "dropped"])


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        buffer, out = data.tobytes(), []
        for i, chosen in enumerate(rows["lines"].to_pylist()):
            lines = buffer[offsets[i]:offsets[i + 1]].split(b"\n")
            out += [(rows["doc_id"][i].as_py(), n, lines[n].decode("utf-8").strip()) for n in chosen]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(
            zip(*out, strict=True), (pa.int64(), pa.int32(), pa.string()), strict=True)] if out else
            [pa.array([], k) for k in (pa.int64(), pa.int32(), pa.string())], ["doc_id", "line_no", "line"])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether at most one word must be inserted, deleted or replaced to turn ``a`` into ``b``."""
    a, b = a.encode().split(), b.encode().split()
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[same + 1:] == b[same + 1:]
    return a[same + (len(a) > len(b)):] == b[same + (len(b) > len(a)):]


def _verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        near = [one_edit_apart(a, b) for a, b in zip(rows["line"].to_pylist(), rows["earlier"].to_pylist(), strict=True)]
        yield rows.select(["line_key"]).filter(pa.array(near, pa.bool_()))


def near_lines(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """The ``line_key`` of every line with a near duplicate before it.

    ``firsts`` has each distinct line's key, first place and halves.
    """
    halves = firsts.select("line_key", "place", F.explode(F.array_distinct("halves")).alias("half")).where("half <> 0")
    shared = halves.where(F.col("half") != ALWAYS).selectExpr(
        "line_key", "place", "min(line_key) over (partition by half) as low", "max(line_key) over (partition by half) as high")
    short = halves.where(F.col("half") == ALWAYS).select("line_key", "place")
    chosen = checkpointed(shared.where("low <> high").select("line_key", "place").union(short).distinct())
    lists = (chosen.where("place.doc_id is not null").groupBy(F.col("place.doc_id").alias("id"))
             .agg(F.collect_set("place.line_no").alias("lines")))
    # Joined as the texts are to their removed lines, so that both joins read one shuffle of the texts.
    picked = texts.join(lists, texts["doc_id"].eqNullSafe(lists["id"])).drop("id")
    variants = (picked.mapInArrow(_variants, "doc_id bigint, line_no int, variant bigint, dropped int")
                .select(F.struct("doc_id", "line_no").alias("place"), "variant", "dropped"))
    # Lines that lack the same word differ in that word only. A whole line is one
    # word from those that became equal to it, which may be two from each other.
    replaced = variants.where("dropped >= 0").groupBy("variant", "dropped").agg(
        F.min("place").alias("first"), F.max("place").alias("other")).where("first < other").drop("other")
    replaced = variants.join(replaced, ["variant", "dropped"]).where("first < place").select("place", "first")
    whole = variants.where("dropped < 0").select("variant", F.col("place").alias("short"))
    longer = variants.where("dropped >= 0").join(whole, "variant")
    inserted = longer.where("short < place").select("place", F.col("short").alias("first"))
    deleted = longer.where("place < short").groupBy("short").agg(F.min("place").alias("first"))
    pairs = replaced.union(inserted).union(deleted.select("short", "first")).distinct()
    words = (picked.mapInArrow(_words, "doc_id bigint, line_no int, line string")
             .select(F.struct("doc_id", "line_no").alias("place"), "line"))
    pairs = (pairs.join(words, "place").join(words.toDF("first", "earlier"), "first").join(chosen, "place"))
    return pairs.select("line_key", "line", "earlier").mapInArrow(_verified, "line_key bigint").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``id`` and ``removed_lines`` (numbers from 0) of each document with lines to remove.

    Lines are ordered by doc_id (null first) and their place in the text; the
    earliest of equal lines stays, and a line goes if any near duplicate
    stands before it. Near duplicates are looked for in documents with an id.
    """
    texts = docs.select("doc_id", "text")
    lines = texts.mapInArrow(_line_keys, "doc_id bigint, line_no int, line_key bigint, halves array<bigint>")
    place = F.struct("doc_id", "line_no").cast(PLACE)
    firsts = checkpointed(lines.groupBy("line_key").agg(F.min(place).alias("place"), F.min("halves").alias("halves")))
    near = near_lines(texts, firsts).withColumn("near", F.lit(True))
    known = firsts.select("line_key", "place").join(near, "line_key", "left")
    gone = lines.select("line_key", place.alias("own")).join(known, "line_key").where("near or own > place")
    return gone.groupBy(F.col("own.doc_id").alias("id")).agg(
        F.sort_array(F.collect_set("own.line_no")).alias("removed_lines"))


def _without(text: Column, removed: Column) -> Column:
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")
    return F.when(removed.isNull(), text).otherwise(kept)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` without lines that repeat an earlier line, exactly or up to one word.

    Blanks around words do not matter. Lines of fewer than ``MIN_NEAR_WORDS``
    words only go if they are equal to an earlier line; blank lines stay. Returns ``doc_id``, ``text``, ``n_lines`` and
    ``removed_lines``; a null text stays null. Rows that repeat a doc_id count
    as one document.
    """
    gone = repeated_lines(docs)
    rows = docs.select("doc_id", "text").join(gone, docs["doc_id"].eqNullSafe(gone["id"]), "left")
    return rows.select(
        "doc_id", _without(F.col("text"), F.col("removed_lines")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, its texts as ``dedup_lines`` leaves them, less those left empty by it."""
    gone = repeated_lines(docs)
    rows = docs.join(gone, docs["doc_id"].eqNullSafe(gone["id"]), "left")
    text = _without(docs["text"], gone["removed_lines"])
    rows = rows.where(gone["removed_lines"].isNull() | (F.trim(text) != ""))
    return rows.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    return dedup_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
