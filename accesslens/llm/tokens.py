"""Exact token counts of a word-level byte-pair vocabulary, without making the tokens.

A word's symbols form a linked list, and a heap holds every adjacent pair
that has a merge rank. Popping the lowest rank merges that pair and pushes
the two pairs it creates. The word's token count is its number of symbols
less its number of merges; no token or identifier is built.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.arrays import text_slices

TOKEN_LIMIT = 2048
CACHED_WORDS = 1_000_000

# White space as Unicode defines it; the control characters 1C to 1F are not part of it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class PairMerges:
    """Counts tokens by the normalisation, word pattern and merge ranks of a tokenizer file."""

    def __init__(self, description: str) -> None:
        model = json.loads(description)
        steps = model["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(steps[0]["pattern"]["Regex"].replace(r"[^\s", f"[^{SPACE}"))
        special = [regex.escape(t["content"]) for t in model["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.end = model["model"]["end_of_word_suffix"] or ""
        self.symbols = model["model"]["vocab"].keys()
        self.merges = {(a, b): (rank, a + b) for rank, (a, b) in enumerate(model["model"]["merges"])}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one word as the pattern cuts it; symbols outside the vocabulary give none."""
        symbols = [self.letters[b] for b in word.encode("utf-8")]
        symbols[-1] += self.end
        symbols = [s for s in symbols if s in self.symbols]
        n, merges = len(symbols), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*merges[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in merges]
        heapq.heapify(heap)
        left = n
        while heap:
            _, merged, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != merged:
                continue
            symbols[i], symbols[j] = merged, None
            after[i] = k = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heapq.heappush(heap, (*found, i))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heapq.heappush(heap, (*found, h))
        return left

    def _count_plain(self, text: str) -> int:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        else:
            text = text.lower()
        known, total = self.known, 0
        for word in self.words.findall(text):
            n = known.get(word)
            if n is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                known[word] = n = self.count_word(word)
            total += n
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; special strings inside it are one token each."""
        if self.special is None or not (marks := self.special.findall(text)):
            return self._count_plain(text)
        return len(marks) + sum(map(self._count_plain, self.special.split(text)))


@functools.cache
def _merges(description: str) -> PairMerges:
    return PairMerges(description)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Null texts count as empty: no bytes, no tokens. The tokenizer file is read
    once here and sent to the executors; it has a fixed size.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(description.value)
        for rows, data, offsets in text_slices(batches):
            buffer = data.tobytes()
            tokens = [merges.count(buffer[a:b].decode("utf-8"))
                      for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(offsets[1:] - offsets[:-1], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(folder, "word_bpe_49k.json"))
