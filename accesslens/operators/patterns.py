"""Patterns of log lines that the parser loses.

A pattern is the words that its lines have in common, with ``<*>`` where they
differ. Two patterns of the same length that agree in half of their places or
more become one. Each partition first merges its own lines; only the patterns
that are left are brought together, by their number of words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import checkpointed

ANY = "<*>"
Words = tuple[str, ...]


class PatternSet:
    """Patterns of which no two could become one, found by the words they have in a place."""

    def __init__(self) -> None:
        self.patterns: list[Words] = []
        self.merged_into: list[int] = []
        self.by_word: dict[tuple[int, int, str], set[int]] = defaultdict(set)

    def _keys(self, words: Words) -> list[tuple[int, int, str]]:
        return [(len(words), i, w) for i, w in enumerate(words) if w != ANY]

    def add(self, words: Words) -> int:
        """Takes in a line or pattern; returns a number for ``pattern_of``."""
        joined = []
        while True:
            votes = Counter(p for key in self._keys(words) for p in self.by_word.get(key, ()))
            close = min(((-n, p) for p, n in votes.items() if 2 * n >= len(words)), default=None)
            if close is None:
                break
            other = close[1]
            for key in self._keys(self.patterns[other]):
                self.by_word[key].discard(other)
            words = tuple(a if a == b else ANY for a, b in zip(words, self.patterns[other], strict=True))
            joined.append(other)
        number = len(self.patterns)
        self.patterns.append(words)
        self.merged_into.append(number)
        for other in joined:
            self.merged_into[other] = number
        for key in self._keys(words):
            self.by_word[key].add(number)
        return number

    def pattern_of(self, number: int) -> Words:
        """The pattern that a line or pattern has ended up in."""
        while self.merged_into[number] != number:
            self.merged_into[number] = number = self.merged_into[self.merged_into[number]]
        return self.patterns[number]


def _merge_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found, numbers, keys = PatternSet(), [], []
    for frame in frames:
        numbers += [found.add(tuple(words)) for words in frame["words"]]
        keys += frame["key"].tolist()
    if keys:
        yield pd.DataFrame({"key": keys, "part": [list(found.pattern_of(n)) for n in numbers]})


def _merge_parts(parts: pd.DataFrame) -> pd.DataFrame:
    found = PatternSet()
    words = sorted(map(tuple, parts["part"]))
    numbers = [found.add(w) for w in words]
    return pd.DataFrame({"part": map(list, words), "pattern": [" ".join(found.pattern_of(n)) for n in numbers]})


def line_patterns(lines: DataFrame) -> DataFrame:
    """``lines`` (log_file, line_no, line) with the ``pattern`` of each and the number of its lines, ``pattern_lines``.

    Words are what blanks and tabs separate. A line without words has the
    pattern ''. Equal lines have equal patterns.
    """
    words = F.filter(F.split("line", "[ \t]+"), lambda w: w != "")
    rows = checkpointed(lines.select("log_file", "line_no", "line", words.alias("words"))
                        .withColumn("key", F.md5(F.array_join("words", " "))))
    texts = rows.select("key", "words").where(F.size("words") > 0).dropDuplicates(["key"])
    merged = checkpointed(texts.select("words", "key").mapInPandas(_merge_partition, "key string, part array<string>"))
    patterns = (merged.select("part").distinct().groupBy(F.size("part").alias("n"))
                .applyInPandas(_merge_parts, "part array<string>, pattern string"))
    found = checkpointed(rows.join(merged.join(patterns, "part").select("key", "pattern"), "key", "left")
                         .select("log_file", "line_no", "line", F.coalesce("pattern", F.lit("")).alias("pattern")))
    return found.join(found.groupBy("pattern").agg(F.count(F.lit(1)).alias("pattern_lines")), "pattern").select(
        "log_file", "line_no", "line", "pattern", "pattern_lines")
