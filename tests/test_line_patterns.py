"""Patterns of lost lines: the rules that every set of patterns must keep. Deliberately broken lines are made up."""

from __future__ import annotations

import itertools
import random

import pytest

from accesslens.jobs import lines as jobs
from accesslens.operators.patterns import line_patterns


def check_rules(rows) -> set[str]:
    by_pattern, texts = {}, {}
    for r in rows:
        by_pattern.setdefault(r.pattern, []).append([w for w in r.line.replace("\t", " ").split(" ") if w])
        assert texts.setdefault(r.line, r.pattern) == r.pattern
    for r in rows:
        assert r.pattern_lines == len(by_pattern[r.pattern])
    split = {p: p.split(" ") if p else [] for p in by_pattern}
    for p, lines in by_pattern.items():
        assert split[p] == ["<*>" if len(set(w)) > 1 else w[0] for w in zip(*lines, strict=True)]
        assert 2 * split[p].count("<*>") <= len(split[p])
    for a, b in itertools.combinations(split.values(), 2):
        if len(a) == len(b):
            assert 2 * sum(x == y != "<*>" for x, y in zip(a, b, strict=True)) < len(a)
    return set(by_pattern)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lost_lines_have_few_patterns(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = jobs.unparsed_line_patterns(spark, tables_dir).collect()
    lost = jobs.quarantine_unparsed_lines(spark, tables_dir).select("log_file", "line_no", "line").collect()
    assert sorted((r.log_file, r.line_no, r.line) for r in rows) == sorted(map(tuple, lost))
    assert len(check_rules(rows)) < len(rows)


def test_patterns_of_random_words(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choice(["up", "down", f"id{rng.randint(0, 9)}", "at"]) for _ in range(rng.randint(1, 6)))
             for _ in range(600)] + ["", " \t ", "one\ttwo  three ", "one two four", "one five six"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "log_file string, line_no bigint, line string")
    rows = line_patterns(df.repartition(6)).collect()
    assert len(rows) == len(lines)
    assert {"", "one two <*>"} & check_rules(rows) >= {""}
    assert line_patterns(df.limit(0)).count() == 0
