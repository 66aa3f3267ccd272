"""Vector search, conversation repair and fill-in-the-middle texts against brute-force versions.

All vectors, chat turns and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm import conversations, infilling, vector_search

# -- vector search --------------------------------------------------------------


def _best(rows, queries, k=5):
    def whole(vector):
        ok = vector is not None and all(x is not None and np.isfinite(x) for x in vector)
        return [int(np.floor(256 * float(x))) for x in vector] if ok else None

    rows = {(i, tuple(w)) for i, v in rows if (w := whole(v)) is not None}
    out = []
    for i, v in queries:
        if i is None or (w := whole(v)) is None:
            continue
        scores = {(-sum(a * b for a, b in zip(w, c, strict=False)), j is None, j or 0) for j, c in rows if j != i}
        out += [(i, r + 1, None if none else j, -s) for r, (s, none, j) in enumerate(sorted(scores)[:k])]
    return sorted(set(out), key=str)


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 12)]) for i in range(400)]
    # Equal vectors, ties, odd and short vectors, repeated rows and a missing id.
    rows += [(400 + i, rows[0][1]) for i in range(30)] + [(500, None), (501, [None] * 12), (502, [float("nan")] * 12),
                                                          (503, []), (550, [0.5]), (None, rows[50][1]), (600, [0.0] * 12)]
    rows += rows[:3] + rows[100:101]
    df = spark.createDataFrame([(*r, "own", 1) for r in rows],
                               "vec_id bigint, embedding array<double>, score string, rank int").repartition(4)
    queries = [r for r in rows if r[0] is not None and r[0] % 50 == 0]
    found = vector_search.nearest_vectors(df, df.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect()), key=str) == _best(rows, queries)


def test_nearest_vectors_in_several_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_NUMBERS", 40)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(90)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    rows = [tuple(r) for r in df.collect()]
    found = vector_search.nearest_vectors(df, df.where("vec_id < 20"), 3)
    assert sorted(map(tuple, found.collect()), key=str) == _best(rows, rows[:20], 3)
    none = df.limit(0)
    assert vector_search.nearest_vectors(none, none).count() == vector_search.nearest_vectors(none, df).count() == 0


def test_segments_are_left_aside_only_when_no_match_is_lost():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(0, 0.12, (3000, 32)))
    index = vector_search.ImpactIndex(np.arange(3000), vectors, 6)
    scores = vectors[:20] @ vectors.T
    least = np.sort(scores, 1)[:, -6]
    q, v = index.possible(vectors[:20], least, 6)
    assert len(q) < 0.05 * scores.size
    assert {(a, index.ids[b]) for a, b in zip(q, v, strict=True)} >= set(zip(*np.nonzero(scores >= least[:, None]), strict=True))


def test_nearest_embeddings_equal_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{folder}/embeddings.parquet')")
        expected = con.execute(vector_search.NEAREST_SQL).fetchall()
        found = [tuple(r) for r in vector_search.nearest_embeddings(spark, folder).collect()]
        assert found and sorted(found) == sorted(expected)


# -- conversation repair ----------------------------------------------------------


def _repair(turns):
    """Tries every list of edits of a short conversation with up to two insertions in each place."""
    best = None
    seen, faults = set(), []
    for role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    options = []
    for (role, text), fault in zip(turns, faults, strict=True):
        late = 3 if fault == "truncated" else 0
        ways = [("D", 4, None)]
        if fault not in ("blank", "duplicate"):
            ways += [("K", late, (role or "", text)), *(("R", 3 + late, (r, text)) for r in ("user", "assistant"))]
        options.append(ways)
    added = [[], *([(r, "")] for r in ("user", "assistant")), *([(a, ""), (b, "")] for a, b in (
        ("user", "assistant"), ("assistant", "user")))]
    for ways in itertools.product(*options):
        for inserts in itertools.product(added, repeat=len(turns) + 1):
            rows, audit, cost = [], "", 0
            for i, new in enumerate(inserts):
                rows, audit, cost = rows + new, audit + "I" * len(new), cost + 3 * len(new)
                if i < len(ways):
                    edit, price, row = ways[i]
                    rows, audit, cost = rows + [row] * (row is not None), audit + edit, cost + price
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in rows)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, rows
    return faults, best


def test_repairs_equal_all_edit_lists(spark):
    rng = random.Random(2)
    texts = ["Yes.", "No!", "and then", "", "Why?", " \n", None, "Go on."]
    talks = [[(rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts)) for _ in range(rng.randint(1, 3))]
             for _ in range(60)] + [[("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]]
    rows = [(i, 2 * t, *row, "own") for i, talk in enumerate(talks) for t, row in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string").repartition(3)
    plans = conversations.plan_repairs(turns)
    repaired = conversations.repair_conversations(turns, plans)
    by_talk = {}
    for r in sorted(repaired.collect()):
        by_talk.setdefault(r.conv_id, []).append((r.role, r.text))
    hashes = dict(map(tuple, conversations.transcript_hashes(repaired).collect()))
    for p in plans.collect():
        faults, (cost, audit, kept) = _repair(talks[p.conv_id])
        kept = [(role, text or "") for role, text in kept]
        assert (p.cost, p.audit) == (cost, audit), talks[p.conv_id]
        assert [p.blank, p.duplicate, p.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert p.gaps == len(talks[p.conv_id]) - 1
        assert by_talk.get(p.conv_id, []) == kept
        joined = "\n".join(f"{role}:{text}" for role, text in kept)
        assert hashes.get(p.conv_id) == (hashlib.sha256(joined.encode()).hexdigest() if kept else None)


def test_long_conversations_and_odd_rows(spark):
    long = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(20_001)]
    odd = [(2, None, "user", "One."), (2, None, "user", "One."), (2, 5, "assistant", "x" * 200_000 + "."), (None, 1, None, None)]
    turns = spark.createDataFrame(long + odd, "conv_id bigint, turn bigint, role string, text string")
    plans = {p.conv_id: p for p in conversations.plan_repairs(turns).collect()}
    assert (plans[1].cost, plans[1].audit) == (3, "K" * 20_001 + "I")
    assert (plans[2].cost, plans[2].audit, plans[2].duplicate, plans[2].gaps) == (4, "KDK", 1, 0)
    assert (plans[None].cost, plans[None].audit, plans[None].gaps) == (4, "D", 0)
    assert conversations.plan_repairs(turns.limit(0)).count() == 0


# -- fill-in-the-middle texts -------------------------------------------------------


@pytest.mark.parametrize("offsets", [[], [0], [3, 9, 70_000, 200_001], range(5, 9000), range(0, 400_000, 2),
                                     [*range(100), *range(65_530, 65_600), 10**7]])
def test_boundary_set_finds_every_member(offsets):
    found = infilling.BoundarySet(np.array(offsets, np.int64))
    assert [found.select(k) for k in range(0, len(found), 7)] == list(offsets)[::7]
    with pytest.raises(IndexError):
        found.select(len(offsets))


def test_containers_take_the_smallest_form():
    forms = [type(infilling.BoundarySet(np.array(o)).containers[0]).__name__
             for o in ([1, 5], range(0, 60_000, 3), range(60_000))]
    assert forms == ["_Listed", "_Bitmap", "_Runs"]


def test_infills_equal_a_plain_version(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "ß", "漢字", "🙂", " ", "\n", "\t ", "\x0b", "<", "P>", "word"], k=rng.randint(0, 60)))
             for _ in range(300)] + [None, "", " ", " \n", "x", " x ", "a <P> b", "<M>", "a b " * 50_000]
    rows = [(3 * i, text, "own") for i, text in enumerate(texts)] + [(0, "again and again", "own"), (None, "no id here", "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string").repartition(4)
    expected = []
    for doc_id, text, _ in rows:
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            expected.append((doc_id, len(units), "plain", None, None, text, text))
        elif h[3] % 100 < 80:
            expected.append((doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text))
        else:
            expected.append((doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text))
    made = infilling.move_middles(docs)
    found = made.withColumn("original", infilling.original_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {row[2] for row in expected} == {"plain", "spm", "psm"}
    assert infilling.move_middles(docs.limit(0)).count() == 0
