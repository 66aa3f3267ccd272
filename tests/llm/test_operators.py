"""The corpus operators against brute-force versions and planted cases, on small rows built here.

All texts are made up for the tests, licence notices, insults and near copies included.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash

import corpus_pipeline
from accesslens.llm import (contamination, edit_fingerprints, language, licenses, lines, mixing, repeats, simhash, tokens,
                            toxicity)

SCHEMA = "doc_id bigint, text string, lang string, score string, rate string, removed_lines string"
WORDS = {"xx": "lorem ipsum dolor amet sit elit magna".split(), "yy": "kivi talo järvi metsä puu tähti yö".split()}


def _prose(rng: random.Random, lang: str, n: int) -> str:
    made = ["".join(rng.choices(WORDS[lang], k=rng.randint(1, 2))) for _ in range(n)]
    return "\n".join(" ".join(made[i:i + 12]) for i in range(0, n, 12))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None, str]]:
    rng = random.Random(5)
    texts = [(_prose(rng, lang, rng.randint(5, 120)), lang) for lang in ("xx", "yy") * 40]
    texts += [(None, None), ("", None), (" \n\t", None), ("12 34 !!", None), ("a", "xx"), ("x" * 30_000, "xx")]
    copy = texts[0][0]
    texts += [(copy, "xx"), (copy, "xx"), (copy.replace(" ", " new ", 1), "xx"), (copy + " end", "xx"),
              (texts[3][0] + "\n" + copy, "yy"), ("the the " * 60, "xx")]
    return [(3 * i, text, lang) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last columns have names that the operators use for their own.
    return spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA).repartition(5)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups_equal_all_pairs(docs, rows, empty):
    def bits(text: str | None) -> int:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(text) for i, text, _ in rows}
    group = {i: i for i in prints}
    for _ in rows:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in simhash.group_near_copies(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert simhash.group_near_copies(empty).count() == 0


def test_spanning_links_connect_like_all_pairs():
    rng = np.random.default_rng(0)
    bits = np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    assert len(simhash._forest(bits, 4)) == 299
    assert simhash._forest(np.array([0, 255], np.uint64), 4) == []


def test_repeated_passages_equal_brute_force(docs, rows, empty):
    # A paragraph that stands many times in one document and partly in an earlier one.
    part, rest = "".join(f"part{i:02}" for i in range(10)), "".join(f"rest{i:04}" for i in range(5))
    more = [(900, part, None), (901, (part + rest) * 8, None), (902, rest + part + (part + rest) * 3, None)]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([r[:2] for r in more], "doc_id bigint, text string"))
    rows = rows + more
    first: dict[bytes, int] = {}
    for i, text, _ in rows:
        for at in range(len((text or "").encode()) - 49):
            first.setdefault((text or "").encode()[at:at + 50], i)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert (found[i].n_bytes, found[i].n_removed) == (len(data), sum(gone))
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeats.remove_repeats(empty).count() == 0


def test_lines_within_one_word_go(spark, empty):
    line = "one two three four five six seven eight nine"
    texts = [line, line.replace("five", "FIVE"), line + " ten", line.replace(" two", ""), line.replace("one two", "a b"),
             "short line\n" + line, "short line", None, ""]
    made = spark.createDataFrame([(i, t, *["x"] * 4) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in lines.dedup_lines(made).collect()}
    assert sorted(
        i for i in found if found[i].removed_lines) == [1, 2, 3, 5, 6]
    assert found[5].text == "short line" and found[6].text == "" and found[7].text is None
    kept = lines.drop_repeated_lines(made)
    assert kept.columns == made.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 7, 8]
    assert lines.dedup_lines(empty).count() == 0


def test_removed_lines_equal_all_pairs(spark):
    rng = random.Random(9)
    lines_made = [" ".join(rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 10]))) for _ in range(60)]
    texts = []
    for _ in range(40):
        chosen = [rng.choice(lines_made).split() for _ in range(4)]
        for words in chosen:
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = rng.choice(["", "d", "e f"])
        texts.append("\n".join("  ".join(words) for words in chosen) + "\n \n")
    firsts, places = {}, []
    for i, text in enumerate(texts):
        for n, line in enumerate(text.split("\n")):
            if words := tuple(line.split()):
                firsts.setdefault(words, (i, n))
                places.append((words, (i, n)))

    def near(a: tuple, b: tuple) -> bool:
        """Whether the lines are equal once one word is taken out of one of them, or of both at the same place."""
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    gone = {w for w in firsts if any(len(w) >= 4 and len(v) >= 4 and firsts[v] < firsts[w] and near(w, v) for v in firsts)}
    expected = {i: [] for i in range(len(texts))}
    for words, place in places:
        if words in gone or place != firsts[words]:
            expected[place[0]].append(place[1])
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: r.removed_lines for r in lines.dedup_lines(made).collect()} == expected
    assert 20 < len(gone) < len(firsts) - 20


def test_short_texts_in_a_large_alphabet_take_little_memory():
    rng = random.Random(2)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(50)).encode() for _ in range(3400)]
    offsets = np.cumsum([0, *map(len, texts)])
    tracemalloc.start()
    found = language.text_vectors(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()
    alone = language.text_vectors(np.frombuffer(texts[7], np.uint8), np.array([0, len(texts[7])]))
    assert np.allclose(found[7], alone[0], atol=1e-3)


def test_an_empty_corpus_has_no_rates(spark, sf0001, tmp_path):
    for table in ("documents", "labels"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        (rows.limit(0) if table == "documents" else rows).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert mixing.document_rates(spark, str(tmp_path)).count() == 0
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.target_mix(spark, docs, str(tmp_path)).count() == 0


def test_benchmark_items_are_found(spark, docs, rows, empty):
    rng = random.Random(9)
    item = " ".join(f"item{rng.randint(0, 999)}" for _ in range(40))
    near = item.replace(item.split()[20], "other", 1)
    made = docs.union(spark.createDataFrame([(900, f"Before {item.upper()}, after", *["x"] * 4), (901, near, *["x"] * 4),
                                             (902, " ".join(item.split()[:12]), *["x"] * 4)], SCHEMA))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.find_contamination(made, bench).collect()}
    assert set(found) == {(900, 1), (901, 1)}
    assert found[900, 1].similarity == pytest.approx(1) and found[900, 1].first_word == 1
    assert contamination.drop_contaminated(made, bench).count() == len(rows) + 1
    assert contamination.find_contamination(empty, bench).count() == 0
    assert contamination.find_contamination(docs, bench.limit(0)).count() == 0


def test_edited_benchmark_items_equal_brute_force(spark):
    rng = random.Random(4)
    opening = [f"open{i}" for i in range(8)]
    items = [opening * (i % 2) + [f"w{rng.randint(0, 60 if i % 5 else 3)}" for _ in range(40)] for i in range(40)]
    texts = []
    for item in items * 4:
        words = list(item)
        for at in rng.sample(range(len(words)), rng.randint(0, 2)):
            words[at] = "edited"
        texts.append(["before"] * rng.randint(0, 9) + words + ["after"] * rng.randint(0, 9))

    def runs(words: list[str]) -> list[str]:
        return [" ".join(words[i:i + 5]) for i in range(len(words) - 4)]

    counts = [Counter(runs(item)) for item in items]
    weight = {x: math.log1p(len(items) / sum(x in c for c in counts)) for c in counts for x in c}
    expected = {}
    for (d, text), (i, count) in itertools.product(enumerate(map(runs, texts)), enumerate(counts)):
        size = sum(count.values())
        best = max(sum(weight[x] * n for x, n in (Counter(text[at:at + size]) & count).items()) for at in range(len(text)))
        if best >= 0.8 * sum(weight[x] * n for x, n in count.items()):
            expected[d, i] = best / sum(weight[x] * n for x, n in count.items())
    made = spark.createDataFrame([(d, " ".join(text)) for d, text in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contamination.find_contamination(made, bench).collect()}
    assert sum(similarity < 0.85 for similarity in expected.values()) > 10
    assert len(found) == len(expected) and found == pytest.approx(expected)


def test_languages_are_told_apart(docs, rows, empty):
    found = {r.doc_id: r for r in language.identify(docs, language.profiles_of(docs)).collect()}
    long = [(i, lang) for i, text, lang in rows[:80]]
    assert sum(found[i].lang_pred == lang for i, lang in long) == len(long)
    assert all(found[i].lang_pred == "und" for i, text, _ in rows if not re.search(r"[^\W\d_]", text or ""))
    assert language.identify(empty, {}).count() == 0 and language.profiles_of(empty) == {}


def test_unknown_languages_and_random_letters_go(spark, sf001):
    rng = random.Random(3)
    learned = spark.read.parquet(f"{sf001}/documents.parquet")
    clean = [r.text for r in learned.where("lang is not null and length(text) > 300").limit(200).collect()]
    unknown = ["".join(rng.choices(letters + "   ", k=rng.randint(60, 2000)))
               for letters in ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрст") for _ in range(200)]
    texts = clean + [t[:20] for t in clean] + unknown + ["", None, "12 34"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r.doc_id for r in language.keep_known_languages(made, language.profiles_of(learned)).collect()}
    assert len(kept & set(range(200))) >= 198 and len(kept & set(range(200, 400))) >= 198
    assert len(kept & set(range(400, len(texts)))) <= 4


def test_token_counts_equal_the_library(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, path).collect()}
    assert found == {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows}
    counter = tokens.PairMerges(open(path, encoding="utf-8").read())
    for text in ("a<|endoftext|>B", "ΣΑΣ it's 'S ½²", "\x1c\x85 　日本", "😀👍🏽", "don't!!! 12345"):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_licences(spark, empty):
    texts = ["Under the GNU General  Public License, version 3; MIT License", "CC-BY-NC 4.0", "GNU Lesser General Public License",
             "submit licensed goods", None, ""]
    made = spark.createDataFrame([(i, t, *["x"] * 4) for i, t in enumerate(texts)], SCHEMA)
    found = [tuple(r)[2:7] for r in licenses.scan_licences(made).orderBy("doc_id").collect()]
    assert found == [(2, 2, 8, "gpl,mit", "gpl,mit"), (1, 0, 0, "cc-by", "cc-by,cc-by-nc"), (0, None, None, "", "lgpl"),
                     (0, None, None, "", ""), (0, None, None, "", ""), (0, None, None, "", "")]
    assert len(licenses.licence_rules()) > 300 and licenses.scan_licences(empty).count() == 0


@pytest.mark.parametrize("text,labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the\n"
     " * Software without restriction", "mit"),
    ("to deal in the Software without restriction, including the rights to use it, and to permit persons to whom it is "
     "furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\"", "mit-0"),
    ("All rights reserved. 1. Redistributions of source code must retain the above copyright notice. Neither the name of "
     "Example Ltd. nor the names of its contributors may be used to endorse or promote products derived from this software",
     "bsd,bsd-3-clause"),
    ("see https://opensource.org/licenses/MIT", "mit"), ("https://opensource.org/license/bsd-3-clause", "bsd-3-clause"),
    ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"), ("http://www.gnu.org/licenses/gpl-3.0.html", "gpl"),
    ("http://www.apache.org/licenses/LICENSE-2.0", "apache"), ("All rights reserved.", "proprietary"),
    ("You may not use this room except in compliance with the rules; we deal in software.", "")])
def test_notices_without_a_licence_name(text, labels):
    line = b" " + b" ".join(text.encode().translate(licenses._word_bytes()).split()) + b" "
    assert ",".join(sorted({rule.label for _, _, rule in licenses.LicenceScanner().detect(line)})) == labels


def test_every_licence_wording_is_found_by_its_keyword():
    scanner = licenses.LicenceScanner()
    for label, wording in licenses._rows(licenses.WORDINGS):
        if wording.replace(" ", "").isalnum():
            assert label in {rule.label for _, _, rule in scanner.detect(f" {wording} ".encode())}, wording


def test_block_search_equals_full_comparison(spark, empty):
    rng = random.Random(3)
    made = [(i, _prose(rng, "xx", 30) + (" rotten villain" if i % 3 == 0 else ""), *["x"] * 4) for i in range(400)]
    docs = spark.createDataFrame(made, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (5000, None)], "doc_id bigint, toxic int")
    index = toxicity.learn_examples(docs, labels)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, index).collect()}
    assert found == {i: int(i % 3 == 0) for i in range(400)}
    queries = np.random.default_rng(1).random((50, len(index.idf)), np.float32)
    everything = queries @ np.concatenate(list(index.weights), 1)
    assert np.allclose(toxicity.nearest(queries, index)[0], -np.sort(-everything, 1)[:, :toxicity.NEIGHBOURS], atol=1e-4)
    assert toxicity.score_toxicity(empty, index).count() == 0


def test_edited_texts_and_their_fingerprints(docs, rows):
    found = {r.doc_id: r for r in edit_fingerprints.compare_with_next(docs).collect()}
    texts = [text or "" for _, text, _ in rows]
    for (i, _, _), text, after in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        n = len(text)
        assert found[i].edited_sha256 == hashlib.sha256((text[:n - n // 4] + after[:n // 4]).encode()).hexdigest()
    assert len({(t, found[i].fingerprint) for (i, _, _), t in zip(rows, texts, strict=True)}) == len(set(texts))
    like = {r.doc_id: r.like_id for r in edit_fingerprints.add_earlier_like(edit_fingerprints.compare_with_next(docs)).collect()}
    assert len(like) == len(rows)
    assert like[rows[86][0]] == like[rows[87][0]] == 0


def test_earlier_like_fingerprints_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    # Families of fingerprints: most members lie near the limit, some are like a member but not like the first.
    prints = []
    for _ in range(60):
        family = [rng.integers(0, 16, edit_fingerprints.DIGITS)]
        for _ in range(12):
            made = family[rng.integers(len(family))].copy()
            places = rng.choice(edit_fingerprints.DIGITS, rng.integers(0, 28), replace=False)
            made[places] = rng.integers(0, 16, len(places))
            family.append(made)
        prints += family
    prints = np.array(prints)[rng.permutation(len(prints))]
    # The last row repeats an id with another text and a fingerprint with another id.
    ids, prints = np.array([*range(len(prints)), 5]), np.vstack([prints, prints[9]])
    rows = [(i, "".join(f"{d:x}" for d in p)) for i, p in zip(ids.tolist(), prints, strict=True)]
    table = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id bigint, fingerprint string")
    result = edit_fingerprints.add_earlier_like(table).collect()
    assert len(result) == len(rows) + 1
    found = {(r.doc_id, r.fingerprint): r.like_id for r in result}
    assert found[None, rows[0][1]] is None
    due = hit = 0
    for i, row in enumerate(rows):
        alike = edit_fingerprints.likeness(prints, prints[i]) >= edit_fingerprints.LIKENESS
        close = ids[alike & (ids < row[0])]
        assert found[row] is None or found[row] in close
        due += len(close) > 0
        hit += len(close) > 0 and found[row] is not None
    assert due > 400
    assert hit >= 0.95 * due, (hit, due)
    assert edit_fingerprints.add_earlier_like(spark.createDataFrame([], table.schema)).count() == 0


def test_rates_meet_the_targets(spark):
    members = spark.createDataFrame([(i, 10 + i, [i % 10 / 10, 1 - i % 10 / 10]) for i in range(200)] + [(None, 0, [0.5, 0.5])],
                                    "doc_id bigint, n_tokens bigint, shares array<double>")
    fitted = mixing.fit_rates(members, np.array([0.8, 0.2])).collect()
    total = sum(r.n_tokens for r in fitted)
    assert sum(r.rate * r.n_tokens * r.shares[0] for r in fitted) / total == pytest.approx(0.8, abs=1e-5)
    assert min(r.rate for r in fitted) >= 0


def test_the_mix_keeps_rows_with_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(2)
    texts = [_prose(rng, "xx", 40) if i % 2 else "buy | now !!! " * rng.randint(5, 20) for i in range(120)]
    ids = [None, None, 7, 7, 7, *range(100, 215)]
    docs = spark.createDataFrame([(d, t, "own", "own") for d, t in zip(ids, texts, strict=True)],
                                 "doc_id bigint, text string, rate string, source string")
    labels = spark.createDataFrame([(i, (i - 100 + 5) % 2) for i in range(100, 215)], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.target_mix(spark, docs, str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "source", "n_tokens", "rate"]
    found = mixed.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(zip(ids, texts, strict=True))
    rates = mixing.mix_domains(docs, mixing.quality_domains(labels), mixing.TARGETS).where("doc_id >= 100").collect()
    rate = {r.doc_id: (r.n_tokens, r.rate) for r in found}
    assert all(rate[r.doc_id] == (r.n_tokens, pytest.approx(r.rate, abs=1e-6)) for r in rates)
