"""Searches over whole tables against brute force: test items, ranked search, hard negatives.

All texts, items and vectors below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplylens.llm import decontamination, hard_negatives, lexical_search, terms

SYLLABLES = "ka lo mi ne pu ra so ti vu éa".split()
WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def prose(draw: random.Random, n: int) -> str:
    return "".join(draw.choice(SYLLABLES).title() + draw.choice(["", "x", "9"]) + draw.choice([" ", ", ", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def items():
    draw = random.Random(3)
    texts = [prose(draw, n) for n in (1, 2, 4, 9, 10, 11, 30, 60, 60)]
    return [*enumerate(texts), (20, texts[6]), (-5, "Ka! lo"), (7, texts[7]), (21, None), (22, " - "), (None, texts[8])]


@pytest.fixture(scope="module")
def texts(items):
    draw = random.Random(4)
    held = [t for _, t in items if t]
    mixed = [prose(draw, 40) + draw.choice(held) + prose(draw, draw.randrange(30)) for _ in range(40)]
    parts = [" ".join(words(t)[draw.randrange(9) :][: draw.randrange(5, 40)]) for t in held * 3]
    return [None, "", "??", "ka", "ka " * 3000, *mixed, *parts, *mixed[:3], *[mixed[0]] * 9, held[8] * 2]


def frames(spark, texts, items):
    documents = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string")
    extra = {c: F.lit("mine") for c in ("found", "words", "size", "digest", "key", "item")}
    return documents.withColumns(extra), spark.createDataFrame(items, "item_id long, text string").withColumns(extra)


def taken(text, items, window, coverage):
    """Positions of the words inside any window of an item, and the items, by trying every position."""
    own, hits, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        size = min(window, math.ceil(len(theirs) * coverage))
        runs = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at : at + size]) in runs:
                hits |= set(range(at, at + size))
                found |= {str(item)} - {"None"}
    return len(own), sorted(hits), sorted(found)


@pytest.mark.parametrize(("window", "coverage", "block"), [(10, 1.0, 10**6), (5, 0.5, 60), (3, 1.0, 90)])
def test_removed_passages_equal_all_windows(spark, texts, items, monkeypatch, window, coverage, block):
    monkeypatch.setattr(terms, "BLOCK_WORDS", block)
    monkeypatch.setattr(terms.blocks, "__defaults__", (block,))
    monkeypatch.setattr(decontamination, "STRETCH", 7)
    got = decontamination.remove_test_items(*frames(spark, texts, items), window, coverage).collect()
    want = [(i, *taken(t, items, window, coverage)) for i, t in [*enumerate(texts), (5, texts[5])]]
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    for row in got:
        before = words(texts[row["doc_id"]])
        assert words(row["text"]) == [w for i, w in enumerate(before) if i not in set(row["hits"])]
        assert row["hits"] or row["text"] == texts[row["doc_id"]]


def test_cut_keeps_the_text_around_a_passage():
    text = "Keep: one, TWO three; and éa."
    assert decontamination.cut(text.encode(), [1, 2, 3]).decode() == "Keep: ; and éa."


def ranked(texts, items, most=10):
    """Ranks by the scoring rule, one document and item at a time."""
    bags = [(i, Counter(words(t))) for i, t in texts]
    sizes = [b.total() for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in dict.fromkeys((i, " ".join(words(t))) for i, t in items):
        scores = []
        for (doc, bag), size in zip(bags, sizes, strict=True):
            norm = 25 + 75 * size * n // total
            weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
            score = sum(weight(w) * (10**9 * bag[w] // (1000 * bag[w] + 8 * norm)) for w in words(text))
            scores.append((-score, doc))
        best = [(s, d) for s, d in sorted(scores) if s < 0][:most]
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize(("block", "cells"), [(10**6, 1 << 21), (60, 50)])
def test_search_equals_scoring_every_document(spark, texts, items, monkeypatch, block, cells):
    monkeypatch.setattr(terms.blocks, "__defaults__", (block,))
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    got = lexical_search.search(*frames(spark, texts, items)).collect()
    want = ranked([*enumerate(texts), (5, texts[5])], items)
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_searches_of_empty_tables(spark, texts, items):
    documents, questions = frames(spark, texts, items)
    assert lexical_search.search(documents.limit(0), questions).count() == 0
    assert lexical_search.search(documents, questions.limit(0)).count() == 0
    assert decontamination.remove_test_items(documents.limit(0), questions).count() == 0
    whole = decontamination.remove_test_items(documents, questions.limit(0))
    assert {len(r["hits"]) for r in whole.collect()} == {0}
    assert {r["n_words"] for r in whole.collect()} == {len(words(t)) for t in texts}


def mined(rows, anchors, positives=5, negatives=5):
    """Hard negatives by sorting all rows for every anchor."""
    out = []
    for anchor, label, vector in rows:
        if anchor % anchors:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in rows if i != anchor)
        for high, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -high <= 100 * -s[0] <= 100 * -high][:negatives]
            out += [(anchor, positive, rank, i, -high, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize(("cells", "block", "scale"), [(1 << 21, 16_384, 1), (300, 9, 1), (300, 9, 10**5)])
def test_mined_negatives_equal_all_pairs(spark, monkeypatch, cells, block, scale):
    monkeypatch.setattr(hard_negatives, "CELLS", cells)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    vectors = [(centres[i % 6] + draw.normal(size=8) * 0.7) * scale for i in range(300)]
    vectors[100:140] = [vectors[7]] * 40  # one very common vector
    rows = [(i, int(draw.integers(0, 4)) if i < 290 else 9, v) for i, v in enumerate(vectors)]
    odd = [
        (400, None, [0.5] * 8), (405, 1, None), (410, 1, [0.5, None]), (415, 1, [math.nan]),
        (420, 1, [math.inf]), (None, 1, [0.5]), (0, -1, [9.0]), (425, 2, [0.5 * scale, 1.0]), (430, 2, []),
    ]
    frame = spark.createDataFrame(
        [(i, label, [float(x) for x in v]) for i, label, v in rows] + odd, "id long, label int, vector array<double>"
    ).withColumn("anchor", F.lit("mine"))
    whole = [(i, label, np.floor(256 * v).astype(np.int64)) for i, label, v in rows]
    whole += [(i, 2, np.floor(256 * np.array([*v, *[0.0] * (8 - len(v))])).astype(np.int64)) for i, v in ((425, [0.5 * scale, 1.0]), (430, []))]
    got = sorted(map(tuple, hard_negatives.mine(frame, F.col("id") % 5 == 0).collect()))
    assert len(got) > 500 and got == mined(whole, 5)


def test_no_vectors_no_negatives(spark):
    frame = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [])], "id long, label int, vector array<float>")
    assert hard_negatives.mine(frame.limit(0), F.col("id") % 5 == 0).count() == 0
    assert hard_negatives.mine(frame, F.col("id") % 5 == 0).count() == 0
    assert hard_negatives.mine(frame, F.col("id") == 1).count() == 0
