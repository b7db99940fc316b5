"""Near duplicates: pages of one template, and ids that repeat. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from supplylens.llm import minhash


def pages(count: int, seed: int = 1) -> list[str]:
    """Pages that share a template of 120 words and have 60 words of their own."""
    draw = random.Random(seed)
    template = [f"menu{i}" for i in range(120)]
    return [" ".join([*template, *(f"own{draw.randrange(10**6)}" for _ in range(60))]) for _ in range(count)]


def test_pages_of_one_template_stay_apart(spark):
    texts = pages(150)
    texts += [t + " more" for t in texts[:5]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(frame, 2).collect()}
    assert got == {i: i - 150 if i >= 150 else i for i in range(155)}


def test_pages_of_one_template_are_told_apart_without_comparing_them():
    lead = minhash._Leading(80)
    sets = [minhash.shingles(t, 2) for t in pages(300)]
    for doc, own in enumerate(sets[:256]):
        lead.add(doc, doc, own)
    assert lead.linked(-1, sets[0]) == [0]
    assert all(not lead._first(own) for own in sets[256:])


def test_one_text_counts_under_a_repeated_id(spark):
    one, two = pages(2)
    rows = [(1, one), (1, two), (1, two), (2, one + " x"), (3, two + " x"), (3, two + " x")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    components = {r["doc_id"]: r["component_id"] for r in got}
    assert len(got) == 3 and sorted(components.values()) in ([1, 1, 2], [1, 1, 3])


def test_texts_are_sketched_alike_alone_and_together():
    sketcher = minhash.Sketcher(2)
    texts = [None, "", " \n", "one", "one one one", *pages(3)]
    counts, contents, bands, signatures = sketcher.sketches(texts)
    assert list(zip(counts, contents, bands, signatures, strict=True)) == [sketcher.sketch(t) for t in texts]
    assert counts == [len(minhash.shingles(t, 2)) for t in texts]
    assert [len(b) for b in bands] == [minhash.BANDS if n else 0 for n in counts]
    assert sketcher.sketches([]) == ([], [], [], [])


@pytest.mark.parametrize("leading", [1, minhash._Leading.FEW, minhash._Leading.FEW + 1, 40])
def test_few_and_many_leading_documents_link_the_same_texts(leading):
    draw = random.Random(leading)
    sets = [set(draw.sample(range(60), draw.randrange(45, 60))) for _ in range(leading + 50)]
    lead = minhash._Leading(80)
    for doc, own in enumerate(sets[:leading]):
        lead.add(doc, doc, own)
    similar = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    for doc, own in enumerate(sets):
        expected = [i for i in range(leading) if i != doc and similar(sets[i], own)]
        assert sorted(lead.linked(doc, own)) == expected
        assert lead.linked(doc, own) == []
