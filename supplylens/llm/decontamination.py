"""Training texts without the passages of test items, found by a suffix automaton.

A generalised suffix automaton of the items' words accepts exactly the runs of
words that occur in some item. Each document streams through it word by word
while the automaton keeps the longest run that ends there. Where that run is
long enough, or covers enough of an item, its words are removed.

The automaton of a block of items is bounded in size and built by every task;
items beyond that bound take another block, and another pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from supplylens.llm import terms

#: Longer items are cut into stretches that overlap, so that no run is lost.
STRETCH = 1000


class SuffixAutomaton:
    """Runs of words that occur in ``passages``, each ``(item, needed, words)``.

    ``needed`` is the number of consecutive words from which a run counts as
    taken from that item.
    """

    def __init__(self, passages: list[tuple[int, int, list[bytes]]]):
        self.vocabulary: dict[bytes, int] = {}
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.least = min((needed for _, needed, _ in passages), default=1)
        numbered = []
        for item, needed, run in passages:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in run]
            numbered.append((item, needed, ids))
            state = 0
            for word in ids:
                state = self._extend(state, word)
        self._mark(numbered)

    def _state(self, after: dict[int, int], link: int, length: int) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the runs of ``state`` followed by ``word``, cut off from longer ones."""
        target = self.after[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(dict(self.after[target]), self.link[target], self.length[state] + 1)
        self.link[target] = own
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.after[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.after[last]:
            self.after[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest known run that ends with ``word``, after the run of ``length`` words at ``state``."""
        while state and word not in self.after[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.after[state]:
            return self.after[state][word], length + 1
        return 0, 0

    def _mark(self, passages: list[tuple[int, int, list[int]]]) -> None:
        """Note at the state of every run that counts how long it is and which items hold it."""
        self.counts: dict[int, dict[int, set[int]]] = {}
        for item, needed, ids in passages:
            state = length = 0
            for word in ids:
                state, length = self._step(state, length, word)
                while self.length[self.link[state]] >= needed:
                    state = self.link[state]
                    length = self.length[state]
                if length >= needed:
                    self.counts.setdefault(state, {}).setdefault(needed, set()).add(item)
        #: The nearest state with such a note, going from longer to shorter endings.
        self.noted = [0] * len(self.link)
        for state in np.argsort(self.length, kind="stable")[1:].tolist():
            self.noted[state] = state if state in self.counts else self.noted[self.link[state]]

    def search(self, text: list[bytes]) -> tuple[list[int], set[int]]:
        """Positions of the words inside any run that counts, and the items such runs come from."""
        ids = np.fromiter(map(self.vocabulary.get, text, repeat(-1)), np.int64, len(text))
        # A word that no item holds ends every run, so only long stretches of known words are read.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        hit = np.zeros(len(text), bool)
        items: set[int] = set()
        for start, end in np.column_stack((starts, ends))[ends - starts >= self.least].tolist():
            state = length = 0
            seen = set()
            for at, word in enumerate(ids[start:end].tolist(), start):
                state, length = self._step(state, length, word)
                reach, noted = 0, self.noted[state]
                while noted:
                    for needed, holders in self.counts[noted].items():
                        if needed <= length:
                            reach = max(reach, needed)
                            if (noted, needed) not in seen:
                                seen.add((noted, needed))
                                items |= holders
                    noted = self.noted[self.link[noted]]
                if reach:
                    hit[at + 1 - reach : at + 1] = True
        return np.flatnonzero(hit).tolist(), items


def _passages(items: DataFrame, window: int, coverage: float) -> DataFrame:
    """Items as stretches of words, with the number of words from which a run counts."""
    n = F.size("words")
    taken = items.select(F.col("item_id").cast("string").alias("item"), terms.words("text").alias("words")).where(n > 0)
    starts = F.sequence(F.lit(0), F.greatest(n - window, F.lit(0)), F.lit(STRETCH))
    return taken.select(
        "item",
        F.least(F.lit(window), F.ceil(n * coverage)).cast("int").alias("needed"),
        F.explode(F.transform(starts, lambda s: F.slice("words", s + 1, STRETCH + window - 1))).alias("words"),
    )


def _search(block: DataFrame):
    """A function on texts that finds the words taken from the items of ``block``."""
    rows = block.collect()  # at most one block of words
    names = sorted({r["item"] for r in rows if r["item"] is not None})
    number = {name: i for i, name in enumerate(names)}
    passages = [(number.get(r["item"], -1), r["needed"], [w.encode() for w in r["words"]]) for r in rows]

    @arrow_udf("struct<n_words: long, hits: array<int>, items: array<string>>")
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = SuffixAutomaton(passages)
        for batch in texts:
            n_words, hits, items = [], [], []
            for text in batch:
                found = terms.split(text.as_py())
                where, which = automaton.search(found)
                n_words.append(len(found))
                hits.append(where)
                items.append([names[i] for i in which if i >= 0])
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                ["n_words", "hits", "items"],
            )

    return search


def cut(text: bytes, hits: list[int]) -> bytes:
    """``text`` without the words at ``hits`` and what stands between neighbouring ones."""
    kept, at = [], 0
    gone, before = set(hits), False
    for number, word in enumerate(re.finditer(rb"[^ ]+", text.translate(terms.FOLD))):
        if number in gone:
            if not before:
                kept.append(text[at : word.start()])
            at = word.end()
        before = number in gone
    return b"".join([*kept, text[at:]])


@arrow_udf(BinaryType())
def _without(texts: pa.Array, hits: pa.Array) -> pa.Array:
    pairs = zip(texts, hits, strict=True)
    return pa.array([None if t.as_py() is None else cut(t.as_py(), h.as_py()) for t, h in pairs], pa.binary())


def remove_test_items(documents: DataFrame, items: DataFrame, window: int = 10, coverage: float = 1.0) -> DataFrame:
    """``documents(doc_id, text)`` without the passages that ``items(item_id, text)`` hold.

    A run of words counts from ``window`` words on, or from the share
    ``coverage`` of an item if that is fewer. Returns per document ``doc_id``,
    ``n_words``, ``hits`` (positions of the removed words), ``items`` (ids, as
    text, of the items they come from, sorted as text) and the ``text`` that is
    left. A document without such runs keeps its text. Null texts have no words
    and stay null; repeated documents are all returned; items without words
    match nothing, and items without an id remove words but are not listed.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError("window must be at least 1 and coverage above 0 and at most 1")
    rows = documents.select("doc_id", "text")
    raw = F.col("text").cast("binary")
    nothing = F.struct(
        F.size(terms.words("text")).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    searches = [_search(block) for block in terms.blocks(_passages(items, window, coverage))]
    found = rows.withColumn("found", searches[0](raw) if searches else nothing)
    if len(searches) > 1:
        found = _with_further_blocks(found, searches[1:])
    hit = F.size("found.hits") > 0
    return found.select(
        "doc_id",
        "found.n_words",
        "found.hits",
        F.array_sort("found.items").alias("items"),
        F.coalesce(_without(F.when(hit, raw), F.col("found.hits")).cast("string"), "text").alias("text"),
    )


def _with_further_blocks(found: DataFrame, searches: list) -> DataFrame:
    """Add what the other blocks of items find, by the texts' digests; only texts with hits are shuffled for it."""
    keyed = found.withColumn("key", F.sha2("text", 256))
    passes = [
        keyed.select("key", search(F.col("text").cast("binary")).alias("more")).where(F.size("more.hits") > 0)
        for search in searches
    ]
    more = (
        reduce(DataFrame.unionByName, passes)
        .distinct()
        .groupBy("key")
        .agg(F.flatten(F.collect_list("more.hits")).alias("hits"), F.flatten(F.collect_list("more.items")).alias("items"))
    )
    union = lambda name: F.coalesce(F.array_union(f"found.{name}", name), f"found.{name}")
    return keyed.join(more, "key", "left").select(
        "doc_id",
        "text",
        F.struct("found.n_words", F.array_sort(union("hits")).alias("hits"), union("items").alias("items")).alias("found"),
    )
