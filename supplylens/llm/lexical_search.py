"""Ranked lexical search that scores each distinct bag of words once.

Only the words of the searched items matter for a score, so every document is
reduced to how often it holds those, and to a length norm. Documents that agree
in both score alike for every item: such a class is scored once, and its
members are looked up afterwards, for the few best classes of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm import terms
from supplylens.session import stored

#: Sums that a task holds at a time while it scores classes.
CELLS = 1 << 21
CLASS = ["digest", "norm", "words", "counts"]


def _bags(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document the number of its words, and which words of ``vocabulary`` it holds how often."""

    def run(batches):
        for batch in batches:
            sizes, words, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                found = terms.split(text.as_py())
                ids = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int32, len(found))
                held, times = np.unique(ids[ids >= 0], return_counts=True)
                sizes.append(len(found))
                words.append(held)
                counts.append(times)
                ends.append(ends[-1] + len(held))
            lists = [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(c or [[]]), kind))
                for c, kind in ((words, pa.int32()), (counts, pa.int64()))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "words", "counts"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, size long, words array<int>, counts array<long>")


class Scorer:
    """Best classes of every item among the classes seen so far."""

    def __init__(self, items: list[Counter], weights: np.ndarray, most: int):
        self.weights, self.most, self.n_items = weights, most, len(items)
        held = sorted((word, item, times) for item, words in enumerate(items) for word, times in words.items())
        columns = np.array(held, np.int64).reshape(-1, 3)
        self.holder, self.times = columns[:, 1], columns[:, 2]
        self.start = np.searchsorted(columns[:, 0], np.arange(len(weights) + 1))
        #: Score that a class must reach to be among an item's best.
        self.least = np.ones(self.n_items, np.int64)
        self.best = np.empty((4, 0), np.int64)  # item, score, first document, digest

    def add(self, first: np.ndarray, digest: np.ndarray, norm: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
        """Score classes given by columns; class ``i`` has the next ``sizes[i]`` of ``words`` and ``counts``."""
        owner = np.repeat(np.arange(len(sizes)), sizes)
        part = self.weights[words] * (10**9 * counts // (1000 * counts + 8 * norm[owner]))
        holders = self.start[words + 1] - self.start[words]
        cost = np.bincount(owner, holders, len(sizes)).astype(np.int64) + self.n_items
        block = np.cumsum(cost) // CELLS
        for number in np.unique(block):
            low, high = np.searchsorted(block, [number, number + 1])
            mine = slice(*np.searchsorted(owner, [low, high]))
            entry = np.repeat(np.arange(mine.start, mine.stop), holders[mine])
            within = np.arange(len(entry)) - np.repeat(np.cumsum(holders[mine]) - holders[mine], holders[mine])
            posting = self.start[words[entry]] + within
            scores = np.zeros((high - low, self.n_items), np.int64)
            np.add.at(scores, (owner[entry] - low, self.holder[posting]), part[entry] * self.times[posting])
            row, item = np.nonzero(scores >= self.least)
            self._keep(np.stack([item, scores[row, item], first[low:high][row], digest[low:high][row]]))

    def _keep(self, found: np.ndarray) -> None:
        rows = np.concatenate([self.best, found], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.best = rows[:, rank < self.most]
        last = rows[:, rank == self.most - 1]
        self.least[last[0]] = last[1]


def _best_classes(classes: DataFrame, items: list[Counter], weights: np.ndarray, most: int) -> DataFrame:
    """The ``most`` best classes of each item within every task: ``(item, score, first, digest)``."""

    def run(batches):
        scorer = Scorer(items, weights, most)
        for batch in batches:
            first, digest, norm = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:3])
            words, counts = batch.column(3), batch.column(4)
            sizes = words.value_lengths().to_numpy(zero_copy_only=False)
            scorer.add(first, digest, norm, sizes, words.flatten().to_numpy(), counts.flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in scorer.best], ["item", "score", "first", "digest"])

    columns = classes.select("first", "digest", "norm", "words", "counts")
    return columns.mapInArrow(run, "item long, score long, first long, digest long")


def _leading(rows: DataFrame, group: list[str], order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of every group with their rank; Spark cuts groups down before it shuffles them."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= most)


def search(documents: DataFrame, items: DataFrame, most: int = 10, length_share: int = 75) -> DataFrame:
    """The ``most`` best of ``documents(doc_id, text)`` for each of ``items(item_id, text)``.

    A word weighs more the fewer documents hold it; further occurrences add
    less and less, and count less in long documents, by ``length_share``
    percent. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for
    scores above 0; equal scores rank by ascending id. Null texts have no
    words. A document row that repeats counts and ranks as often as it occurs;
    an item row that repeats is searched once.
    """
    queries = items.select("item_id", terms.words("text").alias("words")).where(F.size("words") > 0).distinct()
    found = [_search_block(documents, block, most, length_share) for block in terms.blocks(queries)]
    if not found:
        kind = queries.schema["item_id"].dataType.simpleString()
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def _search_block(documents: DataFrame, block: DataFrame, most: int, length_share: int) -> DataFrame:
    spark = documents.sparkSession
    queries = block.collect()  # at most one block of words
    vocabulary = {w: i for i, w in enumerate(sorted({w for q in queries for w in q["words"]}))}
    items = [Counter(vocabulary[w] for w in q["words"]) for q in queries]

    bags = stored(_bags(documents, {w.encode(): i for w, i in vocabulary.items()}), "bags")
    totals = bags.agg(F.count_if(F.col("size") > 0).alias("documents"), F.sum("size").alias("words")).first()
    held = bags.where(F.size("words") > 0).withColumn(
        "norm", F.expr(f"{100 - length_share} + ({length_share} * size * {totals['documents']}L) div {totals['words'] or 1}L")
    )
    held = held.withColumn("digest", F.xxhash64("norm", "words", "counts"))
    # Grouping by the bags themselves, not by their digest alone, keeps apart what merely hashes alike.
    classes = stored(held.groupBy(*CLASS).agg(F.min("doc_id").alias("first"), F.count("*").alias("size")), "classes")

    weights = np.zeros(len(vocabulary), np.int64)
    holders = classes.select(F.explode("words").alias("word"), "size").groupBy("word").agg(F.sum("size").alias("n"))
    for word, n in holders.collect():  # at most one row per word of the block
        weights[word] = math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * n + 1)))

    # An item's best documents lie in its best classes, ordered by score and first document.
    top = _leading(
        _best_classes(classes, items, weights, most), ["item"], [F.desc("score"), F.asc("first"), F.asc("digest")], most
    )
    top = stored(top.select("item", "score", "first", "digest"), "top")
    wanted = classes.join(top.select("first", "digest").distinct(), ["first", "digest"]).select("first", *CLASS)
    members = _leading(
        held.select("doc_id", *CLASS).join(wanted, CLASS).select("first", "digest", "doc_id"),
        ["first", "digest"], [F.asc("doc_id")], most,
    )
    best = _leading(
        top.join(members.drop("rank"), ["first", "digest"]), ["item"], [F.desc("score"), F.asc("doc_id")], most
    )
    named = spark.createDataFrame(
        [(i, q["item_id"]) for i, q in enumerate(queries)],
        f"item long, item_id {block.schema['item_id'].dataType.simpleString()}",
    )
    return best.join(named, "item").select("item_id", "rank", "doc_id", "score")
