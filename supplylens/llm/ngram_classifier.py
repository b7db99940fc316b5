"""Quality classifier: logistic regression over hashed word n-grams.

Training follows the regularised leader (FTRL-Proximal): one example at a time, with
per-feature learning rates and an L1 term that keeps most weights at zero.
Several shards of the labelled rows are learned side by side and their weights
averaged; scoring is a sparse dot product per document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import SLICE_ROWS, map_columns

BITS = 18
TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEAT = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def features(text: str | None, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word unigrams and bigrams of ``text``: feature numbers and unit-length values.

    Words and runs of punctuation are tokens; a token equal to the one before
    counts as one shared "repeat" token, whatever the word.
    """
    tokens = TOKEN.findall(text or "")
    if not tokens:
        return np.empty(0, np.int64), np.empty(0)
    words = np.fromiter((zlib.crc32(t.encode()) for t in tokens), np.uint64, len(tokens)) + np.uint64(1)
    words[1:][words[1:] == words[:-1]] = REPEAT
    pairs = (words[:-1] * MIX) ^ words[1:]
    hashed = (np.concatenate([words, pairs]) * MIX) >> np.uint64(64 - bits)
    found, counts = np.unique(hashed.astype(np.int64), return_counts=True)
    values = np.sqrt(counts)
    return found, values / math.sqrt(counts.sum())


#: Log odds of label 1 before anything is learned: nine in ten. Few labels then
#: leave a text without known faults above the usual thresholds.
PRIOR = math.log(9)
#: Weights are added up in units of one part in so many.
FRACTION = 1 << 24


class FollowTheLeader:
    """FTRL-Proximal state of one learner; the last weight is the bias, added to the prior."""

    def __init__(self, bits: int = BITS, alpha: float = 4.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << bits) + 1)
        self.n = np.zeros((1 << bits) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, found: np.ndarray, values: np.ndarray, label: int) -> None:
        at, x = np.append(found, len(self.z) - 1), np.append(values, 1.0)
        w = self.weights(at)
        g = (probability(PRIOR + w @ x) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def probability(logit: float) -> float:
    return 1 / (1 + math.exp(-min(max(logit, -30.0), 30.0)))


def example_blocks(batches: Iterable[pa.RecordBatch], bits: int = BITS) -> list[tuple]:
    """Features of all rows ``(text, label)`` in blocks of many texts: numbers, values, where each text ends, labels.

    A worker lives on after training. Freed blocks go back to the system, while an
    array for each text would leave its memory in pieces that it keeps.
    """
    blocks = []
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            texts, labels = batch.slice(start, SLICE_ROWS).columns[:2]
            found, values = zip(*(features(t.as_py(), bits) for t in texts), strict=True)
            ends = np.cumsum([len(f) for f in found]).tolist()
            numbers = np.concatenate(found).astype(np.int32)
            blocks.append((numbers, np.concatenate(values).astype(np.float32), ends, labels.to_pylist()))
    return blocks


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 60_000,
    shard_documents: int = 10_000,
    passes: int = 4,
    bits: int = BITS,
) -> np.ndarray:
    """Learn weights from ``documents(doc_id, text)`` labelled by ``labels(doc_id, label)``.

    At most ``max_documents`` labelled rows are used, chosen by a hash of
    their id, so the model's cost is bounded. Each shard of about
    ``shard_documents`` is gone through ``passes`` times. Rows without a label of 0 or 1
    are skipped. With nothing to learn from, every weight is 0 and every
    document scores 0.9.
    """
    chosen = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    shards = max(1, math.ceil(chosen.count() / shard_documents))
    # The limit above bounds the broadcast to a few hundred kilobytes.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .repartition(shards, "doc_id")
        .sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id", "text")
        .select("text", "label")
    )

    def learn(batches):
        learner, blocks = FollowTheLeader(bits), example_blocks(batches, bits)
        pa.default_memory_pool().release_unused()  # the texts are no longer needed
        for _ in range(passes):
            for found, values, ends, labels in blocks:
                for start, end, label in zip([0, *ends], ends, labels, strict=False):
                    learner.learn(found[start:end], values[start:end], label)
        if examples := sum(len(labels) for *_, labels in blocks):
            weights = learner.weights()
            used = np.append(np.flatnonzero(weights[:-1]), len(weights) - 1)  # the bias always, as it counts examples
            # Whole numbers add up to the same total in any order.
            shares = np.rint(weights[used] * examples * FRACTION).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"seen": np.full(len(used), examples), "feature": used, "share": shares})

    # Added up on the executors: the result has a row for each feature at most,
    # however many shards there are.
    learned = rows.mapInArrow(learn, "seen long, feature long, share long")
    summed = learned.groupBy("feature").agg(F.sum("seen").alias("seen"), F.sum("share").alias("share")).toArrow()
    weights = np.zeros((1 << bits) + 1, np.float32)
    if summed.num_rows:
        weights[summed["feature"].to_numpy()] = summed["share"].to_numpy() / FRACTION
        weights /= summed["seen"].to_numpy().max()
    return weights


def score_text(text: str | None, weights: np.ndarray, bits: int) -> float:
    found, values = features(text, bits)
    return probability(PRIOR + float(weights[-1]) + float(weights[found] @ values))


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` of every row: the model's probability of label 1.

    A null or empty text has no features and scores the bias alone.
    """
    bits = int(len(weights) - 1).bit_length() - 1
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def setup():
        return lambda ids, texts: (ids, [score_text(t, shared.value, bits) for t in texts])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return map_columns(documents.select("doc_id", "text"), f"doc_id {doc_id}, score double", setup)


def good(documents: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The rows of ``documents`` that score ``least`` or more, unchanged."""
    bits = int(len(weights) - 1).bit_length() - 1
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([score_text(t.as_py(), shared.value, bits) >= least for t in texts], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
