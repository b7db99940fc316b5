"""Hard negatives: rows of another label that score almost as high as a true match.

Anchors search all rows by threshold joins on inner products. In each task an
inverted index lists the anchors by dimension and leaves out an anchor's weakest
dimensions, as far as their norm alone cannot lift any row over the anchor's
threshold. Rows add up partial scores over the index; only where the norms of
what was left out could still reach the threshold is the whole product computed.

Thresholds start high and are lowered for those searches that found too few
rows. Anchors and rows meet block by block, so that a task holds one bounded
block of anchors while its rows stream past.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.session import stored

BLOCK_ANCHORS = 16_384
BLOCK_ROWS = 65_536
#: Scores that a task holds at a time.
CELLS = 1 << 21
LOWEST, HIGHEST = -(1 << 62), 1 << 62
#: First thresholds for true matches, in percent of the anchor's product with itself.
MATCH_STEPS = (50, 25)
#: First threshold for negatives, in percent of the match they belong to.
NEGATIVE_STEP = 95


class AnchorIndex:
    """Anchors by dimension, for scores of at least ``least`` with rows of norm up to ``radius``."""

    def __init__(self, vectors: np.ndarray, least: np.ndarray, radius: float):
        self.dims = np.argsort((vectors.astype(np.float64) ** 2).sum(axis=0), kind="stable")  # weakest first
        own = vectors[:, self.dims]
        norms = np.sqrt(np.cumsum(own.astype(np.float64) ** 2, axis=1))
        # Half a unit of slack keeps rounding from hiding a row; scores are whole numbers.
        self.omitted = (norms * radius < (least - 0.5)[:, None]).sum(axis=1)
        self.rest = np.where(self.omitted > 0, norms[np.arange(len(own)), self.omitted - 1], 0.0)
        self.order = np.argsort(self.omitted, kind="stable")
        listed = np.where(np.arange(own.shape[1]) >= self.omitted[:, None], own, 0)
        self.entries = np.ascontiguousarray(listed[self.order].T)
        self.vectors = vectors

    def candidates(self, rows: np.ndarray, least: np.ndarray, wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, anchor, score)`` of the pairs that ``wanted(row, anchor)`` allows and that reach ``least``."""
        own = rows[:, self.dims]
        norms = np.sqrt(np.cumsum(own.astype(np.float64) ** 2, axis=1))
        partial = np.zeros((len(rows), len(self.order)), rows.dtype)
        reach = np.searchsorted(self.omitted[self.order], np.arange(own.shape[1]), "right")
        for low in range(0, own.shape[1], 16):
            high = min(low + 16, own.shape[1])
            listed = reach[high - 1]  # anchors with any entry in these dimensions
            partial[:, :listed] += own[:, low:high] @ self.entries[low:high, :listed]
        omitted, rest = self.omitted[self.order], self.rest[self.order]
        bound = partial + np.where(omitted > 0, norms[:, np.maximum(omitted - 1, 0)], 0.0) * rest
        row, place = np.nonzero(bound >= (least[self.order] - 0.5))
        anchor = self.order[place]
        allowed = wanted(row, anchor)
        row, anchor, place = row[allowed], anchor[allowed], place[allowed]
        score = partial[row, place].astype(np.int64)
        short = np.flatnonzero(omitted[place] > 0)
        for part in np.array_split(short, len(short) * rows.shape[1] // CELLS + 1):
            score[part] = (rows[row[part]] * self.vectors[anchor[part]]).sum(axis=1)
        enough = score >= least[anchor]
        return row[enough], anchor[enough], score[enough]


class Search:
    """Best rows for every window of a block of anchors.

    A window takes scores from ``low`` to ``high``; ``owner`` is its anchor.
    """

    def __init__(self, ids, labels, vectors, owner, window, low, high, radius: float, same: bool, most: int):
        self.ids, self.labels, self.same, self.most = ids, labels, same, most
        self.owner, self.window, self.low, self.high = owner, window, low.copy(), high
        self.first = np.searchsorted(owner, np.arange(len(ids) + 1))
        self.index = AnchorIndex(vectors, self._least(), radius)
        self.best = np.empty((3, 0), np.int64)  # window, score, row id

    def _least(self) -> np.ndarray:
        least = np.full(len(self.ids), HIGHEST)
        np.minimum.at(least, self.owner, self.low)
        return least

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        def wanted(row, anchor):
            equal = labels[row] == self.labels[anchor]
            return equal & (ids[row] != self.ids[anchor]) if self.same else ~equal

        row, anchor, score = self.index.candidates(vectors, self._least(), wanted)
        count = self.first[anchor + 1] - self.first[anchor]
        pair = np.repeat(np.arange(len(row)), count)
        place = self.first[anchor[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        inside = (score[pair] >= self.low[place]) & (score[pair] <= self.high[place])
        pair, place = pair[inside], place[inside]
        found = np.concatenate([self.best, np.stack([place, score[pair], ids[row[pair]]])], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.best = found[:, rank < self.most]
        last = found[:, rank == self.most - 1]
        self.low[last[0]] = last[1]  # a full window only takes what is at least as good

    def found(self) -> pa.RecordBatch:
        window, score, row = self.best
        columns = [self.ids[self.owner[window]], self.window[window], row, score]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "window", "id", "score"])


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _join(anchors: DataFrame, rows: DataFrame, shape: dict, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows for each window of ``anchors(id, label, vector, windows)``.

    Returns ``(anchor, window, id, score)``.
    """
    spark = rows.sparkSession
    blocks = -(-shape["anchors"] // BLOCK_ANCHORS)
    parts = max(-(-shape["rows"] // BLOCK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    own = "array<struct<window: long, low: long, high: long>>"
    laid = (
        anchors.select(
            F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "windows", "id", "label", "vector",
        )
        .unionByName(
            rows.select(
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
                F.lit(None).cast(own).alias("windows"), "id", "label", "vector",
            )
        )
        .repartition(blocks * parts, "block", "part")
        .sortWithinPartitions("block", "part", F.col("windows").isNull())
    )
    radius, dims = shape["radius"], shape["dims"]
    # Doubles hold whole numbers up to 2**53 exactly and multiply much faster.
    kind = np.float64 if radius * radius < 2**53 else np.int64

    def vectors(batch: pa.RecordBatch) -> np.ndarray:
        return _numbers(batch.column(5).flatten()).reshape(batch.num_rows, dims).astype(kind)

    def started(leading: list[pa.RecordBatch]) -> Search:
        table = pa.Table.from_batches(leading).combine_chunks().to_batches()[0]
        windows = table.column(2)
        fields = windows.flatten()
        owner = np.repeat(np.arange(table.num_rows), _numbers(windows.value_lengths()))
        window, low, high = (_numbers(fields.field(name)) for name in ("window", "low", "high"))
        return Search(
            _numbers(table.column(3)), _numbers(table.column(4)), vectors(table),
            owner, window, low, high, radius, same, most,
        )

    def run(batches):
        at, leading, search = None, [], None
        for batch in batches:
            group = _numbers(batch.column(0)) * parts + _numbers(batch.column(1))
            passing = _numbers(batch.column(2).is_null())
            change = np.flatnonzero(np.diff(group * 2 + passing)) + 1
            for low, high in zip([0, *change], [*change, batch.num_rows], strict=True):
                piece = batch.slice(low, high - low)
                if group[low] != at:
                    if search:
                        yield search.found()
                    at, leading, search = group[low], [], None
                if not passing[low]:
                    leading.append(piece)
                    continue
                if leading and not search:
                    search = started(leading)
                if search:
                    step = max(CELLS // len(search.ids), 1)
                    for start in range(0, piece.num_rows, step):
                        few = piece.slice(start, step)
                        search.add(_numbers(few.column(3)), _numbers(few.column(4)), vectors(few))
        if search:
            yield search.found()

    found = laid.mapInArrow(run, "anchor long, window long, id long, score long")
    return _first(found, ["anchor", "window"], most)


def _first(rows: DataFrame, group: list[str], most: int) -> DataFrame:
    """The ``most`` best rows of each group, by score and then by id, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _fill(windows: DataFrame, rows: DataFrame, shape: dict, same: bool, most: int) -> DataFrame:
    """Fill ``windows(anchor, window, lows, high)`` with up to ``most`` rows each.

    ``lows`` are thresholds to try one after the other. A window that has
    enough rows above one of them needs nothing below it and is done.
    """
    done, open_windows = [], stored(windows, "windows")
    steps = open_windows.agg(F.max(F.size("lows")).alias("n")).first()["n"] or 0
    for step in range(steps):
        searched = open_windows.groupBy(F.col("anchor").alias("id")).agg(
            F.sort_array(F.collect_list(F.struct("window", F.col("lows")[step].alias("low"), "high"))).alias("windows")
        )
        found = stored(_join(rows.join(searched, "id"), rows, shape, same, most), "found")
        if step == steps - 1:
            return reduce(DataFrame.unionByName, [*done, found.join(open_windows, ["anchor", "window"], "left_semi")])
        full = found.where(F.col("rank") == most).select("anchor", "window")
        done.append(found.join(full, ["anchor", "window"], "left_semi"))
        open_windows = stored(open_windows.join(full, ["anchor", "window"], "left_anti"), "windows")
        if open_windows.isEmpty():
            break
    return reduce(DataFrame.unionByName, done) if done else _join(rows.limit(0), rows, shape, same, most)


def mine(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for the rows of ``vectors(id, label, vector)`` that ``anchor`` selects.

    Components are scaled by ``scale`` and rounded down; a score is the inner
    product of two rows. An anchor's positives are the ``positives`` best other
    rows of its label. For each of them, its negatives are the ``negatives`` best
    rows of other labels that score at most as high and at least ``percent`` of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Equal scores rank by ascending id.
    Rows without a label, a vector or one of its components, or with a component
    that is not finite, take no part. Of rows that repeat an id, the greatest by
    label and vector counts. Shorter vectors are filled up with zeros. A hundred
    times a score must fit a 64-bit integer.
    """
    usable = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = (
        vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
        .select(
            F.col("id").cast("long"), F.col("label").cast("long"),
            F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), anchor.alias("leads"),
        )
        .groupBy("id")
        .agg(F.max(F.struct("label", "vector", "leads")).alias("row"))
        .select("id", "row.*")
    )
    rows = stored(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    shape = rows.agg(
        F.count("*").alias("rows"), F.count_if("leads").alias("anchors"),
        F.max(F.size("vector")).alias("dims"), F.sqrt(F.max(square)).alias("radius"),
    ).first().asDict()
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not shape["anchors"] or not shape["dims"]:
        return rows.sparkSession.createDataFrame([], columns)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(shape["dims"]) - F.size("vector")))
    even = rows.withColumn("vector", filled)

    lows = F.array(*(F.floor(square * step / 100) for step in MATCH_STEPS), F.lit(LOWEST))
    seeking = even.where("leads").select(
        F.col("id").alias("anchor"), F.lit(0).cast("long").alias("window"), lows.alias("lows"), F.lit(HIGHEST).alias("high")
    )
    matches = _fill(seeking, even, shape, True, positives).select("anchor", F.col("id").alias("window"), F.col("score").alias("high"))
    matches = stored(matches, "matches")

    # Negative scores below zero cannot lie between a share of the match and the match.
    lowest = F.expr(f"-((-{percent} * high) div 100)")
    nearer = F.expr(f"-((-{max(percent, NEGATIVE_STEP)} * high) div 100)")
    windows = matches.where("high >= 0").select("anchor", "window", F.array(nearer, lowest).alias("lows"), "high")
    found = _fill(windows, even, shape, False, negatives)
    return found.join(matches, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
