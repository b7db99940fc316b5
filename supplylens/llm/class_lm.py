"""Language-model scores from word classes.

Exchange clustering puts words into classes so that each class says most about
the class of the next word. A text's probability is then the product of class
transitions and of each word's share in its class, with half a count added for
words never seen.

Clustering starts from a table of fixed size: the most frequent words each by
itself, the others together with those of the same ending. From there every word
of the training texts moves, by the classes of its own neighbours, to the class
that suits it best. Tasks hold the frequent words; the counts and classes of all
others are joined. Words never seen get the usual class of their ending.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import SLICE_ROWS
from supplylens.session import stored

#: Stands for the end of a text; no word is empty.
END = b""
#: Words first clustered one by one, endings for the rest, and classes.
CORE, ENDINGS, CLASSES = 768, 256, 32
#: Times that every word may move to a better class.
PASSES = 3
#: Words whose counts and classes every task holds; the others' are joined.
FREQUENT = 1 << 17
HELD_WORDS = 200_000
#: Neighbours that a task counts at a time.
HELD_CELLS = 1 << 22
#: Rare words are known by keys from here on, whose last byte is their ending.
RARE = 1 << 56
#: Keys, between ranks and rare words, under which the words of a whole class are counted.
WHOLE = 1 << 32


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space with A to Z in lower case, then the end."""
    words = text.lower().split() if text else []
    words.append(END)
    return words


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the one text column of ``texts``."""

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > HELD_WORDS:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    def packed(counts):
        words = pa.array(list(counts), pa.binary())
        return pa.RecordBatch.from_pydict({"word": words, "n": pa.array(list(counts.values()), pa.int64())})

    texts = texts.select(F.col(texts.columns[0]).cast("binary"))
    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def ranks(words: list[bytes], number: dict[bytes, int]) -> np.ndarray:
    """The rank of every frequent word and -1 for any other."""
    return np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))


def rare_key(word: bytes) -> int:
    return RARE + (int.from_bytes(hashlib.md5(word).digest()[:6]) << 8) + ending(word)


def number_words(documents: DataFrame, frequent: list[bytes]) -> DataFrame:
    """Number the words of ``documents(doc_id, text, taught)``, once for training and scoring.

    Each row holds some texts that are all ``taught`` or all not: ``docs``, their
    ids; ``ids``, their words in order, led by an end. ``ids`` packs a rank for a
    frequent word and ``-1 - i`` for the word of key ``rare[i]``. ``frequent``
    starts with the end.
    """

    def run(batches):
        number = dict(zip(frequent, range(len(frequent)), strict=True))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                some = batch.slice(start, SLICE_ROWS)
                for taught in (True, False):
                    part = some.filter(pc.equal(some.column(2), taught))
                    if part.num_rows:
                        yield numbered(part, taught, number)

    def numbered(part, taught, number):
        words = [END, *chain.from_iterable(map(tokens, part.column(1).to_pylist()))]
        ids = ranks(words, number)
        at = np.flatnonzero(ids < 0)
        keys = np.fromiter((rare_key(words[i]) for i in at), np.int64, len(at))
        keys, slots = np.unique(keys, return_inverse=True)
        ids[at] = -1 - slots
        return pa.RecordBatch.from_pydict(
            {
                "docs": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0)),
                "taught": pa.array([taught]),
                "ids": pa.array([packed_ids(ids)], pa.binary()),
                "rare": pa.array([keys], pa.list_(pa.int64())),
            }
        )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("binary"), F.coalesce("taught", F.lit(False)))
    rows = rows.mapInArrow(run, f"docs array<{doc_id}>, taught boolean, ids binary, rare array<long>")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")


def packed(values: np.ndarray) -> bytes:
    """Numbers as Zstandard, which makes them much smaller than the compression of Spark's shuffles does."""
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: str | type) -> np.ndarray:
    with pa.input_stream(pa.py_buffer(data), compression="zstd") as stream:
        return np.frombuffer(stream.read(), kind)


def packed_ids(ids: np.ndarray) -> bytes:
    """Low halves first, then the high ones, which are nearly all alike and compress well."""
    return packed(ids.astype("<i4").view("<u2").reshape(-1, 2).T)


def unpacked_ids(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpacked(data, "<u2").reshape(2, -1).T).view("<i4").ravel()


def grouped(numbered: DataFrame, words: DataFrame, of_ending: np.ndarray) -> DataFrame:
    """``numbered`` with the classes and counts of its rare words by ``words(key, class, n)``.

    Words that are not there get the class of their ending and no count.
    ``rare``, ``groups`` and ``times`` agree in order, which is any order.
    """
    found = (
        numbered.select("row", F.explode("rare").alias("key"))
        .join(words.where(F.col("key") >= RARE), "key", "left")
        .withColumn("class", F.coalesce("class", _table(of_ending, (F.col("key") % ENDINGS).cast("int")).cast("int")))
        # Few of a row's words meet before the shuffle, so nothing is gathered ahead of it.
        .repartition("row")
        .groupBy("row")
        .agg(
            F.collect_list("key").alias("rare"),
            F.collect_list("class").alias("groups"),
            F.collect_list(F.coalesce("n", F.lit(0))).alias("times"),
        )
    )
    none = F.array()
    return numbered.drop("rare").join(found, "row", "left").select(
        "docs", "ids", F.coalesce("rare", none.cast("array<long>")).alias("rare"),
        F.coalesce("groups", none.cast("array<int>")).alias("groups"),
        F.coalesce("times", none.cast("array<long>")).alias("times"),
    )


def _table(values: np.ndarray, index: Column) -> Column:
    return F.get(F.lit(values.ravel().tolist()), index)


def _paths(batches, of: np.ndarray):
    """Ids, keys of the rare words and the group of every word, for each row of ``(ids, rare, groups)``."""
    for batch in batches:
        for ids, rare, groups in zip(*batch.columns, strict=True):
            ids = unpacked_ids(ids.as_py())
            rare, groups = (column.values.to_numpy(zero_copy_only=False) for column in (rare, groups))
            order = np.argsort(rare)
            # Rare words' negative numbers count from the end.
            yield ids, rare[order], np.append(of, groups[order[::-1]])[ids].astype(np.int64)


def count_neighbours(rows: DataFrame, of: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` groups follows each other one, a text's first word following the end.

    ``of`` has the groups of the frequent words, ``rows.groups`` those of the rare ones.
    """

    def run(batches):
        counts = np.zeros(size * size, np.int64)
        for _, _, path in _paths(batches, of):
            counts += np.bincount(path[:-1] * size + path[1:], minlength=size * size)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells), "n": pa.array(counts[cells])})

    # At most size * size rows, whatever the input.
    cells = rows.select("ids", "rare", "groups").mapInArrow(run, "cell long, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts.reshape(size, size)


def _add_up(cells: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    cells, n = cells[order], n[order]
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
    return cells[first], np.add.reduceat(n, first) if len(first) else n


def _cell_rows(parts: list, cells: list, n: list) -> pa.RecordBatch:
    cells, n = (pa.array([packed(x) for x in column], pa.binary()) for column in (cells, n))
    return pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), "cells": cells, "n": n})


def neighbour_classes(rows: DataFrame, of: np.ndarray) -> DataFrame:
    """``(part, cells, n)``: how often each word stands next to each class.

    A cell is ``key * 2 * CLASSES`` plus the class before the word, or ``CLASSES``
    plus the class after it. All cells of a word are in one row. Part -1 has the
    classes before each whole class, under the keys from ``WHOLE`` on.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches):
        held, size = [], 0
        whole = np.zeros(CLASSES * CLASSES, np.int64)
        for ids, rare, path in _paths(batches, of):
            keys = ids.astype(np.int64)
            keys[ids < 0] = rare[-1 - ids[ids < 0]]
            held += [keys[1:] * (2 * CLASSES) + path[:-1], keys[:-1] * (2 * CLASSES) + CLASSES + path[1:]]
            whole += np.bincount(path[1:] * CLASSES + path[:-1], minlength=len(whole))
            size += 2 * len(ids)
            if size > HELD_CELLS:
                yield dealt(held)
                held, size = [], 0
        if held:
            yield dealt(held)
        at = np.flatnonzero(whole)
        yield _cell_rows([-1], [(WHOLE + at // CLASSES) * (2 * CLASSES) + at % CLASSES], [whole[at]])

    def dealt(held):
        cells, n = np.unique(np.concatenate(held), return_counts=True)
        keys = cells // (2 * CLASSES)
        part = (keys ^ keys >> 8) % parts
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(1, parts))
        return _cell_rows(list(range(parts)), np.split(cells[order], cuts), np.split(n[order], cuts))

    def add_up(batches):
        at, held = None, []
        for batch in batches:
            for part, cells, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and part != at:
                    yield added_up(at, held)
                    held = []
                at = part
                held.append((unpacked(cells, np.int64), unpacked(n, np.int64)))
        if held:
            yield added_up(at, held)

    def added_up(part, held):
        cells, n = _add_up(*map(np.concatenate, zip(*held, strict=True)))
        return _cell_rows([part], [cells], [n])

    schema = "part int, cells binary, n binary"
    cells = rows.select("ids", "rare", "groups").mapInArrow(count, schema)
    # Sorted, so that a task holds the cells of one part at a time, however many parts it gets.
    cells = cells.repartition("part").sortWithinPartitions("part")
    return stored(cells.mapInArrow(add_up, schema), "neighbour-classes")


def transitions(neighbours: DataFrame) -> np.ndarray:
    """How often each class follows each other one."""
    n = np.zeros((CLASSES, CLASSES))
    for r in neighbours.where("part < 0").collect():
        cells = unpacked(r["cells"], np.int64)
        n[cells % (2 * CLASSES), cells // (2 * CLASSES) - WHOLE] += unpacked(r["n"], np.int64)
    return n


def fit(n: np.ndarray) -> float:
    """Log likelihood of the training texts by class transitions ``n``, less what no choice of classes changes."""
    return _xlogx(n).sum() - _xlogx(n.sum(0)).sum() - _xlogx(n.sum(1)).sum()


def best_classes(neighbours: DataFrame, n: np.ndarray) -> DataFrame:
    """``(key, class, n)``: the class that makes each word and its neighbours likeliest,
    given transitions ``n``, and how often the word occurs."""
    step = np.log((n + 0.5) / (n.sum(1, keepdims=True) + 0.5 * CLASSES))
    # A word's share in its class falls with the size of the class.
    gain = np.concatenate([step - np.log(n.sum(0) + 0.5), step.T])

    def run(batches):
        for batch in batches:
            for cells, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                cells, n = unpacked(cells, np.int64), unpacked(n, np.int64)
                keys, word = np.unique(cells // (2 * CLASSES), return_inverse=True)
                for start in range(0, len(keys), 1 << 14):
                    some = keys[start : start + (1 << 14)]
                    at = slice(*np.searchsorted(word, [start, start + len(some)]))
                    beside = (word[at] - start) * (2 * CLASSES) + cells[at] % (2 * CLASSES)
                    beside = np.bincount(beside, n[at], len(some) * 2 * CLASSES).reshape(len(some), -1)
                    best = (beside @ gain).argmax(1).astype(np.int32)
                    # Every word follows exactly one other.
                    times = beside[:, :CLASSES].sum(1).astype(np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"key": pa.array(some), "class": pa.array(best), "n": pa.array(times)}
                    )

    words = neighbours.where("part >= 0").select("cells", "n")
    return stored(words.mapInArrow(run, "key long, class int, n long"), "classes")


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(counts: np.ndarray, classes: int = CLASSES, passes: int = 12) -> np.ndarray:
    """Class of each unit: units move, one at a time, to the class that makes the
    transitions between classes likeliest, until a pass moves none."""
    weight = counts.sum(0) + counts.sum(1)
    order = np.argsort(-weight, kind="stable")
    of = np.empty(len(counts), np.int64)
    of[order] = np.arange(len(counts)) % classes
    member = np.eye(classes)[of]
    n = member.T @ counts @ member
    for _ in range(passes):
        moved = 0
        for u in order[weight[order] > 0]:
            old, own = of[u], counts[u, u]
            out = np.bincount(of, counts[u], classes)
            into = np.bincount(of, counts[:, u], classes)
            out[old] -= own
            into[old] -= own
            n[old] -= out
            n[:, old] -= into
            n[old, old] -= own
            diagonal = n.diagonal()
            gain = (_xlogx(n + out) - _xlogx(n)).sum(1) + (_xlogx(n.T + into) - _xlogx(n.T)).sum(1)
            gain += _xlogx(diagonal + out + into + own) + _xlogx(diagonal)
            gain -= _xlogx(diagonal + out) + _xlogx(diagonal + into)
            rows, columns = n.sum(1), n.sum(0)
            gain -= _xlogx(rows + out.sum() + own) - _xlogx(rows)
            gain -= _xlogx(columns + into.sum() + own) - _xlogx(columns)
            new = int(gain.argmax())
            of[u] = new
            n[new] += out
            n[:, new] += into
            n[new, new] += own
            moved += new != old
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """What a task needs to score texts, apart from the counts and classes of rare words."""

    count: np.ndarray
    frequent_class: np.ndarray
    transition: np.ndarray
    log_class_size: np.ndarray


@dataclass
class LanguageModel:
    #: ``(key, class, n)`` of all words of the training texts.
    words: DataFrame
    frequent: list[bytes]
    #: Class of a word never seen, by its ending.
    ending_class: np.ndarray
    n_tokens: int
    n_words: int
    classes: ClassModel


@dataclass
class Vocabulary:
    #: The most frequent words, led by the end, and their counts.
    frequent: list[bytes]
    count: np.ndarray
    n_tokens: int
    n_words: int


def vocabulary(texts: DataFrame) -> Vocabulary:
    """Count the words of every row of ``texts``, whose one column is text; null ones count as empty."""
    counts = stored(count_words(texts), "word-counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end comes first, however rare, so that every task knows it.
    top = counts.orderBy(F.length("word") > 0, F.desc("n"), "word").limit(FREQUENT).toArrow()
    if not n_words:
        return Vocabulary([END], np.zeros(1, np.int64), 0, 0)
    return Vocabulary(top["word"].to_pylist(), top["n"].to_numpy(), n_tokens, n_words)


def train(texts: DataFrame) -> LanguageModel:
    """Learn from every row of ``texts``, whose one column is text; null ones count as empty."""
    known = vocabulary(texts)
    rows = texts.select(F.lit(None).cast("int").alias("doc_id"), F.col(texts.columns[0]).alias("text"))
    return learn(number_words(rows.withColumn("taught", F.lit(True)), known.frequent), known)


def learn(numbered: DataFrame, known: Vocabulary) -> LanguageModel:
    """Find the classes of all words of ``numbered``, the training texts by :func:`number_words`."""
    endings = np.array([ending(w) for w in known.frequent], np.int64)
    units = np.where(np.arange(len(endings)) < CORE, np.arange(len(endings)), CORE + endings)
    by_ending = lambda values: F.transform("rare", lambda k: _table(values, (k % ENDINGS).cast("int")))
    start = numbered.withColumn("groups", by_ending(np.arange(CORE, CORE + ENDINGS)))
    unit_class = exchange(count_neighbours(start, units, CORE + ENDINGS))

    of = unit_class[units]
    rows = numbered.withColumn("groups", by_ending(unit_class[CORE:]))
    n = words = None
    for last in [False] * PASSES + [True]:
        beside = None if last else neighbour_classes(rows, of)
        now = count_neighbours(rows, of, CLASSES) if last else transitions(beside)
        # Words move all at once, so a pass may also make things worse; then the one before it holds.
        if n is not None and fit(now) <= fit(n):
            break
        n, kept = now, (of, words)
        if not last:
            words = best_classes(beside, n)
            found = words.where(F.col("key") < RARE).select("key", "class").toArrow()
            of = of.copy()
            of[found["key"].to_numpy()] = found["class"].to_numpy()
            rows = grouped(numbered, words, unit_class[CORE:])
    of, moved = kept
    if moved is None:  # No pass was better than the classes of the endings.
        moved = words.withColumn("class", _table(unit_class[CORE:], (F.col("key") % ENDINGS).cast("int")).cast("int"))

    # Distinct words per class, for its smoothing, and per ending, for words never seen.
    distinct = np.zeros((ENDINGS, CLASSES))
    np.add.at(distinct, (endings, of), 1)
    rare = moved.where(F.col("key") >= RARE).withColumn("ending", F.col("key") % ENDINGS)
    for r in rare.groupBy("ending", "class").count().collect():
        distinct[r["ending"], r["class"]] += r["count"]
    classes = ClassModel(
        count=known.count,
        frequent_class=of,
        transition=np.log10((n + 0.5) / (n.sum(1, keepdims=True) + 0.5 * CLASSES)),
        log_class_size=np.log10(n.sum(0) + 0.5 * (distinct.sum(0) + 1)),
    )
    of_ending = np.where(distinct.any(1), distinct.argmax(1), unit_class[CORE:])
    return LanguageModel(moved, known.frequent, of_ending, known.n_tokens, known.n_words, classes)


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row of ``documents(doc_id, text)``; see :func:`score_numbered`."""
    rows = documents.select("doc_id", "text", F.lit(False).alias("taught"))
    return score_numbered(number_words(rows, model.frequent), model)


def score_numbered(numbered: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every text of ``numbered``, made by :func:`number_words` with the model's frequent words.

    Returns ``doc_id``; ``n_tokens``, its words and one end; ``n_known``, those
    seen in training; ``base_score``, its log10 probability by word frequency
    alone; and ``score``, its log10 probability by the class model. Null texts
    count as empty. Rows that repeat an id are scored one by one.
    """
    shared = numbered.sparkSession.sparkContext.broadcast(model.classes)
    all_words = float(np.log10(model.n_tokens + 0.5 * (model.n_words + 1)))

    def run(batches):
        m = shared.value
        for batch in batches:
            classes = _paths([batch.select(["ids", "rare", "groups"])], m.frequent_class)
            counts = _paths([batch.select(["ids", "rare", "times"])], m.count)
            for docs, (ids, _, path), (_, _, seen) in zip(batch.column("docs"), classes, counts, strict=True):
                stops = np.flatnonzero(ids[1:] == 0)
                starts = np.append(0, stops[:-1] + 1)
                by_text = lambda values: np.add.reduceat(values, starts)
                n_tokens = stops - starts + 1
                count = np.log10(seen[1:] + 0.5)
                step = m.transition[path[:-1], path[1:]] - m.log_class_size[path[1:]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": docs.values,
                        "n_tokens": pa.array(n_tokens),
                        "n_known": pa.array(by_text((seen[1:] > 0).astype(np.int64))),
                        "base_score": pa.array(by_text(count) - n_tokens * all_words),
                        "score": pa.array(by_text(count + step)),
                    }
                )

    doc_id = numbered.schema["docs"].dataType.elementType.simpleString()
    rows = grouped(numbered, model.words, model.ending_class).select("docs", "ids", "rare", "groups", "times")
    return rows.mapInArrow(run, f"doc_id {doc_id}, n_tokens long, n_known long, base_score double, score double")
