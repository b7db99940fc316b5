"""Delete passages that a document shares with an earlier one, by aligning their lines.

Each run of lines just long enough to be a passage is traced to the first document
that holds it. A document is aligned with every such earlier document by patience diff: lines occurring once in both
fix the alignment, and the stretches between them are aligned likewise. Runs of
aligned lines long enough to be a passage are deleted from the later document, and
so are passages that no alignment reaches: repeated ones and those in another order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import beside_anchor
from supplylens.session import stored

SPACE = r"[\x20\x09-\x0D]+"


def unique_matches(a: list, b: list, low: tuple[int, int], high: tuple[int, int]) -> list[tuple[int, int]]:
    """Positions of lines that occur once in both stretches, as the longest list rising in both."""
    in_a = Counter(a[low[0] : high[0]])
    in_b = Counter(b[low[1] : high[1]])
    at = {line: j for j, line in enumerate(b[low[1] : high[1]], low[1]) if in_b[line] == 1}
    pairs = [(i, at[line]) for i, line in enumerate(a[low[0] : high[0]], low[0]) if in_a[line] == 1 and line in at]
    # Patience sorting: ends[k] closes the best rising list of k + 1 pairs.
    ends, tops, before = [], [], [-1] * len(pairs)
    for p, (_, j) in enumerate(pairs):
        k = bisect_left(ends, j)
        before[p] = tops[k - 1] if k else -1
        ends[k : k + 1], tops[k : k + 1] = [j], [p]
    chain, p = [], tops[-1] if tops else -1
    while p >= 0:
        chain.append(pairs[p])
        p = before[p]
    return chain[::-1]


def patience_align(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned positions ``(i, j)`` with ``a[i] == b[j]``, rising in both."""
    matched, stretches = [], [((0, 0), (len(a), len(b)))]
    while stretches:
        (i, j), (i_end, j_end) = stretches.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matched.append((i_end, j_end))
        anchors = unique_matches(a, b, (i, j), (i_end, j_end))
        for x, y in anchors:
            stretches.append(((i, j), (x, y)))
            i, j = x + 1, y + 1
        matched += anchors
        if anchors:
            stretches.append(((i, j), (i_end, j_end)))
    return sorted(matched)


def short_runs(keys: list[bytes], words: list[int], least_words: int) -> dict[tuple[int, int], bytes]:
    """Bounds and hash of the shortest run of at least ``least_words`` words from each line on, and up to each line.

    Any longer run is made up of such runs, but for blank lines at its ends.
    """
    total = np.append(0, np.cumsum(words, dtype=np.int64))
    filled = np.flatnonzero(np.diff(total))
    ends = np.searchsorted(total, total[filled] + least_words)
    starts = np.searchsorted(total, total[filled + 1] - least_words, "right") - 1
    bounds = {(i, j) for i, j in zip(filled.tolist(), ends.tolist(), strict=True) if j < len(total)}
    bounds |= {(i, j + 1) for i, j in zip(starts.tolist(), filled.tolist(), strict=True) if i >= 0}
    return {
        (i, j): keys[i] if j == i + 1 else blake2b(b"".join(keys[i:j]), digest_size=16).digest() for i, j in bounds
    }


def common_blocks(earlier: dict, later: dict, least_words: int) -> list[int]:
    """Lines of ``later`` in runs that ``earlier`` holds too, of at least ``least_words`` words each."""
    a, b, words = earlier["keys"], later["keys"], later["words"]
    found, run, last = set(), [], None
    for i, j in [*patience_align(a, b), (-1, -1)]:
        if last != (i - 1, j - 1):
            if sum(words[k] for k in run) >= least_words:
                found.update(run)
            run = []
        run.append(j)
        last = (i, j)
    held = set(a)
    if any(n and key in held and j not in found for j, (key, n) in enumerate(zip(b, words, strict=True))):
        held = set(short_runs(a, earlier["words"], least_words).values())
        for (i, j), key in short_runs(b, words, least_words).items():
            if key in held:
                found.update(range(i, j))
    return sorted(found)


def line_table(documents: DataFrame) -> DataFrame:
    """``(id, text_key, keys, words)``: per document the 128-bit hash and word count of each line."""
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    return documents.select(
        F.col("doc_id").cast("long").alias("id"),
        F.md5(text).alias("text_key"),
        F.transform(lines, lambda x: F.unhex(F.md5(x))).alias("keys"),
        F.transform(lines, lambda x: F.size(F.array_remove(F.split(x, SPACE), ""))).alias("words"),
    )


def run_table(lines: DataFrame, least_words: int) -> DataFrame:
    """``(id, key)``: the hashes of each document's :func:`short_runs`."""

    def run(batches):
        for batch in batches:
            ids, found = [], []
            for id_, keys, words in zip(*batch.columns, strict=True):
                own = set(short_runs(keys.as_py(), words.as_py(), least_words).values())
                ids.append(np.full(len(own), id_.as_py(), np.int64))
                found += own
            ids = np.concatenate(ids) if ids else np.empty(0, np.int64)
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "key": pa.array(found, pa.binary())})

    return lines.select("id", "keys", "words").mapInArrow(run, "id long, key binary")


def repeated_lines(documents: DataFrame, least_words: int = 25) -> DataFrame:
    """``(id, text_key, lines)``: zero-based numbers of the lines to delete from each document."""
    # One text per id, so that every id stands for one list of lines.
    one = F.min_by(F.struct("text_key", "keys", "words"), "text_key").alias("one")
    lines = stored(line_table(documents).groupBy("id").agg(one).select("id", "one.*"), "lines")
    # Read twice below.
    held = stored(run_table(lines, least_words), "runs")
    shared = held.groupBy("key").agg(F.min("id").alias("anchor"), F.max("id").alias("last")).where("anchor < last")
    pairs = (
        held.join(shared, "key").where("id > anchor").select("anchor", F.col("id").alias("member")).distinct()
    )
    rows = beside_anchor(pairs, lines.select("id", F.struct("text_key", "keys", "words").alias("data")))

    def run(batches):
        earlier: dict = {}
        for batch in batches:
            ids, text_keys, found = [], [], []
            for member, data in zip(batch.column(2).to_pylist(), batch.column(3), strict=True):
                own = data.as_py()
                if member is None:
                    earlier = own
                elif block := common_blocks(earlier, own, least_words):
                    ids.append(member)
                    text_keys.append(own["text_key"])
                    found.append(block)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": pa.array(ids, pa.int64()),
                    "text_key": pa.array(text_keys, pa.string()),
                    "lines": pa.array(found, pa.list_(pa.int32())),
                }
            )

    return (
        rows.mapInArrow(run, "id long, text_key string, lines array<int>")
        .groupBy("id", "text_key")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines"))
    )


def drop_shared_passages(documents: DataFrame, least_words: int = 25) -> DataFrame:
    """``documents`` with a further column ``deleted_lines`` and ``text`` without those lines.

    The document with the smaller ``doc_id`` keeps a shared passage. A passage
    is a run of consecutive lines, equal in both documents, that together hold
    at least ``least_words`` words, so shared headings and licence notes stay.
    A document that loses every line is left with an empty text. Null texts
    stay null and lose nothing. Of rows that repeat an id, one text is compared
    and changed; rows with other texts under that id stay as they are.
    """
    repeated = repeated_lines(documents, least_words).select(
        F.struct("id", "text_key").alias("_of"), F.col("lines").alias("_lines")
    )
    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "deleted_lines")]
    left = documents.withColumn(
        "_of", F.struct(F.col("doc_id").cast("long").alias("id"), F.md5("text").alias("text_key"))
    )
    rest = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_lines", i))
    return left.join(repeated, "_of", "left").select(
        *columns,
        F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.coalesce("_lines", F.array().cast("array<int>")).alias("deleted_lines"),
    )
