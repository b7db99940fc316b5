"""Quality rules with line frequencies across documents.

Lines that many documents of one host share are page furniture: menus, notices,
footers. They are counted by the hash of the normalised line and set aside, and
a document that consists mostly of them is rejected. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.session import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def _neighbours(values: Column, combine) -> Column:
    """``combine`` of each element and the next, for arrays of at least two elements."""
    n = F.size(values) - 1
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(2), n), combine)


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with counts of each text, a null one counting as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that occur at least twice.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("_words") - 2
    pairs = F.zip_with(
        F.slice("_words", F.lit(1), n), F.slice("_words", F.lit(2), n), lambda a, b: F.xxhash64(a, b)
    )
    windows = F.zip_with(pairs, F.slice("_words", F.lit(3), n), lambda ab, c: F.xxhash64(ab, c))
    # Each step is a column of its own, so that it is computed once. Texts
    # without a repeated window skip the sort: their later steps stay null.
    # In order of hash, equal windows are neighbours.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    equal = _neighbours(F.col("_placed"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull()))))
    # Each window adds its three words, or as many as lie before the next window.
    gaps = _neighbours(F.col("_starts"), lambda a, b: F.least(F.lit(3), b - a))
    covered = F.aggregate(gaps, F.lit(3), lambda total, gap: total + gap)
    return (
        documents.withColumn("_words", words_of(text))
        .withColumn("_windows", F.when(F.size("_words") > 3, windows))
        .withColumn("_placed", F.when(repeats, placed))
        .withColumn("_starts", F.when(F.col("_placed").isNotNull(), starts))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOL, ""))).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": F.when(F.col("_starts").isNotNull(), covered).otherwise(0).cast("long"),
            }
        )
        .drop("_words", "_windows", "_placed", "_starts")
    )


def furniture_lines(documents: DataFrame, most_share: float = 0.01, most_documents: int = 10) -> DataFrame:
    """``(host, text_key, furniture, lines)`` of the texts that hold furniture of their host.

    ``lines`` are the numbers, from 0, of their furniture lines and ``furniture``
    is how many words those have. A line is furniture when more than
    ``most_share`` of the host's different texts hold it. A host of few texts
    says little by its shares, so ``most_documents`` texts are never enough.
    Exact copies of a text count once, so a copied document does not turn into
    furniture.
    """
    text = F.coalesce("text", F.lit(""))
    host = F.coalesce("host", F.lit(""))
    lines = stored(
        documents.select(host.alias("host"), F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")))
        .select(
            "host",
            "text_key",
            "pos",
            F.xxhash64(F.lower(F.trim("col"))).alias("line"),
            F.size(words_of(F.col("col"))).alias("words"),
        )
        .where("words > 0")
        .distinct(),
        "lines",
    )
    hosts = lines.groupBy("host").agg(F.count_distinct("text_key").alias("texts"))
    furniture = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("text_key").alias("n"))
        .where(F.col("n") > most_documents)
        .join(hosts, "host")
        .where(F.col("n") > most_share * F.col("texts"))
        .select("host", "line")
    )
    return (
        lines.join(furniture, ["host", "line"])
        .groupBy("host", "text_key")
        .agg(F.sum("words").alias("furniture"), F.sort_array(F.collect_list("pos")).alias("lines"))
    )


def without_furniture(documents: DataFrame, most_share: float = 0.01, most_documents: int = 10) -> DataFrame:
    """``documents`` with their furniture lines (see :func:`furniture_lines`) taken out of ``text``.

    ``documents(host, text)`` may have any other columns. Texts without such
    lines, null ones among them, stay as they are.
    """
    found = furniture_lines(documents, most_share, most_documents)
    key = F.struct(F.coalesce("host", F.lit("")).alias("host"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    found = found.select(F.struct("host", "text_key").alias("_key"), F.col("lines").alias("_lines"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = documents.withColumn("_key", key).join(found, "_key", "left")
    return joined.withColumn("text", text).select(*(F.col(f"`{c}`") for c in documents.columns))


def judge(
    documents: DataFrame,
    least_words: int = 50,
    most_repeated: int = 50,
    least_left: float = 0.3,
    most_share: float = 0.01,
    most_documents: int = 10,
) -> DataFrame:
    """Measures and verdict for every row of ``documents(doc_id, host, text)``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated three-word windows.
    ``kept``: not failed, and at least ``least_left`` of the words lie outside
    furniture lines (see :func:`furniture_lines`), whose numbers are in
    ``furniture_lines``. Null texts count as empty, rows without a host as one
    host.
    """
    furniture = furniture_lines(documents, most_share, most_documents)
    measured = text_measures(documents.select("doc_id", "host", "text")).select(
        "doc_id",
        F.coalesce("host", F.lit("")).alias("host"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("furniture", F.lit(0))
    return measured.join(furniture, ["host", "text_key"], "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
        left.cast("long").alias("n_words_left"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("furniture_lines"),
    )
