"""The text operators applied to whole tables of a folder.

Every function takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet``
and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import (
    class_lm,
    decontamination,
    lexical_search,
    line_alignment,
    line_frequency,
    minhash,
    ngram_classifier,
    packing,
    secret_ledger,
    unigram_pieces,
)
from supplylens.session import output_dir

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Least score of a document that counts as good.
GOOD = 0.7


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def fold_of(doc_id: Column | str, folds: int) -> Column:
    """A document's fold from 0 to ``folds - 1``, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def secret_scan(spark: SparkSession, base_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document: counts and spans by kind.

    With ``ledger_dir``, contents that the ledger there already knows are not
    scanned again; without it, a fresh ledger is used.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start;
    ``base_sha256`` is the digest of the same list without private keys.
    """
    ledger = secret_ledger.blob_ledger(ledger_dir or output_dir(spark, "secret-scans", uuid.uuid4().hex))
    found = secret_ledger.scan(documents(spark, base_dir).select("doc_id", "text"), ledger)
    base = F.filter("spans", lambda s: s["kind"] != secret_ledger.PRIVATE_KEY.kind)
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        "blob",
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2048; one row per piece."""
    return packing.pack(documents(spark, base_dir), packing.tokenizer_file(BYTE_BPE))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by 80 percent similarity of their two-word shingles."""
    return minhash.near_duplicates(documents(spark, base_dir), size=2, percent=80)


def line_frequency_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict, with furniture lines counted per source."""
    return line_frequency.judge(documents(spark, base_dir).select("doc_id", F.col("source").alias("host"), "text"))


def piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, how many pieces and byte pieces they are, and the digest of the text they decode to."""
    model_file = packing.tokenizer_file(PIECES)
    decoded = unigram_pieces.decode(unigram_pieces.encode(documents(spark, base_dir), model_file), model_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "n_bytes",
        "ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the lines deleted."""
    return line_alignment.drop_shared_passages(documents(spark, base_dir).select("doc_id", "text"))


def quality_model(spark: SparkSession, base_dir: str):
    """Classifier weights learned from the labelled documents, less one fold in four held out."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(fold_of("doc_id", 4) != 2)
    return ngram_classifier.train(documents(spark, base_dir), labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learned from the labels outside one fold in four."""
    scored = ngram_classifier.score(documents(spark, base_dir), quality_model(spark, base_dir))
    return scored.select(
        "doc_id",
        (fold_of("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, by word frequency and by word classes.

    One fold in five is held out of training.
    """
    rows = documents(spark, base_dir).select("doc_id", "text", (fold_of("doc_id", 5) != 1).alias("taught"))
    known = class_lm.vocabulary(rows.where("taught").select("text"))
    numbered = class_lm.number_words(rows, known.frequent)
    model = class_lm.learn(numbered.where("taught"), known)
    return class_lm.score_numbered(numbered, model).select(
        "doc_id",
        (fold_of("doc_id", 5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item, by the words they share."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return lexical_search.search(documents(spark, base_dir), items)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words taken from benchmark items, and how much text is left without them."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = decontamination.remove_test_items(documents(spark, base_dir), items)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.length("text").alias("n_chars_left"),
    )
