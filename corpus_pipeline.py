"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which
:func:`run` writes as Parquet and reads again for the next stage. All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import line_alignment, minhash, ngram_classifier, packing, queries, secret_ledger
from supplylens.session import output_dir


def _with_text(docs: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """``docs`` in its original columns, with a new text and, where kept, its length."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(*(F.col(f"`{c}`") for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return ngram_classifier.good(docs, queries.quality_model(spark, base_dir), queries.GOOD)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents left without any text by it."""
    changed = line_alignment.drop_shared_passages(docs)
    left = changed.where((F.size("deleted_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _with_text(left, docs.columns, F.col("text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, by five-word shingles."""
    dropped = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets by a mask."""
    ledger = secret_ledger.blob_ledger(output_dir(spark, "secret-scans", uuid.uuid4().hex))
    found = secret_ledger.scan(docs.select("doc_id", "text"), ledger).where(F.size("spans") > 0)
    found = found.select(F.struct("doc_id", "blob").alias("_of"), F.col("spans").alias("_spans")).dropDuplicates(["_of"])
    named = docs.withColumn("_of", F.struct("doc_id", F.sha2("text", 256).alias("blob")))
    spans = F.coalesce("_spans", F.array().cast(found.schema["_spans"].dataType))
    return _with_text(
        named.join(found, "_of", "left"), docs.columns, secret_ledger.redacted(F.col("text"), spans)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; one row per piece."""
    return packing.pack(docs, packing.tokenizer_file(queries.BYTE_BPE))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``base_dir``."""
    root = output_dir(spark, "corpus", uuid.uuid4().hex)
    docs = queries.documents(spark, base_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
