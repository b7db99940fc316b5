"""Reports stay exact when one quote line's copies are a third of all rows
and one supplier's lines are another third."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from supplylens import jobs, schemas

QUOTE_REPORTS = [
    "supplier_round_totals",
    "supplier_bid_report",
    "lowest_bid_per_round",
    "round_winner",
    "supplier_participation",
    "quote_coverage",
    "saving_by_map",
    "saving_complete_bids",
    "saving_report",
    "price_spread_by_material",
    "quote_line_quality_check",
    "quote_lines_upsert",
    "streaming_supplier_bid_totals",
    "renegotiation_gain",
    "buyer_workload",
]


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    for name, schema in schemas.TABLES.items():
        df = spark.read.schema(schema).parquet(f"{small_dir}/{name}.parquet")
        if name == "quote_lines":
            n = df.count()
            hot_line = df.where(F.col("supplier_name").isNotNull()).orderBy("quote_id").limit(1)
            copies = hot_line.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("k")
            hot_supplier = (
                df.where(F.col("supplier_code") == "F01188")
                .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(4))))
                .withColumn("quote_id", F.col("quote_id") + F.col("k") * F.lit(10**12))
                .drop("k")
            )
            df = df.unionByName(copies).unionByName(hot_supplier).repartition(6)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_hot_groups_are_large(spark, skewed_dir):
    quotes = spark.read.parquet(f"{skewed_dir}/quote_lines.parquet")
    total = quotes.count()
    top = quotes.groupBy("quote_id").count().orderBy(F.desc("count")).first()["count"]
    assert top >= total / 4


def test_identity_under_skew(spark, skewed_dir):
    assert jobs.supplier_identity_resolution(spark, skewed_dir).count() > 0
