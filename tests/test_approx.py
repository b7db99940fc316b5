"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplylens import jobs, schemas
from supplylens.functions.columns import is_real_supplier, month_start
from supplylens.rules import PLACEHOLDER_PREFIXES


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_suppliers_per_month_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{base}/quote_lines.parquet")
    exact = dict(
        quotes.where(F.col("map_date").isNotNull() & F.col("supplier_code").isNotNull() & (F.col("supplier_code") != ""))
        .groupBy(month_start("map_date").alias("m"))
        .agg(F.countDistinct("supplier_code"))
        .collect()
    )
    estimate = dict(jobs.approx_suppliers_per_month(spark, base).collect())
    assert set(estimate) == set(exact)
    for month, n in exact.items():
        assert abs(estimate[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_price_quantiles_within_one_percent_of_rank(spark, request, folder):
    base = request.getfixturevalue(folder)
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{base}/quote_lines.parquet")
    real = quotes.where((F.col("unit_price") > 0) & is_real_supplier("supplier_name", PLACEHOLDER_PREFIXES))
    prices = {}
    for material, price in real.select("material_id", "unit_price").collect():
        prices.setdefault(material, []).append(price)
    got = {r["material_id"]: r for r in jobs.approx_price_quantiles(spark, base).collect()}
    assert set(got) == set(prices)
    for material, values in prices.items():
        values.sort()
        n = len(values)
        row = got[material]
        assert row["quotes"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert value in values
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
