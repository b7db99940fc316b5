"""Monthly supplier summaries: estimates, and adding months without the old quotes."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import duckdb_rows
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.plans import retention


def test_estimates_are_close(spark, odd_dir, tmp_path):
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{odd_dir}/quote_lines.parquet")
    retention.summarise_months(quotes, str(tmp_path))
    got = {(r[0], r[1]): tuple(r)[2:] for r in retention.supplier_retention(spark, str(tmp_path)).collect()}
    want = {(r[0], r[1]): r[2:] for r in duckdb_rows(odd_dir, retention.SUPPLIER_RETENTION_SQL)}
    assert got.keys() == want.keys()
    for key, (a, b, shared) in want.items():
        assert got[key][:2] == pytest.approx((a, b), rel=0.05)
        assert 0 <= got[key][2] and abs(got[key][2] - shared) <= 0.05 * (a + b - shared)


def test_large_months_stay_within_the_error(spark, tmp_path):
    # Made up for the test: 100,000 suppliers bid in May, 60,000 of them and 40,000 others in June.
    day = lambda month: F.lit(dt.datetime(2024, month, 3)).cast("timestamp_ntz")
    may = spark.range(100_000).withColumn("map_date", day(5))
    june = spark.range(40_000, 140_000).withColumn("map_date", day(6))
    quotes = may.union(june).select(
        "map_date", F.format_string("F%06d", "id").alias("supplier_code"), F.lit("ACME").alias("supplier_name")
    )
    assert retention.summarise_months(quotes, str(tmp_path)) == 2
    row = retention.supplier_retention(spark, str(tmp_path)).first()
    assert row["suppliers_a"] == pytest.approx(100_000, rel=0.05)
    assert abs(row["shared"] - 60_000) <= 0.05 * 140_000


def test_a_new_month_is_added_without_the_earlier_quotes(spark, small_dir, tmp_path):
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{small_dir}/quote_lines.parquet")
    cut = dt.datetime(2024, 9, 1)
    early, late = quotes.where(F.col("map_date") < cut), quotes.where(F.col("map_date") >= cut)
    parts, whole = str(tmp_path / "parts"), str(tmp_path / "whole")
    retention.summarise_months(early, parts)
    retention.summarise_months(late, parts)
    assert retention.summarise_months(quotes, parts) == 0  # nothing new, nothing written
    retention.summarise_months(quotes, whole)
    pairs = [sorted(map(tuple, retention.supplier_retention(spark, t).collect())) for t in (parts, whole)]
    assert pairs[0] == pairs[1] and pairs[0]


def test_late_quotes_count_from_the_date_given(spark, tmp_path):
    # Made up for the test.
    rows = [(dt.datetime(2024, m, 2), code, "ACME") for m, code in ((5, "F1"), (6, "F1"), (5, "F2"))]
    quotes = spark.createDataFrame(rows, "map_date timestamp_ntz, supplier_code string, supplier_name string")
    target = str(tmp_path)
    retention.summarise_months(quotes.where("supplier_code = 'F1'"), target)
    assert retention.summarise_months(quotes, target) == 0
    assert retention.summarise_months(quotes, target, since=dt.date(2024, 5, 1)) == 1
    assert tuple(retention.supplier_retention(spark, target).first())[2:] == (2.0, 1.0, 1.0)
