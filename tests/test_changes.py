"""Merging extract runs in any order, and sources under their own column names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.plans import changes, extracts
from supplylens.sources.renamed import renamed

DAY = dt.datetime(2024, 5, 1)


def _runs(spark):
    # Made up for the test: quote 1 is corrected, 2 withdrawn, 3 withdrawn and quoted again.
    rows = [
        (1, 10, 1, "N", 5), (2, 10, 2, "N", 6), (3, 10, 3, "N", 7),
        (4, 11, 1, "C", None), (5, 11, 2, "X", None), (6, 11, 3, "X", None),
        (7, 12, 3, "N", 8), (7, 12, 3, "N", 8),
    ]
    return spark.createDataFrame(
        [(line, run, DAY, quote, change, None, None if total is None else Decimal(total)) for line, run, quote, change, total in rows],
        schemas.QUOTE_DELIVERIES,
    )


@pytest.mark.parametrize("order", [(10, 11, 12), (12, 11, 10), (11, 10, 11, 12, 10)])
def test_runs_merge_in_any_order_and_more_than_once(spark, tmp_path, order):
    target = str(tmp_path / "merged")
    for run in order:
        changes.merge_deliveries(spark, _runs(spark).where(F.col("delivery_id") == run), target)
    got = {r.quote_id: (r.delivery_line_id, r.line_total, r.versions) for r in changes.current_quotes(spark, target).collect()}
    assert got == {1: (4, None, 2), 3: (7, Decimal(8), 3)}
    assert {r.delivery_id: r.versions for r in changes.merged_runs(spark, target).collect()} == {10: 3, 11: 3, 12: 1}


def test_renamed_columns_match_in_any_case_and_keep_the_rest(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "NUMOC int, `extra.one` string, Id double")
    assert renamed(df, {"id": "order_id", "NumOC": "order_number"}).columns == ["order_id", "order_number", "extra.one"]
    with pytest.raises(ValueError, match="data"):
        renamed(df, {"data": "order_date"})


def test_export_with_a_missing_column_leaves_the_previous_one(spark, small_dir, tmp_path):
    orders = spark.read.parquet(f"{small_dir}/source_orders.parquet").limit(20)
    path = str(tmp_path / "orders")
    before = extracts.source_orders_export(orders, path).count()
    with pytest.raises(ValueError, match="NumOC"):
        extracts.source_orders_export(orders.drop("NumOC"), path)
    assert spark.read.option("header", True).option("multiLine", True).csv(path).count() == before > 0
