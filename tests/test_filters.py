"""Boundaries of the scope filters and the clean-up rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from supplylens import schemas
from supplylens.operators.aggregates import supplier_round_totals
from supplylens.operators.filters import (
    exclude_placeholder_suppliers,
    exclude_user,
    filter_after_cutoff,
    filter_by_keys,
    reporting_scope,
)
from supplylens.operators.projections import fill_supplier_code, project_columns, rename_columns
from supplylens.rules import ReportingRules


def _orders(spark, rows):
    full = []
    for oid, when, user in rows:
        full.append((oid, oid, None, None, when, "A", user, None, None, None, None, None, None, None, None, None, None))
    return spark.createDataFrame(full, schemas.PURCHASE_ORDERS)


def test_cutoff_is_strict_and_keeps_the_morning_of_the_last_day(spark):
    rows = [
        (1, dt.datetime(2023, 12, 31, 0, 0), 1),
        (2, dt.datetime(2023, 12, 31, 9, 0), 1),
        (3, None, 1),
        (4, dt.datetime(2024, 1, 1), 1),
    ]
    kept = {r["order_id"] for r in filter_after_cutoff(_orders(spark, rows), "order_date").collect()}
    assert kept == {2, 4}


def test_excluded_user_and_missing_creator_are_dropped(spark):
    rows = [(1, dt.datetime(2024, 1, 2), 3342338), (2, dt.datetime(2024, 1, 2), None), (3, dt.datetime(2024, 1, 2), 5)]
    assert {r["order_id"] for r in exclude_user(_orders(spark, rows)).collect()} == {3}
    assert {r["order_id"] for r in reporting_scope(_orders(spark, rows), "order_date").collect()} == {3}


def _named(spark, names):
    rows = [(i, 1, None, None, None, None, 1, 1, None, 1, 1, 1, None, None, None, None, "F1", n, None, None,
             D("1"), None, None, None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, schemas.QUOTE_LINES)


def test_placeholder_prefixes_are_case_sensitive_on_the_raw_name(spark):
    names = ["SEEL1", "SEEL2", "SEELTEC COMERCIO", "MC - AVULSO", " SEEL1", "seel1", "Seel2", "ALFA", None]
    kept = {r["supplier_name"] for r in exclude_placeholder_suppliers(_named(spark, names)).collect()}
    assert kept == {" SEEL1", "seel1", "Seel2", "ALFA"}
    folded = exclude_placeholder_suppliers(_named(spark, names), rules=ReportingRules(ignore_case=True))
    assert {r["supplier_name"] for r in folded.collect()} == {" SEEL1", "ALFA"}


def test_code_fill_never_merges_groups(spark):
    rows = [(1, "F00000"), (2, None), (3, ""), (4, None)]
    full = [(i, 1, None, 10, None, None, 1, 1, None, 1, 1, 1, None, None, None, None, c, "X", None, None,
             D("2"), None, None, None) for i, c in rows]
    totals = fill_supplier_code(supplier_round_totals(spark.createDataFrame(full, schemas.QUOTE_LINES)))
    got = sorted((r["supplier_code"], r["total"]) for r in totals.collect())
    assert got == [("", D("2")), ("F00000", D("2")), ("F00000", D("4"))]


def test_unknown_columns_are_errors(spark):
    df = spark.createDataFrame([(1, "a")], T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]))
    with pytest.raises(ValueError):
        project_columns(df, ["a", "missing"])
    with pytest.raises(ValueError):
        rename_columns(df, {"missing": "x"})
    assert rename_columns(df, {"b": "c"}).columns == ["a", "c"]


def test_drill_down_lists(spark, small_dir):
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{small_dir}/quote_lines.parquet")
    assert filter_by_keys(quotes, []).count() == 0
    some = [r["map_number"] for r in quotes.where("map_number IS NOT NULL").select("map_number").distinct().limit(2).collect()]
    got = {r["map_number"] for r in filter_by_keys(quotes, some).select("map_number").distinct().collect()}
    assert got == set(some)
