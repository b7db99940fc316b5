"""Business rules are parameters: changing them changes the reports accordingly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.operators.filters import reporting_scope
from supplylens.plans.bids import lowest_eligible_bids, real_bids
from supplylens.rules import DEFAULT_RULES, ReportingRules


def _quotes(spark, folder):
    return spark.read.schema(schemas.QUOTE_LINES).parquet(f"{folder}/quote_lines.parquet")


def test_later_cutoffs_keep_fewer_bids(spark, small_dir):
    quotes = _quotes(spark, small_dir)
    later = ReportingRules(cutoff=dt.datetime(2024, 6, 30), round_cutoff=dt.datetime(2024, 9, 30))
    assert real_bids(quotes, later).count() < real_bids(quotes).count()
    assert real_bids(quotes, later).where(F.col("map_id").isNull()).count() == 0
    assert lowest_eligible_bids(quotes, later).count() <= lowest_eligible_bids(quotes).count()


def test_placeholder_prefixes_and_default_code(spark, small_dir):
    quotes = _quotes(spark, small_dir)
    rules = ReportingRules(placeholder_prefixes=("MC -", "SEEL", "A"), default_supplier_code="UNREGISTERED")
    bids = real_bids(quotes, rules)
    assert bids.where(F.col("supplier_name").startswith("A")).count() == 0
    codes = {r["supplier_code"] for r in bids.select("supplier_code").distinct().collect()}
    unregistered = quotes.where(F.col("supplier_code").isNull() & (F.col("map_date") > F.lit(DEFAULT_RULES.cutoff)))
    assert unregistered.count() > 0
    assert "UNREGISTERED" in codes and None not in codes


def test_excluded_users_are_a_parameter(spark, small_dir):
    orders = spark.read.schema(schemas.PURCHASE_ORDERS).parquet(f"{small_dir}/purchase_orders.parquet")
    some_user = orders.where(F.col("created_by").isNotNull()).first()["created_by"]
    rules = ReportingRules(excluded_users=DEFAULT_RULES.excluded_users + (some_user,))
    scoped = reporting_scope(orders, "order_date", "created_by", rules)
    assert scoped.where(F.col("created_by") == some_user).count() == 0
    assert scoped.count() < reporting_scope(orders, "order_date", "created_by").count()
