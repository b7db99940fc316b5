"""Aggregations over bids and orders.

All are hash aggregations with a partial (map-side) step, so a supplier or
map that holds a large share of the lines is summed locally in every task
before the shuffle and never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import is_real_supplier
from supplylens.functions.money import money_sum
from supplylens.rules import BID_KEYS, DEFAULT_RULES, ROUND_KEYS, ReportingRules
from supplylens.schemas import MONEY, QUANTITY


def supplier_round_totals(quotes: DataFrame, keys: Sequence[str] = BID_KEYS) -> DataFrame:
    """Sum each supplier's line totals per map and negotiation round.

    Nulls in the keys are group values; names are compared exactly. The
    total ignores null line totals and is null when all are null.
    """
    return quotes.groupBy(*keys).agg(money_sum("line_total").alias("total"))


def lowest_bid_per_round(bids: DataFrame) -> DataFrame:
    """Lowest supplier total of each round; it does not say which supplier holds it."""
    return bids.groupBy(*ROUND_KEYS).agg(F.min("total").alias("lowest_bid"))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all columns by default); nulls equal nulls."""
    return (df.select(*columns) if columns else df).distinct()


def order_gross_by_map_date(orders: DataFrame) -> DataFrame:
    """Gross order value per map number and exact order date.

    Orders without a map number are dropped; a null date is a group of its own.
    """
    return (
        orders.where(F.col("map_number").isNotNull())
        .groupBy("map_number", "order_date")
        .agg(money_sum("gross_total").alias("total_oc"))
    )


def order_total_by_map(orders: DataFrame) -> DataFrame:
    """Total value and number of all orders of each map number."""
    return (
        orders.where(F.col("map_number").isNotNull())
        .groupBy("map_number")
        .agg(money_sum("order_total").alias("order_total"), F.count(F.lit(1)).alias("orders"))
    )


def supplier_totals_by_name(quotes: DataFrame) -> DataFrame:
    """Bids per map number, round and supplier name, so unregistered
    suppliers without a code are still grouped."""
    return supplier_round_totals(quotes, ("map_number", "round_id", "supplier_name"))


def opening_supplier_totals(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Positive opening-round totals per (map number, round, supplier name) of real suppliers."""
    scoped = quotes.where(
        (F.col("round_seq") == 1)
        & F.col("map_number").isNotNull()
        & is_real_supplier("supplier_name", rules.placeholder_prefixes, rules.ignore_case)
    )
    return supplier_totals_by_name(scoped).where(F.col("total") > 0)


def first_round_baseline(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Cheapest positive opening-round supplier total of each map number."""
    totals = opening_supplier_totals(quotes, rules)
    return totals.groupBy("map_number").agg(F.min("total").alias("baseline"))


def _items_per_round(rows: DataFrame) -> DataFrame:
    """Distinct map items per round, from rows holding ``round_id`` and ``map_item_id``.

    Two hash aggregations, both combined map-side: (round, item) pairs, then
    a count per round. A round with a huge share of the lines is spread over
    many tasks by its items and never gathered into one.
    """
    return (
        rows.select("round_id", "map_item_id")
        .distinct()
        .groupBy("round_id")
        .agg(F.count(F.lit(1)).alias("items_in_round"))
    )


def quote_coverage(quotes: DataFrame) -> DataFrame:
    """Per supplier bid, how many of the round's items it priced and whether it priced all.

    An unquoted item has a zero total, so a partial bid looks cheapest; this
    tells partial bids from complete ones. A bid is (map, round, supplier
    code, supplier name); repeated lines change nothing.

    Lines are reduced per (bid, item, quantity) first; bids and rounds are
    then counted by further map-side combined aggregations keyed by item, so
    no step gathers a whole round in one task; the two sides meet in one
    join on round (one row per round on its side).
    """
    bid = ["map_id", "round_id", "supplier_code", "supplier_name"]
    pairs = quotes.groupBy(*bid, "map_item_id", "requested_qty").agg(
        F.max(F.col("line_total") > 0).alias("priced")
    )
    priced = F.coalesce(F.col("priced"), F.lit(False))
    per_bid = pairs.groupBy(*bid).agg(
        F.countDistinct(F.when(priced, F.col("map_item_id"))).alias("items_priced"),
        F.coalesce(F.sum(F.when(priced, F.col("requested_qty"))), F.lit(0)).cast(QUANTITY).alias("priced_qty"),
    )
    return per_bid.join(_items_per_round(pairs), "round_id").select(
        *bid,
        "items_in_round",
        "items_priced",
        "priced_qty",
        (F.col("items_priced") == F.col("items_in_round")).alias("complete"),
    )


def complete_opening_totals(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Opening-round totals per (map number, round, supplier name) that price every item of the round.

    A round's items are the distinct map items on any of its lines, before
    any filter; a bid is complete when each has a positive line total on at
    least one of the supplier's lines. Lines are summed once per (round, map
    number, supplier name, item), with the in-scope part summed
    conditionally, so the same reduced rows give both the bids and the
    round's items.
    """
    keys = ["map_number", "round_id", "supplier_name"]
    in_scope = (
        (F.col("round_seq") == 1)
        & F.col("map_number").isNotNull()
        & is_real_supplier("supplier_name", rules.placeholder_prefixes, rules.ignore_case)
    )
    per_item = quotes.groupBy(*keys, "map_item_id").agg(
        F.sum(F.when(in_scope, F.col("line_total"))).alias("item_total"),
        F.max(in_scope & (F.col("line_total") > 0)).alias("priced"),
        F.max(in_scope).alias("in_scope"),
    )
    per_bid = (
        per_item.where(F.col("in_scope"))
        .groupBy(*keys)
        .agg(
            F.sum("item_total").cast(MONEY).alias("total"),
            F.count(F.when(F.col("priced"), True)).alias("items_priced"),
        )
    )
    return (
        per_bid.where(F.col("total") > 0)
        .join(_items_per_round(per_item), "round_id")
        .where(F.col("items_priced") == F.col("items_in_round"))
        .select(*keys, "total")
    )


# Equivalent SQL of the aggregations above, over tables registered by name.
SUPPLIER_ROUND_TOTALS_SQL = """
SELECT map_id, round_opened_at, map_number, round_id, supplier_code, supplier_name,
       CAST(SUM(line_total) AS DECIMAL(38,9)) AS total
FROM quote_lines
GROUP BY map_id, round_opened_at, map_number, round_id, supplier_code, supplier_name
"""

KEEP_POSITIVE_TOTALS_SQL = f"SELECT * FROM ({SUPPLIER_ROUND_TOTALS_SQL}) t WHERE total > 0"

DISTINCT_MAP_HEADERS_SQL = "SELECT DISTINCT map_id, company_id, map_number, map_date, created_by FROM quote_lines"

SUPPLIER_TOTALS_BY_NAME_SQL = """
SELECT map_number, round_id, supplier_name, CAST(SUM(line_total) AS DECIMAL(38,9)) AS total
FROM quote_lines GROUP BY map_number, round_id, supplier_name
"""

QUOTE_COVERAGE_SQL = """
WITH r AS (SELECT round_id, COUNT(DISTINCT map_item_id) AS items_in_round FROM quote_lines GROUP BY round_id),
p AS (SELECT DISTINCT map_id, round_id, supplier_code, supplier_name, map_item_id, requested_qty
      FROM quote_lines WHERE line_total > 0),
b AS (SELECT DISTINCT map_id, round_id, supplier_code, supplier_name FROM quote_lines),
s AS (SELECT map_id, round_id, supplier_code, supplier_name,
             COUNT(DISTINCT map_item_id) AS items_priced, SUM(requested_qty) AS priced_qty
      FROM p GROUP BY ALL)
SELECT b.map_id, b.round_id, b.supplier_code, b.supplier_name, r.items_in_round,
       COALESCE(s.items_priced, 0) AS items_priced,
       CAST(COALESCE(s.priced_qty, 0) AS DECIMAL(38,4)) AS priced_qty,
       COALESCE(s.items_priced, 0) = r.items_in_round AS complete
FROM b JOIN r ON b.round_id = r.round_id
LEFT JOIN s ON b.map_id = s.map_id AND b.round_id = s.round_id
 AND b.supplier_code IS NOT DISTINCT FROM s.supplier_code
 AND b.supplier_name IS NOT DISTINCT FROM s.supplier_name
"""
