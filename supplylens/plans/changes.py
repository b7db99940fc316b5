"""Quote lines as corrected and withdrawn by later extract runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.functions.money import money_sum
from supplylens.plans.bids import real_bid_lines
from supplylens.rules import DEFAULT_RULES, ReportingRules
from supplylens.sources.ledger import Ledger

WITHDRAWN = "X"
BID = ("map_id", "round_id", "supplier_code", "supplier_name")

QUOTE_DELIVERIES_MERGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM quote_deliveries),
v AS (SELECT quote_id, MAX(delivery_line_id) AS delivery_line_id, COUNT(*) AS versions FROM d GROUP BY quote_id)
SELECT d.quote_id, d.delivery_line_id, delivery_id, delivered_at, change, unit_price, line_total, versions
FROM d JOIN v ON d.quote_id = v.quote_id AND d.delivery_line_id = v.delivery_line_id
WHERE change <> 'X'
"""

AWARD_AFTER_CORRECTIONS_SQL = """
WITH d AS (
  SELECT * FROM quote_deliveries QUALIFY ROW_NUMBER() OVER (PARTITION BY quote_id ORDER BY delivery_line_id DESC) = 1),
l AS (
  SELECT q.*, d.change = 'X' AS gone,
         CASE WHEN d.quote_id IS NULL THEN q.line_total WHEN d.change <> 'X' THEN d.line_total END AS now
  FROM (SELECT DISTINCT * FROM quote_lines) q LEFT JOIN d ON q.quote_id = d.quote_id
  WHERE map_date > TIMESTAMP '2023-12-31 00:00:00' AND supplier_name IS NOT NULL
    AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'),
b AS (
  SELECT map_id, round_id, supplier_code, supplier_name, SUM(line_total) AS first, SUM(now) AS now,
         COUNT(*) FILTER (gone OR line_total IS DISTINCT FROM now) AS changed
  FROM l GROUP BY ALL),
r AS (
  SELECT map_id, round_id, MIN(first) FILTER (first > 0) AS f, MIN(now) FILTER (now > 0) AS c, SUM(changed) AS changed
  FROM b GROUP BY ALL)
SELECT r.map_id, r.round_id, ANY_VALUE(f) AS first_lowest, ANY_VALUE(c) AS current_lowest,
       CAST(ANY_VALUE(r.changed) AS BIGINT) AS changed_lines,
       BOOL_OR(COALESCE(b.first = f, FALSE) <> COALESCE(b.now = c, FALSE)) AS winner_changed
FROM r JOIN b ON r.map_id = b.map_id AND r.round_id = b.round_id
WHERE f IS NOT NULL OR c IS NOT NULL GROUP BY r.map_id, r.round_id
"""

SAVING_REPORT_REFRESH_SQL = """
WITH d AS (
  SELECT * FROM quote_deliveries QUALIFY ROW_NUMBER() OVER (PARTITION BY quote_id ORDER BY delivery_line_id DESC) = 1),
q AS (
  SELECT DISTINCT quote_id, map_id, round_opened_at, map_number, round_id, supplier_code, supplier_name FROM quote_lines
  WHERE map_date > TIMESTAMP '2023-12-31 00:00:00' AND round_opened_at > TIMESTAMP '2024-04-01 00:00:00'
    AND map_number IS NOT NULL AND supplier_name IS NOT NULL
    AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'),
b AS (
  SELECT map_id, map_number, round_id, SUM(line_total) AS total FROM q JOIN d ON q.quote_id = d.quote_id
  WHERE change <> 'X' GROUP BY map_id, round_opened_at, map_number, round_id, supplier_code, supplier_name
  HAVING SUM(line_total) > 0),
o AS (
  SELECT map_number, order_date, SUM(gross_total) AS total_oc FROM purchase_orders GROUP BY map_number, order_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY map_number ORDER BY order_date DESC NULLS LAST) = 1)
SELECT map_id, b.map_number, round_id, order_date, ANY_VALUE(total_oc) AS total_oc, MIN(total) AS lowest_bid
FROM b JOIN o ON b.map_number = o.map_number GROUP BY map_id, b.map_number, round_id, order_date
"""


def versions_table(target: str) -> Ledger:
    """Every version of every quote line delivered so far, stored at ``target``."""
    return Ledger(target, schemas.QUOTE_DELIVERIES, range_column="delivery_line_id")


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, target: str) -> int:
    """Add the versions that ``target`` lacks; returns how many.

    ``deliveries`` holds any number of extract runs, in any order, whole or in
    part. A version is known by its ``delivery_line_id``, so runs that come
    twice add nothing, and a merge that stopped before its commit left nothing
    visible and is simply run again. Merges into one table run one at a time.
    """
    table = versions_table(target)
    bounds = deliveries.agg(F.min("delivery_line_id").alias("lo"), F.max("delivery_line_id").alias("hi")).first()
    if bounds["lo"] is None:
        return 0
    known = table.read(spark, within=(bounds["lo"], bounds["hi"])).select("delivery_line_id")
    names = schemas.QUOTE_DELIVERIES.fieldNames()
    # Copies of a version are equal; grouping by all columns drops them before the shuffle.
    fresh = deliveries.select(*names).distinct().join(known, "delivery_line_id", "left_anti")
    return table.append(fresh, uuid.uuid4().hex, checked=True)


def merged_runs(spark: SparkSession, target: str) -> DataFrame:
    """The extract runs merged so far and the versions each brought."""
    return versions_table(target).read(spark).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("versions"))


def current_quotes(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every quote line that is not withdrawn.

    The greatest ``delivery_line_id`` is the latest version, whenever it
    arrived, so the order of merges does not matter.
    """
    versions = versions_table(target).read(spark).select(*schemas.QUOTE_DELIVERIES.fieldNames())
    latest = versions.groupBy("quote_id").agg(
        F.max("delivery_line_id").alias("delivery_line_id"), F.count(F.lit(1)).alias("versions")
    )
    return (
        versions.where(F.col("change") != WITHDRAWN)
        .join(latest, ["quote_id", "delivery_line_id"])
        .select("quote_id", "delivery_line_id", "delivery_id", "delivered_at", "change", "unit_price", "line_total", "versions")
    )


def award_after_corrections(
    quotes: DataFrame, deliveries: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Per negotiation round, the lowest real bid as first quoted and as it stands now.

    A bid's current total takes each line's latest delivered version; withdrawn
    lines are left out and lines never delivered keep their value.
    ``winner_changed`` tells whether the bids holding the lowest total differ.
    """
    latest = deliveries.groupBy("quote_id").agg(
        F.max_by(F.col("change") == WITHDRAWN, "delivery_line_id").alias("gone"),
        F.max_by("line_total", "delivery_line_id").alias("now"),
    )
    delivered = F.col("gone").isNotNull()
    lines = real_bid_lines(quotes, rules).select("quote_id", *BID, "line_total").distinct()
    bids = (
        lines.join(latest, "quote_id", "left")
        .withColumn("now", F.when(delivered, F.when(~F.col("gone"), F.col("now"))).otherwise(F.col("line_total")))
        .groupBy(*BID)
        .agg(
            money_sum("line_total").alias("first"),
            money_sum("now").alias("now"),
            F.count(F.when(F.col("gone") | ~F.col("line_total").eqNullSafe(F.col("now")), True)).alias("changed"),
        )
    )
    rounds = bids.groupBy("map_id", "round_id").agg(
        F.min(F.when(F.col("first") > 0, F.col("first"))).alias("first_lowest"),
        F.min(F.when(F.col("now") > 0, F.col("now"))).alias("current_lowest"),
        F.sum("changed").alias("changed_lines"),
    )
    held_first = F.coalesce(F.col("first") == F.col("first_lowest"), F.lit(False))
    holds_now = F.coalesce(F.col("now") == F.col("current_lowest"), F.lit(False))
    moved = (
        bids.join(rounds, ["map_id", "round_id"])
        .where(held_first != holds_now)
        .select("map_id", "round_id", F.lit(True).alias("moved"))
        .distinct()
    )
    return (
        rounds.where("first_lowest is not null or current_lowest is not null")
        .join(moved, ["map_id", "round_id"], "left")
        .select(
            "map_id", "round_id", "first_lowest", "current_lowest", "changed_lines",
            F.coalesce("moved", F.lit(False)).alias("winner_changed"),
        )
    )
