"""Bids as they were known at earlier times, while extract runs corrected and withdrew quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.columns import month_start
from supplylens.functions.money import money_sum
from supplylens.plans.bids import real_bid_lines
from supplylens.plans.changes import WITHDRAWN
from supplylens.rules import DEFAULT_RULES, ReportingRules

LOWEST_BID_REVISIONS_SQL = """
WITH k AS (
  SELECT UNNEST(GENERATE_SERIES(DATE_TRUNC('month', MIN(delivered_at)) + INTERVAL 1 MONTH,
                                DATE_TRUNC('month', MAX(delivered_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS known_at
  FROM quote_deliveries),
v AS (
  SELECT known_at, quote_id, ARG_MAX(change, delivery_line_id) AS change,
         ARG_MAX(STRUCT_PACK(t := line_total), delivery_line_id).t AS line_total
  FROM quote_deliveries JOIN k ON delivered_at < known_at GROUP BY known_at, quote_id),
q AS (
  SELECT DISTINCT quote_id, map_id, round_id, supplier_code, supplier_name, DATE_TRUNC('month', map_date) AS map_month
  FROM quote_lines
  WHERE map_date > TIMESTAMP '2023-12-31 00:00:00' AND supplier_name IS NOT NULL
    AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'),
b AS (
  SELECT map_month, known_at, map_id, round_id, SUM(line_total) AS total
  FROM q JOIN v ON q.quote_id = v.quote_id WHERE change <> 'X'
  GROUP BY map_month, known_at, map_id, round_id, supplier_code, supplier_name HAVING SUM(line_total) > 0),
r AS (SELECT map_month, known_at, MIN(total) AS lowest FROM b GROUP BY map_month, known_at, map_id, round_id)
SELECT CAST(map_month AS DATE) AS map_month, CAST(known_at AS TIMESTAMP) AS known_at, COUNT(*) AS rounds,
       CAST(SUM(lowest) AS DECIMAL(38,9)) AS lowest_total
FROM r GROUP BY map_month, known_at
"""


def known_versions(deliveries: DataFrame) -> DataFrame:
    """The stretches of time, in whole months, for which each version of a quote line was the latest known.

    Returns ``quote_id``, ``line_total``, ``known_from`` and ``known_until``,
    which is null for the version that still stands. The greatest
    ``delivery_line_id`` delivered by then is the latest; withdrawn lines are
    left out while they are withdrawn. Deliveries without a time are never known.
    """
    known = F.add_months(month_start("delivered_at"), 1)
    monthly = (
        deliveries.where(F.col("delivered_at").isNotNull())
        .groupBy("quote_id", known.alias("known_from"))
        .agg(
            F.max("delivery_line_id").alias("version"),
            F.max_by("line_total", "delivery_line_id").alias("line_total"),
            F.max_by("change", "delivery_line_id").alias("change"),
        )
    )
    # A version that arrives after a later one was already known never stands.
    earlier = Window.partitionBy("quote_id").orderBy("known_from")
    before = F.max("version").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    standing = monthly.withColumn("before", before).where("before is null or version > before")
    until = F.lead("known_from").over(earlier).alias("known_until")
    return standing.select("quote_id", "line_total", "change", "known_from", until).where(F.col("change") != WITHDRAWN).drop("change")


def lowest_bid_revisions(quotes: DataFrame, deliveries: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per month of maps and later month end, the rounds with a real bid and the sum of their lowest bids as known then.

    Quotes add to their bid when a version becomes known and are taken off when
    it no longer stands, so a bid has one row per month in which it changed,
    however many months are looked at.
    """
    last = deliveries.agg(F.add_months(month_start(F.max("delivered_at")), 1).alias("last")).first()["last"]
    bid = ["map_month", "map_id", "round_id", "supplier_code", "supplier_name"]
    lines = real_bid_lines(quotes, rules).select("quote_id", month_start("map_date").alias("map_month"), *bid[1:]).distinct()
    versions = known_versions(deliveries).where(F.col("line_total").isNotNull())
    steps = F.array(
        F.struct(F.col("known_from").alias("at"), F.col("line_total").alias("change")),
        F.struct(F.col("known_until").alias("at"), (-F.col("line_total")).alias("change")),
    )
    changes = (
        lines.join(versions.select("quote_id", F.explode(steps).alias("step")), "quote_id")
        .where(F.col("step.at").isNotNull())
        .groupBy(*bid, F.col("step.at").alias("known_from"))
        .agg(money_sum("step.change").alias("change"))
    )
    by_time = Window.partitionBy(*bid).orderBy("known_from")
    totals = changes.select(
        *bid, "known_from", F.sum("change").over(by_time).alias("total"),
        F.coalesce(F.add_months(F.lead("known_from").over(by_time), -1), F.lit(last)).alias("known_to"),
    )
    months = F.explode(F.sequence("known_from", "known_to", F.expr("interval 1 month")))
    return (
        totals.where(F.col("total") > 0)
        .select("map_month", "map_id", "round_id", "total", months.alias("known_at"))
        .groupBy("map_month", "map_id", "round_id", "known_at")
        .agg(F.min("total").alias("lowest"))
        .groupBy("map_month", F.col("known_at").cast("timestamp_ntz").alias("known_at"))
        .agg(F.count("*").alias("rounds"), money_sum("lowest").alias("lowest_total"))
    )
