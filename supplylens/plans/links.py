"""The purchasing flow across documents: request → quotation map → order → approval.

Each document table is first reduced to counts per link key, and only those
small aggregates are joined to the maps, so no fan-out of lines against
orders or approvals is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import days_between

PROCUREMENT_TRAIL_SQL = """
WITH maps AS (SELECT map_id, MIN(map_number) AS map_number FROM quote_lines GROUP BY map_id),
mr AS (SELECT map_id, COUNT(DISTINCT request_id) AS n FROM material_requests GROUP BY map_id),
pr AS (SELECT map_number, COUNT(DISTINCT request_id) AS n FROM purchase_requests GROUP BY map_number),
oc AS (SELECT map_id, order_id FROM purchase_orders WHERE map_id IS NOT NULL),
ln AS (SELECT oc.map_id, COUNT(DISTINCT i.order_item_id) AS n FROM order_items i JOIN oc ON i.order_id = oc.order_id GROUP BY oc.map_id),
ap AS (SELECT oc.map_id, COUNT(DISTINCT a.approval_id) AS n,
              COUNT(DISTINCT CASE WHEN a.approval_status = 1 THEN a.approval_id END) AS ok
       FROM approvals a JOIN oc ON a.process_id = oc.order_id GROUP BY oc.map_id),
o AS (SELECT map_id, COUNT(DISTINCT order_id) AS n FROM oc GROUP BY map_id)
SELECT m.map_id, m.map_number,
       COALESCE(mr.n, 0) AS material_requests, COALESCE(pr.n, 0) AS purchase_requests,
       COALESCE(o.n, 0) AS orders, COALESCE(ln.n, 0) AS order_lines,
       COALESCE(ap.n, 0) AS approval_steps, COALESCE(ap.ok, 0) AS approved_steps
FROM maps m
LEFT JOIN mr ON m.map_id = mr.map_id
LEFT JOIN pr ON m.map_number = pr.map_number
LEFT JOIN o ON m.map_id = o.map_id
LEFT JOIN ln ON m.map_id = ln.map_id
LEFT JOIN ap ON m.map_id = ap.map_id
"""

REQUEST_TO_ORDER_LEAD_TIME_SQL = """
WITH r AS (SELECT map_id, MIN(request_date) AS first_request_at FROM material_requests
           WHERE map_id IS NOT NULL AND request_date IS NOT NULL GROUP BY map_id),
o AS (SELECT map_id, MIN(order_date) AS first_order_at FROM purchase_orders
      WHERE map_id IS NOT NULL AND order_date IS NOT NULL GROUP BY map_id)
SELECT r.map_id, first_request_at, first_order_at,
       CAST(epoch_us(first_order_at) - epoch_us(first_request_at) AS DOUBLE) / 86400000000.0 AS lead_days
FROM r JOIN o ON r.map_id = o.map_id
"""


def procurement_trail(
    quotes: DataFrame,
    material_requests: DataFrame,
    purchase_requests: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    approvals: DataFrame,
) -> DataFrame:
    """Per quotation map, counts of linked requests, orders, order lines and approval steps.

    Request, order, line and approval ids are unique row keys of their
    tables, so counting rows counts distinct ids without a distinct
    aggregation. The three map-id sides are joined before the map-number
    side, so they share one partitioning.
    """
    maps = quotes.groupBy("map_id").agg(F.min("map_number").alias("map_number"))
    mr = (
        material_requests.where(F.col("map_id").isNotNull())
        .groupBy("map_id")
        .agg(F.count(F.lit(1)).alias("material_requests"))
    )
    pr = (
        purchase_requests.where(F.col("map_number").isNotNull())
        .groupBy("map_number")
        .agg(F.count(F.lit(1)).alias("purchase_requests"))
    )
    lines = order_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    steps = (
        approvals.where(F.col("process_id").isNotNull())
        .groupBy(F.col("process_id").alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.count(F.when(F.col("approval_status") == 1, True)).alias("approved"),
        )
    )
    per_order = (
        orders.where(F.col("map_id").isNotNull())
        .select("map_id", "order_id")
        .join(lines, "order_id", "left")
        .join(steps, "order_id", "left")
    )
    per_map = per_order.groupBy("map_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("order_lines"),
        F.sum("steps").alias("approval_steps"),
        F.sum("approved").alias("approved_steps"),
    )
    joined = maps.join(mr, "map_id", "left").join(per_map, "map_id", "left").join(pr, "map_number", "left")
    counts = ["material_requests", "purchase_requests", "orders", "order_lines", "approval_steps", "approved_steps"]
    return joined.select(
        "map_id", "map_number", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def request_to_order_lead_time(material_requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Per map, days from its first material request to its first purchase order."""
    first_request = (
        material_requests.where(F.col("map_id").isNotNull() & F.col("request_date").isNotNull())
        .groupBy("map_id")
        .agg(F.min("request_date").alias("first_request_at"))
    )
    first_order = (
        orders.where(F.col("map_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("map_id")
        .agg(F.min("order_date").alias("first_order_at"))
    )
    return first_request.join(first_order, "map_id").select(
        "map_id",
        "first_request_at",
        "first_order_at",
        days_between("first_request_at", "first_order_at").alias("lead_days"),
    )


MAP_CYCLE_TIME_SQL = """
WITH m AS (SELECT map_id, MIN(map_date) AS map_date FROM quote_lines GROUP BY map_id HAVING MIN(map_date) IS NOT NULL),
o AS (SELECT map_id, MIN(order_date) AS first_order_at FROM purchase_orders
      WHERE map_id IS NOT NULL AND order_date IS NOT NULL GROUP BY map_id),
a AS (SELECT p.map_id, MAX(a.approved_at) AS last_approval_at
      FROM approvals a JOIN purchase_orders p ON a.process_id = p.order_id
      WHERE a.approval_status = 1 AND p.map_id IS NOT NULL GROUP BY p.map_id)
SELECT m.map_id, m.map_date, o.first_order_at, a.last_approval_at,
       CAST(epoch_us(o.first_order_at) - epoch_us(m.map_date) AS DOUBLE) / 86400000000.0 AS days_to_order,
       CAST(epoch_us(a.last_approval_at) - epoch_us(m.map_date) AS DOUBLE) / 86400000000.0 AS days_to_approval
FROM m JOIN o ON m.map_id = o.map_id LEFT JOIN a ON m.map_id = a.map_id
"""


def map_cycle_time(quotes: DataFrame, orders: DataFrame, approvals: DataFrame) -> DataFrame:
    """Per ordered quotation map: days from the map's date to its first order and to its last approval.

    Maps count when they have a date and an order with a date; the approval
    side is null while no step of their orders is approved.
    """
    maps = (
        quotes.groupBy("map_id")
        .agg(F.min("map_date").alias("map_date"))
        .where(F.col("map_date").isNotNull())
    )
    first_order = (
        orders.where(F.col("map_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("map_id")
        .agg(F.min("order_date").alias("first_order_at"))
    )
    approved = (
        approvals.where(F.col("approval_status") == 1)
        .groupBy(F.col("process_id").alias("order_id"))
        .agg(F.max("approved_at").alias("approved_at"))
    )
    last_approval = (
        orders.where(F.col("map_id").isNotNull())
        .select("map_id", "order_id")
        .join(approved, "order_id")
        .groupBy("map_id")
        .agg(F.max("approved_at").alias("last_approval_at"))
    )
    return (
        maps.join(first_order, "map_id")
        .join(last_approval, "map_id", "left")
        .select(
            "map_id",
            "map_date",
            "first_order_at",
            "last_approval_at",
            days_between("map_date", "first_order_at").alias("days_to_order"),
            days_between("map_date", "last_approval_at").alias("days_to_approval"),
        )
    )
