"""The way of requested items through purchasing: built up from the base tables, and its variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import days_between

#: Events of a path, in the order in which events of the same time are listed.
EVENTS = ("RM", "RC", "MC", "OC", "AP", "RJ", "NF")
APPROVED, REJECTED = 1, 2

PURCHASE_PATH_VARIANTS_SQL = """
WITH l AS (
  SELECT DISTINCT mr_item_id AS item_id, request_id, map_item_id FROM purchase_request_items WHERE mr_item_id IS NOT NULL),
m AS (SELECT map_item_id, MIN(map_id) AS map_id, MIN(map_date) AS happened FROM quote_lines GROUP BY map_item_id),
b AS (SELECT l.item_id, i.order_id, i.invoice_date FROM l JOIN order_items i ON l.map_item_id = i.map_item_id),
o AS (SELECT DISTINCT item_id, b.order_id, order_date FROM b JOIN purchase_orders p ON b.order_id = p.order_id),
e AS (
  SELECT item_id, 1 AS step, request_date AS happened
  FROM material_request_items i JOIN material_requests r ON i.request_id = r.request_id
  UNION ALL
  SELECT item_id, 2, request_date
  FROM (SELECT DISTINCT item_id, request_id FROM l) l JOIN purchase_requests r ON l.request_id = r.request_id
  UNION ALL SELECT item_id, 3, MIN(happened) FROM l JOIN m ON l.map_item_id = m.map_item_id GROUP BY item_id, map_id
  UNION ALL SELECT item_id, 4, order_date FROM o
  UNION ALL SELECT item_id, 4 + approval_status, approved_at
  FROM o JOIN approvals a ON o.order_id = a.process_id WHERE approval_status IN (1, 2)
  UNION ALL SELECT DISTINCT item_id, 7, invoice_date FROM b),
c AS (
  SELECT i.item_id,
         COALESCE(STRING_AGG(['RM', 'RC', 'MC', 'OC', 'AP', 'RJ', 'NF'][step], '>' ORDER BY happened, step), '') AS path,
         (EPOCH_US(MAX(happened)) - EPOCH_US(MIN(happened))) / 86400000000.0 AS days
  FROM material_request_items i LEFT JOIN (SELECT * FROM e WHERE happened IS NOT NULL) e ON i.item_id = e.item_id
  GROUP BY i.item_id)
SELECT path, COUNT(*) AS items, CAST(AVG(days) AS DOUBLE) AS mean_days FROM c GROUP BY path
"""

BUILD_PURCHASE_TRAIL_SQL = """
WITH q AS (
  SELECT map_item_id, MIN(map_number) AS map_number, MIN(map_date) AS map_date FROM quote_lines GROUP BY map_item_id)
SELECT i.item_id, p.item_id AS purchase_item_id, o.order_item_id,
       r.request_number, r.request_date, c.request_number AS purchase_number, c.request_date AS purchase_date,
       q.map_number, q.map_date, d.order_number, d.order_date, o.gross_value, o.invoice_number, o.invoice_date,
       CASE WHEN o.invoice_number IS NOT NULL THEN 'NF' WHEN o.order_item_id IS NOT NULL THEN 'OC'
            WHEN q.map_item_id IS NOT NULL THEN 'MC' WHEN p.item_id IS NOT NULL THEN 'RC' ELSE 'RM' END AS stage
FROM material_request_items i
LEFT JOIN purchase_request_items p ON i.item_id = p.mr_item_id
LEFT JOIN order_items o ON p.map_item_id = o.map_item_id
LEFT JOIN material_requests r ON i.request_id = r.request_id
LEFT JOIN purchase_requests c ON p.request_id = c.request_id
LEFT JOIN q ON p.map_item_id = q.map_item_id
LEFT JOIN purchase_orders d ON o.order_id = d.order_id
"""


def item_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Every dated event of every requested item: ``(item_id, step, at)``, ``step`` counting in :data:`EVENTS`.

    A document is one event of an item however many lines link the two.
    Documents without a date are no events.
    """
    orders = tables["purchase_orders"]
    lines = (
        tables["purchase_request_items"]
        .where(F.col("mr_item_id").isNotNull())
        .select(F.col("mr_item_id").alias("item_id"), "request_id", "map_item_id")
        .distinct()
    )
    mapped = lines.where(F.col("map_item_id").isNotNull()).select("item_id", "map_item_id").distinct()
    maps = tables["quote_lines"].groupBy("map_item_id").agg(F.min("map_id").alias("map_id"), F.min("map_date").alias("at"))
    ordered = tables["order_items"].select("map_item_id", "order_id", "invoice_date").distinct()
    billed = mapped.join(ordered, "map_item_id")
    placed = billed.select("item_id", "order_id").distinct().join(orders.select("order_id", "order_date"), "order_id")
    decided = tables["approvals"].where(F.col("approval_status").isin(APPROVED, REJECTED))
    code = F.when(F.col("approval_status") == APPROVED, "AP").otherwise("RJ")

    found = [
        tables["material_request_items"]
        .join(tables["material_requests"], "request_id")
        .select("item_id", F.lit("RM").alias("code"), F.col("request_date").alias("at")),
        lines.select("item_id", "request_id")
        .distinct()
        .join(tables["purchase_requests"], "request_id")
        .select("item_id", F.lit("RC"), "request_date"),
        mapped.join(maps, "map_item_id").groupBy("item_id", "map_id").agg(F.min("at").alias("at")).select("item_id", F.lit("MC"), "at"),
        placed.select("item_id", F.lit("OC"), "order_date"),
        placed.join(decided, placed["order_id"] == decided["process_id"]).select("item_id", code, "approved_at"),
        billed.select("item_id", F.lit("NF"), "invoice_date").distinct(),
    ]
    step = F.array_position(F.lit(list(EVENTS)), F.col("code")).cast("int")
    return reduce(DataFrame.union, found).where(F.col("at").isNotNull()).select("item_id", step.alias("step"), "at")


def purchase_path_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """The paths that requested items take, how many take each, and the mean days from first to last event.

    A path lists an item's events by time, such as ``RM>RC>MC>OC>AP>NF``; an
    item without dated events has the empty path and no duration.
    """
    events = item_events(tables).groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "step"))).alias("events"),
        days_between(F.min("at"), F.max("at")).alias("days"),
    )
    codes = F.transform("events", lambda e: F.element_at(F.lit(list(EVENTS)), e["step"]))
    paths = events.select("item_id", F.array_join(codes, ">").alias("path"), "days")
    cases = tables["material_request_items"].select("item_id").join(paths, "item_id", "left")
    return cases.groupBy(F.coalesce("path", F.lit("")).alias("path")).agg(
        F.count("*").alias("items"), F.avg("days").alias("mean_days")
    )


def build_purchase_trail(tables: dict[str, DataFrame]) -> DataFrame:
    """Each requested item with its purchase request, quotation map, order and invoice.

    An item with several purchase request or order lines has a row for each;
    what does not exist is null. ``stage`` is the furthest point reached.
    """
    trail = tables["material_request_items"].select("item_id", F.col("request_id").alias("mr_id"))
    purchases = tables["purchase_request_items"].where(F.col("mr_item_id").isNotNull()).select(
        F.col("mr_item_id").alias("item_id"), F.col("item_id").alias("purchase_item_id"),
        F.col("request_id").alias("pr_id"), "map_item_id",
    )
    order_lines = tables["order_items"].where(F.col("map_item_id").isNotNull()).select(
        "map_item_id", "order_item_id", "order_id", "gross_value", "invoice_number", "invoice_date"
    )
    maps = tables["quote_lines"].groupBy("map_item_id").agg(
        F.min("map_number").alias("map_number"), F.min("map_date").alias("map_date"), F.lit(True).alias("quoted")
    )
    headers = lambda name, key, prefix: tables[name].select(
        F.col("request_id").alias(key), F.col("request_number").alias(f"{prefix}_number"), F.col("request_date").alias(f"{prefix}_date")
    )
    reached = [("NF", "invoice_number"), ("OC", "order_item_id"), ("MC", "quoted"), ("RC", "purchase_item_id")]
    stage = F.coalesce(*(F.when(F.col(column).isNotNull(), name) for name, column in reached), F.lit("RM"))
    return (
        trail.join(headers("material_requests", "mr_id", "request"), "mr_id", "left")
        .join(purchases, "item_id", "left")
        .join(headers("purchase_requests", "pr_id", "purchase"), "pr_id", "left")
        .join(maps, "map_item_id", "left")
        .join(order_lines, "map_item_id", "left")
        .join(tables["purchase_orders"].select("order_id", "order_number", "order_date"), "order_id", "left")
        .select(
            "item_id", "purchase_item_id", "order_item_id", "request_number", "request_date", "purchase_number",
            "purchase_date", "map_number", "map_date", "order_number", "order_date", "gross_value",
            "invoice_number", "invoice_date", stage.alias("stage"),
        )
    )
