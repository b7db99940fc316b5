"""Follow-up of promised deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OVERDUE_DELIVERIES_SQL = """
WITH l AS (
  SELECT order_id, COUNT(*) AS lines,
         COUNT(*) FILTER (purchased_qty > COALESCE(served_qty, 0) + COALESCE(cancelled_qty, 0)) AS open_lines
  FROM order_items GROUP BY order_id),
t AS (SELECT MAX(dataevolucao) AS as_of FROM source_orders)
SELECT o.id AS order_id, o.NumOC AS order_number, o.CodFor AS supplier_code, o.NomeFornecedor AS supplier_name,
       o.datapreventrega AS due_at,
       CAST(FLOOR((EPOCH_US(as_of) - EPOCH_US(o.datapreventrega)) / 86400000000) AS INTEGER) AS days_overdue,
       l.lines, l.open_lines
FROM source_orders o JOIN l ON o.id = l.order_id CROSS JOIN t
WHERE l.open_lines > 0 AND o.datapreventrega < as_of
"""


def overdue_deliveries(source_orders: DataFrame, order_items: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Orders past their promised date at ``as_of`` that still have open lines.

    A line is open while its purchased quantity exceeds what was served and
    cancelled. ``as_of`` defaults to the latest change of any order. Orders
    carry the source's own column names.
    """
    if as_of is None:
        as_of = source_orders.agg(F.max("dataevolucao")).first()[0]
    now = F.lit(as_of).cast("timestamp_ntz")
    settled = F.coalesce("served_qty", F.lit(0)) + F.coalesce("cancelled_qty", F.lit(0))
    lines = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("purchased_qty") > settled, True)).alias("open_lines")
    )
    late = source_orders.where(F.col("datapreventrega") < now).select(
        F.col("id").alias("order_id"),
        F.col("NumOC").alias("order_number"),
        F.col("CodFor").alias("supplier_code"),
        F.col("NomeFornecedor").alias("supplier_name"),
        F.col("datapreventrega").alias("due_at"),
        F.timestamp_diff("DAY", "datapreventrega", now).cast("int").alias("days_overdue"),
    )
    return late.join(lines.where("open_lines > 0"), "order_id")
