"""Audits of the tables against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documented links: child table and column, parent table and column.
LINKS = (
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("approvals", "process_id", "purchase_orders", "order_id"),
    ("material_request_items", "request_id", "material_requests", "request_id"),
    ("purchase_request_items", "request_id", "purchase_requests", "request_id"),
    ("material_requests", "map_id", "quote_lines", "map_id"),
    ("purchase_orders", "map_id", "quote_lines", "map_id"),
    ("purchase_orders", "map_number", "quote_lines", "map_number"),
)

LINK_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{key}' AS link, (SELECT COUNT(*) FROM {child}) AS child_rows,
       (SELECT COUNT(*) FROM {child} WHERE {key} IS NULL) AS null_keys,
       (SELECT COUNT(*) FROM {child} c WHERE {key} IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{of} = c.{key})) AS orphans,
       (SELECT COUNT(DISTINCT {of}) FROM {parent}) AS parents,
       (SELECT COUNT(DISTINCT {of}) FROM {parent} p
         WHERE NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{key} = p.{of})) AS childless_parents"""
    for child, key, parent, of in LINKS
)

PURCHASE_TRAIL_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM purchase_process),
o AS (
  SELECT DISTINCT r.mr_item_id AS id, p.order_number FROM purchase_request_items r
  JOIN order_items i ON r.map_item_id = i.map_item_id JOIN purchase_orders p ON i.order_id = p.order_id)
SELECT COALESCE(t.process_row_id, l.item_id) AS process_row_id,
  CASE WHEN l.item_id IS NULL THEN ['no_line'] WHEN t.process_row_id IS NULL THEN ['not_in_trail']
  ELSE LIST_SORT(LIST_FILTER([
    CASE WHEN t.material_request_id IS DISTINCT FROM l.request_id THEN 'request' END,
    CASE WHEN t.material_code IS DISTINCT FROM l.material_code THEN 'material' END,
    CASE WHEN t.requested_qty IS DISTINCT FROM l.requested_qty THEN 'quantity' END,
    CASE WHEN t.map_number IS DISTINCT FROM l.map_number THEN 'map' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM purchase_request_items r
      WHERE r.mr_item_id = l.item_id AND r.request_id = t.purchase_request_id) THEN 'purchase_request' END,
    CASE WHEN (t.order_number IS NULL AND EXISTS (SELECT 1 FROM o WHERE o.id = l.item_id))
      OR (t.order_number IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM o WHERE o.id = l.item_id AND o.order_number = t.order_number)) THEN 'order' END],
    LAMBDA x: x IS NOT NULL)) END AS issues
FROM t FULL JOIN material_request_items l ON t.process_row_id = l.item_id
"""


def link_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per link of :data:`LINKS`: missing keys, orphans and parents without children.

    Both sides are reduced to one row per key value before they meet. Empty
    tables give zeros.
    """

    def audit(child: str, key: str, parent: str, of: str) -> DataFrame:
        held = tables[child].groupBy(F.col(key).alias("child")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[parent].select(F.col(of).alias("parent")).where("parent is not null").distinct()
        total = lambda n, when=F.lit(True): F.coalesce(F.sum(F.when(when, n)), F.lit(0))
        n, no_key, no_parent = F.col("n"), F.col("child").isNull(), F.col("parent").isNull()
        return held.join(known, F.col("child") == F.col("parent"), "full").agg(
            F.lit(f"{child}.{key}").alias("link"),
            total(n).alias("child_rows"),
            total(n, no_key).alias("null_keys"),
            total(n, ~no_key & no_parent).alias("orphans"),
            F.count("parent").alias("parents"),
            F.count(F.when(no_key, F.col("parent"))).alias("childless_parents"),
        )

    return reduce(DataFrame.unionByName, (audit(*link) for link in LINKS))


def purchase_trail_audit(
    trail: DataFrame, lines: DataFrame, purchase_lines: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Per requested item, where the pre-joined purchase trail and the tables it was made from disagree.

    ``issues`` is sorted and empty when all agrees: ``no_line`` and
    ``not_in_trail`` stand alone; ``map``, ``material``, ``quantity`` and
    ``request`` name differing values; ``purchase_request`` and ``order`` name a
    document that does not belong to the item, or an order the trail misses.
    """
    steps = trail.select(
        F.col("process_row_id").alias("id"),
        "material_request_id",
        "purchase_request_id",
        F.col("material_code").alias("t_material"),
        F.col("requested_qty").alias("t_qty"),
        F.col("map_number").alias("t_map"),
        "order_number",
    ).distinct()
    requested = purchase_lines.where("mr_item_id is not null").select(
        F.col("mr_item_id").alias("id"), F.col("request_id").alias("purchase_request_id"), "map_item_id"
    )
    ordered = order_items.join(orders.select("order_id", "order_number"), "order_id").select("map_item_id", "order_number")
    map_items = requested.select("id", "map_item_id").distinct()
    # Semi joins tell whether an item has orders, and this one, without listing them.
    with_orders = map_items.join(ordered, "map_item_id", "left_semi").select("id").distinct()
    with_this_order = (
        steps.where("order_number is not null")
        .select("id", "order_number")
        .join(map_items, "id")
        .join(ordered, ["map_item_id", "order_number"], "left_semi")
        .select("id")
        .distinct()
    )
    with_request = steps.select("id", "purchase_request_id").join(
        requested, ["id", "purchase_request_id"], "left_semi"
    ).select("id")
    flag = lambda df, name: df.select("id", F.lit(True).alias(name))
    own = lines.select(F.col("item_id").alias("id"), "request_id", "material_code", "requested_qty", "map_number")
    both = own.withColumn("in_lines", F.lit(True)).join(steps.withColumn("in_trail", F.lit(True)), "id", "full")
    both = (
        both.join(flag(with_orders, "has_orders"), "id", "left")
        .join(flag(with_this_order, "has_order"), "id", "left")
        .join(flag(with_request, "has_request"), "id", "left")
    )
    differs = lambda a, b: ~F.col(a).eqNullSafe(F.col(b))
    wrong_order = F.when(F.col("order_number").isNull(), F.col("has_orders").isNotNull()).otherwise(F.col("has_order").isNull())
    checks = {
        "map": differs("t_map", "map_number"),
        "material": differs("t_material", "material_code"),
        "order": wrong_order,
        "purchase_request": F.col("has_request").isNull(),
        "quantity": differs("t_qty", "requested_qty"),
        "request": differs("material_request_id", "request_id"),
    }
    found = F.array_compact(F.array(*(F.when(wrong, F.lit(code)) for code, wrong in checks.items())))
    return both.select(
        F.col("id").alias("process_row_id"),
        F.when(F.col("in_lines").isNull(), F.array(F.lit("no_line")))
        .when(F.col("in_trail").isNull(), F.array(F.lit("not_in_trail")))
        .otherwise(found)
        .alias("issues"),
    )
