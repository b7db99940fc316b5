"""Links between the purchasing documents.

All links are equi-joins. Both sides are reduced to the grain of the link
before joining (map headers are made distinct, orders summed per map), so a
map's many quote lines never multiply its orders. Only the fixed approver-type
lookup is broadcast by hint; every other side is left to adaptive execution,
which broadcasts a side only after measuring it below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.money import money_sum

MAP_HEADER = ("map_id", "map_number", "map_date")
APPROVER_COLUMNS = (
    "approval_id",
    "process_id",
    "approval_status",
    "created_at",
    "approved_at",
    "registration",
    "name",
    "approver_type",
)


def approver_details(approvals: DataFrame, types: DataFrame, users: DataFrame) -> DataFrame:
    """Each approval step with its approver type description and employee code and name.

    Inner joins: a step whose type or user is unknown (or null) is dropped.
    """
    return (
        approvals.join(types.select("approver_type_id", "description"), "approver_type_id")
        .join(users.select("user_id", "employee_code", "employee_name"), "user_id")
        .select(*approvals.columns, "description", "employee_code", "employee_name")
    )


def approvers(approvals: DataFrame, types: DataFrame, users: DataFrame) -> DataFrame:
    """Approval steps in export form: registration, name and approver type named for the report."""
    return approver_details(approvals, types, users).select(
        "approval_id",
        "process_id",
        "approval_status",
        "created_at",
        "approved_at",
        F.col("employee_code").alias("registration"),
        F.col("employee_name").alias("name"),
        F.col("description").alias("approver_type"),
    )


def _with_items(headers: DataFrame, items: DataFrame, key: str, how: str) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    right = items.select(
        F.col(key).alias("_link_key"),
        *[F.col(c).alias("item_" + c) for c in items.columns if c != key],
    )
    joined = headers.join(right, headers[key] == right["_link_key"], how)
    return joined.drop("_link_key")


def order_with_items(orders: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Each purchase order with its lines (order id); ``how='left'`` keeps orders without lines."""
    return _with_items(orders, items, "order_id", how)


def material_request_with_items(requests: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Each material request with its lines (request id)."""
    return _with_items(requests, items, "request_id", how)


def purchase_request_with_items(requests: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Each purchase request with its lines (request id)."""
    return _with_items(requests, items, "request_id", how)


def map_headers(quotes: DataFrame) -> DataFrame:
    """One row per distinct (map id, map number, map date) of the quote lines."""
    return quotes.select(*MAP_HEADER).distinct()


def _map_link(quotes: DataFrame, other: DataFrame, prefix: str, how: str) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    headers = map_headers(quotes)
    right = other.select(
        F.col("map_id").alias("_link_map_id"),
        *[F.col(c).alias(prefix + c) for c in other.columns if c != "map_id"],
    )
    return headers.join(right, headers["map_id"] == right["_link_map_id"], how).drop("_link_map_id")


def map_material_requests(quotes: DataFrame, requests: DataFrame, how: str = "inner") -> DataFrame:
    """Each quotation map header with the material requests that fed it (map id)."""
    return _map_link(quotes, requests, "rm_", how)


def map_orders(quotes: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Each quotation map header with the purchase orders it produced (map id)."""
    return _map_link(quotes, orders, "oc_", how)


def order_approvals(orders: DataFrame, approver_rows: DataFrame, how: str = "inner") -> DataFrame:
    """Each purchase order with its approval steps (order id = process id)."""
    right = approver_rows.select(*APPROVER_COLUMNS)
    joined = orders.join(right, orders["order_id"] == right["process_id"], how)
    return joined.select(*orders.columns, *[c for c in APPROVER_COLUMNS if c != "process_id"])


def lookup_order_total(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """For every map number of the quote lines, the total of all its orders (null if none).

    Orders are summed per map before the join, so a map with several orders
    is counted once and quote lines never multiply order values.
    """
    maps = quotes.select("map_number").where(F.col("map_number").isNotNull()).distinct()
    totals = (
        orders.where(F.col("map_number").isNotNull())
        .groupBy("map_number")
        .agg(money_sum("order_total").alias("order_total"))
    )
    return maps.join(totals, "map_number", "left")


def scope_items(items: DataFrame, scoped_headers: DataFrame, key: str = "order_id") -> DataFrame:
    """Lines whose header is in scope; a semi join, so each line appears once."""
    return items.join(scoped_headers.select(key), key, "left_semi").select(*items.columns)


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order id matches no purchase order (a null id is an orphan)."""
    return items.join(orders.select("order_id"), "order_id", "left_anti").select(*items.columns)


def maps_without_orders(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Quotation maps that received bids but produced no order, by map id or by map number."""
    headers = quotes.select("map_id", "map_number").distinct()
    no_order = headers.join(orders.select("map_id"), "map_id", "left_anti").join(
        orders.select("map_number").where(F.col("map_number").isNotNull()), "map_number", "left_anti"
    )
    # One row per bid first: two distinct counts copy every row that they read.
    # The condition on the lines holds always; a plain distinct would be optimised away.
    bids = quotes.groupBy("map_id", "round_id", "supplier_name").agg(F.count(F.lit(1)).alias("lines")).where("lines > 0")
    stats = bids.groupBy("map_id").agg(
        F.countDistinct("round_id").alias("rounds"),
        F.countDistinct("supplier_name").alias("suppliers"),
    )
    return no_order.join(stats, "map_id").select("map_id", "map_number", "rounds", "suppliers")


def bid_order_join(lowest_bids: DataFrame, order_gross: DataFrame) -> DataFrame:
    """Pair each round's lowest bid with every order-date group of its map number.

    One join of two aggregates replaces a query per round; maps without
    orders drop out.
    """
    return lowest_bids.join(order_gross, "map_number").select(
        "map_id", "map_number", "round_id", "order_date", "total_oc", "lowest_bid"
    )


def _cols(table: str, alias: str, prefix: str = "", skip: str = "") -> str:
    from supplylens import schemas

    return ", ".join(
        f"{alias}.{f.name}" + (f" AS {prefix}{f.name}" if prefix else "")
        for f in schemas.TABLES[table].fields
        if f.name != skip
    )


# Equivalent SQL of the links above, over tables registered by name.
APPROVER_DETAILS_SQL = f"""
SELECT {_cols("approvals", "a")}, t.description, e.employee_code, e.employee_name
FROM approvals a JOIN approver_types t ON a.approver_type_id = t.approver_type_id
JOIN employees e ON a.user_id = e.user_id
"""

ORDER_WITH_ITEMS_SQL = f"""
SELECT {_cols("purchase_orders", "o")}, {_cols("order_items", "i", "item_", "order_id")}
FROM purchase_orders o JOIN order_items i ON o.order_id = i.order_id
"""

MATERIAL_REQUEST_WITH_ITEMS_SQL = f"""
SELECT {_cols("material_requests", "r")}, {_cols("material_request_items", "i", "item_", "request_id")}
FROM material_requests r JOIN material_request_items i ON r.request_id = i.request_id
"""

PURCHASE_REQUEST_WITH_ITEMS_SQL = f"""
SELECT {_cols("purchase_requests", "r")}, {_cols("purchase_request_items", "i", "item_", "request_id")}
FROM purchase_requests r JOIN purchase_request_items i ON r.request_id = i.request_id
"""

MAP_MATERIAL_REQUESTS_SQL = f"""
SELECT h.map_id, h.map_number, h.map_date, {_cols("material_requests", "r", "rm_", "map_id")}
FROM (SELECT DISTINCT map_id, map_number, map_date FROM quote_lines) h
JOIN material_requests r ON h.map_id = r.map_id
"""

MAP_ORDERS_SQL = f"""
SELECT h.map_id, h.map_number, h.map_date, {_cols("purchase_orders", "o", "oc_", "map_id")}
FROM (SELECT DISTINCT map_id, map_number, map_date FROM quote_lines) h
JOIN purchase_orders o ON h.map_id = o.map_id
"""

ORDER_APPROVALS_SQL = f"""
SELECT {_cols("purchase_orders", "o")}, a.approval_id, a.approval_status, a.created_at, a.approved_at,
       e.employee_code AS registration, e.employee_name AS name, t.description AS approver_type
FROM purchase_orders o JOIN approvals a ON o.order_id = a.process_id
JOIN approver_types t ON a.approver_type_id = t.approver_type_id
JOIN employees e ON a.user_id = e.user_id
"""

LOOKUP_ORDER_TOTAL_SQL = """
SELECT m.map_number, o.order_total
FROM (SELECT DISTINCT map_number FROM quote_lines WHERE map_number IS NOT NULL) m
LEFT JOIN (SELECT map_number, CAST(SUM(order_total) AS DECIMAL(38,9)) AS order_total
           FROM purchase_orders GROUP BY map_number) o ON m.map_number = o.map_number
"""

SCOPE_ITEMS_SQL = """
SELECT * FROM order_items WHERE order_id IN (
  SELECT order_id FROM purchase_orders WHERE order_date > TIMESTAMP '2023-12-31 00:00:00'
  AND created_by IS NOT NULL AND created_by <> 3342338)
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.* FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = i.order_id)
"""

MAPS_WITHOUT_ORDERS_SQL = """
SELECT h.map_id, h.map_number, s.rounds, s.suppliers
FROM (SELECT DISTINCT map_id, map_number FROM quote_lines) h
JOIN (SELECT map_id, COUNT(DISTINCT round_id) AS rounds, COUNT(DISTINCT supplier_name) AS suppliers
      FROM quote_lines GROUP BY map_id) s ON h.map_id = s.map_id
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.map_id = h.map_id)
  AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.map_number = h.map_number)
"""
