"""Purchasing analytics: spend, suppliers, prices, fulfilment, approvals, workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.columns import days_between, hours_between, is_real_supplier, month_start
from supplylens.functions.money import money_diff, money_product, money_sum, quantity_diff, quantity_sum, saving_ratio
from supplylens.rules import DEFAULT_RULES, ReportingRules


_REAL = "supplier_name IS NOT NULL AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'"

MATERIAL_SPEND_BY_MONTH_SQL = """
SELECT i.material_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, COUNT(*) AS lines,
       CAST(SUM(i.purchased_qty) AS DECIMAL(38,4)) AS purchased_qty,
       CAST(SUM(i.gross_value) AS DECIMAL(38,9)) AS gross
FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

TOP_SUPPLIERS_BY_SPEND_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC NULLS LAST, supplier_code ASC NULLS LAST) AS INTEGER) AS rank,
       supplier_code, supplier_name, orders, spend
FROM (SELECT supplier_code, MIN(supplier_name) AS supplier_name, COUNT(*) AS orders,
             CAST(SUM(order_total) AS DECIMAL(38,9)) AS spend
      FROM purchase_orders GROUP BY supplier_code) s
QUALIFY rank <= 10
"""

PROCESS_STAGE_FUNNEL_SQL = """
SELECT stage, COUNT(DISTINCT process_row_id) AS items,
       COUNT(DISTINCT CASE WHEN order_number IS NOT NULL THEN process_row_id END) AS with_order,
       CAST(SUM(gross_value) AS DECIMAL(38,9)) AS gross
FROM (SELECT DISTINCT * FROM purchase_process) p GROUP BY stage
"""

REQUEST_FULFILMENT_STATUS_SQL = """
SELECT r.request_id, COUNT(i.item_id) AS lines,
       COUNT(CASE WHEN i.served_qty >= i.requested_qty THEN 1 END) AS served_lines,
       COUNT(CASE WHEN i.cancelled_qty > 0 THEN 1 END) AS cancelled_lines,
       COUNT(CASE WHEN i.item_id IS NOT NULL AND NOT COALESCE(i.served_qty >= i.requested_qty, FALSE)
                   AND NOT COALESCE(i.cancelled_qty > 0, FALSE) THEN 1 END) AS open_lines
FROM material_requests r LEFT JOIN material_request_items i ON r.request_id = i.request_id
GROUP BY r.request_id
"""

APPROVAL_CYCLE_TIME_SQL = """
SELECT a.approver_type_id, t.description, COUNT(*) AS steps,
       COUNT(CASE WHEN ok THEN 1 END) AS approved_steps,
       AVG(CASE WHEN ok THEN hours END) AS avg_hours, MAX(CASE WHEN ok THEN hours END) AS max_hours
FROM (SELECT *, approval_status = 1 AND created_at IS NOT NULL AND approved_at IS NOT NULL AS ok,
             CAST(epoch_us(approved_at) - epoch_us(created_at) AS DOUBLE) / 3600000000.0 AS hours
      FROM approvals) a
LEFT JOIN approver_types t ON a.approver_type_id = t.approver_type_id
GROUP BY a.approver_type_id, t.description
"""

BUDGET_VARIANCE_SQL = """
WITH b AS (
  SELECT map_item_id, CAST(SUM(requested_qty) AS DECIMAL(38,4)) AS budget_qty,
         CAST(SUM(CAST(CAST(requested_qty AS DECIMAL(17,4)) * CAST(budget_price AS DECIMAL(20,9)) AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS budget_value
  FROM purchase_request_items WHERE map_item_id IS NOT NULL GROUP BY map_item_id),
o AS (
  SELECT map_item_id, CAST(SUM(purchased_qty) AS DECIMAL(38,4)) AS ordered_qty,
         CAST(SUM(gross_value) AS DECIMAL(38,9)) AS ordered_value
  FROM order_items WHERE map_item_id IS NOT NULL GROUP BY map_item_id)
SELECT b.map_item_id, b.budget_qty, b.budget_value, o.ordered_qty, o.ordered_value,
       CAST(o.ordered_value - b.budget_value AS DECIMAL(38,9)) AS variance,
       CASE WHEN b.budget_value <> 0 THEN CAST(o.ordered_value - b.budget_value AS DOUBLE) / CAST(b.budget_value AS DOUBLE) END AS variance_ratio
FROM b JOIN o ON b.map_item_id = o.map_item_id
"""

SUPPLIER_RESPONSE_TIME_SQL = f"""
SELECT supplier_code, supplier_name, COUNT(*) AS quotes,
       COUNT(CASE WHEN quoted_at < round_opened_at THEN 1 END) AS before_open,
       AVG(CASE WHEN quoted_at >= round_opened_at
                THEN CAST(epoch_us(quoted_at) - epoch_us(round_opened_at) AS DOUBLE) / 3600000000.0 END) AS avg_hours,
       MAX(CASE WHEN quoted_at >= round_opened_at
                THEN CAST(epoch_us(quoted_at) - epoch_us(round_opened_at) AS DOUBLE) / 3600000000.0 END) AS max_hours
FROM (SELECT DISTINCT quote_id, supplier_code, supplier_name, quoted_at, round_opened_at FROM quote_lines) q
WHERE quoted_at IS NOT NULL AND round_opened_at IS NOT NULL AND {_REAL}
GROUP BY supplier_code, supplier_name
"""

INVOICE_LEAD_TIME_SQL = """
SELECT o.supplier_code, COUNT(*) AS billed_lines,
       AVG(CAST(epoch_us(i.invoice_date) - epoch_us(o.order_date) AS DOUBLE) / 86400000000.0) AS avg_days,
       MAX(CAST(epoch_us(i.invoice_date) - epoch_us(o.order_date) AS DOUBLE) / 86400000000.0) AS max_days
FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id
WHERE i.invoice_date IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY o.supplier_code
"""

PENDING_APPROVAL_ORDERS_SQL = """
SELECT o.order_id, o.order_number, o.map_number, o.status, p.pending_steps, p.pending_since
FROM purchase_orders o JOIN (
  SELECT process_id, COUNT(*) AS pending_steps, MIN(created_at) AS pending_since
  FROM approvals WHERE approval_status = 0 GROUP BY process_id) p ON o.order_id = p.process_id
"""

QUANTITY_RECONCILIATION_SQL = """
WITH r AS (SELECT map_item_id, CAST(SUM(requested_qty) AS DECIMAL(38,4)) AS requested_qty
           FROM purchase_request_items WHERE map_item_id IS NOT NULL GROUP BY map_item_id),
o AS (SELECT map_item_id, CAST(SUM(purchased_qty) AS DECIMAL(38,4)) AS purchased_qty,
             CAST(SUM(served_qty) AS DECIMAL(38,4)) AS served_qty,
             CAST(SUM(cancelled_qty) AS DECIMAL(38,4)) AS cancelled_qty
      FROM order_items WHERE map_item_id IS NOT NULL GROUP BY map_item_id)
SELECT COALESCE(r.map_item_id, o.map_item_id) AS map_item_id, r.requested_qty, o.purchased_qty,
       o.served_qty, o.cancelled_qty,
       CAST(o.purchased_qty - o.served_qty - o.cancelled_qty AS DECIMAL(38,4)) AS open_qty,
       CASE WHEN o.purchased_qty > r.requested_qty THEN 'over'
            WHEN o.purchased_qty < r.requested_qty THEN 'under'
            WHEN o.purchased_qty = r.requested_qty THEN 'match' END AS "check"
FROM r FULL OUTER JOIN o ON r.map_item_id = o.map_item_id
"""

PRICE_SPREAD_BY_MATERIAL_SQL = f"""
SELECT material_id, COUNT(*) AS quotes, COUNT(DISTINCT supplier_code) AS suppliers,
       MIN(unit_price) AS min_price, MAX(unit_price) AS max_price,
       CAST(AVG(unit_price) AS DOUBLE) AS mean_price,
       CAST(MAX(unit_price) AS DOUBLE) / CAST(MIN(unit_price) AS DOUBLE) AS spread
FROM (SELECT DISTINCT * FROM quote_lines) q
WHERE unit_price > 0 AND {_REAL}
GROUP BY material_id
"""

LAST_PRICE_COMPARISON_SQL = f"""
SELECT material_id, COUNT(*) AS lines,
       COUNT(CASE WHEN unit_price > last_purchase_price THEN 1 END) AS above_last,
       AVG(CAST(unit_price AS DOUBLE) / CAST(last_purchase_price AS DOUBLE)) AS mean_ratio
FROM (SELECT DISTINCT * FROM quote_lines) q
WHERE unit_price > 0 AND last_purchase_price > 0 AND {_REAL}
GROUP BY material_id
"""

BUYER_WORKLOAD_SQL = """
SELECT q.created_by, q.month, e.employee_name, q.maps, q.rounds, q.lines
FROM (SELECT created_by, CAST(date_trunc('month', map_date) AS DATE) AS month,
             COUNT(DISTINCT map_id) AS maps, COUNT(DISTINCT round_id) AS rounds, COUNT(*) AS lines
      FROM quote_lines GROUP BY 1, 2) q
LEFT JOIN employees e ON q.created_by = e.user_id
"""

MAP_NUMBER_LIST_SPLIT_SQL = """
SELECT request_id, CAST(pos AS INTEGER) AS position, CAST(TRY_CAST(piece AS INTEGER) AS INTEGER) AS map_number
FROM (
  SELECT request_id, generate_subscripts(parts, 1) AS pos, UNNEST(parts) AS raw
  FROM (SELECT request_id, string_split(map_number_list, ',') AS parts FROM purchase_requests
        WHERE map_number_list IS NOT NULL) s) x,
LATERAL (SELECT trim(raw, ' ') AS piece) p
WHERE regexp_full_match(piece, '[+-]?[0-9]+') AND TRY_CAST(piece AS INTEGER) IS NOT NULL
"""


def material_spend_by_month(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Ordered gross value and quantity per material and month of the order (orphan lines dropped)."""
    dated = orders.select("order_id", month_start("order_date").alias("month"))
    return (
        order_items.join(dated, "order_id")
        .groupBy("material_id", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            quantity_sum("purchased_qty").alias("purchased_qty"),
            money_sum("gross_value").alias("gross"),
        )
    )


def top_suppliers_by_spend(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` suppliers with the largest total order value, ranked 1..n.

    Planned as a distributed top-k over the per-supplier sums; only the n
    winners are numbered.
    """
    # Sum per (code, name) first: a hash aggregation with a map-side step.
    # Only the distinct spellings then meet the smallest-name step.
    per_name = orders.groupBy("supplier_code", "supplier_name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("spend")
    )
    spend = per_name.groupBy("supplier_code").agg(
        F.min("supplier_name").alias("supplier_name"),
        F.sum("orders").alias("orders"),
        money_sum("spend").alias("spend"),
    )
    order = [F.col("spend").desc_nulls_last(), F.col("supplier_code").asc_nulls_last()]
    top = spend.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "supplier_code",
        "supplier_name",
        "orders",
        "spend",
    )


def process_stage_funnel(process: DataFrame) -> DataFrame:
    """Requested items, items with an order, and value at each stage of the trail (copies counted once)."""
    # Copies of a process row are identical, so the distinct rows hold each
    # process row id once and counting rows counts distinct ids.
    rows = process.select("process_row_id", "stage", "order_number", "gross_value").distinct()
    return rows.groupBy("stage").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("order_number").isNotNull(), True)).alias("with_order"),
        money_sum("gross_value").alias("gross"),
    )


def request_fulfilment_status(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Per material request: lines fully served, cancelled, and still open."""
    served = F.coalesce(F.col("served_qty") >= F.col("requested_qty"), F.lit(False))
    cancelled = F.coalesce(F.col("cancelled_qty") > 0, F.lit(False))
    per_request = items.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(served, True)).alias("served_lines"),
        F.count(F.when(cancelled, True)).alias("cancelled_lines"),
        F.count(F.when(~served & ~cancelled, True)).alias("open_lines"),
    )
    counts = ["lines", "served_lines", "cancelled_lines", "open_lines"]
    return (
        requests.select("request_id")
        .join(per_request, "request_id", "left")
        .select("request_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def budget_variance(request_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per map item both requested and ordered: budgeted against ordered value.

    The budget is the sum over purchase request lines of quantity times
    budget price; variance is ordered minus budgeted value, and its ratio
    to the budget a fraction (null for a zero budget).
    """
    line_budget = money_product("budget_price", "requested_qty")
    budget = (
        request_items.where(F.col("map_item_id").isNotNull())
        .groupBy("map_item_id")
        .agg(quantity_sum("requested_qty").alias("budget_qty"), money_sum(line_budget).alias("budget_value"))
    )
    ordered = (
        order_items.where(F.col("map_item_id").isNotNull())
        .groupBy("map_item_id")
        .agg(quantity_sum("purchased_qty").alias("ordered_qty"), money_sum("gross_value").alias("ordered_value"))
    )
    variance = money_diff("ordered_value", "budget_value")
    return budget.join(ordered, "map_item_id").select(
        "map_item_id",
        "budget_qty",
        "budget_value",
        "ordered_qty",
        "ordered_value",
        variance.alias("variance"),
        saving_ratio(variance, "budget_value").alias("variance_ratio"),
    )


def supplier_response_time(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per real supplier: quotes with both times, how many predate their round's opening,
    and the mean and longest hours from opening to quote of the others.

    Copies of a quote line count once (distinct quote id with the columns read).
    """
    lines = (
        quotes.select("quote_id", "supplier_code", "supplier_name", "quoted_at", "round_opened_at")
        .distinct()
        .where(
            F.col("quoted_at").isNotNull()
            & F.col("round_opened_at").isNotNull()
            & is_real_supplier("supplier_name", rules.placeholder_prefixes, rules.ignore_case)
        )
    )
    on_time = F.col("quoted_at") >= F.col("round_opened_at")
    hours = F.when(on_time, hours_between("round_opened_at", "quoted_at"))
    return lines.groupBy("supplier_code", "supplier_name").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(F.when(~on_time, True)).alias("before_open"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


def invoice_lead_time(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per supplier code: billed order lines and the mean and longest days from order to invoice.

    A line is billed when it has an invoice date and its order (which must
    exist) has an order date; a null supplier code is its own group.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "supplier_code", "order_date")
    billed = order_items.where(F.col("invoice_date").isNotNull()).select("order_id", "invoice_date")
    days = days_between("order_date", "invoice_date")
    return (
        billed.join(dated, "order_id")
        .groupBy("supplier_code")
        .agg(
            F.count(F.lit(1)).alias("billed_lines"),
            F.avg(days).alias("avg_days"),
            F.max(days).alias("max_days"),
        )
    )


def approval_cycle_time(approvals: DataFrame, types: DataFrame) -> DataFrame:
    """Per approver type: steps, approved steps, and mean and longest approval time in hours."""
    ok = (F.col("approval_status") == 1) & F.col("created_at").isNotNull() & F.col("approved_at").isNotNull()
    hours = F.when(ok, hours_between("created_at", "approved_at"))
    per_type = approvals.groupBy("approver_type_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(ok, True)).alias("approved_steps"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )
    lookup = types.select("approver_type_id", "description")
    return per_type.join(lookup, "approver_type_id", "left").select(
        "approver_type_id", "description", "steps", "approved_steps", "avg_hours", "max_hours"
    )


def pending_approval_orders(orders: DataFrame, approvals: DataFrame) -> DataFrame:
    """Orders with approval steps still pending, how many, and the earliest since when."""
    pending = (
        approvals.where(F.col("approval_status") == 0)
        .groupBy(F.col("process_id").alias("order_id"))
        .agg(F.count(F.lit(1)).alias("pending_steps"), F.min("created_at").alias("pending_since"))
    )
    return orders.select("order_id", "order_number", "map_number", "status").join(pending, "order_id")


def quantity_reconciliation(request_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per map item: quantity requested on purchase requests against bought, served and cancelled."""
    requested = (
        request_items.where(F.col("map_item_id").isNotNull())
        .groupBy("map_item_id")
        .agg(quantity_sum("requested_qty").alias("requested_qty"))
    )
    ordered = (
        order_items.where(F.col("map_item_id").isNotNull())
        .groupBy("map_item_id")
        .agg(
            quantity_sum("purchased_qty").alias("purchased_qty"),
            quantity_sum("served_qty").alias("served_qty"),
            quantity_sum("cancelled_qty").alias("cancelled_qty"),
        )
    )
    p, r = F.col("purchased_qty"), F.col("requested_qty")
    check = F.when(p > r, "over").when(p < r, "under").when(p == r, "match")
    return requested.join(ordered, "map_item_id", "full").select(
        "map_item_id",
        "requested_qty",
        "purchased_qty",
        "served_qty",
        "cancelled_qty",
        quantity_diff(quantity_diff("purchased_qty", "served_qty"), "cancelled_qty").alias("open_qty"),
        check.alias("check"),
    )


_PRICE_COLUMNS = ("quote_id", "material_id", "supplier_code", "supplier_name", "unit_price", "last_purchase_price")


def _real_priced_quotes(quotes: DataFrame, rules: ReportingRules) -> DataFrame:
    # Copies of a quote line share its id, so distinct (id, needed columns)
    # is one row per distinct line: a hash aggregation over six columns, not
    # a shuffle of whole rows.
    return quotes.select(*_PRICE_COLUMNS).distinct().where(
        (F.col("unit_price") > 0) & is_real_supplier("supplier_name", rules.placeholder_prefixes, rules.ignore_case)
    )


def price_spread_by_material(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per material, the spread of real quoted unit prices across suppliers."""
    return (
        _real_priced_quotes(quotes, rules)
        .groupBy("material_id")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.countDistinct("supplier_code").alias("suppliers"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.avg("unit_price").cast("double").alias("mean_price"),
        )
        .withColumn("spread", F.col("max_price").cast("double") / F.col("min_price").cast("double"))
    )


def last_price_comparison(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per material, how often quotes exceed the last purchase price and the mean quoted/last ratio."""
    rows = _real_priced_quotes(quotes, rules).where(F.col("last_purchase_price") > 0)
    return rows.groupBy("material_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("unit_price") > F.col("last_purchase_price"), True)).alias("above_last"),
        F.avg(F.col("unit_price").cast("double") / F.col("last_purchase_price").cast("double")).alias("mean_ratio"),
    )


def buyer_workload(quotes: DataFrame, employees: DataFrame) -> DataFrame:
    """Per map creator and month: maps, rounds and quote lines handled."""
    # Lines are counted per round first: two distinct counts copy every row that they read.
    per_round = quotes.groupBy("created_by", month_start("map_date").alias("month"), "map_id", "round_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    per_buyer = per_round.groupBy("created_by", "month").agg(
        F.countDistinct("map_id").alias("maps"),
        F.countDistinct("round_id").alias("rounds"),
        F.sum("lines").alias("lines"),
    )
    names = employees.select(F.col("user_id").alias("created_by"), "employee_name")
    return per_buyer.join(names, "created_by", "left").select(
        "created_by", "month", "employee_name", "maps", "rounds", "lines"
    )


def map_number_list_split(requests: DataFrame) -> DataFrame:
    """One row per map number listed in a purchase request's comma-separated list.

    ``position`` is the 1-based place in the original list; empty or
    non-integer pieces are skipped but keep their place.
    """
    pieces = requests.where(F.col("map_number_list").isNotNull()).select(
        "request_id", F.posexplode(F.split(F.col("map_number_list"), ",")).alias("pos", "raw")
    )
    piece = F.trim(F.col("raw"))
    number = F.expr("try_cast(trim(raw) AS INT)")
    return pieces.where(piece.rlike(r"^[+-]?[0-9]+$") & number.isNotNull()).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("position"), number.alias("map_number")
    )


def approx_suppliers_per_month(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registered suppliers bidding per month (HyperLogLog++, relative error ``rsd``)."""
    rows = quotes.where(
        F.col("map_date").isNotNull() & F.col("supplier_code").isNotNull() & (F.col("supplier_code") != "")
    )
    return rows.groupBy(month_start("map_date").alias("month")).agg(
        F.approx_count_distinct("supplier_code", rsd).cast("double").alias("suppliers")
    )


def approx_price_quantiles(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of real quoted unit prices per material.

    A mergeable quantile sketch per material: the rank error is at most
    ``1/accuracy`` of the material's count. The sketch holds prices as doubles;
    a second pass returns the exact price behind each estimate.
    """
    rows = quotes.where(
        (F.col("unit_price") > 0) & is_real_supplier("supplier_name", rules.placeholder_prefixes, rules.ignore_case)
    )
    per_material = rows.groupBy("material_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.percentile_approx("unit_price", [0.5, 0.9], accuracy).alias("q"),
    )
    price = F.col("unit_price")
    exact = lambda i: F.min(F.when(price.cast("double") == F.col("q")[i].cast("double"), price))
    return (
        rows.select("material_id", "unit_price")
        .join(per_material, "material_id")
        .groupBy("material_id")
        .agg(F.max("quotes").alias("quotes"), exact(0).alias("p50"), exact(1).alias("p90"))
    )


