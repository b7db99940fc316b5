"""Purchasing saving: what was ordered against the cheapest real bid.

Two definitions are kept side by side.

* Round level (``saving_report``): for each eligible round, its lowest real
  bid beside the gross value of its map's latest order date.
* Map level (``saving_by_map``): the total of all of a map's orders minus the
  cheapest opening-round supplier total, and that difference as a fraction
  of it. Negative means money saved.

Both sides are aggregated to one row per key before joining, so orders are
never multiplied by bids and the plan has a fixed number of scans and jobs
however many maps there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens.functions.columns import is_real_supplier, month_start
from supplylens.functions.money import money_diff, money_product, money_sum, quantity_sum, saving_ratio
from supplylens.operators.aggregates import (
    complete_opening_totals,
    first_round_baseline,
    order_gross_by_map_date,
    order_total_by_map,
)
from supplylens.operators.joins import bid_order_join
from supplylens.operators.setops import stack_reports
from supplylens.operators.windows import latest_order_group, report_row_index
from supplylens.plans.bids import REAL_BIDS_SQL, lowest_eligible_bids
from supplylens.rules import DEFAULT_RULES, ReportingRules
from supplylens.schemas import MONEY

REPORT_COLUMNS = ("map_id", "map_number", "round_id", "order_date", "total_oc", "lowest_bid")

# Column headers of the exported round-level report, in order.
EXPORT_HEADERS = ("mapa", "data", "total_oc", "valor_min")

# The exported report as read back: the unnamed leading column is the row index.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("mapa", T.IntegerType()),
        T.StructField("data", T.TimestampNTZType()),
        T.StructField("total_oc", MONEY),
        T.StructField("valor_min", MONEY),
    ]
)

_LOWEST_SQL = f"""
SELECT map_id, map_number, round_id, MIN(total) AS lowest_bid
FROM ({REAL_BIDS_SQL}) b
WHERE map_number IS NOT NULL AND round_opened_at > TIMESTAMP '2024-04-01 00:00:00'
GROUP BY map_id, map_number, round_id
"""

ORDER_GROSS_BY_MAP_DATE_SQL = """
SELECT map_number, order_date, CAST(SUM(gross_total) AS DECIMAL(38,9)) AS total_oc
FROM purchase_orders WHERE map_number IS NOT NULL
GROUP BY map_number, order_date
"""

LATEST_ORDER_GROUP_SQL = f"""
SELECT map_number, order_date, total_oc FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY map_number ORDER BY order_date DESC NULLS LAST) AS rn
  FROM ({ORDER_GROSS_BY_MAP_DATE_SQL}) g) x
WHERE rn = 1
"""

BID_ORDER_JOIN_SQL = f"""
SELECT l.map_id, l.map_number, l.round_id, g.order_date, g.total_oc, l.lowest_bid
FROM ({_LOWEST_SQL}) l JOIN ({ORDER_GROSS_BY_MAP_DATE_SQL}) g ON l.map_number = g.map_number
"""

SAVING_REPORT_SQL = f"""
SELECT l.map_id, l.map_number, l.round_id, g.order_date, g.total_oc, l.lowest_bid
FROM ({_LOWEST_SQL}) l JOIN ({LATEST_ORDER_GROUP_SQL}) g ON l.map_number = g.map_number
"""

REPORT_ROW_INDEX_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY map_number DESC, round_id DESC, map_id DESC) - 1 AS BIGINT) AS row_index,
       map_id, map_number, round_id, order_date, total_oc, lowest_bid
FROM ({SAVING_REPORT_SQL}) r
"""

SAVING_REPORT_EXPORT_SQL = f"""
SELECT row_index, map_number AS mapa, order_date AS data, total_oc, lowest_bid AS valor_min
FROM ({REPORT_ROW_INDEX_SQL}) r
"""

_OPENING_TOTALS_SQL = """
SELECT map_number, round_id, supplier_name, SUM(line_total) AS total
FROM quote_lines
WHERE round_seq = 1 AND map_number IS NOT NULL AND supplier_name IS NOT NULL
  AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'
GROUP BY map_number, round_id, supplier_name
HAVING SUM(line_total) > 0
"""

FIRST_ROUND_BASELINE_SQL = f"""
SELECT map_number, CAST(MIN(total) AS DECIMAL(38,9)) AS baseline
FROM ({_OPENING_TOTALS_SQL}) t GROUP BY map_number
"""

ORDER_TOTAL_BY_MAP_SQL = """
SELECT map_number, CAST(SUM(order_total) AS DECIMAL(38,9)) AS order_total, COUNT(*) AS orders
FROM purchase_orders WHERE map_number IS NOT NULL GROUP BY map_number
"""


def _saving_sql(baseline_sql: str) -> str:
    return f"""
SELECT b.map_number, b.baseline, o.order_total,
       CAST(o.order_total - b.baseline AS DECIMAL(38,9)) AS saving,
       CASE WHEN b.baseline <> 0 THEN CAST(o.order_total - b.baseline AS DOUBLE) / CAST(b.baseline AS DOUBLE) END AS saving_ratio
FROM ({baseline_sql}) b JOIN ({ORDER_TOTAL_BY_MAP_SQL}) o ON b.map_number = o.map_number
"""


SAVING_BY_MAP_SQL = _saving_sql(FIRST_ROUND_BASELINE_SQL)

SAVING_COMPLETE_BIDS_SQL = _saving_sql(
    """
SELECT t.map_number, CAST(MIN(t.total) AS DECIMAL(38,9)) AS baseline
FROM (
  SELECT map_number, round_id, supplier_name, SUM(line_total) AS total,
         COUNT(DISTINCT CASE WHEN line_total > 0 THEN map_item_id END) AS priced
  FROM quote_lines
  WHERE round_seq = 1 AND map_number IS NOT NULL AND supplier_name IS NOT NULL
    AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'
  GROUP BY map_number, round_id, supplier_name
  HAVING SUM(line_total) > 0) t
JOIN (SELECT round_id, COUNT(DISTINCT map_item_id) AS items FROM quote_lines GROUP BY round_id) r
  ON t.round_id = r.round_id AND t.priced = r.items
GROUP BY t.map_number
"""
)

SAVING_AMOUNT_SQL = f"SELECT map_number, saving AS saving_amount FROM ({SAVING_BY_MAP_SQL}) s"

SAVING_RATIO_SQL = f"SELECT map_number, saving_ratio FROM ({SAVING_BY_MAP_SQL}) s"

MONTHLY_SAVING_SUMMARY_SQL = f"""
WITH s AS ({SAVING_BY_MAP_SQL}),
m AS (SELECT map_number, CAST(date_trunc('month', MIN(map_date)) AS DATE) AS month
      FROM quote_lines WHERE map_number IS NOT NULL GROUP BY map_number)
SELECT m.month, COUNT(*) AS maps,
       CAST(SUM(s.baseline) AS DECIMAL(38,9)) AS baseline,
       CAST(SUM(s.order_total) AS DECIMAL(38,9)) AS order_total,
       CAST(SUM(s.saving) AS DECIMAL(38,9)) AS saving,
       CASE WHEN SUM(s.baseline) <> 0 THEN CAST(SUM(s.saving) AS DOUBLE) / CAST(SUM(s.baseline) AS DOUBLE) END AS saving_ratio
FROM s LEFT JOIN m ON s.map_number = m.map_number
GROUP BY m.month
"""

STACK_REPORTS_SQL = f"""
SELECT map_id, map_number, round_id, order_date, total_oc, lowest_bid,
       CAST(NULL AS DECIMAL(38,9)) AS baseline, CAST(NULL AS DECIMAL(38,9)) AS order_total,
       CAST(NULL AS DECIMAL(38,9)) AS saving, CAST(NULL AS DOUBLE) AS saving_ratio
FROM ({SAVING_REPORT_SQL}) r
UNION ALL
SELECT NULL, map_number, NULL, NULL, NULL, NULL, baseline, order_total, saving, saving_ratio
FROM ({SAVING_BY_MAP_SQL}) s
"""


def bid_order_pairs(quotes: DataFrame, orders: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Each eligible round's lowest bid paired with every order-date group of its map."""
    return bid_order_join(lowest_eligible_bids(quotes, rules), order_gross_by_map_date(orders))


def saving_report(quotes: DataFrame, orders: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Round-level saving: lowest real bid beside the gross total of the map's latest order date.

    Orders are not filtered by date, user or status. Rounds of maps without
    orders are absent; the order total repeats for each round of a map.
    """
    latest = latest_order_group(order_gross_by_map_date(orders))
    return bid_order_join(lowest_eligible_bids(quotes, rules), latest).select(*REPORT_COLUMNS)


def report_order() -> list:
    """Descending map number, then round, then map id: the report's numbering order."""
    return [F.col("map_number").desc(), F.col("round_id").desc(), F.col("map_id").desc()]


def report_order_columns() -> list:
    """:func:`report_order` for the file form, whose map number is named ``mapa``."""
    return [F.col("mapa").desc(), F.col("round_id").desc(), F.col("map_id").desc()]


def saving_report_file_rows(report: DataFrame) -> DataFrame:
    """The round-level report under its file headers, keeping the ids the order needs."""
    return report.select(
        F.col("map_number").alias("mapa"),
        F.col("order_date").alias("data"),
        "total_oc",
        F.col("lowest_bid").alias("valor_min"),
        "map_id",
        "round_id",
    )


def indexed_saving_report(quotes: DataFrame, orders: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """The round-level report with ``row_index`` 0..n-1 in report order."""
    return report_row_index(saving_report(quotes, orders, rules), report_order())


def saving_report_export_rows(indexed: DataFrame) -> DataFrame:
    """Export form of the numbered report: Portuguese headers, map and round ids dropped."""
    return indexed.select(
        "row_index",
        F.col("map_number").alias("mapa"),
        F.col("order_date").alias("data"),
        "total_oc",
        F.col("lowest_bid").alias("valor_min"),
    )


def _saving(baselines: DataFrame, orders: DataFrame) -> DataFrame:
    totals = order_total_by_map(orders).select("map_number", "order_total")
    saving = money_diff("order_total", "baseline")
    return baselines.join(totals, "map_number").select(
        "map_number",
        "baseline",
        "order_total",
        saving.alias("saving"),
        saving_ratio(saving, "baseline").alias("saving_ratio"),
    )


def saving_by_map(quotes: DataFrame, orders: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Map-level saving: all orders of the map against its cheapest opening supplier total."""
    return _saving(first_round_baseline(quotes, rules), orders)


def saving_complete_bids(quotes: DataFrame, orders: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """As :func:`saving_by_map`, with the baseline taken from complete opening bids only."""
    baselines = complete_opening_totals(quotes, rules).groupBy("map_number").agg(F.min("total").alias("baseline"))
    return _saving(baselines, orders)


def monthly_saving_summary(quotes: DataFrame, orders: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Map-level saving rolled up by the month the map was first dated."""
    months = (
        quotes.where(F.col("map_number").isNotNull())
        .groupBy("map_number")
        .agg(month_start(F.min("map_date")).alias("month"))
    )
    per_map = saving_by_map(quotes, orders, rules).join(months, "map_number", "left")
    rolled = per_map.groupBy("month").agg(
        F.count(F.lit(1)).alias("maps"),
        money_sum("baseline").alias("baseline"),
        money_sum("order_total").alias("order_total"),
        money_sum("saving").alias("saving"),
    )
    return rolled.withColumn("saving_ratio", saving_ratio("saving", "baseline"))


def stacked_saving_reports(quotes: DataFrame, orders: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """The round-level and map-level reports stacked by column name."""
    return stack_reports(saving_report(quotes, orders, rules), saving_by_map(quotes, orders, rules))


ITEM_PRICE_SAVING_SQL = """
WITH q AS (
  SELECT map_item_id, MIN(material_id) AS material_id,
         MIN(CASE WHEN round_seq = 1 THEN unit_price END) AS opening_price,
         MIN(unit_price) AS lowest_price
  FROM quote_lines
  WHERE unit_price > 0 AND supplier_name IS NOT NULL
    AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'
  GROUP BY map_item_id),
o AS (
  SELECT map_item_id, CAST(SUM(purchased_qty) AS DECIMAL(38,4)) AS ordered_qty,
         CAST(SUM(gross_value) AS DECIMAL(38,9)) AS ordered_value
  FROM order_items WHERE map_item_id IS NOT NULL AND purchased_qty > 0
  GROUP BY map_item_id)
SELECT q.map_item_id, q.material_id, q.opening_price, q.lowest_price, o.ordered_qty, o.ordered_value,
       CAST(o.ordered_value AS DOUBLE) / CAST(o.ordered_qty AS DOUBLE) AS ordered_unit_price,
       CAST(o.ordered_value - CAST(q.opening_price * o.ordered_qty AS DECIMAL(38,9)) AS DECIMAL(38,9)) AS saving_vs_opening
FROM q JOIN o ON q.map_item_id = o.map_item_id
"""


def item_price_saving(quotes: DataFrame, order_items: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per map item bought: the cheapest real opening and overall unit prices quoted,
    the quantity and value ordered, and the ordered value minus what the
    ordered quantity would cost at the cheapest opening price (negative means
    the negotiation saved money on that item)."""
    quoted = (
        quotes.where(
            (F.col("unit_price") > 0)
            & is_real_supplier("supplier_name", rules.placeholder_prefixes, rules.ignore_case)
        )
        .groupBy("map_item_id")
        .agg(
            F.min("material_id").alias("material_id"),
            F.min(F.when(F.col("round_seq") == 1, F.col("unit_price"))).alias("opening_price"),
            F.min("unit_price").alias("lowest_price"),
        )
    )
    ordered = (
        order_items.where(F.col("map_item_id").isNotNull() & (F.col("purchased_qty") > 0))
        .groupBy("map_item_id")
        .agg(quantity_sum("purchased_qty").alias("ordered_qty"), money_sum("gross_value").alias("ordered_value"))
    )
    at_opening = money_product("opening_price", "ordered_qty")
    return quoted.join(ordered, "map_item_id").select(
        "map_item_id",
        "material_id",
        "opening_price",
        "lowest_price",
        "ordered_qty",
        "ordered_value",
        (F.col("ordered_value").cast("double") / F.col("ordered_qty").cast("double")).alias("ordered_unit_price"),
        money_diff("ordered_value", at_opening).alias("saving_vs_opening"),
    )

SAVING_FROM_SOURCE_SQL = """
WITH b AS (
  SELECT Id AS map_id, NumeroMC AS map_number, NegociacaoId AS round_id, SUM(TotalItem) AS total
  FROM source_quotes
  WHERE DataMC > TIMESTAMP '2023-12-31 00:00:00' AND DataAberturaNegociacao > TIMESTAMP '2024-04-01 00:00:00'
    AND NumeroMC IS NOT NULL AND NomeFornecedor IS NOT NULL
    AND NomeFornecedor NOT LIKE 'MC -%' AND NomeFornecedor NOT LIKE 'SEEL%'
  GROUP BY Id, DataAberturaNegociacao, NumeroMC, NegociacaoId, CodigoFornecedor, NomeFornecedor
  HAVING SUM(TotalItem) > 0),
o AS (
  SELECT NumMpa, data, SUM(vlrtotbruto) AS total_oc FROM source_orders GROUP BY NumMpa, data
  QUALIFY ROW_NUMBER() OVER (PARTITION BY NumMpa ORDER BY data DESC NULLS LAST) = 1)
SELECT map_id, map_number, round_id, data AS order_date, ANY_VALUE(total_oc) AS total_oc, MIN(total) AS lowest_bid
FROM b JOIN o ON b.map_number = o.NumMpa GROUP BY map_id, map_number, round_id, data
"""
