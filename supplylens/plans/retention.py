"""Suppliers that stay: monthly summaries of who bid, compared between any two months."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens.functions.columns import is_real_supplier, month_start
from supplylens.rules import DEFAULT_RULES, ReportingRules
from supplylens.session import stored
from supplylens.sources.ledger import Ledger

SUMMARY = T.StructType([T.StructField("month", T.DateType()), T.StructField("suppliers", T.BinaryType())])
#: A summary keeps up to 2**14 suppliers exactly; beyond that, estimates are off by under 1 % as a rule.
PRECISION = 14

SUPPLIER_RETENTION_SQL = """
WITH s AS (
  SELECT DISTINCT CAST(DATE_TRUNC('month', map_date) AS DATE) AS month, supplier_code
  FROM quote_lines
  WHERE map_date IS NOT NULL AND supplier_code <> '' AND supplier_name IS NOT NULL
    AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'),
m AS (SELECT month, COUNT(*) AS n FROM s GROUP BY month)
SELECT a.month AS month_a, b.month AS month_b, CAST(a.n AS DOUBLE) AS suppliers_a, CAST(b.n AS DOUBLE) AS suppliers_b,
       CAST((SELECT COUNT(*) FROM s x JOIN s y ON x.supplier_code = y.supplier_code
             WHERE x.month = a.month AND y.month = b.month) AS DOUBLE) AS shared
FROM m a JOIN m b ON a.month < b.month
"""


def _summaries(target: str) -> Ledger:
    return Ledger(target, SUMMARY)


def month_summaries(spark: SparkSession, target: str) -> DataFrame:
    """One summary per month, merged from all that was added to it."""
    return _summaries(target).read(spark).groupBy("month").agg(F.theta_union_agg("suppliers", PRECISION).alias("suppliers"))


def summarise_months(quotes: DataFrame, target: str, since=None, rules: ReportingRules = DEFAULT_RULES) -> int:
    """Add the registered suppliers of ``quotes`` to the monthly summaries at ``target``.

    Only quotes of maps dated from ``since`` on are read; by default that is the
    newest month summarised so far, which may have been incomplete. Name an
    earlier date to add quotes that came late. Summaries are sets, so quotes
    that were added before change nothing. Returns the number of months written.
    """
    spark = quotes.sparkSession
    known = stored(month_summaries(spark, target), "months")
    if since is None:
        since = known.agg(F.max("month")).first()[0]
    if since is not None:
        quotes = quotes.where(F.col("map_date") >= F.lit(since).cast("timestamp_ntz"))
    fresh = (
        quotes.where(
            F.col("map_date").isNotNull()
            & (F.col("supplier_code") != "")
            & is_real_supplier("supplier_name", rules.placeholder_prefixes, rules.ignore_case)
        )
        .groupBy(month_start("map_date").alias("month"))
        .agg(F.theta_sketch_agg("supplier_code", PRECISION).alias("suppliers"))
    )
    size = F.theta_sketch_estimate
    before = known.select("month", F.col("suppliers").alias("known"))
    grown = F.col("known").isNull() | (size(F.theta_union("known", "suppliers", PRECISION)) > size("known"))
    changed = stored(fresh.join(before, "month", "left").where(grown).select("month", "suppliers"), "months")
    return 0 if changed.isEmpty() else _summaries(target).append(changed, uuid.uuid4().hex, checked=True)


def supplier_retention(spark: SparkSession, target: str) -> DataFrame:
    """For every two months with suppliers, the estimated number in each and in both."""
    months = stored(month_summaries(spark, target), "months")
    last = months.agg(F.max("month")).first()[0]
    later = F.sequence(F.add_months("month", 1), F.lit(last), F.expr("interval 1 month"))
    first = months.where(F.col("month") < F.lit(last)).select(
        F.col("month").alias("month_a"), F.col("suppliers").alias("a"), F.explode(later).alias("month_b")
    )
    second = months.select(F.col("month").alias("month_b"), F.col("suppliers").alias("b"))
    number = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return first.join(second, "month_b").select(
        "month_a", "month_b", number("a").alias("suppliers_a"), number("b").alias("suppliers_b"),
        number(F.theta_intersection("a", "b")).alias("shared"),
    )
