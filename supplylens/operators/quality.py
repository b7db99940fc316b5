"""Validation of quote lines: flag duplicates and bad values, split clean from flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import is_real_supplier
from supplylens.rules import DEFAULT_RULES, ReportingRules

# Issue codes, in the sorted order they are reported.
ISSUE_CODES = (
    "duplicate",
    "empty_supplier_code",
    "negative_total",
    "no_map_date",
    "no_map_number",
    "no_supplier_code",
    "no_supplier_name",
    "null_total",
    "placeholder",
    "quoted_before_open",
    "zero_total",
)


def quote_line_issues(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct quote id: the line, ``copies`` and the sorted ``issues`` array.

    Copies of a quote id are identical, so grouping whole rows counts the
    copies of each id; the grouping is a hash aggregation that combines
    map-side, so a repeated id is never gathered whole.
    """
    line_cols = [c for c in quotes.columns if c != "quote_id"]
    grouped = quotes.groupBy("quote_id", *line_cols).agg(F.count(F.lit(1)).alias("copies"))
    name = F.col("supplier_name")
    placeholder = name.isNotNull() & ~is_real_supplier(
        "supplier_name", rules.placeholder_prefixes, rules.ignore_case
    )
    checks = {
        "duplicate": F.col("copies") > 1,
        "no_map_number": F.col("map_number").isNull(),
        "no_map_date": F.col("map_date").isNull(),
        "no_supplier_code": F.col("supplier_code").isNull(),
        "empty_supplier_code": F.col("supplier_code") == "",
        "no_supplier_name": name.isNull(),
        "placeholder": F.coalesce(placeholder, F.lit(False)),
        "null_total": F.col("line_total").isNull(),
        "negative_total": F.col("line_total") < 0,
        "zero_total": F.col("line_total") == 0,
        "quoted_before_open": F.col("quoted_at") < F.col("round_opened_at"),
    }
    flags = F.array(*[F.when(checks[code], F.lit(code)) for code in ISSUE_CODES])
    issues = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    return grouped.select("quote_id", *line_cols, "copies", issues.alias("issues"))
