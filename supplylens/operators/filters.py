"""Row filters: reporting scope, placeholder bidders, eligible rounds, drill-downs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import after, is_real_supplier, not_excluded_user
from supplylens.rules import DEFAULT_RULES, ReportingRules


def filter_after_cutoff(df: DataFrame, column: str, cutoff: dt.datetime = DEFAULT_RULES.cutoff) -> DataFrame:
    """Keep rows whose ``column`` is strictly after ``cutoff``; nulls are dropped."""
    return df.where(after(column, cutoff))


def exclude_user(df: DataFrame, column: str = "created_by", user_ids: Iterable[int] = DEFAULT_RULES.excluded_users) -> DataFrame:
    """Drop rows created by any of ``user_ids``, and rows with no creator."""
    return df.where(not_excluded_user(column, user_ids))


def reporting_scope(
    df: DataFrame,
    date_column: str,
    user_column: str | None = "created_by",
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """The standard scope of a document header: dated after the cutoff and,
    when the table records its creator, not created by an excluded user."""
    cond = after(date_column, rules.cutoff)
    if user_column is not None:
        cond = cond & not_excluded_user(user_column, rules.excluded_users)
    return df.where(cond)


def exclude_placeholder_suppliers(
    df: DataFrame, column: str = "supplier_name", rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Drop lines of placeholder bidders (name prefixes such as ``MC -`` and
    ``SEEL``) and lines without a supplier name."""
    return df.where(is_real_supplier(column, rules.placeholder_prefixes, rules.ignore_case))


def keep_positive_totals(totals: DataFrame, column: str = "total") -> DataFrame:
    """Keep summed bids above zero; zero, negative and null totals are dropped."""
    return totals.where(F.col(column) > 0)


def eligible_rounds(bids: DataFrame, opened_after: dt.datetime = DEFAULT_RULES.round_cutoff) -> DataFrame:
    """Keep bids of rounds that have a map number and opened strictly after ``opened_after``."""
    return bids.where(F.col("map_number").isNotNull() & after("round_opened_at", opened_after))


def first_round_only(quotes: DataFrame) -> DataFrame:
    """Keep the opening bids: negotiation round 1."""
    return quotes.where(F.col("round_seq") == 1)


def smallest_map_numbers(quotes: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` smallest distinct non-null map numbers, as a one-column frame of at most n rows."""
    return (
        quotes.select("map_number")
        .where(F.col("map_number").isNotNull())
        .distinct()
        .orderBy("map_number")
        .limit(n)
    )


def filter_by_keys(
    quotes: DataFrame,
    map_numbers: Sequence[int] | None = None,
    round_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Drill down to given maps (by number) and, optionally, rounds.

    Without either list the three smallest map numbers present are used;
    they are found by a distributed top-3 and applied with a broadcast semi
    join of at most three rows. Null keys never match; an empty list keeps nothing.
    """
    out = quotes
    if map_numbers is None and round_ids is None:
        keys = smallest_map_numbers(quotes, 3)
        out = out.join(F.broadcast(keys), on="map_number", how="left_semi").select(*quotes.columns)
    if map_numbers is not None:
        out = out.where(F.col("map_number").isin(*[int(m) for m in map_numbers]))
    if round_ids is not None:
        out = out.where(F.col("round_id").isin(*[int(r) for r in round_ids]))
    return out


# Equivalent SQL of the filters above, over tables registered by name.
FILTER_AFTER_CUTOFF_SQL = "SELECT * FROM quote_lines WHERE map_date > TIMESTAMP '2023-12-31 00:00:00'"

EXCLUDE_USER_SQL = "SELECT * FROM purchase_orders WHERE created_by IS NOT NULL AND created_by <> 3342338"

REPORTING_SCOPE_SQL = (
    "SELECT * FROM purchase_orders WHERE order_date > TIMESTAMP '2023-12-31 00:00:00' "
    "AND created_by IS NOT NULL AND created_by <> 3342338"
)

EXCLUDE_PLACEHOLDER_SUPPLIERS_SQL = (
    "SELECT * FROM quote_lines WHERE supplier_name IS NOT NULL "
    "AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'"
)

FIRST_ROUND_ONLY_SQL = "SELECT * FROM quote_lines WHERE round_seq = 1"

FILTER_BY_KEYS_SQL = """
SELECT * FROM quote_lines WHERE map_number IN (
  SELECT DISTINCT map_number FROM quote_lines WHERE map_number IS NOT NULL ORDER BY map_number LIMIT 3)
"""
