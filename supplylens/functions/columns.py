"""Predicates and date arithmetic as Spark column expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def after(column: str | Column, instant: dt.datetime) -> Column:
    """``column > instant``, strictly; a null never passes.

    The literal is a zone-less timestamp, so the comparison is pushed into
    the Parquet scan as a typed filter.
    """
    return _col(column) > F.lit(instant).cast("timestamp_ntz")


def not_excluded_user(column: str | Column, user_ids: Iterable[int]) -> Column:
    """True for a known creator outside ``user_ids``; a null creator fails."""
    c = _col(column)
    return c.isNotNull() & ~c.isin(*[int(u) for u in user_ids])


def is_real_supplier(column: str | Column, prefixes: Iterable[str], ignore_case: bool = False) -> Column:
    """True when the supplier name is present and starts with none of ``prefixes``.

    The test is on the raw value, case-sensitive by default: ``' SEEL1'``
    and ``'seel1'`` count as real, ``'SEELTEC'`` does not.
    """
    c = _col(column)
    test = F.upper(c) if ignore_case else c
    cond = c.isNotNull()
    for prefix in prefixes:
        cond = cond & ~test.startswith(prefix.upper() if ignore_case else prefix)
    return cond


def month_start(column: str | Column) -> Column:
    """First day of the month of a timestamp, as a date; null stays null."""
    return F.trunc(F.to_date(_col(column)), "month")


def _micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, as a double; null if either is null."""
    return _micros_between(start, end) / F.lit(1_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours, as a double (one division of the microseconds)."""
    return _micros_between(start, end) / F.lit(3_600_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days, as a double (one division of the microseconds)."""
    return _micros_between(start, end) / F.lit(86_400_000_000.0)
