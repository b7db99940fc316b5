"""Exact decimal arithmetic for money and quantities.

Sums of ``decimal(28,9)`` are ``decimal(38,9)``. Subtracting two of those
would lose a digit of scale under Spark's precision rules, so operands are
narrowed to ``decimal(37,9)`` first, which keeps scale 9 and 28 integer digits.
Money is never summed as floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplylens.schemas import MONEY, QUANTITY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(column: str | Column) -> Column:
    """Sum of a money column as ``decimal(38,9)``; nulls ignored, null if all are."""
    return F.sum(_col(column)).cast(MONEY)


def quantity_sum(column: str | Column) -> Column:
    """Sum of a quantity column as ``decimal(38,4)``."""
    return F.sum(_col(column)).cast(QUANTITY)


def money_diff(a: str | Column, b: str | Column) -> Column:
    """``a - b`` at scale 9, as ``decimal(38,9)``; null if either side is."""
    return (_col(a).cast("decimal(37,9)") - _col(b).cast("decimal(37,9)")).cast(MONEY)


def money_product(price: str | Column, quantity: str | Column) -> Column:
    """``price * quantity`` rounded to scale 9, as ``decimal(38,9)``; null if either is.

    Spark would cut the scale of a product of two wide decimals, so the whole
    and the fractional part of the price are multiplied apart.
    """
    p, q = _col(price), _col(quantity).cast("decimal(18,4)")
    whole = F.when(p < 0, F.ceil(p)).otherwise(F.floor(p)).cast("decimal(19,0)")
    part = (p - whole).cast("decimal(10,9)")
    return ((whole * q).cast("decimal(37,9)") + (part * q).cast("decimal(37,9)")).cast(MONEY)


def quantity_diff(a: str | Column, b: str | Column) -> Column:
    """``a - b`` at scale 4, as ``decimal(38,4)``."""
    return (_col(a).cast("decimal(37,4)") - _col(b).cast("decimal(37,4)")).cast(QUANTITY)


def saving_ratio(saving: str | Column, baseline: str | Column) -> Column:
    """``saving / baseline`` as a fraction (not a percentage); null for a zero or null baseline."""
    s, b = _col(saving).cast("double"), _col(baseline).cast("double")
    return F.when(b != 0, s / b)
