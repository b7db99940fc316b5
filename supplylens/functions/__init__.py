"""Column expressions shared by the operators; all run inside Spark's codegen."""

from supplylens.functions.columns import (
    after,
    days_between,
    hours_between,
    is_real_supplier,
    month_start,
    not_excluded_user,
    seconds_between,
)
from supplylens.functions.money import money_diff, money_sum, quantity_sum, saving_ratio
from supplylens.functions.text import normalise_name

__all__ = [
    "after",
    "days_between",
    "hours_between",
    "is_real_supplier",
    "money_diff",
    "money_sum",
    "month_start",
    "normalise_name",
    "not_excluded_user",
    "quantity_sum",
    "saving_ratio",
    "seconds_between",
]
