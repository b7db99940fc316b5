"""Business rules of the purchasing reports, as parameters.

The defaults are the values the reports have always used; every operator
takes them as arguments so another company or period can override them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Documents dated on or before this instant are outside the reporting period.
# The comparison is strict, so 2023-12-31 09:00 is inside and midnight is not.
REPORTING_CUTOFF = dt.datetime(2023, 12, 31, 0, 0, 0)

# Negotiation rounds count for the saving report only when opened after this.
ROUND_CUTOFF = dt.datetime(2024, 4, 1, 0, 0, 0)

# System account whose documents never appear in reports.
EXCLUDED_USERS = (3342338,)

# Supplier-name prefixes of placeholder (fictitious) bidders on quotation maps.
PLACEHOLDER_PREFIXES = ("MC -", "SEEL")

# Code given to a bid whose supplier has no registered code.
DEFAULT_SUPPLIER_CODE = "F00000"

# Grouping keys of a supplier's bid in one negotiation round.
BID_KEYS = ("map_id", "round_opened_at", "map_number", "round_id", "supplier_code", "supplier_name")

# Keys of a negotiation round as reported.
ROUND_KEYS = ("map_id", "map_number", "round_id")


@dataclass(frozen=True)
class ReportingRules:
    """The scope and clean-up rules applied by the reports."""

    cutoff: dt.datetime = REPORTING_CUTOFF
    round_cutoff: dt.datetime = ROUND_CUTOFF
    excluded_users: tuple[int, ...] = EXCLUDED_USERS
    placeholder_prefixes: tuple[str, ...] = PLACEHOLDER_PREFIXES
    default_supplier_code: str = DEFAULT_SUPPLIER_CODE
    ignore_case: bool = False


DEFAULT_RULES = ReportingRules()
