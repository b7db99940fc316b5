"""Ordering of the bid report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_bids(bids: DataFrame) -> DataFrame:
    """Global ascending order by map number, then round id, nulls first.

    A range-partitioned sort: each task sorts its own key range, so the
    written part files are in global order.
    """
    return bids.orderBy(F.col("map_number").asc_nulls_first(), F.col("round_id").asc_nulls_first())


def preview_top(bids: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` bids of the sorted report, ties broken by name, code and total.

    Planned as a top-k (each task keeps its best n), not a full sort.
    """
    order = [
        F.col(c).asc_nulls_first()
        for c in ("map_number", "round_id", "supplier_name", "supplier_code", "total")
    ]
    return bids.orderBy(*order).limit(n)
