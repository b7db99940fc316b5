"""Stacking of separately computed reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def stack_reports(*reports: DataFrame) -> DataFrame:
    """Concatenate reports by column name, keeping duplicates; missing columns are null."""
    if not reports:
        raise ValueError("at least one report is needed")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
