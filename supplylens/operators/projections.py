"""Column selection, renaming and the supplier-code fill."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.rules import DEFAULT_SUPPLIER_CODE

# The quote-line columns the saving work reads, in report order.
SAVING_COLUMNS = (
    "map_id",
    "round_opened_at",
    "map_number",
    "round_id",
    "supplier_code",
    "supplier_name",
    "line_total",
    "map_date",
)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order; an unknown name raises an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; renaming a column the input lacks raises an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def fill_supplier_code(df: DataFrame, default: str = DEFAULT_SUPPLIER_CODE, column: str = "supplier_code") -> DataFrame:
    """Replace a null supplier code with ``default``; empty strings stay empty.

    Applied after grouping, so a null-code bid and a real ``default`` bid
    remain two rows.
    """
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(default)))


# Equivalent SQL of the projections above, over tables registered by name.
PROJECT_COLUMNS_SQL = f"SELECT {', '.join(SAVING_COLUMNS)} FROM quote_lines"

RENAME_COLUMNS_SQL = (
    "SELECT user_id, employee_code AS registration, employee_name AS name, login, department FROM employees"
)

FILL_SUPPLIER_CODE_SQL = """
SELECT map_id, round_opened_at, map_number, round_id, COALESCE(supplier_code, 'F00000') AS supplier_code,
       supplier_name, CAST(SUM(line_total) AS DECIMAL(38,9)) AS total
FROM quote_lines
GROUP BY map_id, round_opened_at, map_number, round_id, supplier_code, supplier_name
"""
