"""SQL text over intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run ``sql`` over it.

    The SQL is planned by Catalyst together with ``df``'s own plan, so it is
    optimised as one query (filters and pruning reach the scan).
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
