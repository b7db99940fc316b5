"""Relational database sources over JDBC.

Connection settings are always arguments; nothing is read from constants.
A table scan is split into parallel ranges of a numeric column so the
database is read by many tasks at once instead of one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class JdbcConnection:
    """How to reach a database: URL, credentials, driver class and extra options."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000

    def reader(self, spark: SparkSession):
        reader = spark.read.format("jdbc").option("url", self.url)
        if self.user is not None:
            reader = reader.option("user", self.user)
        if self.password is not None:
            reader = reader.option("password", self.password)
        if self.driver is not None:
            reader = reader.option("driver", self.driver)
        reader = reader.option("fetchsize", str(self.fetch_size)).option("preferTimestampNTZ", "true")
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader


def conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Select the declared columns, in order, cast to their declared types."""
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _bounds(spark: SparkSession, conn: JdbcConnection, relation: str, column: str) -> tuple[int, int] | None:
    """Smallest and largest value of ``column``; evaluated by the database, one row back."""
    row = (
        conn.reader(spark)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}")
        .load()
        .first()
    )
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def _partitioned(
    spark: SparkSession,
    conn: JdbcConnection,
    relation: str,
    partition_column: str | None,
    num_partitions: int | None,
    lower_bound: int | None,
    upper_bound: int | None,
) -> DataFrame:
    reader = conn.reader(spark).option("dbtable", relation)
    if partition_column and (num_partitions or 0) > 1:
        if lower_bound is None or upper_bound is None:
            found = _bounds(spark, conn, relation, partition_column)
            if found is None:
                return reader.load()
            lower_bound, upper_bound = found
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound + 1))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def jdbc_table_scan(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """Read a whole (schema-qualified) table or view.

    With ``partition_column`` the read is split into ``num_partitions``
    parallel ranges; every row falls in exactly one range, so nothing is
    lost or read twice. Column pruning and simple filters of later steps
    are pushed into the database query by Spark.
    """
    df = _partitioned(spark, conn, table, partition_column, num_partitions, lower_bound, upper_bound)
    return conform(df, schema)


def jdbc_query_scan(
    spark: SparkSession,
    conn: JdbcConnection,
    sql: str,
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read the result of ``sql`` evaluated by the database itself.

    Partitioned reads wrap the query as a derived table, because the JDBC
    ``query`` option cannot be combined with ``partitionColumn``.
    """
    if partition_column and (num_partitions or 0) > 1:
        relation = f"({sql}) supplylens_query"
        df = _partitioned(spark, conn, relation, partition_column, num_partitions, None, None)
    else:
        df = conn.reader(spark).option("query", sql).load()
    return conform(df, schema)


# The approver join as the database evaluates it: approval steps with the
# approver's employee code and name and the approver type description.
APPROVERS_QUERY = """
SELECT a.approval_id, a.process_id, a.approval_status, a.created_at, a.approved_at,
       e.employee_code AS registration, e.employee_name AS name, t.description AS approver_type
FROM approvals a
JOIN approver_types t ON a.approver_type_id = t.approver_type_id
JOIN employees e ON a.user_id = e.user_id
"""
