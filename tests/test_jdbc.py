"""JDBC reads: options of a parallel range scan and conformance to the declared schema.

No database is started; a stand-in reader serves the table from Parquet and
records the options Spark's JDBC source would receive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.sources.jdbc import JdbcConnection, jdbc_query_scan, jdbc_table_scan
from supplylens.sources.tables import JdbcTables


class _Reader:
    def __init__(self, spark, table_path, record):
        self.spark, self.table_path, self.record = spark, table_path, record
        self.opts = {}

    def option(self, key, value):
        self.opts[key] = value
        return self

    def load(self):
        self.record.append(dict(self.opts))
        table = self.spark.read.parquet(self.table_path)
        if "query" in self.opts and "MIN(" in self.opts["query"]:
            return table.agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi"))
        # The database would return its own types; loosen them to check the casts.
        return table.select(*[F.col(c).cast("string") if c == "order_number" else F.col(c) for c in table.columns])


@dataclass(frozen=True)
class _StandIn(JdbcConnection):
    table_path: str = ""
    record: list = field(default_factory=list)

    def reader(self, spark):
        return _Reader(spark, self.table_path, self.record)


def _conn(small_dir):
    # Made-up connection settings for the stand-in; nothing is contacted.
    return _StandIn(url="jdbc:example://db/purchasing", user="reader", password="not-a-secret",
                    table_path=f"{small_dir}/purchase_orders.parquet")


def test_parallel_range_scan(spark, small_dir):
    conn = _conn(small_dir)
    df = jdbc_table_scan(spark, conn, "dbo.orders", schema=schemas.PURCHASE_ORDERS,
                         partition_column="order_id", num_partitions=6)
    bounds, scan = conn.record
    assert "MIN(order_id)" in bounds["query"] and "dbo.orders" in bounds["query"]
    assert scan["dbtable"] == "dbo.orders" and scan["partitionColumn"] == "order_id"
    assert scan["numPartitions"] == "6"
    lo, hi = spark.read.parquet(conn.table_path).agg(F.min("order_id"), F.max("order_id")).first()
    assert (int(scan["lowerBound"]), int(scan["upperBound"])) == (lo, hi + 1)
    assert df.schema == schemas.PURCHASE_ORDERS
    assert sorted(df.collect()) == sorted(spark.read.schema(schemas.PURCHASE_ORDERS).parquet(conn.table_path).collect())


def test_query_scan_wraps_for_partitioning(spark, small_dir):
    conn = _conn(small_dir)
    jdbc_query_scan(spark, conn, "SELECT * FROM orders", partition_column="order_id", num_partitions=4)
    scan = conn.record[-1]
    assert scan["dbtable"].startswith("(SELECT * FROM orders)")
    conn2 = _conn(small_dir)
    jdbc_query_scan(spark, conn2, "SELECT * FROM orders")
    assert conn2.record[-1]["query"] == "SELECT * FROM orders"


def test_table_source_uses_row_keys(spark, small_dir):
    conn = _conn(small_dir)
    df = JdbcTables(conn, {"purchase_orders": "dbo.orders"}, num_partitions=3).table(spark, "purchase_orders")
    assert conn.record[-1]["partitionColumn"] == "order_id"
    assert df.columns == schemas.PURCHASE_ORDERS.fieldNames()


def test_database_columns_are_mapped_to_ours(spark, small_dir):
    class Renaming(_StandIn):
        def reader(self, spark):
            reader = super().reader(spark)
            load = reader.load
            reader.load = lambda: load().withColumnRenamed("order_id", "Id").withColumnRenamed("map_number", "NumeroMC")
            return reader

    conn = Renaming(url="jdbc:example://db/purchasing", table_path=f"{small_dir}/purchase_orders.parquet")
    tables = JdbcTables(conn, columns={"purchase_orders": {"id": "order_id", "NumeroMC": "map_number"}})
    got = tables.table(spark, "purchase_orders")
    assert got.schema == schemas.PURCHASE_ORDERS
    assert conn.record[-1]["partitionColumn"] == "id"
    assert got.exceptAll(spark.read.parquet(f"{small_dir}/purchase_orders.parquet")).count() == 0
