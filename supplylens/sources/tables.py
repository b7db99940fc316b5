"""Table sources: resolve a table name to a DataFrame with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from supplylens import schemas
from supplylens.sources.jdbc import JdbcConnection, conform, jdbc_table_scan
from supplylens.sources.renamed import renamed


class TableSource(Protocol):
    """Anything that can hand out the purchasing tables by name."""

    def table(self, spark: SparkSession, name: str) -> DataFrame: ...

    def as_stored(self, spark: SparkSession, name: str, key: str) -> DataFrame:
        """Any table with all columns it has; ``key`` is its numeric row key."""


@dataclass(frozen=True)
class ParquetTables:
    """Tables stored as ``<base>/<name>.parquet`` (a file or a folder of parts)."""

    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def as_stored(self, spark: SparkSession, name: str, key: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


@dataclass(frozen=True)
class JdbcTables:
    """Tables read from a database: ``names`` maps our table names to database objects,
    and ``columns`` maps, per table, the database's column names to ours.

    Each read is split into ``num_partitions`` ranges of the table's row key,
    so the database is scanned in parallel.
    """

    conn: JdbcConnection
    names: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    columns: dict[str, dict[str, str]] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        given, key = self.columns.get(name, {}), schemas.KEYS[name]
        rows = self.as_stored(spark, name, next((theirs for theirs, ours in given.items() if ours == key), key))
        return conform(renamed(rows, given), schemas.TABLES[name])

    def as_stored(self, spark: SparkSession, name: str, key: str) -> DataFrame:
        return jdbc_table_scan(
            spark,
            self.conn,
            self.names.get(name, name),
            partition_column=key,
            num_partitions=self.num_partitions,
        )


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet folder ``base``."""
    return ParquetTables(base).table(spark, name)
