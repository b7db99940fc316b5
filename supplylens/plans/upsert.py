"""Merging quote-line deliveries into one table keyed by quote id.

Each merge appends, as one committed batch, the quote ids of the delivery
that the table does not hold yet (one copy each); the batch id goes into the
table's commit log with the smallest and largest quote id it added. A merge
reads only the committed batches whose id range overlaps the delivery's, so
a delivery of new, higher ids does not scan the table at all. Because the new rows are an anti join against the
committed table, merging a batch twice adds nothing, a batch already in the
log is skipped without reading it, and a merge that stopped before its
commit leaves nothing visible, so rerunning it neither loses nor duplicates
a line. Merges into one table run one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.session import stored
from supplylens.sources.ledger import Ledger


def quote_line_table(target: str) -> Ledger:
    """The merged quote-line table stored at ``target``."""
    return Ledger(target, schemas.QUOTE_LINES, range_column="quote_id")


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``rows``, a table in which few rows share their ``key``.

    Whole rows are compared only where a key comes more than once; all others
    pass as they are read, so no task holds the wide rows of its part.
    """
    repeated = stored(rows.groupBy(key).count().where("count > 1").select(key), "repeated_keys")
    same_key = rows[key].eqNullSafe(repeated[key])
    return rows.join(repeated, same_key, "left_anti").unionByName(rows.join(repeated, same_key, "left_semi").distinct())


def merge_quote_lines(spark: SparkSession, batch: DataFrame, target: str, batch_id: str) -> int:
    """Merge ``batch`` into the table at ``target``; returns the rows added.

    Rows of a batch that share a quote id are copies of each other. The batch is
    read more than once, so its source must stand still during the merge.
    """
    table = quote_line_table(target)
    if table.is_committed(spark, batch_id):
        return 0
    incoming = without_copies(batch.select(*schemas.QUOTE_LINES.fieldNames()), "quote_id")
    bounds = batch.agg(F.min("quote_id").alias("lo"), F.max("quote_id").alias("hi")).first()
    if bounds["lo"] is None:
        return table.append(incoming, batch_id, checked=True)
    present = table.read(spark, within=(bounds["lo"], bounds["hi"])).select("quote_id")
    new_rows = incoming.join(present, "quote_id", "left_anti")
    return table.append(new_rows, batch_id, checked=True)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged quote lines, one row per quote id, in table column order."""
    return quote_line_table(target).read(spark).select(*schemas.QUOTE_LINES.fieldNames())


def merged_batches(spark: SparkSession, target: str) -> DataFrame:
    """Which batches were merged, how many rows each added, and when."""
    return quote_line_table(target).log(spark).withColumnRenamed("key", "batch_id")


# Equivalent SQL: one row per quote id (copies of a quote id are identical).
QUOTE_LINES_UPSERT_SQL = "SELECT DISTINCT * FROM quote_lines"
