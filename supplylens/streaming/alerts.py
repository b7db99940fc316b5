"""Alerts for orders whose promised delivery date passes with lines not billed in time.

Orders and order lines are read as one stream of rows. The clock stands at the
latest change or invoice date seen. Every micro-batch

1. appends its rows to a ledger (a committed, append-only table), in parts by order,
2. works out anew how the orders it touched stand, from the parts that hold them, and
3. raises an alert for each order that is late by now and has none yet: of those
   touched, and of those whose date the clock passed since the batch before.

A line is late when it has no invoice, or one after the promised date. The
current alerts are the orders that are late by the latest standing, so the order
in which rows arrive doesn't matter. Batches already committed are skipped: a
restart resumes from the checkpoint and raises nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens.session import stored
from supplylens.sources.ledger import SNAPSHOT, Ledger

PARTS = 32

_LONG, _TEXT, _TIME = T.LongType(), T.StringType(), T.TimestampNTZType()


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


#: What is read of the source's orders, under its own column names, and of the order lines.
ORDERS = _schema(id=_LONG, CodFor=_TEXT, datapreventrega=_TIME, dataevolucao=_TIME)
LINES = _schema(order_item_id=_LONG, order_id=_LONG, invoice_date=_TIME)

ROWS = _schema(
    order_id=_LONG, order_item_id=_LONG, supplier_code=_TEXT, due_at=_TIME, changed_at=_TIME, invoice_date=_TIME,
    part=T.IntegerType(),
)
STANDING = _schema(
    order_id=_LONG, supplier_code=_TEXT, due_at=_TIME, lines=_LONG, late_lines=_LONG, billed_at=_TIME, batch=_LONG
)
RAISED = _schema(order_id=_LONG, due_at=_TIME, late_lines=_LONG, raised_at=_TIME)
CLOCK = _schema(clock=_TIME)

LATE_DELIVERY_ALERTS_SQL = """
WITH t AS (
  SELECT MAX(seen) AS clock
  FROM (SELECT MAX(dataevolucao) AS seen FROM source_orders UNION ALL SELECT MAX(invoice_date) FROM order_items))
SELECT id AS order_id, CodFor AS supplier_code, datapreventrega AS due_at, COUNT(*) AS lines,
       COUNT(*) FILTER (invoice_date IS NULL OR invoice_date > datapreventrega) AS late_lines,
       CASE WHEN COUNT(*) = COUNT(invoice_date) THEN MAX(invoice_date) END AS billed_at
FROM source_orders o JOIN order_items i ON o.id = i.order_id CROSS JOIN t
WHERE datapreventrega < clock GROUP BY id, CodFor, datapreventrega
HAVING COUNT(*) FILTER (invoice_date IS NULL OR invoice_date > datapreventrega) > 0
"""


def event_rows(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and order lines as rows of one kind; an order's own row has no ``order_item_id``."""
    own = orders.select(
        F.col("id").alias("order_id"), F.col("CodFor").alias("supplier_code"),
        F.col("datapreventrega").alias("due_at"), F.col("dataevolucao").alias("changed_at"),
    )
    theirs = lines.where(F.col("order_item_id").isNotNull()).select("order_id", "order_item_id", "invoice_date")
    part = F.pmod(F.hash("order_id"), F.lit(PARTS))
    return own.unionByName(theirs, allowMissingColumns=True).withColumn("part", part).select(*ROWS.fieldNames())


def standing(rows: DataFrame) -> DataFrame:
    """How each order with lines stands: its lines, those late, and when all were billed.

    Of several rows of an order the last changed counts; of several of a line
    the latest invoice.
    """
    header = F.struct("supplier_code", "due_at")
    no_time = F.lit("0001-01-01").cast("timestamp_ntz")
    orders = (
        rows.where(F.col("order_item_id").isNull())
        .groupBy("order_id")
        .agg(F.max_by(header, F.struct(F.coalesce("changed_at", no_time), header)).alias("own"))
    )
    lines = rows.where(F.col("order_item_id").isNotNull()).groupBy("order_id", "order_item_id").agg(
        F.max("invoice_date").alias("invoice_date")
    )
    late = F.col("invoice_date").isNull() | (F.col("invoice_date") > F.col("due_at"))
    return (
        lines.join(orders.select("order_id", "own.*"), "order_id")
        .groupBy("order_id", "supplier_code", "due_at")
        .agg(
            F.count("*").alias("lines"), F.count_if(late & F.col("due_at").isNotNull()).alias("late_lines"),
            F.when(F.count("*") == F.count("invoice_date"), F.max("invoice_date")).alias("billed_at"),
        )
    )


@dataclass(frozen=True)
class DeliveryAlerts:
    """The alerts and their state under ``root``."""

    root: str
    compact_every: int = 50

    @property
    def rows(self) -> Ledger:
        return Ledger(f"{self.root}/rows", ROWS, parted_by="part")

    @property
    def orders(self) -> Ledger:
        return Ledger(f"{self.root}/orders", STANDING)

    @property
    def raised(self) -> Ledger:
        """Every alert raised so far, each once, with the clock at that time."""
        return Ledger(f"{self.root}/raised", RAISED)

    @property
    def clocks(self) -> Ledger:
        return Ledger(f"{self.root}/clocks", CLOCK)

    def clock(self, spark: SparkSession, before: int | None = None):
        """The latest time seen, or seen before a batch; ``None`` before the first."""
        clocks = self.clocks.read(spark)
        if before is not None:
            clocks = clocks.where(F.col("key").cast("long") < before)
        return clocks.agg(F.max("clock")).first()[0]

    def _latest(self, spark: SparkSession) -> DataFrame:
        names = [n for n in STANDING.fieldNames() if n not in ("order_id", "batch")]
        last = self.orders.live(spark).groupBy("order_id").agg(F.max_by(F.struct(*names), "batch").alias("last"))
        return last.select("order_id", "last.*")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The orders that are late by now, as they stand."""
        now = F.lit(self.clock(spark)).cast("timestamp_ntz")
        return self._latest(spark).where((F.col("late_lines") > 0) & (F.col("due_at") < now))

    def _process(self, rows: DataFrame, batch: int) -> None:
        spark, key = rows.sparkSession, str(batch)
        if not self.rows.is_committed(spark, key):
            self.rows.append(rows, key, checked=True)
        new = self.rows.read(spark, keys=F.col("key") == key)
        if not self.clocks.is_committed(spark, key):
            seen = new.agg(F.greatest(F.max("changed_at"), F.max("invoice_date")).alias("clock"))
            self.clocks.append(seen, key, checked=True)
        touched = stored(new.select("order_id", "part").distinct(), "touched")
        if not self.orders.is_committed(spark, key):
            parts = [r["part"] for r in touched.select("part").distinct().collect()]  # at most PARTS
            held = self.rows.live(spark).where(F.col("part").isin(parts)).join(touched.drop("part"), "order_id", "left_semi")
            self.orders.append(standing(held).withColumn("batch", F.lit(batch).cast("long")), key, checked=True)
        if not self.raised.is_committed(spark, key):
            passed = F.lit(self.clock(spark, batch)).cast("timestamp_ntz")
            late = self.alerts(spark).join(touched.select("order_id", F.lit(True).alias("new")), "order_id", "left")
            late = late.where(F.col("new") | passed.isNull() | (F.col("due_at") >= passed))
            fresh = late.join(self.raised.read(spark).select("order_id"), "order_id", "left_anti")
            now = F.lit(self.clock(spark)).cast("timestamp_ntz")
            self.raised.append(fresh.withColumn("raised_at", now), key, checked=True)
        if self.compact_every and batch and batch % self.compact_every == 0:
            stamp = F.lit(batch).cast("long")
            self.orders.append(self._latest(spark).withColumn("batch", stamp), f"{SNAPSHOT}{batch}")

    def start(self, orders: DataFrame, lines: DataFrame, **trigger):
        """Start raising alerts from streams of orders and lines; ``trigger`` as for a stream writer."""
        return (
            event_rows(orders, lines)
            .writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(lambda df, batch: self._process(df, int(batch)))
            .trigger(**trigger)
            .start()
        )
