"""The round-level saving report kept current while extract runs correct and withdraw quotes.

Extract runs are read as a stream. Every micro-batch

1. gives the delivered versions the bid they belong to and appends them, spread
   over parts by round, to a ledger (a committed, append-only table), and
2. works out the lowest bid of the rounds it touched anew, from the parts that
   hold these rounds, and appends it to a second ledger.

The report is the latest entry of each round; rounds that a run does not touch
stay as they are stored, and a round without bids left is stored as empty. The
greatest ``delivery_line_id`` of a quote line is its latest version, so neither
the order nor the repetition of runs matters. Committed batches are skipped, so
a restart resumes from the checkpoint. Now and then the versions that still
stand are written as a snapshot, from which later batches start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens import schemas
from supplylens.functions.columns import after
from supplylens.functions.money import money_sum
from supplylens.operators.aggregates import order_gross_by_map_date
from supplylens.operators.joins import bid_order_join
from supplylens.operators.windows import latest_order_group
from supplylens.plans.bids import real_bid_lines
from supplylens.plans.changes import WITHDRAWN
from supplylens.plans.saving import REPORT_COLUMNS
from supplylens.rules import BID_KEYS, DEFAULT_RULES, ROUND_KEYS, ReportingRules
from supplylens.session import stored
from supplylens.sources.ledger import SNAPSHOT, Ledger

PARTS = 32

VERSIONS = T.StructType(
    [f for f in schemas.QUOTE_LINES.fields if f.name in BID_KEYS]
    + [f for f in schemas.QUOTE_DELIVERIES.fields if f.name in ("quote_id", "delivery_line_id", "change", "line_total")]
    + [T.StructField("part", T.IntegerType())]
)

LOWEST = T.StructType(
    [f for f in schemas.QUOTE_LINES.fields if f.name in ROUND_KEYS]
    + [T.StructField("lowest_bid", schemas.MONEY), T.StructField("batch", T.LongType())]
)


def latest_versions(versions: DataFrame, *more: str) -> DataFrame:
    """The version of each quote line with the greatest ``delivery_line_id``; copies count once."""
    value = F.struct("change", "line_total")
    newest = versions.groupBy("quote_id", *more).agg(
        F.max("delivery_line_id").alias("delivery_line_id"), F.max_by(value, "delivery_line_id").alias("value")
    )
    return newest.select("quote_id", *more, "delivery_line_id", "value.*")


@dataclass(frozen=True)
class SavingRefresh:
    """The stored report and its state under ``root``."""

    root: str
    rules: ReportingRules = DEFAULT_RULES
    compact_every: int = 50

    @property
    def versions(self) -> Ledger:
        return Ledger(f"{self.root}/versions", VERSIONS, parted_by="part")

    @property
    def lowest(self) -> Ledger:
        return Ledger(f"{self.root}/lowest", LOWEST)

    def lowest_bids(self, spark: SparkSession) -> DataFrame:
        """The stored lowest real bid of every eligible round that has one."""
        latest = self.lowest.live(spark).groupBy(*ROUND_KEYS).agg(F.max_by(F.struct("lowest_bid"), "batch").alias("last"))
        return latest.select(*ROUND_KEYS, "last.lowest_bid").where(F.col("lowest_bid").isNotNull())

    def report(self, orders: DataFrame) -> DataFrame:
        """The saving report as stored, beside the latest order date of each map."""
        latest = latest_order_group(order_gross_by_map_date(orders))
        return bid_order_join(self.lowest_bids(orders.sparkSession), latest).select(*REPORT_COLUMNS)

    def _placed(self, delivered: DataFrame, quotes: DataFrame) -> DataFrame:
        """The delivered versions that count towards eligible rounds, with their bid."""
        newest = stored(latest_versions(delivered), "delivered")
        ids = newest.agg(F.min("quote_id").alias("lo"), F.max("quote_id").alias("hi")).first()
        # The range reaches the scan, so a run reads only the stretch of quote lines that it names.
        lines = real_bid_lines(quotes, self.rules).where(
            F.col("quote_id").between(F.lit(ids["lo"]), F.lit(ids["hi"]))
            & F.col("map_number").isNotNull()
            & after("round_opened_at", self.rules.round_cutoff)
        )
        part = F.pmod(F.hash("map_id", "round_id"), F.lit(PARTS)).alias("part")
        return lines.select("quote_id", *BID_KEYS, part).distinct().join(newest, "quote_id")

    def _process(self, delivered: DataFrame, batch: int, quotes: DataFrame) -> None:
        spark, key = delivered.sparkSession, str(batch)
        if not self.versions.is_committed(spark, key):
            self.versions.append(self._placed(delivered, quotes), key, checked=True)
        if self.lowest.is_committed(spark, key):
            return
        touched = stored(self.versions.read(spark, keys=F.col("key") == key).select(*ROUND_KEYS, "part").distinct(), "touched")
        parts = [r["part"] for r in touched.select("part").distinct().collect()]  # at most PARTS
        held = self.versions.live(spark).where(F.col("part").isin(parts)).join(touched.drop("part"), list(ROUND_KEYS), "left_semi")
        bids = (
            latest_versions(held, *BID_KEYS)
            .where(F.col("change") != WITHDRAWN)
            .groupBy(*BID_KEYS)
            .agg(money_sum("line_total").alias("total"))
            .where(F.col("total") > 0)
        )
        lows = bids.groupBy(*ROUND_KEYS).agg(F.min("total").alias("lowest_bid"))
        rows = touched.drop("part").join(lows, list(ROUND_KEYS), "left")
        self.lowest.append(rows.withColumn("batch", F.lit(batch).cast("long")), key, checked=True)
        if self.compact_every and batch and batch % self.compact_every == 0:
            self.compact(spark, batch)

    def compact(self, spark: SparkSession, batch: int) -> None:
        """Write what stands after ``batch`` as snapshots of both ledgers."""
        key = f"{SNAPSHOT}{batch}"
        self.versions.append(latest_versions(self.versions.live(spark), *BID_KEYS, "part"), key)
        self.lowest.append(self.lowest_bids(spark).withColumn("batch", F.lit(batch).cast("long")), key)

    def start(self, deliveries: DataFrame, quotes: DataFrame, **trigger):
        """Start refreshing from a stream of ``deliveries``; ``trigger`` as for a stream writer."""
        return (
            deliveries.writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(lambda df, batch: self._process(df, int(batch), quotes))
            .trigger(**trigger)
            .start()
        )
