"""Ranking operators: latest order group and report row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.session import checkpoint_dir


def latest_order_group(order_gross: DataFrame) -> DataFrame:
    """Per map number, the order-date group with the latest date.

    The null-date group survives only when the map has no dated group. One
    hash aggregation (fixed-width buffers, combined map-side, no sort) finds
    the latest date with its total and the null-date total side by side.
    """
    per_map = order_gross.groupBy("map_number").agg(
        F.max("order_date").alias("latest"),
        F.max_by("total_oc", "order_date").alias("latest_total"),
        F.max(F.when(F.col("order_date").isNull(), F.col("total_oc"))).alias("undated_total"),
    )
    dated = F.col("latest").isNotNull()
    return per_map.select(
        "map_number",
        F.col("latest").alias("order_date"),
        F.when(dated, F.col("latest_total")).otherwise(F.col("undated_total")).alias("total_oc"),
    )


def report_row_index(df: DataFrame, order_by: Sequence[Column], index_column: str = "row_index") -> DataFrame:
    """Number rows 0..n-1 in the order ``order_by`` without a single-partition window.

    The frame is range-partitioned and sorted, each row tagged with its
    partition and position, and materialised once with a reliable
    checkpoint so both passes see the same rows. Per-partition counts (one
    row per partition, a bounded size) give each partition's offset, which
    is broadcast back. ``order_by`` must order the rows totally.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") - F.col("_first")).alias(index_column),
        *df.columns,
    )
