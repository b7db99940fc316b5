"""Helpers shared by the text operators: Python over Arrow batches, and
comparing many rows with one anchor row."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplylens.session import stored

SLICE_ROWS = 512


def map_columns(df: DataFrame, schema: StructType | str, setup: Callable) -> DataFrame:
    """Map ``df`` with Python, a slice of rows at a time.

    ``setup()`` runs once per task and returns a function that takes the
    columns of ``df`` as lists and returns the columns of ``schema`` as lists.
    Slices keep the Python objects of long texts few at any moment.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches):
        apply = setup()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                columns = apply(*(c.to_pylist() for c in batch.slice(start, SLICE_ROWS).columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
                )

    return df.mapInArrow(run, schema)


def beside_anchor(pairs: DataFrame, payload: DataFrame, most: int = 256) -> DataFrame:
    """Lay out ``pairs(anchor, member)`` so that a task can compare each member with its anchor.

    ``payload(id, data)`` holds what is compared. The result's rows
    ``(anchor, part, member, data)`` are partitioned by anchor and part and
    sorted, each part led by its anchor's own row (null member): reading on,
    a task needs one anchor's data at a time. Anchors with many members are
    split into parts of about ``most``, so a hot anchor spreads over tasks.
    """
    # Both are read more than once below; they hold ids only.
    pairs = stored(pairs.select("anchor", "member"), "pairs")
    sizes = pairs.groupBy("anchor").agg(F.count("*").alias("n"))
    placed = pairs.join(sizes, "anchor").select(
        "anchor", F.pmod(F.xxhash64("member"), F.ceil(F.col("n") / most)).alias("part"), "member"
    )
    placed = stored(placed, "placed")
    heads = (
        placed.select("anchor", "part")
        .distinct()
        .join(payload.withColumnRenamed("id", "anchor"), "anchor")
        .select("anchor", "part", F.lit(None).cast("long").alias("member"), "data")
    )
    members = placed.join(payload.withColumnRenamed("id", "member"), "member").select(
        "anchor", "part", "member", "data"
    )
    return (
        heads.unionByName(members)
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", F.col("member").asc_nulls_first())
    )
