"""Supplier identity: which codes and name spellings belong to one supplier.

Codes and normalised names are nodes; a code and a name seen on the same
quote line are linked; each connected group is one supplier. Node ids carry
a kind prefix (``0`` for codes, ``1`` for names) so a group's smallest id is
its smallest code when it has one, else its smallest name, which is the
entity reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.text import normalise_name
from supplylens.operators.graph import connected_components
from supplylens.session import checkpoint_dir


def _code_node() -> F.Column:
    code = F.col("supplier_code")
    return F.when(code.isNotNull() & (code != ""), F.concat(F.lit("0"), code))


def _name_node() -> F.Column:
    norm = F.col("norm_name")
    return F.when(norm.isNotNull() & (norm != ""), F.concat(F.lit("1"), norm))


def supplier_identity_resolution(quotes: DataFrame) -> DataFrame:
    """One row per distinct raw (code, name) pair with its ``entity`` and group size ``members``."""
    pairs = quotes.select("supplier_code", "supplier_name").distinct()
    names = (
        pairs.select(F.col("supplier_name").alias("raw_name"))
        .where(F.col("raw_name").isNotNull())
        .distinct()
        .withColumn("norm_name", normalise_name("raw_name"))
    )
    pairs = pairs.join(names, pairs["supplier_name"] == names["raw_name"], "left").select(
        "supplier_code", "supplier_name", "norm_name"
    )
    tagged = pairs.select(
        "supplier_code", "supplier_name", _code_node().alias("code_node"), _name_node().alias("name_node")
    ).where(F.col("code_node").isNotNull() | F.col("name_node").isNotNull())
    # Nodes, edges and the result all start from these pairs: compute them once.
    checkpoint_dir(quotes.sparkSession)
    tagged = tagged.checkpoint()
    nodes = tagged.select(F.col("code_node").alias("node")).unionByName(
        tagged.select(F.col("name_node").alias("node"))
    ).where(F.col("node").isNotNull())
    edges = tagged.where(F.col("code_node").isNotNull() & F.col("name_node").isNotNull()).select(
        F.col("code_node").alias("src"), F.col("name_node").alias("dst")
    )
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    labelled = components.join(sizes, "component")
    anchor = F.coalesce(F.col("code_node"), F.col("name_node"))
    return (
        tagged.withColumn("node", anchor)
        .join(labelled, "node")
        .select(
            "supplier_code",
            "supplier_name",
            F.expr("substring(component, 2)").alias("entity"),
            "members",
        )
    )
