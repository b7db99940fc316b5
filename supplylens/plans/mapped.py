"""Export a source's tables under our column names, by a mapping given at start.

The mapping names, per dataset, the source's table and its columns. Every column
that it leaves out is exported too, under the source's own name, so nothing that
the source holds is lost, known beforehand or not.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.operators.filters import reporting_scope
from supplylens.plans.extracts import EXTRACTS, export
from supplylens.rules import DEFAULT_RULES, ReportingRules
from supplylens.sources.renamed import ORDER_COLUMNS, QUOTE_COLUMNS, renamed
from supplylens.sources.tables import TableSource


@dataclass(frozen=True)
class Mapping:
    """The source's table of a dataset, and its column names to ours."""

    table: str
    columns: dict[str, str]


#: The purchasing system's own tables and names.
PURCHASING_SYSTEM = {
    "quote_lines": Mapping("source_quotes", QUOTE_COLUMNS),
    "purchase_orders": Mapping("source_orders", ORDER_COLUMNS),
}


def read_mapping(path: str) -> dict[str, Mapping]:
    """Mappings from a JSON file: ``{dataset: {"table": name, "columns": {theirs: ours}}}``."""
    with open(path, encoding="utf-8") as f:
        given = json.load(f)
    return {dataset: Mapping(m["table"], m.get("columns", {})) for dataset, m in given.items()}


def mapped_frame(
    spark: SparkSession, source: TableSource, dataset: str, mapping: Mapping, rules: ReportingRules = DEFAULT_RULES
) -> tuple[DataFrame, list[str]]:
    """The rows to export for ``dataset``, and the source's name of each of their columns.

    Mapped columns come first, in the order of our table; the others follow in
    the source's order. A missing column, or two columns that would share a
    name, is an error. Datasets with a reporting scope keep only its rows.
    """
    if dataset not in EXTRACTS:
        raise ValueError(f"{dataset} is not one of the datasets {', '.join(EXTRACTS)}")
    spec, ours = EXTRACTS[dataset], schemas.TABLES[dataset].fieldNames()
    unknown = sorted(set(mapping.columns.values()) - set(ours))
    if unknown:
        raise ValueError(f"{dataset} has no columns {', '.join(unknown)}")
    columns = dict(sorted(mapping.columns.items(), key=lambda item: ours.index(item[1])))
    key = next((theirs for theirs, name in columns.items() if name == schemas.KEYS[dataset]), schemas.KEYS[dataset])
    rows = source.as_stored(spark, mapping.table, key)
    spelt = {c.lower(): c for c in rows.columns}
    found = renamed(rows, columns)
    names = [c.lower() for c in found.columns]
    shared = sorted({c for c in names if names.count(c) > 1})
    if shared:
        raise ValueError(f"{mapping.table} has several columns that become {', '.join(shared)}")
    source_names = [spelt[theirs.lower()] for theirs in columns] + found.columns[len(columns) :]
    if spec.scoped:
        found = reporting_scope(found, spec.date_column, spec.user_column, rules)
    return found, source_names


def column_report(exported: DataFrame, dataset: str, source_names: list[str]) -> DataFrame:
    """Per column of ``exported``: its place, both names, values that are not null, and how many differ."""
    columns = F.array(
        *(
            F.struct(F.lit(i).alias("position"), F.lit(theirs).alias("source_column"), F.lit(ours).alias("column_name"))
            for i, (theirs, ours) in enumerate(zip(source_names, exported.columns, strict=True), 1)
        )
    )
    cells = F.array(
        *(
            F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").cast("string").alias("value"))
            for i, c in enumerate(exported.columns, 1)
        )
    )
    # Equal values are counted where they are read, so a value that most rows hold is one row in the shuffle.
    values = exported.select(F.explode(cells).alias("cell")).select("cell.*").where("value is not null")
    counts = (
        values.groupBy("position", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("position")
        .agg(F.sum("n").alias("filled"), F.count("*").alias("distinct_values"))
    )
    listed = exported.sparkSession.range(1).select(F.inline(columns))
    return listed.join(counts, "position", "left").select(
        F.lit(dataset).alias("dataset"),
        "position",
        "source_column",
        "column_name",
        F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def mapped_export(
    spark: SparkSession,
    source: TableSource,
    out_root: str,
    mappings: dict[str, Mapping] | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``out_root/<dataset>`` as a CSV folder for each mapping; one row per exported column.

    All mappings are checked before any previous output is replaced. The counts
    come from the written folders.
    """
    mappings = PURCHASING_SYSTEM if mappings is None else mappings
    frames = {dataset: mapped_frame(spark, source, dataset, m, rules) for dataset, m in mappings.items()}
    reports = []
    for dataset, (rows, source_names) in frames.items():
        written = export(rows, f"{out_root.rstrip('/')}/{dataset}", rows.schema)
        reports.append(column_report(written, dataset, source_names))
    return reduce(DataFrame.unionByName, reports)


def _column_counts_sql(dataset: str, mapping: Mapping, others: tuple[str, ...], where: str) -> str:
    named = [*mapping.columns.items(), *((c, c) for c in others)]
    return "\nUNION ALL\n".join(
        f"SELECT '{dataset}' AS dataset, {i} AS position, '{theirs}' AS source_column, '{ours}' AS column_name, "
        f"COUNT({theirs}) AS filled, COUNT(DISTINCT {theirs}) AS distinct_values FROM {mapping.table} WHERE {where}"
        for i, (theirs, ours) in enumerate(named, 1)
    )


MAPPED_SOURCE_EXPORT_SQL = "\nUNION ALL\n".join(
    (
        _column_counts_sql(
            "quote_lines",
            PURCHASING_SYSTEM["quote_lines"],
            ("FaseMC", "VlrFrete"),
            "DataMC > TIMESTAMP '2023-12-31 00:00:00'",
        ),
        _column_counts_sql(
            "purchase_orders",
            PURCHASING_SYSTEM["purchase_orders"],
            ("datapreventrega", "numeropedido", "DescricaoMotivoCompra", "Projeto", "vlrseguro"),
            "data > TIMESTAMP '2023-12-31 00:00:00' AND IdUsuInc <> 3342338",
        ),
    )
)
