"""Extracts: each purchasing dataset exported whole or in its reporting scope.

One declarative spec per dataset replaces a script per dataset: which table,
which columns (all, in table order, by default) and which scope columns. An
extract reads the table with its declared schema, applies the scope, writes
a CSV folder (replacing the previous output) and reads it back with the same
schema, which proves the export lossless. A rerun after a stop rewrites the
same folder with the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens import schemas
from supplylens.operators.filters import reporting_scope
from supplylens.operators.joins import approvers, scope_items
from supplylens.rules import DEFAULT_RULES, ReportingRules
from supplylens.sources.csv import csv_sink, read_csv
from supplylens.sources.renamed import ORDER_COLUMNS, renamed
from supplylens.sources.tables import TableSource


@dataclass(frozen=True)
class ExtractSpec:
    """A dataset export: the table, and the columns its reporting scope reads."""

    table: str
    date_column: str | None = None
    user_column: str | None = None
    scoped: bool = False


EXTRACTS: dict[str, ExtractSpec] = {
    "material_requests": ExtractSpec("material_requests", "request_date", "created_by", scoped=True),
    "material_request_items": ExtractSpec("material_request_items"),
    "purchase_requests": ExtractSpec("purchase_requests", "request_date"),
    "purchase_request_items": ExtractSpec("purchase_request_items"),
    "quote_lines": ExtractSpec("quote_lines", "map_date", scoped=True),
    "purchase_orders": ExtractSpec("purchase_orders", "order_date", "created_by", scoped=True),
    "order_items": ExtractSpec("order_items"),
    "purchase_process": ExtractSpec("purchase_process", "request_date"),
}

# Item tables have no date or creator of their own; their scope is their
# header's, carried over by a semi join on the header key.
ITEM_HEADERS: dict[str, tuple[str, str]] = {
    "material_request_items": ("material_requests", "request_id"),
    "purchase_request_items": ("purchase_requests", "request_id"),
    "order_items": ("purchase_orders", "order_id"),
}

APPROVERS_SCHEMA = T.StructType(
    [
        T.StructField("approval_id", T.LongType()),
        T.StructField("process_id", T.LongType()),
        T.StructField("approval_status", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("approved_at", T.TimestampNTZType()),
        T.StructField("registration", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("approver_type", T.StringType()),
    ]
)


def extract_frame(
    spark: SparkSession,
    source: TableSource,
    spec: ExtractSpec,
    scoped: bool | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """The rows an extract exports: the whole table, or its reporting scope.

    ``scoped`` overrides the spec's default; a table without a date column
    cannot be scoped.
    """
    df = source.table(spark, spec.table)
    use_scope = spec.scoped if scoped is None else scoped
    if use_scope:
        if spec.date_column is None:
            raise ValueError(f"{spec.table} has no date column to scope on")
        df = reporting_scope(df, spec.date_column, spec.user_column, rules)
    return df


def scoped_items_frame(
    spark: SparkSession,
    source: TableSource,
    items_table: str,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Lines of ``items_table`` whose header is in the header's reporting scope."""
    header_table, key = ITEM_HEADERS[items_table]
    spec = EXTRACTS[header_table]
    headers = reporting_scope(source.table(spark, header_table), spec.date_column, spec.user_column, rules)
    return scope_items(source.table(spark, items_table), headers, key)


def export(df: DataFrame, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Write ``df`` as a CSV folder at ``path`` and return the folder read back."""
    csv_sink(df, path, sep=sep)
    return read_csv(df.sparkSession, path, schema, sep=sep)


def run_extract(
    spark: SparkSession,
    source: TableSource,
    name: str,
    out_path: str,
    scoped: bool | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Export dataset ``name`` to ``out_path`` and return what was written."""
    spec = EXTRACTS[name]
    if scoped and name in ITEM_HEADERS:
        df = scoped_items_frame(spark, source, name, rules)
    else:
        df = extract_frame(spark, source, spec, scoped, rules)
    return export(df, out_path, schemas.TABLES[spec.table])


def run_all_extracts(
    spark: SparkSession,
    source: TableSource,
    out_root: str,
    scoped: bool | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> dict[str, str]:
    """Export every dataset and the approver steps under ``out_root/<dataset>``.

    Returns the folder of each export. Each export is its own parallel job;
    their number is fixed, whatever the data.
    """
    folders = {}
    for name in EXTRACTS:
        folders[name] = f"{out_root.rstrip('/')}/{name}"
        spec = EXTRACTS[name]
        use_scope = scoped if spec.date_column is not None or name in ITEM_HEADERS else False
        run_extract(spark, source, name, folders[name], use_scope, rules)
    folders["approvers"] = f"{out_root.rstrip('/')}/approvers"
    run_approvers_extract(spark, source, folders["approvers"])
    return folders


def export_report(
    spark: SparkSession, source: TableSource, out_root: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Export every dataset under ``out_root`` and count what was written.

    One row per dataset: the rows of its source table, and the rows and distinct
    ids of the written export as read back.
    """
    folders = run_all_extracts(spark, source, out_root, rules=rules)
    reports = []
    for name, folder in folders.items():
        table, schema = ("approvals", APPROVERS_SCHEMA) if name == "approvers" else (name, schemas.TABLES[name])
        rows = F.count(F.lit(1))
        given = source.table(spark, table).agg(F.lit(name).alias("dataset"), rows.alias("source_rows"))
        written = read_csv(spark, folder, schema).agg(
            F.lit(name).alias("dataset"),
            rows.alias("exported_rows"),
            F.countDistinct(schema.fieldNames()[0]).alias("exported_ids"),
        )
        reports.append(given.join(written, "dataset"))
    return reduce(DataFrame.unionByName, reports)


def source_orders_export(
    source_orders: DataFrame, path: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Export orders kept under the purchasing system's column names.

    Our columns come first; every further column of the source follows as it
    is. A missing column is an error before anything is replaced.
    """
    orders = reporting_scope(renamed(source_orders, ORDER_COLUMNS), "order_date", "created_by", rules)
    return export(orders, path, orders.schema)


def approvers_frame(spark: SparkSession, source: TableSource) -> DataFrame:
    """Approval steps with registration, name and approver type, for export."""
    return approvers(
        source.table(spark, "approvals"),
        source.table(spark, "approver_types"),
        source.table(spark, "employees"),
    )


def run_approvers_extract(spark: SparkSession, source: TableSource, out_path: str) -> DataFrame:
    """Export the approver steps to ``out_path`` and return what was written."""
    return export(approvers_frame(spark, source), out_path, APPROVERS_SCHEMA)


def _all_columns_sql(table: str, where: str = "") -> str:
    cols = ", ".join(f.name for f in schemas.TABLES[table].fields)
    return f"SELECT {cols} FROM {table}{where}\n"


_SCOPE = " WHERE {d} > TIMESTAMP '2023-12-31 00:00:00' AND created_by IS NOT NULL AND created_by <> 3342338"

EXTRACT_MATERIAL_REQUESTS_SQL = _all_columns_sql("material_requests", _SCOPE.format(d="request_date"))
EXTRACT_MATERIAL_REQUEST_ITEMS_SQL = _all_columns_sql("material_request_items")
EXTRACT_PURCHASE_REQUESTS_SQL = _all_columns_sql("purchase_requests")
EXTRACT_PURCHASE_REQUEST_ITEMS_SQL = _all_columns_sql("purchase_request_items")
EXTRACT_QUOTE_LINES_SQL = _all_columns_sql("quote_lines", " WHERE map_date > TIMESTAMP '2023-12-31 00:00:00'")
EXTRACT_PURCHASE_ORDERS_SQL = _all_columns_sql("purchase_orders", _SCOPE.format(d="order_date"))
EXTRACT_ORDER_ITEMS_SQL = _all_columns_sql("order_items")
EXTRACT_PURCHASE_PROCESS_SQL = _all_columns_sql("purchase_process")
EXTRACT_APPROVERS_SQL = """
SELECT a.approval_id, a.process_id, a.approval_status, a.created_at, a.approved_at,
       e.employee_code AS registration, e.employee_name AS name, t.description AS approver_type
FROM approvals a
JOIN approver_types t ON a.approver_type_id = t.approver_type_id
JOIN employees e ON a.user_id = e.user_id
"""
CSV_SINK_SQL = _all_columns_sql("purchase_orders")
CSV_SINK_SEMICOLON_SQL = _all_columns_sql("quote_lines")
EXPORT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, (SELECT COUNT(*) FROM {table}) AS source_rows, "
    f"COUNT(*) AS exported_rows, COUNT(DISTINCT {key}) AS exported_ids FROM ({sql}) x"
    for name, table, key, sql in (
        ("material_requests", "material_requests", "request_id", EXTRACT_MATERIAL_REQUESTS_SQL),
        ("material_request_items", "material_request_items", "item_id", EXTRACT_MATERIAL_REQUEST_ITEMS_SQL),
        ("purchase_requests", "purchase_requests", "request_id", EXTRACT_PURCHASE_REQUESTS_SQL),
        ("purchase_request_items", "purchase_request_items", "item_id", EXTRACT_PURCHASE_REQUEST_ITEMS_SQL),
        ("quote_lines", "quote_lines", "quote_id", EXTRACT_QUOTE_LINES_SQL),
        ("purchase_orders", "purchase_orders", "order_id", EXTRACT_PURCHASE_ORDERS_SQL),
        ("order_items", "order_items", "order_item_id", EXTRACT_ORDER_ITEMS_SQL),
        ("purchase_process", "purchase_process", "process_row_id", EXTRACT_PURCHASE_PROCESS_SQL),
        ("approvers", "approvals", "approval_id", EXTRACT_APPROVERS_SQL),
    )
)
SOURCE_ORDERS_EXPORT_SQL = """
SELECT id AS order_id, NumOC AS order_number, mapacoleta_id AS map_id, NumMpa AS map_number, data AS order_date,
       STATUS AS status, IdUsuInc AS created_by, CodFor AS supplier_code, NomeFornecedor AS supplier_name,
       DescricaoCondicaoPagamento AS payment_terms, vlrtotbruto AS gross_total, vlrdesconto AS discount_total,
       vlrfrete AS freight, TotalOC AS order_total, dataevolucao AS evolved_at, CidadeEntrega AS delivery_city,
       urgente AS urgent, datapreventrega, numeropedido, DescricaoMotivoCompra, Projeto, vlrseguro
FROM source_orders WHERE data > TIMESTAMP '2023-12-31 00:00:00' AND IdUsuInc <> 3342338
"""
