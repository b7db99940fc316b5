"""Runnable jobs: each takes a session and the folder holding the purchasing
tables (``<base_dir>/<table>.parquet``) and returns its result DataFrame.
``base_dir`` may also be a table source such as ``JdbcTables``, to run a
report straight off the database (the streaming jobs need files).

Jobs that export (CSV extracts, the bid report, the saving report file, the
quality split, the merged quote-line table, the bid streams) write under the
session's shared output folder (see :func:`supplylens.session.output_dir`)
and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.operators import aggregates, filters, joins, projections, sorting, sql, windows
from supplylens.plans import (
    analytics,
    audits,
    bids,
    changes,
    deliveries,
    extracts,
    identity,
    links,
    mapped,
    materials,
    negotiation,
    paths,
    quality,
    retention,
    revisions,
    saving,
    upsert,
)
from supplylens.rules import DEFAULT_RULES
from supplylens.session import checkpoint_dir, file_version, output_dir, path_token
from supplylens.sources import csv as csv_io
from supplylens.sources.renamed import ORDER_COLUMNS, QUOTE_COLUMNS, renamed
from supplylens.sources.tables import ParquetTables, TableSource
from supplylens.streaming import alerts
from supplylens.streaming.bids import BidStream, run_bid_stream
from supplylens.streaming.corrections import SavingRefresh
from supplylens.streaming.files import parquet_stream


# A folder holding <table>.parquet, or any table source (for example JDBC).
Tables = str | TableSource


def _source(base_dir: Tables) -> TableSource:
    return base_dir if hasattr(base_dir, "table") else ParquetTables(base_dir)


def _t(spark: SparkSession, base_dir: Tables, name: str) -> DataFrame:
    return _source(base_dir).table(spark, name)


def _quotes(spark: SparkSession, base_dir: Tables) -> DataFrame:
    return _t(spark, base_dir, "quote_lines")


def _orders(spark: SparkSession, base_dir: Tables) -> DataFrame:
    return _t(spark, base_dir, "purchase_orders")


def _out(spark: SparkSession, job: str, base_dir: Tables) -> str:
    if isinstance(base_dir, str):
        token = path_token(base_dir)
    else:
        # A source object may hold credentials: name its outputs by a digest only.
        token = "source-" + hashlib.sha1(repr(base_dir).encode()).hexdigest()[:12]
    return output_dir(spark, job, token)


# Bids


def supplier_round_totals(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Every supplier's summed line totals per map and round, unfiltered."""
    return aggregates.supplier_round_totals(_quotes(spark, base_dir))


def keep_positive_totals(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Supplier round totals above zero, codes not filled."""
    return filters.keep_positive_totals(aggregates.supplier_round_totals(_quotes(spark, base_dir)))


def fill_supplier_code(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Supplier round totals with missing codes filled after grouping."""
    return projections.fill_supplier_code(aggregates.supplier_round_totals(_quotes(spark, base_dir)))


def supplier_bid_report(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """The sorted bid report, exported as a ';' CSV folder and read back."""
    report = bids.supplier_bid_report(_quotes(spark, base_dir))
    path = _out(spark, "supplier_bid_report", base_dir)
    csv_io.csv_sink(report, path, sep=";")
    back = csv_io.read_csv(spark, path, report.schema, sep=";")
    return sorting.sort_bids(back)


def sort_bids(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Real bids in global order of map number and round, written as ordered ';' CSV parts.

    The range-partitioned sort makes part ``i`` hold keys before part ``i+1``,
    so reading the parts in the order of their index gives the global order.
    """
    ordered = sorting.sort_bids(bids.real_bids(_quotes(spark, base_dir)))
    path = _out(spark, "sort_bids", base_dir)
    csv_io.csv_sink(ordered, path, sep=";")
    return sorting.sort_bids(csv_io.read_csv(spark, path, ordered.schema, sep=";"))


def preview_top(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """The first five bids of the sorted report."""
    return sorting.preview_top(bids.real_bids(_quotes(spark, base_dir)), 5)


def eligible_rounds(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Bids of rounds with a map number opened after the round cutoff."""
    return bids.eligible_bids(_quotes(spark, base_dir))


def lowest_bid_per_round(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Lowest real bid of each eligible round."""
    return bids.lowest_eligible_bids(_quotes(spark, base_dir))


def round_winner(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Suppliers holding the lowest real bid of each round."""
    return bids.round_winner(_quotes(spark, base_dir))


def supplier_participation(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per supplier: maps and rounds bid, rounds won, sum of bids."""
    return bids.supplier_participation(_quotes(spark, base_dir))


def renegotiation_gain(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Fall of the lowest real bid from the opening to the last round, per map."""
    return bids.renegotiation_gain(_quotes(spark, base_dir))


def supplier_totals_by_name(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Bids per map number, round and supplier name."""
    return aggregates.supplier_totals_by_name(_quotes(spark, base_dir))


def quote_coverage(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Items priced per bid against items listed in the round."""
    return aggregates.quote_coverage(_quotes(spark, base_dir))


def distinct_map_headers(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """One row per distinct quotation map header."""
    return aggregates.distinct_rows(
        _quotes(spark, base_dir), ["map_id", "company_id", "map_number", "map_date", "created_by"]
    )


# Orders and saving


def order_gross_by_map_date(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Gross order value per map number and exact order date."""
    return aggregates.order_gross_by_map_date(_orders(spark, base_dir))


def latest_order_group(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per map number, the latest order-date group."""
    return windows.latest_order_group(aggregates.order_gross_by_map_date(_orders(spark, base_dir)))


def order_total_by_map(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Total value and count of all orders per map number."""
    return aggregates.order_total_by_map(_orders(spark, base_dir))


def first_round_baseline(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Cheapest positive opening-round supplier total per map number."""
    return aggregates.first_round_baseline(_quotes(spark, base_dir))


def bid_order_join(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Each eligible round's lowest bid beside every order-date group of its map."""
    return saving.bid_order_pairs(_quotes(spark, base_dir), _orders(spark, base_dir))


def saving_report(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Round-level saving report, also written as one ';' file (mapa;data;total_oc;valor_min).

    The report is checkpointed once; the file and the returned rows both
    read that copy, so the report is computed a single time.
    """
    checkpoint_dir(spark)
    report = saving.saving_report(_quotes(spark, base_dir), _orders(spark, base_dir)).checkpoint(eager=True)
    folder = _out(spark, "saving_report", base_dir)
    rows = saving.saving_report_file_rows(report).orderBy(*saving.report_order_columns())
    csv_io.report_csv_sink(
        rows.drop("map_id", "round_id"),
        f"{folder}/saving_report.csv",
        list(saving.EXPORT_HEADERS),
        staging_dir=f"{folder}/staging",
    )
    return report


def report_row_index(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Round-level saving report numbered 0..n-1 in report order."""
    return saving.indexed_saving_report(_quotes(spark, base_dir), _orders(spark, base_dir))


def _write_report_file(spark: SparkSession, base_dir: str, indexed: DataFrame) -> str:
    folder = _out(spark, "saving_report_export", base_dir)
    rows = saving.saving_report_export_rows(indexed).orderBy("row_index")
    header = ["", *saving.EXPORT_HEADERS]
    return csv_io.report_csv_sink(rows, f"{folder}/saving_report.csv", header, staging_dir=f"{folder}/staging")


def saving_report_export(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Write the numbered round-level report as one ';' file and read it back."""
    indexed = saving.indexed_saving_report(_quotes(spark, base_dir), _orders(spark, base_dir))
    path = _write_report_file(spark, base_dir, indexed)
    return csv_io.read_report_csv(spark, path, saving.EXPORT_SCHEMA).orderBy("row_index")


def saving_by_map(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Map-level saving against the cheapest opening bid."""
    return saving.saving_by_map(_quotes(spark, base_dir), _orders(spark, base_dir))


def saving_complete_bids(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Map-level saving against the cheapest complete opening bid."""
    return saving.saving_complete_bids(_quotes(spark, base_dir), _orders(spark, base_dir))


def saving_amount(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Saving amount per map number."""
    return saving_by_map(spark, base_dir).select("map_number", F.col("saving").alias("saving_amount"))


def saving_ratio(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Saving as a fraction of the baseline per map number."""
    return saving_by_map(spark, base_dir).select("map_number", "saving_ratio")


def monthly_saving_summary(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Map-level saving rolled up by the month the map was opened."""
    return saving.monthly_saving_summary(_quotes(spark, base_dir), _orders(spark, base_dir))


def stack_reports(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Round-level and map-level saving reports stacked by column name."""
    return saving.stacked_saving_reports(_quotes(spark, base_dir), _orders(spark, base_dir))


def lookup_order_total(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Total of all orders of every quoted map number, null when none."""
    return joins.lookup_order_total(_quotes(spark, base_dir), _orders(spark, base_dir))


# Filters and projections


def filter_after_cutoff(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quote lines of maps dated after the reporting cutoff."""
    return filters.filter_after_cutoff(_quotes(spark, base_dir), "map_date")


def exclude_user(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Purchase orders not created by the excluded system user (nor by nobody)."""
    return filters.exclude_user(_orders(spark, base_dir))


def reporting_scope(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Purchase orders in the standard reporting scope."""
    return filters.reporting_scope(_orders(spark, base_dir), "order_date", "created_by")


def exclude_placeholder_suppliers(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quote lines of real suppliers."""
    return filters.exclude_placeholder_suppliers(_quotes(spark, base_dir))


def first_round_only(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Opening-round quote lines."""
    return filters.first_round_only(_quotes(spark, base_dir))


def filter_by_keys(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quote lines of the three smallest map numbers."""
    return filters.filter_by_keys(_quotes(spark, base_dir))


def project_columns(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """The eight quote-line columns the saving work reads."""
    return projections.project_columns(_quotes(spark, base_dir), projections.SAVING_COLUMNS)


def rename_columns(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Employees with report column names."""
    emp = _t(spark, base_dir, "employees")
    renamed = projections.rename_columns(emp, {"employee_code": "registration", "employee_name": "name"})
    return renamed.select("user_id", "registration", "name", "login", "department")


def sql_over_view(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Lowest bid per eligible round, stated in SQL over a named view of the bids."""
    view = "supplylens_bids_" + _out(spark, "view", base_dir).rsplit("/", 1)[-1].replace("-", "_").replace(".", "_")
    return sql.sql_over_view(
        bids.real_bids(_quotes(spark, base_dir)),
        view,
        f"""
        SELECT map_id, map_number, round_id, MIN(total) AS lowest_bid
        FROM {view}
        WHERE map_number IS NOT NULL AND round_opened_at > TIMESTAMP_NTZ '2024-04-01 00:00:00'
        GROUP BY ALL
        """,
    )


# Extracts


def _extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return extracts.run_extract(spark, _source(base_dir), name, _out(spark, f"extract_{name}", base_dir))


def extract_material_requests(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Material requests in the reporting scope, exported as CSV."""
    return _extract(spark, base_dir, "material_requests")


def extract_material_request_items(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Every material request line, exported as CSV."""
    return _extract(spark, base_dir, "material_request_items")


def extract_purchase_requests(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Every purchase request, exported as CSV."""
    return _extract(spark, base_dir, "purchase_requests")


def extract_purchase_request_items(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Every purchase request line, exported as CSV."""
    return _extract(spark, base_dir, "purchase_request_items")


def extract_quote_lines(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quote lines of maps dated after the cutoff, exported as CSV."""
    return _extract(spark, base_dir, "quote_lines")


def extract_purchase_orders(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Purchase orders in the reporting scope, exported as CSV."""
    return _extract(spark, base_dir, "purchase_orders")


def extract_order_items(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Every purchase order line, exported as CSV."""
    return _extract(spark, base_dir, "order_items")


def extract_purchase_process(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """The pre-joined purchase trail, exported as CSV."""
    return _extract(spark, base_dir, "purchase_process")


def extract_approvers(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Approval steps with approver details, exported as CSV."""
    return extracts.run_approvers_extract(spark, _source(base_dir), _out(spark, "extract_approvers", base_dir))


def csv_sink(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Purchase orders written as a ',' CSV folder and read back."""
    return extracts.export(_orders(spark, base_dir), _out(spark, "csv_sink", base_dir), schemas.PURCHASE_ORDERS)


def csv_sink_semicolon(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quote lines written as a ';' CSV folder and read back."""
    return extracts.export(
        _quotes(spark, base_dir), _out(spark, "csv_sink_semicolon", base_dir), schemas.QUOTE_LINES, sep=";"
    )


# Links


def approver_details(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Approval steps with approver type and employee."""
    return joins.approver_details(
        _t(spark, base_dir, "approvals"), _t(spark, base_dir, "approver_types"), _t(spark, base_dir, "employees")
    )


def order_with_items(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Purchase orders with their lines."""
    return joins.order_with_items(_orders(spark, base_dir), _t(spark, base_dir, "order_items"))


def material_request_with_items(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Material requests with their lines."""
    return joins.material_request_with_items(
        _t(spark, base_dir, "material_requests"), _t(spark, base_dir, "material_request_items")
    )


def purchase_request_with_items(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Purchase requests with their lines."""
    return joins.purchase_request_with_items(
        _t(spark, base_dir, "purchase_requests"), _t(spark, base_dir, "purchase_request_items")
    )


def map_material_requests(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quotation maps with the material requests that fed them."""
    return joins.map_material_requests(_quotes(spark, base_dir), _t(spark, base_dir, "material_requests"))


def map_orders(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quotation maps with the purchase orders they produced."""
    return joins.map_orders(_quotes(spark, base_dir), _orders(spark, base_dir))


def order_approvals(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Purchase orders with their approval steps."""
    rows = joins.approvers(
        _t(spark, base_dir, "approvals"), _t(spark, base_dir, "approver_types"), _t(spark, base_dir, "employees")
    )
    return joins.order_approvals(_orders(spark, base_dir), rows)


def scope_items(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Order lines of orders in the reporting scope."""
    scoped = filters.reporting_scope(_orders(spark, base_dir), "order_date", "created_by")
    return joins.scope_items(_t(spark, base_dir, "order_items"), scoped)


def orphan_order_items(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Order lines whose order does not exist."""
    return joins.orphan_order_items(_t(spark, base_dir, "order_items"), _orders(spark, base_dir))


def maps_without_orders(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quotation maps with bids but no order."""
    return joins.maps_without_orders(_quotes(spark, base_dir), _orders(spark, base_dir))


def procurement_trail(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per map, the linked documents across the purchasing flow."""
    names = ("quote_lines", "material_requests", "purchase_requests", "purchase_orders", "order_items", "approvals")
    return links.procurement_trail(*[_t(spark, base_dir, name) for name in names])


def request_to_order_lead_time(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per map, days from first material request to first order."""
    return links.request_to_order_lead_time(_t(spark, base_dir, "material_requests"), _orders(spark, base_dir))


# Analytics


def material_spend_by_month(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Ordered gross value per material and month."""
    return analytics.material_spend_by_month(_t(spark, base_dir, "order_items"), _orders(spark, base_dir))


def top_suppliers_by_spend(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """The ten suppliers with the largest order value."""
    return analytics.top_suppliers_by_spend(_orders(spark, base_dir), 10)


def process_stage_funnel(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Items and value at each stage of the purchasing trail."""
    return analytics.process_stage_funnel(_t(spark, base_dir, "purchase_process"))


def request_fulfilment_status(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Served, cancelled and open lines per material request."""
    return analytics.request_fulfilment_status(
        _t(spark, base_dir, "material_requests"), _t(spark, base_dir, "material_request_items")
    )


def budget_variance(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per map item: budgeted value on purchase requests against ordered value."""
    return analytics.budget_variance(_t(spark, base_dir, "purchase_request_items"), _t(spark, base_dir, "order_items"))


def map_cycle_time(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per ordered map: days from map date to first order and to last approval."""
    return links.map_cycle_time(_quotes(spark, base_dir), _orders(spark, base_dir), _t(spark, base_dir, "approvals"))


def supplier_response_time(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per real supplier: hours from round opening to quote, and quotes before opening."""
    return analytics.supplier_response_time(_quotes(spark, base_dir))


def invoice_lead_time(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per supplier, days from order date to invoice date of billed order lines."""
    return analytics.invoice_lead_time(_t(spark, base_dir, "order_items"), _orders(spark, base_dir))


def approval_cycle_time(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Approval steps and approval time per approver type."""
    return analytics.approval_cycle_time(_t(spark, base_dir, "approvals"), _t(spark, base_dir, "approver_types"))


def pending_approval_orders(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Orders with pending approval steps."""
    return analytics.pending_approval_orders(_orders(spark, base_dir), _t(spark, base_dir, "approvals"))


def quantity_reconciliation(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Requested against ordered quantities per map item."""
    return analytics.quantity_reconciliation(
        _t(spark, base_dir, "purchase_request_items"), _t(spark, base_dir, "order_items")
    )


def price_spread_by_material(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Spread of real quoted unit prices per material."""
    return analytics.price_spread_by_material(_quotes(spark, base_dir))


def last_price_comparison(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quoted against last purchase price per material."""
    return analytics.last_price_comparison(_quotes(spark, base_dir))


def buyer_workload(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Maps, rounds and lines per map creator and month."""
    return analytics.buyer_workload(_quotes(spark, base_dir), _t(spark, base_dir, "employees"))


def map_number_list_split(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """One row per map number listed on a purchase request."""
    return analytics.map_number_list_split(_t(spark, base_dir, "purchase_requests"))


def approx_suppliers_per_month(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Estimated distinct registered suppliers bidding per month."""
    return analytics.approx_suppliers_per_month(_quotes(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Estimated median and 90th percentile of real unit prices per material."""
    return analytics.approx_price_quantiles(_quotes(spark, base_dir))


# Identity, quality, merge and streams


def supplier_identity_resolution(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Supplier codes and name spellings grouped into suppliers."""
    return identity.supplier_identity_resolution(_quotes(spark, base_dir))


def quote_line_quality_check(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quote lines checked, split into validated and quarantined tables; the issues per quote id."""
    path = _out(spark, "quote_line_quality", base_dir)
    quality.write_quality_tables(_quotes(spark, base_dir), path)
    return quality.checked_lines(spark, path).select("quote_id", "copies", "issues")


def quote_lines_upsert(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quote lines merged into a table keyed by quote id; the table's current rows.

    Every run merges what the source holds by then as a delivery of its own.
    """
    target = _out(spark, "quote_lines_merged", base_dir)
    upsert.merge_quote_lines(spark, _quotes(spark, base_dir), target, uuid.uuid4().hex)
    return upsert.read_merged(spark, target)


def _bid_stream(spark: SparkSession, base_dir: str, name: str) -> BidStream:
    # Each job keeps its own stream state, so the two can run side by side.
    # A stream never reads a file name twice, so a file that is replaced starts a new one.
    source = ParquetTables(base_dir).path("quote_lines")
    root = f"{_out(spark, name, base_dir)}/{file_version(spark, source)}"
    return run_bid_stream(spark, source, root, DEFAULT_RULES)


def streaming_supplier_bid_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real supplier bid totals kept by a stream over the quote lines."""
    return _bid_stream(spark, base_dir, "bid_stream_totals").supplier_bid_totals(spark)


def streaming_lowest_bid_per_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest real bid per eligible round kept by a stream over the quote lines."""
    return _bid_stream(spark, base_dir, "bid_stream_lowest").lowest_bid_per_round(spark)


def item_price_saving(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per map item bought: cheapest real quoted prices against what was ordered."""
    return saving.item_price_saving(_quotes(spark, base_dir), _t(spark, base_dir, "order_items"))


def order_award_check(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per order: whether it went to a lowest bidder of its map's last round."""
    return bids.order_award_check(_quotes(spark, base_dir), _orders(spark, base_dir))


def overdue_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders past their promised delivery date with lines not yet fully served."""
    orders = spark.read.parquet(f"{base_dir}/source_orders.parquet")
    return deliveries.overdue_deliveries(orders, _t(spark, base_dir, "order_items"))


def saving_from_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The round-level saving report over quotes and orders under the source's own column names."""
    quotes = renamed(spark.read.parquet(f"{base_dir}/source_quotes.parquet"), QUOTE_COLUMNS)
    orders = renamed(spark.read.parquet(f"{base_dir}/source_orders.parquet"), ORDER_COLUMNS)
    return saving.saving_report(quotes, orders)


def source_orders_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the source exported under our column names, with every further column it has."""
    orders = spark.read.parquet(f"{base_dir}/source_orders.parquet")
    return extracts.source_orders_export(orders, _out(spark, "source_orders_export", base_dir))


def mapped_source_export(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """The source's quotes and orders exported under our column names with all further columns, and what each holds."""
    return mapped.mapped_export(spark, _source(base_dir), _out(spark, "mapped_source_export", base_dir))


def export_run(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """All nine datasets exported as CSV folders, and what was written for each."""
    return extracts.export_report(spark, _source(base_dir), _out(spark, "export_run", base_dir))


# Corrections, negotiation and audits


def quote_deliveries_merge(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Quote lines in their current state, merged from extract runs into a lasting table."""
    target = _out(spark, "quote_deliveries_merged", base_dir)
    changes.merge_deliveries(spark, _t(spark, base_dir, "quote_deliveries"), target)
    return changes.current_quotes(spark, target)


def award_after_corrections(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per round: whether corrected or withdrawn quotes changed the lowest real bid or its holder."""
    return changes.award_after_corrections(_quotes(spark, base_dir), _t(spark, base_dir, "quote_deliveries"))


def split_award_potential(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per round: buying all from the cheapest complete bidder against each item from its cheapest."""
    return negotiation.split_award_potential(_quotes(spark, base_dir))


def cobidding_pairs(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Pairs of suppliers that bid in the same rounds, and how often each was lowest."""
    return negotiation.cobidding_pairs(_quotes(spark, base_dir))


def last_paid_price(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per map item: the last price paid before the map opened, beside the stated one."""
    return negotiation.last_paid_price(
        _quotes(spark, base_dir), _t(spark, base_dir, "order_items"), _orders(spark, base_dir)
    )


def purchase_trail_audit(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Where the pre-joined purchase trail disagrees with the tables it was made from."""
    names = ("purchase_process", "material_request_items", "purchase_request_items", "order_items", "purchase_orders")
    return audits.purchase_trail_audit(*(_t(spark, base_dir, name) for name in names))


def link_audit(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Missing keys, orphans and childless parents of every documented link."""
    names = {name for child, _, parent, _ in audits.LINKS for name in (child, parent)}
    return audits.link_audit({name: _t(spark, base_dir, name) for name in names})


PATH_TABLES = (
    "material_requests", "material_request_items", "purchase_requests", "purchase_request_items",
    "quote_lines", "purchase_orders", "order_items", "approvals",
)


def purchase_path_variants(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """The paths that requested items take through purchasing, with frequency and mean duration."""
    return paths.purchase_path_variants({name: _t(spark, base_dir, name) for name in PATH_TABLES})


def build_purchase_trail(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Each requested item with its purchase request, map, order and invoice, from the base tables."""
    return paths.build_purchase_trail({name: _t(spark, base_dir, name) for name in PATH_TABLES})


def lowest_bid_revisions(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """The lowest bids of each month's maps as they were known at every later month end."""
    return revisions.lowest_bid_revisions(_quotes(spark, base_dir), _t(spark, base_dir, "quote_deliveries"))


def duplicate_materials(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Pairs of materials registered under equal or nearly equal descriptions."""
    return materials.duplicate_materials(_t(spark, base_dir, "material_request_items"))


def award_to_few_suppliers(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per round: the cheapest way to buy every item from at most two suppliers."""
    return negotiation.award_to_few_suppliers(_quotes(spark, base_dir))


def price_level_shifts(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Per material: the date at which the price paid changed its level most clearly."""
    return materials.price_level_shifts(_t(spark, base_dir, "order_items"), _orders(spark, base_dir))


def material_abc_classes(spark: SparkSession, base_dir: Tables) -> DataFrame:
    """Materials ranked by spending and classed A, B or C by their share of it."""
    return materials.material_abc_classes(_t(spark, base_dir, "order_items"), _orders(spark, base_dir))


def supplier_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """For any two months: estimated suppliers of each and in both, from stored monthly summaries."""
    version = file_version(spark, ParquetTables(base_dir).path("quote_lines"))
    target = f"{_out(spark, 'supplier_months', base_dir)}/{version}"
    retention.summarise_months(_quotes(spark, base_dir), target)
    return retention.supplier_retention(spark, target)


def saving_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The round-level saving report kept current by a stream of extract runs."""
    source = ParquetTables(base_dir).path("quote_deliveries")
    refresh = SavingRefresh(f"{_out(spark, 'saving_refresh', base_dir)}/{file_version(spark, source)}")
    runs = parquet_stream(spark, source, schemas.QUOTE_DELIVERIES)
    refresh.start(runs, _quotes(spark, base_dir), availableNow=True).awaitTermination()
    return refresh.report(_orders(spark, base_dir))


def late_delivery_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose promised delivery date passed with lines not billed in time, found by a stream."""
    tables = ParquetTables(base_dir)
    sources = tables.path("source_orders"), tables.path("order_items")
    version = "-".join(file_version(spark, source) for source in sources)
    found = alerts.DeliveryAlerts(f"{_out(spark, 'delivery_alerts', base_dir)}/{version}")
    streams = (parquet_stream(spark, *pair) for pair in zip(sources, (alerts.ORDERS, alerts.LINES), strict=True))
    found.start(*streams, availableNow=True).awaitTermination()
    return found.alerts(spark)
