"""The command line runs a report; item extracts carry their header's scope."""

from __future__ import annotations

import os

from conftest import duckdb_rows, normalised_rows
from supplylens import schemas
from supplylens.__main__ import available_jobs, main
from supplylens.operators.joins import SCOPE_ITEMS_SQL
from supplylens.plans.extracts import run_extract
from supplylens.sources.tables import ParquetTables


def test_every_job_is_listed():
    names = available_jobs()
    assert {"saving_report", "supplier_bid_report", "extract_quote_lines"} <= set(names)
    assert len(names) >= 75


def test_run_writes_parquet(spark, small_dir, tmp_path):
    out = os.path.join(str(tmp_path), "saving")
    assert main(["run", "saving_by_map", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_scoped_item_extract_matches_header_scope(spark, small_dir, tmp_path):
    out = os.path.join(str(tmp_path), "items")
    got = run_extract(spark, ParquetTables(small_dir), "order_items", out, scoped=True)
    assert got.columns == schemas.ORDER_ITEMS.fieldNames()
    assert normalised_rows(got.collect()) == normalised_rows(duckdb_rows(small_dir, SCOPE_ITEMS_SQL))
    for table in ("material_request_items", "purchase_request_items"):
        scoped = run_extract(spark, ParquetTables(small_dir), table, os.path.join(str(tmp_path), table), scoped=True)
        whole = spark.read.parquet(f"{small_dir}/{table}.parquet").count()
        assert 0 < scoped.count() <= whole


class _FolderSource:
    """A table source that is not a folder path, as a database source would be."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, spark, name):
        return ParquetTables(self.folder).table(spark, name)


def test_jobs_accept_a_table_source(spark, small_dir):
    from supplylens import jobs
    from supplylens.plans.saving import SAVING_BY_MAP_SQL

    got = jobs.saving_by_map(spark, _FolderSource(small_dir))
    assert normalised_rows(got.collect()) == normalised_rows(duckdb_rows(small_dir, SAVING_BY_MAP_SQL))
    assert jobs.extract_approvers(spark, _FolderSource(small_dir)).count() > 0


def test_export_everything(spark, small_dir, tmp_path):
    out = os.path.join(str(tmp_path), "exports")
    assert main(["export", "--tables", small_dir, "--out", out, "--scoped"]) == 0
    for name in ("quote_lines", "purchase_orders", "order_items", "approvers"):
        assert spark.read.option("header", "true").csv(os.path.join(out, name)).count() > 0


def test_source_outputs_never_carry_connection_text(spark, small_dir):
    from supplylens import jobs

    class _Secretive(_FolderSource):
        def __repr__(self):
            # Made-up credentials for the test.
            return "conn(url='jdbc:x://db/p', password='made-up/secret')"

    folder = jobs._out(spark, "extract_approvers", _Secretive(small_dir))
    assert "secret" not in folder and "password" not in folder
