"""Exports of tables kept under a source's own column names."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from supplylens.__main__ import main
from supplylens.plans.mapped import Mapping, column_report, mapped_export
from supplylens.sources.tables import ParquetTables


def _orders(spark, small_dir, folder, *dropped, **more):
    orders = spark.read.parquet(f"{small_dir}/source_orders.parquet").drop(*dropped)
    orders.withColumns({name: F.lit(value) for name, value in more.items()}).write.parquet(f"{folder}/orders.parquet")


def test_command_line_export_by_a_mapping_file(spark, small_dir, tmp_path, capsys):
    # The column "brand new" is made up for the test.
    _orders(spark, small_dir, tmp_path, **{"brand new": "a;b"})
    columns = {"ID": "order_id", "IdUsuInc": "created_by", "data": "order_date"}
    (tmp_path / "names.json").write_text(json.dumps({"purchase_orders": {"table": "orders", "columns": columns}}))
    out = tmp_path / "out"
    assert main(["export", "--tables", str(tmp_path), "--mapping", str(tmp_path / "names.json"), "--out", str(out)]) == 0
    written = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(str(out / "purchase_orders"))
    assert written.columns[:3] == ["order_id", "order_date", "created_by"] and written.columns[-1] == "brand new"
    assert f"brand new -> brand new: {written.count()} filled" in capsys.readouterr().out


def test_a_wrong_mapping_replaces_nothing(spark, small_dir, tmp_path):
    _orders(spark, small_dir, tmp_path, order_number=1)
    source, out = ParquetTables(str(tmp_path)), str(tmp_path / "out")
    good = Mapping("orders", {"id": "order_id", "IdUsuInc": "created_by", "data": "order_date"})
    mapped_export(spark, source, out, {"purchase_orders": good})
    before = sorted(p.name for p in (tmp_path / "out" / "purchase_orders").iterdir())
    for columns, message in (
        ({"nowhere": "map_id"}, "nowhere"),
        ({"NumOC": "order_number"}, "order_number"),
        ({"NumOC": "no_such_column"}, "no_such_column"),
    ):
        wrong = {"purchase_orders": Mapping("orders", good.columns | columns)}
        with pytest.raises(ValueError, match=message):
            mapped_export(spark, source, out, wrong)
    assert before == sorted(p.name for p in (tmp_path / "out" / "purchase_orders").iterdir())


def test_columns_are_counted_without_nulls(spark):
    rows = spark.createDataFrame([(1, ""), (1, None), (2, ""), (2, "a "), (3, "a")], "`a.b` int, c string")
    got = [tuple(r) for r in column_report(rows, "x", ["A", "C"]).orderBy("position").collect()]
    assert got == [("x", 1, "A", "a.b", 5, 3), ("x", 2, "C", "c", 4, 3)]
    none = column_report(rows.where("c = 'b'"), "x", ["A", "C"]).orderBy("position").collect()
    assert [tuple(r)[-2:] for r in none] == [(0, 0), (0, 0)]
