"""CSV exports read back exactly; the single-file report keeps order and header."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens.sources.csv import csv_sink, read_csv, read_report_csv, report_csv_sink

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(28, 9)),
    ]
)

# Made-up rows that exercise every value a plain CSV export would damage.
ODD_ROWS = [
    (1, None, None, None),
    (2, "", dt.datetime(2024, 1, 1, 0, 0, 0, 1), Decimal("0E-9")),
    (3, "  outer spaces  ", dt.datetime(2023, 12, 31, 9, 0, 0, 123456), Decimal("-1.000000001")),
    (4, 'quote " inside; and, separators', dt.datetime(2025, 8, 15, 23, 59, 59, 999999), Decimal("1234567890123456789.123456789")),
    (5, "line\nbreak\r\nand ação ç", dt.datetime(2024, 4, 1), Decimal("1")),
    (6, '"', None, Decimal("0.5")),
    (6, '"', None, Decimal("0.5")),
]


def _fresh(tmp_path, name):
    return os.path.join(str(tmp_path), name)


def test_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    for sep in (",", ";"):
        path = _fresh(tmp_path, f"out{sep == ';'}")
        csv_sink(df, path, sep=sep)
        back = read_csv(spark, path, SCHEMA, sep=sep)
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_second_run_replaces_the_first(spark, tmp_path):
    path = _fresh(tmp_path, "replace")
    csv_sink(spark.createDataFrame(ODD_ROWS, SCHEMA), path)
    csv_sink(spark.createDataFrame(ODD_ROWS[:2], SCHEMA), path)
    assert read_csv(spark, path, SCHEMA).count() == 2


def test_files_of_a_large_part_stay_small(spark, tmp_path):
    path = _fresh(tmp_path, "large")
    rows = spark.range(0, 250_000, 1, 1).selectExpr("id", "'line\\nbreak' AS text")
    csv_sink(rows, path)
    back = read_csv(spark, path, rows.schema)
    held = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sorted(held) == [50_000, 100_000, 100_000]
    assert back.distinct().count() == 250_000


def test_extracted_quote_lines_lie_in_small_files(spark, small_dir, monkeypatch):
    from supplylens import jobs

    monkeypatch.setattr("supplylens.sources.csv.ROWS_PER_FILE", 200)
    held = jobs.extract_quote_lines(spark, small_dir).groupBy(F.input_file_name()).count().collect()
    assert len(held) > 1
    assert max(r["count"] for r in held) == 200


def test_every_dataset_is_exported_in_small_files(spark, small_dir, tmp_path, monkeypatch):
    from supplylens.plans.extracts import export_report
    from supplylens.sources.tables import ParquetTables

    monkeypatch.setattr("supplylens.sources.csv.ROWS_PER_FILE", 50)
    for row in export_report(spark, ParquetTables(small_dir), str(tmp_path)).collect():
        back = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{tmp_path}/{row['dataset']}")
        held = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
        assert sum(held) == row["exported_rows"] > 0
        assert max(held) <= 50, row["dataset"]


def test_report_file_is_one_ordered_file(spark, tmp_path):
    rows = [(i, f"r{i}", None, Decimal(i)) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7).orderBy("id")
    target = _fresh(tmp_path, "report.csv")
    report_csv_sink(df, target, ["", "text", "at", "amount"], staging_dir=str(tmp_path))
    with open(target, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ";text;at;amount"
    assert [int(line.split(";")[0]) for line in lines[1:]] == list(range(200))
    back = read_report_csv(spark, target, SCHEMA)
    assert back.count() == 200


def test_empty_report_is_header_only(spark, tmp_path):
    df = spark.createDataFrame([], SCHEMA).orderBy("id")
    target = _fresh(tmp_path, "empty.csv")
    report_csv_sink(df, target, ["", "text", "at", "amount"], staging_dir=str(tmp_path))
    with open(target, encoding="utf-8") as fh:
        assert fh.read() == ";text;at;amount\n"
    report_csv_sink(df, target, ["", "text", "at", "amount"], staging_dir=str(tmp_path))
    with open(target, encoding="utf-8") as fh:
        assert fh.read() == ";text;at;amount\n"


def test_sorted_bids_are_written_in_global_order(spark, small_dir):
    import glob

    from supplylens import jobs
    from supplylens.session import output_dir, path_token

    jobs.sort_bids(spark, small_dir)
    folder = output_dir(spark, "sort_bids", path_token(small_dir)).removeprefix("file:")
    keys = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        rows = spark.read.option("header", "true").option("sep", ";").option("multiLine", "true").csv(part).collect()
        keys += [
            (r["map_number"] is not None, int(r["map_number"]) if r["map_number"] not in (None, "\\N") else None, int(r["round_id"]))
            for r in rows
        ]
    normalised = [(k[1] is not None, k[1] or 0, k[2]) for k in keys]
    assert normalised == sorted(normalised)
    assert len(keys) > 0


def test_saving_report_files(spark, small_dir):
    from supplylens import jobs
    from supplylens.session import output_dir, path_token

    report = jobs.saving_report(spark, small_dir)
    path = output_dir(spark, "saving_report", path_token(small_dir)).removeprefix("file:") + "/saving_report.csv"
    with open(path, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "mapa;data;total_oc;valor_min"
    assert len(lines) == report.count() + 1
    maps = [int(line.split(";")[0]) for line in lines[1:]]
    assert maps == sorted(maps, reverse=True)
    exported = jobs.saving_report_export(spark, small_dir)
    export_path = output_dir(spark, "saving_report_export", path_token(small_dir)).removeprefix("file:") + "/saving_report.csv"
    with open(export_path, encoding="utf-8") as fh:
        export_lines = fh.read().splitlines()
    assert export_lines[0] == ";mapa;data;total_oc;valor_min"
    assert [int(line.split(";")[0]) for line in export_lines[1:]] == list(range(exported.count()))
