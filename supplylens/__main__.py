"""Command line: list the reports or run one.

    python -m supplylens list
    python -m supplylens run saving_report --tables /data/purchasing --out /exports/saving
    python -m supplylens run supplier_bid_report --tables /data/purchasing --show 20
    python -m supplylens export --tables /data/purchasing --out /exports --scoped
    python -m supplylens export --jdbc-url jdbc:... --jdbc-user reader --jdbc-password-env DB_PASSWORD --out /exports
    python -m supplylens export --tables /data/source --mapping names.json --out /exports
    python -m supplylens stream --source /landing/quote_lines --root /state/bids --every "5 minutes"

``--out`` writes the result as Parquet (or CSV with ``--format csv``),
replacing the previous output; without it the first rows are printed.
``--mapping`` exports a source's own tables under our column names, with every
further column: the file says ``{"purchase_orders": {"table": "source_orders",
"columns": {"id": "order_id", ...}}}``; without a file, the purchasing system's
names are taken.
Extra Spark settings go in ``--conf key=value`` (repeatable).
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from supplylens import jobs
from supplylens.sources.jdbc import JdbcConnection
from supplylens.sources.tables import JdbcTables, ParquetTables, TableSource


def available_jobs() -> dict[str, object]:
    """Public job functions of :mod:`supplylens.jobs`, by name."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "base_dir"]:
            found[name] = fn
    return found


def export_source(args: argparse.Namespace) -> TableSource:
    """Where the tables come from: a folder, or a database reached with the login given."""
    if args.tables:
        return ParquetTables(args.tables)
    password = os.environ[args.jdbc_password_env] if args.jdbc_password_env else None
    return JdbcTables(JdbcConnection(args.jdbc_url, args.jdbc_user, password, args.jdbc_driver))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supplylens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    export = sub.add_parser("export", help="export every dataset as CSV folders")
    origin = export.add_mutually_exclusive_group(required=True)
    origin.add_argument("--tables", help="folder holding <table>.parquet")
    origin.add_argument("--jdbc-url", help="database to read the tables from")
    export.add_argument("--jdbc-user")
    export.add_argument("--jdbc-password-env", help="environment variable holding the database password")
    export.add_argument("--jdbc-driver", help="driver class")
    export.add_argument("--out", required=True, help="folder receiving one CSV folder per dataset")
    export.add_argument(
        "--mapping", nargs="?", const="", help="export tables under the source's names; JSON file of tables and columns"
    )
    export.add_argument("--scoped", action="store_true", help="apply the reporting scope where a dataset has one")
    export.add_argument("--master", default=None)
    export.add_argument("--conf", action="append", default=[])
    stream = sub.add_parser("stream", help="keep bid totals and lowest bids current from quote-line files")
    stream.add_argument("--source", required=True, help="folder (or glob) of quote-line Parquet files")
    stream.add_argument("--root", required=True, help="shared folder for the stream's state and results")
    stream.add_argument("--every", default="1 minute", help="trigger interval")
    stream.add_argument("--once", action="store_true", help="process what is there now and stop")
    stream.add_argument("--master", default=None)
    stream.add_argument("--conf", action="append", default=[])
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {summary}")
        return 0
    if args.command == "run" and args.job not in found:
        parser.error(f"unknown report {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    from supplylens.sources.csv import csv_sink

    builder = SparkSession.builder.appName(f"supplylens-{getattr(args, 'job', args.command)}")
    if args.master:
        builder = builder.master(args.master)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.command == "stream":
        from supplylens.streaming.bids import run_bid_stream, start_bid_stream

        if args.once:
            run_bid_stream(spark, args.source, args.root)
        else:
            start_bid_stream(spark, args.source, args.root, every=args.every).awaitTermination()
        return 0
    if args.command == "export" and args.mapping is not None:
        from supplylens.plans.mapped import mapped_export, read_mapping

        mappings = read_mapping(args.mapping) if args.mapping else None
        report = mapped_export(spark, export_source(args), args.out, mappings).orderBy("dataset", "position")
        for row in report.toLocalIterator():
            print(f"{row.dataset:24s} {row.source_column} -> {row.column_name}: {row.filled} filled")
        return 0
    if args.command == "export":
        from supplylens.plans.extracts import run_all_extracts

        folders = run_all_extracts(spark, export_source(args), args.out, scoped=True if args.scoped else None)
        for name, folder in folders.items():
            print(f"{name:24s} {folder}")
        return 0
    result = found[args.job](spark, args.tables)
    if args.out:
        if args.format == "csv":
            csv_sink(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
