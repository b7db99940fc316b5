"""Where tables come from and where results go: files, JDBC and CSV exports."""

from supplylens.sources.csv import csv_sink, csv_sink_semicolon, read_csv, report_csv_sink
from supplylens.sources.jdbc import JdbcConnection, jdbc_query_scan, jdbc_table_scan
from supplylens.sources.tables import JdbcTables, ParquetTables, TableSource

__all__ = [
    "JdbcConnection",
    "JdbcTables",
    "ParquetTables",
    "TableSource",
    "csv_sink",
    "csv_sink_semicolon",
    "jdbc_query_scan",
    "jdbc_table_scan",
    "read_csv",
    "report_csv_sink",
]
