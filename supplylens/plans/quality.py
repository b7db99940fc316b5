"""Quote-line validation with a quarantine.

Every distinct quote line is written once, with its copy count and issue
codes, into one table partitioned by verdict: ``verdict=clean`` is the
validated table and ``verdict=quarantine`` holds flagged lines. Both sides
are written by a single job from a single scan, and a rerun overwrites the
same folders with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens import schemas
from supplylens.operators.quality import quote_line_issues
from supplylens.rules import DEFAULT_RULES, ReportingRules

QUOTE_LINE_QUALITY_SQL = """
SELECT quote_id, COUNT(*) AS copies,
  list_sort(list_filter([
    CASE WHEN COUNT(*) > 1 THEN 'duplicate' END,
    CASE WHEN BOOL_OR(supplier_code = '') THEN 'empty_supplier_code' END,
    CASE WHEN BOOL_OR(line_total < 0) THEN 'negative_total' END,
    CASE WHEN BOOL_OR(map_date IS NULL) THEN 'no_map_date' END,
    CASE WHEN BOOL_OR(map_number IS NULL) THEN 'no_map_number' END,
    CASE WHEN BOOL_OR(supplier_code IS NULL) THEN 'no_supplier_code' END,
    CASE WHEN BOOL_OR(supplier_name IS NULL) THEN 'no_supplier_name' END,
    CASE WHEN BOOL_OR(line_total IS NULL) THEN 'null_total' END,
    CASE WHEN BOOL_OR(supplier_name LIKE 'MC -%' OR supplier_name LIKE 'SEEL%') THEN 'placeholder' END,
    CASE WHEN BOOL_OR(quoted_at < round_opened_at) THEN 'quoted_before_open' END,
    CASE WHEN BOOL_OR(line_total = 0) THEN 'zero_total' END
  ], lambda x: x IS NOT NULL)) AS issues
FROM quote_lines GROUP BY quote_id
"""


CHECKED = T.StructType(
    [
        *schemas.QUOTE_LINES.fields,
        T.StructField("copies", T.LongType()),
        T.StructField("issues", T.ArrayType(T.StringType())),
        T.StructField("verdict", T.StringType()),
    ]
)


def quality_table(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Distinct quote lines with ``copies``, ``issues`` and ``verdict`` (clean or quarantine)."""
    checked = quote_line_issues(quotes, rules)
    return checked.withColumn("verdict", F.when(F.size("issues") == 0, "clean").otherwise("quarantine"))


def write_quality_tables(quotes: DataFrame, path: str, rules: ReportingRules = DEFAULT_RULES) -> None:
    """Write the validated and quarantined lines under ``path``, one job, replacing the previous run."""
    quality_table(quotes, rules).write.mode("overwrite").partitionBy("verdict").parquet(path)


def checked_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines written by :func:`write_quality_tables`; none if the source was empty."""
    return spark.read.schema(CHECKED).parquet(path)


def validated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Clean quote lines, one copy each."""
    return checked_lines(spark, path).where("verdict = 'clean'").drop("copies", "issues", "verdict")


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Flagged quote lines with their copy count and issues."""
    return checked_lines(spark, path).where("verdict = 'quarantine'").drop("verdict")
