"""The quality check splits clean lines from flagged ones, one copy each, and reruns to the same tables."""

from __future__ import annotations

import os

from supplylens import schemas
from supplylens.plans.quality import quarantined_lines, validated_lines, write_quality_tables


def test_split_and_rerun(spark, odd_dir, tmp_path):
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{odd_dir}/quote_lines.parquet")
    path = os.path.join(str(tmp_path), "quality")
    write_quality_tables(quotes, path)
    clean, flagged = validated_lines(spark, path), quarantined_lines(spark, path)
    distinct_ids = quotes.select("quote_id").distinct().count()
    assert clean.count() + flagged.count() == distinct_ids
    assert clean.select("quote_id").distinct().count() == clean.count()
    assert flagged.where("size(issues) = 0").count() == 0
    assert flagged.where("array_contains(issues, 'duplicate')").count() > 0
    assert set(clean.columns) == set(schemas.QUOTE_LINES.fieldNames())
    before = sorted(flagged.collect(), key=lambda r: r["quote_id"])
    write_quality_tables(quotes, path)
    assert sorted(quarantined_lines(spark, path).collect(), key=lambda r: r["quote_id"]) == before
