"""Merging quote-line deliveries: any order, re-delivery and restart never duplicate or lose a line."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.plans.upsert import merge_quote_lines, merged_batches, quote_line_table, read_merged
from supplylens.sources.ledger import Ledger


def _batches(spark, base):
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{base}/quote_lines.parquet")
    ranked = quotes.withColumn("_t", F.ntile(3).over(Window.orderBy("quote_id")))
    parts = [ranked.where(F.col("_t") == i).drop("_t") for i in (1, 2, 3)]
    # Overlap: the second delivery repeats part of the first.
    parts[1] = parts[1].unionByName(parts[0].limit(25))
    return quotes, parts


def _distinct_rows(df):
    return sorted(df.distinct().collect(), key=lambda r: r["quote_id"])


def test_batches_in_any_order_and_redelivered(spark, odd_dir, tmp_path):
    quotes, (b1, b2, b3) = _batches(spark, odd_dir)
    target = os.path.join(str(tmp_path), "merged")
    merge_quote_lines(spark, b2, target, "b2")
    merge_quote_lines(spark, b3, target, "b3")
    merge_quote_lines(spark, b1, target, "b1")
    assert merge_quote_lines(spark, b1, target, "b1") == 0
    assert merge_quote_lines(spark, b1, target, "b1-again") == 0
    merged = read_merged(spark, target)
    assert merged.count() == merged.select("quote_id").distinct().count()
    assert sorted(merged.collect(), key=lambda r: r["quote_id"]) == _distinct_rows(quotes)
    log = {r["batch_id"]: r["rows"] for r in merged_batches(spark, target).collect()}
    assert set(log) == {"b1", "b2", "b3", "b1-again"}
    assert log["b1-again"] == 0
    assert sum(log.values()) == merged.count()


def test_restart_after_a_stopped_merge(spark, small_dir, tmp_path):
    quotes, (b1, b2, _) = _batches(spark, small_dir)
    target = os.path.join(str(tmp_path), "merged")
    merge_quote_lines(spark, b1, target, "b1")
    # A merge of b2 that stopped after writing, before committing.
    table = quote_line_table(target)
    b2.write.parquet(f"{table.data_path}/key=b2/attempt=stopped")
    assert read_merged(spark, target).count() == b1.select("quote_id").distinct().count()
    merge_quote_lines(spark, b2, target, "b2")
    merged = read_merged(spark, target)
    expected = b1.unionByName(b2).select("quote_id").distinct().count()
    assert merged.count() == expected
    assert merged.select("quote_id").distinct().count() == expected


def test_merge_skips_batches_outside_the_delivery_range(spark, small_dir, tmp_path):
    quotes, (b1, b2, b3) = _batches(spark, small_dir)
    target = os.path.join(str(tmp_path), "merged")
    merge_quote_lines(spark, b1, target, "b1")
    table = quote_line_table(target)
    lo, hi = b3.agg(F.min("quote_id"), F.max("quote_id")).first()
    # The first third holds only smaller ids, so reading b3's range skips it.
    assert table.read(spark, within=(lo, hi)).count() == 0
    log = {r["key"]: (r["lo"], r["hi"]) for r in table.log(spark).collect()}
    b1_lo, b1_hi = b1.agg(F.min("quote_id"), F.max("quote_id")).first()
    assert log["b1"] == (b1_lo, b1_hi)
    merge_quote_lines(spark, b3, target, "b3")
    merge_quote_lines(spark, b2, target, "b2")
    merged = read_merged(spark, target)
    assert merged.count() == quotes.select("quote_id").distinct().count()


def test_only_lines_with_copies_are_compared_whole(spark, odd_dir, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(Ledger, "append", lambda self, df, *args, **kwargs: written.append(df) or 0)
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{odd_dir}/quote_lines.parquet")
    merge_quote_lines(spark, quotes, str(tmp_path), "all")
    lines = written[0]._jdf.queryExecution().executedPlan().toString().splitlines()
    wide = [i for i, line in enumerate(lines) if "HashAggregate" in line and "observation" in line]
    assert wide
    for i in wide:
        # Inputs are printed below what reads them.
        below = next(line for line in lines[i:] if "Join" in line or "Scan" in line)
        assert "LeftSemi" in below, lines
    assert _distinct_rows(written[0]) == _distinct_rows(quotes)
    assert written[0].count() == quotes.select("quote_id").distinct().count()
