"""Hand-computed answers for cases that once went wrong. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens import jobs, schemas
from supplylens.functions.money import money_product
from supplylens.operators.filters import filter_by_keys
from supplylens.operators.graph import connected_components
from supplylens.plans import analytics
from supplylens.sources.csv import csv_sink, read_csv
from supplylens.sources.tables import read


def _quotes(spark, rows):
    """Quote lines with the given columns; the others are null."""
    names = schemas.QUOTE_LINES.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schemas.QUOTE_LINES)


def test_every_delivery_is_merged(spark, small_dir, tmp_path):
    quotes = read(spark, small_dir, "quote_lines")
    target = str(tmp_path / "quote_lines.parquet")
    ids = {r[0] for r in quotes.select("quote_id").distinct().collect()}
    for half in (0, 1):
        quotes.where(F.col("quote_id") % 2 == half).write.mode("append").parquet(target)
        merged = jobs.quote_lines_upsert(spark, str(tmp_path))
    assert sorted(r[0] for r in merged.select("quote_id").collect()) == sorted(ids)
    assert jobs.quote_lines_upsert(spark, str(tmp_path)).count() == len(ids)


def test_long_chain_is_one_component(spark):
    n = 600
    # Numbered from both ends inwards, so that small ids lie far apart.
    ids = [i // 2 if i % 2 == 0 else n - 1 - i // 2 for i in range(n)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in ids], "node long")
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {0}


def test_drill_down_by_round_alone(spark, small_dir):
    quotes = read(spark, small_dir, "quote_lines")
    last = quotes.agg(F.max(F.struct("map_number", "round_id")).alias("m")).first()["m"]["round_id"]
    want = quotes.where(F.col("round_id") == last).count()
    assert filter_by_keys(quotes, round_ids=[last]).count() == want > 0


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["\\N", None, "", " ", '"', '""', "a;b,c", "line\nbreak", "\\", "null", "é "]
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("t", T.StringType())])
    rows = spark.createDataFrame(list(enumerate(texts)), schema)
    for sep in ",;":
        csv_sink(rows, str(tmp_path / "t"), sep)
        assert [r["t"] for r in read_csv(spark, str(tmp_path / "t"), schema, sep).orderBy("n").collect()] == texts


def test_quantiles_are_exact_prices(spark):
    price = Decimal("123456789.123456789")
    rows = _quotes(spark, [{"quote_id": i, "material_id": 1, "unit_price": price, "supplier_name": "A"} for i in range(5)])
    got = analytics.approx_price_quantiles(rows).first()
    assert (got["quotes"], got["p50"], got["p90"]) == (5, price, price)


def test_quality_check_of_an_empty_table(spark, tmp_path):
    _quotes(spark, []).write.parquet(str(tmp_path / "quote_lines.parquet"))
    assert jobs.quote_line_quality_check(spark, str(tmp_path)).count() == 0


def test_wide_prices_times_quantities(spark):
    schema = "p decimal(28,9), q decimal(38,4)"
    rows = [(Decimal("123456789012.5"), Decimal("2.5000")), (Decimal("-1.000000001"), Decimal("3.0000")), (None, Decimal(1))]
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(money_product("p", "q")).collect()]
    assert got == [Decimal("308641972531.25"), Decimal("-3.000000003"), None]


def test_replaced_source_file_gives_full_totals(spark, small_dir, tmp_path):
    import shutil

    whole = read(spark, small_dir, "quote_lines")
    target = tmp_path / "quote_lines.parquet"
    part = tmp_path / "part"
    whole.where("map_id % 2 = 0").coalesce(1).write.parquet(str(part))
    shutil.copy(next(part.glob("*.parquet")), target)
    before = jobs.streaming_supplier_bid_totals(spark, str(tmp_path)).count()
    shutil.copy(f"{small_dir}/quote_lines.parquet", target)
    after = jobs.streaming_supplier_bid_totals(spark, str(tmp_path)).count()
    assert before < after == jobs.streaming_supplier_bid_totals(spark, small_dir).count()
