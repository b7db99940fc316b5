"""Plan shape: filters reach the scan, columns are pruned, no Python or cross joins in reports."""

from __future__ import annotations

import pytest

from supplylens import jobs

PLAIN_REPORTS = [
    "supplier_bid_report",
    "lowest_bid_per_round",
    "saving_by_map",
    "saving_complete_bids",
    "bid_order_join",
    "round_winner",
    "supplier_participation",
    "quote_coverage",
    "procurement_trail",
    "material_spend_by_month",
    "order_approvals",
    "maps_without_orders",
    "price_spread_by_material",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bid_filters_reach_the_scan(spark, small_dir):
    from supplylens.plans.bids import real_bids
    from supplylens.sources.tables import read

    plan = _plan(real_bids(read(spark, small_dir, "quote_lines")))
    assert "PushedFilters: [IsNotNull(map_date), GreaterThan(map_date," in plan
    assert "IsNotNull(supplier_name)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "material_desc" not in scan and "observation" not in scan


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_no_python_and_no_cross_join(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_row_index_is_dense_and_ordered_across_partitions(spark):
    from pyspark.sql import functions as F

    from supplylens.operators.windows import report_row_index

    df = spark.range(0, 5000).repartition(7).select((F.col("id") * 3 % 5000).alias("k"))
    out = report_row_index(df, [F.col("k").desc()]).collect()
    assert sorted(r["row_index"] for r in out) == list(range(5000))
    by_index = sorted(out, key=lambda r: r["row_index"])
    assert [r["k"] for r in by_index] == sorted((r["k"] for r in out), reverse=True)


SHAPES = {
    # report: (largest number of shuffles, quote-line scans)
    "quote_coverage": (6, 2),
    "saving_complete_bids": (8, 2),
    # Three: each level combines map-side first, so a large map never meets in one task.
    "renegotiation_gain": (3, 1),
    "supplier_bid_report": (2, 1),
    "lowest_bid_per_round": (2, 1),
    "round_winner": (2, 1),
    "latest_order_group": (2, 0),
}


def _count_quote_scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan" in line and "quote_lines" in line)


@pytest.mark.parametrize("name", sorted(SHAPES))
def test_shuffles_and_scans(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    shuffles = sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line)
    max_shuffles, scans = SHAPES[name]
    assert shuffles <= max_shuffles, plan
    if name != "supplier_bid_report":
        assert _count_quote_scans(plan) == scans, plan


@pytest.mark.parametrize("name", ["saving_report", "latest_order_group", "price_spread_by_material",
                                  "process_stage_funnel", "quote_line_quality_check", "quote_coverage"])
def test_hash_aggregation_only(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("name", ["round_winner", "supplier_participation"])
def test_only_lowest_bids_of_a_round_are_shuffled(spark, small_dir, name):
    lines = _plan(getattr(jobs, name)(spark, small_dir)).splitlines()
    limits = [line for line in lines if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits), lines


@pytest.mark.parametrize("name", ["buyer_workload", "maps_without_orders"])
def test_distinct_counts_copy_reduced_rows_only(spark, small_dir, name):
    lines = _plan(getattr(jobs, name)(spark, small_dir)).splitlines()
    copies = [i for i, line in enumerate(lines) if "Expand" in line]
    assert copies
    for i in copies:
        # Inputs are printed below what reads them.
        below = next(line for line in lines[i:] if "Exchange" in line or "FileScan" in line)
        assert "Exchange" in below, lines
