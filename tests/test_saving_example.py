"""A small hand-computed case that tells the three saving definitions apart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from supplylens import schemas
from supplylens.plans import saving
from supplylens.plans.bids import supplier_bid_report

OPENED_1 = dt.datetime(2024, 5, 1, 8, 0)
OPENED_2 = dt.datetime(2024, 5, 10, 8, 0)
MAP_DATE = dt.datetime(2024, 4, 20, 10, 0)


def _line(qid, rid, seq, opened, item, code, name, total):
    # Made-up quote line of map 100 (id 1), two items requested.
    return (
        qid, 1, 101, 100, MAP_DATE, 7, rid, seq, opened, item, 1, 500 + item, f"M{item}", "item", "UN",
        D("1.0000"), code, name, opened, total, total, None, "30 DDL", None,
    )


@pytest.fixture()
def tables(spark):
    lines = [
        # Round 1: A prices both items (30), B prices only item 1 (12), placeholder bids 5.
        _line(1, 11, 1, OPENED_1, 1, "F00001", "ALFA LTDA", D("10")),
        _line(2, 11, 1, OPENED_1, 2, "F00001", "ALFA LTDA", D("20")),
        _line(3, 11, 1, OPENED_1, 1, "F00002", "BETA SA", D("12")),
        _line(4, 11, 1, OPENED_1, 2, "F00002", "BETA SA", D("0")),
        _line(5, 11, 1, OPENED_1, 1, None, "SEEL1", D("5")),
        _line(6, 11, 1, OPENED_1, 2, None, "SEEL1", D("0")),
        # Round 2: A 25, B 28.
        _line(7, 12, 2, OPENED_2, 1, "F00001", "ALFA LTDA", D("10")),
        _line(8, 12, 2, OPENED_2, 2, "F00001", "ALFA LTDA", D("15")),
        _line(9, 12, 2, OPENED_2, 1, "F00002", "BETA SA", D("14")),
        _line(10, 12, 2, OPENED_2, 2, "F00002", "BETA SA", D("14")),
    ]
    day1, day3 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 3)

    def order(oid, when, gross, total):
        return (oid, oid, 1, 100, when, "A", 7, "F00001", "ALFA LTDA", "30 DDL",
                D(gross), D("0"), D("0"), D(total), when, "Recife", "N")

    orders = [order(1, day1, "20", "21"), order(2, day1, "5", "6"), order(3, day3, "7", "8")]
    return (
        spark.createDataFrame(lines, schemas.QUOTE_LINES),
        spark.createDataFrame(orders, schemas.PURCHASE_ORDERS),
    )


def test_round_level_report_uses_latest_order_date(tables):
    quotes, orders = tables
    rows = {r["round_id"]: r for r in saving.saving_report(quotes, orders).collect()}
    assert set(rows) == {11, 12}
    assert rows[11]["lowest_bid"] == D("12") and rows[12]["lowest_bid"] == D("25")
    assert all(r["order_date"] == dt.datetime(2024, 6, 3) and r["total_oc"] == D("7") for r in rows.values())


def test_bid_order_pairs_keep_every_date(tables):
    quotes, orders = tables
    pairs = {(r["round_id"], r["order_date"].day): r["total_oc"] for r in saving.bid_order_pairs(quotes, orders).collect()}
    assert pairs == {(11, 1): D("25"), (11, 3): D("7"), (12, 1): D("25"), (12, 3): D("7")}


def test_map_level_saving_against_cheapest_opening_bid(tables):
    quotes, orders = tables
    (row,) = saving.saving_by_map(quotes, orders).collect()
    assert (row["baseline"], row["order_total"], row["saving"]) == (D("12"), D("35"), D("23"))
    assert row["saving_ratio"] == pytest.approx(23 / 12)


def test_complete_bids_ignore_partial_offers(tables):
    quotes, orders = tables
    (row,) = saving.saving_complete_bids(quotes, orders).collect()
    assert (row["baseline"], row["saving"]) == (D("30"), D("5"))
    assert row["saving_ratio"] == pytest.approx(5 / 30)


def test_placeholder_bidders_never_count(tables):
    quotes, _ = tables
    names = {r["supplier_name"] for r in supplier_bid_report(quotes).collect()}
    assert names == {"ALFA LTDA", "BETA SA"}
