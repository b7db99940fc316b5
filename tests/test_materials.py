"""Material and award reports against brute force, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from decimal import Decimal
from itertools import combinations

import pytest

from supplylens import schemas
from supplylens.plans import negotiation

DAY = dt.datetime(2024, 5, 1)


def frame(spark, schema, rows):
    """Rows given by some of the columns; the others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def parts(text: str) -> set[str]:
    plain = "".join(c for c in unicodedata.normalize("NFD", text.upper()) if not unicodedata.combining(c))
    plain = " ".join(plain.split())
    return {plain[i : i + 3] for i in range(max(len(plain) - 2, 1))} if plain else set()


@pytest.mark.parametrize("most", [1, 2, 3, 5])
def test_awards_equal_trying_every_choice(spark, most):
    draw = random.Random(most)
    rows = []
    for number in range(12):
        for supplier in "ABCDEF"[: draw.randrange(1, 7)]:
            for item in range(4):
                total = draw.choice([None, 0, 3, 4, 5, 6]) if number else 4
                rows.append({
                    "quote_id": len(rows), "map_id": number // 2, "round_id": number, "map_item_id": item,
                    "supplier_name": supplier, "line_total": None if total is None else Decimal(total), "map_date": DAY,
                })
    rows += [rows[3], {**rows[5], "quote_id": -1, "supplier_name": "SEEL1", "line_total": Decimal(1)}]
    want = {}
    for number in range(12):
        offers = {}
        for r in rows[:-2]:
            if r["round_id"] == number and r["line_total"]:
                offers[r["supplier_name"], r["map_item_id"]] = r["line_total"]
        names = sorted({s for s, _ in offers})
        for size in range(1, most + 1):
            for chosen in combinations(names, size):
                lowest = [min((offers[s, i] for s in chosen if (s, i) in offers), default=None) for i in range(4)]
                if None not in lowest:
                    award = (sum(lowest), size, list(chosen))
                    want[number] = min(want.get(number, award), award)
    got = negotiation.award_to_few_suppliers(frame(spark, schemas.QUOTE_LINES, rows), most).collect()
    assert {r["round_id"]: (r["best_total"], len(r["suppliers"]), r["suppliers"]) for r in got} == want
    assert {r["items"] for r in got} == {4}


def test_awards_with_a_nameless_supplier_repeated_lines_and_a_missing_round(spark):
    offers = [(1, "", 5), (1, "B", 4), (2, "", 1), (2, "B", 3), (2, "C", 2), (3, "C", 1), (3, "", 9)]
    rows = [
        {"quote_id": i, "map_id": 1, "round_id": number, "map_item_id": item, "supplier_name": name, "line_total": Decimal(total), "map_date": DAY}
        for number in (1, None) for i, (item, name, total) in enumerate(offers)
    ]
    got = lambda most: [tuple(r) for r in negotiation.award_to_few_suppliers(frame(spark, schemas.QUOTE_LINES, rows * 2), most).collect()]
    assert got(1) == [(1, 1, 3, Decimal(15), [""])]
    assert got(2) == [(1, 1, 3, Decimal(7), ["", "C"])]
    assert got(3) == [(1, 1, 3, Decimal(6), ["", "B", "C"])]


def test_offers_of_a_choice_of_suppliers_are_shuffled_once(spark):
    line = {"quote_id": 1, "map_id": 1, "round_id": 1, "map_item_id": 1, "supplier_name": "A", "line_total": Decimal(1), "map_date": DAY}
    plan = negotiation.award_to_few_suppliers(frame(spark, schemas.QUOTE_LINES, [line]))._jdf.queryExecution().executedPlan().toString()
    by_choice = [x for x in plan.splitlines() if "Exchange hashpartitioning(" in x and "suppliers#" in x.split("),")[0]]
    assert len(by_choice) == 1


def purchases(spark, prices, factor=1):
    """One purchase a day of material 7, each with an order of its own."""
    orders = [{"order_id": i, "order_number": i, "status": "A", "order_date": DAY + dt.timedelta(days=i)} for i in range(len(prices))]
    items = [{"order_item_id": i, "order_id": i, "material_id": 7, "unit_price": None if p is None else Decimal(p * factor)} for i, p in enumerate(prices)]
    return frame(spark, schemas.ORDER_ITEMS, items), frame(spark, schemas.PURCHASE_ORDERS, orders)
