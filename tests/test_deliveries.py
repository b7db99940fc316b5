from __future__ import annotations

import duckdb
import pytest
from conftest import normalised_rows

from supplylens import jobs
from supplylens.plans.deliveries import OVERDUE_DELIVERIES_SQL


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_overdue_deliveries_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for name in ("source_orders", "order_items"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.execute(OVERDUE_DELIVERIES_SQL).fetchall()
    assert normalised_rows(jobs.overdue_deliveries(spark, folder).collect()) == normalised_rows(want)
    assert want
