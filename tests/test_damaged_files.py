"""Landing files damaged on purpose by the test: each fails its own day, in the range load and in the stream."""

import datetime as dt
import os

import pytest

from tallyhouse.plans.landing_load import load_landing_range, outcomes_by_feed
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import work_root
from tallyhouse.streaming.landing import start_landing_stream

GOOD = '{"order_id": %d, "order_timestamp": "2026-01-0%dT10:00:00", "customer_id": 1, "product_id": 1, "quantity": 1, "total_amount": 5.0, "currency": "USD", "status": "paid"}\n'
CUSTOMERS = "customer_id,first_name\n1,Ada\n"
DAMAGE = {
    "overlong row": ("customers", CUSTOMERS + "2,Bo,,lost\n"),
    "zero bytes": ("customers", ""),
    "unknown column": ("customers", "customer_id,shoe_size\n1,40\n"),
    "cut line": ("orders", GOOD % (1, 1) + '{"order_id": 2, "order_ti'),
    "cut line after an array": ("orders", f'[\n{GOOD % (1, 1)}]\n{{"order_id": 2'),
    "no number": ("orders", GOOD % (1, 1) + (GOOD % (2, 1)).replace("5.0", '"five"')),
}


def landing(tmp_path, damage):
    feed, text = DAMAGE[damage]
    for day in (1, 2):
        files = {"customers": CUSTOMERS, "products": "product_id,product_name\n1,Pen\n", "orders": GOOD % (day, day)}
        if day == 1:
            files[feed] = text
        for name, content in files.items():
            path = tmp_path / "landing" / name / f"{name}_2026010{day}.{'json' if name == 'orders' else 'csv'}"
            os.makedirs(path.parent, exist_ok=True)
            path.write_text(content)
    return f"file://{tmp_path}"


@pytest.mark.parametrize("damage", DAMAGE)
def test_range_load_loses_only_the_damaged_day(spark, tmp_path, damage):
    wh = Warehouse(spark, work_root(spark, "damaged"))  # nothing exists there yet
    result = load_landing_range(wh, landing(tmp_path, damage), dt.date(2026, 1, 1), dt.date(2026, 1, 2))
    assert [row["outcome"] for row in result.rows] == ["failed_staging", "loaded"]
    assert [row.order_id for row in wh.facts().collect()] == [2]
    assert {row.ds.day: row.bad_feeds for row in outcomes_by_feed(result).collect()} == {1: [DAMAGE[damage][0]], 2: []}


@pytest.mark.parametrize("damage", DAMAGE)
def test_stream_loses_only_the_damaged_day(spark, tmp_path, damage):
    wh = Warehouse(spark, work_root(spark, "damaged"))
    start_landing_stream(spark, landing(tmp_path, damage), wh, work_root(spark, "damaged-stream")).awaitTermination()
    assert {row.ds.day: row.outcome for row in wh.run_log().collect()} == {1: "failed_staging", 2: "loaded"}
    assert [row.order_id for row in wh.facts().collect()] == [2]
