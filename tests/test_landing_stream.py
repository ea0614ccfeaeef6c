"""The landing stream after stops: held-back days load at the next start, and a broken batch counts once."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import work_root
from tallyhouse.streaming.landing import start_landing_stream

# Small landing files made up for the test.
FILES = {
    "orders/orders_20260101.json": '{"order_id": 1, "order_timestamp": "2026-01-01T10:00:00", "customer_id": 1, "product_id": 1, '
    '"quantity": 1, "total_amount": 5.0, "currency": "USD", "status": "paid"}\n',
    "products/products_20260101.csv": "product_id,product_name\n1,Pen\n",
    "customers/customers_20260101.csv": "customer_id,first_name\n1,Ada\n",
}


def land(folder, names):
    for name in names:
        path = folder / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(FILES[name])


def test_held_back_day_loads_without_a_new_order_file(spark, tmp_path):
    wh, progress = Warehouse(spark, work_root(spark, "held-back")), work_root(spark, "held-back-stream")
    orders, products, customers = FILES
    land(tmp_path, [orders, products])
    start_landing_stream(spark, f"file://{tmp_path}", wh, progress).awaitTermination()
    assert wh.run_log() is None
    land(tmp_path, [customers])
    for _ in range(2):  # the second start finds nothing left to do
        start_landing_stream(spark, f"file://{tmp_path}", wh, progress).awaitTermination()
    assert [(row.outcome, row.order_count) for row in wh.run_log().collect()] == [("loaded", 1)]


def test_batch_stopped_before_its_commit_raises_one_alert(spark, tmp_path):
    wh, progress = Warehouse(spark, work_root(spark, "stopped")), work_root(spark, "stopped-stream")
    land(tmp_path, FILES)
    with pytest.raises(StreamingQueryException):
        start_landing_stream(spark, f"file://{tmp_path}", wh, progress, interrupt=lambda *_: True).awaitTermination()
    start_landing_stream(spark, f"file://{tmp_path}", wh, progress).awaitTermination()
    assert [row.status for row in wh.run_log().collect()] == ["LOW_VOLUME"]
    assert [row.order_id for row in wh.facts().collect()] == [1]
