"""Live sales against one pass over all records; the orders are made up at random for the test."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.streaming import live_sales
from tests.feeds_fixture import ORDER_FEED_DDL, _o
from tests.test_day_order import DAYS, STORED, random_orders
from tallyhouse.schemas import FACT_DDL


def expected_sales(orders, failed):
    standing = {row[0]: [row[2], row[7], row[5], row[6]] for row in STORED}
    for _, ds, order, written, _, _, quantity, amount, currency, _ in sorted(orders, key=lambda row: (row[1], row[0])):
        if ds in failed or order is None or quantity <= 0:
            continue
        first = standing.get(order, [dt.date.fromisoformat(written), currency])
        standing[order] = [*first[:2], int(quantity), amount]
    found = defaultdict(lambda: [0, 0, Decimal(0)])
    for date, currency, quantity, amount in standing.values():
        found[date, currency] = [found[date, currency][0] + 1, found[date, currency][1] + quantity, found[date, currency][2] + amount]
    return {(*key, *sums) for key, sums in found.items()}


def test_sales_do_not_depend_on_order_or_crashes(spark, tmp_path, monkeypatch):
    orders = random_orders(5)
    random.Random(6).shuffle(orders)
    # the amount that fails the third day comes last, without an order id
    parts = [orders[:15], orders[15:30], orders[30:], [_o(999, DAYS[2], None, "2025-12-03", 1, 10, 1, "10000000000", "USD", "x")]]
    stored = spark.createDataFrame(STORED, FACT_DDL)
    state, source = f"{tmp_path}/state", f"{tmp_path}/orders"

    def follow():
        stream = spark.readStream.schema(ORDER_FEED_DDL).parquet(source)
        live_sales.stream_live_sales(spark, stream, stored, state, f"{tmp_path}/checkpoint").awaitTermination()

    commit = live_sales._commit
    for number, rows in enumerate(parts):
        spark.createDataFrame(rows, ORDER_FEED_DDL).write.mode("append").parquet(source)
        if number == 1:
            def broken(*args):
                raise OSError("stopped before the commit")

            monkeypatch.setattr(live_sales, "_commit", broken)
            with pytest.raises(StreamingQueryException):
                follow()
            monkeypatch.setattr(live_sales, "_commit", commit)
        follow()
        so_far = [row for part in parts[: number + 1] for row in part]
        assert {tuple(row) for row in live_sales.live_sales(spark, stored, state).collect()} == expected_sales(so_far, {DAYS[2]} if number == 3 else set())
