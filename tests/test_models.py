"""Models use only what was known at the time."""

import datetime as dt

from tallyhouse.operators.forecast import daily_valid_orders
from tallyhouse.operators.risk import return_risk
from tallyhouse.schemas import CUSTOMER_DDL, FACT_DDL, PRODUCT_DDL

from tests.feeds_fixture import ORDER_FEED_DDL, D1, D2, ORDERS


def test_series_leaves_out_records_delivered_later(spark):
    late = (*ORDERS[0][:1], D2, 900, *ORDERS[0][3:])  # made up: an order of the first day in the next day's file
    feed = spark.createDataFrame([ORDERS[0], late], ORDER_FEED_DDL)
    stored = spark.createDataFrame([], FACT_DDL)
    assert [tuple(row) for row in daily_valid_orders(stored, feed, D1, D1).collect()] == [(D1, 1)]
    assert [tuple(row) for row in daily_valid_orders(stored, feed, D1, D2).orderBy("date").collect()] == [(D1, 2), (D2, 0)]


def test_risk_rates_do_not_hold_the_labels_of_the_fit(spark):
    def order(number, day, customer, status):  # made-up orders that differ in customer and status only
        at = dt.datetime.combine(day, dt.time(9))
        values = {"order_id": number, "order_timestamp_utc": at, "order_date": day, "customer_id": customer, "product_id": 1,
                  "quantity": 1, "total_amount": None, "currency": "USD", "currency_mismatch_flag": 0, "status": status, "load_timestamp": at}
        return tuple(values[part.split()[0]] for part in FACT_DDL.replace("(12,2)", "").split(", "))

    days = [dt.date(2025, 2, 3), *[dt.date(2025, 6, 2)] * 10, *[dt.date(2025, 9, 1)] * 2]
    rows = [order(20 * customer + n, day, customer, "returned" if customer == 1 and n else "paid")
            for customer in (1, 2) for n, day in enumerate(days)]
    stored = spark.createDataFrame(rows, FACT_DDL)
    new = stored.where("order_date = '2025-09-01'").selectExpr("order_id AS record_id", "*")
    scores, _ = return_risk(stored, spark.createDataFrame([], CUSTOMER_DDL), spark.createDataFrame([], PRODUCT_DDL), new)
    assert len({round(row["risk"], 9) for row in scores.collect()}) == 1
    joins = [line for line in scores._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert len(joins) == 2  # orders meet customers and products once each
