"""A two-day set of feed records with the usual dirt: padding, markers, offsets, re-sends, bad rows.

All names, e-mail addresses and orders below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from tallyhouse.plans.feeds import Feeds

D1, D2 = dt.date(2025, 12, 6), dt.date(2025, 12, 7)

ORDER_FEED_DDL = ("record_id BIGINT, feed_date DATE, order_id BIGINT, order_timestamp STRING, customer_id BIGINT, "
                  "product_id BIGINT, quantity DOUBLE, total_amount DECIMAL(14,3), currency STRING, status STRING")
CUSTOMER_FEED_DDL = ("record_id BIGINT, feed_date DATE, customer_id BIGINT, first_name STRING, last_name STRING, "
                     "email STRING, signup_date STRING, country STRING")
PRODUCT_FEED_DDL = "record_id BIGINT, feed_date DATE, product_id BIGINT, product_name STRING, category STRING, unit_price STRING"
FILES_DDL = "file_path STRING, feed STRING, feed_date DATE, layout STRING, header STRING, arrived_at TIMESTAMP_NTZ"

CUSTOMERS = [
    (1, D1, 1, "  Ada ", "Reyes", "ada@example.com", "2025-01-05", "US"),
    (2, D1, 1, "Ada", "Reyes", "ada@example.com", "2025-01-05 00:00:00", "US"),
    (3, D1, 2, "Bo", "Lind, Jr", "bo@example.com", "2025-02-10T08:30:00", "NA"),
    (4, D1, 3, "Cy", "  ", "cy@example.com", "", " NA "),
    (5, D2, 1, "Ada", "Reyes", None, "2025-01-05", "CA"),
    (6, D2, 4, "Di", "Okafor", None, "2025-12-07", "DE"),
]
PRODUCTS = [
    (1, D1, 10, " Mug ", "Kitchen", "7.5"),
    (2, D1, 10, "Mug", "Kitchen", "7.50"),
    (3, D1, 11, '12" Pan', "Kitchen", "19.995"),
]


def _o(rid, day, oid, ts, cust, prod, qty, amount, cur, status):
    return (rid, day, oid, ts, cust, prod, None if qty is None else float(qty),
            None if amount is None else Decimal(str(amount)), cur, status)


ORDERS = [
    _o(1, D1, 100, "2025-12-06T09:00:00", 1, 10, 2, "15.00", "USD", "placed"),
    _o(2, D1, 101, "2025-12-06T10:00:00Z", 2, 11, 1, "20.00", "EUR", "placed"),
    _o(3, D1, 102, "2025-12-06 11:00:00", 3, 10, 1, "0", None, "gift"),
    _o(4, D1, 103, "2025-12-06T23:30:00-05:00", 1, 11, 1, "1.005", " USD", "placed"),
    _o(5, D1, 104, "2025-12-06T12:00:00", 99, 10, 1, "-0.004", "USD", "placed"),
    _o(6, D1, 105, "2025-12-05T23:59:59", 2, 10, 1, "7.50", "USD", "placed"),
    _o(7, D1, 106, "2025-12-06T13:00:00", 1, 10, 0, "7.50", "EUR", "placed"),
    _o(8, D1, 107, "2025-12-06T14:00:00", 1, 10, 1, "-0.005", "USD", "refund"),
    _o(9, D1, 108, "2025-12-06T15:00:00", None, 10, 1, "7.50", "USD", "placed"),
    _o(10, D1, 109, None, 1, None, 1, "7.50", "USD", "placed"),
    _o(11, D2, 100, "2025-12-07T08:00:00", 4, 11, 3, "22.50", "EUR", None),
    _o(12, D2, 101, "2025-12-06T10:00:00", 2, 11, 0, "0", "EUR", "cancelled"),
    _o(13, D2, 106, "2025-12-06T13:00:00", 1, 10, 1.0, "7.50", "USD", "placed"),
    _o(14, D2, 110, "2025-12-07T00:00:00", 4, 10, 1, "7.50", "usd", "placed"),
]


def files_for(days, feeds=("customers", "products", "orders")):
    ext = {"customers": "csv", "products": "csv", "orders": "json"}
    return [(f"landing/{f}/{f}_{d.strftime('%Y%m%d')}.{ext[f]}", f, d, "csv" if ext[f] == "csv" else "json_lines",
             None, dt.datetime.combine(d + dt.timedelta(days=1), dt.time(0, 30))) for d in days for f in feeds]


def build_feeds(spark, orders=ORDERS, customers=CUSTOMERS, products=PRODUCTS, files=None) -> Feeds:
    return Feeds(
        orders=spark.createDataFrame(orders, ORDER_FEED_DDL),
        customers=spark.createDataFrame(customers, CUSTOMER_FEED_DDL),
        products=spark.createDataFrame(products, PRODUCT_FEED_DDL),
        files=spark.createDataFrame(files if files is not None else files_for([D1, D2]), FILES_DDL),
    )
