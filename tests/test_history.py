"""Feed-history reports on the built two-day rows, checked against answers worked out by hand."""

from tallyhouse.operators import history
from tests.feeds_fixture import CUSTOMER_FEED_DDL, D1, D2, ORDERS, PRODUCT_FEED_DDL, _o, build_feeds


def test_status_transitions_follow_valid_deliveries(spark):
    feeds = build_feeds(spark)
    got = {(r.from_status, r.to_status): r.transitions for r in history.status_transitions(feeds.orders).collect()}
    # valid re-sends: order 100 placed -> null status; 101's correction is invalid; 106 is valid once only
    assert got == {("placed", None): 1}


def test_staging_failures_name_the_rule(spark):
    rows = ORDERS + [_o(99, D2, 900, "2025-12-07", 1, 10, 1, "10000000000", "USD", "placed"),
                     _o(98, D2, 901, "07/12/2025", 1, 10, 1, "1", "USD", "placed")]
    feeds = build_feeds(spark, orders=rows)
    customers = spark.createDataFrame([(1, D1, 5, "x" * 101, "B", None, "2025-13-01", "US")], CUSTOMER_FEED_DDL)
    products = spark.createDataFrame([(1, D1, 10, "Mug", "Kitchen", "seven")], PRODUCT_FEED_DDL)
    got = {(r.feed, r.ds, r.rule): r.values for r in history.staging_failures(feeds.orders, customers, products).collect()}
    assert got == {("orders", D2, "amount_overflow"): 1, ("orders", D2, "bad_timestamp"): 1,
                   ("customers", D1, "text_too_long"): 1, ("customers", D1, "bad_signup_date"): 1,
                   ("products", D1, "bad_price"): 1}


def test_frozen_field_conflicts_brute_force(spark):
    feeds = build_feeds(spark)
    stored = spark.createDataFrame([], "order_id BIGINT, order_timestamp_utc TIMESTAMP_NTZ, customer_id BIGINT, "
                                       "product_id BIGINT, currency STRING")
    got = sorted((r.record_id, r.field, r.first_value, r.new_value)
                 for r in history.frozen_field_conflicts(feeds.orders, stored).collect())
    # order 100 is re-sent valid on day 2 with a new time, customer, product and currency
    assert got == [(11, "currency", "USD", "EUR"), (11, "customer_id", "1", "4"),
                   (11, "order_timestamp_utc", "2025-12-06 09:00:00", "2025-12-07 08:00:00"),
                   (11, "product_id", "10", "11")]
