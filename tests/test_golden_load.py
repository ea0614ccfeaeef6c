"""The two-day scenario end to end: staging, merges, counts, anomaly files, and backfill = daily runs."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from tallyhouse.operators.merge import MergeConflict, assert_no_conflict, dimension_day_batches
from tallyhouse.operators.staging import drop_failed_days, stage_customers, stage_orders
from tallyhouse.plans.load import apply_days
from tallyhouse.plans.warehouse import Warehouse, empty_facts
from tallyhouse.schemas import CUSTOMER_ATTRS, CUSTOMER_DDL, PRODUCT_DDL
from tallyhouse.session import work_root
from tests.feeds_fixture import D1, D2, ORDER_FEED_DDL, _o, build_feeds, files_for


def fresh(spark) -> Warehouse:
    wh = Warehouse(spark, work_root(spark, "test"))
    return wh.initialize(spark.createDataFrame([], CUSTOMER_DDL), spark.createDataFrame([], PRODUCT_DDL), empty_facts(spark))


def facts_by_id(wh):
    return {r.order_id: r for r in wh.facts().collect()}


@pytest.fixture(scope="module")
def two_days(spark):
    wh = fresh(spark)
    feeds = build_feeds(spark)
    day1 = apply_days(wh, feeds, D1, D1)
    snapshot1 = {"customers": {r.customer_id: r for r in wh.customers().collect()},
                 "products": {r.product_id: r for r in wh.products().collect()},
                 "facts": facts_by_id(wh)}
    day2 = apply_days(wh, feeds, D2, D2)
    return wh, day1, day2, snapshot1


def test_day_one_dimensions(two_days):
    _, _, _, s1 = two_days
    c = s1["customers"]
    assert set(c) == {1, 2, 3}
    assert c[1].first_name == "Ada" and c[1].signup_date == dt.datetime(2025, 1, 5)
    assert c[2].country is None and c[2].last_name == "Lind, Jr"
    assert c[3].last_name == "" and c[3].signup_date is None and c[3].country == "NA"
    p = s1["products"]
    assert (p[10].product_name, p[10].unit_price) == ("Mug", Decimal("7.50"))
    assert (p[11].product_name, p[11].unit_price) == ('12" Pan', Decimal("20.00"))


def test_day_one_facts_and_count(two_days):
    _, day1, _, s1 = two_days
    f = s1["facts"]
    assert set(f) == {100, 101, 102, 103, 104, 105}
    assert f[103].order_timestamp_utc == dt.datetime(2025, 12, 6, 23, 30)
    assert (f[103].total_amount, f[103].currency, f[103].currency_mismatch_flag) == (Decimal("1.01"), " USD", 1)
    assert f[104].total_amount == Decimal("0.00")
    assert f[105].order_date == dt.date(2025, 12, 5)
    assert f[102].currency is None and f[102].currency_mismatch_flag == 0
    assert day1.rows == [{"ds": D1, "outcome": "loaded", "order_count": 5, "threshold": 10, "status": "LOW_VOLUME"}]


def test_day_two_partial_updates(two_days):
    wh, _, day2, _ = two_days
    f = facts_by_id(wh)
    assert set(f) == {100, 101, 102, 103, 104, 105, 106, 110}
    r = f[100]
    assert (r.order_timestamp_utc, r.customer_id, r.product_id, r.currency) == (dt.datetime(2025, 12, 6, 9), 1, 10, "USD")
    assert (r.quantity, r.total_amount, r.status, r.load_timestamp) == (3, Decimal("22.50"), None, dt.datetime(2025, 12, 8, 1))
    assert (f[101].quantity, f[101].status, f[101].load_timestamp) == (1, "placed", dt.datetime(2025, 12, 7, 1))
    assert (f[106].quantity, f[106].currency, f[106].order_date) == (1, "USD", dt.date(2025, 12, 6))
    assert (f[110].currency, f[110].currency_mismatch_flag) == ("usd", 1)
    c = {r.customer_id: r for r in wh.customers().collect()}
    assert len(c) == 4 and c[1].country == "CA" and c[1].email is None
    assert day2.rows[0]["order_count"] == 1


def test_anomaly_files(two_days):
    wh, _, _, _ = two_days
    path = f"{wh.anomalies_path}/low_volume_20251206.json"
    local = path.replace("file:", "")
    with open(local) as fh:
        assert json.load(fh) == {"date": "2025-12-06", "order_count": 5, "threshold": 10, "status": "LOW_VOLUME"}
    assert os.path.exists(local.replace("20251206", "20251207"))


def test_backfill_equals_daily_runs(spark, two_days):
    wh_daily = two_days[0]
    wh = fresh(spark)
    res = apply_days(wh, build_feeds(spark), D1, D2)
    assert [(r["ds"], r["order_count"]) for r in res.rows] == [(D1, 5), (D2, 1)]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, wh.facts().collect())) == sorted(map(key, wh_daily.facts().collect()))
    assert sorted(map(key, wh.customers().collect())) == sorted(map(key, wh_daily.customers().collect()))


def test_replaying_an_older_day_overwrites(spark, two_days):
    wh = fresh(spark)
    feeds = build_feeds(spark)
    apply_days(wh, feeds, D1, D2)
    apply_days(wh, feeds, D1, D1)
    f = facts_by_id(wh)
    assert (f[100].quantity, f[100].status) == (2, "placed")


def test_missing_file_means_not_ready(spark):
    wh = fresh(spark)
    feeds = build_feeds(spark, files=files_for([D1], ("customers", "orders")))
    res = apply_days(wh, feeds, D1, D1)
    assert res.rows[0]["outcome"] == "not_ready" and wh.facts().count() == 0


def test_repeated_order_fails_only_the_orders_merge(spark):
    extra = [_o(20, D1, 100, "2025-12-06T09:00:00", 1, 10, 2, "15.00", "USD", "placed")]
    from tests.feeds_fixture import ORDERS
    wh = fresh(spark)
    res = apply_days(wh, build_feeds(spark, orders=ORDERS + extra), D1, D1)
    assert res.rows[0]["outcome"] == "failed_orders"
    assert wh.facts().count() == 0 and wh.customers().count() == 3


def test_overflow_fails_staging_of_the_day(spark):
    rows = [_o(1, D1, 1, "2025-12-06", 1, 1, 1, "10000000000", "USD", "x"),
            _o(2, D1, 2, "2025-12-06", 1, 1, 1, "5", "USD", "x"),
            _o(3, D2, 3, "2025-12-07", 1, 1, 1, "5", "ABCDEFGHIJK", "x"),
            _o(4, D2, 3, "2025-12-07", 1, 1, 1, "5", "USD" + " " * 8, "x")]
    staged = stage_orders(spark.createDataFrame(rows, ORDER_FEED_DDL))
    assert drop_failed_days(staged).count() == 0


def test_two_versions_of_one_customer_conflict(spark):
    from tests.feeds_fixture import CUSTOMER_FEED_DDL
    rows = [(1, D1, 7, "A", "B", None, None, "US"), (2, D1, 7, "A", "B", None, None, "us")]
    batch = dimension_day_batches(stage_customers(spark.createDataFrame(rows, CUSTOMER_FEED_DDL)), "customer_id", CUSTOMER_ATTRS)
    with pytest.raises(MergeConflict):
        assert_no_conflict(batch.where("conflict"), "customers")
