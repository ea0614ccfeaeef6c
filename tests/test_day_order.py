"""Days loaded in any order, corrected days, and the history that follows, against plain day-by-day versions.

All orders are made up at random for the test.
"""

import datetime as dt
import random
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.salvage import _sorted_out, without_bad_records
from tallyhouse.plans import changes
from tallyhouse.plans.load import apply_days, stage_feeds
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import CUSTOMER_DDL, FACT_COLS, FACT_DDL, FROZEN_FACT_COLS, PRODUCT_DDL
from tallyhouse.session import saved, work_root
from tallyhouse.sources.files import exists
from tests.feeds_fixture import _o, build_feeds, files_for

DAYS = [dt.date(2025, 12, day) for day in range(1, 7)]
STORED = [(order, dt.datetime(2025, 11, 30), dt.date(2025, 11, 30), 1, 10, 1, Decimal(5), "USD", 0, "placed", dt.datetime(2025, 12, 1)) for order in range(1, 5)]


def random_orders(seed):
    rng, rows = random.Random(seed), []
    for day in DAYS:
        for order in rng.sample(range(1, 16), 7):
            written = day - dt.timedelta(days=rng.choice((0, 0, 1, 3)))
            rows.append(_o(len(rows) + 1, day, order, written.isoformat(), rng.choice((1, 2, 3, 50)), 10, rng.choice((0, 1, 2)), rng.randint(0, 9),
                           rng.choice(("USD", "EUR", None)), rng.choice(("placed", "paid", None))))
    return rows


def customers_of(day_names):
    return [(i, day, key, name, "X", None, None, "US") for i, (day, key, name) in enumerate(day_names, 1)]


CUSTOMERS = customers_of([(DAYS[0], 1, "a"), (DAYS[2], 1, "b"), (DAYS[4], 1, "c"), (DAYS[3], 2, "d"), (DAYS[1], 3, "e")])


def warehouse(spark):
    return Warehouse(spark, work_root(spark, "day-order")).initialize(
        spark.createDataFrame([(1, "old", None, None, None, None)], CUSTOMER_DDL), spark.createDataFrame([], PRODUCT_DDL), spark.createDataFrame(STORED, FACT_DDL))


def table(rows):
    return {row.order_id: tuple(row[c] for c in FACT_COLS) for row in rows.collect()}


def states(orders):
    """The fact table after each day, by applying one record after another."""
    facts, found = {row[0]: dict(zip(FACT_COLS, row, strict=True)) for row in STORED}, {}
    for day in DAYS:
        for _, ds, order, written, customer, product, quantity, amount, currency, status in orders:
            if ds != day or quantity <= 0:
                continue
            date = dt.date.fromisoformat(written)
            new = dict(zip(FACT_COLS, (order, dt.datetime.combine(date, dt.time()), date, customer, product, int(quantity), amount, currency,
                                       int(currency not in (None, "USD")), status, dt.datetime.combine(day + dt.timedelta(1), dt.time(1))), strict=True))
            if order in facts:
                new |= {c: facts[order][c] for c in FROZEN_FACT_COLS}
            facts[order] = new
        found[day] = {order: tuple(row.values()) for order, row in facts.items()}
    return found


@pytest.fixture(scope="module")
def loaded(spark):
    orders, wh = random_orders(1), warehouse(spark)
    feeds = build_feeds(spark, orders=orders, customers=CUSTOMERS, files=files_for(DAYS))
    return orders, feeds, wh, apply_days(wh, feeds, DAYS[0], DAYS[-1])


def test_days_landing_in_any_order_give_one_table(spark, loaded):
    orders, feeds, straight, _ = loaded
    wh = warehouse(spark)
    for start, end in ((4, 5), (0, 1), (3, 3), (2, 2)):
        apply_days(wh, feeds, DAYS[start], DAYS[end], by_day=True)
    assert table(wh.facts()) == table(straight.facts()) == states(orders)[DAYS[-1]]
    assert sorted(map(str, wh.customers().collect())) == sorted(map(str, straight.customers().collect()))
    assert {row.customer_id: row.first_name for row in wh.customers().collect()}[1] == "c"
    # a later, ordinary load builds on the settled rows
    last = [_o(900, DAYS[5], order, "2025-12-06", 1, 10, 5, 7, "USD", "late") for order in range(1, 16)]
    apply_days(wh, replace(feeds, orders=build_feeds(spark, orders=last).orders), DAYS[5], DAYS[5])
    assert {row.status for row in wh.facts().collect()} == {"late"} and wh.facts().count() == 15


def test_a_corrected_day_counts_as_if_delivered_so_at_first(spark, loaded):
    orders, feeds, _, _ = loaded
    wh = warehouse(spark)
    apply_days(wh, feeds, DAYS[0], DAYS[-1])
    for day in (DAYS[1], DAYS[0], DAYS[0]):  # the first day loses all its orders, twice
        corrected = [row[:7] + (row[7] + 1,) + row[8:] for row in orders if row[1] == day and row[0] % 3 and day != DAYS[0]]
        orders = [row for row in orders if row[1] != day] + corrected
        apply_days(wh, replace(feeds, orders=build_feeds(spark, orders=corrected).orders), day, day, by_day=True)
        assert table(wh.facts()) == states(orders)[DAYS[-1]]
    assert wh.compact(ratio=0.0)["compacted"]
    assert table(wh.facts()) == states(orders)[DAYS[-1]]
    with pytest.raises(ValueError, match="compacted"):
        apply_days(wh, feeds, DAYS[1], DAYS[1], by_day=True)


def test_changed_rows_bring_an_earlier_copy_up_to_date(loaded):
    orders, _, wh, _ = loaded
    state = states(orders)
    for since, until in ((0, 5), (2, 3), (4, 5)):
        old, new = state[DAYS[since]], state[DAYS[until]]
        rows = changes.changed_facts(wh, DAYS[since], DAYS[until]).collect()
        assert {row.order_id: tuple(row[c] for c in FACT_COLS) for row in rows} == {order: row for order, row in new.items() if old.get(order) != row}
        for row in rows:
            assert row.op == ("update" if row.order_id in old else "insert")
            assert row.changed == ([c for c, a, b in zip(FACT_COLS, old[row.order_id], new[row.order_id], strict=True) if a != b] if row.order_id in old else [])


def test_restated_sales_equal_differences_between_days(loaded):
    orders, _, wh, _ = loaded

    def totals(facts):
        found = defaultdict(lambda: (0, Decimal(0)))
        for row in facts.values():
            found[row[2]] = found[row[2]][0] + 1, found[row[2]][1] + row[6]
        return found

    expected, before = set(), totals({row[0]: row for row in STORED})
    for day, facts in states(orders).items():
        after = totals(facts)
        expected |= {(day, date, (day - date).days, *after[date], after[date][0] - before[date][0], after[date][1] - before[date][1])
                     for date in set(after) if after[date] != before[date]}
        before = after
    assert {tuple(row) for row in changes.restated_sales(wh).collect()} == expected


def test_checks_after_each_day_equal_a_day_by_day_count(loaded, caplog):
    orders, _, _, result = loaded
    known, expected = {1}, {}
    for day, facts in states(orders).items():
        known |= {row[2] for row in CUSTOMERS if row[1] == day}
        unknown = sum(row[3] not in known for row in facts.values())
        expected[day] = {"customers_not_empty": len(known), "no_null_keys_in_fact": 0, changes.ORDERS_MATCH: 0, changes.NO_UNKNOWN_CUSTOMERS: unknown}
    rows = changes.checks_after_each_day(result).collect()
    assert len(rows) == 4 * len(DAYS)
    for row in rows:
        assert row.value == expected[row.ds][row.name]
        assert row.passed == (row.name == "customers_not_empty" or row.value == 0)
        assert row.passed or f"{row.name} failed after {row.ds}: {row.value}" in caplog.text


def test_prices_in_force(spark):
    prices = spark.createDataFrame([(1, None, Decimal(5)), (1, DAYS[2], Decimal(6)), (1, DAYS[4], None), (2, DAYS[1], Decimal(9))], "product_id long, valid_from date, price decimal(12,2)")
    wanted = spark.createDataFrame([(product, day) for product in (1, 2, 3) for day in DAYS], "product_id long, day date")
    found = {(row.product_id, row.day): row.list_price for row in changes.price_in_force(wanted, prices).collect()}
    assert [found[1, day] for day in DAYS] == [5, 5, 6, 6, None, None]
    assert [found[2, day] for day in DAYS] == [None, 9, 9, 9, 9, 9]
    assert [found[3, day] for day in DAYS] == [None] * 6


def test_bad_records_are_set_aside_and_the_rest_loads(spark):
    good = [_o(1, DAYS[0], 20, "2025-12-01", 1, 10, 1, 5, "USD", "placed"), _o(2, DAYS[0], 20, "2025-12-01", 1, 10, 1, 5, "USD", "placed")]
    bad = [_o(3, DAYS[0], 21, "1 Dec", 1, 10, 1, 5, "USD", "x"), _o(4, DAYS[0], 22, "2025-12-01", 1, 10, 1, 5, "USD", "s" * 51),
           _o(5, DAYS[0], None, "2025-12-01", 1, 10, 1, 5, "USD", "x"), _o(6, DAYS[0], 23, None, 1, 10, 1, 5, "USD", "x"),
           _o(7, DAYS[0], 24, "2025-12-01", 1, 10, 1, 5, "USD", "x"), _o(8, DAYS[0], 24, "2025-12-01", 1, 10, 2, 5, "USD", "x")]
    spaces = [_o(9, DAYS[0], 25, "2025-12-01", 1, 10, 1, 5, "USD", "s" * 50 + "  "), _o(10, DAYS[0], 24, "2025-12-01", 1, 10, 0, 5, "USD", "invalid")]
    customers = customers_of([(DAYS[0], 1, "a"), (DAYS[0], 1, "b"), (DAYS[0], None, "c"), (DAYS[0], 2, "d"), (DAYS[0], 3, "e" * 101)])
    wh = warehouse(spark)
    result = apply_days(wh, build_feeds(spark, orders=good + bad + spaces, customers=customers, files=files_for(DAYS[:1])), DAYS[0], DAYS[0], set_aside=True)
    assert [row["outcome"] for row in result.rows] == ["loaded"]
    facts = table(wh.facts())
    assert set(facts) == {1, 2, 3, 4, 20, 25} and facts[25][9] == "s" * 50
    assert {row.customer_id: row.first_name for row in wh.customers().collect()} == {1: "old", 2: "d"}
    aside = {(row.feed, row.record_id): row.reason for row in spark.read.parquet(f"{wh.root}/set_aside/*").collect()}
    assert aside == {("orders", 3): "bad_value", ("orders", 4): "bad_value", ("orders", 5): "missing_key", ("orders", 6): "missing_key",
                     ("orders", 7): "conflicting_values", ("orders", 8): "conflicting_values", ("customers", 1): "conflicting_values",
                     ("customers", 2): "conflicting_values", ("customers", 3): "missing_key", ("customers", 5): "bad_value"}


def test_records_are_sorted_out_once_for_the_load_and_the_list(spark):
    feeds = build_feeds(spark, orders=[_o(1, DAYS[0], 20, "2025-12-01", 1, 10, 1, 5, "USD", "placed")], files=files_for(DAYS[:1]))
    kept, aside = without_bad_records(*stage_feeds(feeds))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (*kept, aside)]
    assert not any(step in plan for plan in plans for step in ("Window", "Aggregate"))


def test_records_are_read_once_to_sort_them_out(spark):
    rows = [(1, False, 7, 5), (2, False, 7, 5), (3, True, 7, 5), (3, True, 7, 5), (4, False, None, 5), (4, False, None, 5),
            (5, False, 8, None), (6, False, 8, 1), (7, False, 8, -1), (7, False, 8, -1)]
    staged = saved(spark.createDataFrame([(DAYS[0], *row) for row in rows], "feed_date date, record_id long, bad boolean, order_id long, amount int"))
    judged = F.coalesce(F.col("amount") >= 0, F.lit(True))
    found = _sorted_out(staged, "order_id", judged, F.col("order_id").isNull())
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    # only equal records that load become one; the others stay, also where they come twice
    assert sorted((row.record_id, row.reason or "") for row in found.collect()) == [
        (1, ""), (3, "bad_value"), (3, "bad_value"), (4, "missing_key"), (4, "missing_key"),
        (5, "conflicting_values"), (6, "conflicting_values"), (7, ""), (7, "")]


def test_a_new_warehouse_has_six_tables_and_keeps_their_rows(spark):
    wh = Warehouse(spark, work_root(spark, "new")).create_missing()
    tables = [wh.fact_path, wh.customers_path, wh.products_path, *map(wh.staging_path, ("orders", "customers", "products"))]
    assert all(exists(spark, path) for path in tables) and wh.facts().isEmpty()
    lost = [_o(1, DAYS[0], 1, "2025-12-01", 1, 10, 1, 5, "USD", "placed"), _o(2, DAYS[0], 2, "2025-12-01", 1, 10, 1, 5, "USD", "placed"),
            _o(3, DAYS[1], 1, "2025-12-01", 1, 10, 1, 6, "USD", None), _o(4, DAYS[1], 3, "2025-12-01", 1, 10, 1, 5, "USD", "placed"),
            _o(5, DAYS[1], 4, "never", 1, 10, 1, 5, "USD", "placed"), _o(6, DAYS[1], 2, "2025-12-01", 1, 10, 1, 5, "USD", "placed")]
    result = apply_days(wh, build_feeds(spark, orders=lost, files=files_for(DAYS[:2])), DAYS[0], DAYS[1])
    before = table(wh.facts())
    assert table(wh.create_missing().facts()) == before and set(before) == {1, 2}
    assert {tuple(row)[:5] for row in changes.lost_orders(result).collect()} == {
        (1, "outdated", DAYS[1], "failed_staging", 3), (3, "missing", DAYS[1], "failed_staging", 4)}
