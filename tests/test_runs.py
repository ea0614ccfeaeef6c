"""Run-level behaviour: catch-up after a stop, reruns, the load audit."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.temporal import load_time_for
from tallyhouse.plans.jobs import resume_and_finish, run_log_rows
from tallyhouse.plans.load import apply_days
from tallyhouse.plans.warehouse import Warehouse, stored_warehouse
from tallyhouse.session import work_root
from tests.feeds_fixture import D1, D2, build_feeds
from tests.test_golden_load import fresh


def key(r):
    return tuple(str(v) for v in r)


def test_catch_up_applies_each_day_once(spark):
    feeds = build_feeds(spark)
    stopped = fresh(spark)
    apply_days(stopped, feeds, D1, D1)
    resume_and_finish(stopped, feeds, D2)
    assert resume_and_finish(stopped, feeds, D2) is None  # nothing left to do
    log = sorted((r.ds, r.outcome, r.order_count) for r in run_log_rows(stopped).collect())
    assert log == [(D1, "loaded", 5), (D2, "loaded", 1)]
    straight = fresh(spark)
    apply_days(straight, feeds, D1, D2)
    assert sorted(map(key, stopped.facts().collect())) == sorted(map(key, straight.facts().collect()))


def test_rerunning_the_latest_day_changes_only_load_time(spark):
    feeds = build_feeds(spark)
    wh = fresh(spark)
    apply_days(wh, feeds, D1, D2)
    before = {r.order_id: r for r in wh.facts().collect()}
    apply_days(wh, feeds, D2, D2, load_ts=load_time_for(F.lit(dt.date(2025, 12, 31))))
    after = {r.order_id: r for r in wh.facts().collect()}
    assert set(before) == set(after)
    for oid, r in after.items():
        changed = {k for k in r.asDict() if r[k] != before[oid][k]}
        assert changed <= {"load_timestamp"}
        if oid in (100, 106, 110):
            assert r.load_timestamp == dt.datetime(2026, 1, 1, 1)


def test_audit_counts_add_up(spark):
    wh = fresh(spark)
    res = apply_days(wh, build_feeds(spark), D1, D2, audit=True)
    rows = {(r.ds, r.target): r for r in spark.read.parquet(res.extras["audit_path"]).collect()}
    for r in rows.values():
        assert r.inserted + r.updated == r.batch
    assert (rows[(D1, "orders")].records, rows[(D1, "orders")].batch, rows[(D1, "orders")].inserted) == (10, 6, 6)
    assert (rows[(D2, "orders")].batch, rows[(D2, "orders")].inserted, rows[(D2, "orders")].updated,
            rows[(D2, "orders")].unchanged) == (3, 2, 1, 5)
    assert (rows[(D1, "customers")].batch, rows[(D2, "customers")].inserted) == (3, 1)


def test_changes_are_appended_then_compacted_without_changing_the_table(spark):
    wh = fresh(spark)
    feeds = build_feeds(spark)
    apply_days(wh, feeds, D1, D1)
    base_files_day1 = {r[0] for r in wh.base_facts().select(F.input_file_name()).distinct().collect()}
    res = apply_days(wh, feeds, D2, D2)
    # day 2 re-sends order 100: one change row, and the day-1 base files are still there untouched
    assert wh.changes().count() == 1
    assert res.extras["backlog"]["orders"] == {"changes": 1, "compacted": False}
    assert base_files_day1 <= {r[0] for r in wh.base_facts().select(F.input_file_name()).distinct().collect()}
    before = sorted(map(key, wh.facts().collect()))
    assert wh.compact(ratio=0.0)["compacted"]
    assert wh.changes() is None or wh.changes().count() == 0
    assert sorted(map(key, wh.facts().collect())) == before
    assert sorted(map(key, wh.base_facts().collect())) == before


def test_dimension_changes_resolve_and_compact(spark):
    wh = fresh(spark)
    apply_days(wh, build_feeds(spark), D1, D2)
    assert [r.country for r in wh.customers().collect() if r.customer_id == 1] == ["CA"]
    # a pending change for customer 1 wins over its base row until compaction folds it in
    moved = wh.customers().where("customer_id = 1").withColumn("country", F.lit("ZZ"))
    assert not wh.apply_dimension_merge("customers", moved, seq=99)["compacted"]
    before = sorted(map(key, wh.customers().collect()))
    assert [r.country for r in wh.customers().collect() if r.customer_id == 1] == ["ZZ"]
    assert wh.compact_dimension("customers", ratio=0.0)["compacted"]
    assert sorted(map(key, wh.customers().collect())) == before
    assert sorted(map(key, wh.base_dimension("customers").collect())) == before


def test_a_run_that_broke_off_leaves_no_trace(spark, monkeypatch):
    feeds, wh, straight = build_feeds(spark), fresh(spark), fresh(spark)
    finish = Warehouse.finish_run

    def broken(*args):
        raise OSError("stopped before the end")

    monkeypatch.setattr(Warehouse, "finish_run", broken)
    with pytest.raises(OSError):
        apply_days(wh, feeds, D1, D2)
    assert wh.facts().isEmpty() and wh.customers().isEmpty() and wh.run_log().isEmpty()
    monkeypatch.setattr(Warehouse, "finish_run", finish)
    resume_and_finish(wh, feeds.between(D1, D2), D2, start=D1)
    apply_days(straight, feeds, D1, D2)
    for table in (Warehouse.facts, Warehouse.customers, Warehouse.products, run_log_rows):
        assert sorted(map(key, table(wh).collect())) == sorted(map(key, table(straight).collect()))


def test_a_load_reads_stored_tables_in_place_and_appends_only_its_batch(spark, tmp_path):
    feeds, first = build_feeds(spark), fresh(spark)
    apply_days(first, feeds, D1, D1)
    for name, rows in (("customers", first.customers()), ("products", first.products()), ("orders", first.facts())):
        rows.write.parquet(f"{tmp_path}/stored_{name}.parquet")
    wh = stored_warehouse(spark, str(tmp_path), work_root(spark, "in-place"))
    result = apply_days(wh, feeds, D2, D2)
    assert result.rows[0]["order_count"] == 1
    assert spark.read.parquet(wh.fact_path).count() + wh.changes().count() == 3  # the day's valid orders
    apply_days(first, feeds, D2, D2)
    assert sorted(map(key, wh.facts().collect())) == sorted(map(key, first.facts().collect()))
    assert sorted(map(key, wh.customers().collect())) == sorted(map(key, first.customers().collect()))
    with pytest.raises(ValueError):
        wh.compact()


def test_emptied_feed_replaces_the_staged_day(spark):
    feeds, wh = build_feeds(spark), fresh(spark)
    apply_days(wh, feeds, D1, D1)
    result = apply_days(wh, replace(feeds, orders=feeds.orders.where("false")), D1, D1)
    assert result.plan.facts.isEmpty()
