"""Plan checks: partition pruning on the date-partitioned fact table, column pruning, no Python UDFs."""

import datetime as dt

from tallyhouse.operators.history import order_delivery_history, quarantine_invalid_orders
from tallyhouse.operators.merge import merge_fact
from tallyhouse.operators.projection import project_fact
from tallyhouse.operators.staging import stage_customers, stage_orders
from tallyhouse.operators.validity import filter_valid_orders
from tallyhouse.operators.volume import daily_order_count
from tallyhouse.plans.load import within_id_ranges
from tallyhouse.plans.warehouse import write_fact_layout
from tallyhouse.session import work_root
from tallyhouse.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_count_prunes_date_partitions(spark, sf001):
    path = f"{work_root(spark, 'plan')}/fact"
    write_fact_layout(read_table(spark, sf001, "stored_orders"), path)
    facts = spark.read.parquet(path)
    text = plan_text(daily_order_count(facts, dt.date(2025, 3, 1), dt.date(2025, 3, 7)))
    pruned = text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "order_date" in pruned and ">=" in pruned and "<=" in pruned
    counts = daily_order_count(facts, dt.date(2025, 3, 1), dt.date(2025, 3, 7)).collect()
    assert len(counts) == 7


def test_report_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(daily_order_count(read_table(spark, sf001, "stored_orders"), dt.date(2025, 1, 1), dt.date(2025, 1, 31)))
    assert "ReadSchema: struct<order_date:date>" in text


def test_no_python_in_core_plans(spark, sf001):
    feed = read_table(spark, sf001, "order_feed")
    frames = [
        stage_orders(feed),
        stage_customers(read_table(spark, sf001, "customer_feed")),
        merge_fact(read_table(spark, sf001, "stored_orders"), project_fact(filter_valid_orders(stage_orders(feed)))),
        quarantine_invalid_orders(feed),
        order_delivery_history(feed),
    ]
    for df in frames:
        text = plan_text(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookup_by_id_skips_row_groups_that_hold_none(spark, sf001):
    stored = read_table(spark, sf001, "stored_orders")
    wanted = stored.where("order_id % 97 = 0").select("order_id")
    near = within_id_ranges(wanted, "order_id", ranges=5)
    text = plan_text(stored.where(near).select("order_date"))
    assert "GreaterThanOrEqual(order_id" in text.split("PushedFilters: [", 1)[1]
    assert stored.where(near).join(wanted, "order_id", "left_semi").count() == wanted.count()
    odd = spark.createDataFrame([(-2**63,), (None,), (5,), (2**63 - 1,)], "order_id BIGINT")
    ids = spark.createDataFrame([(-2**63,), (4,), (5,), (2**63 - 1,)], "order_id BIGINT")
    assert [r[0] for r in ids.where(within_id_ranges(odd, "order_id")).collect()] == [-2**63, 5, 2**63 - 1]
    assert ids.where(within_id_ranges(odd.where("order_id is null"), "order_id")).isEmpty()
