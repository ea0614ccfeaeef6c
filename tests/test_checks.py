"""Each quality check is seen failing, and its error names the check and the value."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quality import CUSTOMERS_NOT_EMPTY, DEFAULT_CHECKS, NO_NULL_KEYS_IN_FACT, Check, CheckFailed, run_checks, scalar_check
from tallyhouse.plans import jobs, reports
from tallyhouse.schemas import CUSTOMER_DDL, FACT_DDL, PRODUCT_DDL

TIME = dt.datetime(2025, 12, 1)


def tables(spark, customers=1, customer_id=1, product_id=10):
    fact = (1, TIME, TIME.date(), customer_id, product_id, 1, Decimal(5), "USD", 0, "placed", TIME)
    return {
        "dim_customers": spark.createDataFrame([(i, None, None, None, None, None) for i in range(customers)], CUSTOMER_DDL),
        "dim_products": spark.createDataFrame([], PRODUCT_DDL),
        "fact_orders": spark.createDataFrame([fact], FACT_DDL),
    }


@pytest.mark.parametrize(("check", "damage", "value"), [
    (CUSTOMERS_NOT_EMPTY, {"customers": 0}, 0), (NO_NULL_KEYS_IN_FACT, {"customer_id": None}, 1), (NO_NULL_KEYS_IN_FACT, {"product_id": None}, 1)])
def test_built_in_checks_fail_by_name_and_value(spark, check, damage, value):
    assert scalar_check(spark, check, tables(spark)).first().passed
    with pytest.raises(CheckFailed, match=f"{check.name} did not pass: value {value}"):
        scalar_check(spark, check, tables(spark, **damage))
    row = scalar_check(spark, check, tables(spark, **damage), raise_on_failure=False).first()
    assert (row.value, row.passed) == (value, False)


def test_bounds_are_inclusive_and_every_result_is_kept(spark):
    three = [Check("at_least", "SELECT 3", min=3), Check("at_most", "SELECT 3", max=3), Check("between", "SELECT 3", min=3, max=3)]
    assert all(row.passed for row in run_checks(spark, three, tables(spark)).collect())
    outside = [*DEFAULT_CHECKS, Check("too_low", "SELECT 2", min=3), Check("too_high", "SELECT 4", max=3), Check("nothing", "SELECT NULL", max=3)]
    rows = run_checks(spark, outside, tables(spark), raise_on_failure=False).collect()
    assert [row.passed for row in rows] == [True, True, False, False, False]
    with pytest.raises(CheckFailed, match="too_low"):
        run_checks(spark, outside, tables(spark))


def test_reconciliation_finds_a_damaged_fact_table(spark, sf0001, monkeypatch):
    facts, day = jobs.upsert_facts_for_day(spark, sf0001), jobs.DEFAULT_DAY
    monkeypatch.setattr(jobs, "upsert_facts_for_day", lambda *_: facts)
    assert reports.reconcile_day(spark, sf0001).first().passed
    loaded = F.col("load_timestamp") == F.lit(dt.datetime.combine(day + dt.timedelta(1), dt.time(1)))
    for damaged in (facts.where(~loaded), facts.withColumn("status", F.when(loaded, "damaged").otherwise(F.col("status")))):
        monkeypatch.setattr(jobs, "upsert_facts_for_day", lambda *_, damaged=damaged: damaged)
        with pytest.raises(CheckFailed, match="disagree"):
            reports.reconcile_day(spark, sf0001)
