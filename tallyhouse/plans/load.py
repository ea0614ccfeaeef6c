"""Loading days into the warehouse: readiness, staging, merges, checks, volume.

A run over a range of days is one set-based job rather than a loop of daily
jobs, yet gives exactly the state and per-day results of loading the days one
after another:

* Every per-day decision (files ready, staging failed, a merge batch broke a
  key rule) depends only on that day's inputs, so all days are decided at once
  with small per-day aggregates (one row per day reaches the driver).
* A dimension key ends with the attributes of the last day whose merge ran and
  contained it; a fact row keeps its frozen columns from its first valid
  delivery and its mutable ones from the last.  Both are one ``groupBy(key)``
  over target plus batch rows (see :mod:`tallyhouse.operators.merge`).
* The order count of day d after its merge is the number of fact rows with
  order_date d that were already loaded on or before d; every row carries the
  day it was first loaded, so all counts come from one aggregate.

The fact table is never copied or rewritten: the batch's ids are looked up in the
stored (order_id, order_date) pairs, then new orders and changes of known ones are
appended.  What a run appends becomes visible when the run finishes; after a
crash the same days can be loaded again with the same result.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
from contextlib import contextmanager
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.temporal import load_time_for
from tallyhouse.functions.text import NULL_MARKERS
from tallyhouse.operators.merge import (
    TARGET_ORDER,
    dimension_day_batches,
    fact_batch_conflicts,
    merge_fact,
)
from tallyhouse.operators.projection import project_fact
from tallyhouse.operators.salvage import without_bad_records
from tallyhouse.operators.quality import DEFAULT_CHECKS, Check, run_checks
from tallyhouse.operators.staging import failed_days, stage_customers, stage_orders, stage_products
from tallyhouse.operators.validity import filter_valid_orders
from tallyhouse.operators.volume import LOW, NORMAL
from tallyhouse.plans.feeds import Feeds
from tallyhouse.plans.warehouse import Warehouse, empty_facts
from tallyhouse.schemas import CUSTOMER_ATTRS, FEEDS, PRODUCT_ATTRS
from tallyhouse.sources.files import remove_own, write_text

log = logging.getLogger(__name__)


@contextmanager
def _step(name: str):
    """Log how long one step of a run takes (INFO level)."""
    t0 = time.perf_counter()
    try:
        yield
    finally:
        log.info("step %s took %.2fs", name, time.perf_counter() - t0)


RESULT_DDL = "ds DATE, outcome STRING, order_count BIGINT, threshold INT, status STRING"

# Day outcomes, in the order the steps of a daily run can stop.
NOT_READY = "not_ready"
FAILED_STAGING = "failed_staging"
FAILED_CUSTOMERS = "failed_customers"
FAILED_PRODUCTS = "failed_products"
FAILED_ORDERS = "failed_orders"
FAILED_CHECKS = "failed_checks"
LOADED = "loaded"


@dataclass
class DayPlan:
    """What each day of a range does, and the batches of the merges that run."""

    days: list[dict]                 # one dict per day: ds, outcome, merges that ran
    customers: DataFrame             # (ds, customer_id, attrs) of days whose customer merge runs
    products: DataFrame              # (ds, product_id, attrs)
    facts: DataFrame                 # (ds, record_id, fact columns) of days whose orders merge runs
    staged_orders: DataFrame         # every staged order row of the range, with feed_date and bad
    staged_customers: DataFrame
    staged_products: DataFrame
    load_ts: Column | None = None
    batch_rows: dict = field(default_factory=dict)

    def days_where(self, key: str) -> list[dt.date]:
        return [d["ds"] for d in self.days if d[key]]


def plan_days(
    spark: SparkSession,
    feeds: Feeds,
    start: dt.date,
    end: dt.date,
    load_ts: Column | None = None,
    markers: Sequence[str] = NULL_MARKERS,
    staged: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> DayPlan:
    """Decide every day of [start, end] and build the merge batches of the days that load.

    ``staged`` may pass already typed (orders, customers, products) rows with
    their ``bad`` flags, e.g. read back from the staging tables.
    """
    f = feeds.between(start, end)
    present = (
        f.files.where(F.col("feed").isin(list(FEEDS)))
        .groupBy("feed_date")
        .agg(F.count_distinct("feed").alias("n"))
        .where(F.col("n") == len(FEEDS))
        .select("feed_date")
    )
    if staged is None:
        staged = stage_feeds(f, markers)
    s_orders, s_customers, s_products = staged

    cust_days = dimension_day_batches(s_customers, "customer_id", CUSTOMER_ATTRS)
    prod_days = dimension_day_batches(s_products, "product_id", PRODUCT_ATTRS)
    valid = filter_valid_orders(s_orders.drop("bad"))
    projected = project_fact(valid, load_ts)

    # Every per-day decision in one Spark job: a union of small per-day aggregates.
    def tagged(df: DataFrame, kind: str, count: bool = False) -> DataFrame:
        if count:
            df = df.groupBy("feed_date").agg(F.count(F.lit(1)).alias("n"))
        else:
            df = df.select("feed_date", F.lit(1).cast("bigint").alias("n"))
        return df.select(F.lit(kind).alias("kind"), F.col("feed_date").alias("ds"), "n")

    parts = [
        tagged(present, "ready"),
        tagged(failed_days(s_orders), "bad_stage"),
        tagged(failed_days(s_customers), "bad_stage"),
        tagged(failed_days(s_products), "bad_stage"),
        tagged(cust_days.where("conflict").select("feed_date").distinct(), "bad_cust"),
        tagged(prod_days.where("conflict").select("feed_date").distinct(), "bad_prod"),
        tagged(fact_batch_conflicts(projected), "bad_orders"),
        tagged(cust_days, "n_cust", count=True),
        tagged(prod_days, "n_prod", count=True),
        tagged(projected, "n_orders", count=True),
    ]
    flags_df = parts[0]
    for p in parts[1:]:
        flags_df = flags_df.unionByName(p)
    flags: dict[str, dict] = {}
    for r in flags_df.collect():
        flags.setdefault(r["kind"], {})[r["ds"]] = r["n"]
    ready = set(flags.get("ready", {}))
    bad_stage = set(flags.get("bad_stage", {}))
    bad_cust = set(flags.get("bad_cust", {}))
    bad_prod = set(flags.get("bad_prod", {}))
    bad_orders = set(flags.get("bad_orders", {}))
    batch_rows = {"customers": flags.get("n_cust", {}), "products": flags.get("n_prod", {}),
                  "orders": flags.get("n_orders", {})}

    days = []
    day = start
    while day <= end:
        if day not in ready:
            outcome = NOT_READY
        elif day in bad_stage:
            outcome = FAILED_STAGING
        elif day in bad_cust:
            outcome = FAILED_CUSTOMERS
        elif day in bad_prod:
            outcome = FAILED_PRODUCTS
        elif day in bad_orders:
            outcome = FAILED_ORDERS
        else:
            outcome = LOADED
        staged_ok = day in ready and day not in bad_stage
        days.append({
            "ds": day,
            "outcome": outcome,
            "staged": staged_ok,
            "customers_ran": staged_ok and day not in bad_cust,
            "products_ran": staged_ok and day not in bad_cust and day not in bad_prod,
            "orders_ran": outcome == LOADED,
        })
        day += dt.timedelta(days=1)

    def on_days(df: DataFrame, key: str) -> DataFrame:
        keep = [d["ds"] for d in days if d[key]]
        return df.where(F.col("feed_date").isin(keep)).withColumnRenamed("feed_date", "ds")

    return DayPlan(
        days=days,
        customers=on_days(cust_days.drop("conflict"), "customers_ran"),
        products=on_days(prod_days.drop("conflict"), "products_ran"),
        facts=on_days(projected, "orders_ran"),
        staged_orders=s_orders,
        staged_customers=s_customers,
        staged_products=s_products,
        load_ts=load_ts,
        batch_rows=batch_rows,
    )


def stage_feeds(feeds: Feeds, markers: Sequence[str] = NULL_MARKERS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed rows of the three feeds with their per-row ``bad`` flags."""
    return (stage_orders(feeds.orders), stage_customers(feeds.customers, markers),
            stage_products(feeds.products, markers))


def write_staging(wh: Warehouse, staged: tuple[DataFrame, DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace the staging tables with these rows; returns the tables read back.

    Staging is the load's materialisation point: the typing (regex parsing,
    rounding, trimming) runs once, every later step reads typed columns, and
    the lineage is cut at a table on shared storage.  Rows keep their ``bad``
    flag, so a failed day's rows stay visible for diagnosis.
    """
    spark = wh.spark
    out = []
    for name, df in zip(("orders", "customers", "products"), staged):
        path = wh.staging_path(name)
        # static: also days that have no rows this time lose their earlier ones
        (df.hint("rebalance", "feed_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("feed_date").parquet(path))
        out.append(spark.read.schema(df.schema).parquet(path))
    return tuple(out)


@dataclass
class RunResult:
    """Per-day outcome rows of a run and where its tables live."""

    rows: list[dict]
    warehouse: Warehouse
    plan: DayPlan
    extras: dict = field(default_factory=dict)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(r["ds"], r["outcome"], r["order_count"], r["threshold"], r["status"]) for r in self.rows],
            RESULT_DDL,
        )


ID_RANGES = 64


def within_id_ranges(ids: DataFrame, key: str, ranges: int = ID_RANGES) -> Column:
    """A condition that every id in ``ids`` meets: at most ``ranges`` spans, each from a smallest to a largest id.

    Parquet skips row groups whose smallest and largest id lie outside all spans, so a lookup by id
    reads only the parts of a table that can hold one.  False when there are no ids.
    """
    low, high = ids.agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // ranges + 1
    spans = ids.where(F.col(key).isNotNull()).groupBy(F.expr(f"(cast({key} as decimal(20, 0)) - ({low})) div {width}")).agg(
        F.min(key).alias("low"), F.max(key).alias("high")).collect()
    return reduce(Column.__or__, [F.col(key).between(r.low, r.high) for r in spans])


def merge_fact_batch(wh: Warehouse, batch: DataFrame, scratch: list[str], day_col: str = "ds") -> DataFrame:
    """A batch's latest row of each order, with ``stored_date`` where the fact table has the order already.

    Both are kept as batch-sized tables, whose folders are added to ``scratch``: with the
    batch's size known, Spark can send its ids to the stored pairs instead of shuffling those.
    Only parts of the fact table whose ids lie near the batch's are read.
    """
    def kept(rows: DataFrame, name: str) -> DataFrame:
        scratch.append(wh.scratch(name))
        rows.write.parquet(scratch[-1])
        return wh.spark.read.schema(rows.schema).parquet(scratch[-1])

    latest = kept(merge_fact(empty_facts(wh.spark), batch, day_col), "facts")
    stored = wh.base_facts().where(within_id_ranges(latest, "order_id")).select("order_id", F.col("order_date").alias("stored_date"))
    known = kept(stored.join(latest.select("order_id"), "order_id", "left_semi"), "known-orders")
    first = F.when(F.col("stored_date").isNotNull(), F.lit(TARGET_ORDER).cast("date")).otherwise(F.col("first_loaded"))
    return latest.join(known, "order_id", "left").withColumn("first_loaded", first)


def settle_days(wh: Warehouse, days: Sequence[dt.date], scratch: list[str]) -> tuple[DataFrame, dict]:
    """Work out anew every order that one of the ``days`` delivers, or delivered before it was corrected.

    Returns their rows and the changes pending.  Only these orders are read in full, from what each day delivered.
    """
    def kept(rows: DataFrame, name: str) -> DataFrame:
        scratch.append(wh.scratch(name))
        rows.write.parquet(scratch[-1])
        return wh.spark.read.schema(rows.schema).parquet(scratch[-1])

    touched = kept(wh.deliveries(replaced=True).where(F.col("ds").isin(list(days))).select("order_id").distinct(), "touched")
    rows = kept(wh.facts_as_of(orders=touched), "settled")
    return rows, wh.settle_orders(rows, touched)


def apply_days(
    wh: Warehouse,
    feeds: Feeds,
    start: dt.date,
    end: dt.date,
    threshold: int = 10,
    load_ts: Column | None = None,
    checks: Sequence[Check] = DEFAULT_CHECKS,
    write_reports: bool = True,
    audit: bool = False,
    only_days: Sequence[dt.date] | None = None,
    label: str | None = None,
    by_day: bool = False,
    set_aside: bool = False,
) -> RunResult:
    """Load the days [start, end] in order onto the warehouse; returns per-day outcomes.

    Equal, in tables and per-day rows, to loading each day with the daily job.
    A day that is not ready or fails a step changes only what a daily run would
    have changed before stopping, and later days still run.

    A day loaded after later ones overwrites their values, as a repeated daily run does.  With ``by_day``
    it doesn't: days may then come in any order, and again with corrected files, and the tables end as if each
    had been loaded in its place, as last delivered.  A corrected day that fails leaves the earlier delivery as it is.

    With ``set_aside``, records that would fail their day are written to ``set_aside`` below the warehouse
    and the others loaded; see :func:`tallyhouse.operators.salvage.without_bad_records`.
    ``label`` names the run in the warehouse's list of finished runs.
    """
    spark, target = wh.spark, wh
    wh = wh.create_missing().begin_run()
    with _step("staging"):
        typed = stage_feeds(feeds.between(start, end))
        if set_aside:
            typed, aside = without_bad_records(*typed)
            aside.write.mode("append").parquet(f"{wh.root}/set_aside/run-{wh.run}")
        written = write_staging(wh, typed)
        staged = tuple(df.where(F.col("feed_date").between(F.lit(start), F.lit(end))) for df in written)
    with _step("plan"):
        plan = plan_days(spark, feeds, start, end, load_ts, staged=staged)

    own_scratch: list[str] = []  # scratch folders this run creates; removed once its writes are done
    base_sizes = None
    if audit:
        base_sizes = {"customers": wh.customers().count(), "products": wh.products().count(),
                      "orders": wh.base_facts().count()}

    # Dimensions: each delivered key's latest row (one groupBy over the batch
    # only) is appended as a change; the dimension itself is read for its keys.
    merged = {}
    last_day = wh.last_day()
    backlog: dict[str, dict] = {}  # per target: pending change rows and whether this run compacted
    customers_before = None
    if checks is DEFAULT_CHECKS and plan.days_where("orders_ran"):
        customers_before = wh.customers().limit(1).count()
    for which, batch, key, attrs, ran in (
        ("customers", plan.customers, "customer_id", CUSTOMER_ATTRS, "customers_ran"),
        ("products", plan.products, "product_id", PRODUCT_ATTRS, "products_ran"),
    ):
        rows_in = sum(plan.batch_rows.get(which, {}).get(day, 0) for day in plan.days_where(ran))
        if rows_in == 0:
            merged[which] = None
            continue
        with _step(f"merge {which}"):
            latest = batch.groupBy(key).agg(F.max_by(F.struct(*attrs), F.col("ds")).alias("_r"),
                                            F.min("ds").alias("first_ds"), F.max("ds").alias("ds"))
            known = wh.dimension(which).select(key, F.lit(True).alias("_known"))
            rows = latest.join(known, key, "left").select(
                key, *[F.col(f"_r.{a}").alias(a) for a in attrs],
                F.when(F.col("_known").isNotNull(), F.lit(TARGET_ORDER).cast("date"))
                .otherwise(F.col("first_ds")).alias("first_loaded"), "ds" if by_day or last_day is None else F.greatest("ds", F.lit(last_day)).alias("ds"))
            tmp = wh.scratch(which)
            own_scratch.append(tmp)
            rows.write.parquet(tmp)
            merged[which] = spark.read.parquet(tmp)
            backlog[which] = wh.apply_dimension_merge(which, merged[which], wh.run)
            log.info("%s changes pending: %s", which, backlog[which])
    merged_c = merged["customers"]

    # Fact: an order counts for its date if it was stored before the run or first loaded by that day.
    loaded_days = plan.days_where("orders_ran")
    per_date = wh.base_facts().where(F.col("order_date").isin(loaded_days)).groupBy("order_date").agg(F.count("*").alias("n"))
    merged_f = None
    late = bool(loaded_days) and by_day and last_day is not None and min(loaded_days) <= last_day
    if late and min(loaded_days) <= (wh.closed()[1] or dt.date.min):
        raise ValueError(f"the table was compacted after {min(loaded_days)}; that day can no longer be loaded or corrected")
    if loaded_days:
        with _step("keep deliveries"):
            batch = wh.record_deliveries(plan.facts, loaded_days)
    if late:
        with _step("settle orders"):
            merged_f, backlog["orders"] = settle_days(wh, loaded_days, own_scratch)
        per_date = wh.base_facts().groupBy("order_date").agg(F.count("*").alias("n"))
    elif sum(plan.batch_rows.get("orders", {}).get(d, 0) for d in loaded_days):
        with _step("merge facts"):
            merged_f = merge_fact_batch(wh, batch, own_scratch)
        added = merged_f.where(F.col("stored_date").isNull() & (F.col("first_loaded") <= F.col("order_date")))
        per_date = per_date.union(added.groupBy("order_date").agg(F.count("*").alias("n")))
    counts: dict[dt.date, int] = {}
    if loaded_days:
        counts = {r[0]: r[1] for r in per_date.where(F.col("order_date").isin(loaded_days))
                  .groupBy("order_date").agg(F.sum("n")).collect()}
    if merged_f is not None and not late:
        with _step("write fact rows"):
            backlog["orders"] = wh.apply_fact_merge(merged_f, wh.run)
            log.info("fact changes pending: %s", backlog["orders"])
    null_keys = None
    if checks is DEFAULT_CHECKS and loaded_days:
        null_keys = wh.base_facts().where("customer_id is null or product_id is null").count()

    # Checks as of each loaded day.  Null keys are counted in the table as written:
    # valid rows have both keys, so any null key was there before the first day.
    # The customer count only grows, so each day's value follows from the
    # first-loaded day of every customer key.
    check_values = None
    if checks is DEFAULT_CHECKS and loaded_days:
        check_values = _default_check_values(merged_c, customers_before, null_keys)
    final_check_failed = False
    if checks is not DEFAULT_CHECKS and loaded_days:
        final_check_failed = not all(r["passed"] for r in run_checks(spark, checks, wh, raise_on_failure=False).collect())

    rows = []
    for d in plan.days:
        outcome = d["outcome"]
        count = status = None
        if outcome == LOADED:
            failed = final_check_failed
            if check_values is not None:
                failed = not check_values(d["ds"])
            if failed:
                outcome = FAILED_CHECKS
            else:
                count = counts.get(d["ds"], 0)
                status = LOW if count < threshold else NORMAL
        rows.append({"ds": d["ds"], "outcome": outcome, "order_count": count,
                     "threshold": threshold, "status": status})

    if only_days is not None:
        keep = set(only_days)
        rows = [r for r in rows if r["ds"] in keep]
    result = RunResult(rows, target, plan, {"counts": counts, "backlog": backlog})
    if audit:
        audit_rows = load_audit(plan, merged_c, merged["products"], merged_f, base_sizes)
        audit_rows.write.mode("append").parquet(f"{wh.root}/audit")
        result.extras["audit_path"] = f"{wh.root}/audit"
    if write_reports:
        with _step("reports"):
            write_anomalies(wh, [r for r in rows if r["status"] == LOW])
            wh.append_run_log(result.to_df(spark))
    wh.finish_run(label)
    remove_own(spark, own_scratch)
    return result


AUDIT_DDL = "ds DATE, target STRING, records BIGINT, batch BIGINT, inserted BIGINT, updated BIGINT, unchanged BIGINT"


def load_audit(plan: DayPlan, merged_c: DataFrame | None, merged_p: DataFrame | None, merged_f: DataFrame | None,
               base_sizes: dict) -> DataFrame:
    """Per (day, target) whose merge ran: staged records, batch rows, inserted, updated, unchanged keys.

    Inserted keys are those first loaded on that day; the target size before a
    day is the size before the run plus the keys inserted on earlier days.
    """
    spark = plan.staged_orders.sparkSession

    def by_day(df: DataFrame, col: str) -> dict:
        return {r[0]: r[1] for r in df.groupBy(col).count().collect()}

    sources = {
        "customers": (plan.staged_customers, plan.customers, merged_c, "customers_ran"),
        "products": (plan.staged_products, plan.products, merged_p, "products_ran"),
        "orders": (plan.staged_orders, plan.facts, merged_f, "orders_ran"),
    }
    rows = []
    for target, (staged, batch, merged, ran_key) in sources.items():
        records = by_day(staged, "feed_date")
        batches = by_day(batch, "ds")
        inserted = by_day(merged.where(F.col("first_loaded") > F.lit(TARGET_ORDER).cast("date")),
                          "first_loaded") if merged is not None else {}
        size = base_sizes[target]
        for d in plan.days:
            day = d["ds"]
            if d[ran_key]:
                b, ins = batches.get(day, 0), inserted.get(day, 0)
                upd = b - ins
                rows.append((day, target, records.get(day, 0), b, ins, upd, size - upd))
                size += ins
    return spark.createDataFrame(rows, AUDIT_DDL)


def _default_check_values(new_customers: DataFrame | None, customers_before: int, null_keys: int):
    """Per-day pass/fail of the two built-in checks, from one small aggregate."""
    firsts = {dt.date.fromisoformat(TARGET_ORDER): customers_before}
    if new_customers is not None:
        for r in new_customers.where(F.col("first_loaded") > F.lit(TARGET_ORDER).cast("date")) \
                .groupBy("first_loaded").count().collect():
            firsts[r[0]] = r[1]

    def passed(day: dt.date) -> bool:
        customers = sum(n for first, n in firsts.items() if first <= day)
        return customers >= 1 and null_keys <= 0

    return passed


def anomaly_record(row: dict) -> str:
    """The JSON text of one low-volume report (indented, keys in fixed order)."""
    return json.dumps(
        {"date": row["ds"].isoformat(), "order_count": row["order_count"],
         "threshold": row["threshold"], "status": row["status"]},
        indent=2,
    )


def write_anomalies(wh: Warehouse, low_rows: list[dict]) -> list[str]:
    """Write ``anomalies/low_volume_YYYYMMDD.json`` per low day, replacing earlier files."""
    paths = []
    for r in low_rows:
        path = f"{wh.anomalies_path}/low_volume_{r['ds'].strftime('%Y%m%d')}.json"
        write_text(wh.spark, path, anomaly_record(r))
        paths.append(path)
    return paths


def default_load_time(day: dt.date) -> Column:
    return load_time_for(F.lit(day).cast("date"))
