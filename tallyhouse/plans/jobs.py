"""Load jobs over a data folder holding the feed and stored tables.

Each function takes ``(spark, data_dir)`` plus keyword parameters, opens a new
warehouse on top of the stored tables, which it reads in place, runs the job and returns
its result as a DataFrame.  What it writes goes below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.temporal import load_time_for
from tallyhouse.operators.merge import MergeConflict, assert_no_conflict, dimension_day_batches, fact_batch_conflicts
from tallyhouse.operators.projection import project_fact
from tallyhouse.operators.quality import CUSTOMERS_NOT_EMPTY, NO_NULL_KEYS_IN_FACT, DEFAULT_CHECKS, run_checks, scalar_check
from tallyhouse.operators.staging import drop_failed_days, stage_customers, stage_orders, stage_products
from tallyhouse.operators.validity import filter_valid_orders
from tallyhouse.operators.volume import classify_volume, daily_order_count
from tallyhouse.plans.feeds import read_feeds
from tallyhouse.plans.load import RESULT_DDL, apply_days, merge_fact_batch
from tallyhouse.plans.warehouse import DIMENSIONS, Warehouse, stored_warehouse
from tallyhouse.schemas import CUSTOMER_COLS, CUSTOMER_DDL, FACT_COLS, FACT_DDL, PRODUCT_COLS, PRODUCT_DDL
from tallyhouse.session import configure, saved, work_root
from tallyhouse.sources.files import remove_own
from tallyhouse.sources.tables import read_table

FEED_START = dt.date(2025, 10, 1)
FEED_END = dt.date(2025, 12, 31)
HISTORY_START = dt.date(2025, 1, 1)
HISTORY_END = dt.date(2025, 9, 30)
# Day used by single-day jobs when none is given.
DEFAULT_DAY = dt.date(2025, 11, 28)


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _feed_day(df: DataFrame, ds) -> DataFrame:
    return df.where(F.col("feed_date") == F.lit(_day(ds)))


# ---- staging ---------------------------------------------------------------

def _staged_day(spark: SparkSession, data_dir: str, feed: str, stage: Callable, ds) -> DataFrame:
    """Write one day's typed records as a staging table and read it back; no rows if the day fails."""
    configure(spark)
    staged = drop_failed_days(stage(_feed_day(read_table(spark, data_dir, feed), ds)))
    return saved(staged.drop("feed_date"), f"staging-{feed}")


def staged_orders_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    return _staged_day(spark, data_dir, "order_feed", stage_orders, ds)


def staged_customers_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    return _staged_day(spark, data_dir, "customer_feed", stage_customers, ds)


def staged_products_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    return _staged_day(spark, data_dir, "product_feed", stage_products, ds)


def valid_orders_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    """The day's staged orders that the fact load accepts."""
    return filter_valid_orders(staged_orders_for_day(spark, data_dir, ds))


def fact_rows_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY, load_ts=None) -> DataFrame:
    """The day's valid orders projected to fact rows (record_id kept)."""
    stamp = F.lit(load_ts).cast("timestamp_ntz") if load_ts is not None else load_time_for(F.lit(_day(ds)))
    return project_fact(valid_orders_for_day(spark, data_dir, ds), stamp)


def distinct_customers_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    return staged_customers_for_day(spark, data_dir, ds).select(*CUSTOMER_COLS).distinct()


def distinct_products_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    return staged_products_for_day(spark, data_dir, ds).select(*PRODUCT_COLS).distinct()


# ---- single merges -----------------------------------------------------------

def _dimension_upsert(spark, data_dir, ds, which, feed, stage, ddl):
    """Merge one day's distinct rows into a dimension of the stored warehouse; the table as read back."""
    key, attrs, _ = DIMENSIONS[which]
    wh = _fresh_warehouse(spark, data_dir, f"upsert-{which}")
    staged = drop_failed_days(stage(_feed_day(read_table(spark, data_dir, feed), ds)))
    batch = saved(dimension_day_batches(staged, key, attrs), f"batch-{which}")
    try:
        assert_no_conflict(batch.where("conflict"), f"upsert {key}")
    except MergeConflict:
        return spark.createDataFrame([], ddl)
    run = wh.begin_run()
    run.apply_dimension_merge(which, batch, run.run)
    run.finish_run()
    return wh.dimension(which)


def upsert_customers_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    """Stored customer dimension after merging one day's distinct customers (empty if the merge fails)."""
    return _dimension_upsert(spark, data_dir, ds, "customers", "customer_feed", stage_customers, CUSTOMER_DDL).select(*CUSTOMER_COLS)


def upsert_products_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    return _dimension_upsert(spark, data_dir, ds, "products", "product_feed", stage_products, PRODUCT_DDL).select(*PRODUCT_COLS)


def upsert_facts_for_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY, load_ts=None) -> DataFrame:
    """Stored fact table after merging one day's valid orders (empty if the batch breaks a key rule)."""
    batch = fact_rows_for_day(spark, data_dir, ds, load_ts).withColumn("feed_date", F.lit(_day(ds)))
    try:
        assert_no_conflict(fact_batch_conflicts(batch), "upsert fact_orders")
    except MergeConflict:
        return spark.createDataFrame([], FACT_DDL)
    wh = _fresh_warehouse(spark, data_dir, "upsert-orders")
    run = wh.begin_run()
    scratch: list[str] = []
    run.apply_fact_merge(merge_fact_batch(run, batch, scratch, "feed_date"), run.run)
    run.finish_run()
    remove_own(spark, scratch)
    return wh.facts()


# ---- checks and volume ---------------------------------------------------------

def customers_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return scalar_check(spark, CUSTOMERS_NOT_EMPTY, {"dim_customers": read_table(spark, data_dir, "stored_customers")})


def no_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return scalar_check(spark, NO_NULL_KEYS_IN_FACT, {"fact_orders": read_table(spark, data_dir, "stored_orders")})


def stored_warehouse_checks(spark: SparkSession, data_dir: str, checks=DEFAULT_CHECKS) -> DataFrame:
    configure(spark)
    tables = {
        "dim_customers": read_table(spark, data_dir, "stored_customers"),
        "dim_products": read_table(spark, data_dir, "stored_products"),
        "fact_orders": read_table(spark, data_dir, "stored_orders"),
    }
    return run_checks(spark, checks, tables)


def stored_daily_counts(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    configure(spark)
    return daily_order_count(read_table(spark, data_dir, "stored_orders"), _day(start), _day(end))


def stored_volume_status(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, threshold: int = 10) -> DataFrame:
    return classify_volume(stored_daily_counts(spark, data_dir, start, end), threshold)


# ---- whole runs ------------------------------------------------------------------

def _fresh_warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    configure(spark)
    return stored_warehouse(spark, data_dir, work_root(spark, name))


def load_one_day(spark: SparkSession, data_dir: str, ds=DEFAULT_DAY, threshold: int = 10) -> DataFrame:
    """Run one day's whole load on top of the stored warehouse."""
    wh = _fresh_warehouse(spark, data_dir, "load-day")
    day = _day(ds)
    return apply_days(wh, read_feeds(spark, data_dir), day, day, threshold).to_df(spark)


def backfill(spark: SparkSession, data_dir: str, start=FEED_START, end=FEED_END, threshold: int = 10):
    """Backfill a range on top of the stored warehouse; returns the run result."""
    wh = _fresh_warehouse(spark, data_dir, "backfill")
    return apply_days(wh, read_feeds(spark, data_dir), _day(start), _day(end), threshold)


def backfill_outcomes(spark: SparkSession, data_dir: str, start=FEED_START, end=FEED_END, threshold: int = 10) -> DataFrame:
    return backfill(spark, data_dir, start, end, threshold).to_df(spark)


def facts_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill(spark, data_dir).warehouse.facts()


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse where none exists and fill it from the whole feed window; its orders with country and category."""
    configure(spark)
    wh = Warehouse(spark, work_root(spark, "first-load")).create_missing()
    apply_days(wh, read_feeds(spark, data_dir), FEED_START, FEED_END)
    countries, categories = wh.customers().select("customer_id", "country"), wh.products().select("product_id", "category")
    return wh.facts().join(countries, "customer_id", "left").join(categories, "product_id", "left").select(*FACT_COLS, "country", "category")


def dimensions_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dimensions after the feed window, in one text-typed (dim, id, a..e) table."""
    wh = backfill(spark, data_dir).warehouse
    c = wh.customers().select(
        F.lit("customer").alias("dim"), F.col("customer_id").alias("id"),
        F.col("first_name").alias("a"), F.col("last_name").alias("b"), F.col("email").alias("c"),
        F.date_format("signup_date", "yyyy-MM-dd HH:mm:ss").alias("d"), F.col("country").alias("e"),
    )
    p = wh.products().select(
        F.lit("product").alias("dim"), F.col("product_id").alias("id"),
        F.col("product_name").alias("a"), F.col("category").alias("b"),
        F.col("unit_price").cast("string").alias("c"),
        F.lit(None).cast("string").alias("d"), F.lit(None).cast("string").alias("e"),
    )
    return c.unionByName(p)


def rerun_after_backfill(spark: SparkSession, data_dir: str, end=FEED_END, ds=dt.date(2025, 10, 20), threshold: int = 10) -> DataFrame:
    """Backfill to ``end``, then replay day ``ds`` stamped with end's load time; the fact table after."""
    res = backfill(spark, data_dir, FEED_START, end, threshold)
    day = _day(ds)
    stamp = load_time_for(F.lit(_day(end)))
    apply_days(res.warehouse, read_feeds(spark, data_dir), day, day, threshold, load_ts=stamp)
    return res.warehouse.facts()


def catch_up(spark: SparkSession, data_dir: str, stop=dt.date(2025, 11, 15), end=FEED_END, threshold: int = 10) -> DataFrame:
    """Run to ``stop``, then restart: resume after the last logged day up to ``end``; returns the run log."""
    wh = _fresh_warehouse(spark, data_dir, "catch-up")
    feeds = read_feeds(spark, data_dir)
    apply_days(wh, feeds, FEED_START, _day(stop), threshold)
    resume_and_finish(wh, feeds, _day(end), threshold)
    return run_log_rows(wh)


def resume_and_finish(wh: Warehouse, feeds, end: dt.date, threshold: int = 10, start: dt.date = FEED_START):
    """Apply every day after the last one in the run log (``start`` if none), up to ``end``; logged days are never reapplied."""
    log = wh.run_log()
    last = log.agg(F.max("ds")).collect()[0][0] if log is not None else None
    start = start if last is None else last + dt.timedelta(days=1)
    if start > end:
        return None
    return apply_days(wh, feeds, start, end, threshold)


def run_log_rows(wh: Warehouse) -> DataFrame:
    return wh.run_log().select(*[c.split(" ")[0] for c in RESULT_DDL.split(", ")])


# ---- storage layout and reports ---------------------------------------------------

def stored_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored fact table in the warehouse layout and read it back.

    One folder per order_date (a date filter reads one folder), rows sorted by
    customer within a date, Parquet bloom filters on product and customer ids.
    """
    from tallyhouse.plans.warehouse import write_fact_layout

    configure(spark)
    path = f"{work_root(spark, 'fact-layout')}/fact_orders"
    write_fact_layout(read_table(spark, data_dir, "stored_orders"), path)
    return spark.read.schema(FACT_DDL).parquet(path).select(*FACT_COLS)


def anomaly_report(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END,
                   threshold: int = 10, base: str | None = None) -> DataFrame:
    """Write one JSON report per low-volume day of the stored facts; return the files as read back."""
    from tallyhouse.plans.load import write_anomalies
    from tallyhouse.plans.warehouse import Warehouse

    configure(spark)
    wh = Warehouse(spark, base or work_root(spark, "anomalies"))
    status = stored_volume_status(spark, data_dir, start, end, threshold).where(F.col("status") == "LOW_VOLUME")
    low = [{"ds": dt.date.fromisoformat(r["date"]), "order_count": r["order_count"], "threshold": r["threshold"],
            "status": r["status"]} for r in status.collect()]
    paths = write_anomalies(wh, low)
    if not paths:
        return spark.createDataFrame([], "file_name STRING, date STRING, order_count BIGINT, threshold INT, status STRING")
    back = spark.read.option("multiLine", "true").schema(
        "date STRING, order_count BIGINT, threshold INT, status STRING").json(paths)
    return back.select(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
                       "date", "order_count", "threshold", "status")
