"""What changed in the warehouse, and when: sync, restated sales, checks over time, prices of the day.

The warehouse keeps what each day delivered, so an earlier state is worked out from it and
not stored.  Only orders delivered since are compared; changes of totals are added up
from the differences that single deliveries made, never from whole tables of many days.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.history import price_change_log
from tallyhouse.operators.merge import TARGET_ORDER
from tallyhouse.operators.quality import CUSTOMERS_NOT_EMPTY, NO_NULL_KEYS_IN_FACT
from tallyhouse.operators.validity import valid_order
from tallyhouse.plans import jobs
from tallyhouse.plans.feeds import read_feeds
from tallyhouse.plans.load import RunResult, apply_days
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import FACT_COLS
from tallyhouse.session import saved
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)


def changed_facts(wh: Warehouse, since: dt.date, until: dt.date | None = None) -> DataFrame:
    """Fact rows that differ between the states after day ``since`` and after day ``until`` (default: the last).

    Each comes with ``op`` (insert or update) and the names of the columns that changed (none for an insert).
    Orders that no day in between delivered are not read.
    """
    between = F.col("ds") > F.lit(since)
    if until is not None:
        between &= F.col("ds") <= F.lit(until)
    touched = saved(wh.deliveries().where(between).select("order_id").distinct(), "touched")
    before = wh.facts_as_of(since, touched).select("order_id", F.struct(*FACT_COLS).alias("old"))
    both = wh.facts_as_of(until, touched).select(*FACT_COLS).join(before, "order_id", "left")
    differing = F.filter(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in FACT_COLS)), lambda name: name.isNotNull())
    is_new = F.col("old").isNull()
    return both.select(
        F.when(is_new, "insert").otherwise("update").alias("op"), *FACT_COLS,
        F.when(is_new, F.array().cast("array<string>")).otherwise(differing).alias("changed"),
    ).where("op = 'insert' or size(changed) > 0")


def changes_since(spark: SparkSession, data_dir: str, since=dt.date(2025, 11, 15), until=jobs.FEED_END) -> DataFrame:
    """The rows that a copy of the fact table last synced after day ``since`` needs to be up to date after ``until``."""
    return changed_facts(jobs.backfill(spark, data_dir, end=until).warehouse, jobs._day(since))


def restated_sales(wh: Warehouse) -> DataFrame:
    """Per load day and order date whose order count or amount the load changed: both after it, and by how much."""
    delivered = wh.deliveries().select("order_id", "ds", "order_date", "total_amount")
    older = wh.opening_facts()
    known = older.join(delivered.select("order_id"), "order_id", "left_semi")
    steps = delivered.unionByName(known.select("order_id", F.lit(None).cast("date").alias("ds"), "order_date", "total_amount"))
    order = Window.partitionBy("order_id").orderBy(F.col("ds").asc_nulls_first())
    amount = F.col("total_amount")
    moves = steps.select(
        "ds", F.first("order_date").over(order).alias("order_date"), (F.row_number().over(order) == 1).cast("long").alias("orders"),
        (amount - F.lag(amount, 1, 0).over(order)).alias("amount"),
    ).where("ds is not null")
    money = "decimal(22,2)"
    per_day = moves.groupBy("ds", "order_date").agg(F.sum("orders").alias("orders_change"), F.sum("amount").cast(money).alias("amount_change"))
    opening = older.groupBy("order_date").agg(F.count("*").alias("had_orders"), F.sum("total_amount").alias("had_amount"))
    so_far = Window.partitionBy("order_date").orderBy("ds")
    return (
        per_day.join(opening, "order_date", "left")
        .select(
            "ds", "order_date", F.datediff("ds", "order_date").alias("lag_days"),
            (F.coalesce("had_orders", F.lit(0)) + F.sum("orders_change").over(so_far)).cast("long").alias("orders"),
            (F.coalesce("had_amount", F.lit(0)) + F.sum("amount_change").over(so_far)).cast(money).alias("amount"),
            "orders_change", "amount_change",
        ).where("orders_change <> 0 or amount_change <> 0")
    )


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each order date's sales moved with every daily load, as late orders and corrections came in."""
    return restated_sales(jobs.backfill(spark, data_dir).warehouse)


CHECK_LOG_DDL = "ds DATE, name STRING, value BIGINT, min_bound BIGINT, max_bound BIGINT, passed BOOLEAN"
ORDERS_MATCH = "fact_orders_matches_valid_orders_for_day"
NO_UNKNOWN_CUSTOMERS = "no_unknown_customers"


def checks_after_each_day(result: RunResult) -> DataFrame:
    """Four checks as of right after each loaded day of a run; failed ones are logged by name and value.

    Customers and orders are counted by the day they came in, so all days are answered by a few small sums.  An order has
    an unknown customer from its first load until that customer's.
    """
    wh, plan = result.warehouse, result.plan
    spark, days = wh.spark, plan.days_where("orders_ran")
    start = F.lit(TARGET_ORDER).cast("date")
    stored = wh.base_dimension("customers").select("customer_id", start.alias("known_from"))
    arrivals = saved(stored.unionByName(plan.customers.select("customer_id", F.col("ds").alias("known_from")))
                     .groupBy("customer_id").agg(F.min("known_from").alias("known_from")), "customer-days")
    # counted per customer first: a guest account may hold a tenth of all orders
    orders = wh.facts_as_of().groupBy("customer_id", "first_loaded").agg(
        F.count("*").alias("n"), F.count_if(F.col("product_id").isNull() | F.col("customer_id").isNull()).alias("no_key"))
    unknown = orders.join(arrivals, "customer_id", "left").where("known_from is null or known_from > first_loaded")
    # the customer merge of a run that stopped before the orders still counts from its day
    moves = (
        arrivals.select(F.lit(CUSTOMERS_NOT_EMPTY.name).alias("name"), F.col("known_from").alias("ds"), F.lit(1).alias("n"))
        .union(orders.select(F.lit(NO_NULL_KEYS_IN_FACT.name), "first_loaded", "no_key"))
        .union(unknown.select(F.lit(NO_UNKNOWN_CUSTOMERS), "first_loaded", "n"))
        .union(unknown.where("known_from is not null").select(F.lit(NO_UNKNOWN_CUSTOMERS), "known_from", -F.col("n")))
    )
    sums = moves.groupBy("name", "ds").agg(F.sum("n").alias("n")).collect()  # one row per check and day

    written = wh.deliveries().select("ds", "order_id", F.struct("quantity", "total_amount", "status").alias("stored"))
    valid = plan.staged_orders.where(valid_order() & F.col("feed_date").isin(days)).withColumnRenamed("feed_date", "ds")
    same = F.struct("quantity", "total_amount", "status").eqNullSafe(F.col("stored"))
    broken = {row.ds: row.n for row in valid.join(written, ["ds", "order_id"], "left").where(~same).groupBy("ds").agg(F.count("*").alias("n")).collect()}

    rows = []
    for day in days:
        for name, least, most in ((CUSTOMERS_NOT_EMPTY.name, 1, None), (NO_NULL_KEYS_IN_FACT.name, None, 0), (ORDERS_MATCH, None, 0), (NO_UNKNOWN_CUSTOMERS, None, 0)):
            value = broken.get(day, 0) if name == ORDERS_MATCH else sum(row.n for row in sums if row.name == name and row.ds <= day)
            passed = (least is None or value >= least) and (most is None or value <= most)
            if not passed:
                log.warning("check %s failed after %s: %d", name, day, value)
            rows.append((day, name, value, least, most, passed))
    return spark.createDataFrame(rows, CHECK_LOG_DDL)


def daily_check_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of every check after each daily load of the feed window."""
    return checks_after_each_day(jobs.backfill(spark, data_dir))


def price_in_force(wanted: DataFrame, prices: DataFrame) -> DataFrame:
    """(product_id, day, list_price) for each row (product_id, day) of ``wanted``: the latest price set by that day.

    ``prices`` holds (product_id, valid_from, price); a null ``valid_from`` is from the beginning.  Both are merged in one ordered
    pass per product.
    """
    days = wanted.select("product_id", F.col("day"), F.lit(None).cast("struct<price:decimal(12,2)>").alias("set"), F.lit(1).alias("turn"))
    told = prices.select("product_id", F.col("valid_from").alias("day"), F.struct(F.col("price").cast("decimal(12,2)").alias("price")).alias("set"), F.lit(0).alias("turn"))
    order = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first(), "turn").rowsBetween(Window.unboundedPreceding, 0)
    return days.unionByName(told).withColumn("set", F.last("set", ignorenulls=True).over(order)).where("turn = 1").select(
        "product_id", "day", F.col("set.price").alias("list_price"))


def orders_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order was charged against its product's list price on the order's day."""
    facts = jobs.facts_after_backfill(spark, data_dir)
    products = read_table(spark, data_dir, "stored_products")
    changes = price_change_log(read_table(spark, data_dir, "product_feed"), products, jobs.FEED_START, jobs.FEED_END)
    prices = products.select("product_id", F.lit(None).cast("date").alias("valid_from"), F.col("unit_price").alias("price")).unionByName(
        changes.select("product_id", F.col("ds").alias("valid_from"), F.col("new_price").alias("price")))
    # a best seller has as many rows here as days, not as orders
    wanted = facts.select("product_id", F.col("order_date").alias("day")).distinct()
    priced = price_in_force(wanted, prices).withColumnRenamed("day", "order_date")
    at_list = (F.col("quantity") * F.col("list_price")).cast("decimal(22,2)")
    return facts.join(priced, ["product_id", "order_date"], "left").select(
        "order_id", "product_id", "order_date", "currency", "list_price", at_list.alias("list_amount"),
        (at_list - F.col("total_amount")).cast("decimal(22,2)").alias("discount"))


def salvage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after loading every day with all its files, bad records set aside instead of failing the day."""
    wh = jobs._fresh_warehouse(spark, data_dir, "salvage")
    apply_days(wh, read_feeds(spark, data_dir), jobs.FEED_START, jobs.FEED_END, set_aside=True)
    return wh.facts()


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month in which customers first ordered: how many ordered again in each later month, and their share."""
    months = jobs.facts_after_backfill(spark, data_dir).select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = first.groupBy("cohort", later).agg(F.count("*").alias("customers"))
    won = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_later", "customers", (F.col("customers") / won).alias("share"))


def lost_orders(result: RunResult) -> DataFrame:
    """Orders that the fact table lacks or holds outdated because the day of their last usable record did not load.

    A usable record is valid, has an id and a time, and no value that staging can't hold.  ``outcome`` says what stopped its day.
    """
    plan, wh = result.plan, result.warehouse
    loaded = set(plan.days_where("orders_ran"))
    lost_days = wh.spark.createDataFrame([(row["ds"], row["outcome"]) for row in result.rows if row["ds"] not in loaded], "ds DATE, outcome STRING")
    usable = plan.staged_orders.where(valid_order() & ~F.col("bad") & F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull())
    values = ("quantity", "total_amount", "status")
    record = F.struct(F.col("feed_date").alias("ds"), "record_id", *values)
    last = usable.groupBy("order_id").agg(F.max_by(record, F.struct("feed_date", "record_id")).alias("record")).select("order_id", "record.*")
    facts = wh.facts().select("order_id", F.struct(*values).alias("stored"))
    problem = F.when(F.col("stored").isNull(), "missing").when(~F.struct(*values).eqNullSafe(F.col("stored")), "outdated")
    return (
        last.join(F.broadcast(lost_days), "ds").join(facts, "order_id", "left").withColumn("problem", problem).where("problem is not null")
        .select("order_id", "problem", "ds", "outcome", "record_id", *values)
    )


def orders_lost_to_failed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders to recover after a backfill: missing or outdated because of a day that failed."""
    return lost_orders(jobs.backfill(spark, data_dir))
