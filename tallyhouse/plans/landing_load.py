"""Loading a range of days straight from the landing folder.

The folder is listed once; the days' CSV files are read by header name and
the order files in whichever JSON layout each has, then the rows go through
the same set-based load as the feed tables (readiness from the listing,
staging, merges, checks, volume).  A zero-byte or malformed file fails
the staging of its own day; the other days load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.staging import failed_days
from tallyhouse.plans.feeds import Feeds
from tallyhouse.plans.load import NOT_READY, RunResult, apply_days
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.landing import landing_files
from tallyhouse.sources.scans import ORDER_KEYS, scan_csv, scan_orders_auto

CUSTOMER_CSV = ["customer_id", "first_name", "last_name", "email", "signup_date", "country"]
PRODUCT_CSV = ["product_id", "product_name", "category", "unit_price"]


def dimension_feed(spark: SparkSession, paths, cols) -> DataFrame:
    """Dimension files as feed records; an id that is no number marks its record as broken."""
    key = F.col(cols[0]).try_cast("bigint")
    return scan_csv(spark, paths, cols, strict=False).select(
        F.col("line").cast("bigint").alias("record_id"), F.col("ds").alias("feed_date"), key.alias(cols[0]), *cols[1:],
        (F.col("broken") | (F.col(cols[0]).isNotNull() & key.isNull())).alias("broken"))


def landing_feeds(spark: SparkSession, base: str, start: dt.date, end: dt.date) -> Feeds:
    """The feeds of [start, end] as read from ``<base>/landing``, with the listing as file table."""
    listing = landing_files(spark, base, start, end)
    files = listing.collect()
    paths = {f: [f"{base.rstrip('/')}/{r.path}" for r in files if r.feed == f] for f in ("customers", "products", "orders")}
    orders = scan_orders_auto(spark, paths["orders"], strict=False).select(
        F.col("position").cast("bigint").alias("record_id"), F.col("ds").alias("feed_date"), *ORDER_KEYS, "broken")
    return Feeds(
        orders=orders,
        customers=dimension_feed(spark, paths["customers"], CUSTOMER_CSV),
        products=dimension_feed(spark, paths["products"], PRODUCT_CSV),
        files=listing.select(F.col("path").alias("file_path"), "feed", F.col("ds").alias("feed_date")),
    )


def load_landing_range(wh: Warehouse, base: str, start: dt.date, end: dt.date, threshold: int = 10) -> RunResult:
    """Load every day of [start, end] from the landing folder onto the warehouse, in date order."""
    return apply_days(wh, landing_feeds(wh.spark, base, start, end), start, end, threshold)


def outcomes_by_feed(result: RunResult) -> DataFrame:
    """The run's outcome per day, with ``bad_feeds``: the feeds whose file could not be read or staged.

    The list is empty for days that were not ready.  It tells an operator which file to ask for again.
    """
    plan, spark = result.plan, result.warehouse.spark
    failed = [failed_days(staged).select(F.col("feed_date").alias("ds"), F.lit(place).alias("place"), F.lit(feed).alias("feed"))
              for place, (feed, staged) in enumerate(
                  (("customers", plan.staged_customers), ("products", plan.staged_products), ("orders", plan.staged_orders)))]
    feeds = reduce(DataFrame.unionByName, failed).groupBy("ds").agg(F.array_sort(F.collect_list(F.struct("place", "feed"))).alias("feeds"))
    bad = F.when(F.col("outcome") != NOT_READY, F.col("feeds.feed"))
    return result.to_df(spark).join(feeds, "ds", "left").withColumn("bad_feeds", F.coalesce(bad, F.array().cast("array<string>"))).drop("feeds")
