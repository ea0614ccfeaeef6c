"""Loading order files as they land, each with its day's dimension files.

A file stream over ``landing/orders`` (JSON lines, fixed schema) drives
``foreachBatch``.  Each batch loads the days of its files, in date order, through
the same set-based engine as the batch jobs (staging, customer, product and
order merges, checks, volume, anomaly file, run log), stamped with the day's
scheduled load time.  Late orders of any age are accepted: nothing is dropped
by a watermark, because the fact merge has no date predicate.

Exactly-once effects: the stream's checkpoint remembers processed files, and
a ``stream_commits`` table records each batch id after its writes.  What a load
writes counts only once its run has finished, and the run is named after its batch.  So a
batch replayed after a crash is loaded again only if its run had not finished.  A day
whose customer or product file has not landed is kept in ``stream_pending``
and retried when the stream starts again and with every later batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.feeds import Feeds
from tallyhouse.plans.landing_load import CUSTOMER_CSV, PRODUCT_CSV, dimension_feed
from tallyhouse.plans.load import apply_days
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.files import exists
from tallyhouse.sources.landing import feed_file_path
from tallyhouse.sources.scans import ORDER_KEYS, ORDER_SCAN_DDL, as_orders, with_positions

STREAM_DDL = ORDER_SCAN_DDL + ", _corrupt_record STRING"
COMMIT_DDL = "batch_id BIGINT, ds DATE, loaded BOOLEAN, committed_at TIMESTAMP_NTZ"


class InterruptedBatch(RuntimeError):
    """Raised on purpose to stop a batch before its commit (used to exercise recovery)."""


def _day_of(path_col) -> F.Column:
    return F.to_date(F.regexp_extract(path_col, r"_(\d{8})\.json$", 1), "yyyyMMdd")


def _orders_as_feed(batch: DataFrame) -> DataFrame:
    return as_orders(with_positions(batch)).select(
        F.col("position").cast("bigint").alias("record_id"), F.col("ds").alias("feed_date"), *ORDER_KEYS, "broken")


def _dimension_feed(spark: SparkSession, base: str, feed: str, days: list[dt.date], cols) -> DataFrame:
    return dimension_feed(spark, [f"{base}/{feed_file_path(feed, d)}" for d in days], cols)


def load_landed_days(spark: SparkSession, base: str, wh: Warehouse, days: list[dt.date], orders: DataFrame,
                     threshold: int, label: str | None = None):
    """Load landed days in date order as one set-based run (orders given, dimension files read)."""
    files = spark.createDataFrame(
        [(feed_file_path(f, d), f, d) for d in days for f in ("customers", "products", "orders")],
        "file_path STRING, feed STRING, feed_date DATE")
    feeds = Feeds(orders=orders,
                  customers=_dimension_feed(spark, base, "customers", days, CUSTOMER_CSV),
                  products=_dimension_feed(spark, base, "products", days, PRODUCT_CSV),
                  files=files)
    return apply_days(wh, feeds, min(days), max(days), threshold, only_days=days, label=label, by_day=True)


def _committed(spark: SparkSession, wh: Warehouse, batch_id: int) -> bool:
    path = f"{wh.root}/stream_commits"
    if not exists(spark, path):
        return False
    return spark.read.parquet(path).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def _dims_landed(spark: SparkSession, base: str, day: dt.date) -> bool:
    return all(exists(spark, f"{base}/{feed_file_path(f, day)}") for f in ("customers", "products"))


def _pending(spark: SparkSession, wh: Warehouse) -> list[dt.date]:
    """Days held back so far that no load has taken up since."""
    path = f"{wh.root}/stream_pending"
    if not exists(spark, path):
        return []
    held, log = spark.read.schema("ds DATE").parquet(path).distinct(), wh.run_log()
    if log is not None:
        held = held.join(log.where("outcome != 'not_ready'"), "ds", "left_anti")
    return sorted(r.ds for r in held.collect())


def retry_pending(spark: SparkSession, base: str, wh: Warehouse, threshold: int = 10, without=()) -> list[dt.date]:
    """Load the held-back days whose customer and product files are there by now; returns them."""
    days = [d for d in _pending(spark, wh) if d not in without and _dims_landed(spark, base, d)]
    if days:
        orders = spark.read.schema(STREAM_DDL).json([f"{base}/{feed_file_path('orders', d)}" for d in days])
        load_landed_days(spark, base, wh, days, _orders_as_feed(orders.withColumn("_file", F.col("_metadata.file_path"))), threshold)
    return days


def landing_batch_handler(spark: SparkSession, base: str, wh: Warehouse, threshold: int = 10,
                          interrupt: Callable[[int, list], bool] | None = None):
    """The ``foreachBatch`` function of the landing stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _committed(spark, wh, batch_id):
            return
        files = sorted({r[0] for r in batch.select("_file").distinct().collect()})
        days = sorted({dt.datetime.strptime(f.rsplit("_", 1)[1][:8], "%Y%m%d").date() for f in files})
        retry_pending(spark, base, wh, threshold, without=days)
        landed = [d for d in days if _dims_landed(spark, base, d)]
        waiting = [d for d in days if d not in landed]
        label = f"landing stream, batch {batch_id}"
        if landed and not wh.has_finished(label):
            orders = _orders_as_feed(batch.where(_day_of(F.col("_file")).isin(landed)))
            load_landed_days(spark, base, wh, landed, orders, threshold, label)
        if interrupt is not None and interrupt(batch_id, days):
            raise InterruptedBatch(f"batch {batch_id} stopped before its commit")
        if waiting:
            spark.createDataFrame([(d,) for d in waiting], "ds DATE").write.mode("append").parquet(f"{wh.root}/stream_pending")
        now = dt.datetime.now().replace(microsecond=0)
        # one commit row per order file of the batch (loaded or held back); retried days are in the run log
        spark.createDataFrame([(batch_id, d, d in landed, now) for d in days] or [(batch_id, None, False, now)],
                              COMMIT_DDL).write.mode("append").parquet(f"{wh.root}/stream_commits")

    return handle


def start_landing_stream(spark: SparkSession, base: str, wh: Warehouse, checkpoint: str, threshold: int = 10,
                         interrupt=None, max_files_per_batch: int | None = None) -> StreamingQuery:
    """Process every order file landed so far (availableNow).

    A micro-batch takes all files that landed since the last one (or at most
    ``max_files_per_batch``); its days load in date order as one set-based run.
    Days held back earlier are retried first, whether or not new order files came.
    """
    retry_pending(spark, base, wh, threshold)
    reader = spark.readStream.schema(STREAM_DDL)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = (
        reader.json(f"{base}/landing/orders")
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    return (
        stream.writeStream.foreachBatch(landing_batch_handler(spark, base, wh, threshold, interrupt))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def commits(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per processed order-file day: how many committed batches contained it."""
    return (spark.read.parquet(f"{wh.root}/stream_commits").where(F.col("ds").isNotNull() & F.col("batch_id").isNotNull())
            .groupBy("ds").agg(F.count_distinct("batch_id").cast("int").alias("times_committed")))
