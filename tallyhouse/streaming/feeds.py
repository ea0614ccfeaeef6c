"""Streams over feed records: running valid-order counts, quarantine, customer upserts, late files.

Each stream keeps its state in tables on shared storage, updated by
``foreachBatch`` and guarded by a per-stream commit table keyed by batch id,
so a batch replayed after a restart is skipped rather than applied twice.
Per-batch work is set-based: one micro-batch may carry many days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.arrivals import late_file_arrivals
from tallyhouse.operators.history import merged_dimension_days
from tallyhouse.operators.merge import merge_dimension
from tallyhouse.operators.staging import failed_days, stage_customers, stage_orders
from tallyhouse.operators.validity import quarantine, valid_order
from tallyhouse.schemas import CUSTOMER_ATTRS, CUSTOMER_COLS
from tallyhouse.sources.files import exists, remove_own

COMMIT_DDL = "batch_id BIGINT, part STRING"


def _commits(spark: SparkSession, state: str) -> DataFrame:
    path = f"{state}/_commits"
    return spark.read.schema(COMMIT_DDL).parquet(path) if exists(spark, path) else spark.createDataFrame([], COMMIT_DDL)


def _guard(spark: SparkSession, state: str, batch_id: int) -> bool:
    return not _commits(spark, state).where(F.col("batch_id") == batch_id).isEmpty()


def _commit(spark: SparkSession, state: str, batch_id: int, part: str | None = None) -> None:
    spark.createDataFrame([(batch_id, part)], COMMIT_DDL).coalesce(1).write.mode("append").parquet(f"{state}/_commits")


def committed(spark: SparkSession, state: str, table: str) -> DataFrame | None:
    """The rows that committed batches wrote to a table of the stream; None before the first commit.

    Every attempt at a batch writes a part of its own, so one that broke off leaves only a
    part that no commit names.
    """
    paths = [f"{state}/{table}/{r.part}" for r in _commits(spark, state).where("part is not null").collect()]
    return spark.read.parquet(*paths) if paths else None


def _replace(spark: SparkSession, df: DataFrame, path: str, scratch: str) -> None:
    df.write.mode("overwrite").parquet(scratch)
    spark.read.parquet(scratch).write.mode("overwrite").parquet(path)
    remove_own(spark, [scratch])


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _append(spark: SparkSession, state: str, batch_id: int, table: str, rows: DataFrame, staged: DataFrame) -> None:
    """Append a batch's ``rows`` to a table of the stream, with the days whose staging fails in this batch."""
    part = f"part-{uuid.uuid4().hex}"
    rows.write.parquet(f"{state}/{table}/{part}")
    failed_days(staged).coalesce(1).write.parquet(f"{state}/failed_days/{part}")
    _commit(spark, state, batch_id, part)


def _of_loaded_days(spark: SparkSession, state: str, table: str) -> DataFrame | None:
    """The rows of days without any value that staging can't hold, whichever batch brought that value."""
    rows = committed(spark, state, table)
    if rows is None:
        return None
    failed = committed(spark, state, "failed_days").distinct()  # at most one row per calendar day
    return rows.join(F.broadcast(failed), "feed_date", "left_anti").select(*rows.columns)


def stream_daily_counts(spark: SparkSession, source: DataFrame, state: str, checkpoint: str) -> StreamingQuery:
    """Count valid records and distinct valid order ids per order date; :func:`daily_counts` reads the counts.

    A batch only appends what it holds, one row per feed day and order, and never reads earlier ones.
    Late records of any age count; nothing is dropped.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if _guard(spark, state, batch_id):
            return
        staged = stage_orders(batch)
        valid = staged.where(valid_order() & F.col("order_timestamp").isNotNull())
        orders = valid.groupBy("feed_date", F.to_date("order_timestamp").alias("order_date"), "order_id").agg(F.count("*").alias("records"))
        _append(spark, state, batch_id, "orders", orders, staged)

    return _run(source, handle, checkpoint)


def daily_counts(spark: SparkSession, state: str) -> DataFrame:
    """(order_date, distinct_orders, records) over all committed batches of :func:`stream_daily_counts`.

    A day with a value that staging can't hold does not count, even if its records came in several batches.
    """
    orders = _of_loaded_days(spark, state, "orders")
    if orders is None:
        return spark.createDataFrame([], "order_date DATE, distinct_orders BIGINT, records BIGINT")
    per_order = orders.groupBy("order_date", "order_id").agg(F.sum("records").alias("records"))
    return per_order.groupBy("order_date").agg(F.count("order_id").alias("distinct_orders"), F.sum("records").alias("records"))


def stream_quarantine(spark: SparkSession, source: DataFrame, state: str, checkpoint: str) -> StreamingQuery:
    """Append invalid order records with their reasons to a table; :func:`quarantined` reads it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if _guard(spark, state, batch_id):
            return
        staged = stage_orders(batch)
        _append(spark, state, batch_id, "quarantine", quarantine(staged), staged)

    return _run(source, handle, checkpoint)


def quarantined(spark: SparkSession, state: str) -> DataFrame:
    """(record_id, feed_date, order_id, reasons) over all committed batches of :func:`stream_quarantine`.

    A day with a value that staging can't hold is left out as a whole, as in the batch load.
    """
    rows = _of_loaded_days(spark, state, "quarantine")
    return spark.createDataFrame([], "record_id BIGINT, feed_date DATE, order_id BIGINT, reasons ARRAY<STRING>") if rows is None else rows


def stream_customer_upserts(spark: SparkSession, source: DataFrame, initial: DataFrame, state: str,
                            checkpoint: str) -> StreamingQuery:
    """Merge streamed customer records into ``<state>/dim_customers`` one file day at a time.

    Days of a batch merge in date order (one set-based merge); a day whose
    staging or merge fails is skipped and recorded in ``<state>/skipped``.
    """
    dim_path = f"{state}/dim_customers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _guard(spark, state, batch_id):
            return
        target = spark.read.parquet(dim_path) if exists(spark, dim_path) else initial.select(*CUSTOMER_COLS)
        staged = stage_customers(batch)
        days = merged_dimension_days(staged, "customer_id", CUSTOMER_ATTRS)
        all_days = staged.select("feed_date").distinct()
        skipped = all_days.join(days.select("feed_date").distinct(), "feed_date", "left_anti")
        reasons = failed_days(staged).withColumn("reason", F.lit("staging"))
        skipped = skipped.join(reasons, "feed_date", "left").select(
            F.col("feed_date").alias("ds"), F.coalesce("reason", F.lit("merge")).alias("reason"),
            F.lit(batch_id).cast("bigint").alias("batch_id"))
        merged = merge_dimension(target, days, "customer_id", CUSTOMER_ATTRS, "feed_date").select(*CUSTOMER_COLS)
        _replace(spark, merged, dim_path, f"{state}/_scratch/dim-{batch_id}")
        skipped.write.mode("append").parquet(f"{state}/skipped")
        _commit(spark, state, batch_id)

    return _run(source, handle, checkpoint)


def stream_late_files(spark: SparkSession, source: DataFrame, state: str, checkpoint: str,
                      wait_until_hour: int = 2) -> StreamingQuery:
    """Append every file arrival after its day's run deadline to ``<state>/late_files`` (file sink)."""
    return (
        late_file_arrivals(source, wait_until_hour)
        .writeStream.format("parquet").option("path", f"{state}/late_files")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
