"""Stream jobs that read the feed tables of a data folder as file streams.

A table folder (or single Parquet file) is read with Structured Streaming's
file source; every stream runs to completion with ``availableNow`` and keeps
its checkpoint and state below a fresh folder of the session's checkpoint dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configure, work_root
from tallyhouse.sources.files import _fs_and_path
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import feeds as streams
from tallyhouse.streaming import live_sales


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``<data_dir>/<name>.parquet`` with the table's schema."""
    schema = read_table(spark, data_dir, name).schema
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, hpath = _fs_and_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def running_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    root = work_root(spark, "stream-counts")
    _finish(streams.stream_daily_counts(spark, table_stream(spark, data_dir, "order_feed"), root, f"{root}/_ckpt"))
    return streams.daily_counts(spark, root)


def streamed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    root = work_root(spark, "stream-quarantine")
    _finish(streams.stream_quarantine(spark, table_stream(spark, data_dir, "order_feed"), root, f"{root}/_ckpt"))
    return streams.quarantined(spark, root)


def streamed_customer_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    root = work_root(spark, "stream-customers")
    _finish(streams.stream_customer_upserts(spark, table_stream(spark, data_dir, "customer_feed"),
                                            read_table(spark, data_dir, "stored_customers"), root, f"{root}/_ckpt"))
    return spark.read.parquet(f"{root}/dim_customers")


def streamed_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    root = work_root(spark, "stream-late-files")
    _finish(streams.stream_late_files(spark, table_stream(spark, data_dir, "feed_files"), root, f"{root}/_ckpt"))
    return spark.read.schema(
        "file_path STRING, feed STRING, ds DATE, arrived_at TIMESTAMP_NTZ, minutes_late BIGINT"
    ).parquet(f"{root}/late_files")


def streamed_live_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per order date and currency after the whole order feed has streamed in on top of the stored orders."""
    configure(spark)
    root, stored = work_root(spark, "stream-sales"), read_table(spark, data_dir, "stored_orders")
    _finish(live_sales.stream_live_sales(spark, table_stream(spark, data_dir, "order_feed"), stored, root, f"{root}/_ckpt"))
    return live_sales.live_sales(spark, stored, root)
