"""Daily order volume: counts per order date and the low-volume classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOW = "LOW_VOLUME"
NORMAL = "NORMAL"


def daily_order_count(facts: DataFrame, start, end) -> DataFrame:
    """(date, order_count) for every calendar day in [start, end]; 0 when a day has no orders.

    The date filter reaches the scan (partition pruning on a date-partitioned
    fact table); the partial aggregate leaves one row per date to shuffle.
    """
    spark = facts.sparkSession
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    counts = (
        facts.where(F.col("order_date").between(s, e))
        .groupBy(F.col("order_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = spark.range(1).select(F.explode(F.sequence(s, e)).alias("date"))
    return spine.join(counts, "date", "left").select(
        "date", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("order_count")
    )


def classify_volume(counts: DataFrame, threshold: int = 10) -> DataFrame:
    """(date as yyyy-MM-dd text, order_count, threshold, status); low when count < threshold."""
    return counts.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("order_count").cast("bigint").alias("order_count"),
        F.lit(threshold).cast("int").alias("threshold"),
        F.when(F.col("order_count") < threshold, F.lit(LOW)).otherwise(F.lit(NORMAL)).alias("status"),
    )
