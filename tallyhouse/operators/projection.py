"""Turning valid staged orders into fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import currency_flag
from tallyhouse.functions.temporal import load_time_for


def project_fact(valid: DataFrame, load_ts: Column | None = None, day_col: str = "feed_date") -> DataFrame:
    """Fact columns for valid staged rows.

    The timestamp is already zone-less wall-clock time (treated as UTC), the
    order date comes from it (not from the file), and every row of one load
    carries the same load time: ``load_ts`` or, by default, the load day's
    next day at 01:00.  ``record_id`` and the load day column are carried along.
    """
    stamp = load_ts if load_ts is not None else load_time_for(F.col(day_col))
    extra = [c for c in ("record_id", day_col) if c in valid.columns]
    return valid.select(
        *extra,
        "order_id",
        F.col("order_timestamp").alias("order_timestamp_utc"),
        F.to_date(F.col("order_timestamp")).alias("order_date"),
        "customer_id",
        "product_id",
        "quantity",
        "total_amount",
        "currency",
        currency_flag(F.col("currency")).alias("currency_mismatch_flag"),
        "status",
        stamp.cast("timestamp_ntz").alias("load_timestamp"),
    )
