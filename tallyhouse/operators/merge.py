"""Keyed merges (upserts) of a batch into a table, as set operations.

A merge is a union of target and batch rows followed by one ``groupBy(key)``:
each key keeps the struct of the row with the highest load order (``max_by``),
so there is a single shuffle on the key and no per-row lookups.  Target rows
carry the lowest order, so a batch row always wins.  Dimensions replace every
attribute (type-1); the fact keeps its frozen columns from the first valid
delivery (``min_by``) and takes the mutable ones from the latest.

The same functions merge many days at once: batch rows carry their load day as
the order, which equals applying the days one after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import FACT_COLS, FROZEN_FACT_COLS, MUTABLE_FACT_COLS

# Load order of rows already in a target table: before any batch day.
TARGET_ORDER = "0001-01-01"


class MergeConflict(ValueError):
    """A batch breaks the target's key or NOT NULL rules; nothing was written."""


def _order(day_col: str | None) -> Column:
    if day_col is None:
        return F.lit("9999-12-31").cast("date")
    return F.col(day_col).cast("date")


def merge_dimension(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    attrs: Sequence[str],
    day_col: str | None = None,
) -> DataFrame:
    """Type-1 upsert: keys in the batch take all attributes from their latest batch row.

    ``batch`` must hold one row per (day, key); see :func:`dimension_day_batches`.
    Output adds ``first_loaded`` (the day a key first entered; TARGET_ORDER for
    keys already in the target) so callers can count rows as of any day.
    """
    tgt = target.select(key, *attrs, F.lit(TARGET_ORDER).cast("date").alias("_ord"))
    bat = batch.select(key, *attrs, _order(day_col).alias("_ord"))
    latest = F.max_by(F.struct(*attrs), F.col("_ord"))
    return (
        tgt.unionByName(bat)
        .groupBy(key)
        .agg(latest.alias("_row"), F.min("_ord").alias("first_loaded"))
        .select(key, *[F.col(f"_row.{a}").alias(a) for a in attrs], "first_loaded")
    )


def dimension_day_batches(staged: DataFrame, key: str, attrs: Sequence[str], day_col: str = "feed_date") -> DataFrame:
    """Distinct staged rows per (day, key) with a per-day conflict test in one aggregate.

    Rows identical in every column collapse (nulls equal).  If a key has two
    different rows in one day, min and max of the row struct differ; a null key
    is always a conflict.  Output: (day, key, attrs..., conflict).
    """
    row = F.struct(*attrs)
    return (
        staged.groupBy(day_col, key)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .select(
            day_col,
            key,
            *[F.col(f"_lo.{a}").alias(a) for a in attrs],
            (F.col(key).isNull() | ~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict"),
        )
    )


def merge_fact(target: DataFrame, batch: DataFrame, day_col: str | None = None) -> DataFrame:
    """Fact upsert: insert new orders; for known ones update only the mutable columns.

    Frozen columns (time, date, customer, product, currency, flag) come from the
    first delivery, i.e. the target row or else the earliest batch day; quantity,
    amount, status and load time from the latest (a null status overwrites).
    ``batch`` must hold at most one row per (day, order_id).  Adds ``first_loaded``
    and ``last_loaded`` (TARGET_ORDER for rows only in the target).
    """
    tgt = target.select(*FACT_COLS, F.lit(TARGET_ORDER).cast("date").alias("_ord"))
    bat = batch.select(*FACT_COLS, _order(day_col).alias("_ord"))
    return (
        tgt.unionByName(bat)
        .groupBy("order_id")
        .agg(
            F.min_by(F.struct(*FROZEN_FACT_COLS), F.col("_ord")).alias("_first"),
            F.max_by(F.struct(*MUTABLE_FACT_COLS), F.col("_ord")).alias("_last"),
            F.min("_ord").alias("first_loaded"),
            F.max("_ord").alias("last_loaded"),
        )
        .select(
            "order_id",
            *[F.col(f"_first.{c}").alias(c) for c in FROZEN_FACT_COLS],
            *[F.col(f"_last.{c}").alias(c) for c in MUTABLE_FACT_COLS],
            "first_loaded",
            "last_loaded",
        )
        .select(*FACT_COLS, "first_loaded", "last_loaded")
    )


def fact_batch_conflicts(batch: DataFrame, day_col: str = "feed_date") -> DataFrame:
    """Days whose valid fact batch repeats an order id or lacks an id or time: (day)."""
    per_key = (
        batch.groupBy(day_col, "order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_timestamp_utc").isNull()).alias("no_ts"))
        .where(F.col("order_id").isNull() | (F.col("n") > 1) | (F.col("no_ts") > 0))
    )
    return per_key.select(day_col).distinct()


def assert_no_conflict(conflicts: DataFrame, what: str) -> None:
    """Raise MergeConflict when a conflict table has any row (one small action)."""
    hit = conflicts.limit(1).collect()
    if hit:
        raise MergeConflict(f"{what}: batch breaks a key or NOT NULL rule ({hit[0].asDict()})")
