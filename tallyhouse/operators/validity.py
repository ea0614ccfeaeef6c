"""Which staged orders the fact load accepts, and why the others are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons an order record is rejected, in reporting order.
REJECT_REASONS = (
    "quantity_null", "quantity_not_positive", "amount_null", "amount_negative",
    "customer_missing", "product_missing",
)


def valid_order(df_cols_prefix: str = "") -> Column:
    """Positive quantity, non-negative amount, customer and product present (nulls fail)."""
    p = df_cols_prefix
    cond = (
        (F.col(f"{p}quantity") > 0)
        & (F.col(f"{p}total_amount") >= 0)
        & F.col(f"{p}customer_id").isNotNull()
        & F.col(f"{p}product_id").isNotNull()
    )
    return F.coalesce(cond, F.lit(False))


def filter_valid_orders(staged: DataFrame) -> DataFrame:
    """Keep the staged rows the fact load accepts; status, currency, id and time play no part."""
    return staged.where(valid_order())


def reject_reasons() -> Column:
    """Array of every rejection reason that applies to a staged order row."""
    checks = [
        ("quantity_null", F.col("quantity").isNull()),
        ("quantity_not_positive", F.col("quantity") <= 0),
        ("amount_null", F.col("total_amount").isNull()),
        ("amount_negative", F.col("total_amount") < 0),
        ("customer_missing", F.col("customer_id").isNull()),
        ("product_missing", F.col("product_id").isNull()),
    ]
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def quarantine(staged: DataFrame) -> DataFrame:
    """Rejected rows with their reasons: (record_id, feed_date, order_id, reasons)."""
    return staged.where(~valid_order()).select(
        "record_id", "feed_date", "order_id", reject_reasons().alias("reasons")
    )
