"""Typing and cleaning of the three feeds as the staging tables hold them.

Each function takes feed records of any number of days and returns one typed
row per record plus a ``bad`` flag for a value the staging table could not
store (overflow, overlong text, unparsable dates).  A single bad value fails
its whole day: :func:`failed_days` reduces the flags to one row per day (a
partial aggregate, so the shuffle is tiny) and :func:`drop_failed_days`
removes failed days with a broadcast anti-join against that day list, whose
size is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import fit_varchar, money_overflows, round_half_away
from tallyhouse.functions.temporal import parse_wallclock
from tallyhouse.functions.text import NULL_MARKERS, clean_text
from tallyhouse.schemas import CUSTOMER_LIMITS, ORDER_LIMITS, PRODUCT_LIMITS


def _any(flags: Sequence[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | F.coalesce(f, F.lit(False))
    return out


def _broken(feed: DataFrame) -> list[Column]:
    """The mark of records that could not be read in full, where the feed comes from files."""
    return [F.col("broken")] if "broken" in feed.columns else []


def stage_orders(feed: DataFrame) -> DataFrame:
    """Type order records: wall-clock timestamp, whole quantity, amount in cents.

    Text is kept as sent (orders are not trimmed).  ``bad`` flags an amount
    that overflows NUMERIC(12,2), a currency over 10 or a status over 50 characters
    (excess made of spaces is cut instead), an unparsable timestamp, a quantity outside INT or a
    record that its file's reader marked as ``broken``.
    """
    ts = parse_wallclock(F.col("order_timestamp"))
    qty = round_half_away(F.col("quantity").cast("double"), 0)
    qty_int = qty.try_cast("int")
    amount = round_half_away(F.col("total_amount").cast("decimal(38,12)"), 2)
    currency, currency_long = fit_varchar(F.col("currency"), ORDER_LIMITS["currency"])
    status, status_long = fit_varchar(F.col("status"), ORDER_LIMITS["status"])
    bad = _any([
        money_overflows(amount),
        currency_long,
        status_long,
        F.col("order_timestamp").isNotNull() & ts.isNull(),
        qty.isNotNull() & qty_int.isNull(),
        *_broken(feed),
    ])
    return feed.select(
        "record_id",
        "feed_date",
        F.col("order_id").cast("bigint").alias("order_id"),
        ts.alias("order_timestamp"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        qty_int.alias("quantity"),
        F.when(money_overflows(amount), F.lit(None)).otherwise(amount).cast("decimal(12,2)").alias("total_amount"),
        currency.alias("currency"),
        status.alias("status"),
        bad.alias("bad"),
    )


def stage_customers(feed: DataFrame, markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Clean customer records: markers to null, outer white space trimmed, ISO signup time."""
    cleaned = {c: clean_text(F.col(c), markers) for c in ("first_name", "last_name", "email", "signup_date", "country")}
    signup = parse_wallclock(cleaned["signup_date"])
    flags = [F.length(cleaned[c]) > n for c, n in CUSTOMER_LIMITS.items()]
    flags += [cleaned["signup_date"].isNotNull() & signup.isNull(), *_broken(feed)]
    return feed.select(
        "record_id",
        "feed_date",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        cleaned["first_name"].alias("first_name"),
        cleaned["last_name"].alias("last_name"),
        cleaned["email"].alias("email"),
        signup.alias("signup_date"),
        cleaned["country"].alias("country"),
        _any(flags).alias("bad"),
    )


def stage_products(feed: DataFrame, markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Clean product records; the price text becomes NUMERIC(12,2), rounded half away from zero."""
    name = clean_text(F.col("product_name"), markers)
    category = clean_text(F.col("category"), markers)
    price_text = clean_text(F.col("unit_price"), markers)
    price = round_half_away(price_text.try_cast("decimal(38,12)"), 2)
    flags = [
        F.length(name) > PRODUCT_LIMITS["product_name"],
        F.length(category) > PRODUCT_LIMITS["category"],
        price_text.isNotNull() & price.isNull(),
        money_overflows(price),
        *_broken(feed),
    ]
    return feed.select(
        "record_id",
        "feed_date",
        F.col("product_id").cast("bigint").alias("product_id"),
        name.alias("product_name"),
        category.alias("category"),
        F.when(money_overflows(price), F.lit(None)).otherwise(price).cast("decimal(12,2)").alias("unit_price"),
        _any(flags).alias("bad"),
    )


def failed_days(staged: DataFrame, day_col: str = "feed_date") -> DataFrame:
    """One row per day holding at least one bad value: (day_col)."""
    return staged.where(F.col("bad")).select(day_col).distinct()


def drop_failed_days(staged: DataFrame, day_col: str = "feed_date") -> DataFrame:
    """Keep only days whose every record staged; drops the ``bad`` flag."""
    bad_days = failed_days(staged, day_col)
    return staged.join(F.broadcast(bad_days), day_col, "left_anti").drop("bad")
