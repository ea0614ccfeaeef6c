"""Setting single bad records aside, so that the rest of their day can load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.validity import valid_order
from tallyhouse.session import saved

ASIDE_DDL = "feed STRING, feed_date DATE, record_id BIGINT, reason STRING"


def _sorted_out(staged: DataFrame, key: str, judged: Column, incomplete: Column) -> DataFrame:
    """Staged records with a ``reason`` to set them aside, or null; of equal ones only the first stays.

    Rules apply in order, each to what the earlier ones left.  Only ``judged`` records can break a merge.
    """
    values = [c for c in staged.columns if c not in ("record_id", "feed_date", "bad")]
    # a record that no merge will see gets a number of its own (below zero if it is bad), and so stays a row of its own
    number = F.monotonically_increasing_id()
    told = staged.withColumn("_apart", F.when(F.col("bad"), -1 - number).when(~judged | incomplete, number))
    # equal records become one before keys are compared, so a record repeated often is one row of its key
    rows = told.groupBy("feed_date", *values, "_apart").agg(F.min("record_id").alias("record_id"))
    versions = F.count("*").over(Window.partitionBy("feed_date", key, "_apart"))
    reason = F.when(F.col("_apart") < 0, "bad_value").when(judged & incomplete, "missing_key").when(versions > 1, "conflicting_values")
    return rows.select("record_id", "feed_date", *values, reason.alias("reason"))


def without_bad_records(orders: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[tuple[DataFrame, DataFrame, DataFrame], DataFrame]:
    """Split staged feeds into records that load and those set aside: ((orders, customers, products), aside).

    Per feed and day these are set aside, each with its reason: records with a value that staging can't hold
    (``bad_value``); customers and products without a key, and valid orders without id or time (``missing_key``);
    then all remaining records of a key that comes with different values (``conflicting_values``, with one record_id
    for each version).  Repeated equal records load as one.  Invalid orders stay: the load drops them as ever.
    """
    always = F.lit(True)
    found = {
        "orders": _sorted_out(orders, "order_id", valid_order(), F.col("order_id").isNull() | F.col("order_timestamp").isNull()),
        "customers": _sorted_out(customers, "customer_id", always, F.col("customer_id").isNull()),
        "products": _sorted_out(products, "product_id", always, F.col("product_id").isNull()),
    }
    # stored, since both the load and the list of what was set aside read them
    found = {feed: saved(rows, f"sorted-{feed}") for feed, rows in found.items()}
    kept = tuple(rows.where("reason is null").drop("reason").withColumn("bad", F.lit(False)) for rows in found.values())
    aside = None
    for feed, rows in found.items():
        part = rows.where("reason is not null").select(F.lit(feed).alias("feed"), "feed_date", "record_id", "reason")
        aside = part if aside is None else aside.unionByName(part)
    return kept, aside
