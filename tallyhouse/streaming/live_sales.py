"""Sales per order date and currency, kept current while order records stream in.

Spark's state store holds each order's deliveries.  When an order comes again, the batch takes back
what it stood for before and adds what it stands for now, so a batch only writes a few sums and the
orders it touched.  A day with a value that staging can't hold does not count, even if that value comes last: the
batch that brings it also settles the orders which that day had delivered earlier.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.staging import stage_orders
from tallyhouse.operators.validity import valid_order
from tallyhouse.session import saved
from tallyhouse.streaming.feeds import _commit, _guard, _run, committed

SALES_DDL = "order_date DATE, currency STRING, orders BIGINT, units BIGINT, amount DECIMAL(22,2)"
SUMS = ("orders", "units", "amount")


def _order(row: str = "") -> Column:
    """What an order stands for: its first date and currency, its latest quantity and amount."""
    return F.struct(*(F.col(f"{row}{name}").alias(name) for name in ("order_date", "currency", "quantity", "total_amount")))


def _standing(steps: Column, failed: list) -> Column:
    """The order after ``steps`` (sorted deliveries) without those of failed days; null if nothing is left."""
    counted = F.filter(steps, lambda step: ~step["bad"] & ~step["feed_date"].isin(failed))
    first, last = F.get(counted, F.lit(0))["row"], F.get(counted, F.size(counted) - 1)["row"]
    opening, latest = F.coalesce(F.col("stored"), first), F.coalesce(last, F.col("stored"))
    return F.when(opening.isNotNull(), F.struct(opening["order_date"].alias("order_date"), opening["currency"].alias("currency"),
                                                latest["quantity"].alias("quantity"), latest["total_amount"].alias("total_amount")))


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_date", "currency").agg(*(F.sum(name).alias(name) for name in SUMS)).select(
        "order_date", "currency", F.col("orders").cast("long"), F.col("units").cast("long"), F.col("amount").cast("decimal(22,2)"))


def _moved(changes: DataFrame) -> DataFrame:
    """Sums that turn the orders ``before`` into those ``after``."""
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("row"))))
    rows = changes.select(sides.alias("side")).where("side.row is not null").select("side.sign", "side.row.*")
    return _sums(rows.select("order_date", "currency", F.col("sign").alias("orders"), (F.col("sign") * F.col("quantity")).alias("units"),
                             (F.col("sign") * F.col("total_amount")).alias("amount")))


def stream_live_sales(spark: SparkSession, source: DataFrame, stored_orders: DataFrame, state: str, checkpoint: str) -> StreamingQuery:
    """Follow the order feed on top of ``stored_orders``; :func:`live_sales` reads the result.

    Records may come in any order and at any age, and a batch replayed after a crash counts once.
    """
    staged = stage_orders(source)
    counts = valid_order() & F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull()
    step = F.struct("feed_date", "record_id", "bad", "arrived", _order().alias("row"))
    deliveries = (
        staged.where(F.col("bad") | counts).withColumn("order_date", F.to_date("order_timestamp"))
        # one time per batch, and the same when it is replayed: it tells which deliveries are new
        .withColumn("arrived", F.current_timestamp())
        .groupBy("order_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _guard(spark, state, batch_id):
            return
        part = f"part-{uuid.uuid4().hex}"
        standing = stored_orders.select("order_id", _order().alias("stored"))
        touched = saved(batch.join(standing, "order_id", "left"), "touched-orders")
        known, earlier = committed(spark, state, "failed_days"), committed(spark, state, "histories")
        old = [] if known is None else [r.feed_date for r in known.distinct().collect()]
        steps = F.col("steps")
        bad = touched.select(F.explode(F.filter(steps, lambda step: step["bad"])["feed_date"]).alias("feed_date")).distinct()
        fresh = [r.feed_date for r in bad.collect() if r.feed_date not in old]  # at most one per calendar day

        newest = F.array_max(F.transform(steps, lambda step: step["arrived"]))
        before = _standing(F.filter(steps, lambda step: step["arrived"] < newest), old)
        changes = touched.select(before.alias("before"), _standing(steps, old + fresh).alias("after"))
        if fresh and earlier is not None:
            latest = earlier.groupBy("order_id").agg(F.max_by(F.struct("steps", "stored"), "batch").alias("last")).select("order_id", "last.*")
            others = latest.where(F.exists("steps", lambda step: step["feed_date"].isin(fresh))).join(touched, "order_id", "left_anti")
            changes = changes.unionByName(others.select(_standing(steps, old).alias("before"), _standing(steps, old + fresh).alias("after")))
        _moved(changes).write.parquet(f"{state}/sales/{part}")
        touched.where("order_id is not null").withColumn("batch", F.lit(batch_id)).write.parquet(f"{state}/histories/{part}")
        spark.createDataFrame([(day,) for day in fresh], "feed_date DATE").write.parquet(f"{state}/failed_days/{part}")
        _commit(spark, state, batch_id, part)

    return _run(deliveries, handle, checkpoint, "update")


def live_sales(spark: SparkSession, stored_orders: DataFrame, state: str) -> DataFrame:
    """(order_date, currency, orders, units, amount) as of the last committed batch; null is a currency of its own."""
    sales = stored_orders.select("order_date", "currency", F.lit(1).alias("orders"), F.col("quantity").alias("units"), F.col("total_amount").alias("amount"))
    moved = committed(spark, state, "sales")
    return _sums(_sums(sales) if moved is None else _sums(sales).unionByName(moved)).where("orders <> 0")
