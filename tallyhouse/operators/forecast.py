"""Daily order volume: history, a seasonal forecast with intervals, and unusual days.

The daily series has one row per day, so its windows run in one ordered
partition; the heavy work is the aggregation of orders into the series.

See :func:`forecast_daily_volume` for the forecast model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.history import staged_order_history
from tallyhouse.operators.validity import valid_order
from tallyhouse.plans.warehouse import day_spine


def daily_valid_orders(stored_orders: DataFrame, order_feed: DataFrame, start, end) -> DataFrame:
    """(date, orders): distinct valid order ids per order date, stored history plus the feed.

    Only records delivered by ``end`` count, as later ones were not yet known then.
    """
    stored = stored_orders.select("order_id", F.col("order_date").alias("date"))
    delivered = order_feed.where(F.col("feed_date") <= F.lit(end))
    fed = staged_order_history(delivered).where(valid_order() & F.col("order_id").isNotNull()).select(
        "order_id", F.to_date("order_timestamp").alias("date")
    )
    counts = (
        stored.unionByName(fed).where(F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("date").agg(F.count_distinct("order_id").alias("orders"))
    )
    spine = day_spine(stored_orders.sparkSession, start, end, "date")
    return spine.join(counts, "date", "left").select("date", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def _weekday_factors(hist: DataFrame, last: dt.date, weeks: int) -> DataFrame:
    """Median ratio of each weekday's count to its centred 7-day mean, normalised to average 1."""
    w = Window.orderBy("date")
    ratios = hist.select(
        "date", (F.col("orders") / F.avg("orders").over(w.rowsBetween(-3, 3))).alias("r"),
        F.count(F.lit(1)).over(w.rowsBetween(-3, 3)).alias("_n"),
    ).where((F.col("_n") == 7) & (F.col("date") > F.lit(last - dt.timedelta(days=7 * weeks))))
    med = ratios.groupBy(F.dayofweek("date").alias("dow")).agg(F.percentile_approx("r", 0.5, 10000).alias("m"))
    mean = med.agg(F.avg("m")).collect()[0][0] or 1.0
    return med.select("dow", (F.col("m") / F.lit(mean)).alias("factor"))


def forecast_daily_volume(series: DataFrame, horizon: int = 14, weeks: int = 8, level_days: int = 21) -> DataFrame:
    """Forecast the ``horizon`` days after the series with an 80% interval.

    Weekday factors are the median ratio of a weekday's count to its centred
    7-day mean over the last ``weeks`` weeks; the level is the median of the
    de-seasonalised counts of the last ``level_days`` days (robust to a failed
    or exceptional day).  The interval comes from the 10% and 90% quantiles of
    actual/predicted of the same model back-tested one to two weeks ahead over
    the last ``weeks`` weeks.
    """
    spark = series.sparkSession
    last = series.agg(F.max("date")).collect()[0][0]
    hist = series.where(F.col("orders").isNotNull())
    factors = _weekday_factors(hist, last, weeks)
    des = hist.join(F.broadcast(factors), F.dayofweek("date") == F.col("dow")).select(
        "date", "orders", "factor", (F.col("orders") / F.col("factor")).alias("d"))
    level = des.where(F.col("date") > F.lit(last - dt.timedelta(days=level_days))).agg(
        F.percentile_approx("d", 0.5, 10000)).collect()[0][0] or 0.0
    # back-test: the level known a week earlier, times the weekday factor
    w = Window.orderBy("date")
    bt = des.select("date", "orders", "factor",
                    F.percentile_approx("d", 0.5, 10000).over(w.rowsBetween(-(level_days + 6), -7)).alias("lvl"),
                    F.count(F.lit(1)).over(w.rowsBetween(-(level_days + 6), -7)).alias("_n"))
    bt = bt.where((F.col("_n") == level_days) & (F.col("date") > F.lit(last - dt.timedelta(days=7 * weeks))))
    qs = bt.agg(F.percentile_approx(F.col("orders") / (F.col("lvl") * F.col("factor")), [0.1, 0.9], 10000)).collect()[0][0]
    lo_r, hi_r = qs if qs else (0.85, 1.15)
    hi_r = max(hi_r, 1.0)
    lo_r = max(0.0, min(lo_r, 1.0, 2.0 - hi_r))  # at least as wide below as above
    future = day_spine(spark, last + dt.timedelta(days=1), last + dt.timedelta(days=horizon), "date")
    out = future.join(F.broadcast(factors), F.dayofweek("date") == F.col("dow"), "left").select(
        "date", (F.lit(level) * F.coalesce("factor", F.lit(1.0))).alias("p"))
    pred = F.greatest(F.col("p"), F.lit(0.0)).cast("double")
    return out.select("date", pred.alias("predicted"), (pred * F.lit(lo_r)).alias("lower"),
                      (pred * F.lit(hi_r)).alias("upper"))


def volume_anomaly_days(series: DataFrame, window_weeks: int = 8, cutoff: float = 3.5, threshold: int = 10) -> DataFrame:
    """Days whose volume is unusual for their weekday given the preceding weeks (robust z-score).

    expected is the median of the same weekday over the previous ``window_weeks``
    weeks; the spread is the median absolute deviation of those weeks.  A day is
    flagged when |count - expected| / (1.4826 * MAD) exceeds ``cutoff``, or when
    it falls below the fixed threshold.
    """
    dow_w = Window.partitionBy(F.dayofweek("date")).orderBy("date").rowsBetween(-window_weeks, -1)
    s = series.withColumn("_hist", F.collect_list("orders").over(dow_w))
    med = F.expr("element_at(array_sort(_hist), greatest(1, cast(ceil(size(_hist) / 2.0) as int)))")
    s = s.withColumn("expected", F.when(F.size("_hist") >= 4, med))
    dev = F.expr("array_sort(transform(_hist, x -> abs(x - expected)))")
    s = s.withColumn("_dev", F.when(F.size("_hist") >= 4, dev))
    mad = F.expr("element_at(_dev, greatest(1, cast(ceil(size(_dev) / 2.0) as int)))")
    spread = F.greatest(F.lit(1.4826) * mad, F.sqrt(F.greatest(F.col("expected"), F.lit(1.0))))
    score = (F.col("orders") - F.col("expected")) / spread
    s = s.withColumn("score", score.cast("double"))
    flagged = (F.abs(F.col("score")) > cutoff) | (F.col("orders") < threshold)
    return s.where(F.coalesce(flagged, F.col("orders") < threshold)).select(
        F.col("date").alias("order_date"), F.col("orders").alias("order_count"),
        F.col("expected").cast("double").alias("expected"), "score",
        F.when(F.col("orders") < threshold, "below_threshold")
        .when(F.col("score") < 0, "low").otherwise("high").alias("kind"),
    )
