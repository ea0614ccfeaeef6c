"""Report jobs over a data folder: warehouse analytics, feed history, sketches, models.

Each function takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; the ones that need the loaded warehouse run a backfill first.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import arrivals, forecast, history, reports, sketches
from tallyhouse.operators.quality import CheckFailed
from tallyhouse.operators.risk import return_risk
from tallyhouse.operators.validity import valid_order
from tallyhouse.plans import jobs
from tallyhouse.session import configure, saved
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


# ---- warehouse analytics -------------------------------------------------------

def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sales_summary(_t(spark, data_dir, "stored_orders"))


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_mix_by_day(_t(spark, data_dir, "stored_orders"))


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_products_by_category(_t(spark, data_dir, "stored_orders"), _t(spark, data_dir, "stored_products"), k)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_order_totals(_t(spark, data_dir, "stored_orders"), _t(spark, data_dir, "stored_customers"))


def new_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_vs_returning_customers(_t(spark, data_dir, "stored_orders"))


def trend(spark: SparkSession, data_dir: str, start=jobs.HISTORY_START, end=jobs.HISTORY_END) -> DataFrame:
    return reports.volume_trend(_t(spark, data_dir, "stored_orders"), start, end)


# ---- landing files ----------------------------------------------------------------

def readiness(spark: SparkSession, data_dir: str, start=jobs.FEED_START, end=jobs.FEED_END) -> DataFrame:
    return arrivals.landing_readiness(_t(spark, data_dir, "feed_files"), start, end)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.file_arrival_lag(_t(spark, data_dir, "feed_files"))


def run_schedule(spark: SparkSession, data_dir: str, start=jobs.FEED_START, end=jobs.FEED_END) -> DataFrame:
    return arrivals.scheduled_run_outcomes(_t(spark, data_dir, "feed_files"), start, end)


def header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.header_drift(_t(spark, data_dir, "feed_files"))


# ---- feed history -------------------------------------------------------------------

def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid order records with their reasons as a quarantine table and read it back."""
    return saved(history.quarantine_invalid_orders(_t(spark, data_dir, "order_feed")), "quarantine")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_orders(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "stored_orders"))


def frozen_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.frozen_field_conflicts(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "stored_orders"))


def delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.order_delivery_history(_t(spark, data_dir, "order_feed"))


def repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.repeated_records(_t(spark, data_dir, "order_feed"))


def marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.null_marker_profile(_t(spark, data_dir, "customer_feed"), _t(spark, data_dir, "product_feed"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.batch_constraint_violations(
        _t(spark, data_dir, "order_feed"), _t(spark, data_dir, "customer_feed"), _t(spark, data_dir, "product_feed"))


def price_changes(spark: SparkSession, data_dir: str, start=jobs.FEED_START, end=jobs.FEED_END) -> DataFrame:
    return history.price_change_log(_t(spark, data_dir, "product_feed"), _t(spark, data_dir, "stored_products"), start, end)


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_versions(_t(spark, data_dir, "customer_feed"), _t(spark, data_dir, "stored_customers"),
                                     jobs.HISTORY_END)


def customers_at(spark: SparkSession, data_dir: str, as_of=dt.date(2025, 11, 30)) -> DataFrame:
    return history.customers_as_of(versions(spark, data_dir), as_of)


# ---- sketches ---------------------------------------------------------------------------

def customers_per_day_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_customers_per_day(_t(spark, data_dir, "order_feed"))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(_t(spark, data_dir, "stored_orders"))


def heavy_customers(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitters(_t(spark, data_dir, "order_feed"), "customer_id", min_share).select(
        "customer_id", F.col("est_records").cast("bigint").alias("est_records"))


def audit_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    staged = history.staged_order_history(_t(spark, data_dir, "order_feed")).where(valid_order())
    return sketches.hash_sample(staged, "record_id", fraction, seed).select("record_id", "feed_date", "order_id")


def known_order_split(spark: SparkSession, data_dir: str, ds=jobs.DEFAULT_DAY) -> DataFrame:
    """A day's fact rows marked maybe_known by a Bloom filter of the stored order ids."""
    batch = jobs.fact_rows_for_day(spark, data_dir, ds)
    bloom = sketches.IdBloomFilter(_t(spark, data_dir, "stored_orders").select("order_id"), "order_id")
    return bloom.might_contain(batch.select("record_id", "order_id"), "order_id", "record_id")


# ---- volume models ---------------------------------------------------------------------

def _series(spark: SparkSession, data_dir: str, end) -> DataFrame:
    return forecast.daily_valid_orders(_t(spark, data_dir, "stored_orders"), _t(spark, data_dir, "order_feed"),
                                       jobs.HISTORY_START, end)


def volume_forecast(spark: SparkSession, data_dir: str, train_end=dt.date(2025, 12, 17), horizon: int = 14) -> DataFrame:
    return forecast.forecast_daily_volume(_series(spark, data_dir, train_end), horizon)


def unusual_days(spark: SparkSession, data_dir: str, end=jobs.FEED_END) -> DataFrame:
    return forecast.volume_anomaly_days(_series(spark, data_dir, end))


def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the feed's valid orders from a model fit on stored orders' final status."""
    from tallyhouse.operators.projection import project_fact

    new = project_fact(history.staged_order_history(_t(spark, data_dir, "order_feed")).where(valid_order()))
    scores, auc = return_risk(_t(spark, data_dir, "stored_orders"), _t(spark, data_dir, "stored_customers"),
                              _t(spark, data_dir, "stored_products"), new)
    log.info("return risk model: test AUC %.3f", auc)
    return scores.withColumn("test_auc", F.lit(auc))


# ---- reconciliation and backfill reports -------------------------------------------------

RECONCILE_DDL = ("ds DATE, staged_valid BIGINT, staged_for_day BIGINT, fact_for_day BIGINT, missing BIGINT, "
                 "differing BIGINT, passed BOOLEAN")


def reconcile_day(spark: SparkSession, data_dir: str, ds=jobs.DEFAULT_DAY, strict_counts: bool = False) -> DataFrame:
    """Reconcile one day's valid staged orders against the fact table after that day's merge."""
    day = jobs._day(ds)
    facts = jobs.upsert_facts_for_day(spark, data_dir, day)
    valid = jobs.valid_orders_for_day(spark, data_dir, day)
    if facts.limit(1).count() == 0:
        return spark.createDataFrame([], RECONCILE_DDL)
    f = facts.select("order_id", F.col("quantity").alias("fq"), F.col("total_amount").alias("fa"),
                     F.col("status").alias("fs"), F.lit(True).alias("_hit"))
    j = valid.join(f, "order_id", "left")
    same = (F.col("quantity").eqNullSafe(F.col("fq")) & F.col("total_amount").eqNullSafe(F.col("fa"))
            & F.col("status").eqNullSafe(F.col("fs")))
    stats = j.agg(
        F.count(F.lit(1)).alias("staged_valid"),
        F.count_if(F.to_date("order_timestamp") == F.lit(day)).alias("staged_for_day"),
        F.count_if(F.col("_hit").isNull()).alias("missing"),
        F.count_if(F.col("_hit").isNotNull() & ~same).alias("differing"),
    ).collect()[0]
    fact_for_day = facts.where(F.col("order_date") == F.lit(day)).count()
    passed = stats["missing"] == 0 and stats["differing"] == 0 and (
        not strict_counts or stats["staged_for_day"] == fact_for_day)
    row = (day, stats["staged_valid"], stats["staged_for_day"], fact_for_day, stats["missing"],
           stats["differing"], passed)
    if not passed:
        raise CheckFailed(f"staged orders and fact table disagree: {row}")
    return spark.createDataFrame([row], RECONCILE_DDL)


def reconcile_backfill(spark: SparkSession, data_dir: str, start=jobs.FEED_START, end=jobs.FEED_END) -> DataFrame:
    """Per day whose orders merge ran: staged valid orders against the fact table the run wrote.

    Every day is compared with the rows as its load left them.  On the last day that loaded
    an order, these must also be its current values.
    """
    res = jobs.backfill(spark, data_dir, start, end)
    plan, wh = res.plan, res.warehouse
    b = plan.facts.select("ds", "order_id", "order_date", "quantity", "total_amount", "status")
    last = b.groupBy("order_id").agg(F.max("ds").alias("last_ds"))
    f = wh.facts().select("order_id", F.col("quantity").alias("fq"), F.col("total_amount").alias("fa"),
                          F.col("status").alias("fs"), F.lit(True).alias("_hit"))
    then = wh.deliveries().select("ds", "order_id", F.struct("quantity", "total_amount", "status").alias("_then"))
    same = (F.col("quantity").eqNullSafe(F.col("fq")) & F.col("total_amount").eqNullSafe(F.col("fa"))
            & F.col("status").eqNullSafe(F.col("fs")))
    same_then = F.struct("quantity", "total_amount", "status").eqNullSafe(F.col("_then"))
    per = (
        b.join(last, "order_id").join(f, "order_id", "left").join(then, ["ds", "order_id"], "left")
        .groupBy("ds").agg(
            F.count(F.lit(1)).alias("staged_valid"),
            F.count_if(F.col("order_date") == F.col("ds")).alias("staged_for_day"),
            F.count_if(F.col("_hit").isNull() | F.col("_then").isNull()).alias("missing"),
            F.count_if(F.col("_hit").isNotNull() & F.col("_then").isNotNull() & (~same_then | ((F.col("last_ds") == F.col("ds")) & ~same))).alias("differing"),
        ).collect()
    )
    per = {r["ds"]: r for r in per}
    rows = []
    for d in plan.days_where("orders_ran"):
        r = per.get(d)
        sv, sfd, miss, diff = (r["staged_valid"], r["staged_for_day"], r["missing"], r["differing"]) if r else (0, 0, 0, 0)
        rows.append((d, sv, sfd, res.extras["counts"].get(d, 0), miss, diff, miss == 0 and diff == 0))
    return spark.createDataFrame(rows, RECONCILE_DDL)


def audit_by_day(spark: SparkSession, data_dir: str, start=jobs.FEED_START, end=jobs.FEED_END) -> DataFrame:
    """Per day and merge of a backfill: records, batch rows, inserted, updated and untouched keys."""
    wh = jobs._fresh_warehouse(spark, data_dir, "audit")
    from tallyhouse.plans.feeds import read_feeds
    from tallyhouse.plans.load import apply_days

    res = apply_days(wh, read_feeds(spark, data_dir), jobs._day(start), jobs._day(end), audit=True)
    return spark.read.parquet(res.extras["audit_path"])


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders whose customer or product is unknown to the dimensions after the backfill."""
    wh = jobs.backfill(spark, data_dir).warehouse
    facts = wh.facts().select("order_id", "customer_id", "product_id")
    c = wh.customers().select("customer_id", F.lit(True).alias("_c"))
    p = wh.products().select("product_id", F.lit(True).alias("_p"))
    j = facts.join(c, "customer_id", "left").join(p, "product_id", "left")
    missing = (F.when(F.col("_c").isNull() & F.col("_p").isNull(), "both")
               .when(F.col("_c").isNull(), "customer").when(F.col("_p").isNull(), "product"))
    return j.select("order_id", "customer_id", "product_id", missing.alias("missing")).where(F.col("missing").isNotNull())



def staging_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.staging_failures(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "customer_feed"),
                                    _t(spark, data_dir, "product_feed"))


def status_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.status_transitions(_t(spark, data_dir, "order_feed"))
