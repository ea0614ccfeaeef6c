"""The warehouse on storage: two dimensions, the fact table, staging, logs and reports.

Layout below one root folder:

* ``dim_customers``, ``dim_products`` - base Parquet tables plus appended
  ``*_changes`` rows (a key's full new row and the run's sequence number).
  Reading resolves the latest row per key; a load appends only the keys its
  batch delivered, and ``compact_dimension`` rewrites the base once changes pass a share
  of it (through a scratch copy, because a path cannot be overwritten while it
  is read).
* ``fact_orders`` - the base fact table: Parquet partitioned by ``order_date``,
  sorted by customer within a date, with Parquet bloom filters on the ids.
  Every order ever loaded has its row here, with its frozen columns.
* ``fact_changes`` - later values of the mutable columns (quantity, amount,
  status, load time) of orders already in the base, appended per load and
  partitioned by ``order_date`` too.  Reading the fact table resolves the
  latest change per order (merge-on-read), so a daily load appends instead of
  rewriting every date folder its re-sent orders touch.  ``compact`` folds the
  changes into the base when an operator calls it.
* ``deliveries`` - each loaded day's valid orders as fact rows, partitioned by that day
  (``ds``), and ``delivered_days``, the days loaded by each run.  Values follow the order of
  days, not of loads: a day that lands late, or is delivered again corrected, settles the
  orders it touches anew from here.  It also tells what the table held after any earlier day.
* ``fact_drops`` - base rows that such a settling replaced; written only then.
* ``staging/{orders,customers,products}`` - partitioned by load day; a load
  replaces them.
* ``run_log`` - one row per day a run applied, appended; the record a
  restarted run resumes from.
* ``runs`` - when each run began and finished.  Everything a run appends carries its
  number and is seen by others only once the run has finished, so what a broken run
  left behind never counts and the run can simply be repeated.

Tables that exist elsewhere can be read in place (``stored``): a load then keeps only
new and changed rows below the root.
* ``anomalies/low_volume_YYYYMMDD.json`` - one report per low-volume day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import (CUSTOMER_ATTRS, CUSTOMER_COLS, CUSTOMER_DDL, FACT_COLS, FACT_DDL, MUTABLE_FACT_COLS,
                                PRODUCT_ATTRS, PRODUCT_COLS, PRODUCT_DDL, STAGING_DDL)
from tallyhouse.operators.merge import TARGET_ORDER, merge_fact
from tallyhouse.sources.files import exists, remove_own
from tallyhouse.sources.tables import read_table

# per dimension: key, attribute columns, row schema
DIMENSIONS = {
    "customers": ("customer_id", CUSTOMER_ATTRS, CUSTOMER_DDL),
    "products": ("product_id", PRODUCT_ATTRS, PRODUCT_DDL),
}

CHANGE_DDL = ("order_id BIGINT, order_date DATE, quantity INT, total_amount DECIMAL(12,2), status STRING, "
              "load_timestamp TIMESTAMP_NTZ, seq BIGINT")

DROP_DDL = "order_id BIGINT, order_date DATE, dropped_by BIGINT"

RUN_DDL = "seq BIGINT, finished BOOLEAN, label STRING"
CLOSED = "compacted through "

FACT_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#product_id": "true",
    "parquet.bloom.filter.enabled#customer_id": "true",
}


def write_fact_layout(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write fact rows: one folder per order date, sorted by customer, bloom-filtered ids.

    The rebalance on ``order_date`` gathers each date into few writer tasks so a
    date's folder holds few files, while adaptive execution splits a hot date
    across several tasks and merges small ones.
    """
    (
        df.select(*FACT_COLS, *(c for c in df.columns if c == "seq"))
        .hint("rebalance", "order_date")
        .sortWithinPartitions("order_date", "customer_id", "product_id")
        .write.mode(mode)
        .options(**FACT_WRITE_OPTIONS)
        .partitionBy("order_date")
        .parquet(path)
    )


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse and the reads and writes on them.

    ``stored`` names a folder of existing tables to read in place; they are never written.
    ``run`` is the unfinished run whose own rows this view shows.
    """

    spark: SparkSession
    root: str
    stored: str | None = None
    run: int | None = None
    hidden: tuple[int, ...] | None = None  # other unfinished runs, once a run has looked them up

    @property
    def customers_path(self) -> str:
        return f"{self.root}/dim_customers"

    @property
    def products_path(self) -> str:
        return f"{self.root}/dim_products"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact_orders"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/fact_changes"

    @property
    def deliveries_path(self) -> str:
        return f"{self.root}/deliveries"

    @property
    def drops_path(self) -> str:
        return f"{self.root}/fact_drops"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    @property
    def anomalies_path(self) -> str:
        return f"{self.root}/anomalies"

    def scratch(self, name: str) -> str:
        return f"{self.root}/_scratch/{name}-{uuid.uuid4().hex[:10]}"

    # ---- runs --------------------------------------------------------
    def _runs(self) -> DataFrame:
        path = f"{self.root}/runs"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], RUN_DDL)
        return self.spark.read.schema(RUN_DDL).parquet(path)

    def _record_run(self, seq: int, finished: bool, label: str | None) -> None:
        self.spark.createDataFrame([(seq, finished, label)], RUN_DDL).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def begin_run(self) -> "Warehouse":
        """Record a new run before it writes; returns the view through which it reads and writes."""
        runs = self._runs().groupBy("seq").agg(F.bool_or("finished").alias("finished")).collect()
        seq = 1 + max((r.seq for r in runs), default=0)
        self._record_run(seq, False, None)
        return replace(self, run=seq, hidden=tuple(r.seq for r in runs if not r.finished))

    def finish_run(self, label: str | None = None) -> None:
        """Let everybody see what this view's run wrote; ``label`` names the work it did."""
        self._record_run(self.run, True, label)

    def has_finished(self, label: str) -> bool:
        """Whether a run with this label finished."""
        return not self._runs().where(F.col("finished") & (F.col("label") == label)).isEmpty()

    def _visible(self, rows: DataFrame) -> DataFrame:
        """Leave out rows of runs that did not finish, except this view's own."""
        hidden = self.hidden
        if hidden is None:
            unfinished = self._runs().groupBy("seq").agg(F.bool_or("finished").alias("finished")).where("not finished")
            hidden = [r.seq for r in unfinished.collect()]
        return rows.where(F.col("seq").isNull() | ~F.col("seq").isin(*hidden)) if hidden else rows

    # ---- reads -------------------------------------------------------
    def dimension_path(self, which: str) -> str:
        return self.customers_path if which == "customers" else self.products_path

    def base_dimension(self, which: str) -> DataFrame:
        key, attrs, ddl = DIMENSIONS[which]
        own = self.spark.read.schema(ddl).parquet(self.dimension_path(which)).select(key, *attrs)
        return own if self.stored is None else read_table(self.spark, self.stored, f"stored_{which}").select(key, *attrs).unionByName(own)

    def dimension_changes(self, which: str) -> DataFrame | None:
        path = f"{self.dimension_path(which)}_changes"
        if not exists(self.spark, path):
            return None
        return self._visible(self.spark.read.schema(DIMENSIONS[which][2] + ", ds DATE, seq BIGINT").parquet(path))

    def dimension(self, which: str) -> DataFrame:
        """Current rows of a dimension: the base with each key's row of the latest day applied.

        Latest rows are one small aggregate over the changes; the base only
        takes an anti-join on the key, so it is never regrouped.
        """
        key, attrs, _ = DIMENSIONS[which]
        base = self.base_dimension(which)
        changes = self.dimension_changes(which)
        if changes is None:
            return base
        latest = changes.groupBy(key).agg(F.max_by(F.struct(*attrs), F.struct("ds", "seq")).alias("_r")).select(
            key, *[F.col(f"_r.{a}").alias(a) for a in attrs])
        return base.join(latest.select(key), key, "left_anti").unionByName(latest)

    def customers(self) -> DataFrame:
        return self.dimension("customers").select(*CUSTOMER_COLS)

    def products(self) -> DataFrame:
        return self.dimension("products").select(*PRODUCT_COLS)

    def base_facts(self) -> DataFrame:
        """Fact rows as first loaded (frozen columns are final here; mutable ones may be stale)."""
        return self._base_rows().select(*FACT_COLS)

    def _every_base_row(self) -> DataFrame:
        """Base rows with the run that wrote them as ``seq`` (0: there before the first), replaced ones included."""
        own = self._visible(self.spark.read.schema(FACT_DDL + ", seq BIGINT").parquet(self.fact_path)).select(*FACT_COLS, "seq")
        if self.stored is not None:
            older = read_table(self.spark, self.stored, "stored_orders").select(*FACT_COLS, F.lit(0).cast("bigint").alias("seq"))
            own = older.unionByName(own)
        return own.withColumn("seq", F.coalesce("seq", F.lit(0).cast("bigint")))

    def _base_rows(self, until: int | None = None) -> DataFrame:
        """Base rows that no later one replaced; with ``until``, as they stood after that run."""
        rows = self._every_base_row()
        if until is not None:
            rows = rows.where(F.col("seq") <= until)
        if not exists(self.spark, self.drops_path):
            return rows
        drops = self.spark.read.schema(DROP_DDL).parquet(self.drops_path).withColumn("seq", F.col("dropped_by"))
        if until is not None:
            drops = drops.where(F.col("seq") <= until)
        last = self._visible(drops).groupBy("order_id", "order_date").agg(F.max("dropped_by").alias("dropped_by"))
        return rows.join(last, ["order_id", "order_date"], "left").where("dropped_by is null or seq >= dropped_by").drop("dropped_by")

    def last_day(self) -> dt.date | None:
        """The latest day whose orders were loaded."""
        days = self._delivered_days()
        return None if days is None else days.agg(F.max("ds")).first()[0]

    def _delivered_days(self) -> DataFrame | None:
        path = f"{self.root}/delivered_days"
        return self._visible(self.spark.read.schema("ds DATE, seq BIGINT").parquet(path)) if exists(self.spark, path) else None

    def deliveries(self, replaced: bool = False) -> DataFrame:
        """(ds, fact columns): the valid orders of each loaded day as last delivered; with ``replaced``, earlier ones too."""
        days, (closed, _) = self._delivered_days(), self.closed()
        schema = FACT_DDL + ", seq BIGINT, ds DATE"
        if days is None:
            return self.spark.createDataFrame([], schema).select("ds", *FACT_COLS)
        rows = self._visible(self.spark.read.schema(schema).parquet(self.deliveries_path)).where(F.col("seq") > closed)
        if not replaced:
            rows = rows.join(F.broadcast(days.groupBy("ds").agg(F.max("seq").alias("seq"))), ["ds", "seq"], "left_semi")
        return rows.select("ds", *FACT_COLS)

    def opening_facts(self) -> DataFrame:
        """The fact table before any of the kept deliveries: as it was found, or as last compacted."""
        return self._base_rows(until=self.closed()[0]).select(*FACT_COLS)

    def facts_as_of(self, day: dt.date | None = None, orders: DataFrame | None = None) -> DataFrame:
        """The fact table as loading the days up to ``day`` (default: all) in their order gives it, with ``first_loaded`` and ``last_loaded``.

        ``orders`` restricts it to the ids in its column ``order_id``.  Days replayed on purpose count in their place.
        """
        older, later = self.opening_facts(), self.deliveries()
        if day is not None:
            later = later.where(F.col("ds") <= F.lit(day))
        if orders is not None:
            older, later = (rows.join(orders.select("order_id"), "order_id", "left_semi") for rows in (older, later))
        return merge_fact(older, later, "ds")

    def changes(self) -> DataFrame | None:
        """Appended later values of mutable columns, or None when there are none."""
        if not exists(self.spark, self.changes_path):
            return None
        return self._visible(self.spark.read.schema(CHANGE_DDL).parquet(self.changes_path))

    def facts(self) -> DataFrame:
        """The current fact table: base rows with the latest change of each order applied.

        The join is on (order_id, order_date), so a date filter on the result
        prunes the date folders of both the base and the changes.
        """
        return self._current_rows().select(*FACT_COLS)

    def _current_rows(self) -> DataFrame:
        base = self._base_rows()
        changes = self.changes()
        if changes is None:
            return base
        latest = changes.groupBy("order_id", "order_date").agg(
            F.max_by(F.struct(*MUTABLE_FACT_COLS), F.col("seq")).alias("_c"), F.max("seq").alias("_changed_by"))
        hit = F.coalesce(F.col("_changed_by") > F.col("seq"), F.lit(False))
        cols = [
            F.when(hit, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c) if c in MUTABLE_FACT_COLS else F.col(c)
            for c in FACT_COLS
        ]
        return base.join(latest, ["order_id", "order_date"], "left").select(*cols, "seq")

    def run_log(self) -> DataFrame | None:
        if not exists(self.spark, self.run_log_path):
            return None
        return self._visible(self.spark.read.parquet(self.run_log_path))

    # ---- writes ------------------------------------------------------
    def create_missing(self) -> "Warehouse":
        """Create any of the six tables (staging, dimensions, facts) that does not exist yet, empty; existing ones are left alone."""
        spark = self.spark
        for path, ddl in ((self.customers_path, CUSTOMER_DDL), (self.products_path, PRODUCT_DDL)):
            if not exists(spark, path):
                spark.createDataFrame([], ddl).write.parquet(path)
        if not exists(spark, self.fact_path):
            write_fact_layout(spark.createDataFrame([], FACT_DDL), self.fact_path)
        for feed, ddl in STAGING_DDL.items():
            if not exists(spark, self.staging_path(feed)):
                spark.createDataFrame([], ddl).write.partitionBy("feed_date").parquet(self.staging_path(feed))
        return self

    def staging_path(self, feed: str) -> str:
        return f"{self.root}/staging/{feed}"

    def initialize(self, customers: DataFrame, products: DataFrame, facts: DataFrame) -> "Warehouse":
        """Create the three tables in a new root from existing rows (e.g. a previous warehouse export)."""
        customers.select(*CUSTOMER_COLS).write.mode("overwrite").parquet(self.customers_path)
        products.select(*PRODUCT_COLS).write.mode("overwrite").parquet(self.products_path)
        write_fact_layout(facts, self.fact_path)
        return self

    def replace_fact_dates(self, rows: DataFrame) -> None:
        """Overwrite only the order-date folders present in ``rows``; others stay untouched."""
        prev = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            write_fact_layout(rows, self.fact_path, mode="overwrite")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)

    def apply_dimension_merge(self, which: str, rows: DataFrame, seq: int) -> dict:
        """Append each delivered key's new row (nulls included) as a change.

        ``ds`` in ``rows`` is the day it belongs to; without, it counts as newer than all before.
        """
        key, attrs, _ = DIMENSIONS[which]
        day = F.col("ds") if "ds" in rows.columns else F.lit(self.last_day() or TARGET_ORDER).cast("date")
        rows.select(key, *attrs, day.alias("ds"), F.lit(seq).cast("bigint").alias("seq")).write.mode("append").parquet(
            f"{self.dimension_path(which)}_changes")
        return {"changes": self.dimension_changes(which).count(), "compacted": False}

    def compact_dimension(self, which: str, ratio: float = 0.2) -> dict:
        """Rewrite a dimension's base with its changes once they exceed ``ratio`` of its rows."""
        self._require_own_base()
        changes = self.dimension_changes(which)
        if changes is None:
            return {"changes": 0, "compacted": False}
        n_changes, n_base = changes.count(), self.base_dimension(which).count()
        if n_changes <= ratio * max(n_base, 1):
            return {"changes": n_changes, "compacted": False}
        tmp = self.scratch(f"compact-{which}")
        self.dimension(which).write.parquet(tmp)
        key, attrs, ddl = DIMENSIONS[which]
        self.spark.read.schema(ddl).parquet(tmp).select(key, *attrs).write.mode("overwrite").parquet(
            self.dimension_path(which))
        self.spark.createDataFrame([], ddl + ", ds DATE, seq BIGINT").write.mode("overwrite").parquet(
            f"{self.dimension_path(which)}_changes")
        remove_own(self.spark, [tmp])
        return {"changes": n_changes, "compacted": True}

    def apply_fact_merge(self, merged: DataFrame, seq: int) -> dict:
        """Store a batch's latest row of each order; ``stored_date`` is the order date of those already there.

        New orders are appended to the base; the others get one change row each.
        Nothing existing is rewritten; ``compact`` does that when called.
        """
        rows = merged.withColumn("seq", F.lit(seq).cast("bigint"))
        write_fact_layout(rows.where("stored_date is null"), self.fact_path, mode="append")
        (rows.where("stored_date is not null")
         .select("order_id", F.col("stored_date").alias("order_date"), *MUTABLE_FACT_COLS, "seq")
         .hint("rebalance", "order_date")
         .write.mode("append").partitionBy("order_date").parquet(self.changes_path))
        return {"changes": self.changes().count(), "compacted": False}

    def record_deliveries(self, rows: DataFrame, days: Sequence[dt.date]) -> DataFrame:
        """Keep the valid orders of the ``days`` that this run loads, in place of earlier ones; returns them."""
        (rows.select("ds", *FACT_COLS, F.lit(self.run).cast("bigint").alias("seq")).hint("rebalance", "ds")
         .write.mode("append").partitionBy("ds").parquet(self.deliveries_path))
        self.spark.createDataFrame([(day, self.run) for day in days], "ds DATE, seq BIGINT").coalesce(1).write.mode("append").parquet(
            f"{self.root}/delivered_days")
        return self.deliveries().where(F.col("ds").isin(list(days)))

    def settle_orders(self, rows: DataFrame, touched: DataFrame) -> dict:
        """Put ``rows`` in place of all base rows and changes of the ``touched`` orders."""
        old = self._base_rows().select("order_id", "order_date").join(touched, "order_id", "left_semi")
        old.select("order_id", "order_date", F.lit(self.run).cast("bigint").alias("dropped_by")).write.mode("append").parquet(self.drops_path)
        write_fact_layout(rows.withColumn("seq", F.lit(self.run).cast("bigint")), self.fact_path, mode="append")
        changes = self.changes()
        return {"changes": 0 if changes is None else changes.count(), "compacted": False}

    def closed(self) -> tuple[int, dt.date | None]:
        """The last compaction of the fact table (0 if none) and the last day loaded before it."""
        runs = self._runs().where(F.col("finished") & F.col("label").startswith(CLOSED)).select("seq", F.substring("label", len(CLOSED) + 1, 10).alias("day"))
        last = runs.orderBy(F.desc("seq")).first()
        return (0, None) if last is None else (last.seq, dt.date.fromisoformat(last.day))

    def _require_own_base(self) -> None:
        if self.stored is not None:
            raise ValueError("tables that are read in place cannot be compacted; initialize a warehouse from them first")

    def compact(self, ratio: float = 0.2) -> dict:
        """Fold changes into the base when they exceed ``ratio`` of its rows; returns the counts.

        No load may run at the same time: rows of unfinished runs are dropped.  This closes the days
        loaded so far: they can no longer be corrected, nor earlier ones be added.
        """
        self._require_own_base()
        changes = self.changes()
        if changes is None:
            return {"changes": 0, "compacted": False}
        n_changes = changes.count()
        n_base = self.base_facts().count()
        if n_changes <= ratio * max(n_base, 1):
            return {"changes": n_changes, "compacted": False}
        dates = [r[0] for r in changes.select("order_date").distinct().collect()]
        tmp = self.scratch("compact")
        self._current_rows().where(F.col("order_date").isin(dates)).write.parquet(tmp)
        self.replace_fact_dates(self.spark.read.schema(FACT_DDL + ", seq BIGINT").parquet(tmp))
        # clear the folded changes: a static overwrite replaces every partition
        prev = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        try:
            self.spark.createDataFrame([], CHANGE_DDL).write.mode("overwrite").partitionBy("order_date").parquet(
                self.changes_path)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
        remove_own(self.spark, [tmp])
        self.begin_run().finish_run(f"{CLOSED}{self.last_day() or TARGET_ORDER}")
        return {"changes": n_changes, "compacted": True}

    def append_run_log(self, rows: DataFrame) -> None:
        rows.withColumn("seq", F.lit(self.run).cast("bigint")).write.mode("append").parquet(self.run_log_path)


def stored_warehouse(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """A warehouse on top of the stored tables of a data folder, which are read in place."""
    return Warehouse(spark, root, stored=data_dir).create_missing()


def empty_facts(spark: SparkSession) -> DataFrame:
    """An empty fact table with the warehouse schema."""
    return spark.createDataFrame([], FACT_DDL)


def day_spine(spark: SparkSession, start, end, name: str = "ds") -> DataFrame:
    """One row per calendar day from start to end inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(name)
    )
