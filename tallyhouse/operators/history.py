"""Reports on the delivery history of the feeds.

These look across files: re-sends, late arrivals, repeated records, frozen
fields a re-send tried to change, and versions of dimension rows.  Windows are
partitioned by the business key (order or customer id), whose groups are small
(a handful of deliveries each); nothing is partitioned by a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import NULL_MARKERS, is_marker, is_padded, strip_ws
from tallyhouse.operators.merge import dimension_day_batches
from tallyhouse.operators.staging import drop_failed_days, stage_customers, stage_orders, stage_products
from tallyhouse.operators.validity import quarantine, valid_order
from tallyhouse.operators.projection import project_fact
from tallyhouse.schemas import CUSTOMER_ATTRS, CUSTOMER_COLS, CUSTOMER_LIMITS, ORDER_LIMITS, PRODUCT_ATTRS, PRODUCT_LIMITS


def staged_order_history(order_feed: DataFrame) -> DataFrame:
    """All staged order rows of the days whose staging succeeded (feed_date kept)."""
    return drop_failed_days(stage_orders(order_feed))


def quarantine_invalid_orders(order_feed: DataFrame) -> DataFrame:
    """Every order record the fact load drops, with its reasons."""
    return quarantine(staged_order_history(order_feed))


def late_orders(order_feed: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Valid first deliveries whose order date lies before the file day, and how late they came.

    A record without an order id can't have come before, so it counts as a first delivery.
    """
    valid = staged_order_history(order_feed).where(valid_order())
    first_file = (
        order_feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.min("feed_date").alias("first_file"))
    )
    fresh = (
        valid.join(first_file, "order_id", "left")
        .where(F.col("order_id").isNull() | (F.col("feed_date") == F.col("first_file")))
        .join(stored_orders.select("order_id"), "order_id", "left_anti")
    )
    order_date = F.to_date("order_timestamp")
    return fresh.where(order_date < F.col("feed_date")).select(
        "record_id", "order_id", order_date.alias("order_date"), "feed_date",
        F.datediff("feed_date", order_date).cast("int").alias("days_late"),
    )


def _ts_text(c: Column) -> Column:
    return F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.0{6}$", "")


def frozen_field_conflicts(order_feed: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Later valid deliveries whose frozen fields differ from the order's first valid delivery."""
    staged = staged_order_history(order_feed)
    valid = project_fact(staged.where(valid_order() & F.col("order_id").isNotNull()))
    fields = ("order_timestamp_utc", "customer_id", "product_id", "currency")
    deliveries = valid.select(
        "order_id", F.col("feed_date").alias("_d"), F.col("record_id").alias("_r"), *fields
    ).unionByName(
        stored_orders.select(
            "order_id", F.lit("0001-01-01").cast("date").alias("_d"), F.lit(None).cast("bigint").alias("_r"), *fields
        )
    )
    w = Window.partitionBy("order_id").orderBy(F.col("_d"), F.col("_r").asc_nulls_first())
    firsts = deliveries.select(
        "order_id", "_r", "_d",
        *[F.first(f, ignorenulls=False).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"first_{f}") for f in fields],
        *fields,
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") > 1) & F.col("_r").isNotNull())

    def text(name: str, c: Column) -> Column:
        return _ts_text(c) if name == "order_timestamp_utc" else c.cast("string")

    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), text(f, F.col(f"first_{f}")).alias("first_value"),
                 text(f, F.col(f)).alias("new_value"), (~F.col(f).eqNullSafe(F.col(f"first_{f}"))).alias("differs"))
        for f in fields
    ]))
    return (
        firsts.select(F.col("_r").alias("record_id"), "order_id", rows.alias("x"))
        .where("x.differs")
        .select("record_id", "order_id", "x.field", "x.first_value", "x.new_value")
    )


def order_delivery_history(order_feed: DataFrame) -> DataFrame:
    """Each delivery of each order in delivery order, with its validity and the previous status."""
    staged = staged_order_history(order_feed).where(F.col("order_id").isNotNull())
    w = Window.partitionBy("order_id").orderBy("feed_date", "record_id")
    return staged.select(
        "order_id", "record_id", "feed_date",
        F.row_number().over(w).cast("int").alias("seq"),
        "status",
        valid_order().alias("valid"),
        F.lag("status").over(w).alias("prev_status"),
    )


def repeated_records(order_feed: DataFrame) -> DataFrame:
    """Groups of two or more order records identical in content (nulls equal)."""
    content = [c for c in order_feed.columns if c not in ("record_id", "feed_date")]
    return (
        order_feed.groupBy(*content)
        .agg(
            F.min("feed_date").alias("first_feed_date"),
            F.max("feed_date").alias("last_feed_date"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("feed_date").alias("_files"),
        )
        .where(F.col("copies") >= 2)
        .select("order_id", "first_feed_date", "last_feed_date", "copies",
                (F.col("_files") < F.col("copies")).alias("same_file"))
    )


def null_marker_profile(
    customer_feed: DataFrame, product_feed: DataFrame, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Per feed, day and text column: records, nulls, marker cells, padded and overlong cells."""
    specs = {
        "customers": (customer_feed, ("first_name", "last_name", "email", "signup_date", "country"), CUSTOMER_LIMITS),
        "products": (product_feed, ("product_name", "category", "unit_price"), PRODUCT_LIMITS),
    }
    out = None
    for feed, (df, cols, limits) in specs.items():
        cells = df.select(
            "feed_date",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("x"),
        )
        limit = F.lit(None).cast("int")
        for c, n in limits.items():
            limit = F.when(F.col("x.column_name") == c, F.lit(n)).otherwise(limit)
        v = F.col("x.v")
        part = cells.groupBy(F.lit(feed).alias("feed"), F.col("feed_date").alias("ds"), F.col("x.column_name").alias("column_name")).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(v.isNull()).alias("nulls"),
            F.count_if(F.coalesce(is_marker(v, markers), F.lit(False))).alias("markers"),
            F.count_if(F.coalesce(is_padded(v), F.lit(False))).alias("padded"),
            F.count_if(F.coalesce(F.length(strip_ws(v)) > limit, F.lit(False))).alias("overlong"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def batch_constraint_violations(order_feed: DataFrame, customer_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Per day and merge batch, the key and NOT NULL violations that would make the merge fail."""
    def dim_rules(staged: DataFrame, key: str, attrs, target: str) -> DataFrame:
        distinct_rows = drop_failed_days(staged).select("feed_date", key, *attrs).distinct()
        per_key = distinct_rows.groupBy("feed_date", key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.groupBy(F.col("feed_date").alias("ds")).agg(
            F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_key"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_key"),
        ).select("ds", F.lit(target).alias("target"), "null_key", "repeated_key",
                 F.lit(0).cast("bigint").alias("null_required"))

    facts = project_fact(staged_order_history(order_feed).where(valid_order()))
    per_order = facts.groupBy("feed_date", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_timestamp_utc").isNull()).alias("no_ts")
    )
    orders = per_order.groupBy(F.col("feed_date").alias("ds")).agg(
        F.sum(F.when(F.col("order_id").isNull(), F.col("n")).otherwise(0)).alias("null_key"),
        F.count_if(F.col("order_id").isNotNull() & (F.col("n") > 1)).alias("repeated_key"),
        F.sum("no_ts").alias("null_required"),
    ).select("ds", F.lit("orders").alias("target"), "null_key", "repeated_key", "null_required")
    allr = (
        dim_rules(stage_customers(customer_feed), "customer_id", CUSTOMER_ATTRS, "customers")
        .unionByName(dim_rules(stage_products(product_feed), "product_id", PRODUCT_ATTRS, "products"))
        .unionByName(orders)
    )
    rules = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
        for r in ("null_key", "repeated_key", "null_required")
    ]))
    return allr.select("ds", "target", rules.alias("x")).select("ds", "target", "x.rule", "x.violations").where(
        F.col("violations") > 0
    )


def merged_dimension_days(staged: DataFrame, key: str, attrs) -> DataFrame:
    """(feed_date, key, attrs) of the days whose staging and merge would succeed for that dimension."""
    ok = drop_failed_days(staged)
    batches = dimension_day_batches(ok, key, attrs)
    bad_days = batches.where("conflict").select("feed_date").distinct()
    return batches.join(F.broadcast(bad_days), "feed_date", "left_anti").drop("conflict")


def price_change_log(product_feed: DataFrame, stored_products: DataFrame, start, end) -> DataFrame:
    """Price changes set by merged product days against the price in force just before."""
    days = merged_dimension_days(
        stage_products(product_feed.where(F.col("feed_date").between(F.lit(start), F.lit(end)))),
        "product_id", PRODUCT_ATTRS,
    )
    seq = days.select("product_id", F.col("feed_date").alias("ds"), "unit_price").unionByName(
        stored_products.select("product_id", F.lit(None).cast("date").alias("ds"), "unit_price")
    )
    w = Window.partitionBy("product_id").orderBy(F.col("ds").asc_nulls_first())
    with_prev = seq.select(
        "product_id", "ds", F.col("unit_price").alias("new_price"),
        F.lag("unit_price").over(w).alias("old_price"),
        F.lag(F.lit(1)).over(w).alias("_had_prev"),
    )
    old = F.col("old_price")
    return with_prev.where(F.col("ds").isNotNull() & ~F.col("new_price").eqNullSafe(old)).select(
        "product_id", "ds",
        old.cast("decimal(12,2)").alias("old_price"),
        F.col("new_price").cast("decimal(12,2)").alias("new_price"),
        F.when(old.isNull() | (old == 0), F.lit(None).cast("double"))
        .otherwise(((F.col("new_price") - old) / old * 100).cast("double")).alias("pct_change"),
    )


def customer_versions(customer_feed: DataFrame, stored_customers: DataFrame, stored_as_of) -> DataFrame:
    """Every distinct version of each customer with the span of days it was current (type 2 history)."""
    days = merged_dimension_days(stage_customers(customer_feed), "customer_id", CUSTOMER_ATTRS)
    seq = days.select("customer_id", F.col("feed_date").alias("valid_from"), *CUSTOMER_ATTRS).unionByName(
        stored_customers.select("customer_id", F.lit(stored_as_of).cast("date").alias("valid_from"), *CUSTOMER_ATTRS)
    )
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    row = F.struct(*CUSTOMER_ATTRS)
    first = F.lag(F.lit(1)).over(w).isNull()
    changed = seq.select("*", (first | ~row.eqNullSafe(F.lag(row).over(w))).alias("_new")).where("_new").drop("_new")
    return changed.select(
        *CUSTOMER_COLS, "valid_from", F.lead("valid_from").over(w).alias("valid_to")
    )


def customers_as_of(versions: DataFrame, as_of) -> DataFrame:
    """The customer dimension as it stood at the end of a day, from its version history."""
    d = F.lit(as_of).cast("date")
    return versions.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d))).select(
        *CUSTOMER_COLS
    )


def staging_failures(order_feed: DataFrame, customer_feed: DataFrame, product_feed: DataFrame,
                     markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Per feed, day and rule: how many values would fail staging (and so fail the day's load).

    Rules: amount_overflow, currency_too_long, status_too_long, bad_timestamp, quantity_overflow (orders);
    text_too_long, bad_signup_date (customers); text_too_long, bad_price, price_overflow (products).
    """
    from tallyhouse.functions.money import fit_varchar, money_overflows, round_half_away
    from tallyhouse.functions.temporal import parse_wallclock
    from tallyhouse.functions.text import clean_text

    o = order_feed
    amount = round_half_away(F.col("total_amount").cast("decimal(38,3)"), 2)
    qty = round_half_away(F.col("quantity").cast("double"), 0)
    _, long_cur = fit_varchar(F.col("currency"), ORDER_LIMITS["currency"])
    _, long_status = fit_varchar(F.col("status"), ORDER_LIMITS["status"])
    order_rules = {
        "amount_overflow": F.coalesce(money_overflows(amount), F.lit(False)),
        "currency_too_long": long_cur,
        "status_too_long": long_status,
        "bad_timestamp": F.col("order_timestamp").isNotNull() & parse_wallclock(F.col("order_timestamp")).isNull(),
        "quantity_overflow": qty.isNotNull() & qty.try_cast("int").isNull(),
    }
    cust = {c: clean_text(F.col(c), markers) for c in ("first_name", "last_name", "email", "signup_date", "country")}
    too_long_c = F.lit(False)
    for c, n in CUSTOMER_LIMITS.items():
        too_long_c = too_long_c | F.coalesce(F.length(cust[c]) > n, F.lit(False))
    customer_rules = {
        "text_too_long": too_long_c,
        "bad_signup_date": cust["signup_date"].isNotNull() & parse_wallclock(cust["signup_date"]).isNull(),
    }
    price_text = clean_text(F.col("unit_price"), markers)
    price = round_half_away(price_text.try_cast("decimal(38,12)"), 2)
    too_long_p = F.lit(False)
    for c, n in PRODUCT_LIMITS.items():
        too_long_p = too_long_p | F.coalesce(F.length(clean_text(F.col(c), markers)) > n, F.lit(False))
    product_rules = {
        "text_too_long": too_long_p,
        "bad_price": price_text.isNotNull() & price.isNull(),
        "price_overflow": F.coalesce(money_overflows(price), F.lit(False)),
    }
    out = None
    for feed, df, rules in (("orders", o, order_rules), ("customers", customer_feed, customer_rules),
                            ("products", product_feed, product_rules)):
        per = df.groupBy(F.col("feed_date").alias("ds")).agg(
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
        long = per.select("ds", F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(name).alias("values")) for name in rules])).alias("x"))
        part = long.select(F.lit(feed).alias("feed"), "ds", "x.rule", F.col("x.values").cast("bigint").alias("values")) \
            .where(F.col("values") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def status_transitions(order_feed: DataFrame) -> DataFrame:
    """How often each status follows another across an order's valid deliveries (the status lifecycle).

    Odd transitions (e.g. delivered back to placed) point at feed problems; the
    share of paths ending in returned or cancelled feeds the return-risk model.
    """
    staged = staged_order_history(order_feed).where(F.col("order_id").isNotNull() & valid_order())
    w = Window.partitionBy("order_id").orderBy("feed_date", "record_id")
    steps = staged.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                          F.lag(F.lit(1)).over(w).alias("_has_prev"))
    per = steps.where(F.col("_has_prev").isNotNull()).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"))
    total = Window.partitionBy("from_status")
    return per.select("from_status", "to_status", "transitions",
                      (F.col("transitions") / F.sum("transitions").over(total)).cast("double").alias("share"))
