"""Business reports over the fact and dimension tables.

Every report aggregates before it joins or ranks: per-key partial aggregates
absorb hot keys (the guest customer, best-selling products) on the map side,
so later joins and windows see one row per key or per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.volume import daily_order_count


def daily_sales_summary(facts: DataFrame) -> DataFrame:
    """Per (order_date, currency): orders, units, amount, flagged orders, distinct customers."""
    return facts.groupBy("order_date", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast("decimal(22,2)").alias("amount"),
        F.count_if(F.col("currency_mismatch_flag") == 1).alias("flagged"),
        F.count_distinct("customer_id").alias("customers"),
    )


DAILY_SALES_SUMMARY_SQL = """
SELECT order_date, currency, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount,
       count(*) FILTER (WHERE currency_mismatch_flag = 1) AS flagged,
       count(DISTINCT customer_id) AS customers
FROM stored_orders GROUP BY order_date, currency
"""


def status_mix_by_day(facts: DataFrame) -> DataFrame:
    """Per (order_date, status): orders and the status's share of the day."""
    per = facts.groupBy("order_date", "status").agg(F.count(F.lit(1)).alias("orders"))
    day = Window.partitionBy("order_date")
    return per.select(
        "order_date", "status", "orders",
        (F.col("orders") / F.sum("orders").over(day)).cast("double").alias("share"),
    )


STATUS_MIX_BY_DAY_SQL = """
SELECT order_date, status, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY order_date) AS share
FROM stored_orders GROUP BY order_date, status
"""


def top_products_by_category(facts: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest order amount per category (ties by product id)."""
    per_product = facts.groupBy("product_id").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("amount"),
        F.count(F.lit(1)).alias("orders"),
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.col("amount").desc(), F.col("product_id").asc())
    return (
        joined.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "amount", "orders")
    )


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH p AS (
  SELECT o.product_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount, count(*) AS orders
  FROM stored_orders o GROUP BY o.product_id
), j AS (
  SELECT s.category, p.* FROM p JOIN stored_products s ON p.product_id = s.product_id
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, amount, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY amount DESC, product_id) AS rank FROM j
) WHERE rank <= 5
"""


def customer_order_totals(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer in the facts: orders, amount, first and last order time, dimension country."""
    per = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("amount"),
        F.min("order_timestamp_utc").alias("first_order"),
        F.max("order_timestamp_utc").alias("last_order"),
    )
    return per.join(customers.select("customer_id", "country"), "customer_id", "left").select(
        "customer_id", "country", "orders", "amount", "first_order", "last_order"
    )


CUSTOMER_ORDER_TOTALS_SQL = """
SELECT o.customer_id, c.country, o.orders, o.amount, o.first_order, o.last_order FROM (
  SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount,
         min(order_timestamp_utc) AS first_order, max(order_timestamp_utc) AS last_order
  FROM stored_orders GROUP BY customer_id
) o LEFT JOIN stored_customers c ON o.customer_id = c.customer_id
"""


def new_vs_returning_customers(facts: DataFrame) -> DataFrame:
    """Per order date: distinct customers, those ordering for the first time, and returning ones."""
    pairs = facts.select("order_date", "customer_id").distinct()
    firsts = facts.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    return (
        pairs.join(firsts, "customer_id")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("first_date") == F.col("order_date")).alias("new_customers"),
        )
        .select("order_date", "customers", "new_customers",
                (F.col("customers") - F.col("new_customers")).alias("returning"))
    )


NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH f AS (SELECT customer_id, min(order_date) AS first_date FROM stored_orders GROUP BY customer_id),
p AS (SELECT DISTINCT order_date, customer_id FROM stored_orders)
SELECT order_date, count(*) AS customers,
       count(*) FILTER (WHERE first_date = order_date) AS new_customers,
       count(*) - count(*) FILTER (WHERE first_date = order_date) AS returning
FROM p JOIN f USING (customer_id) GROUP BY order_date
"""


def volume_trend(facts: DataFrame, start, end) -> DataFrame:
    """Daily counts with a trailing 7-day mean and the change against a week before.

    The window runs over the day spine (one row per day of the range), which is
    small and bounded by the range, so a single ordered partition is fine.
    """
    counts = daily_order_count(facts, start, end)
    w = Window.orderBy("date")
    return counts.select(
        "date", "order_count",
        F.avg("order_count").over(w.rowsBetween(-6, 0)).cast("double").alias("avg_7d"),
        F.lag("order_count", 7).over(w).alias("week_ago"),
        (F.col("order_count") - F.lag("order_count", 7).over(w)).alias("change"),
    )


VOLUME_TREND_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-09-30', INTERVAL 1 DAY)) AS DATE) AS date),
c AS (SELECT days.date, CAST(count(o.order_id) AS BIGINT) AS order_count
      FROM days LEFT JOIN stored_orders o ON o.order_date = days.date GROUP BY days.date)
SELECT date, order_count,
       CAST(avg(order_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS avg_7d,
       lag(order_count, 7) OVER (ORDER BY date) AS week_ago,
       order_count - lag(order_count, 7) OVER (ORDER BY date) AS change
FROM c
"""

DAILY_ORDER_COUNT_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-09-30', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT days.date, CAST(count(o.order_id) AS BIGINT) AS order_count
FROM days LEFT JOIN stored_orders o ON o.order_date = days.date GROUP BY days.date
"""

CLASSIFY_VOLUME_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-09-30', INTERVAL 1 DAY)) AS DATE) AS date),
c AS (SELECT days.date, CAST(count(o.order_id) AS BIGINT) AS order_count
      FROM days LEFT JOIN stored_orders o ON o.order_date = days.date GROUP BY days.date)
SELECT strftime(date, '%Y-%m-%d') AS date, order_count, CAST(10 AS INTEGER) AS threshold,
       CASE WHEN order_count < 10 THEN 'LOW_VOLUME' ELSE 'NORMAL' END AS status
FROM c
"""

DQ_NOT_EMPTY_SQL = """
SELECT 'customers_not_empty' AS name, CAST(count(*) AS BIGINT) AS value, CAST(1 AS BIGINT) AS min_bound,
       CAST(NULL AS BIGINT) AS max_bound, count(*) >= 1 AS passed
FROM stored_customers
"""

DQ_NO_NULL_KEYS_SQL = """
SELECT 'no_null_keys_in_fact' AS name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL) AS BIGINT) AS value,
       CAST(NULL AS BIGINT) AS min_bound, CAST(0 AS BIGINT) AS max_bound,
       count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL) <= 0 AS passed
FROM stored_orders
"""
