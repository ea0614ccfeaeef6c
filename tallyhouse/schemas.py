"""Column lists and limits of the warehouse tables."""

from __future__ import annotations

CUSTOMER_ATTRS = ("first_name", "last_name", "email", "signup_date", "country")
CUSTOMER_COLS = ("customer_id",) + CUSTOMER_ATTRS
PRODUCT_ATTRS = ("product_name", "category", "unit_price")
PRODUCT_COLS = ("product_id",) + PRODUCT_ATTRS

STAGED_ORDER_COLS = (
    "order_id", "order_timestamp", "customer_id", "product_id",
    "quantity", "total_amount", "currency", "status",
)

FACT_COLS = (
    "order_id", "order_timestamp_utc", "order_date", "customer_id", "product_id",
    "quantity", "total_amount", "currency", "currency_mismatch_flag", "status",
    "load_timestamp",
)
# Fact columns fixed at an order's first valid delivery.
FROZEN_FACT_COLS = (
    "order_timestamp_utc", "order_date", "customer_id", "product_id",
    "currency", "currency_mismatch_flag",
)
# Fact columns every later valid delivery overwrites.
MUTABLE_FACT_COLS = ("quantity", "total_amount", "status", "load_timestamp")

# Character limits of the text columns (VARCHAR(n) in the warehouse DDL).
CUSTOMER_LIMITS = {"first_name": 100, "last_name": 100, "email": 255, "country": 100}
PRODUCT_LIMITS = {"product_name": 255, "category": 100}
ORDER_LIMITS = {"currency": 10, "status": 50}

FACT_DDL = (
    "order_id BIGINT, order_timestamp_utc TIMESTAMP_NTZ, order_date DATE, customer_id BIGINT, "
    "product_id BIGINT, quantity INT, total_amount DECIMAL(12,2), currency STRING, "
    "currency_mismatch_flag SMALLINT, status STRING, load_timestamp TIMESTAMP_NTZ"
)
CUSTOMER_DDL = (
    "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
    "signup_date TIMESTAMP_NTZ, country STRING"
)
PRODUCT_DDL = "product_id BIGINT, product_name STRING, category STRING, unit_price DECIMAL(12,2)"

# Typed rows of each feed; ``bad`` marks a value that the column can't hold.
STAGING_DDL = {
    "orders": ("record_id BIGINT, order_id BIGINT, order_timestamp TIMESTAMP_NTZ, customer_id BIGINT, product_id BIGINT, quantity INT, "
               "total_amount DECIMAL(12,2), currency STRING, status STRING, bad BOOLEAN, feed_date DATE"),
    "customers": f"record_id BIGINT, {CUSTOMER_DDL}, bad BOOLEAN, feed_date DATE",
    "products": f"record_id BIGINT, {PRODUCT_DDL}, bad BOOLEAN, feed_date DATE",
}

FEEDS = ("customers", "products", "orders")
