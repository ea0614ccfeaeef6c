"""Reference SQL (DuckDB dialect) for the single-day jobs of :mod:`tallyhouse.plans.jobs`.

Each constant states, over the feed and stored tables, what the matching job
returns for the default day (2025-11-28); tests compare the two.
"""

from tallyhouse.functions.text import NULL_MARKERS, WHITESPACE

_ISO = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?"
        r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$")
_DAY = "DATE '2025-11-28'"
_LOAD_TS = "TIMESTAMP '2025-11-29 01:00:00'"


def _prefixed(cte: str, prefix: str) -> str:
    """A staging CTE chain with its intermediate names prefixed, so two can share one WITH."""
    for name in ("cl", "typed", "flagged", "staged"):
        cte = cte.replace(f"{name} AS (", f"{prefix}_{name} AS (").replace(f"FROM {name}", f"FROM {prefix}_{name}")
    return cte.strip()


def _ts(col: str) -> str:
    d = f"regexp_extract({col}, '{_ISO}', 1)"
    t = f"regexp_extract({col}, '{_ISO}', 2)"
    return (f"CASE WHEN {d} <> '' THEN try_cast({d} || ' ' || CASE WHEN {t} = '' THEN '00:00:00' ELSE {t} END "
            f"AS TIMESTAMP) END")


def _clean(col: str) -> str:
    markers = ", ".join("'" + m + "'" for m in NULL_MARKERS)
    return f"CASE WHEN {col} IS NULL OR {col} = '' OR {col} IN ({markers}) THEN NULL ELSE trim({col}, '{WHITESPACE}') END"


STAGED_ORDERS_CTE = f"""
typed AS (
  SELECT record_id, feed_date, order_id, {_ts('order_timestamp')} AS order_timestamp,
         order_timestamp AS raw_ts, customer_id, product_id,
         CAST(round(quantity) AS INTEGER) AS quantity,
         round(CAST(total_amount AS DECIMAL(18,3)), 2) AS amt,
         CASE WHEN length(currency) > 10 THEN substr(currency, 1, 10) ELSE currency END AS currency,
         coalesce(length(currency) > 10 AND rtrim(substr(currency, 11)) <> '', false) AS long_cur,
         CASE WHEN length(status) > 50 THEN substr(status, 1, 50) ELSE status END AS status,
         coalesce(length(status) > 50 AND rtrim(substr(status, 51)) <> '', false) AS long_status
  FROM order_feed
),
flagged AS (
  SELECT *, coalesce(abs(amt) > 9999999999.99, false) OR long_cur OR long_status
            OR (raw_ts IS NOT NULL AND order_timestamp IS NULL) AS bad
  FROM typed
),
staged AS (
  SELECT record_id, feed_date, order_id, order_timestamp, customer_id, product_id, quantity,
         CAST(CASE WHEN abs(amt) > 9999999999.99 THEN NULL ELSE amt END AS DECIMAL(12,2)) AS total_amount,
         currency, status
  FROM flagged WHERE feed_date NOT IN (SELECT feed_date FROM flagged WHERE bad)
)"""

STAGED_ORDERS_FOR_DAY_SQL = f"""
WITH {STAGED_ORDERS_CTE}
SELECT record_id, order_id, order_timestamp, customer_id, product_id, quantity, total_amount, currency, status
FROM staged WHERE feed_date = {_DAY}
"""

VALID_ORDERS_FOR_DAY_SQL = f"""
WITH {STAGED_ORDERS_CTE}
SELECT record_id, order_id, order_timestamp, customer_id, product_id, quantity, total_amount, currency, status
FROM staged WHERE feed_date = {_DAY}
  AND quantity > 0 AND total_amount >= 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
"""

_FACT_ROWS_CTE = f"""
WITH {STAGED_ORDERS_CTE},
batch AS (
  SELECT record_id, order_id, order_timestamp AS order_timestamp_utc, CAST(order_timestamp AS DATE) AS order_date,
         customer_id, product_id, quantity, total_amount, currency,
         CAST(CASE WHEN currency IS NULL OR currency = 'USD' THEN 0 ELSE 1 END AS SMALLINT) AS currency_mismatch_flag,
         status, {_LOAD_TS} AS load_timestamp
  FROM staged WHERE feed_date = {_DAY}
    AND quantity > 0 AND total_amount >= 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
)"""

FACT_ROWS_FOR_DAY_SQL = _FACT_ROWS_CTE + "\nSELECT * FROM batch\n"

UPSERT_FACTS_FOR_DAY_SQL = _FACT_ROWS_CTE + """
SELECT coalesce(s.order_id, b.order_id) AS order_id,
       CASE WHEN s.order_id IS NOT NULL THEN s.order_timestamp_utc ELSE b.order_timestamp_utc END AS order_timestamp_utc,
       CASE WHEN s.order_id IS NOT NULL THEN s.order_date ELSE b.order_date END AS order_date,
       CASE WHEN s.order_id IS NOT NULL THEN s.customer_id ELSE b.customer_id END AS customer_id,
       CASE WHEN s.order_id IS NOT NULL THEN s.product_id ELSE b.product_id END AS product_id,
       CASE WHEN b.order_id IS NOT NULL THEN b.quantity ELSE s.quantity END AS quantity,
       CASE WHEN b.order_id IS NOT NULL THEN b.total_amount ELSE s.total_amount END AS total_amount,
       CASE WHEN s.order_id IS NOT NULL THEN s.currency ELSE b.currency END AS currency,
       CASE WHEN s.order_id IS NOT NULL THEN s.currency_mismatch_flag ELSE b.currency_mismatch_flag END AS currency_mismatch_flag,
       CASE WHEN b.order_id IS NOT NULL THEN b.status ELSE s.status END AS status,
       CASE WHEN b.order_id IS NOT NULL THEN b.load_timestamp ELSE s.load_timestamp END AS load_timestamp
FROM stored_orders s FULL OUTER JOIN batch b ON s.order_id = b.order_id
"""

QUARANTINE_SQL = f"""
WITH {STAGED_ORDERS_CTE}
SELECT record_id, feed_date, order_id,
       list_filter([
         CASE WHEN quantity IS NULL THEN 'quantity_null' END,
         CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
         CASE WHEN total_amount IS NULL THEN 'amount_null' END,
         CASE WHEN total_amount < 0 THEN 'amount_negative' END,
         CASE WHEN customer_id IS NULL THEN 'customer_missing' END,
         CASE WHEN product_id IS NULL THEN 'product_missing' END], lambda x: x IS NOT NULL) AS reasons
FROM staged
WHERE NOT coalesce(quantity > 0 AND total_amount >= 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL, false)
"""

STAGED_CUSTOMERS_CTE = f"""
cl AS (
  SELECT record_id, feed_date, customer_id, {_clean('first_name')} AS first_name, {_clean('last_name')} AS last_name,
         {_clean('email')} AS email, {_clean('signup_date')} AS signup_text, {_clean('country')} AS country
  FROM customer_feed
),
typed AS (SELECT *, {_ts('signup_text')} AS signup_date FROM cl),
flagged AS (
  SELECT *, coalesce(length(first_name) > 100, false) OR coalesce(length(last_name) > 100, false)
            OR coalesce(length(email) > 255, false) OR coalesce(length(country) > 100, false)
            OR (signup_text IS NOT NULL AND signup_date IS NULL) AS bad
  FROM typed
),
staged AS (SELECT * FROM flagged WHERE feed_date NOT IN (SELECT feed_date FROM flagged WHERE bad))"""

STAGED_CUSTOMERS_FOR_DAY_SQL = f"""
WITH {STAGED_CUSTOMERS_CTE}
SELECT record_id, customer_id, first_name, last_name, email, signup_date, country
FROM staged WHERE feed_date = {_DAY}
"""

DISTINCT_CUSTOMERS_FOR_DAY_SQL = f"""
WITH {STAGED_CUSTOMERS_CTE}
SELECT DISTINCT customer_id, first_name, last_name, email, signup_date, country
FROM staged WHERE feed_date = {_DAY}
"""

UPSERT_CUSTOMERS_FOR_DAY_SQL = f"""
WITH {STAGED_CUSTOMERS_CTE},
b AS (SELECT DISTINCT customer_id, first_name, last_name, email, signup_date, country FROM staged WHERE feed_date = {_DAY})
SELECT * FROM b
UNION ALL
SELECT * FROM stored_customers WHERE customer_id NOT IN (SELECT customer_id FROM b)
"""

STAGED_PRODUCTS_CTE = f"""
cl AS (
  SELECT record_id, feed_date, product_id, {_clean('product_name')} AS product_name,
         {_clean('category')} AS category, {_clean('unit_price')} AS price_text
  FROM product_feed
),
typed AS (SELECT *, round(try_cast(price_text AS DECIMAL(38,6)), 2) AS price FROM cl),
flagged AS (
  SELECT *, coalesce(length(product_name) > 255, false) OR coalesce(length(category) > 100, false)
            OR (price_text IS NOT NULL AND price IS NULL) OR coalesce(abs(price) > 9999999999.99, false) AS bad
  FROM typed
),
staged AS (
  SELECT record_id, feed_date, product_id, product_name, category,
         CAST(CASE WHEN abs(price) > 9999999999.99 THEN NULL ELSE price END AS DECIMAL(12,2)) AS unit_price
  FROM flagged WHERE feed_date NOT IN (SELECT feed_date FROM flagged WHERE bad)
)"""

STAGED_PRODUCTS_FOR_DAY_SQL = f"""
WITH {STAGED_PRODUCTS_CTE}
SELECT record_id, product_id, product_name, category, unit_price FROM staged WHERE feed_date = {_DAY}
"""

DISTINCT_PRODUCTS_FOR_DAY_SQL = f"""
WITH {STAGED_PRODUCTS_CTE}
SELECT DISTINCT product_id, product_name, category, unit_price FROM staged WHERE feed_date = {_DAY}
"""

UPSERT_PRODUCTS_FOR_DAY_SQL = f"""
WITH {STAGED_PRODUCTS_CTE},
b AS (SELECT DISTINCT product_id, product_name, category, unit_price FROM staged WHERE feed_date = {_DAY})
SELECT * FROM b
UNION ALL
SELECT * FROM stored_products WHERE product_id NOT IN (SELECT product_id FROM b)
"""

REPEATED_RECORDS_SQL = """
SELECT order_id, min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date, count(*) AS copies,
       count(DISTINCT feed_date) < count(*) AS same_file
FROM order_feed
GROUP BY order_id, order_timestamp, customer_id, product_id, quantity, total_amount, currency, status
HAVING count(*) >= 2
"""

ORDER_DELIVERY_HISTORY_SQL = f"""
WITH {STAGED_ORDERS_CTE}
SELECT order_id, record_id, feed_date,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY feed_date, record_id) AS INTEGER) AS seq,
       status,
       coalesce(quantity > 0 AND total_amount >= 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL, false) AS valid,
       lag(status) OVER (PARTITION BY order_id ORDER BY feed_date, record_id) AS prev_status
FROM staged WHERE order_id IS NOT NULL
"""

SCHEDULED_RUN_OUTCOMES_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-10-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS ds),
f AS (
  SELECT feed_date,
         min(arrived_at) FILTER (WHERE feed = 'customers') AS c,
         min(arrived_at) FILTER (WHERE feed = 'orders') AS o,
         min(arrived_at) FILTER (WHERE feed = 'products') AS p
  FROM feed_files GROUP BY feed_date
),
j AS (SELECT ds, c, o, p, CAST(ds + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 2 HOUR AS deadline
      FROM days LEFT JOIN f ON f.feed_date = days.ds)
SELECT ds,
       CASE WHEN c IS NOT NULL AND o IS NOT NULL AND p IS NOT NULL THEN greatest(c, o, p) END AS ready_at,
       len(list_filter([CASE WHEN c IS NULL OR c > deadline THEN 'customers' END,
                        CASE WHEN o IS NULL OR o > deadline THEN 'orders' END,
                        CASE WHEN p IS NULL OR p > deadline THEN 'products' END], lambda x: x IS NOT NULL)) = 0 AS on_time,
       list_filter([CASE WHEN c IS NULL OR c > deadline THEN 'customers' END,
                    CASE WHEN o IS NULL OR o > deadline THEN 'orders' END,
                    CASE WHEN p IS NULL OR p > deadline THEN 'products' END], lambda x: x IS NOT NULL) AS late_feeds,
       list_filter([CASE WHEN c IS NULL THEN 'customers' END, CASE WHEN o IS NULL THEN 'orders' END,
                    CASE WHEN p IS NULL THEN 'products' END], lambda x: x IS NOT NULL) AS missing_feeds
FROM j
"""

HEADER_DRIFT_SQL = """
WITH exp AS (
  SELECT 'customers' AS feed, ['customer_id','first_name','last_name','email','signup_date','country'] AS e
  UNION ALL SELECT 'products', ['product_id','product_name','category','unit_price']
),
h AS (
  SELECT DISTINCT f.file_path, f.feed, f.feed_date AS ds, list_transform(string_split(f.header, ','), lambda x: trim(x)) AS g, exp.e
  FROM feed_files f JOIN exp ON f.feed = exp.feed WHERE f.header IS NOT NULL
)
SELECT file_path, feed, ds,
       list_filter(e, lambda x: NOT list_contains(g, x)) AS missing,
       list_filter(g, lambda x: NOT list_contains(e, x)) AS unknown,
       list_filter(g, lambda x: list_contains(e, x)) <> list_filter(e, lambda x: list_contains(g, x)) AS reordered
FROM h WHERE g <> e
"""

LATE_ORDERS_SQL = f"""
WITH {STAGED_ORDERS_CTE},
first_file AS (SELECT order_id, min(feed_date) AS ff FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT s.record_id, s.order_id, CAST(s.order_timestamp AS DATE) AS order_date, s.feed_date,
       CAST(s.feed_date - CAST(s.order_timestamp AS DATE) AS INTEGER) AS days_late
FROM staged s LEFT JOIN first_file f ON s.order_id = f.order_id
WHERE s.quantity > 0 AND s.total_amount >= 0 AND s.customer_id IS NOT NULL AND s.product_id IS NOT NULL
  AND (s.order_id IS NULL OR s.feed_date = f.ff AND s.order_id NOT IN (SELECT order_id FROM stored_orders))
  AND CAST(s.order_timestamp AS DATE) < s.feed_date
"""

PRICE_CHANGE_LOG_SQL = f"""
WITH {STAGED_PRODUCTS_CTE},
d AS (SELECT DISTINCT feed_date, product_id, product_name, category, unit_price FROM staged
      WHERE feed_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'),
bad AS (SELECT feed_date FROM d GROUP BY feed_date, product_id HAVING product_id IS NULL OR count(*) > 1),
ok AS (SELECT * FROM d WHERE feed_date NOT IN (SELECT feed_date FROM bad)),
seq AS (
  SELECT product_id, NULL::DATE AS ds, unit_price, 0 AS k FROM stored_products
  UNION ALL SELECT product_id, feed_date, unit_price, 1 FROM ok
),
w AS (
  SELECT product_id, ds, unit_price AS new_price,
         lag(unit_price) OVER (PARTITION BY product_id ORDER BY k, ds) AS old_price
  FROM seq
)
SELECT product_id, ds, CAST(old_price AS DECIMAL(12,2)) AS old_price, CAST(new_price AS DECIMAL(12,2)) AS new_price,
       CASE WHEN old_price IS NULL OR old_price = 0 THEN NULL
            ELSE CAST((new_price - old_price) / old_price * 100 AS DOUBLE) END AS pct_change
FROM w WHERE ds IS NOT NULL AND new_price IS DISTINCT FROM old_price
"""

STREAM_DAILY_COUNTS_SQL = f"""
WITH {STAGED_ORDERS_CTE}
SELECT CAST(order_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS distinct_orders, count(*) AS records
FROM staged
WHERE quantity > 0 AND total_amount >= 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND order_timestamp IS NOT NULL
GROUP BY 1
"""

_CUSTOMER_DAYS_CTE = f"""{STAGED_CUSTOMERS_CTE},
d AS (SELECT DISTINCT feed_date, customer_id, first_name, last_name, email, signup_date, country FROM staged),
bad AS (SELECT feed_date FROM d GROUP BY feed_date, customer_id HAVING customer_id IS NULL OR count(*) > 1),
ok AS (SELECT * FROM d WHERE feed_date NOT IN (SELECT feed_date FROM bad)),
seq AS (
  SELECT customer_id, DATE '2025-09-30' AS valid_from, first_name, last_name, email, signup_date, country
  FROM stored_customers
  UNION ALL SELECT customer_id, feed_date, first_name, last_name, email, signup_date, country FROM ok
),
chg AS (
  SELECT *, lag(struct_pack(first_name, last_name, email, signup_date, country))
              OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev,
            row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS n
  FROM seq
),
versions AS (
  SELECT customer_id, first_name, last_name, email, signup_date, country, valid_from,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
  FROM chg WHERE n = 1 OR prev IS DISTINCT FROM struct_pack(first_name, last_name, email, signup_date, country)
)"""

CUSTOMER_VERSIONS_SQL = f"""
WITH {_CUSTOMER_DAYS_CTE}
SELECT * FROM versions
"""

CUSTOMERS_AS_OF_SQL = f"""
WITH {_CUSTOMER_DAYS_CTE}
SELECT customer_id, first_name, last_name, email, signup_date, country FROM versions
WHERE valid_from <= DATE '2025-11-30' AND (valid_to IS NULL OR valid_to > DATE '2025-11-30')
"""

STREAM_CUSTOMER_UPSERTS_SQL = f"""
WITH {_CUSTOMER_DAYS_CTE}
SELECT customer_id, first_name, last_name, email, signup_date, country FROM versions WHERE valid_to IS NULL
"""

FROZEN_FIELD_CONFLICTS_SQL = f"""
WITH {STAGED_ORDERS_CTE},
v AS (
  SELECT order_id, feed_date AS d, record_id AS r, order_timestamp AS ts, customer_id, product_id, currency
  FROM staged
  WHERE order_id IS NOT NULL AND quantity > 0 AND total_amount >= 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
  UNION ALL
  SELECT order_id, DATE '0001-01-01', NULL, order_timestamp_utc, customer_id, product_id, currency FROM stored_orders
),
w AS (
  SELECT *, first_value(ts) OVER o AS f_ts, first_value(customer_id) OVER o AS f_c,
            first_value(product_id) OVER o AS f_p, first_value(currency) OVER o AS f_cur,
            row_number() OVER o AS n
  FROM v WINDOW o AS (PARTITION BY order_id ORDER BY d, r NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
later AS (SELECT * FROM w WHERE n > 1 AND r IS NOT NULL)
SELECT r AS record_id, order_id, 'order_timestamp_utc' AS field,
       regexp_replace(strftime(f_ts, '%Y-%m-%d %H:%M:%S.%f'), '\\.000000$', '') AS first_value,
       regexp_replace(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '\\.000000$', '') AS new_value
FROM later WHERE ts IS DISTINCT FROM f_ts
UNION ALL SELECT r, order_id, 'customer_id', CAST(f_c AS VARCHAR), CAST(customer_id AS VARCHAR) FROM later
  WHERE customer_id IS DISTINCT FROM f_c
UNION ALL SELECT r, order_id, 'product_id', CAST(f_p AS VARCHAR), CAST(product_id AS VARCHAR) FROM later
  WHERE product_id IS DISTINCT FROM f_p
UNION ALL SELECT r, order_id, 'currency', f_cur, currency FROM later WHERE currency IS DISTINCT FROM f_cur
"""

NULL_MARKER_PROFILE_SQL = f"""
WITH cells AS (
  {" UNION ALL ".join(
      f"SELECT 'customers' AS feed, feed_date AS ds, '{c}' AS column_name, {c} AS v, {n} AS lim FROM customer_feed"
      for c, n in (("first_name", 100), ("last_name", 100), ("email", 255), ("signup_date", "NULL"), ("country", 100)))}
  UNION ALL
  {" UNION ALL ".join(
      f"SELECT 'products', feed_date, '{c}', {c}, {n} FROM product_feed"
      for c, n in (("product_name", 255), ("category", 100), ("unit_price", "NULL")))}
)
SELECT feed, ds, column_name, count(*) AS records,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v = '' OR v IN ({", ".join("'" + m + "'" for m in NULL_MARKERS)})) AS markers,
       count(*) FILTER (WHERE v <> trim(v, '{WHITESPACE}')) AS padded,
       count(*) FILTER (WHERE length(trim(v, '{WHITESPACE}')) > lim) AS overlong
FROM cells GROUP BY feed, ds, column_name
"""

BATCH_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {STAGED_ORDERS_CTE},
{_prefixed(STAGED_CUSTOMERS_CTE, "c")},
{_prefixed(STAGED_PRODUCTS_CTE, "p")},
ob AS (
  SELECT feed_date, order_id, count(*) AS n, count(*) FILTER (WHERE order_timestamp IS NULL) AS no_ts FROM staged
  WHERE quantity > 0 AND total_amount >= 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY feed_date, order_id
),
cb AS (
  SELECT feed_date, customer_id AS k, count(*) AS n FROM (
    SELECT DISTINCT feed_date, customer_id, first_name, last_name, email, signup_date, country FROM c_staged)
  GROUP BY feed_date, customer_id
),
pb AS (
  SELECT feed_date, product_id AS k, count(*) AS n FROM (
    SELECT DISTINCT feed_date, product_id, product_name, category, unit_price FROM p_staged)
  GROUP BY feed_date, product_id
),
o AS (
  SELECT feed_date AS ds, 'orders' AS target,
         coalesce(sum(n) FILTER (WHERE order_id IS NULL), 0) AS null_key,
         count(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) AS repeated_key,
         sum(no_ts) AS null_required
  FROM ob GROUP BY feed_date
  UNION ALL
  SELECT feed_date, 'customers', coalesce(sum(n) FILTER (WHERE k IS NULL), 0),
         count(*) FILTER (WHERE k IS NOT NULL AND n > 1), 0 FROM cb GROUP BY feed_date
  UNION ALL
  SELECT feed_date, 'products', coalesce(sum(n) FILTER (WHERE k IS NULL), 0),
         count(*) FILTER (WHERE k IS NOT NULL AND n > 1), 0 FROM pb GROUP BY feed_date
)
SELECT ds, target, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT ds, target, 'null_key' AS rule, null_key AS violations FROM o
  UNION ALL SELECT ds, target, 'repeated_key', repeated_key FROM o
  UNION ALL SELECT ds, target, 'null_required', null_required FROM o
) WHERE violations > 0
"""

LANDING_FILES_SQL = """
SELECT DISTINCT feed, feed_date AS ds, file_path AS path FROM feed_files
WHERE feed_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  AND regexp_full_match(file_path, 'landing/(customers/customers_[0-9]{8}\\.csv|products/products_[0-9]{8}\\.csv|orders/orders_[0-9]{8}\\.json)')
"""
