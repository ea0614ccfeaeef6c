"""Data-quality checks: scalar SQL queries with optional inclusive bounds.

Each check is plain SQL over the warehouse tables, registered as the temporary
views ``dim_customers``, ``dim_products`` and ``fact_orders``.  The value of a
check is the first column of its first row.  All checks are evaluated in one
Spark job (their one-row results are unioned), every result row is produced,
and only then does a failure raise, naming the first failing check.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CHECK_DDL = "name STRING, value DOUBLE, min_bound DOUBLE, max_bound DOUBLE, passed BOOLEAN"


@dataclass(frozen=True)
class Check:
    """A named scalar SQL check; ``min``/``max`` are inclusive and optional."""

    name: str
    sql: str
    min: float | None = None
    max: float | None = None


class CheckFailed(ValueError):
    """A quality check fell outside its bounds."""


# The two built-in checks of the daily load.
CUSTOMERS_NOT_EMPTY = Check("customers_not_empty", "SELECT COUNT(*) FROM dim_customers", min=1)
NO_NULL_KEYS_IN_FACT = Check(
    "no_null_keys_in_fact",
    "SELECT COUNT(*) FROM fact_orders WHERE customer_id IS NULL OR product_id IS NULL",
    max=0,
)
DEFAULT_CHECKS: tuple[Check, ...] = (CUSTOMERS_NOT_EMPTY, NO_NULL_KEYS_IN_FACT)


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def warehouse_tables(wh) -> dict[str, DataFrame]:
    return {"dim_customers": wh.customers(), "dim_products": wh.products(), "fact_orders": wh.facts()}


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    tables,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Evaluate the checks against ``tables`` (a name -> DataFrame map or a Warehouse)."""
    if not isinstance(tables, Mapping):
        tables = warehouse_tables(tables)
    register_tables(tables)
    parts = []
    for i, c in enumerate(checks):
        q = spark.sql(c.sql)
        first = q.columns[0]
        parts.append(q.limit(1).select(F.lit(i).alias("i"), F.col(first).cast("double").alias("value")))
    values: dict[int, float | None] = {}
    if parts:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        values = {r["i"]: r["value"] for r in union.collect()}
    rows = []
    for i, c in enumerate(checks):
        v = values.get(i)
        ok = v is not None and (c.min is None or v >= c.min) and (c.max is None or v <= c.max)
        rows.append((c.name, v, None if c.min is None else float(c.min),
                     None if c.max is None else float(c.max), ok))
    for name, v, _, _, ok in rows:
        log.info("check %s value=%s passed=%s", name, v, ok)
    result = spark.createDataFrame(rows, CHECK_DDL)
    if raise_on_failure:
        failed = [(name, v) for name, v, _, _, ok in rows if not ok]
        if failed:
            name, v = failed[0]
            raise CheckFailed(f"quality check {name} did not pass: value {v}")
    return result


def scalar_check(spark: SparkSession, check: Check, tables: Mapping[str, DataFrame], raise_on_failure: bool = True) -> DataFrame:
    """One check as (name, value BIGINT, min_bound BIGINT, max_bound BIGINT, passed)."""
    out = run_checks(spark, [check], tables, raise_on_failure=raise_on_failure)
    return out.select(
        "name",
        F.col("value").cast("bigint").alias("value"),
        F.col("min_bound").cast("bigint").alias("min_bound"),
        F.col("max_bound").cast("bigint").alias("max_bound"),
        "passed",
    )
