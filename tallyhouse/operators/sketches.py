"""Approximate and probabilistic summaries that keep big scans cheap.

* distinct customers per day: HyperLogLog++ (``approx_count_distinct``), with an
  exact recount only for days whose estimate is small, so low counts are exact;
* amount quantiles: Spark's Greenwald-Khanna ``percentile_approx``;
* heavy hitters: per-key counts with map-side combine, filtered by share;
* audit samples: a hash of (record id, seed) decides each record, so the
  sample does not depend on partitioning or task retries;
* a partitioned Bloom filter of stored order ids, built and probed with
  built-in hash and bit functions, that separates surely-new orders from the
  few that need an exact lookup during a merge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.temporal import parse_wallclock


def order_day(col: str = "order_timestamp") -> Column:
    """Calendar day of a raw order time as written (offsets dropped)."""
    return F.to_date(parse_wallclock(F.col(col)))


def approx_customers_per_day(order_feed: DataFrame, rsd: float = 0.015, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct ordering customers per order day; exact where the estimate is small.

    ``rsd`` 0.015 gives 8,192 HyperLogLog registers (about 1.2% standard error),
    so a 5% error bound sits about four standard errors out; days estimated
    below ``exact_below`` are recounted exactly.  The small days are picked by a
    semi-join against the per-day estimates rather than a list on the driver, so
    the whole report is one plan in which the feed's shuffle and the estimate
    aggregation are each computed once and reused.
    """
    rows = order_feed.select(order_day().alias("order_date"), "customer_id").where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    est = rows.groupBy("order_date").agg(F.approx_count_distinct("customer_id", rsd).alias("est"))
    small_days = est.where(F.col("est") < exact_below).select("order_date")
    exact = (
        rows.join(small_days, "order_date", "left_semi")
        .groupBy("order_date").agg(F.count_distinct("customer_id").alias("exact"))
    )
    return est.join(exact, "order_date", "left").select(
        "order_date", F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("est_customers")
    )


def approx_amount_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 99th percentile of amounts per order date (values that occur)."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return facts.groupBy("order_date").agg(q.alias("q")).select(
        "order_date", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))]
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with their row counts."""
    rows = df.where(F.col(key).isNotNull())
    n = rows.count()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("est_records"))
    return counts.where(F.col("est_records") >= F.lit(math.ceil(min_share * n)))


def hash_sample(df: DataFrame, id_col: str, fraction: float, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row drawn with probability ``fraction`` from a hash of (id, seed)."""
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(u < F.lit(fraction))


# ---- Bloom filter -------------------------------------------------------------

def _positions(col: Column, k: int, bits: int) -> Column:
    m = F.lit(bits).cast("long")
    h1 = F.pmod(F.xxhash64(col, F.lit(17)), m)
    h2 = F.pmod(F.xxhash64(col, F.lit(31)), m)
    return F.array(*[F.pmod(h1 + F.lit(i).cast("long") * h2, m) for i in range(k)])


def _bucket(col: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(col, F.lit(101)), F.lit(buckets))


class IdBloomFilter:
    """A Bloom filter over 64-bit ids, split into hash buckets of ~``bucket_items`` ids each.

    The bit arrays are a table of (bucket, word, bits) rows built with
    ``bit_or``; probing explodes each id into its k (word, bit) positions and
    joins on (bucket, word).  The table has about n*bits_per_id/64 rows; Spark
    broadcasts it only while its measured size is small.
    """

    def __init__(self, ids: DataFrame, col: str, fpp: float = 0.005, bucket_items: int = 1_000_000):
        self.n = max(1, ids.where(F.col(col).isNotNull()).count())
        self.buckets = max(1, math.ceil(self.n / bucket_items))
        per_bucket = self.n / self.buckets
        bits = math.ceil(-per_bucket * math.log(fpp) / (math.log(2) ** 2) * 1.1)
        self.bits = max(64, (bits + 63) // 64 * 64)
        self.k = max(1, round(self.bits / per_bucket * math.log(2)))
        c = F.col(col)
        pos = ids.where(c.isNotNull()).select(_bucket(c, self.buckets).alias("bucket"),
                                              F.explode(_positions(c, self.k, self.bits)).alias("p"))
        self.table = pos.groupBy("bucket", (F.col("p") / 64).cast("long").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")
        )

    def might_contain(self, df: DataFrame, col: str, row_id: str, out: str = "maybe_known") -> DataFrame:
        """``df`` rows keyed by ``row_id`` with a boolean ``out``: false means surely absent."""
        c = F.col(col)
        probes = df.select(row_id, col, _bucket(c, self.buckets).alias("bucket"),
                           F.explode(_positions(c, self.k, self.bits)).alias("p"))
        probes = probes.select(row_id, col, "bucket", (F.col("p") / 64).cast("long").alias("word"),
                               (F.col("p") % 64).cast("int").alias("bit"))
        hit = F.coalesce(F.expr("(shiftright(bits, bit) & 1L) = 1L"), F.lit(False))
        return (
            probes.join(self.table, ["bucket", "word"], "left")
            .groupBy(row_id, col)
            .agg(F.min(hit.cast("int")).alias("_all"))
            .select(row_id, col, ((F.col("_all") == 1) & c.isNotNull()).alias(out))
        )
