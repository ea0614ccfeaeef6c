"""Approximate summaries checked against exact answers (brute force over small built rows)."""

import math
import random

from pyspark.sql import functions as F

from tallyhouse.operators import sketches


def test_distinct_estimate_exact_when_small_and_close_when_large(spark):
    rnd = random.Random(1)
    rows = [("2025-10-01T10:00:00", c) for c in range(60)]
    rows += [("2025-10-02 08:00:00", rnd.randrange(50_000)) for _ in range(40_000)]
    rows += [(None, 5), ("2025-10-03", None)]
    df = spark.createDataFrame(rows, "order_timestamp string, customer_id bigint")
    got = {r.order_date.isoformat(): r.est_customers for r in sketches.approx_customers_per_day(df, exact_below=100).collect()}
    exact_big = len({c for t, c in rows if t and t.startswith("2025-10-02")})
    assert got["2025-10-01"] == 60
    assert abs(got["2025-10-02"] - exact_big) <= 0.05 * exact_big
    assert "2025-10-03" not in got


def test_quantile_ranks_within_tolerance(spark):
    values = [float(v) for v in range(1, 2001)] + [5.0] * 300
    df = spark.createDataFrame([("2025-01-01", v) for v in values], "order_date string, total_amount double")
    row = sketches.approx_amount_quantiles(df).collect()[0]
    ordered = sorted(values)
    n = len(values)
    for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
        assert got in values
        lo = ordered.index(got) + 1
        hi = n - ordered[::-1].index(got)
        target = p * n
        assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_heavy_hitters_match_exact_counts(spark):
    rows = [(100,)] * 500 + [(7,)] * 30 + [(i,) for i in range(1000, 1470)] + [(None,)] * 9
    got = {r.customer_id: r.est_records for r in sketches.heavy_hitters(spark.createDataFrame(rows, "customer_id bigint"), "customer_id").collect()}
    assert got == {100: 500, 7: 30}


def test_sample_is_reproducible_and_sized(spark):
    df = spark.range(0, 50_000).withColumnRenamed("id", "record_id")
    a = {r[0] for r in sketches.hash_sample(df, "record_id", 0.02, seed=3).collect()}
    b = {r[0] for r in sketches.hash_sample(df.repartition(7), "record_id", 0.02, seed=3).collect()}
    assert a == b
    expect = 50_000 * 0.02
    assert abs(len(a) - expect) <= 4 * math.sqrt(expect) + 2


def test_bloom_filter_has_no_false_negatives(spark):
    stored = spark.range(0, 20_000).select((F.col("id") * 7 + 3).alias("order_id"))
    probe = spark.range(0, 10_000).select(F.col("id").alias("record_id"), (F.col("id") * 3).alias("order_id"))
    bloom = sketches.IdBloomFilter(stored, "order_id", bucket_items=5_000)
    out = bloom.might_contain(probe, "order_id", "record_id").collect()
    known = {i * 7 + 3 for i in range(20_000)}
    fn = [r for r in out if r.order_id in known and not r.maybe_known]
    fp = [r for r in out if r.order_id not in known and r.maybe_known]
    absent = sum(1 for r in out if r.order_id not in known)
    assert not fn
    assert len(fp) <= 0.01 * absent
