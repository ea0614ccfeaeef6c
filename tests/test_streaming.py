"""Feed streams: results equal the batch answers and survive a restart without double counting."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.operators.history import quarantine_invalid_orders
from tallyhouse.streaming import feeds as streams
from tests.feeds_fixture import D1, D2, ORDER_FEED_DDL, ORDERS


def finish(q):
    q.awaitTermination()
    assert q.exception() is None


def test_counts_and_quarantine_across_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "orders")
    df = spark.createDataFrame(ORDERS, ORDER_FEED_DDL)
    schema = df.schema
    days = sorted(r[0] for r in df.select("feed_date").distinct().collect())
    df.where(F.col("feed_date") == days[0]).write.mode("append").parquet(src)
    def stream():
        return spark.readStream.schema(schema).parquet(src)

    finish(streams.stream_daily_counts(spark, stream(), f"{root}/counts", f"{root}/ckpt_counts"))
    finish(streams.stream_quarantine(spark, stream(), f"{root}/q", f"{root}/ckpt_q"))
    # restart on the same checkpoints after the second file lands; the first file is not read again
    df.where(F.col("feed_date") == days[1]).write.mode("append").parquet(src)
    finish(streams.stream_daily_counts(spark, stream(), f"{root}/counts", f"{root}/ckpt_counts"))
    finish(streams.stream_quarantine(spark, stream(), f"{root}/q", f"{root}/ckpt_q"))

    counts = {r.order_date.isoformat(): (r.distinct_orders, r.records)
              for r in streams.daily_counts(spark, f"{root}/counts").collect()}
    # valid records by written date: 12-06 has 100-104 from day 1 and 106 from day 2; 12-05 has 105;
    # 12-07 has the re-send of 100 (its new time) and 110
    assert counts == {"2025-12-06": (6, 6), "2025-12-05": (1, 1), "2025-12-07": (2, 2)}
    got = sorted(r.record_id for r in streams.quarantined(spark, f"{root}/q").collect())
    want = sorted(r.record_id for r in quarantine_invalid_orders(df).collect())
    assert got == want


def test_a_batch_stopped_before_its_commit_counts_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame(ORDERS, ORDER_FEED_DDL).write.parquet(f"{tmp_path}/orders")
    commit = streams._commit

    def broken(*args):
        raise OSError("stopped before the commit")

    for run, read in (
        (streams.stream_daily_counts, lambda state: streams.daily_counts(spark, state)),
        (streams.stream_quarantine, lambda state: streams.quarantined(spark, state)),
    ):
        results = []
        for crash in (False, True):
            state = f"{tmp_path}/{run.__name__}-{crash}"
            source = spark.readStream.schema(ORDER_FEED_DDL).parquet(f"{tmp_path}/orders")
            if crash:
                monkeypatch.setattr(streams, "_commit", broken)
                with pytest.raises(StreamingQueryException):
                    run(spark, source, state, f"{state}-ckpt").awaitTermination()
                monkeypatch.setattr(streams, "_commit", commit)
            finish(run(spark, source, state, f"{state}-ckpt"))
            results.append(sorted(map(str, read(state).collect())))
        assert results[0] == results[1] != []


def test_a_failed_day_split_over_batches_is_left_out_as_a_whole(spark, tmp_path):
    # made-up records: the last one of the first day has an amount that staging can't hold
    too_much = (15, D1, 111, "2025-12-06T16:00:00", 1, 10, 1.0, Decimal("10000000000.000"), "USD", "placed")
    first = [row for row in ORDERS if row[1] == D1]
    batches = [first[:5], [row for row in ORDERS if row[1] == D2], [*first[5:], too_much]]
    (tmp_path / "orders").mkdir()
    source = spark.readStream.schema(ORDER_FEED_DDL).parquet(f"{tmp_path}/orders")
    for rows in batches:
        spark.createDataFrame(rows, ORDER_FEED_DDL).write.mode("append").parquet(f"{tmp_path}/orders")
        finish(streams.stream_daily_counts(spark, source, f"{tmp_path}/counts", f"{tmp_path}/counts-ckpt"))
        finish(streams.stream_quarantine(spark, source, f"{tmp_path}/bad", f"{tmp_path}/bad-ckpt"))
    counts = {r.order_date.isoformat(): (r.distinct_orders, r.records) for r in streams.daily_counts(spark, f"{tmp_path}/counts").collect()}
    assert counts == {"2025-12-06": (1, 1), "2025-12-07": (2, 2)}
    everything = spark.createDataFrame([row for rows in batches for row in rows], ORDER_FEED_DDL)
    want = quarantine_invalid_orders(everything).collect()
    assert sorted(map(str, streams.quarantined(spark, f"{tmp_path}/bad").collect())) == sorted(map(str, want)) != []
