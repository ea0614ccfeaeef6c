import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.functions import clean_text, currency_flag, fit_varchar, parse_wallclock


def test_wallclock_keeps_written_time(spark):
    rows = [("2025-12-06T23:30:00-05:00",), ("2025-12-06",), ("2025-12-06 11:00:00",), ("2025-12-06T10:00:00Z",),
            ("2025-12-06T10:00:00.123",), ("2025-13-06",), ("junk",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_wallclock(F.col("s"))).collect()]
    assert got == [dt.datetime(2025, 12, 6, 23, 30), dt.datetime(2025, 12, 6), dt.datetime(2025, 12, 6, 11),
                   dt.datetime(2025, 12, 6, 10), dt.datetime(2025, 12, 6, 10, 0, 0, 123000), None, None, None]


def test_markers_before_trim_and_unicode_whitespace(spark):
    rows = [(" NA ",), ("NA",), ("",), ("  ",), ("　Kitchen\xa0\t",), ("n/a",), ("#N/A N/A",), ("Lind, Jr",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(clean_text(F.col("s"))).collect()]
    assert got == ["NA", None, None, "", "Kitchen", None, None, "Lind, Jr"]


def test_currency_flag_is_exact(spark):
    rows = [("USD",), ("usd",), (" USD",), ("",), (None,), ("EUR",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(currency_flag(F.col("c"))).collect()]
    assert got == [0, 1, 1, 1, 0, 1]


def test_varchar_limit_cuts_only_spaces(spark):
    value, too_long = fit_varchar(F.col("c"), 10)
    rows = spark.createDataFrame([("USD" + " " * 8,), ("ABCDEFGHIJK",), ("USD",)], "c string").select(value, too_long).collect()
    assert [(r[0], r[1]) for r in rows] == [("USD       ", False), ("ABCDEFGHIJ", True), ("USD", False)]


def test_rounding_half_away_from_zero(spark):
    from tallyhouse.operators.staging import stage_orders
    from tests.feeds_fixture import ORDER_FEED_DDL, _o, D1

    rows = [_o(1, D1, 1, "2025-12-06", 1, 1, 2.5, "-0.005", "USD", "x"), _o(2, D1, 2, "2025-12-06", 1, 1, 0.4, "19.995", "USD", "x")]
    out = stage_orders(spark.createDataFrame(rows, ORDER_FEED_DDL)).orderBy("record_id").collect()
    assert [(r.quantity, str(r.total_amount)) for r in out] == [(3, "-0.01"), (0, "20.00")]
