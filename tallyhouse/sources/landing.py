"""Landing folder: which feed files exist for which days.

Files follow ``landing/<feed>/<feed>_YYYYMMDD.<csv|json>``.  Listing goes
through Hadoop's FileSystem (names only, no contents), which also sees
zero-byte files that Spark's file sources skip.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import list_files

LANDING_DDL = "feed STRING, ds DATE, path STRING"
# customers and products arrive as CSV, orders as JSON
FEED_FILE = re.compile(r"(?:^|/)(landing/(customers|products|orders)/\2_(\d{8})\.(csv|json))$")
FEED_EXT = {"customers": "csv", "products": "csv", "orders": "json"}


def feed_file_path(feed: str, day: dt.date) -> str:
    """Relative path of a feed's file for a day."""
    return f"landing/{feed}/{feed}_{day.strftime('%Y%m%d')}.{FEED_EXT[feed]}"


def landing_files(spark: SparkSession, base: str, start: dt.date, end: dt.date) -> DataFrame:
    """(feed, ds, path) per landing file dated in [start, end]; path is relative to ``base``."""
    rows = {}
    for full in list_files(spark, f"{base.rstrip('/')}/landing"):
        m = FEED_FILE.search(full)
        if not m or FEED_EXT[m.group(2)] != m.group(4):
            continue
        try:
            day = dt.datetime.strptime(m.group(3), "%Y%m%d").date()
        except ValueError:
            continue
        if start <= day <= end:
            rows[m.group(1)] = (m.group(2), day, m.group(1))
    return spark.createDataFrame(sorted(rows.values(), key=lambda r: r[2]), LANDING_DDL)
