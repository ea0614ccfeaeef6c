"""The inputs of a load: the three delivered feeds and the landing file listing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import read_table


@dataclass(frozen=True)
class Feeds:
    """Delivered records of each feed, one row per record, plus the file listing."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    files: DataFrame

    def between(self, start, end) -> "Feeds":
        """Restrict every feed to file days in [start, end] (pushed into the scan)."""
        def cut(df: DataFrame) -> DataFrame:
            return df.where(df.feed_date.between(start, end))

        return Feeds(cut(self.orders), cut(self.customers), cut(self.products), cut(self.files))


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """The feed tables of a data folder: order_feed, customer_feed, product_feed, feed_files."""
    return Feeds(
        orders=read_table(spark, data_dir, "order_feed"),
        customers=read_table(spark, data_dir, "customer_feed"),
        products=read_table(spark, data_dir, "product_feed"),
        files=read_table(spark, data_dir, "feed_files"),
    )
