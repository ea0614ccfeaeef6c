"""Delivering a table to a relational database over JDBC, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "replace", properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Write rows to a database table.

    ``replace`` empties the table but keeps its definition (JDBC ``truncate``),
    ``append`` adds rows.  Each Spark task opens its own connection and writes
    its partition in batches, so parallelism follows the DataFrame's partitions
    (cap it with ``coalesce`` to respect the database's connection limit).
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if mode == "replace":
        writer.option("truncate", "true").mode("overwrite").save()
    else:
        writer.mode("append").save()


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """Read a database table, split into ``partitions`` ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
