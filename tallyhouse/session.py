"""Session settings and the shared scratch location.

The library relies on a UTC session (zone-less timestamps must not shift),
ANSI casts, and adaptive execution.  Scratch data is written below the
checkpoint folder the cluster names in ``spark.checkpoint.dir``; only when that
is unset (local runs, tests) does the library create one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job of the library expects."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.ansi.enabled", "true")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private one only for a local session that names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tallyhouse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder below the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/tallyhouse/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a table in the shared scratch folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = work_root(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
