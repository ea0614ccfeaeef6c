"""Small-file helpers on the cluster file system (Hadoop FileSystem API).

Used for the few outputs that need a chosen file name, such as one anomaly
report per day.  Going through Hadoop's FileSystem keeps them working on any
shared store the cluster is configured for, not only on a local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace one UTF-8 text file."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[str]:
    """Paths of all files below a folder (names only; contents are not read)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, recursive)
    out = []
    while it.hasNext():
        out.append(str(it.next().getPath().toString()))
    return out


def remove_own(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this run created itself (scratch copies); never call it on input paths."""
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        if fs.exists(hpath):
            fs.delete(hpath, True)
