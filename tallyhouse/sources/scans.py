"""Reading the landing files: headed CSV for the dimensions, JSON for orders.

Cells are read as text exactly as written (white space kept, empty cell null)
and matched to columns by header name.  The day comes from the file name and
each row gets its 1-based position in its file.

Positions without a per-file window: rows are tagged with
``monotonically_increasing_id`` at the scan, where ids are consecutive inside a
task and a file's splits are read in offset order.  One small aggregate per
(file, task) gives each split's first id and row count; a running sum over
that small table gives each split's offset in its file.  It is sent to all tasks,
which turn ids into positions where they read the rows: no row is shuffled for
its number.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.sources.files import _fs_and_path

ORDER_KEYS = ("order_id", "order_timestamp", "customer_id", "product_id", "quantity", "total_amount", "currency", "status")
ORDER_SCAN_DDL = ("order_id STRING, order_timestamp STRING, customer_id STRING, product_id STRING, "
                  "quantity STRING, total_amount STRING, currency STRING, status STRING")
PARSED_DDL = ORDER_SCAN_DDL + ", _corrupt_record STRING"

HOSTLESS = r"^(\w+):///"  # file:///a and file:/a name the same file

# The first key of a JSON text that is no order key, in quotes.  Everything before it is passed over without backtracking.
_TEXT = r'"(?:[^"\\]++|\\.)*+"'
UNKNOWN_KEY = rf'^(?:[^"]++|"(?:{"|".join(ORDER_KEYS)})"\s*+:|{_TEXT}(?!\s*+:))*+({_TEXT})\s*+:'
# The end of a line that holds one whole object: its brace, and the comma after it if there is one.
OBJECT_END = rf'^\{{(?:[^"{{}}]++|{_TEXT})*+(\}}\s*+,?+)\s*+$'
# The same for an object that has order keys only; UNKNOWN_KEY finds nothing in such a line.
KNOWN_OBJECT = rf'^\{{(?:[^"{{}}]++|"(?:{"|".join(ORDER_KEYS)})"\s*+:|{_TEXT}(?!\s*+:))*+(\}}\s*+,?+)\s*+$'
BRACKET = r"^[\s\ufeff]*+[\[\]]\s*+$"
# The next number after a colon, and all that lies between it and the number before.
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?=[\s,}])"
NEXT_NUMBER = rf"\G((?:[^\":]++|{_TEXT}|:(?!\s*+{_NUMBER}))*+:\s*+)({_NUMBER})"


class LandingFileError(ValueError):
    """A landing file cannot be read as its feed's format."""


def _day_from_name(path_col) -> F.Column:
    return F.to_date(F.regexp_extract(path_col, r"_(\d{8})\.[a-z]+$", 1), "yyyyMMdd")


def _numbered(df: DataFrame, **first: F.Column) -> DataFrame:
    """Rows with ``_index``, their 0-based place within their ``_file``, and the given values of the file's first row."""
    tagged = df.withColumn("_id", F.monotonically_increasing_id()).withColumn("_task", F.spark_partition_id())
    splits = tagged.groupBy("_file", "_task").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"), *[F.min_by(value, "_id").alias(name) for name, value in first.items()])
    earlier = Window.partitionBy("_file").orderBy("_first")
    offsets = splits.select(
        "_file", "_task", "_first", F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        *[F.first(name).over(earlier).alias(name) for name in first])
    return (
        tagged.join(F.broadcast(offsets), ["_file", "_task"])
        .withColumn("_index", F.col("_before") + F.col("_id") - F.col("_first"))
        .drop("_id", "_task", "_first", "_before")
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Add the 1-based ``position`` of each row within its ``_file`` (see module notes)."""
    return _numbered(df).withColumn("position", (F.col("_index") + 1).cast("int")).drop("_index")


def _file_names(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Each path by the name under which Spark's readers report its file; no file is opened."""
    names = {}
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        names[re.sub(HOSTLESS, r"\1:/", fs.makeQualified(hpath).toUri().toString())] = path
    return names


def _file_name() -> F.Column:
    return F.regexp_replace("_metadata.file_path", HOSTLESS, "$1:/")


def _cells(raw: F.Column) -> F.Column:
    """How many cells a CSV record holds: its separators outside quotes, plus one."""
    return F.length(F.regexp_replace(F.regexp_replace(raw, '"([^"]|"")*"', ""), "[^,]", "")) + 1


def scan_csv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], multiline: bool = True,
             strict: bool = True) -> DataFrame:
    """Headed CSV files into (ds, line, *columns) text columns, matched by header name.

    The tasks that read a file also find its header, so files may order their columns differently;
    a column a header lacks is null.  A file without a header, an unknown
    column or a row with more cells than its header raises LandingFileError.
    Without ``strict`` such a file gives records marked as ``broken`` instead,
    which fail their own day and no other.
    """
    width = len(columns)
    cells = F.array(*[f"c{i}" for i in range(width)])
    n_cells = F.coalesce(_cells(F.col("_raw")), F.lit(width))  # the raw text is kept where the number differs
    schema = ", ".join(f"`c{i}` STRING" for i in range(width)) + ", `_raw` STRING"
    # one more row at the end of each file, so that a file without any row is seen too
    rows = spark.createDataFrame([(name,) for name in _file_names(spark, paths)], "_file STRING").select(
        *[F.lit(None).cast("string").alias(c) for c in (*(f"c{i}" for i in range(width)), "_raw")], "_file", F.lit(True).alias("_end"))
    if paths:
        rows = (
            spark.read.schema(schema)
            .options(header="false", multiLine=str(multiline).lower(), escape='"', quote='"', mode="PERMISSIVE",
                     columnNameOfCorruptRecord="_raw", columnPruning="false")
            .csv(list(paths))
            .select("*", _file_name().alias("_file"), F.lit(False).alias("_end"))
            .unionByName(rows)
        )
    names = F.transform(F.slice(cells, 1, F.least(n_cells, F.lit(width))), lambda name: F.trim(F.ltrim(name, F.lit("\ufeff"))))
    rows = _numbered(rows, _names=names, _width=n_cells)
    known = F.forall("_names", lambda name: F.coalesce(name.isin(list(columns)), F.lit(False)))
    unusable = (F.col("_width") > width) | ~known
    found = (
        # a file with an unusable header, or none, leaves one broken record in place of its rows
        rows.where(F.when(unusable, F.col("_index") == 0).otherwise((F.col("_index") > 0) & ~F.col("_end")))
        .select(
            _day_from_name(F.col("_file")).alias("ds"), F.col("_index").cast("int").alias("line"),
            *[F.when(~unusable, F.get(cells, F.array_position("_names", F.lit(c)).cast("int") - 1)).alias(c) for c in columns],
            (unusable | (n_cells > F.col("_width"))).alias("broken"), "_file")
    )
    if not strict:
        return found.drop("_file")
    bad = found.where("broken").first()
    if bad:
        raise LandingFileError(f"{'no header of known columns' if bad.line == 0 else 'row longer than its header'} in {bad['_file']}")
    return found.drop("broken", "_file")


def as_orders(df: DataFrame) -> DataFrame:
    """Typed order records of parsed files; ``broken`` marks a cut record or a value that is no number."""
    kinds = {"order_id": "bigint", "customer_id": "bigint", "product_id": "bigint", "quantity": "double", "total_amount": "decimal(38,12)"}
    broken = F.col("_corrupt_record").isNotNull()
    for name, kind in kinds.items():
        broken = broken | (F.col(name).isNotNull() & F.col(name).try_cast(kind).isNull())
    return df.select(
        _day_from_name(F.col("_file")).alias("ds"), "position",
        *[F.col(name).try_cast(kinds[name]).alias(name) if name in kinds else F.col(name) for name in ORDER_KEYS],
        broken.alias("broken"),
    )


def _typed_orders(df: DataFrame) -> DataFrame:
    return df.select(
        _day_from_name(F.col("_file")).alias("ds"), "position",
        F.col("order_id").cast("bigint").alias("order_id"), "order_timestamp",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        "quantity", "total_amount", "currency", "status",
    )


@dataclass(frozen=True)
class OrderFile:
    """What the tasks that read an order file's text found out about it."""

    path: str
    is_array: bool
    unknown_key: str | None  # the reader's schema would silently drop it
    by_line: bool  # an array with each bracket and each object on a line of its own
    closed: bool  # the text ends with a closing bracket, as every whole array does

    @property
    def cut(self) -> bool:
        """Whether it is an array that lacks its end, or has more text after it."""
        return self.is_array and not self.closed


OPENS, INNER, LAST, CLOSES, OTHER = range(5)  # what a line of an order file holds: '[', an object and a comma, an object, ']'


def _line_kind(text: F.Column, end: F.Column) -> F.Column:
    return (F.when(end.endswith(","), INNER).when(end != "", LAST).when(text.rlike(r"^\[\s*+$"), OPENS)
            .when(text.rlike(r"^\]\s*+$"), CLOSES).otherwise(OTHER))


def _array_by_line() -> F.Column:
    """Whether a file's lines are '[', objects with a comma after all but the last, and ']'."""
    def lines(kind: int) -> F.Column:
        return F.count_if(F.col("kind") == kind)

    def place(kind: int) -> F.Column:
        return F.max(F.when(F.col("kind") == kind, F.col("_id")))

    return (
        (lines(OTHER) == 0) & (lines(OPENS) == 1) & (lines(CLOSES) == 1) & (lines(LAST) <= 1)
        & (place(OPENS) == F.min("_id")) & (place(CLOSES) == F.max("_id"))
        & F.coalesce(place(INNER) < place(LAST), lines(INNER) == 0)
    )


def order_files(spark: SparkSession, paths: Sequence[str]) -> list[OrderFile]:
    """The layout and first unknown key of each file that has any text; one row per file reaches the driver."""
    if not paths:
        return []
    names = _file_names(spark, paths)
    # each step uses a value of the one before more than once, and so works it out only once for each line
    lines = spark.read.text(list(paths)).select(
        _file_name().alias("_file"), F.regexp_replace("value", r"^[\s\ufeff]+", "").alias("text"), F.monotonically_increasing_id().alias("_id"))
    # nearly all lines are whole objects with known keys: one search tells, and the others are left out
    lines = lines.where("text <> ''").select("_file", "_id", "text", F.regexp_extract("text", KNOWN_OBJECT, 1).alias("known"))
    odd, end = F.col("known") == "", F.col("end")
    lines = lines.select("*", F.when(odd, F.regexp_extract("text", OBJECT_END, 1)).otherwise(F.col("known")).alias("end"))
    found = (
        lines.select("_file", "_id", F.col("text").startswith("[").alias("opens"), F.when(odd, F.nullif(F.regexp_extract("text", UNKNOWN_KEY, 1), F.lit(""))).alias("key"),
                     _line_kind(F.col("text"), end).alias("kind"), ((end == "") & F.col("text").rlike(r"\]\s*+$")).alias("closes"))
        .groupBy("_file").agg(F.min_by("opens", "_id").alias("is_array"), F.min("key").alias("key"), _array_by_line().alias("by_line"),
                              F.max_by("closes", "_id").alias("closed"))
    )
    return [OrderFile(names[r["_file"]], r.is_array, r.key, r.by_line, r.closed) for r in found.collect()]


def _objects_by_line(spark: SparkSession, paths: Sequence[str], in_array: bool, strict: bool) -> DataFrame:
    """Files with one object per line, which any number of tasks can share; arrays have their brackets on the first and last line."""
    rows = (spark.read.schema(PARSED_DDL).options(mode="FAILFAST" if strict and not in_array else "PERMISSIVE")
            .json(list(paths)).withColumn("_file", F.col("_metadata.file_path")))
    if not in_array:
        return with_positions(rows)
    bad = F.col("_corrupt_record")
    damaged = F.raise_error(F.concat(F.lit("malformed order in "), "_file")).cast("boolean") if strict else F.lit(True)
    return (_numbered(rows).where(F.when(bad.isNull(), True).when(bad.rlike(BRACKET), False).otherwise(damaged))
            .withColumn("position", F.col("_index").cast("int")).drop("_index"))


def _whole_arrays(spark: SparkSession, paths: Sequence[str], strict: bool) -> DataFrame:
    """Arrays in any other form, each parsed by one task.

    Numbers are put in quotes first: the parser then keeps them as written, without going back to the file for each.
    """
    text = F.regexp_replace(F.ltrim("value", F.lit("\ufeff")), NEXT_NUMBER, '$1"$2"')
    # as a field's value: the parser ignores text after an array that stands alone
    orders = F.from_json(F.concat(F.lit('{"orders":'), text, F.lit("}")), f"orders array<struct<{ORDER_SCAN_DDL.replace(' STRING', ': STRING')}>>",
                         {"mode": "FAILFAST" if strict else "PERMISSIVE"})["orders"]
    parsed = spark.read.text(list(paths), wholetext=True).select(F.col("_metadata.file_path").alias("_file"), orders.alias("orders"))
    # an array that can't be parsed leaves one damaged record
    found = parsed.select("_file", F.posexplode(F.coalesce("orders", F.array(F.lit(None)))).alias("_index", "order"))
    return found.select("order.*", F.when(F.col("order").isNull(), "").alias("_corrupt_record"), "_file", (F.col("_index") + 1).alias("position"))


def _scan_json(spark: SparkSession, files: Sequence[OrderFile], arrays: bool, strict: bool) -> DataFrame:
    odd = [f for f in files if f.unknown_key]
    if strict and odd:
        raise LandingFileError(f"unknown order key {odd[0].unknown_key} in {odd[0].path}")
    cut = [f for f in files if f.cut and not f.unknown_key]  # known to be damaged, however large: no task need parse it whole
    if strict and cut:
        raise LandingFileError(f"malformed order array in {cut[0].path}: its last line does not end it")
    readable = [f for f in files if not f.unknown_key and not f.cut]
    whole = [f.path for f in readable if arrays and not f.by_line]
    by_line = [f.path for f in readable if not arrays or f.by_line]
    df = spark.createDataFrame([], f"{PARSED_DDL}, _file STRING, position INT")
    if by_line:
        df = df.unionByName(_objects_by_line(spark, by_line, arrays, strict))
    if whole:
        df = df.unionByName(_whole_arrays(spark, whole, strict))
    return _typed_orders(df) if strict else as_orders(df).unionByName(_unreadable_orders(spark, [f.path for f in odd + cut]))


def _unreadable_orders(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    rows = spark.createDataFrame([(p,) for p in paths], "_file STRING")
    blank = {key: F.lit(None).cast("string") for key in ORDER_KEYS}
    return as_orders(rows.withColumns({**blank, "_corrupt_record": F.lit(""), "position": F.lit(0)}))


def scan_orders_json_lines(spark: SparkSession, paths: Sequence[str], strict: bool = True) -> DataFrame:
    """One JSON object per line (blank lines skipped); splittable, so files may exceed a task's memory."""
    return _scan_json(spark, order_files(spark, paths), arrays=False, strict=strict)


def scan_orders_json_array(spark: SparkSession, paths: Sequence[str], strict: bool = True) -> DataFrame:
    """Files holding one JSON array of order objects; splittable if each object has a line of its own, else one task reads a file."""
    return _scan_json(spark, order_files(spark, paths), arrays=True, strict=strict)


def scan_orders_auto(spark: SparkSession, paths: Sequence[str], strict: bool = True) -> DataFrame:
    """Order files in either layout, decided per file by its first non-blank character.

    Without ``strict``, numbers are typed and a damaged file gives records marked as
    ``broken``, which fail their own day and no other.
    """
    files = order_files(spark, paths)
    out = _scan_json(spark, [f for f in files if f.is_array], True, strict).unionByName(
        _scan_json(spark, [f for f in files if not f.is_array], False, strict))
    with_text = {f.path for f in files}
    return out if strict else out.unionByName(_unreadable_orders(spark, [p for p in paths if p not in with_text]))
