"""Splitting a table into ranges of a whole-number key that hold about equal weight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 14


@dataclass(frozen=True)
class KeyRanges:
    """``number`` is the range a row belongs to (from 0); ``is_end`` tells whether its key is the range's largest."""

    number: Column
    is_end: Column
    count: int


def key_ranges(rows: DataFrame, key: str, weight: Column, target: int) -> KeyRanges:
    """Cut the span of ``key`` into at most ``BINS`` bins and join neighbours up to ``target`` weight.

    The same rows give the same ranges, however they are partitioned.  At most one
    row per bin reaches the driver.  Keys that crowd into few bins only make ranges
    uneven.  Rows without a key belong to range 0.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return KeyRanges(F.lit(0), F.lit(True), 1)
    width = -(-(high - low + 1) // BINS)
    place = F.expr(f"cast((cast(`{key}` as decimal(20,0)) - ({low})) div {width} as int)")
    bins = rows.where(F.col(key).isNotNull()).groupBy(place.alias("bin")).agg(F.max(key), F.sum(weight)).collect()
    numbers, ends, filled = [0] * ((high - low) // width + 1), [], 0
    for number, end, held in sorted(bins):
        if not ends or filled + held > target:
            ends.append(end)
            filled = 0
        numbers[number], ends[-1], filled = len(ends) - 1, end, filled + held
    # one string literal, which Spark folds into one array: far cheaper to plan than thousands of literals
    def array(values: list[int], kind: str) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")

    number = F.coalesce(F.get(array(numbers, "int"), place), F.lit(0))
    return KeyRanges(number, F.col(key) == F.get(array(ends, "bigint"), number), len(ends))
