"""Finding the few rows that a list of ids may concern, without moving the rest.

The ids are hashed into a bitmap of fixed size, 4 MB at most, which every task gets.  Rows whose
bit is unset surely have none of the ids; only the others need to meet the list
in a join.  With very many ids most bits are set and most rows are joined, which stays right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_PART = 1 << 15  # bits in one value of bitmap_construct_agg


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """(rows that may have one of the ids, rows that surely have none); rows without a key are among the latter."""
    slot = F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(BITS))
    bitmap = (
        ids.where(F.col(id_column).isNotNull())
        .groupBy(F.floor(slot / _PART).alias("filter_part")).agg(F.bitmap_construct_agg(slot % _PART).alias("filter_bits"))
    )
    own = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BITS))
    bit = own % _PART
    byte = F.conv(F.hex(F.substring("filter_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.get(F.array(*(byte.bitwiseAND(1 << i) != 0 for i in range(8))), (bit % 8).cast("int")), F.lit(False))
    marked = rows.join(F.broadcast(bitmap), F.floor(own / _PART) == F.col("filter_part"), "left")
    may = F.col(key).isNotNull() & is_set
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)
