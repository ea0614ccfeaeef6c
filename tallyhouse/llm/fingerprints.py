"""Bottom-k fingerprints of documents.

A fingerprint is the sorted array of the k smallest hashes of a text's distinct
word shingles.  Fingerprints of parts merge into that of the whole, and two
fingerprints estimate resemblance, containment and the number of distinct
shingles without the texts.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.ranges import key_ranges

K = 128
SHINGLE_WORDS = 5
DOCUMENTS_PER_RANGE = 4096


def fingerprint(text: Column, k: int = K, words: int = SHINGLE_WORDS) -> Column:
    """The k smallest shingle hashes of ``text``, ascending.

    Words end at white space (ASCII).  A shorter text is one shingle of all its
    words; a text without words, or null, has an empty fingerprint.
    """
    hashed = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))

    def shingles(own: Column) -> Column:
        rolled = F.transform(F.sequence(F.lit(0), F.size(own) - words), lambda i: F.xxhash64(*(own[i + j] for j in range(words))))
        return F.when(F.size(own) >= words, rolled).when(F.size(own) > 0, F.array(F.xxhash64(own))).otherwise(F.array().cast("array<bigint>"))

    # inside transform() the word hashes are a variable, so they are computed once a text and not once a shingle
    return F.slice(F.sort_array(F.array_distinct(F.transform(F.array(hashed), shingles)[0])), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_groups(rows: DataFrame, column: str, *groups: str, k: int = K) -> DataFrame:
    """One merged fingerprint per group; a group of any size keeps k hashes per task before it meets."""
    smallest = Window.partitionBy(*groups).orderBy("hash")
    hashes = rows.select(*groups, F.explode(column).alias("hash")).distinct()
    kept = hashes.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k)
    return kept.groupBy(*groups).agg(F.sort_array(F.collect_list("hash")).alias(column))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty fingerprints."""
    together = merged(a, b, k)
    common = F.size(F.array_intersect(together, F.array_intersect(a, b)))
    return F.when(F.size(together) == 0, 1.0).otherwise(common / F.size(together))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b holds too; 1 for an empty a."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def as_string(a: Column) -> Column:
    """The hashes as base64 of their eight-byte values."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def with_next(docs: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add ``next_<column>``, taken from the row with the next smaller key; after the last comes the first.

    Ranges of the key are ordered separately.  Each range's largest row is also dealt
    to the range above it, where it follows the smallest row, so no range waits for
    another and rows move once.  Rows without a key come last; a single row follows itself.
    """
    ranges = key_ranges(docs, key, F.lit(1), DOCUMENTS_PER_RANGE)
    here = F.struct(ranges.number.alias("range"), F.lit(0).alias("visiting"))
    above = F.struct(((ranges.number + 1) % ranges.count).alias("range"), F.lit(1).alias("visiting"))
    dealt = docs.withColumn("dealt", F.explode(F.when(ranges.is_end, F.array(here, above)).otherwise(F.array(here))))
    order = Window.partitionBy("dealt.range").orderBy("dealt.visiting", F.desc_nulls_last(key), *columns)
    following = {f"next_{name}": F.lead(name).over(order) for name in columns}
    return dealt.withColumns(following).where("dealt.visiting = 0").drop("dealt")
