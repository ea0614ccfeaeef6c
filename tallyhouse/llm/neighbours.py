"""Approximate nearest neighbours by cosine with a permutation index.

A vector is represented by its nearest pivots in order of nearness.  Vectors that see the
pivots in nearly the same order are near each other.  The index posts each vector, with
its rank, in the inverted file of every one of those pivots.  A query adds up the rank distances to
all vectors that share its pivots (the footrule).  All that are nearer by footrule than unrelated vectors
mostly are, however many, and at least a fixed number are ranked again by exact cosine.

Equal vectors are indexed once, with as many of their ids as an answer can hold.  The
index is kept in blocks, each of which answers for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import saved

PIVOTS = 256
POSTED = 64
BLOCK = 4096
RERANKED = 512  # at least, in each block
RELATED = 448  # of two random orders of the pivots, one pair in eight shares as much
DIGITS = 12  # of a cosine; what differs less is a tie


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) with an id and only finite components, of which not all are zero."""
    values = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return values.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~broken & F.exists("vector", lambda x: x != 0))


def pivots(vectors: DataFrame, count: int = PIVOTS) -> dict[int, np.ndarray]:
    """For each number of dimensions, at most ``count`` unit vectors, chosen by a hash of their id."""
    chosen = Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("id"), "id")
    rows = vectors.withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= count).collect()
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda row: row.place):
        found.setdefault(len(row.vector), []).append(row.vector)
    return {size: _units(np.array(own)) for size, own in found.items()}


def _units(rows: np.ndarray) -> np.ndarray:
    largest = np.abs(rows).max(axis=1, keepdims=True)  # keeps very large or small components within range
    return rows / largest / np.linalg.norm(rows / largest, axis=1, keepdims=True)


def with_order(vectors: DataFrame, own_pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add ``nearest``: the numbers of a vector's nearest pivots, one byte each, nearest first."""

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.empty(len(batch), object)
            column = batch.column(batch.schema.names.index("vector"))
            sizes = np.diff(column.offsets.to_numpy())
            flat, starts = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else sizes
            for size in np.unique(sizes):
                places = np.flatnonzero(sizes == size)
                near = _units(flat[starts[places, None] + np.arange(size)]) @ own_pivots[size].T
                order = np.argsort(-near, axis=1, kind="stable")[:, :POSTED].astype(np.uint8)
                found[places] = [row.tobytes() for row in order]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "nearest"])

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in vectors.schema)
    return vectors.mapInArrow(ordered, f"{fields}, nearest binary")


def _answers(queries: pd.DataFrame, posted: pd.DataFrame, count: int) -> Iterator[tuple[int, int, float]]:
    """(query id, id, cosine) of the nearest rows of one block to each query."""
    units, own = _units(np.array(posted["vector"].tolist())), _units(np.array(queries["vector"].tolist()))
    files = np.zeros((PIVOTS, len(posted)), np.uint8)  # a pivot's inverted file: by vector, its rank counted from the end, 0 if absent
    for place, nearest in enumerate(posted["nearest"]):
        order = np.frombuffer(nearest, np.uint8)
        files[order, place] = np.arange(POSTED, POSTED - len(order), -1)
    members = posted["ids"].tolist()
    smallest = np.array([ids[0] for ids in members])
    for query, vector, nearest in zip(queries["id"], own, queries["nearest"], strict=True):
        order = np.frombuffer(nearest, np.uint8)
        rank = np.arange(POSTED, POSTED - len(order), -1, dtype=np.uint8)[:, None]
        # the footrule is a constant less twice the sum, over shared pivots, of the smaller count
        shared = np.minimum(files[order], rank).sum(axis=0, dtype=np.int32)
        least = min(RELATED, np.partition(shared, -RERANKED)[-RERANKED]) if len(shared) > RERANKED else 0
        near = np.flatnonzero(shared >= least)
        exact = units[near] @ vector
        cosine = np.round(exact, DIGITS)
        if len(near) > count + 1:
            high = cosine >= np.partition(cosine, -count - 1)[-count - 1]
            near, cosine, exact = near[high], cosine[high], exact[high]
        best = np.lexsort((smallest[near], -cosine))[: count + 1]
        for place in best:
            for member in members[near[place]]:
                if member != query:
                    yield query, member, exact[place]


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``count`` nearest found to each query, other than itself.

    Ties go to the smaller id.  Vectors that are null, zero or hold null or non-finite components take no part,
    and vectors meet only those of as many dimensions.  An id that stands for several vectors counts with its nearest.
    """
    rows = usable(vectors, key, vector)
    own = pivots(rows)
    first = Window.partitionBy("vector").orderBy("id")
    distinct = (
        rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    )
    index = saved(with_order(distinct, own), "permutations")
    asked = saved(with_order(usable(queries, key, vector), own), "queries")
    blocks, parts = (max(1, -(-table.count() // BLOCK)) for table in (index, asked))

    def everywhere(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    size = F.size("vector").alias("size")
    posted = index.select("*", size, F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(blocks)).cast("int").alias("block"), everywhere(parts).alias("part"))
    sent = asked.select("*", size, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), everywhere(blocks).alias("block"))
    keys = ["size", "block", "part"]

    def answered(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = _answers(left, right, count) if len(left) and len(right) else ()
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    found = sent.groupBy(*keys).cogroup(posted.groupBy(*keys)).applyInPandas(answered, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "id")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= count).select("query_id", "rank", "id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("score"))
