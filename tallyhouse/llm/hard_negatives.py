"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

Each positive of an anchor sets a window of scores; the best rows of another label within it are its hard
negatives.  Windows of one anchor overlap.  Their upper limits split the scores into disjoint slots, and a
row falls into just one.  Every block of rows keeps only its best few per slot, and so does the merge of all blocks.
A window's answer then comes from its own slot and all lower ones, best first.

Vector components count in whole steps of 1/256, so scores are exact integers and do not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import saved

BLOCK = 16_384  # rows that a task compares at once with as many anchors
TILE = 256  # anchors scored together within a task
EXACT = float(1 << 53)  # whole numbers below are exact as doubles


def usable(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector) of the rows that have all three, with finite components only.

    Of rows with the same id, the one with the smallest label, then vector, stands.
    """
    values = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = values.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~broken)
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _steps(vectors: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.array(vectors.tolist(), np.float64) * scale)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors; Python integers where doubles could round."""
    if anchors.size and rows.size and np.abs(anchors).max() * np.abs(rows).max() * anchors.shape[1] >= EXACT:
        whole = np.vectorize(int, otypes=[object])
        return whole(anchors) @ whole(rows).T
    return anchors @ rows.T


def _best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``count`` times, the rows of ``scores`` with something left and the place of its highest; of equal ones the first."""
    lines = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        places = scores.argmax(axis=1)
        left = scores[lines, places] != -np.inf
        yield lines[left], places[left]
        scores[lines[left], places[left]] = -np.inf


def _compared(anchors: DataFrame, rows: DataFrame, scale: int, found: Callable, schema: str) -> DataFrame:
    """Apply ``found(anchors, rows, scores)`` to every block of anchors with every block of rows of as many dimensions."""
    blocks, parts = (max(1, -(-table.count() // BLOCK)) for table in (rows, anchors))

    def everywhere(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    size = F.size("vector").alias("size")
    held = rows.select("*", size, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), everywhere(parts).alias("part"))
    sent = anchors.select("*", size, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), everywhere(blocks).alias("block"))
    keys = ["size", "block", "part"]
    names = [field.split()[0] for field in schema.split(", ")]

    def answered(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        answers = []
        if len(left) and len(right):
            right = right.sort_values("id")
            vectors = _steps(right["vector"], scale)
            for start in range(0, len(left), TILE):
                tile = left.iloc[start : start + TILE]
                answers += found(tile, right, _scores(_steps(tile["vector"], scale), vectors))
        columns = zip(*answers, strict=True) if answers else [()] * len(names)
        return pd.DataFrame({name: np.array(values, np.int64) for name, values in zip(names, columns, strict=True)})

    return sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(answered, schema)


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_alike(anchors: DataFrame, rows: DataFrame, scale: int, count: int) -> DataFrame:
    """(anchor, id, score, rank): the ``count`` other rows of an anchor's label with the highest scores."""

    def found(tile: pd.DataFrame, right: pd.DataFrame, scores: np.ndarray) -> list[tuple]:
        ids, own = right["id"].to_numpy(), tile["id"].to_numpy()
        scores[(tile["label"].to_numpy()[:, None] != right["label"].to_numpy()) | (own[:, None] == ids)] = -np.inf
        kept = scores.copy()
        return [row for lines, places in _best(scores, count) for row in zip(own[lines], ids[places], kept[lines, places], strict=True)]

    return _first(_compared(anchors, rows, scale, found, "anchor long, id long, score long"), ["anchor"], count)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, count: int = 3, lowest: int = 50, highest: int = 95,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best negatives first.

    ``anchors`` are rows too.  An anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each, up to ``count`` rows of other labels are found whose score is ``lowest`` to ``highest`` percent of
    the positive's; ties go to the smaller id.  A positive with a negative score has no such rows.

    Rows without an id, label or whole vector take no part.  Vectors meet only those of as many dimensions.  Scores
    beyond 64 bits raise an error.
    """
    table = saved(usable(rows, key, vector, label), "vectors")
    asked = saved(usable(anchors, key, vector, label), "anchors")
    alike = saved(nearest_alike(asked, table, scale, positives), "positives")

    score = F.col("score").cast("decimal(20,0)")  # neither rounds nor overflows
    least, most = F.ceil(score * lowest / F.lit(100)), F.floor(score * highest / F.lit(100))
    limits = alike.select("anchor", "id", "score", least.cast("long").alias("least"), most.cast("long").alias("most")).where("least <= most")
    windows = limits.groupBy("anchor").agg(F.sort_array(F.collect_set("most"), asc=False).alias("uppers"), F.min("least").alias("lowest"))
    asked = saved(asked.join(windows, asked["id"] == windows["anchor"]).drop("anchor"), "windows")

    def found(tile: pd.DataFrame, right: pd.DataFrame, scores: np.ndarray) -> list[tuple]:
        ids, own = right["id"].to_numpy(), tile["id"].to_numpy()
        bottom = tile["lowest"].to_numpy()[:, None]
        scores[(tile["label"].to_numpy()[:, None] == right["label"].to_numpy()) | (scores < bottom)] = -np.inf
        uppers = [list(limits) for limits in tile["uppers"]]
        answers = []
        for slot in range(max(map(len, uppers))):
            top = np.array([own_limits[slot] if slot < len(own_limits) else -np.inf for own_limits in uppers], scores.dtype)[:, None]
            under = np.array([own_limits[slot + 1] if slot + 1 < len(own_limits) else -np.inf for own_limits in uppers], scores.dtype)[:, None]
            inside = np.where((scores <= top) & (scores > under), scores, -np.inf)
            kept = inside.copy()
            for lines, places in _best(inside, count):
                answers += [(anchor, slot, row, value) for anchor, row, value in zip(own[lines], ids[places], kept[lines, places], strict=True)]
        return answers

    slots = _first(_compared(asked, table, scale, found, "anchor long, slot long, id long, score long"), ["anchor", "slot"], count)
    merged = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))).alias("negatives"))
    inside = F.filter("negatives", lambda row: (-row["minus"] <= F.col("most")) & (-row["minus"] >= F.col("least")))
    return (
        limits.join(merged, "anchor").select("anchor", "id", "score", F.posexplode(F.slice(inside, 1, count)).alias("place", "negative"))
        .select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
                F.col("negative.id").alias("negative_id"), F.col("score").alias("positive_score"), (-F.col("negative.minus")).alias("negative_score"))
    )
