"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import saved


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows of (id, component) for every id with a link; the component is its smallest id.

    Each round hangs the larger neighbours of every node, then the smaller ones, on
    the smallest id in sight, so even long chains end after about log(n) rounds as stars.
    Smallest ids are found by aggregation, so a node with very many links never
    gathers them in one place.
    """
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = saved(links.where(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(rest.union(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.union(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
