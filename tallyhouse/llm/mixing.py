"""Mixing sources to target weights by entropy balancing.

Each document gets a rate between 0 and 2, the number of times the mix takes it
on average.  Among all rates that give every source its target of tokens, those
closest in entropy to taking each document once are tilted exponentially in the
document's size: ``2 / (1 + exp(-tilt * size))`` with one tilt per source.  The
tilts solve a convex dual problem, by Newton steps over aggregated sizes.
Rates are then rounded into whole copies so that each source stays within one
document of its target.  Everything here is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import saved

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SLOTS = 32
MOST_STEPS = 100
KEYS = ["mix_source", "mix_size", "mix_slot"]


def word_count(text: Column) -> Column:
    """Number of words between white space (ASCII); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to rows of (mix_source, source_size), one per source.

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` of all sizes by them.  No target exceeds twice the source's size; what is
    over goes to the others by weight.  Sorted by size per weight, the sources at that limit come
    first, so sums over the order find the level of the rest.  There is one row per source here.
    """
    turn = F.row_number().over(Window.orderBy(F.desc("mix_source.named"), "mix_source.name")) - 1
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "mix_source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = (F.col("all") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))) / F.sum(
        F.when(~F.col("full"), F.col("weight"))
    ).over(everything)
    return (
        sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights)))).cast("double"))
        .withColumn("limit", F.col("source_size") * float(MOST_COPIES))
        .withColumn("all", F.sum("source_size").over(everything) * share)
        .withColumn("full", F.col("limit") / F.col("weight") <= left / F.sum("weight").over(after))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")))
        .select("mix_source", "source_size", "target")
    )


def _rate(tilt: Column, size: Column) -> Column:
    return F.lit(float(MOST_COPIES)) / (1 + F.exp(-tilt * size))


def tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``tilt``; null where the target takes every document twice.

    ``sizes`` has the number ``n`` of documents of each source and size.  From tilt 0 the
    total taken is concave above and convex below, so Newton steps approach the
    solution from one side and need no safeguard.  Sums are decimal and so do not depend on
    the order of rows, which makes reruns agree.
    """
    exact = "decimal(38,9)"
    size, rate = F.col("mix_size"), _rate(F.col("tilt"), F.col("scaled"))
    full = F.col("target") >= F.col("source_size") * MOST_COPIES
    mean = sizes.groupBy("mix_source").agg((F.sum(size * F.col("n")) / F.sum("n")).alias("mean"))
    state = saved(targets.join(mean, "mix_source").withColumns({"tilt": F.when(~full, 0.0), "moved": F.lit(1.0)}), "mix-tilts")
    for _ in range(MOST_STEPS):
        taken = (
            sizes.join(state.where(F.abs("moved") > 1e-10).select("mix_source", "mean", "tilt"), "mix_source")
            .withColumn("scaled", size / F.col("mean"))
            .groupBy("mix_source")
            .agg(
                F.sum((size * F.col("n") * rate).cast(exact)).alias("taken"),
                F.sum((size * F.col("n") * F.col("scaled") * rate * (1 - rate / MOST_COPIES)).cast(exact)).alias("slope"),
            )
        )
        step = F.coalesce((F.col("target") - F.col("taken").cast("double")) / F.col("slope").cast("double"), F.lit(0.0))
        state = saved(
            state.drop("moved").join(taken.where("slope > 0"), "mix_source", "left")
            .withColumn("moved", step / (1 + F.abs("tilt")))
            .withColumn("tilt", F.col("tilt") + step)
            .drop("taken", "slope"),
            "mix-tilts",
        )
        if state.where(F.abs("moved") > 1e-10).isEmpty():
            break
    return state


def mix(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``copies`` (0 to 2), ``source_size`` and ``target`` to every row.

    Copies within one source and size differ by at most one, and go to rows by a hash of their key.
    Null sizes count as 0; a null source is a source; an empty table stays empty.
    Columns that already bear the new names are replaced.
    """
    named = F.struct(F.col(source).isNotNull().alias("named"), F.coalesce(F.col(source), F.lit("")).alias("name"))
    rows = docs.drop("copies", "source_size", "target").withColumns(
        {"mix_source": named, "mix_size": F.coalesce(F.col(size), F.lit(0)).cast("long"), "mix_slot": F.pmod(F.xxhash64(key), F.lit(SLOTS))}
    )
    slots = saved(rows.groupBy(*KEYS).agg(F.count("*").alias("n")), "mix-sizes")
    sizes = slots.groupBy("mix_source", "mix_size").agg(F.sum("n").alias("n"))
    totals = sizes.groupBy("mix_source").agg(F.sum(F.col("mix_size") * F.col("n")).alias("source_size"))
    solved = tilts(sizes, source_targets(totals))

    # Rounding the running number of copies, in order of size, keeps the words taken within one document of the target.
    rate = F.coalesce(_rate(F.col("tilt"), F.col("mix_size") / F.col("mean")), F.lit(float(MOST_COPIES)))
    running = F.sum(F.col("n") * F.col("rate")).over(Window.partitionBy("mix_source").orderBy("mix_size", "mix_slot"))
    given = F.floor(F.col("running") + 0.5)
    before = F.lag(given, 1, 0).over(Window.partitionBy("mix_source").orderBy("mix_size", "mix_slot"))
    shares = (
        slots.join(solved, "mix_source").withColumn("rate", rate).withColumn("running", running)
        .withColumn("given", F.least(given - before, F.col("n") * MOST_COPIES))
        .select(*KEYS, F.col("n").alias("mix_n"), F.col("given").alias("mix_given"), "source_size", "target")
    )
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.xxhash64(key, F.lit("copies")), key))
    extra = F.when(F.col("mix_place") <= F.col("mix_given") % F.col("mix_n"), 1).otherwise(0)
    return (
        rows.withColumn("mix_place", place).join(shares, KEYS)
        .withColumn("copies", (F.floor(F.col("mix_given") / F.col("mix_n")) + extra).cast("int"))
        .drop(*KEYS, "mix_place", "mix_n", "mix_given")
    )
