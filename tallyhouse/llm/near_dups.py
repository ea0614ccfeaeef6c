"""Near-duplicate documents: MinHash bands propose, Bayesian bounds prune, full sets decide.

A document is the set of its word shingles.  Documents with equal sets form one class, of which only the
smallest id goes on.  Classes that share a band of their MinHash signatures,
directly or through others, form a cluster of candidates.  Within a cluster,
signatures are compared in batches; after each batch a pair is dropped once the posterior
probability that its similarity reaches the limit is below the chosen miss probability.
Survivors are confirmed on their full shingle sets, unless
they are already connected.  A cluster of any size is worked on in blocks, and only confirmed links leave a
task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.id_filter import split_by_ids
from tallyhouse.llm.text_arrays import map_texts, mixed, shingle_sets
from tallyhouse.session import saved

HASHES = 128
BAND_ROWS = 4  # 32 bands of 4: a pair at similarity 0.8 shares none with probability 5e-8
BATCH = 32
MISS = 1e-6
BLOCK = 2048
HUBS = 32

_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_ADDED = mixed(np.arange(1001, HASHES + 1001, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a non-empty set of 64-bit hashes."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        hashed = shingles[start : start + 512, None] * _FACTORS + _ADDED
        np.minimum(least, hashed.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def fewest_matches(similarity: float, miss: float = MISS) -> dict[int, int]:
    """For each number of hashes compared, the matches below which the similarity is too unlikely to reach the limit.

    With a uniform prior, m matches of n leave a Beta(m + 1, n - m + 1) posterior, whose
    upper tail equals a binomial sum.
    """
    found = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        found[n] = m
    return found


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature, bands) of every document with an id; no set_id without words."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures, bands = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), signatures.append(None), bands.append(None)
                    continue
                own = signature(shingles)
                keys.append(np.array([np.bitwise_xor.reduce(mixed(shingles)), shingles.sum()], np.uint64).tobytes())
                signatures.append(own.tobytes())
                band = mixed(own.reshape(-1, BAND_ROWS).astype(np.uint64) + np.arange(HASHES // BAND_ROWS, dtype=np.uint64)[:, None])
                bands.append(mixed((band * _FACTORS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "signature", "bands"],
            )

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return map_texts(rows, sketched, "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>")


def linked(group: pd.DataFrame, percent: int, fewest: dict[int, int]) -> pd.DataFrame:
    """Links that connect the similar rows of a block; rows that share a label count as connected."""
    group = group.drop_duplicates("id")
    ids, sets, sizes = group["id"].to_numpy(), group["shingles"].tolist(), group["n_shingles"].to_numpy()
    signatures = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(ids), HASHES)
    label, found = np.unique(group["label"], return_inverse=True)[1], []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[(label[rest] != label[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))]
        same = np.zeros(len(rest), np.int64)
        for stop, least in fewest.items():
            if not len(rest):
                break
            same = same + (signatures[rest, stop - BATCH : stop] == signatures[i, stop - BATCH : stop]).sum(axis=1)
            rest, same = rest[same >= least], same[same >= least]
        for j in rest[np.argsort(-same, kind="stable")]:
            if label[j] == label[i]:
                continue
            small, large = sorted((sets[i], sets[j]), key=len)
            place = np.searchsorted(large, small)
            common = int((large[np.minimum(place, len(large) - 1)] == small).sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                found.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when ``100 * common >= percent * all`` of their distinct shingles;
    ``component_id`` is the smallest id reachable over links, and that document is kept.  Null and
    wordless texts are linked with nothing.  Rows that share an id share its fate.  Rows without an
    id are left out.
    """
    fewest = fewest_matches(percent / 100)
    known = saved(sketches(docs, words), "sketches")
    classes = known.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    heads = known.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").where("set_id is not null")

    banded = heads.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("band", "hub")
    clusters = components(banded.join(shared, "band").where("id != hub").select("id", "hub"), "id", "hub")
    sized = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    candidates = saved(clusters.join(sized, "component").withColumnRenamed("component", "cluster"), "clusters")
    likely, _ = split_by_ids(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id", candidates, "id")
    texts = likely.join(candidates, "id")
    signed = heads.select(F.col("doc_id").alias("id"), "n_shingles", "signature").dropDuplicates(["id"])
    members = saved(_with_sets(texts, words).join(signed, "id"), "candidates")

    def links(rows: DataFrame) -> DataFrame:
        chosen = rows.select("cluster", "block", "part", "id", "label", "n_shingles", "signature", "shingles")
        return chosen.groupBy("cluster", "block", "part").applyInPandas(lambda group: linked(group, percent, fewest), "a long, b long")

    # First within blocks, to which a large cluster's hubs are all dealt.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    hub = F.pmod(F.xxhash64("id", F.lit("hub")), F.col("blocks") * block) < HUBS
    dealt = members.withColumns({"part": F.lit(0), "label": F.col("id"), "block": F.explode(F.when(hub, every).otherwise(F.array(own)))})
    found = saved(links(dealt), "links")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        found = found.union(saved(links(_apart(large, found, own, every, block)), "links"))

    joined = components(found)
    named = classes.join(joined, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    result = known.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near duplicates; rows without an id all stay."""
    dropped = saved(near_duplicates(docs, words, percent).where("not kept").select("doc_id"), "dropped")
    some, others = split_by_ids(docs, "doc_id", dropped, "doc_id")
    return some.join(dropped, "doc_id", "left_anti").select(*docs.columns).union(others)


def _apart(members: DataFrame, found: DataFrame, own, every, block: int) -> DataFrame:
    """Blocks of large clusters again, each with all rows outside the cluster's largest component.

    Two rows that are not yet connected cannot both belong to the largest component, so every such
    pair meets in some block.  Many such rows come in several parts.
    """
    labelled = members.join(components(found), "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
    counts = labelled.groupBy("cluster", "label").agg(F.count("*").alias("n"))
    main = counts.groupBy("cluster").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.ceil((F.sum("n") - F.max("n")) / block).cast("int").alias("parts")
    )
    rows = labelled.join(main.where("parts > 0"), "cluster")
    settled = rows.withColumn("block", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    loose = rows.where("label != main").withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int"))
    return settled.unionByName(loose.withColumn("block", F.explode(every)))


def _with_sets(rows: DataFrame, words: int) -> DataFrame:
    """Replace ``text`` by ``shingles``, its set of sorted hashes."""
    kept = [name for name in rows.columns if name != "text"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.sort(shingles.view(np.int64)) for shingles in shingle_sets(batch.column(0), words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.list_(pa.int64()))], [*kept, "shingles"])

    fields = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in kept)
    return map_texts(rows.select("text", *kept), hashed, f"{fields}, shingles array<long>")
