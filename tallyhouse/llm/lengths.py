"""Token counts of a corpus from its exact histogram of encoded lengths.

The documents are aggregated once by their number of tokens.  Sums over the
histogram's tail then answer, for any context limit, how many documents exceed
it and how many tokens remain when each document is cut to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import bpe


def length_histogram(docs: DataFrame, rank_file: bytes, *groups: str) -> DataFrame:
    """One row per group and encoded length, with suffix and prefix sums.

    ``documents`` have exactly ``n_tokens`` tokens; ``documents_from`` and
    ``tokens_from`` are those of at least that length; ``truncated_tokens`` is the
    total when every document is cut to ``n_tokens``; ``share_up_to`` is the share
    of documents of at most this length, so the smallest length whose share
    reaches q is the q-quantile.  Null and empty texts have length 0; null groups
    form a group.  An empty table gives no rows.

    The windows run over distinct lengths, whose number is bounded by the longest
    document and not by the number of documents.
    """
    counted = bpe.count_tokens(docs.select("text", *groups), rank_file)
    histogram = counted.groupBy(*groups, "n_tokens").agg(F.count("*").alias("documents"))
    tail = Window.partitionBy(*groups).orderBy(F.desc("n_tokens"))
    everything = Window.partitionBy(*groups)
    return (
        histogram.withColumn("documents_from", F.sum("documents").over(tail))
        .withColumn("tokens_from", F.sum(F.col("documents") * F.col("n_tokens")).over(tail))
        .withColumn("total", F.sum("documents").over(everything))
        .withColumn("total_tokens", F.sum(F.col("documents") * F.col("n_tokens")).over(everything))
        .select(
            *groups, "n_tokens", "documents", "documents_from", "tokens_from",
            (F.col("total_tokens") - F.col("tokens_from") + F.col("documents_from") * F.col("n_tokens")).alias("truncated_tokens"),
            ((F.col("total") - F.col("documents_from") + F.col("documents")) / F.col("total")).alias("share_up_to"),
        )
    )


def at_limits(histogram: DataFrame, limits: list[int], *groups: str) -> DataFrame:
    """Totals of each group for each context limit: longer documents and tokens left after cutting."""
    longer = F.col("n_tokens") > F.col("token_limit")
    return (
        histogram.withColumn("token_limit", F.explode(F.array(*map(F.lit, limits))))
        .groupBy(*groups, "token_limit")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum(F.when(longer, F.col("documents")).otherwise(0)).alias("cut_documents"),
            F.sum(F.col("documents") * F.least("n_tokens", "token_limit")).alias("tokens_kept"),
        )
    )
