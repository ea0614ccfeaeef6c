"""From raw documents to training tokens, in five stages.

Each stage takes (spark, documents, data folder) and returns the documents that go on.
Its result is written as Parquet and read again before the next stage.
Columns of the documents that a stage doesn't know stay as they are, whatever their names.  A null text counts
as empty, a null source or language as one of its own, and an empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, line_dedup, mixing, near_dups, quality
from tallyhouse.session import saved


READ = ("doc_id", "text", "source", "lang")  # what the stages look at


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one, where no name can clash with those that a stage adds."""
    return docs.select(*READ, F.struct(F.lit(0).alias("_"), *(name for name in docs.columns if name not in READ)).alias("_others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Back to the columns of ``docs``."""
    return rows.select(*(name if name in READ else f"_others.`{name}`" for name in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out what the quality classifier, trained on the folder's labels, rejects."""
    weights = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    evidence = quality.with_evidence(packed(docs), weights)
    judged = quality.with_quality(evidence, quality.section_priors(evidence))
    return unpacked(judged.where("kept"), docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds."""
    return unpacked(line_dedup.without_repeats(packed(docs)), docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return unpacked(near_dups.without_near_duplicates(packed(docs)), docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for."""
    mixed = mixing.mix(packed(docs).withColumn("words", mixing.word_count(F.col("text"))), size="words")
    return unpacked(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))), docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents; ``restored`` tells that decoding gives the text back."""
    coded = bpe.encode(docs.select("doc_id", "source", "lang", "text"), bpe.read_ranks(), offsets=False, decoded=True)
    restored = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "lang", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", restored.alias("restored"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_passages),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
