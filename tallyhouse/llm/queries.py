"""The operators applied to the tables of a data folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, fingerprints, languages, lengths, licenses, line_dedup, mixing, near_dups, neighbours, quality, warc
from tallyhouse.session import saved, work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of both sides tell whether the text came back."""
    ranks = bpe.read_ranks()
    return bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks, offsets=False, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The exact histogram of encoded document lengths per source, with the totals that remain under any limit."""
    return lengths.length_histogram(table(spark, folder, "documents"), bpe.read_ranks(), "source")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited text, half of it replaced from the next document, and compare them."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = fingerprints.with_next(docs.withColumn("print", fingerprints.fingerprint(F.col("text"))), "doc_id", "text", "print")
    n_chars = F.length("text").cast("long")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (
        pairs.select("doc_id", n_chars.alias("n_chars"), edited.alias("edited"), "print", "next_print")
        .withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.as_string(F.col("print")).alias("fingerprint"),
            fingerprints.as_string(F.col("edited_print")).alias("edited_fingerprint"),
            fingerprints.resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
            fingerprints.resemblance(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives every source its target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", taken, "source")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 80% of their four-word shingles in common, and which one of each to keep."""
    return near_dups.near_duplicates(table(spark, folder, "documents"), words=4)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents after removing passages of 50 words or more that an earlier document holds."""
    return line_dedup.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, from its text, site and section, and whether to keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    weights = quality.train(docs, table(spark, folder, "labels"))
    evidence = saved(quality.with_evidence(docs, weights).drop("text"), "evidence")
    return quality.with_quality(evidence, quality.section_priors(evidence))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents name or quote a licence, and which."""
    found = licenses.scan(table(spark, folder, "documents"))
    phrases = F.filter("notices", lambda match: match["is_phrase"])
    starts = F.transform(phrases, lambda match: match["start"])

    def joined(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda match: match["cover"])), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC files below the shared scratch folder and read the records back."""
    place = work_root(spark, "warc")
    manifest = warc.write(table(spark, folder, "pages"), place)
    return warc.read(manifest, place, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the others are ``held_out``."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
