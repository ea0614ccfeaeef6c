"""Every stage keeps the documents' own columns and gets through odd rows; the texts are made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import neighbours, quality

corpus_pipeline = pytest.importorskip("corpus_pipeline")
OWN = ("evidence", "quality", "kept", "target", "copies", "source_size", "words", "component_id", "passage_doc", "mix_size", "filter_bits", "prior_n")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(words))


def test_stages_keep_own_columns(spark, tmp_path):
    texts = [prose(i, 80) for i in range(12)] + [prose(0, 80), None, "", " \n", prose(1, 79), prose(9, 20_000)]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(text or ""), *(f"{name} {i}" for name in OWN)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in OWN))
    spark.createDataFrame([(i, 1, 0) for i in range(8)] + [(14, 0, 0), (15, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found
        assert all(row[name] == f"{name} {row.doc_id}" for row in found for name in OWN)
        assert stage(spark, docs.where(F.lit(False)), str(tmp_path)).count() == 0
    assert {row.restored for row in corpus_pipeline.tokens(spark, docs, str(tmp_path)).collect()} == {True}


def test_own_evidence_stays_out_of_the_prior(spark):
    rows = [(i, "big", "en", 0.2 + 0.6 * (i % 2)) for i in range(40)] + [(90, "alone", "en", 0.9), (91, "single", "en", 0.1)]
    evidence = spark.createDataFrame(rows, "doc_id long, source string, lang string, evidence double")
    found = {row.doc_id: row.quality for row in quality.with_quality(evidence, quality.section_priors(evidence)).collect()}
    # the only document of its site meets the corpus alone, so its own evidence decides
    assert found[90] == pytest.approx(0.9) and found[91] == pytest.approx(0.1)


def test_scores_of_near_vectors_are_not_rounded(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 7))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in neighbours.nearest(table, table.where("vec_id < 5")).collect():
        assert row.score == pytest.approx(units[row.query_id] @ units[row.id], abs=5e-16)
