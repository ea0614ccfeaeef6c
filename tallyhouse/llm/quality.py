"""Document quality by hierarchical empirical Bayes.

A logistic classifier gives each document evidence from the look of its text.
Documents of one site, and of one section of a site, tend to be alike, so their mean
evidence serves as the prior of each member.  Sparse sections are shrunk towards their site and sparse
sites towards the whole corpus, as strongly as the spread of the means warrants.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.text_arrays import map_texts
from tallyhouse.session import saved

TRAINING_ROWS = 20_000
THRESHOLD = 0.5
MOST_STRENGTH = 1e6

_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()-", "!?", "|", "&%$#*@^~=+_<>{}[]/\\`", " \t\r", "\n"]
_KIND_OF = np.zeros((256, len(_KINDS) + 1))
for _number, _signs in enumerate(_KINDS):
    _KIND_OF[[ord(sign) for sign in _signs], _number] = 1
_KIND_OF[128:, -1] = 1


def features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, of new, repeated and long words, and the length of a text."""
    data = (text or "").encode()
    words = data.split()
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_OF / max(1, len(data))
    count = max(1, len(words))
    own = [len(set(words)) / count, sum(map(eq, words, words[1:])) / count, min(1.0, len(data) / count / 20), min(1.0, np.log1p(len(words)) / 12)]
    shares = np.concatenate([kinds, own])
    return np.concatenate([[1.0], shares, np.sqrt(shares), shares**2])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of a logistic model, fitted to at most ``rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 take no part.  Without any label every document gets even odds.
    """
    sample = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["quality", "features"])

    found = map_texts(texts, measured, "quality int, features binary").orderBy("quality", "features").collect()
    width = len(features(""))
    if not found:
        return np.zeros(width)
    x, y = np.array([np.frombuffer(row.features) for row in found]), np.array([row.quality for row in found])
    weights = np.zeros(width)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(width), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def with_evidence(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``evidence``, the classifier's probability that a document is good, judged by its text alone."""
    kept = docs.drop("evidence")
    place = kept.columns.index("text")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([features(text.as_py()) @ weights for text in batch.column(place)])
            values = pa.array(1 / (1 + np.exp(-np.clip(scores, -12, 12))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "evidence"])

    return map_texts(kept, judged, T.StructType([*kept.schema.fields, T.StructField("evidence", T.DoubleType())]))


def _strength(groups: DataFrame, around: Column) -> float:
    """How many documents a group's prior counts for: the spread within groups over that between them."""
    mean = F.col("total") / F.col("n")
    within = F.sum(F.col("squares") - F.col("total") * mean) / F.sum("n")
    between = F.sum(F.col("n") * (mean - around) ** 2) / F.sum("n") - within * F.count("*") / F.sum("n")
    row = groups.agg(within.alias("within"), between.alias("between")).first()
    return min(MOST_STRENGTH, max(1.0, row.within / row.between)) if row.between and row.between > 0 else MOST_STRENGTH


def section_priors(evidence: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """One row per section of a site: how good its documents are, shrunk towards the site and the corpus.

    Sums are taken per section first, so a site of any size reaches the later steps as a few rows.
    A null site or section is one of its own.
    """
    sums = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    sections = saved(
        evidence.groupBy(F.col(site).alias("prior_site"), F.col(section).alias("prior_section"))
        .agg(F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")),
        "sections",
    )
    sites = sections.groupBy("prior_site").agg(*sums)
    whole = sections.agg(*sums).first()
    overall = whole.total / whole.n if whole.n else 0.5
    site_strength = _strength(sites, F.lit(overall))
    means = sites.select(
        F.col("prior_site").alias("its_site"), F.col("n").alias("site_n"), F.col("total").alias("site_total"),
        ((F.col("total") + site_strength * overall) / (F.col("n") + site_strength)).alias("site_mean"),
    )
    nested = sections.join(means, F.col("prior_site").eqNullSafe(F.col("its_site")))
    strength = _strength(nested, F.col("site_mean"))
    priors = nested.select(
        "prior_site", "prior_section", F.col("n").alias("prior_n"), F.col("total").alias("prior_total"),
        F.col("site_n").alias("prior_site_n"), F.col("site_total").alias("prior_site_total"), F.lit(site_strength).alias("prior_site_strength"),
        F.lit(strength).alias("prior_strength"), F.lit(overall).alias("prior_overall"),
    )
    return saved(priors, "section-priors")  # read back with its true size, so that Spark broadcasts it while small


def with_quality(evidence: DataFrame, priors: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Add ``quality``, the probability that a document is good given its text and its neighbours, and ``kept``.

    A document's own evidence is taken out of the prior that it meets, both its section's and its site's.
    """
    columns = [name for name in evidence.columns if name not in ("quality", "kept")]
    joined = evidence.join(priors, F.col(site).eqNullSafe(F.col("prior_site")) & F.col(section).eqNullSafe(F.col("prior_section")))

    def without_own(total: str, n: str, strength: str, around: Column) -> Column:
        return (F.col(total) - F.col("evidence") + F.col(strength) * around) / (F.col(n) - 1 + F.col(strength))

    site_mean = without_own("prior_site_total", "prior_site_n", "prior_site_strength", F.col("prior_overall"))
    others = without_own("prior_total", "prior_n", "prior_strength", site_mean)

    def log_odds(p: Column) -> Column:
        bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(bounded / (1 - bounded))

    odds = log_odds(F.col("evidence")) + log_odds(others) - log_odds(F.col("prior_overall"))
    quality = 1 / (1 + F.exp(-odds))
    return joined.select(*columns, quality.alias("quality"), (quality >= THRESHOLD).alias("kept"))
