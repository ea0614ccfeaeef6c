"""Language of a text, by character language models.

Each language has an interpolated Kneser-Ney model of its letters: how likely a letter is after the three before it,
mixed with shorter contexts.  The probabilities lie in sorted arrays of hashed letter groups.  A text belongs to the
language whose model needs the fewest bits per letter.

Groups of letters are counted over all given texts, and the models keep every one.  Where there are more than
``MODEL_GRAMS``, they are dealt into parts by their middle letters; texts are then read once for each part, and what
the parts say of a text is added up.  So a worker's memory has a bound and no group is lost.  A tenth of the texts, chosen by a hash, is not counted but sets how sure
a given lead in bits makes, and from how many bits per letter on a text is not in its language after all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import SLICE_BYTES, map_texts, slices
from tallyhouse.session import saved

ORDER = 4
MODEL_GRAMS = 1 << 21
UNKNOWN = "und"
USUAL = 0.999  # share of a language's own texts that need no more bits per letter than its limit
SHARPNESS = [2.0**-power for power in range(12)]
LETTERS = regex.compile(r"\p{L}+")
_ROOT = np.uint64(0x9E3779B97F4A7C15)


def _letters(texts: pa.Array) -> list[str]:
    """Each text's words in lower case between single spaces, with a space for each letter missing before the first; '' without letters."""
    found = (" ".join(LETTERS.findall(text.lower())) for text in texts.fill_null("").to_pylist())
    return [" " * (ORDER - 1) + words + " " if words else "" for words in found]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _hashes(groups: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of letters."""
    found = np.zeros(len(groups), np.uint64)
    for column in groups.T:
        found = (found + column + np.uint64(1)) * _ROOT
        found ^= found >> np.uint64(29)
    return found


def _groups(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct groups of ORDER letters, how often each occurs, the group at each place, and how many places each text has."""
    codes = _codes("".join(texts))
    lengths = np.array([len(text) for text in texts])
    if len(codes) < ORDER:
        return np.zeros((0, ORDER), np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), lengths * 0
    windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
    ends = np.cumsum(lengths)
    inside = np.ones(len(codes), bool)
    for back in range(1, ORDER):
        inside[ends[lengths > 0] - back] = False
    own = windows[inside[: len(windows)]]
    _, first, number, counts = np.unique(_hashes(own), return_index=True, return_inverse=True, return_counts=True)
    return own[first], counts, number, np.maximum(lengths - ORDER + 1, 0)


def gram_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n): how often each group of four letters occurs in each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, langs = batch.column(0), np.array(batch.column(1).to_pylist(), object)
            for name in set(langs):
                own = values.filter(pa.array(langs == name))
                for start, stop in slices(own, 4 * SLICE_BYTES):
                    groups, counts, _, _ = _groups(_letters(own.slice(start, stop - start)))
                    grams = ["".join(map(chr, row)) for row in groups.tolist()]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.string()), pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    partial = map_texts(docs.select(text, lang), counted, "lang string, gram string, n long")
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """A language's sorted hash arrays, from single letters up to whole groups.

    Each level holds the discounted probability of each known group, and the weight that shorter contexts get after each known context.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fitted(cls, counts: pd.DataFrame) -> Model:
        """From the columns ``gram`` and ``n``.  Below the top level a group counts once for each different letter before it."""
        levels = []
        for width in range(ORDER, 0, -1):
            levels.append(cls._level(counts, width, cls._discount((counts["n"] == 1).sum(), (counts["n"] == 2).sum())))
            counts = counts["gram"].str[1:].value_counts().rename_axis("gram").reset_index(name="n")
        return cls(levels[::-1])

    @classmethod
    def joined(cls, counts: pd.DataFrame) -> Model:
        """From the columns ``width``, ``gram`` and ``n`` of some groups at each level, and how many of all groups there occur ``once`` and ``twice``."""
        levels = []
        for width in range(1, ORDER + 1):
            own = counts[counts["width"] == width]
            levels.append(cls._level(own, width, cls._discount(own["once"].max(), own["twice"].max()) if len(own) else 0.5))
        return cls(levels)

    @staticmethod
    def _discount(once: int, twice: int) -> float:
        return once / (once + 2 * twice) if once and twice else 0.5

    @classmethod
    def _level(cls, counts: pd.DataFrame, width: int, discount: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        by_context = counts["n"].groupby(counts["gram"].str[:-1])
        total, context = by_context.transform("sum"), by_context.agg(["sum", "size"])
        known, weights = (counts["n"] - discount) / total, discount * context["size"] / context["sum"]
        return *cls._sorted(counts["gram"], known, width), *cls._sorted(context.index, weights, width - 1)

    @staticmethod
    def _sorted(grams: pd.Series, values: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hashes(_codes("".join(grams)).reshape(len(grams), width))
        order = np.argsort(hashes)
        return hashes[order], np.asarray(values, np.float32)[order]

    def bits(self, groups: np.ndarray) -> np.ndarray:
        """Bits needed for the last letter of each row after those before it."""
        chance = np.full(len(groups), 1 / 0x110000)
        for width, (grams, known, contexts, weights) in enumerate(self.levels, 1):
            own = groups[:, ORDER - width :]
            chance = self._looked_up(grams, known, _hashes(own), 0.0) + chance * self._looked_up(contexts, weights, _hashes(own[:, :-1]), 1.0)
        return -np.log2(chance)

    @staticmethod
    def _looked_up(hashes: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        if not len(hashes):
            return np.full(len(wanted), missing)
        places = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        return np.where(hashes[places] == wanted, values[places], missing)


@dataclass
class Models:
    """The models of all languages in ``names``, made from their counted groups one part at a time."""

    names: list[str]
    counts: DataFrame  # lang, gram, n
    parts: int = 1
    _levels: DataFrame | None = None
    _latest: dict[int, Broadcast] = field(default_factory=dict)

    def part(self, number: int) -> Broadcast:
        """Every language's model of the groups of one part, on all workers; the part before is given up."""
        if number not in self._latest:
            for shared in self._latest.values():
                shared.unpersist()
            if self.parts == 1:
                rows, fitted = self.counts.toPandas(), Model.fitted
            else:
                if self._levels is None:
                    self._levels = saved(_levels(self.counts), "letter-levels")
                # pairs and single letters serve all parts
                middle = F.substring("gram", F.col("width") - 2, F.lit(2))
                own = (F.ascii(middle).cast("long") * 31 + F.ascii(F.substring(middle, 2, 1))) % self.parts == number
                rows, fitted = self._levels.where((F.col("width") <= 2) | own).toPandas(), Model.joined
            groups = dict(iter(rows.groupby("lang")))
            none = rows[:0]
            models = [fitted(groups.get(name, none).drop(columns="lang").reset_index(drop=True)) for name in self.names]
            self._latest = {number: self.counts.sparkSession.sparkContext.broadcast(models)}
        return self._latest[number]


def _part(groups: np.ndarray, parts: int) -> np.ndarray:
    """The part of the models that judges each row of letters, as ``Models.part`` deals them out."""
    return (groups[:, 1].astype(np.int64) * 31 + groups[:, 2]) % parts


def _levels(counts: DataFrame) -> DataFrame:
    """(lang, width, gram, n, once, twice): groups of each width; shorter ones count once for each different letter before them."""
    levels = [counts.select("lang", F.lit(ORDER).alias("width"), "gram", "n")]
    for width in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy("lang", F.substring("gram", 2, width).alias("gram")).agg(F.count("*").alias("n"))
        levels.append(shorter.select("lang", F.lit(width).alias("width"), "gram", "n"))
    found = reduce(DataFrame.unionByName, levels)
    rare = found.groupBy("lang", "width").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    return found.join(F.broadcast(rare), ["lang", "width"])


@dataclass
class Classifier:
    models: Models
    sharpness: float = 1.0
    limits: dict[str, float] | None = None  # bits per letter


def with_bits(docs: DataFrame, models: Models, text: str) -> DataFrame:
    """Add ``bits``, what each model needs per letter (null without letters), and ``letters``, how many there are."""
    if models.parts == 1 or not models.names:
        return _judged(docs, models, 0, text)
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "texts")
    found = [saved(_judged(rows.select("_row", text), models, number, text).drop(text), "judged-part") for number in range(models.parts)]
    bits = F.array(*(F.sum(F.get("bits", F.lit(place))) for place in range(len(models.names))))
    total = reduce(DataFrame.unionByName, found).groupBy("_row").agg(bits.alias("bits"), F.max("letters").alias("letters"))
    return rows.join(total.withColumn("bits", F.when(F.col("letters") > 0, F.col("bits"))), "_row").drop("_row")


def _judged(docs: DataFrame, models: Models, number: int, text: str) -> DataFrame:
    """``with_bits`` as far as one part of the models knows."""
    shared = models.part(number) if models.names else None
    parts, count = models.parts, len(models.names)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(batch.schema.names.index(text))
            bits, letters = [], []
            for start, stop in slices(own):
                groups, _, places, sizes = _groups(_letters(own.slice(start, stop - start)))
                each = np.zeros((count, len(groups)))
                if count:
                    held = _part(groups, parts) == number
                    each[:, held] = np.array([model.bits(groups[held]) for model in shared.value])
                ends = np.cumsum(sizes)
                for size, end in zip(sizes.tolist(), ends.tolist(), strict=True):
                    bits.append(each[:, places[end - size : end]].mean(axis=1).tolist() if size and count else None)
                    letters.append(size)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits, pa.list_(pa.float64())), pa.array(letters, pa.int64())], [*batch.schema.names, "bits", "letters"])

    schema = docs.limit(0).withColumns({"bits": F.lit(None).cast("array<double>"), "letters": F.lit(0).cast("long")}).schema
    return map_texts(docs, judged, schema)


def _likelihoods(sharpness: float) -> Column:
    """Each language's share of the evidence."""
    lead = F.transform("bits", lambda x: F.pow(F.lit(2.0), (F.array_min("bits") - x) * F.col("letters") * sharpness))
    return F.transform(lead, lambda x: x / F.aggregate(lead, F.lit(0.0), lambda total, y: total + y))


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Classifier:
    """Learn every language named in ``lang``.  Rows without a text or language teach nothing; repeated ones count again."""
    own = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    aside = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    counts = saved(gram_counts(own.where(~aside), "text", "lang"), "letter-groups")
    sizes = dict(map(tuple, counts.groupBy("lang").count().collect()))
    models = Models(sorted(sizes), counts, max(1, -(-sum(sizes.values()) // MODEL_GRAMS)))
    if not sizes:
        return Classifier(models)
    place = F.array_position(F.array(*map(F.lit, models.names)), F.col("lang"))
    judged = saved(with_bits(own.where(aside), models, "text").where("bits is not null").select("lang", "bits", "letters", place.cast("int").alias("place")).where("place > 0"), "judged")
    misses = judged.agg(*(F.avg(F.pow(1 - F.element_at(_likelihoods(value), F.col("place")), 2)) for value in SHARPNESS)).first()
    limits = judged.groupBy("lang").agg(F.percentile_approx(F.element_at("bits", F.col("place")), USUAL)).collect()
    best = min(range(len(SHARPNESS)), key=lambda i: 1.0 if misses[i] is None else misses[i])
    return Classifier(models, SHARPNESS[best], dict(map(tuple, limits)))


def identify(docs: DataFrame, classifier: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, accepted, bits_per_letter) for each row.

    ``score`` is the chance that the language is right among the learned ones.  ``accepted`` is false where the text is
    unlike its language's own texts.  A text that is null or has no letter gets 'und', score 0 and is not accepted;
    so does every text if nothing was learned.  Ties go to the language first in order of names.
    """
    judged = with_bits(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), classifier.models, "text").drop("text")
    names = F.array(*map(F.lit, classifier.models.names)).cast("array<string>")
    limits = F.array(*(F.lit((classifier.limits or {}).get(name, float("inf"))) for name in classifier.models.names)).cast("array<double>")
    least = F.array_min("bits")
    place = F.array_position("bits", least).cast("int")
    known = F.col("bits").isNotNull()
    return judged.select(
        F.col("key").alias(key),
        F.when(known, F.element_at(names, place)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.array_max(_likelihoods(classifier.sharpness))).otherwise(0.0).alias("score"),
        F.when(known, least <= F.element_at(limits, place)).otherwise(False).alias("accepted"),
        least.alias("bits_per_letter"),
    )
