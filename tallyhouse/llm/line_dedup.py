"""Removing passages of lines that an earlier document already holds.

Every line is hashed, and a rolling hash over the line hashes chooses where a text is cut into chunks.
The cuts depend only on the lines beside them, so a passage falls into the same chunks wherever it stands.
A chunk with enough words that has an earlier place is a repeat.

Passages may begin or end within a chunk.  From each line on, and up to each line, the shortest run of lines with
enough words is a window, and windows with an earlier place are repeats, too.  Those inside a
repeated chunk need no lookup: the chunk covers their lines, and its first occurrence holds them earlier.
So every line goes that lies in a repeated passage, however its lines are spread over other documents.
Neighbouring repeats of the same lines are joined to passages, which are compared byte by byte and
then removed; the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.id_filter import split_by_ids
from tallyhouse.llm.text_arrays import SLICE_BYTES, map_texts, mixed, powers
from tallyhouse.session import saved

FEWEST_WORDS = 50
CHUNK_LINES = 8  # lines of a chunk on average, where lines are short
SPANS = "array<struct<start: long, stop: long, hash: long>>"
CHUNKS = f"doc_id long, start long, stop long, chunk long, inner {SPANS}, crossing {SPANS}"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _cuts(hashes: np.ndarray, words: np.ndarray, begins: np.ndarray, fewest_words: int) -> np.ndarray:
    """The first line of each chunk.  A line that has enough words by itself is a chunk of its own."""
    cut = np.zeros(len(hashes), bool)
    cut[2:] = mixed(hashes[:-2] * np.uint64(3) + hashes[1:-1]) % np.uint64(CHUNK_LINES) == 0
    cut[begins[begins + 1 < len(cut)] + 1] = False  # only one line of the text stands before it
    long_line = words >= fewest_words
    cut |= long_line
    cut[1:] |= long_line[:-1]
    cut[begins] = True
    return np.flatnonzero(cut)


def chunks(fewest_words: int):
    """For rows (doc_id, lines, words), each document's chunks, with the windows inside and those that cross the end.

    ``chunk`` is the hash of the chunk's lines, or null if it has too few words.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, lines, words = batch.columns
            bounds = lines.offsets.to_numpy().astype(np.int64) - lines.offsets[0].as_py()
            hashes, counts = lines.flatten().to_numpy().view(np.uint64), words.flatten().to_numpy()
            up, down = powers(max(len(hashes), SLICE_BYTES) + 1)
            summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
            total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            place, row = np.arange(len(hashes)), np.repeat(np.arange(len(docs)), np.diff(bounds))

            def hashed(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
                return ((summed[stop] - summed[start]) * down[start]).view(np.int64)

            ends = np.searchsorted(total, total[:-1] + fewest_words, "left")
            begins = np.searchsorted(total, total[1:] - fewest_words, "right") - 1
            other = ends[begins] != place + 1  # the rest are windows from their first line, too
            start, stop = np.concatenate([place, begins[other]]), np.concatenate([ends, place[other] + 1])
            owner = np.concatenate([row, row[other]])
            inside = (start >= bounds[owner]) & (stop <= bounds[owner + 1])
            start, stop = start[inside], stop[inside]

            first = _cuts(hashes, counts, bounds[:-1][np.diff(bounds) > 0], fewest_words)
            last = np.append(first[1:], len(hashes))[: len(first)]
            holder = np.searchsorted(first, start, "right") - 1
            crosses = stop > last[holder]

            def spans(chosen: np.ndarray) -> pa.Array:
                order = np.flatnonzero(chosen)[np.argsort(holder[chosen], kind="stable")]
                offsets = np.searchsorted(holder[order], np.arange(len(first) + 1)).astype(np.int32)
                begin, end = start[order], stop[order]
                shift = bounds[row[begin]]
                fields = [pa.array(begin - shift), pa.array(end - shift), pa.array(hashed(begin, end))]
                return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "stop", "hash"]))

            shift = bounds[row[first]]
            chunk = pa.array(hashed(first, last), mask=total[last] - total[first] < fewest_words)
            columns = [docs.take(pa.array(row[first])), pa.array(first - shift), pa.array(last - shift), chunk, spans(~crosses), spans(crosses)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "stop", "chunk", "inner", "crossing"])

    return found


def _with_first(spans: DataFrame, key: str, name: str) -> DataFrame:
    """``spans`` whose ``key`` stands in several places, with the first of them.

    The firsts are written before the join, so Spark knows their size and can split a very common key, and only
    spans that may have one of them are moved.
    """
    place = F.struct("doc_id", "start")
    several = spans.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    firsts = saved(several.select(key, "first"), name)
    return split_by_ids(spans, key, firsts, key)[0].join(firsts, key)


def _covering(repeats: list[dict]) -> list[list[int]]:
    """[first_doc, shift, start, stop] of as few passages as hold all lines of the given repeats, which are sorted."""
    joined: list[list[int]] = []
    for first_doc, shift, start, stop in map(dict.values, repeats):
        if joined and joined[-1][:2] == [first_doc, shift] and start <= joined[-1][3]:
            joined[-1][3] = max(stop, joined[-1][3])
        else:
            joined.append([first_doc, shift, start, stop])
    kept: list[list[int]] = []
    for passage in sorted(joined, key=lambda own: (own[2], -own[3])):
        if kept and passage[3] <= kept[-1][3]:
            continue
        if len(kept) > 1 and passage[2] <= kept[-2][3]:
            kept.pop()  # its neighbours hold all its lines
        kept.append(passage)
    return kept


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            (doc.as_py(), start, stop, first_doc, start - shift)
            for doc, repeats in zip(*batch.columns, strict=True)
            for first_doc, shift, start, stop in _covering(repeats.as_py())
        ]
        columns = np.array(found, np.int64).reshape(-1, 5).T
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["doc_id", "start", "stop", "first_doc", "first_start"])


def repeated_passages(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """(doc_id, start, stop, first_doc, first_start): lines, from 0, whose hashes an earlier place has too."""
    counted = F.transform(_lines(F.col("text")), lambda line: F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")))
    hashed = F.transform(_lines(F.col("text")), lambda line: F.xxhash64(line))
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    lined = rows.select("doc_id", hashed.alias("lines"), counted.alias("words"))
    cut = saved(map_texts(lined, chunks(fewest_words), CHUNKS), "chunks")

    is_repeat = F.struct("doc_id", "start") != F.col("first")
    long_enough = cut.where("chunk is not null")
    again = saved(_with_first(long_enough.select("doc_id", "start", "stop", "chunk"), "chunk", "first-chunks").where(is_repeat), "repeated-chunks")
    # a window inside a repeated chunk has an equal one in the chunk's first occurrence
    some, others = split_by_ids(long_enough.select("doc_id", "start", "chunk", "inner"), "chunk", again, "chunk")
    looked_up = some.join(again, ["doc_id", "start", "chunk"], "left_anti").union(others)
    windows = looked_up.select("doc_id", F.inline("inner")).union(cut.select("doc_id", F.inline("crossing")))
    shift = (F.col("start") - F.col("first.start")).alias("shift")
    repeat = F.struct(F.col("first.doc_id").alias("first_doc"), shift, "start", "stop").alias("repeat")
    repeats = (
        _with_first(windows, "hash", "first-windows").where(is_repeat).select("doc_id", repeat).union(again.select("doc_id", repeat))
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("repeat")).alias("repeats"))
    )
    return saved(map_texts(repeats, _passages, "doc_id long, start long, stop long, first_doc long, first_start long"), "passages")


def _passage(lines: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(lines, start.cast("int") + 1, length.cast("int")), "\n")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it within another loop."""
    return F.transform(F.array(value), use)[0]


def without_repeats(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """The documents without repeated passages, with ``removed_lines``.

    All rows and columns stay.  A text may become empty; null texts and rows without
    an id stay as they are, and rows that share an id are treated alike.  The first
    occurrence is that in the smallest id, and within a document the topmost.
    """
    passages = repeated_passages(docs, fewest_words).withColumn("length", F.col("stop") - F.col("start"))

    # The text of each first occurrence goes to the documents that repeat it, to be compared there.
    firsts = passages.select("first_doc", "first_start", "length").distinct()
    holders, _ = split_by_ids(docs.select(F.col("doc_id").cast("long").alias("first_doc"), "text"), "first_doc", firsts, "first_doc")
    wanted = firsts.groupBy("first_doc").agg(F.collect_list(F.struct("first_start", "length")).alias("spans"))
    texts = (
        holders.join(wanted, "first_doc").select("first_doc", _lines(F.col("text")).alias("lines"), F.explode("spans").alias("span"))
        .select("first_doc", "span.*", _passage(F.col("lines"), F.col("span.first_start"), F.col("span.length")).alias("passage"))
    )
    found = (
        passages.join(texts, ["first_doc", "first_start", "length"]).groupBy(F.col("doc_id").alias("passage_doc"))
        .agg(F.collect_list(F.struct("start", "length", "passage")).alias("passage_list"))
    )

    def places(lines: Column) -> Column:
        same = F.filter("passage_list", lambda p: _passage(lines, p["start"], p["length"]) == p["passage"])
        return F.array_distinct(F.flatten(F.transform(same, lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))

    def cut(lines: Column) -> Column:
        def left(removed: Column) -> Column:
            kept = F.filter(lines, lambda line, i: ~F.array_contains(removed, i.cast("long")))
            return F.struct(F.array_join(kept, "\n").alias("text"), F.size(removed).alias("removed_lines"))

        return _with(places(lines), left)

    plain = docs.drop("removed_lines")
    some, others = split_by_ids(plain, "doc_id", passages, "doc_id")
    changed = some.join(found, F.col("doc_id") == F.col("passage_doc"), "left").withColumn(
        "passage_cut", F.when(F.col("passage_list").isNotNull() & F.col("text").isNotNull(), _with(_lines(F.col("text")), cut))
    )
    text = F.when(F.col("passage_cut").isNull(), F.col("text")).otherwise(F.col("passage_cut.text"))
    shortened = changed.withColumns({"text": text, "removed_lines": F.coalesce("passage_cut.removed_lines", F.lit(0))})
    return shortened.select(*plain.columns, "removed_lines").union(others.withColumn("removed_lines", F.lit(0)))
