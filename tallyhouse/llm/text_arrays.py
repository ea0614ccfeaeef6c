"""Vectorised word and shingle hashes, taken straight from Arrow text buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  A-Z count as a-z.  Work goes through slices of a
few megabytes, so its memory does not depend on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_ROWS = 1000
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    "spark.sql.execution.arrow.maxRecordsPerBatch": BATCH_ROWS,
}

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IS_WORD = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_ROOT = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))[_LOWER]


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``_ROOT ** i`` and its inverse modulo 2**64, for i below ``size``."""
    up, down = np.full(size, _ROOT, np.uint64), np.full(size, pow(_ROOT, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def map_texts(rows: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` with batches of a few megabytes, so that long texts don't fill a worker's memory.

    Where the session allows larger batches, its settings are lowered.
    """
    conf = rows.sparkSession.conf
    for name, most in BATCH_SETTINGS.items():
        if not 0 < int(conf.get(name).rstrip("b")) <= most:
            conf.set(name, str(most))
    return rows.mapInArrow(function, schema)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of at most ``limit`` bytes together; a longer text comes alone."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))])
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and where each text's words begin (one entry more than texts)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    word = _IS_WORD[data]
    edges = bounds[(bounds > 0) & (bounds < size)]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    begins[edges] = word[edges]
    ends[:-1] &= ~word[1:]
    ends[edges - 1] = word[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = powers(max(size, SLICE_BYTES + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up[:size])])
    return mixed((total[last + 1] - total[first]) * down[first]), np.searchsorted(first, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words, or null, has none.
    """
    for start, stop in slices(texts):
        words, bounds = word_hashes(texts.slice(start, stop - start))
        count = max(0, len(words) - width + 1)
        rolled = np.zeros(count, np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(_ROOT) + words[k : k + count]
        rolled = mixed(rolled)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = np.uint64((int(whole) * _ROOT + int(word)) % (1 << 64))
                yield mixed(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
