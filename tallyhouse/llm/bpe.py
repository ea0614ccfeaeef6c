"""Byte-level BPE: texts to token ids with character offsets, and back.

The vocabulary is a rank file: one ``base64(token bytes) rank`` pair per line.  Its
merges are every split of a token into two known tokens, in the order of the
token's rank, which the ``tokenizers`` library then applies.  A text is cut by the
vocabulary's split pattern, each piece is encoded by itself, and pieces seen before
come from a bounded cache.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.text_arrays import map_texts, slices

# The pieces of a text: contractions, words, numbers, other signs, white space.  The
# white space class is spelled out, as regular-expression libraries differ on it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
CACHED_PIECES = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def read_ranks(path: str | None = None) -> bytes:
    """The rank file, read on the driver (about 1 MB) and sent along with the tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


class ByteBpe:
    """Encoder and decoder for one vocabulary; built once in each Python worker."""

    _built: tuple[bytes, ByteBpe] | None = None

    def __init__(self, rank_file: bytes):
        import regex
        from tokenizers import Tokenizer, models

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.signs = sign = byte_characters()
        spelled = {token: "".join(sign[b] for b in token) for token in ranks}
        merges = [
            (spelled[token[:cut]], spelled[token[cut:]])
            for token in sorted(ranks, key=ranks.get)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.model = Tokenizer(models.BPE({spelled[token]: rank for token, rank in ranks.items()}, merges, cache_capacity=0))
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.token_size = np.zeros(max(self.token_bytes, default=0) + 1, np.int64)
        for rank, token in self.token_bytes.items():
            self.token_size[rank] = len(token)
        self.cache: dict[str, bytes] = {}  # the packed ids of pieces met before

    @classmethod
    def of(cls, rank_file: bytes) -> ByteBpe:
        if cls._built is None or cls._built[0] != rank_file:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
            cls._built = rank_file, cls(rank_file)
        return cls._built[1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; a special token's name in it is ordinary text."""
        cut = list(map(self.pieces, texts))
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = list(set().union(*cut).difference(self.cache))
        for start in range(0, len(new), 2000):
            pieces = new[start : start + 2000]
            # Byte 255 occurs in no UTF-8 text, so it can part the pieces while their bytes become characters.
            signs = b"\xff".join(map(str.encode, pieces)).decode("latin-1").translate(self.signs).split(self.signs[255])
            code = self.model.encode(signs, is_pretokenized=True, add_special_tokens=False)
            ids, piece_of = array("i", code.ids).tobytes(), np.array(code.word_ids)
            ends = (4 * np.append(np.flatnonzero(np.diff(piece_of)) + 1, len(piece_of))).tolist()
            self.cache.update(zip(pieces, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, pieces)), np.int32) for pieces in cut]

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and one past the last character that each token's bytes touch."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte; continuation bytes share theirs
        ends = np.cumsum(self.token_size[ids])
        return character[ends - self.token_size[ids]], character[ends - 1] + 1

    def decode(self, ids) -> bytes:
        """The bytes of the tokens joined, so that characters split between tokens come out whole."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", offsets: bool = True, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` and, if asked for, ``token_starts`` and ``token_ends`` in characters.

    With ``decoded``, the ids are decoded in the same pass, which lets a caller verify the round trip
    without a second group of Python workers.

    A null or empty text has no tokens.  Other columns stay, also repeated rows;
    columns that already bear the new names are replaced.
    """
    kinds = {"token_ids": T.ArrayType(T.IntegerType())}
    if offsets:
        kinds |= {"token_starts": kinds["token_ids"], "token_ends": kinds["token_ids"]}
    if decoded:
        kinds["decoded"] = T.BinaryType()
    kept = docs.drop(*kinds)
    schema = T.StructType([*kept.schema.fields, *(T.StructField(name, kind) for name, kind in kinds.items())])
    place = kept.columns.index(text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(rank_file)
        for batch in batches:
            for part in _parts(batch, place):
                texts = [value or "" for value in part.column(place).to_pylist()]
                ids = bpe.encode(texts)
                columns = [_lists(ids)]
                if offsets:
                    spans = [bpe.offsets(value, own) for value, own in zip(texts, ids, strict=True)]
                    columns += [_lists([span[side] for span in spans]) for side in (0, 1)]
                if decoded:
                    columns.append(pa.array([bpe.decode(own.tolist()) for own in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *kinds])
        bpe.cache.clear()  # the worker goes on to other tasks

    return map_texts(kept, encoded, schema)


def decode(docs: DataFrame, rank_file: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of each row's token ids; null ids give no bytes."""
    kept = docs.drop("decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])
    place = kept.columns.index(ids)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(rank_file)
        for batch in batches:
            values = pa.array([bpe.decode(own or []) for own in batch.column(place).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "decoded"])

    return map_texts(kept, decoded, schema)


def count_tokens(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Replace the text column by ``n_tokens``, its encoded length."""
    kept = [name for name in docs.columns if name not in (text, "n_tokens")]
    schema = T.StructType([*(docs.schema[name] for name in kept), T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(rank_file)
        for batch in batches:
            for part in _parts(batch, 0):
                codes = bpe.encode([value or "" for value in part.column(0).to_pylist()])
                lengths = pa.array([len(ids) for ids in codes], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], lengths], [*kept, "n_tokens"])
        bpe.cache.clear()

    return map_texts(docs.select(F.col(text).alias("text"), *kept), counted, schema)


def _parts(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the token lists of a part stay small."""
    for start, stop in slices(batch.column(place)):
        yield batch.slice(start, stop - start)


def _lists(values: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(values).astype(np.int32)))
