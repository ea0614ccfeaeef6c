"""Web archives: a deterministic sharded WARC writer and its reader.

Pages are sorted by id within shards of about equal size.  A shard rolls to a new file when the
next record would take its compressed size past the limit.  Repeated payloads become revisit records.
Each task writes under a temporary name and reports its files; the table of reports
holds those of successful attempts only, and the files it lists are then renamed.  Readers go
by the manifest, so files of lost attempts are never read.  The same pages give the
same files, byte for byte.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ranges import key_ranges
from tallyhouse.llm.text_arrays import map_texts
from tallyhouse.session import saved

SHARD_BYTES = 256 << 20  # of payload, before compression; one task writes a shard
FILE_BYTES = 16 << 20  # compressed, so a shard usually fills several files
LEAST_REVISIT = 1000
WARC_DATE = "2026-01-01T00:00:00Z"
MANIFEST = "file string, temporary string, records long, bytes long, sha1 string"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri)))


def _base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str = WARC_DATE) -> bytes:
    """One record as a gzip member.  ``digest`` is the payload's SHA-1 in hex; ``original`` makes it a revisit."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda sign: f"%{ord(sign[0]):02X}", url or f"urn:page:{page}"),
        "WARC-Payload-Digest": _base32(bytes.fromhex(digest)),
        "WARC-Block-Digest": _base32(hashlib.sha1(block).digest()),
        **({} if original is None else {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{original}>"}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


class _Files:
    """The open file of a task, and a row for each one closed."""

    def __init__(self, folder: str, limit: int):
        self.store, self.folder = _store(folder)
        self.limit, self.out, self.rows = limit, None, []
        self.store.create_dir(f"{self.folder}/writing", recursive=True)

    def add(self, shard: int, member: bytes) -> None:
        if self.out and (shard != self.shard or self.size + len(member) > self.limit):
            number = self.number + 1 if shard == self.shard else 0
            self.close()
            self.open(shard, number)
        elif not self.out:
            self.open(shard, 0)
        self.out.write(member)
        self.sum.update(member)
        self.size, self.records = self.size + len(member), self.records + 1

    def open(self, shard: int, number: int) -> None:
        self.shard, self.number, self.size, self.records, self.sum = shard, number, 0, 0, hashlib.sha1()
        self.name = f"pages-{shard:06d}-{number:05d}.warc.gz"
        self.temporary = f"writing/{self.name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.rows.append((self.name, self.temporary, self.records, self.size, self.sum.hexdigest()))
            self.out = None


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, original) of every page whose payload a page of larger id holds too."""
    size = F.octet_length("html")
    sums = pages.where((size >= LEAST_REVISIT) & F.col("page_id").isNotNull()).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    repeated = sums.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("first")).where("first < original")
    return sums.join(repeated.drop("first"), "digest").where("page_id < original").select("page_id", "digest", "original").distinct()


def write(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write (page_id, url, html) into ``folder`` and return the manifest: file, records, bytes, sha1.

    The folder must be new and shared by all executors.  A null html is an empty payload.  Rows that share an id
    become records that share one.  Pages without an id come first and are always responses.
    An empty table gives no file.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    shards = key_ranges(rows, "page_id", F.octet_length("html") + 500, shard_bytes)
    digest = F.sha1(F.col("html").cast("binary")).alias("digest")
    # A revisit's original is sent as a row of its own, sorted just before the page, so pages move only once.
    notes = revisits(rows).select(shards.number.alias("shard"), "page_id", "digest", "original", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    records = rows.select(shards.number.alias("shard"), "page_id", digest, F.lit(None).cast("long").alias("original"), "url", "html")
    ordered = notes.union(records).repartitionById(shards.count, "shard").sortWithinPartitions(
        "shard", "page_id", "digest", F.desc_nulls_last("original"), "url"
    )

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, noted = _Files(folder, file_bytes), (None, None, None)
        for batch in batches:
            columns = [column if name in ("url", "html") else column.to_pylist() for name, column in zip(batch.schema.names, batch.columns, strict=True)]
            for shard, page, own, original, url, html in zip(*columns, strict=True):
                if original is not None:
                    noted = page, own, original
                    continue
                seen = noted[2] if noted[:2] == (page, own) else None
                files.add(shard, record(page, url.as_py(), html.as_py().encode(), own, seen))
        files.close()
        if files.rows:
            names = ["file", "temporary", "records", "bytes", "sha1"]
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*files.rows, strict=True)), strict=True)))

    reported = saved(map_texts(ordered, written, MANIFEST), "warc-reports")

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # a repeated attempt finds the file renamed already
                if store.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                    store.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    return saved(reported.mapInArrow(renamed, MANIFEST).drop("temporary"), "warc-manifest")


def _members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            parts.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []


def parse(data: bytes) -> dict:
    """The fields of one record; fails if a payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:None>").removeprefix("<urn:page:").removesuffix(">")
        return None if number == "None" else int(number)

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": kind,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
        "refers_to": page("WARC-Refers-To"), "payload": payload if kind == "response" else None,
    }


def read(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the files that ``manifest`` lists; a revisit has the size and digest of the full payload, but no payload."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64()}
    schema = pa.schema(kinds | ({"payload": pa.binary()} if payloads else {}))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        rows.append(parse(member))
                        held += len(member) if payloads else 500
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    fields = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    files = manifest.select("file").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(parsed, fields + ", payload binary" * payloads)
