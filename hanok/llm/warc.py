"""Web archives (WARC) as a Spark data source, read and written in parallel.

Every record is a gzip member of its own.  Members written here carry their
compressed length in the gzip header, so a reader can step over a record after
its headers; members from elsewhere are decompressed and dropped piece by piece.
"""

from __future__ import annotations

import datetime
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from hanok.llm.tables import stored

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"

_PIECE = 1 << 16
_BATCH_BYTES = 16 << 20


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives in a folder, one partition per file.

    Equality, ``isin`` and prefix conditions on header columns are tested on a
    record's headers before its payload is decoded.  Without ``payload`` no
    payload is.  The payload of an HTTP message is its body, that of any other
    record its whole block; a revisit has none, but keeps the length.  Header
    names are read in any case.  A folder without archives gives no records.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with the columns of the source, one archive per partition."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def archive(pages: DataFrame, path: str, min_revisit_bytes: int = 100) -> None:
    """Archive ``page_id``, ``url`` and ``html`` as one record each, storing equal payloads once.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is a response and the others are revisits of it; rows
    that repeat that id are responses too.  A null ``html`` is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "payload_length": F.octet_length("payload").cast("long")}
    )
    large = pages.where(F.col("payload_length") >= min_revisit_bytes).groupBy("digest")
    first = large.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(stored(first, "archives"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    records = pages.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        _named("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, _named("first")).alias("refers_to"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def _named(page: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.col(page).cast("string"))


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{os.path.abspath(path)}")


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith)) and test.attribute[0] in HEADERS:
                self.tests.append((type(test).__name__, HEADERS[test.attribute[0]].lower(), test.value))
            else:
                yield test

    def partitions(self) -> list[ArchiveFile]:
        store, root = _located(self.path)
        return [ArchiveFile(f.path) for f in store.get_file_info(fs.FileSelector(root)) if f.path.endswith(".warc.gz")]

    def wanted(self, headers: dict[str, str]) -> bool:
        for kind, name, value in self.tests:
            own = _bare(headers.get(name))
            if own is None or not (own == value if kind == "EqualTo" else own in value if kind == "In" else own.startswith(value)):
                return False
        return True

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's single partition of a source without any
            return
        store, _ = _located(self.path)
        names = [*HEADERS, "payload_length", "payload"]
        types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        rows, held = [], 0
        with store.open_input_file(partition.path) as file:
            for headers, block in self.records(file):
                values = [_bare(headers.get(name.lower())) for name in HEADERS.values()]
                rows.append((*values, *self.payload_of(headers, block)))
                held += len(block)
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    def payload_of(self, headers: dict[str, str], block: bytes) -> tuple[int, bytes | None]:
        """Length of a record's payload, and the payload itself if it is wanted and there."""
        size, revisit = _block_size(headers), headers.get("warc-type") == "revisit"
        if _is_http(headers):
            http, end, block = block.partition(b"\r\n\r\n")
            size -= len(http) + len(end)
            told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size = int(told[1]) if revisit and told else size
        return size, block if self.payload and not revisit else None

    def records(self, file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
        """Headers and block of the wanted records; without payloads, the block ends after its HTTP headers."""
        at, end = 0, file.size()
        while at < end:
            file.seek(at)
            piece = file.read(_PIECE)
            stored_size = _member_size(piece)
            member, fed = zlib.decompressobj(31), len(piece)
            text = member.decompress(piece, _PIECE)

            def more() -> bytes:
                nonlocal fed
                new = member.unconsumed_tail
                if not new:
                    new = file.read(_PIECE)
                    fed += len(new)
                    if not new:
                        raise ValueError("the archive ends within a record")
                return member.decompress(new, _PIECE)

            while b"\r\n\r\n" not in text and not member.eof:
                text += more()
            head, _, block = text.partition(b"\r\n\r\n")
            lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
            headers = {name.strip().lower(): value.strip() for name, _, value in lines}
            wanted = self.wanted(headers)
            parts = [block]

            def needed() -> bool:
                return wanted and (self.payload or _is_http(headers) and b"\r\n\r\n" not in parts[0])

            while not member.eof and (needed() or stored_size is None):
                new = more()
                if not needed():
                    continue
                if self.payload:
                    parts.append(new)
                else:
                    parts[0] += new
            at += stored_size or fed - len(member.unused_data)
            if wanted:
                yield headers, b"".join(parts)[: _block_size(headers)]


def _block_size(headers: dict[str, str]) -> int:
    return int(headers.get("content-length", 0))


def _is_http(headers: dict[str, str]) -> bool:
    """Whether a record's block is an HTTP message; by its kind if the record doesn't say."""
    told = headers.get("content-type", "").lower()
    return told.startswith("application/http") or not told and headers.get("warc-type") in ("response", "request", "revisit")


def _bare(value: str | None) -> str | None:
    return value[1:-1] if value and value[0] == "<" else value


def _member_size(start: bytes) -> int | None:
    """Length of a gzip member from its header's ``sl`` field, where it has one."""
    if len(start) >= 24 and start[3] & 4 and start[12:16] == b"sl\x08\x00":
        return struct.unpack("<I", start[16:20])[0]
    return None


def _member(data: bytes) -> bytes:
    """One gzip member whose header tells its compressed and full length."""
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", 12) + b"sl\x08\x00"
    sizes = struct.pack("<II", (len(head) + 8 + len(body) + 8) & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return head + sizes + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes an archive aside; the driver moves those of successful tasks into place."""

    def __init__(self, path: str):
        self.path = path
        self.aside = f"_writing-{uuid.uuid4().hex}"
        self.date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _located(self.path)
        store.create_dir(f"{root}/{self.aside}", recursive=True)
        name, file = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for row in batch.to_pylist():
                file = file or store.open_output_stream(f"{root}/{self.aside}/{name}", compression=None)
                file.write(_member(self.record(row)))
        if file:
            file.close()
        return Written(name if file else None)

    def record(self, row: dict) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n"
        block = http.encode() + (row["payload"] or b"")
        lines = ["WARC/1.1", f"WARC-Date: {self.date}"]
        for name, header in HEADERS.items():
            if row[name] is not None:
                value = re.sub(r"[\x00-\x1f\x7f]+", lambda found: "".join(f"%{ord(c):02X}" for c in found[0]), row[name])
                lines.append(f"{header}: <{value}>" if name in ("record_id", "refers_to") else f"{header}: {value}")
        if row["record_type"] == "revisit":
            lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
        return "\r\n".join(lines).encode() + block + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _located(self.path)
        store.create_dir(root, recursive=True)
        for message in messages:
            if message and message.name:
                store.move(f"{root}/{self.aside}/{message.name}", f"{root}/{message.name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        store, root = _located(self.path)
        if store.get_file_info(f"{root}/{self.aside}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.aside}")
