"""Web archives (WARC 1.1) as a Spark data source named ``warc``, read and written by the tasks.

Each record is a gzip member of its own that states its compressed length (the skip-lengths field of the
WARC standard's annex), so a reader unpacks a record's headers, tests the pushed-down conditions on them, and
steps over a payload that nobody asked for without unpacking it. Archives of other writers, which state no such length or
aren't compressed at all, are read from front to end.
"""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from marketgraph.llm.common import stored, with_group
from marketgraph.session import work_dir
from marketgraph.sources.tables import read_table

#: Column and header of each field. The length of the whole payload is an extension field.
FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload binary"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member's first bytes, with an extra field of 12 bytes: its compressed and its full length.
MEMBER = struct.Struct("<4B I 2B H 2s H 2I")


def record(fields: dict[str, str | None], payload: bytes | None) -> bytes:
    """One compressed record. A revisit has no payload of its own."""
    lines = ["WARC/1.1", *(f"{FIELDS[c]}: {' '.join(v.split())}" for c, v in fields.items() if v is not None)]
    if fields["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT}")
    block = HTTP_HEAD + (payload or b"")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    whole = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    data = packer.compress(whole) + packer.flush()
    head = MEMBER.pack(0x1F, 0x8B, 8, 4, 0, 0, 255, 12, b"sl", 8, MEMBER.size + len(data) + 8, len(whole) & 0xFFFFFFFF)
    return head + data + struct.pack("<2I", zlib.crc32(whole), len(whole) & 0xFFFFFFFF)


def parse_head(head: bytes) -> tuple[dict, int]:
    """The columns that a record's header lines give, others null, and the length of its block."""
    columns, size = {h.lower(): c for c, h in FIELDS.items()}, 0
    row = dict.fromkeys(columns.values()) | {"payload": None}
    for line in head.decode("utf-8", "replace").splitlines()[1:]:
        name, _, value = line.partition(":")
        size = int(value) if name.lower() == "content-length" else size
        if name.lower() in columns:
            row[columns[name.lower()]] = value.strip()
    return row, size


def payload_of(block: bytes) -> bytes:
    """A response's block without its HTTP headers, if it has any."""
    return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """A partition for each file. Equality conditions on header columns are tested before a payload is unpacked."""

    def __init__(self, options: dict):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                own = self.wanted.setdefault(f.attribute[0], values)
                own &= values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        where, folder = fs.FileSystem.from_uri(self.path)
        files = where.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        return [Archive(x.path) for x in sorted(files, key=lambda x: x.path) if x.path.endswith((".warc.gz", ".warc"))] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([*((c, pa.string()) for c in FIELDS), ("payload", pa.binary())])
        rows: list[dict] = []
        size = 0
        for row in self.records(partition.path) if partition.path else ():
            rows.append(row)
            size += len(row["payload"] or b"")
            if size > 8 << 20 or len(rows) == 5000:
                yield pa.RecordBatch.from_pylist(rows, kinds)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)

    def wants(self, row: dict) -> bool:
        return all(row[c] in values for c, values in self.wanted.items())

    def records(self, path: str) -> Iterator[dict]:
        where, _ = fs.FileSystem.from_uri(self.path)
        with where.open_input_file(path) as f:
            at, end = 0, f.size()
            while at < end:
                f.seek(at)
                start = f.read(4096)
                if start[:2] != b"\x1f\x8b" or not start[3] & 4 or start[12:14] != b"sl":
                    f.seek(at)
                    yield from self.streamed(gzip.GzipFile(fileobj=f) if start[:2] == b"\x1f\x8b" else f)
                    return
                length = MEMBER.unpack_from(start)[-2]
                unpack = zlib.decompressobj(-15)
                text = unpack.decompress(start[MEMBER.size:], 16384)
                while b"\r\n\r\n" not in text:  # headers longer than usual
                    text += unpack.decompress(unpack.unconsumed_tail or f.read(4096), 16384)
                head, block = text.split(b"\r\n\r\n", 1)
                row, size = parse_head(head)
                if self.wants(row):
                    if self.payload and row["record_type"] == "response":
                        left = unpack.unconsumed_tail + f.read(max(0, at + length - f.tell()))
                        row["payload"] = payload_of((block + unpack.decompress(left))[:size])
                    yield row
                at += length

    def streamed(self, source: io.IOBase) -> Iterator[dict]:
        """The records of an archive without lengths. Blocks that nobody asked for are passed over a piece at a time."""
        lines = io.BufferedReader(source, 1 << 20)
        while line := lines.readline():
            if not line.strip():
                continue
            head = line
            while (line := lines.readline()).strip():
                head += line
            row, size = parse_head(head)
            wanted = self.wants(row)
            if wanted and self.payload and row["record_type"] == "response":
                row["payload"] = payload_of(lines.read(size))
            else:
                while size > 0 and (passed := len(lines.read(min(size, 1 << 20)))):
                    size -= passed
            if wanted:
                yield row


@dataclass
class Written(WriterCommitMessage):
    draft: str
    final: str


class WarcWriter(DataSourceArrowWriter):
    """A file for each task, which gets its final name only when all tasks have ended well."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        where, folder = fs.FileSystem.from_uri(self.path)
        where.create_dir(folder, recursive=True)
        task = TaskContext.get()
        final = f"{folder}/part-{task.partitionId():05d}.warc.gz"
        draft = f"{final}.{task.taskAttemptId()}"
        with where.open_output_stream(draft, compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    out.write(record({c: row[c] for c in FIELDS}, row["payload"]))
        return Written(draft, final)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        where, _ = fs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            where.move(m.draft, m.final)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        where, _ = fs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            where.delete_file(m.draft)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload``: false to read headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``, a row each; see SCHEMA."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least: int = 100, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages``, its payload the html in UTF-8; null counts as empty.

    Of rows with equal payloads of at least ``least`` bytes, the one with the smallest id is a response, the
    others are revisits that refer to it and hold no payload. Rows repeated with their id are written each
    time, all as the same kind of record. Rows without an id are responses without a record id. An empty table writes no record.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumns({"bytes": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    keys = stored(pages.where(F.col("bytes") >= least).select("id", "digest"), "payload-digests")
    met = with_group(keys, ["digest"], F.col("id"), {"first": F.min("id")}, {"first": lambda n: F.min(n)})
    again = met.where("id != first").select("id", "first").distinct()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    rows = pages.join(again, "id", "left").select(
        name("id").alias("record_id"), F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.lit(date).alias("date"), "target_uri", name("first").alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.col("bytes").cast("string").alias("payload_length"), F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcSource)
    rows.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and what it revisits."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    back = read_archives(spark, path)
    number = lambda c: F.regexp_extract(c, "page:(-?[0-9]+)", 1).try_cast("long")
    return back.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
