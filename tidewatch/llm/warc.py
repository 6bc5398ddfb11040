"""WARC archives as a Spark data source, and web pages archived without repeated payloads.

    spark.dataSource.register(WarcSource)
    spark.read.format("warc").load(folder)

Payloads are kept as compressed HTTP bodies. Each archive file is one partition. A record's headers are read first; where a pushed-down
filter on the record type or another header rejects it, its payload is skipped unread.
With `.option("payload", "false")` payloads are never read and come as null.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import IO

import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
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

from tidewatch.llm.columns import attach, text_of

#: Columns and the record headers they hold. Other headers are neither read nor written.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
#: Says of a revisit record that its payload is that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION = b"WARC/1.1\r\n"
HTTP_TYPE = b"Content-Type: application/http; msgtype=response\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a URI or a local path."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def http_body(message: bytes) -> bytes:
    head, _, body = message.partition(b"\r\n\r\n")
    return gzip.decompress(body) if b"content-encoding: gzip" in head.lower() else body


def read_records(stream: IO[bytes], wanted, with_payload: bool) -> Iterator[tuple]:
    """Records as tuples in the order of SCHEMA; `wanted` judges a record by its headers."""
    names = {h.lower(): c for c, h in HEADERS.items()}
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        found, size, http = {}, 0, False
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            if name.lower() == "content-length":
                size = int(value)
            elif name.lower() == "content-type":
                http = value.strip().startswith("application/http")
            elif name.lower() in names:
                found[names[name.lower()]] = value.strip()
        if wanted(found) and with_payload:
            block = stream.read(size)
            yield (*map(found.get, HEADERS), http_body(block) if http else block)
        else:
            stream.seek(size, 1)
            if wanted(found):
                yield (*map(found.get, HEADERS), None)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        kinds = {EqualTo: "equal", In: "in", StringStartsWith: "start"}
        for f in filters:
            if type(f) in kinds and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((kinds[type(f)], f.attribute[0], f.value))
            else:
                yield f

    def _wanted(self, headers: dict) -> bool:
        for kind, column, value in self.tests:
            held = headers.get(column)
            if held is None or not (held == value if kind == "equal" else held in value if kind == "in" else held.startswith(value)):
                return False
        return True

    def partitions(self) -> list[InputPartition]:
        system, folder = open_folder(self.folder)
        files = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [ArchiveFile(f.path) for f in sorted(files, key=lambda f: f.path) if f.path.endswith((".warc", ".warc.gz"))] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition.path:
            system, _ = open_folder(self.folder)
            with io.BufferedReader(system.open_input_file(partition.path), 1 << 20) as raw:
                stream = gzip.open(raw) if partition.path.endswith(".gz") else raw
                yield from read_records(stream, self._wanted, self.with_payload)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes `SCHEMA` rows. Files get their final names only when the whole job has
    succeeded, so a failed or repeated task never leaves records behind."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.most_bytes = int(options.get("maxFileBytes", 128 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_folder(self.folder)
        system.create_dir(folder)
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size >= self.most_bytes:
                    if out:
                        out.close()
                    files.append(f"{folder}/{uuid.uuid4().hex}.part")
                    out, size = system.open_output_stream(files[-1]), 0
                payload = row.pop("payload")
                block = b"" if payload is None else HTTP_HEAD + gzip.compress(payload, 1)
                row["date"] = row.get("date") or now
                head = "".join(f"{HEADERS[c]}: {v}\r\n" for c, v in row.items() if v is not None)
                record = VERSION + head.encode() + HTTP_TYPE + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
                size += out.write(record)
        if out:
            out.close()
        return Written(files)

    def _finish(self, messages: list[WriterCommitMessage | None], act) -> None:
        system, _ = open_folder(self.folder)
        for m in messages:
            for f in m.files if m else ():
                act(system, f)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self._finish(messages, lambda system, f: system.move(f, f.removesuffix(".part") + ".warc"))

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._finish(messages, lambda system, f: system.delete_file(f))


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make `format("warc")` known to the session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Rows for the WARC writer from `page_id, url, html`.

    Of pages with equal html of at least `min_bytes`, the one with the smallest `page_id`
    is a response holding the payload and the others are revisits that refer to it; all
    other pages are responses. Null html is an empty payload. Rows that repeat the smallest
    `page_id`, or have none in a group without any, are all responses.
    """
    # Header values are single lines, whatever a crawler has put into the URL.
    url = F.regexp_replace("url", r"[\x00-\x1F\x7F]", "")
    body = text_of("html").cast("binary")
    rows = pages.select("page_id", url.alias("target_uri"), body.alias("payload"), F.sha2(body, 256).alias("_digest"))
    rows = rows.withColumn("_size", F.octet_length("payload").cast("long"))
    first = rows.where(F.col("_size") >= min_bytes).groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    rows = attach(rows, first.where("_n > 1").drop("_n"), ["_digest"])
    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    return rows.select(
        urn("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, urn("_first")).alias("refers_to"),
        F.when(revisit, SAME_PAYLOAD).alias("profile"),
        F.concat(F.lit("sha256:"), "_digest").alias("payload_digest"),
        F.col("_size").cast("string").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """What page archives in `folder` hold, one row per record:
    `page_id, payload_bytes, payload_digest, record_type, refers_to`.

    Sizes and digests of responses are taken from their payloads, those of revisits from
    their headers, without reading further.
    """
    register(spark)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    records = spark.read.format("warc").load(folder)
    read = records.where("record_type = 'response'").select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    heads = spark.read.format("warc").option("payload", "false").load(folder).where("record_type = 'revisit'")
    seen = heads.select(
        "record_id",
        "record_type",
        "refers_to",
        F.col("payload_length").cast("long").alias("payload_bytes"),
        F.replace("payload_digest", F.lit("sha256:"), F.lit("")).alias("payload_digest"),
    )
    return read.unionByName(seen).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
