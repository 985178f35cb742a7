"""Web archives (WARC 1.1) as a Spark data source, read and written.

``spark.read.format("warc").load(folder)`` plans one partition per archive
file, or per few small ones.  The headers of a record are parsed first, and
filters on header columns are applied to them; the payload of a record that is
not wanted is skipped without being decoded or copied.  With the option
``payload=false``, all payloads are skipped.

A writing task makes one archive file, each record compressed on its own.
Files appear under their final name only when the whole job succeeds, so lost
executors and repeated tasks leave no half archives behind.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = """
    record_type string, record_id string, refers_to string, target_uri string, date string,
    payload_digest string, payload_length long, payload binary
"""
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri", "date": "warc-date", "payload_digest": "warc-payload-digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALL_FILES_BYTES = 32_000_000
_SKIP_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(url: str | None, record_id: str, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """A response record, or without its payload a revisit record that refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()) or None, "WARC-Payload-Digest": payload_digest(payload),
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_headers(stream) -> dict[str, str] | None:
    """The next record's or message's header fields by lower-case name; None at the end of the file."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(stream, wanted: dict[str, set], with_payload: bool = True) -> Iterator[tuple]:
    """Rows of the records whose header columns have one of the ``wanted`` values."""
    while (headers := read_headers(stream)) is not None:
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        left = int(headers.get("content-length", 0))
        payload = None
        length = None
        if all(row[column] in values for column, values in wanted.items()):
            if "http" in headers.get("content-type", ""):
                start = stream.tell()
                length = int((read_headers(stream) or {}).get("content-length", 0))
                left -= stream.tell() - start
            if with_payload and row["record_type"] != "revisit":
                payload = stream.read(left)
                left, length = 0, len(payload)
                if row["payload_digest"] and row["payload_digest"] != payload_digest(payload):
                    raise ValueError(f"the payload of {row['record_id']} doesn't match its digest")
            yield (*row.values(), length, payload)
        while left:
            left -= len(stream.read(min(left, _SKIP_BYTES))) or left


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._with_payload = str(options.get("payload", "true")).lower() != "false"
        self._wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for item in filters:
            if isinstance(item, (EqualTo, In)) and len(item.attribute) == 1 and item.attribute[0] in HEADERS:
                values = set(item.value) if isinstance(item, In) else {item.value}
                self._wanted[item.attribute[0]] = values & self._wanted.get(item.attribute[0], values)
            else:
                yield item

    def partitions(self) -> list[InputPartition]:
        system, folder = pafs.FileSystem.from_uri(self._uri)
        groups, room = [], 0
        for info in sorted(system.get_file_info(pafs.FileSelector(folder)), key=lambda info: info.path):
            if info.base_name.endswith((".warc", ".warc.gz")):
                if room < info.size:
                    groups.append(_Files([]))
                    room = SMALL_FILES_BYTES
                groups[-1].paths.append(info.path)
                room -= info.size
        return groups or [_Files([])]  # without any partition Spark would still ask for one

    def read(self, partition: _Files) -> Iterator[tuple]:
        system, _ = pafs.FileSystem.from_uri(self._uri)
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                yield from read_records(stream, self._wanted, self._with_payload)


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of ``record_id``, ``refers_to``, ``target_uri`` and ``payload``."""

    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._job = f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = pafs.FileSystem.from_uri(self._uri)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            if out is None and batch.num_rows:
                system.create_dir(f"{folder}/{self._job}", recursive=True)
                out = system.open_output_stream(f"{folder}/{self._job}/{name}", compression=None)
            columns = [batch.column(c) for c in ("target_uri", "record_id", "refers_to", "payload")]
            for url, record_id, refers_to, payload in zip(*columns):
                record = format_record(url.as_py(), record_id.as_py(), refers_to.as_py(), payload.as_py() or b"", date)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(packer.compress(record) + packer.flush())
        if out is not None:
            out.close()
        return _Written(name if out is not None else None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = pafs.FileSystem.from_uri(self._uri)
        system.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.name:
                system.move(f"{folder}/{self._job}/{message.name}", f"{folder}/{message.name}")
        self._clean(system, folder)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clean(*pafs.FileSystem.from_uri(self._uri))

    def _clean(self, system: pafs.FileSystem, folder: str) -> None:
        if system.get_file_info(f"{folder}/{self._job}").type == pafs.FileType.Directory:
            system.delete_dir(f"{folder}/{self._job}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode append")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let it push filters down to it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` rows as archives, equal payloads once.

    Of pages with equal payloads, the one with the largest id is stored as a
    response; the others become revisit records that refer to it.  A null
    payload counts as empty.  Rows that repeat that id are responses too.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").alias("id"), F.col("url").cast("string").alias("target_uri"), payload.alias("payload"))
    keyed = rows.withColumn("key", F.sha2("payload", 256))
    stored = keyed.groupBy("key").agg(F.max("id").alias("stored"), F.min("id").alias("least")).filter("least < stored")
    name = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    (
        keyed.join(stored.select("key", "stored"), "key", "left")
        .select(
            name(F.col("id")).alias("record_id"), F.when(F.col("stored") != F.col("id"), name(F.col("stored"))).alias("refers_to"),
            "target_uri", "payload",
        )
        .write.format("warc").mode("append").save(folder)
    )


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The archived pages: ``page_id``, ``refers_to`` as a page id, and the other columns of the archive."""
    number = lambda name: F.regexp_extract(name, "([^:]*)$", 1).cast("long")
    records = spark.read.format("warc").load(folder)
    return records.select(number(F.col("record_id")).alias("page_id"), *[
        number(F.col(c)).alias(c) if c == "refers_to" else F.col(c) for c in records.columns if c != "record_id"
    ])
