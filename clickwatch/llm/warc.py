"""Web archives (WARC 1.1) as a Spark data source, and pages written to them without repeats.

``read_archive`` plans one task per group of files. A task parses each record's
headers first and tests the query's conditions on record type and headers there; it
skips the payload of a record that fails them, and of every record when the chosen
columns need none. Archives with one gzip member a record and plain ones can be read.

``archive_records`` turns pages into records: of pages with equal payloads the one
with the largest id is a ``response``, the others are ``revisit`` records that refer
to it and hold no payload. ``write_archive`` writes such records. A list of files,
written when all tasks are done, makes them visible; what a lost task left is never read.

Defined cases: a null payload is an empty one; a null address leaves out its header;
line breaks within a header become spaces; a table without rows gives an archive without
records; columns beyond those named here are ignored; where payloads are read, a record that
ends early stops the read with the file's name.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from gzip import GzipFile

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
    IsNotNull,
    IsNull,
    StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, intact boolean, payload binary"
)
# Columns that need the payload itself.
FROM_PAYLOAD = {"intact", "payload"}
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES, BATCH_BYTES, FILE_BYTES = 128 << 20, 8 << 20, 1 << 30
FILE_LIST = "files-"

TESTS: dict[type, Callable[[str | None, Filter], bool]] = {
    EqualTo: lambda value, test: value is not None and value == test.value,
    In: lambda value, test: value is not None and value in test.value,
    StringStartsWith: lambda value, test: value is not None and value.startswith(test.value),
    IsNull: lambda value, test: value is None,
    IsNotNull: lambda value, test: value is not None,
}


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case; a line that begins with a space goes on the last."""
    found, name = {}, None
    while line := stream.readline().rstrip(b"\r\n"):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            found[name] = f"{found[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def _split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """An HTTP message's headers and its body."""
    head, _, body = block.partition(b"\r\n\r\n")
    return _headers(io.BytesIO(head.partition(b"\r\n")[2] + b"\r\n\r\n")), body


def read_records(stream: io.BufferedIOBase, wanted: Callable[[dict], bool], payloads: bool) -> Iterator[dict]:
    """The wanted records of an open archive as rows of ``SCHEMA``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        headers = _headers(stream)
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        left = int(headers["content-length"])
        if wanted(row):
            http = headers.get("content-type", "").startswith("application/http")
            row |= {"payload_bytes": left, "intact": None, "payload": None}
            if http and not payloads:
                # The body's length stands in the first lines.
                first = stream.readline()
                start = _Counted(stream)
                told = _headers(start).get("content-length", 0)
                left -= len(first) + start.count
                row["payload_bytes"] = int(told) if row["record_type"] == "revisit" else left
            elif payloads:
                block = stream.read(left)
                if len(block) < left:
                    raise ValueError(f"record {row['record_id']} ends early")
                left = 0
                answer, body = _split_http(block) if http else ({}, block)
                if row["record_type"] == "revisit":
                    row["payload_bytes"] = int(answer.get("content-length", 0))
                else:
                    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    row |= {"payload_bytes": len(body), "payload": body}
                    row["intact"] = row["payload_digest"] and row["payload_digest"] == digest
            yield row
        stream.seek(left, io.SEEK_CUR)


class _Counted:
    """Lines of a stream, with the number of bytes read so far."""

    def __init__(self, stream: io.BufferedIOBase):
        self.stream, self.count = stream, 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.count += len(line)
        return line


def _folder(options: dict) -> tuple[fs.FileSystem, str]:
    path = options["path"]
    # Spark also writes file:/folder, with one slash.
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


@dataclass
class FileGroup(InputPartition):
    files: list[str]


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict, columns: list[str], arrow: pa.Schema):
        self.options, self.columns, self.arrow = options, columns, arrow
        self.tests: list[tuple[str, Filter]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if type(test) in TESTS and test.attribute[0] in HEADERS:
                self.tests.append((test.attribute[0], test))
            else:
                yield test

    def partitions(self) -> list[FileGroup]:
        store, folder = _folder(self.options)
        found = {info.base_name: info for info in store.get_file_info(fs.FileSelector(folder)) if info.is_file}
        lists = [info for name, info in found.items() if name.startswith(FILE_LIST)]
        if lists:
            names = [name for info in lists for name in json.loads(store.open_input_stream(info.path).read())]
        else:
            names = [name for name in found if name.endswith((".warc", ".warc.gz"))]
        groups, size = [FileGroup([])], 0
        for name in sorted(names, key=lambda name: found[name].size):
            if groups[-1].files and size + found[name].size > READ_BYTES:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].files.append(found[name].path)
            size += found[name].size
        return groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        store, _ = _folder(self.options)
        payloads = bool(FROM_PAYLOAD & set(self.columns))
        rows, size = [], 0
        for path in partition.files:
            with store.open_input_file(path) as raw:
                stream = GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                try:
                    for row in read_records(stream, self._wanted, payloads):
                        size += len(row["payload"] or b"") + 500
                        rows.append({name: row[name] for name in self.columns})
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, self.arrow)
                            rows, size = [], 0
                except (ValueError, EOFError) as error:
                    raise ValueError(f"{path}: {error}") from error
        yield pa.RecordBatch.from_pylist(rows, self.arrow)

    def _wanted(self, row: dict) -> bool:
        return all(TESTS[type(test)](row[name], test) for name, test in self.tests)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.options = options

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _folder(self.options)
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(_member(_record(row)))
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _folder(self.options)
        names = [name for message in messages if message for name in message.files]
        with store.open_output_stream(f"{folder}/{FILE_LIST}{uuid.uuid4().hex}") as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to do: files that no list names are never read."""


def _member(data: bytes) -> bytes:
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def _record(row: dict) -> bytes:
    """A record's bytes: headers, then the HTTP answer with its payload, which revisits leave out."""
    payload = row["payload"] or b""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": REVISIT_PROFILE if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(answer) + len(payload)),
    }
    lines = [f"{name}: {re.sub(r'[\r\n]+', ' ', value)}\r\n" for name, value in headers.items() if value is not None]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n", answer]).encode() + payload + b"\r\n\r\n"


class WarcSource(DataSource):
    """The format ``warc``; option ``path`` names the folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        from pyspark.sql.pandas.types import to_arrow_schema

        return ArchiveReader(dict(self.options), schema.fieldNames(), to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose another folder")
        return ArchiveWriter(dict(self.options))


def read_archive(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of all archives in a folder; ``columns`` is the part of ``SCHEMA`` that is needed."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(path)


def write_archive(records: DataFrame, path: str) -> None:
    """Add records, as ``archive_records`` gives them, to the folder ``path`` as new archives."""
    store, folder = _folder({"path": path})
    store.create_dir(folder)
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def base32(sha1_hex: Column) -> Column:
    """A SHA-1 in hex as upper-case base32: each five hex digits are four characters."""
    parts = [F.lpad(F.conv(F.substring(sha1_hex, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_records(pages: DataFrame, prefix: str = "urn:page:") -> DataFrame:
    """Pages (``page_id long, url string, html string``) as records, each payload kept once.

    Only digests and ids are grouped; a payload that a third of all pages share is one
    row of that table, and Spark splits the join's large partitions.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.unhex(F.sha1(payload)).alias("sha1"))
    shared = rows.groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    again = F.col("kept").isNotNull() & (F.col("kept") != F.col("page_id"))
    return rows.join(shared, "sha1", "left").select(
        F.concat(F.lit(prefix), "page_id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(again, F.concat(F.lit(prefix), "kept")).alias("refers_to"),
        base32(F.hex("sha1")).alias("payload_digest"),
        F.octet_length("html").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("html").cast("binary")).alias("payload"),
    )
