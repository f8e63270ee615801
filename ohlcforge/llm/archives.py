"""Web page archives: WARC records with their index, stored in ZIP files.

Each task writes its own files. A page whose payload another page already holds gets a revisit
record that refers to that page. For reading, only a file's directories and index are parsed; each
record is then read from its own byte range, so that one large file serves many tasks and nothing
is extracted.

Files are reached through ``pyarrow.fs`` by address, which every executor must be able to open.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import zipfile
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from typing import Any, NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.llm.staging import new_folder, stage
from ohlcforge.sources.tables import table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Compressed bytes after which a task begins another file.
FILE_BYTES = 64_000_000
#: Compressed bytes of records that one task reads, if there is enough for all of Spark's cores.
READ_BYTES = 128_000_000


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record(page_id: Any, url: str | None, payload: bytes, refers_to: Any, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'urn:unknown', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def _write_file(folder: str, records: list[bytes]) -> str:
    """One archive of these records; its name is new, so a task that runs twice leaves two files,
    of which the caller learns one."""
    out, index, at = io.BytesIO(), [], 0
    for record in records:
        index.append(json.dumps({"offset": at, "length": len(record)}))
        at += len(record)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(DATA, b"".join(records))
        archive.writestr(INDEX, "\n".join(index))
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid4().hex}.wacz"
    with files.open_output_stream(f"{path}/{name}") as stream:
        stream.write(out.getbuffer())
    return f"{folder}/{name}"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns (path) of the archives.

    Null html is an empty payload. Among equal payloads of at least ``min_revisit_bytes`` the page
    with the smallest id holds the payload and the others refer to it; rows that repeat that page,
    and rows where no page of equal payload has an id, hold it too. An empty table gives no files.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    long_enough = pages.where(F.length("payload") >= min_revisit_bytes)
    holders = long_enough.groupBy("digest").agg(F.min("page_id").alias("holder"), F.count("*").alias("n"))
    pages = pages.join(holders.where("n > 1").drop("n"), "digest", "left")
    pages = pages.select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records.append(_record(*row, date))
                size += len(records[-1])
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"path": [_write_file(folder, records)]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"path": [_write_file(folder, records)]})

    return stage(pages.mapInArrow(write, "path string"), "archive-list")


class Member(NamedTuple):
    """A file inside a ZIP file: where its bytes begin, how many there are, and how they are packed."""

    name: str
    start: int
    size: int
    method: int = zipfile.ZIP_STORED


def _read_member(file: pa.NativeFile, member: Member) -> bytes:
    file.seek(member.start)
    data = file.read(member.size)
    if member.method == zipfile.ZIP_DEFLATED:
        return zlib.decompress(data, -zlib.MAX_WBITS)
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed by method {member.method}, which is not supported")
    return data


def _index_lines(file: pa.NativeFile, members: list[Member]) -> Iterator[str]:
    """The lines of all indexes, packed by gzip or not. A summary of a packed index is none."""
    for member in members:
        if member.name.startswith("indexes/") and member.name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
            data = _read_member(file, member)
            yield from (gzip.decompress(data) if member.name.endswith(".gz") else data).decode().split("\n")


def _record_range(entry: dict, records: dict[str, Member]) -> tuple[int, int]:
    """Start and length of an index entry's record. Only an archive with one member of records may
    leave out its name."""
    name = entry.get("filename")
    if name is None and len(records) == 1:
        (name,) = records
    member = records.get(name) or records.get(f"archive/{name}")
    if member is None:
        raise ValueError(f"the index names {name}, which the archive does not hold")
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    return member.start + int(entry["offset"]), int(entry["length"])


def stored_members(file: pa.NativeFile) -> list[Member]:
    """The members of a ZIP file from its central directory, ZIP64 or not."""
    total = file.size()
    tail_at = max(0, total - 65_557)
    file.seek(tail_at)
    tail = file.read(total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no central directory")
    size, start = struct.unpack_from("<II", tail, end + 12)
    if (locator := tail[max(0, end - 20) : end]).startswith(b"PK\x06\x07"):
        file.seek(struct.unpack_from("<Q", locator, 8)[0])
        size, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(size), 0, []
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, full, n_name, n_extra, n_note, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        # Values that don't fit are all ones, and follow in the ZIP64 field in this order.
        while extra:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, local))
            extra = extra[4 + length :]
        file.seek(local + 26)
        found.append(Member(name, local + 30 + sum(struct.unpack("<HH", file.read(4))), packed, method))
        at += 46 + n_name + n_extra + n_note
    return found


def archive_index(archives: DataFrame) -> DataFrame:
    """(path, start, length): the byte range of every record of the archives at ``path``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    members = stored_members(file)
                    lines = [line for line in _index_lines(file, members) if "{" in line and line[0] != "!"]
                records = {m.name: m for m in members if m.name.startswith("archive/") and not m.name.endswith("/")}
                ranges = [_record_range(json.loads(line[line.index("{") :]), records) for line in lines]
                columns = [[path] * len(ranges), [r[0] for r in ranges], [r[1] for r in ranges]]
                kinds = pa.string(), pa.int64(), pa.int64()
                columns = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["path", "start", "length"])

    return archives.select("path").mapInArrow(read, "path string, start long, length long")


def _parse(record: bytes) -> dict:
    head, body = gzip.decompress(record).split(b"\r\n\r\n", 1)
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[: int(named["Content-Length"])].split(b"\r\n\r\n", 1)
    length = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    kind = named["WARC-Type"]
    digest = payload_digest(payload) if kind == "response" else named["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "page": named["WARC-Record-ID"][10:-1] or None,
        "url": named["WARC-Target-URI"],
        "record_type": kind,
        "payload_bytes": length,
        "payload_digest": digest,
        "refers_to": named.get("WARC-Refers-To", "")[10:-1] or None,
        "payload": payload if kind == "response" else None,
    }


def read_records(index: DataFrame) -> DataFrame:
    """The records in the byte ranges of an ``archive_index``. Ids are text; revisit records have no
    payload but the size and digest of the one that they refer to."""
    kinds = {"page": pa.string(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64()}
    schema = pa.schema({**kinds, "payload_digest": pa.string(), "refers_to": pa.string(), "payload": pa.binary()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for wanted in batch.slice(at, 256).to_pylist():
                    if wanted["path"] != path:
                        path = wanted["path"]
                        files, name = fs.FileSystem.from_uri(path)
                        file = files.open_input_file(name)
                    file.seek(wanted["start"])
                    rows.append(_parse(file.read(wanted["length"])))
                yield pa.RecordBatch.from_pylist(rows, schema)

    # Index rows are tiny, so the number of tasks follows from the records that they stand for.
    index = stage(index, "archive-index")
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // READ_BYTES + 1)
    return index.repartitionByRange(tasks, "path", "start").sortWithinPartitions("path", "start").mapInArrow(
        read,
        "page string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, "
        "payload binary",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archives back: what each record holds or refers to."""
    pages = table(spark, folder, "pages")
    records = read_records(archive_index(write_archives(pages, new_folder(pages, "archives"))))
    return records.select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
