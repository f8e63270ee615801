"""Token sequences in length-delimited binary files, with an index for reading them in any order.

A file is a row of records. Each has the payload's length (8 bytes), a masked CRC-32C of these bytes,
the payload, and a masked CRC-32C of the payload, all little-endian. This is the record format that
common training tools read. A payload holds a document's ids as numbers of 2 or 4 bytes.

The index is a table of its own. It says where each record lies, so that readers can shuffle
records, or start anywhere, without reading what comes before.

Files are reached through ``pyarrow.fs`` by address, which every executor must be able to open.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcforge.llm.encoding import default_tokenizer, encode
from ohlcforge.llm.staging import new_folder, stage
from ohlcforge.llm.words import slices
from ohlcforge.sources.tables import table

#: Bytes after which a task begins another file, and that one task reads.
FILE_BYTES, TASK_BYTES = 256_000_000, 32_000_000
#: Bytes of a record besides its payload, and those before the payload.
FRAME, HEAD = 16, 12
#: Bytes that one read fetches where records follow each other.
READ_BYTES = 4_000_000

_BLOCK = 256


def _crc_tables() -> np.ndarray:
    """What a byte adds to a CRC-32C that 0 to 3 more bytes follow."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = (first >> 1) ^ np.where(first & 1, np.uint32(0x82F63B78), np.uint32(0))
    tables = [first]
    for _ in range(3):
        tables.append((tables[-1] >> 8) ^ first[tables[-1] & 255])
    return np.stack(tables)


_TABLES = _crc_tables()


def _four_bytes(state: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The state after four more bytes, which have been added to it already."""
    return tables[3][state & 255] ^ tables[2][(state >> 8) & 255] ^ tables[1][(state >> 16) & 255] ^ tables[0][state >> 24]


def _block_tables() -> np.ndarray:
    """As ``_TABLES``, for a whole block of zeros."""
    state = np.arange(256, dtype=np.uint32) << np.array([[24], [16], [8], [0]], np.uint32)
    for _ in range(_BLOCK // 4):
        state = _four_bytes(state, _TABLES)
    return state


_SKIP = _block_tables()


def masked_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each span of the bytes ``data``, all at once.

    A span is cut into blocks from its end. Zeros before its first byte change nothing, once the
    starting value, which is all ones, is added to its first four bytes. What a shorter span leaves of
    the starting value is added at the end.
    """
    sizes = ends - starts
    blocks = -(-np.maximum(sizes, 4) // _BLOCK)
    last = np.cumsum(blocks)
    padded = np.zeros(int(last[-1]) * _BLOCK if len(last) else 0, np.uint8)
    for a, n, end in zip(starts.tolist(), sizes.tolist(), (last * _BLOCK).tolist(), strict=True):
        padded[end - n : end] = data[a : a + n]
        padded[end - n : min(end, end - n + 4)] ^= 255
    state = np.zeros(len(padded) // _BLOCK, np.uint32)
    for column in padded.view("<u4").reshape(-1, _BLOCK // 4).T:
        state = _four_bytes(state ^ column, _TABLES)
    # Longest first, so that spans with a block at some distance from their end come before others.
    order = np.argsort(-blocks, kind="stable")
    last, blocks, crc = last[order], blocks[order], np.zeros(len(order), np.uint32)
    for left in range(int(blocks[0]) if len(blocks) else 0, 0, -1):
        n = int(np.searchsorted(-blocks, -left, "right"))
        crc[:n] = _four_bytes(crc[:n], _SKIP) ^ state[last[:n] - left]
    out = np.empty(len(order), np.uint32)
    out[order] = ~crc
    out ^= np.where(sizes < 4, np.uint32(0xFFFFFFFF) >> (8 * np.minimum(sizes, 3)).astype(np.uint32), np.uint32(0))
    return ((out >> 15) | (out << 17)) + np.uint32(0xA282EAD8)


def frame(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The records of all sequences ``ids[first[i]:first[i + 1]]``, and where each begins and the last
    ends."""
    ends = first[1:] * ids.itemsize
    starts = first[:-1] * ids.itemsize
    sizes = ends - starts
    heads = sizes.astype("<u8").view(np.uint8)
    eight = np.arange(0, len(heads) + 1, 8)
    crcs = masked_crcs(heads, eight[:-1], eight[1:]), masked_crcs(ids.view(np.uint8), starts, ends)
    raw, parts = ids.tobytes(), []
    for a, b, of_length, of_data in zip(starts.tolist(), ends.tolist(), *(c.tolist() for c in crcs), strict=True):
        parts += [struct.pack("<QI", b - a, of_length), raw[a:b], struct.pack("<I", of_data)]
    return np.frombuffer(b"".join(parts), np.uint8), np.append(0, np.cumsum(sizes + FRAME))


def unframe(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the payloads of the records at ``starts`` begin and end, once all checksums hold."""

    def number(at: np.ndarray, kind: str) -> np.ndarray:
        size = np.dtype(kind).itemsize
        return np.ascontiguousarray(data[at[:, None] + np.arange(size)]).view(kind)[:, 0]

    begins = starts + HEAD
    good = masked_crcs(data, starts, starts + 8) == number(starts + 8, "<u4")
    if not good.all():
        raise ValueError("a record's length is damaged")
    ends = begins + number(starts, "<u8").astype(np.int64)
    if not (masked_crcs(data, begins, ends) == number(ends, "<u4")).all():
        raise ValueError("a record's payload is damaged")
    return begins, ends


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    id_bytes: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write the ids of every text, then ``end_id``, to files in ``folder``; returns their index.

    The index has a row per record: the document's id, ``start`` (the tokens of all records before it),
    ``n_tokens``, and the record's place, ``file``, ``offset`` and ``size``. Records lie in ascending
    order of document ids, nulls first, over all files. Rows with equal ids follow each other; null
    and empty texts have ``end_id`` only. ``id_bytes`` is 2 or 4; ids that don't fit are an error.
    Other columns are not used. An empty table gives no files and an empty index.

    A task that runs twice leaves a file of another name, of which the index knows nothing.
    """
    number = {2: "<u2", 4: "<u4"}[id_bytes]
    columns = {"part": pa.int64(), "file": pa.string(), "offset": pa.int64(), "size": pa.int64()}
    columns |= {"n_tokens": pa.int64(), "before": pa.int64()}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        part, out, at, tokens = TaskContext.get().partitionId() << 24, None, 0, 0
        try:
            for batch in batches:
                for rows in slices(batch, 1):
                    if out is None:
                        files.create_dir(path, recursive=True)
                        name = f"{uuid4().hex}.tfrecord"
                        out, at, tokens = files.open_output_stream(f"{path}/{name}"), 0, 0
                    found = encode(rows.column(1), tokenizer)
                    ids = np.insert(found.ids, found.first[1:], end_id)
                    if len(ids) and int(ids.max()) >= 1 << 8 * id_bytes:
                        raise ValueError(f"ids up to {ids.max()} don't fit into {id_bytes} bytes")
                    first = found.first + np.arange(len(found.first))
                    data, starts = frame(ids.astype(number), first)
                    out.write(data)
                    n = len(rows)
                    values = [[part] * n, [f"{folder}/{name}"] * n, at + starts[:-1], np.diff(starts)]
                    values += [np.diff(first), tokens + first[:-1]]
                    arrays = [pa.array(v, kind) for v, kind in zip(values, columns.values(), strict=True)]
                    yield pa.RecordBatch.from_arrays([rows.column(0), *arrays], [id_column, *columns])
                    at, tokens = at + int(starts[-1]), tokens + int(first[-1])
                    if at >= FILE_BYTES:
                        out.close()
                        out, part = None, part + 1
        finally:
            if out is not None:
                out.close()

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, part long, file string, offset long, size long, n_tokens long, before long"
    # The second key spreads rows of one id.
    order = [F.col(id_column).asc_nulls_first(), F.xxhash64(text_column)]
    rows = docs.select(id_column, text_column).repartitionByRange(*order).sortWithinPartitions(*order)
    written = stage(rows.mapInArrow(write, schema), "sequence-places")
    # One row per file.
    files = written.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return written.join(files, "part").select(
        id_column, (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "file", "offset", "size"
    )


def _chunks(offsets: np.ndarray, sizes: np.ndarray, files: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose records follow each other in one file, of about ``READ_BYTES``."""
    at = 0
    for i in range(1, len(files) + 1):
        if (
            i == len(files)
            or files[i] != files[at]
            or offsets[i] != offsets[i - 1] + sizes[i - 1]
            or offsets[i] - offsets[at] >= READ_BYTES
        ):
            yield at, i
            at = i


def read_sequences(index: DataFrame, seed: int | None = None, id_bytes: int = 2) -> DataFrame:
    """The records that an index of ``write_sequences`` names, with ``ids`` in place of their place: the
    ids as little-endian numbers of 32 bits.

    All checksums are checked, and a damaged record is an error. Any part of an index will do. Tasks read
    records in file order; with a ``seed``, records are dealt out to tasks, and read, in an order that
    depends on the seed alone.
    """
    total = index.agg(F.sum("size")).first()[0] or 0
    order = ["file", "offset"] if seed is None else [F.xxhash64("file", "offset", F.lit(seed))]
    tasks = max(1, math.ceil(total / TASK_BYTES))
    place = ["file", "offset", "size"]
    rest = [c for c in index.columns if c not in place]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            names = batch.column("file").to_pylist()
            offsets, sizes = (batch.column(c).to_numpy() for c in place[1:])
            for a, b in _chunks(offsets, sizes, names):
                if names[a] != path:
                    path = names[a]
                    files, name = fs.FileSystem.from_uri(path)
                    file = files.open_input_file(name)
                file.seek(int(offsets[a]))
                data = np.frombuffer(file.read(int(offsets[b - 1] + sizes[b - 1] - offsets[a])), np.uint8)
                begins, ends = unframe(data, offsets[a:b] - offsets[a])
                ids = [
                    data[i:j].view(f"<u{id_bytes}").astype("<u4").tobytes()
                    for i, j in zip(begins.tolist(), ends.tolist(), strict=True)
                ]
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in rest), pa.array(ids, pa.binary())], [*rest, "ids"])

    schema = ", ".join(f"`{c}` {index.schema[c].dataType.simpleString()}" for c in rest)
    rows = index.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return rows.mapInArrow(read, f"{schema}, ids binary")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` as token sequences and read the files back: each document's place in the
    whole sequence of tokens, and a checksum of its ids."""
    docs = table(spark, folder, "documents")
    index = write_sequences(docs, new_folder(docs, "sequences"), default_tokenizer())
    return read_sequences(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
