"""Training sequences without padding, packed from documents of all lengths.

A document first fills whole windows of the longest context size. What is left of it is routed to
the shortest context size (tier) that holds it. Windows open with the longest waiting piece and
have the size of its tier; their gaps take the longest pieces that fit, mostly from shorter tiers,
and a last gap takes the head of a longer piece. Each task packs the documents that it reads, so
nothing is shuffled. A task's last tokens go to sequences of smaller powers of two.

Sequences of one tier are dealt out to steps of equal token counts.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.llm.encoding import default_tokenizer, encode
from ohlcforge.sources.tables import table

TIERS = (128, 256, 512, 1024)
STEP_TOKENS = 65_536


class Piece(NamedTuple):
    doc: Any
    start: int
    ids: np.ndarray
    doc_tokens: int


class _Packer:
    """Packs pieces into sequences, each exactly as long as its tier. ``rows`` gathers one tuple
    per piece in a sequence."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens, self.next_id = sorted(tiers), step_tokens, first_id
        self.waiting: dict[int, deque[Piece]] = {}
        self.lengths = 0  # bit n is set if pieces of n tokens wait
        self.tokens = 0
        self.dealt: Counter[int] = Counter()
        self.step: dict[int, int] = {}
        self.rows: list[tuple] = []

    def add(self, doc: Any, ids: np.ndarray) -> None:
        window, n = self.tiers[-1], len(ids)
        for start in range(0, n - window + 1, window):
            self._write([Piece(doc, start, ids[start : start + window], n)], window)
        if rest := n % window:
            self._wait(Piece(doc, n - rest, ids[n - rest :].copy(), n))

    def _wait(self, piece: Piece) -> None:
        n = len(piece.ids)
        self.waiting.setdefault(n, deque()).append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def _take(self, n: int) -> Piece:
        piece = self.waiting[n].popleft()
        if not self.waiting[n]:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def _fill(self, size: int) -> None:
        """One sequence of ``size`` tokens, of which at least as many wait."""
        pieces, gap = [], size
        while gap:
            if fitting := self.lengths & ((2 << gap) - 1):
                piece = self._take(fitting.bit_length() - 1)
            else:
                longer = self._take((self.lengths & -self.lengths).bit_length() - 1)
                piece = longer._replace(ids=longer.ids[:gap])
                self._wait(longer._replace(start=longer.start + gap, ids=longer.ids[gap:]))
            pieces.append(piece)
            gap -= len(piece.ids)
        self._write(pieces, size)

    def _write(self, pieces: list[Piece], size: int) -> None:
        if self.dealt[size] % max(1, self.step_tokens // size) == 0:
            self.step[size] = self.next_id
        self.dealt[size] += 1
        offset = 0
        for doc, start, ids, n in pieces:
            self.rows.append(
                (doc, start, len(ids), ids.tobytes(), n, self.next_id, offset, size, self.step[size])
            )
            offset += len(ids)
        self.next_id += 1

    def pack(self, last: bool = False) -> None:
        """Pack what waits; without ``last``, less than a window keeps waiting for more."""
        while self.tokens >= self.tiers[-1]:
            longest = self.lengths.bit_length() - 1
            self._fill(next(t for t in self.tiers if t >= longest))
        while last and self.tokens:
            self._fill(1 << (self.tokens.bit_length() - 1))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document's tokens are the ids of its text and then ``end_id``, so null and empty texts give
    one token, and repeated rows are packed each time. ``ids`` are little-endian 32-bit values;
    ``start`` is the piece's place in its document and ``offset`` its place in the sequence.
    ``sequence_length`` is a tier, or a smaller power of two for the last tokens of a task.
    Sequences with the same ``step_id`` have the same length and hold ``step_tokens`` tokens, but
    for the last step of a task. ``tiers`` are powers of two. Other columns are not used.
    """
    if any(t < 1 or t & (t - 1) for t in tiers):
        raise ValueError(f"context sizes must be powers of two: {tiers}")
    schema = (
        f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long, sequence_length long, step_id long"
    )
    names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(tiers, step_tokens, TaskContext.get().partitionId() << 36)
        kind = None

        def rows() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(packer.rows), 8192):
                columns = zip(*packer.rows[at : at + 8192], strict=True)
                kinds = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
            packer.rows.clear()

        for batch in batches:
            kind = batch.column(0).type
            ids, first = encode(batch.column(1), tokenizer)
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            for doc, a, b in zip(batch.column(0).to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                packer.add(doc, ids[a:b])
            packer.pack()
            yield from rows()
        packer.pack(last=True)
        yield from rows()

    return docs.select(id_column, text_column).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 1,024 tokens, with a checksum of each
    piece's ids in place of the ids."""
    pieces = pack_documents(table(spark, folder, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
        "step_id",
    )
