"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A column of texts is one run of UTF-8 bytes, so words are found with byte tables instead of a
Python object per word. ``SPACED`` words are runs of anything but space and the controls tab to
carriage return; ``ALPHANUMERIC`` words are runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | (_BYTES >= 128)
)

_EXACT = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


class Words(NamedTuple):
    """``hashes`` of all words in text order; text i holds words ``first[i]`` to ``first[i + 1]``.
    ``starts`` and ``ends`` are byte positions in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text, null as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int | str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts in ``column`` have at most ``size`` bytes together, so that work
    arrays stay small. A longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def sliced(batches: Iterator[pa.RecordBatch], column: int | str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The ``slices`` of all batches."""
    for batch in batches:
        yield from slices(batch, column, size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and don't overlap. ``fold`` makes A-Z
    equal a-z."""
    table, out = _FOLDED if fold else _EXACT, np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _BLOCK, "right")))
        n = int(ends[j - 1] - at)
        up = _UP if n <= _BLOCK else _powers(_BASE, n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[at : at + n]] * up[:n], out=sums[1:])
        begin = starts[i:j] - at
        # Within a block over _BLOCK bytes there is one span, which begins at 0.
        out[i:j] = (sums[ends[i:j] - at] - sums[begin]) * _DOWN[begin]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def find_words(texts: pa.Array, kind: np.ndarray = SPACED) -> Words:
    """The words of each text, A-Z lower-cased. Null and empty texts have none."""
    data, offsets = text_bytes(texts)
    inside = kind[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(
        span_hashes(data, starts, ends, fold=True), np.searchsorted(starts, offsets), starts, ends, data
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` with ``counts[i]`` values each, one after another."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)
