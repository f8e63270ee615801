"""Token ids of many texts at once, from the rank file of a byte-level BPE vocabulary.

Merges never cross the gap between a visible character and the white space after it. So texts are
cut at these gaps, equal pieces are encoded once, and their ids are put back in text order. The
result equals encoding each whole text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tiktoken import Encoding

from ohlcforge.llm.words import ranges, span_hashes, text_bytes

_CODES = np.arange(256)
_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
#: First bytes of UTF-8 characters among which are white space characters.
_RARE = np.isin(_CODES, [0xC2, 0xE1, 0xE2, 0xE3])
_CONTROL = (_CODES >= 0x1C) & (_CODES <= 0x1F)


#: How the vocabulary's texts were cut into words before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _load(path: str) -> tuple[Encoding, np.ndarray]:
    """The vocabulary at a path, and the number of bytes that each of its ids stands for."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        size[rank] = len(token)
    return Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}), size


class Encoded(NamedTuple):
    """``ids`` of all texts in order; text i has ``ids[first[i]:first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


def _encode_pieces(pieces: list[bytes], plain: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces in order, and how many each has. Pieces that are ``plain`` begin with
    ASCII white space and end visibly, so that a run of them is encoded as one text."""
    encoding, size = _load(path)
    counts, parts = np.zeros(len(pieces), np.int64), []
    group: list[int] = []

    def flush() -> None:
        ids = encoding.encode_to_numpy(b"".join(pieces[i] for i in group).decode(), disallowed_special=())
        ends = np.searchsorted(np.cumsum(size[ids]), np.cumsum([len(pieces[i]) for i in group])) + 1
        counts[group] = np.diff(ends, prepend=0)
        parts.append(ids)
        group.clear()

    for i, fits in enumerate(plain.tolist()):
        if group and not (fits and plain[i - 1] and len(group) < 4096):
            flush()
        group.append(i)
    if group:
        flush()
    return np.concatenate(parts), counts


def encode(texts: pa.Array, path: str) -> Encoded:
    """Ids of each text without special tokens. Their names in a text are ordinary text; null is
    an empty text, which has no ids."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Encoded(np.empty(0, np.uint32), np.zeros(len(offsets), np.int64))
    space = _SPACE[data]
    gap = space.copy()
    gap[0] = False
    gap[1:] &= ~space[:-1] & ~_CONTROL[data[:-1]]
    gap[2:] &= ~_RARE[data[:-2]]
    gap[3:] &= ~_RARE[data[:-3]]
    gap[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(gap)
    ends = np.append(starts[1:], len(data))
    _, at, which = np.unique(span_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
    raw = data.tobytes()
    pieces = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
    last = data[ends[at] - 1]
    far = data[np.maximum(ends[at] - 2, 0)], data[np.maximum(ends[at] - 3, 0)]
    plain = space[starts[at]] & ~_SPACE[last] & ~_CONTROL[last] & ~_RARE[far[0]] & ~_RARE[far[1]]
    ids, counts = _encode_pieces(pieces, plain, path)
    lengths = counts[which]
    flat = ids[ranges((np.cumsum(counts) - counts)[which], lengths)]
    before = np.concatenate([[0], np.cumsum(lengths)])
    return Encoded(flat, before[np.searchsorted(starts, offsets)])
