"""Periodic runs: stretches of a text in which the same words come again and again.

A run with period q repeats its first q words. Where a run begins, the text from there and the text
q words later share a long beginning. So the suffixes of a text are sorted, and the classes of
suffixes with a common beginning are united by falling length of that beginning. Each class keeps its
positions in order. Two positions that become neighbours in a class, no further apart than what
they share, are the start of a run. Every run is found this way, and only once.

Suffixes that share fewer words than the shortest run needs are left out. In most texts these are
all, so that only texts with repetitions cost more than one pass.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcforge.llm.words import slices

MIN_REPEATS, MIN_LENGTH = 4, 6


class Run(NamedTuple):
    """``length`` words from word ``start``, of which each equals the one ``period`` words later."""

    start: int
    length: int
    period: int


def _shared_beginning(repeats: int, length: int) -> int:
    """The fewest words that a run's start and the text one period later have in common."""
    return min(max((repeats - 1) * q, length - q) for q in range(1, length + 1))


def _sorted_suffixes(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next words come again elsewhere, in order of the text from there on, and for
    each whether it shares these words with the one before it. The number of words is the largest
    power of two up to ``least``. The last code of every text occurs nowhere else."""
    counts = np.bincount(codes)
    # Of each suffix, the number of suffixes that sort before all that begin like it.
    rank = (np.cumsum(counts) - counts)[codes]
    open_, width = np.flatnonzero(counts[codes] > 1), 1
    chosen, group = open_, rank
    while len(open_):
        after = rank[open_ + width]
        order = np.argsort(rank[open_] * (len(codes) + 1) + after, kind="stable")
        open_, after = open_[order], after[order]
        before, at = rank[open_], np.arange(len(open_))
        old = np.append(True, before[1:] != before[:-1])
        new = old | np.append(True, after[1:] != after[:-1])
        first_old, first_new = (np.maximum.accumulate(np.where(x, at, 0)) for x in (old, new))
        rank = rank.copy() if rank is group else rank
        rank[open_] = before + first_new - first_old
        open_ = open_[~(new & np.append(new[1:], True))]
        width *= 2
        if width <= least:
            chosen, group = open_, rank
    chosen = chosen[np.argsort(rank[chosen])]
    same = np.append(False, group[chosen[1:]] == group[chosen[:-1]]) if len(chosen) else np.empty(0, bool)
    return chosen, same


def _neighbours(codes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(words in common, position, position) of suffixes that are next to each other in sorted order
    and share at least ``least`` words, by falling number of words."""
    order, same = _sorted_suffixes(codes, least)
    pairs = np.stack([order[1:], order[:-1]])[:, same[1:]]
    pairs = pairs[:, np.argsort(pairs[0])]
    text, shared, common, last = codes.tolist() if pairs.size else [], [], 0, -2
    for i, j in zip(*pairs.tolist(), strict=True):
        # One word further on, a suffix shares at most one word less with its neighbour.
        common = common - 1 if i == last + 1 and common else 0
        while text[i + common] == text[j + common]:
            common += 1
        shared.append(common)
        last = i
    shared = np.array(shared, np.int64)
    falling = np.argsort(-shared, kind="stable")[: np.count_nonzero(shared >= least)]
    return zip(shared[falling].tolist(), *pairs[:, falling].tolist(), strict=True)


def find_runs(codes: np.ndarray, repeats: int = MIN_REPEATS, length: int = MIN_LENGTH) -> list[Run]:
    """All runs of at least ``length`` words and ``repeats`` periods in texts of word codes, by start
    and period. Each text ends with a code that occurs nowhere else."""
    runs: list[Run] = []
    classes: dict[int, list[int]] = {}
    seeds: list[tuple[int, int]] = []

    def settle(common: int) -> None:
        # Classes with equally long beginnings may have put a position between two others.
        for a, b in seeds:
            members = classes[a]
            if members[bisect_left(members, a) + 1] == b and codes[a - 1] != codes[b - 1]:
                runs.append(Run(a, b - a + common, b - a))
        seeds.clear()

    before = 0
    for common, i, j in _neighbours(codes, _shared_beginning(repeats, length)):
        if common != before:
            settle(before)
            before = common
        large, small = classes.get(i) or [i], classes.get(j) or [j]
        if len(large) < len(small):
            large, small = small, large
        places = [bisect_left(large, x) for x in small]
        for k, (x, at) in enumerate(zip(small, places, strict=True)):
            near = []
            if at and (k == 0 or places[k - 1] < at):
                near.append((large[at - 1], x))
            if at < len(large) and (k + 1 == len(small) or places[k + 1] > at):
                near.append((x, large[at]))
            seeds += [
                (a, b) for a, b in near if (repeats - 1) * (b - a) <= common and b - a + common >= length
            ]
        for x, at in zip(reversed(small), reversed(places), strict=True):
            large.insert(at, x)
            classes[x] = large
        classes[i] = classes[j] = large
    settle(before)
    return sorted(runs, key=lambda r: (r.start, r.period))


def word_codes(texts: list[list[bytes]]) -> np.ndarray:
    """A number per word, equal for equal words of one text, and one more at the end of each text."""
    out, base = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        out += [known.setdefault(word, base + len(known)) for word in words]
        base += len(known)
        out.append(base)
        base += 1
    return np.array(out, np.int64)


def _collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, without what follows the first period of a run."""
    if runs:
        kept, words, at = words, [], 0
        for start, end in sorted((r.start + r.period, r.start + r.length) for r in runs):
            words += kept[at:start]
            at = max(at, end)
        words += kept[at:]
    return b" ".join(words)


def periodic_runs(
    docs: DataFrame,
    repeats: int = MIN_REPEATS,
    length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, ``runs`` (start, length, period) and the text ``collapsed``.

    Words are separated by spaces and the controls tab to carriage return, and count from 0. A run is as
    long as its period holds; it has at least ``length`` words and ``repeats`` (2 or more) periods.
    ``collapsed`` has the words outside runs and the first period of each run, joined by single
    spaces. Null and empty texts have no runs and collapse to an empty text. Repeated rows are
    each returned; other columns are not used, whatever their names.
    """
    if repeats < 2 or length < 1:
        raise ValueError(f"a run needs at least 2 periods and 1 word, not {repeats} and {length}")
    kind = docs.schema[id_column].dataType.simpleString()
    run = pa.struct([(name, pa.int64()) for name in Run._fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = [(text or "").encode().split() for text in part.column(1).to_pylist()]
                ends = np.cumsum([len(words) + 1 for words in texts])
                found: list[list[Run]] = [[] for _ in texts]
                for r in find_runs(word_codes(texts), repeats, length):
                    k = int(np.searchsorted(ends, r.start, "right"))
                    found[k].append(r._replace(start=r.start - int(ends[k - 1] if k else 0)))
                collapsed = [_collapse(*x) for x in zip(texts, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([[r._asdict() for r in runs] for runs in found], pa.list_(run)),
                        pa.array(collapsed, pa.string()),
                    ],
                    [id_column, "runs", "collapsed"],
                )

    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select(id_column, text_column).mapInArrow(
        search, f"`{id_column}` {kind}, runs {runs}, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): the number of runs, the longest one, and digests of all runs and of
    the collapsed text. Among equally long runs the first counts, then that with the shortest
    period. Without runs, the columns of the longest are null."""
    d = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start, r.period)))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    d = d.withColumn("longest", longest)
    length, start, period = (F.col(f"longest.{c}") for c in ("length", "start", "period"))
    return d.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", listed), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
