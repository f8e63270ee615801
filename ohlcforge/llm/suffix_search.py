"""Finds passages of test items in training documents, to keep benchmarks out of training data.

Each batch of documents becomes a sorted array of its suffixes, and every suffix of the test items
is searched in it by bisection. That gives all places where a run of words from an item occurs
verbatim; hits at successive words join into longer matches.

The arrays hold a document's suffixes only where a match can begin: at runs of words that all
occur in the items. Words are compared by their number in the items' own vocabulary, so their
order, and with it the bisection, is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ohlcforge.llm.words import ALPHANUMERIC, find_words, ranges, sliced
from ohlcforge.sources.tables import table

WINDOW = 13
#: Bytes of test texts that are searched for in one pass over the documents.
BLOCK_BYTES = 32_000_000

_PASSAGES = "n_words long, spans array<struct<first: long, end: long>>, items array<string>, longest long"


class TestSuffixes(NamedTuple):
    """The windows of one block of items. ``vocabulary`` is sorted; window i is ``keys[i]``, has
    ``lengths[i]`` words and lies in the items ``owners[first[i]:first[i + 1]]``, at the ``places``
    there. Successive windows of an item have successive places."""

    vocabulary: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    first: np.ndarray
    items: list


def _keys(numbers: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` word numbers from each place as byte strings that sort like them."""
    columns = numbers[at[:, None] + np.arange(window)].astype(">u4")
    return np.ascontiguousarray(columns).view(f"S{4 * window}").ravel()


def _numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """1 and up for words of the vocabulary, 0 for others."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def test_suffixes(items: list, texts: pa.Array, window: int) -> TestSuffixes | None:
    """All suffixes of the texts, cut to ``window`` words. A text of fewer words has one suffix, the
    whole text; null and empty texts have none."""
    words = find_words(texts, ALPHANUMERIC)
    if not len(words.hashes):
        return None
    vocabulary = np.unique(words.hashes)
    numbers = np.concatenate([_numbers(words.hashes, vocabulary), np.zeros(window, np.int64)])
    size = np.diff(words.first)
    count = np.where(size >= window, size - window + 1, size > 0)
    at, owner = ranges(words.first[:-1], count), np.repeat(np.arange(len(size)), count)
    lengths = np.minimum(size[owner], window)
    columns = numbers[at[:, None] + np.arange(window)]
    columns[np.arange(window) >= lengths[:, None]] = 0
    keys = _keys(columns.ravel(), np.arange(len(at)) * window, window)
    keys, which = np.unique(keys, return_inverse=True)
    order = np.argsort(which, kind="stable")
    first = np.searchsorted(which[order], np.arange(len(keys) + 1))
    size = np.zeros(len(keys), np.int64)
    size[which] = lengths
    return TestSuffixes(vocabulary, keys, size, owner[order], (at + owner)[order], first, items)


def _matches(numbers: np.ndarray, tests: TestSuffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, test window) of every hit in documents whose word numbers are ``numbers``; documents
    end with a 0, and ``window`` zeros end the whole."""
    stop = np.flatnonzero(numbers == 0)
    at = np.flatnonzero(numbers)
    run = stop[np.searchsorted(stop, at)] - at
    at = at[run >= tests.lengths.min()]
    keys = _keys(numbers, at, window)
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    low = np.searchsorted(keys, tests.keys, "left")
    # A shorter item's key ends with zeros; with the highest numbers there, it follows all suffixes
    # that begin with the item.
    last = np.frombuffer(tests.keys.tobytes(), ">u4").reshape(-1, window).copy()
    last[np.arange(window) >= tests.lengths[:, None]] = 0xFFFFFFFF
    high = np.searchsorted(keys, _keys(last.ravel(), np.arange(len(last)) * window, window), "right")
    return at[ranges(low, high - low)], np.repeat(np.arange(len(low)), high - low)


def _search(texts: pa.Array, tests: TestSuffixes, window: int) -> Iterator[dict]:
    """What is found in each text: its words, the places of hit words, items and longest match."""
    words = find_words(texts, ALPHANUMERIC)
    n, first = len(texts), words.first
    # One 0 after each document keeps matches inside it.
    numbers = np.insert(_numbers(words.hashes, tests.vocabulary), first[1:], 0)
    numbers = np.concatenate([numbers, np.zeros(window, np.int64)])
    begin = first + np.arange(n + 1)
    at, test = _matches(numbers, tests, window)
    doc = np.searchsorted(begin, at, "right") - 1
    order = np.lexsort((at, doc))
    at, test, doc = at[order], test[order], doc[order]
    edges = np.searchsorted(doc, np.arange(n + 1))
    for i in range(n):
        found = {"words": int(first[i + 1] - first[i]), "spans": [], "items": [], "longest": 0}
        if (a := edges[i]) < (b := edges[i + 1]):
            start, end = at[a:b] - begin[i], at[a:b] - begin[i] + tests.lengths[test[a:b]]
            reach = np.maximum.accumulate(end)
            new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
            found["spans"] = list(zip(start[new].tolist(), reach[np.append(new[1:], b - a) - 1].tolist(), strict=True))
            hits = np.unique(test[a:b])
            owners = np.unique(tests.owners[ranges(tests.first[hits], tests.first[hits + 1] - tests.first[hits])])
            found["items"] = [tests.items[k] for k in owners.tolist()]
            found["longest"] = _longest(start, test[a:b], tests)
        yield found


def _longest(start: np.ndarray, test: np.ndarray, tests: TestSuffixes) -> int:
    """Words in the longest passage that an item holds verbatim. ``start`` is in order."""
    best, last, before, runs = 0, -2, {}, {}
    for at, window in zip(start.tolist(), test.tolist(), strict=True):
        if at != last:
            before, runs, last = runs if at == last + 1 else {}, {}, at
        for place in tests.places[tests.first[window] : tests.first[window + 1]].tolist():
            runs[place] = before.get(place - 1, 0) + 1
            best = max(best, runs[place] - 1 + int(tests.lengths[window]))
    return best


def _blocks(items: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[tuple[list, pa.Array]]:
    ids, texts, size = [], [], 0
    for name, text in items.select(id_column, text_column).toLocalIterator():
        if ids and size + len(text or "") > block_bytes:
            yield ids, pa.array(texts, pa.string())
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(text)
        size += len(text or "")
    if ids:
        yield ids, pa.array(texts, pa.string())


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    item_id: str = "item_id",
    item_text: str = "text",
    text_column: str = "text",
    into: str = "passages",
) -> DataFrame:
    """``docs`` with a struct of what they share with the items.

    A hit is a run of ``window`` words from an item, or all words of a shorter item. The struct has
    ``n_words``, ``spans`` (first word and end of the places that hits cover, merged), ``items``
    (string ids of items with hits, each once) and ``longest`` (words in
    the longest passage that an item holds verbatim, of those with a hit).
    Words ignore the case of A-Z. Null and empty texts have no words and no hits; an item without an
    id counts in spans only. Repeated rows stay. A column named like ``into`` is replaced.

    Items go to all tasks in blocks of ``block_bytes``, one pass over the documents for each.
    """
    docs = docs.drop(into)
    found, out, spark = [], docs, docs.sparkSession
    for ids, texts in _blocks(items.withColumn(item_id, F.col(item_id).cast("string")), item_id, item_text, block_bytes):
        tests = test_suffixes(ids, texts, window)
        if tests is None:
            continue
        found.append(name := f"_passages_{len(found)}")
        out = _add_hits(out, spark.sparkContext.broadcast(tests), window, text_column, name)
    if not found:
        found, out = ["_passages_0"], _add_hits(out, None, window, text_column, "_passages_0")
    merged = F.col(found[0]) if len(found) == 1 else _merge([F.col(c) for c in found])
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], merged.alias(into))


def _merge(parts: list[Column]) -> Column:
    """One struct from those of all blocks: spans are merged again, items joined."""

    def extend(spans: Column, span: Column) -> Column:
        last = F.get(spans, F.size(spans) - 1)
        grown = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        body = F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0)))
        return F.when((F.size(spans) > 0) & (span["first"] <= last["end"]), F.concat(body, F.array(grown))).otherwise(
            F.concat(spans, F.array(span))
        )

    spans = F.sort_array(F.flatten(F.array(*[p["spans"] for p in parts])))
    none = F.array().cast("array<struct<first:bigint,end:bigint>>")
    return F.struct(
        parts[0]["n_words"].alias("n_words"),
        F.aggregate(spans, none, extend).alias("spans"),
        F.array_distinct(F.flatten(F.array(*[p["items"] for p in parts]))).alias("items"),
        F.greatest(*[p["longest"] for p in parts]).alias("longest"),
    )


def _add_hits(docs: DataFrame, tests, window: int, text_column: str, name: str) -> DataFrame:
    schema = StructType([*docs.schema.fields, StructField(name, StructType.fromDDL(_PASSAGES))])
    place = docs.columns.index(text_column)
    arrow = pa.struct(
        [
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string())),
            ("longest", pa.int64()),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, place):
            texts = batch.column(place)
            if tests is None:
                counts = np.diff(find_words(texts, ALPHANUMERIC).first).tolist()
                found = [{"words": n, "spans": [], "items": [], "longest": 0} for n in counts]
            else:
                found = _search(texts, tests.value, window)
            rows = [
                {
                    "n_words": x["words"],
                    "spans": [{"first": a, "end": b} for a, b in x["spans"]],
                    "items": [i for i in dict.fromkeys(x["items"]) if i is not None],
                    "longest": x["longest"],
                }
                for x in found
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, arrow)], [*batch.schema.names, name])

    return docs.mapInArrow(search, schema)


def n_hit(passages: Column) -> Column:
    """How many words the spans cover."""
    return F.aggregate(passages["spans"], F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])


def contaminated(passages: Column, share: float = 0.05) -> Column:
    """Whether hits cover at least this share of a document's words, and any word at all."""
    hit = n_hit(passages)
    return (hit > 0) & (hit >= passages["n_words"] * F.lit(share).cast("decimal(10,6)"))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.05, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not ``contaminated`` with the items, all columns as they are."""
    marked = find_passages(docs, items, window, into="_passages")
    return marked.where(~contaminated(F.col("_passages"), share)).drop("_passages")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words lie in passages of the benchmark's items, which
    items those are (as a hash of their sorted ids), and whether it is contaminated."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, folder, "benchmark"))
    passages = F.col("passages")
    return found.select(
        "doc_id",
        passages["n_words"].alias("n_words"),
        n_hit(passages).alias("n_hit"),
        F.size(passages["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(passages["items"]), ","), 256).alias("items_sha256"),
        contaminated(passages).alias("contaminated"),
        passages["longest"].alias("longest_match"),
    )
