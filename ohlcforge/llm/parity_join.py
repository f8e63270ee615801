"""Groups of near-equal documents, from an exact join on the Jaccard similarity of word shingles.

A document's shingles are hashed into a parity sketch: each flips one bit, so the Hamming distance
of two sketches is at most the number of shingles that only one document has. Similar documents of
about the same size differ in few shingles. So when the sketch is cut into more parts than there
can be differences, some parts are equal, and documents are joined on equal parts.

* Sketches are made per size band, which fixes the number of parts. A document takes part in its
  own band and in those of larger documents that can be similar to it.
* A part has 2**64 bits, of which few are set. It is held as the XOR of the numbers of its set bits.
* With ``spare`` more parts than needed, each document leaves out the ``spare`` parts with the
  fewest shingles. Equal parts have the same rank order in both documents, so the highest of them
  is never left out, and parts without shingles don't draw unrelated documents together.

Documents with equal parts whose whole sketches, folded to 512 bits, are close enough are compared
exactly. Only links between groups matter, so each part's
documents are first compared with one of them, then those in different groups with more and more,
until no part has documents of two groups that were not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.llm.staging import components, stage
from ohlcforge.llm.words import find_words, mix, ranges, sliced, window_hashes
from ohlcforge.sources.tables import table


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of each text, sorted, as hashes; text i has
    ``first[i]`` to ``first[i + 1]``. A text of fewer words has one shingle of all its words."""
    words = find_words(texts)
    count = np.diff(words.first)
    full = np.maximum(count - size + 1, 0)
    hashes = np.zeros(int(np.maximum(full, count > 0).sum()), np.uint64)
    first = np.concatenate([[0], np.cumsum(np.maximum(full, count > 0))])
    hashes[ranges(first[:-1], full)] = window_hashes(words.hashes, size)[ranges(words.first[:-1], full)]
    for i in np.flatnonzero((count > 0) & (full == 0)):
        hashes[first[i]] = window_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(count[i]))[0]
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


#: Ids that are sent to all tasks rather than joined by a shuffle of texts (8 bytes each).
_SENT = 1_000_000
#: 64-bit words in a folded sketch.
_FOLDED = 8


def _bands(largest: int) -> np.ndarray:
    """First sizes of the bands, each about half above the one before. Narrower bands would put
    a document in more of them; wider ones would leave fewer shingles to a part."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return np.array(edges)


def sketch_parts(shingles: np.ndarray, edges: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Keys of the sketch parts on which a document meets all documents that can be similar to it
    but not equal."""
    size, keys = len(shingles), []
    last = int(size / similarity)
    for band in range(int(np.searchsorted(edges, size, "right")) - 1, int(np.searchsorted(edges, last, "right"))):
        most = int((1 - similarity) / (1 + similarity) * 2 * (int(edges[band + 1]) - 1))
        if most == 0:
            continue
        spare = most // 4 + 2
        parts = most + 1 + spare
        part = (shingles >> np.uint64(20)) % np.uint64(parts)
        sketch = np.zeros(parts, np.uint64)
        np.bitwise_xor.at(sketch, part.astype(np.int64), mix(shingles))
        load = np.bincount(part.astype(np.int64), minlength=parts)
        name = mix(sketch ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        own = int((1 - similarity) / (1 + similarity) * (size + min(last, int(edges[band + 1]) - 1)))
        keys.append(name[np.lexsort((name, load))[parts - own - 1 :]])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _describe(docs: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Per row of (id, text): set size, a 128-bit name of the set, and the sketch parts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            hashes, first = shingle_sets(batch.column(1), size)
            n = np.diff(first)
            edges = _bands(int(n.max(initial=1) / similarity) + 1)
            parts = [sketch_parts(hashes[a:b], edges, similarity) for a, b in zip(first[:-1], first[1:], strict=True)]
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            flat = np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(k)))]) for k in (1, 2)]
            names = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
            bit = mix(hashes ^ np.uint64(3)) % np.uint64(64 * _FOLDED)
            folded = np.zeros(_FOLDED * len(n), np.uint64)
            place = np.repeat(np.arange(len(n)) * _FOLDED, n) + (bit >> np.uint64(6)).astype(np.int64)
            np.bitwise_xor.at(folded, place, np.uint64(1) << (bit & np.uint64(63)))
            sketches = pa.ListArray.from_arrays(np.arange(0, len(folded) + 1, _FOLDED, np.int32), folded.view(np.int64))
            parts = pa.ListArray.from_arrays(ends, flat)
            columns = [batch.column(0), pa.array(n), *map(pa.array, names), sketches, parts]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "sketch", "parts"])

    schema = "id long, n_shingles long, set_a long, set_b long, sketch array<long>, parts array<long>"
    return docs.mapInArrow(describe, schema)


def _can_be_similar(a: Column, b: Column, similarity: Fraction) -> Column:
    """Whether sizes and sketches allow two documents, structs of n_shingles and sketch, to be
    similar: too many different bits mean too many different shingles."""
    few, all_ = similarity.numerator, similarity.denominator
    n, m = a["n_shingles"], b["n_shingles"]
    different = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(_FOLDED)), F.lit(0))
    close = different * (all_ + few) <= (n + m) * (all_ - few)
    return (n * all_ >= m * few) & (m * all_ >= n * few) & close


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            hashes, first = shingle_sets(batch.column(1), size)
            column = pa.ListArray.from_arrays(first.astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["id", "shingles"])

    return docs.mapInArrow(sets, "id long, shingles array<long>")


def _rows_of(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts that occur in pairs. Up to ``_SENT`` ids are sent to the texts; more are joined."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    return texts.join(F.broadcast(ids) if ids.count() <= _SENT else ids, "id", "left_semi")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y")).cast("long")
    joined = pairs.join(left, "a").join(right, "b")
    joined = joined.select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("sizes"))
    union = F.col("sizes") - F.col("common")
    return joined.where(F.col("common") * similarity.denominator >= union * similarity.numerator).select("a", "b")


class _Candidates(NamedTuple):
    """``texts`` (id, text) of all rows and their ``rows`` of sizes and set names; ``classes`` of equal
    sets, each with its ``first`` document; ``meeting`` (id, part, about) of the firsts that share parts."""

    texts: DataFrame
    rows: DataFrame
    classes: DataFrame
    meeting: DataFrame


def _candidates(docs: DataFrame, words: int, similarity: Fraction, id_column: str, text_column: str) -> _Candidates:
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = stage(_describe(texts, words, similarity), "shingle-sketches")
    full = rows.where("n_shingles > 0 and id is not null")
    classes = stage(full.groupBy("set_a", "set_b").agg(F.min("id").alias("first")), "equal-sets")

    firsts = full.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    about = firsts.select("id", F.struct("n_shingles", "sketch").alias("about")).dropDuplicates(["id"])
    # Both uses of the parts read one shuffle: they need the same columns in the same partitions.
    parts = firsts.select("id", F.explode("parts").alias("part")).repartition("part")
    shared = parts.groupBy("part").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    meeting = parts.join(shared.select("part"), "part").distinct().join(about, "id")
    return _Candidates(texts, rows, classes, meeting)


def near_equal_groups(
    docs: DataFrame,
    words: int = 5,
    similarity: Fraction = Fraction(4, 5),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, n_shingles, component_id) per row: the group of documents that links lead to, named by
    its smallest id.

    Documents link when their sets of ``words``-word shingles have at least this Jaccard similarity.
    Words ignore the case of A-Z. Null texts and texts without words link with nothing. Repeated
    rows get equal results; a row without an id has no group. Ids are integers.
    """
    texts, rows, classes, meeting = _candidates(docs, words, similarity, id_column, text_column)
    tested = roots = None
    pivots_each = 1
    while True:
        grouped = meeting.withColumn("root", F.col("id"))
        if roots is not None:
            grouped = meeting.join(roots.withColumnRenamed("node", "id"), "id", "left")
            grouped = grouped.withColumn("root", F.coalesce("root", "id"))
        apart = grouped.groupBy("part").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        meeting = stage(grouped.join(apart.select("part"), "part"), "sketch-meetings")
        if meeting.isEmpty():
            break
        turn = F.pmod(F.xxhash64("id"), F.lit(pivots_each))
        pivots = meeting.groupBy("part", turn.alias("turn")).agg(F.min_by(F.struct("id", "root", "about"), "id").alias("pivot"))
        similar = _can_be_similar(F.col("about"), F.col("pivot.about"), similarity)
        pairs = meeting.join(pivots, "part").where((F.col("root") != F.col("pivot.root")) & similar)
        pairs = pairs.select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stage(pairs, "sketch-pairs")
        tested = pairs if tested is None else tested.union(pairs)
        found = stage(_similar(pairs, _sets(_rows_of(texts, pairs), words), similarity), "similar-pairs")
        if not found.isEmpty():
            roots = components(found if roots is None else found.union(roots))
        done = pivots.select("part", F.col("pivot.id").alias("id"))
        meeting = meeting.drop("root").join(done, ["part", "id"], "left_anti")
        pivots_each *= 8

    named = rows.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    named = named.withColumn("first", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("first")))
    if roots is not None:
        named = named.join(roots.withColumnRenamed("node", "first"), "first", "left")
    else:
        named = named.withColumn("root", F.lit(None).cast("long"))
    return named.select("id", "n_shingles", F.coalesce("root", "first", "id").alias("component_id"))


def near_equal_links(
    docs: DataFrame,
    words: int = 5,
    similarity: Fraction = Fraction(4, 5),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """All links between documents, which ``near_equal_groups`` follows only as far as groups need.

    The first table has (a, b) with a < b for each two similar sets of shingles, named by the
    smallest id that has the set. The second has (id, n_links) for each id: how many other ids it
    links with, those of equal sets included. Rows without an id are left out. The links of a group
    can grow with the square of its number of different sets.
    """
    texts, rows, classes, meeting = _candidates(docs, words, similarity, id_column, text_column)
    other = meeting.select("part", F.col("id").alias("b"), F.col("about").alias("other"))
    pairs = meeting.join(other, "part").where(F.col("id") < F.col("b"))
    pairs = pairs.where(_can_be_similar(F.col("about"), F.col("other"), similarity))
    pairs = stage(pairs.select(F.col("id").alias("a"), "b").distinct(), "sketch-pairs")
    links = stage(_similar(pairs, _sets(_rows_of(texts, pairs), words), similarity).distinct(), "similar-pairs")

    ids = rows.where("id is not null").select("id", "n_shingles", "set_a", "set_b").distinct()
    members = ids.where("n_shingles > 0").join(classes, ["set_a", "set_b"]).select("id", "first")
    sizes = members.groupBy("first").agg(F.count("*").alias("n"))
    ends = links.union(links.select("b", "a")).toDF("first", "other")
    linked = ends.join(sizes.toDF("other", "m"), "other").groupBy("first").agg(F.sum("m").alias("m"))
    sizes = sizes.join(linked, "first", "left").select("first", (F.col("n") - 1 + F.coalesce("m", F.lit(0))).alias("n_links"))
    counted = members.join(sizes, "first").groupBy("id").agg(F.max("n_links").alias("n_links"))
    counts = ids.select("id").distinct().join(counted, "id", "left")
    return links, counts.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """``docs`` without near-equal copies: of each group, the smallest doc_id stays. Rows without an
    id stay, and so do repeated rows of a document that stays."""
    groups = near_equal_groups(docs, words, similarity)
    copies = groups.where("id != component_id").select(F.col("id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    groups = near_equal_groups(table(spark, folder, "documents"), words=3, similarity=Fraction(9, 10))
    return groups.withColumnRenamed("id", "doc_id")
