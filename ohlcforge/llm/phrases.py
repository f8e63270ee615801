"""Phrases whose words occur together far more often than their parts would by chance.

Phrases are counted as stripes: each phrase without its last word keys counters of the words that
follow it. An element of a stripe is one such counter. It is known by two keys, that of the phrase
without its last and that of the phrase without its first word, so that no text is moved. Tasks add up
the elements of their texts; Spark then merges equal elements of all tasks. From the merged
elements come the frequent extensions of every phrase, the counts of its parts, and the greatest count of any
longer phrase around it.

A phrase can be frequent only if its parts are. So elements are counted in three passes: words, pairs
of frequent words, and longer phrases of frequent pairs. Tasks know frequent parts from a bit table of
fixed size. In a very large corpus it lets more rare phrases through, which are then counted
in vain; results never depend on it.

Keys are 64-bit hashes, and an element has two of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcforge.llm.staging import stage
from ohlcforge.llm.words import find_words, mix, slices, span_hashes, text_bytes
from ohlcforge.sources.tables import table

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
#: The table of frequent parts has 2 to this many bits, 16 MB.
KNOWN_BITS = 27

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~(_BREAK | np.isin(_BYTES, list(b" \t")))
#: Bits in one row of Spark's bitmap functions.
_ROW_BITS = 32_768
_SLICE = 1 << 22


def _join_keys(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of the phrase that is ``prefix`` without its last and ``suffix`` without its first word. Their order counts."""
    return mix(prefix * np.uint64(0x9E3779B97F4A7C15) + suffix)


def _keyed_words(part: pa.RecordBatch) -> tuple:
    """The words of texts (lang, text): ``Words``, the text of each, its key, which differs by language,
    and whether the next word follows without a break."""
    words = find_words(part.column(1), _WORD)
    text = np.repeat(np.arange(len(part)), np.diff(words.first))
    lang, edges = text_bytes(part.column(0))
    # Not a plain sum: the word "de" of an "en" text is not the word "en" of a "de" text.
    keys = _join_keys(span_hashes(lang, edges[:-1], edges[1:], fold=False)[text], words.hashes)
    piece = np.searchsorted(np.flatnonzero(_BREAK[words.data]), words.starts)
    return words, text, keys, (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def count_words(texts: DataFrame, min_count: int) -> DataFrame:
    """(lang, word, key, n) of all words found ``min_count`` times in a language. All its other words are
    one row with a null word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _SLICE):
                words, text, keys, _ = _keyed_words(part)
                keys, at, n = np.unique(keys, return_index=True, return_counts=True)
                raw = words.data.tobytes()
                found = [raw[a:b].lower() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
                columns = [part.column(0).take(pa.array(text[at])), pa.array(found, pa.string()), _signed(keys), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "n"])

    found = texts.mapInArrow(count, "lang string, word string, key long, n long")
    counted = found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    frequent = F.when(F.col("n") >= min_count, F.struct("word", "key"))
    counted = counted.groupBy("lang", frequent.alias("w")).agg(F.sum("n").alias("n"))
    return counted.select("lang", "w.word", "w.key", "n")


def _bit_table(keys: DataFrame, bits: int) -> Broadcast:
    """A table of 2 to the ``bits`` bits, in which those of all ``keys`` are set, on every executor."""
    # Spark counts rows of bits from 1.
    slot = F.col("key").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(slot).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    known = np.zeros(max(1, (1 << bits) // _ROW_BITS) * (_ROW_BITS // 8), np.uint8)
    for row, found in rows.toLocalIterator():
        at = (row - 1) * (_ROW_BITS // 8)
        known[at : at + len(found)] = np.frombuffer(found, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(known)


def _is_known(keys: np.ndarray, known: np.ndarray, bits: int) -> np.ndarray:
    slot = keys & np.uint64((1 << bits) - 1)
    return (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_stripes(
    texts: DataFrame, sizes: Sequence[int], known: Broadcast, min_count: int, bits: int = KNOWN_BITS
) -> DataFrame:
    """(prefix, suffix, key, n): the merged stripe elements, found ``min_count`` times, of all phrases with a
    number of words in ``sizes``, which follow each other. ``known`` holds the frequent phrases of one word less
    than the first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _SLICE):
                _, _, keys, joined = _keyed_words(part)
                whole, found = np.ones(len(keys), bool), []
                for size in range(2, sizes[-1] + 1):
                    if size == sizes[0]:
                        whole &= _is_known(keys, known.value, bits)
                    both = whole[1:] & whole[:-1]
                    if size == 2:
                        both &= joined
                    prefix, suffix = keys[:-1], keys[1:]
                    keys, whole = _join_keys(prefix, suffix), both
                    if size >= sizes[0]:
                        found.append((prefix[both], suffix[both], keys[both]))
                prefix, suffix, keys = (np.concatenate(x) for x in zip(*found, strict=True))
                _, at, n = np.unique(keys, return_index=True, return_counts=True)
                columns = [_signed(prefix[at]), _signed(suffix[at]), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["prefix", "suffix", "n"])

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, suffix = (batch.column(c).to_numpy().view(np.uint64) for c in ("prefix", "suffix"))
            yield pa.RecordBatch.from_arrays([*batch.columns, _signed(_join_keys(prefix, suffix))], [*batch.schema.names, "key"])

    merged = texts.mapInArrow(count, "prefix long, suffix long, n long").groupBy("prefix", "suffix").agg(F.sum("n").alias("n"))
    return merged.where(F.col("n") >= min_count).mapInArrow(add_keys, "prefix long, suffix long, n long, key long")


def _extend(phrases: DataFrame, elements: DataFrame) -> DataFrame:
    """The phrases of one word more than ``phrases``. ``heads`` and ``tails`` are the counts of a phrase's first
    and last words, by their number."""
    head = phrases.select(F.col("key").alias("prefix"), "lang", "phrase", "heads")
    tail = phrases.select(F.col("key").alias("suffix"), F.col("phrase").alias("rest"), "tails")
    both = elements.join(head, "prefix").join(tail, "suffix")
    return both.select(
        "key",
        "lang",
        F.concat_ws(" ", "phrase", F.substring_index("rest", " ", -1)).alias("phrase"),
        "n",
        F.array_append("heads", F.col("n")).alias("heads"),
        F.array_append("tails", F.col("n")).alias("tails"),
    )


def _whole(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _lowest_cut(total: Column) -> Column:
    """(score, words before the cut, l, r) of the cut with the lowest score, the first of several."""

    def cut(k: Column) -> Column:
        left, right = F.get("heads", k - 1), F.get("tails", F.size("tails") - k - 1)
        score = F.call_function("div", _whole(F.col("n") * 1000) * _whole(total), _whole(left) * _whole(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads") - 1), cut))


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
    bits: int = KNOWN_BITS,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased. Words are separated by spaces and tabs, and no phrase reaches over one of
    ``.,;:!?`` or the end of a line. A phrase has 2 to ``max_words`` words and ``a`` occurrences, at least
    ``min_count``. Cut in two, its parts occur ``l`` and ``r`` times. Its score is ``1000 a n / (l r)``, rounded
    down, with ``n`` words in the language; the cut with the lowest score counts. A phrase is
    left out if a longer one that contains it is as frequent. Ties in score go by ``a``, then by text.

    A null language is ``und``; null and empty texts have no words. Repeated rows count each time. Other columns
    are not used. An empty table gives no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(f"phrases need at least 2 words and 1 occurrence, not {max_words} and {min_count}")
    lang = F.coalesce(F.col(lang_column), F.lit("und")).alias("lang")
    texts = docs.select(lang, F.col(text_column).alias("text"))
    words = stage(count_words(texts, min_count), "phrase-words")
    phrases = words.where("word is not null").select(
        "key", "lang", F.col("word").alias("phrase"), "n", F.array("n").alias("heads"), F.array("n").alias("tails")
    )
    known = _bit_table(phrases, bits)
    elements = stage(count_stripes(texts, [2], known, min_count, bits), "phrase-pairs")
    known.unpersist()
    levels = [stage(_extend(phrases, elements), "phrases")]
    if max_words > 2:
        known = _bit_table(elements, bits)
        longer = stage(count_stripes(texts, range(3, max_words + 1), known, min_count, bits), "longer-phrases")
        known.unpersist()
        elements = elements.union(longer)
        for _ in range(3, max_words + 1):
            levels.append(stage(_extend(levels[-1], longer), "phrases"))
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)

    # What contains a phrase has it as its beginning or end, or is contained in what has.
    around = elements.select(F.explode(F.array("prefix", "suffix")).alias("key"), "n")
    around = around.groupBy("key").agg(F.max("n").alias("longer"))
    found = found.join(around, "key", "left").where(F.coalesce(F.col("longer") < F.col("n"), F.lit(True)))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    found = found.join(totals, "lang").withColumn("cut", _lowest_cut(F.col("total")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select(
        "lang",
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        F.col("n").alias("a"),
        "cut.l",
        "cut.r",
        F.col("total").alias("n"),
        "cut.score",
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(table(spark, folder, "documents"))
