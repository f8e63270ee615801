"""Token counts for every context limit, from one exact histogram of document lengths.

Each document is encoded once and only its length is kept, so all later questions read a table
with one row per distinct length. Sums over all longer documents answer how many tokens there are,
what a quantile of the lengths is, and how many tokens remain when texts are cut at a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcforge.llm.encoding import default_tokenizer, encode
from ohlcforge.llm.staging import stage
from ohlcforge.llm.words import sliced
from ohlcforge.sources.tables import table

#: Lengths per block of the suffix sums.
_BLOCK = 4096


def count_lengths(texts: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """(n_tokens, n_docs): how many texts encode to each length. Null and empty texts have 0
    tokens; repeated rows count each time; an empty table gives no rows."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 0):
            found, n = np.unique(np.diff(encode(batch.column(0), tokenizer).first), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["n_tokens", "n_docs"])

    parts = texts.select(column).mapInArrow(lengths, "n_tokens long, n_docs long")
    return parts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for a context limit at each length of a ``count_lengths`` table.

    Adds ``docs_from`` and ``tokens_from`` (documents of at least this length, and their tokens),
    ``truncated_tokens`` (tokens left when every text is cut at this length) and ``quantile`` (the
    share of documents no longer than this). For a limit L between two lengths, take the row of the
    next length n: cutting at L leaves its truncated_tokens - (n - L) * docs_from.
    """
    histogram = histogram.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    tokens = F.col("n_tokens") * F.col("n_docs")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    blocks = histogram.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(every).alias("all_docs"),
        F.sum("t").over(every).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    sums = histogram.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (F.col("later_docs") + F.sum("n_docs").over(inside)).alias("docs_from"),
        (F.col("later_tokens") + F.sum(tokens).over(inside)).alias("tokens_from"),
        "all_docs",
        "all_tokens",
    )
    return sums.select(
        "n_tokens",
        "n_docs",
        "docs_from",
        "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias(
            "truncated_tokens"
        ),
        ((F.col("all_docs") - F.col("docs_from") + F.col("n_docs")) / F.col("all_docs")).alias("quantile"),
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram of ``documents`` in tokens, with the totals for a limit at each length."""
    # The totals read the histogram twice; written first, it costs one encoding of the texts.
    histogram = stage(count_lengths(table(spark, folder, "documents"), default_tokenizer()), "length-histogram")
    return context_limits(histogram)
