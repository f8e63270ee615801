"""Turns raw documents into packed training sequences, one stage after another.

Each stage gets the documents that the one before it kept, with the columns doc_id, text, lang,
source and n_chars. Its result is written to the shared folder and read again, so a lost executor
costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.llm.encoding import default_tokenizer
from ohlcforge.llm.line_runs import dedup_lines
from ohlcforge.llm.packing import pack_documents
from ohlcforge.llm.parity_join import keep_one_of_each
from ohlcforge.llm.quality_rules import keep_prose
from ohlcforge.llm.staging import stage
from ohlcforge.llm.suffix_search import drop_contaminated
from ohlcforge.sources.tables import table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_prose(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without long lines that at least five of them share."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than 5% is text of the ``benchmark`` table."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 1,024 tokens, one row per piece of a document."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", copies),
    ("benchmark decontamination", benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in a folder."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
