"""Removes lines that many documents share, and remembers all lines seen for later batches.

The memory is a set of runs, each a table of line keys with the number of documents that hold the
key and the largest id among them, sorted by key. A new batch adds one run to the lowest level.
When a level has ``FAN_OUT`` runs, they are merged into one run of the next level, so n batches
leave about log(n) levels and every key is rewritten once per level.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.llm.staging import new_folder, stage
from ohlcforge.sources.tables import table

FAN_OUT = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["key_a", "key_b"]


@dataclass(frozen=True)
class LineRuns:
    """Paths of the sorted runs by level, the lowest first."""

    levels: tuple[tuple[str, ...], ...] = ()

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All runs together; a key has a row in each run that knows it."""
        paths = [path for level in self.levels for path in level]
        return spark.read.parquet(*paths) if paths else None


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*_KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def _write_run(rows: DataFrame) -> str:
    path = new_folder(rows, "line-run")
    rows.repartition(*_KEY).sortWithinPartitions(*_KEY).write.parquet(path)
    return path


def shared_line_keys(docs: DataFrame, min_chars: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_key, position, key_a, key_b) for each line of at least ``min_chars`` after
    white space at both ends is stripped. The two 64-bit hashes ignore the case of A-Z; ``text_key``
    tells apart rows that share an id."""
    lines = docs.select(
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text_column).alias("text_key"),
        F.posexplode(F.split(text_column, "\n")).alias("position", "line"),
    )
    key = F.translate(F.trim("line", F.lit(" \t\n\x0b\x0c\r")), _UPPER, _LOWER)
    lines = lines.withColumn("line", key).where(F.length("line") >= min_chars)
    return lines.select(
        "doc_id", "text_key", "position", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b")
    )


def add_batch(runs: LineRuns, keys: DataFrame, fan_out: int = FAN_OUT) -> LineRuns:
    """The runs with one more batch of ``shared_line_keys``, whose documents they don't know yet.
    Full levels are merged upwards. Runs are written anew and never changed, so a job that fails
    leaves the earlier ``LineRuns`` usable."""
    spark = keys.sparkSession
    counted = keys.groupBy(*_KEY, "doc_id").count().groupBy(*_KEY)
    run = _write_run(counted.agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
    levels = [*runs.levels]
    for at in range(len(levels) + 1):
        level = (*levels[at], run) if at < len(levels) else (run,)
        if len(level) < fan_out:
            return replace(runs, levels=(*levels[:at], level, *levels[at + 1 :]))
        levels[at] = ()
        run = _write_run(_merged(spark.read.parquet(*level)))
    return replace(runs, levels=(*levels, (run,)))


def common_lines(spark: SparkSession, runs: LineRuns, min_docs: int) -> DataFrame:
    """(key_a, key_b, last_doc) of the keys that the runs know from ``min_docs`` documents or more. The list
    is written first, so that Spark knows its size: lines are compared with a short one where they lie,
    however often one of them occurs, and only a long one makes them move."""
    common = _merged(runs.read(spark)).where(F.col("n_docs") >= min_docs)
    return stage(common.select(*_KEY, "last_doc"), "common-lines")


def judge_batches(batches: Iterable[DataFrame], min_docs: int) -> tuple[LineRuns, DataFrame]:
    """Take in ``shared_line_keys`` batch by batch, those with the largest ids first, and return the runs
    and the lines to drop: all whose key ``min_docs`` documents hold, but for the largest id.

    Each batch is compared with the runs before it. Lines already known as common go at once; only the
    others enter the runs, and wait for what later batches hold.
    """
    runs, dropped, waiting = LineRuns(), [], []
    for keys in batches:
        if runs.levels:
            common = common_lines(keys.sparkSession, runs, min_docs)
            dropped.append(keys.join(common, _KEY, "left_semi"))
            keys = keys.join(common, _KEY, "left_anti")
        runs = add_batch(runs, keys)
        waiting.append(keys)
    common = common_lines(keys.sparkSession, runs, min_docs)
    late = reduce(DataFrame.unionByName, waiting).join(common, _KEY)
    late = late.where(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).drop("last_doc")
    return runs, reduce(DataFrame.unionByName, dropped, late)


def remove_lines(
    docs: DataFrame, lines: DataFrame, id_column: str = "doc_id", text_column: str = "text", report: str | None = None
) -> DataFrame:
    """``docs`` without the given ``lines`` (doc_id, text_key, position). Other texts stay as they are,
    null included; a text of which no line is left is empty. Repeated rows are one document and stay
    repeated. ``report`` names an added column for the number of dropped lines."""
    gone = lines.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions"))
    # Written for its size too: texts only move if the list is long.
    gone = stage(gone, "dropped-lines")
    same = docs[id_column].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs[text_column]) == gone["text_key"])

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone["positions"])
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    text = F.transform(F.array(F.split(docs[text_column], "\n")), kept)[0]
    text = F.when(gone["positions"].isNull(), docs[text_column]).otherwise(text)
    columns = [text.alias(c) if c == text_column else docs[c] for c in docs.columns if c != report]
    if report is not None:
        columns.append(F.coalesce(F.size(gone["positions"]), F.lit(0)).cast("long").alias(report))
    return docs.join(gone, same, "left").select(*columns)


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, report: str | None = None
) -> DataFrame:
    """Drop shared lines from a whole table with columns doc_id and text, taken in as ``batches`` of
    falling ids. Rules are those of ``judge_batches`` and ``remove_lines``; an empty table stays empty.
    Rows without an id count as one document with the smallest id."""
    ids = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    if ids.low is None:
        return docs if report is None else docs.withColumn(report, F.lit(0).cast("long"))
    keys = stage(shared_line_keys(docs, min_chars), "line-keys")
    size = (ids.high - ids.low) // batches + 1
    batch = F.coalesce(F.floor((F.col("doc_id") - ids.low) / size), F.lit(0))
    _, lines = judge_batches([keys.where(batch == at) for at in reversed(range(batches))], min_docs)
    return remove_lines(docs, lines, report=report)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line count, the number of lines dropped because at least five documents
    share them, and a hash of the text that is left."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    return dedup_lines(docs, report="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
