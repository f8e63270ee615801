"""Bars straight from the Parquet files of object stores, kept apart by file.

A catalogue says which files there are: ``store`` (signature), ``bucket`` and ``path``, one row per landed
version. ``locate_files`` turns each row into the address that its store's connector opens, or into the
reason why it can't be read. ``file_ticks`` opens all readable files in one scan, and ``write_file_bars`` makes a bar table
of them. Files that can't be read are written beside the bars with their reasons, so that a
mistyped store or a stray extension doesn't stop the others. A readable file without a required column does
stop the job, before any bar is written.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from string import Formatter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ohlcforge.functions.columns import MS_PER_HOUR
from ohlcforge.operators.bars import TICK_COLUMNS, assign_bins, rollup
from ohlcforge.sources.schema import TRADES_SCHEMA
from ohlcforge.sources.stores import READABLE_EXTENSION, STORE_URI_TEMPLATES, file_extension

ADDRESS = ["store", "bucket", "path"]
#: Stores that recorder files land in.
RECORDER_STORES = ("s3fs", "gcsfs", "azfs")
BAR_COLUMNS = ["datetime", "symbol", "open", "high", "low", "close", "value", "volume", "win"]
#: Files named in an error.
NAMED = 5


def recorder_stores(account: str | None = None) -> dict[str, str]:
    """URI templates of the recorder's stores. ``account`` is the storage account of ``azfs`` buckets; without
    it, that store is unknown."""
    found = {s: STORE_URI_TEMPLATES[s] for s in RECORDER_STORES}
    return {s: t.replace("{account}", account or "") for s, t in found.items() if account or "{account}" not in t}


def _uri(template: str) -> Column:
    """A template with the row's bucket and path in place of their names."""
    parts: list[Column] = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if name:
            parts.append(F.col(name))
    return F.concat(*parts)


def locate_files(files: DataFrame, stores: Mapping[str, str]) -> DataFrame:
    """(store, bucket, path, uri, reason): each distinct address of the catalogue ``files``, and what opens it in
    ``stores`` (URI templates by signature).

    ``reason`` names the store that is unknown, or else the extension that isn't ``parquet``, the text after the
    last dot; it is null for files that can be read.
    """
    uri = F.lit(None).cast("string")
    for signature, template in stores.items():
        uri = F.when(F.col("store") == signature, _uri(template)).otherwise(uri)
    known = F.coalesce(F.col("store").isin(*stores), F.lit(False))
    extension = file_extension("path")
    reason = (
        F.when(~known, F.concat(F.lit("unknown store "), F.coalesce("store", F.lit("null"))))
        .when(F.col("bucket").isNull() | F.col("path").isNull(), F.lit("no bucket or path"))
        .when(extension != READABLE_EXTENSION, F.concat(F.lit("unreadable extension "), extension))
    )
    return files.select(*ADDRESS).distinct().withColumn("uri", uri).withColumn("reason", reason)


#: Schemes of Hadoop connectors that ``pyarrow.fs`` knows by another name.
_PYARROW_SCHEMES = {"s3a": "s3"}


def files_lacking_columns(located: DataFrame) -> DataFrame:
    """(uri, missing): readable files whose footer lacks some of the tick columns, with the names of these. Tasks
    read footers only."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column(0).to_pylist():
                scheme, place = uri.split(":", 1)
                files, path = fs.FileSystem.from_uri(f"{_PYARROW_SCHEMES.get(scheme, scheme)}:{quote(place, safe='/@:')}")
                with files.open_input_file(path) as file:
                    have = set(pq.read_schema(file).names)
                if missing := [c for c in TICK_COLUMNS if c not in have]:
                    found.append((uri, ", ".join(missing)))
            columns = [pa.array([row[i] for row in found], pa.string()) for i in range(2)]
            yield pa.RecordBatch.from_arrays(columns, ["uri", "missing"])

    readable = located.where("reason is null").select("uri")
    return readable.repartition("uri").mapInArrow(check, "uri string, missing string")


def _place(uri: Column) -> Column:
    """A URI without its scheme and the slashes after it, of which there may be one or three."""
    return F.regexp_replace(uri, r"^[A-Za-z][\w+.-]*:/+", "")


def file_ticks(spark: SparkSession, located: DataFrame) -> DataFrame:
    """The ticks of all readable files with their address. One scan opens every file at its own address; a file
    that isn't there is an error that names it.

    ``seq`` breaks ties in trade time; in a file without it, rows are in file order. The list of addresses passes
    through the session, as for any scan of that many files.
    """
    readable = located.where("reason is null")
    uris = [row.uri for row in readable.select("uri").toLocalIterator()]
    schema = T.StructType([TRADES_SCHEMA[c] for c in ("seq", *TICK_COLUMNS)])
    if not uris:
        empty = T.StructType([*(T.StructField(c, T.StringType()) for c in ADDRESS), *schema])
        return spark.createDataFrame([], empty)
    ticks = spark.read.schema(schema).parquet(*uris)
    # The scan reports addresses with special characters as %XX.
    opened = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    ticks = ticks.select(
        F.coalesce("seq", "_metadata.row_index").alias("seq"), *TICK_COLUMNS, _place(opened).alias("_place")
    )
    return ticks.join(readable.select(*ADDRESS, _place(F.col("uri")).alias("_place")), "_place").drop("_place")


def write_file_bars(
    spark: SparkSession,
    files: DataFrame,
    stores: Mapping[str, str],
    out: str,
    unit: str = "milliseconds",
    quantity: float = MS_PER_HOUR,
) -> DataFrame:
    """Make bars of one unit from every readable file of the catalogue, and return them as written.

    ``out`` is the address of a folder in the output bucket. Bars go to ``<out>/bars``, files that can't be read, with
    their reasons, to ``<out>/rejected``; a rerun replaces both. Files never share a bar. Ticks are taken as
    they are, repeats included. Raises ValueError if a readable file lacks a tick column.
    """
    located = locate_files(files, stores)
    if lacking := files_lacking_columns(located).take(NAMED):
        named = "; ".join(f"{row.uri} lacks {row.missing}" for row in lacking)
        raise ValueError(f"tick files lack required columns: {named}")
    located.where("reason is not null").select(*ADDRESS, "reason").write.mode("overwrite").parquet(f"{out}/rejected")
    binned = assign_bins(file_ticks(spark, located), unit, quantity, by=ADDRESS, bin_col="bin")
    # The address is all that keeps files apart, so the symbol stays a value: that of the first tick.
    bars = rollup(binned, "bin", by=ADDRESS)
    bars = bars.withColumnRenamed("bin", "timestamp_group").select(*ADDRESS, "timestamp_group", *BAR_COLUMNS)
    bars.write.mode("overwrite").parquet(f"{out}/bars")
    return spark.read.schema(bars.schema).parquet(f"{out}/bars")
