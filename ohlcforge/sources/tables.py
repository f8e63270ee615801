"""Access to the tables of a bar warehouse folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder. Parquet footers give the schema; filters and column
    selections applied later are pushed into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trades(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "trades")


def trade_files(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "trade_files")


def markets(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "markets")


def bar_requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "bar_requests")


def stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stored_bars")
