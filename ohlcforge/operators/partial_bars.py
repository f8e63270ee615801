"""Partial bars: bars that keep what is needed to merge them into coarser bars exactly.

A partial bar carries the order keys of its first and last tick and its sums as exact decimals.
Merging partial bars of one-minute windows into 5-minute, 15-minute, hourly or daily bars gives
the same result as building those bars from the ticks, at the cost of one tick-level shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcforge.functions.columns import REPORT_SUM_TYPE, exact_decimal, floor_div_long, tick_order
from ohlcforge.operators.bars import win_flag


def partial_time_bars(
    ticks: DataFrame,
    interval_ms: int,
    *,
    by: Sequence[str] = (),
    bin_col: str = "bin",
    count_col: str | None = None,
) -> DataFrame:
    """Time bars of ``interval_ms`` with merge keys ``_first``/``_last`` and decimal sums
    ``_value``/``_volume``. A null timestamp gives a null bin."""
    o = tick_order()
    aggs: list[Column] = [
        F.min(o).alias("_first"),
        F.max(o).alias("_last"),
        F.max_by("datetime", o).alias("datetime"),
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
        F.sum(exact_decimal("cost", REPORT_SUM_TYPE)).alias("_value"),
        F.sum(exact_decimal("amount", REPORT_SUM_TYPE)).alias("_volume"),
    ]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return ticks.groupBy(*by, floor_div_long("timestamp", interval_ms).alias(bin_col)).agg(*aggs)


def merge_partial_bars(
    partial: DataFrame,
    factor: int,
    *,
    by: Sequence[str] = (),
    bin_col: str = "bin",
    out_bin: str = "bin",
    count_col: str | None = None,
    parts_col: str | None = None,
) -> DataFrame:
    """Merge partial bars into bars ``factor`` times as long (bin ``floor(bin / factor)``).
    ``parts_col`` names a column counting the partial bars merged into each bar."""
    aggs: list[Column] = [
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max_by("datetime", "_last").alias("datetime"),
        F.min_by("open", "_first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_last").alias("close"),
        F.sum("_value").alias("_value"),
        F.sum("_volume").alias("_volume"),
    ]
    if count_col:
        aggs.append(F.sum(count_col).alias(count_col))
    if parts_col:
        aggs.append(F.count(F.lit(1)).cast("int").alias(parts_col))
    return partial.groupBy(*by, floor_div_long(bin_col, factor).alias(out_bin)).agg(*aggs)


def finish(partial: DataFrame) -> DataFrame:
    """Turn partial bars into reported bars: double sums and the win flag."""
    return (
        partial.withColumn("value", F.col("_value").cast("double"))
        .withColumn("volume", F.col("_volume").cast("double"))
        .withColumn("win", win_flag())
        .drop("_first", "_last", "_value", "_volume")
    )
