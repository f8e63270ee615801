"""Per-market operators over trades in tick order: tick-rule signs, activity sessions, gaps and
sliding frames of the previous N trades.

All of them avoid a window partitioned by market alone, which would put a busy market in a single
task. Carried values cross block boundaries through ``ohlcforge.operators.ordering``; sliding
frames use position chunks with a halo (see ``sliding_frame``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcforge.functions.columns import exact_sum
from ohlcforge.operators.ordering import DEFAULT_BLOCK_MS, last_mark, previous_value, running_totals

MARKET = ("exchange", "symbol")


def tick_rule_sign(
    trades: DataFrame,
    *,
    by: Sequence[str] = MARKET,
    out: str = "sign",
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Sign trades by the tick rule: +1 when the price rose from the market's previous trade, -1
    when it fell, the previous sign when unchanged, and 0 until the first change."""
    d = last_mark(
        trades, "price", lambda price, before: F.nullif(F.signum(price - before), F.lit(0.0)), "_sign",
        partition_by=by, block_ms=block_ms,
    )
    return d.withColumn(out, F.coalesce(F.col("_sign"), F.lit(0)).cast("int")).drop("_sign")


def session_starts(
    trades: DataFrame,
    gap_ms: int,
    *,
    by: Sequence[str] = MARKET,
    out: str = "session_start",
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Label each trade with the first timestamp of its activity session: a new session starts
    when a trade comes more than ``gap_ms`` after the market's previous trade."""

    def start(time: Column, before: Column) -> Column:
        return F.when(before.isNull() | (time - before > gap_ms), time)

    return last_mark(trades, "timestamp", start, out, partition_by=by, block_ms=block_ms)


def sessions(trades: DataFrame, gap_ms: int, *, by: Sequence[str] = MARKET) -> DataFrame:
    """One row per activity session: start_ts, end_ts, trades, volume, value."""
    d = session_starts(trades, gap_ms, by=by)
    return d.groupBy(*by, F.col("session_start").alias("start_ts")).agg(
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("trades"),
        exact_sum("amount").alias("volume"),
        exact_sum("cost").alias("value"),
    )


def gaps(
    trades: DataFrame, min_gap_ms: int, *, by: Sequence[str] = MARKET, block_ms: int = DEFAULT_BLOCK_MS
) -> DataFrame:
    """Silent stretches: consecutive distinct trade times of a market more than ``min_gap_ms``
    apart, as gap_start, gap_end and gap_ms."""
    times = trades.select(*by, "timestamp").where(F.col("timestamp").isNotNull()).distinct()
    d = previous_value(
        times, "timestamp", "gap_start", partition_by=by, order_by=("timestamp",), block_ms=block_ms
    )
    d = d.withColumn("gap_ms", F.col("timestamp") - F.col("gap_start"))
    return d.where(F.col("gap_ms") > min_gap_ms).select(
        *by, "gap_start", F.col("timestamp").alias("gap_end"), "gap_ms"
    )


def sliding_frame(
    trades: DataFrame,
    rows_before: int,
    aggregates: dict[str, Column],
    *,
    by: Sequence[str] = MARKET,
    chunk_rows: int = 1_000_000,
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Add aggregates over the ``rows_before`` trades just before each trade of its market.

    Each trade gets its position in the market; positions are cut into chunks of ``chunk_rows``,
    and the last ``rows_before`` trades of a chunk are copied into the next one as a halo. A
    window partitioned by (market, chunk) then sees every frame whole, and no task holds more
    than ``chunk_rows + rows_before`` trades, however busy the market.
    """
    if chunk_rows < rows_before:
        raise ValueError("chunk_rows must be at least rows_before")
    d = running_totals(trades, {}, partition_by=by, position="_pos", block_ms=block_ms)
    own = F.floor(F.col("_pos") / chunk_rows).cast("bigint")
    in_halo = (F.col("_pos") % chunk_rows) >= (chunk_rows - rows_before)
    targets = F.when(in_halo, F.array(own, own + 1)).otherwise(F.array(own))
    d = d.withColumn("_own", own).withColumn("_chunk", F.explode(targets))
    frame = (
        Window.partitionBy(*by, "_chunk").orderBy("_pos").rowsBetween(-rows_before, -1)
    )
    for name, agg in aggregates.items():
        d = d.withColumn(name, agg.over(frame))
    return d.where(F.col("_chunk") == F.col("_own")).drop("_own", "_chunk", "_pos")
