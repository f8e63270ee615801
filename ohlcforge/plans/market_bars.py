"""Bars kept apart per market, where a market is (exchange, symbol as stored).

Positions and running totals restart for each market, and no bar mixes two markets. The ordered
running totals are computed per (market, time block), so one very busy market is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.operators.bars import bars
from ohlcforge.operators.partial_bars import finish, merge_partial_bars, partial_time_bars
from ohlcforge.sources.tables import trades

MARKET = ["exchange", "symbol"]

# Standard intervals of multi-interval bars, in milliseconds: 1 min, 5 min, 15 min, 1 h, 1 day.
STANDARD_INTERVALS_MS = (60_000, 300_000, 900_000, 3_600_000, 86_400_000)

_TICK_COLS = ["seq", "exchange", "symbol", "timestamp", "datetime", "price", "amount", "cost"]


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return trades(spark, folder).select(*_TICK_COLS)


def symbol_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly OHLCV bars per market."""
    return bars(_ticks(spark, folder), "milliseconds", 3_600_000, by=MARKET)


def symbol_volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Volume bars per market: a new bin per 100,000 units of the market's cumulative amount."""
    return bars(_ticks(spark, folder), "volume", 100_000, by=MARKET)


def symbol_dollar_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar bars per market: a new bin per 50,000 of the market's cumulative traded value."""
    return bars(_ticks(spark, folder), "dollar", 50_000, by=MARKET)


def symbol_tick_count_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every 100 consecutive trades of a market form one bar."""
    return bars(_ticks(spark, folder), "tick_count", 100, by=MARKET)


def symbol_tick_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The original tick bars (running sum of positions, q = 10,000) per market."""
    return bars(_ticks(spark, folder), "tick", 10_000, by=MARKET)


def vwap_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-market bars with the volume-weighted average price, value / volume (null when
    volume is null or 0; for swaps this is value per contract)."""
    b = bars(_ticks(spark, folder), "milliseconds", 3_600_000, by=MARKET, ordered=False)
    return b.withColumn("vwap", F.try_divide(F.col("value"), F.col("volume")))


def multi_interval_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Per-market time bars at 1 min, 5 min, 15 min, 1 h and 1 day.

    Ticks are shuffled once, into one-minute partial bars; every coarser interval merges those,
    which is exact because partial bars keep their first/last order keys and decimal sums.
    """
    # The five branches share one minute aggregation; Spark reuses its shuffle output.
    minute = partial_time_bars(_ticks(spark, folder), 60_000, by=MARKET)
    out = None
    for interval in STANDARD_INTERVALS_MS:
        level = (
            minute
            if interval == 60_000
            else merge_partial_bars(minute, interval // 60_000, by=MARKET)
        )
        level = finish(level).withColumn("interval_ms", F.lit(interval).cast("bigint"))
        out = level if out is None else out.unionByName(level)
    return out.select(
        "exchange", "symbol", "interval_ms", "bin", "datetime",
        "open", "high", "low", "close", "value", "volume", "win",
    )


# DuckDB statements stating what the jobs above return, with per-market global windows.
_O = "timestamp NULLS FIRST, seq"
_UPTO = f"(PARTITION BY exchange, symbol ORDER BY {_O} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_FLOOR = "CASE WHEN {x} >= 0 THEN {x} // {q} ELSE -((-({x}) + {q} - 1) // {q}) END"


def _market_rollup_sql(bin_name: str, binned: str, extra: str = "") -> str:
    return f"""
SELECT exchange, symbol, b::BIGINT AS {bin_name},
       last(datetime ORDER BY {_O}) AS datetime,
       first(price ORDER BY {_O}) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY {_O}) AS close,
       sum(cost)::DOUBLE AS value, sum(amount)::DOUBLE AS volume,
       coalesce(last(price ORDER BY {_O}) > first(price ORDER BY {_O}), false) AS win{extra}
FROM ({binned}) GROUP BY exchange, symbol, b"""


def _scaled_total(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE "
        f"(sum({col}::DECIMAL(30,8)) OVER {_UPTO} * 100000000)::HUGEINT END"
    )


SYMBOL_HOURLY_BARS_SQL = _market_rollup_sql(
    "timestamp_group", "SELECT *, floor(timestamp / 3600000)::BIGINT AS b FROM trades"
)
VWAP_HOURLY_BARS_SQL = _market_rollup_sql(
    "timestamp_group",
    "SELECT *, floor(timestamp / 3600000)::BIGINT AS b FROM trades",
    extra=", CASE WHEN sum(amount) = 0 THEN NULL ELSE sum(cost) / sum(amount) END AS vwap",
)
SYMBOL_VOLUME_BARS_SQL = _market_rollup_sql(
    "amount_group",
    "SELECT *, " + _FLOOR.format(x="a", q="10000000000000::HUGEINT")
    + f" AS b FROM (SELECT *, {_scaled_total('amount')} AS a FROM trades)",
)
SYMBOL_DOLLAR_BARS_SQL = _market_rollup_sql(
    "cost_group",
    "SELECT *, " + _FLOOR.format(x="c", q="5000000000000::HUGEINT")
    + f" AS b FROM (SELECT *, {_scaled_total('cost')} AS c FROM trades)",
)
SYMBOL_TICK_COUNT_BARS_SQL = _market_rollup_sql(
    "tick_group", f"SELECT *, (row_number() OVER {_UPTO} - 1) // 100 AS b FROM trades"
)
SYMBOL_TICK_BARS_SQL = _market_rollup_sql(
    "tick_group",
    "SELECT *, ((i::HUGEINT * (i + 1)) // 2) // 10000 AS b FROM "
    f"(SELECT *, row_number() OVER {_UPTO} - 1 AS i FROM trades)",
)
MULTI_INTERVAL_BARS_SQL = f"""
SELECT exchange, symbol, iv::BIGINT AS interval_ms, floor(timestamp / iv)::BIGINT AS bin,
       last(datetime ORDER BY {_O}) AS datetime,
       first(price ORDER BY {_O}) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY {_O}) AS close,
       sum(cost)::DOUBLE AS value, sum(amount)::DOUBLE AS volume,
       coalesce(last(price ORDER BY {_O}) > first(price ORDER BY {_O}), false) AS win
FROM trades, (VALUES (60000), (300000), (900000), (3600000), (86400000)) AS v(iv)
GROUP BY exchange, symbol, iv, floor(timestamp / iv)"""
