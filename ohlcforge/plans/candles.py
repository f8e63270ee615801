"""The nightly candle store, and candles as they were known while recorder files were still landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcforge.functions.columns import (
    MS_PER_HOUR,
    REPORT_SUM_TYPE,
    exact_decimal,
    floor_div,
    floor_div_long,
    is_positive_number,
    market_symbol,
    triangular,
)
from ohlcforge.operators.bars import win_flag
from ohlcforge.operators.dedup import market_trades, one_per_seq, one_per_trade, valid_trade_filter
from ohlcforge.operators.ordering import running_totals
from ohlcforge.plans.analytics import _MARKET_TRADES_SQL, _NORM_SQL
from ohlcforge.plans.requests import write_partitions
from ohlcforge.plans.workspace import input_output_path
from ohlcforge.sources.tables import trade_files, trades

MARKET = ["exchange", "symbol"]

#: Bar units of the store and their sizes.
STORE_UNITS = {"milliseconds": MS_PER_HOUR, "tick": 10_000, "volume": 100_000, "dollar": 10_000}
#: About how many trades one task orders and sums up.
TASK_TRADES = 100_000


def _total(measure: str) -> Column:
    """Exact sum, 0 without values."""
    return F.coalesce(F.sum(exact_decimal(measure, REPORT_SUM_TYPE)), F.lit(0)).cast(REPORT_SUM_TYPE)


def rejected_trades(records: DataFrame) -> DataFrame:
    """Distinct records that can't enter a bar, with ``reason``, the first rule they fail."""
    reason = F.when(F.col("timestamp").isNull(), "no_timestamp").when(~is_positive_number("price"), "bad_price")
    return one_per_seq(records.where(~valid_trade_filter())).withColumn("reason", reason.otherwise("bad_amount"))


def store_candles(ticks: DataFrame) -> DataFrame:
    """Bars of all ``STORE_UNITS`` for each market, from one ordering of the clean ``ticks``. ``value`` and ``volume``
    stay decimals, so that they add up to the same total in every unit.

    The number of tasks follows the number of ticks, which are counted first, so that a task's memory does not grow with
    them. First and last prices go by position, a plain number, so that bars are summed up by hashing and not by sorting
    each tick once per unit.
    """
    d = running_totals(
        ticks,
        {"_volume": F.col("amount"), "_value": F.col("cost")},
        partition_by=MARKET,
        position="_tick",
        block_ms=MS_PER_HOUR,
        tasks=ticks.sparkSession.sparkContext.defaultParallelism + ticks.count() // TASK_TRADES,
    )
    reached = {
        "milliseconds": (F.col("timestamp"), "long"),
        "tick": (triangular("_tick"), "whole"),
        "volume": (F.col("_volume"), "measure"),
        "dollar": (F.col("_value"), "measure"),
    }
    bins = [F.struct(F.lit(u).alias("unit"), floor_div(x, STORE_UNITS[u], kind).alias("bin")) for u, (x, kind) in reached.items()]
    d = d.select(*MARKET, "_tick", "price", "amount", "cost", F.inline(F.array(*bins)))
    bars = d.groupBy(*MARKET, "unit", "bin").agg(
        F.min_by("price", "_tick").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_tick").alias("close"),
        _total("cost").alias("value"),
        _total("amount").alias("volume"),
    )
    return bars.withColumn("win", win_flag())


def build_candle_store(records: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/quarantine``, ``<out>/ticks`` (clean trades, which all units are built from) and ``<out>/candles``,
    by unit. Returns the candles as written. A rerun on the same records writes the same rows."""
    spark = records.sparkSession
    columns = ["seq", *MARKET, "trade_id", "timestamp", "price", "amount", "cost"]
    rejected_trades(records.select(*columns)).write.mode("overwrite").parquet(f"{out}/quarantine")
    ticks = market_trades(records, ["cost"])
    ticks.write.mode("overwrite").parquet(f"{out}/ticks")
    candles = store_candles(spark.read.schema(ticks.schema).parquet(f"{out}/ticks"))
    write_partitions(candles, f"{out}/candles", "unit")
    return spark.read.schema(candles.schema).parquet(f"{out}/candles")


def candle_store_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the candle store from the raw capture and report, per market and unit, what it holds."""
    candles = build_candle_store(trades(spark, folder), out or input_output_path(spark, folder, "candle_store"))
    return candles.groupBy(*MARKET, "unit").agg(
        F.count("*").alias("bars"),
        F.count_if("win").alias("up_bars"),
        F.sum("volume").cast("double").alias("volume"),
        F.sum("value").cast("double").alias("value"),
    )


def candle_states(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every state that each market's hourly candle had, as its trades became known with the files they came in.

    A trade is known once its file first landed; of one fetched twice, the record known first counts. Each state holds
    from ``valid_from`` until ``valid_to``, null for the last. Trades are first summed up per candle and landing time, so
    that windows run over states, not trades.
    """
    known = files.groupBy("file_id").agg(F.min("landed_at").alias("known_at"))
    t = records.select("seq", *MARKET, "trade_id", "timestamp", "price", "amount", "cost", "file_id").where(valid_trade_filter())
    t = one_per_trade(t.join(known, "file_id"), first_by=("known_at", "seq")).withColumn("symbol", market_symbol())
    candle = [*MARKET, "bin"]
    tick = F.struct("timestamp", "seq", "price")
    parts = t.groupBy(*MARKET, floor_div_long("timestamp", MS_PER_HOUR).alias("bin"), F.col("known_at").alias("valid_from")).agg(
        F.min(tick).alias("first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(tick).alias("last"),
        _total("amount").alias("volume"),
        _total("cost").alias("value"),
        F.count("*").alias("trades"),
    )
    order = Window.partitionBy(*candle).orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return parts.select(
        *candle,
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        F.min("first").over(so_far).price.alias("open"),
        F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"),
        F.max("last").over(so_far).price.alias("close"),
        F.sum("volume").over(so_far).cast("double").alias("volume"),
        F.sum("value").over(so_far).cast("double").alias("value"),
        F.sum("trades").over(so_far).alias("trades"),
    )


def point_in_time_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles as they were known at any time, for backtests that must not see later files."""
    return candle_states(trades(spark, folder), trade_files(spark, folder))


# DuckDB statements stating what the jobs above return.
CANDLE_STORE_BUILD_SQL = _MARKET_TRADES_SQL + """,
  m AS (SELECT *, row_number() OVER w - 1 AS i, (sum(amount::DECIMAL(30,8)) OVER w * 100000000)::HUGEINT AS a,
               CASE WHEN cost IS NOT NULL THEN (sum(cost::DECIMAL(30,8)) OVER w * 100000000)::HUGEINT END AS v
        FROM c WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING)),
  b AS (SELECT *, 'milliseconds' AS unit, floor(timestamp / 3600000)::HUGEINT AS bin FROM m
        UNION ALL SELECT *, 'tick', i * (i + 1) // 2 // 10000 FROM m
        UNION ALL SELECT *, 'volume', a // 10000000000000 FROM m UNION ALL SELECT *, 'dollar', v // 1000000000000 FROM m),
  k AS (SELECT exchange, symbol, unit, bin, last(price ORDER BY timestamp, seq) > first(price ORDER BY timestamp, seq) AS up,
               sum(amount) AS volume, sum(cost) AS value FROM b GROUP BY ALL)
SELECT exchange, symbol, unit, count(*) AS bars, count(*) FILTER (up) AS up_bars, sum(volume) AS volume,
       coalesce(sum(value), 0) AS value FROM k GROUP BY ALL"""

POINT_IN_TIME_CANDLES_SQL = f"""
WITH f AS (SELECT file_id, min(landed_at) AS known_at FROM trade_files GROUP BY ALL),
  v AS (SELECT DISTINCT ON (seq) seq, exchange, {_NORM_SQL.format(c="symbol")} AS symbol, trade_id, timestamp, price, amount, cost,
               known_at, floor(timestamp / 3600000)::BIGINT AS bin FROM trades JOIN f USING (file_id)
        WHERE timestamp IS NOT NULL AND price > 0 AND NOT isnan(price) AND amount > 0 AND NOT isnan(amount)),
  c AS (SELECT * FROM v WHERE trade_id IS NULL UNION ALL (
          SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM v WHERE trade_id IS NOT NULL
          ORDER BY exchange, symbol, trade_id, known_at, seq)),
  s AS (SELECT DISTINCT exchange, symbol, bin, known_at AS valid_from FROM c),
  n AS (SELECT *, lead(valid_from) OVER (PARTITION BY exchange, symbol, bin ORDER BY valid_from) AS valid_to FROM s)
SELECT n.exchange, n.symbol, n.bin, valid_from, valid_to, first(price ORDER BY timestamp, seq) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY timestamp, seq) AS close, sum(amount) AS volume, coalesce(sum(cost), 0) AS value,
       count(*) AS trades
FROM n JOIN c ON c.exchange = n.exchange AND c.symbol = n.symbol AND c.bin = n.bin AND known_at <= valid_from GROUP BY ALL"""
