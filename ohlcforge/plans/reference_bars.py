"""The bar jobs of the original tool, over every trade with all symbols sharing each bar.

Ticks are every ``trades`` row, repeats included, in tick order (timestamp, then seq, null times
first). These jobs keep the original semantics on purpose -- see ``ohlcforge.operators.bars`` --
and differ only where the original was undefined: ties in time are broken by ``seq``, and running
totals are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.functions.columns import floor_div, triangular
from ohlcforge.operators.bars import TICK_COLUMNS, bars
from ohlcforge.operators.ordering import running_totals, sort_ticks
from ohlcforge.plans.workspace import input_output_path
from ohlcforge.sources.tables import trades


def hourly_time_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly OHLCV bars over all trades (the original tool's demo job)."""
    return bars(trades(spark, folder), "milliseconds", 3_600_000)


def tick_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Tick bars as the original computes them: bins of the running sum of positions, q = 10,000."""
    return bars(trades(spark, folder), "tick", 10_000)


def volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Volume bars: a bin per 1,000,000 units of cumulative traded amount, never resetting."""
    return bars(trades(spark, folder), "volume", 1_000_000)


def dollar_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar bars: a bin per 10,000 of cumulative traded value."""
    return bars(trades(spark, folder), "dollar", 10_000)


def tick_count_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-count bars: every 100 consecutive trades in tick order form one bar."""
    return bars(trades(spark, folder), "tick_count", 100)


def tick_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade row with its zero-based position in global tick order."""
    t = trades(spark, folder).select("seq", "timestamp")
    return running_totals(t, {}, position="tick").select("seq", "timestamp", "tick")


def running_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per trade row: position, running sum of positions, running traded amount and value."""
    t = trades(spark, folder).select("seq", "timestamp", "amount", "cost")
    d = running_totals(
        t, {"amount_cumsum": F.col("amount"), "cost_cumsum": F.col("cost")}, position="tick"
    )
    return d.select(
        "seq",
        "tick",
        triangular("tick").cast("bigint").alias("tick_cumsum"),
        "amount_cumsum",
        "cost_cumsum",
    )


def tick_bar_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade row labelled with its bin under hourly, tick, volume and dollar bars, computed
    in one ordered pass so the labels can be joined back to ticks."""
    t = trades(spark, folder).select("seq", "timestamp", "amount", "cost")
    d = running_totals(t, {"_a": F.col("amount"), "_c": F.col("cost")}, position="_i")
    return d.select(
        "seq",
        floor_div("timestamp", 3_600_000, kind="long").alias("timestamp_group"),
        floor_div(triangular("_i"), 10_000, kind="whole").alias("tick_group"),
        floor_div("_a", 1_000_000).alias("amount_group"),
        floor_div("_c", 10_000).alias("cost_group"),
    )


def write_sorted_ticks(ticks: DataFrame, path: str) -> None:
    """Write ticks as a Parquet table in tick order. The sort range-partitions by
    (timestamp, seq), so each output file holds one contiguous, sorted stretch of time."""
    sort_ticks(ticks).write.mode("overwrite").parquet(path)


def tick_ordering(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the arrival-ordered trade table as one sorted by trade time, and read it back."""
    cols = ["seq", "exchange", "symbol", "timestamp", "datetime", "price", "amount", "cost"]
    path = out or input_output_path(spark, folder, "sorted_ticks")
    write_sorted_ticks(trades(spark, folder).select(*cols), path)
    return sort_ticks(spark.read.parquet(path))


__all__ = [
    "TICK_COLUMNS",
    "dollar_bars",
    "hourly_time_bars",
    "running_totals_query",
    "tick_bar_labels",
    "tick_bars",
    "tick_count_bars",
    "tick_index",
    "tick_ordering",
    "volume_bars",
    "write_sorted_ticks",
]


# DuckDB statements that state what each job above returns, using plain global windows. They
# serve as an independent check of the blocked running totals; tables are views by their names.
_TICK_ORDER_SQL = "timestamp NULLS FIRST, seq"
_UPTO_SQL = f"(ORDER BY {_TICK_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_EXACT_FLOOR_SQL = "CASE WHEN {x} >= 0 THEN {x} // {q} ELSE -((-({x}) + {q} - 1) // {q}) END"


def _bar_rollup_sql(bin_name: str, binned: str) -> str:
    o = _TICK_ORDER_SQL
    return f"""
SELECT b::BIGINT AS {bin_name},
       last(datetime ORDER BY {o}) AS datetime,
       first(symbol ORDER BY {o}) AS symbol,
       first(price ORDER BY {o}) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY {o}) AS close,
       sum(cost)::DOUBLE AS value,
       sum(amount)::DOUBLE AS volume,
       coalesce(last(price ORDER BY {o}) > first(price ORDER BY {o}), false) AS win
FROM ({binned}) GROUP BY b"""


HOURLY_TIME_BARS_SQL = _bar_rollup_sql(
    "timestamp_group", "SELECT *, floor(timestamp / 3600000)::BIGINT AS b FROM trades"
)

TICK_BARS_SQL = _bar_rollup_sql(
    "tick_group",
    "SELECT *, ((i::HUGEINT * (i + 1)) // 2) // 10000 AS b FROM "
    f"(SELECT *, row_number() OVER {_UPTO_SQL} - 1 AS i FROM trades)",
)

TICK_COUNT_BARS_SQL = _bar_rollup_sql(
    "tick_group",
    f"SELECT *, (row_number() OVER {_UPTO_SQL} - 1) // 100 AS b FROM trades",
)


def _scaled_total_sql(col: str) -> str:
    # Running total of the measure at eight decimals, as a whole number of 1e-8 units.
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE "
        f"(sum({col}::DECIMAL(30,8)) OVER {_UPTO_SQL} * 100000000)::HUGEINT END"
    )


VOLUME_BARS_SQL = _bar_rollup_sql(
    "amount_group",
    "SELECT *, "
    + _EXACT_FLOOR_SQL.format(x="a", q="100000000000000::HUGEINT")
    + f" AS b FROM (SELECT *, {_scaled_total_sql('amount')} AS a FROM trades)",
)

DOLLAR_BARS_SQL = _bar_rollup_sql(
    "cost_group",
    "SELECT *, "
    + _EXACT_FLOOR_SQL.format(x="c", q="1000000000000::HUGEINT")
    + f" AS b FROM (SELECT *, {_scaled_total_sql('cost')} AS c FROM trades)",
)

TICK_INDEX_SQL = f"""
SELECT seq, timestamp, (row_number() OVER {_UPTO_SQL} - 1)::BIGINT AS tick FROM trades"""

RUNNING_TOTALS_SQL = f"""
SELECT seq,
       (row_number() OVER {_UPTO_SQL} - 1)::BIGINT AS tick,
       (((row_number() OVER {_UPTO_SQL} - 1)::HUGEINT * (row_number() OVER {_UPTO_SQL})) // 2)::BIGINT
           AS tick_cumsum,
       CASE WHEN amount IS NULL THEN NULL
            ELSE sum(amount::DECIMAL(30,8)) OVER {_UPTO_SQL} END::DECIMAL(38,8) AS amount_cumsum,
       CASE WHEN cost IS NULL THEN NULL
            ELSE sum(cost::DECIMAL(30,8)) OVER {_UPTO_SQL} END::DECIMAL(38,8) AS cost_cumsum
FROM trades"""

TICK_BAR_LABELS_SQL = f"""
SELECT seq,
       floor(timestamp / 3600000)::BIGINT AS timestamp_group,
       (((i::HUGEINT * (i + 1)) // 2) // 10000)::BIGINT AS tick_group,
       ({_EXACT_FLOOR_SQL.format(x="a", q="100000000000000::HUGEINT")})::BIGINT AS amount_group,
       ({_EXACT_FLOOR_SQL.format(x="c", q="1000000000000::HUGEINT")})::BIGINT AS cost_group
FROM (SELECT seq, timestamp, row_number() OVER {_UPTO_SQL} - 1 AS i,
             {_scaled_total_sql('amount')} AS a, {_scaled_total_sql('cost')} AS c
      FROM trades)"""

TICK_ORDERING_SQL = """
SELECT seq, exchange, symbol, timestamp, datetime, price, amount, cost FROM trades"""
