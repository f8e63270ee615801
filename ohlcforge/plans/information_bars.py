"""Information-driven bars per market: imbalance bars, runs bars, adaptive imbalance bars, and
dollar bars calibrated to a target bar count.

Trades are the market trade set (see ``ohlcforge.operators.dedup``), signed by the tick rule
(``ohlcforge.operators.sequence.tick_rule_sign``, computed across the cluster).

Imbalance and runs bars reset their totals whenever a bar closes, so where one bar ends depends on
where the previous one ended. Signs are -1, 0 or 1, so a tick imbalance bar closes with the running
total of signs exactly on a multiple of the threshold; those bars are plain running totals. Dollar
imbalance and runs bars carry real-valued totals: chunks of a market are scanned side by side and fitted together
(``label_in_chunks``). The threshold of adaptive bars depends on all earlier bars, so each market is one stream
through a numpy kernel (an iterator ``applyInPandas`` over a sorted, spillable partition), which holds only the open bar.
Cleaning, signing and the roll-up of labelled trades into bars run as ordinary Spark stages.
Calibrated dollar bars need no reset and run fully as Spark running totals.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcforge.functions.columns import MEASURE_TYPE, exact_decimal, exact_sum, floor_div_long, tick_order
from ohlcforge.operators import kernels
from ohlcforge.operators.dedup import market_trades
from ohlcforge.operators.ordering import DEFAULT_BLOCK_MS, count_changes, running_totals
from ohlcforge.operators.sequence import tick_rule_sign
from ohlcforge.sources.tables import trades

MARKET = ["exchange", "symbol"]

_LABELLED_SCHEMA = (
    "exchange string, symbol string, seq bigint, timestamp bigint, price double, amount double, "
    "cost double, sign int, bar_no bigint, closes boolean"
)


def signed_trades(spark: SparkSession, folder: str, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Market trades of the folder with their tick-rule ``sign``."""
    t = market_trades(trades(spark, folder), ["cost"])
    return tick_rule_sign(t, block_ms=block_ms).select(*MARKET, "seq", "timestamp", "price", "amount", "cost", "sign")


def in_tick_order(signed: DataFrame) -> DataFrame:
    """Trades hash-partitioned by market and sorted within each partition by market and tick
    order. A grouped map over the market then streams each market's trades in tick order (the
    sort is the ordering the grouping needs, so Spark adds no other), and the sort spills to disk
    instead of holding a busy market in memory."""
    return signed.repartition(*MARKET).sortWithinPartitions(*MARKET, "timestamp", "seq")


def _label(signed: DataFrame, labeller, schema: str = _LABELLED_SCHEMA) -> DataFrame:
    """Number each market's bars with ``labeller``, which takes the market's trades as an
    iterator of batches in tick order and keeps only the open bar between them."""
    return in_tick_order(signed).groupBy(*MARKET).applyInPandas(labeller, schema)


def imbalance_step(weight: str | None, threshold: float):
    """Step for imbalance bars: signs weighted by 1 (``weight`` None) or by a column (null
    as 0); a bar closes when its absolute signed total reaches ``threshold``."""
    step = kernels.imbalance_step
    return lambda pdf, open_totals: step(pdf, weight, threshold, open_totals)


def runs_step(weight: str | None, threshold: float):
    """Step for runs bars: buyer- and seller-initiated totals (counts, or a column with null
    as 0); a bar closes when the larger reaches ``threshold``."""
    step = kernels.runs_step
    return lambda pdf, open_totals: step(pdf, weight, threshold, open_totals)


#: Trades of a market that one task scans.
CHUNK_ROWS = 1_000_000


def label_in_chunks(signed: DataFrame, step, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``bar_no`` (from 0 per market) and ``closes`` (the trade that closes its bar) to signed trades, for bars
    that start anew at every close. Each market is cut into chunks of ``chunk_rows`` trades that are scanned side by side.

    What a chunk must know is the bar that is open before it. At first every chunk is taken to begin a bar.
    Two scans that close a bar at the same trade agree from there on, so most chunks end as they would after any
    beginning. Chunks after one that ended otherwise are scanned again, until all ends and beginnings
    fit. By then the first chunk, the second, and so on are right, so that bars equal those of one scan
    over the whole market. Markets of one chunk are scanned once. A bar that stays open over many whole chunks
    costs a further round for each of them, so chunks should hold far more trades than a bar.
    """
    key = [*MARKET, "chunk"]
    d = running_totals(signed, {}, partition_by=MARKET, position="_at")
    d = d.withColumn("chunk", floor_div_long("_at", chunk_rows)).drop("_at").checkpoint()
    label, end, entry = kernels.label_chunk, kernels.chunk_end, kernels.ENTRY

    def labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return label(batches, step)

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return end(batches, step, key)

    def scan(chunks: DataFrame, function, schema: str) -> DataFrame:
        rows = d.join(chunks.select(*key, *entry), key).repartition(*key).sortWithinPartitions(*key, "timestamp", "seq")
        return rows.groupBy(*key).applyInPandas(function, schema)

    # One row per chunk from here on.
    in_order = Window.partitionBy(*MARKET).orderBy("chunk")
    nothing = [F.lit(0.0).alias("open_a"), F.lit(0.0).alias("open_b"), F.lit(0).cast("bigint").alias("first_bar")]
    chunks = d.select(*key).distinct().select(*key, *nothing, F.lead("chunk").over(in_order).isNotNull().alias("followed"))
    chunks = chunks.checkpoint()
    end_schema = "exchange string, symbol string, chunk bigint, end_a double, end_b double, closed bigint"
    known, due = None, chunks.where("followed")
    while not due.isEmpty():
        found = scan(due, ends, end_schema)
        known = (found if known is None else known.join(due, key, "left_anti").union(found)).checkpoint()
        before = [F.coalesce(F.lag(c).over(in_order), F.lit(0.0)) for c in ("end_a", "end_b")]
        bars = F.sum("closed").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        fitted = chunks.join(known, key, "left").select(
            *key, before[0].alias("open_a"), before[1].alias("open_b"), F.coalesce(bars, F.lit(0)).alias("first_bar"),
            "followed", F.col("open_a").alias("was_a"), F.col("open_b").alias("was_b"),
        ).checkpoint()
        due = fitted.where("followed and (open_a != was_a or open_b != was_b)")
        chunks = fitted.drop("was_a", "was_b")
    return scan(chunks, labels, _LABELLED_SCHEMA)


def _bar_frame(labelled: DataFrame, *aggs: Column) -> DataFrame:
    o = tick_order()
    return labelled.groupBy(*MARKET, "bar_no").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
        *aggs,
        F.count(F.lit(1)).alias("trades"),
        F.bool_or("closes").alias("closed"),
    )


def _signed_sum(weight: str | None) -> Column:
    w = F.lit(1) if weight is None else F.coalesce(exact_decimal(weight, "decimal(38,18)"), F.lit(0))
    return F.sum(F.col("sign") * w)


def tick_imbalance_labels(signed: DataFrame, threshold: int, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Add ``bar_no`` (from 0 per market) and ``closes`` (the trade that closes its bar) to signed
    trades. Bars start where the running total of signs is a multiple of ``threshold``, so they
    close at the first trade where it is another one."""
    if threshold < 1 or threshold != int(threshold):
        raise ValueError(f"threshold must be a whole number above 0, got {threshold}")
    d = running_totals(signed, {"_total": F.col("sign")}, partition_by=MARKET, position=None, block_ms=block_ms)
    total = F.col("_total").cast("bigint")
    multiple = F.when(total % int(threshold) == 0, total)
    d = count_changes(d, multiple, F.lit(0), "bar_no", "closes", partition_by=MARKET, block_ms=block_ms)
    return d.drop("_total")


def tick_imbalance_bars(
    spark: SparkSession, folder: str, threshold: int = 20, block_ms: int = DEFAULT_BLOCK_MS
) -> DataFrame:
    """Tick imbalance bars: a bar closes when its signed trade count reaches 20 in size."""
    lab = tick_imbalance_labels(signed_trades(spark, folder, block_ms), threshold, block_ms)
    b = _bar_frame(lab, exact_sum("amount").alias("volume"), _signed_sum(None).cast("bigint").alias("imbalance"))
    return b.select(
        *MARKET, "bar_no", "first_ts", "last_ts", "open", "high", "low", "close", "volume",
        "trades", "imbalance", "closed",
    )


def dollar_imbalance_bars(
    spark: SparkSession, folder: str, threshold: float = 250_000, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Dollar imbalance bars: a bar closes when signed traded value reaches 250,000 in size."""
    lab = label_in_chunks(signed_trades(spark, folder), imbalance_step("cost", threshold), chunk_rows)
    b = _bar_frame(lab, exact_sum("cost").alias("value"), _signed_sum("cost").cast("double").alias("imbalance"))
    return b.select(
        *MARKET, "bar_no", "first_ts", "last_ts", "open", "close", "value", "trades", "imbalance", "closed"
    )


def tick_runs_bars(
    spark: SparkSession, folder: str, threshold: float = 50, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Tick runs bars: a bar closes once its buyer- or seller-initiated trade count reaches 50."""
    lab = label_in_chunks(signed_trades(spark, folder), runs_step(None, threshold), chunk_rows)
    b = _bar_frame(
        lab,
        F.count(F.when(F.col("sign") == 1, True)).alias("buys"),
        F.count(F.when(F.col("sign") == -1, True)).alias("sells"),
    )
    return b.select(
        *MARKET, "bar_no", "first_ts", "last_ts", "open", "close", "buys", "sells", "trades", "closed"
    )


def dollar_runs_bars(
    spark: SparkSession, folder: str, threshold: float = 100_000, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Dollar runs bars: a bar closes once buyer- or seller-initiated value reaches 100,000."""
    lab = label_in_chunks(signed_trades(spark, folder), runs_step("cost", threshold), chunk_rows)

    def side_value(sign: int) -> Column:
        v = F.when(F.col("sign") == sign, F.coalesce(exact_decimal("cost", "decimal(38,18)"), F.lit(0)))
        return F.coalesce(F.sum(v), F.lit(0)).cast("double")

    b = _bar_frame(lab, side_value(1).alias("buy_value"), side_value(-1).alias("sell_value"))
    return b.select(
        *MARKET, "bar_no", "first_ts", "last_ts", "open", "close", "buy_value", "sell_value",
        "trades", "closed",
    )


# Parameters of adaptive imbalance bars: expected length of the first bar (trades), weight of the
# newest bar in the running expectations, and the smallest threshold allowed.
ADAPTIVE_INITIAL_LENGTH = 100
ADAPTIVE_ALPHA = 0.1
ADAPTIVE_MIN_THRESHOLD = 5.0


def adaptive_imbalance_bars(
    spark: SparkSession,
    folder: str,
    initial_length: int = ADAPTIVE_INITIAL_LENGTH,
    alpha: float = ADAPTIVE_ALPHA,
    min_threshold: float = ADAPTIVE_MIN_THRESHOLD,
) -> DataFrame:
    """Tick imbalance bars whose threshold follows the expected bar length times the expected
    absolute trade sign, both estimated from earlier bars of the market."""
    label = kernels.stream_adaptive_imbalance_bars

    def labeller(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return label(batches, initial_length, alpha, min_threshold)

    lab = _label(signed_trades(spark, folder), labeller, _LABELLED_SCHEMA + ", threshold double")
    b = _bar_frame(
        lab,
        exact_sum("amount").alias("volume"),
        _signed_sum(None).cast("bigint").alias("imbalance"),
        F.max("threshold").alias("threshold"),
    )
    return b.select(
        *MARKET, "bar_no", "first_ts", "last_ts", "open", "high", "low", "close", "volume",
        "trades", "imbalance", "threshold", "closed",
    )


# Target of calibrated dollar bars: bars per market per day, over a span of this many days.
CALIBRATED_BARS_PER_DAY = 50
CALIBRATED_SPAN_DAYS = 28


def calibrated_dollar_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar bars with a per-market threshold q = total traded value / (50 x 28), so each market
    averages 50 bars a day over the span. Bins are floor(running value / q), computed exactly as
    floor(running value x 1400 / total) with per-market running totals across the cluster. A
    market whose trades have no value at all gets one bar, bin 0."""
    t = market_trades(trades(spark, folder), ["cost"]).where(F.col("cost").isNotNull())
    t = t.select(*MARKET, "seq", "timestamp", "price", "amount", "cost")
    bars_total = CALIBRATED_BARS_PER_DAY * CALIBRATED_SPAN_DAYS
    totals = t.groupBy(*MARKET).agg(F.sum(exact_decimal("cost")).cast(MEASURE_TYPE).alias("_total"))
    d = running_totals(t, {"_c": F.col("cost")}, partition_by=MARKET, position=None)
    d = d.join(totals, MARKET)
    x = (d["_c"].cast(MEASURE_TYPE) * F.lit(bars_total)).cast("decimal(35,8)")
    y = F.nullif(F.col("_total"), F.lit(0).cast(MEASURE_TYPE))
    bin_no = F.call_function("div", x - F.pmod(x, y), y).cast("bigint")
    d = d.withColumn("cost_group", F.coalesce(bin_no, F.lit(0)))
    o = tick_order()
    b = d.groupBy(*MARKET, "cost_group").agg(
        F.first("_total").alias("_total"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
        exact_sum("cost").alias("value"),
        F.count(F.lit(1)).alias("trades"),
    )
    return b.select(
        *MARKET, "cost_group", (F.col("_total").cast("double") / bars_total).alias("q"),
        "first_ts", "last_ts", "open", "high", "low", "close", "value", "trades",
    )


# DuckDB statement for calibrated dollar bars: exact bins as whole numbers of 1e-8 units.
CALIBRATED_DOLLAR_BARS_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM trades WHERE timestamp IS NOT NULL
           AND price > 0 AND NOT isnan(price) AND amount > 0 AND NOT isnan(amount)),
  c0 AS (SELECT * EXCLUDE (rn) REPLACE (upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol) FROM (
         SELECT *, row_number() OVER (PARTITION BY CASE WHEN trade_id IS NULL THEN 's' || seq
           ELSE 't' || exchange || chr(1) || trade_id || chr(1) || upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) END
           ORDER BY seq) AS rn FROM v) WHERE rn = 1),
  c AS (SELECT * FROM c0 WHERE cost IS NOT NULL),
  r AS (SELECT *, (sum(cost::DECIMAL(30,8)) OVER (PARTITION BY exchange, symbol ORDER BY timestamp, seq
                   ROWS UNBOUNDED PRECEDING) * 100000000)::HUGEINT AS run,
               (sum(cost::DECIMAL(30,8)) OVER (PARTITION BY exchange, symbol) * 100000000)::HUGEINT AS total
        FROM c)
SELECT exchange, symbol, coalesce((run * 1400) // nullif(total, 0), 0)::BIGINT AS cost_group, any_value(total)::DOUBLE / 1e8 / 1400 AS q,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       first(price ORDER BY timestamp, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, seq) AS close, sum(cost)::DOUBLE AS value, count(*) AS trades
FROM r GROUP BY exchange, symbol, cost_group"""
