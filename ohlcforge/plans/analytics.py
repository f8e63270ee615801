"""Market analytics over cleaned trades.

Input for every job here is the *market trade* set: rows with a known time and a price and amount
above 0 (NaN fails), one row per trade (copies and second fetches removed, smallest ``seq`` kept),
and a market is (exchange, trimmed upper-case symbol) -- see ``ohlcforge.operators.dedup``.

Jobs over bars (returns, volatility, moving averages, gap filling) use windows partitioned by
market over *bars*, whose count per market is bounded by the time span divided by the bar length,
not by the number of trades. Jobs over trades never partition a window by market alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcforge.functions.columns import (
    MS_PER_HOUR,
    REPORT_SUM_TYPE,
    epoch_ms_of,
    exact_decimal,
    exact_sum,
    floor_div_long,
    tick_order,
    utc_day,
    utc_hour,
    utc_weekday,
)
from ohlcforge.operators import kernels
from ohlcforge.operators.dedup import market_trades, one_per_seq
from ohlcforge.operators.partial_bars import finish, merge_partial_bars, partial_time_bars
from ohlcforge.operators.sequence import gaps, sessions, sliding_frame, tick_rule_sign
from ohlcforge.plans.quality import active_listing
from ohlcforge.sources.tables import markets, trades

MARKET = ["exchange", "symbol"]


def clean_trades(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Market trades of the folder, carrying only the named extra columns."""
    return market_trades(trades(spark, folder), list(columns))


def closes(t: DataFrame, interval_ms: int) -> DataFrame:
    """Per market and bin of ``interval_ms``: close, the price of the last trade."""
    return t.groupBy(*MARKET, floor_div_long("timestamp", interval_ms).alias("bin")).agg(
        F.max_by("price", tick_order()).alias("close")
    )


def with_log_returns(bars: DataFrame) -> DataFrame:
    """Add prev_bin and log_return = ln(close / previous bar's close), per market in bin order."""
    w = Window.partitionBy(*MARKET).orderBy("bin")
    return bars.withColumn("prev_bin", F.lag("bin").over(w)).withColumn(
        "log_return", F.ln(F.col("close") / F.lag("close").over(w))
    )


def hourly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return with_log_returns(closes(clean_trades(spark, folder), MS_PER_HOUR))


def bar_log_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close log returns of hourly bars per market; empty hours are skipped."""
    r = hourly_returns(spark, folder)
    return r.select(
        *MARKET, "bin", "close", "prev_bin", (F.col("bin") - F.col("prev_bin")).alias("gap_hours"),
        "log_return",
    )


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of the last 24 hourly log returns per market."""
    r = hourly_returns(spark, folder).where(F.col("log_return").isNotNull())
    w = Window.partitionBy(*MARKET).orderBy("bin").rowsBetween(-23, 0)
    n = F.count("log_return").over(w)
    return r.select(
        *MARKET, "bin", "log_return", n.cast("int").alias("n_returns"),
        F.when(n >= 24, F.stddev_samp("log_return").over(w)).alias("vol_24"),
    )


# Decay of the exponentially weighted variance (the RiskMetrics value for daily data).
EWMA_DECAY = 0.94


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially weighted volatility of hourly log returns per market, decay 0.94:
    v_1 = r_1^2, v_k = 0.94 v_(k-1) + 0.06 r_k^2, reported as sqrt(v_k).

    The recursion runs per market over its hourly returns (one row per hour with trades, so a
    group is bounded by the time span, not by the trade count).
    """
    r = hourly_returns(spark, folder).where(F.col("log_return").isNotNull())
    decay, ewma = EWMA_DECAY, kernels.ewma_variance

    def per_market(pdf):
        return ewma(pdf, decay, "log_return", "ewma_vol")

    return r.select(*MARKET, "bin", "log_return").groupBy(*MARKET).applyInPandas(
        per_market,
        "exchange string, symbol string, bin bigint, log_return double, ewma_vol double",
    )


def _side_sum(value: str, side: str | None) -> Column:
    if side is None:
        picked = ~F.coalesce(F.col("side").isin("buy", "sell"), F.lit(False))
    else:
        picked = F.coalesce(F.col("side") == side, F.lit(False))
    return F.coalesce(
        F.sum(F.when(picked, exact_decimal(value, REPORT_SUM_TYPE))).cast("double"), F.lit(0.0)
    )


def buy_sell_volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly buy, sell and unsided flow per market, and the order-flow imbalance."""
    t = clean_trades(spark, folder, "side", "cost")
    agg = t.groupBy(*MARKET, floor_div_long("timestamp", MS_PER_HOUR).alias("bin")).agg(
        _side_sum("amount", "buy").alias("buy_volume"),
        _side_sum("amount", "sell").alias("sell_volume"),
        _side_sum("amount", None).alias("unsided_volume"),
        _side_sum("cost", "buy").alias("buy_value"),
        _side_sum("cost", "sell").alias("sell_value"),
    )
    total = F.col("buy_volume") + F.col("sell_volume")
    return agg.withColumn(
        "imbalance", F.when(total != 0, (F.col("buy_volume") - F.col("sell_volume")) / total)
    )


def _daily_market_totals(t: DataFrame) -> DataFrame:
    return t.groupBy(utc_day("timestamp").alias("day"), *MARKET).agg(
        exact_sum("cost").alias("value"), F.count(F.lit(1)).alias("trades")
    )


def top_markets_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """The ten markets with the highest traded value on each day."""
    d = _daily_market_totals(clean_trades(spark, folder, "cost"))
    w = Window.partitionBy("day").orderBy(F.col("value").desc_nulls_last(), "exchange", "symbol")
    d = d.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 10)
    return d.select("day", "rank", *MARKET, "value", "trades")


def cross_exchange_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and minute, the spread between the last prices on different exchanges."""
    last = closes(clean_trades(spark, folder), 60_000)
    agg = last.groupBy("symbol", F.col("bin").alias("minute")).agg(
        F.count(F.lit(1)).cast("int").alias("exchanges"),
        F.min("close").alias("min_price"),
        F.max("close").alias("max_price"),
    )
    agg = agg.where(F.col("exchanges") >= 2)
    return agg.withColumn(
        "spread_bps", (F.col("max_price") - F.col("min_price")) / F.col("min_price") * 10_000
    )


def trade_bar_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade with the close of its market's latest completed hourly bar and the move since.

    Every trade's own bin is a bar, so the as-of lookup is an equi-join on (market, bin) with the
    bar table extended by its previous bar.
    """
    t = clean_trades(spark, folder)
    t = t.withColumn("bin", floor_div_long("timestamp", MS_PER_HOUR))
    w = Window.partitionBy(*MARKET).orderBy("bin")
    prev = closes(t, MS_PER_HOUR).select(
        *MARKET, "bin", F.lag("bin").over(w).alias("prev_bin"), F.lag("close").over(w).alias("prev_close")
    )
    d = t.join(prev, [*MARKET, "bin"], "inner")
    return d.select(
        "seq", *MARKET, "timestamp", "price", "prev_bin", "prev_close",
        ((F.col("price") - F.col("prev_close")) / F.col("prev_close") * 10_000).alias("move_bps"),
    )


def volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traded amount per market at each price level of 100 ticks."""
    t = clean_trades(spark, folder)
    ticks = active_listing(markets(spark, folder), "tick_size")
    d = t.join(ticks, MARKET, "inner")
    p = F.col("price").cast("decimal(30,10)")
    step = (F.col("tick_size").cast("decimal(30,10)") * F.lit(100)).cast("decimal(30,10)")
    level = F.call_function("div", p - F.pmod(p, step), step).cast("bigint")
    return d.groupBy(*MARKET, utc_day("timestamp").alias("day"), level.alias("level")).agg(
        exact_sum("amount").alias("volume"), F.count(F.lit(1)).alias("trades")
    )


def _hourly_ohlc(t: DataFrame) -> DataFrame:
    o = tick_order()
    return t.groupBy(*MARKET, floor_div_long("timestamp", MS_PER_HOUR).alias("bin")).agg(
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
        exact_sum("amount").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def empty_bar_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars per market with every empty hour between the first and last bar filled from
    the previous close (volume 0, trades 0, filled true)."""
    b = _hourly_ohlc(clean_trades(spark, folder))
    span = b.groupBy(*MARKET).agg(F.min("bin").alias("_lo"), F.max("bin").alias("_hi"))
    grid = span.select(*MARKET, F.explode(F.sequence("_lo", "_hi")).alias("bin"))
    d = grid.join(b, [*MARKET, "bin"], "left")
    w = Window.partitionBy(*MARKET).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last("close", ignorenulls=True).over(w)
    filled = F.col("trades").isNull()
    return d.select(
        *MARKET, "bin",
        *[F.when(filled, carried).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        F.when(filled, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        F.when(filled, F.lit(0)).otherwise(F.col("trades")).cast("bigint").alias("trades"),
        filled.alias("filled"),
    )


def bars_from_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars per market rolled up from one-minute bars, as a bar store rolls fine bars up."""
    minute = partial_time_bars(clean_trades(spark, folder, "datetime", "cost"), 60_000, by=MARKET)
    hourly = finish(merge_partial_bars(minute, 60, by=MARKET, out_bin="hour", parts_col="minutes"))
    return hourly.select(*MARKET, "hour", "open", "high", "low", "close", "volume", "value", "minutes")


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of traded value per market (rank error at
    most 1/10,000 of the market's trades), from mergeable sketches."""
    t = clean_trades(spark, folder, "cost").where(F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], 10_000)
    agg = t.groupBy(*MARKET).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*MARKET, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct exchange order ids per exchange and day (HyperLogLog++, 1% relative
    standard error)."""
    t = trades(spark, folder).select("exchange", "timestamp", "order_id")
    t = t.where(F.col("timestamp").isNotNull() & F.col("order_id").isNotNull())
    return t.groupBy("exchange", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", 0.01).cast("bigint").alias("distinct_orders"),
    )


def arrival_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay percentiles per exchange (rank error at most 1/100,000)."""
    t = trades(spark, folder).select("seq", "exchange", "timestamp", "fetched_at")
    t = one_per_seq(t.where(F.col("timestamp").isNotNull()))
    t = t.withColumn("_delay", epoch_ms_of("fetched_at") - F.col("timestamp"))
    q = F.percentile_approx("_delay", [0.5, 0.99, 0.999], 100_000)
    agg = t.groupBy("exchange").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "exchange", "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50_ms", "p99_ms", "p999_ms"))]
    )


def middle_value(values: str) -> Column:
    """Median of a numeric array column (mean of the two middle values for an even count)."""
    arr = F.sort_array(F.col(values))
    n = F.size(arr)
    upper = F.element_at(arr, F.floor(n / 2).cast("int") + 1)
    lower = F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
    return F.when(n > 0, (lower + upper) / 2)


def price_outliers(spark: SparkSession, folder: str, chunk_rows: int = 1_000_000) -> DataFrame:
    """Trades whose price is more than 5% from the median of the market's previous 50 trades
    (trades with fewer than 10 before them are not judged)."""
    t = clean_trades(spark, folder)
    d = sliding_frame(
        t,
        50,
        {"_prior": F.collect_list("price")},
        chunk_rows=chunk_rows,
    )
    d = d.withColumn("_n", F.size("_prior")).withColumn("ref", middle_value("_prior"))
    d = d.where((F.col("_n") >= 10) & (F.abs(F.col("price") - F.col("ref")) > 0.05 * F.col("ref")))
    return d.select(
        "seq", *MARKET, "timestamp", "price", "ref",
        ((F.col("price") - F.col("ref")) / F.col("ref")).alias("deviation"),
    )


def return_correlation_matrix(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Pearson correlation of hourly log returns for every ordered pair of the ``top`` markets
    with the most trades; null with fewer than 24 common hours or a zero variance."""
    t = clean_trades(spark, folder)
    counts = t.groupBy(*MARKET).agg(F.count(F.lit(1)).alias("_rows"))
    rank = F.row_number().over(Window.orderBy(F.col("_rows").desc(), "exchange", "symbol"))
    chosen = counts.withColumn("_r", rank).where(F.col("_r") <= top).select(*MARKET)
    r = with_log_returns(closes(t.join(F.broadcast(chosen), MARKET, "left_semi"), MS_PER_HOUR))
    r = r.where(F.col("log_return").isNotNull()).select(*MARKET, "bin", "log_return")
    a = r.select(F.col("exchange").alias("exchange_a"), F.col("symbol").alias("symbol_a"), "bin", F.col("log_return").alias("ra"))
    b = r.select(F.col("exchange").alias("exchange_b"), F.col("symbol").alias("symbol_b"), "bin", F.col("log_return").alias("rb"))
    pairs = a.join(b, "bin").where(
        (F.col("exchange_a") != F.col("exchange_b")) | (F.col("symbol_a") != F.col("symbol_b"))
    )
    agg = pairs.groupBy("exchange_a", "symbol_a", "exchange_b", "symbol_b").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.corr("ra", "rb").alias("_corr"),
        F.var_samp("ra").alias("_va"),
        F.var_samp("rb").alias("_vb"),
    )
    ok = (F.col("n_hours") >= 24) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    # Pairs without a common hour have a row too; there are at most top * (top - 1) pairs.
    left = chosen.select(F.col("exchange").alias("exchange_a"), F.col("symbol").alias("symbol_a"))
    right = chosen.select(F.col("exchange").alias("exchange_b"), F.col("symbol").alias("symbol_b"))
    every = left.join(
        F.broadcast(right), (F.col("exchange_a") != F.col("exchange_b")) | (F.col("symbol_a") != F.col("symbol_b"))
    )
    agg = every.join(agg, ["exchange_a", "symbol_a", "exchange_b", "symbol_b"], "left").fillna(0, ["n_hours"])
    return agg.select(
        "exchange_a", "symbol_a", "exchange_b", "symbol_b", "n_hours", F.when(ok, F.col("_corr")).alias("corr")
    )


def largest_trades_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest trades by traded value per market and day. The rank filter lets Spark
    keep only the top rows of each group in every task before the shuffle."""
    t = clean_trades(spark, folder, "cost").where(F.col("cost").isNotNull())
    t = t.withColumn("day", utc_day("timestamp"))
    w = Window.partitionBy(*MARKET, "day").orderBy(F.col("cost").desc(), "seq")
    d = t.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 5)
    return d.select(*MARKET, "day", "rank", "seq", "timestamp", "price", "amount", "cost")


def hour_of_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Trades, value and contributing days by exchange, UTC weekday and hour."""
    t = clean_trades(spark, folder, "cost")
    per_day = t.groupBy(
        "exchange", utc_day("timestamp").alias("_day"), utc_weekday("timestamp").alias("weekday"),
        utc_hour("timestamp").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum(exact_decimal("cost", REPORT_SUM_TYPE)).alias("_v"))
    return per_day.groupBy("exchange", "weekday", "hour").agg(
        F.sum("_n").alias("trades"),
        F.sum("_v").cast("double").alias("value"),
        F.count(F.lit(1)).alias("days"),
    )


def taker_sweeps(spark: SparkSession, folder: str) -> DataFrame:
    """Fills of one aggressive order: trades of a market sharing side and millisecond."""
    t = clean_trades(spark, folder, "side", "cost").where(F.col("side").isNotNull())
    agg = t.groupBy(*MARKET, "timestamp", "side").agg(
        F.count(F.lit(1)).alias("fills"),
        exact_sum("amount").alias("amount"),
        exact_sum("cost").alias("value"),
        F.min_by("price", "seq").alias("first_price"),
        F.max_by("price", "seq").alias("last_price"),
        (F.max("price") - F.min("price")).alias("price_range"),
    )
    return agg.where(F.col("fills") >= 2)


def realized_variance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily realized variance per market: sum of squared five-minute log returns."""
    r = with_log_returns(closes(clean_trades(spark, folder), 300_000)).where(
        F.col("log_return").isNotNull()
    )
    return r.groupBy(*MARKET, utc_day(F.col("bin") * 300_000).alias("day")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum(F.col("log_return") ** 2).alias("rv")
    )


def late_bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars that change when ticks arriving after hour end plus 10 minutes are added."""
    t = trades(spark, folder).select("seq", *MARKET, "timestamp", "price", "amount", "fetched_at")
    t = one_per_seq(t.where(F.col("timestamp").isNotNull()))
    t = t.withColumn("bin", floor_div_long("timestamp", MS_PER_HOUR))
    deadline_us = ((F.col("bin") + 1) * MS_PER_HOUR + 600_000) * 1000
    t = t.withColumn("_late", F.unix_micros("fetched_at") >= deadline_us)
    o = tick_order()
    agg = t.groupBy(*MARKET, "bin").agg(
        F.count(F.when(F.col("_late"), True)).alias("late_ticks"),
        F.max_by("price", F.when(~F.col("_late"), o)).alias("ontime_close"),
        F.max_by("price", o).alias("full_close"),
        F.sum(F.when(~F.col("_late"), exact_decimal("amount", REPORT_SUM_TYPE))).cast("double").alias("ontime_volume"),
        exact_sum("amount").alias("full_volume"),
    )
    return agg.where(F.col("late_ticks") > 0)


def trade_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Silent stretches over 30 minutes between consecutive trades of a market."""
    return gaps(clean_trades(spark, folder), 1_800_000)


def market_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trade count, amount, value, VWAP and OHLC per market."""
    t = clean_trades(spark, folder, "cost")
    o = tick_order()
    agg = t.groupBy(*MARKET, utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        exact_sum("amount").alias("volume"),
        exact_sum("cost").alias("value"),
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
    )
    return agg.select(
        *MARKET, "day", "trades", "volume", "value",
        F.try_divide(F.col("value"), F.col("volume")).alias("vwap"), "open", "high", "low", "close",
    )


def quote_currency(symbol: str | Column = "symbol") -> Column:
    """Text between '/' and the next ':' (or the end) of a unified market symbol."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.when(F.instr(s, "/") > 0, F.regexp_extract(s, r"/([^:]*)", 1))


def daily_summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Traded value, trade and market counts per day by (exchange, quote), by exchange, and
    overall. Trades are first reduced to one row per market and day, so the roll-up runs over a
    table bounded by markets x days."""
    t = clean_trades(spark, folder, "cost")
    per_market = t.groupBy(utc_day("timestamp").alias("day"), *MARKET).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(exact_decimal("cost", REPORT_SUM_TYPE)).alias("_v")
    ).withColumn("quote", quote_currency())
    r = per_market.rollup("day", "exchange", "quote").agg(
        F.sum("_n").alias("trades"),
        F.sum("_v").cast("double").alias("value"),
        F.count(F.lit(1)).alias("markets"),
        F.grouping("day").alias("_gd"),
        F.grouping("exchange").alias("_ge"),
        F.grouping("quote").alias("_gq"),
    )
    r = r.where(F.col("_gd") == 0)
    level = (F.lit(2) - F.col("_ge") - F.col("_gq")).cast("int")
    return r.select("day", level.alias("level"), "exchange", "quote", "trades", "value", "markets")


def market_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per market, split by quiet spells of more than five minutes."""
    return sessions(clean_trades(spark, folder, "cost"), 300_000).select(
        *MARKET, "start_ts", "end_ts", "trades", "volume", "value"
    )


def sma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars where the 20-bar moving average of closes crosses the 50-bar one."""
    c = closes(clean_trades(spark, folder), MS_PER_HOUR)
    order = Window.partitionBy(*MARKET).orderBy("bin")

    def sma(n: int) -> Column:
        w = order.rowsBetween(-(n - 1), 0)
        return F.when(F.count("close").over(w) == n, F.avg("close").over(w))

    d = c.withColumn("sma_20", sma(20)).withColumn("sma_50", sma(50))
    d = d.withColumn("_diff", F.col("sma_20") - F.col("sma_50"))
    d = d.withColumn("_prev", F.lag("_diff").over(order))
    direction = (
        F.when((F.col("_prev") <= 0) & (F.col("_diff") > 0), F.lit("up"))
        .when((F.col("_prev") >= 0) & (F.col("_diff") < 0), F.lit("down"))
    )
    d = d.withColumn("direction", direction).where(F.col("direction").isNotNull())
    return d.select(*MARKET, "bin", "close", "sma_20", "sma_50", "direction")


def tick_rule_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Every market trade signed by the tick rule (+1 buyer-, -1 seller-initiated, 0 before the
    market's first price change)."""
    d = tick_rule_sign(clean_trades(spark, folder))
    return d.select("seq", *MARKET, "timestamp", "price", "sign")


# DuckDB statements stating what the jobs above return. ``_MARKET_TRADES_SQL`` is the shared
# input: usable trades, one per trade, symbols normalised.
_NORM_SQL = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_DAY_SQL = "(DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER))"
_MARKET_TRADES_SQL = (
    "WITH v AS (SELECT DISTINCT ON (seq) * FROM trades WHERE timestamp IS NOT NULL"
    " AND price > 0 AND NOT isnan(price) AND amount > 0 AND NOT isnan(amount)),"
    " c AS (SELECT * EXCLUDE (rn) REPLACE (" + _NORM_SQL.format(c="symbol") + " AS symbol) FROM ("
    " SELECT *, row_number() OVER (PARTITION BY CASE WHEN trade_id IS NULL THEN 's' || seq"
    " ELSE 't' || exchange || chr(1) || trade_id || chr(1) || " + _NORM_SQL.format(c="symbol")
    + " END ORDER BY seq) AS rn FROM v) WHERE rn = 1)"
)
_W = "PARTITION BY exchange, symbol"
_O = "timestamp, seq"


def _closes_sql(interval: int) -> str:
    return (
        f", b AS (SELECT exchange, symbol, floor(timestamp / {interval})::BIGINT AS bin,"
        f" last(price ORDER BY {_O}) AS close FROM c GROUP BY ALL)"
        f", r AS (SELECT *, lag(bin) OVER (w) AS prev_bin, ln(close / lag(close) OVER (w)) AS log_return"
        f" FROM b WINDOW w AS ({_W} ORDER BY bin))"
    )


BAR_LOG_RETURNS_SQL = _MARKET_TRADES_SQL + _closes_sql(3600000) + """
SELECT exchange, symbol, bin, close, prev_bin, bin - prev_bin AS gap_hours, log_return FROM r"""

ROLLING_VOLATILITY_SQL = _MARKET_TRADES_SQL + _closes_sql(3600000) + f"""
SELECT exchange, symbol, bin, log_return, (count(log_return) OVER w)::INT AS n_returns,
       CASE WHEN count(log_return) OVER w >= 24 THEN stddev_samp(log_return) OVER w END AS vol_24
FROM r WHERE log_return IS NOT NULL
WINDOW w AS ({_W} ORDER BY bin ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"""

BUY_SELL_VOLUME_BARS_SQL = _MARKET_TRADES_SQL + """
SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS bin,
       coalesce(sum(amount) FILTER (WHERE side = 'buy'), 0)::DOUBLE AS buy_volume,
       coalesce(sum(amount) FILTER (WHERE side = 'sell'), 0)::DOUBLE AS sell_volume,
       coalesce(sum(amount) FILTER (WHERE side IS NULL OR side NOT IN ('buy', 'sell')), 0)::DOUBLE AS unsided_volume,
       coalesce(sum(cost) FILTER (WHERE side = 'buy'), 0)::DOUBLE AS buy_value,
       coalesce(sum(cost) FILTER (WHERE side = 'sell'), 0)::DOUBLE AS sell_value,
       CASE WHEN coalesce(sum(amount) FILTER (WHERE side IN ('buy', 'sell')), 0) = 0 THEN NULL
            ELSE (coalesce(sum(amount) FILTER (WHERE side = 'buy'), 0) - coalesce(sum(amount) FILTER (WHERE side = 'sell'), 0))
                 / sum(amount) FILTER (WHERE side IN ('buy', 'sell')) END AS imbalance
FROM c GROUP BY ALL"""

TOP_MARKETS_BY_VALUE_SQL = _MARKET_TRADES_SQL + f"""
, d AS (SELECT {_DAY_SQL.format(ms='timestamp')} AS day, exchange, symbol, sum(cost)::DOUBLE AS value,
               count(*) AS trades FROM c GROUP BY ALL)
SELECT * FROM (SELECT day, (row_number() OVER (PARTITION BY day ORDER BY value DESC NULLS LAST,
               exchange, symbol))::INT AS rank, exchange, symbol, value, trades FROM d) WHERE rank <= 10"""

CROSS_EXCHANGE_SPREAD_SQL = _MARKET_TRADES_SQL + f"""
, l AS (SELECT exchange, symbol, floor(timestamp / 60000)::BIGINT AS minute,
               last(price ORDER BY {_O}) AS p FROM c GROUP BY ALL)
SELECT symbol, minute, count(*)::INT AS exchanges, min(p) AS min_price, max(p) AS max_price,
       (max(p) - min(p)) / min(p) * 10000 AS spread_bps
FROM l GROUP BY ALL HAVING count(*) >= 2"""

TRADE_BAR_ASOF_SQL = _MARKET_TRADES_SQL + _closes_sql(3600000) + """
, p AS (SELECT exchange, symbol, bin, prev_bin, lag(close) OVER (PARTITION BY exchange, symbol ORDER BY bin) AS prev_close FROM r)
SELECT c.seq, c.exchange, c.symbol, c.timestamp, c.price, p.prev_bin, p.prev_close,
       (c.price - p.prev_close) / p.prev_close * 10000 AS move_bps
FROM c JOIN p ON p.exchange = c.exchange AND p.symbol = c.symbol AND p.bin = floor(c.timestamp / 3600000)"""

VOLUME_PROFILE_SQL = _MARKET_TRADES_SQL + f"""
, t AS (SELECT DISTINCT ON (exchange, symbol) exchange, symbol, tick_size FROM markets
        WHERE active ORDER BY exchange, symbol, market_id)
SELECT c.exchange, c.symbol, {_DAY_SQL.format(ms='c.timestamp')} AS day,
       ((c.price::DECIMAL(30,10) * 10000000000)::HUGEINT
          // (t.tick_size::DECIMAL(30,10) * 1000000000000)::HUGEINT)::BIGINT AS level,
       sum(c.amount)::DOUBLE AS volume, count(*) AS trades
FROM c JOIN t ON t.exchange = c.exchange AND t.symbol = c.symbol GROUP BY ALL"""

EMPTY_BAR_FILL_SQL = _MARKET_TRADES_SQL + f"""
, b AS (SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS bin,
               first(price ORDER BY {_O}) AS open, max(price) AS high, min(price) AS low,
               last(price ORDER BY {_O}) AS close, sum(amount)::DOUBLE AS volume, count(*) AS trades
        FROM c GROUP BY ALL),
  g AS (SELECT exchange, symbol, unnest(range(lo, hi + 1)) AS bin
        FROM (SELECT exchange, symbol, min(bin) AS lo, max(bin) AS hi FROM b GROUP BY ALL)),
  j AS (SELECT g.exchange, g.symbol, g.bin, b.open, b.high, b.low, b.close, b.volume, b.trades,
               last_value(b.close IGNORE NULLS) OVER ({_W} ORDER BY g.bin ROWS UNBOUNDED PRECEDING) AS carried
        FROM g LEFT JOIN b USING (exchange, symbol, bin))
SELECT exchange, symbol, bin, coalesce(open, carried) AS open, coalesce(high, carried) AS high,
       coalesce(low, carried) AS low, coalesce(close, carried) AS close, coalesce(volume, 0.0) AS volume,
       coalesce(trades, 0)::BIGINT AS trades, trades IS NULL AS filled
FROM j"""

BARS_FROM_MINUTE_ROLLUP_SQL = _MARKET_TRADES_SQL + f"""
SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS hour,
       first(price ORDER BY {_O}) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY {_O}) AS close, sum(amount)::DOUBLE AS volume, sum(cost)::DOUBLE AS value,
       count(DISTINCT floor(timestamp / 60000))::INT AS minutes
FROM c GROUP BY ALL"""

PRICE_OUTLIERS_SQL = _MARKET_TRADES_SQL + f"""
, f AS (SELECT *, median(price) OVER w AS ref, count(price) OVER w AS n FROM c
        WINDOW w AS ({_W} ORDER BY {_O} ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING))
SELECT seq, exchange, symbol, timestamp, price, ref, (price - ref) / ref AS deviation
FROM f WHERE n >= 10 AND abs(price - ref) > 0.05 * ref"""

RETURN_CORRELATION_MATRIX_SQL = _MARKET_TRADES_SQL + """
, top AS (SELECT exchange, symbol FROM c GROUP BY ALL ORDER BY count(*) DESC, exchange, symbol LIMIT 20)
, b AS (SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS bin,
               last(price ORDER BY timestamp, seq) AS close FROM c SEMI JOIN top USING (exchange, symbol) GROUP BY ALL)
, r AS (SELECT * FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY exchange, symbol ORDER BY bin)) AS lr FROM b)
        WHERE lr IS NOT NULL)
SELECT x.exchange AS exchange_a, x.symbol AS symbol_a, y.exchange AS exchange_b, y.symbol AS symbol_b,
       count(b.lr) AS n_hours,
       CASE WHEN count(b.lr) >= 24 AND var_samp(a.lr) FILTER (b.lr IS NOT NULL) > 0 AND var_samp(b.lr) > 0
            THEN corr(a.lr, b.lr) END AS corr
FROM top x JOIN top y ON x.exchange <> y.exchange OR x.symbol <> y.symbol
LEFT JOIN r a ON a.exchange = x.exchange AND a.symbol = x.symbol
LEFT JOIN r b ON b.exchange = y.exchange AND b.symbol = y.symbol AND b.bin = a.bin
GROUP BY ALL"""

LARGEST_TRADES_DAILY_SQL = _MARKET_TRADES_SQL + f"""
SELECT * FROM (SELECT exchange, symbol, {_DAY_SQL.format(ms='timestamp')} AS day,
       (row_number() OVER (PARTITION BY exchange, symbol, {_DAY_SQL.format(ms='timestamp')}
                            ORDER BY cost DESC, seq))::INT AS rank,
       seq, timestamp, price, amount, cost FROM c WHERE cost IS NOT NULL) WHERE rank <= 5"""

HOUR_OF_DAY_ACTIVITY_SQL = _MARKET_TRADES_SQL + f"""
SELECT exchange, isodow({_DAY_SQL.format(ms='timestamp')})::INT AS weekday,
       (floor(timestamp / 3600000) % 24)::INT AS hour, count(*) AS trades, sum(cost)::DOUBLE AS value,
       count(DISTINCT {_DAY_SQL.format(ms='timestamp')}) AS days
FROM c GROUP BY ALL"""

TAKER_SWEEPS_SQL = _MARKET_TRADES_SQL + """
SELECT exchange, symbol, timestamp, side, count(*) AS fills, sum(amount)::DOUBLE AS amount,
       sum(cost)::DOUBLE AS value, arg_min(price, seq) AS first_price, arg_max(price, seq) AS last_price,
       max(price) - min(price) AS price_range
FROM c WHERE side IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

REALIZED_VARIANCE_DAILY_SQL = _MARKET_TRADES_SQL + _closes_sql(300000) + f"""
SELECT exchange, symbol, {_DAY_SQL.format(ms='bin * 300000')} AS day, count(*) AS returns,
       sum(log_return * log_return) AS rv
FROM r WHERE log_return IS NOT NULL GROUP BY ALL"""

LATE_BAR_REVISIONS_SQL = f"""
WITH t AS (SELECT *, floor(timestamp / 3600000)::BIGINT AS bin FROM (SELECT DISTINCT ON (seq) * FROM trades
           WHERE timestamp IS NOT NULL)),
     l AS (SELECT *, epoch_us(fetched_at) >= ((bin + 1) * 3600000 + 600000) * 1000 AS late FROM t)
SELECT exchange, symbol, bin, count(*) FILTER (WHERE late) AS late_ticks,
       last(price ORDER BY {_O}) FILTER (WHERE NOT late) AS ontime_close,
       last(price ORDER BY {_O}) AS full_close,
       (sum(amount) FILTER (WHERE NOT late))::DOUBLE AS ontime_volume, sum(amount)::DOUBLE AS full_volume
FROM l GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0"""

TRADE_GAP_REPORT_SQL = _MARKET_TRADES_SQL + f"""
, d AS (SELECT DISTINCT exchange, symbol, timestamp FROM c),
  g AS (SELECT *, lag(timestamp) OVER ({_W} ORDER BY timestamp) AS gap_start FROM d)
SELECT exchange, symbol, gap_start, timestamp AS gap_end, timestamp - gap_start AS gap_ms
FROM g WHERE timestamp - gap_start > 1800000"""

MARKET_DAILY_SUMMARY_SQL = _MARKET_TRADES_SQL + f"""
SELECT exchange, symbol, {_DAY_SQL.format(ms='timestamp')} AS day, count(*) AS trades,
       sum(amount)::DOUBLE AS volume, sum(cost)::DOUBLE AS value, sum(cost) / sum(amount) AS vwap,
       first(price ORDER BY {_O}) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY {_O}) AS close
FROM c GROUP BY ALL"""

DAILY_SUMMARY_ROLLUP_SQL = _MARKET_TRADES_SQL + f"""
, q AS (SELECT *, {_DAY_SQL.format(ms='timestamp')} AS day,
               CASE WHEN strpos(symbol, '/') > 0 THEN regexp_extract(symbol, '/([^:]*)', 1) END AS quote FROM c)
SELECT day, (2 - grouping(exchange) - grouping(quote))::INT AS level, exchange, quote,
       count(*) AS trades, sum(cost)::DOUBLE AS value, count(DISTINCT (exchange, symbol)) AS markets
FROM q GROUP BY GROUPING SETS ((day, exchange, quote), (day, exchange), (day))"""

MARKET_ACTIVITY_SESSIONS_SQL = _MARKET_TRADES_SQL + f"""
, s AS (SELECT *, CASE WHEN lag(timestamp) OVER (w) IS NULL OR timestamp - lag(timestamp) OVER (w) > 300000
                       THEN 1 ELSE 0 END AS start FROM c WINDOW w AS ({_W} ORDER BY {_O})),
  n AS (SELECT *, sum(start) OVER ({_W} ORDER BY {_O} ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT exchange, symbol, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS trades,
       sum(amount)::DOUBLE AS volume, sum(cost)::DOUBLE AS value
FROM n GROUP BY exchange, symbol, sid"""

SMA_CROSSOVERS_SQL = _MARKET_TRADES_SQL + _closes_sql(3600000) + f"""
, m AS (SELECT exchange, symbol, bin, close,
               CASE WHEN count(close) OVER (w ROWS 19 PRECEDING) = 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS sma_20,
               CASE WHEN count(close) OVER (w ROWS 49 PRECEDING) = 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50
        FROM b WINDOW w AS ({_W} ORDER BY bin)),
  d AS (SELECT *, sma_20 - sma_50 AS diff, lag(sma_20 - sma_50) OVER ({_W} ORDER BY bin) AS prev FROM m)
SELECT exchange, symbol, bin, close, sma_20, sma_50,
       CASE WHEN prev <= 0 AND diff > 0 THEN 'up' ELSE 'down' END AS direction
FROM d WHERE (prev <= 0 AND diff > 0) OR (prev >= 0 AND diff < 0)"""

TICK_RULE_SIGNS_SQL = _MARKET_TRADES_SQL + f"""
, d AS (SELECT *, sign(price - lag(price) OVER ({_W} ORDER BY {_O})) AS mv FROM c)
SELECT seq, exchange, symbol, timestamp, price,
       coalesce(last_value(CASE WHEN mv <> 0 THEN mv END IGNORE NULLS)
                OVER ({_W} ORDER BY {_O} ROWS UNBOUNDED PRECEDING), 0)::INT AS sign
FROM d"""
