"""Trading research on hourly candles: chart indicators, exits by barriers, walk-forward tests, forecasts and an index.

Windows by market run over hourly candles, whose number the time span bounds. Single trades are only looked at
where a candle can't answer: the first trade that leaves a price range is searched by hour, then by minute, then by trade.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ohlcforge.functions.columns import MS_PER_HOUR, MS_PER_MINUTE, REPORT_SUM_TYPE, exact_decimal, floor_div_long, tick_order
from ohlcforge.operators import kernels
from ohlcforge.plans.analytics import _MARKET_TRADES_SQL, clean_trades, closes, with_log_returns
from ohlcforge.sources.tables import markets

MARKET = ["exchange", "symbol"]


def _by_market() -> WindowSpec:
    return Window.partitionBy(*MARKET).orderBy("bin")


def _first_hour(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 24


# ------------------------------------------------------------------ chart indicators


def add_chart_indicators(bars: DataFrame) -> DataFrame:
    """Bollinger bands (20 closes, 2 deviations), RSI and ATR (14 bars, Wilder's smoothing) and MACD (12, 26, 9) of
    each market's ``bars`` (high, low, close by ``bin``). A measure is null until it has enough bars."""
    last = _by_market().rowsBetween(-19, 0)
    full = F.count("*").over(last) == 20
    width = 2 * F.stddev_pop("close").over(last)
    d = bars.select(*MARKET, "bin", "high", "low", "close", F.when(full, F.avg("close").over(last)).alias("bb_mid"), width.alias("width"))
    d = d.withColumn("bb_upper", F.col("bb_mid") + F.col("width")).withColumn("bb_lower", F.col("bb_mid") - F.col("width"))
    smooth, columns = kernels.smoothed_indicators, [*MARKET, "bin", "close", "bb_mid", "bb_upper", "bb_lower"]

    def per_market(pdf):
        return smooth(pdf).drop(columns=["high", "low"])

    schema = "exchange string, symbol string, bin bigint, close double, bb_mid double, bb_upper double, bb_lower double, "
    schema += "rsi double, atr double, macd double, macd_signal double"
    return d.select(*columns, "high", "low").groupBy(*MARKET).applyInPandas(per_market, schema)


def chart_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The usual chart indicators on every market's hourly candles."""
    t = clean_trades(spark, folder)
    bars = t.groupBy(*MARKET, floor_div_long("timestamp", MS_PER_HOUR).alias("bin")).agg(
        F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", tick_order()).alias("close")
    )
    return add_chart_indicators(bars)


# ------------------------------------------------------------------ exits by barriers


def find_exits(trades: DataFrame, end: date, history: int = 24, limit: int = 24, deviations: float = 2.0) -> DataFrame:
    """For a purchase at each hourly close, the first trade in the next ``limit`` hours that reaches a profit target
    or a stop loss, else the last trade in them.

    Both barriers are ``deviations`` standard deviations of the last ``history`` hourly log returns away. Closes with
    fewer returns, without movement, or whose time isn't over by ``end`` are no entries. Candles tell the hour and then
    the minute of an exit, so that an entry meets the trades of one minute only.
    """
    minute = floor_div_long("timestamp", MS_PER_MINUTE)
    minutes = trades.groupBy(*MARKET, minute.alias("minute")).agg(
        F.max("price").alias("high"), F.min("price").alias("low"), F.max(F.struct("timestamp", "seq", "price")).alias("last")
    )
    hours = minutes.groupBy(*MARKET, floor_div_long("minute", 60).alias("bin")).agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last")
    )
    hours = with_log_returns(hours.withColumn("close", F.col("last.price")))
    past, ahead = _by_market().rowsBetween(1 - history, 0), _by_market().rangeBetween(1, limit)
    d = hours.select(
        *MARKET,
        "bin",
        F.col("close").alias("entry_price"),
        (deviations * F.stddev_samp("log_return").over(past)).alias("width"),
        F.count("log_return").over(past).alias("returns"),
        F.collect_list(F.struct("bin", "high", "low", "last")).over(ahead).alias("ahead"),
    )
    d = d.where((F.col("returns") == history) & (F.col("width") > deviations * 1e-9) & (F.col("bin") + limit < _first_hour(end)))
    d = d.withColumn("target", F.col("entry_price") * (1 + F.col("width")))
    d = d.withColumn("stop", F.col("entry_price") * (1 - F.col("width")))

    def left(high: Column, low: Column) -> Column:
        return (high >= F.col("target")) | (low <= F.col("stop"))

    d = d.withColumn("hour", F.get(F.filter("ahead", lambda h: left(h.high, h.low)), F.lit(0)).bin)
    d = d.withColumn("last", F.try_element_at("ahead", F.lit(-1)).last).drop("ahead", "returns")
    entry = [*MARKET, "bin"]
    spans = d.where("hour is not null").select(*entry, "hour", "target", "stop")
    spans = spans.join(minutes.withColumn("hour", floor_div_long("minute", 60)), [*MARKET, "hour"])
    spans = spans.where(left(F.col("high"), F.col("low"))).groupBy(*entry, "target", "stop").agg(F.min("minute").alias("minute"))
    exits = spans.join(trades.select(*MARKET, "timestamp", "seq", "price", minute.alias("minute")), [*MARKET, "minute"])
    exits = exits.where(left(F.col("price"), F.col("price")))
    exits = exits.groupBy(*entry).agg(F.min(F.struct("timestamp", "seq", "price")).alias("exit"))
    d = d.join(exits, entry, "left")
    outcome = F.when(F.col("exit").isNull(), "time").when(F.col("exit.price") >= F.col("target"), "target").otherwise("stop")
    exit_ = F.coalesce("exit", "last")
    return d.select(
        *entry, "entry_price", "width", outcome.alias("outcome"), exit_.timestamp.alias("exit_ts"), exit_.price.alias("exit_price")
    )


def barrier_exits(spark: SparkSession, folder: str, end: date = date(2026, 3, 29)) -> DataFrame:
    """Profit target, stop loss or time limit: which exit comes first after a purchase at every hourly close."""
    return find_exits(clean_trades(spark, folder), end)


# ------------------------------------------------------------------ walk-forward test of moving averages

FAST, SLOW, SWITCH_COST = (5, 10, 20), (40, 80), 0.001


def walk_forward(bars: DataFrame, first_day: date, trained_days: int = 7) -> DataFrame:
    """Per market and day, the moving-average lengths that earned most over the ``trained_days`` before, what they earned
    then, what they earn on the day, and what holding earns.

    The market is held after closes at which the fast average is above the slow one; each change costs ``SWITCH_COST``.
    Of pairs that earned the same, the shortest lengths count."""
    mean = {n: F.avg("close").over(_by_market().rowsBetween(1 - n, 0)) for n in (*FAST, *SLOW)}
    n_closes = F.row_number().over(_by_market())
    signals = [
        F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            ((n_closes >= slow) & (mean[fast] - mean[slow] > 1e-9 * mean[slow])).cast("int").alias("signal"),
        )
        for fast in FAST
        for slow in SLOW
    ]
    d = with_log_returns(bars).withColumn("held", F.coalesce("log_return", F.lit(0.0)))
    d = d.select(*MARKET, "bin", "held", F.array(*signals).alias("signals")).select(*MARKET, "bin", "held", F.inline("signals"))
    pair = Window.partitionBy(*MARKET, "fast", "slow")
    before, earlier = (F.lag("signal", n, 0).over(pair.orderBy("bin")) for n in (1, 2))
    d = d.withColumn("earned", F.col("held") * before - SWITCH_COST * (before != earlier).cast("int"))
    days = d.groupBy(*MARKET, "fast", "slow", floor_div_long("bin", 24).alias("day")).agg(
        F.sum("earned").alias("earned"), F.sum("held").alias("held")
    )
    trained = F.sum("earned").over(pair.orderBy("day").rangeBetween(-trained_days, -1))
    days = days.withColumn("trained", F.coalesce(trained, F.lit(0.0))).where(F.col("day") * 24 >= _first_hour(first_day))
    most = F.max("trained").over(Window.partitionBy(*MARKET, "day"))
    best = days.withColumn("most", most).where(F.col("trained") >= F.col("most") - 1e-9)
    best = best.groupBy(*MARKET, "day").agg(F.min(F.struct("fast", "slow", "trained", "earned", "held")).alias("b"))
    return best.select(*MARKET, F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "b.*")


def walk_forward_backtest(spark: SparkSession, folder: str, first_day: date = date(2026, 3, 8)) -> DataFrame:
    """Moving-average lengths chosen on each market's past week and traded on the next day."""
    return walk_forward(closes(clean_trades(spark, folder), MS_PER_HOUR), first_day)


# ------------------------------------------------------------------ forecast of price moves


def forecast_moves(bars: DataFrame, first_day: date, history: int = 24, groups: int = 20) -> DataFrame:
    """(exchange, symbol, bin, forecast, actual) for hourly closes from ``first_day`` on: the size of the log return
    since the previous close, and what was expected of it before the hour began.

    What is known by then is how far the price moved in the last ``history`` bars and how long ago the last close is. A
    move over n hours is taken to be the square root of n times as large as one over a single hour. Earlier bars are
    divided into ``groups`` by this expectation; a forecast is the median of what followed in its group, which has the
    least absolute error. Without earlier bars, 0 is forecast."""
    first = _first_hour(first_day)
    d = with_log_returns(bars).where("log_return is not null").withColumn("actual", F.abs("log_return"))
    hours = F.sqrt(F.col("bin") - F.col("prev_bin"))
    d = d.withColumn("pace", F.avg(F.col("actual") / hours).over(_by_market().rowsBetween(-history, -1)) * hours)
    earlier = d.where(F.col("bin") < first)
    edges, overall = earlier.agg(
        F.percentile_approx("pace", [i / groups for i in range(1, groups)], 10_000), F.percentile_approx("actual", 0.5, 10_000)
    ).first()
    # Markets without a past form a group of their own, before the first.
    group = F.when(F.col("pace").isNull(), -1).otherwise(sum((F.col("pace") > e).cast("int") for e in edges or [0.0]))
    known = earlier.groupBy(group.alias("group")).agg(F.percentile_approx("actual", 0.5, 10_000).alias("median"))
    d = d.where(F.col("bin") >= first).withColumn("group", group).join(known, "group", "left")
    return d.select(*MARKET, "bin", F.coalesce("median", F.lit(overall or 0.0)).alias("forecast"), "actual")


def volatility_forecast(spark: SparkSession, folder: str, first_day: date = date(2026, 3, 22)) -> DataFrame:
    """The size of each market's next hourly price move, forecast from trades before ``first_day`` and the bars so far."""
    return forecast_moves(closes(clean_trades(spark, folder), MS_PER_HOUR), first_day)


# ------------------------------------------------------------------ index of the most traded markets


def market_index(trades: DataFrame, first_day: date, end_day: date, members: int = 10, level: float = 1000.0) -> DataFrame:
    """(bin, level, members) for every hour from ``first_day`` to ``end_day``: an index of the markets with the greatest
    traded value of the day before, weighted by it. A market's price is that of its latest trade; on days without
    members the level stays."""
    hours = trades.groupBy(*MARKET, floor_div_long("timestamp", MS_PER_HOUR).alias("bin")).agg(
        F.max_by("price", tick_order()).alias("close"), F.sum(exact_decimal("cost", REPORT_SUM_TYPE)).alias("value")
    )
    # Traded on one day, a member on the next.
    chosen = hours.groupBy(*MARKET, (floor_div_long("bin", 24) + 1).alias("day")).agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("value"), *MARKET))
    chosen = chosen.where("value > 0").withColumn("rank", rank).where(F.col("rank") <= members)
    share = F.col("value").cast("double")
    chosen = chosen.withColumn("weight", share / F.sum(share).over(Window.partitionBy("day")))

    # Prices at the day's start and at the end of each of its hours, which is when the hour before it ends.
    at = F.explode(F.sequence(F.col("day") * 24 - 1, F.col("day") * 24 + 23))
    asked = chosen.select(*MARKET, at.alias("bin"), "day", "weight")
    quotes = hours.select(*MARKET, "bin", "close").unionByName(asked, allowMissingColumns=True)
    latest = Window.partitionBy(*MARKET).orderBy("bin", F.col("day").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    quotes = quotes.withColumn("price", F.last("close", ignorenulls=True).over(latest)).where("day is not null")
    start = F.first("price").over(Window.partitionBy(*MARKET, "day").orderBy("bin"))
    moves = quotes.withColumn("move", F.col("weight") * F.col("price") / start).where(F.col("bin") >= F.col("day") * 24)
    moves = moves.groupBy("bin").agg(F.sum("move").alias("move"), F.count("*").alias("members"))

    d = trades.sparkSession.range(_first_hour(first_day), _first_hour(end_day)).withColumnRenamed("id", "bin")
    d = d.join(moves, "bin", "left").withColumn("move", F.coalesce("move", F.lit(1.0)))
    # One row per hour, so a single ordering of them is small at any number of trades.
    earlier = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    days = F.coalesce(F.product(F.when(F.col("bin") % 24 == 23, F.col("move"))).over(earlier), F.lit(1.0))
    return d.select("bin", (level * days * F.col("move")).alias("level"), F.coalesce("members", F.lit(0)).cast("long").alias("members"))


def top_market_index(
    spark: SparkSession, folder: str, first_day: date = date(2026, 3, 2), end_day: date = date(2026, 3, 29)
) -> DataFrame:
    """An hourly index of the ten most traded spot markets in USDQ, rebalanced every day."""
    listed = markets(spark, folder).where("market_type = 'spot' AND quote = 'USDQ'").select(*MARKET)
    return market_index(clean_trades(spark, folder, "cost").join(listed, MARKET, "left_semi"), first_day, end_day)


# DuckDB statements stating what the jobs above return.
_HOURS_SQL = _MARKET_TRADES_SQL + """,
  h AS (SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS bin, last(price ORDER BY timestamp, seq) AS close,
               sum(cost) AS value FROM c GROUP BY ALL)"""

BARRIER_EXITS_SQL = _HOURS_SQL + """,
  r AS (SELECT *, ln(close / lag(close) OVER w) AS r, row_number() OVER w AS n FROM h
        WINDOW w AS (PARTITION BY exchange, symbol ORDER BY bin)),
  e AS (SELECT exchange, symbol, bin, close AS entry_price, n, 2 * stddev_samp(r) OVER w AS width FROM r
        WINDOW w AS (PARTITION BY exchange, symbol ORDER BY bin ROWS 23 PRECEDING)),
  x AS (SELECT e.exchange, e.symbol, e.bin, entry_price, width, c.timestamp, c.seq, c.price,
               CASE WHEN price >= entry_price * (1 + width) THEN 'target' WHEN price <= entry_price * (1 - width) THEN 'stop' END AS hit
        FROM e LEFT JOIN c ON c.exchange = e.exchange AND c.symbol = e.symbol
         AND c.timestamp >= (e.bin + 1) * 3600000 AND c.timestamp < (e.bin + 25) * 3600000
        WHERE n > 24 AND width > 2e-9 AND (e.bin + 25) * 3600000 <= epoch_ms(TIMESTAMP '2026-03-29'))
SELECT exchange, symbol, bin, entry_price, width, coalesce(first(hit ORDER BY timestamp, seq) FILTER (hit IS NOT NULL), 'time') AS outcome,
       coalesce(first(timestamp ORDER BY timestamp, seq) FILTER (hit IS NOT NULL), last(timestamp ORDER BY timestamp, seq)) AS exit_ts,
       coalesce(first(price ORDER BY timestamp, seq) FILTER (hit IS NOT NULL), last(price ORDER BY timestamp, seq)) AS exit_price
FROM x GROUP BY ALL"""

WALK_FORWARD_BACKTEST_SQL = _HOURS_SQL + """,
  p AS (SELECT * FROM (VALUES (5), (10), (20)) f(fast), (VALUES (40), (80)) s(slow)),
  n AS (SELECT *, row_number() OVER w AS n, coalesce(ln(close / lag(close) OVER w), 0) AS r FROM h
        WINDOW w AS (PARTITION BY exchange, symbol ORDER BY bin)),
  a AS (SELECT a.exchange, a.symbol, a.n, k, avg(b.close) AS mean FROM n a, (VALUES (5), (10), (20), (40), (80)) l(k), n b
        WHERE a.exchange = b.exchange AND a.symbol = b.symbol AND b.n > a.n - k AND b.n <= a.n AND a.n >= k GROUP BY ALL),
  s AS (SELECT n.*, fast, slow, CASE WHEN f.mean - s.mean > 1e-9 * s.mean THEN 1 ELSE 0 END AS signal FROM n CROSS JOIN p
        LEFT JOIN a f ON f.exchange = n.exchange AND f.symbol = n.symbol AND f.n = n.n AND f.k = fast
        LEFT JOIN a s ON s.exchange = n.exchange AND s.symbol = n.symbol AND s.n = n.n AND s.k = slow),
  g AS (SELECT *, r * lag(signal, 1, 0) OVER w - CASE WHEN lag(signal, 1, 0) OVER w <> lag(signal, 2, 0) OVER w THEN 0.001 ELSE 0 END AS e
        FROM s WINDOW w AS (PARTITION BY exchange, symbol, fast, slow ORDER BY bin)),
  d AS (SELECT exchange, symbol, fast, slow, DATE '1970-01-01' + floor(bin / 24)::INT AS day, sum(e) AS earned, sum(r) AS held
        FROM g GROUP BY ALL),
  t AS (SELECT d.*, coalesce((SELECT sum(b.earned) FROM d b WHERE b.exchange = d.exchange AND b.symbol = d.symbol AND b.fast = d.fast
               AND b.slow = d.slow AND b.day < d.day AND b.day >= d.day - 7), 0) AS trained FROM d),
  m AS (SELECT *, max(trained) OVER (PARTITION BY exchange, symbol, day) AS most FROM t WHERE day >= DATE '2026-03-08')
SELECT DISTINCT ON (exchange, symbol, day) exchange, symbol, day, fast, slow, trained, earned, held
FROM m WHERE trained >= most - 1e-9 ORDER BY exchange, symbol, day, fast, slow"""
