"""Strategy jobs against DuckDB statements, and indicators and the index against plain walks through the candles."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import pytest

from ohlcforge.plans import strategies
from tests.compare import assert_same_rows, duck

CASES = [
    (strategies.barrier_exits, strategies.BARRIER_EXITS_SQL),
    (strategies.walk_forward_backtest, strategies.WALK_FORWARD_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    expected = duck(folder, sql)
    assert expected.size
    assert_same_rows(job(spark, folder), expected, rel=1e-6)


def test_exit_is_the_first_trade_outside_the_barriers(spark):
    hour = 3_600_000
    closes = [100 + (i % 2) for i in range(25)]
    rows = [("x", "A", i * hour, i, float(p)) for i, p in enumerate(closes)]
    # Within one minute the price passes the target, then the stop; an equal time is settled by seq.
    rows += [("x", "A", 26 * hour + 5, 31, 50.0), ("x", "A", 26 * hour + 5, 30, 150.0), ("x", "A", 26 * hour + 4, 32, 100.0)]
    t = spark.createDataFrame(rows, "exchange string, symbol string, timestamp long, seq long, price double")
    found = {r.bin: (r.outcome, r.exit_ts, r.exit_price) for r in strategies.find_exits(t, date(1970, 1, 5)).collect()}
    assert found == {24: ("target", 26 * hour + 5, 150.0), 26: ("time", None, None)}


def _smoothed(values, n=14):
    out, last = [], None
    for i in range(len(values)):
        if i == n - 1:
            last = sum(values[:n]) / n
        elif i >= n:
            last = ((n - 1) * last + values[i]) / n
        out.append(last)
    return [None, *out]


def _moving(values, n):
    out = []
    for x in values:
        out.append(x if not out else out[-1] + 2 / (n + 1) * (x - out[-1]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indicators_equal_a_walk_through_the_candles(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    bars = duck(folder, strategies._MARKET_TRADES_SQL + """
        SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS bin, max(price) AS high, min(price) AS low,
               last(price ORDER BY timestamp, seq) AS close FROM c GROUP BY ALL ORDER BY ALL""")
    got = {(r.exchange, r.symbol, r.bin): tuple(r)[3:] for r in strategies.chart_indicators(spark, folder).collect()}
    assert len(got) == len(bars)
    for key, d in bars.groupby(["exchange", "symbol"]):
        c, steps = d["close"].tolist(), range(1, len(d))
        high, low = d["high"].tolist(), d["low"].tolist()
        up, down = (_smoothed([max(0.0, sign * (c[i] - c[i - 1])) for i in steps]) for sign in (1, -1))
        spread = _smoothed([max(high[i], c[i - 1]) - min(low[i], c[i - 1]) for i in steps])
        macd = [a - b for a, b in zip(_moving(c, 12), _moving(c, 26))]
        signal = _moving(macd, 9)
        for i, bin_ in enumerate(d["bin"]):
            mid = dev = None
            if i >= 19:
                last = c[i - 19 : i + 1]
                mid = sum(last) / 20
                dev = math.sqrt(sum((x - mid) ** 2 for x in last) / 20)
            rsi = None if up[i] is None or up[i] + down[i] == 0 else 100 * up[i] / (up[i] + down[i])
            bands = (mid, mid + 2 * dev, mid - 2 * dev) if mid is not None else (None, None, None)
            expected = (c[i], *bands, rsi, spread[i], macd[i], signal[i])
            found = got[(*key, bin_)]
            assert [x is None for x in found] == [x is None for x in expected]
            assert [x for x in found if x is not None] == pytest.approx([x for x in expected if x is not None], rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_equals_a_walk_through_the_days(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    trades = duck(folder, strategies._MARKET_TRADES_SQL + """
        SELECT exchange, symbol, timestamp, price, cost FROM c SEMI JOIN (
          FROM markets WHERE market_type = 'spot' AND quote = 'USDQ') m USING (exchange, symbol) ORDER BY timestamp, seq""")
    values, prices, hour = defaultdict(lambda: defaultdict(float)), defaultdict(dict), 3_600_000
    for r in trades.itertuples():
        market = (r.exchange, r.symbol)
        values[r.timestamp // (24 * hour)][market] += 0.0 if math.isnan(r.cost) else r.cost
        prices[market][r.timestamp // hour] = r.price

    def price(market, end):
        """The last price before hour ``end`` starts."""
        return prices[market][max(h for h in prices[market] if h < end)]

    first = (date(2026, 3, 2) - date(1970, 1, 1)).days
    level, expected = 1000.0, {}
    for day in range(first, first + 27):
        members = sorted((-v, m) for m, v in values[day - 1].items() if v > 0)[:10]
        total, start = sum(v for v, _ in members), level
        for h in range(day * 24, day * 24 + 24):
            if members:
                level = start * sum(v / total * price(m, h + 1) / price(m, day * 24) for v, m in members)
            expected[h] = (pytest.approx(level, rel=1e-9), len(members))
    got = {r.bin: (r.level, r.members) for r in strategies.top_market_index(spark, folder).collect()}
    assert got == expected
    assert max(n for _, n in got.values()) > 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_median_and_see_no_later_bars(spark, data_root, scale):
    folder, first = f"{data_root}/{scale}", strategies._first_hour(date(2026, 3, 22))
    bars = strategies.closes(strategies.clean_trades(spark, folder), strategies.MS_PER_HOUR).persist()
    found = strategies.forecast_moves(bars, date(2026, 3, 22)).toPandas()
    moves = strategies.with_log_returns(bars).where("log_return is not null").toPandas()
    assert len(found) == (moves["bin"] >= first).sum() > 1000
    usual = moves[moves["bin"] < first]["log_return"].abs().median()
    assert (found["forecast"] - found["actual"]).abs().mean() < 0.98 * (usual - found["actual"]).abs().mean()
    # Closes from some hour on are made up; forecasts up to that hour stay.
    changed = bars.withColumn("close", strategies.F.expr(f"if(bin >= {first + 50}, close * (1 + bin % 7), close)"))
    again = strategies.forecast_moves(changed, date(2026, 3, 22)).toPandas()
    key = ["exchange", "symbol", "bin"]
    both = found.merge(again, on=key)
    both = both[both["bin"] <= first + 50]
    assert len(both) and (both["forecast_x"] == both["forecast_y"]).all()


def test_forecast_without_a_past(spark):
    bars = spark.createDataFrame([("x", "A", 10**6, 1.0), ("x", "A", 10**6 + 1, 2.0)], "exchange string, symbol string, bin long, close double")
    assert [r.forecast for r in strategies.forecast_moves(bars, date(2026, 3, 22)).collect()] == [0.0]
