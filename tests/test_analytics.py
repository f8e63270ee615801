"""Market analytics against DuckDB statements, plus checks for the approximate and recursive jobs."""

import math

import pytest

from ohlcforge.plans import analytics as an
from tests.compare import assert_same_rows, duck

CASES = [
    (an.bar_log_returns, an.BAR_LOG_RETURNS_SQL),
    (an.rolling_volatility, an.ROLLING_VOLATILITY_SQL),
    (an.buy_sell_volume_bars, an.BUY_SELL_VOLUME_BARS_SQL),
    (an.top_markets_by_value, an.TOP_MARKETS_BY_VALUE_SQL),
    (an.cross_exchange_spread, an.CROSS_EXCHANGE_SPREAD_SQL),
    (an.trade_bar_asof, an.TRADE_BAR_ASOF_SQL),
    (an.volume_profile, an.VOLUME_PROFILE_SQL),
    (an.empty_bar_fill, an.EMPTY_BAR_FILL_SQL),
    (an.bars_from_minute_rollup, an.BARS_FROM_MINUTE_ROLLUP_SQL),
    (an.price_outliers, an.PRICE_OUTLIERS_SQL),
    (an.return_correlation_matrix, an.RETURN_CORRELATION_MATRIX_SQL),
    (an.largest_trades_daily, an.LARGEST_TRADES_DAILY_SQL),
    (an.hour_of_day_activity, an.HOUR_OF_DAY_ACTIVITY_SQL),
    (an.taker_sweeps, an.TAKER_SWEEPS_SQL),
    (an.realized_variance_daily, an.REALIZED_VARIANCE_DAILY_SQL),
    (an.late_bar_revisions, an.LATE_BAR_REVISIONS_SQL),
    (an.trade_gap_report, an.TRADE_GAP_REPORT_SQL),
    (an.market_daily_summary, an.MARKET_DAILY_SUMMARY_SQL),
    (an.daily_summary_rollup, an.DAILY_SUMMARY_ROLLUP_SQL),
    (an.market_activity_sessions, an.MARKET_ACTIVITY_SESSIONS_SQL),
    (an.sma_crossovers, an.SMA_CROSSOVERS_SQL),
    (an.tick_rule_signs, an.TICK_RULE_SIGNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder, sql), rel=1e-7)


def test_price_outliers_small_chunks_match(spark, sf001):
    # Chunks of 60 positions force many halos; the result must not change.
    assert_same_rows(an.price_outliers(spark, sf001, chunk_rows=60), duck(sf001, an.PRICE_OUTLIERS_SQL))


def test_ewma_matches_recursion(spark, sf001):
    returns = duck(sf001, an.BAR_LOG_RETURNS_SQL)
    returns = returns[returns.log_return.notna()].sort_values(["exchange", "symbol", "bin"])
    expected = {}
    for (ex, sym), g in returns.groupby(["exchange", "symbol"]):
        v = None
        for b, r in zip(g.bin, g.log_return):
            v = r * r if v is None else 0.94 * v + 0.06 * r * r
            expected[(ex, sym, int(b))] = math.sqrt(v)
    got = an.ewma_volatility(spark, sf001).collect()
    assert len(got) == len(expected)
    for row in got:
        assert math.isclose(row.ewma_vol, expected[(row.exchange, row.symbol, row.bin)], rel_tol=1e-9)


def _bracket_ok(values, returned, f, tol):
    n = len(values)
    le = sum(v <= returned for v in values) / n
    lt = sum(v < returned for v in values) / n
    return returned in values and lt - tol <= f <= le + tol


def test_trade_size_quantiles_within_rank_error(spark, sf001):
    clean = duck(sf001, an._MARKET_TRADES_SQL + " SELECT exchange, symbol, cost FROM c WHERE cost IS NOT NULL")
    groups = {k: list(g.cost) for k, g in clean.groupby(["exchange", "symbol"])}
    for row in an.approx_trade_size_quantiles(spark, sf001).collect():
        values = groups[(row.exchange, row.symbol)]
        assert row.n == len(values)
        for f, q in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _bracket_ok(values, q, f, 0.01)


def test_arrival_latency_quantiles_within_rank_error(spark, sf001):
    d = duck(sf001, "SELECT DISTINCT ON (seq) exchange, (epoch_us(fetched_at) // 1000) - timestamp AS d "
                    "FROM trades WHERE timestamp IS NOT NULL")
    groups = {k: list(g.d) for k, g in d.groupby("exchange")}
    for row in an.arrival_latency_quantiles(spark, sf001).collect():
        values = groups[row.exchange]
        assert row.n == len(values)
        for f, q in ((0.5, row.p50_ms), (0.99, row.p99_ms), (0.999, row.p999_ms)):
            assert _bracket_ok(values, q, f, 0.001)


def test_distinct_orders_within_five_percent(spark, sf001):
    exact = duck(sf001, "SELECT exchange, (DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER)) AS day, "
                        "count(*) AS rows, count(DISTINCT order_id) AS n FROM trades "
                        "WHERE timestamp IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL")
    want = {(r.exchange, r.day.date()): (r.rows, r.n) for r in exact.itertuples()}
    got = an.approx_distinct_orders(spark, sf001).collect()
    assert len(got) == len(want)
    for row in got:
        rows, n = want[(row.exchange, row.day)]
        assert row.rows == rows
        assert abs(row.distinct_orders - n) <= 0.05 * n
