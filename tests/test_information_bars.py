"""Imbalance and runs bars against a plain sequential re-computation, and calibrated dollar bars
against DuckDB."""

import math

import numpy as np
import pytest

from ohlcforge.operators import kernels
from ohlcforge.plans import analytics as an
from ohlcforge.plans import information_bars as ib
from tests.compare import assert_same_rows, duck


def test_imbalance_kernel_small_cases():
    assert list(kernels.imbalance_bar_numbers(np.array([]), 2)) == []
    assert list(kernels.imbalance_bar_numbers(np.array([1.0]), 2)) == [0]
    # Totals 1, 2 (close), then -1, -2 (close), then 0 and 1 (open bar).
    signed = np.array([1, 1, -1, -1, 0, 1], dtype=float)
    assert list(kernels.imbalance_bar_numbers(signed, 2)) == [0, 0, 1, 1, 2, 2]


def test_runs_kernel_small_cases():
    buys = np.array([1, 0, 1, 1, 0], dtype=float)
    sells = np.array([0, 1, 0, 0, 1], dtype=float)
    # Buys reach 2 at the third trade; the next bar holds the rest.
    assert list(kernels.runs_bar_numbers(buys, sells, 2)) == [0, 0, 0, 1, 1]


def test_long_bars_cross_search_windows():
    # A bar of 1,000 trades needs several look-ahead windows.
    signed = np.array([1.0, -1.0] * 500 + [1.0] * 5)
    numbers = kernels.imbalance_bar_numbers(signed, 5)
    assert numbers[-1] == 0 and numbers.max() == 0


@pytest.fixture(params=[None, 7], ids=["default-batches", "7-row-batches"])
def batch_rows(request, spark):
    """Arrow batch size of the grouped maps: 7 rows makes every market span many batches, so the
    bar totals carried between batches are exercised."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if request.param:
        spark.conf.set(key, str(request.param))
    yield request.param
    spark.conf.set(key, before)


def test_streamed_batches_match_whole_series():
    rng = np.random.default_rng(7)
    signed = rng.choice([-1.0, 0.0, 1.0], size=500) * rng.uniform(0, 3, size=500)
    whole = kernels.imbalance_bar_numbers(signed, 4.0)
    parts, bar, carried = [], 0, 0.0
    for lo in range(0, 500, 13):
        numbers, closes, carried = kernels.imbalance_scan(signed[lo : lo + 13], 4.0, carried)
        parts.append(bar + numbers)
        bar += int(closes.sum())
    assert list(np.concatenate(parts)) == list(whole)


@pytest.fixture(scope="module")
def signed_trades(sf001):
    signs = duck(sf001, an.TICK_RULE_SIGNS_SQL)
    extra = duck(sf001, an._MARKET_TRADES_SQL + " SELECT seq, amount, cost FROM c")
    d = signs.merge(extra, on="seq").sort_values(["exchange", "symbol", "timestamp", "seq"])
    return d


def _sequential_bars(d, closes):
    """Walk each market's trades in order; ``closes(acc, row)`` updates the bar state and says
    whether the bar closes at this trade."""
    out = {}
    for (ex, sym), g in d.groupby(["exchange", "symbol"], sort=False):
        bar, acc, rows = 0, {}, []
        for row in g.itertuples():
            rows.append(row)
            if closes(acc, row):
                out[(ex, sym, bar)] = (rows, True)
                bar, acc, rows = bar + 1, {}, []
        if rows:
            out[(ex, sym, bar)] = (rows, False)
    return out


def _check(got, expected, fields):
    assert len(got) == len(expected)
    for r in got:
        rows, closed = expected[(r.exchange, r.symbol, r.bar_no)]
        assert r.closed == closed
        assert r.trades == len(rows)
        assert r.first_ts == rows[0].timestamp and r.last_ts == rows[-1].timestamp
        assert r.open == rows[0].price and r.close == rows[-1].price
        for name, fn in fields.items():
            assert math.isclose(getattr(r, name), fn(rows), rel_tol=1e-9, abs_tol=1e-6), name


def _cost(row):
    return 0.0 if row.cost is None or math.isnan(row.cost) else row.cost


@pytest.mark.parametrize("block_ms", [1_000, 10_000, 86_400_000])
def test_tick_imbalance_bars(spark, sf001, signed_trades, block_ms):
    def closes(acc, row):
        acc["s"] = acc.get("s", 0) + row.sign
        return abs(acc["s"]) >= 20

    expected = _sequential_bars(signed_trades, closes)
    got = ib.tick_imbalance_bars(spark, sf001, block_ms=block_ms).collect()
    _check(got, expected, {"imbalance": lambda rs: sum(r.sign for r in rs)})


@pytest.mark.parametrize("chunk_rows", [400, 1_000_000])
def test_dollar_imbalance_bars(spark, sf001, signed_trades, chunk_rows):
    def closes(acc, row):
        acc["s"] = acc.get("s", 0.0) + row.sign * _cost(row)
        return abs(acc["s"]) >= 250_000

    expected = _sequential_bars(signed_trades, closes)
    _check(
        ib.dollar_imbalance_bars(spark, sf001, chunk_rows=chunk_rows).collect(), expected,
        {"imbalance": lambda rs: sum(r.sign * _cost(r) for r in rs)},
    )


@pytest.mark.parametrize("chunk_rows", [400, 1_000_000])
def test_tick_runs_bars(spark, sf001, signed_trades, chunk_rows):
    def closes(acc, row):
        acc["b"] = acc.get("b", 0) + (row.sign == 1)
        acc["s"] = acc.get("s", 0) + (row.sign == -1)
        return max(acc["b"], acc["s"]) >= 50

    expected = _sequential_bars(signed_trades, closes)
    _check(
        ib.tick_runs_bars(spark, sf001, chunk_rows=chunk_rows).collect(), expected,
        {"buys": lambda rs: sum(r.sign == 1 for r in rs), "sells": lambda rs: sum(r.sign == -1 for r in rs)},
    )


@pytest.mark.parametrize("chunk_rows", [400, 1_000_000])
def test_dollar_runs_bars(spark, sf001, signed_trades, chunk_rows):
    def closes(acc, row):
        acc["b"] = acc.get("b", 0.0) + (_cost(row) if row.sign == 1 else 0.0)
        acc["s"] = acc.get("s", 0.0) + (_cost(row) if row.sign == -1 else 0.0)
        return max(acc["b"], acc["s"]) >= 100_000

    expected = _sequential_bars(signed_trades, closes)
    _check(
        ib.dollar_runs_bars(spark, sf001, chunk_rows=chunk_rows).collect(), expected,
        {
            "buy_value": lambda rs: sum(_cost(r) for r in rs if r.sign == 1),
            "sell_value": lambda rs: sum(_cost(r) for r in rs if r.sign == -1),
        },
    )


def test_adaptive_bars_cover_every_trade_once(spark, sf001, signed_trades, batch_rows):
    rows = ib.adaptive_imbalance_bars(spark, sf001).collect()
    assert sum(r.trades for r in rows) == len(signed_trades)
    for r in rows:
        assert r.threshold >= ib.ADAPTIVE_MIN_THRESHOLD
        assert r.closed == (abs(r.imbalance) >= r.threshold)
    got = {(r.exchange, r.symbol, r.bar_no): r.trades for r in rows}
    want = {}
    for (ex, sym), g in signed_trades.groupby(["exchange", "symbol"], sort=False):
        numbers, _ = kernels.adaptive_imbalance_bar_numbers(
            g["sign"].to_numpy(dtype=float), ib.ADAPTIVE_INITIAL_LENGTH, ib.ADAPTIVE_ALPHA,
            ib.ADAPTIVE_MIN_THRESHOLD,
        )
        for b, n in zip(*np.unique(numbers, return_counts=True)):
            want[(ex, sym, int(b))] = int(n)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_calibrated_dollar_bars(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(ib.calibrated_dollar_bars(spark, folder), duck(folder, ib.CALIBRATED_DOLLAR_BARS_SQL))


@pytest.mark.parametrize("threshold", [1, 3, 20])
def test_tick_imbalance_matches_scanned_chunks_on_odd_rows(spark, data_root, threshold):
    signed = ib.signed_trades(spark, f"{data_root}/odd")
    totals = ib.tick_imbalance_labels(signed, threshold)
    streamed = ib.label_in_chunks(signed, ib.imbalance_step(None, threshold), 500)
    cols = [*ib.MARKET, "seq", "bar_no", "closes"]
    got = sorted(tuple(r) for r in totals.select(*cols).collect())
    want = sorted(tuple(r) for r in streamed.select(*cols).collect())
    assert got == want and len(got) > 0
