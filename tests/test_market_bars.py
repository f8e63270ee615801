"""Per-market bar jobs against per-market window statements in DuckDB."""

import pytest

from ohlcforge.plans import market_bars as mb
from tests.compare import assert_same_rows, duck

CASES = [
    (mb.symbol_hourly_bars, mb.SYMBOL_HOURLY_BARS_SQL),
    (mb.symbol_volume_bars, mb.SYMBOL_VOLUME_BARS_SQL),
    (mb.symbol_dollar_bars, mb.SYMBOL_DOLLAR_BARS_SQL),
    (mb.symbol_tick_count_bars, mb.SYMBOL_TICK_COUNT_BARS_SQL),
    (mb.symbol_tick_bars, mb.SYMBOL_TICK_BARS_SQL),
    (mb.vwap_hourly_bars, mb.VWAP_HOURLY_BARS_SQL),
    (mb.multi_interval_bars, mb.MULTI_INTERVAL_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_per_market_window(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_hourly_interval_equals_symbol_hourly_bars(spark, sf001):
    multi = mb.multi_interval_bars(spark, sf001).where("interval_ms = 3600000").drop("interval_ms")
    hourly = mb.symbol_hourly_bars(spark, sf001).withColumnRenamed("timestamp_group", "bin")
    assert sorted(map(tuple, multi.collect()), key=str) == sorted(
        map(tuple, hourly.select(*multi.columns).collect()), key=str
    )
