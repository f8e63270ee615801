"""Global bar jobs and tick-order queries against plain-window DuckDB statements."""

import pytest

from ohlcforge.plans import reference_bars as rb
from tests.compare import assert_same_rows, duck

CASES = [
    (rb.hourly_time_bars, rb.HOURLY_TIME_BARS_SQL),
    (rb.tick_bars, rb.TICK_BARS_SQL),
    (rb.volume_bars, rb.VOLUME_BARS_SQL),
    (rb.dollar_bars, rb.DOLLAR_BARS_SQL),
    (rb.tick_count_bars, rb.TICK_COUNT_BARS_SQL),
    (rb.tick_index, rb.TICK_INDEX_SQL),
    (rb.running_totals_query, rb.RUNNING_TOTALS_SQL),
    (rb.tick_bar_labels, rb.TICK_BAR_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_global_window(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_bars_in_datetime_then_bin_order(spark, sf001):
    rows = rb.hourly_time_bars(spark, sf001).collect()
    keys = [((r.datetime is not None, r.datetime or ""), (r.timestamp_group is not None, r.timestamp_group or 0)) for r in rows]
    assert keys == sorted(keys)


def test_tick_ordering_writes_sorted_table(spark, sf001, tmp_path):
    out = str(tmp_path / "sorted")
    df = rb.tick_ordering(spark, sf001, out=out)
    rows = [(r.timestamp is not None, r.timestamp or 0, r.seq) for r in df.collect()]
    assert rows == sorted(rows)
    assert_same_rows(df, duck(sf001, rb.TICK_ORDERING_SQL))
