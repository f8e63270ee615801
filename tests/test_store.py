"""Bar-store and ingest jobs against DuckDB statements, and their restart behaviour."""

import pytest

from ohlcforge.plans import store as st
from tests.compare import assert_same_rows, duck

READ_ONLY = [
    (st.stored_daily_rollup, st.STORED_DAILY_ROLLUP_SQL),
    (st.stored_bars_drift, st.STORED_BARS_DRIFT_SQL),
]
WRITING = [
    (st.stored_bars_upsert, st.STORED_BARS_UPSERT_SQL),
    (st.bar_backfill_overwrite, st.BAR_BACKFILL_OVERWRITE_SQL),
    (st.incremental_bar_refresh, st.INCREMENTAL_BAR_REFRESH_SQL),
    (st.landed_file_ingest, st.LANDED_FILE_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", READ_ONLY, ids=[c[0].__name__ for c in READ_ONLY])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("job,sql", WRITING, ids=[c[0].__name__ for c in WRITING])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_written_output_matches_duckdb_and_rerun_is_stable(spark, data_root, job, sql, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    out = str(tmp_path / "out")
    expected = duck(folder, sql)
    assert_same_rows(job(spark, folder, out), expected)
    assert_same_rows(job(spark, folder, out), expected)


def test_backfill_leaves_other_dates_untouched(spark, sf001, tmp_path):
    out = str(tmp_path / "bars")
    st.backfill_days(st.trades(spark, sf001), "2026-03-05", "2026-03-05", out)
    before = spark.read.parquet(out).where("date = DATE'2026-03-05'").count()
    st.bar_backfill_overwrite(spark, sf001, out)
    assert spark.read.parquet(out).where("date = DATE'2026-03-05'").count() == before
    dates = {r.date.isoformat() for r in spark.read.parquet(out).select("date").distinct().collect()}
    assert dates == {"2026-03-05", "2026-03-10", "2026-03-11", "2026-03-12"}


def test_ingest_resumes_from_stored_checkpoint(spark, sf001, tmp_path):
    table = str(tmp_path / "ticks")
    files = st.trade_files(spark, sf001)
    ticks = st.trades(spark, sf001)
    start = st.utc_ms("2026-03-15T00:00:00Z") * 1000
    first = st.ingest_landed_files(spark, ticks, files, table, start)
    rows = st.current_ticks(spark, table).count()
    # A second run finds the stored checkpoint and loads nothing new.
    assert st.ingest_landed_files(spark, ticks, files, table, start) == first
    assert st.current_ticks(spark, table).count() == rows
