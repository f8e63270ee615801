"""Jobs over small tables with inputs that are rare in a capture. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ohlcforge.plans import information_bars, quality, store
from ohlcforge.sources.tables import markets, trades


def _copy(spark, source, target, **changed):
    for name in ("trades", "trade_files", "markets", "bar_requests", "stored_bars"):
        table = changed.get(name, spark.read.parquet(f"{source}/{name}.parquet"))
        table.write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_validation_without_failures(spark, sf0001, tmp_path):
    passed = quality.validate_trades(trades(spark, sf0001), markets(spark, sf0001)).where(F.size("reasons") == 0)
    folder = _copy(spark, sf0001, tmp_path, trades=passed.drop("reasons"))
    assert quality.trade_validation(spark, folder).count() == 0


def test_inputs_do_not_share_loads(spark, sf0001, tmp_path):
    whole = store.landed_file_ingest(spark, sf0001).count()
    half = _copy(spark, sf0001, tmp_path, trades=trades(spark, sf0001).where("seq % 2 = 0"))
    assert 0 < store.landed_file_ingest(spark, half).count() < whole
    assert store.landed_file_ingest(spark, sf0001).count() == whole


def test_unreadable_checkpoint_is_an_error(spark, tmp_path):
    assert store.read_checkpoint(spark, f"{tmp_path}/none", 7) == 7
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="part-0.parquet"):
        store.read_checkpoint(spark, f"{tmp_path}/broken", 7)


def test_backfill_clears_days_without_trades(spark, sf0001, tmp_path):
    ticks, path = trades(spark, sf0001), f"{tmp_path}/bars"
    store.backfill_days(ticks, "2026-03-10", "2026-03-12", path)
    start = store.utc_ms("2026-03-11T00:00:00Z")
    quiet = ticks.where((F.col("timestamp") < start) | (F.col("timestamp") >= start + 86_400_000))
    store.backfill_days(quiet, "2026-03-11", "2026-03-11", path)
    days = {str(r.date) for r in spark.read.parquet(path).select("date").distinct().collect()}
    assert days == {"2026-03-10", "2026-03-12"}


def test_market_without_traded_value(spark, sf0001, tmp_path):
    free = trades(spark, sf0001).where("price > 0").withColumn("cost", F.lit(0.0))
    folder = _copy(spark, sf0001, tmp_path, trades=free)
    bars = information_bars.calibrated_dollar_bars(spark, folder)
    assert {(r.cost_group, r.q) for r in bars.collect()} == {(0, 0.0)}
