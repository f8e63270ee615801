"""The candle store, candle states and requested bars with average prices, against DuckDB statements."""

import re

import pytest
from pyspark.sql import functions as F

from ohlcforge.plans import candles
from ohlcforge.sources.tables import trades


def test_store_keeps_rejected_records_and_stays_the_same(spark, data_root, tmp_path):
    records, out = trades(spark, f"{data_root}/odd"), f"file://{tmp_path}/store"
    first = sorted(map(str, candles.build_candle_store(records, out).collect()))
    assert first == sorted(map(str, candles.build_candle_store(records, out).collect()))
    rejected = spark.read.parquet(f"{out}/quarantine")
    bad = records.where("timestamp IS NULL OR NOT coalesce(price > 0 AND NOT isnan(price) AND amount > 0 AND NOT isnan(amount), false)")
    assert {r.seq for r in rejected.collect()} == {r.seq for r in bad.collect()} != set()
    assert rejected.where(F.col("reason").isNull()).isEmpty()
    # Every unit holds the same trades.
    totals = spark.read.parquet(f"{out}/candles").groupBy("exchange", "symbol", "unit").agg(F.sum("volume").alias("v"), F.sum("value").alias("c"))
    assert totals.groupBy("exchange", "symbol").agg(F.count_distinct("v", "c").alias("n")).where("n > 1").isEmpty()


def test_a_task_of_the_store_does_not_grow_with_the_ticks(spark, capsys, monkeypatch):
    monkeypatch.setattr(candles, "TASK_TRADES", 100)
    tasks = []
    for n in (1_000, 3_000):
        ticks = spark.range(n).selectExpr(
            "id AS seq", "'x' AS exchange", "'A/B' AS symbol", "id * 60000 AS timestamp", "1D + id % 7 AS price", "2D AS amount", "3D AS cost"
        )
        bars = candles.store_candles(ticks)
        bars.explain()
        plan = capsys.readouterr().out
        # Sorting each tick once per unit is what takes most memory.
        assert "SortAggregate" not in plan
        tasks.append(int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]))
        assert {r.unit: r.volume for r in bars.groupBy("unit").agg(F.sum("volume").alias("volume")).collect()} == dict.fromkeys(candles.STORE_UNITS, 2 * n)
    assert tasks[1] - tasks[0] == 20
