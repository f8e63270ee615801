"""Blocked running totals and carried values at several block sizes against plain windows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ohlcforge.operators import ordering
from ohlcforge.operators.ordering import carry_last, previous_value, running_totals
from ohlcforge.plans import reference_bars as rb
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_ms", [1, 60_000, 86_400_000])
def test_global_running_totals_any_block_size(spark, data_root, scale, block_ms):
    folder = f"{data_root}/{scale}"
    t = spark.read.parquet(f"{folder}/trades.parquet").select("seq", "timestamp", "amount", "cost")
    d = running_totals(
        t, {"amount_cumsum": F.col("amount"), "cost_cumsum": F.col("cost")},
        block_ms=block_ms,
    ).select("seq", "tick", F.expr("cast(tick * (tick + 1) div 2 as bigint)").alias("tick_cumsum"),
             "amount_cumsum", "cost_cumsum")
    assert_same_rows(d, duck(folder, rb.RUNNING_TOTALS_SQL))


def _hot_millisecond_rows():
    # Made up for the test: one millisecond holding most rows, with copies of one record and
    # a few rows around it, in two markets.
    rows = []
    for m in ("A", "B"):
        rows += [(m, 1, 5, 1.0), (m, 2, 5, 2.0)]
        rows += [(m, 100 + i, 7, float(i % 3)) for i in range(40)]
        rows += [(m, 200, 7, 9.0)] * 5
        rows += [(m, 300, None, 4.0), (m, 301, 9, None), (m, 302, 9, 1.5)]
    return rows


@pytest.mark.parametrize("block_ms", [1, 3, 1_000])
def test_hot_millisecond_matches_sorted_cumsum(spark, block_ms):
    schema = "market string, seq long, timestamp long, amount double"
    df = spark.createDataFrame(_hot_millisecond_rows(), schema)
    got = running_totals(
        df, {"total": F.col("amount")}, partition_by=["market"], block_ms=block_ms
    ).toPandas()
    pdf = pd.DataFrame(_hot_millisecond_rows(), columns=["market", "seq", "timestamp", "amount"])
    pdf["_t"] = pdf["timestamp"].fillna(-1e18)
    pdf = pdf.sort_values(["market", "_t", "seq"], kind="stable")
    pdf["tick"] = pdf.groupby("market").cumcount()
    pdf["total"] = pdf.groupby("market")["amount"].transform(lambda s: s.fillna(0).cumsum())
    pdf.loc[pdf["amount"].isna(), "total"] = None
    want = sorted(zip(pdf.market, pdf.seq, pdf.tick, pdf.total.astype(object)), key=str)
    have = sorted(
        zip(got.market, got.seq, got.tick, [None if pd.isna(v) else float(v) for v in got.total]),
        key=str,
    )
    assert [(a, b, c) for a, b, c, _ in have] == [(a, b, c) for a, b, c, _ in want]
    for (_, _, _, x), (_, _, _, y) in zip(have, want):
        assert (x is None and (y is None or pd.isna(y))) or abs(x - y) < 1e-9


@pytest.mark.parametrize("block_ms", [1, 3, 1_000])
def test_carried_values_any_block_size(spark, block_ms):
    schema = "market string, seq long, timestamp long, amount double"
    df = spark.createDataFrame(_hot_millisecond_rows(), schema)
    got = previous_value(
        df, "seq", "prev", partition_by=["market"], block_ms=block_ms
    )
    got = carry_last(
        got, F.when(F.col("amount") > 1, F.col("seq")), "last_big", partition_by=["market"],
        block_ms=block_ms,
    ).toPandas()
    pdf = pd.DataFrame(_hot_millisecond_rows(), columns=["market", "seq", "timestamp", "amount"])
    pdf["_t"] = pdf["timestamp"].fillna(-1e18)
    pdf = pdf.sort_values(["market", "_t", "seq"], kind="stable")
    pdf["prev"] = pdf.groupby("market")["seq"].shift(1)
    pdf["big"] = pdf["seq"].where(pdf["amount"] > 1)
    pdf["last_big"] = pdf.groupby("market")["big"].ffill()
    # Copies share seq and values, so compare as multisets.
    key = lambda r: (r[0], r[1], -1 if pd.isna(r[2]) else r[2], -1 if pd.isna(r[3]) else r[3])
    have = sorted((key((r.market, r.seq, r.prev, r.last_big)) for r in got.itertuples()))
    want = sorted((key((r.market, r.seq, r.prev, r.last_big)) for r in pdf.itertuples()))
    assert have == want


@pytest.mark.parametrize("block_ms", [1, 3, 1_000])
def test_marks_and_changes_any_block_size(spark, monkeypatch, block_ms):
    monkeypatch.setattr(ordering, "UNTIMED_RANGE", 2)
    rng = np.random.default_rng(3)
    rows = [(m, i, None if i < 7 else int(i // 3), int(v) if v else None)
            for m in ("A", "B", "C") for i, v in enumerate(rng.integers(0, 4, 60))]
    df = spark.createDataFrame(rows, "market string, seq long, timestamp long, v long")

    def rise(now, before):
        return F.when(now > before, now)

    got = ordering.last_mark(df, "v", rise, "rise", partition_by=["market"], block_ms=block_ms)
    got = ordering.count_changes(
        got, F.col("v"), F.lit(2), "n", "changed", partition_by=["market"], block_ms=block_ms
    )
    want = []
    for market in ("A", "B", "C"):
        before = mark = None
        last, n = 2, 0
        for _, seq, _, v in (r for r in rows if r[0] == market):
            if v is not None and before is not None and v > before:
                mark = v
            changed = v is not None and v != last
            want.append((market, seq, mark, n, changed))
            before, last, n = v, v if v is not None else last, n + changed
    have = got.select("market", "seq", "rise", "n", "changed").orderBy("market", "seq").collect()
    assert [tuple(r) for r in have] == want


def test_running_totals_deal_blocks_over_the_tasks_asked_for(spark):
    rows = spark.range(4_000).selectExpr("id AS seq", "id * 10 AS timestamp", "1.5D AS amount")
    d = running_totals(rows, {"total": F.col("amount")}, block_ms=100, tasks=40).withColumn("task", F.spark_partition_id())
    got = d.toPandas().sort_values("seq")
    assert (got.tick == got.seq).all() and (got.total.astype(float) == 1.5 * (got.seq + 1)).all()
    assert got.task.nunique() > 30 and got.task.value_counts().max() < 400
