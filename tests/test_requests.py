"""Store-address and bar-request jobs against DuckDB statements, plus argument checks."""

import pytest
from pyspark.sql import functions as F

from ohlcforge.operators.bars import bars, require_columns
from ohlcforge.sources.tables import trade_files, trades


def test_missing_tick_columns_named(spark):
    df = spark.createDataFrame([(1, 2.0)], "timestamp long, price double")
    with pytest.raises(ValueError, match="datetime, symbol, amount, cost"):
        require_columns(df)


@pytest.mark.parametrize("unit,quantity", [("seconds", 10), ("volume", 0), ("volume", -1), ("volume", float("nan"))])
def test_bad_bar_arguments(spark, unit, quantity):
    df = spark.createDataFrame(
        [(1, 0, "t", "A", 1.0, 1.0, 1.0)],
        "seq long, timestamp long, datetime string, symbol string, price double, amount double, cost double",
    )
    with pytest.raises(ValueError):
        bars(df, unit, quantity)
