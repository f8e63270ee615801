"""Reducing raw trade records to trades.

The recorder re-delivers records (same ``seq``, identical rows) and sometimes fetches a trade twice
(a new ``seq`` with the same exchange trade id). Both reductions are grouped aggregations, which
combine map-side: a group of copies holding a large share of the table shrinks to one partial row
per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcforge.functions.columns import is_positive_number, market_symbol


def one_per_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq`` (rows equal in ``seq`` are identical copies)."""
    return df.dropDuplicates(["seq"])


def trade_key() -> F.Column:
    """Grouping key of one trade: (exchange, trade_id, normalised symbol) when the trade id is
    known, else the record's own ``seq``."""
    return F.when(
        F.col("trade_id").isNull(),
        F.struct(
            F.lit(None).cast("string").alias("e"),
            F.lit(None).cast("string").alias("t"),
            F.lit(None).cast("string").alias("s"),
            F.col("seq").alias("q"),
        ),
    ).otherwise(
        F.struct(
            F.col("exchange").alias("e"),
            F.col("trade_id").alias("t"),
            market_symbol("symbol").alias("s"),
            F.lit(None).cast("bigint").alias("q"),
        )
    )


def one_per_trade(df: DataFrame, first_by: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per trade: copies collapse to one record, and of records sharing a non-null
    (exchange, trade_id, normalised symbol) the one that comes first by ``first_by``, by default the
    one with the smallest ``seq``, is kept, unchanged."""
    cols = df.columns
    kept = df.groupBy(trade_key().alias("_k")).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*first_by)).alias("_r")
    )
    return kept.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def valid_trade_filter() -> F.Column:
    """A usable trade: known time, price and amount above 0 (NaN fails)."""
    return (
        F.col("timestamp").isNotNull()
        & is_positive_number("price")
        & is_positive_number("amount")
    )


def market_trades(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable trades, one per trade, with ``symbol`` replaced by the normalised market symbol.

    A market is (exchange, trimmed upper-case symbol). ``columns`` limits the columns carried
    through the de-duplication (the key and filter columns are always kept), so the scan reads
    only what the job needs.
    """
    base = ["seq", "exchange", "symbol", "trade_id", "timestamp", "price", "amount"]
    keep = list(dict.fromkeys(base + list(columns or [c for c in df.columns])))
    d = df.select(*keep).where(valid_trade_filter())
    d = one_per_trade(d)
    return d.withColumn("symbol", market_symbol("symbol"))
