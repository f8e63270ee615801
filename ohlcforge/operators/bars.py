"""OHLCV bars: bin assignment for each bar unit, and the roll-up of ticks into bars.

Bar units, and the column that names the bin:

* ``milliseconds`` -- ``timestamp_group = floor(timestamp / q)``: tumbling, epoch-aligned windows.
* ``tick``         -- ``tick_group = floor(i (i + 1) / 2 / q)`` for zero-based position ``i``.
  This is the running total *of positions*, so bars shrink and from position ``q`` on every tick
  is a bar of its own. It is kept for compatibility with existing bar stores; use ``tick_count``
  for bars of ``q`` trades each.
* ``tick_count``   -- ``tick_group = floor(i / q)``: ``q`` consecutive trades per bar.
* ``volume``       -- ``amount_group = floor(A / q)``, ``A`` the running total of ``amount``.
* ``dollar``       -- ``cost_group = floor(C / q)``, ``C`` the running total of ``cost``.

Running totals include the current tick and never reset, so the tick that reaches a multiple of
``q`` opens the next bar, a bar may hold more or less than ``q``, and a large trade can skip bin
ids. Totals are exact decimals at eight places. A null measure gives a null bin, and all ticks
with a null bin form one bar.

Within a bar, ``open``/``close``/``datetime``/``symbol`` come from the first or last tick in tick
order (timestamp, then seq, null times first) even when that value is null; ``high``/``low`` are
the extremes of the non-null prices; ``value``/``volume`` sum the non-null costs and amounts.
``win`` is true only when close is above open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcforge.functions.columns import (
    check_quantity,
    exact_sum,
    floor_div,
    tick_order,
    triangular,
)
from ohlcforge.operators.ordering import DEFAULT_BLOCK_MS, running_totals

# Bar unit -> name of the bin column it produces.
UNIT_BIN_COLUMN = {
    "milliseconds": "timestamp_group",
    "tick": "tick_group",
    "tick_count": "tick_group",
    "volume": "amount_group",
    "dollar": "cost_group",
}

# Columns every bar unit needs in its input.
TICK_COLUMNS = ("timestamp", "datetime", "symbol", "price", "amount", "cost")


def check_unit(unit: str) -> str:
    if unit not in UNIT_BIN_COLUMN:
        raise ValueError(
            f"unknown bar unit {unit!r}; expected one of {', '.join(sorted(UNIT_BIN_COLUMN))}"
        )
    return unit


def require_columns(df: DataFrame, columns: Sequence[str] = TICK_COLUMNS) -> None:
    """Raise ValueError listing every required column the frame lacks."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"tick data lacks required column(s): {', '.join(missing)}")


def with_seq(df: DataFrame) -> DataFrame:
    """Give ticks without a ``seq`` column a tie-breaker: their position in the source files.

    Works for file sources; ``_metadata.row_index`` needs a Parquet scan below this frame.
    """
    if "seq" in df.columns:
        return df
    return df.withColumn(
        "seq", F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
    )


def assign_bins(
    ticks: DataFrame,
    unit: str,
    quantity,
    *,
    by: Sequence[str] = (),
    bin_col: str | None = None,
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Add the bin column of ``unit`` to every tick (the reference labelling of ticks to bars)."""
    check_unit(unit)
    q = check_quantity(quantity)
    out = bin_col or UNIT_BIN_COLUMN[unit]
    if unit == "milliseconds":
        return ticks.withColumn(out, floor_div("timestamp", q, kind="long"))
    if unit in ("tick", "tick_count"):
        d = running_totals(ticks, {}, partition_by=by, position="_pos", block_ms=block_ms)
        if unit == "tick":
            d = d.withColumn(out, floor_div(triangular("_pos"), q, kind="whole"))
        else:
            d = d.withColumn(out, floor_div("_pos", q, kind="long"))
        return d.drop("_pos")
    measure = "amount" if unit == "volume" else "cost"
    d = running_totals(
        ticks, {"_total": F.col(measure)}, partition_by=by, position=None, block_ms=block_ms
    )
    return d.withColumn(out, floor_div("_total", q, kind="measure")).drop("_total")


def ohlcv_aggregates(with_symbol: bool = True, order: Column | None = None) -> list[Column]:
    """The aggregate columns of one bar, in output order."""
    o = order if order is not None else tick_order()
    aggs = [F.max_by("datetime", o).alias("datetime")]
    if with_symbol:
        aggs.append(F.min_by("symbol", o).alias("symbol"))
    aggs += [
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
        exact_sum("cost").alias("value"),
        exact_sum("amount").alias("volume"),
    ]
    return aggs


def win_flag() -> Column:
    """True only when close is above open; false when either is null."""
    return F.coalesce(F.col("close") > F.col("open"), F.lit(False))


def rollup(binned: DataFrame, bin_col: str, *, by: Sequence[str] = ()) -> DataFrame:
    """Group binned ticks into one bar per key and bin (a grouped aggregation with map-side
    combine, so a busy bin costs one partial row per task)."""
    with_symbol = "symbol" not in by
    bars = binned.groupBy(*by, bin_col).agg(*ohlcv_aggregates(with_symbol=with_symbol))
    return bars.withColumn("win", win_flag())


def bars(
    ticks: DataFrame,
    unit: str = "milliseconds",
    quantity=3_600_000,
    *,
    by: Sequence[str] = (),
    block_ms: int = DEFAULT_BLOCK_MS,
    ordered: bool = True,
) -> DataFrame:
    """Build OHLCV bars of one unit from ticks.

    With no ``by`` every symbol shares each bar, which is labelled with its first tick's symbol;
    the result is ordered by ``datetime`` then bin id. With ``by`` (for example
    ``["exchange", "symbol"]``) positions and running totals restart per key and bars never mix
    keys; the key columns lead the output.
    """
    check_unit(unit)
    require_columns(ticks)
    ticks = with_seq(ticks)
    bin_col = UNIT_BIN_COLUMN[unit]
    cols = [*by, "seq", *TICK_COLUMNS]
    binned = assign_bins(ticks.select(*dict.fromkeys(cols)), unit, quantity, by=by, block_ms=block_ms)
    out = rollup(binned, bin_col, by=by)
    if ordered:
        out = out.orderBy(
            *[F.col(c).asc_nulls_first() for c in by],
            F.col("datetime").asc_nulls_first(),
            F.col(bin_col).asc_nulls_first(),
        )
    return out
