"""Positions, running totals and carried values over tick order, computed across the cluster.

A plain ``Window.orderBy(...)`` with no partition key sends every row to one task. These operators
cut the order into *blocks* -- consecutive time slices, ``floor(timestamp / block_ms)`` -- and
work in three steps:

1. Summarise each block (row count, measure totals, last value) with a grouped aggregation. The
   aggregation combines map-side, so only one small row per block crosses the network.
2. Take exclusive running sums (or the last value) over the block summaries. That table has one row
   per non-empty block and key, so it is small whatever the tick count.
3. Join each block's offset back to its rows and finish with a window partitioned by block.

Rows that share a block are ordered by ``timestamp`` then ``seq``, null times first; all rows with a
null time form one block that comes before every other. Rows equal in both keys are identical
copies, so whichever of them comes first the multiset of results is the same.

A block is the unit one task sorts: ``block_ms`` of trade time, ten seconds by default. Rows without a
time are cut into blocks by ranges of the tie-breaker (``seq``) instead. Both cuts are the same
whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ohlcforge.functions.columns import MEASURE_TYPE, TOTAL_TYPE, floor_div_long

DEFAULT_BLOCK_MS = 10_000
#: Width of the tie-breaker ranges that rows without a time are cut into.
UNTIMED_RANGE = 1_000_000

_KEY = "_ohlc_key"
_INTEGRAL = ("bigint", "int", "smallint", "tinyint")


def _order_cols(order_by: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_by]


def _with_block(
    df: DataFrame, parts: Sequence[str], order_by: Sequence[str], time_col: str, block_ms: int
) -> DataFrame:
    """Add the block key ``struct(p, b, q)``: the partition key ``p``, the time block ``b`` and, for
    rows without a time, the range ``q`` of the tie-breaker.

    One struct column serves as grouping key, join key and window partition, so the join of
    block offsets and the window that follows need a single shuffle of the rows.
    """
    if block_ms <= 0:
        raise ValueError(f"block_ms must be above 0, got {block_ms}")
    part = F.struct(*[F.col(c) for c in parts]) if parts else F.lit(0)
    untimed = F.lit(None).cast("bigint")
    if len(order_by) > 1 and dict(df.dtypes).get(order_by[1]) in _INTEGRAL:
        untimed = F.when(F.col(time_col).isNull(), floor_div_long(order_by[1], UNTIMED_RANGE))
    return df.withColumn(
        _KEY, F.struct(part.alias("p"), floor_div_long(time_col, int(block_ms)).alias("b"), untimed.alias("q"))
    )


def _earlier_blocks() -> WindowSpec:
    """Over block summaries: the blocks of the same key before this one."""
    order = [F.col(f"{_KEY}.{f}").asc_nulls_first() for f in ("b", "q")]
    return Window.partitionBy(F.col(f"{_KEY}.p")).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _in_block(order_by: Sequence[str], end: int = Window.currentRow) -> WindowSpec:
    """Over rows: those of the same block up to this one, or up to the one before if ``end`` is -1."""
    return Window.partitionBy(_KEY).orderBy(*_order_cols(order_by)).rowsBetween(Window.unboundedPreceding, end)


def _attach(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Attach per-block values (keyed by ``_rk``) to rows by block key. Adaptive execution
    broadcasts the table when its measured size is small; otherwise the sort-merge join
    partitions rows by the block key, which the window that follows reuses."""
    return rows.join(table, F.col(_KEY) == F.col("_rk"), "left").drop("_rk")


def running_totals(
    df: DataFrame,
    measures: Mapping[str, Column] | None = None,
    *,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ("timestamp", "seq"),
    time_col: str = "timestamp",
    position: str | None = "tick",
    block_ms: int = DEFAULT_BLOCK_MS,
    tasks: int | None = None,
) -> DataFrame:
    """Add a zero-based position and inclusive running totals in tick order.

    ``measures`` maps an output column to a numeric expression. Each value is rounded to eight
    decimals and summed exactly; the total is ``decimal(38,8)``. A row whose measure is null gets a
    null total, and adds nothing to the rows after it. Totals never reset. With ``partition_by``
    the position and totals restart for each key.

    ``tasks`` deals the blocks over so many tasks, which bounds the rows that one of them sorts. Without
    it the session's settings decide.
    """
    measures = dict(measures or {})
    d = _with_block(df, list(partition_by), order_by, time_col, block_ms)
    for name, expr in measures.items():
        d = d.withColumn(f"_m_{name}", expr.try_cast(MEASURE_TYPE))

    summary = d.groupBy(_KEY).agg(
        F.count(F.lit(1)).alias("_bn"),
        *[F.sum(f"_m_{n}").alias(f"_bs_{n}") for n in measures],
    )
    before = _earlier_blocks()
    offsets = summary.select(
        F.col(_KEY).alias("_rk"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).cast("bigint").alias("_on"),
        *[
            F.coalesce(F.sum(f"_bs_{n}").over(before), F.lit(0))
            .cast(MEASURE_TYPE)
            .alias(f"_os_{n}")
            for n in measures
        ],
    )
    # The window comes before the join: rows in tick order within blocks are in block order too, so they are sorted once.
    if tasks:
        d = d.repartition(tasks, _KEY)
    upto = _in_block(order_by)
    d = d.withColumns(
        {"_wn": F.count(F.lit(1)).over(upto)}
        | {f"_ws_{n}": F.sum(f"_m_{n}").over(upto).cast(MEASURE_TYPE) for n in measures}
    )
    d = _attach(d, offsets)

    if position:
        d = d.withColumn(position, F.col("_on") + F.col("_wn") - F.lit(1))
    for n in measures:
        total = (F.col(f"_os_{n}") + F.col(f"_ws_{n}")).cast(TOTAL_TYPE)
        d = d.withColumn(n, F.when(F.col(f"_m_{n}").isNotNull(), total))
    return d.drop(_KEY, "_on", "_wn", *[f"_{p}_{n}" for n in measures for p in ("m", "os", "ws")])


def carry_last(
    df: DataFrame,
    value: Column,
    out: str,
    *,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ("timestamp", "seq"),
    time_col: str = "timestamp",
    inclusive: bool = True,
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row (strictly before when
    ``inclusive`` is false), in tick order within each key. Null when there is none.

    The value of the previous row is ``carry_last(df, F.struct(v), ..., inclusive=False)`` and then
    ``out.field``: a struct is never null even when ``v`` is.
    """
    d = _with_block(df, list(partition_by), order_by, time_col, block_ms)
    d = d.withColumn("_cv", value)
    order_key = F.struct(*[F.col(c) for c in order_by])
    summary = d.groupBy(_KEY).agg(
        F.max_by(F.col("_cv"), F.when(F.col("_cv").isNotNull(), order_key)).alias("_blast")
    )
    before = _earlier_blocks()
    carried = summary.select(
        F.col(_KEY).alias("_rk"), F.last("_blast", ignorenulls=True).over(before).alias("_carried")
    )
    d = _attach(d, carried)
    within = _in_block(order_by, Window.currentRow if inclusive else -1)
    d = d.withColumn(out, F.coalesce(F.last("_cv", ignorenulls=True).over(within), F.col("_carried")))
    return d.drop(_KEY, "_cv", "_carried")


def previous_value(
    df: DataFrame,
    value: str | Column,
    out: str,
    *,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ("timestamp", "seq"),
    time_col: str = "timestamp",
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in tick order within each key (null for the
    first row), like ``lag`` over a window with no single-task bottleneck."""
    v = F.col(value) if isinstance(value, str) else value
    d = carry_last(
        df,
        F.struct(v.alias("v")),
        "_prev",
        partition_by=partition_by,
        order_by=order_by,
        time_col=time_col,
        inclusive=False,
        block_ms=block_ms,
    )
    return d.withColumn(out, F.col("_prev.v")).drop("_prev")


def last_mark(
    df: DataFrame,
    value: str,
    mark: Callable[[Column, Column], Column],
    out: str,
    *,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ("timestamp", "seq"),
    time_col: str = "timestamp",
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Add ``out``: the last non-null ``mark(value, previous value)`` at or before each row, in tick
    order within each key. The first row's previous value is null.

    Does in one pass what ``previous_value`` and then ``carry_last`` would do in two: a block's first
    row is marked in the block summaries, where the value before it is known.
    """
    d = _with_block(df, list(partition_by), order_by, time_col, block_ms)
    at = F.struct(*[F.col(c) for c in order_by])
    # A struct tells a null value from no row at all.
    d = d.withColumn("_before", F.last(F.struct(F.col(value).alias("v"))).over(_in_block(order_by, -1)))
    d = d.withColumn("_mark", F.when(F.col("_before").isNotNull(), mark(F.col(value), F.col("_before.v"))))
    summary = d.groupBy(_KEY).agg(
        F.min_by(F.struct(F.col(value).alias("v")), at).alias("_first"),
        F.max_by(F.struct(F.col(value).alias("v")), at).alias("_last"),
        F.max_by("_mark", F.when(F.col("_mark").isNotNull(), at)).alias("_inner"),
    )
    before = _earlier_blocks()
    summary = summary.withColumn("_first_mark", mark(F.col("_first.v"), F.last("_last").over(before)["v"]))
    carried = F.last(F.coalesce("_inner", "_first_mark"), ignorenulls=True).over(before)
    marks = summary.select(F.col(_KEY).alias("_rk"), F.coalesce("_first_mark", carried).alias("_entry"))
    d = _attach(d, marks)
    d = d.withColumn(out, F.coalesce(F.last("_mark", ignorenulls=True).over(_in_block(order_by)), F.col("_entry")))
    return d.drop(_KEY, "_before", "_mark", "_entry")


def count_changes(
    df: DataFrame,
    value: Column,
    start: Column,
    count: str,
    changed: str,
    *,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ("timestamp", "seq"),
    time_col: str = "timestamp",
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Add ``changed``, whether ``value`` is set and differs from the last one set before (``start``
    if none was), and ``count``, the number of changed rows before this one, in tick order within
    each key."""
    d = _with_block(df, list(partition_by), order_by, time_col, block_ms).withColumn("_v", value)
    at = F.when(F.col("_v").isNotNull(), F.struct(*[F.col(c) for c in order_by]))
    d = d.withColumn("_before", F.last("_v", ignorenulls=True).over(_in_block(order_by, -1)))
    summary = d.groupBy(_KEY).agg(
        F.min_by("_v", at).alias("_first"),
        F.max_by("_v", at).alias("_last"),
        F.count_if(F.col("_v") != F.col("_before")).alias("_inner"),
    )
    before = _earlier_blocks()
    summary = summary.withColumn("_entry", F.coalesce(F.last("_last", ignorenulls=True).over(before), start))
    changes = F.col("_inner") + F.coalesce((F.col("_first") != F.col("_entry")).cast("int"), F.lit(0))
    summary = summary.withColumn("_changes", changes)
    earlier = F.coalesce(F.sum("_changes").over(before), F.lit(0))
    d = _attach(d, summary.select(F.col(_KEY).alias("_rk"), "_entry", earlier.alias("_earlier")))
    differs = F.col("_v") != F.coalesce("_before", "_entry")
    d = d.withColumn(changed, F.coalesce(differs, F.lit(False)))
    d = d.withColumn(count, F.col("_earlier") + F.count_if(F.col(changed)).over(_in_block(order_by, -1)))
    return d.drop(_KEY, "_v", "_before", "_entry", "_earlier")


def tick_index(df: DataFrame, *, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Every row with its zero-based position ``tick`` in global tick order."""
    return running_totals(df, {}, position="tick", block_ms=block_ms)


def sort_ticks(df: DataFrame) -> DataFrame:
    """Rows in tick order: timestamp, then seq, null times first (a range-partitioned sort)."""
    return df.orderBy(F.col("timestamp").asc_nulls_first(), F.col("seq").asc_nulls_first())

