"""Column expressions that keep bar arithmetic exact and independent of the session.

Every calendar field here is computed from epoch milliseconds with integer arithmetic, so results
do not depend on ``spark.sql.session.timeZone``. Running totals are kept in decimals so that they
do not depend on how rows are split across partitions.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Measures are rounded to this many decimals before they enter a running total.
DEFAULT_SCALE = 8
# Type of one rounded measure, and of a running total built from such measures.
MEASURE_TYPE = "decimal(30,8)"
TOTAL_TYPE = "decimal(38,8)"
# Sums that are reported (bar value and volume) keep more digits, then return to double.
REPORT_SUM_TYPE = "decimal(38,18)"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(c: str | Column, type_name: str = MEASURE_TYPE) -> Column:
    """The value rounded to the decimal type; null for null, NaN or infinity."""
    return as_col(c).try_cast(type_name)


def exact_sum(c: str | Column) -> Column:
    """Sum of the non-null values as a double, added in decimal so the order of addition cannot
    change the result. Null when there is no non-null value."""
    return F.sum(exact_decimal(c, REPORT_SUM_TYPE)).cast("double")


def _is_integral(q: float | int | Decimal) -> bool:
    return float(q) == math.floor(float(q)) and abs(float(q)) < 2**62


def check_quantity(quantity) -> float:
    """Return the bar size as a float, or raise ValueError when it is not finite and positive."""
    try:
        q = float(quantity)
    except (TypeError, ValueError):
        raise ValueError(f"quantity must be a number, got {quantity!r}") from None
    if not math.isfinite(q) or q <= 0:
        raise ValueError(f"quantity must be finite and above 0, got {quantity!r}")
    return q


def floor_div(x: str | Column, quantity, kind: str = "measure") -> Column:
    """Exact ``floor(x / quantity)`` rounded toward minus infinity, as a bigint; null for null ``x``.

    The quotient is formed as ``(x - pmod(x, q)) div q``, which stays exact where a floating
    division or a wide decimal division would round first. ``kind`` says what ``x`` holds:

    * ``"long"``: a bigint such as epoch milliseconds; a whole ``quantity`` stays in bigint
      arithmetic.
    * ``"whole"``: a whole ``decimal(38,0)`` such as a triangular number of positions.
    * ``"measure"``: a running total at eight decimals.

    A fractional ``quantity`` is applied at eight decimals in every case.
    """
    q = check_quantity(quantity)
    x = as_col(x)
    if _is_integral(q):
        if kind == "long":
            return floor_div_long(x, int(q))
        if kind == "whole":
            xd, qd = x.cast("decimal(38,0)"), F.lit(int(q)).cast("decimal(38,0)")
        else:
            xd, qd = x.cast(MEASURE_TYPE), F.lit(int(q)).cast(MEASURE_TYPE)
    else:
        xd, qd = x.cast(MEASURE_TYPE), F.lit(Decimal(repr(q))).cast(MEASURE_TYPE)
    return F.call_function("div", xd - F.pmod(xd, qd), qd).cast("bigint")


def floor_div_long(x: str | Column, divisor: int) -> Column:
    """Exact floor division of a bigint column by a positive whole number, as a bigint."""
    x = as_col(x)
    d = F.lit(int(divisor))
    return F.call_function("div", x - F.pmod(x, d), d).cast("bigint")


def triangular(i: str | Column) -> Column:
    """``i (i + 1) / 2`` in ``decimal(38,0)``, which holds it far past where a bigint overflows."""
    d = as_col(i).cast("decimal(38,0)")
    return F.call_function("div", d * (d + F.lit(1)), F.lit(2).cast("decimal(38,0)")).cast(
        "decimal(38,0)"
    )


def tick_order(ts: str = "timestamp", seq: str = "seq") -> Column:
    """Sort key of ticks: trade time, then recorder sequence. A null time sorts first."""
    return F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"))


def market_symbol(c: str | Column = "symbol") -> Column:
    """Normalised market symbol: surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(as_col(c), r"^\s+|\s+$", ""))


def is_positive_number(c: str | Column) -> Column:
    """True when the value is a number above 0; false for null and NaN."""
    col = as_col(c)
    return F.coalesce((col > 0) & ~F.isnan(col), F.lit(False))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div_long(ms, MS_PER_DAY).cast("int"))


def utc_hour(ms: str | Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(floor_div_long(ms, MS_PER_HOUR), F.lit(24)).cast("int")


def utc_weekday(ms: str | Column) -> Column:
    """UTC ISO weekday, 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(floor_div_long(ms, MS_PER_DAY) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_instant(ms: str | Column) -> Column:
    """Epoch milliseconds as a zone-free timestamp holding the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", as_col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_utc_text(ms: str | Column) -> Column:
    """Epoch milliseconds as ``YYYY-MM-DDTHH:MM:SS.mmmZ`` in UTC."""
    return F.date_format(utc_instant(ms), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def epoch_ms_of(ts: str | Column) -> Column:
    """Whole epoch milliseconds of a timestamp, rounded down."""
    return floor_div_long(F.unix_micros(as_col(ts)), 1000)


def floor_div_by(x: str | Column, quantity: str | Column) -> Column:
    """Exact ``floor(x / quantity)`` for a per-row positive ``quantity`` column, at eight
    decimals, as a bigint. Null when either side is null. A quantity that eight decimals cannot
    hold, because it is too small or too large, is divided by as a double."""
    xd = as_col(x).cast(MEASURE_TYPE)
    qd = F.nullif(as_col(quantity).try_cast(MEASURE_TYPE), F.lit(0).cast(MEASURE_TYPE))
    exact = F.call_function("div", xd - F.pmod(xd, qd), qd).cast("bigint")
    return F.coalesce(exact, F.floor(xd.cast("double") / as_col(quantity).cast("double")))
