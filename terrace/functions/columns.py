"""Column expressions shared by the jobs.

Every helper returns a ``Column`` built from Spark's built-in functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Date texts the retail export uses: US month/day/year without leading zeros,
# then ISO year-month-day.
RETAIL_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")


def as_date(value) -> dt.date:
    """A ``date`` from a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, a date or ISO text, whatever the time zones."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(c: ColumnOrName) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as that instant in UTC (a TIMESTAMP), independent of the session zone.

    Streaming watermarks and event-time windows need TIMESTAMP columns; this
    keeps daily windows on wall-clock midnights.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH_NTZ), _col(c)))


def instant_to_ntz(c: ColumnOrName) -> Column:
    """The inverse of ``ntz_to_instant``: a UTC instant as a wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), ntz_literal(_EPOCH_NTZ))


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- calendar


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """Calendar year, month and quarter of a date or timestamp, as integers."""
    c = _col(c)
    return {"year": F.year(c), "month": F.month(c), "quarter": F.quarter(c)}


def month_name(c: ColumnOrName) -> Column:
    """Full English month name, e.g. ``September``."""
    return F.date_format(_col(c), "MMMM")


def parse_date_text(c: ColumnOrName, formats: Iterable[str] = RETAIL_DATE_FORMATS) -> Column:
    """Parse date text with the first format that fits, as a midnight TIMESTAMP_NTZ.

    Text that fits no format (including text with surrounding spaces or an
    impossible calendar date) gives NULL; callers decide whether that rejects
    the row.
    """
    c = _col(c)
    parsed = [F.try_to_date(c, fmt) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed whole days from ``start`` to ``end``, floored (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


# ---------------------------------------------------------------- money


def profit(revenue: ColumnOrName = "revenue", cost: ColumnOrName = "cost") -> Column:
    """Revenue minus cost; a NULL operand gives NULL."""
    return _col(revenue) - _col(cost)


# Below these magnitudes (in currency units) the quotient is formed in exact
# integer-valued doubles; larger values take the decimal path.
_FAST_NUMERATOR_LIMIT = 2_000_000_000
_FAST_DENOMINATOR_LIMIT = 20_000_000_000_000


def ratio_pct_half_up(
    num: ColumnOrName,
    den: ColumnOrName,
    result_type: str,
    scale: int = 2,
    operand_scale: int = 2,
) -> Column:
    """``num * 100 / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Both operands are decimals with at most ``operand_scale`` fraction digits
    (money).  The quotient is formed in integer units, so there is no
    intermediate rounding: ``round(num * 100 / den, 2)`` on decimals first rounds
    the quotient to six digits and can then round a second time the wrong way.
    A zero or NULL denominator gives NULL.

    Values of ordinary size are handled as integer units in doubles: every
    intermediate stays below 2^53, where doubles hold integers exactly and the
    floor of the quotient of two such integers is exact.  Larger values use
    38-digit decimals.
    """
    num, den = _col(num), _col(den)
    unit = 10**operand_scale
    den_nz = F.nullif(den, F.lit(0))
    fast = (F.abs(num) < F.lit(_FAST_NUMERATOR_LIMIT)) & (F.abs(den_nz) < F.lit(_FAST_DENOMINATOR_LIMIT))
    # Integer units held in doubles: exact, since every value stays below 2^53.
    n_f = F.rint(num.cast("double") * F.lit(float(unit)))
    d_f = F.rint(den_nz.cast("double") * F.lit(float(unit)))
    top_f = F.abs(n_f) * F.lit(float(2 * 100 * 10**scale)) + F.abs(d_f)
    units_f = F.floor(top_f / (F.abs(d_f) * F.lit(2.0)))
    signed_f = F.when((n_f < 0) != (d_f < 0), -units_f).otherwise(units_f)
    fast_value = (signed_f.cast("double") / F.lit(float(10**scale))).cast(result_type)

    n = (num * F.lit(unit)).cast("decimal(38,0)")
    d = (den_nz * F.lit(unit)).cast("decimal(38,0)")
    twice_d = F.abs(d) * F.lit(2)
    # floor((|n| * 100 * 10^scale + |d| / 2) / |d|) in integers.
    top = F.abs(n) * F.lit(2 * 100 * 10**scale) + F.abs(d)
    units = ((top - top % twice_d) / twice_d).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    slow_value = (signed / F.lit(10**scale)).cast(result_type)
    return F.when(den_nz.isNull() | num.isNull(), F.lit(None).cast(result_type)).when(fast, fast_value).otherwise(
        slow_value
    )


def profit_margin_pct(
    revenue: ColumnOrName = "revenue", cost: ColumnOrName = "cost", result_type: str = "decimal(26,2)"
) -> Column:
    """Profit x 100 / revenue, half-up to two decimals; NULL when revenue is 0 or NULL."""
    return ratio_pct_half_up(profit(revenue, cost), revenue, result_type)


def growth_pct(current: ColumnOrName, previous: ColumnOrName, result_type: str = "decimal(35,2)") -> Column:
    """(current - previous) x 100 / previous, half-up to two decimals.

    NULL when the previous value is NULL or 0; a negative previous value flips
    the sign, as the plain formula does.
    """
    return ratio_pct_half_up(_col(current) - _col(previous), previous, result_type)


def round_half_even(x: ColumnOrName, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals with ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def retail_margin_pct(profit_col: ColumnOrName = "profit", sales: ColumnOrName = "sales") -> Column:
    """Profit / sales x 100, ties-to-even at two decimals; NULL when sales is 0 or NULL."""
    return round_half_even(F.try_divide(_col(profit_col), _col(sales)) * F.lit(100.0))


def revenue_after_discount(sales: ColumnOrName = "sales", discount: ColumnOrName = "discount") -> Column:
    """Sales x (1 - discount), ties-to-even at two decimals."""
    return round_half_even(_col(sales) * (F.lit(1.0) - _col(discount)))


# ---------------------------------------------------------------- flags and text


def is_completed(status: ColumnOrName = "status") -> Column:
    """1 when status is exactly ``completed`` (case and spaces count), else 0, NULL included."""
    return F.when(_col(status) == F.lit("completed"), F.lit(1)).otherwise(F.lit(0))


def is_enterprise(segment: ColumnOrName = "segment") -> Column:
    """True only for segment exactly ``Corporate``; variants and NULL give false."""
    return _col(segment).eqNullSafe(F.lit("Corporate"))


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    """First and last name joined by one space, skipping NULL parts; two NULLs give ''."""
    return F.concat_ws(" ", _col(first), _col(last))
