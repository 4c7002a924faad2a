"""Time keys, exact rounding and text cleaning as built-in Column expressions.

Every time helper works on absolute instants (microseconds since the epoch), so
results do not depend on the session time zone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(text: str) -> Column:
    """An instant literal from ISO text with an offset, e.g. ``2025-09-01T00:00:00Z``."""
    return F.lit(text).cast("timestamp")


def epoch_micros_ntz(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp (``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(ts))


def floor_micros(ts, unit_micros: int) -> Column:
    """Start of the ``unit_micros``-wide interval holding ``ts``, aligned to the epoch."""
    m = F.unix_micros(col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def bucket_of(ts, unit_micros: int) -> Column:
    """Index of the epoch-aligned interval of width ``unit_micros`` holding ``ts``."""
    m = F.unix_micros(col(ts))
    return ((m - F.pmod(m, F.lit(unit_micros))) / F.lit(unit_micros)).cast("long")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(bucket_of(ts, MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC clock hour of an instant."""
    return floor_micros(ts, MICROS_PER_HOUR)


def whole_second(ts) -> Column:
    """An instant truncated to the whole second."""
    return floor_micros(ts, MICROS_PER_SECOND)


def date_key(d) -> Column:
    """A date as the integer YYYYMMDD."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(d) -> Column:
    """English weekday name right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(col(d), "EEEE"), 9, " ")


def micros_text(ts) -> Column:
    """An instant as the decimal text of its microseconds since the epoch."""
    return F.unix_micros(col(ts)).cast("string")


def seconds_between(end, start) -> Column:
    """Fractional seconds from ``start`` to ``end`` with microsecond precision."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_SECOND))


def strip_white(c) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")


def half_up_ratio(num, den, scale: int = 2, precision: int = 12) -> Column:
    """``round(num / den, scale)`` with halves away from zero, exact for integral inputs.

    Computed in integer arithmetic, so no floating-point or double rounding creeps in.
    NULL when ``den`` is 0 or NULL. Returns ``decimal(precision, scale)``.
    """
    num, den = col(num).cast("decimal(28,0)"), col(den).cast("decimal(20,0)")
    factor = 10 ** scale
    units = (F.abs(num) * F.lit(2 * factor) + den).cast("decimal(38,0)")
    two_den = den * 2
    quotient = ((units - F.pmod(units, two_den)).cast("decimal(38,0)")
                / two_den.cast("decimal(38,0)")).cast("decimal(38,0)")
    value = F.signum(num).cast("decimal(1,0)") * quotient * F.lit(Decimal(1).scaleb(-scale))
    return F.when(den > 0, value.cast(f"decimal({precision},{scale})"))


def mean_half_up(value, scale: int = 2, precision: int = 12) -> Column:
    """Aggregate: mean of an integral column rounded half up to ``scale`` places."""
    return half_up_ratio(F.sum(col(value)), F.count(col(value)), scale, precision)


def percent_half_up(part, whole, scale: int = 2, precision: int = 10) -> Column:
    """``100 * part / whole`` rounded half up to ``scale`` places."""
    return half_up_ratio(col(part).cast("decimal(20,0)") * 100, whole, scale, precision)
