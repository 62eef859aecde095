"""Number, date and ratio rules of the call reports, as built-in column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgauge.functions.text import _col, ustrip

# A plain decimal number with an optional exponent, ASCII digits only. Anything
# else (decimal commas, "n/a", "NaN", "inf", "1d", "8/10", words) is not a number.
# \z is the very end: $ would also match before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Accepted call-date layouts: (shape, date pattern, date-time pattern).
DATE_LAYOUTS: list[tuple[str, str, str]] = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$", "dd.MM.yyyy", "dd.MM.yyyy HH:mm:ss"),
]

# Spreadsheet day serials count days after this instant.
SERIAL_EPOCH = "1899-12-30 00:00:00"
SERIAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# The first day serial after 9999-12-31.
SERIAL_END = 2958466


def parse_number(c: Column | str) -> Column:
    """The stripped text as a double when it is a plain number, else NULL.

    Most cells already hold a bare number, so they are matched first without
    stripping; only the rest pay for the white-space removal. A number too large
    for a double is missing, as infinity would spoil every mean.
    """
    raw = _col(c)
    s = ustrip(raw)
    value = F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double")).when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_call_date(c: Column | str) -> Column:
    """A valid calendar date in one of the accepted layouts, optionally with a time; else NULL."""
    s = _col(c)
    expr = None
    for shape, date_fmt, ts_fmt in DATE_LAYOUTS:
        parsed = F.when(
            F.length(s) > 10, F.try_to_timestamp(s, F.lit(ts_fmt))
        ).otherwise(F.try_to_timestamp(s, F.lit(date_fmt)))
        cond = s.rlike(shape)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return F.to_date(expr)


def parse_cell_timestamp(c: Column | str) -> Column:
    """A workbook date cell as a timestamp without time zone.

    Text 'yyyy-MM-dd HH:mm:ss' is read as written; a plain non-negative decimal
    is a day serial after 1899-12-30, its fraction the time of day, rounded to
    the nearest second. Anything else is NULL.
    """
    s = _col(c)
    days = s.try_cast("decimal(38,10)")
    seconds = F.round(F.when(days < SERIAL_END, days) * F.lit(86400), 0).cast("long")
    serial_ts = F.to_timestamp_ntz(F.lit(SERIAL_EPOCH)) + F.make_dt_interval(secs=seconds)
    # Read as wall-clock time, so no session time zone can shift it.
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), s.try_cast("timestamp_ntz"))
        .when(s.rlike(SERIAL_PATTERN), serial_ts)
    )


def pct(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100, 0 when whole is 0 (headline figures)."""
    return F.coalesce(F.try_divide(_col(part).cast("double"), _col(whole)) * 100.0, F.lit(0.0))


def pct_or_null(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100, NULL when whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole)) * 100.0


def round_tenth(x: Column | str) -> Column:
    """Round to one decimal, halves to the even tenth: rint(x * 10) / 10."""
    return F.rint(_col(x) * 10.0) / 10.0


def rounded_pct(part: Column | str, whole: Column | str) -> Column:
    """Table conversion: part / whole * 100 rounded to a tenth; NULL when whole is 0."""
    return round_tenth(pct_or_null(part, whole))


# Microseconds from 0001-01-01 to 1970-01-01, so any timestamp maps to a non-negative count.
_MICROS_BEFORE_EPOCH = Decimal(62135596800000000)
_LONG_OFFSET = Decimal(2**63)  # maps any bigint to a non-negative number
_SHIFT = Decimal(10**20)  # room for the shifted export_id


def _dec(value: Decimal) -> Column:
    return F.lit(value).cast("decimal(38,0)")


def version_key(started_at: Column | str, export_id: Column | str) -> Column:
    """One decimal that orders exports by start time, then export_id.

    Packing both into a single fixed-width number lets ``max``/``min`` run as a
    hash aggregate (a struct-valued maximum would need a sort aggregate).
    """
    # Wall-clock microseconds since 0001-01-01, computed from the fields of a
    # timestamp without time zone, so no session time zone enters the order.
    ts = _col(started_at).cast("timestamp_ntz")
    seconds_of_day = (
        F.hour(ts).cast("decimal(38,6)") * 3600 + F.minute(ts).cast("decimal(38,6)") * 60 + F.date_part(F.lit("SECOND"), ts)
    )
    micros = (
        F.unix_date(F.to_date(ts)).cast("decimal(38,0)") * _dec(Decimal(86_400_000_000))
        + (seconds_of_day * 1_000_000).cast("decimal(38,0)")
        + _dec(_MICROS_BEFORE_EPOCH)
    )
    ident = _col(export_id).cast("decimal(38,0)") + _dec(_LONG_OFFSET)
    return (micros * _dec(_SHIFT) + ident).cast("decimal(38,0)")


def export_of_version(key: Column | str) -> Column:
    """The export_id packed into a ``version_key``."""
    return (F.pmod(_col(key), _dec(_SHIFT)) - _dec(_LONG_OFFSET)).cast("long")
