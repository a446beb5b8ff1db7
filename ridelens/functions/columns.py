"""Scalar Column expressions: text to numbers and times, calendar parts, durations.

Times are handled as ``timestamp_ntz`` clock readings throughout. Text is parsed
by pulling the date and time parts out with regular expressions and building the
value with ``try_make_timestamp_ntz``, which keeps the result independent of the
session time zone and turns impossible values (month 13, hour 25) into NULL
instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; Spark treats NaN as a value, the data means 'missing'."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def to_number(col: str | Column) -> Column:
    """Text (or any value) to double; junk, missing tokens and NaN become NULL."""
    return nan_to_null(F.trim(_c(col).cast("string")).try_cast("double"))


def _seconds(sec: Column, frac: Column) -> Column:
    """Seconds text plus optional fraction text ('.1230') as decimal(8, 6)."""
    whole = F.when(sec == "", F.lit("0")).otherwise(sec)
    digits = F.substring(F.concat(F.regexp_replace(frac, r"^\.", ""), F.lit("000000")), 1, 6)
    text = F.concat(whole, F.lit("."), digits)
    return text.try_cast("decimal(8,6)")


def _make_ntz(y, mo, d, h, mi, sec, frac) -> Column:
    seconds = _seconds(sec, frac)
    return F.when(
        seconds < 60,
        F.try_make_timestamp_ntz(
            y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
            h.try_cast("int"), mi.try_cast("int"), seconds,
        ),
    )


# The three text forms of the older trip export, month first for the US forms.
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?$"
US_SECONDS_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
US_MINUTES_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def _iso_form(c: Column) -> Column:
    # Fixed positions: yyyy-MM-dd HH:mm:ss[.fraction]
    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length)

    return F.when(
        c.rlike(ISO_TIME),
        _make_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2),
                  F.substring(c, 20, 10)),
    )


def _us_parts(c: Column):
    """Month, day, year, hour, minute[, second] of a US form, from one split."""
    parts = F.split(c, "[/ :]")

    def part(i: int) -> Column:
        return parts.getItem(i)

    return part


def _us_seconds_form(c: Column) -> Column:
    g = _us_parts(c)
    return F.when(c.rlike(US_SECONDS_TIME), _make_ntz(g(2), g(0), g(1), g(3), g(4), g(5), F.lit("")))


def _us_minutes_form(c: Column) -> Column:
    g = _us_parts(c)
    return F.when(
        c.rlike(US_MINUTES_TIME), _make_ntz(g(2), g(0), g(1), g(3), g(4), F.lit(""), F.lit(""))
    )


def parse_legacy_time(col: str | Column) -> Column:
    """Parse an older-export time in any of its three forms; other text gives NULL.

    Forms: ``2022-03-04 08:15:22.1230`` (fraction optional), ``3/4/2022 08:15:22``
    and ``3/4/2022 8:15``.
    """
    c = _c(col)
    return F.coalesce(_iso_form(c), _us_seconds_form(c), _us_minutes_form(c))


def legacy_time_form(col: str | Column) -> Column:
    """Name the text form of an older-export time: iso, us_seconds, us_minutes or bad.

    A value only counts as a form when it also parses to a real time, so
    ``2022-13-45 25:61:00`` is bad.
    """
    c = _c(col)
    return (
        F.when(_iso_form(c).isNotNull(), F.lit("iso"))
        .when(_us_seconds_form(c).isNotNull(), F.lit("us_seconds"))
        .when(_us_minutes_form(c).isNotNull(), F.lit("us_minutes"))
        .otherwise(F.lit("bad"))
    )


# Lenient forms used for CSV input: ISO date with optional time, 'T' or space,
# optional fraction and optional UTC offset; or US month-first date and time.
GENERAL_ISO_TIME = (
    r"^\s*(\d{4}-\d{1,2}-\d{1,2}(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)"
    r"\s*(Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
)
GENERAL_US_TIME = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?\s*$"


def _offset_minutes(text: Column) -> Column:
    """Minutes of a UTC offset such as ``+05:30``, ``-0530`` or ``+05``; 0 for ``Z`` or none."""
    digits = F.rpad(F.replace(text, F.lit(":"), F.lit("")), 5, "0").try_cast("int")
    # 530 stands for five hours and thirty minutes.
    return F.coalesce(digits - 40 * (digits / 100).cast("int"), F.lit(0))


def parse_timestamp(col: str | Column, formats=()) -> Column:
    """Text to a UTC clock reading (``timestamp_ntz``); junk becomes NULL.

    Text without an offset keeps its clock reading; text with an offset (or ``Z``)
    is shifted to UTC. ``formats`` are extra Spark datetime patterns tried first;
    those are read in the session time zone, so keep it at UTC for them.
    """
    c = F.trim(_c(col).cast("string"))
    explicit = [F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") for fmt in formats]
    # Casts keep the generated code short. Spark puts all columns of a projection into one
    # method, and the JVM never compiles a method of more than 8,000 bytes.
    common = F.when(c.rlike(ISO_TIME), c.try_cast("timestamp_ntz"))
    general = F.regexp_replace(c, GENERAL_US_TIME, "$3-$1-$2 $4")
    local = F.regexp_extract(general, GENERAL_ISO_TIME, 1).try_cast("timestamp_ntz")
    offset = _offset_minutes(F.regexp_extract(general, GENERAL_ISO_TIME, 2))
    return F.coalesce(*explicit, common, F.timestamp_add("MINUTE", -offset, local))


def trip_date(ts: str | Column) -> Column:
    """Calendar date of a clock reading, with no zone shift."""
    return F.to_date(_c(ts))


def parse_date(col: str | Column, strict: bool = False) -> Column:
    """Parse ``2022-01-01`` or ``2022-01-01T00:00:00`` to a date.

    With ``strict`` a bad value raises; otherwise it becomes NULL.
    """
    c = F.trim(_c(col).cast("string"))
    if strict:
        return c.cast("date")
    # A cast alone also takes a bare year, and any text after the day.
    whole = c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$")
    return F.when(whole, c.try_cast("date"))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Signed, fractional minutes from start to end, from microseconds."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / MICROS_PER_MINUTE


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0 to 23 of the clock reading."""
    return F.hour(_c(ts))


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday; false when the time is missing."""
    return F.coalesce(F.dayofweek(_c(ts)).isin(1, 7), F.lit(False))


def day_type(ts: str | Column) -> Column:
    """'weekend' or 'weekday'; a missing time counts as a weekday."""
    return F.when(is_weekend(ts), F.lit("weekend")).otherwise(F.lit("weekday"))


def scale_temperature(col: str | Column, divisor: float) -> Column:
    """Convert stored temperatures, e.g. tenths of a degree with ``divisor=10``."""
    return _c(col).cast("double") / F.lit(float(divisor))


def row_mean(*cols: str | Column) -> Column:
    """Mean across columns, skipping NULLs; NULL when all are NULL."""
    cs = [_c(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs[1:]), F.coalesce(cs[0], F.lit(0.0)))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cs[1:]),
                F.when(cs[0].isNotNull(), 1).otherwise(0))
    return F.try_divide(total, count)
