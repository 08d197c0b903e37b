"""Zone-free timestamp expressions.

All times in the study are wall-clock times without a zone, so they are kept as
``timestamp_ntz``. Arithmetic on them goes through the microseconds between them and
the epoch, which never consults the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000

# Accepted text layouts: ISO date-time with 'T' or a space, and the short
# month/day/two-digit-year layout with minutes only.
_ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):([0-5]\d)\z"
_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
_SHORT_US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def parse_iso(text: Column | str, sep: str = "[T ]") -> Column:
    """Strict ``YYYY-MM-DD?hh:mm:ss`` to ``timestamp_ntz``; null when it does not parse.

    ``sep`` is a regex class for the date/time separator ('T', ' ' or both).
    """
    t = _col(text)
    pattern = _ISO_PATTERN.replace("[T ]", sep)
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def parse_date_start(text: Column | str) -> Column:
    """Strict ``YYYY-MM-DD`` to midnight of that day as ``timestamp_ntz``."""
    t = _col(text)
    parts = [_part(t, _DATE_PATTERN, i) for i in range(1, 4)]
    return F.when(
        t.rlike(_DATE_PATTERN),
        F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")),
    )


def parse_short_us(text: Column | str) -> Column:
    """Strict ``M/D/YY H:MM`` (two-digit years are 20YY) to ``timestamp_ntz``."""
    t = _col(text)
    month, day, year, hour, minute = [_part(t, _SHORT_US_PATTERN, i) for i in range(1, 6)]
    return F.when(
        t.rlike(_SHORT_US_PATTERN),
        F.try_make_timestamp_ntz(year + 2000, month, day, hour, minute, F.lit(0).cast("decimal(16,6)")),
    )


def combine_date_clock(date_text: Column | str, clock_text: Column | str) -> Column:
    """``date + ' ' + clock`` parsed; null if either part is null or malformed."""
    return parse_iso(F.concat(_col(date_text), F.lit(" "), _col(clock_text)), sep=" ")


def to_micros(ts: Column | str) -> Column:
    """Epoch microseconds of a ``timestamp_ntz`` (zone-free)."""
    # The time stands here once: Spark would parse a text again for every further mention.
    since = _col(ts).cast("timestamp_ntz") - F.expr(EPOCH_NTZ)
    return F.call_function("div", since, F.expr("INTERVAL '0.000001' SECOND"))


def from_micros(micros: Column | str) -> Column:
    """``timestamp_ntz`` from epoch microseconds (zone-free)."""
    return F.timestamp_add("MICROSECOND", _col(micros).cast("long"), F.expr(EPOCH_NTZ))


def add_days(ts: Column | str, days: Column | str | int) -> Column:
    d = F.lit(days) if isinstance(days, int) else _col(days)
    return F.timestamp_add("DAY", d, _col(ts))


def add_seconds(ts: Column | str, seconds: Column | int | float) -> Column:
    micros = F.lit(int(round(seconds * MICROS_PER_SECOND))) if isinstance(seconds, (int, float)) else (
        _col(seconds) * MICROS_PER_SECOND
    ).cast("long")
    return F.timestamp_add("MICROSECOND", micros, _col(ts))


def round_half_even(value: Column, step: int) -> Column:
    """Round a long to the nearest multiple of ``step``; exact halves go to the even multiple."""
    r = F.pmod(value, F.lit(step))
    base = value - r
    odd_multiple = F.pmod(base, F.lit(2 * step)) == step
    up = (r * 2 > step) | ((r * 2 == step) & odd_multiple)
    return (base + F.when(up, F.lit(step)).otherwise(F.lit(0))).cast("long")


def round_time(ts: Column | str, seconds: int) -> Column:
    """Nearest multiple of ``seconds`` since the epoch, halves to even."""
    return from_micros(round_half_even(to_micros(ts), seconds * MICROS_PER_SECOND))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Hour, day of week (Monday = 0), quarter, month, year and day of year."""
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "dayofweek": F.weekday(t).cast("int"),
        "quarter": F.quarter(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "dayofyear": F.dayofyear(t).cast("int"),
    }
