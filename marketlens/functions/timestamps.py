"""Column expressions for the export's text timestamps and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text layout: YYYY-MM-DD HH:MM:SS.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Weekday names, Monday first, as the marketplace reports print them.
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Text → ``timestamp_ntz``; anything but a real ``YYYY-MM-DD HH:MM:SS`` time is null.

    The layout check rejects other spellings that a lenient cast would take
    (``T`` separators, fractions, one-digit months); ``try_cast`` then rejects
    impossible calendar values (Feb 30, month 0, hour 24) without raising.
    No zone is applied, so values never shift.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_valid_timestamp_text(c) -> Column:
    """True when the text parses under :func:`parse_timestamp` (null stays null)."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_timestamp(c).isNotNull())


def seconds_between(end, start) -> Column:
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end``, floored: −2 h counts as −1 day.

    Differs on purpose from ``datediff`` (calendar dates) and from
    ``timestampdiff(DAY)`` (truncates toward zero).
    """
    s = seconds_between(end, start)
    return F.floor(s / F.lit(SECONDS_PER_DAY)).cast("bigint")


def weekday(ts) -> Column:
    """0 = Monday … 6 = Sunday."""
    return F.weekday(_col(ts))


def weekday_name(ts, names=WEEKDAY_NAMES) -> Column:
    arr = F.array(*[F.lit(n) for n in names])
    wd = weekday(ts)
    return F.when(wd.isNotNull(), F.element_at(arr, (wd + 1).cast("int")))


def is_weekend(ts) -> Column:
    """1 on Saturday or Sunday, else 0; a null timestamp gives 0."""
    return F.when(weekday(ts) >= 5, F.lit(1)).otherwise(F.lit(0))


def year_month(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def percent(part, whole) -> Column:
    """``part / whole × 100`` rounded to two places, halves to even."""
    return F.rint(F.try_divide(_col(part).cast("double") * 10000.0, _col(whole).cast("double"))) / 100.0


def round_half_even(c, digits: int) -> Column:
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * scale) / scale
