"""Calendar keys of a reading time.

Reading times are ``timestamp_ntz`` wall-clock values.  Every key here is
built from field extraction (``year``, ``month``, ``hour`` ...), casts to
``date`` and ``make_timestamp_ntz``, which never consult the session time
zone, so results are the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.numeric import col

# Full English weekday names, Sunday first (weekday number 0 to 6).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def day(ts: Column | str) -> Column:
    """The written calendar date of a reading time."""
    return col(ts).cast("date")


def day_start(ts: Column | str) -> Column:
    """Midnight of the reading's date, as ``timestamp_ntz``."""
    return day(ts).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The reading time truncated to its hour by the written clock value."""
    c = col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of the written date.

    Joining the digits is much cheaper than a format string, which only years without four digits need.
    """
    c = col(ts)
    digits = F.concat(F.year(c).cast("string"), F.lit("-"), F.lpad(F.month(c).cast("string"), 2, "0"))
    return F.when(F.year(c).between(1000, 9999), digits).otherwise(F.format_string("%04d-%02d", F.year(c), F.month(c)))


def month_start(ts: Column | str) -> Column:
    """First day of the reading's month: a cheap grouping key that sorts like ``month_label``."""
    c = col(ts)
    return F.make_date(F.year(c), F.month(c), F.lit(1))


def month_text(month: Column | str) -> Column:
    """``yyyy-MM`` of a month's first day; format after grouping, on one row per month."""
    c = col(month)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def week_key(ts: Column | str) -> Column:
    """``year * 100 + WW`` for Monday-start weeks numbered within the calendar year.

    ``WW = floor((day_of_year + 6 - weekday) / 7)`` with Monday as weekday 0, so
    days before the year's first Monday fall in week ``00``.  An integer
    grouping key that sorts like the ``YYYY-WW`` label (see ``week_text``).
    """
    d = day(ts)
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7))
    return (F.year(d) * F.lit(100) + week).cast("int")


def week_text(key: Column | str) -> Column:
    """``YYYY-WW`` of a ``week_key``; format after grouping, on one row per week."""
    k = col(key)
    return F.format_string("%04d-%02d", F.floor(k / F.lit(100)).cast("int"), (k % F.lit(100)).cast("int"))


def dow_number(ts: Column | str) -> Column:
    """Weekday of the written date, Sunday 0 to Saturday 6."""
    return (F.dayofweek(day(ts)) - F.lit(1)).cast("long")


def dow_name(dow: Column | str) -> Column:
    """Full English weekday name of a weekday number (Sunday 0)."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, col(dow).cast("int") + F.lit(1))


def is_weekend(ts: Column | str) -> Column:
    return dow_number(ts).isin(0, 6)


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(col(ts)).cast("long")


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Clock hours from one hour start to another, whatever the session's time zone skips or repeats."""
    start, end = (F.col(t) if isinstance(t, str) else t for t in (start, end))
    return (F.date_diff(end, start) * 24 + F.hour(end) - F.hour(start)).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one zone-free time to another, whatever the session's time zone skips or repeats."""
    start, end = (F.col(t) if isinstance(t, str) else t for t in (start, end))

    def of_day(ts: Column) -> Column:
        seconds = F.extract(F.lit("SECOND"), ts) * 1_000_000
        return (F.hour(ts) * 60 + F.minute(ts)).cast("long") * 60_000_000 + seconds.cast("long")

    return F.date_diff(end, start).cast("long") * 86_400_000_000 + of_day(end) - of_day(start)
