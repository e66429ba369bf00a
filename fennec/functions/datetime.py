"""Date and time Column functions.

All of them work on ``timestamp_ntz`` values, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DAY_FIRST_FORMAT = "d-M-yyyy"


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    """Fail the job when a non-null input did not parse."""
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw.cast("string")))
                  ).otherwise(parsed)


def parse_timestamp(col: Column | str) -> Column:
    """Parse text such as ``2016-03-12 15:07:12`` to a zone-less timestamp; bad text is an error.

    The session time zone plays no part, so hours that a clock change skips stay as written.
    """
    raw = F.col(col) if isinstance(col, str) else col
    parsed = F.when(raw.rlike(TIMESTAMP_PATTERN), raw.try_cast("timestamp_ntz"))
    return _strict(parsed, raw, "timestamp")


def parse_day_first(col: Column | str) -> Column:
    """Parse day-month-year text, padded or not (``1-2-2016`` is 1 February 2016)."""
    raw = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(raw, DAY_FIRST_FORMAT)
    return _strict(parsed, raw, "day-month-year date")


def iso_weekday(ts: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(ts) + 1).cast("int")


def monday_week(ts: Column | str) -> Column:
    """Week of the year with weeks starting on Monday, 0 to 53.

    Days before the year's first Monday are week 0 (2016-01-01 is week 0,
    2016-01-04 week 1), unlike ISO ``weekofyear``.
    """
    return F.floor((F.dayofyear(ts) + 6 - F.weekday(ts)) / 7).cast("int")


def date_key(ts: Column | str) -> Column:
    """Calendar day of a timestamp, used as a join key to daily tables."""
    return F.to_date(ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 to a zone-less timestamp, fractions cut off."""
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp."""
    fraction = F.extract(F.lit("SECOND"), F.col(ts) if isinstance(ts, str) else ts) % 1
    return epoch_seconds(ts) * 1_000_000 + (fraction * 1_000_000).cast("bigint")


CALENDAR_PARTS = ("year", "month", "day", "hour", "minute", "second", "weekday", "week", "date")


def calendar_part(ts: Column | str, part: str) -> Column:
    """One named calendar part of a timestamp."""
    funcs = {
        "year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour,
        "minute": F.minute, "second": F.second, "weekday": iso_weekday,
        "week": monday_week, "date": date_key,
    }
    value = funcs[part](ts)
    return value if part == "date" else value.cast("int")


def calendar_parts(ts: Column | str, parts=CALENDAR_PARTS) -> dict[str, Column]:
    """Named calendar parts, ready for ``withColumns`` or ``select``."""
    return {p: calendar_part(ts, p) for p in parts}
