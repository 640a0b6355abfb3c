"""Date and time-of-day expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatgauge.settings import BUSINESS_UTC_OFFSET

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_date(text: Column) -> Column:
    """Parse a well-formed year-month-day string as a date."""
    return text.try_cast("date")


def is_malformed_date(text: Column, parsed: Column | None = None) -> Column:
    """Return true if the string is not a valid year-month-day date. Null is not considered malformed.

    Pass ``parsed`` to reuse an existing ``parse_date`` result.
    """
    parsed = parse_date(text) if parsed is None else parsed
    return text.isNotNull() & (~text.rlike(DATE_PATTERN) | parsed.isNull())


def is_malformed_time(text: Column) -> Column:
    """Return true if the string is not a time from 0:00 to 23:59. Null is not considered malformed."""
    return text.isNotNull() & ~text.rlike(TIME_PATTERN)


def padded_time(time: Column) -> Column:
    """Zero-pad a well-formed time string to HH:MM."""
    return F.lpad(time, 5, "0")


def _hour(time: Column) -> Column:
    return F.substring_index(time, ":", 1).try_cast("long")


def minute_of_day(time: Column) -> Column:
    """Convert a well-formed time string to minutes since midnight."""
    return _hour(time) * 60 + F.substring_index(time, ":", -1).try_cast("long")


def departure_hour(time: Column) -> Column:
    """Return the departure hour bin, from 1 to 23. Hour 0 has few flights, so it is merged into hour 1."""
    hour = _hour(time)
    return F.when(hour == 0, 1).otherwise(hour)


def advance_purchase(
    departure_date: Column | str, observation_date: Column | str
) -> Column:
    """Return the number of days from observation to departure (``ap``). Larger values mean earlier observations."""
    return F.datediff(departure_date, observation_date).cast("long")


def calendar_features(departure_date: Column | str) -> dict[str, Column]:
    """Return the ISO weekday (Monday = 1, Sunday = 7) and the zero-padded month ('01' to '12')."""
    return {
        "day": (F.weekday(departure_date) + 1).cast("long"),
        "month": F.lpad(F.month(departure_date).cast("string"), 2, "0"),
    }


def business_date(instant: Column | str) -> Column:
    """Convert a timestamp to its calendar date at the business UTC offset."""
    micros = (
        F.unix_micros(instant)
        + int(BUSINESS_UTC_OFFSET.total_seconds()) * MICROS_PER_SECOND
    )
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
