"""Event time parsing, formatting and date part extraction.

Date parts are computed from epoch time, so all results are in UTC regardless of the session or
system time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex components of an ISO-8601 timestamp.
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because Spark's cast is more lenient: it parses ``10:00`` as a
    time on the current date and ``1234`` as a year.
    """
    text = as_column(text)
    with_seconds = F.regexp_replace(text, _MINUTE_PATTERN, "$0:00")
    normalized = (
        F.when(text.rlike(rf"{_SECOND_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_SECOND_PATTERN}{_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"{_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(rf"{_MINUTE_PATTERN}{_OFFSET_PATTERN}\z"), with_seconds)
    )
    return normalized.try_cast("timestamp")


def format_event_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with no offset and zero or six fractional digits."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.pmod(F.unix_micros(timestamp), F.lit(to_micros(DAY))),
        utc_date(timestamp).cast("timestamp_ntz"),
    )
    text = F.translate(utc_ntz.cast("string"), " ", "T")
    date_time = F.substring_index(text, ".", 1)
    fraction = F.substring_index(text, ".", -1)
    padded = F.concat_ws(".", date_time, F.rpad(fraction, 6, "0"))
    return F.when(text.contains("."), padded).otherwise(text)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def is_within(start: ColumnOrName, end: ColumnOrName, duration: timedelta) -> Column:
    """Check whether ``end`` is at most ``duration`` after ``start``."""
    return micros_between(start, end) <= to_micros(duration)


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``duration``, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def slot_start(timestamp: ColumnOrName, window_size: timedelta) -> Column:
    """Return the start of the tumbling window of ``window_size`` that contains ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_size)))
    )


def midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on ``day``."""
    return F.lit(datetime.combine(day, time(), UTC))


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")


def epoch_days_around(timestamp: ColumnOrName, tolerance: timedelta) -> Column:
    """Return the :func:`epoch_day` of every day within ``tolerance`` of the timestamp."""
    return F.sequence(
        epoch_day(shift_time(timestamp, -tolerance)),
        epoch_day(shift_time(timestamp, tolerance)),
    )


def utc_date(timestamp: ColumnOrName, unit: str = "day") -> Column:
    """Return the UTC date, truncated to the ``day``, ``week`` (starting Monday) or ``month``."""
    day = F.date_from_unix_date(epoch_day(timestamp))
    return day if unit == "day" else F.trunc(day, unit)


def truncate_time(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate like :func:`utc_date`, but return a timestamp."""
    return F.timestamp_micros(
        F.unix_date(utc_date(timestamp, unit)) * F.lit(to_micros(DAY))
    )


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()), F.lit(24))


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(utc_date(timestamp)) - 1).cast("long")
