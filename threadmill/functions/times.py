"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DASHBOARD_WINDOW = timedelta(minutes=5)

# ISO-8601 patterns: minute precision, second precision with an optional fraction, and the zone suffix for either.
_ISO_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_DATE_TIME = rf"{_ISO_MINUTE}:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_TIMESTAMP_RANGE_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def floor_to(value: Column, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Unlike `floor(a / b)`, this is exact for 64-bit values."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{duration.total_seconds():f} seconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def floor_time(time: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of length `duration` that contains `time`."""
    return F.timestamp_micros(floor_to(F.unix_micros(time), to_micros(duration)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(time), to_micros(timedelta(days=1))).cast("int")
    )


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as UTC `YYYY-MM-DDTHH:MM:SS` with no zone, adding six fractional digits if nonzero."""
    epoch_micros = F.unix_micros(time)
    utc_ntz = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    text = F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(epoch_micros % 1_000_000 == 0, text).otherwise(F.rpad(text, 26, "0"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 date and time, assuming UTC if it has no zone. Invalid input returns null.

    A plain cast would also accept bare dates, bare years and zone names.
    """
    text_with_zone = (
        F.when(text.rlike(rf"\A{_ISO_DATE_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{_ISO_DATE_TIME}{_ISO_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_ISO_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"\A{_ISO_MINUTE}{_ISO_ZONE}\z"),
            F.regexp_replace(text, _ISO_MINUTE, "$0:00"),
        )
    )
    return text_with_zone.try_cast("timestamp")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(millis.between(*_TIMESTAMP_RANGE_MILLIS), millis))


def valid_timestamp_or_null(time: Column) -> Column:
    """Return `time`, or null if it is outside the years 1 to 9999."""
    return F.when(F.unix_millis(time).between(*_TIMESTAMP_RANGE_MILLIS), time)
