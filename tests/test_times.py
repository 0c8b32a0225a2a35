"""Tests that timestamps are parsed, formatted and truncated in UTC even with a non-UTC session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from tests.builders import NOON, at, table
from tests.compare import sorted_rows
from threadmill.functions import times


def apply(spark, column_fn, data_type, inputs):
    df = table(spark, f"input {data_type}", [(value,) for value in inputs])
    return dict(sorted_rows(df.withColumn("output", column_fn(F.col("input")))))


def test_iso_format_has_zero_or_six_fractional_digits(spark):
    # The last two fall in the session time zone's DST gap and overlap.
    instants = [
        NOON,
        at(0.5),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
        datetime(2026, 9, 27, 3, 0, tzinfo=UTC),
        datetime(2026, 4, 4, 14, 30, tzinfo=UTC),
    ]
    expected = {
        instant: instant.replace(tzinfo=None).isoformat() for instant in instants
    }
    assert apply(spark, times.iso_text, "timestamp", [*instants, None]) == {
        **expected,
        None: None,
    }


def test_parse_iso_accepts_only_complete_timestamps(spark):
    valid = {
        "2026-05-20T12:00:00": NOON,
        "2026-05-20T12:00:00Z": NOON,
        "2026-05-20T12:00": NOON,
        "2026-05-20T12:00Z": NOON,
        "2026-05-20T14:00+02:00": NOON,
        "2026-05-20T05:00:00.25-07:00": at(0.25),
        "2026-05-20T17:30:00+0530": NOON,
        "2026-05-20T12:00:00.123456789Z": at(microseconds=123456),
    }
    invalid = [
        "2026",
        "2026-05-20",
        "2026-02-30T12:00:00",
        "2026-05-20T12:00:00 CET",
        "2026-05-20T12:00:00\n",
        "",
    ]
    assert apply(
        spark, times.parse_iso, "string", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_pre_epoch_timestamps_round_down(spark):
    instant = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    assert apply(spark, times.utc_date, "timestamp", [instant]) == {
        instant: date(1969, 12, 31)
    }
    window_starts = apply(
        spark,
        lambda column: times.floor_time(column, timedelta(minutes=5)),
        "timestamp",
        [instant],
    )
    assert window_starts == {instant: datetime(1969, 12, 31, 23, 55, tzinfo=UTC)}


def test_out_of_range_epoch_millis_return_null(spark):
    expected = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC),
        253_402_300_800_000: None,
        2**63 - 1: None,
    }
    assert apply(spark, times.from_epoch_millis, "bigint", expected) == expected


def test_floor_division_is_exact_beyond_double_precision(spark):
    values = [-1, 0, 2**62 - 1, 999_999]
    assert apply(
        spark, lambda column: times.floor_div(column, 10), "bigint", values
    ) == {v: v // 10 for v in values}
