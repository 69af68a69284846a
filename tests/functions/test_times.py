from datetime import date, timedelta

from cartlake.functions import times
from tests.support.compare import assert_same_rows
from tests.support.shop import at, make_dataframe

PARSEABLE = {
    "2026-01-07T10:00:00.123456": "2026-01-07T10:00:00.123456",
    "2026-01-07 10:00:00": "2026-01-07T10:00:00",
    "2026-01-07T10:00:00.9999999": "2026-01-07T10:00:00.999999",
    "2026-01-07T10:00:00.5Z": "2026-01-07T10:00:00.5",
    "2026-01-07T10:00:00+05:30": "2026-01-07T04:30:00",
    "2026-01-07T23:00:00-0800": "2026-01-08T07:00:00",
    "2026-01-07T10:30": "2026-01-07T10:30:00",
    "2026-01-07T10:30+01:00": "2026-01-07T09:30:00",
    "2026-01-07": "2026-01-07T00:00:00",
    "2026-03-08T02:30:00": "2026-03-08T02:30:00",
}
UNPARSEABLE = [
    None,
    "",
    "now",
    "1234",
    "10:00:00",
    "07/01/2026 10:00",
    "2026-1-7",
    "2026-02-30T10:00:00",
    "2026-01-07T25:00:00",
    "2026-01-07T10:00:00 Europe/Paris",
    "2026-01-07T10:00:00\n",
]


def test_parses_only_iso_timestamps(spark):
    df = make_dataframe(
        spark, "text string", [(text,) for text in [*PARSEABLE, *UNPARSEABLE]]
    )
    expected = [(text, at(utc)) for text, utc in PARSEABLE.items()]
    expected += [(text, None) for text in UNPARSEABLE]
    assert_same_rows(df.select("text", times.parse_event_time("text")), expected)


def test_formats_timestamps_with_six_fractional_digits_or_none(spark):
    texts = [
        "2026-01-07T10:00:00.120000",
        "2026-01-10T00:00:00",
        "1969-12-31T23:59:59.000001",
    ]
    df = make_dataframe(
        spark, "instant timestamp", [(at(text),) for text in texts] + [(None,)]
    )
    expected = [(text,) for text in [*texts, None]]
    assert_same_rows(df.select(times.format_event_time("instant")), expected)


def test_date_parts_use_utc(spark):
    sunday = at("2026-03-01T00:10")
    before_epoch = at("1969-12-31T23:59:59.5")
    actual_df = make_dataframe(
        spark, "t timestamp", [(sunday,), (before_epoch,), (None,)]
    ).select(
        times.truncate_time("t", "day"),
        times.truncate_time("t", "month"),
        times.utc_date("t", "week"),
        times.hour_of_day("t"),
        times.day_of_week("t"),
        times.slot_start("t", timedelta(minutes=30)),
    )
    expected = [
        (at("2026-03-01"), at("2026-03-01"), date(2026, 2, 23), 0, 0, at("2026-03-01")),
        (
            at("1969-12-31"),
            at("1969-12-01"),
            date(1969, 12, 29),
            23,
            3,
            at("1969-12-31T23:30"),
        ),
        (None,) * 6,
    ]
    assert_same_rows(actual_df, expected)


def test_day_shift_adds_24_hours_across_dst_transition(spark):
    df = make_dataframe(spark, "t timestamp", [(at("2026-03-07T12:00"),)])
    assert_same_rows(
        df.select(times.shift_time("t", times.DAY)), [(at("2026-03-08T12:00"),)]
    )
