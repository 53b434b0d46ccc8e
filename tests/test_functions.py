"""Test column expressions in a session whose time zone has a large UTC offset."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_tuples
from turnout.functions.columns import mean_in_any_order
from turnout.functions.parsing import PARSERS, parse_count
from turnout.functions.text import join_notes
from turnout.functions.times import instant_text, usable_zone, utc_date
from turnout.ingest.lookups import localize_game_time

CONVERSIONS = {
    "bigint": (
        {"0": 0, "-7": -7, "007": 7, "9223372036854775807": 2**63 - 1},
        ["", " 1", "1\n", "+1", "1.0", "1e3", "٣", "9223372036854775808"],
    ),
    "boolean": (
        {"True": True, "False": False, "1": True, "0": False},
        ["true", "TRUE", "yes", "t", "2", " 1"],
    ),
    "date": (
        {"2024-02-29": date(2024, 2, 29), "1500-01-01": date(1500, 1, 1)},
        [
            "2023-02-29",
            "2024-2-9",
            "2024",
            "2024-02-29T",
            "2024-02-9 ",
            "+024-02-09",
            " 024-02-09",
        ],
    ),
    "timestamp": (
        {
            "2021-05-02T02:10Z": at("2021-05-02T02:10"),
            "2021-05-02T02:10:30Z": at("2021-05-02T02:10:30"),
            "2021-05-01T22:40-03:30": at("2021-05-02T02:10"),
        },
        [
            "TBD",
            "2021-05-02T02:10",
            "2021-05-02 02:10Z",
            "2021-05-02T24:00Z",
            "2021-04-31T02:10Z",
        ],
    ),
}


def evaluate_expression(spark, sql_type, values, expression) -> list:
    df = make_df(spark, f"value {sql_type}", zip(values))
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("sql_type", CONVERSIONS)
def test_parsers_accept_only_supported_formats(hostile_spark, sql_type):
    valid, invalid = CONVERSIONS[sql_type]
    parsed = evaluate_expression(
        hostile_spark, "string", [*valid, *invalid], PARSERS[sql_type]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_count_truncates_fractions_and_preserves_integer_precision(hostile_spark):
    counts = {"3": 3, "100.0": 100, "-2.9": -2, "1e3": 1000, str(2**53 + 1): 2**53 + 1}
    counts |= dict.fromkeys([".", "1.2.3", "1.0e30", "many", None])
    assert evaluate_expression(hostile_spark, "string", counts, parse_count) == list(
        counts.values()
    )


@pytest.mark.parametrize(
    "ratios, mean",
    [
        *(
            ([ratio, None], ratio)
            for ratio in (1 / 3, -22 / 7, 1 / 3**39, 2.0**63, -(2.0**63))
        ),
        ([0.25, -1.5, 5.0], 1.25),
        ([None], None),
        ([], None),
    ],
)
def test_order_independent_mean_preserves_precision(hostile_spark, ratios, mean):
    actual = evaluate_expression(hostile_spark, "double", ratios, mean_in_any_order)
    assert actual == [None if mean is None else pytest.approx(mean, rel=1e-15, abs=0)]


def test_timestamp_formatting_and_date_extraction_use_utc(hostile_spark):
    timestamps = [
        at("2021-10-03T02:10"),
        at("2021-12-31T23:59:05.9"),
        at("1969-12-31T23:59:59.5"),
    ]
    assert evaluate_expression(
        hostile_spark, "timestamp", timestamps, instant_text
    ) == [
        "2021-10-03T02:10Z",
        "2021-12-31T23:59:05Z",
        "1969-12-31T23:59:59Z",
    ]
    assert evaluate_expression(hostile_spark, "timestamp", timestamps, utc_date) == [
        t.date() for t in timestamps
    ]


def test_only_iana_time_zone_names_are_valid(hostile_spark):
    valid = [
        "US/Michigan",
        "America/Argentina/Buenos_Aires",
        "UTC",
        "EST",
        "Etc/GMT+5",
        "ROC",
    ]
    invalid = [
        "PST",
        "+02:00",
        "UTC+1",
        "Z",
        "us/eastern",
        " US/Eastern",
        "localtime",
        "",
        None,
    ]
    zones = evaluate_expression(hostile_spark, "string", valid + invalid, usable_zone)
    assert [zone is not None for zone in zones] == [True] * len(valid) + [False] * len(
        invalid
    )


def test_local_times_match_zoneinfo_across_dst_transitions(hostile_spark):
    zones = [
        "US/Pacific",
        "US/Arizona",
        "Europe/London",
        "America/St_Johns",
        "Australia/Adelaide",
    ]
    days = [
        "2024-03-10",
        "2024-03-31",
        "2024-04-06",
        "2024-10-05",
        "2024-10-27",
        "2024-11-03",
    ]
    start_times = [
        at(f"{day}T00:00") + timedelta(minutes=30 * n)
        for day in days
        for n in range(48)
    ]
    rows = [(start, zone) for zone in zones for start in start_times]
    localized_df = localize_game_time(
        make_df(hostile_spark, "game_dt timestamp, zone string", rows)
    )
    local_times = (start.astimezone(ZoneInfo(zone)) for start, zone in rows)
    assert collect_tuples(
        localized_df, "game_dt_local", "game_date_local", "game_dt_dow"
    ) == [
        (local_time.isoformat(), local_time.date(), f"{local_time:%A}")
        for local_time in local_times
    ]


def test_local_time_round_trips_for_dates_before_standard_time(spark):
    start = at("1871-05-04T20:00")
    df = make_df(spark, "game_dt timestamp, zone string", [(start, "America/Chicago")])
    assert datetime.fromisoformat(localize_game_time(df).first().game_dt_local) == start


def test_join_notes_preserves_whitespace_and_returns_null_when_all_blank(spark):
    headlines = [[" a", None, "b "], ["", "b"], [" ", "\xa0\u2003\t"], [None], [], None]
    headlines_df = spark.createDataFrame(zip(headlines), "headlines array<string>")
    notes = [note for (note,) in headlines_df.select(join_notes("headlines")).collect()]
    assert notes == [" a\nb ", "\nb", None, None, None, None]
