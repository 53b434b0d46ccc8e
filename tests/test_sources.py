"""Tests for the JSON and CSV readers. All malformed documents and files here are synthetic."""

import csv
import io
import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException

from tests.builders import at, make_df, collect_tuples
from tests.planning import get_physical_plan
from turnout.errors import FaultyInput
from turnout.schemas import GAMES, SCHEDULE_FEED, VENUES
from turnout.sources import feeds
from turnout.sources.csv_files import validate_records, load_typed_table, read_records
from turnout.sources.feeds import (
    Reading,
    get_latest_documents,
    get_latest_fetches,
    parse_outcomes,
)
from turnout.sources.inputs import read_input
from turnout.sources.snapshots import read_csv_snapshot, write_csv_snapshot

PARSEABLE_BODIES = [
    '{"events": []}',
    ' {\n"other": {"a": [1]}, "events": [null, {"id": 1}]}\n',
]
UNPARSEABLE_BODIES = [
    None,
    "",
    "null",
    "<html></html>",
    '{"events": null}',
    '{"Events": []}',
    '{"events": [{"id": "1"}',
    '{"events": []} and more',
    '{"events": []}}',
    '{"events": []}]}',
    '{"events": []}, {"events": []}',
    '[{"events": []}]',
    "{'events': []}",
    '{"events": [], "next": tru}',
    '{"events": [], "ratio": NaN}',
    '{"events": [],}',
    '{"events":[]}],"x":[1',
    '{"events":[]}],"complete":true} <html>',
    '{"events":[]},{"seal":0}]} <html>',
    '{}],"parts":[{"seal":0},{"events":[]}',
]


def make_responses_df(spark, bodies):
    rows = [
        (doc_id, "HAR", at("2024-05-01T00:00"), body)
        for doc_id, body in enumerate(bodies)
    ]
    return make_df(spark, "team_schedules", rows)


def csv_files(spark, table_name, *contents):
    return make_df(
        spark, "csv_files", [(n, table_name, text) for n, text in enumerate(contents)]
    )


def test_parsing_requires_valid_json_with_top_level_key(spark):
    outcomes_df = parse_outcomes(
        make_responses_df(spark, PARSEABLE_BODIES + UNPARSEABLE_BODIES), SCHEDULE_FEED
    )
    documents_df, unparseable_df = Reading.of(outcomes_df, SCHEDULE_FEED)
    assert collect_tuples(documents_df, "doc_id") == [(0,), (1,)]
    assert collect_tuples(unparseable_df, "body") == list(zip(UNPARSEABLE_BODIES))


def test_failed_fetch_falls_back_to_latest_valid_document(spark):
    latest_df = get_latest_documents(
        make_responses_df(spark, PARSEABLE_BODIES + UNPARSEABLE_BODIES), SCHEDULE_FEED
    )
    assert collect_tuples(latest_df, "doc_id") == [(1,)]


def test_older_fetches_are_parsed_only_when_latest_fails(hostile_spark, monkeypatch):
    valid = PARSEABLE_BODIES[0]
    invalid = UNPARSEABLE_BODIES[3]
    parsed_indices = set()
    history = {
        "FINE": [invalid, valid, valid],
        "DEEP": [invalid, valid, valid, invalid, invalid, invalid],
        "NONE": [invalid],
    }
    fetches = [(abbr, body) for abbr in history for body in history[abbr]]
    rows = [
        (-n, abbr, at(f"2024-05-01T0{n}:00"), body)
        for n, (abbr, body) in enumerate(fetches)
    ]

    def spy_parse_outcomes(df, feed):
        parsed_indices.update(-row.doc_id for row in df.collect())
        return parse_outcomes(df, feed)

    monkeypatch.setattr(feeds, "parse_outcomes", spy_parse_outcomes)
    responses_df = make_df(hostile_spark, "team_schedules", rows)
    documents_df, skipped_df = get_latest_fetches(responses_df, SCHEDULE_FEED)
    assert sorted(collect_tuples(documents_df, "abbr", "doc_id")) == [
        ("DEEP", -5),
        ("FINE", -2),
    ]
    assert sorted(collect_tuples(skipped_df, "doc_id", "body")) == [
        (-n, invalid) for n in (9, 8, 7, 6)
    ]
    assert parsed_indices == set(range(2, 10))


def test_landing_files_are_assigned_ids_without_shuffle(
    hostile_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("turnout.sources.landing.FILES_PER_BROADCAST", 2)
    partition_dir = tmp_path / "team_schedules" / "abbr=HAR"
    partition_dir.mkdir(parents=True)
    assert read_input(hostile_spark, str(tmp_path), "team_schedules").isEmpty()
    for name, mtime in zip("abcde", (9, 5, 5, 5, 1)):
        (partition_dir / f"{name}.json").write_text(name)
        os.utime(partition_dir / f"{name}.json", (mtime, mtime))
    responses_df = read_input(hostile_spark, str(tmp_path), "team_schedules")
    assert sorted(collect_tuples(responses_df, "doc_id", "body")) == list(
        enumerate("ebcda", 1)
    )
    assert " Exchange " not in get_physical_plan(responses_df)


def test_read_input_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_input(session, sample_dir, "games")
    assert session.conf.getAll == conf_before


def test_csv_parser_matches_stdlib_on_random_input(spark):
    rng = Random(1)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "é🎬"]
    contents = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(3000)]
    expected = []
    for file_id, content in enumerate(contents):
        rows = [row for row in csv.reader(io.StringIO(content, newline="")) if row]
        expected += [(file_id, n, rows[0], row) for n, row in enumerate(rows[1:], 1)]
    records_df = read_records(csv_files(spark, "any", *contents))
    assert (
        sorted(collect_tuples(records_df, "file_id", "record_no", "header", "fields"))
        == expected
    )


def test_csv_parser_preserves_long_fields_and_bare_carriage_returns(spark):
    content = 'a,b,c\n"' + 'x""\n,' * 100_000 + '",one\rline,"Big Swing" Night'
    (record,) = read_records(csv_files(spark, "any", content)).collect()
    assert record.fields == ['x"\n,' * 100_000, "one\rline", "Big Swing Night"]


def test_rejected_records_report_first_validation_failure(spark):
    files_df = csv_files(
        spark,
        "game_revenue",
        "revenue,game_id\n5,1\n,2\nx,\n5,\n5,1,9\n5",
        "game_id,game_id\n1,1",
        "id,game_id\nx",
        "revenue\n5",
    )
    reasons = [
        row.reason
        for row in validate_records(files_df).orderBy("file_id", "record_no").collect()
    ]
    assert reasons == [
        *(None, None, "bad_value", "missing_key", "field_count", "field_count"),
        *("bad_header", "bad_header", "missing_key"),
    ]


def test_fields_are_mapped_by_name_and_keep_leading_zeros(spark):
    files_df = csv_files(
        spark, "venues", "zipcode,indoor,venue_id,grass,name\r\n01234,True,-1,0,"
    )
    typed_df = load_typed_table(validate_records(files_df), VENUES)
    assert collect_tuples(typed_df, *VENUES.columns) == [
        (-1, None, None, True, False, None, None, "01234")
    ]


def test_csv_snapshot_round_trip(hostile_spark, tmp_path):
    notes = [
        " padded ",
        'a "b", c',
        "two\r\nlines\n",
        "back\\slash",
        "#hash",
        "\r",
        "提灯",
        None,
    ]
    keys = {"venue_id": -1, "team_id": 7, "game_dt": at("2021-10-03T02:10:30")}
    rows = [
        {"game_id": n, "notes": text, "winner": n > 3, **keys}
        for n, text in enumerate(notes)
    ]
    games_df = make_df(hostile_spark, "games", rows)
    snapshot_dir = write_csv_snapshot(games_df.repartition(3), GAMES, str(tmp_path))

    validated_df = validate_records(
        read_csv_snapshot(hostile_spark, GAMES, str(tmp_path))
    )
    reloaded_df = load_typed_table(validated_df, GAMES).orderBy("game_id")
    assert collect_tuples(reloaded_df, *GAMES.columns) == collect_tuples(
        games_df, *GAMES.columns
    )
    headers = [
        file.read_text().splitlines()[0] for file in Path(snapshot_dir).glob("*.csv")
    ]
    assert headers == [",".join(GAMES.columns)] * 3


def test_empty_snapshot_replaces_previous_snapshot(spark, tmp_path):
    venues_df = make_df(spark, "venues", [{"venue_id": 1}])
    write_csv_snapshot(venues_df, VENUES, str(tmp_path))
    write_csv_snapshot(venues_df.where("false"), VENUES, str(tmp_path))
    files_df = read_csv_snapshot(spark, VENUES, str(tmp_path))
    assert collect_tuples(files_df, "content") == [(",".join(VENUES.columns) + "\n",)]


def test_external_readers_do_not_mix_snapshot_versions(hostile_spark, tmp_path):
    venues_df = make_df(hostile_spark, "venues", [{"venue_id": 1}])
    for _ in range(2):
        snapshot_dir = write_csv_snapshot(venues_df, VENUES, str(tmp_path))
    assert hostile_spark.read.csv(snapshot_dir, header=True).count() == 1
    with pytest.raises(AnalysisException):
        hostile_spark.read.csv(str(tmp_path), header=True)
    assert "Exchange" not in get_physical_plan(
        read_csv_snapshot(hostile_spark, VENUES, str(tmp_path))
    )


def test_lookup_reader_numbers_rows_and_raises_on_malformed_record(spark, tmp_path):
    lookup_path = tmp_path / "venue_timezones" / "zones.csv"
    lookup_path.parent.mkdir()
    lookup_path.write_text(
        "timezone,venue_id\nUS/Eastern,2\n\nUS/Pacific,-1\n", encoding="utf-8-sig"
    )
    lookup_df = read_input(spark, str(tmp_path), "venue_timezones")
    assert sorted(collect_tuples(lookup_df)) == [
        (1, 2, None, "US/Eastern"),
        (2, -1, None, "US/Pacific"),
    ]

    lookup_path.write_text("timezone,venue_id\nUS/Eastern,two\n")
    with pytest.raises(FaultyInput, match="bad_value"):
        read_input(spark, str(tmp_path), "venue_timezones")


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="games"):
        read_input(spark, str(tmp_path), "games")
