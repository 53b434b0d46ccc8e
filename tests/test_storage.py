"""Tests for versioned tables, season partitions and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import at, make_df, collect_tuples
from tests.stopping import Stopped, fail_before_commit
from turnout.sources.files import ManagedDirectory
from turnout.sources.scratch import create_scratch_dir, short_lived_stages, stage
from turnout.sources.seasons import SeasonArchive
from turnout.sources.tables import KeyedTable, Table

SCHEMA = "key string, value bigint"


def read_all_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA)


def test_read_returns_latest_replace_and_subsequent_appends(spark, table):
    assert not table.exists() and collect_tuples(table.read()) == []
    table.append(make_df(spark, SCHEMA, [("a", 1)]))
    table.replace(make_df(spark, SCHEMA, [("b", 2)]))
    table.append(make_df(spark, SCHEMA, [("c", 3)]))
    assert sorted(collect_tuples(table.read())) == [("b", 2), ("c", 3)]


def test_uncommitted_write_is_not_visible(spark, table):
    table.append(make_df(spark, SCHEMA, [("a", 1)]))
    with fail_before_commit("table"), pytest.raises(Stopped):
        table.replace(make_df(spark, SCHEMA, [("lost", 0)]))
    table.append(make_df(spark, SCHEMA, [("b", 2)]))
    assert sorted(collect_tuples(table.read())) == [("a", 1), ("b", 2)]
    (uncommitted_dir,) = table.versions.obsolete_folders()
    assert uncommitted_dir.endswith("version-000002-replace")


def test_tagged_append_is_idempotent_after_compaction(spark, table):
    for tag in ("step1", "step2", "step2"):
        table.append(make_df(spark, f"{SCHEMA}, source string", [("a", 1, tag)]), tag)
        table.compact()
    lineage_df = table.read_traced(source="string")
    assert sorted(collect_tuples(lineage_df)) == [("a", 1, "step1"), ("a", 1, "step2")]
    assert len(table.versions.current()) == 1


def test_merge_appends_bounds_version_count_and_preserves_base(spark, table):
    table.replace(make_df(spark, SCHEMA, [("base", -1)]))
    base_versions = table.versions.current()
    version_counts = []
    for step in range(16):
        table.append(make_df(spark, SCHEMA, [("a", step)]).coalesce(1), f"step{step}")
        table.versions.merge_appends()
        version_counts.append(len(table.versions.current()))
    assert (
        table.versions.current()[:1] == base_versions and 2 < max(version_counts) <= 5
    )
    assert sorted(collect_tuples(table.read(), "value")) == list(zip(range(-1, 16)))


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    totals = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    totals.upsert(make_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)]), step=1)
    deleted_keys_df = make_df(spark, "key string", [("a",), ("b",)])
    totals.upsert(make_df(spark, SCHEMA, [("b", 20)]), step=2, removed=deleted_keys_df)
    for _ in range(2):
        totals.add(make_df(spark, SCHEMA, [("a", 5), ("c", 5)]), step=3)
        totals.compact()
    assert sorted(collect_tuples(totals.read())) == [("a", 5), ("b", 20), ("c", 8)]


def test_rewrite_season_preserves_other_partitions(hostile_spark, tmp_path):
    start_times = [
        at("2020-12-31T23:59"),
        at("2021-01-01T00:00"),
        at("2021-06-01T00:00"),
        None,
    ]
    rows = [
        {"game_id": i, "game_dt": start_time}
        for i, start_time in enumerate(start_times)
    ]
    games_df = make_df(hostile_spark, "games", rows)
    archive = SeasonArchive(hostile_spark, str(tmp_path))
    archive.export(games_df)
    export_dir = archive.export(games_df)
    assert archive.read().count() == hostile_spark.read.parquet(export_dir).count() == 4

    files_before = read_all_files(tmp_path)
    partition_dirs = archive.folders()
    rewritten_dir = archive.rewrite_season(games_df.where("game_id != 1"), 2021)
    assert files_before.items() < read_all_files(tmp_path).items()
    assert archive.folders() == partition_dirs | {2021: f"file:{rewritten_dir}"}
    assert sorted(collect_tuples(archive.read(), "game_id", "season")) == [
        (0, 2020),
        (2, 2021),
        (3, None),
    ]
    assert collect_tuples(archive.read_season(None), "game_id") == [(3,)]
    assert all("season=2021" in file for file in archive.read_season(2021).inputFiles())


def test_empty_season_partition_is_dropped(spark, tmp_path):
    archive = SeasonArchive(spark, str(tmp_path))
    for start_time in (None, at("2021-06-01T00:00")):
        archive.export(make_df(spark, "games", [{"game_id": 1, "game_dt": start_time}]))
    assert collect_tuples(archive.read(), "game_id", "season") == [(1, 2021)]
    assert list(archive.folders()) == [2021] and archive.read_season(None).isEmpty()
    archive.rewrite_season(make_df(spark, "games", []), 2021)
    assert archive.read().isEmpty()


def test_temporary_staging_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with short_lived_stages():
        (file_uri,) = stage(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parent.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark)


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))
