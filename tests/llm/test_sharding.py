import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_column
from turnout.llm.queries import shard_assignments
from turnout.llm.sharding import (
    SlotMap,
    SlotMapStore,
    place,
    compute_slot_sizes,
    with_slots,
    write_shards,
)

SLOT_LOADS = random.Random(1).choices(range(500, 1500), k=4096)


def skew_ratio(shard_loads) -> float:
    return max(shard_loads) / min(shard_loads)


def moved_load_fraction(old_map: SlotMap, new_map: SlotMap, loads: list[int]) -> float:
    return sum(loads[slot] for slot in new_map.moved_since(old_map)) / sum(loads)


@pytest.mark.parametrize(
    "shards, least_to_move", [(41, 1 / 41), (39, 1 / 40), (80, 1 / 2)]
)
def test_resharding_keeps_data_movement_near_minimum(shards, least_to_move):
    old_map = SlotMap.first(SLOT_LOADS, 40)
    new_map = old_map.rebalanced(SLOT_LOADS, shards)
    assert new_map.version == 2 and set(new_map.owners) == set(range(shards))
    assert skew_ratio(new_map.shard_loads(SLOT_LOADS)) < 1.04
    assert moved_load_fraction(old_map, new_map, SLOT_LOADS) < 1.3 * least_to_move


def test_rebalance_corrects_skew_and_is_noop_when_balanced():
    old_map = SlotMap.first(SLOT_LOADS, 40)
    assert (
        skew_ratio(old_map.shard_loads(SLOT_LOADS)) < 1.01
        and old_map.rebalanced(SLOT_LOADS, 40) is old_map
    )
    skewed_loads = [
        load * (2 if shard_id == 7 else 1)
        for load, shard_id in zip(SLOT_LOADS, old_map.owners)
    ]
    new_map = old_map.rebalanced(skewed_loads, 40)
    assert (
        skew_ratio(new_map.shard_loads(skewed_loads)) < 1.04
        and moved_load_fraction(old_map, new_map, skewed_loads) < 0.03
    )


def test_empty_slots_are_distributed_evenly_across_shards():
    assert set(Counter(SlotMap.first([9] + [0] * 399, 4).owners).values()) == {100}
    with pytest.raises(ValueError):
        SlotMap.first([1, 2], 3)


def test_store_loads_every_slot_map_version(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    assert store.load() is None
    initial, unchanged, resharded = (
        store.rebalance(SLOT_LOADS, num_shards) for num_shards in (4, 4, 5)
    )
    assert (initial.version, unchanged.version, resharded.version) == (1, 1, 2)
    assert (store.load(1), store.load(), store.load(3)) == (initial, resharded, None)


def test_shards_round_trip_without_skew_from_duplicates_or_null_keys(
    hostile_spark, tmp_path
):
    rows = [
        row for i in range(900) for row in ((i, "the same text"), (None, f"text {i}"))
    ]
    slotted_df = with_slots(
        documents(hostile_spark, rows + EDGE_CASE_ROWS[:9]).coalesce(2)
    )
    sharded_df = place(slotted_df, SlotMap.first(compute_slot_sizes(slotted_df), 5))
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = (
        hostile_spark.read.parquet(str(tmp_path / "shards")).toPandas().groupby("shard")
    )
    assert shards.size().sum() == 1809 and skew_ratio(shards["size"].sum()) < 1.01
    assert all(sorted(shard.position) == list(range(len(shard))) for _, shard in shards)


def test_hot_record_is_spread_across_shards_without_moving_other_rows(spark):
    distinct_rows = [(i, f"text {i}") for i in range(2000)]
    baseline_df = with_slots(documents(spark, distinct_rows))
    slotted_df = with_slots(documents(spark, distinct_rows + distinct_rows[:1] * 1000))
    loads = compute_slot_sizes(slotted_df)
    assert skew_ratio(SlotMap.first(loads, 40).shard_loads(loads)) < 1.02
    assert slotted_df.count() == 3000 and baseline_df.subtract(slotted_df).isEmpty()


def test_shard_assignments_on_sample_data(spark, sample_dir):
    texts = [
        text.encode() for text in read_sample_column(sample_dir, "documents", "text")
    ]
    rows = sorted(shard_assignments(spark, sample_dir).collect())
    expected = [(len(text) + 16, zlib.crc32(text)) for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == expected
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(40))
    assert (
        skew_ratio([sum(row.size for row in shard) for shard in shards.values()]) < 1.01
    )
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
