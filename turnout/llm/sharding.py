"""Size-balanced sharding using a fixed set of virtual slots.

Each record is hashed to a stable slot, one of several thousand. A small, versioned map assigns each
slot to a shard. Rebalancing skewed shards or changing the shard count updates the map, and only the
records in reassigned slots move.

    slotted = with_slots(documents)
    slot_map = SlotMapStore(spark, path).rebalance(compute_slot_sizes(slotted), num_shards=40)
    write_shards(place(slotted, slot_map), output)
"""

import heapq
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.llm.columns import int_array_literal, empty_if_null, pack_row, unpack_row
from turnout.llm.repeats import add_duplicate_index
from turnout.sources.tables import Table

NUM_SLOTS = 8192
# Bytes each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16


class SlotMap(NamedTuple):
    """A versioned slot-to-shard map. `owners[slot]` is the slot's shard, from 0 to `shards - 1`."""

    version: int
    shards: int
    owners: Sequence[int]

    @classmethod
    def first(cls, slot_sizes: Sequence[int], num_shards: int) -> "SlotMap":
        """Build version 1 of the map from slot sizes in bytes."""
        return cls(1, num_shards, _assign_remaining_slots({}, slot_sizes, num_shards))

    def shard_loads(self, slot_sizes: Sequence[int]) -> list[int]:
        totals = [0] * self.shards
        for shard, size in zip(self.owners, slot_sizes, strict=True):
            totals[shard] += size
        return totals

    def rebalanced(
        self, slot_sizes: Sequence[int], num_shards: int, tolerance: float = 0.02
    ) -> "SlotMap":
        """Return the next version, or this one if it has `num_shards` shards that are balanced.

        Shards are balanced when all are within `tolerance` of the mean size. To limit data
        movement, a retained shard loses at most its excess over the mean.
        """
        mean = sum(slot_sizes) / num_shards
        excess = [size - mean for size in self.shard_loads(slot_sizes)]
        if num_shards == self.shards and max(map(abs, excess)) <= tolerance * mean:
            return self
        retained = {}
        for slot in _sort_slots_by_size_desc(slot_sizes):
            shard = self.owners[slot]
            if shard >= num_shards or 0 < slot_sizes[slot] <= excess[shard]:
                excess[shard] -= slot_sizes[slot]
            else:
                retained[slot] = shard
        updated = self._replace(
            shards=num_shards,
            owners=_assign_remaining_slots(retained, slot_sizes, num_shards),
        )
        return self if updated == self else updated._replace(version=self.version + 1)

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots that were reassigned to another shard since the `previous` map."""
        pairs = enumerate(zip(previous.owners, self.owners, strict=True))
        return [
            slot for slot, (old_shard, new_shard) in pairs if old_shard != new_shard
        ]


class SlotMapStore:
    """Stores every version of a slot map at `path`. Stored versions are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, "version int, shards int, owners array<int>")

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        maps = self._table.read()
        if version is not None:
            maps = maps.where(F.col("version") == version)
        row = maps.orderBy(F.desc("version")).first()
        return row and SlotMap(row.version, row.shards, tuple(row.owners))

    def rebalance(self, slot_sizes: Sequence[int], num_shards: int) -> SlotMap:
        """Create the initial map or rebalance the latest, save it if it changed, and return it."""
        latest = self.load()
        updated = (
            latest.rebalanced(slot_sizes, num_shards)
            if latest
            else SlotMap.first(slot_sizes, num_shards)
        )
        if updated != latest:
            map_df = self._table.spark.range(1, numPartitions=1).select(
                F.lit(updated.version).alias("version"),
                F.lit(updated.shards).alias("shards"),
                int_array_literal(updated.owners).cast("array<int>").alias("owners"),
            )
            self._table.append(map_df)
        return updated


def with_slots(
    records: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    num_slots: int = NUM_SLOTS,
) -> DataFrame:
    """Add `size` (in bytes), `text_crc32` and `virtual_slot` columns.

    The slot is hashed from both key and text, so duplicate texts and null keys do not cause skew.
    Duplicates of a record are distributed round-robin over the following slots. Null text is
    treated as empty, and existing columns with these names are overwritten.
    """
    content = empty_if_null(text_col).cast("binary")
    packed = pack_row(
        records,
        key=F.col(key_col),
        identity=F.xxhash64(key_col, content),
        size=F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES,
        checksum=F.crc32(content),
    )
    slot = (F.pmod("identity", F.lit(num_slots)) + F.col("repeat")) % num_slots
    return unpack_row(
        add_duplicate_index(packed),
        size=F.col("size"),
        text_crc32=F.col("checksum"),
        virtual_slot=slot.cast("int"),
    )


def compute_slot_sizes(slotted: DataFrame, num_slots: int = NUM_SLOTS) -> list[int]:
    """Return the total size of each slot in bytes."""
    totals = dict(slotted.groupBy("virtual_slot").sum("size").collect())
    if max(totals, default=0) >= num_slots:
        raise ValueError(f"The records were hashed into more than {num_slots} slots.")
    return [totals.get(slot, 0) for slot in range(num_slots)]


def place(slotted: DataFrame, slot_map: SlotMap, key_col: str = "doc_id") -> DataFrame:
    """Add `shard`, `position` (0-based and contiguous within a shard) and `map_version` columns.

    Each shard is ordered by slot, key and checksum; duplicate rows get consecutive positions. Rows
    are numbered per slot, so no task has to process a whole shard. Null keys sort first. A record
    larger than the target shard size makes its shard oversized, and too few records leave some
    shards empty. Existing columns with these names are overwritten.
    """
    slot_counts = dict(slotted.groupBy("virtual_slot").count().collect())
    shard_counts = [0] * slot_map.shards
    slot_offsets = []
    for slot, shard in enumerate(slot_map.owners):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += slot_counts.get(slot, 0)

    slot = F.col("slot")
    index_in_slot = (
        F.row_number().over(Window.partitionBy(slot).orderBy("key", "row.text_crc32"))
        - 1
    )
    return unpack_row(
        pack_row(slotted, slot=F.col("virtual_slot"), key=F.col(key_col)).withColumn(
            "place", index_in_slot
        ),
        shard=int_array_literal(slot_map.owners)[slot].cast("int"),
        position=int_array_literal(slot_offsets)[slot] + F.col("place"),
        map_version=F.lit(slot_map.version),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one `shard=N` partition per shard to a new `path`, with files ordered by position."""
    sharded.orderBy("shard", "position").write.partitionBy("shard").parquet(path)


def _sort_slots_by_size_desc(slot_sizes: Sequence[int]) -> list[int]:
    return sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot])


def _assign_remaining_slots(
    retained: dict[int, int], slot_sizes: Sequence[int], num_shards: int
) -> tuple[int, ...]:
    """Greedily assign the slots not in `retained`, largest first, to the least loaded shard.

    Empty slots go to the shards with the fewest slots instead, so that future records spread evenly.
    """
    if not 0 < num_shards <= len(slot_sizes):
        raise ValueError(f"{len(slot_sizes)} slots cannot make {num_shards} shards.")
    owners = dict(retained)
    unassigned = [
        slot for slot in _sort_slots_by_size_desc(slot_sizes) if slot not in owners
    ]
    _assign_to_least_loaded(
        owners,
        [slot for slot in unassigned if slot_sizes[slot]],
        slot_sizes,
        num_shards,
    )
    _assign_to_least_loaded(
        owners,
        [slot for slot in unassigned if not slot_sizes[slot]],
        [1] * len(slot_sizes),
        num_shards,
    )
    return tuple(owners[slot] for slot in range(len(slot_sizes)))


def _assign_to_least_loaded(
    owners: dict[int, int], slots: list[int], weights: Sequence[int], num_shards: int
) -> None:
    shard_loads = Counter()
    for slot, owner in owners.items():
        shard_loads[owner] += weights[slot]
    min_heap = sorted((shard_loads[shard], shard) for shard in range(num_shards))
    for slot in slots:
        load, owners[slot] = min_heap[0]
        heapq.heapreplace(min_heap, (load + weights[slot], owners[slot]))
