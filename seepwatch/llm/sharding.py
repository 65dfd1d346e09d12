"""Size-balanced sharding with assignments that remain stable as the corpus changes.

Records are hashed into a fixed number of virtual slots, and a small persisted map assigns each slot
to a shard. Rebalancing or changing the shard count saves a new version of that map, so only records
in reassigned slots have to move.
"""

import bisect
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct, xxhash64

from seepwatch import storage
from seepwatch.functions.sql import is_one_of
from seepwatch.llm.frames import column, utf8_bytes
from seepwatch.operators.ordering import with_row_index

DEFAULT_SLOT_COUNT = 4096


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    A record's slot is derived from its text hash, which colocates duplicates. `split` lists the
    hashes of skewed texts allowed to span shards; only these are assigned by id hash instead.
    """

    version: int
    shards: int
    owners: list[int]
    split: list[int]

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Save this version without overwriting earlier ones."""
        storage.create_json(
            spark, f"{map_dir}/slot-map-{self.version:08}.json", asdict(self)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version (the latest by default), or return None if it does not exist."""
        version_glob = "*" if version is None else f"{version:08}"
        paths = storage.glob(spark, f"{map_dir}/slot-map-{version_glob}.json")
        return cls(**storage.read_json(spark, max(paths))) if paths else None


def add_sharding_columns(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add the sharding columns: `size` (text length in bytes plus 1), `text_hash` and `id_hash`.

    These overwrite columns of the same name, and other columns are preserved. Null text is treated
    as empty, and a null id is hashed like any other. A record is never split, even if its size
    skews its shard. Duplicate rows remain separate records in the same shard, and empty input gives
    empty output.
    """
    text = utf8_bytes(text_column)
    return docs.withColumns(
        {
            "size": length(text).cast("bigint") + 1,
            "text_hash": xxhash64(text),
            "id_hash": xxhash64(column(id_column)),
        }
    )


def rebalance_shards(
    records: DataFrame,
    shards: int,
    map_dir: str,
    slots: int = DEFAULT_SLOT_COUNT,
    tolerance: float = 0.001,
    split_oversized: bool = False,
) -> SlotMap:
    """Balance shard sizes by updating the latest slot map in `map_dir`, or creating one.

    `records` must have the columns from `add_sharding_columns`. Slots are reassigned until no two
    shards differ by more than `tolerance` times the mean size, or no move improves the balance. A
    changed map is saved as the next version. `slots` applies only to the initial map, which assigns
    slots round-robin if there are no records.

    Identical texts share a shard, so balancing is impossible if copies of one text exceed the target
    shard size. With `split_oversized`, those are distributed by id and flagged by `assign_shards`.
    """
    spark = records.sparkSession
    latest = SlotMap.load(spark, map_dir) or SlotMap(0, 0, [shards] * slots, [])
    slots = len(latest.owners)
    if not 1 <= shards <= slots:
        raise ValueError(f"there can be 1 to {slots} shards")
    loads = _slot_bytes(records, slots, [])
    target_bytes = sum(loads) / shards
    skewed_slots = [
        slot
        for slot, load in enumerate(loads)
        if split_oversized and load > target_bytes
    ]
    if split := skewed_slots and _find_skewed_hashes(
        records, slots, skewed_slots, target_bytes
    ):
        loads = _slot_bytes(records, slots, split)
    updated = SlotMap(
        latest.version,
        shards,
        _reassign_slots(latest.owners, loads, shards, tolerance),
        split,
    )
    if updated != latest:
        updated = replace(updated, version=latest.version + 1)
        updated.save(spark, map_dir)
    return updated


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Derive `virtual_slot`, `shard` and `is_split` from the sharding columns, without a shuffle."""
    slot_expr = _virtual_slot(len(slot_map.owners), slot_map.split)
    owners = ", ".join(map(str, slot_map.owners))
    return records.withColumn("virtual_slot", expr(slot_expr)).withColumns(
        {
            "shard": expr(f"array({owners})[virtual_slot]"),
            "is_split": expr(is_one_of("text_hash", slot_map.split)),
        }
    )


def number_within_shards(records: DataFrame) -> DataFrame:
    """Add `position`, a zero-based row index per shard, ordered by slot and computed in parallel."""
    sort_columns = ["shard", "virtual_slot", "id_hash", "text_hash"]
    packed = records.select(struct("*").alias("record"))
    indexed = with_row_index(
        packed, [f"record.{name}" for name in sort_columns], "position"
    )
    shard_starts = dict(indexed.groupBy("record.shard").min("position").collect())
    offsets = ", ".join(
        f"{shard_starts.get(n, 0)}L" for n in range(max(shard_starts, default=0) + 1)
    )
    other_columns = [
        col("record")[name].alias(name) for name in records.drop("position").columns
    ]
    return indexed.select(
        *other_columns, expr(f"position - array({offsets})[record.shard] AS position")
    )


def write_shards(records: DataFrame, path: str) -> None:
    """Write records as Parquet to `path/shard=N`. The file count scales with each shard's size."""
    rebalanced = records.drop("text_hash", "id_hash").hint("rebalance", "shard")
    rebalanced.sortWithinPartitions("shard", "virtual_slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _virtual_slot(slots: int, split: Sequence[int]) -> str:
    by_text = f"int(pmod(text_hash, {slots}))"
    by_id = f"int(pmod(id_hash, {slots}))"
    return f"if({is_one_of('text_hash', split)}, {by_id}, {by_text})"


def _find_skewed_hashes(
    records: DataFrame, slots: int, skewed_slots: Sequence[int], max_bytes: float
) -> list[int]:
    """Return hashes of duplicated texts in `skewed_slots` whose total size exceeds `max_bytes`."""
    groups = (
        records.where(expr(_virtual_slot(slots, [])).isin(*skewed_slots))
        .groupBy("text_hash")
        .agg(expr(f"count(*) > 1 AND sum(size) > {max_bytes} AS is_heavy"))
    )
    return sorted(row.text_hash for row in groups.where("is_heavy").collect())


def _slot_bytes(records: DataFrame, slots: int, split: Sequence[int]) -> list[int]:
    bytes_by_slot = dict(
        records.groupBy(expr(_virtual_slot(slots, split))).sum("size").collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(slots)]


def _reassign_slots(
    owners: Sequence[int], loads: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Assign orphaned slots, largest first, then greedily reduce the remaining imbalance."""
    owners, totals = list(owners), [0] * shards
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        totals[shard] += loads[slot]
        bisect.insort(slots_by_shard[shard], (loads[slot], slot))

    for slot in sorted(
        range(len(owners)), key=lambda n: (owners[n] >= shards, -loads[n])
    ):
        if owners[slot] < shards:
            assign_slot(slot, owners[slot])
        else:
            assign_slot(
                slot, totals.index(min(totals)) if loads[slot] else slot % shards
            )

    mean = sum(totals) / shards
    while (imbalance := max(totals) - min(totals)) > tolerance * mean:
        source = totals.index(max(totals))
        target = totals.index(min(totals))
        # Pick the slot that brings either shard closest to the mean while reducing the imbalance.
        ideal_load = min(totals[source] - mean, mean - totals[target])
        index = bisect.bisect(slots_by_shard[source], (ideal_load,))
        closest = slots_by_shard[source][max(0, index - 1) : index + 1]
        candidates = [(load, slot) for load, slot in closest if 0 < load < imbalance]
        if not candidates:
            break
        load, slot = min(candidates, key=lambda entry: abs(entry[0] - ideal_load))
        slots_by_shard[source].remove((load, slot))
        totals[source] -= load
        assign_slot(slot, target)
    return owners
