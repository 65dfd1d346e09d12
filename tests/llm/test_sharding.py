"""Tests for balanced shard assignment and data movement during rebalancing."""

import random
import zlib
from collections import Counter

import pytest
import xxhash
from seepwatch.llm.sharding import (
    SlotMap,
    assign_shards,
    rebalance_shards,
    add_sharding_columns,
    number_within_shards,
    write_shards,
)
from tests.llm.support import (
    documents,
    random_text,
    collect_by_key,
    with_conflicting_columns,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [random_text(rng, rng.randrange(5, 60)) for _ in range(6000)]


def measure_shard_skew(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    return (
        len(sizes),
        (max(sizes.values()) - min(sizes.values())) * len(sizes) / sizes.total(),
    )


def test_splits_oversized_duplicate_group_only_when_enabled(spark, tmp_path, texts):
    sized_df = add_sharding_columns(documents(spark, texts + [texts[0]] * 3000))
    assert not rebalance_shards(sized_df, 8, str(tmp_path / "whole")).split
    slot_map = rebalance_shards(sized_df, 8, str(tmp_path), split_oversized=True)
    assert len(slot_map.split) == 1
    assigned_rows = collect_by_key(assign_shards(sized_df, slot_map)).values()
    assert all(row["is_split"] == (row["text"] == texts[0]) for row in assigned_rows)
    assert measure_shard_skew(assigned_rows) == (8, pytest.approx(0, abs=0.002))


def test_duplicates_stay_colocated_when_sharing_slot_with_split_text(
    spark, tmp_path, texts
):
    sized_df = add_sharding_columns(
        documents(spark, texts[1:3000] * 2 + [texts[0]] * 3000)
    )
    slot_map = rebalance_shards(
        sized_df, 8, str(tmp_path), slots=256, split_oversized=True
    )
    assigned_df = assign_shards(sized_df, SlotMap.load(spark, str(tmp_path)))
    split_df = (
        assigned_df.select("text", "shard")
        .distinct()
        .groupBy("text")
        .count()
        .where("count > 1")
    )
    assert collect_rows(split_df) == [(texts[0], 8)]
    assert (
        rebalance_shards(sized_df, 8, str(tmp_path), split_oversized=True) == slot_map
    )


def test_duplicate_group_that_fits_in_one_shard_is_not_split(spark, tmp_path):
    sized_df = add_sharding_columns(
        documents(spark, [f"{n:04}" for n in range(9000)] + ["same"] * 1200)
    )
    slot_map = rebalance_shards(sized_df, 8, str(tmp_path), split_oversized=True)
    assigned_rows = collect_by_key(assign_shards(sized_df, slot_map)).values()
    assert len({row["shard"] for row in assigned_rows if row["text"] == "same"}) == 1
    assert measure_shard_skew(assigned_rows) == (8, pytest.approx(0, abs=0.002))


def test_initial_map_assigns_largest_slots_first_to_least_loaded_shard(
    spark, tmp_path, texts
):
    slots = [xxhash.xxh64_intdigest(text.encode(), 42) % 4096 for text in texts]
    slot_bytes = Counter()
    shard_bytes = [0] * 8
    shard_by_slot = {}
    for slot, text in zip(slots, texts):
        slot_bytes[slot] += len(text.encode()) + 1
    for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
        shard_by_slot[slot] = shard_bytes.index(min(shard_bytes))
        shard_bytes[shard_by_slot[slot]] += slot_bytes[slot]
    sized_df = add_sharding_columns(documents(spark, texts))
    assigned_df = assign_shards(sized_df, rebalance_shards(sized_df, 8, str(tmp_path)))
    assert collect_rows(assigned_df.select("virtual_slot", "shard")) == [
        (n, shard_by_slot[n]) for n in slots
    ]


def test_rebalancing_saves_new_version_and_minimizes_data_movement(
    spark, tmp_path, texts
):
    sized_df = add_sharding_columns(documents(spark, texts))
    map_dir = str(tmp_path)
    initial_map = rebalance_shards(sized_df, 8, map_dir)
    assert rebalance_shards(sized_df, 8, map_dir) == initial_map
    before = collect_by_key(assign_shards(sized_df, initial_map))
    for version, num_shards in ((2, 9), (3, 8)):
        slot_map = rebalance_shards(sized_df, num_shards, map_dir)
        after = collect_by_key(assign_shards(sized_df, slot_map))
        moved_bytes = sum(
            row["size"]
            for n, row in after.items()
            if row["shard"] != before[n]["shard"]
        )
        assert moved_bytes / sum(
            row["size"] for row in after.values()
        ) == pytest.approx(1 / 9, abs=0.005)
        assert measure_shard_skew(after.values()) == (
            num_shards,
            pytest.approx(0, abs=0.002),
        )
        assert slot_map.version == version
        before = after
    assert SlotMap.load(spark, map_dir, 1) == initial_map
    assert SlotMap.load(spark, map_dir) == slot_map


def test_write_shards_preserves_all_rows(spark, tmp_path, texts):
    sized_df = add_sharding_columns(documents(spark, texts))
    slot_map = rebalance_shards(sized_df, 3, str(tmp_path / "maps"))
    write_shards(assign_shards(sized_df, slot_map), str(tmp_path / "shards"))
    written = collect_by_key(spark.read.parquet(str(tmp_path / "shards")))
    assert [written[n]["text"] for n in range(len(texts))] == texts
    assert measure_shard_skew(written.values()) == (3, pytest.approx(0, abs=0.002))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, ""), (None, "é"), (3, "x"), (3, "x"), (4, "y" * 3_000_000)]],
)
def test_handles_edge_case_rows(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size", "shard", "position", "record", "_place"
    )
    sized_df = add_sharding_columns(docs_df)
    numbered_df = number_within_shards(
        assign_shards(sized_df, rebalance_shards(sized_df, 8, str(tmp_path)))
    )
    expected = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert Counter(collect_rows(numbered_df.select("doc_id", "size"))) == Counter(
        expected
    )
    assert len(set(collect_rows(numbered_df.select("shard", "position")))) == len(rows)
