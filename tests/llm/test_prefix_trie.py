"""Tests for the conversation trie, using a reference built from full texts. All turns are synthetic."""

import hashlib
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from seepwatch.llm import prefix_trie as trie_module
from seepwatch.llm.prefix_trie import build_prefix_trie
from seepwatch.llm.sequence_hash import PRIMES, SequenceHash
from tests.llm.support import write_table
from tests.support import assert_same_rows, frame

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def graft_by_hundreds(conv_id):
    return conv_id - conv_id % 100, zlib.crc32(str(conv_id).encode()) % 6


def brute_force(rows, get_base_prefix=lambda conv_id: (conv_id, 0)):
    normalized = [
        (c, t is not None, t, role or "", text or "") for c, t, role, text in rows
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, _, _, *turn in sorted(row for row in normalized if row[0] is not None):
        turns_by_conv[conv_id].append(tuple(turn))
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turns in turns_by_conv.items():
        base_id, prefix_len = get_base_prefix(conv_id)
        path = tuple(turns_by_conv.get(base_id, [])[:prefix_len] + turns[prefix_len:])
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = defaultdict(int)
    subtrees = defaultdict(list)
    for node in ids_by_prefix:
        child_counts[node[:-1]] += bool(node)
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    for node, ids in ids_by_prefix.items():
        yield (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
            sum(not child_counts[subnode] for subnode in subtrees[node]),
            sum(
                (len(ids_by_prefix[subnode]) - 1) * len(subnode[-1][1])
                for subnode in subtrees[node]
                if subnode
            ),
            hashlib.sha256(",".join(terminal_ids[node]).encode()).hexdigest(),
        )


def random_conversations(seed, n_conversations=250):
    """Generate turns with nulls, ties and duplicates. Low cardinality makes shared prefixes likely."""
    rng = random.Random(seed)
    roles = ["user", "use", "", None]
    texts = ["hi", "rhi", "é😀", "", None]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, 2, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in {0, 100, 300, *rng.sample(range(500), n_conversations)}
        for turn in range(rng.choice([1, 1, 2, 3, 8]))
    ]
    return rows + rng.sample(rows, 20)


def assert_nodes(trie, expected):
    assert_same_rows(trie.nodes.drop("last_turn"), [row[:-1] for row in expected])


def test_maps_nodes_to_source_turns_and_conversations_to_terminal_nodes(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 1, "bot", "b"),
        (2, 7, "user", "a"),
        (3, 0, "user", "c"),
    ]
    trie = build_prefix_trie(frame(spark, rows, TURNS_SCHEMA))
    assert_nodes(trie, brute_force(rows))
    turn_refs_df = trie.nodes.selectExpr(
        "conv_id", "depth", "last_turn.conv_id AS holder", "last_turn.turn"
    )
    assert_same_rows(
        turn_refs_df, [(1, 0, None, None), (1, 1, 1, 0), (1, 2, 1, 1), (3, 1, 3, 0)]
    )
    assert_same_rows(trie.ends, [(1, 2, 1), (1, 1, 2), (3, 1, 3)])


def test_handles_shared_base_and_null_or_negative_prefix_lengths(spark):
    def get_base_prefix(conv_id):
        return 100 if conv_id % 5 else None, (
            max(conv_id % 7 - 1, 0) if conv_id % 3 else 0
        )

    rows = random_conversations(1)
    base_id_sql = "if(conv_id % 5 > 0, 100, NULL)"
    prefix_len_sql = "if(conv_id % 3 > 0, conv_id % 7 - 1, NULL)"
    trie = build_prefix_trie(
        frame(spark, rows, TURNS_SCHEMA), expr(base_id_sql), expr(prefix_len_sql)
    )
    assert_nodes(trie, brute_force(rows, get_base_prefix))


@pytest.mark.parametrize(
    "rows", [random_conversations(2, 40), [(n, 0, "user", str(n)) for n in range(9)]]
)
def test_retries_with_new_seed_on_hash_collision(spark, monkeypatch, rows):
    seeds = []

    def make_hash_with_initial_collisions(seed, max_length):
        seeds.append(seed)
        return SequenceHash(seed, max_length, PRIMES if seed else [5])

    monkeypatch.setattr(trie_module, "SequenceHash", make_hash_with_initial_collisions)
    assert_nodes(build_prefix_trie(frame(spark, rows, TURNS_SCHEMA)), brute_force(rows))
    assert seeds == [0, 1]


def test_hash_concatenation_is_associative_but_not_commutative(spark):
    hasher = SequenceHash(0, 3)
    a, b, c = (hasher.single(f"'{letter}'") for letter in "abc")
    ab = hasher.joined(a, "1", b)
    bc = hasher.joined(b, "1", c)
    properties = [
        f"{hasher.joined(ab, '2', c)} = {hasher.joined(a, '1', bc)}",
        f"{hasher.joined(hasher.empty(), '0', a)} = {hasher.joined(a, '1', hasher.empty())}",
        f"{ab} <> {hasher.joined(b, '1', a)}",
    ]
    assert all(spark.range(1).selectExpr(*properties).first())
