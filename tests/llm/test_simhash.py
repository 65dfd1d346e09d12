"""Test SimHash fingerprints, Golay keys and near-duplicate groups against pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from seepwatch.llm import frames, golay, simhash
from seepwatch.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    ascii_lower,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_fingerprint(text):
    words = ascii_lower(text).encode().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = Counter(
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> n & 1)
        for n in range(64)
    ]
    return sum(1 << n for n in range(64) if 2 * bit_counts[n] > len(shingles))


def brute_force(texts, max_distance=2):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    unvisited = set(fingerprints)
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for member in component:
            neighbors = {
                n
                for n in unvisited
                if (fingerprints[n] ^ fingerprints[member]).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
            yield member, fingerprints[member], component[0]


def to_unsigned_rows(groups_df):
    return [
        (doc_id, value % 2**64, root) for doc_id, value, root in collect_rows(groups_df)
    ]


def test_every_word_has_one_or_six_nearest_codewords():
    assert Counter((golay.build_error_table() >= 0).sum(axis=1).tolist()) == {
        1: 277,
        6: 1771,
    }


def test_fingerprints_within_hamming_distance_two_share_a_key():
    flip_masks = [0] + [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    error_table = golay.build_error_table()
    rng = random.Random(0)
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]:
        fingerprints = np.array([value ^ mask for mask in flip_masks], np.uint64).view(
            np.int64
        )
        rows, keys = golay.fuzzy_keys(fingerprints, error_table)
        assert len(set(rows[np.isin(keys, keys[rows == 0])])) == len(flip_masks)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(2, 16), (2, 1), (2, 10**6), (1, 2), (0, 2)]
)
def test_transitive_and_dense_groups_match_brute_force(
    spark, monkeypatch, many_partitions, distance, crowd
):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(3)
    versions = [random_text(rng, 400).split()]
    for _ in range(250):
        versions.append(list(rng.choice(versions)))
        versions[-1][rng.randrange(400)] = random_text(rng, 1)
    texts = dict(zip(rng.sample(range(1000), len(versions)), map(" ".join, versions)))
    groups_df = find_near_duplicate_groups(
        documents(spark, list(texts.items())), max_distance=distance
    )
    assert_same_rows(to_unsigned_rows(groups_df), brute_force(texts, distance))


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    texts = {
        1: None,
        2: " \t",
        3: "Éa B",
        4: "Éa\vb",
        5: "éa b",
        6: "a b c d " * 50_000,
    }
    rows = [*texts.items(), (3, "Éa B"), (5, "less"), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "unwanted"
    )
    assert_same_rows(
        to_unsigned_rows(find_near_duplicate_groups(docs_df)), brute_force(texts)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(None,), (1,), (3,), (5,), (6,)]
    )
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0
