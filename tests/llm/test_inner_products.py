"""Tests for top-k inner product search, using a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from seepwatch.llm import inner_products
from seepwatch.llm.inner_products import top_inner_products
from tests.llm.support import with_conflicting_columns, write_table
from tests.support import assert_same_rows, frame


def make_vectors_df(spark, rows, element_type="bigint"):
    return frame(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def brute_force(queries, candidates, k, exclude_own_id=True):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if not (exclude_own_id and vec_id == query_id)
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def make_varied_norm_matrix(count, width):
    """Generate integer vectors with widely varying norms near a three-dimensional subspace."""
    rng = np.random.default_rng(0)
    low_rank = rng.normal(size=(count, 3)) @ rng.normal(size=(3, width))
    noisy = low_rank + rng.normal(size=(count, width)) / 5
    return (100 * noisy * rng.lognormal(size=(count, 1))).astype(np.int64)


@pytest.mark.parametrize("shape", ["uneven", "ties", "huge"])
def test_multi_block_search_matches_brute_force(spark, many_partitions, shape):
    rng = np.random.default_rng(1)
    matrix = {
        "uneven": make_varied_norm_matrix(400, 8),
        "ties": rng.integers(-1, 2, (400, 8)) * (np.arange(400) % 3 > 0)[:, None],
        "huge": (1 << 29) + rng.integers(0, 2, (400, 8)),
    }[shape]
    rows = list(zip(rng.permutation(400).tolist(), matrix.tolist()))
    result = top_inner_products(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows),
        block_cells=8 * 40,
    )
    assert_same_rows(result, brute_force(rows[::4], rows, 5))


@pytest.mark.parametrize("bounds", [1, 3, 16])
def test_blocks_sharing_a_norm_bound_match_brute_force(spark, monkeypatch, bounds):
    monkeypatch.setattr(inner_products, "MAX_LENGTH_BOUNDS", bounds)
    rows = list(enumerate(make_varied_norm_matrix(203, 8).tolist()))
    queries = make_vectors_df(spark, rows[::40])
    candidates = make_vectors_df(spark, rows)
    result = top_inner_products(queries, candidates, 3, block_cells=8 * 7)
    assert_same_rows(result, brute_force(rows[::40], rows, 3))


def test_replicates_blocks_only_to_query_groups_that_probe_them(spark, monkeypatch):
    captured_dfs = []
    original_further_visits = inner_products._further_visits
    monkeypatch.setattr(
        inner_products,
        "_further_visits",
        lambda *args: captured_dfs.extend(original_further_visits(*args))
        or captured_dfs,
    )
    rows = list(enumerate(make_varied_norm_matrix(2000, 8).tolist()))
    top_inner_products(
        make_vectors_df(spark, rows[::10]),
        make_vectors_df(spark, rows),
        block_cells=8 * 20,
    )
    probed, replicated = (
        set(df.select("party", "block").collect()) for df in captured_dfs
    )
    assert replicated == probed
    assert len(replicated) < 0.25 * 10 * 100


def test_handles_doubles_and_blocks_smaller_than_k(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(30, 4)).tolist()))
    vectors_df = make_vectors_df(spark, rows, "double")
    result = top_inner_products(
        vectors_df.limit(3), vectors_df, 20, exclude_own_id=False, block_cells=12
    )
    assert_same_rows(result, brute_force(rows[:3], rows, 20, exclude_own_id=False))


def test_prunes_most_pairs_before_full_scoring(monkeypatch):
    matrix = make_varied_norm_matrix(20_000, 32)
    norms = np.linalg.norm(matrix, axis=1)
    block = pa.table(
        {
            "id": np.arange(len(matrix)),
            "vector": matrix.tolist(),
            "norm": norms,
            "place": np.argsort(np.argsort(-norms)),
            "floor": np.full(len(matrix), -np.inf),
        }
    )
    pair_counts = []
    original_products = inner_products._products
    monkeypatch.setattr(
        inner_products,
        "_products",
        lambda *args: pair_counts.append(len(args[1])) or original_products(*args),
    )
    rotation = np.linalg.svd(matrix, full_matrices=False).Vh.T
    assert (
        len(inner_products._BlockSearch(5, True, rotation, 3).tile(block[:100], block))
        == 500
    )
    assert sum(pair_counts) < 0.01 * 100 * len(matrix)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    ignored_rows = [(1, [1, 2]), (2, [2]), (None, [9, 9]), (5, None), (6, [9, None])]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, valid_rows + ignored_rows),
        "norm",
        "score",
        "rank",
        "vector",
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df),
        brute_force(valid_rows, valid_rows, 5),
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0)).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df).count() == 0


def test_raises_only_when_a_score_overflows(spark):
    rows = [(1, [1 << 40]), (2, [3])]
    vectors_df = make_vectors_df(spark, rows)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df), brute_force(rows, rows, 5)
    )
    with pytest.raises(PythonException, match="does not fit"):
        top_inner_products(vectors_df, vectors_df, exclude_own_id=False)
