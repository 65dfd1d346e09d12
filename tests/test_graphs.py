"""Tests for connected components, ancestry and lineage on worst-case graphs for naive iteration."""

import itertools
import random

import pytest

from seepwatch.operators import ancestry, branch_reach, lineage, mainline
from seepwatch.operators.branch_reach import compute_tip_exposure
from seepwatch.operators.components import (
    connected_components,
    cluster_repos_by_shared_items,
)
from seepwatch.sources.tables import SCHEMAS
from tests.plain.data import group_by_shared_items
from tests.support import assert_same_rows, frame, collect_rows

COMMITS_SCHEMA = (
    "repo string, commit_id string, parent_ids array<string>, commit_seq bigint"
)
LEAKS_SCHEMA = "repo string, commit_id string, credential string"


def test_long_chain_and_star_form_two_components(spark):
    chain = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 1400)],
        (7000, 7000),
    ]
    roots_df = connected_components(frame(spark, edges, "a int, b int"))
    expected = [(n, 0) for n in range(1, 600)] + [
        (n, 1000) for n in [*range(1001, 1400), 5000]
    ]
    assert_same_rows(roots_df, expected)


def test_repo_clustering_matches_reference_on_random_input(spark):
    rng = random.Random(2)
    items_by_repo = {f"r{n}": set(rng.choices(range(500), k=2)) for n in range(250)}
    pairs = [(repo, item) for repo, items in items_by_repo.items() for item in items]
    clusters_df = cluster_repos_by_shared_items(
        frame(spark, pairs * 2, "repo string, item int")
    )
    columns = ["repo", "leader", "group_size", "group_items", "items - sole_items"]
    assert_same_rows(
        clusters_df.selectExpr(*columns), group_by_shared_items(items_by_repo)
    )


@pytest.fixture(scope="module", params=["broken main line", "long trunk"])
def tangle(request):
    """Build a commit graph with merges, multiple roots, missing parents and cycles.

    Return the commit rows, each commit's shortest distances to its ancestors, and the leaks.
    """
    rng = random.Random(3)
    ids = [f"{rng.getrandbits(32):x}" for _ in range(150)]
    parents = {
        commit: rng.choices(
            [*ids[max(n - 4, 0) : n] * 9, None, "gone"], k=rng.choice([1, 1, 2])
        )
        for n, commit in enumerate(ids)
    }
    parents[ids[60]] = [ids[66], ids[59]]
    parents[ids[10]].append(ids[10])
    main_line = ids[101:]
    if request.param == "long trunk":
        main_line = ids[20::2]
        for older, newer in itertools.pairwise(main_line):
            parents[newer].insert(0, older)
    else:
        parents[ids[30]].append(ids[120])
    distances = {}
    for commit in ids:
        depths, queue = {commit: 0}, [commit]
        for child in queue:
            unvisited = [
                p
                for p in dict.fromkeys(parents[child])
                if p in parents and p not in depths
            ]
            depths |= dict.fromkeys(unvisited, depths[child] + 1)
            queue += unvisited
        distances[commit] = depths
    leaks = {(rng.choice(ids[::25]), rng.choice("abcd")) for _ in range(8)}
    commits = [
        ("r", c, parents[c], n if c in main_line else None) for n, c in enumerate(ids)
    ]
    return [*commits, ("other", ids[0], [], 0)], distances, leaks


def make_commit_graph_dfs(spark, commit_graph):
    commits, _, leaks = commit_graph
    return frame(spark, commits, COMMITS_SCHEMA), frame(
        spark, [("r", *leak) for leak in leaks], LEAKS_SCHEMA
    )


@pytest.mark.parametrize("block_size", [40, 1000])
def test_nearest_leaks_are_independent_of_block_size(spark, tangle, block_size):
    _, distances, leaks = tangle
    expected = [
        ("r", commit, *min(reachable_leaks))
        for commit, depths in distances.items()
        if (
            reachable_leaks := [
                (depths[leak], leak) for leak, _ in leaks if leak in depths
            ]
        )
    ]
    assert_same_rows(
        ancestry.find_rewrite_scope(*make_commit_graph_dfs(spark, tangle), block_size),
        expected,
    )


@pytest.mark.parametrize(("block_size", "oldest_tip"), [(40, 0), (40, 80), (1000, 0)])
def test_tip_exposure_accepts_arbitrary_commits_as_tips(
    spark, tangle, block_size, oldest_tip
):
    rows, distances, leaks = tangle
    expected = [("other", rows[-1][1], 1, 0, 0)]
    for tip, ancestors in list(distances.items())[oldest_tip:]:
        reachable_leaks = [leak for leak in leaks if leak[0] in ancestors]
        counts = len({commit for commit, _ in reachable_leaks}), len(
            {value for _, value in reachable_leaks}
        )
        # When every tip has a long history, most of its ancestors lie below the tips' common base.
        if len(ancestors) > oldest_tip / 2:
            expected.append(("r", tip, len(ancestors), *counts))
    tips_df = frame(
        spark, [row[:2] for row in expected], "repo string, commit_id string"
    )
    assert_same_rows(
        compute_tip_exposure(
            tips_df, *make_commit_graph_dfs(spark, tangle), block_size
        ),
        expected,
    )


def test_tip_exposure_handles_thousands_of_tips_in_one_history(spark):
    commits_df = spark.range(9000).selectExpr(
        "'r' AS repo",
        "string(id) AS commit_id",
        "array(string(id - 1 - int(id % 3 = 0))) AS parent_ids",
        "if(id % 3 = 2, NULL, id) AS commit_seq",
        "string(id DIV 100) AS credential",
    )
    tips_df = commits_df.where("commit_seq IS NULL")
    leaks_df = commits_df.where("commit_seq % 3 = 0")
    expected = [
        ("r", str(n), n - n // 3 + 1, n // 3 + 1, (n - 2) // 100 + 1)
        for n in range(2, 9000, 3)
    ]
    assert_same_rows(
        compute_tip_exposure(tips_df, commits_df, leaks_df.drop("commit_seq"), 2000),
        expected,
    )


def test_large_history_is_partitioned_into_bounded_blocks(spark):
    commits_df = spark.range(50_000).selectExpr(
        "'r' AS repo",
        "md5(string(id)) AS commit_id",
        "array(md5(string(id - 1))) AS parent_ids",
        "id AS commit_seq",
    )
    block_sizes_df = ancestry.assign_blocks(commits_df).groupBy("block").count()
    assert sorted(size for _, size in collect_rows(block_sizes_df)) == [
        17_232,
        ancestry.BLOCK_SIZE,
    ]
    scope_df = ancestry.find_rewrite_scope(
        commits_df, commits_df.where("commit_id = md5('0')")
    )
    assert scope_df.where("commit_id = md5(string(distance))").count() == 50_000


def test_pass_count_grows_logarithmically_with_depth(spark, written_plans):
    pass_counts = []
    for depth in (400, 6400):
        commits_df = spark.range(depth).selectExpr(
            "'r' AS repo",
            "string(id) AS commit_id",
            "array(string(id - 1), string(if(id % 200 = 199, id - 11, NULL))) AS parent_ids",
            "id AS commit_seq",
        )
        written_plans.clear()
        scope_df = ancestry.find_rewrite_scope(
            commits_df, commits_df.where("commit_id = '0'"), block_size=100
        )
        expected = [("r", str(n), n - (n + 1) // 200 * 10, "0") for n in range(depth)]
        assert_same_rows(scope_df, expected)
        pass_counts.append(len(written_plans))
    assert pass_counts[1] <= pass_counts[0] + 4


def test_lineage_tracks_file_across_300_renames(spark):
    commits = [("r", f"c{n}", n, [], None, None) for n in range(301)]
    changes = [("r", "c0", "p0", 0, "A", None, "b")]
    for n in range(1, 301):
        changes.append(("r", f"c{n}", f"p{n % 7}", 0, "R100", f"p{(n - 1) % 7}", "b"))
    events_df = mainline.get_path_events(
        frame(spark, commits, SCHEMAS["repo_commits"]),
        frame(spark, changes, SCHEMAS["file_changes"]),
    )
    paths = [f"p{n % 7}" for n in range(301)]
    assert collect_rows(lineage.trace_rename_lineage(events_df)) == [
        ("r", "p6", "p0", "c0", 301, paths)
    ]


def make_long_and_short_histories(spark):
    lengths = {"long": 25, "short": 5}
    rows = [
        (r, str(n), [str(n - 1)], n)
        for r, length in lengths.items()
        for n in range(length)
    ]
    return (
        rows,
        frame(spark, rows, COMMITS_SCHEMA),
        frame(spark, [(r, "0", "a") for r in lengths], LEAKS_SCHEMA),
    )


def spy_on_input_repos(monkeypatch, module, function_name):
    seen_repos = set()
    original = getattr(module, function_name)

    def spy(df, *args):
        seen_repos.update(repo for (repo,) in collect_rows(df.select("repo")))
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return seen_repos


def test_only_multi_block_histories_are_contracted(spark, monkeypatch):
    contracted_repos = spy_on_input_repos(monkeypatch, ancestry, "_chains")
    rows, commits_df, leaks_df = make_long_and_short_histories(spark)
    expected = [(repo, commit, n, "0") for repo, commit, _, n in rows]
    assert_same_rows(ancestry.find_rewrite_scope(commits_df, leaks_df, 10), expected)
    assert contracted_repos == {"long"}


def test_trunk_counting_skips_histories_without_a_trunk(spark, monkeypatch):
    trunk_repos = spy_on_input_repos(monkeypatch, branch_reach, "_count_along_trunks")
    rows, commits_df, leaks_df = make_long_and_short_histories(spark)
    expected = [(repo, commit, n + 1, 1, 1) for repo, commit, _, n in rows]
    assert_same_rows(
        compute_tip_exposure(commits_df, commits_df, leaks_df, 10), expected
    )
    assert trunk_repos == {"long"}
