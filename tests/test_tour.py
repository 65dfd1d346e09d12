"""Tests that Euler tour lookups at any commit match a naive ancestor traversal."""

import random

import pytest

from seepwatch.operators import ordering
from seepwatch.operators import tour as tours
from seepwatch.operators.tour import EulerTour
from tests.support import assert_same_rows, frame, collect_rows

COMMITS_SCHEMA = (
    "repo string, commit_id string, commit_seq bigint, parent_ids array<string>"
)
FILE_VERSIONS_SCHEMA = "repo string, commit_id string, filepath string"


def generate_commit_graph(rng):
    """Build a parent map: mainline, deep and wide branches, missing parents, cycles with tails."""
    parents = {f"m{n:02}": f"m{n - 1:02}" for n in range(40)}
    parents |= {
        "loop": "loop",
        "x0": "x2",
        "x1": "x0",
        "x2": "x1",
        "orphan": "absent",
        "": None,
    }
    for n in range(150):
        parents[f"s{n}"] = (
            f"s{n - 1}" if n and rng.random() < 0.7 else rng.choice(list(parents))
        )
    return parents


@pytest.mark.parametrize("block_size", [16, 1000])
def test_lookup_returns_nearest_ancestor_that_modified_path(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(ordering, "STRETCH_LENGTH", block_size)
    rng = random.Random(block_size)
    parents = generate_commit_graph(rng)
    # Mainline commits are ordered by commit_seq, regardless of their parent_ids.
    rows = [
        (
            ("r", commit, int(commit[1:]) * 3, ["s5"])
            if commit[:1] == "m"
            else ("r", commit, None, [parent])
        )
        for commit, parent in parents.items()
    ]
    lookup_keys = [("r", commit, path) for commit in parents for path in "abc"]
    events = {
        *rng.sample(lookup_keys, 90),
        ("r", "x1", "a"),
        ("r", "x2", "b"),
        ("r", "absent", "a"),
    }
    tips = rng.choices(list(parents), k=60)

    def find_nearest_change(commit, path):
        for _ in parents:
            if commit not in parents or ("r", commit, path) in events:
                return commit if commit in parents else None
            commit = parents[commit]
        return None

    tips_df = frame(
        spark, [("r", tip) for tip in tips], "repo string, commit_id string"
    )
    tour = EulerTour(frame(spark, rows + rows[:5], COMMITS_SCHEMA), tips_df, block_size)
    spans_df = tour.spans(frame(spark, events, FILE_VERSIONS_SCHEMA))
    lookups_df = frame(
        spark, [*lookup_keys, ("r", "absent", "a")], FILE_VERSIONS_SCHEMA
    )
    result_df = tour.look_up(lookups_df, spans_df).selectExpr(
        "commit_id", "filepath", "held.commit_id AS held"
    )
    assert_same_rows(
        result_df,
        [
            (commit, path, find_nearest_change(commit, path))
            for _, commit, path in lookup_keys
        ],
    )

    span_rows = collect_rows(
        spans_df.selectExpr("commit_id", "filepath", "end_mark - first_mark")
    )
    assert len(span_rows) < 2 * len(events)
    expected = [
        (find_nearest_change(tip, path), path) for tip in tips for path in "abc"
    ]
    assert sorted(
        (commit, path)
        for commit, path, tip_count in span_rows
        for _ in range(tip_count)
    ) == sorted(row for row in expected if row[0] is not None)


def test_step_ranking_runs_only_for_repos_exceeding_block_size(spark, monkeypatch):
    ranked_repos = set()
    original_nearest_seeds = tours.nearest_seeds

    def spy_nearest_seeds(steps, seeds):
        ranked_repos.update(collect_rows(steps.select("repo")))
        return original_nearest_seeds(steps, seeds)

    monkeypatch.setattr(tours, "nearest_seeds", spy_nearest_seeds)
    lengths = {"long": 30, "short": 16, "single": 1}
    rows = [
        (repo, f"c{n}", n, [])
        for repo, length in lengths.items()
        for n in range(length)
    ]
    tour = EulerTour(frame(spark, rows, COMMITS_SCHEMA), block_size=16)
    assert ranked_repos == {("long",)}

    events = [(*row[:2], "busy") for row in rows] + [
        (repo, "c0", "calm") for repo in lengths
    ]
    spans_df = tour.spans(frame(spark, events, FILE_VERSIONS_SCHEMA))
    expected = [
        (repo, f"c{length - 1}", "busy") for repo, length in lengths.items()
    ] + events[-3:]
    assert_same_rows(
        spans_df.where("at_head").select("repo", "commit_id", "filepath"), expected
    )
    assert_same_rows(
        tour.first_parents(), [(r, c, f"c{n - 1}") for r, c, n, _ in rows if n]
    )
