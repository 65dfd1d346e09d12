"""Executor-side label propagation for `operators.ancestry`, on one bounded block of commits."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

Label = tuple
StepFunction = Callable[[Label, int], Label]
MergeFunction = Callable[[Label, Label], Label]
# Adjacency map: source commit -> target commit -> edge length.
Targets = dict[str, dict[str, int]]

_ROWS_PER_BATCH = 50_000


def spread_in_blocks(
    batches: Iterable[pa.RecordBatch], step: StepFunction, merge: MergeFunction
) -> Iterator[pa.RecordBatch]:
    """Compute each reachable commit's `label` from rows of `repo`, `edges` and `offers` (seeds)."""
    for batch in batches:
        seed_type = batch.schema.field("offers").type.value_type
        row_type = pa.struct([batch.schema.field("repo"), *seed_type])
        rows = []
        for repo, edges, seed_rows in zip(
            batch["repo"], batch["edges"], batch["offers"], strict=True
        ):
            repo_name, graph, seeds_by_lane = (
                repo.as_py(),
                defaultdict(dict),
                defaultdict(dict),
            )
            # Sort by descending length so that the shortest parallel edge overwrites the others.
            for edge in sorted(edges.as_py() or (), key=lambda edge: -edge["length"]):
                graph[edge["source"]][edge["target"]] = edge["length"]
            for seed in seed_rows.as_py():
                seeds_by_lane[seed["lane"]][seed["commit_id"]] = tuple(
                    seed["label"].values()
                )
            for lane, seeds in seeds_by_lane.items():
                labels = spread(seeds, graph, step, merge)
                rows.extend(
                    (repo_name, lane, commit, label) for commit, label in labels.items()
                )
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows = []
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def spread(
    seeds: dict[str, Label], graph: Targets, step: StepFunction, merge: MergeFunction
) -> dict[str, Label]:
    """Propagate labels along the edges until they converge. An acyclic graph needs one pass."""
    labels = dict(seeds)
    ranks = {
        commit: rank for rank, commit in enumerate(topological_order(seeds, graph))
    }
    needs_pass = True
    while needs_pass:
        needs_pass = False
        for commit, rank in ranks.items():
            for target, length in graph.get(commit, {}).items():
                candidate = step(labels[commit], length)
                old_label = labels.get(target)
                labels[target] = (
                    candidate if old_label is None else merge(old_label, candidate)
                )
                needs_pass |= ranks[target] <= rank and labels[target] != old_label
    return labels


def topological_order(sources: Iterable[str], graph: Targets) -> list[str]:
    """Return the commits reachable from `sources` in topological order, as far as cycles allow."""
    postorder = []
    visited = set()
    stack = [(None, iter(sources))]
    while stack:
        commit, remaining = stack[-1]
        target = next((target for target in remaining if target not in visited), None)
        if target is None:
            postorder.append(commit)
            stack.pop()
        else:
            visited.add(target)
            stack.append((target, iter(graph.get(target, ()))))
    return postorder[-2::-1]
