"""Executor-side Euler tour for `operators.tour`, on commit histories that fit in one block."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa

VISITS_SCHEMA = pa.schema(
    {
        "repo": pa.string(),
        "commit_id": pa.string(),
        "is_entry": pa.bool_(),
        "parent": pa.string(),
        "place": pa.int32(),
        "mark": pa.int64(),
        "end_place": pa.int32(),
        "end_mark": pa.int64(),
        "head": pa.int32(),
    }
)
# A commit ID and a flag: True for the commit itself, False for a virtual copy that unrolls a cycle.
Node = tuple[str, bool]

_ROWS_PER_BATCH = 10_000


def walk_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each `repo` and its `commits` (ID, number, parent, marks) to `VISITS_SCHEMA` rows."""
    row_type, rows = pa.struct(VISITS_SCHEMA), []
    for batch in batches:
        for repo, commits in zip(
            batch["repo"].to_pylist(), batch["commits"], strict=True
        ):
            rows += _visits(
                repo, *(field.to_pylist() for field in commits.values.flatten())
            )
            if len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows = []
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _visits(
    repo: str, ids: list, seq_nums: list, parent_ids: list, mark_counts: list
) -> list[tuple]:
    weights = dict(zip(ids, mark_counts))
    order = dict(zip(ids, seq_nums))
    mainline = sorted(
        (c for c in order if order[c] is not None), key=lambda c: (order[c], c)
    )
    parents = {
        commit: parent if parent in weights else None
        for commit, parent in zip(ids, parent_ids)
    }
    parents.update(zip(mainline, [None, *mainline]))
    children = defaultdict(list)
    for node, parent in sorted(_unroll_cycles(parents).items(), reverse=True):
        children[parent].append(node)

    entries = {}
    exits = {}
    stack = children[None]
    total_weight = 0
    while stack:
        commit, is_entry = node = stack.pop()
        position = len(entries) + len(exits)
        if node in entries:
            exits[node] = position, total_weight
        else:
            entries[node] = position, total_weight
            total_weight += weights[commit] if is_entry else 0
            stack += [node, *children[node]]
    head = entries[mainline[-1], True][0] if mainline else None
    return [
        (repo, *node, parents[node[0]], *entries[node], *exits[node], head)
        for node in entries
    ]


def _unroll_cycles(parents: dict[str, str | None]) -> dict[Node, Node | None]:
    """Break each cycle by reparenting its lowest-ID commit onto a virtual chain of its members."""
    forest = {(c, True): None if p is None else (p, True) for c, p in parents.items()}
    visited = {None}
    for commit in parents:
        path = []
        while commit not in visited:
            visited.add(commit)
            path.append(commit)
            commit = parents[commit]
        if commit in path:
            cycle = path[path.index(commit) :]
            forest.update(
                {(member, False): (parents[member], False) for member in cycle}
            )
            min_id = min(cycle)
            forest[min_id, True], forest[min_id, False] = forest[min_id, False], None
    return forest
