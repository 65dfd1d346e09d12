"""Merge per-task automata into one automaton per range partition of the sorted sequences."""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs
from seepwatch.llm.automata import Automaton, Tree, Words, union
from seepwatch.operators.ordering import with_row_index
from seepwatch.storage import materialize

# Maximum number of pieces an automaton is split into per round, to avoid tiny pieces.
# Larger range counts take several rounds, each of which merges before splitting again.
FAN_OUT = 128
SAMPLES_PER_RANGE = 64
# Bounds can be truncated because they only need to sort near the sampled sequence.
_BOUND_WORD_BYTES = 256

_PIECES_SCHEMA = "first bigint, route bigint, automaton binary"

# Builds size-bounded trees from a task's rows.
TreeBuilder = Callable[[Iterable[pa.RecordBatch]], Iterator[Tree]]


class PrefixRanges:
    """Up to `count` range partitions of similar size. A common prefix can span several ranges.

    Bounds are sampled from the trees built from `sample_df`, which have about `sampled_arcs` arcs.
    They only affect which task sums a sequence's weights.
    """

    def __init__(
        self, sample_df: DataFrame, grow: TreeBuilder, count: int, sampled_arcs: int
    ) -> None:
        step = max(1, sampled_arcs // (count * SAMPLES_PER_RANGE))
        paths = sample_df.mapInArrow(
            partial(_sample_paths, grow=grow, step=step), "words array<binary>"
        )
        paths = with_row_index(materialize(paths), ["words"], "place")
        n_paths = paths.count()
        stride = max(1, -(-n_paths // count))
        self._count = max(1, -(-n_paths // stride))
        self._bounds = paths.where(f"place > 0 AND place % {stride} = 0").selectExpr(
            f"place DIV {stride} AS number", "words"
        )

    def unite(
        self, df: DataFrame, grow: TreeBuilder, merge: np.ufunc, min_weight: int = 1
    ) -> DataFrame:
        """Build trees from `df` and merge them into one `automaton` per range, indexed by `first`.

        Weights of equal sequences are merged, then sequences below `min_weight` are pruned along
        with all their extensions. A sequence's weight must therefore not exceed that of its prefix.
        """
        width = 1
        while width * FAN_OUT < self._count:
            width *= FAN_OUT
        top_bounds = self._bounds.where(f"number % {width} = 0").toArrow()
        build_pieces = partial(
            _build_and_split_trees, grow=grow, bounds=_listed(top_bounds), width=width
        )
        pieces = df.mapInArrow(build_pieces, _PIECES_SCHEMA)
        while width > 1:
            # Materialize because a piece's route depends on its bytes, which may change on task retry.
            pieces = self._narrowed(materialize(pieces), width, merge)
            width //= FAN_OUT

        def merge_and_prune(group: pa.Table) -> pa.Table:
            tree = _union_pieces(group, merge, min_weight).at_least(min_weight)
            return pa.table(_cut(tree, [], group["first"][0].as_py(), 1))

        return (
            self._by_route(pieces)
            .applyInArrow(merge_and_prune, _PIECES_SCHEMA)
            .drop("route")
        )

    def _narrowed(self, pieces: DataFrame, width: int, merge: np.ufunc) -> DataFrame:
        """Merge pieces that span `width` ranges in `width` groups, then split on finer bounds."""
        next_width = width // FAN_OUT
        inner_bounds = self._bounds.where(
            f"number % {next_width} = 0 AND number % {width} > 0"
        )
        first_range = f"number - number % {width}"
        routes = exprs(
            f"explode(sequence({first_range}, {first_range} + {width - 1})) AS route"
        )

        def merge_and_split(group: pa.Table, bounds: pa.Table) -> pa.Table:
            if not len(group):
                return group
            tree = _union_pieces(group, merge)
            start = group["first"][0].as_py()
            return pa.table(_cut(tree, _listed(bounds), start, next_width))

        cogrouped = self._by_route(pieces).cogroup(
            self._by_route(inner_bounds.select("*", *routes))
        )
        return cogrouped.applyInArrow(merge_and_split, _PIECES_SCHEMA)

    def _by_route(self, df: DataFrame):
        # Set the partition count explicitly, since pieces are many times larger once unpacked.
        return df.repartition(self._count, "route").groupBy("route")


def _sample_paths(
    batches: Iterable[pa.RecordBatch], grow: TreeBuilder, step: int
) -> Iterator[pa.RecordBatch]:
    for tree in grow(batches):
        paths = [
            [word[:_BOUND_WORD_BYTES] for word in tree.words(depth, arc)]
            for depth, arcs in enumerate(tree.depths)
            for arc in range(zlib.crc32(arcs.label) % step, len(arcs.label), step)
        ]
        yield pa.record_batch({"words": pa.array(paths, pa.list_(pa.binary()))})


def _listed(bounds: pa.Table) -> list[Words]:
    return list(map(tuple, bounds.sort_by("number")["words"].to_pylist()))


def _union_pieces(pieces: pa.Table, merge: np.ufunc, floor: int = 1) -> Tree:
    automata = [Automaton.from_bytes(piece.as_py()) for piece in pieces["automaton"]]
    return union(automata, merge, floor)


def _build_and_split_trees(
    batches: Iterable[pa.RecordBatch],
    grow: TreeBuilder,
    bounds: list[Words],
    width: int,
) -> Iterator[pa.RecordBatch]:
    # Use map, since a loop variable would keep each tree in memory while the next is built.
    return map(partial(_cut, bounds=bounds, start=0, width=width), grow(batches))


def _cut(tree: Tree, bounds: list[Words], start: int, width: int) -> pa.RecordBatch:
    """Split a tree at `bounds`. Each piece spans `width` ranges and is routed to one of them."""
    rows = []
    for index, piece in tree.split(bounds):
        first_range = start + index * width
        serialized = piece.minimized().to_bytes()
        route = first_range + zlib.crc32(serialized) % width
        rows.append({"first": first_range, "route": route, "automaton": serialized})
    # Otherwise Arrow retains the memory used to build the tree for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    schema = pa.schema(
        {"first": pa.int64(), "route": pa.int64(), "automaton": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)
