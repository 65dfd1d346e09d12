"""Look up a path's state at any commit on any branch using first-parent tree interval labels.

A commit applies its changes on top of its first parent's files, so a path's state is determined by
the nearest ancestor that changed it. An Euler tour (Tarjan and Vishkin, 1985) enters each commit
before all its descendants and exits it after them. Each change is therefore active over a few
spans of the tour, and a lookup finds the span containing the commit's entry position. A commit's
files are never enumerated, and neither history depth nor branch count adds any rows.

A history that fits in one block is traversed by a single task. A repository whose rows fit in one
block is replayed after a single shuffle. In larger repositories, each path within that limit is
replayed in a single sort. Only longer histories and hot paths incur the overhead of being
distributed across many tasks.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from seepwatch.functions.sql import exprs
from seepwatch.functions.walks import VISITS_SCHEMA, walk_histories
from seepwatch.operators.ancestry import (
    BLOCK_SIZE,
    assign_positions,
    find_long_histories,
    nearest_seeds,
    split_by_repo,
)
from seepwatch.operators.history import COMMIT_KEY, VERSION_KEY
from seepwatch.operators.joins import skew_join, split_by_keys
from seepwatch.operators.locality import dispatch_by_repo_size, join_by_repo
from seepwatch.operators.mainline import MAIN_LINE_ORDER, PATH_KEY
from seepwatch.operators.ordering import Timeline, last_per_key
from seepwatch.storage import (
    materialize,
    materialize_with_cleanup,
    replace_materialized,
)

_NODE_KEY = ["repo", "node"]
# A node ID is one of these prefixes plus a commit number. Roots have an empty string as parent.
_COMMIT, _STAND_IN = "'c'", "'s'"
# Segment tree levels whose cells (2^level marks each) can fit within a mark range.
_LEVELS = "explode(sequence(0, length(bin(end_mark - first_mark)) - 1)) AS level"
_VISIT_COLUMNS = ["place", "mark", "end_place", "end_mark", "head"]
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_LATEST_SPAN = f"last(span, true) OVER (PARTITION BY repo, filepath ORDER BY place, turn {_RUNNING_FRAME}) latest"
_ACTIVE_SPAN = "if(place < latest.stop, latest, NULL) AS held"


class EulerTour:
    """An Euler tour of the first-parent trees of a set of commits.

    A mainline commit's parent is its predecessor in `commit_seq`. Other commits use their first
    parent, if it is stored. Parent cycles are traversed once.

    Each row of `marked_commits` (`repo`, `commit_id`) adds a mark to a commit. Marks are numbered
    in tour order within each repository, so the marks in a span form a contiguous range.
    """

    def __init__(
        self,
        commits: DataFrame,
        marked_commits: DataFrame | None = None,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        parent_expr = (
            "if(commit_seq IS NULL, slice(parent_ids, 1, 1), array()) AS parent_ids"
        )
        graph = commits.selectExpr(*COMMIT_KEY, parent_expr, "commit_seq").dropna(
            subset=COMMIT_KEY
        )
        marked_commits = graph.limit(0) if marked_commits is None else marked_commits
        marks = marked_commits.groupBy(*COMMIT_KEY).agg(*exprs("count(*) AS marks"))
        self._long = find_long_histories(graph, block_size)
        self._block_size = block_size

        def compute_visits() -> DataFrame:
            if self._long is None:
                return _compute_single_block_visits(graph, marks)
            large_graph, small_graph = split_by_repo(graph, self._long)
            indexed_graph = assign_positions(
                materialize(large_graph.distinct()), block_size
            )
            large_marks, small_marks = split_by_repo(marks, self._long)
            return _compute_single_block_visits(small_graph, small_marks).unionByName(
                _compute_multi_block_visits(indexed_graph, large_marks)
            )

        self._visits = materialize_with_cleanup(commits.sparkSession, compute_visits)

    def first_parents(self) -> DataFrame:
        """Return each non-root commit with the `parent` it inherits its files from."""
        return self._visits.where("is_entry AND parent IS NOT NULL").select(
            *COMMIT_KEY, "parent"
        )

    def entries(self) -> DataFrame:
        """Return each commit's entry position (`place`) and first `mark` number."""
        return self._visits.where("is_entry").select(*COMMIT_KEY, "place", "mark")

    def spans(self, events: DataFrame) -> DataFrame:
        """Return each event's active spans as [`start`, `stop`) and [`first_mark`, `end_mark`).

        `events` is keyed by commit and `filepath`, and its other columns are preserved. Rows are
        deduplicated by key, keeping the maximum by those other columns. There are fewer than
        twice as many spans as events. `at_head` flags spans containing the last mainline commit.
        """

        def process_small_repos(events: DataFrame, visits: DataFrame) -> DataFrame:
            return _build_spans(
                join_by_repo(events, visits, COMMIT_KEY), _replay_events
            )

        def process_large_repos(events: DataFrame, visits: DataFrame) -> DataFrame:
            def build_path_spans(events: DataFrame, is_busy: bool) -> DataFrame:
                event_visits = skew_join(events, visits, COMMIT_KEY)
                if is_busy:
                    return _build_spans(event_visits, _replay_events_in_chunks)
                return _build_spans(event_visits.repartition(*PATH_KEY), _replay_events)

            return self._by_path(build_path_spans, events)

        visits = self._visits.select(*COMMIT_KEY, *_VISIT_COLUMNS)
        return dispatch_by_repo_size(
            process_small_repos,
            process_large_repos,
            events,
            visits,
            limit=self._block_size,
        )

    def look_up(
        self, questions: DataFrame, spans: DataFrame, keep_unknown: bool = False
    ) -> DataFrame:
        """Add `held` to `questions`: the active event at each row's commit and `filepath`, or null.

        `is_known` is true for rows with a stored commit and a non-null path. Other rows are
        dropped unless `keep_unknown` is set.
        """

        def process_large_repos(
            questions: DataFrame, spans: DataFrame, entries: DataFrame
        ) -> DataFrame:
            lookup_keys = questions.select(*VERSION_KEY).distinct()
            matches = self._by_path(
                partial(_look_up_by_path, entries), lookup_keys, spans
            )
            return skew_join(questions, matches, VERSION_KEY, "left").fillna(
                {"is_known": False}
            )

        tables = questions, spans, self.entries().drop("mark")
        results = dispatch_by_repo_size(
            _look_up_by_repo, process_large_repos, *tables, limit=self._block_size
        )
        return results if keep_unknown else results.where("is_known")

    def _by_path(
        self, transform: Callable[..., DataFrame], *tables: DataFrame
    ) -> DataFrame:
        """Apply `transform` separately to regular paths and hot paths too large for one sort."""
        if self._long is None:
            return transform(*tables, is_busy=False)
        paths = reduce(DataFrame.union, (table.select(*PATH_KEY) for table in tables))
        counts = split_by_repo(paths, self._long)[0].groupBy(*PATH_KEY).count()
        hot_paths = materialize(counts.where(f"count > {self._block_size}"))
        if hot_paths.isEmpty():
            return transform(*tables, is_busy=False)
        hot_tables, regular_tables = zip(
            *(split_by_keys(table, hot_paths, PATH_KEY) for table in tables)
        )
        return transform(*regular_tables, is_busy=False).unionByName(
            transform(*hot_tables, is_busy=True)
        )


def _look_up_by_repo(
    questions: DataFrame, spans: DataFrame, entries: DataFrame
) -> DataFrame:
    """Resolve lookups in one shuffle: sort by commit for positions, then by path for spans."""
    queries = questions.selectExpr("*", "1 AS turn").unionByName(
        entries, allowMissingColumns=True
    )
    entry_expr = "coalesce(place, max(place) OVER (PARTITION BY repo, commit_id))"
    position_expr = f"if(turn = 1 AND (commit_id IS NULL OR filepath IS NULL), NULL, {entry_expr}) AS place"
    return (
        _union_span_starts(queries, spans)
        .repartition("repo")
        .selectExpr("* EXCEPT (place)", position_expr)
        .where("turn IS NOT NULL")
        .selectExpr("*", _LATEST_SPAN)
        .where("turn = 1")
        .selectExpr(*questions.columns, _ACTIVE_SPAN, "place IS NOT NULL AS is_known")
    )


def _look_up_by_path(
    entries: DataFrame, questions: DataFrame, spans: DataFrame, is_busy: bool
) -> DataFrame:
    queries = skew_join(questions, entries, COMMIT_KEY).selectExpr("*", "1 AS turn")
    merged = _union_span_starts(queries, spans)
    if is_busy:
        results = Timeline(PATH_KEY, ["place", "turn"]).carry_forward(
            merged, "span", "latest"
        )
    else:
        results = merged.selectExpr("*", _LATEST_SPAN)
    return results.where("turn = 1").selectExpr(
        *VERSION_KEY, _ACTIVE_SPAN, "true AS is_known"
    )


def _union_span_starts(queries: DataFrame, spans: DataFrame) -> DataFrame:
    """Append each `span` at its start position. `turn` sorts it before queries at that `place`."""
    span_expr = f"{_non_key_struct_expr(spans)} AS span"
    span_starts = spans.selectExpr(*PATH_KEY, "start AS place", "0 AS turn", span_expr)
    return queries.unionByName(span_starts, allowMissingColumns=True)


def _non_key_struct_expr(df: DataFrame) -> str:
    return f"struct({', '.join(name for name in df.columns if name not in PATH_KEY)})"


def _build_spans(
    event_visits: DataFrame, replay: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build spans from events already joined to their commits' visits."""
    events = event_visits.drop(*_VISIT_COLUMNS)
    turns = (
        event_visits.groupBy(*PATH_KEY, *_VISIT_COLUMNS)
        .agg(*exprs(f"max({_non_key_struct_expr(events)}) AS entered"))
        .selectExpr(
            *PATH_KEY,
            "head",
            """stack(2, 1, place, mark, entered, -1, end_place, end_mark, NULL)
                AS (step, place, mark, event)""",
        )
    )
    return replay(turns).selectExpr(
        *(name if name in PATH_KEY else f"held.{name}" for name in events.columns),
        "place AS start",
        "stop",
        "mark AS first_mark",
        "end_mark",
        "(head >= place AND head < stop) IS TRUE AS at_head",
    )


def _replay_events(turns: DataFrame) -> DataFrame:
    """Return the entry and exit steps in `turns` after which an event is active (`held`).

    `stop` and `end_mark` come from the next step. Exiting an event restores the event most
    recently entered at the resulting depth.
    """
    path_window = "PARTITION BY repo, filepath ORDER BY place"
    depth_window = f"PARTITION BY repo, filepath, depth ORDER BY place {_RUNNING_FRAME}"
    with_depth = turns.selectExpr(
        "*",
        f"sum(step) OVER ({path_window} {_RUNNING_FRAME}) AS depth",
        f"lead(place) OVER ({path_window}) AS stop",
        f"lead(mark) OVER ({path_window}) AS end_mark",
    )
    return with_depth.where("depth > 0").selectExpr(
        "*", f"last(event, true) OVER ({depth_window}) AS held"
    )


def _replay_events_in_chunks(turns: DataFrame) -> DataFrame:
    """Replay events like `_replay_events`, without processing an entire path in one task."""
    with_depth = materialize(
        Timeline(PATH_KEY, ["place"]).running_sums(
            turns, {"depth": "step", "turn_no": "1"}
        )
    )
    next_steps = with_depth.selectExpr(
        *PATH_KEY, "turn_no - 1 AS turn_no", "place AS stop", "mark AS end_mark"
    )
    return (
        Timeline([*PATH_KEY, "depth"], ["place"])
        .carry_forward(with_depth.where("depth > 0"), "event", "held")
        .join(next_steps, [*PATH_KEY, "turn_no"])
    )


def split_into_segment_cells(spans: DataFrame) -> DataFrame:
    """Split each [`first_mark`, `end_mark`) range into segment tree cells.

    Each input row produces one row per `cell`, with at most two cells per `level`.
    """
    return (
        spans.selectExpr("*", _LEVELS)
        .selectExpr("*", "-(-first_mark >> level) AS low", "end_mark >> level AS high")
        .where("low < high")
        .selectExpr("*", "stack(2, low, low, high - 1, high) AS (cell, edge)")
        .where("edge % 2 = 1")
        .drop("low", "high", "edge")
    )


def get_enclosing_cells(df: DataFrame) -> DataFrame:
    """Return the `cell` containing `mark` at each `level` that fits [`first_mark`, `end_mark`)."""
    return df.selectExpr("*", _LEVELS).selectExpr("*", "mark >> level AS cell")


def _compute_single_block_visits(graph: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute visits for single-block histories. The block size bounds each collected list."""
    commit_expr = (
        "struct(commit_id, commit_seq, get(parent_ids, 0), coalesce(marks, 0))"
    )
    return (
        join_by_repo(graph, marks, COMMIT_KEY, "left")
        .groupBy("repo")
        .agg(*exprs(f"sort_array(collect_list({commit_expr})) AS commits"))
        .mapInArrow(walk_histories, from_arrow_schema(VISITS_SCHEMA))
    )


def _compute_multi_block_visits(graph: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute visits from `assign_positions` output, using numbers for the long IDs internally."""
    forest = _build_forest(graph)
    steps = _build_euler_tour(forest.select(*_NODE_KEY, "parent", "block"))
    weights = forest.join(marks, COMMIT_KEY).selectExpr(
        *_NODE_KEY, "1 AS step", "marks"
    )
    weighted_steps = steps.join(
        materialize(weights), [*_NODE_KEY, "step"], "left"
    ).fillna({"marks": 0})
    head_commits = last_per_key(
        forest.where("commit_seq IS NOT NULL"), ["repo"], MAIN_LINE_ORDER
    )
    head_entries = steps.where("step = 1").join(
        broadcast(head_commits), _NODE_KEY, "left_semi"
    )
    commit_lookup = forest.selectExpr(
        *COMMIT_KEY, "substr(node, 2) AS number", "parent_id AS parent"
    )
    return (
        Timeline(["repo"], ["place"])
        .running_sum(weighted_steps, "marks", "through")
        .groupBy(*_NODE_KEY)
        .agg(
            *exprs(
                "min(place) AS place",
                "min(through - marks) AS mark",
                "max(place) AS end_place",
                "max(through) AS end_mark",
            )
        )
        .selectExpr(
            "*", "substr(node, 2) AS number", f"startswith(node, {_COMMIT}) AS is_entry"
        )
        .join(commit_lookup, ["repo", "number"])
        .join(
            broadcast(head_entries.selectExpr("repo", "place AS head")), "repo", "left"
        )
        .select(*VISITS_SCHEMA.names)
    )


def _build_forest(graph: DataFrame) -> DataFrame:
    """Map each commit to a `node`, `parent` and `block`, keeping the commit and parent IDs."""
    graph = graph.selectExpr("*", "struct(place, commit_id) AS own")
    mainline = Timeline(["repo"], MAIN_LINE_ORDER).carry_forward(
        graph.where("commit_seq IS NOT NULL"), "own", "above", inclusive=False
    )
    branch_commits = graph.where("commit_seq IS NULL").selectExpr(
        "*", "get(parent_ids, 0) AS named"
    )
    parent_lookup = graph.selectExpr("repo", "commit_id AS named", "own AS above")
    node_exprs = [
        f"{_COMMIT} || place AS node",
        f"coalesce({_COMMIT} || above.place, '') AS parent",
    ]
    return materialize(
        mainline.unionByName(
            skew_join(branch_commits, parent_lookup, ["repo", "named"], "left"), True
        ).selectExpr(
            *COMMIT_KEY,
            "commit_seq",
            "above.commit_id AS parent_id",
            *node_exprs,
            "block",
        )
    )


def _build_euler_tour(forest: DataFrame) -> DataFrame:
    """Return each node's entry (1) and exit (-1) `step` with its `place` in the repository tour."""
    steps = _rank_steps(forest)
    if steps.count() < 2 * forest.count():
        unreachable_nodes = forest.join(steps, _NODE_KEY, "left_anti")
        steps = _rank_steps(materialize(_unroll_cycles(forest, unreachable_nodes)))
    return steps


def _rank_steps(forest: DataFrame) -> DataFrame:
    """Link each step to its predecessor and compute its distance from the start (list ranking)."""
    siblings = Timeline(["repo", "parent"], ["block", "node"], stretch="block")
    entry_steps = siblings.carry_forward(
        forest, "node", "elder", inclusive=False
    ).selectExpr(
        "repo", "block", "'+' || node", "array(coalesce('-' || elder, '+' || parent))"
    )
    last_children = forest.selectExpr(
        "repo", "parent AS node", "struct(block, node) AS child"
    )
    last_children = (
        last_children.groupBy(*_NODE_KEY)
        .agg({"child": "max"})
        .toDF(*_NODE_KEY, "child")
    )
    exit_steps = forest.join(last_children, _NODE_KEY, "left").selectExpr(
        "repo",
        "block",
        "'-' || node",
        "array(coalesce('-' || child.node, '+' || node))",
    )
    steps = materialize(
        entry_steps.union(exit_steps).toDF("repo", "block", "commit_id", "parent_ids")
    )
    return materialize(
        nearest_seeds(steps, steps.where("parent_ids[0] = '+'")).selectExpr(
            "repo",
            "substr(commit_id, 2) AS node",
            "if(startswith(commit_id, '+'), 1, -1) AS step",
            "distance AS place",
        )
    )


def _unroll_cycles(forest: DataFrame, unreachable_nodes: DataFrame) -> DataFrame:
    """Break each cycle at its minimum node and reparent it under an unrolled copy of the cycle."""
    pointers = materialize(
        unreachable_nodes.selectExpr(*_NODE_KEY, "parent AS reached", "node AS lowest")
    )
    for _ in range(pointers.count().bit_length()):
        next_pointers = pointers.selectExpr(
            "repo", "node AS reached", "struct(reached, lowest) AS next"
        )
        doubled_pointers = skew_join(
            pointers, next_pointers, ["repo", "reached"]
        ).selectExpr(*_NODE_KEY, "next.reached", "least(lowest, next.lowest) AS lowest")
        pointers = replace_materialized(pointers, doubled_pointers)
    # Once pointer doubling covers more hops than there are nodes, only cycle members are reached.
    cycle_nodes = pointers.join(
        pointers.selectExpr("repo", "reached AS node"), _NODE_KEY, "left_semi"
    )
    flagged_nodes = forest.join(cycle_nodes, _NODE_KEY, "left")
    dummy_node, dummy_parent = (
        f"{_STAND_IN} || substr({name}, 2)" for name in ("node", "parent")
    )
    unrolled_nodes = flagged_nodes.where("lowest IS NOT NULL").selectExpr(
        "repo", dummy_node, f"if(node = lowest, '', {dummy_parent})", "block"
    )
    parent_expr = f"if(node = lowest, {dummy_parent}, parent) AS parent"
    return flagged_nodes.selectExpr(*_NODE_KEY, parent_expr, "block").union(
        unrolled_nodes
    )
