"""Reachability counts for many branch tips, without enumerating (tip, commit) pairs.

Each tip is one bit in a lane's 64-bit mask, so shared history is traversed once per 64 tips. That
is still too expensive for very long histories, which use a trunk: a contiguous run of mainline
commits, numbered by step. A commit's `level` is the lowest step that reaches it, and a tip's
`anchor` is the highest step the tip reaches. Anything with a level at or below a tip's anchor is
therefore reachable from the tip, and is counted with a running sum along the trunk. Only the few
commits above that level are traversed.
"""

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs, string_array
from seepwatch.operators import ancestry
from seepwatch.operators.ancestry import BLOCK_SIZE, LANES_PER_BAND, LabelOps
from seepwatch.operators.history import COMMIT_KEY
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import Timeline, last_per_key, with_row_index
from seepwatch.storage import materialize

TOTALS = ["commit_count", "leaking_commits", "credential_count"]

_ITEM_KEY = ["repo", "total", "item"]
_BAND_KEY = ["repo", "band"]

_BITMASK_LABEL_OPS = LabelOps(
    "struct(bit_or(label.bits) AS bits)", lambda a, b: (a[0] | b[0],)
)
_MIN_LABEL_OPS = LabelOps("min(label)", min)
_MAX_LABEL_OPS = LabelOps("max(label)", max)


def compute_tip_exposure(
    tips: DataFrame, commits: DataFrame, leaks: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the commits, leaking commits and distinct credentials reachable from each known tip.

    `tips` has `repo` and `commit_id`; `leaks` has those columns plus `credential`.
    """
    graph = ancestry.assign_blocks(commits, block_size)
    known_tips = graph.join(tips.selectExpr(*COMMIT_KEY).distinct(), COMMIT_KEY).drop(
        "parent_ids"
    )
    trunk = _find_long_trunks(graph, block_size)
    if trunk is None:
        return _count_by_traversal(known_tips, graph, leaks)
    trunk_repos = materialize(trunk.select("repo").distinct())
    inputs = materialize(known_tips), graph, materialize(leaks)
    trunk_inputs, traversal_inputs = zip(
        *(ancestry.split_by_repo(df, trunk_repos) for df in inputs)
    )
    return _count_along_trunks(*trunk_inputs, trunk).unionByName(
        _count_by_traversal(*traversal_inputs)
    )


def _count_by_traversal(
    tips: DataFrame, graph: DataFrame, leaks: DataFrame
) -> DataFrame:
    """Count items by traversing each lane's full ancestry, for histories without a long trunk."""
    lanes = _assign_lanes(tips, "place")
    return _count_items_per_tip(
        _find_reachable_items(lanes, ancestry.build_parent_edges(graph), leaks), lanes
    )


def _assign_lanes(tips: DataFrame, *order: str) -> DataFrame:
    """Assign each tip a `bit`, `lane` and `band`, grouping tips that are adjacent in `order`."""
    return with_row_index(tips, ["repo", *order, "commit_id"], "tip_no").selectExpr(
        "*",
        "int(tip_no % 64) AS bit",
        "tip_no DIV 64 AS lane",
        f"tip_no DIV {64 * LANES_PER_BAND} AS band",
    )


def _build_commit_items(commits: DataFrame, leaks: DataFrame) -> DataFrame:
    """Unpivot commits into rows for each `item` they contribute to a `total`."""
    unpivot_expr = """stack(3,
        'commit_count', commit_id,
        'leaking_commits', if(credential IS NULL, NULL, commit_id),
        'credential_count', credential) AS (total, item)"""
    with_leaks = skew_join(commits, leaks, COMMIT_KEY, "left")
    return with_leaks.selectExpr("*", unpivot_expr).where("item IS NOT NULL")


def _find_reachable_items(
    lanes: DataFrame,
    parent_edges: DataFrame,
    leaks: DataFrame,
    floors: DataFrame | None = None,
) -> DataFrame:
    """Return, per lane and item, the bitmask (`bits`) of the tips that reach the item."""
    seeds = lanes.selectExpr("*", "struct(shiftleft(1L, bit) AS bits) AS label")
    reachable_commits = ancestry.propagate_labels(
        seeds, parent_edges, "parent", _BITMASK_LABEL_OPS, floors
    )
    grouped_items = _build_commit_items(reachable_commits, leaks).groupBy(
        "lane", *_ITEM_KEY
    )
    return grouped_items.agg(*exprs("bit_or(label.bits) AS bits"))


def _count_items_per_tip(items: DataFrame, lanes: DataFrame) -> DataFrame:
    """Count reachable items per tip, pre-aggregating items that share a bitmask."""
    return (
        items.groupBy("lane", "bits", "total")
        .count()
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .where("getbit(bits, bit) = 1")
        .transform(_sum_totals_by, "lane", "bit")
        .join(lanes, ["lane", "bit"])
        .selectExpr(*COMMIT_KEY, *TOTALS)
    )


def _sum_totals_by(counts: DataFrame, *key: str) -> DataFrame:
    sum_exprs = (f"sum(if(total = '{total}', count, 0)) AS {total}" for total in TOTALS)
    return counts.groupBy(*key).agg(*exprs(*sum_exprs))


def _find_long_trunks(graph: DataFrame, min_length: int) -> DataFrame | None:
    """Return the commits, with their `step`, of each repository's longest contiguous mainline run.

    Only runs longer than `min_length` qualify. Return None if there are none.
    """
    multi_block_repos = graph.where("place > 0").select("repo").distinct()
    if multi_block_repos.isEmpty():
        return None
    mainlines = skew_join(
        graph.where("commit_seq IS NOT NULL"), multi_block_repos, "repo", "left_semi"
    )
    indexed_commits = with_row_index(
        mainlines, ["repo", "commit_seq", "commit_id"], "step"
    )
    previous_commits = indexed_commits.selectExpr(
        "repo", "step + 1 AS step", "commit_id AS previous"
    )
    run_start_expr = "if(array_contains(parent_ids, previous), NULL, step)"
    with_previous = indexed_commits.join(previous_commits, ["repo", "step"], "left")
    runs = materialize(
        Timeline(["repo"], ["step"]).carry_forward(with_previous, run_start_expr, "run")
    )
    long_runs = runs.groupBy("repo", "run").count().where(f"count > {min_length}")
    if long_runs.isEmpty():
        return None
    return materialize(
        skew_join(runs, last_per_key(long_runs, ["repo"], ["count"]), ["repo", "run"])
    )


def _count_along_trunks(
    tips: DataFrame, graph: DataFrame, leaks: DataFrame, trunk: DataFrame
) -> DataFrame:
    """Traverse each band down to its `floor` (lowest tip anchor), then add the remaining counts."""
    parent_edges = ancestry.build_parent_edges(graph)
    trunk_seeds = trunk.selectExpr("*", "0L AS lane", "struct(step) AS label")
    levels = materialize(
        ancestry.propagate_labels(
            trunk_seeds, parent_edges, "parent", _MIN_LABEL_OPS
        ).selectExpr(*COMMIT_KEY, "label.step AS level")
    )
    anchors = ancestry.propagate_labels(
        trunk_seeds, parent_edges, "child", _MAX_LABEL_OPS
    ).selectExpr(*COMMIT_KEY, "label.step AS anchor")
    lanes = _assign_lanes(tips.join(anchors, COMMIT_KEY, "left"), "anchor", "place")
    floors = materialize(
        lanes.groupBy(*_BAND_KEY).agg(*exprs("min(nvl(anchor, -1)) AS floor"))
    )

    edges_with_levels = skew_join(
        parent_edges.drop("level"),
        levels.toDF("repo", "parent", "level"),
        ["repo", "parent"],
        "left",
    )
    item_levels = materialize(
        _build_commit_items(levels, leaks)
        .groupBy(*_ITEM_KEY)
        .agg(*exprs("min(level) AS level"))
    )
    items_above_floor = (
        _find_reachable_items(lanes, materialize(edges_with_levels), leaks, floors)
        .join(item_levels, _ITEM_KEY, "left")
        .transform(ancestry.above_floor, floors)
    )
    counts_up_to_floor = lanes.join(
        _count_items_up_to_floor(floors, item_levels), _BAND_KEY
    )
    partial_counts = _count_items_per_tip(items_above_floor, lanes).unionByName(
        counts_up_to_floor.selectExpr(*COMMIT_KEY, *TOTALS)
    )
    return partial_counts.groupBy(*COMMIT_KEY).agg(
        *exprs(*(f"sum({total}) AS {total}" for total in TOTALS))
    )


def _count_items_up_to_floor(floors: DataFrame, item_levels: DataFrame) -> DataFrame:
    """Count the items whose level is at or below each band's floor."""
    level_counts = (
        item_levels.groupBy("repo", "total", "level")
        .count()
        .selectExpr("*", "-1L AS band")
    )
    floor_lookups = floors.selectExpr(
        *_BAND_KEY,
        "floor AS level",
        f"explode({string_array(TOTALS)}) AS total",
        "0L AS count",
    )
    return (
        Timeline(["repo", "total"], ["level", "band"])
        .running_sum(level_counts.unionByName(floor_lookups), "count", "so_far")
        .where("band >= 0")
        .selectExpr(*_BAND_KEY, "total", "so_far AS count")
        .transform(_sum_totals_by, *_BAND_KEY)
    )
