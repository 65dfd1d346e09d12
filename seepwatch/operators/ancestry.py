"""Ancestry queries on commit graphs that are thousands or millions of commits deep.

Propagating labels one edge per shuffle would need as many shuffles as the history is deep. Instead,
graphs are partitioned into bounded-size blocks of neighbouring commits. Tasks propagate labels
within a block, and joins propagate them between blocks until convergence, following Tian et al.,
"From 'Think Like a Vertex' to 'Think Like a Graph'" (2013). In multi-block histories, linear chains
are contracted first, so labels propagate only between junctions (seeds, merges or forks).
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, countDistinct, expr

from seepwatch.functions.propagation import (
    MergeFunction,
    StepFunction,
    spread_in_blocks,
)
from seepwatch.functions.sql import exprs
from seepwatch.operators.history import COMMIT_KEY
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import with_row_index
from seepwatch.storage import (
    materialize,
    release,
    materialize_with_cleanup,
    replace_materialized,
)

BLOCK_SIZE = 1 << 15
GRAPH_COLUMNS = [*COMMIT_KEY, "parent_ids", "commit_seq"]

# Labels in different lanes propagate independently. Lanes in a band share one copy of a block.
LANES_PER_BAND = 16
_BAND = f"lane DIV {LANES_PER_BAND} AS band"

_LABEL_KEY = ["repo", "lane", "commit_id"]
_SOURCE_KEY = ["repo", "source"]
_TARGET_KEY = ["repo", "target"]


@dataclass(frozen=True)
class LabelOps:
    """SQL and tuple operations that merge labels and advance a label across `length` edges."""

    merge_sql: str
    merge: MergeFunction
    step_sql: str = "label"
    step: StepFunction = lambda label, length: label


_NEAREST_LABEL_OPS = LabelOps(
    merge_sql="min(label)",
    merge=min,
    step_sql="struct(label.distance + length AS distance, label.origin)",
    step=lambda label, length: (label[0] + length, label[1]),
)


def find_rewrite_scope(
    commits: DataFrame, leaking_commits: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return `leaking_commits` and all their descendants, with `distance` and `nearest_leak`."""
    graph = assign_blocks(commits, block_size)
    seeds = graph.join(leaking_commits.selectExpr(*COMMIT_KEY).distinct(), COMMIT_KEY)
    return nearest_seeds(graph, seeds).withColumnRenamed("origin", "nearest_leak")


def nearest_seeds(graph: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the seeds and their descendants, with the `distance` to the nearest seed (`origin`).

    `seeds` is a subset of the `assign_blocks` output.
    """
    labelled_seeds = seeds.selectExpr(
        "*", "0L AS lane", "struct(0 AS distance, commit_id AS origin) AS label"
    )
    return propagate_labels(
        labelled_seeds, build_parent_edges(graph), "child", _NEAREST_LABEL_OPS
    ).select(*COMMIT_KEY, "label.*")


def find_long_histories(commits: DataFrame, block_size: int) -> DataFrame | None:
    """Return the repositories with more than `block_size` rows, or None if there are none."""
    large_repos = materialize(
        commits.groupBy("repo").count().where(f"count > {block_size}")
    )
    if large_repos.isEmpty():
        release(large_repos)
        return None
    return large_repos


def split_by_repo(rows: DataFrame, repos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that belong to `repos` and the rest.

    Each repository in `repos` fills at least one block, so there are few enough to broadcast.
    """
    repo_names = broadcast(repos.select("repo"))
    return rows.join(repo_names, "repo", "left_semi"), rows.join(
        repo_names, "repo", "left_anti"
    )


def assign_blocks(commits: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Assign each commit to a `block` of at most `block_size` commits within its repository.

    Most repositories fit in one block, and all their commits get `place` 0. Larger ones are
    partitioned by `assign_positions`.
    """
    graph = materialize(commits.select(*GRAPH_COLUMNS).distinct())
    single_block_exprs = ["*", "0L AS place", "0L AS block"]
    if (large_repos := find_long_histories(graph, block_size)) is None:
        return graph.selectExpr(*single_block_exprs)
    large_graphs, small_graphs = split_by_repo(graph, large_repos)
    return small_graphs.selectExpr(*single_block_exprs).unionByName(
        assign_positions(large_graphs, block_size)
    )


def assign_positions(graph: DataFrame, block_size: int) -> DataFrame:
    """Assign each commit of a deduplicated graph a unique position (`place`) and its `block`.

    Positions follow the first-parent trees so that few edges cross blocks. The ordering does not
    affect results; it only reduces the number of iterations.
    """
    with_depths = graph.join(
        _compute_first_parent_depths(graph, graph.count()), COMMIT_KEY
    )
    sort_cols = ["repo", "ancestor", "depth", "commit_id"]
    return with_row_index(with_depths, sort_cols, "place").selectExpr(
        *GRAPH_COLUMNS, "place", f"place DIV {block_size} AS block"
    )


def _compute_first_parent_depths(graph: DataFrame, max_depth: int) -> DataFrame:
    """Find each commit's farthest first-parent `ancestor` and its `depth`, by pointer jumping.

    If `commit_seq` totally orders a repository's mainline, it is used as the depth of mainline
    commits, so only the short side branches need to be traversed.
    """
    repo_ordering = graph.groupBy("repo").agg(
        *exprs("count(commit_seq) = count(DISTINCT commit_seq) AS is_ordered")
    )
    pointers = materialize(
        skew_join(graph, repo_ordering, "repo")
        .selectExpr("*", "is_ordered AND commit_seq IS NOT NULL AS on_line")
        .selectExpr(
            *COMMIT_KEY,
            "if(on_line, '', coalesce(get(parent_ids, 0), commit_id)) AS ancestor",
            "if(on_line, commit_seq, int(get(parent_ids, 0) IS NOT NULL)) AS depth",
            "NOT on_line AND get(parent_ids, 0) IS NOT NULL AS goes_on",
        )
    )
    # Chain length is bounded by the commit count, so this terminates even if parents form a cycle.
    for _ in range(max_depth.bit_length()):
        if pointers.where("goes_on").isEmpty():
            break
        next_pointers = pointers.selectExpr(
            "repo", "commit_id AS ancestor", "struct(*) AS next"
        )
        advanced = skew_join(
            pointers.where("goes_on"), next_pointers, ["repo", "ancestor"], "left"
        ).selectExpr(
            *COMMIT_KEY,
            "coalesce(next.ancestor, ancestor)",
            "try_add(depth, coalesce(next.depth, 0))",
            "next.goes_on IS TRUE",
        )
        pointers = replace_materialized(
            pointers, pointers.where("NOT goes_on").union(advanced)
        )
    return pointers


def build_parent_edges(graph: DataFrame) -> DataFrame:
    """Build an edge from each `child` to each known `parent` in the `assign_blocks` output.

    Each edge has the blocks of both endpoints and a null `level` placeholder.
    """
    children = graph.selectExpr(
        "repo",
        "commit_id AS child",
        "block AS child_block",
        "explode(parent_ids) AS parent",
    )
    parents = graph.selectExpr(
        "repo", "commit_id AS parent", "block AS parent_block", "bigint(NULL) AS level"
    )
    return materialize(skew_join(children, parents, ["repo", "parent"]))


def propagate_labels(
    seeds: DataFrame,
    parent_edges: DataFrame,
    direction: Literal["child", "parent"],
    labels: LabelOps,
    floors: DataFrame | None = None,
) -> DataFrame:
    """Return the final `label`, per `lane`, of each commit reachable from the seeds.

    `seeds` are commits with a `block`, a `lane` and a struct `label`. If `floors` sets a `floor`
    for a repository's `band`, its lanes skip edges whose `level` is at or below that floor.
    """
    edges = parent_edges.selectExpr(
        "repo",
        f"{'parent' if direction == 'child' else 'child'} AS source",
        f"{direction} AS target",
        f"{direction}_block AS block",
        "level",
        "child_block <> parent_block AS crosses",
        "1 AS length",
    )
    if edges.where("crosses").isEmpty():
        return _propagate_within_blocks(
            seeds, _group_edges_by_block(edges), labels, floors
        )

    multi_block_repos = materialize(edges.where("crosses").select("repo").distinct())
    seeds = materialize(seeds.selectExpr(*_LABEL_KEY, "block", "label"))
    multi_block_seeds, local_seeds = split_by_repo(seeds, multi_block_repos)
    multi_block_edges, local_edges = split_by_repo(edges, multi_block_repos)
    local_labels = _propagate_within_blocks(
        local_seeds, _group_edges_by_block(local_edges), labels, floors
    )
    return local_labels.union(
        _propagate_across_blocks(
            multi_block_seeds, materialize(multi_block_edges), labels, floors
        )
    )


def _propagate_across_blocks(
    seeds: DataFrame, edges: DataFrame, labels: LabelOps, floors: DataFrame | None
) -> DataFrame:
    """Propagate labels in multi-block histories, first between junctions and then along chains."""
    chains = _chains(edges, seeds)
    junction_labels = materialize_with_cleanup(
        seeds.sparkSession,
        lambda: _propagate_until_converged(
            *_contract_chains(seeds, edges, chains), labels, floors
        ),
    )
    source_labels = junction_labels.withColumnRenamed("commit_id", "source")
    chain_labels = skew_join(source_labels, chains, _SOURCE_KEY)
    return junction_labels.union(
        above_floor(chain_labels, floors).selectExpr(
            "repo", "lane", "target", labels.step_sql
        )
    )


def _group_edges_by_block(edges: DataFrame) -> DataFrame:
    return (
        edges.where("NOT crosses")
        .groupBy("repo", "block")
        .agg(*exprs("collect_list(struct(source, target, level, length)) AS edges"))
    )


def _chains(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Map each non-seed `target` with in-degree 1 to the `source` of its chain.

    Chains are resolved within blocks first, then each iteration doubles the blocks covered. Levels
    never increase along a chain, so the last edge's level determines whether a floor stops a label.
    """
    chain_edges = (
        edges.groupBy(*_TARGET_KEY)
        .agg(
            *exprs(
                "count(*) AS ways", "min(struct(source, block, level, crosses)) AS edge"
            )
        )
        .where("ways = 1")
        .join(seeds.selectExpr("repo", "commit_id AS target"), _TARGET_KEY, "left_anti")
        .select(*_TARGET_KEY, "edge.*")
    )
    chain_nodes = chain_edges.selectExpr("repo", "target AS source", "true AS goes_on")
    flagged_edges = materialize(
        skew_join(chain_edges, chain_nodes, _SOURCE_KEY, "left").fillna(
            {"goes_on": False}
        )
    )
    segment_starts = flagged_edges.where("crosses OR NOT goes_on").selectExpr(
        "repo",
        "block",
        "0L AS lane",
        "target AS commit_id",
        "struct(1 AS distance, source AS origin) AS label",
    )
    block_edges = _group_edges_by_block(
        flagged_edges.where("goes_on").selectExpr("*", "1 AS length")
    )
    pointers = materialize(
        _propagate_within_blocks(segment_starts, block_edges, _NEAREST_LABEL_OPS, None)
        .selectExpr(
            "repo", "commit_id AS target", "label.origin AS source", "label.distance"
        )
        .join(flagged_edges.select(*_TARGET_KEY, "level"), _TARGET_KEY)
        .selectExpr(
            *_TARGET_KEY, "level", "source", "distance AS length", "true AS goes_on"
        )
    )
    # Any chain still unresolved after these iterations is a cycle, which no label can reach.
    for _ in range(flagged_edges.where("crosses").count().bit_length()):
        if pointers.where("goes_on").isEmpty():
            break
        next_pointers = pointers.selectExpr(
            "repo", "target AS source", "struct(*) AS next"
        )
        advanced = skew_join(
            pointers.where("goes_on"), next_pointers, _SOURCE_KEY, "left"
        ).selectExpr(
            *_TARGET_KEY,
            "level",
            "coalesce(next.source, source)",
            "try_add(length, coalesce(next.length, 0))",
            "next.goes_on IS TRUE",
        )
        pointers = replace_materialized(
            pointers, pointers.where("NOT goes_on").union(advanced)
        )
    release(flagged_edges)
    return pointers


def _contract_chains(
    seeds: DataFrame, edges: DataFrame, chains: DataFrame
) -> tuple[DataFrame, ...]:
    """Contract `chains` and return the remaining seeds and edges, regrouped into fewer blocks."""
    junction_edges = edges.join(chains, _TARGET_KEY, "left_anti")
    junctions = junction_edges.selectExpr("repo", "target AS commit_id", "block").union(
        seeds.select(*COMMIT_KEY, "block")
    )
    block_sizes = edges.groupBy("repo", "block").agg(
        countDistinct("target").alias("size")
    )
    indexed_junctions = with_row_index(
        junctions.distinct(), ["repo", "block", "commit_id"], "place"
    )
    # Old blocks are never split, so a new block is less than twice the size of the largest old one.
    block_mapping = indexed_junctions.groupBy("repo", "block").agg(
        *exprs(
            f"min(place) DIV {block_sizes.selectExpr('max(size)').first()[0]} AS new_block"
        )
    )
    junction_blocks = skew_join(
        indexed_junctions, block_mapping, ["repo", "block"]
    ).select(*COMMIT_KEY, "new_block")
    chain_heads = chains.selectExpr(
        "repo", "target AS source", "struct(source, length) AS head"
    )
    contracted_edges = (
        skew_join(junction_edges, chain_heads, _SOURCE_KEY, "left")
        .selectExpr(
            *_TARGET_KEY,
            "level",
            "coalesce(head.source, source) AS source",
            "try_add(length, coalesce(head.length, 0)) AS length",
        )
        .transform(
            skew_join, junction_blocks.toDF(*_SOURCE_KEY, "source_block"), _SOURCE_KEY
        )
        .transform(skew_join, junction_blocks.toDF(*_TARGET_KEY, "block"), _TARGET_KEY)
        .selectExpr("*", "source_block <> block AS crosses")
    )
    reassigned_seeds = seeds.drop("block").join(
        junction_blocks.toDF(*COMMIT_KEY, "block"), COMMIT_KEY
    )
    return reassigned_seeds, materialize(contracted_edges)


def _propagate_until_converged(
    seeds: DataFrame, edges: DataFrame, labels: LabelOps, floors: DataFrame | None
) -> DataFrame:
    """Propagate labels within and between blocks until no label changes."""

    def merge_labels(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*key).agg(*exprs(f"{labels.merge_sql} AS label"))

    cross_block_edges = edges.where("crosses").withColumnRenamed("source", "commit_id")
    if cross_block_edges.isEmpty():
        return _propagate_within_blocks(
            seeds, _group_edges_by_block(edges), labels, floors
        )
    blocks = materialize(_group_edges_by_block(edges))
    entry_key = [*_LABEL_KEY, "block"]
    entry_labels = materialize(
        seeds.selectExpr(*entry_key, "label", "true AS is_fresh")
    )
    superstep_results = []
    while not (frontier := entry_labels.where("is_fresh")).isEmpty():
        superstep_results.append(
            materialize(_propagate_within_blocks(frontier, blocks, labels, floors))
        )
        outgoing = above_floor(
            skew_join(superstep_results[-1], cross_block_edges, COMMIT_KEY), floors
        )
        incoming = outgoing.selectExpr(
            "repo", "lane", "target", "block", labels.step_sql
        )
        # Reprocess a block only for labels that improve on its previous entry labels.
        previous = entry_labels.selectExpr(*entry_key, "label", "false AS is_fresh")
        merged = merge_labels(previous.drop("is_fresh").union(incoming), *entry_key)
        compared = merged.join(previous, [*entry_key, "label"], "left")
        entry_labels = replace_materialized(
            entry_labels, compared.fillna({"is_fresh": True})
        )
    release(blocks, entry_labels)
    return merge_labels(reduce(DataFrame.union, superstep_results), *_LABEL_KEY)


def above_floor(rows: DataFrame, floors: DataFrame | None) -> DataFrame:
    """Drop rows whose `level` is at or below the floor of their `lane`."""
    if floors is None:
        return rows
    with_floors = skew_join(
        rows.selectExpr("*", _BAND), floors, ["repo", "band"], "left"
    )
    return with_floors.where("(level <= floor) IS NOT TRUE")


def _propagate_within_blocks(
    seeds: DataFrame, blocks: DataFrame, labels: LabelOps, floors: DataFrame | None
) -> DataFrame:
    """Propagate seed labels within their blocks. The block size bounds the seed and edge lists."""
    tasks = (
        seeds.groupBy("repo", "block", *exprs(_BAND))
        .agg(*exprs("collect_list(struct(lane, commit_id, label)) AS offers"))
        .transform(skew_join, blocks, ["repo", "block"], "left")
    )
    if floors is not None:
        traversable_edges = expr(
            "filter(edges, edge -> (edge.level <= floor) IS NOT TRUE)"
        )
        tasks = tasks.join(floors, ["repo", "band"], "left").withColumn(
            "edges", traversable_edges
        )
    return tasks.selectExpr("repo", "edges", "offers").mapInArrow(
        partial(spread_in_blocks, step=labels.step, merge=labels.merge),
        seeds.selectExpr(*_LABEL_KEY, "label").schema,
    )
