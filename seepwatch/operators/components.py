"""Connected components and clustering of repositories by shared items."""

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs
from seepwatch.operators.joins import skew_join
from seepwatch.storage import materialize, replace_materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component.

    `input_edges` has columns `a` and `b`. Roots themselves get no row. Alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
    the edge count never grows, and long chains converge in roughly O(log n) iterations.
    Neighbourhoods are only ever aggregated, so high-degree nodes do not cause task skew.
    """
    edges = input_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*exprs("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, "root", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        skew_join(edges, _find_min_neighbours(edges), "node")
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (vertex, is_leaf)")
        .groupBy("vertex")
        .agg(*exprs("bool_or(is_leaf) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def cluster_repos_by_shared_items(repo_items: DataFrame) -> DataFrame:
    """Cluster repositories that are connected, directly or transitively, by shared items.

    `repo_items` has `repo` and `item`. Each output row has the group's smallest member (`leader`),
    `group_size` and `group_items`, plus the repository's item count (`items`) and the count of
    items unique to it (`sole_items`). Repositories that share an item are linked only to the
    smallest of them, which avoids pairwise edges.
    """
    repo_items = materialize(repo_items.select("repo", "item").distinct())
    item_stats = repo_items.groupBy("item").agg(
        *exprs("min(repo) AS anchor", "count(*) AS holders")
    )
    edges = skew_join(repo_items, item_stats.where("holders > 1"), "item")
    roots = connected_components(edges.selectExpr("repo AS a", "anchor AS b"))
    # Attribute each item to its anchor repository so that it is counted once per group.
    anchor_counts = item_stats.selectExpr(
        "anchor AS repo", "0 AS held", "1 AS anchored", "int(holders = 1) AS sole"
    )
    members = materialize(
        repo_items.selectExpr("repo", "1 AS held", "0 AS anchored", "0 AS sole")
        .unionByName(anchor_counts)
        .groupBy("repo")
        .agg(
            *exprs(
                "sum(held) AS items",
                "sum(anchored) AS anchored",
                "sum(sole) AS sole_items",
            )
        )
        .join(roots.withColumnRenamed("node", "repo"), "repo", "left")
        .selectExpr("* EXCEPT (root)", "coalesce(root, repo) AS leader")
    )
    group_stats = members.groupBy("leader").agg(
        *exprs("count(*) AS group_size", "sum(anchored) AS group_items")
    )
    return skew_join(members.drop("anchored"), group_stats, "leader")
