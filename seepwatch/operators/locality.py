"""Run several per-repository transformations with a single shuffle.

Joins, aggregations and windows on commits, paths and objects each shuffle by their own key, but
all those keys start with `repo`. Data partitioned by `repo` alone therefore needs no further
shuffle. This only suits repositories of bounded size; larger ones are shuffled at each step.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs
from seepwatch.operators.ancestry import BLOCK_SIZE, split_by_repo
from seepwatch.operators.joins import skew_join
from seepwatch.storage import materialize, release


def dispatch_by_repo_size(
    small_repo_fn: Callable[..., DataFrame],
    large_repo_fn: Callable[..., DataFrame],
    *tables: DataFrame,
    loads: Sequence[str] | None = None,
    limit: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `small_repo_fn` to the small repositories in `tables`, and `large_repo_fn` to the rest.

    A repository is large if it has more than `limit` rows. `loads` optionally gives a row weight
    expression for each table. The tables are read several times, so they must be deterministic.
    """
    row_weights = (
        table.selectExpr("repo", f"{weight} AS load")
        for table, weight in zip(tables, loads or ["1"] * len(tables), strict=True)
    )
    repo_sizes = (
        reduce(DataFrame.union, row_weights)
        .groupBy("repo")
        .agg(*exprs("sum(load) AS load"))
    )
    large_repos = materialize(repo_sizes.where(f"load > {limit}"))
    if large_repos.isEmpty():
        release(large_repos)
        return small_repo_fn(*tables)
    large_dfs, small_dfs = zip(*(split_by_repo(table, large_repos) for table in tables))
    return small_repo_fn(*small_dfs).unionByName(large_repo_fn(*large_dfs))


def join_by_repo(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join `left` to the distinct rows of `right`, and leave the result partitioned by `repo`.

    `key` must include `repo`, and `right` must have only a few distinct rows per key.
    """
    value_cols = ", ".join(name for name in right.columns if name not in key)
    lookup_df = right.dropna(subset=list(key)).selectExpr(
        *key, f"struct({value_cols}) AS _match"
    )
    return (
        left.unionByName(lookup_df, allowMissingColumns=True)
        .repartition("repo")
        .selectExpr(
            "*", f"collect_set(_match) OVER (PARTITION BY {', '.join(key)}) AS _matches"
        )
        .where("_match IS NULL")
        .selectExpr(
            *left.columns, f"{'inline_outer' if how == 'left' else 'inline'}(_matches)"
        )
    )


def join_and_transform(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    transform_fn: Callable[[DataFrame], DataFrame],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join like `join_by_repo` at any repository size, then apply a per-repo `transform_fn`."""
    return dispatch_by_repo_size(
        lambda left, right: transform_fn(join_by_repo(left, right, key, how)),
        lambda left, right: transform_fn(skew_join(left, right.distinct(), key, how)),
        left,
        right,
    )
