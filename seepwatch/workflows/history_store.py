"""Write bucketed copies of the history tables and incrementally merge in fetched logs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs
from seepwatch.operators import history
from seepwatch.operators.history import COMMIT_KEY, VERSION_KEY
from seepwatch.sinks.tables import BatchTable, write_by_repo, write_table
from seepwatch.sources.buckets import bucket_expr, choose_bucket_count
from seepwatch.sources.commit_logs import logged_changes, logged_commits
from seepwatch.sources.tables import ORDER_WITHIN_REPO, SCHEMAS, Tables
from seepwatch.storage import materialize, get_size


def copy_into_buckets(
    source: Tables, target: Tables, buckets: int | None = None
) -> DataFrame:
    """Copy all tables and return per-bucket repository and row counts for the bucketed ones."""
    bucket_stats = []
    for name in filter(source.has, SCHEMAS):
        if name not in ORDER_WITHIN_REPO:
            write_table(source.spark.read.parquet(source.path(name)), target.path(name))
            continue
        num_buckets = buckets or choose_bucket_count(
            get_size(source.spark, source.path(name))
        )
        write_by_repo(
            source[name], target.path(name), ORDER_WITHIN_REPO[name], num_buckets
        )
        by_bucket = target[name].groupBy(
            *exprs(f"'{name}' AS table_name", bucket_expr(num_buckets))
        )
        bucket_stats.append(
            by_bucket.agg(
                *exprs("count(DISTINCT repo) repo_count", "count(*) row_count")
            )
        )
    if not bucket_stats:
        raise FileNotFoundError(
            f"{source.folder} has no table that is read by repository"
        )
    return reduce(DataFrame.union, bucket_stats)


def merge_logs(tables: Tables, folder: str) -> DataFrame:
    """Insert logged rows missing from the stored tables and return counts per repository.

    Each table is merged independently and is insert-only, so a rerun completes a merge that was
    interrupted between the two writes and is otherwise a no-op.
    """
    log_lines = tables["log_lines"]
    commits = history.as_commit_rows(logged_commits(log_lines))
    changes = history.as_change_rows(
        materialize(history.deduplicate_logged_changes(logged_changes(log_lines)))
    )
    old_commits, new_commits = _insert_missing_rows(
        f"{folder}/repo_commits", tables.commits, commits, COMMIT_KEY
    )
    old_changes, new_changes = _insert_missing_rows(
        f"{folder}/file_changes", tables.changes, changes, VERSION_KEY
    )
    counts = history.count_rows_by_repo(
        lines=log_lines,
        logged=commits,
        old_commits=old_commits,
        commits_added=new_commits,
        old_changes=old_changes,
        changes_added=new_changes,
    )
    return counts.selectExpr(
        "repo",
        "commits_added",
        "logged - commits_added AS commits_known",
        "changes_added",
        "old_commits + commits_added AS commits_total",
        "old_changes + changes_added AS changes_total",
    )


def _insert_missing_rows(
    path: str, seed_df: DataFrame, source_df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Insert new rows into a table initialized from `seed_df`. Return (existing, inserted) rows."""
    table = BatchTable(source_df.sparkSession, path)
    if not table.exists():
        table.replace(seed_df.distinct())
    return table.read(), table.insert_missing(source_df, key_columns)
