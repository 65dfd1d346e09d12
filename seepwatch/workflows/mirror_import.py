"""Import git repositories into the history tables that all other jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from seepwatch.default_rules import DEFAULT_RULES
from seepwatch.functions.sql import exprs
from seepwatch.operators.detection import OBJECT_KEY
from seepwatch.operators.history import count_rows_by_repo, exclude_merge_changes
from seepwatch.operators.joins import skew_join
from seepwatch.operators.metrics import branches
from seepwatch.sinks.tables import append_by_repo, write_by_repo, write_table
from seepwatch.sources.buckets import choose_bucket_count
from seepwatch.sources.commit_logs import log_of
from seepwatch.sources.git_bundles import Bundles
from seepwatch.sources.git_mirrors import Mirrors
from seepwatch.sources.tables import ORDER_WITHIN_REPO, SCHEMAS, Tables
from seepwatch.storage import materialize

# Estimated on-disk row size for tables without content, and compression ratio for content.
_ROW_BYTES, _COMPRESSION = 64, 4


def import_histories(
    source: Bundles | Mirrors,
    folder: str,
    changes: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the five history tables in `folder` and return an import summary per repository.

    Repositories that cannot be read in full are excluded, since a partial import could look free
    of leaks. They are marked as failed in `mirror_outcomes`, which is written last. Each blob is
    stored once. `buckets` defaults to a count based on each table's size, so scanning a subset of
    repositories reads only their buckets. `changes` overrides the source's file changes. The
    default detection rules are written if the folder has none.
    """
    commits = materialize(source.commits())
    objects = source.objects()
    changes = materialize(source.changes() if changes is None else changes)
    tables = Tables(commits.sparkSession, folder)
    outcomes = materialize(_summarize_import(source, commits, changes, objects))
    estimated_sizes = outcomes.selectExpr(
        f"sum(commit_count) * {_ROW_BYTES} AS repo_commits",
        f"sum(paths_set + paths_removed) * {_ROW_BYTES} AS file_changes",
        f"sum(blob_bytes) DIV {_COMPRESSION} AS git_objects",
        f"sum(branches_count) * {_ROW_BYTES} AS branch_lines",
    ).first()
    imported_tables = {
        "repo_commits": commits,
        "file_changes": changes,
        "git_objects": objects,
        "branch_lines": source.branch_lines(),
    }
    for name, df in imported_tables.items():
        num_buckets = buckets or choose_bucket_count(estimated_sizes[name] or 0)
        write_by_repo(df, tables.path(name), ORDER_WITHIN_REPO[name], num_buckets)
    write_table(
        log_of(commits, exclude_merge_changes(changes, commits)),
        tables.path("log_lines"),
    )
    if not tables.has("detection_rules"):
        rules = tables.spark.createDataFrame(
            DEFAULT_RULES.to_records(), SCHEMAS["detection_rules"]
        )
        write_table(rules.coalesce(1), tables.path("detection_rules"))
    return write_table(outcomes, tables.path("mirror_outcomes"))


def import_new_commits(mirrors: DataFrame, folder: str) -> DataFrame:
    """Read only commits missing from the tables in `folder` and return counts per repository.

    `mirrors` must have `repo` and `path` columns. The new commits' log overwrites `log_lines`, and
    their content is appended to `git_objects`. The log is written last, so every object it
    references already exists.
    """
    tables = Tables(mirrors.sparkSession, folder)
    source = Mirrors(mirrors, known=tables.commits)
    commits = source.commits()
    changes = materialize(source.changes())
    objects = _build_log_contents(commits, changes, source.objects())
    new_objects = materialize(
        objects.join(tables["git_objects"], OBJECT_KEY, "left_anti")
    )
    append_by_repo(
        new_objects, tables.path("git_objects"), ORDER_WITHIN_REPO["git_objects"]
    )
    write_table(
        log_of(commits, exclude_merge_changes(changes, commits)),
        tables.path("log_lines"),
    )
    counts = commits.groupBy("repo").agg(*exprs("count(*) AS new_commits"))
    return _get_import_outcomes(source).join(counts, "repo", "left").fillna(0)


def _get_import_outcomes(source: Bundles | Mirrors) -> DataFrame:
    outcome_expr = "if(problem IS NULL, 'ok', 'failed') AS outcome"
    return source.problems().selectExpr("repo", outcome_expr, "problem")


def _summarize_import(
    source: Bundles | Mirrors,
    commits: DataFrame,
    changes: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    blobs = objects.where("object_type = 'blob'")
    counts = count_rows_by_repo(
        branches_count=branches(source.branch_lines()),
        commit_count=commits,
        main_line_count=commits.where("commit_seq IS NOT NULL"),
        paths_set=changes.where("status <> 'D'"),
        paths_removed=changes.where("substr(status, 1, 1) IN ('D', 'R')"),
        missing_blobs=source.missing_blobs(),
    )
    blob_stats = blobs.groupBy("repo").agg(
        *exprs("count(*) AS blob_count", "sum(size_bytes) blob_bytes")
    )
    return (
        _get_import_outcomes(source)
        .join(counts, "repo", "left")
        .join(blob_stats, "repo", "left")
        .selectExpr("* EXCEPT (missing_blobs)", "missing_blobs")
        .fillna(0)
    )


def _build_log_contents(
    commits: DataFrame, changes: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return the content of each logged file version, keyed by the log's `commit:path` ID."""
    # Avoid a broadcast join: content compresses so well that its on-disk size is a poor estimate.
    return (
        skew_join(
            exclude_merge_changes(changes, commits), objects.hint("merge"), OBJECT_KEY
        )
        .withColumn("blob_id", concat_ws(":", "commit_id", "filepath"))
        .select(*objects.columns)
    )
