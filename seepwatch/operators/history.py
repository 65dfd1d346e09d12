"""Scan file versions, attribute findings to commits, and validate and extend histories."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from seepwatch.functions.masks import Mask
from seepwatch.functions.sql import exprs
from seepwatch.functions.times import commit_time
from seepwatch.operators.detection import (
    OBJECT_KEY,
    detect,
    find_object_hits,
    scannable_text,
)
from seepwatch.operators.joins import prefilter, skew_join
from seepwatch.operators.ordering import Timeline, first_per_key
from seepwatch.rules import RuleSet
from seepwatch.storage import materialize

COMMIT_KEY = ["repo", "commit_id"]
VERSION_KEY = [*COMMIT_KEY, "filepath"]
FINDING_KEY = [*VERSION_KEY, "rule", "start_pos"]

# Hit columns that are safe to publish.
HIT_COLUMNS = [
    "rule",
    "start_pos",
    "line_num",
    "masked_match",
    "entropy",
    "score",
    "risk",
    "confidence",
    "suggestion",
    "context",
]
ATTRIBUTION = ["commit_author", "commit_date"]
FINDING_COLUMNS = [*VERSION_KEY, *HIT_COLUMNS, *ATTRIBUTION]

# Loads the objects for the given `repo` and `blob_id` keys. It may return a superset.
ObjectSource = Callable[[DataFrame], DataFrame]

# Added, modified, renamed and copied files have content to scan; deletions and type changes don't.
HAS_NEW_CONTENT = "substr(status, 1, 1) IN ('A', 'M', 'R', 'C')"


def get_changed_files(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct file versions to scan: their key, `blob_id` and any extra columns."""
    return (
        changes.where(HAS_NEW_CONTENT)
        .selectExpr(*VERSION_KEY, "blob_id", *columns)
        .distinct()
    )


def with_file_positions(changes: DataFrame) -> DataFrame:
    """Convert changes to the change table schema, numbering them by path within each commit."""
    position = "row_number() OVER (PARTITION BY repo, commit_id ORDER BY filepath) - 1 AS file_pos"
    return changes.selectExpr(*VERSION_KEY, position, "status", "old_path", "blob_id")


def exclude_merge_changes(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Drop changes from merge commits, matching what a Git log lists."""
    merges = commits.where("size(parent_ids) > 1").select(*COMMIT_KEY)
    return skew_join(changes, merges, COMMIT_KEY, "left_anti")


def prefilter_objects(objects: DataFrame, versions: DataFrame) -> DataFrame:
    """Drop most objects that no file version references, before they are decoded or scanned."""
    return prefilter(objects, versions, OBJECT_KEY)


def filter_history_objects(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop log objects keyed by `commit:path`, unless any change also uses that ID format."""
    is_logged = "contains(blob_id, ':')"
    return (
        objects.where(f"NOT {is_logged}")
        if changes.where(is_logged).isEmpty()
        else objects
    )


def with_object_state(versions: DataFrame, object_results: DataFrame) -> DataFrame:
    """Left join versions to per-object results, setting `state` to `missing` where unmatched."""
    return skew_join(versions, object_results, OBJECT_KEY, "left").fillna(
        {"state": "missing"}
    )


def with_commit_attribution(df: DataFrame, commits: DataFrame) -> DataFrame:
    """Add each row's `commit_author`, `commit_date` and `commit_ts`; null for an unknown commit."""
    distinct_commits = commits.selectExpr(*COMMIT_KEY, *ATTRIBUTION).distinct()
    attribution = distinct_commits.selectExpr(
        "*", f"{commit_time('commit_date')} AS commit_ts"
    )
    return skew_join(df, attribution, COMMIT_KEY, "left")


def history_scan(
    commits: DataFrame,
    changes: DataFrame,
    objects: DataFrame,
    rules: RuleSet,
    mask: Mask,
    *extra_columns: str,
) -> DataFrame:
    """Return masked findings for every commit's changed files, with `extra_columns` from `detect`.

    Each object is scanned once, in the task that reads it, however many versions share it. Only
    masked hits are joined to changes and commits, so content is never shuffled and a large
    repository is processed in parallel across all partitions that contain its objects.
    """
    hits = find_object_hits(
        filter_history_objects(objects, changes),
        rules,
        *HIT_COLUMNS,
        *extra_columns,
        mask=mask,
    )
    return build_findings(commits, changes, hits, *extra_columns)


def build_findings(
    commits: DataFrame, changes: DataFrame, hits: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join object hits to the file versions that contain them and add commit attribution."""
    findings = with_commit_attribution(
        skew_join(get_changed_files(changes), hits, OBJECT_KEY), commits
    )
    return findings.selectExpr(*FINDING_COLUMNS, *extra_columns)


def scan_objects(
    objects: DataFrame,
    rules: RuleSet,
    *columns: str,
    mask: Mask | None = None,
    timed: bool = False,
) -> DataFrame:
    """Scan like `find_object_hits`, adding `state`, `hit_no` and a row per object without hits.

    If `timed`, each row includes the `seconds` spent scanning its object.
    """
    hits = detect(scannable_text(objects), rules, mask, keep_clean=True, timed=timed)
    if timed:
        return deduplicate_timed_outcomes(hits, *columns)
    return hits.selectExpr(*OBJECT_KEY, "state", "hit_no", *columns).distinct()


def deduplicate_timed_outcomes(hits: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate timed `detect` rows from redelivered objects, keeping the minimum `seconds`."""
    grouped = hits.groupBy(*OBJECT_KEY, "state", "hit_no", *columns)
    return grouped.agg(*exprs("min(seconds) AS seconds"))


def sum_search_seconds(outcomes: DataFrame) -> DataFrame:
    """Sum the `seconds` spent scanning each repository's objects across all tasks."""
    objects = outcomes.where("coalesce(hit_no, 0) = 0")
    return objects.groupBy("repo").agg(*exprs("sum(seconds) AS seconds"))


def scan_counts(repos: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count file versions read, versions skipped by reason, and findings for each of `repos`.

    `outcomes` is `with_object_state` applied to the output of `scan_objects`, including `risk`.
    """
    # A version has one row per hit, or one row if clean. Count only its first row.
    is_first_row = "coalesce(hit_no, 0) = 0"
    counts = outcomes.groupBy("repo").agg(
        *exprs(
            f"count_if({is_first_row}) AS files_scanned",
            f"count_if({is_first_row} AND state = 'readable') AS files_read",
            "count_if(state = 'empty') AS files_empty",
            "count_if(state = 'not_blob') AS files_not_blob",
            "count_if(state = 'missing') AS files_missing",
            "count(hit_no) AS finding_count",
            "count_if(hit_no = 0) AS files_with_findings",
            "count_if(hit_no IS NOT NULL AND risk = 'HIGH') AS high_count",
            "count(DISTINCT if(hit_no = 0, commit_id, NULL)) AS leaking_commits",
        )
    )
    return repos.select("repo").distinct().join(counts, "repo", "left").fillna(0)


def compute_history_counts(
    commits: DataFrame, changes: DataFrame, objects: DataFrame, rules: RuleSet
) -> DataFrame:
    """Compute `scan_counts` for every repository that has a stored commit or change."""
    scanned = scan_objects(filter_history_objects(objects, changes), rules, "risk")
    outcomes = with_object_state(get_changed_files(changes), scanned)
    return scan_counts(commits.select("repo").union(changes.select("repo")), outcomes)


def collect_commit_files(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each commit with an ordered array of paths to scan (empty, not null, if none)."""
    file_lists = (
        get_changed_files(changes, "file_pos")
        .groupBy(*COMMIT_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(file_pos, filepath))).filepath AS files"
            )
        )
    )
    return (
        commits.selectExpr(*COMMIT_KEY, *ATTRIBUTION)
        .distinct()
        .join(file_lists, COMMIT_KEY, "left")
        .selectExpr("* EXCEPT (files)", "coalesce(files, array()) AS files")
    )


def compute_rescan_savings(changes: DataFrame, objects: DataFrame) -> DataFrame:
    """Count versions and bytes read per repository: total, distinct and shared with other repos."""
    contents = (
        scannable_text(objects)
        .where("state = 'readable'")
        .selectExpr(
            *OBJECT_KEY,
            "unhex(sha2(content, 256)) AS digest",
            "length(content) AS size",
        )
        .distinct()
    )
    version_counts = materialize(
        skew_join(get_changed_files(changes), contents, OBJECT_KEY)
        .groupBy("repo", "digest", "size")
        .agg(*exprs("count(*) AS versions"))
    )
    repo_totals = version_counts.groupBy("repo").agg(
        *exprs(
            "sum(versions) AS version_count",
            "sum(versions * size) AS version_bytes",
            "count(*) AS distinct_contents",
            "sum(size) AS distinct_bytes",
        )
    )
    # Count content unique to one repository and subtract it, avoiding a skewed join on digest.
    unshared = (
        version_counts.groupBy("digest", "size")
        .agg(*exprs("min(repo) AS repo", "count(*) AS holders"))
        .where("holders = 1")
        .groupBy("repo")
        .agg(*exprs("count(*) AS sole_contents", "sum(size) AS sole_bytes"))
    )
    return repo_totals.join(unshared, "repo", "left").selectExpr(
        *repo_totals.columns,
        "distinct_contents - coalesce(sole_contents, 0) AS shared_contents",
        "distinct_bytes - coalesce(sole_bytes, 0) AS shared_bytes",
    )


def count_rows_by_repo(**tables: DataFrame) -> DataFrame:
    """Count rows per repository in each table, with one column named after each argument."""
    tagged = (
        df.selectExpr("repo", f"'{name}' AS source") for name, df in tables.items()
    )
    counts = (f"count_if(source = '{name}') AS {name}" for name in tables)
    return reduce(DataFrame.union, tagged).groupBy("repo").agg(*exprs(*counts))


def find_history_problems(
    commits: DataFrame, changes: DataFrame, objects: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the keys of rows that fail history integrity checks, each with its `problem`."""
    commit_keys = commits.selectExpr("repo", "commit_id AS target").distinct()
    object_keys = objects.selectExpr("repo", "blob_id AS target").distinct()

    def find_orphans(
        df: DataFrame, foreign_key: str, valid_keys: DataFrame
    ) -> DataFrame:
        references = df.selectExpr("*", f"{foreign_key} AS target")
        return skew_join(references, valid_keys, ["repo", "target"], "left_anti")

    tips = branches.where("tip_commit IS NOT NULL").withColumnRenamed(
        "tip_commit", "commit_id"
    )
    parents_expr = "explode(array_compact(parent_ids))"
    corrupt_objects = objects.where("content IS NULL OR length(content) <> size_bytes")
    unresolved_changes = find_orphans(
        changes.where(HAS_NEW_CONTENT), "blob_id", object_keys
    )
    violations = {
        "commit_missing": (
            find_orphans(changes, "commit_id", commit_keys),
            VERSION_KEY,
        ),
        "parent_missing": (
            find_orphans(commits, parents_expr, commit_keys),
            COMMIT_KEY,
        ),
        "date_unreadable": (
            commits.where(f"{commit_time('commit_date')} IS NULL"),
            COMMIT_KEY,
        ),
        "object_missing": (unresolved_changes, VERSION_KEY),
        "content_damaged": (corrupt_objects, OBJECT_KEY),
        "tip_missing": (
            find_orphans(tips, "commit_id", commit_keys),
            [*COMMIT_KEY, "line_no"],
        ),
    }
    tagged = (
        df.selectExpr(f"'{problem}' AS problem", *key_columns)
        for problem, (df, key_columns) in violations.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    ).distinct()


def as_commit_rows(logged_commits: DataFrame) -> DataFrame:
    """Convert log headers to the commit table schema. Logs have no parent IDs or commit order."""
    return first_per_key(logged_commits, COMMIT_KEY, ["line_no"]).selectExpr(
        *COMMIT_KEY,
        "bigint(NULL) AS commit_seq",
        "CAST(array() AS array<string>) AS parent_ids",
        *ATTRIBUTION,
    )


def deduplicate_logged_changes(logged_changes: DataFrame) -> DataFrame:
    """Deduplicate logged changes by version key, keeping the earliest log line."""
    return first_per_key(logged_changes, VERSION_KEY, ["line_no"])


def as_change_rows(changes: DataFrame) -> DataFrame:
    """Convert changes to the change table schema, numbered by `line_no` within each commit."""
    numbered = Timeline(by=COMMIT_KEY, order=["line_no"]).running_sum(
        changes, "1", "seen"
    )
    return numbered.selectExpr(
        *VERSION_KEY, "int(seen - 1) AS file_pos", "status", "old_path", "blob_id"
    )
