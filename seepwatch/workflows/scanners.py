"""Rotation scanners for stored history tables and Git bundles."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seepwatch.functions.markdown import UNKNOWN
from seepwatch.functions.masks import Mask
from seepwatch.functions.numbers import human_size
from seepwatch.operators import history, metrics
from seepwatch.operators.detection import detect, scannable_text
from seepwatch.operators.history import HIT_COLUMNS
from seepwatch.rules import RuleSet
from seepwatch.sources.git_bundles import METADATA_COLUMNS, Bundles
from seepwatch.sources.tables import Tables
from seepwatch.storage import materialize


@dataclass(frozen=True)
class ScanResult:
    """The masked `findings` and per-repository metrics (`measures`) of a scan.

    `measures` follows `compute_repo_metrics`, plus the search time in `seconds` and any `problem`.
    """

    findings: DataFrame
    measures: DataFrame


# Scans at least the repositories listed in the `repo` column.
Scanner = Callable[[DataFrame], ScanResult]


def history_scanner(tables: Tables, rules: RuleSet, mask: Mask) -> Scanner:
    """Build a scanner that reads only the requested repositories' rows from the history tables.

    A repository whose mirror could not be imported is marked as failed, with the import error.
    """

    def scan(repos: DataFrame) -> ScanResult:
        repo_tables = tables.only(repos)
        objects = history.filter_history_objects(
            repo_tables.contents, repo_tables.changes
        )
        scanned = history.scan_objects(
            objects, rules, *HIT_COLUMNS, mask=mask, timed=True
        )
        scanned = materialize(scanned)
        repo_metrics = metrics.compute_repo_metrics(
            repo_tables.commits,
            repo_tables.changes,
            repo_tables["git_objects"],
            repo_tables["branch_lines"],
        ).join(history.sum_search_seconds(scanned), "repo", "left")
        errors = repos.limit(0).selectExpr("repo", "string(NULL) AS problem")
        if tables.has("mirror_outcomes"):
            errors = repo_tables["mirror_outcomes"]
        findings = history.build_findings(
            repo_tables.commits, repo_tables.changes, scanned.where("hit_no >= 0")
        )
        return ScanResult(findings, _with_failures(repo_metrics, errors))

    return scan


def bundle_scanner(tables: Tables, rules: RuleSet, mask: Mask) -> Scanner:
    """Build a scanner for the files written by non-merge commits in the requested bundles.

    Blobs are scanned and masked in the tasks that unpack them, so raw content is never persisted.
    """

    def scan_blobs(unpacked: DataFrame) -> DataFrame:
        texts = scannable_text(unpacked.selectExpr("*", "kind AS object_type"))
        hits = detect(texts, rules, mask, keep_clean=True, timed=True)
        return hits.select(
            *METADATA_COLUMNS, "state", "hit_no", *HIT_COLUMNS, "seconds"
        )

    def scan(repos: DataFrame) -> ScanResult:
        bundles = Bundles(tables.only(repos)["repo_bundles"], scan_blobs)
        commits = bundles.commits()
        changes = history.exclude_merge_changes(bundles.differences(), commits)
        scanned = history.deduplicate_timed_outcomes(
            bundles.examined("blob"), *HIT_COLUMNS
        )
        outcomes = materialize(
            history.with_object_state(history.get_changed_files(changes), scanned)
        )
        findings = history.with_commit_attribution(
            outcomes.where("hit_no IS NOT NULL"), commits
        )
        valid_repos = bundles.problems().where("problem IS NULL")
        repo_metrics = (
            valid_repos.join(history.scan_counts(valid_repos, outcomes), "repo")
            .join(metrics.count_branches(bundles.branch_lines()), "repo", "left")
            .join(history.sum_search_seconds(bundles.examined("blob")), "repo", "left")
            .selectExpr(
                "repo",
                "'ok' AS outcome",
                "files_scanned",
                "files_read",
                "coalesce(branches_count, 0) AS branches_count",
                f"{human_size('size')} AS repo_size",
                "seconds",
            )
        )
        return ScanResult(
            findings.select(*history.FINDING_COLUMNS),
            _with_failures(repo_metrics, bundles.problems()).fillna({"files_read": 0}),
        )

    return scan


def _with_failures(repo_metrics: DataFrame, errors: DataFrame) -> DataFrame:
    """Upsert a failure row for each repository whose `problem` prevents computing its metrics."""
    failures = errors.where("problem IS NOT NULL").selectExpr(
        "repo",
        "problem",
        "'clone_failed' AS outcome",
        "0L AS branches_count",
        f"'{UNKNOWN}' AS repo_size",
    )
    return repo_metrics.join(failures, "repo", "left_anti").unionByName(failures, True)
