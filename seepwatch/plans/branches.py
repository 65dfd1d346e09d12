"""Jobs that scan all branches of a repository, not just the default branch.

Branches come from `branch_lines`: local branches for a mirror, remote branches for a working copy.
"""

from pyspark.sql import DataFrame, SparkSession

from seepwatch.functions.masks import SHAREABLE_MASK, SyntheticMask
from seepwatch.operators import all_branches, metrics
from seepwatch.operators.detection import OBJECT_KEY, find_object_hits
from seepwatch.operators.history import ATTRIBUTION, COMMIT_KEY, VERSION_KEY
from seepwatch.operators.joins import prefilter, skew_join
from seepwatch.operators.locality import join_and_transform
from seepwatch.sinks.tables import write_table
from seepwatch.sources.tables import Tables
from seepwatch.storage import (
    materialize,
    output_folder,
    materialize_with_cleanup,
    temporary_tables,
)


def branch_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct file versions that are live at HEAD or at any branch tip.

    A version is identified by the commit that introduced it. Each row includes whether it is at
    HEAD, how many listed branches contain it, and the first of those branches by name.
    """
    return all_branches.get_live_versions(_load_visible_spans(Tables(spark, data_dir)))


def branch_head_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Scan the files at every branch tip and write masked findings.

    Each version is scanned and reported once, however many branches share it. Findings where
    `at_head` is false are those `head_scan` misses. Contexts mask every occurrence of a value.
    """
    tables = Tables(spark, data_dir)
    rules = tables.rules
    output_path = f"{output_folder(spark, output_dir)}/branch_head_findings"
    finding_cols = [
        "rule",
        "start_pos",
        "line_num",
        "score",
        "risk",
        "masked_match",
        "context",
    ]
    with temporary_tables(spark):
        spans = _load_visible_spans(tables)
        hits = materialize(
            find_object_hits(
                tables.objects_for(spans), rules, *finding_cols, mask=SHAREABLE_MASK
            )
        )
        affected_versions = all_branches.get_live_versions(
            prefilter(spans, hits, OBJECT_KEY)
        )
        findings = skew_join(affected_versions, hits, OBJECT_KEY)
        branch_cols = ["at_head", "first_branch", "branch_count"]
        return write_table(
            findings.select(*VERSION_KEY, *finding_cols, *branch_cols), output_path
        )


def branch_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the branches from which each live credential still needs to be removed.

    If `at_head` is false, the credential was removed only from the default branch or was never
    merged. Credentials are identified by fingerprint.
    """
    tables = Tables(spark, data_dir)
    rules = tables.rules
    return materialize_with_cleanup(
        spark,
        lambda: all_branches.get_live_credentials(
            _load_visible_spans(tables), tables.objects_for, rules
        ),
    )


def branch_diff_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Attribute each detected value to the commit that introduced its line, on any branch.

    `diff_scan` follows the default branch, so it attributes merged changes to the merge commit and
    misses unmerged ones. This job requires a line to be new relative to all of a commit's parents.
    """
    tables = Tables(spark, data_dir)
    rules = tables.rules
    output_path = f"{output_folder(spark, output_dir)}/branch_diff_findings"
    commits = tables.commits.select(*COMMIT_KEY, *ATTRIBUTION, "commit_seq")
    input_tables = tables.commits, tables.changes, tables.contents
    with temporary_tables(spark):
        hits = materialize_with_cleanup(
            spark,
            lambda: all_branches.find_introduced_findings(
                *input_tables, rules, SyntheticMask()
            ),
        )
        output_cols = [
            *hits.columns,
            *ATTRIBUTION,
            "commit_seq IS NOT NULL AS on_main_line",
        ]
        affected_commits = prefilter(commits, hits, COMMIT_KEY)
        findings = join_and_transform(
            hits,
            affected_commits,
            COMMIT_KEY,
            lambda df: df.selectExpr(*output_cols),
            "left",
        )
        return write_table(findings, output_path)


def _load_visible_spans(tables: Tables) -> DataFrame:
    branches = metrics.branches(tables["branch_lines"])
    return all_branches.get_visible_spans(tables.commits, tables.changes, branches)
