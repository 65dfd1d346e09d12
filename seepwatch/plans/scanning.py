"""Jobs that scan commit histories and write masked findings. Invalid rules fail before scanning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.functions.masks import (
    SHAREABLE_MASK,
    RedactionMask,
    SyntheticMask,
    create_mask,
)
from seepwatch.functions.sql import exprs, is_one_of
from seepwatch.operators import history, mainline, metrics
from seepwatch.operators.credentials import CREDENTIAL_KEY
from seepwatch.operators.history import (
    ATTRIBUTION,
    COMMIT_KEY,
    FINDING_KEY,
    HIT_COLUMNS,
)
from seepwatch.operators.joins import skew_join
from seepwatch.sinks.exports import export_scan_results
from seepwatch.sinks.tables import write_table
from seepwatch.sources.commit_logs import logged_versions
from seepwatch.sources.tables import Tables
from seepwatch.workflows.findings_store import FindingsStore


def history_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    mode: str = "deep",
    regions: Sequence[str] | None = None,
    include_pii: bool = True,
    force_scan_all: bool = True,
    mask_mode: str = "synthetic",
    mask_repeats: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Scan every changed file in every commit and write masked findings with commit metadata.

    A value that remains in a file is reported for each commit that changes the file. All rules
    are enabled by default. A rerun overwrites the `findings` table.
    """
    tables = Tables(spark, data_dir)
    rules = tables.rules.for_scan(mode, regions, include_pii, force_scan_all)
    mask = create_mask(mask_mode, seed, mask_repeats)
    findings = history.history_scan(
        tables.commits, tables.changes, tables.contents, rules, mask
    )
    return write_table(findings, f"{storage.output_folder(spark, output_dir)}/findings")


def head_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    mask_repeats: bool = False,
) -> DataFrame:
    """Scan only the files at the head of each default branch and write redacted findings."""
    tables = Tables(spark, data_dir)
    hit_cols = ["rule", "start_pos", "line_num", "score", "risk"]
    masked_cols = ["masked_match", "context"]
    findings = mainline.find_head_hits(
        tables.commits,
        tables.changes,
        tables.contents,
        tables.rules,
        *hit_cols,
        *masked_cols,
        mask=RedactionMask(mask_repeats),
    ).selectExpr("repo", "filepath", *hit_cols, "commit_id", *masked_cols)
    return write_table(
        findings, f"{storage.output_folder(spark, output_dir)}/head_findings"
    )


def diff_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report only values on lines added by each commit, to avoid duplicate findings."""
    tables = Tables(spark, data_dir)
    hits = mainline.diff_scan(
        tables.commits, tables.changes, tables.contents, tables.rules, SyntheticMask()
    )
    findings = history.with_commit_attribution(hits, tables.commits).selectExpr(
        *hits.columns, *ATTRIBUTION
    )
    return write_table(
        findings, f"{storage.output_folder(spark, output_dir)}/diff_findings"
    )


def scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's findings and its file versions read or skipped, by skip reason."""
    tables = Tables(spark, data_dir)
    counts = history.compute_history_counts(
        tables.commits, tables.changes, tables.contents, tables.rules
    )
    return counts.drop("high_count", "leaking_commits")


def raw_log_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Scan from raw commit logs and write one JSON result per repository to `results`.

    A repository's duration is the time spent scanning its files, summed across all tasks.
    """
    tables = Tables(spark, data_dir)
    rules = tables.rules
    versions = storage.materialize(logged_versions(tables))
    objects = tables.objects_for(versions)
    scanned = history.scan_objects(
        objects, rules, *HIT_COLUMNS, mask=SHAREABLE_MASK, timed=True
    )
    outcomes = storage.materialize(history.with_object_state(versions, scanned))
    durations = history.sum_search_seconds(history.deduplicate_timed_outcomes(outcomes))
    counts = history.scan_counts(tables["log_lines"], outcomes).join(
        durations, "repo", "left"
    )
    counts = storage.materialize(metrics.with_scan_duration(counts))
    export_scan_results(
        counts,
        outcomes.where("hit_no IS NOT NULL"),
        ["line_no", "hit_no"],
        f"{storage.output_folder(spark, output_dir)}/results",
    )
    return counts.selectExpr(
        "repo",
        "files_scanned",
        "files_read",
        "finding_count",
        "high_count",
        "leaking_commits",
    )


def incremental_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Scan only the logged commits missing from the stored history and append their findings.

    The stored history is scanned first if needed. After that, this job is append-only and uses
    the rules that produced the stored findings; use `rule_change_rescan` to change them.
    `already_known` flags credentials already in the history and is null for other finding types.
    """
    tables = Tables(spark, data_dir)
    store = FindingsStore(
        tables, storage.output_folder(spark, output_dir), SHAREABLE_MASK
    )
    store.create_if_absent(tables.rules)
    seen_keys = tables.commits.selectExpr(*COMMIT_KEY).union(
        tables.changes.selectExpr(*COMMIT_KEY)
    )
    new_versions = skew_join(
        logged_versions(tables), seen_keys.distinct(), COMMIT_KEY, "left_anti"
    )
    store.add_logged(history.deduplicate_logged_changes(new_versions))

    findings = store.read()
    known_credentials = (
        findings.where("NOT from_log AND fingerprint IS NOT NULL")
        .selectExpr(*CREDENTIAL_KEY, "true AS known")
        .distinct()
    )
    return (
        findings.where("from_log")
        .transform(skew_join, known_credentials, CREDENTIAL_KEY, "left")
        .selectExpr(
            *FINDING_KEY,
            "line_num",
            "risk",
            "commit_author",
            "masked_match",
            "if(fingerprint IS NULL, NULL, known IS NOT NULL) AS already_known",
        )
    )


def rule_change_rescan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    old_groups: Sequence[str] = ("secret", "any"),
    retired: Sequence[str] = ("ipv4",),
) -> DataFrame:
    """Update stored findings using all non-retired rules and count the changes per repository.

    If the findings store does not exist, it is first initialized with the rules in `old_groups`.
    """
    tables = Tables(spark, data_dir)
    store = FindingsStore(
        tables, storage.output_folder(spark, output_dir), SHAREABLE_MASK
    )
    store.create_if_absent(tables.rules.groups(*old_groups))
    old_findings = store.read()
    old_rules = store.rules()
    new_rules = tables.rules.where(lambda rule: rule.rule not in retired)
    store.apply_rules(new_rules)

    is_rule_unchanged = is_one_of(
        "rule", new_rules.where(lambda rule: rule in old_rules).names
    )
    return (
        old_findings.selectExpr("*", "false AS is_after")
        .unionByName(store.read().selectExpr("*", "true AS is_after"))
        .where("NOT from_log")
        .groupBy("repo")
        .agg(
            *exprs(
                "count_if(NOT is_after) AS findings_before",
                f"count_if(NOT is_after AND NOT {is_rule_unchanged}) AS deleted",
                f"count_if(is_after AND NOT {is_rule_unchanged}) AS inserted",
                "count_if(is_after) AS findings_after",
                "bool_and(is_after) AS newly_flagged",
            )
        )
    )
