"""Jobs that process external detector records and their manually assigned labels."""

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.functions.masks import SHAREABLE_MASK
from seepwatch.operators import allow_list, outside_hits
from seepwatch.operators.followup import check_leak_status
from seepwatch.operators.history import FINDING_KEY, VERSION_KEY, history_scan
from seepwatch.operators.metrics import branches
from seepwatch.sinks.tables import write_table
from seepwatch.sources.tables import Tables


def finding_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize old and new detector records to one masked schema, flagging incomplete ones."""
    tables = Tables(spark, data_dir)
    return outside_hits.normalize_findings(tables.spread("detector_hits"), tables.rules)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the external detector with the internal rules, reporting shared and unique hits."""
    tables = Tables(spark, data_dir)
    return outside_hits.compute_detector_agreement(
        tables.spread("detector_hits"), tables.changes, tables.contents, tables.rules
    )


def finding_triage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply existing verdicts to a history scan so dismissed values are not reported again.

    Open and confirmed findings are written to `findings_to_report`, and dismissed findings with
    their verdicts to `dismissed_findings`. A rerun overwrites both tables.
    """
    tables = Tables(spark, data_dir)
    output = storage.output_folder(spark, output_dir)
    findings = history_scan(
        tables.commits,
        tables.changes,
        tables.contents,
        tables.rules,
        SHAREABLE_MASK,
        "fingerprint",
    )
    triaged = storage.materialize(
        outside_hits.triage_findings(findings, tables["detector_hits"])
    )
    write_table(triaged.where("triage <> 'dismissed'"), f"{output}/findings_to_report")
    write_table(triaged.where("triage = 'dismissed'"), f"{output}/dismissed_findings")
    return triaged.select(*FINDING_KEY, "line_num", "risk", "triage", "verdict_hit_id")


def entropy_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall trade-off at each entropy threshold, by rule."""
    return outside_hits.compute_entropy_threshold_curve(
        Tables(spark, data_dir).spread("detector_hits")
    )


def false_positive_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_repos: int = 3,
) -> DataFrame:
    """Cluster false positives by path and context, and propose allow-list rules for them.

    Each record's cluster assignment is written to `family_members`.
    """
    members = allow_list.family_members(
        Tables(spark, data_dir).spread("detector_hits"), min_repos
    )
    output = storage.output_folder(spark, output_dir)
    return allow_list.summarize_families(
        write_table(members, f"{output}/family_members")
    )


def reported_leak_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each reported leak against the commit history, regardless of branch.

    The result shows whether the file contains the value at the reported commit and at the head,
    and how many branch tips still contain it. Raw values are excluded from the output.
    """
    records = Tables(spark, data_dir)["detector_hits"]
    tables = Tables(spark, data_dir).only(records)
    leaks = outside_hits.conform_records(records).select(
        "hit_id", *VERSION_KEY, "value"
    )
    git_data = (
        tables.commits,
        tables.changes,
        tables.objects_for,
        branches(tables["branch_lines"]),
    )
    return storage.materialize_with_cleanup(
        spark, lambda: check_leak_status(leaks, *git_data)
    )
