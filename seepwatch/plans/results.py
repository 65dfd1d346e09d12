"""Jobs that process the outcomes, findings, totals and timings of previous scans."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.operators import estimates, masking, metrics
from seepwatch.operators.metrics import SCAN_METRICS
from seepwatch.operators.ordering import last_per_key
from seepwatch.sinks.exports import export_scan_results
from seepwatch.sinks.tables import write_table
from seepwatch.sources import report_archive, scanner_output
from seepwatch.sources.tables import Tables


def _load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).spread("scan_attempts")


def _scans(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return scanner_output.scan_outcomes(_load_attempts(spark, data_dir), *columns)


def scan_outcomes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each scan attempt's outcome and metrics to `scan_results`, partitioned by date."""
    base_columns = ["scan_date", "repo_name", "repo_url", "outcome"]
    scans = _scans(
        spark, data_dir, *base_columns, *SCAN_METRICS, "branches_count", "repo_size"
    )
    output = storage.output_folder(spark, output_dir)
    return write_table(scans, f"{output}/scan_results", partition_by=["scan_date"])


def scan_output_read(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the scanner's JSON results into typed findings.

    Scans with unparseable output are written to `unreadable_scans`. The output itself is omitted
    because it may contain unmasked values.
    """
    attempts = _load_attempts(spark, data_dir)
    scans = scanner_output.scan_outcomes(attempts, "repo_name", "scanned_at", "outcome")
    output = storage.output_folder(spark, output_dir)
    write_table(scans.where("outcome = 'bad_output'"), f"{output}/unreadable_scans")
    return scanner_output.reported_findings(attempts)


def scan_output_write(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each repository's latest successful scan as a JSON result in `latest_results`."""
    ok_df = scanner_output.parse_attempts(_load_attempts(spark, data_dir)).where(
        "outcome = 'ok'"
    )
    scans = ok_df.selectExpr(
        "repo_name AS repo", "scan_id", "scanned_at", *SCAN_METRICS, "findings"
    )
    latest = storage.materialize(
        last_per_key(scans, ["repo"], ["scanned_at", "scan_id"])
    )
    folder = f"{storage.output_folder(spark, output_dir)}/latest_results"
    export_scan_results(
        latest, scanner_output.explode_findings(latest), ["finding_pos"], folder
    )
    return latest.drop("findings")


def scan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scan's duration from timing events that may be late, duplicated or missing."""
    return metrics.compute_scan_durations(Tables(spark, data_dir)["scan_timings"])


def daily_totals(
    spark: SparkSession, data_dir: str, *, as_of: datetime.date | None = None
) -> DataFrame:
    """Aggregate scans, files, findings and duration by day, or for just the day before `as_of`."""
    attempts = _load_attempts(spark, data_dir)
    filtered = metrics.filter_report_days(attempts, as_of) if as_of else attempts
    scans = scanner_output.scan_outcomes(
        filtered, "scan_date", "outcome", *SCAN_METRICS
    )
    return metrics.daily_totals(scans)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run: success or failure, repositories scanned and finding count."""
    columns = ["run_id", "slot", "repo_name", "outcome", "finding_count", "scanned_at"]
    scans = _scans(spark, data_dir, *columns)
    return metrics.summarize_runs(scans, ["run_id"], "max(scanned_at) AS finished_at")


def throughput_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile weekly throughput, timeouts and skew to help tune batch sizes and time limits."""
    scans = _scans(
        spark, data_dir, "scan_date", "outcome", "files_scanned", "scan_duration"
    )
    return metrics.profile_throughput(scans)


def finding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify findings as new, persisting or resolved since the repository's previous scan."""
    return metrics.compare_scan_findings(
        scanner_output.parse_attempts(_load_attempts(spark, data_dir))
    )


def reported_context_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and repair reported findings whose context exposes another, unmasked value."""
    tables = Tables(spark, data_dir)
    scans = scanner_output.parse_attempts(tables.spread("scan_attempts"))
    return masking.audit_contexts(scanner_output.explode_findings(scans), tables.rules)


def approx_scan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of duration and file count across archived and recent scans."""
    columns = ["files_scanned", "scan_duration"]
    recent = _scans(spark, data_dir, "scan_date", *columns).drop("scan_id")
    reports = report_archive.WholeTextReports(
        Tables(spark, data_dir).spread("report_files")
    ).primary()
    archived = report_archive.parse_report_scans(reports).selectExpr(
        "report_date", *columns
    )
    return estimates.approx_scan_quantiles(recent.union(archived))
