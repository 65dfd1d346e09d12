"""Jobs that write Markdown reports, and read and maintain report archives.

For archive jobs, `data_dir` contains either the `report_files` table or the Markdown files
themselves. To update a directory in place, also pass it as `output_dir`.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from seepwatch import storage
from seepwatch.functions import markdown
from seepwatch.functions.times import today, utc_date
from seepwatch.operators import ledger, metrics, reports
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import first_per_key
from seepwatch.sinks.documents import write_documents
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources import report_archive, report_folders, scanner_output
from seepwatch.sources.report_archive import Reports, WholeTextReports
from seepwatch.sources.tables import Tables


def finding_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each reported finding as Markdown, handling special characters in path and context."""
    findings = scanner_output.reported_findings(
        Tables(spark, data_dir).spread("scan_attempts")
    )
    return reports.render_finding_details(findings, "scan_id", "finding_pos")


def daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: datetime.date | None = None,
) -> DataFrame:
    """Write a report for each day, or only for `day`, with one section per scan attempt.

    Scans are persisted in `reported_scans`, and each report is rebuilt from all scans for its day.
    A later run therefore adds its sections under a single header, whether its input has only new
    attempts or also includes previously reported ones.
    """
    attempts = Tables(spark, data_dir).spread("scan_attempts")
    if day:
        attempts = metrics.filter_report_days(
            attempts, as_of=day + datetime.timedelta(days=1)
        )
    output_path = storage.output_folder(spark, output_dir)
    reported_scans = BatchTable(spark, f"{output_path}/reported_scans")
    reported_scans.insert_missing(_parse_deliveries(attempts), ["scan_id"])
    # Safe to broadcast: there is at most one row per calendar day.
    scan_dates = broadcast(
        attempts.selectExpr(f"{utc_date('scanned_at')} AS scan_date").distinct()
    )
    scans = reported_scans.read().join(scan_dates, "scan_date", "left_semi")
    return _publish(markdown.DAILY, scans, output_path).selectExpr(
        "scan_date",
        "section_pos",
        "scan_id",
        f"{markdown.section_head()} AS section_head",
        f"{markdown.section_body_kind()} AS ending",
    )


def cumulative_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_as_of: datetime.date | None = None,
    last_as_of: datetime.date | None = None,
) -> DataFrame:
    """Write the previous day's cumulative report for each as-of date, leaving others unchanged.

    `last_as_of` defaults to today, and `first_as_of` defaults to `last_as_of`.
    """
    last_as_of = last_as_of or today()
    attempts = Tables(spark, data_dir).spread("scan_attempts")
    attempts = metrics.filter_report_days(
        attempts, first_as_of or last_as_of, last_as_of
    )
    output_path = storage.output_folder(spark, output_dir)
    deliveries = storage.materialize(_parse_deliveries(attempts))
    return reports.build_cumulative_outline(
        _publish(markdown.CUMULATIVE, deliveries, output_path)
    )


def _parse_deliveries(attempts: DataFrame) -> DataFrame:
    """Parse attempts and add a `delivery` ID that distinguishes duplicate scans once persisted."""
    parsed = scanner_output.parse_attempts(attempts)
    return parsed.selectExpr("*", "monotonically_increasing_id() AS delivery")


def _publish(report_type: str, deliveries: DataFrame, output_path: str) -> DataFrame:
    """Write reports for the given persisted scans and return the scans with their `section_pos`.

    Scans are deduplicated and sections numbered without the findings, which are joined only once.
    """
    sections = reports.with_section_positions(
        first_per_key(deliveries.drop("findings"), ["scan_id"], ["delivery"])
    )
    join_keys = ["scan_id", "delivery"]
    findings = scanner_output.explode_findings(
        deliveries.select(*join_keys, "findings")
    )
    findings = skew_join(
        findings, sections.select(*join_keys, "scan_date", "section_pos"), join_keys
    )
    fragments = reports.build_section_fragments(
        sections, findings, ["finding_pos"]
    ).unionByName(
        reports.render_headers(report_type, sections), allowMissingColumns=True
    )
    fragments_with_paths = reports.with_report_paths(report_type, fragments)
    write_documents(
        fragments_with_paths, output_path, reports.FRAGMENT_ORDER, reports.FRAGMENT_TEXT
    )
    return sections


def report_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a report archive into one typed row per scan."""
    return report_archive.parse_report_scans(_load_reports(spark, data_dir).primary())


def report_findings_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the masked findings from the detail blocks of archived reports."""
    return report_archive.parse_report_findings(
        _load_reports(spark, data_dir).primary()
    )


def daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Roll up the day before `as_of` (default: today) in every folder with that daily report.

    Writes the day's cumulative report to each folder and upserts one ledger row for the day.
    """
    output_path = storage.output_folder(spark, output_dir)
    day = (as_of or today()) - datetime.timedelta(days=1)
    daily_reports = _load_daily_reports(spark, data_dir, day)
    totals = storage.materialize(ledger.compute_report_totals(daily_reports))
    ledgers = ledger.upsert_ledger_day(
        _load_current_ledgers(totals, data_dir, output_path), totals
    )
    fragments = ledger.build_cumulative_fragments(daily_reports, totals)
    write_documents(
        fragments.unionByName(ledgers, allowMissingColumns=True), output_path, ["place"]
    )
    return totals.selectExpr(
        "*", f"{markdown.ledger_line('report_date')} AS ledger_line"
    )


def summary_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill and repair every folder's ledger from all its daily reports.

    The ledgers are written as Markdown, one per folder, and upserted into the `ledger` table.
    """
    output_path = storage.output_folder(spark, output_dir)
    totals = ledger.compute_report_totals(_load_daily_reports(spark, data_dir))
    ledger_rows = report_archive.ledger_rows(
        _load_current_ledgers(totals, data_dir, output_path)
    )
    repaired_rows = storage.materialize(ledger.repair_ledgers(ledger_rows, totals))
    table = BatchTable(spark, f"{output_path}/ledger")
    table.upsert(repaired_rows.drop("change_kind"), report_archive.REPORT_KEY)
    write_documents(
        ledger.build_ledger_fragments(repaired_rows), output_path, ["report_date"]
    )
    return repaired_rows


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledgers with their daily reports, and list missing, duplicate and stale days."""
    ledger_rows = report_archive.ledger_rows(_load_archived_ledgers(spark, data_dir))
    return ledger.audit_ledgers(
        ledger_rows, ledger.compute_report_totals(_load_daily_reports(spark, data_dir))
    )


def _load_reports(
    spark: SparkSession, data_dir: str, file_glob: str = "*-Report-*.md"
) -> Reports:
    """Load archived reports. For a directory source, only files matching `file_glob` are read."""
    tables = Tables(spark, data_dir)
    if tables.has("report_files"):
        return WholeTextReports(tables.spread("report_files"))
    return report_folders.read_reports(spark, tables.folder, file_glob)


def _load_daily_reports(
    spark: SparkSession, data_dir: str, day: datetime.date | None = None
) -> Reports:
    file_glob = f"{markdown.DAILY}-Report-{day or '*'}.md"
    return _load_reports(spark, data_dir, file_glob).dated(markdown.DAILY, day)


def _load_archived_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    if tables.has("report_files"):
        return report_archive.ledger_files(tables["report_files"])
    return report_folders.read_ledgers(spark, tables.folder)


def _load_current_ledgers(
    totals: DataFrame, data_dir: str, output_path: str
) -> DataFrame:
    """Load each folder's ledger from a previous run's output, falling back to the archive."""
    spark = totals.sparkSession
    archived = _load_archived_ledgers(spark, data_dir)
    if not storage.exists(spark, output_path):
        return archived
    published = report_folders.read_ledgers(spark, output_path).selectExpr(
        f"{ledger.LEDGER_PATH} AS path", "content AS published"
    )
    current = (
        totals.select("folder")
        .distinct()
        .join(archived, "folder", "full")
        .selectExpr("*", f"{ledger.LEDGER_PATH} AS path")
        .join(published, "path", "left")
        .selectExpr("folder", "coalesce(published, content) AS content")
    )
    # These files are about to be overwritten, so materialize to stop task retries rereading them.
    return storage.materialize(current)
