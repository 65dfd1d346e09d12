"""Streaming jobs that read a table as a file source.

Each job processes the files added since its last run with the same `output_dir`, then stops and
returns its output table. Use `LiveTable.follow` to run continuously instead.
"""

from pyspark.sql import DataFrame, SparkSession

from seepwatch.functions.masks import SyntheticMask
from seepwatch.sources.tables import Tables
from seepwatch.storage import output_folder
from seepwatch.streaming import detection, monitoring

# Limits the micro-batch size, which also bounds the rows a task receives for any single key.
FILES_PER_BATCH = 1000


def stream_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    mask_repeats: bool = False,
) -> DataFrame:
    """Scan objects as they arrive and append their masked findings."""
    tables = Tables(spark, data_dir)
    folder = f"{output_folder(spark, output_dir)}/object_findings"
    objects = tables.deal_out(
        tables.stream("git_objects", files_per_batch), "git_objects"
    )
    mask = SyntheticMask(repeats=mask_repeats)
    return detection.scan_objects(objects, tables.rules, mask, folder).catch_up()


def stream_leak_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per credential and repository, deduplicated across commits."""
    tables = Tables(spark, data_dir)
    folder = f"{output_folder(spark, output_dir)}/leak_alerts"
    changes = tables.stream("file_changes", files_per_batch)
    return detection.leak_alerts(
        changes, tables.objects_for, tables.rules, folder
    ).catch_up()


def stream_new_repos(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit each URL not yet in the catalogue exactly once, as search responses arrive."""
    tables = Tables(spark, data_dir)
    folder = f"{output_folder(spark, output_dir)}/new_repos"
    responses = tables.stream("search_responses", files_per_batch)
    return detection.discover_new_repos(
        responses, tables["target_repos"], folder
    ).catch_up()


def stream_hit_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag repositories with three or more detector records within an hour."""
    records = Tables(spark, data_dir).stream("detector_hits", files_per_batch)
    folder = f"{output_folder(spark, output_dir)}/hit_bursts"
    return detection.hit_bursts(records, folder).catch_up()


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish totals when each day closes and update them for late-arriving scans."""
    attempts = Tables(spark, data_dir).stream("scan_attempts", files_per_batch)
    folder = f"{output_folder(spark, output_dir)}/daily_totals"
    return monitoring.closed_day_totals(attempts, folder).catch_up()


def stream_repo_status(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each repository's latest scan and consecutive failures."""
    attempts = Tables(spark, data_dir).stream("scan_attempts", files_per_batch)
    folder = f"{output_folder(spark, output_dir)}/repo_status"
    return monitoring.repo_status(attempts, folder).catch_up()


def stream_scan_timeouts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match scan start and end events and flag scans that exceed the timeout."""
    timings = Tables(spark, data_dir).stream("scan_timings", files_per_batch)
    folder = f"{output_folder(spark, output_dir)}/scan_timeouts"
    return monitoring.scan_timeouts(timings, folder).catch_up()
