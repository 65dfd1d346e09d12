"""Scheduled jobs that scan the catalogue in rotation."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.functions.masks import SHAREABLE_MASK
from seepwatch.functions.sql import exprs
from seepwatch.functions.times import today
from seepwatch.operators import catalog
from seepwatch.sources.search import search_items
from seepwatch.sources.tables import Tables
from seepwatch.workflows.catalog_store import CatalogStore
from seepwatch.workflows.rotation import Rotation
from seepwatch.workflows.scanners import history_scanner

RUNS_PER_DAY = 24

_SLOT_COLUMNS = [
    "run_no",
    "slot",
    "repo_name",
    "repo_url",
    "files_scanned",
    "finding_count",
    "branches_count",
    "repo_size",
    "next_cursor",
]


def _open_rotation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    catalog_path: str | None,
    first_cursor: int = 0,
) -> tuple[CatalogStore, Rotation]:
    tables = Tables(spark, data_dir)
    output = storage.output_folder(spark, output_dir)
    store = CatalogStore(spark, output, catalog_path or tables.path("target_repos"))
    scanner = history_scanner(tables, tables.rules, SHAREABLE_MASK)
    return store, Rotation(spark, output, scanner, first_cursor)


def _ceil_div(total: int, parts: int) -> int:
    return max(1, -(-total // parts))


def rotation_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    cursor: int = 0,
    slots: int | None = None,
    runs: int = RUNS_PER_DAY,
) -> DataFrame:
    """Preview the entries the next runs would scan. By default they cover the whole catalogue."""
    entries = catalog.renumber_ordinals(Tables(spark, data_dir)["target_repos"])
    size = entries.count()
    batch = catalog.get_rotation_batch(
        entries, size, cursor, slots or _ceil_div(size, runs), runs
    )
    return batch.selectExpr(
        "run_no", "slot", "ordinal AS entry_pos", "name", "url", "next_cursor"
    )


def scan_next(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalog_path: str | None = None,
    slots: int = 1,
    day: datetime.date | None = None,
    first_cursor: int = 0,
) -> DataFrame:
    """Scan the next batch from the saved cursor and append the results to today's report.

    Schedule this job hourly. Entries repeat if there are more slots than entries.
    `first_cursor` applies only if no cursor is saved; use it to resume an external rotation.
    """
    day = day or today()
    store, rotation = _open_rotation(
        spark, data_dir, output_dir, catalog_path, first_cursor
    )
    rotation.advance(catalog.renumber_ordinals(store.read()), day, slots)
    latest_run = rotation.results(day).where(
        f"run_no = {rotation.progress().runs_on(day)}"
    )
    return latest_run.selectExpr(*_SLOT_COLUMNS)


def rotation_scan_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalog_path: str | None = None,
    slots: int | None = None,
    runs: int = 3,
    runs_per_pass: int | None = None,
    day: datetime.date | None = None,
) -> DataFrame:
    """Execute today's first `runs` rotation runs, skipping those already completed.

    By default each run covers two fifths of the catalogue, so the third run wraps around.
    """
    day = day or today()
    store, rotation = _open_rotation(spark, data_dir, output_dir, catalog_path)
    entries = catalog.renumber_ordinals(store.read())
    rotation.catch_up(
        entries, day, slots or _ceil_div(2 * entries.count(), 5), runs, runs_per_pass
    )
    return rotation.results(day).selectExpr(*_SLOT_COLUMNS)


def daily_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalog_path: str | None = None,
    day: datetime.date | None = None,
    slots: int | None = None,
    runs_per_pass: int | None = None,
    keywords: Sequence[str] = catalog.KEYWORDS,
) -> DataFrame:
    """Run the daily pipeline: discovery, 24 hourly scans, the report and the roll-up.

    By default `day` is today and the runs are sized to cover the updated catalogue once. The job
    can resume from any stage. It returns one status row per run and sends no notifications.
    """
    day = day or today()
    store, rotation = _open_rotation(spark, data_dir, output_dir, catalog_path)
    items = search_items(Tables(spark, data_dir).spread("search_responses"))
    entries = store.merge(catalog.sample_repos(items, keywords))
    slots = slots or _ceil_div(entries.count(), RUNS_PER_DAY)
    rotation.catch_up(entries, day, slots, RUNS_PER_DAY, runs_per_pass)
    totals = rotation.close_day(day)
    return (
        rotation.results(day)
        .join(entries.selectExpr("ordinal", "response_id"), "ordinal", "left")
        .groupBy("scan_date", "run_no")
        .agg(
            *exprs(
                "count(*) AS repos_scanned",
                "count(response_id) AS new_repos",
                "count_if(files_scanned > 0) AS repos_with_files",
                "sum(files_scanned) AS files_scanned",
                "sum(finding_count) AS finding_count",
                "max(next_cursor) AS next_cursor",
            )
        )
        .join(
            totals.selectExpr(
                "scan_date",
                "total_files AS day_files",
                "total_findings AS day_findings",
            ),
            "scan_date",
        )
        .drop("scan_date")
    )
