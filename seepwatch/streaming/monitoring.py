"""Streaming jobs that monitor scan totals, status and timeouts."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

from seepwatch.functions.sql import exprs, literal
from seepwatch.operators import metrics
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources.scanner_output import parse_attempts
from seepwatch.storage import materialize, release
from seepwatch.streaming.day_book import DailyScanStore
from seepwatch.streaming.live_table import LiveTable, maintain_table

TIME_LIMIT_SECONDS = 3500

_STATUS_SCHEMA = """repo_url string, scan_count bigint, last_scan_id bigint, last_outcome string,
    open_findings bigint, failure_streak bigint"""
_SCAN_COLUMNS = ["micros", "scan_id", "outcome", "finding_count"]
_STATUS_STATE_SCHEMA = """scan_count bigint, micros array<bigint>, scan_ids array<bigint>,
    outcomes array<string>, finding_counts array<bigint>"""


def closed_day_totals(
    attempts: DataFrame, folder: str, delay_hours: int = 2
) -> LiveTable:
    """Publish a day's totals once the latest scan is `delay_hours` past the end of that day.

    Late scans still count toward their day, whose row is corrected on the next publish. The query
    is stateless: processed scans are tracked in a `DailyScanStore`.
    """
    store = DailyScanStore(attempts.sparkSession, folder, delay_hours)
    columns = ["scan_id", "scanned_at", "scan_date", *metrics.SCAN_METRICS]
    scans = parse_attempts(attempts).select(*columns)

    def publish(table: BatchTable, batch_df: DataFrame, batch_id: int) -> None:
        table.replace(store.enter(batch_df, batch_id), batch_id)

    schema = scans.groupBy("scan_date").agg(*exprs(*metrics.total_agg_exprs())).schema
    return maintain_table(scans, folder, "append", publish, schema)


def repo_status(attempts: DataFrame, folder: str) -> LiveTable:
    """Upsert the status of each repository with a scan in the micro-batch.

    Per-repository state holds the scan count, the latest successful scan and all later failures.
    Failures are stored individually because a late success can fall between them. Earlier scans
    are evicted. Each task also drops them before the shuffle, so hot keys shuffle few rows.
    """
    scans = (
        parse_attempts(attempts)
        .selectExpr("repo_url", "unix_micros(scanned_at) AS micros", *_SCAN_COLUMNS[1:])
        .dropDuplicates(["scan_id"])
    )
    statuses = (
        scans.mapInPandas(
            _since_last_success, scans.selectExpr("*", "0L AS scan_count").schema
        )
        .groupBy("repo_url")
        .applyInPandasWithState(
            _update_status, _STATUS_SCHEMA, _STATUS_STATE_SCHEMA, "update", "NoTimeout"
        )
    )

    def upsert(table: BatchTable, batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, ["repo_url"], batch_id)

    return maintain_table(statuses, folder, "update", upsert)


def _since_last_success(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop scans before each repository's last success. Its latest row holds the full scan count."""
    for batch in batches:
        scans = batch.sort_values(["micros", "scan_id"], ascending=False)
        is_success = scans["outcome"] == "ok"
        by_repo = is_success.groupby(scans["repo_url"], dropna=False)
        counts = by_repo.transform("size").where(by_repo.cumcount() == 0, 0)
        later_successes = by_repo.cumsum() - is_success
        yield scans.assign(scan_count=counts)[later_successes == 0]


def _update_status(
    key: tuple[str], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    scan_count, *columns = state.get if state.exists else (0,)
    scans = list(zip(*columns, strict=True))
    for batch in arrivals:
        scan_count += int(batch["scan_count"].sum())
        scans = sorted(
            [
                *scans,
                *zip(*(batch[name].tolist() for name in _SCAN_COLUMNS), strict=True),
            ]
        )
        del scans[
            : max((i for i, scan in enumerate(scans) if scan[2] == "ok"), default=0)
        ]
    micros, scan_ids, outcomes, finding_counts = map(list, zip(*scans, strict=True))
    state.update((scan_count, micros, scan_ids, outcomes, finding_counts))
    has_success = outcomes[0] == "ok"
    status = {
        "repo_url": key[0],
        "scan_count": scan_count,
        "last_scan_id": scan_ids[-1],
        "last_outcome": outcomes[-1],
        "open_findings": finding_counts[0] if has_success else None,
        "failure_streak": len(scans) - has_success,
    }
    yield pd.DataFrame([status])


def scan_timeouts(
    timings: DataFrame, folder: str, limit_seconds: int = TIME_LIMIT_SECONDS
) -> LiveTable:
    """Upsert each scan's timeout status as its timing events arrive, possibly out of order.

    Per-scan state holds the earliest start time and all end times. Timeouts are measured against
    the maximum event time across all scans. Running scans are stored separately and re-evaluated
    in every micro-batch, so a scan that stops emitting events is also flagged.
    """
    running_table = BatchTable(timings.sparkSession, f"{folder}/running")
    scans = (
        timings.where("ts IS NOT NULL")
        .groupBy("scan_id")
        .agg(
            *exprs(
                "min(if(step = 'scan_start', ts, NULL)) AS started_at",
                "collect_set(if(step = 'scan_end', ts, NULL)) AS ends",
                "unix_micros(max(ts)) AS latest",
            )
        )
        .selectExpr(
            "* EXCEPT (ends)",
            "array_min(filter(ends, t -> t >= started_at)) AS ended_at",
        )
    )

    def classify_scans(df: DataFrame, max_event_time: int) -> DataFrame:
        deadline_expr = f"unix_micros(started_at) + {literal(limit_seconds * 10**6)}"
        state_expr = f"""CASE
            WHEN unix_micros(ended_at) <= {deadline_expr} THEN 'finished'
            WHEN ended_at IS NOT NULL THEN 'overran'
            WHEN {literal(max_event_time)} > {deadline_expr} THEN 'lost'
            ELSE 'running' END AS state"""
        started_scans = df.where("started_at IS NOT NULL")
        return started_scans.selectExpr("scan_id", "started_at", "ended_at", state_expr)

    def upsert(table: BatchTable, batch_df: DataFrame, batch_id: int) -> None:
        updated_scans = scans_to_check = materialize(batch_df)
        event_times = (
            table.notes().get("clock"),
            updated_scans.selectExpr("max(latest)").first()[0],
        )
        max_event_time = max((ts for ts in event_times if ts is not None), default=None)
        if table.exists():
            idle_scans = running_table.read_batches(table.batches()[-1]).join(
                updated_scans, "scan_id", "left_anti"
            )
            scans_to_check = updated_scans.unionByName(
                idle_scans, allowMissingColumns=True
            )
        statuses = classify_scans(scans_to_check, max_event_time or 0)
        running_table.replace(statuses.where("state = 'running'"), batch_id)
        table.upsert(statuses, ["scan_id"], batch_id, notes={"clock": max_event_time})
        release(updated_scans)

    return maintain_table(
        scans, folder, "update", upsert, classify_scans(scans, 0).schema
    )
