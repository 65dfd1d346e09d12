"""Reference implementations for scan outcomes, metrics and timings."""

import datetime
import re
from decimal import Decimal
from functools import cache

import numpy as np

from tests.plain.data import (
    Row,
    distinct,
    expected,
    group_by,
    half_up,
    parse_json_object,
    merge_rows,
    get_fields,
    ratio,
    typed_or_none,
)
from tests.plain.text import redact, search

FINDING_FIELDS = """rule filepath line_num match entropy score risk confidence suggestion context
    commit_id commit_author commit_date"""


def classify_outcome(attempt, output):
    if attempt.clone_status not in ("ok", "failed"):
        return "clone_error"
    if attempt.scanner_status != "exited":
        return "scan_timeout" if attempt.scanner_status == "timeout" else "scan_error"
    if attempt.clone_status == "failed":
        return "clone_failed"
    return "bad_output" if output is None else "ok"


def parse_finding(element):
    fields = {
        name: (typed_or_none(element, dict) or {}).get(name)
        for name in FINDING_FIELDS.split()
    }
    for name in ("entropy", "score", "confidence"):
        number = typed_or_none(fields[name], int, Decimal)
        fields[name] = None if number is None else float(number)
    return Row(**fields | {"line_num": typed_or_none(fields["line_num"], int)})


def scan_of(attempt):
    output = parse_json_object(attempt.scanner_output)
    outcome = classify_outcome(attempt, output)
    valid_output = output if outcome == "ok" else {}
    findings = [
        parse_finding(element)
        for element in typed_or_none(valid_output.get("findings"), list) or []
    ]
    seconds = (
        typed_or_none((output or {}).get("scan_duration_seconds"), int, Decimal) or 0
    )
    branch_count = (
        int(attempt.branches)
        if re.fullmatch("[0-9]+", attempt.branches or "")
        else None
    )
    is_cloned = outcome not in ("clone_error", "clone_failed")
    return merge_rows(
        attempt,
        scan_date=attempt.scanned_at.date(),
        outcome=outcome,
        findings=findings,
        finding_count=len(findings),
        files_scanned=typed_or_none(valid_output.get("files_scanned"), int) or 0,
        scan_duration=half_up(
            {"ok": seconds, "clone_failed": seconds, "scan_timeout": 1800}.get(
                outcome, 0
            )
        ),
        branches_count={"clone_error": None, "clone_failed": 0}.get(
            outcome, branch_count
        ),
        repo_size=(
            (attempt.size_output or "Unknown").split("\t")[0]
            if is_cloned
            else "Unknown"
        ),
    )


@cache
def scans(data):
    """Return all scans sorted by timestamp, then scan ID."""
    return sorted(
        map(scan_of, data.scan_attempts), key=lambda s: (s.scanned_at, s.scan_id)
    )


def get_reported_findings(data):
    return [
        (s.scan_id, n, finding)
        for s in scans(data)
        for n, finding in enumerate(s.findings)
    ]


def aggregate_scan_metrics(scan_rows):
    metrics = ("files_scanned", "finding_count", "scan_duration")
    return len(scan_rows), *(
        sum(getattr(scan, name) or 0 for scan in scan_rows) for name in metrics
    )


@expected
def scan_outcomes(data):
    metrics = "files_scanned finding_count scan_duration branches_count repo_size"
    return [
        get_fields(s, f"scan_id scan_date repo_name repo_url outcome {metrics}")
        for s in scans(data)
    ]


@expected
def scan_output_read(data):
    return [
        (scan_id, n, *get_fields(finding, FINDING_FIELDS))
        for scan_id, n, finding in get_reported_findings(data)
    ]


@expected
def scan_output_write(data):
    latest = {scan.repo_name: scan for scan in scans(data) if scan.outcome == "ok"}
    columns = "repo_name scan_id scanned_at files_scanned finding_count scan_duration"
    return [get_fields(scan, columns) for scan in latest.values()]


@expected
def day_slice(data):
    for scan in scans(data):
        if (scans(data)[-1].scan_date - scan.scan_date).days == 1:
            yield get_fields(scan, "scan_id scan_date repo_name outcome")


@expected
def reported_context_audit(data):
    for scan_id, position, finding in get_reported_findings(data):
        hits = search(finding.context, data.detection_rules)
        if extra_hits := [
            hit for hit in hits if hit.value not in (finding.match or "")
        ]:
            redacted = redact(finding.context, [hit.span for hit in extra_hits])[0]
            yield scan_id, position, len(extra_hits), sorted(
                {h.rule for h in extra_hits}
            ), redacted


@expected
def daily_totals(data):
    for (day,), day_scans in group_by(scans(data), "scan_date").items():
        yield day, *aggregate_scan_metrics(day_scans), sum(
            scan.outcome != "ok" for scan in day_scans
        )


@expected
def stream_daily_totals(data):
    for row in daily_totals(data):
        if row[0] < (scans(data)[-1].scanned_at - datetime.timedelta(hours=2)).date():
            yield row[:-1]


@expected
def run_summary(data):
    for (run_id,), run_scans in group_by(scans(data), "run_id").items():
        sorted_scans = sorted(run_scans, key=lambda scan: (scan.slot, scan.scan_id))
        failed_repos = [scan.repo_name for scan in sorted_scans if scan.outcome != "ok"]
        yield run_id, not failed_repos, len(run_scans), aggregate_scan_metrics(
            run_scans
        )[2], failed_repos, run_scans[-1].scanned_at


@expected
def throughput_profile(data):
    def get_week_start(scan):
        return scan.scan_date - datetime.timedelta(days=scan.scan_date.weekday())

    for week, week_scans in group_by(scans(data), get_week_start).items():
        nonempty_scans = [scan for scan in week_scans if scan.files_scanned > 0]
        file_counts = sorted(scan.files_scanned for scan in nonempty_scans)
        durations = [float(scan.scan_duration) for scan in nonempty_scans]
        quantiles = (
            np.quantile(durations, [0.5, 0.99]).tolist()
            if nonempty_scans
            else [None, None]
        )
        timeouts = sum(scan.outcome == "scan_timeout" for scan in week_scans)
        throughput = ratio(sum(file_counts), sum(durations))
        top10_share = ratio(sum(file_counts[-10:]), sum(file_counts))
        yield week, len(week_scans), timeouts, len(
            nonempty_scans
        ), throughput, *quantiles, top10_share


@expected
def finding_changes(data):
    latest_by_repo = {}
    for scan in scans(data):
        if scan.outcome == "ok":
            current = distinct(scan.findings, "rule filepath line_num commit_id")
            previous_scan_id, previous = latest_by_repo.get(
                scan.repo_url, (None, set())
            )
            latest_by_repo[scan.repo_url] = scan.scan_id, current
            counts = (
                len(current - previous),
                len(current & previous),
                len(previous - current),
            )
            yield scan.scan_id, scan.repo_url, previous_scan_id, *counts


@expected
def stream_repo_status(data):
    for (url,), repo_scans in group_by(scans(data), "repo_url").items():
        finding_count, consecutive_failures = None, 0
        for scan in repo_scans:
            consecutive_failures += 1
            if scan.outcome == "ok":
                finding_count = scan.finding_count
                consecutive_failures = 0
        yield url, len(repo_scans), repo_scans[-1].scan_id, repo_scans[
            -1
        ].outcome, finding_count, consecutive_failures


def iter_scan_timings(data):
    for (scan_id,), rows in group_by(data.scan_timings, "scan_id").items():
        events_by_step = group_by([row for row in rows if row.ts], "step")
        start = min((row.ts for row in events_by_step["scan_start",]), default=None)
        yield scan_id, start, [row.ts for row in events_by_step["scan_end",]]


@expected
def scan_durations(data):
    for scan_id, start, end_times in iter_scan_timings(data):
        end = max(end_times, default=None)
        if start and end and end >= start:
            yield scan_id, start, end, "complete", half_up(
                (end - start).total_seconds()
            )
        else:
            state = "no_start" if not start else "reversed" if end else "no_end"
            yield scan_id, start, end, state, None


@expected
def stream_scan_timeouts(data):
    max_event_time = max((row.ts for row in data.scan_timings if row.ts), default=None)
    for scan_id, start, end_times in iter_scan_timings(data):
        if start:
            end = min((end for end in end_times if end >= start), default=None)
            timed_out = (end or max_event_time) - start > datetime.timedelta(
                seconds=3500
            )
            states = ("finished", "overran") if end else ("running", "lost")
            yield scan_id, start, end, states[timed_out]


@expected
def stream_hit_bursts(data):
    windowed_hits = []
    for record in data.detector_hits:
        event_time = record.reported_at
        window_start = event_time.replace(
            minute=event_time.minute // 30 * 30, second=0, microsecond=0
        )
        for minutes in (0, 30):
            windowed_hits.append(
                merge_rows(
                    record, start=window_start - datetime.timedelta(minutes=minutes)
                )
            )
    for key, records in group_by(windowed_hits, "repo start").items():
        if len(records) >= 3:
            yield *key, len(records), sum(
                record.hit["risk"] == "HIGH" for record in records
            )
