"""Tests that multi-write jobs recover when restarted after a crash between any two writes."""

import dataclasses
import datetime
import re

import pytest

from seepwatch import march_2025, storage
from seepwatch.functions.masks import SyntheticMask
from seepwatch.functions.times import today
from seepwatch.operators.history import FINDING_KEY
from seepwatch.plans import rotation, scanning
from seepwatch.rules import RuleSet
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources.tables import Tables
from seepwatch.workflows import rotation as rotation_workflow
from seepwatch.workflows.findings_store import FindingsStore
from tests.awkward_tables import IBAN, RAW_SENSITIVE_VALUES
from tests.plain import EXPECTED
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_files,
    collect_rows,
    fail_on_nth_call,
    read_folder_text,
)

DAY = march_2025.LAST_DAY


def crash_and_restart(job, spark, data, output_dir):
    with pytest.raises(SimulatedCrash):
        job(spark, data.folder, output_dir=str(output_dir))
    return job(spark, data.folder, output_dir=str(output_dir))


def read_batch_table(spark, output_dir, name):
    return BatchTable(spark, str(output_dir / name)).read()


def read_reports_without_timings(output_dir):
    """Read the reports and strip measured durations, which vary between scans."""
    duration_re = re.compile(rb"[0-9.]+(?=s\n|s \|| seconds)")
    return {
        name: duration_re.sub(b"", content)
        for name, content in read_files(output_dir, "*.md").items()
    }


@pytest.fixture(scope="module")
def whole_day(spark, awkward, tmp_path_factory):
    """Return the output directory of an uninterrupted daily cycle."""
    output_dir = tmp_path_factory.mktemp("day")
    march_2025.daily_cycle(spark, awkward.folder, output_dir=str(output_dir))
    return output_dir


def test_daily_cycle_writes_reports_ledger_and_status_records(
    spark, awkward, whole_day
):
    runs = list(EXPECTED["daily_cycle"](awkward))
    reports = read_files(whole_day / "reports")
    names = [
        f"Cumulative-Report-{DAY}.md",
        f"Daily-Report-{DAY}.md",
        "daily_summary.md",
    ]
    assert sorted(reports) == names
    slots, file_count, finding_count = (
        sum(run[1] for run in runs),
        runs[0][-2],
        runs[0][-1],
    )
    seconds = (
        read_batch_table(spark, whole_day, "scans")
        .groupBy()
        .sum("scan_duration")
        .first()[0]
    )
    assert seconds > 0
    row = f"| {DAY} | {slots} | {file_count} | {finding_count} | {seconds}s |\n"
    assert reports["daily_summary.md"].decode().endswith(row)
    assert reports[f"Daily-Report-{DAY}.md"].count(b"\n#### Finding: ") == finding_count
    statuses_df = read_batch_table(spark, whole_day, "runs")
    with_history = {row[0] for row in EXPECTED["scan_counts"](awkward)}
    slots = collect_rows(
        read_batch_table(spark, whole_day, "scans")
        .sort("slot")
        .select("run_no", "repo_name")
    )
    unscanned = [
        [r for n, r in slots if n == run[0] and r not in with_history] for run in runs
    ]
    expected = [
        (DAY, run[0], not repos, run[1], run[5], repos)
        for run, repos in zip(runs, unscanned)
    ]
    assert_same_rows(statuses_df, expected)
    no_history_text = (
        b"- **Outcome:** no_history\n\n*No history of this repository is stored"
    )
    assert (
        0
        < reports[f"Daily-Report-{DAY}.md"].count(no_history_text)
        == sum(map(len, unscanned))
    )
    assert not [
        value for value in RAW_SENSITIVE_VALUES if value in read_folder_text(whole_day)
    ]


def test_rerunning_completed_daily_cycle_preserves_timings(spark, awkward, whole_day):
    files_before = read_files(whole_day)
    march_2025.daily_cycle(spark, awkward.folder, output_dir=str(whole_day))
    assert read_files(whole_day) == files_before


def test_run_date_defaults_to_today(spark, awkward, tmp_path):
    rotation.rotation_scan_runs(
        spark, awkward.folder, output_dir=str(tmp_path), slots=1, runs=1
    )
    assert list(read_files(tmp_path / "reports")) == [f"Daily-Report-{today()}.md"]


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        *[(storage, "create_json", call) for call in (1, 2, 3, 4)],
        *[(rotation_workflow, "join_documents", call) for call in (1, 2)],
        (rotation_workflow, "write_documents", 2),
    ],
)
def test_daily_cycle_resumes_after_crash_at_any_stage(
    spark, awkward, whole_day, tmp_path, monkeypatch, owner, step, call
):
    fail_on_nth_call(monkeypatch, owner, step, call)
    result_df = crash_and_restart(march_2025.daily_cycle, spark, awkward, tmp_path)
    assert_same_rows(result_df, EXPECTED["daily_cycle"](awkward))
    assert read_reports_without_timings(tmp_path) == read_reports_without_timings(
        whole_day
    )
    assert read_files(tmp_path, "catalog.json") == read_files(whole_day, "catalog.json")


def test_one_run_per_pass_matches_batched_runs(spark, awkward, tmp_path):
    batched_dir = tmp_path / "shared"
    single_dir = tmp_path / "single"
    march_2025.rotation_scan_runs(spark, awkward.folder, output_dir=str(batched_dir))
    for runs in (1, 3, 3):
        result_df = march_2025.rotation_scan_runs(
            spark,
            awkward.folder,
            output_dir=str(single_dir),
            runs=runs,
            runs_per_pass=1,
        )
    assert_same_rows(result_df, EXPECTED["rotation_scan_runs"](awkward))
    assert BatchTable(spark, str(single_dir / "runs")).batches() == [0, 1, 2]
    assert read_reports_without_timings(single_dir) == read_reports_without_timings(
        batched_dir
    )


def test_cursor_persists_across_days(spark, awkward, tmp_path):
    urls = [row[2] for row in EXPECTED["catalog_read"](awkward)]
    from_cursor_df = rotation.scan_next(spark, awkward.folder, first_cursor=5)
    assert collect_rows(from_cursor_df.select("repo_url")) == [(urls[5],)]
    first_df = rotation.scan_next(
        spark, awkward.folder, output_dir=str(tmp_path), day=DAY
    )
    assert collect_rows(first_df.select("run_no", "repo_url", "next_cursor")) == [
        (1, urls[0], 1)
    ]
    next_day = DAY + datetime.timedelta(days=1)
    slots = len(urls) + 1
    second_df = rotation.scan_next(
        spark, awkward.folder, output_dir=str(tmp_path), day=next_day, slots=slots
    )
    assert_same_rows(
        second_df.select("slot", "repo_url"), enumerate(urls[1:] + urls[:2])
    )


def test_interrupted_run_completes_on_next_day(spark, awkward, tmp_path, monkeypatch):
    fail_on_nth_call(monkeypatch, storage, "create_json", 3)
    with pytest.raises(SimulatedCrash):
        rotation.scan_next(spark, awkward.folder, output_dir=str(tmp_path), day=DAY)
    next_day = DAY + datetime.timedelta(days=1)
    rotation.scan_next(spark, awkward.folder, output_dir=str(tmp_path), day=next_day)
    scans_df = read_batch_table(spark, tmp_path, "scans").select("scan_date", "ordinal")
    assert_same_rows(scans_df, [(DAY, 0), (next_day, 1)])


def test_restarted_incremental_scan_stores_findings_exactly_once(
    spark, awkward, tmp_path, monkeypatch
):
    fail_on_nth_call(monkeypatch, storage, "create_json", 2)
    crash_and_restart(scanning.incremental_scan, spark, awkward, tmp_path)
    files_before = read_files(tmp_path)
    rerun_df = scanning.incremental_scan(
        spark, awkward.folder, output_dir=str(tmp_path)
    )
    new_findings = list(EXPECTED["incremental_scan"](awkward))
    assert_same_rows(rerun_df, new_findings)
    assert read_files(tmp_path) == files_before
    keys = [row[:5] for row in EXPECTED["history_scan"](awkward) + new_findings]
    assert_same_rows(
        read_batch_table(spark, tmp_path, "stored_findings").select(*FINDING_KEY), keys
    )


def test_restarted_rule_change_rescan_matches_full_scan(
    spark, awkward, tmp_path, monkeypatch
):
    fail_on_nth_call(monkeypatch, storage, "create_json", 2)
    result_df = crash_and_restart(scanning.rule_change_rescan, spark, awkward, tmp_path)
    assert_same_rows(result_df, EXPECTED["rule_change_rescan"](awkward))

    findings_df = read_batch_table(spark, tmp_path, "stored_findings")
    full_scan_rows = EXPECTED["history_scan"](awkward, mask_repeats=True)
    expected = [row for row in full_scan_rows if row[3] != "ipv4"]
    assert_same_rows(findings_df.drop("blob_id", "fingerprint", "from_log"), expected)
    assert findings_df.where(f"contains(context, '{IBAN}')").isEmpty()

    files_before = read_files(tmp_path)
    rerun_df = scanning.rule_change_rescan(
        spark, awkward.folder, output_dir=str(tmp_path)
    )
    assert rerun_df.where("deleted + inserted > 0").isEmpty()
    assert read_files(tmp_path) == files_before


def get_findings_without_ipv4(data):
    findings = [*EXPECTED["history_scan"](data), *EXPECTED["incremental_scan"](data)]
    return [row[:5] for row in findings if row[3] != "ipv4"]


def test_incremental_scan_after_rule_change_is_append_only(spark, awkward, tmp_path):
    scanning.rule_change_rescan(spark, awkward.folder, output_dir=str(tmp_path))
    rows_before = collect_rows(read_batch_table(spark, tmp_path, "stored_findings"))
    scanning.incremental_scan(spark, awkward.folder, output_dir=str(tmp_path))
    findings_df = read_batch_table(spark, tmp_path, "stored_findings")
    assert_same_rows(findings_df.where("NOT from_log"), rows_before)
    assert_same_rows(
        findings_df.select(*FINDING_KEY), get_findings_without_ipv4(awkward)
    )


def test_new_rules_rescan_logged_versions_without_prior_findings(
    spark, awkward, tmp_path
):
    tables = Tables(spark, awkward.folder)
    iban_rules = tables.rules.where(lambda rule: rule.rule == "iban")
    FindingsStore(tables, str(tmp_path), SyntheticMask()).create_if_absent(iban_rules)
    scanning.incremental_scan(spark, awkward.folder, output_dir=str(tmp_path))
    scanning.rule_change_rescan(spark, awkward.folder, output_dir=str(tmp_path))
    findings_df = read_batch_table(spark, tmp_path, "stored_findings")
    assert_same_rows(
        findings_df.select(*FINDING_KEY), get_findings_without_ipv4(awkward)
    )


def test_editing_rule_recomputes_its_findings(spark, awkward, tmp_path):
    tables = Tables(spark, awkward.folder)
    store = FindingsStore(tables, str(tmp_path), SyntheticMask())
    store.create_if_absent(tables.rules)
    count_before = store.read().count()
    edited_rules = [
        dataclasses.replace(rule, base_score=9.0) if rule.rule == "email" else rule
        for rule in tables.rules
    ]
    store.apply_rules(RuleSet(edited_rules))
    assert store.read().count() == count_before
    assert collect_rows(
        store.read().where("rule = 'email'").select("risk").distinct()
    ) == [("HIGH",)]
