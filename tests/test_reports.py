"""Tests for the files written by the report jobs."""

import datetime
import json
import re
from collections import Counter

from seepwatch.functions.markdown import report_relative_path
from seepwatch.functions.times import today
from seepwatch.plans import reports, results, scanning
from seepwatch.sinks.documents import write_documents
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources.tables import Tables
from tests.awkward_tables import RULES
from tests.plain import EXPECTED, history
from tests.plain.results import FINDING_FIELDS, scans
from tests.support import assert_same_rows, read_files, collect_rows, write_tables

DAY = datetime.date(2025, 3, 5)
NEXT_DAY = datetime.date(2025, 3, 6)

# A synthetic finding that is already masked.
SAMPLE_FINDING = {
    "rule": "aws_access_key",
    "filepath": "config.yaml",
    "line_num": 10,
    "match": "MASKED",
    "entropy": 4.5,
    "score": 5,
    "risk": "HIGH",
    "confidence": 0.95,
    "suggestion": "Rotate keys",
    "context": "key: MASKED",
}

EXPECTED_REPORT = """\
# Daily Exposure Report - 2025-03-05

Each run adds its sections below.

---

### o/1

**URL:** u/1

- **Files Scanned:** 150
- **Branches:** 2
- **Size:** 10M
- **Duration:** 1.25s
- **Findings:** 1
- **Outcome:** ok

<details><summary><b>Show findings</b></summary>

#### Finding: aws_access_key in `config.yaml`

| Attribute | Value |
|---|---|
| **Risk** | HIGH |
| **Score** | 5.0 |
| **Confidence** | 0.95 |
| **Line** | 10 |
| **Commit** | HEAD |
| **Author** | Unknown |
| **Date** | Unknown |
| **Obfuscated Match** | `MASKED` |

**Context:**

    key: MASKED

**Suggestion:** Rotate keys

---

</details>

---

### o/2

**URL:** u/2

- **Files Scanned:** 0
- **Branches:** 2
- **Size:** 10M
- **Duration:** 1800.00s
- **Findings:** 0
- **Outcome:** scan_timeout

*The scan failed, so nothing is known about this repository.*

---

"""


def make_scan_attempt(scan_id, day, scanner_status="exited", findings=()):
    timestamp = datetime.datetime.combine(day, datetime.time(), datetime.UTC)
    scanner_output = {
        "findings": findings,
        "files_scanned": 150,
        "scan_duration_seconds": 1.25,
    }
    metadata = scan_id, scan_id, 0, f"o/{scan_id}", f"u/{scan_id}", timestamp, timestamp
    return *metadata, "ok", scanner_status, "2", "10M\t/x\n", json.dumps(scanner_output)


SCAN_ATTEMPTS = [
    make_scan_attempt(1, DAY, findings=[SAMPLE_FINDING]),
    make_scan_attempt(2, DAY, "timeout"),
    make_scan_attempt(3, NEXT_DAY),
]


def test_daily_report_appends_sections_under_single_header(spark, tmp_path):
    output = tmp_path / "out"
    for attempts in (SCAN_ATTEMPTS[:1], SCAN_ATTEMPTS[1:], SCAN_ATTEMPTS * 2):
        data_dir = write_tables(tmp_path, scan_attempts=attempts).folder
        reports.daily_report(spark, data_dir, output_dir=str(output), day=DAY)
        assert EXPECTED_REPORT.startswith(
            (output / "Daily-Report-2025-03-05.md").read_text()
        )
    assert read_files(output, "*.md") == {
        "Daily-Report-2025-03-05.md": EXPECTED_REPORT.encode()
    }


def test_scans_round_trip_through_daily_reports(
    spark, awkward, tmp_path, many_partitions
):
    sections = collect_rows(
        reports.daily_report(spark, awkward.folder, output_dir=str(tmp_path))
    )
    # URLs are written verbatim, so a trailing newline is read back as a line terminator.
    by_id = {
        s.scan_id: vars(s) | {"repo_url": s.repo_url.rstrip("\n")}
        for s in scans(awkward)
    }
    parsed_df = reports.report_read(spark, str(tmp_path))
    fields = parsed_df.columns[3:]
    expected = [
        ("", day, n, *map(by_id[scan_id].get, fields))
        for day, n, scan_id, _, _ in sections
    ]
    assert_same_rows(parsed_df, expected)
    parsed_findings = collect_rows(reports.report_findings_read(spark, str(tmp_path)))
    finding_counts = Counter(row[1:3] for row in parsed_findings)
    assert finding_counts == {row[1:3]: row[-1] for row in expected if row[-1]}


def test_writes_reads_and_rolls_up_300_mb_report(spark, tmp_path):
    findings = [SAMPLE_FINDING | {"context": "x" * 10_000}] * 100
    attempts = [
        make_scan_attempt(scan_id, DAY, findings=findings) for scan_id in range(300)
    ]
    data_dir = write_tables(tmp_path, scan_attempts=attempts).folder
    output = str(tmp_path / "out")
    reports.daily_report(spark, data_dir, output_dir=output)
    sections_df = reports.report_read(spark, output).select("section_pos", "repo_name")
    assert_same_rows(
        sections_df, [(scan_id + 1, f"o/{scan_id}") for scan_id in range(300)]
    )
    (totals,) = collect_rows(
        reports.daily_rollup(spark, output, output_dir=output, as_of=NEXT_DAY)
    )
    assert totals[-1] == "| 2025-03-05 | 300 | 45000 | 30000 | 375.00s |"
    daily, cumulative = (
        (tmp_path / f"out/{kind}-Report-{DAY}.md").read_bytes()
        for kind in ("Daily", "Cumulative")
    )
    assert len(daily) > 300_000_000
    has_all_sections = cumulative.endswith(memoryview(daily)[daily.index(b"### ") :])
    assert has_all_sections


def test_multi_split_directory_input_matches_table_input(
    spark, awkward, tmp_path, settings
):
    files = [
        (row.folder, row.file_name, f"{row.content}\n") for row in awkward.report_files
    ]
    data = write_tables(tmp_path, report_files=files)
    reports_dir = str(tmp_path / "é 100% + more")
    files_df = Tables(spark, data.folder)["report_files"]
    path_expr = f"{report_relative_path('folder', 'file_name')} AS path"
    write_documents(files_df.selectExpr(path_expr, "content AS text"), reports_dir)
    settings("spark.sql.files.maxPartitionBytes", "1500")
    settings("spark.sql.files.maxPartitionNum", "4")
    for job in (
        reports.report_read,
        reports.report_findings_read,
        reports.ledger_audit,
    ):
        assert_same_rows(job(spark, reports_dir), EXPECTED[job.__name__](data))
    as_of = datetime.date(2025, 3, 1)
    for name, input_dir in (("from table", data.folder), ("from folder", reports_dir)):
        reports.daily_rollup(
            spark, input_dir, output_dir=str(tmp_path / name), as_of=as_of
        )
    assert read_files(tmp_path / "from folder") == read_files(tmp_path / "from table")


def test_rollup_and_cumulative_report_default_to_yesterday(spark, tmp_path):
    days = [today() - datetime.timedelta(days=days_ago) for days_ago in range(3)]
    data = write_tables(
        tmp_path,
        scan_attempts=[make_scan_attempt(n, day) for n, day in enumerate(days)],
    )
    output = str(tmp_path / "out")
    reports.daily_report(spark, data.folder, output_dir=output)
    assert collect_rows(reports.daily_rollup(spark, output).select("report_date")) == [
        (days[1],)
    ]
    dates_df = (
        reports.cumulative_report(spark, data.folder).select("scan_date").distinct()
    )
    assert collect_rows(dates_df) == [(days[1],)]


def test_cumulative_report_from_scans_matches_daily_rollup(spark, tmp_path):
    data_dir = write_tables(tmp_path, scan_attempts=SCAN_ATTEMPTS).folder
    direct_dir = tmp_path / "direct"
    rollup_dir = tmp_path / "rolled"
    direct_dir.mkdir()
    (direct_dir / "Cumulative-Report-2025-03-06.md").write_text("another day")
    reports.cumulative_report(
        spark,
        data_dir,
        output_dir=str(direct_dir),
        first_as_of=DAY,
        last_as_of=NEXT_DAY,
    )
    reports.daily_report(spark, data_dir, output_dir=str(rollup_dir))
    reports.daily_rollup(
        spark, str(rollup_dir), output_dir=str(rollup_dir), as_of=NEXT_DAY
    )
    untouched = {"Cumulative-Report-2025-03-06.md": b"another day"}
    assert read_files(direct_dir) == read_files(rollup_dir, "Cumulative*") | untouched
    text = (direct_dir / "Cumulative-Report-2025-03-05.md").read_text()
    assert "| **Total Scan Duration** | 1801.25 seconds |" in text
    assert text.endswith(
        "## By repository\n\n" + EXPECTED_REPORT[EXPECTED_REPORT.index("### ") :]
    )


def test_in_place_rollup_upserts_day_and_preserves_other_content(spark, tmp_path):
    existing = [
        "# Mine",
        "| 2025-03-04 | 1 | 1 | 0 | 1.5s |",
        "| 2025-03-07 | 1 | 1 | 0 | 2s |",
        "note",
    ]
    stale = "| 2025-03-05 | 9 | 9 | 9 | 9s |"
    for folder in ("site a", "site b", "idle"):
        (tmp_path / folder).mkdir()
        name = "notes.md" if folder == "idle" else "Daily-Report-2025-03-05.md"
        (tmp_path / folder / name).write_text(EXPECTED_REPORT)
    (tmp_path / "site a/daily_summary.md").write_bytes(
        "\r\n".join([*existing, stale, stale]).encode()
    )

    reports.daily_rollup(spark, str(tmp_path), output_dir=str(tmp_path), as_of=NEXT_DAY)
    first_output = read_files(tmp_path)
    reports.daily_rollup(spark, str(tmp_path), output_dir=str(tmp_path), as_of=NEXT_DAY)
    row = "| 2025-03-05 | 2 | 150 | 1 | 1801.25s |"
    assert read_files(tmp_path) == first_output
    assert first_output["site a/daily_summary.md"].decode().split("\r\n") == [
        *existing[:2],
        row,
        *existing[2:],
        "",
    ]
    assert (
        first_output["site b/daily_summary.md"]
        .decode()
        .endswith(f"|---|---|---|---|---|\n{row}\n")
    )
    assert list(read_files(tmp_path / "idle")) == ["notes.md"]


def test_successive_rollups_accumulate_and_write_only_to_output_dir(
    spark, awkward, tmp_path
):
    output, expected_lines = tmp_path / "out", []
    for as_of in (datetime.date(2025, 2, 28), datetime.date(2025, 3, 1)):
        rollup_df = reports.daily_rollup(
            spark, awkward.folder, output_dir=str(output), as_of=as_of
        )
        expected_lines += [row[-1] for row in collect_rows(rollup_df)]
    ledger_lines = (
        b"\n".join(read_files(output, "daily_summary.md").values())
        .decode()
        .splitlines()
    )
    assert not Counter(expected_lines) - Counter(ledger_lines)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_ledger_repair_deduplicates_days_and_is_idempotent(spark, sample, tmp_path):
    repaired = collect_rows(
        reports.summary_ledger(spark, sample.folder, output_dir=str(tmp_path))
    )
    first_output = read_files(tmp_path, "*.md")
    for path, content in first_output.items():
        days = sorted(
            str(row[1]) for row in repaired if path == f"{row[0]}/daily_summary.md"
        )
        assert re.findall(r"(?m)^\| (\S+)", content.decode()) == ["Date", *days]
    reports.summary_ledger(spark, sample.folder, output_dir=str(tmp_path))
    assert read_files(tmp_path, "*.md") == first_output
    stored_df = BatchTable(spark, str(tmp_path / "ledger")).read()
    assert_same_rows(stored_df, [row[:-1] for row in repaired])


def test_json_results_list_findings_in_log_order(
    spark, awkward, tmp_path, many_partitions
):
    counts = collect_rows(
        scanning.raw_log_scan(spark, awkward.folder, output_dir=str(tmp_path))
    )
    result_files = read_files(tmp_path / "results")
    paths_by_repo = dict(
        collect_rows(spark.read.parquet(str(tmp_path / "results_index")))
    )
    assert len(result_files) == len(counts)
    for repo, files_scanned, *_ in counts:
        result = json.loads(result_files[paths_by_repo[repo]])
        attempts = [
            change for change in history.attempts(awkward) if change.repo == repo
        ]
        expected = [
            {name: getattr(finding, name, None) for name in FINDING_FIELDS.split()}
            | {"match": finding.fake, "context": finding.shareable_context()}
            for finding in history.scan_changes(awkward, attempts)
        ]
        assert result["findings"] == expected
        assert result["files_scanned"] == files_scanned
        assert (result["scan_duration_seconds"] > 0) == (files_scanned > 0)


def test_result_paths_escape_hidden_file_prefixes(spark, tmp_path):
    lines = [(repo, 0, "") for repo in ("acme/.github", "acme/_docs", "acme/site")]
    data_dir = write_tables(
        tmp_path, log_lines=lines, git_objects=[], detection_rules=RULES
    ).folder
    scanning.raw_log_scan(spark, data_dir, output_dir=data_dir)
    expected_paths = ["acme/%.github.json", "acme/%_docs.json", "acme/site.json"]
    assert sorted(read_files(tmp_path / "results")) == expected_paths


def test_scan_results_are_partitioned_by_date(spark, tmp_path):
    data_dir = write_tables(tmp_path, scan_attempts=SCAN_ATTEMPTS).folder
    results.scan_outcomes(spark, data_dir, output_dir=data_dir)
    partitions = sorted(
        path.name for path in (tmp_path / "scan_results").glob("scan_date=*")
    )
    assert partitions == ["scan_date=2025-03-05", "scan_date=2025-03-06"]
    totals_df = results.daily_totals(spark, data_dir, as_of=NEXT_DAY)
    assert collect_rows(totals_df.select("scan_date", "total_repos")) == [(DAY, 2)]


def test_unreadable_scans_are_listed_without_raw_output(spark, awkward, tmp_path):
    results.scan_output_read(spark, awkward.folder, output_dir=str(tmp_path))
    unreadable_df = spark.read.parquet(str(tmp_path / "unreadable_scans"))
    assert "scanner_output" not in unreadable_df.columns
    expected = [
        (scan.scan_id,) for scan in scans(awkward) if scan.outcome == "bad_output"
    ]
    assert_same_rows(unreadable_df.select("scan_id"), expected)
