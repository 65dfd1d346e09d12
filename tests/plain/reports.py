"""Reference implementations for rendering reports and parsing archived reports line by line."""

import datetime
import re
from functools import cache

from tests.plain.data import Row, expected, group_by, half_up, instant, get_fields
from tests.plain.results import get_reported_findings, scans, aggregate_scan_metrics


def value_or_unknown(value):
    return "Unknown" if value is None else value


def section_head(scan):
    return (
        f"### {scan.repo_name}\n\n**URL:** {scan.repo_url}\n\n"
        f"- **Files Scanned:** {scan.files_scanned}\n"
        f"- **Branches:** {value_or_unknown(scan.branches_count)}\n"
        f"- **Size:** {scan.repo_size}\n"
        f"- **Duration:** {scan.scan_duration}s\n"
        f"- **Findings:** {scan.finding_count}\n"
        f"- **Outcome:** {scan.outcome}"
    )


def days(data):
    sorted_scans = sorted(
        scans(data), key=lambda scan: (scan.run_id, scan.slot, scan.scan_id)
    )
    return group_by(sorted_scans, lambda scan: scan.scan_date).items()


@expected
def daily_report(data):
    for day, day_scans in days(data):
        for position, scan in enumerate(day_scans, 1):
            ending = (
                "details"
                if scan.findings
                else "clean" if scan.outcome == "ok" else "failed"
            )
            yield day, position, scan.scan_id, section_head(scan), ending


@expected
def cumulative_report(data):
    for day, day_scans in days(data):
        if datetime.date(2025, 2, 28) <= day <= datetime.date(2025, 3, 31):
            repo_count, file_count, finding_count, seconds = aggregate_scan_metrics(
                day_scans
            )
            blocks = [
                f"| **Total Repositories Scanned** | {repo_count} |",
                f"| **Total Files Scanned** | {file_count} |",
                f"| **Total Scan Duration** | {seconds:.2f} seconds |",
                f"| **Total Secrets Detected** | {finding_count} |",
                *map(section_head, day_scans),
            ]
            yield from (
                (day, position, text) for position, text in enumerate(blocks, 1)
            )


@expected
def finding_details(data):
    def format_cell(value):
        return re.sub(
            "([|`])", r"\\\1", re.sub("[\r\n]", " ", str(value_or_unknown(value)))
        )

    for scan_id, position, finding in get_reported_findings(data):
        cells = {
            "Risk": format_cell(finding.risk),
            "Score": format_cell(
                None if finding.score is None else half_up(finding.score, 1)
            ),
            "Confidence": format_cell(
                None if finding.confidence is None else half_up(finding.confidence)
            ),
            "Line": format_cell(finding.line_num),
            "Commit": (
                "HEAD"
                if finding.commit_id is None
                else format_cell(finding.commit_id[:7])
            ),
            "Author": format_cell(finding.commit_author),
            "Date": format_cell(finding.commit_date),
            "Obfuscated Match": f"`{format_cell(finding.match)}`",
        }
        context = "\n".join(
            f"    {line}" for line in (finding.context or "").split("\n")
        )
        suggestion = (
            "No suggestion provided."
            if finding.suggestion is None
            else finding.suggestion
        )
        yield (
            scan_id,
            position,
            f"#### Finding: {format_cell(finding.rule)} in `{format_cell(finding.filepath)}`",
            "\n".join(f"| **{label}** | {value} |" for label, value in cells.items()),
            context if finding.context else None,
            f"**Suggestion:** {suggestion}",
        )


def split_lines(content):
    lines = re.split(r"\r?\n", content)
    return lines[:-1] if lines[-1] == "" else lines


def extract_between(lines, prefix, suffix=""):
    pattern = re.compile(f"{re.escape(prefix)}(.*){re.escape(suffix)}", re.DOTALL)
    return next((match[1] for match in map(pattern.fullmatch, lines) if match), None)


def number(text, pattern, convert):
    match = re.fullmatch(pattern, text or "", re.ASCII)
    return convert(match[1]) if match else None


def parse_sections(content):
    sections, block = [], None
    for line in split_lines(content):
        if block is not None:
            if line.startswith("</details>"):
                block = None
            else:
                block.append(line)
        elif line.startswith("<details>"):
            block = []
            if sections:
                sections[-1].blocks.append(block)
        elif line.startswith("### "):
            sections.append(Row(repo_name=line[4:], lines=[], blocks=[]))
        elif sections:
            sections[-1].lines.append(line)
    for section in sections:
        labels = ("Files Scanned", "Branches", "Size", "Duration", "Findings")
        files, branches, size, seconds, findings = (
            extract_between(section.lines, f"- **{label}:** ") for label in labels
        )
        section.repo_url = extract_between(section.lines, "**URL:** ")
        section.files_scanned = number(files, r"(\d+)", int)
        section.branches_count = number(branches, r"(\d+)", int)
        section.repo_size = size
        section.scan_duration = number(seconds, r"(\d+(\.\d+)?)s", half_up)
        section.finding_count = number(findings, r"(\d+)", int)
    return sections


def parse_findings(block):
    findings, fenced_lines = [], None
    for line in block:
        if line == "```":
            fenced_lines = [] if fenced_lines is None else None
            if fenced_lines is not None and findings:
                findings[-1].fences.append(fenced_lines)
        elif fenced_lines is not None:
            fenced_lines.append(line)
        elif heading := re.fullmatch("#### Finding: (.*?) in `(.*)`", line, re.DOTALL):
            findings.append(
                Row(rule=heading[1], filepath=heading[2], lines=[], fences=[])
            )
        elif findings:
            findings[-1].lines.append(line)
    return findings


@cache
def archived(data, kind):
    """Return the parsed sections of each report of the given kind, keyed by (folder, date)."""
    reports = {}
    for file in data.report_files:
        if day := number(
            file.file_name, kind + r"-Report-(\d{4}-\d\d-\d\d)\.md", instant
        ):
            reports[file.folder, day.date()] = parse_sections(file.content)
    return reports


def iter_archived_sections(data):
    for key, sections in (
        archived(data, "Cumulative") | archived(data, "Daily")
    ).items():
        yield from (((*key, n), section) for n, section in enumerate(sections, 1))


def parse_ledger_metrics(data):
    """Return the metrics of each ledger row, grouped by (folder, date)."""
    row_pattern = re.compile(
        r"(?a)\| (\d{4}-\d\d-\d\d) \| (\d+) \| (\d+) \| (\d+) \| (\d+(?:\.\d+)?)s \|"
    )
    rows = {}
    for file in data.report_files:
        for match in map(row_pattern.fullmatch, split_lines(file.content)):
            if file.file_name == "daily_summary.md" and match and instant(match[1]):
                metrics = int(match[2]), int(match[3]), int(match[4]), half_up(match[5])
                rows.setdefault((file.folder, instant(match[1]).date()), []).append(
                    metrics
                )
    return rows


@expected
def report_read(data):
    fields = "repo_name repo_url files_scanned branches_count repo_size scan_duration finding_count"
    return [
        (*key, *get_fields(section, fields))
        for key, section in iter_archived_sections(data)
    ]


@expected
def report_findings_read(data):
    labels = ("Risk", "Score", "Line", "Commit", "Author", "Obfuscated Match")
    for key, section in iter_archived_sections(data):
        findings = [
            finding for block in section.blocks for finding in parse_findings(block)
        ]
        for position, finding in enumerate(findings):
            risk, score, line, commit, author, match = (
                extract_between(finding.lines, f"| **{label}** | ", " |")
                for label in labels
            )
            if match and len(match) > 1 and match[0] == match[-1] == "`":
                match = match[1:-1]
            score = number(score, r"(-?\d+(\.\d+)?)", float)
            line = number(line, r"(-?\d+)", int)
            context = "\n".join(finding.fences[0]) if finding.fences else None
            finding_key = position, finding.rule, finding.filepath
            yield *key, *finding_key, risk, score, line, commit, author, match, context


@expected
def daily_rollup(data):
    for (folder, day), sections in archived(data, "Daily").items():
        if day == datetime.date(2025, 2, 28):
            line = "| {} | {} | {} | {} | {:.2f}s |".format(
                day, *aggregate_scan_metrics(sections)
            )
            yield folder, day, *aggregate_scan_metrics(sections), line


@expected
def summary_ledger(data):
    ledger = parse_ledger_metrics(data)
    reports = archived(data, "Daily")
    for key in ledger | reports:
        if key in reports:
            yield *key, *aggregate_scan_metrics(reports[key]), (
                "replaced" if key in ledger else "inserted"
            )
        else:
            yield *key, *ledger[key][-1], "kept"


@expected
def ledger_audit(data):
    ledger = parse_ledger_metrics(data)
    reports = archived(data, "Daily")
    for folder, keys in group_by(ledger | reports, lambda key: key[0]).items():
        for ordinal in range(min(keys)[1].toordinal(), max(keys)[1].toordinal() + 1):
            key = folder, datetime.date.fromordinal(ordinal)
            rows = ledger.get(key, [])
            report = aggregate_scan_metrics(reports[key]) if key in reports else None
            file_count_diff = report[1] - rows[-1][1] if rows and report else None
            if not rows:
                yield *key, "not_entered" if report else "gap", 0, None
            elif len(rows) > 1 or (report and report != rows[0]):
                yield *key, "repeated" if len(rows) > 1 else "stale", len(
                    rows
                ), file_count_diff
