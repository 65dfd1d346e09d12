"""SQL expressions that render Markdown reports and ledgers from scan and finding columns."""

from seepwatch.functions.numbers import format_fixed_point
from seepwatch.functions.sql import literal
from seepwatch.functions.text import escape_path

# File names, labels and boilerplate of the report format, also used to parse archived reports.
DAILY = "Daily"
CUMULATIVE = "Cumulative"
LEDGER_FILE = "daily_summary.md"
LEDGER_HEADER = "# Exposure Ledger\n\n| Date | Repos | Files | Findings | Duration |\n|---|---|---|---|---|\n"
NO_SUGGESTION = "No suggestion provided."
UNKNOWN = "Unknown"
_HORIZONTAL_RULE = "---\n\n"

# The text after a section's header, keyed by body kind, and the tag that closes the section.
_SECTION_OPENINGS = {
    "details": "<details><summary><b>Show findings</b></summary>\n\n",
    "clean": "*Nothing found.*\n\n",
    "failed": "*The scan failed, so nothing is known about this repository.*\n\n",
    "no_history": "*No history of this repository is stored, so it was not scanned.*\n\n",
}
_CLOSE_DETAILS = "</details>\n\n"


def _format_template(template: str, *values: str) -> str:
    """Build an expression that substitutes `values` for the `{}` placeholders in `template`."""
    first, *rest = template.split("{}")
    parts = (
        f"string({value}), {literal(text)}"
        for value, text in zip(values, rest, strict=True)
    )
    return f"concat({literal(first)}, {', '.join(parts)})"


def _or_unknown(value: str) -> str:
    return f"coalesce(string({value}), '{UNKNOWN}')"


def _escape_table_cell(value: str) -> str:
    """Flatten a value to one line and escape it so it cannot close its table cell or code span."""
    single_line = f"translate({_or_unknown(value)}, '\\r\\n', '  ')"
    return f"replace(replace({single_line}, '|', '\\\\|'), '`', '\\\\`')"


def report_file_name(kind: str, date: str) -> str:
    """Build the report file name for a date."""
    return _format_template(kind + "-Report-{}.md", date)


def report_relative_path(folder: str, file_name: str) -> str:
    """Build the relative path of a file in a report folder; an empty `folder` means the root."""
    return (
        f"concat_ws('/', if({folder} = '', NULL, {escape_path(folder)}), {file_name})"
    )


def daily_header(date: str) -> str:
    """Render the header of a daily report."""
    title = "# Daily Exposure Report - {}\n\n"
    return _format_template(
        f"{title}Each run adds its sections below.\n\n{_HORIZONTAL_RULE}", date
    )


def totals_table_rows() -> str:
    """Render the four rows of the daily totals table as an array."""
    rows = [
        _format_template("| **Total Repositories Scanned** | {} |", "total_repos"),
        _format_template("| **Total Files Scanned** | {} |", "total_files"),
        _format_template("| **Total Scan Duration** | {} seconds |", "total_duration"),
        _format_template("| **Total Secrets Detected** | {} |", "total_findings"),
    ]
    return f"array({', '.join(rows)})"


def cumulative_header(date: str) -> str:
    """Render the header of a cumulative report, including the daily totals."""
    return _format_template(
        "# Cumulative Exposure Report - {}\n\n## Totals\n\n| Metric | Value |\n|---|---|\n{}\n\n"
        f"{_HORIZONTAL_RULE}## By repository\n\n",
        date,
        f"array_join({totals_table_rows()}, '\\n')",
    )


def ledger_line(date: str) -> str:
    """Render the ledger row for a date."""
    totals = ("total_repos", "total_files", "total_findings", "total_duration")
    return _format_template("| {} | {} | {} | {} | {}s |", date, *totals)


def section_head() -> str:
    """Render a scan's section header: its heading, URL and metrics."""
    metrics = {
        "Files Scanned": "files_scanned",
        "Branches": _or_unknown("branches_count"),
        "Size": _or_unknown("repo_size"),
        "Duration": _format_template("{}s", "scan_duration"),
        "Findings": "finding_count",
        "Outcome": "outcome",
    }
    bullets = "\n".join(f"- **{label}:** {{}}" for label in metrics)
    return _format_template(
        "### {}\n\n**URL:** {}\n\n" + bullets,
        "repo_name",
        "repo_url",
        *metrics.values(),
    )


def section_body_kind() -> str:
    """Classify a scan's section body as `details`, `clean`, `no_history` or `failed`."""
    return """CASE
        WHEN finding_count > 0 THEN 'details'
        WHEN outcome = 'ok' THEN 'clean'
        WHEN outcome = 'no_history' THEN outcome
        ELSE 'failed' END"""


def section_opening(failure_reason: str = "NULL") -> str:
    """Render the part of a section before its findings, with `failure_reason` for a failed scan."""
    cause = f"coalesce('**Cause:** ' || {failure_reason} || '\\n\\n', '')"
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {literal(text)}"
        for name, text in _SECTION_OPENINGS.items()
    )
    return _format_template(
        "{}\n\n{}{}",
        section_head(),
        f"CASE {section_body_kind()} {when_clauses} END",
        cause,
    )


def section_closing() -> str:
    """Render the part of a section after its findings."""
    return _format_template(
        "{}" + _HORIZONTAL_RULE, f"if(finding_count > 0, {literal(_CLOSE_DETAILS)}, '')"
    )


def finding_parts() -> dict[str, str]:
    """Render the parts of a finding's block, keyed by name.

    Paths and authors are escaped and the context is indented, so they cannot break the layout.
    """
    attributes = {
        "Risk": _escape_table_cell("risk"),
        "Score": _escape_table_cell(format_fixed_point("score", 1)),
        "Confidence": _escape_table_cell(format_fixed_point("confidence", 2)),
        "Line": _escape_table_cell("line_num"),
        "Commit": _escape_table_cell("coalesce(substr(commit_id, 1, 7), 'HEAD')"),
        "Author": _escape_table_cell("commit_author"),
        "Date": _escape_table_cell("commit_date"),
        "Obfuscated Match": _format_template(
            "`{}`", _escape_table_cell("masked_match")
        ),
    }
    rows = "\n".join(f"| **{label}** | {{}} |" for label in attributes)
    return {
        "heading": _format_template(
            "#### Finding: {} in `{}`",
            _escape_table_cell("rule"),
            _escape_table_cell("filepath"),
        ),
        "attribute_rows": _format_template(rows, *attributes.values()),
        "context_block": _format_template(
            "    {}", "replace(nullif(context, ''), '\\n', '\\n    ')"
        ),
        "advice": _format_template(
            "**Suggestion:** {}", f"coalesce(suggestion, '{NO_SUGGESTION}')"
        ),
    }


def finding_block() -> str:
    """Render the full Markdown block for a finding."""
    parts = finding_parts()
    context = _format_template("**Context:**\n\n{}\n\n", parts["context_block"])
    return _format_template(
        "{}\n\n| Attribute | Value |\n|---|---|\n{}\n\n{}{}\n\n" + _HORIZONTAL_RULE,
        parts["heading"],
        parts["attribute_rows"],
        f"coalesce({context}, '')",
        # Indent a suggestion's continuation lines so they are not parsed as report markers.
        f"replace({parts['advice']}, '\\n', '\\n    ')",
    )
