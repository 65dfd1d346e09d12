"""Parse scans, findings and totals from archived Markdown reports and ledgers."""

import abc
import datetime
import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from seepwatch.functions.markdown import CUMULATIVE, DAILY, LEDGER_FILE
from seepwatch.functions.numbers import (
    DIGITS,
    DIGITS_WITH_FRACTION,
    SECONDS_TYPE,
    read_count,
    parse_decimal,
    parse_integer,
    read_number,
)
from seepwatch.functions.sql import let, literal
from seepwatch.functions.text import first_capture
from seepwatch.functions.times import DATE
from seepwatch.operators.joins import skew_join

REPORT_KEY = ["folder", "report_date"]
SECTION_KEY = [*REPORT_KEY, "section_pos"]
FINDING_HEADING = r"#### Finding: (?>(.*?) in `)(.*)`$"

# Treat only a line feed as a line terminator, and make ^ and $ match on every line.
_MULTILINE_FLAGS = "(?dm)"
_LINE = r"(?:[^\n]++\n?+|\n)"
_SECTION_START = "### "
_DETAILS = rf"(?=<details>)(?:(?!</details>){_LINE})*+"
_FENCED_LINES = rf"(?:(?!```$){_LINE})*+"
_FENCE = rf"```$\n?+{_FENCED_LINES}{_LINE}?+"
_LEDGER_ROW = rf"{_MULTILINE_FLAGS}^\| {DATE} \| {DIGITS} \| {DIGITS} \| {DIGITS} \| {DIGITS_WITH_FRACTION}s \|$"
_NORMALIZED_CONTENT_EXPR = "replace(content, '\\r\\n', '\\n')"


@dataclass(frozen=True)
class Reports(abc.ABC):
    """Base class for parsing report files, given as `rows` with a `folder` and a `file_name`.

    Select reports with `dated` or `primary` before parsing them.
    """

    rows: DataFrame

    def dated(self, report_type: str, report_date: datetime.date | None = None) -> Self:
        """Filter reports by type and optionally date, parsing `report_date` from the file name."""
        date_expr = first_capture(
            "file_name", rf"\A{report_type}-Report-({DATE})\.md\z"
        )
        return type(self)(
            self.rows.where(
                f"startswith(file_name, '{report_type}-Report-{report_date or ''}')"
            )
            .selectExpr(
                "* EXCEPT (file_name)", f"try_cast({date_expr} AS date) AS report_date"
            )
            .where("report_date IS NOT NULL")
        )

    def primary(self) -> Self:
        """Select the daily report for each folder and date, falling back to its cumulative copy."""
        daily = self.dated(DAILY)
        fallback_rows = skew_join(
            self.dated(CUMULATIVE).rows, daily.keys(), REPORT_KEY, "left_anti"
        )
        return type(self)(daily.rows.unionByName(fallback_rows))

    def keys(self) -> DataFrame:
        """Return the folder and date of each report."""
        return self.rows.select(*REPORT_KEY).distinct()

    @abc.abstractmethod
    def summaries(self) -> DataFrame:
        """Return each section's key and `summary`: its heading and metadata outside detail blocks."""

    @abc.abstractmethod
    def findings(self) -> DataFrame:
        """Return the text of each `finding` in a detail block, with section key and `finding_pos`."""

    @abc.abstractmethod
    def bodies(self) -> DataFrame:
        """Return each report from its first section onward, as `text` chunks ordered by `place`."""


class WholeTextReports(Reports):
    """Reports stored as one row each, with the full text in `content`.

    Parsing happens within each row, so it needs no shuffle. The patterns match whole lines with
    possessive quantifiers, so they run in linear time and avoid stack overflows on large files.
    """

    def summaries(self) -> DataFrame:
        summary_expr = f"{_remove_blocks('section', _DETAILS)} AS summary"
        return self._sections().selectExpr(*SECTION_KEY, summary_expr)

    def findings(self) -> DataFrame:
        blocks_expr = f"regexp_extract_all(section, {literal(f'{_MULTILINE_FLAGS}^{_DETAILS}')}, 0)"
        findings_expr = f"transform({blocks_expr}, block -> {_split_at('block', FINDING_HEADING, _FENCE)})"
        explode_expr = f"posexplode(flatten({findings_expr})) AS (finding_pos, finding)"
        return self._sections().selectExpr(*SECTION_KEY, explode_expr)

    def bodies(self) -> DataFrame:
        header_pattern = literal(rf"\A(?:{_DETAILS}|(?!{_SECTION_START}){_LINE})*+")
        text_expr = f"regexp_replace(content, {header_pattern}, '') AS text"
        return self.rows.selectExpr(*REPORT_KEY, "0 AS place", text_expr)

    def _sections(self) -> DataFrame:
        sections_expr = _split_at(_NORMALIZED_CONTENT_EXPR, _SECTION_START, _DETAILS)
        exploded = self.rows.selectExpr(
            *REPORT_KEY, f"posexplode({sections_expr}) AS (pos, section)"
        )
        return exploded.selectExpr(*REPORT_KEY, "pos + 1 AS section_pos", "section")


def _split_at(text: str, start_pattern: str, skip_pattern: str) -> str:
    """Split text into parts that begin at a `start_pattern` line outside `skip_pattern` blocks."""
    part_pattern = (
        rf"^(?={start_pattern}){_LINE}(?:{skip_pattern}|(?!{start_pattern}){_LINE})*+"
    )
    parts_expr = f"regexp_extract_all({text}, {literal(f'{_MULTILINE_FLAGS}^{skip_pattern}|({part_pattern})')}, 1)"
    return f"array_remove({parts_expr}, '')"


def _remove_blocks(text: str, block_pattern: str) -> str:
    return (
        f"regexp_replace({text}, {literal(f'{_MULTILINE_FLAGS}^{block_pattern}')}, '')"
    )


def _extract_line_value(text: str, prefix: str, suffix: str = "") -> str:
    """Extract the value between `prefix` and `suffix` on the first matching line."""
    return first_capture(
        text, f"{_MULTILINE_FLAGS}^{re.escape(prefix)}(.*){re.escape(suffix)}$"
    )


def parse_report_scans(reports: Reports) -> DataFrame:
    """Parse each section into a typed row, ignoring headings and bullets inside finding details."""

    def extract_bullet(label: str) -> str:
        return _extract_line_value("summary", f"- **{label}:** ")

    duration_expr = let(
        {"seconds": first_capture(extract_bullet("Duration"), r"\A(.*)s\z")},
        parse_decimal("seconds", SECONDS_TYPE),
    )
    return reports.summaries().selectExpr(
        *SECTION_KEY,
        f"{_extract_line_value('summary', _SECTION_START)} AS repo_name",
        f"{_extract_line_value('summary', '**URL:** ')} AS repo_url",
        f"{read_count(extract_bullet('Files Scanned'))} AS files_scanned",
        f"{read_count(extract_bullet('Branches'))} AS branches_count",
        f"{extract_bullet('Size')} AS repo_size",
        f"{duration_expr} AS scan_duration",
        f"{read_count(extract_bullet('Findings'))} AS finding_count",
    )


def parse_report_findings(reports: Reports) -> DataFrame:
    """Parse each finding in the detail blocks into a row. Fenced code is only read as context."""

    def extract_cell(label: str) -> str:
        return _extract_line_value("unfenced", f"| **{label}** | ", " |")

    heading_pattern = rf"{_MULTILINE_FLAGS}\A{FINDING_HEADING}"
    context_expr = first_capture(
        "finding", rf"{_MULTILINE_FLAGS}^```$\n?+({_FENCED_LINES})"
    )
    backtick_pattern = literal(r"(?s)\A`(.*)`\z")
    return (
        reports.findings()
        .selectExpr("*", f"{_remove_blocks('finding', _FENCE)} AS unfenced")
        .selectExpr(
            *SECTION_KEY,
            "finding_pos",
            f"{first_capture('finding', heading_pattern, 1)} AS rule",
            f"{first_capture('finding', heading_pattern, 2)} AS filepath",
            f"{extract_cell('Risk')} AS risk",
            f"{read_number(extract_cell('Score'))} AS score",
            f"{parse_integer(extract_cell('Line'), 'int')} AS line_num",
            f"{extract_cell('Commit')} AS commit_prefix",
            f"{extract_cell('Author')} AS commit_author",
            f"regexp_replace({extract_cell('Obfuscated Match')}, {backtick_pattern}, '$1') AS masked_match",
            f"regexp_replace({context_expr}, '\\n\\\\z', '') AS context",
        )
    )


def ledger_line_date(line: str) -> str:
    """Build an expression for the date of a ledger row; null for any other line."""
    return f"if({line} RLIKE {literal(_LEDGER_ROW)}, try_cast(substr({line}, 3, 10) AS date), NULL)"


def ledger_files(files: DataFrame) -> DataFrame:
    """Return the `content` of each `folder`'s ledger."""
    return files.where(f"file_name = '{LEDGER_FILE}'").select("folder", "content")


def ledger_rows(ledgers: DataFrame) -> DataFrame:
    """Parse all ledger rows with their `row_pos`, keeping duplicate dates."""
    rows_expr = (
        f"regexp_extract_all({_NORMALIZED_CONTENT_EXPR}, {literal(_LEDGER_ROW)}, 0)"
    )
    return (
        ledgers.selectExpr("folder", f"posexplode({rows_expr}) AS (row_pos, line)")
        .selectExpr("*", "split(btrim(line, '| s'), ' [|] ') AS cells")
        .selectExpr(
            "folder",
            "try_cast(cells[0] AS date) AS report_date",
            "row_pos",
            "try_cast(cells[1] AS bigint) AS total_repos",
            "try_cast(cells[2] AS bigint) AS total_files",
            "try_cast(cells[3] AS bigint) AS total_findings",
            f"try_cast(cells[4] AS {SECONDS_TYPE}) AS total_duration",
        )
        .where("report_date IS NOT NULL")
    )
