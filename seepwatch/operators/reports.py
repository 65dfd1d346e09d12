"""Render reports as ordered text fragments for `write_documents`.

A day, or even a single scan, may have more findings than fit in one task. Each header, section
heading and finding therefore stays in its own row and is never concatenated into a large string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from seepwatch.functions import markdown
from seepwatch.functions.sql import exprs
from seepwatch.operators.metrics import daily_totals
from seepwatch.operators.ordering import with_row_index

FRAGMENT_ORDER = ["section_pos", "part", "finding_order"]
# Render findings after sorting, because their fields are smaller than the rendered block.
FRAGMENT_TEXT = f"coalesce(text, {markdown.finding_block()})"


def with_section_positions(scans: DataFrame) -> DataFrame:
    """Add `section_pos`, each scan's one-based position in the report for its date."""
    indexed_scans = with_row_index(
        scans, ["scan_date", "run_id", "slot", "scan_id"], "place"
    )
    day_starts = indexed_scans.groupBy("scan_date").agg(
        *exprs("min(place) AS day_start")
    )
    # Safe to broadcast: there is only one row per day.
    return indexed_scans.join(broadcast(day_starts), "scan_date").selectExpr(
        *scans.columns, "place - day_start + 1 AS section_pos"
    )


def render_finding_details(findings: DataFrame, *key_cols: str) -> DataFrame:
    """Return each finding's key columns and the rendered parts of its Markdown block."""
    part_exprs = [
        f"{part} AS {name}" for name, part in markdown.finding_parts().items()
    ]
    return findings.selectExpr(*key_cols, *part_exprs)


def render_headers(report_type: str, scans: DataFrame) -> DataFrame:
    """Render the daily or cumulative report header as `text` for each `scan_date`."""
    render_header = (
        markdown.daily_header
        if report_type == markdown.DAILY
        else markdown.cumulative_header
    )
    return daily_totals(scans).selectExpr(
        "scan_date", f"{render_header('scan_date')} AS text"
    )


def with_report_paths(report_type: str, fragments: DataFrame) -> DataFrame:
    """Add the report `path` for each fragment's `scan_date`."""
    return fragments.selectExpr(
        "*", f"{markdown.report_file_name(report_type, 'scan_date')} AS path"
    )


def build_cumulative_outline(scans: DataFrame) -> DataFrame:
    """Build the blocks of each cumulative report: four totals followed by the section headings."""
    totals = daily_totals(scans).selectExpr(
        "scan_date", f"posexplode({markdown.totals_table_rows()}) AS (pos, block_text)"
    )
    return totals.selectExpr(
        "scan_date", "bigint(pos + 1) AS block_pos", "block_text"
    ).union(scans.selectExpr("scan_date", "section_pos + 4", markdown.section_head()))


def build_section_fragments(
    scans: DataFrame, findings: DataFrame, finding_order: Sequence[str]
) -> DataFrame:
    """Build section fragments from scans and findings. Both need `scan_date` and `section_pos`."""
    opening_expr = markdown.section_opening(
        "problem" if "problem" in scans.columns else "NULL"
    )
    boundary_fragments = scans.selectExpr(
        "scan_date",
        "section_pos",
        f"stack(2, 0, {opening_expr}, 2, {markdown.section_closing()}) AS (part, text)",
    )
    order_expr = f"struct({', '.join(finding_order)}) AS finding_order"
    finding_fragments = findings.selectExpr("*", "1 AS part", order_expr)
    return finding_fragments.unionByName(boundary_fragments, allowMissingColumns=True)
