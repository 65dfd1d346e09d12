"""Finalize daily reports and maintain each report folder's ledger at one row per day."""

from pyspark.sql import DataFrame

from seepwatch.functions import markdown
from seepwatch.functions.sql import exprs, let, literal
from seepwatch.functions.text import split_lines
from seepwatch.operators.metrics import TOTALS, total_agg_exprs
from seepwatch.sources.report_archive import (
    REPORT_KEY,
    Reports,
    ledger_line_date,
    parse_report_scans,
)

LEDGER_PATH = markdown.report_relative_path("folder", literal(markdown.LEDGER_FILE))

_TOTALS_STRUCT = f"struct({', '.join(TOTALS)})"


def compute_report_totals(daily_reports: Reports) -> DataFrame:
    """Aggregate totals over each report's sections. Reports without sections get zeros."""
    keys = daily_reports.rows.select(*REPORT_KEY)
    scans = parse_report_scans(daily_reports).unionByName(
        keys, allowMissingColumns=True
    )
    return scans.groupBy(*REPORT_KEY).agg(*exprs(*total_agg_exprs("section_pos")))


def build_cumulative_fragments(daily_reports: Reports, totals: DataFrame) -> DataFrame:
    """Build a cumulative report per daily report: totals, then unchanged sections by `place`."""
    file_name = markdown.report_file_name(markdown.CUMULATIVE, "report_date")
    headers = totals.selectExpr(
        *REPORT_KEY, f"{markdown.cumulative_header('report_date')} AS text"
    )
    return headers.unionByName(
        daily_reports.bodies(), allowMissingColumns=True
    ).selectExpr(
        f"{markdown.report_relative_path('folder', file_name)} AS path", "place", "text"
    )


def upsert_ledger_day(ledgers: DataFrame, totals: DataFrame) -> DataFrame:
    """Upsert one day per folder into its ledger document, creating the document if needed.

    The new row replaces any existing rows for that day and is inserted before the first later day.
    All other lines and the line ending style are preserved.
    """
    header = literal(markdown.LEDGER_HEADER)
    text_expr = let(
        {
            "ending": "if(contains(content, '\\r\\n'), '\\r\\n', '\\n')",
            "kept": f"""filter({split_lines(f"if(content <> '', content, {header})")},
                line -> NOT {ledger_line_date("line")} <=> report_date)""",
            "at": f"""int(array_position(array_append(
                transform(kept, line -> {ledger_line_date("line")} > report_date), true), true))""",
        },
        f"""concat(
            array_join(array_insert(kept, at, {markdown.ledger_line("report_date")}), ending),
            ending)""",
    )
    joined = totals.join(ledgers, "folder", "left")
    return joined.selectExpr(f"{LEDGER_PATH} AS path", f"{text_expr} AS text")


def _reconcile_totals(ledger_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Join `reported` totals to the last `entered` ones and `ledger_rows`, per folder and day."""
    ledger_totals = ledger_rows.groupBy(*REPORT_KEY).agg(
        *exprs(
            f"max_by({_TOTALS_STRUCT}, row_pos) AS entered", "count(*) AS ledger_rows"
        )
    )
    report_totals = totals.selectExpr(*REPORT_KEY, f"{_TOTALS_STRUCT} AS reported")
    return ledger_totals.join(report_totals, REPORT_KEY, "full")


def repair_ledgers(ledger_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row per folder and day, preferring report totals over the last ledger row."""
    return (
        _reconcile_totals(ledger_rows, totals)
        .selectExpr("*", "coalesce(reported, entered) AS figures")
        .selectExpr(
            *REPORT_KEY,
            "figures.*",
            """CASE
                WHEN entered IS NULL THEN 'inserted'
                WHEN reported IS NULL THEN 'kept'
                ELSE 'replaced' END AS change_kind""",
        )
    )


def build_ledger_fragments(ledgers: DataFrame) -> DataFrame:
    """Render full ledgers as fragments to write in `report_date` order; header dates are null."""
    rows = ledgers.selectExpr(
        "folder",
        "report_date",
        f"concat({markdown.ledger_line('report_date')}, '\\n') AS text",
    )
    headers = ledgers.selectExpr(
        "folder", "date(NULL)", literal(markdown.LEDGER_HEADER)
    ).distinct()
    return rows.union(headers).selectExpr(
        f"{LEDGER_PATH} AS path", "report_date", "text"
    )


def audit_ledgers(ledger_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Find days in each folder's date range with missing, duplicate or incorrect ledger rows."""
    # A folder has at most one row per calendar day here, which bounds the window partition size.
    next_date = "lead(report_date) OVER (PARTITION BY folder ORDER BY report_date)"
    return (
        _reconcile_totals(ledger_rows, totals)
        .selectExpr(
            "*", f"coalesce(datediff({next_date}, report_date), 1) AS days_to_next"
        )
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS days_after")
        .selectExpr(
            "folder",
            "date_add(report_date, days_after) AS report_date",
            """CASE
                WHEN days_after > 0 THEN 'gap'
                WHEN entered IS NULL THEN 'not_entered'
                WHEN ledger_rows > 1 THEN 'repeated'
                WHEN entered <> reported THEN 'stale' END AS problem""",
            "if(days_after > 0, 0, coalesce(ledger_rows, 0)) AS ledger_rows",
            """if(days_after > 0, NULL, reported.total_files - entered.total_files)
                AS files_difference""",
        )
        .where("problem IS NOT NULL")
    )
