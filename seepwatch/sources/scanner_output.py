"""Parse raw scan attempts: process statuses, command output and the scanner's JSON result."""

from pyspark.sql import DataFrame

from seepwatch.functions.json import parse_json_objects
from seepwatch.functions.numbers import (
    SECONDS_TYPE,
    read_count,
    parse_integer,
    read_number,
)
from seepwatch.functions.times import utc_date

# The duration, in seconds, recorded for a scan that timed out.
TIMEOUT_DURATION = 1800

# Maps the JSON keys of a finding, in order, to their column names.
FINDING_FIELDS = {
    "rule": "rule",
    "filepath": "filepath",
    "line_num": "line_num",
    "match": "masked_match",
    "entropy": "entropy",
    "score": "score",
    "risk": "risk",
    "confidence": "confidence",
    "suggestion": "suggestion",
    "context": "context",
    "commit_id": "commit_id",
    "commit_author": "commit_author",
    "commit_date": "commit_date",
}

_OUTPUT_FIELDS = {
    "files_scanned": None,
    "scan_duration_seconds": None,
    "findings": list(FINDING_FIELDS),
}
_OUTCOME_EXPR = """CASE
    WHEN clone_status NOT IN ('ok', 'failed') THEN 'clone_error'
    WHEN scanner_status = 'timeout' THEN 'scan_timeout'
    WHEN scanner_status IS DISTINCT FROM 'exited' THEN 'scan_error'
    WHEN clone_status = 'failed' THEN 'clone_failed'
    WHEN NOT well_formed THEN 'bad_output'
    ELSE 'ok' END"""


def _if_ok(value: str, fallback: str) -> str:
    return f"coalesce(if(outcome = 'ok', {value}, NULL), {fallback})"


def _typed_field(key: str) -> str:
    field_expr = f"finding.{key}"
    if key == "line_num":
        return parse_integer(field_expr, "int")
    return (
        read_number(field_expr)
        if key in ("entropy", "score", "confidence")
        else field_expr
    )


def parse_attempts(attempts: DataFrame) -> DataFrame:
    """Parse each attempt into its `outcome`, metrics and `findings` array. Supports streaming.

    A failed scan gets fixed fallback metrics and keeps its outcome, so it cannot be mistaken for
    a clean scan.
    """
    files_expr = parse_integer("json_files_scanned")
    duration_expr = read_number("json_scan_duration_seconds", SECONDS_TYPE)
    findings_expr = _if_ok("json_findings", "array()")
    struct_fields = ", ".join(
        f"{_typed_field(key)} AS {column}" for key, column in FINDING_FIELDS.items()
    )
    return (
        parse_json_objects(attempts, "scanner_output", _OUTPUT_FIELDS)
        .selectExpr("*", f"{_OUTCOME_EXPR} AS outcome")
        .selectExpr(
            "scan_id",
            "run_id",
            "slot",
            "scanned_at",
            f"{utc_date('scanned_at')} AS scan_date",
            "repo_name",
            "repo_url",
            "outcome",
            f"{_if_ok(files_expr, '0')} AS files_scanned",
            f"{_if_ok('json_findings_size', '0L')} AS finding_count",
            f"""CAST(CASE
                WHEN outcome IN ('ok', 'clone_failed') THEN coalesce({duration_expr}, 0)
                WHEN outcome = 'scan_timeout' THEN {TIMEOUT_DURATION}
                ELSE 0 END AS {SECONDS_TYPE}) AS scan_duration""",
            f"""CASE outcome WHEN 'clone_error' THEN NULL WHEN 'clone_failed' THEN 0
                ELSE {read_count("branches")} END AS branches_count""",
            """if(outcome NOT IN ('clone_error', 'clone_failed') AND size_output <> '',
                substring_index(size_output, '\\t', 1), 'Unknown') AS repo_size""",
            f"transform({findings_expr}, finding -> struct({struct_fields})) AS findings",
        )
    )


def scan_outcomes(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per scan with `scan_id` and `columns` (default: all except `findings`).

    Rows are deduplicated after parsing and projection, so the JSON is never shuffled.
    """
    projection = ("scan_id", *columns) if columns else ("* EXCEPT (findings)",)
    return parse_attempts(attempts).selectExpr(*projection).distinct()


def reported_findings(attempts: DataFrame) -> DataFrame:
    """Return one row per finding of each successful scan, numbered by `finding_pos`."""
    return explode_findings(
        parse_attempts(attempts).select("scan_id", "findings")
    ).distinct()


def explode_findings(scans: DataFrame) -> DataFrame:
    """Explode the `findings` array into one row per finding, with `finding_pos` and its fields."""
    return scans.selectExpr(
        "* EXCEPT (findings)", "posexplode(findings) AS (finding_pos, finding)"
    ).selectExpr("* EXCEPT (finding)", "finding.*")
