"""Compute metrics per repository, scan, run, day and week."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from seepwatch.functions.numbers import SECONDS_TYPE, human_size
from seepwatch.functions.sql import exprs, literal
from seepwatch.operators.history import HAS_NEW_CONTENT, VERSION_KEY
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import Timeline, with_row_index
from seepwatch.storage import materialize

TOTALS = ["total_repos", "total_files", "total_findings", "total_duration"]
SCAN_METRICS = ["files_scanned", "finding_count", "scan_duration"]

_BRANCH_NAME = "btrim(line, ' \\t\\r\\n')"
_IS_BRANCH = f"{_BRANCH_NAME} <> '' AND NOT contains(line, '->')"


def branches(branch_lines: DataFrame) -> DataFrame:
    """Parse `branch` names from branch listings, skipping blank lines and symbolic refs."""
    return (
        branch_lines.where(_IS_BRANCH)
        .selectExpr("repo", "line_no", f"{_BRANCH_NAME} AS branch", "tip_commit")
        .distinct()
    )


def count_branches(branch_lines: DataFrame) -> DataFrame:
    """Count the branches of each repository that has a listing."""
    return branch_lines.groupBy("repo").agg(
        *exprs(f"count(DISTINCT if({_IS_BRANCH}, line_no, NULL)) AS branches_count")
    )


def compute_repo_sizes(objects: DataFrame) -> DataFrame:
    """Compute each repository's object count and total declared size, without reading content."""
    return (
        objects.selectExpr("repo", "blob_id", "size_bytes")
        .distinct()
        .groupBy("repo")
        .agg(*exprs("count(*) AS object_count", "sum(size_bytes) AS total_bytes"))
        .selectExpr("*", f"{human_size('total_bytes')} AS repo_size")
    )


def compute_repo_metrics(
    commits: DataFrame, changes: DataFrame, objects: DataFrame, branch_lines: DataFrame
) -> DataFrame:
    """Compute `files_scanned`, `branches_count`, `repo_size` and a nullable `outcome` per repo."""
    versions = changes.selectExpr(
        *VERSION_KEY, f"{HAS_NEW_CONTENT} AS is_scanned"
    ).distinct()
    lines = branch_lines.selectExpr(
        "repo", "line_no", f"{_IS_BRANCH} AS is_branch"
    ).distinct()
    sizes = objects.select("repo", "blob_id", "size_bytes").distinct()
    facts = commits.selectExpr("repo", "false AS is_scanned")
    for df in (versions, lines, sizes):
        facts = facts.unionByName(df, allowMissingColumns=True)
    return (
        facts.groupBy("repo")
        .agg(
            *exprs(
                "if(count(is_scanned) > 0, 'ok', NULL) AS outcome",
                "count_if(is_scanned) AS files_scanned",
                "sum(int(is_branch)) AS branches_count",
                "sum(size_bytes) AS total_bytes",
            )
        )
        .selectExpr(
            "* EXCEPT (total_bytes)", f"{human_size('total_bytes')} AS repo_size"
        )
    )


def scan_results(
    batch: DataFrame, repo_metrics: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return repository metrics and finding counts for each batch slot, including clean scans.

    `batch` has `scan_id` and `repo`, and `findings` has `scan_id` and `risk`. A repository without
    a stored commit or change gets the outcome `no_history`, so it is not mistaken for a clean one.
    """
    counts = findings.groupBy("scan_id").agg(
        *exprs("count(*) AS finding_count", "count_if(risk = 'HIGH') AS high_count")
    )
    results = skew_join(batch, repo_metrics, "repo", "left").join(
        counts, "scan_id", "left"
    )
    default_counts = dict.fromkeys(["files_scanned", "finding_count", "high_count"], 0)
    return results.fillna({"outcome": "no_history", **default_counts})


def with_scan_duration(scans: DataFrame) -> DataFrame:
    """Replace `seconds` with `scan_duration`, rounded up so short scans do not report zero."""
    duration = f"CAST(ceil(coalesce(seconds, 0), 2) AS {SECONDS_TYPE}) AS scan_duration"
    return scans.selectExpr("* EXCEPT (seconds)", duration)


def compute_scan_durations(timings: DataFrame) -> DataFrame:
    """Return each scan's first start and last end, and its duration if both exist in order."""
    micros = "CAST(unix_micros(ended_at) - unix_micros(started_at) AS decimal(20))"
    return (
        timings.groupBy("scan_id")
        .agg(
            *exprs(
                "min(ts) FILTER (WHERE step = 'scan_start') AS started_at",
                "max(ts) FILTER (WHERE step = 'scan_end') AS ended_at",
            )
        )
        .selectExpr(
            "*",
            """CASE
                WHEN started_at IS NULL THEN 'no_start'
                WHEN ended_at IS NULL THEN 'no_end'
                WHEN ended_at < started_at THEN 'reversed'
                ELSE 'complete' END AS state""",
        )
        .selectExpr(
            "*",
            f"""if(state = 'complete', CAST({micros} * 0.000001 AS {SECONDS_TYPE}), NULL)
                AS duration_seconds""",
        )
    )


def total_agg_exprs(count_expr: str = "1") -> list[str]:
    """Return the `TOTALS` aggregates, counting rows with a non-null `count_expr`, failed or not."""
    return [
        f"count({count_expr}) AS total_repos",
        "coalesce(sum(files_scanned), 0) AS total_files",
        "coalesce(sum(finding_count), 0) AS total_findings",
        f"CAST(coalesce(sum(scan_duration), 0) AS {SECONDS_TYPE}) AS total_duration",
    ]


def daily_totals(scans: DataFrame) -> DataFrame:
    """Aggregate the totals and failed scan count for each day."""
    return scans.groupBy("scan_date").agg(
        *exprs(*total_agg_exprs(), "count_if(outcome <> 'ok') AS failed_scans")
    )


def filter_report_days(
    scans: DataFrame, as_of: datetime.date, last_as_of: datetime.date | None = None
) -> DataFrame:
    """Filter to the UTC day before `as_of`, or before each date from `as_of` to `last_as_of`.

    This is a range predicate on `scanned_at`, so it can be pushed down to Parquet before parsing.
    """
    start = as_of - datetime.timedelta(days=1)
    end = last_as_of or as_of
    return scans.where(
        f"scanned_at >= TIMESTAMP'{start}T00:00:00Z' AND scanned_at < TIMESTAMP'{end}T00:00:00Z'"
    )


def summarize_runs(
    scans: DataFrame, run_key: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Aggregate the fields for each run's status notification, plus any `extra_aggs`."""
    failure = "if(outcome = 'ok', NULL, struct(slot, scan_id, repo_name))"
    return scans.groupBy(*run_key).agg(
        *exprs(
            "bool_and(outcome = 'ok') AS succeeded",
            "count(*) AS repos_scanned",
            "sum(finding_count) AS finding_count",
            f"sort_array(collect_list({failure})).repo_name AS failed_repos",
            *extra_aggs,
        )
    )


def profile_throughput(scans: DataFrame) -> DataFrame:
    """Compute weekly timeouts, throughput, exact duration quantiles and top ten scans' share."""
    weekly_scans = materialize(
        scans.selectExpr(
            "trunc(scan_date, 'week') AS week_start",
            "outcome",
            "files_scanned",
            "scan_duration",
        )
    )
    completed_scans = weekly_scans.where("files_scanned > 0")
    counts = weekly_scans.groupBy("week_start").agg(
        *exprs(
            "count(*) AS scans",
            "count_if(outcome = 'scan_timeout') AS timeouts",
            "count_if(files_scanned > 0) AS completed",
            "sum(files_scanned) FILTER (WHERE files_scanned > 0) AS files",
            "sum(scan_duration) FILTER (WHERE files_scanned > 0) AS seconds",
        )
    )
    top10_totals = (
        completed_scans.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY week_start ORDER BY files_scanned DESC) AS place",
        )
        .where("place <= 10")
        .groupBy("week_start")
        .agg(*exprs("sum(files_scanned) AS top_files"))
    )
    quantiles = _compute_duration_quantiles(
        completed_scans, counts, median_seconds=0.5, p99_seconds=0.99
    )
    return (
        counts.join(quantiles, "week_start", "left")
        .join(top10_totals, "week_start", "left")
        .selectExpr(
            "week_start",
            "scans",
            "timeouts",
            "completed",
            "try_divide(files, double(seconds)) AS files_per_second",
            "median_seconds",
            "p99_seconds",
            "top_files / files AS top10_share",
        )
    )


def _compute_duration_quantiles(
    scans: DataFrame, counts: DataFrame, **fractions: float
) -> DataFrame:
    """Interpolate quantiles from a cumulative histogram, to avoid collecting each week's values."""
    histogram = scans.groupBy("week_start", "scan_duration").count()
    timeline = Timeline(
        ["week_start"], ["scan_duration"], stretch="scan_duration DIV 100"
    )
    running_counts = timeline.running_sum(histogram, "count", "through")
    cumulative = skew_join(running_counts, counts, "week_start")

    def quantile_expr(fraction: float) -> str:
        rank = f"((completed - 1) * {literal(fraction)})"
        lower = f"double(min(scan_duration) FILTER (WHERE through > floor({rank})))"
        upper = f"double(min(scan_duration) FILTER (WHERE through > ceil({rank})))"
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    agg_exprs = [
        f"{quantile_expr(fraction)} AS {name}" for name, fraction in fractions.items()
    ]
    return (
        cumulative.groupBy("week_start", "completed")
        .agg(*exprs(*agg_exprs))
        .drop("completed")
    )


def compare_scan_findings(parsed_attempts: DataFrame) -> DataFrame:
    """Compare each successful scan's findings with the repository's previous successful scan."""
    finding_key = (
        "to_json(struct(found.rule, found.filepath, found.line_num, found.commit_id))"
    )
    scans = parsed_attempts.where("outcome = 'ok'").selectExpr(
        "scan_id",
        "repo_url",
        "scanned_at",
        f"array_distinct(transform(findings, found -> {finding_key})) AS seen",
    )
    # Self-join on row index to find the previous scan, so no task holds all of a busy repo's scans.
    indexed_scans = with_row_index(
        scans.distinct(), ["repo_url", "scanned_at", "scan_id"], "place"
    )
    previous_scans = indexed_scans.selectExpr(
        "place + 1 AS place", "repo_url", "(scan_id, seen) AS previous"
    )
    return (
        indexed_scans.join(previous_scans, ["place", "repo_url"], "left")
        .selectExpr(
            "*",
            "coalesce(array_size(array_intersect(seen, previous.seen)), 0L) AS kept",
        )
        .selectExpr(
            "scan_id",
            "repo_url",
            "previous.scan_id AS previous_scan_id",
            "size(seen) - kept AS new_count",
            "kept AS persisting_count",
            "coalesce(array_size(previous.seen), 0) - kept AS resolved_count",
        )
    )
