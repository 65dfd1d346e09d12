"""DuckDB reference queries over the input tables, used to validate the scan result jobs."""

_SCANS = """
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(scanner_output) THEN scanner_output END AS output
    FROM scan_attempts
), judged AS (
    SELECT *, CASE
        WHEN clone_status NOT IN ('ok', 'failed') THEN 'clone_error'
        WHEN scanner_status = 'timeout' THEN 'scan_timeout'
        WHEN scanner_status IS DISTINCT FROM 'exited' THEN 'scan_error'
        WHEN clone_status = 'failed' THEN 'clone_failed'
        WHEN json_type(output) IS DISTINCT FROM 'OBJECT' THEN 'bad_output'
        ELSE 'ok' END AS outcome
    FROM parsed
), scans AS (
    SELECT scan_id, run_id, slot, scanned_at,
        make_timestamp(epoch_us(scanned_at))::DATE AS scan_date, repo_name, repo_url, outcome,
        coalesce(CASE WHEN outcome = 'ok'
            THEN try_cast(output ->> 'files_scanned' AS BIGINT) END, 0) AS files_scanned,
        coalesce(CASE WHEN outcome = 'ok'
            THEN json_array_length(output, 'findings')::BIGINT END, 0) AS finding_count,
        coalesce(CASE
            WHEN outcome IN ('ok', 'clone_failed')
                THEN try_cast(output ->> 'scan_duration_seconds' AS DECIMAL(18, 2))
            WHEN outcome = 'scan_timeout' THEN 1800 END, 0) AS scan_duration,
        CASE WHEN outcome = 'clone_failed' THEN 0
            WHEN outcome <> 'clone_error' AND regexp_full_match(branches, '[0-9]+')
                THEN try_cast(branches AS BIGINT) END AS branches_count,
        CASE WHEN outcome NOT IN ('clone_error', 'clone_failed') AND size_output <> ''
            THEN split_part(size_output, chr(9), 1) ELSE 'Unknown' END AS repo_size
    FROM judged
)"""

SCAN_OUTCOMES = f"{_SCANS} SELECT * EXCLUDE (run_id, slot, scanned_at) FROM scans"

YESTERDAYS_SCANS = f"""{_SCANS}
SELECT scan_id, scan_date, repo_name, outcome
FROM scans WHERE scan_date + 1 = (SELECT max(scan_date) FROM scans)"""

LATEST_SUCCESSFUL_SCANS = f"""{_SCANS}
SELECT repo_name AS repo, scan_id, scanned_at, files_scanned, finding_count, scan_duration
FROM scans WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY scanned_at DESC, scan_id DESC) = 1"""

DAILY_TOTALS = f"""{_SCANS}
SELECT scan_date,
    count(*) AS total_repos,
    sum(files_scanned)::BIGINT AS total_files,
    sum(finding_count)::BIGINT AS total_findings,
    sum(scan_duration)::DECIMAL(18, 2) AS total_duration,
    count(*) FILTER (outcome <> 'ok') AS failed_scans
FROM scans GROUP BY scan_date"""

RUN_SUMMARIES = f"""{_SCANS}
SELECT run_id,
    bool_and(outcome = 'ok') AS succeeded,
    count(*) AS repos_scanned,
    sum(finding_count)::BIGINT AS finding_count,
    coalesce(list(repo_name ORDER BY slot, scan_id) FILTER (outcome <> 'ok'), []) AS failed_repos,
    max(scanned_at) AS finished_at
FROM scans GROUP BY run_id"""

WEEKLY_THROUGHPUT = f"""{_SCANS}, measured AS (
    SELECT date_trunc('week', scan_date)::DATE AS week_start, outcome,
        CASE WHEN files_scanned > 0 THEN files_scanned END AS files,
        CASE WHEN files_scanned > 0 THEN scan_duration::DOUBLE END AS taken
    FROM scans
)
SELECT week_start,
    count(*) AS scans,
    count(*) FILTER (outcome = 'scan_timeout') AS timeouts,
    count(files) AS completed,
    sum(files) / nullif(sum(taken), 0) AS files_per_second,
    quantile_cont(taken, 0.5) AS median_seconds,
    quantile_cont(taken, 0.99) AS p99_seconds,
    list_sum(max(files, 10)) / sum(files) AS top10_share
FROM measured GROUP BY week_start"""

SCAN_DURATIONS = """
SELECT scan_id,
    min(ts) FILTER (step = 'scan_start') AS started_at,
    max(ts) FILTER (step = 'scan_end') AS ended_at,
    CASE WHEN started_at IS NULL THEN 'no_start' WHEN ended_at IS NULL THEN 'no_end'
        WHEN ended_at < started_at THEN 'reversed' ELSE 'complete' END AS state,
    CASE WHEN state = 'complete' THEN (epoch_us(ended_at) - epoch_us(started_at)) * 0.000001
        END::DECIMAL(18, 2) AS duration_seconds
FROM scan_timings GROUP BY scan_id"""
