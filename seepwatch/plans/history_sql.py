"""DuckDB reference queries over the input tables, used to verify some of the history jobs."""

CHANGED_FILES = """
SELECT DISTINCT repo, commit_id, filepath, blob_id, status
FROM file_changes WHERE status[1] IN ('A', 'M', 'R', 'C')"""

COMMIT_FILES = """
SELECT repo, commit_id, commit_author, commit_date,
    coalesce(list(filepath ORDER BY file_pos, filepath)
        FILTER (status[1] IN ('A', 'M', 'R', 'C')), []) AS files
FROM (SELECT DISTINCT * FROM repo_commits)
LEFT JOIN (SELECT DISTINCT * FROM file_changes) USING (repo, commit_id)
GROUP BY ALL"""

BRANCH_COUNTS = r"""
SELECT repo,
    count(*) FILTER (regexp_matches(line, '[^ \t\r\n]') AND NOT contains(line, '->'))
        AS branches_count
FROM (SELECT DISTINCT * FROM branch_lines) GROUP BY repo"""

REPO_SIZES = """
WITH totals AS (
    SELECT repo, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM (SELECT DISTINCT repo, blob_id, size_bytes FROM git_objects) GROUP BY repo
), scaled AS (
    SELECT *,
        CASE WHEN total_bytes >= 2 ** 40 THEN 4 WHEN total_bytes >= 2 ** 30 THEN 3
            WHEN total_bytes >= 2 ** 20 THEN 2 ELSE 1 END AS unit,
        ceil(total_bytes * 10 / 1024 ** unit)::BIGINT AS tenths
    FROM totals
)
SELECT repo, object_count, total_bytes,
    CASE WHEN total_bytes <= 0 THEN '0'
        WHEN tenths < 100 THEN printf('%.1f%s', tenths / 10, 'KMGT'[unit])
        ELSE printf('%d%s', (tenths + 9) // 10, 'KMGT'[unit]) END AS repo_size
FROM scaled"""

LIVE_FILES = """
WITH events AS (
    SELECT repo, commit_id, filepath, blob_id, true AS direct, status NOT LIKE 'D%' AS live
    FROM file_changes
    UNION ALL
    SELECT repo, commit_id, old_path, NULL, false, false FROM file_changes WHERE status LIKE 'R%'
), latest AS (
    SELECT events.* FROM events JOIN repo_commits USING (repo, commit_id)
    WHERE commit_seq IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo, filepath ORDER BY commit_seq DESC, commit_id DESC, direct DESC) = 1
)
SELECT DISTINCT repo, filepath, commit_id, blob_id, size_bytes
FROM latest LEFT JOIN git_objects USING (repo, blob_id) WHERE live"""

# Shared CTEs: commits with their first parents, per-path changes, branch tips and decoded text.
_HISTORY = r"""
WITH RECURSIVE commits AS (
    SELECT repo, commit_id, commit_seq, if(commit_seq IS NULL, parent_ids[1], lag(commit_id) OVER (
        PARTITION BY repo, commit_seq IS NULL ORDER BY commit_seq, commit_id)) AS parent
    FROM (SELECT DISTINCT * FROM repo_commits)
), heads AS (
    SELECT repo, arg_max(commit_id, (commit_seq, commit_id)) AS head
    FROM commits WHERE commit_seq IS NOT NULL GROUP BY repo
), events AS (
    FROM (
        SELECT repo, commit_id, filepath, blob_id, true AS direct, status NOT LIKE 'D%' AS live
        FROM file_changes
        UNION ALL
        SELECT repo, commit_id, old_path, NULL, false, false FROM file_changes WHERE status LIKE 'R%')
    SEMI JOIN commits USING (repo, commit_id)
    QUALIFY row_number() OVER (PARTITION BY repo, commit_id, filepath ORDER BY direct DESC) = 1
), tips AS (
    SELECT repo, tip_commit AS asked, trim(line, E' \t\r\n') AS branch
    FROM (SELECT DISTINCT * FROM branch_lines)
    WHERE regexp_matches(line, '[^ \t\r\n]') AND NOT contains(line, '->')
), texts AS (
    SELECT DISTINCT repo, blob_id, decode(content, 'ignore') AS decoded,
        nullif(if(encode(decoded) = content, decoded, replace(decoded, chr(65533), '')), '') AS text
    FROM git_objects WHERE object_type = 'blob'
)"""

# Resolve each reported path at its record's commit, HEAD and every branch tip by walking back to
# the last commit that changed it. `held` contains the resolved versions and their decoded text.
_FILE_LOOKUPS = f"""{_HISTORY}, records AS (
    SELECT DISTINCT hit_id, repo, filepath, coalesce(commit_id, head) AS asked, head,
        nullif(coalesce(hit.match, hit.secret), '') AS value
    FROM detector_hits LEFT JOIN heads USING (repo)
), questions AS (
    SELECT repo, filepath, unnest([asked, head]) AS asked FROM records
    UNION
    SELECT repo, filepath, tips.asked FROM records JOIN tips USING (repo)
), walk AS (
    SELECT *, asked AS commit_id FROM questions
    UNION
    SELECT repo, filepath, asked, parent
    FROM walk JOIN commits USING (repo, commit_id) ANTI JOIN events USING (repo, commit_id, filepath)
), held AS (
    SELECT repo, filepath, asked, commit_id AS source_commit, blob_id, text
    FROM walk JOIN events USING (repo, commit_id, filepath) LEFT JOIN texts USING (repo, blob_id)
    WHERE live
), answers AS (
    SELECT *, CASE WHEN source_commit IS NOT NULL THEN 'found' WHEN is_stored THEN 'absent'
        ELSE 'unknown_commit' END AS state
    FROM records LEFT JOIN held USING (repo, filepath, asked)
    LEFT JOIN (SELECT repo, commit_id AS asked, true AS is_stored FROM commits) USING (repo, asked)
)"""

FILES_AT_ANY_COMMIT = f"""{_FILE_LOOKUPS}
SELECT hit_id, state, source_commit, blob_id, sha256(text) AS text_sha256 FROM answers"""

LEAK_FOLLOWUPS = f"""{_FILE_LOOKUPS}
SELECT hit_id, state, source_commit, blob_id, contains(text, value) IS TRUE AS at_commit,
    EXISTS (FROM held WHERE held.repo = answers.repo AND held.filepath = answers.filepath
        AND held.asked = head AND contains(held.text, value)) AS at_head,
    (SELECT count(*) FROM held JOIN tips USING (repo, asked)
        WHERE held.repo = answers.repo AND held.filepath = answers.filepath
        AND contains(held.text, value)) AS branches_showing
FROM answers"""

# Reconstruct the files at HEAD and every branch tip from each path's nearest ancestor change.
_CHECKOUTS = f"""{_HISTORY}, views AS (
    SELECT *, row_number() OVER () AS view_no FROM (FROM tips UNION ALL SELECT *, NULL FROM heads)
), ancestors(repo, asked, commit_id, distance) USING KEY (repo, asked, commit_id) AS (
    SELECT DISTINCT repo, asked, asked, 0 FROM views
    UNION ALL
    SELECT repo, asked, parent, distance + 1
    FROM ancestors AS nearer JOIN commits USING (repo, commit_id)
    WHERE parent IS NOT NULL AND NOT EXISTS (FROM recurring.ancestors AS seen
        WHERE seen.repo = nearer.repo AND seen.asked = nearer.asked AND seen.commit_id = parent)
), checkouts AS (
    FROM (
        FROM ancestors JOIN events USING (repo, commit_id)
        QUALIFY row_number() OVER (PARTITION BY repo, asked, filepath ORDER BY distance) = 1)
    JOIN views USING (repo, asked) WHERE live
)"""

FILES_ON_ANY_BRANCH = f"""{_CHECKOUTS}
SELECT repo, commit_id, filepath, blob_id, bool_or(branch IS NULL) AS at_head,
    min(branch) AS first_branch, count(branch) AS branch_count
FROM checkouts GROUP BY ALL"""

# Only valid for credential rules without a validator, which is true of the default rules.
CREDENTIALS_ON_ANY_BRANCH = f"""{_CHECKOUTS}, credentials AS (
    SELECT repo, blob_id, rule, unnest(regexp_extract_all(text, pattern, value_group)) AS value
    FROM texts SEMI JOIN checkouts USING (repo, blob_id), detection_rules WHERE rule_group = 'secret'
)
SELECT repo, rule, sha256(value) AS fingerprint, bool_or(branch IS NULL) AS at_head,
    min(branch) AS first_branch, count(DISTINCT filepath) AS path_count,
    count(DISTINCT view_no) FILTER (branch IS NOT NULL) AS branch_count
FROM checkouts JOIN credentials USING (repo, blob_id) GROUP BY ALL"""
