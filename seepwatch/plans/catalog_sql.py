"""DuckDB reference queries over the input tables, used to verify the catalog jobs."""

_ITEMS_CTE = """
WITH bodies AS (
    SELECT DISTINCT response_id, fetched_at, search_query,
        CASE WHEN json_valid(body) THEN body -> 'items' END AS listed
    FROM search_responses WHERE http_status = 200
), elements AS (
    SELECT *, unnest(json_extract(listed, '$[*]')) AS item,
        unnest(range(json_array_length(listed)::BIGINT))::INT AS item_pos
    FROM bodies WHERE json_type(listed) = 'ARRAY'
), items AS (
    SELECT response_id, item_pos, search_query, fetched_at,
        item ->> 'full_name' AS name,
        item ->> 'clone_url' AS url,
        item ->> 'language' AS language,
        item ->> 'description' AS description,
        try_cast(item ->> 'stargazers_count' AS BIGINT) AS stars,
        try_cast(item ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at
    FROM elements WHERE name IS NOT NULL AND url IS NOT NULL
)"""

_ARRIVAL_ORDER = "fetched_at, response_id, item_pos"
_LATEST_FIRST_ORDER = "fetched_at DESC, response_id DESC, item_pos DESC"
_KEYWORDS = "['api', 'backend', 'frontend', 'cli', 'web', 'tool', 'library']"

_LANGUAGE_LISTS_CTE = f"""{_ITEMS_CTE}, latest AS (
    SELECT *, list_position(['language:python', 'language:javascript', 'language:go',
        'language:java', 'language:ruby'], search_query) AS list_no
    FROM items WHERE list_no > 0
    QUALIFY row_number() OVER (PARTITION BY search_query, url ORDER BY {_LATEST_FIRST_ORDER}) = 1
), lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY list_no ORDER BY stars DESC NULLS LAST, name, url)::INT AS list_pos
    FROM latest QUALIFY list_pos <= 100
)"""

_SAMPLE_CTE = f"""{_ITEMS_CTE}, candidates AS (
    SELECT * FROM items WHERE list_contains({_KEYWORDS}, search_query)
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY sha256(response_id || ':' || url), item_pos) <= 20
)"""

_MERGED_CATALOG_CTE = f""", added AS (
    SELECT name, url, 'Hasn''t yet validated' AS status, {_ARRIVAL_ORDER}
    FROM candidates WHERE url NOT IN (SELECT url FROM target_repos)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY {_ARRIVAL_ORDER}) = 1
), grown AS (
    SELECT row_number() OVER (ORDER BY ordinal NULLS LAST, {_ARRIVAL_ORDER}) - 1 AS entry_pos, *
    FROM (FROM target_repos UNION ALL BY NAME FROM added)
)"""

SEARCH_ITEMS = f"{_ITEMS_CTE} SELECT * FROM items"

FIRST_PER_URL = f"""{_ITEMS_CTE}
SELECT url, name, {_ARRIVAL_ORDER} FROM items
QUALIFY row_number() OVER (PARTITION BY url ORDER BY {_ARRIVAL_ORDER}) = 1"""

NEW_REPOS = (
    f"SELECT * FROM ({FIRST_PER_URL}) WHERE url NOT IN (SELECT url FROM target_repos)"
)

TOP_REPOS_BY_LANGUAGE = (
    f"{_LANGUAGE_LISTS_CTE} SELECT search_query, list_pos, name, url, stars FROM lists"
)

STARTING_CATALOG = f"""{_LANGUAGE_LISTS_CTE}
SELECT row_number() OVER (ORDER BY list_no, list_pos) - 1 AS ordinal, name, url FROM lists"""

SAMPLED_REPOS = f"{_SAMPLE_CTE} SELECT response_id, item_pos, name, url FROM candidates"

CATALOG_AFTER_DISCOVERY = f"""{_SAMPLE_CTE}{_MERGED_CATALOG_CTE}
SELECT entry_pos, name, url, status, response_id FROM grown"""

CATALOG_AFTER_MERGE = f"""{_ITEMS_CTE}, candidates AS (FROM items){_MERGED_CATALOG_CTE}
SELECT entry_pos, name, url, status, ordinal IS NULL AS is_new FROM grown"""

KEYWORD_MATCHES = f"""{_ITEMS_CTE}, latest AS (
    SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY url ORDER BY {_LATEST_FIRST_ORDER}) = 1
)
SELECT keyword,
    row_number() OVER (
        PARTITION BY keyword ORDER BY updated_at DESC NULLS LAST, name, url)::INT AS result_pos,
    name, url, stars, updated_at
FROM (SELECT *, unnest({_KEYWORDS}) AS keyword FROM latest)
WHERE contains(translate(concat(name, ' ', description),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), keyword)
QUALIFY result_pos <= 100"""

NUMBERED_CATALOG = """
SELECT row_number() OVER (ORDER BY ordinal) - 1 AS ordinal, name, url, status FROM target_repos"""

CATALOG_DUPLICATES = """
WITH entries AS (
    SELECT ordinal, url, regexp_replace(rtrim(translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '/'), '[.]git$', '') AS canonical_url
    FROM target_repos
)
SELECT *, first(ordinal) OVER same AS original_ordinal, url = first(url) OVER same AS same_spelling
FROM entries
WINDOW same AS (PARTITION BY canonical_url ORDER BY ordinal)
QUALIFY ordinal > original_ordinal"""
