"""Select repositories, merge them into the catalog and schedule them in round-robin batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs, is_one_of, literal, string_array
from seepwatch.functions.text import ascii_lower
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import first_per_key, last_per_key, with_row_index
from seepwatch.sources.search import ARRIVAL_ORDER

# Search terms used to seed and extend the catalog, and the statuses of a discovered entry.
LANGUAGES = ("python", "javascript", "go", "java", "ruby")
KEYWORDS = ("api", "backend", "frontend", "cli", "web", "tool", "library")
UNVALIDATED = "Hasn't yet validated"
VALIDATED = "validated"


def language_queries(languages: Sequence[str]) -> list[str]:
    """Return the `search_query` under which each language's results are stored."""
    return [f"language:{language}" for language in languages]


def to_catalog_entries(
    items: DataFrame, status: str | None = None, *extra_cols: str
) -> DataFrame:
    """Project search items to catalog entries with the given status."""
    status_expr = "string(NULL)" if status is None else literal(status)
    return items.selectExpr(*extra_cols, "name", "url", f"{status_expr} AS status")


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows per group. Each task applies the limit before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).where(f"{rank_col} <= {int(limit)}")


def top_repos_by_language(
    items: DataFrame, languages: Sequence[str] = LANGUAGES, limit: int = 100
) -> DataFrame:
    """Return the most starred repositories per language search, ranked by 1-based `list_pos`."""
    language_items = items.where(is_one_of("search_query", language_queries(languages)))
    latest_items = last_per_key(
        language_items.selectExpr(
            "search_query", "name", "url", "stars", *ARRIVAL_ORDER
        ),
        ["search_query", "url"],
        ARRIVAL_ORDER,
    )
    ranked = _top_n_per_group(
        latest_items,
        "search_query",
        "stars DESC NULLS LAST, name, url",
        limit,
        "list_pos",
    )
    return ranked.selectExpr("search_query", "list_pos", "name", "url", "stars")


def build_curated_catalog(
    top_repos: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Concatenate the per-language lists in `languages` order, keeping duplicates across lists."""
    list_no_expr = (
        f"array_position({string_array(language_queries(languages))}, search_query)"
    )
    indexed_repos = with_row_index(
        top_repos.selectExpr("*", f"{list_no_expr} AS list_no"),
        ["list_no", "list_pos"],
        "ordinal",
    )
    return to_catalog_entries(indexed_repos, None, "ordinal")


def search_repos(
    items: DataFrame,
    keywords: Sequence[str] = KEYWORDS,
    sort_by: str = "updated_at",
    descending: bool = True,
    limit: int = 100,
) -> DataFrame:
    """For each keyword, return the top repos whose latest name or description contains it."""
    if sort_by not in ("updated_at", "stars"):
        raise ValueError(f"cannot sort by {sort_by!r}; use 'updated_at' or 'stars'")
    keyword_expr = ascii_lower("word")
    matches = (
        last_per_key(items.drop("search_query", "language"), ["url"], ARRIVAL_ORDER)
        .selectExpr("*", f"explode({string_array(dict.fromkeys(keywords))}) AS word")
        .where(f"""contains({ascii_lower("name")}, {keyword_expr})
            OR contains({ascii_lower("description")}, {keyword_expr})""")
    )
    order_by = f"{sort_by} {'DESC' if descending else 'ASC'} NULLS LAST, name, url"
    return _top_n_per_group(matches, "word", order_by, limit, "result_pos").selectExpr(
        "word AS keyword", "result_pos", "name", "url", "stars", "updated_at"
    )


def sample_repos(
    items: DataFrame, keywords: Sequence[str] = KEYWORDS, limit: int = 20
) -> DataFrame:
    """Sample up to `limit` items per keyword search. Ordering by hash makes this deterministic."""
    keyword_items = items.where(is_one_of("search_query", keywords))
    hash_order = "sha2(concat(response_id, ':', url), 256), item_pos"
    return _top_n_per_group(
        keyword_items, "response_id", hash_order, limit, "draw_pos"
    ).drop("draw_pos")


def first_per_url(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates by URL, keeping the first in arrival order."""
    projected = candidates.selectExpr("url", "name", *ARRIVAL_ORDER)
    return first_per_key(projected, ["url"], ARRIVAL_ORDER)


def new_repos(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the candidates whose URL has no exact match in the catalog."""
    return skew_join(candidates, catalog.select("url").distinct(), "url", "left_anti")


def merge_catalog(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append new URLs to the catalog in arrival order, preserving existing entries.

    Ordinals are renumbered without gaps. `response_id` identifies an entry's source response, if
    any, and `is_new` flags the entries added by this merge.
    """
    new_entries = to_catalog_entries(
        new_repos(first_per_url(candidates), catalog), UNVALIDATED, *ARRIVAL_ORDER
    )
    entries = (
        catalog.withColumnRenamed("ordinal", "old_ordinal")
        .selectExpr("*", "false AS is_new")
        .unionByName(
            new_entries.selectExpr("*", "true AS is_new"), allowMissingColumns=True
        )
    )
    merged = with_row_index(
        entries, ["is_new", "old_ordinal", *ARRIVAL_ORDER], "ordinal"
    )
    return merged.selectExpr(
        "ordinal", "name", "url", "status", "response_id", "is_new"
    )


def find_catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Find duplicates of an earlier URL, ignoring case, trailing slashes and a `.git` suffix."""
    trimmed_url_expr = f"trim(TRAILING '/' FROM {ascii_lower('url')})"
    entries = catalog.selectExpr(
        "ordinal",
        "url",
        f"regexp_replace({trimmed_url_expr}, '[.]git\\\\z', '') AS canonical_url",
    )
    originals = (
        entries.groupBy("canonical_url")
        .agg(*exprs("min(struct(ordinal, url)) AS original", "count(*) AS spellings"))
        .where("spellings > 1")
    )
    return (
        skew_join(entries, originals, "canonical_url")
        .where("ordinal > original.ordinal")
        .selectExpr(
            "ordinal",
            "url",
            "canonical_url",
            "original.ordinal AS original_ordinal",
            "url = original.url AS same_spelling",
        )
    )


def summarize_scans_per_url(scans: DataFrame) -> DataFrame:
    """Return the scan count, last scan time and last successful scan time for each `url`."""
    return scans.groupBy(*exprs("repo_url AS url")).agg(
        *exprs(
            "count(*) AS scan_count",
            "max(scanned_at) AS last_at",
            "max(scanned_at) FILTER (WHERE outcome = 'ok') AS last_ok_at",
        )
    )


def compute_catalog_coverage(
    catalog: DataFrame, scan_summary: DataFrame, stale_hours: int = 168
) -> DataFrame:
    """Mark successfully scanned entries as validated and classify each entry's scan coverage.

    `scan_summary` is the output of `summarize_scans_per_url`. Staleness is measured against the
    latest scan of any URL rather than wall-clock time, so reruns are deterministic.
    """
    latest_scan_micros = scan_summary.selectExpr(
        "coalesce(unix_micros(max(last_at)), 0)"
    ).first()[0]
    stale_cutoff = (
        f"timestamp_micros({literal(latest_scan_micros - stale_hours * 3600 * 10**6)})"
    )
    is_newly_validated = f"status = {literal(UNVALIDATED)} AND last_ok_at IS NOT NULL"
    return skew_join(catalog, scan_summary, "url", "left").selectExpr(
        *[
            (
                f"if({is_newly_validated}, '{VALIDATED}', status) AS status"
                if column == "status"
                else column
            )
            for column in catalog.columns
        ],
        "coalesce(scan_count, 0) AS scan_count",
        "last_ok_at",
        f"""CASE
            WHEN last_at IS NULL THEN 'never'
            WHEN last_ok_at IS NULL THEN 'failing'
            WHEN last_ok_at < {stale_cutoff} THEN 'stale'
            ELSE 'fresh' END AS coverage""",
    )


def renumber_ordinals(catalog: DataFrame) -> DataFrame:
    """Renumber the catalog's ordinals consecutively from 0."""
    entries = catalog.withColumnRenamed("ordinal", "old_ordinal")
    return with_row_index(entries, ["old_ordinal"], "ordinal").selectExpr(
        *catalog.columns
    )


def get_rotation_batch(
    catalog: DataFrame,
    catalog_size: int,
    cursor: int,
    slots_per_run: int = 1,
    num_runs: int = 1,
) -> DataFrame:
    """Return the entries for `num_runs` runs of `slots_per_run` each, round-robin from `cursor`.

    `catalog` has `catalog_size` entries with 0-based ordinals. Entries repeat if there are more
    slots than entries. Turns are computed per row, so no join or shuffle is needed. `turn` is the
    0-based slot index across all runs, `run_no` is 1-based, and `next_cursor` is where the next
    run starts.
    """
    catalog_size = literal(max(catalog_size, 1))
    total_slots = literal(slots_per_run * num_runs)
    first_turn_expr = f"pmod(ordinal - {literal(cursor)}, {catalog_size})"
    return (
        catalog.where(f"{first_turn_expr} < {total_slots}")
        .selectExpr(
            "*",
            f"explode(sequence({first_turn_expr}, {total_slots} - 1, {catalog_size})) AS turn",
        )
        .selectExpr(
            "*",
            f"int(turn DIV {slots_per_run}) + 1 AS run_no",
            f"turn % {slots_per_run} AS slot",
        )
        .selectExpr(
            "*",
            f"pmod({cursor} + run_no * {literal(slots_per_run)}, {catalog_size}) AS next_cursor",
        )
    )
