"""Individual pipeline steps for inspecting intermediate results. None of them writes output."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seepwatch.functions.masks import RedactionMask
from seepwatch.functions.times import utc_date
from seepwatch.operators import catalog, history, metrics
from seepwatch.operators.catalog import KEYWORDS, LANGUAGES, UNVALIDATED
from seepwatch.operators.detection import OBJECT_KEY, find_object_hits, profile_texts
from seepwatch.operators.joins import skew_join
from seepwatch.sources.scanner_output import scan_outcomes
from seepwatch.sources.search import search_items
from seepwatch.sources.tables import Tables


def _load_search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_items(Tables(spark, data_dir).spread("search_responses"))


def _find_rule_hits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return find_object_hits(
        tables.contents, tables.rules, "rule", "start_pos", *columns
    )


def repo_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each search item to a candidate catalogue entry."""
    return catalog.to_catalog_entries(
        _load_search_items(spark, data_dir), UNVALIDATED, "response_id", "item_pos"
    )


def top_repos_by_language(
    spark: SparkSession,
    data_dir: str,
    *,
    languages: Sequence[str] = LANGUAGES,
    size: int = 100,
) -> DataFrame:
    """Rank the most starred repositories in each language's saved searches."""
    return catalog.top_repos_by_language(
        _load_search_items(spark, data_dir), languages, size
    )


def curated_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    languages: Sequence[str] = LANGUAGES,
    size: int = 100,
) -> DataFrame:
    """Preview the curated catalogue without writing it."""
    top_repos = catalog.top_repos_by_language(
        _load_search_items(spark, data_dir), languages, size
    )
    return catalog.build_curated_catalog(top_repos, languages)


def sample_repos(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = KEYWORDS,
    sample_size: int = 20,
) -> DataFrame:
    """Return the items that discovery samples from each saved keyword search."""
    sample = catalog.sample_repos(
        _load_search_items(spark, data_dir), keywords, sample_size
    )
    return sample.selectExpr("response_id", "item_pos", "name", "url")


def first_seen_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each URL in the search results."""
    return catalog.first_per_url(_load_search_items(spark, data_dir))


def new_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by returning the first occurrence of each URL not yet in the catalogue."""
    existing_repos = Tables(spark, data_dir)["target_repos"]
    return catalog.new_repos(first_seen_per_url(spark, data_dir), existing_repos)


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file versions that a history scan attempts to read."""
    return history.get_changed_files(Tables(spark, data_dir).changes, "status")


def file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file versions to scan, with their content state and length."""
    versions = changed_files(spark, data_dir)
    resolved = history.with_object_state(
        versions, profile_texts(Tables(spark, data_dir).contents)
    )
    return resolved.selectExpr(*versions.columns, "state", "n_chars")


def finding_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start position, length and line span of each rule hit within its object."""
    return _find_rule_hits(spark, data_dir, "match_length", "line_num", "lines_covered")


def finding_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entropy of each rule hit."""
    return _find_rule_hits(spark, data_dir, "entropy")


def finding_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, risk, confidence and suggested remediation for each rule hit."""
    return _find_rule_hits(spark, data_dir, "score", "risk", "confidence", "suggestion")


def mask_redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule hit with its value redacted and no surrounding context."""
    return _find_rule_hits(
        spark,
        data_dir,
        f"{RedactionMask().value('value', 'start_pos')} AS masked_match",
    )


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the scan result for each catalogue entry, including entries with no findings."""
    tables = Tables(spark, data_dir)
    batch = tables["target_repos"].selectExpr(
        "ordinal AS scan_id", "name AS repo", "url"
    )
    hits = find_object_hits(tables.contents, tables.rules, "hit_no", "risk")
    findings = skew_join(
        skew_join(changed_files(spark, data_dir), hits, OBJECT_KEY), batch, "repo"
    )
    repo_metrics = metrics.compute_repo_metrics(
        tables.commits, tables.changes, tables["git_objects"], tables["branch_lines"]
    )
    entry_columns = ["scan_id AS ordinal", "repo AS repo_name", "url AS repo_url"]
    return metrics.scan_results(batch, repo_metrics, findings).selectExpr(
        *entry_columns,
        "files_scanned",
        "finding_count",
        "branches_count",
        "repo_size",
        "outcome",
    )


def previous_day_scans(
    spark: SparkSession, data_dir: str, *, as_of: datetime.date | None = None
) -> DataFrame:
    """List the scans from the day before `as_of`, which defaults to the latest scan date."""
    attempts = Tables(spark, data_dir)["scan_attempts"]
    latest_date_expr = f"coalesce({utc_date('max(scanned_at)')}, current_date())"
    previous_day_df = metrics.filter_report_days(
        attempts, as_of or attempts.selectExpr(latest_date_expr).first()[0]
    )
    return scan_outcomes(previous_day_df, "scan_date", "repo_name", "outcome")
