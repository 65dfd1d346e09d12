"""Jobs that build, extend and inspect the repository catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.operators import catalog
from seepwatch.operators.catalog import KEYWORDS, LANGUAGES
from seepwatch.sinks.tables import write_table
from seepwatch.sources.catalog_files import read_catalog
from seepwatch.sources.scanner_output import scan_outcomes
from seepwatch.sources.search import rejected_responses, search_items
from seepwatch.sources.tables import Tables
from seepwatch.workflows.catalog_store import CatalogStore


def _load_search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_items(Tables(spark, data_dir).spread("search_responses"))


def search_items_read(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse saved search responses into typed items.

    Failed and malformed responses do not fail the job; they are written to `rejected_responses`.
    """
    responses = Tables(spark, data_dir).spread("search_responses")
    output_path = storage.output_folder(spark, output_dir)
    write_table(rejected_responses(responses), f"{output_path}/rejected_responses")
    return search_items(responses)


def curate_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    languages: Sequence[str] = LANGUAGES,
    size: int = 100,
) -> DataFrame:
    """Rebuild the catalog from the most starred repositories in each language."""
    top_repos = catalog.top_repos_by_language(
        _load_search_items(spark, data_dir), languages, size
    )
    store = CatalogStore(spark, storage.output_folder(spark, output_dir))
    store.replace(catalog.build_curated_catalog(top_repos, languages))
    return store.read().selectExpr("ordinal", "name", "url")


def search_repos(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = KEYWORDS,
    sort: str = "updated_at",
    descending: bool = True,
    size: int = 100,
) -> DataFrame:
    """Search all known repositories by keyword, most recently updated first by default."""
    return catalog.search_repos(
        _load_search_items(spark, data_dir), keywords, sort, descending, size
    )


def discover_repos(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalog_path: str | None = None,
    keywords: Sequence[str] = KEYWORDS,
    sample_size: int = 20,
) -> DataFrame:
    """Sample each saved keyword search and add the new URLs to the catalog.

    Sampling happens before known URLs are dropped, so a search may add fewer than `sample_size`.
    `catalog_path` points to a table or JSON array that seeds the catalog instead of `target_repos`.
    """
    store = _open_catalog_store(spark, data_dir, output_dir, catalog_path)
    merged = store.merge(
        catalog.sample_repos(_load_search_items(spark, data_dir), keywords, sample_size)
    )
    return merged.selectExpr(
        "ordinal AS entry_pos", "name", "url", "status", "response_id"
    )


def catalog_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Merge all saved search results into the catalog, leaving existing entries unchanged.

    `is_new` flags the entries inserted by this merge, so a rerun flags none.
    """
    merged = _open_catalog_store(spark, data_dir, output_dir, catalog_path).merge(
        _load_search_items(spark, data_dir)
    )
    return merged.selectExpr("ordinal AS entry_pos", "name", "url", "status", "is_new")


def catalog_read(
    spark: SparkSession, data_dir: str, *, catalog_path: str | None = None
) -> DataFrame:
    """Load a catalog from a table or JSON array and renumber its entries from 0."""
    path = catalog_path or Tables(spark, data_dir).path("target_repos")
    return catalog.renumber_ordinals(read_catalog(spark, path))


def catalog_write(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Write a catalog as a table and a JSON array, then read the array back in order."""
    store = _open_catalog_store(spark, data_dir, output_dir, catalog_path)
    store.replace(store.read())
    return read_catalog(spark, store.export_path)


def catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entries for the same repository, each of which wastes a scan slot."""
    return catalog.find_catalog_duplicates(Tables(spark, data_dir)["target_repos"])


def catalog_status_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stale_hours: int = 168,
) -> DataFrame:
    """Mark successfully scanned entries as validated, and report missed or stale entries."""
    attempts = Tables(spark, data_dir).spread("scan_attempts")
    scans = scan_outcomes(attempts, "repo_url", "scanned_at", "outcome")
    store = _open_catalog_store(spark, data_dir, output_dir, None)
    entries = store.read()
    scan_stats = storage.materialize(catalog.summarize_scans_per_url(scans))
    coverage = storage.materialize(
        catalog.compute_catalog_coverage(entries, scan_stats, stale_hours)
    )
    store.update(coverage.selectExpr(*entries.columns))
    return coverage.selectExpr(
        "ordinal", "url", "status", "scan_count", "last_ok_at", "coverage"
    )


def _open_catalog_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, catalog_path: str | None
) -> CatalogStore:
    seed_path = catalog_path or Tables(spark, data_dir).path("target_repos")
    return CatalogStore(spark, storage.output_folder(spark, output_dir), seed_path)
