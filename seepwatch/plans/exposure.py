"""Jobs that track leaks across time, branches and repositories, and prioritize remediation."""

from pyspark.sql import DataFrame, SparkSession

from seepwatch.operators import (
    ancestry,
    branch_reach,
    components,
    credentials,
    estimates,
    exposure,
    history,
    mainline,
    metrics,
)
from seepwatch.operators.detection import OBJECT_KEY, find_object_credentials
from seepwatch.operators.history import COMMIT_KEY
from seepwatch.operators.joins import skew_join
from seepwatch.sources.search import search_items
from seepwatch.sources.tables import Tables

# Fingerprints have a fixed length, so the concatenation uniquely identifies a credential.
_CREDENTIAL_ID_EXPR = "concat(fingerprint, rule)"


def _find_commit_leaks(tables: Tables) -> DataFrame:
    """Return the distinct credentials in each commit's changed files."""
    object_credentials = find_object_credentials(tables.contents, tables.rules)
    versions = skew_join(
        history.get_changed_files(tables.changes), object_credentials, OBJECT_KEY
    )
    return versions.selectExpr(
        *COMMIT_KEY, f"{_CREDENTIAL_ID_EXPR} AS credential"
    ).distinct()


def secret_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each leaked credential once, with who first committed it and whether it is live."""
    tables = Tables(spark, data_dir)
    hits = find_object_credentials(tables.contents, tables.rules, "hit_no")
    return credentials.build_secret_inventory(tables.commits, tables.changes, hits)


def secret_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each credential remained on a default branch."""
    tables = Tables(spark, data_dir)
    object_credentials = find_object_credentials(tables.contents, tables.rules)
    return credentials.compute_secret_lifetimes(
        tables.commits, tables.changes, object_credentials
    )


def exposure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each credential type still exposed, by days since it leaked."""
    lifetimes = secret_lifetimes(spark, data_dir)
    return credentials.estimate_exposure_survival(
        lifetimes, Tables(spark, data_dir).commits
    )


def secret_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each shared credential to its first commit and show where it stays live after a fix."""
    return credentials.trace_secret_spread(secret_inventory(spark, data_dir))


def secret_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credentials that appear in more than one repository."""
    tables = Tables(spark, data_dir)
    return credentials.find_reused_secrets(
        find_object_credentials(tables.contents, tables.rules)
    )


def secret_sharing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories that are linked by shared credentials and must rotate them together."""
    tables = Tables(spark, data_dir)
    object_credentials = find_object_credentials(tables.contents, tables.rules)
    return components.cluster_repos_by_shared_items(
        object_credentials.selectExpr("repo", f"{_CREDENTIAL_ID_EXPR} AS item")
    ).selectExpr(
        "repo",
        "leader AS cluster_repo",
        "group_size AS cluster_size",
        "group_items AS cluster_credentials",
        "items - sole_items AS shared_credentials",
    )


def history_rewrite_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the commits a history purge would rewrite: leaking commits and all their descendants."""
    tables = Tables(spark, data_dir)
    return ancestry.find_rewrite_scope(tables.commits, _find_commit_leaks(tables))


def branch_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leaking commits and credentials reachable from each branch tip."""
    tables = Tables(spark, data_dir)
    branches = metrics.branches(tables["branch_lines"]).withColumnRenamed(
        "tip_commit", "commit_id"
    )
    tip_exposure = branch_reach.compute_tip_exposure(
        branches, tables.commits, _find_commit_leaks(tables)
    )
    return (
        skew_join(branches, tip_exposure, COMMIT_KEY, "left")
        .drop("commit_id")
        .fillna(0)
    )


def language_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leak rates by language and popularity without identifying any repository."""
    tables = Tables(spark, data_dir)
    counts = history.compute_history_counts(
        tables.commits, tables.changes, tables.contents, tables.rules
    )
    return exposure.summarize_exposure_by_language(
        counts, search_items(tables.spread("search_responses"))
    )


def exposure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly committed sensitive values by month and type."""
    tables = Tables(spark, data_dir)
    return exposure.compute_exposure_trends(
        tables.commits, tables.changes, tables.contents, tables.rules
    )


def file_type_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which file types leak most often, and what they leak."""
    tables = Tables(spark, data_dir)
    return exposure.find_file_type_hotspots(
        tables.changes, tables.contents, tables.rules
    )


def frequently_leaked_files(
    spark: SparkSession, data_dir: str, *, min_percent: int = 1
) -> DataFrame:
    """Find file names that account for a large share of credential findings, for ignore lists."""
    tables = Tables(spark, data_dir)
    rules = tables.rules.groups("secret")
    return estimates.find_frequent_leak_files(
        tables.changes, tables.contents, rules, min_percent
    )


def remediation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repositories by their remaining exposure at HEAD to prioritize notifications."""
    tables = Tables(spark, data_dir)
    exposure_expr = "struct(rule, rule_group, fingerprint, score, risk) AS exposure"
    hits = mainline.find_head_hits(
        tables.commits, tables.changes, tables.contents, tables.rules, exposure_expr
    )
    return exposure.build_remediation_queue(hits)
