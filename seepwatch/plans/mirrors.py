"""Jobs that read git repositories directly.

The input is either the `repo_bundles` table or a directory of repositories laid out as
`owner/name`. The directory must be mounted on every executor.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from seepwatch.functions.batches import small_batches
from seepwatch.functions.markdown import UNKNOWN
from seepwatch.functions.masks import SHAREABLE_MASK
from seepwatch.functions.sql import exprs
from seepwatch.functions.times import today
from seepwatch.operators import renames
from seepwatch.operators.credentials import CREDENTIAL_KEY
from seepwatch.operators.detection import OBJECT_KEY, find_hits, scannable_text
from seepwatch.operators.history import (
    VERSION_KEY,
    get_changed_files,
    exclude_merge_changes,
)
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import first_per_key, with_row_index
from seepwatch.sinks.tables import write_table
from seepwatch.sources.git_bundles import METADATA_COLUMNS, Bundles
from seepwatch.sources.git_mirrors import Mirrors, find_mirrors
from seepwatch.sources.tables import Tables
from seepwatch.storage import (
    materialize,
    output_folder,
    materialize_with_cleanup,
    temporary_tables,
)
from seepwatch.workflows.mirror_import import import_histories, import_new_commits
from seepwatch.workflows.rotation import Rotation
from seepwatch.workflows.scanners import bundle_scanner


def git_read(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    buckets: int | None = None,
    find_renames: bool = False,
) -> DataFrame:
    """Ingest all refs into history tables. A corrupt repository does not block the others.

    `output_dir` can then be used as `data_dir` for the scan jobs. It contains unredacted content.
    For a directory of repositories git detects renames; for bundles, set `find_renames`.
    """
    tables, changes = Tables(spark, data_dir), None
    with temporary_tables(spark):
        if not tables.has("repo_bundles"):
            source = Mirrors(find_mirrors(spark, data_dir))
        else:
            source = Bundles(tables["repo_bundles"])
            if find_renames:
                changes = _with_renames(
                    source, renames.with_line_bags(source.examined("blob"))
                )
        return import_histories(
            source, output_folder(spark, output_dir), changes, buckets
        )


def mirror_renames(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_similarity: int = renames.MIN_SIMILARITY,
) -> DataFrame:
    """Detect files renamed or copied in bundle commits, with or without edits.

    All changes are written to the `file_changes` table, with renames and copies replacing the
    corresponding additions and deletions. This lets lineage and diff scans track moved content.
    """

    def compute_line_bags(objects: DataFrame) -> DataFrame:
        blob_content_expr = "if(kind = 'blob', content, NULL) AS content"
        return renames.with_line_bags(
            objects.selectExpr(*METADATA_COLUMNS, blob_content_expr)
        )

    path = Tables(spark, output_folder(spark, output_dir)).path("file_changes")
    with temporary_tables(spark):
        bundles = Bundles(Tables(spark, data_dir)["repo_bundles"], compute_line_bags)
        changes = write_table(
            _with_renames(bundles, bundles.examined("blob"), min_similarity), path
        )
    return changes.where("old_path IS NOT NULL").selectExpr(
        *VERSION_KEY,
        "old_path",
        "left(status, 1) AS status",
        "int(substr(status, 2)) similarity",
    )


def _with_renames(
    bundles: Bundles, line_bags: DataFrame, min_similarity: int = renames.MIN_SIMILARITY
) -> DataFrame:
    diffs = bundles.differences()
    detected_renames = renames.find_renames(
        bundles.commits(), diffs, line_bags, min_similarity
    )
    return renames.with_renames(diffs, detected_renames)


def git_read_incremental(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Ingest commits added to a directory of repositories since `git_read` wrote `output_dir`.

    Commits are stored as logs with their content, for use by `incremental_scan`, `raw_log_scan`
    and `history_merge`.
    """
    return import_new_commits(find_mirrors(spark, data_dir), output_dir)


def mirror_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: datetime.date | None = None,
) -> DataFrame:
    """Scan every bundle once for `day` (default: today) and update the report and ledger.

    Scans every file version written by a non-merge commit. A corrupt bundle is reported as failed,
    never as clean. Findings, results, reports and run status are written to `mirror_scans`.
    Rerunning for the same day processes only the remaining work.
    """
    tables = Tables(spark, data_dir)
    day = day or today()
    scanner = bundle_scanner(tables, tables.rules, SHAREABLE_MASK)
    deduplicated_catalog = first_per_key(tables["target_repos"], ["name"], ["ordinal"])
    entries = (
        tables["repo_bundles"]
        .selectExpr("repo AS name")
        .distinct()
        .join(deduplicated_catalog, "name", "left")
        .selectExpr("name", f"coalesce(url, '{UNKNOWN}') AS url")
    )
    entries = with_row_index(entries, ["name"], "ordinal")
    scans_dir = f"{output_folder(spark, output_dir)}/mirror_scans"
    rotation = Rotation(spark, scans_dir, scanner)
    rotation.catch_up(entries, day, slots=max(entries.count(), 1), runs=1)
    rotation.close_day(day)
    return rotation.results(day).selectExpr(
        "repo_name AS repo",
        "repo_url",
        "outcome",
        "branches_count",
        "repo_size",
        "files_scanned",
        "files_read",
        "finding_count",
        "high_count",
        "double(scan_duration) AS scan_seconds",
    )


def scan_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in bundles that a scan of changed files would miss.

    These occur in commit and tag messages, content introduced by merge commits, and unreachable
    objects. Each credential is listed by fingerprint with every object that contains it.
    """
    tables = Tables(spark, data_dir)
    rules = tables.rules.groups("secret")

    def detect_credentials(objects: DataFrame) -> DataFrame:
        texts = scannable_text(objects.selectExpr("*", "'blob' AS object_type"))
        credentials_expr = "transform(hits, hit -> struct(hit.rule, sha2(hit.value, 256) AS fingerprint))"
        return find_hits(texts, rules).selectExpr(
            *METADATA_COLUMNS, f"{credentials_expr} AS held"
        )

    with small_batches(spark):
        return materialize_with_cleanup(
            spark,
            lambda: _find_unreported_hits(
                Bundles(tables["repo_bundles"], detect_credentials)
            ),
        )


def _find_unreported_hits(bundles: Bundles) -> DataFrame:
    valid_repos = bundles.problems().where("problem IS NULL")
    reachable_expr = "coalesce(reachable, is_present, false) AS reachable"
    hits = materialize(
        bundles.examined("blob", "commit", "tag")
        .where("size(held) > 0")
        .transform(skew_join, valid_repos, "repo", "left_semi")
        .dropDuplicates(OBJECT_KEY)
        .join(bundles.reachable_blobs(), OBJECT_KEY, "left")
        .selectExpr(*OBJECT_KEY, "kind AS object_type", reachable_expr, "inline(held)")
        .groupBy(*CREDENTIAL_KEY, "blob_id", "object_type", "reachable")
        .agg(*exprs("count(*) AS hit_count"))
    )
    scanned_files = get_changed_files(
        exclude_merge_changes(bundles.differences(), bundles.commits())
    )
    reported_hits = skew_join(
        hits, scanned_files.select(*OBJECT_KEY).distinct(), OBJECT_KEY
    )
    reported_credentials = reported_hits.select(*CREDENTIAL_KEY).distinct()
    unreported_hits = skew_join(hits, reported_credentials, CREDENTIAL_KEY, "left_anti")
    return unreported_hits.withColumnRenamed("blob_id", "object_id")
