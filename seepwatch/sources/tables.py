"""The input tables: one Parquet file or folder each, named `<table>.parquet`, with fixed schemas.

Any table may contain duplicate rows, because records can be delivered more than once. Operators
deduplicate as late as possible, after unneeded columns have been dropped.
"""

from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.functions.sql import is_one_of
from seepwatch.operators.detection import OBJECT_KEY
from seepwatch.operators.joins import build_key_filter
from seepwatch.rules import RuleSet
from seepwatch.sources.buckets import BUCKET_COLUMN, bucket_expr, read_bucket_count

SCHEMAS = {
    "search_responses": """response_id bigint, fetched_at timestamp, search_query string,
        http_status int, body string""",
    "target_repos": "ordinal bigint, name string, url string, status string",
    "detection_rules": """rule string, rule_group string, pattern string, value_group int,
        validator string, base_score double, confidence double, keywords array<string>,
        suggestion string""",
    "repo_commits": """repo string, commit_id string, commit_seq bigint, parent_ids array<string>,
        commit_author string, commit_date string""",
    "file_changes": """repo string, commit_id string, filepath string, file_pos int, status string,
        old_path string, blob_id string""",
    "git_objects": """repo string, blob_id string, object_type string, size_bytes bigint,
        content binary""",
    "log_lines": "repo string, line_no bigint, line string",
    "branch_lines": "repo string, line_no bigint, line string, tip_commit string",
    "scan_attempts": """scan_id bigint, run_id bigint, slot int, repo_name string, repo_url string,
        scanned_at timestamp, received_at timestamp, clone_status string, scanner_status string,
        branches string, size_output string, scanner_output string""",
    "scan_timings": "scan_id bigint, step string, ts timestamp, received_at timestamp",
    "report_files": "folder string, file_name string, content string",
    "detector_hits": """hit_id bigint, repo string, commit_id string, filepath string,
        reported_at timestamp,
        hit struct<rule string, type string, match string, secret string, line_num int,
            entropy double, score double, risk_score double, risk string, confidence string,
            suggestion string, context string>,
        is_real boolean""",
    "repo_bundles": "repo string, bundle binary",
    "mirror_outcomes": "repo string, outcome string, problem string",
    "documents": "doc_id bigint, text string, source string",
}
# The tables that scans read by repository, and their preferred sort order within a repository.
ORDER_WITHIN_REPO = {
    "repo_commits": ["commit_id"],
    "file_changes": ["commit_id", "file_pos"],
    "git_objects": ["blob_id"],
    "branch_lines": ["line_no"],
    "repo_bundles": [],
}

# Spark's minimum file split size, and the typical maximum size of a Parquet row group, which Spark
# never splits.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MAX_ROW_GROUP_BYTES = 256 * 1024 * 1024


class Tables:
    """The input tables in a folder. Each is loaded lazily, when a job first accesses it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists in the folder."""
        return storage.exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._stored(name).drop(BUCKET_COLUMN)

    def only(self, keys_df: DataFrame, key: Sequence[str] = ("repo",)) -> "Tables":
        """Filter these tables to rows whose `key`, which must start with `repo`, is in `keys_df`.

        A few false positives may remain, but buckets with no matching repository are pruned.
        """
        return _FilteredTables(self, keys_df, key)

    def objects_for(self, versions: DataFrame) -> DataFrame:
        """Filter `contents` to the `repo` and `blob_id` keys in `versions`; may keep a few others."""
        return self.only(versions, OBJECT_KEY).contents

    def _stored(self, name: str) -> DataFrame:
        """Read a table, including its partition column if it has one."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to parse or search it on every core."""
        return self.deal_out(self[name], name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        if not self.has(name):
            raise FileNotFoundError(f"there is no table at {self.path(name)}")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if read_bucket_count(self.spark, self.path(name)) > 1:
            reader = reader.schema(f"{SCHEMAS[name]}, {BUCKET_COLUMN} int")
            return reader.parquet(self.path(name)).drop(BUCKET_COLUMN)
        # A streaming source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def deal_out(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition `df` only if reading table `name` would leave most cores idle."""
        parallelism = self.spark.sparkContext.defaultParallelism
        size_bytes = storage.get_capped_size(
            self.spark, self.path(name), parallelism * _MAX_ROW_GROUP_BYTES
        )
        num_tasks = size_bytes // _MIN_SPLIT_BYTES + 1
        if (
            2 * num_tasks > parallelism
            and size_bytes < parallelism * _MAX_ROW_GROUP_BYTES
        ):
            num_tasks = self[name].selectExpr("spark_partition_id()").distinct().count()
        return df if 2 * num_tasks > parallelism else df.repartition(parallelism)

    @cached_property
    def rules(self) -> RuleSet:
        """The validated detection rules."""
        return RuleSet.from_table(self["detection_rules"])

    @cached_property
    def commits(self) -> DataFrame:
        """The commits of all repositories."""
        return self["repo_commits"]

    @cached_property
    def changes(self) -> DataFrame:
        """The paths that each commit changed."""
        return self["file_changes"]

    @cached_property
    def contents(self) -> DataFrame:
        """The stored git objects, partitioned for searching on all cores."""
        return self.spread("git_objects")


class _FilteredTables(Tables):
    """Tables with key filtering and bucket pruning applied, as returned by `Tables.only`."""

    def __init__(self, tables: Tables, keys_df: DataFrame, key: Sequence[str]) -> None:
        super().__init__(tables.spark, tables.folder)
        self._key = set(key)
        self._sift = build_key_filter(keys_df, key)

        @cache
        def build_bucket_filter(num_buckets: int) -> str:
            bucket_rows = (
                keys_df.selectExpr(bucket_expr(num_buckets)).distinct().collect()
            )
            return is_one_of(BUCKET_COLUMN, sorted(bucket for (bucket,) in bucket_rows))

        self._in_their_buckets = build_bucket_filter

    def __getitem__(self, name: str) -> DataFrame:
        df = self._stored(name)
        if (
            BUCKET_COLUMN in df.columns
            and (num_buckets := read_bucket_count(self.spark, self.path(name))) > 1
        ):
            df = df.where(self._in_their_buckets(num_buckets))
        return (self._sift(df) if self._key <= set(df.columns) else df).drop(
            BUCKET_COLUMN
        )
