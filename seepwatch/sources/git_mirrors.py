"""Read many git repositories in parallel, across all their refs.

The repositories must be on a file system that every executor mounts at the same path, and git
(2.31 or later) must be installed on the executors. Only listing a repository's commits is
sequential; its diffs and contents, which are nearly all the work, are read in parallel chunks.
Repositories are never fetched or modified.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seepwatch.functions.sql import exprs
from seepwatch.functions.text import decode_utf8, unquote_path
from seepwatch.operators.detection import OBJECT_KEY
from seepwatch.operators.history import COMMIT_KEY
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import Timeline
from seepwatch.sources.git_bundles import SUBMODULE_MODE
from seepwatch.sources.git_commands import (
    FAILED_RECORD_NO,
    RECORDS_SCHEMA,
    Splitter,
    run_requests,
    split_lines,
    split_objects,
)
from seepwatch.sources.git_packs import DAMAGED
from seepwatch.storage import materialize

CHUNK_SIZE = 5000
_MIRRORS_PER_TASK = 200
_PATHS_PER_BATCH = 10_000

_LOG_ARGS = [
    "log",
    "--no-show-signature",
    "--no-color",
    "--no-ext-diff",
    "--no-textconv",
]
_DIFF_ARGS = [
    *_LOG_ARGS,
    "--stdin",
    "--no-walk=unsorted",
    "--root",
    "--raw",
    "--no-abbrev",
    "--find-renames",
    "--diff-merges=first-parent",
    "--format=COMMIT|%H",
]
_MAINLINE_ARGS = [
    "rev-list",
    "--ignore-missing",
    "--first-parent",
    "--reverse",
    "HEAD",
    "--",
]
_CAT_FILE_ARGS = ["cat-file", "--batch", "--buffer"]

# The prefix that `--raw` prints before a change's status: old and new modes and object ids.
_RAW_PREFIX = "^:[0-7]+ ([0-7]+) [0-9a-f]+ ([0-9a-f]+) "
_SETS_PATH_EXPR = "mode IS NOT NULL AND NOT startswith(line, 'D')"


def find_mirrors(spark: SparkSession, root: str) -> DataFrame:
    """Return the `repo` and `path` of each bare mirror or working copy at `root/owner/name`.

    A single task lists the owners; their repositories are then listed in parallel.
    """
    root_path = Path(root).resolve(strict=True)
    head_paths = (
        spark.createDataFrame(pa.table({"path": [str(root_path)]}))
        .mapInArrow(partial(_list_mirror_paths, patterns=["*"]), "path string")
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(
            partial(_list_mirror_paths, patterns=["*/HEAD", "*/.git/HEAD"]),
            "path string",
        )
    )
    name_expr = f"substring_index(substr(path, {len(str(root_path)) + 2}), '/', 2)"
    return head_paths.selectExpr(
        f"regexp_replace({name_expr}, '[.]git$', '') AS repo",
        "left(path, length(path) - 5) AS path",
    )


def _list_mirror_paths(
    batches: Iterable[pa.RecordBatch], patterns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    folders = (
        Path(folder) for batch in batches for folder in batch["path"].to_pylist()
    )
    matches = (
        str(path)
        for folder in folders
        for pattern in patterns
        for path in folder.glob(pattern)
    )
    while paths := list(itertools.islice(matches, _PATHS_PER_BATCH)):
        yield pa.record_batch({"path": paths})


class Mirrors:
    """Read the history of repositories given by `repo` and `path`, excluding `known` commits.

    Everything is read eagerly, because a repository is excluded entirely if any command fails.
    """

    def __init__(
        self,
        mirrors: DataFrame,
        known: DataFrame | None = None,
        chunk_size: int = CHUNK_SIZE,
    ) -> None:
        self._mirrors = materialize(mirrors)
        self._chunk_size = chunk_size
        self._outputs = []
        all_commits = self._read_commits()
        new_commits = (
            all_commits
            if known is None
            else all_commits.join(known, COMMIT_KEY, "left_anti")
        )
        self._commits = materialize(new_commits)
        self._diff_lines = self._read_diff_lines()
        self._objects = self._read_objects()
        self._branch_lines = self._read_branch_lines()
        failures = reduce(DataFrame.union, self._outputs).where(
            f"record_no = {FAILED_RECORD_NO}"
        )
        self._failed = materialize(
            failures.selectExpr("repo", f"'{DAMAGED}' AS problem").distinct()
        )

    def problems(self) -> DataFrame:
        """Return each `repo` with the `problem` that made it unreadable, or null if none."""
        return (
            self._mirrors.select("repo").distinct().join(self._failed, "repo", "left")
        )

    def commits(self) -> DataFrame:
        """Return the rows of the commit table."""
        return self._sound(self._commits).drop("path", "log_pos")

    def branch_lines(self) -> DataFrame:
        """Return the remote-branch listings. A bare mirror's local branches count as remote."""
        return self._sound(self._branch_lines)

    def objects(self) -> DataFrame:
        """Return object table rows for the objects referenced by changes, skipping missing ones."""
        return self._sound(self._objects)

    def missing_blobs(self) -> DataFrame:
        """Return the keys of blobs referenced by changes but missing from the repository."""
        referenced_keys = (
            self._sound(self._diff_lines).where(_SETS_PATH_EXPR).select(*OBJECT_KEY)
        )
        return referenced_keys.distinct().join(self._objects, OBJECT_KEY, "left_anti")

    def changes(self) -> DataFrame:
        """Return the rows of the change table. Git prints a blank line after each commit header."""
        header_expr = """if(startswith(line, 'COMMIT|'),
            struct(line_no, split_part(line, '|', 2) AS id), NULL)"""
        return (
            Timeline(by=["repo"], order=["line_no"])
            .carry_forward(self._sound(self._diff_lines), header_expr, "header")
            .where("mode IS NOT NULL")
            .selectExpr("*", "split(line, '\\t') AS fields")
            .selectExpr(
                "repo",
                "header.id AS commit_id",
                f"{unquote_path('element_at(fields, -1)')} AS filepath",
                "int(line_no - header.line_no - 2) AS file_pos",
                "fields[0] AS status",
                f"if(size(fields) = 3, {unquote_path('fields[1]')}, NULL) AS old_path",
                "if(fields[0] = 'D', NULL, blob_id) AS blob_id",
            )
        )

    def _sound(self, df: DataFrame) -> DataFrame:
        return skew_join(df, self._failed, "repo", "left_anti")

    def _read_commits(self) -> DataFrame:
        """Read the commits with their mirror's `path` and their `log_pos` (newest first)."""
        commits = (
            self._run_on_each([*_LOG_ARGS, "--all", "--format=%H|%P|%cI|%an"])
            .selectExpr("*", "split(line, '[|]', 4) AS fields")
            .selectExpr(
                "repo",
                "path",
                "record_no AS log_pos",
                "fields[0] AS commit_id",
                "array_remove(split(get(fields, 1), ' '), '') AS parent_ids",
                "get(fields, 3) AS commit_author",
                "get(fields, 2) AS commit_date",
            )
        )
        main_line_commits = self._run_on_each(_MAINLINE_ARGS).selectExpr(
            "repo", "line AS commit_id", "record_no AS commit_seq"
        )
        return commits.join(main_line_commits, COMMIT_KEY, "left")

    def _read_branch_lines(self) -> DataFrame:
        list_refs_args = [
            "for-each-ref",
            "--format=%(refname) %(objectname) %(symref:lstrip=2)",
        ]
        name_expr = "regexp_replace(replace(fields[0], 'refs/heads/', 'origin/'), '^refs/remotes/', '')"
        return (
            self._run_on_each([*list_refs_args, "refs/heads", "refs/remotes"])
            .where("startswith(line, 'refs/remotes/') OR NOT endswith(path, '/.git')")
            .selectExpr("*", "split(line, ' ') AS fields")
            .selectExpr(
                "repo",
                "record_no AS line_no",
                f"concat('  ', concat_ws(' -> ', {name_expr}, nullif(fields[2], ''))) AS line",
                "if(fields[2] = '', fields[1], NULL) AS tip_commit",
            )
        )

    def _read_diff_lines(self) -> DataFrame:
        """Read the commits' raw diff lines, with the `mode` and `blob_id` of each change."""
        stdin_expr = _stdin_expr(
            "sort_array(collect_list(struct(log_pos, commit_id))).commit_id"
        )
        chunk_expr = f"log_pos DIV {self._chunk_size} AS chunk"
        chunks = self._commits.groupBy("repo", "path", *exprs(chunk_expr)).agg(
            *exprs(stdin_expr)
        )
        return self._run(
            chunks, self._commits.count() // self._chunk_size, _DIFF_ARGS
        ).selectExpr(
            "repo",
            "path",
            "shiftleft(chunk, 32) + record_no AS line_no",
            f"regexp_replace(line, '{_RAW_PREFIX}', '') AS line",
            f"nullif(regexp_extract(line, '{_RAW_PREFIX}', 1), '') AS mode",
            f"nullif(regexp_extract(line, '{_RAW_PREFIX}', 2), '') AS blob_id",
        )

    def _read_objects(self) -> DataFrame:
        referenced_objects = self._diff_lines.where(_SETS_PATH_EXPR)
        blobs = referenced_objects.where(f"mode <> '{SUBMODULE_MODE}'")
        chunk_counts = blobs.groupBy("repo").agg(
            *exprs(f"ceil(count(*) / {self._chunk_size}) AS chunks")
        )
        chunks = (
            skew_join(blobs, chunk_counts, "repo")
            .groupBy("repo", "path", *exprs("pmod(xxhash64(blob_id), chunks) AS chunk"))
            .agg(*exprs(_stdin_expr("sort_array(collect_set(blob_id))")))
        )
        contents = (
            self._run(
                chunks, blobs.count() // self._chunk_size, _CAT_FILE_ARGS, split_objects
            )
            .where("content IS NOT NULL")
            .selectExpr(
                "repo",
                "split_part(line, ' ', 1) AS blob_id",
                "split_part(line, ' ', 2) AS object_type",
                "bigint(length(content)) AS size_bytes",
                "content",
            )
        )
        # A submodule's commit is in another repository, so there is nothing to read.
        submodules = referenced_objects.where(f"mode = '{SUBMODULE_MODE}'").selectExpr(
            "repo", "blob_id", "'commit'", "0L", "binary('')"
        )
        return contents.union(submodules.distinct())

    def _run_on_each(self, arguments: Sequence[str]) -> DataFrame:
        requests = self._mirrors.selectExpr(
            "repo", "path", "0L AS chunk", "'' AS stdin"
        )
        return self._run(
            requests, self._mirrors.count() // _MIRRORS_PER_TASK, arguments
        )

    def _run(
        self,
        requests: DataFrame,
        num_tasks: int,
        arguments: Sequence[str],
        split: Splitter = split_lines,
    ) -> DataFrame:
        """Run git once per request. Requests are tiny but expensive, so `num_tasks` is explicit."""
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        output = materialize(
            requests.repartition(max(num_tasks, parallelism), "path", "chunk")
            .mapInArrow(
                partial(run_requests, arguments=arguments, split=split), RECORDS_SCHEMA
            )
            .selectExpr("* EXCEPT (line)", f"{decode_utf8('line')} AS line")
        )
        self._outputs.append(output)
        return output.where(f"record_no <> {FAILED_RECORD_NO}")


def _stdin_expr(ids_expr: str) -> str:
    return f"concat(array_join({ids_expr}, '\\n'), '\\n') AS stdin"
