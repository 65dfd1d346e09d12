"""Read repositories stored as one git bundle per row into history tables.

A bundle has no index, so the task that reads it locates its entries and splits them into parts
along delta chains. The parts are then unpacked once, in parallel. A task that holds commits diffs
the trees available in its part. Joins are needed only when commits and trees span several parts,
and fetch the remaining trees as required, one directory level at a time.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from seepwatch.functions.sql import exprs
from seepwatch.functions.text import decode_utf8, first_capture
from seepwatch.operators.detection import OBJECT_KEY
from seepwatch.operators.history import with_file_positions
from seepwatch.operators.joins import prefilter, skew_join, split_by_keys
from seepwatch.sources import bundle_parts
from seepwatch.storage import materialize

# Target unpacked size per part, and target bundle input size per task.
PART_BYTES = 4 * 1024 * 1024
_BUNDLE_BYTES_PER_TASK = 8 * 1024 * 1024

SUBMODULE_MODE = "160000"
# The columns of unpacked rows that hold no raw values.
METADATA_COLUMNS = [
    name for name in bundle_parts.UNPACKED_SCHEMA.names if name != "content"
]

_PARTS, _UNPACKED = map(
    from_arrow_schema, (bundle_parts.PARTS_SCHEMA, bundle_parts.UNPACKED_SCHEMA)
)


def split_bundles(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Split (`repo`, `bundle`) rows into parts, then repartition and deduplicate the parts."""
    total_bytes = df.selectExpr("coalesce(sum(length(bundle)), 0)").first()[0]
    # A part unpacks to many times its size, so set the partition count explicitly.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BUNDLE_BYTES_PER_TASK,
    )
    parts = df.mapInArrow(partial(bundle_parts.split, part_bytes=part_bytes), _PARTS)
    return parts.repartition(num_partitions, "repo", "part_no").dropDuplicates(
        ["repo", "part_no"]
    )


def unpack_bundles(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Unpack all readable data in (`repo`, `bundle`) rows as `bundle_parts.UNPACKED_SCHEMA`."""
    return split_bundles(df, part_bytes).mapInArrow(bundle_parts.unpack, _UNPACKED)


class Bundles:
    """History tables built from (`repo`, `bundle`) rows. Invalid bundles appear only in `problems`.

    Unpacked rows are materialized in the shared directory. `transform` runs before that, in the
    unpacking task, and can replace the raw `content` with whatever the job needs. It must preserve
    `METADATA_COLUMNS` and may emit several rows per blob.
    """

    def __init__(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda objects: objects,
        part_bytes: int = PART_BYTES,
    ) -> None:
        self._unpacked = materialize(transform(unpack_bundles(df, part_bytes)))
        self._structure = self._with_folders_compared()
        # Error names sort in precedence order, so min() picks the right one if there are several.
        self._problems = materialize(
            self._structure.where("kind = 'bundle'")
            .groupBy("repo")
            .agg(*exprs("min(problem) AS problem", "max(size) AS size"))
        )

    def problems(self) -> DataFrame:
        """Return each `repo` with its bundle's `size` and `problem` (null if there is none)."""
        return self._problems

    def commits(self) -> DataFrame:
        """Return commit table rows for the commits reachable from a ref."""

        def extract_header_field(pattern: str, group: int = 1) -> str:
            return first_capture("text", f"(?dm)^{pattern}", group)

        time_pattern = r"committer .*> (-?[0-9]{1,11}) ([+-])([0-9]{2})([0-9]{2})$"
        seconds, sign, hours, minutes = (
            extract_header_field(time_pattern, group) for group in range(1, 5)
        )
        local_seconds = f"bigint({seconds}) + int({sign} || '60') * (int({hours}) * 60 + int({minutes}))"
        local_time = (
            f"TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, {local_seconds})"
        )
        return (
            self._sound(self._unpacked.where("kind = 'commit' AND reachable"))
            .selectExpr(
                "repo", "object_id", "place", f"{decode_utf8('header')} AS text"
            )
            .selectExpr(
                "repo",
                "object_id AS commit_id",
                "place AS commit_seq",
                "regexp_extract_all(text, '(?dm)^parent ([0-9a-f]{40})$') AS parent_ids",
                f"{extract_header_field('author ([^<]*?) *<')} AS commit_author",
                f"concat(replace(string({local_time}), ' ', 'T'), {sign}, {hours}, ':', {minutes})"
                " AS commit_date",
            )
        )

    def branch_lines(self) -> DataFrame:
        """Return each repository's branches, formatted like a clone's remote branch listing."""
        heads = self._unpacked.where(
            "kind = 'ref' AND startswith(string(name), 'refs/heads/')"
        )
        return self._sound(heads).selectExpr(
            "repo",
            "place AS line_no",
            f"'  origin/' || substr({decode_utf8('name')}, 12) AS line",
            "object_id AS tip_commit",
        )

    def differences(self) -> DataFrame:
        """Return the paths changed by each commit, with their `status` and new `blob_id`.

        `old_file` and `new_file` are the old and new blob IDs, set only for regular files.
        """
        changed = self._structure.where("kind = 'change' AND object_id IS NOT NULL")
        return self._sound(changed).selectExpr(
            "repo",
            "object_id AS commit_id",
            f"{decode_utf8('name')} AS filepath",
            """CASE
                WHEN old_id IS NULL THEN 'A'
                WHEN new_id IS NULL THEN 'D'
                WHEN left(old_mode, 2) <> left(new_mode, 2) THEN 'T'
                ELSE 'M' END AS status""",
            "string(NULL) AS old_path",
            "new_id AS blob_id",
            "if(startswith(old_mode, '100'), old_id, NULL) AS old_file",
            "if(startswith(new_mode, '100'), new_id, NULL) AS new_file",
        )

    def changes(self) -> DataFrame:
        """Return change table rows. A rename appears as a deletion and an addition."""
        return with_file_positions(self.differences())

    def examined(self, *kinds: str) -> DataFrame:
        """Return the `transform` output for the given kinds, reachable or not, with a `blob_id`.

        An object that is duplicated in a pack may also be duplicated in the result.
        """
        filtered = self._unpacked.where(self._unpacked["kind"].isin(*kinds))
        return filtered.withColumnRenamed("object_id", "blob_id")

    def reachable_blobs(self) -> DataFrame:
        """Return the key of each blob reachable from a ref, with an `is_present` flag."""
        change_filter = f"kind = 'change' AND new_mode <> '{SUBMODULE_MODE}'"
        occurrences = self._structure.where(
            f"{change_filter} OR kind IN ('target', 'blob')"
        )
        return self._sound(
            occurrences.groupBy(
                "repo", *exprs("coalesce(new_id, object_id) AS blob_id")
            )
            .agg(
                *exprs(
                    "bool_or(kind = 'blob') AS is_present", "collect_set(kind) AS kinds"
                )
            )
            .where("array_contains(kinds, 'change') OR size(kinds) > 1")
            .drop("kinds")
        )

    def missing_blobs(self) -> DataFrame:
        """Return the keys of reachable blobs that are missing from the bundle."""
        return self.reachable_blobs().where("NOT is_present")

    def objects(self) -> DataFrame:
        """Return object table rows. Requires `transform` to preserve `content`.

        Only the few blobs that may be unreachable or duplicated are shuffled to be checked.
        """
        blobs = self.examined("blob").selectExpr(
            *OBJECT_KEY, "kind AS object_type", "size AS size_bytes", "content"
        )
        blob_counts = (
            blobs.groupBy(*OBJECT_KEY)
            .count()
            .join(self.reachable_blobs(), OBJECT_KEY, "left")
        )
        flagged_keys = materialize(blob_counts.where("count > 1 OR is_present IS NULL"))
        blobs_to_check, valid_blobs = split_by_keys(blobs, flagged_keys, OBJECT_KEY)
        reachable = blobs_to_check.join(
            flagged_keys.where("is_present IS NULL"), OBJECT_KEY, "left_anti"
        )
        # A submodule's commit is in another repository, so there is no content to read.
        submodules = self._sound(
            self._structure.where(f"new_mode = '{SUBMODULE_MODE}'")
        )
        return valid_blobs.union(reachable.dropDuplicates(OBJECT_KEY)).union(
            submodules.selectExpr(
                "repo", "new_id", "'commit'", "0L", "binary('')"
            ).distinct()
        )

    def _sound(self, df: DataFrame) -> DataFrame:
        return skew_join(
            df, self._problems.where("problem IS NOT NULL"), "repo", "left_anti"
        )

    def _with_folders_compared(self) -> DataFrame:
        levels = [self._unpacked.select(*METADATA_COLUMNS)]
        trees = (
            levels[0]
            .where("kind = 'tree'")
            .selectExpr("repo", "object_id AS id", "tree")
        )
        blobs = (
            levels[0].where("kind = 'blob'").selectExpr("repo", "object_id AS new_id")
        )
        pending = levels[0].where("kind IN ('folder', 'target')")
        folders = pending.where("kind = 'folder'").unionByName(
            pending.where("kind = 'target'").join(
                blobs, ["repo", "new_id"], "left_anti"
            )
        )
        while pending.count():
            levels.append(materialize(_diff_next_tree_level(folders, trees)))
            pending = folders = levels[-1].where("kind = 'folder'")
        return reduce(DataFrame.union, levels)


def _diff_next_tree_level(folders: DataFrame, trees: DataFrame) -> DataFrame:
    group_key = ["repo", "object_id", "name", "old_id", "new_id"]
    lookups = folders.selectExpr(
        *group_key, "explode(array_compact(array(old_id, new_id))) AS id"
    )
    # Never broadcast trees: they compress so well that on-disk size is a poor estimate.
    required_trees = prefilter(trees, lookups, ["repo", "id"]).hint("merge")
    tree_aggs = (
        f"first(tree) FILTER (WHERE id = {side}_id) AS {side}_tree"
        for side in ("old", "new")
    )
    return (
        skew_join(lookups, required_trees, ["repo", "id"], "left")
        .groupBy(*group_key)
        .agg(*exprs(*tree_aggs))
        .mapInArrow(bundle_parts.compare_folders, _UNPACKED)
        .select(*METADATA_COLUMNS)
    )
