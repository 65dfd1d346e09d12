"""Head and diff scans across all branches, using the Euler tour interval labels from `tour`.

Scanning only the default branch misses secrets pushed to unmerged branches, and secrets removed
from the default branch but still present on others. Checking out every branch would cost
O(files * branches). Instead, each file version is valid over a few spans of the tour, and the
branch tips within each span form a contiguous range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seepwatch.functions.masks import Mask
from seepwatch.functions.sql import exprs
from seepwatch.operators.ancestry import GRAPH_COLUMNS
from seepwatch.operators.credentials import CREDENTIAL_KEY
from seepwatch.operators.detection import (
    OBJECT_KEY,
    collect_masked_hits,
    find_object_credentials,
)
from seepwatch.operators.history import (
    COMMIT_KEY,
    HAS_NEW_CONTENT,
    VERSION_KEY,
    ObjectSource,
    filter_history_objects,
    prefilter_objects,
)
from seepwatch.operators.joins import prefilter, skew_join
from seepwatch.operators.locality import join_and_transform
from seepwatch.operators.mainline import (
    ON_ADDED_LINE,
    PATH_KEY,
    added_lines,
    get_path_states,
)
from seepwatch.operators.ordering import Timeline
from seepwatch.operators.tour import (
    EulerTour,
    get_enclosing_cells,
    split_into_segment_cells,
)
from seepwatch.rules import RuleSet
from seepwatch.storage import materialize, materialize_with_cleanup

_CELL_KEY = ["repo", "level", "cell"]
_RANGE_KEY = ["repo", "first_mark", "end_mark"]
_VISIBILITY_AGGS = ("bool_or(at_head) AS at_head", "min(first_branch) AS first_branch")


def get_visible_spans(
    commits: DataFrame, changes: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the spans of file versions that are live at the head or at any tip in `branches`.

    Each row has the version key, `blob_id`, an `at_head` flag, the range of tips containing the
    version (`first_mark` to `end_mark`), and their minimum branch name (`first_branch`). A branch
    whose tip commit is missing matches no spans; `find_history_problems` reports it.
    """

    def build_visible_spans() -> DataFrame:
        tips = branches.selectExpr("repo", "tip_commit AS commit_id", "branch")
        tour = EulerTour(commits, tips)
        spans = materialize(
            tour.spans(get_path_states(changes))
            .where("live AND (at_head OR end_mark > first_mark)")
            .select(*VERSION_KEY, "blob_id", "at_head", "first_mark", "end_mark")
        )
        return _with_first_branch(
            spans, materialize(skew_join(tips, tour.entries(), COMMIT_KEY))
        )

    return materialize_with_cleanup(commits.sparkSession, build_visible_spans)


def _with_first_branch(spans: DataFrame, tips: DataFrame) -> DataFrame:
    """Add the minimum `branch` in each span's mark range, using a segment tree over the tips.

    Many spans share a range, so ranges are deduplicated before the lookup.
    """
    extents = tips.groupBy("repo").agg(
        *exprs("0 AS first_mark", "count(*) AS end_mark")
    )
    segment_tree = (
        get_enclosing_cells(skew_join(tips, extents, "repo"))
        .groupBy(*_CELL_KEY)
        .agg(*exprs("min(branch) AS branch"))
    )
    first_branches = materialize(
        skew_join(
            split_into_segment_cells(spans.select(*_RANGE_KEY).distinct()),
            segment_tree,
            _CELL_KEY,
        )
        .groupBy(*_RANGE_KEY)
        .agg(*exprs("min(branch) AS first_branch"))
    )
    return skew_join(spans, first_branches, _RANGE_KEY, "left").select(
        *spans.columns, "first_branch"
    )


def get_live_versions(spans: DataFrame) -> DataFrame:
    """Aggregate visible spans per version into `at_head`, `first_branch` and `branch_count`."""
    return spans.groupBy(*VERSION_KEY, "blob_id").agg(
        *exprs(*_VISIBILITY_AGGS, "sum(end_mark - first_mark) AS branch_count")
    )


def get_live_credentials(
    spans: DataFrame, object_source: ObjectSource, rules: RuleSet
) -> DataFrame:
    """Return each credential in the `get_visible_spans` output, with its path and branch counts.

    A branch is counted once even if several of its files contain the credential.
    """
    credentials = materialize(find_object_credentials(object_source(spans), rules))
    credential_spans = materialize(
        skew_join(prefilter(spans, credentials, OBJECT_KEY), credentials, OBJECT_KEY)
    )
    visibility = credential_spans.groupBy(*CREDENTIAL_KEY).agg(
        *exprs(*_VISIBILITY_AGGS, "count(DISTINCT filepath) AS path_count")
    )
    return visibility.join(
        count_covered_marks(credential_spans, CREDENTIAL_KEY, "branch_count"),
        CREDENTIAL_KEY,
    )


def count_covered_marks(
    spans: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Count the marks in the union of each key's spans, as `output_col`.

    A sweep line merges overlapping spans: a merged interval starts when the number of open spans
    rises above zero and ends when it returns to zero.
    """
    boundaries = (
        spans.selectExpr(
            *key, "stack(2, first_mark, 1, end_mark, -1) AS (mark, opened)"
        )
        .groupBy(*key, "mark")
        .agg(*exprs("sum(opened) AS opened"))
    )
    return (
        Timeline(list(key), ["mark"])
        .running_sum(boundaries, "opened", "depth")
        .groupBy(*key)
        .agg(
            *exprs(
                f"sum(mark * (int(depth = 0) - int(depth = opened))) AS {output_col}"
            )
        )
    )


def get_parent_versions(
    versions: DataFrame, commits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each version's key and `blob_id` with every `previous_blob_id` from its parents.

    The first parent is looked up at `old_path` if set, otherwise at the version's own path. Other
    parents are looked up at both paths. `previous_blob_id` is null if the parent lacks the path,
    the commit is a root, or the commit or parent is not stored.
    """
    commits = materialize(prefilter(commits.select(*GRAPH_COLUMNS), versions, ["repo"]))
    tour = EulerTour(commits)
    version_cols = [*VERSION_KEY, "blob_id"]
    source_path_expr = "explode(array_compact(array(filepath, old_path))) AS source"
    sources = versions.selectExpr(*version_cols, source_path_expr)
    paths = sources.selectExpr("repo", "source AS filepath")
    path_states = materialize(prefilter(get_path_states(changes), paths, PATH_KEY))
    blob_spans = tour.spans(path_states).where("blob_id IS NOT NULL")
    spans = materialize(blob_spans.select(*PATH_KEY, "blob_id", "start", "stop"))

    merge_parents = commits.selectExpr(
        *COMMIT_KEY, "posexplode(parent_ids) AS (number, parent)"
    )
    merge_parents = merge_parents.where("number > 0")
    with_merge_parents = skew_join(
        prefilter(sources, merge_parents, COMMIT_KEY), merge_parents, COMMIT_KEY
    )
    with_first_parent = skew_join(versions, tour.first_parents(), COMMIT_KEY, "left")
    parent_paths = materialize(
        with_first_parent.selectExpr(
            *version_cols, "coalesce(old_path, filepath) AS source", "parent"
        ).union(with_merge_parents.select(*version_cols, "source", "parent"))
    )
    lookups = parent_paths.selectExpr(
        "repo",
        "parent AS commit_id",
        "source AS filepath",
        "struct(commit_id, filepath, blob_id) AS version",
    )
    parent_blobs = tour.look_up(lookups, spans, keep_unknown=True)
    return parent_blobs.selectExpr(
        "repo", "version.*", "held.blob_id AS previous_blob_id"
    ).distinct()


def find_introduced_findings(
    commits: DataFrame,
    changes: DataFrame,
    objects: DataFrame,
    rules: RuleSet,
    mask: Mask,
) -> DataFrame:
    """Return findings, on any branch, whose lines are new relative to every parent commit.

    A merge commit is therefore attributed only the findings it introduced itself. If the previous
    content is unknown or unreadable, all lines count as new. Each object is scanned once, where it
    is read, and only versions with a hit are diffed against their parent versions.
    """
    hits = materialize(
        collect_masked_hits(
            filter_history_objects(objects, changes), rules, mask, context=False
        )
    )
    versions = changes.where(HAS_NEW_CONTENT).select(
        *VERSION_KEY, "old_path", "blob_id"
    )
    candidates = prefilter(versions, hits, OBJECT_KEY)
    hit_versions = materialize(
        skew_join(candidates, hits, OBJECT_KEY, "left_semi").distinct()
    )
    version_pairs = materialize_with_cleanup(
        commits.sparkSession,
        lambda: get_parent_versions(hit_versions, commits, changes),
    )
    required_blobs = version_pairs.selectExpr(
        "repo", "explode(array(blob_id, previous_blob_id)) AS blob_id"
    )
    diffs = materialize(
        added_lines(
            version_pairs, prefilter_objects(objects, required_blobs), by_repo=True
        )
    )
    return join_and_transform(diffs, hits, OBJECT_KEY, _filter_hits_new_to_all_parents)


def _filter_hits_new_to_all_parents(compared: DataFrame) -> DataFrame:
    """Keep the `hits` of each version that are on an added line in every parent diff."""
    flagged_hits_expr = (
        f"inline(transform(hits, hit -> (hit, {ON_ADDED_LINE} AS is_new)))"
    )
    return (
        compared.selectExpr(*VERSION_KEY, flagged_hits_expr)
        .groupBy(*VERSION_KEY, "hit")
        .agg(*exprs("bool_and(is_new) AS is_new"))
        .where("is_new")
        .select(*VERSION_KEY, "hit.*")
        .drop("lines_covered")
    )
