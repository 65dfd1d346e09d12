"""Look up files as of any commit and check where reported leaks are still exposed."""

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs
from seepwatch.operators.detection import OBJECT_KEY, scannable_text
from seepwatch.operators.history import COMMIT_KEY, VERSION_KEY, ObjectSource
from seepwatch.operators.joins import prefilter, skew_join
from seepwatch.operators.known_values import KnownValues, with_value_signature
from seepwatch.operators.locality import join_and_transform
from seepwatch.operators.mainline import MAIN_LINE_ORDER, PATH_KEY, get_path_states
from seepwatch.operators.ordering import last_per_key
from seepwatch.operators.tour import EulerTour
from seepwatch.storage import materialize


class FileLookup:
    """Point-in-time lookup of the files in `paths` at any commit of their repositories.

    `tour` must be built from `commits`. Only changes to the given paths are replayed.
    """

    def __init__(
        self, paths: DataFrame, commits: DataFrame, changes: DataFrame, tour: EulerTour
    ) -> None:
        self._tour = tour
        main_line = commits.where("commit_seq IS NOT NULL").select(
            *COMMIT_KEY, "commit_seq"
        )
        heads = last_per_key(main_line, ["repo"], MAIN_LINE_ORDER)
        self._heads = materialize(heads.selectExpr("repo", "commit_id AS _head"))
        events = materialize(prefilter(get_path_states(changes), paths, PATH_KEY))
        self.live_spans = materialize(tour.spans(events).where("live"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up each request's `filepath` as of its `commit_id`; a null commit means HEAD.

        Adds `state` (unknown_commit, absent or found), `source_commit` and `blob_id`.
        """
        resolved = skew_join(requests, self._heads, "repo", "left").selectExpr(
            "* EXCEPT (commit_id, _head)",
            "coalesce(commit_id, _head) AS commit_id",
            "commit_id IS NULL AS _wants_head",
        )
        spans = self.live_spans.select(*VERSION_KEY, "blob_id", "start", "stop")
        return self._tour.look_up(
            materialize(resolved), spans, keep_unknown=True
        ).selectExpr(
            *PATH_KEY,
            *(
                (
                    "if(_wants_head, NULL, commit_id) AS commit_id"
                    if column == "commit_id"
                    else column
                )
                for column in requests.drop(*PATH_KEY).columns
            ),
            "if(is_known, nvl2(held, 'found', 'absent'), 'unknown_commit') AS state",
            "held.commit_id AS source_commit",
            "held.blob_id",
        )


def check_leak_status(
    leaks: DataFrame,
    commits: DataFrame,
    changes: DataFrame,
    load_objects: ObjectSource,
    branches: DataFrame,
) -> DataFrame:
    """Check whether each leak is present at its commit and at HEAD, and count affected branches.

    `leaks` has `hit_id`, the version key and the raw `value`. To avoid joining leaks to branches,
    branch tips are marked on the Euler tour, so each file span gives the number of tips it covers.
    Values are matched by hash in the tasks that read the objects.
    """
    leaks = materialize(with_value_signature(leaks).dropDuplicates(["hit_id"]))
    tips = branches.selectExpr("repo", "tip_commit AS commit_id")
    lookup = FileLookup(leaks, commits, changes, EulerTour(commits, tips))
    commit_and_head = "stack(2, commit_id, false, NULL, true) AS (commit_id, is_head)"
    lookup_results = materialize(
        lookup.answer(leaks.selectExpr("hit_id", "digest", *PATH_KEY, commit_and_head))
    )
    tip_spans = lookup.live_spans.where("end_mark > first_mark")

    object_keys = lookup_results.select(*OBJECT_KEY).union(
        tip_spans.select(*OBJECT_KEY)
    )
    texts = scannable_text(load_objects(object_keys)).select(*OBJECT_KEY, "text")
    matches = (
        KnownValues(leaks)
        .occurrences(texts)
        .selectExpr(*OBJECT_KEY, "digest", "true AS shows")
    )
    branch_counts = (
        skew_join(tip_spans, matches.distinct(), OBJECT_KEY)
        .groupBy(*PATH_KEY, "digest")
        .agg(*exprs("sum(end_mark - first_mark) AS branches"))
    )
    statuses = join_and_transform(
        lookup_results,
        matches,
        [*OBJECT_KEY, "digest"],
        _pivot_lookups_per_leak,
        "left",
    )
    return skew_join(statuses, branch_counts, [*PATH_KEY, "digest"], "left").selectExpr(
        "* EXCEPT (repo, filepath, digest, branches)",
        "coalesce(branches, 0) AS branches_showing",
    )


def _pivot_lookups_per_leak(answers: DataFrame) -> DataFrame:
    """Pivot the commit and HEAD lookup results into one row per leak."""
    return answers.groupBy(*PATH_KEY, "digest", "hit_id").agg(
        *exprs(
            "max(state) FILTER (WHERE NOT is_head) AS state",
            "max(source_commit) FILTER (WHERE NOT is_head) AS source_commit",
            "max(blob_id) FILTER (WHERE NOT is_head) AS blob_id",
            "count_if(shows AND NOT is_head) > 0 AS at_commit",
            "count_if(shows AND is_head) > 0 AS at_head",
        )
    )
