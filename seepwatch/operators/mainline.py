"""Replay default branch history to reconstruct the state of each path at any commit.

A repository's main line consists of its commits with a `commit_seq`. Each change on it is an event
that sets or removes a path. Commit dates and side branches are ignored.
"""

from pyspark.sql import DataFrame

from seepwatch.functions.masks import Mask
from seepwatch.functions.sql import exprs
from seepwatch.functions.text import flag_added_lines
from seepwatch.operators.detection import (
    OBJECT_KEY,
    collect_masked_hits,
    find_object_hits,
    scannable_text,
)
from seepwatch.operators.history import (
    COMMIT_KEY,
    HAS_NEW_CONTENT,
    VERSION_KEY,
    filter_history_objects,
    prefilter_objects,
)
from seepwatch.operators.joins import prefilter, skew_join
from seepwatch.operators.locality import dispatch_by_repo_size, join_by_repo
from seepwatch.operators.ordering import Timeline, last_per_key
from seepwatch.rules import RuleSet
from seepwatch.storage import materialize

PATH_KEY = ["repo", "filepath"]
MAIN_LINE_ORDER = ["commit_seq", "commit_id"]
PATH_TIMELINE = Timeline(by=PATH_KEY, order=MAIN_LINE_ORDER)
# Whether a `hit` from `collect_masked_hits` overlaps a line flagged by `added_lines`.
ON_ADDED_LINE = "array_contains(slice(is_added, hit.line_num, hit.lines_covered), true)"

_PAIR_KEY = ["repo", "pair"]
_EITHER_SIDE = "explode(array_compact(array_distinct(array(pair.*)))) AS blob_id"
# When estimating repository size, an object counts as one row per kilobyte.
_TEXT_LOAD = "greatest(size_bytes / 1024, 1)"


def get_main_line_commits(commits: DataFrame) -> DataFrame:
    """Return the commits of each default branch with their `commit_seq`."""
    return (
        commits.where("commit_seq IS NOT NULL")
        .selectExpr(*COMMIT_KEY, "commit_seq")
        .distinct()
    )


def _expand_path_effects(changes: DataFrame) -> DataFrame:
    """Emit a row for each change's own path (`direct`), plus one for a rename's source path."""
    return changes.selectExpr(
        *COMMIT_KEY,
        """stack(2,
            filepath, true, NOT startswith(status, 'D'), status, old_path, blob_id,
            if(startswith(status, 'R'), old_path, NULL), false, false, NULL, NULL, NULL)
            AS (filepath, direct, live, status, old_path, blob_id)""",
    ).where("filepath IS NOT NULL")


def get_path_events(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the main-line rows of `get_commit_events` with their `commit_seq`."""
    return skew_join(
        get_commit_events(changes), get_main_line_commits(commits), COMMIT_KEY
    )


def get_commit_events(changes: DataFrame) -> DataFrame:
    """Return one event per commit and affected path.

    `live` is true if the path exists after the commit; otherwise `blob_id` is null. `moved_away`
    marks the source path of a rename, which is removed unless the same commit also changes it.
    """
    return (
        _expand_path_effects(changes)
        .groupBy(*VERSION_KEY)
        .agg(
            *exprs(
                "bool_or(live) AS live",
                "bool_or(NOT direct) AS moved_away",
                "max(status) AS status",
                "max(old_path) AS old_path",
                "max(if(live, blob_id, NULL)) AS blob_id",
            )
        )
    )


def get_path_states(changes: DataFrame) -> DataFrame:
    """Return each path's `live` flag and `blob_id` after each change, without a shuffle.

    For a given commit and path, the maximum row matches the result of `get_commit_events`.
    """
    blob_id_expr = "if(live, blob_id, NULL) AS blob_id"
    return _expand_path_effects(changes).selectExpr(*VERSION_KEY, "live", blob_id_expr)


def get_head_snapshot(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the files that exist at each repository's head, with the commit that last set them."""
    effects = skew_join(
        _expand_path_effects(changes), get_main_line_commits(commits), COMMIT_KEY
    )
    latest = last_per_key(
        effects.drop("status", "old_path"), PATH_KEY, [*MAIN_LINE_ORDER, "direct"]
    )
    return latest.where("live").selectExpr(*PATH_KEY, "commit_id", "blob_id")


def as_of(
    requests: DataFrame, events: DataFrame, path_col: str, inclusive: bool
) -> DataFrame:
    """As-of join each request to the latest event for `path_col` before its commit.

    With `inclusive`, an event at the request's own commit also matches. Requests and events are
    merged into one timeline per path, to avoid comparing each request with every event of its path.
    Adds `held`, a struct of `live`, `commit_id` and `blob_id` that is null if no event matches.
    """
    request_rows = requests.selectExpr(
        "repo",
        f"{path_col} AS filepath",
        *MAIN_LINE_ORDER,
        f"{1 if inclusive else -1} AS turn",
        "struct(*) AS request",
    )
    event_rows = events.selectExpr(
        *PATH_KEY,
        *MAIN_LINE_ORDER,
        "0 AS turn",
        "struct(live, commit_id, blob_id) AS event",
    )
    timeline = Timeline(by=PATH_KEY, order=[*MAIN_LINE_ORDER, "turn"])
    merged = request_rows.unionByName(event_rows, allowMissingColumns=True)
    forward_filled = timeline.carry_forward(merged, "event", "held")
    return forward_filled.where("turn <> 0").selectExpr("request.*", "held")


def get_file_at_commit(
    requests: DataFrame, commits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Look up each requested `filepath` as of a `commit_id`; a null commit means the head.

    Adds `state` (unknown_commit, absent or found), `source_commit` and `blob_id`.
    """
    main_line = get_main_line_commits(commits)
    # Wrap the commit ID in a struct for a null-safe join: nulls never match, but structs of nulls do.
    commit_lookup = main_line.selectExpr("*", "struct(commit_id AS id) AS asked").union(
        last_per_key(main_line, ["repo"], MAIN_LINE_ORDER).selectExpr(
            "*", "struct(string(NULL) AS id)"
        )
    )
    keyed_requests = requests.selectExpr("*", "struct(commit_id AS id) AS asked")
    distinct_requests = keyed_requests.selectExpr(*PATH_KEY, "asked").distinct()
    resolved_requests = materialize(
        skew_join(distinct_requests, commit_lookup, ["repo", "asked"])
    )
    events = materialize(
        prefilter(get_path_events(commits, changes), resolved_requests, PATH_KEY)
    )
    file_states = as_of(
        resolved_requests, events, "filepath", inclusive=True
    ).selectExpr(
        *PATH_KEY,
        "asked",
        "if(held.live, 'found', 'absent') AS state",
        "if(held.live, held.commit_id, NULL) AS source_commit",
        "held.blob_id",
    )
    joined = skew_join(keyed_requests, file_states, [*PATH_KEY, "asked"], "left")
    return joined.drop("asked").fillna({"state": "unknown_commit"})


def get_main_line_versions(events: DataFrame) -> DataFrame:
    """Return the events with new content to scan, each with the `source` path it derives from."""
    return events.where(f"{HAS_NEW_CONTENT} AND blob_id IS NOT NULL").selectExpr(
        *VERSION_KEY, "commit_seq", "blob_id", "coalesce(old_path, filepath) AS source"
    )


def with_previous_blob_id(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Add `previous_blob_id`, the source path's prior blob, to `get_main_line_versions` rows."""
    return as_of(versions, events, "source", inclusive=False).selectExpr(
        *VERSION_KEY, "blob_id", "held.blob_id AS previous_blob_id"
    )


def added_lines(
    versions: DataFrame, objects: DataFrame, by_repo: bool = False
) -> DataFrame:
    """Add `is_added`, an array of per-line flags, to the readable rows of `with_previous_blob_id`.

    A line counts as added if no line of the previous text equals it. Each pair of texts is diffed
    once, however many versions share that pair. Texts are shuffled once to join them to their
    pairs, and again to group both sides of each pair, which also deduplicates objects.

    `by_repo` first scans both tables to estimate repository sizes. The texts of small repositories
    are then shuffled only once.
    """
    paired = versions.selectExpr("*", "struct(blob_id, previous_blob_id) AS pair")
    tables = paired.drop("previous_blob_id"), objects
    if by_repo:
        return dispatch_by_repo_size(
            _flag_lines_by_repo, _flag_lines_by_pair, *tables, loads=["1", _TEXT_LOAD]
        )
    return _flag_lines_by_pair(*tables)


def _flag_lines_by_pair(paired: DataFrame, objects: DataFrame) -> DataFrame:
    pair_blobs = paired.select(*_PAIR_KEY).distinct().selectExpr("*", _EITHER_SIDE)
    # Never broadcast the texts: they compress so well that on-disk size is a poor estimate.
    diffs = _diff_text_pairs(
        skew_join(pair_blobs, _get_readable_texts(objects).hint("merge"), OBJECT_KEY)
    )
    return skew_join(paired, diffs, _PAIR_KEY).drop("pair")


def _flag_lines_by_repo(paired: DataFrame, objects: DataFrame) -> DataFrame:
    version_struct = f"struct({', '.join(paired.drop(*_PAIR_KEY).columns)}) AS version"
    pair_blobs = paired.selectExpr(*_PAIR_KEY, version_struct).selectExpr(
        "*", _EITHER_SIDE
    )
    versions_agg = (
        "collect_list(version) FILTER (WHERE blob_id = pair.blob_id) AS versions"
    )
    diffs = _diff_text_pairs(
        join_by_repo(pair_blobs, _get_readable_texts(objects), OBJECT_KEY), versions_agg
    )
    return diffs.selectExpr("repo", "inline(versions)", "is_added")


def _get_readable_texts(objects: DataFrame) -> DataFrame:
    return (
        scannable_text(objects).where("state = 'readable'").select(*OBJECT_KEY, "text")
    )


def _diff_text_pairs(pair_texts: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute `is_added` and any `extra_aggs` for each pair whose new text is in `pair_texts`."""
    text_aggs = (
        "first(text) FILTER (WHERE blob_id = pair.blob_id) AS text",
        "first(text) FILTER (WHERE blob_id = pair.previous_blob_id) AS previous_text",
    )
    is_added_expr = f"{flag_added_lines('text', 'previous_text')} AS is_added"
    pairs = (
        pair_texts.groupBy(*_PAIR_KEY)
        .agg(*exprs(*text_aggs, *extra_aggs))
        .where("text IS NOT NULL")
    )
    return pairs.selectExpr("* EXCEPT (text, previous_text)", is_added_expr)


def diff_scan(
    commits: DataFrame,
    changes: DataFrame,
    objects: DataFrame,
    rules: RuleSet,
    mask: Mask,
) -> DataFrame:
    """Return the findings in main-line versions whose value overlaps an added line.

    Full texts are searched, so a multiline key is detected even if only its body changed. Only
    versions with a hit are then diffed against their predecessors. An object's hits are kept in a
    single row, like its content, so they are joined to a version's line flags only once.
    """
    hits = materialize(
        collect_masked_hits(
            filter_history_objects(objects, changes), rules, mask, context=False
        )
    )
    events = materialize(get_path_events(commits, changes))
    versions_with_hits = materialize(
        skew_join(get_main_line_versions(events), hits, OBJECT_KEY, "left_semi")
    )
    source_paths = versions_with_hits.selectExpr("repo", "source AS filepath")
    versions = materialize(
        with_previous_blob_id(
            versions_with_hits, prefilter(events, source_paths, PATH_KEY)
        )
    )
    required_blobs = versions.selectExpr(
        "repo", "explode(array(blob_id, previous_blob_id)) AS blob_id"
    )
    return (
        added_lines(versions, prefilter_objects(objects, required_blobs))
        .transform(skew_join, hits, OBJECT_KEY)
        .selectExpr(*VERSION_KEY, f"inline(filter(hits, hit -> {ON_ADDED_LINE}))")
        .drop("lines_covered")
    )


def find_head_hits(
    commits: DataFrame,
    changes: DataFrame,
    objects: DataFrame,
    rules: RuleSet,
    *columns: str,
    mask: Mask | None = None,
) -> DataFrame:
    """Join the files at each head to `find_object_hits`. Other objects are not searched."""
    head_files = materialize(get_head_snapshot(commits, changes))
    hits = find_object_hits(
        prefilter_objects(objects, head_files), rules, *columns, mask=mask
    )
    return skew_join(head_files, hits, OBJECT_KEY)
