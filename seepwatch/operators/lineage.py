"""Trace the rename history of live files."""

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs, let
from seepwatch.operators.joins import skew_join
from seepwatch.operators.mainline import MAIN_LINE_ORDER, PATH_KEY, PATH_TIMELINE
from seepwatch.storage import materialize

_ORDER = f"struct({', '.join(MAIN_LINE_ORDER)})"


def trace_rename_lineage(events: DataFrame) -> DataFrame:
    """Return each live file's origin path and commit, version count and path history.

    Plain edits are first grouped into sessions, leaving only renames to traverse. The traversal
    uses pointer doubling, so a chain of a thousand renames takes ten iterations.
    """
    sessions = materialize(_sessionize_path_events(events))
    non_empty_sessions = sessions.where("versions > 0")
    head_sessions = (
        sessions.groupBy(*PATH_KEY)
        .agg(
            *exprs(
                "max(stay.number) AS number",
                "max_by(versions, stay.number) AS versions",
            )
        )
        .where("versions > 0")
        .selectExpr(*PATH_KEY, "struct(filepath, number) AS stay", "0L AS depth")
    )
    chains = _traverse_rename_links(head_sessions, _links(sessions, non_empty_sessions))
    path_history = let(
        {
            "paths": "sort_array(collect_list(struct(depth, stay.filepath)), false).filepath"
        },
        "filter(paths, (path, i) -> NOT path <=> get(paths, i - 1))",
    )
    return (
        skew_join(chains, non_empty_sessions.drop("filepath"), ["repo", "stay"])
        .groupBy(*PATH_KEY)
        .agg(
            *exprs(
                "max_by(stay.filepath, depth) AS origin_path",
                "max_by(first_set_by, depth) AS origin_commit",
                "sum(versions) AS version_count",
                f"{path_history} AS path_history",
            )
        )
    )


def _sessionize_path_events(events: DataFrame) -> DataFrame:
    """Split each path's events into sessions at every add, copy, rename or delete.

    Within a session (`stay`), each version derives from the previous one. `source` is the path, if
    any, whose content the session's first version inherited in the commit `opened_by`.
    """
    change_type = "substr(status, 1, 1)"
    is_session_start = (
        f"int(NOT live OR moved_away OR {change_type} IN ('A', 'C', 'R'))"
    )
    source_path = f"""CASE
        WHEN NOT live OR {change_type} IN ('A', 'C') THEN NULL
        WHEN {change_type} = 'R' THEN old_path
        ELSE filepath END"""
    return (
        PATH_TIMELINE.running_sum(materialize(events), is_session_start, "number")
        .groupBy(*PATH_KEY, "number")
        .agg(
            *exprs(
                "count_if(live) AS versions",
                f"min({_ORDER}).commit_id AS opened_by",
                f"min(if(live, {_ORDER}, NULL)).commit_id AS first_set_by",
                f"min_by({source_path}, {_ORDER}) AS source",
            )
        )
        .selectExpr("* EXCEPT (number)", "struct(filepath, number) AS stay")
    )


def _links(sessions: DataFrame, non_empty_sessions: DataFrame) -> DataFrame:
    """Link each session to the `earlier` one that its first commit closed at the source path."""
    closed_sessions = sessions.selectExpr(
        "repo",
        "filepath AS source",
        "opened_by",
        "struct(filepath, stay.number - 1 AS number) AS earlier",
    )
    targets = non_empty_sessions.selectExpr("repo", "stay AS earlier")
    return (
        skew_join(non_empty_sessions, closed_sessions, ["repo", "source", "opened_by"])
        .selectExpr("repo", "stay", "earlier")
        .transform(skew_join, targets, ["repo", "earlier"], "left_semi")
    )


def _traverse_rename_links(head_sessions: DataFrame, links: DataFrame) -> DataFrame:
    """Return each head session and its ancestors with their `depth`, using pointer doubling."""
    chains, hops = head_sessions, 1
    links = materialize(links)
    while not links.isEmpty():
        chains = (
            skew_join(chains, links, ["repo", "stay"], "left")
            .selectExpr(
                *PATH_KEY,
                f"stack(2, stay, depth, earlier, depth + {hops}) AS (stay, depth)",
            )
            .where("stay IS NOT NULL")
        )
        next_links = links.selectExpr("repo", "stay AS earlier", "earlier AS beyond")
        doubled_links = skew_join(links, next_links, ["repo", "earlier"])
        links = materialize(
            doubled_links.selectExpr("repo", "stay", "beyond AS earlier")
        )
        hops *= 2
    return chains
