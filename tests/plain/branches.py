"""Reference branch scans that materialize the full file tree of each branch and parent commit."""

from functools import cache

from tests.plain.data import (
    distinct,
    expected,
    group_by,
    merge_rows,
    get_fields,
    sha256,
)
from tests.plain.history import (
    FINDING_KEY,
    commits,
    make_file_tree_lookup,
    scan_changes,
    is_branch,
    live_files,
    replay_history,
    versions,
)
from tests.plain.text import get_git_object


@cache
def checkouts(data):
    """Return every file at HEAD and on each listed branch. HEAD rows have `branch=None`."""
    get_file_tree = make_file_tree_lookup(data)
    files = [
        merge_rows(change, branch=None, line_no=None) for change in live_files(data)
    ]
    for row in data.branch_lines:
        if is_branch(row) and row.tip_commit is not None:
            for change in (get_file_tree(row.repo, row.tip_commit) or {}).values():
                files.append(
                    merge_rows(
                        change, branch=row.line.strip(" \t\r\n"), line_no=row.line_no
                    )
                )
    return files


def summarize_reachability(rows):
    branch_rows = [row for row in rows if row.branch is not None]
    first_branch = min((row.branch for row in branch_rows), default=None)
    return (
        len(branch_rows) < len(rows),
        first_branch,
        len(distinct(branch_rows, "line_no")),
    )


@expected
def branch_snapshot(data):
    for version, rows in group_by(
        checkouts(data), "repo commit_id filepath blob_id"
    ).items():
        yield *version, *summarize_reachability(rows)


@expected
def branch_head_scan(data):
    for rows in group_by(checkouts(data), "repo commit_id filepath").values():
        for finding in scan_changes(data, rows[:1]):
            fields = get_fields(finding, f"{FINDING_KEY} line_num score risk fake")
            yield *fields, finding.shareable_context(), *summarize_reachability(rows)


@expected
def branch_credentials(data):
    secrets = [
        finding
        for finding in scan_changes(data, checkouts(data))
        if finding.rule_group == "secret"
    ]
    for (repo, rule, value), rows in group_by(secrets, "repo rule value").items():
        at_head, first_branch, branch_count = summarize_reachability(rows)
        yield repo, rule, sha256(value), at_head, first_branch, len(
            distinct(rows, "filepath")
        ), branch_count


@expected
def branch_diff_scan(data):
    get_file_tree = make_file_tree_lookup(data)
    main_line_trees = {
        get_fields(commit, "repo commit_id"): before
        for commit, _, before, _ in replay_history(data)
    }

    def read_lines(change):
        text = get_git_object(data, change).text if change else ""
        return [
            line.removesuffix("\r")
            for line in text.removesuffix("\n").split("\n")
            if text
        ]

    for change in versions(data):
        key = get_fields(change, "repo commit_id")
        parents = commits(data)[key].parent_ids if key in commits(data) else []
        first_tree, *other_trees = [
            (parent and get_file_tree(change.repo, parent)) or {} for parent in parents
        ] or [{}]
        source_path = change.filepath if change.old_path is None else change.old_path
        parent_versions = [main_line_trees.get(key, first_tree).get(source_path)]
        parent_versions += [
            tree.get(path)
            for tree in other_trees
            for path in (source_path, change.filepath)
        ]
        for finding in scan_changes(data, [change]):
            matched_lines = read_lines(change)[finding.line_num - 1 :][
                : finding.value[:-1].count("\n") + 1
            ]
            if all(
                set(matched_lines) - set(read_lines(previous))
                for previous in parent_versions
            ):
                columns = "line_num score risk fake commit_author commit_date"
                yield *get_fields(
                    finding, f"{FINDING_KEY} {columns}"
                ), key in main_line_trees
