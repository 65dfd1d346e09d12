"""Reference implementations for git log parsing, mainline replay and history scans."""

import math
import re
from collections import Counter
from functools import cache

from tests.plain import catalog
from tests.plain.data import (
    Row,
    parse_commit_time,
    distinct,
    expected,
    group_by,
    group_by_shared_items,
    merge_rows,
    get_fields,
    sha256,
)
from tests.plain.text import get_git_object, objects

SCANNED_STATUSES = ("A", "M", "R", "C")
FINDING_KEY = "repo commit_id filepath rule start_pos"


@cache
def commits(data):
    return {(commit.repo, commit.commit_id): commit for commit in data.repo_commits}


def versions(data):
    return [
        change
        for change in data.file_changes
        if change.status.startswith(SCANNED_STATUSES)
    ]


def scan_changes(data, changes):
    results = []
    for change in changes:
        commit = commits(data).get((change.repo, change.commit_id))
        author, date = (
            get_fields(commit, "commit_author commit_date") if commit else (None, None)
        )
        attribution = Row(
            commit_author=author, commit_date=date, time=parse_commit_time(date)
        )
        results += [
            merge_rows(hit, attribution, change)
            for hit in get_git_object(data, change).hits
        ]
    return results


@cache
def findings(data):
    return scan_changes(data, versions(data))


def replay_history(data):
    """Yield each mainline commit with its changes and the file trees before and after it."""
    changes_by_commit = group_by(data.file_changes, "repo commit_id")
    mainline = [commit for commit in data.repo_commits if commit.commit_seq is not None]
    for repo_commits in group_by(mainline, "repo").values():
        tree = {}
        for commit in sorted(
            repo_commits, key=lambda commit: (commit.commit_seq, commit.commit_id)
        ):
            changes = changes_by_commit[commit.repo, commit.commit_id]
            previous_tree = tree
            tree = dict(tree)
            for change in changes:
                if change.status.startswith("R"):
                    tree.pop(change.old_path, None)
            for change in changes:
                tree[change.filepath] = change
                if change.status.startswith("D"):
                    del tree[change.filepath]
            yield commit, changes, previous_tree, tree


@cache
def live_files(data):
    head_trees = {commit.repo: tree for commit, _, _, tree in replay_history(data)}
    return [change for tree in head_trees.values() for change in tree.values()]


def iter_additions(data):
    """Yield each readable mainline file version with its line count and added line numbers."""

    def read_lines(change):
        text = get_git_object(data, change).text if change else ""
        lines = text.removesuffix("\n").split("\n") if text else []
        return [line.removesuffix("\r") for line in lines]

    for _, changes, previous_tree, _ in replay_history(data):
        for change in changes:
            if (
                change.status.startswith(SCANNED_STATUSES)
                and get_git_object(data, change).text
            ):
                source_path = (
                    change.filepath if change.old_path is None else change.old_path
                )
                old_lines, new_lines = set(
                    read_lines(previous_tree.get(source_path))
                ), read_lines(change)
                yield change, len(new_lines), [
                    n for n, line in enumerate(new_lines, 1) if line not in old_lines
                ]


def unquote(path):
    def unescape(match):
        if match[1][:1] in b"01234567":
            return bytes([int(match[1], 8) % 256])
        return match[1].translate(bytes.maketrans(b"abtnvfr", b"\a\b\t\n\v\f\r"))

    if len(path) < 2 or not path[0] == path[-1] == '"':
        return path
    return re.sub(rb"\\([0-7]{1,3}|.)", unescape, path[1:-1].encode()).decode(
        errors="ignore"
    )


@cache
def logs(data):
    """Parse all git logs into commit headers and file changes, ordered by line number."""
    headers, changes, current_headers = [], [], {}
    for row in sorted(data.log_lines, key=lambda row: row.line_no):
        line = row.line.rstrip(" \t\r")
        if line.startswith("COMMIT|"):
            if line.count("|") >= 3:
                _, commit_id, *author_parts, date = line.split("|")
                header = Row(
                    commit_id=commit_id,
                    commit_author="|".join(author_parts),
                    commit_date=date,
                )
                current_headers[row.repo] = header
                headers.append(merge_rows(row, header))
        elif "\t" in line and row.repo in current_headers:
            status, *old_paths, path = line.split("\t")
            change = merge_rows(
                row, current_headers[row.repo], status=status, filepath=unquote(path)
            )
            change.old_path = unquote(old_paths[0]) if len(old_paths) == 1 else None
            change.blob_id = f"{change.commit_id}:{change.filepath}"
            changes.append(change)
    return headers, changes


def attempts(data):
    return [
        change for change in logs(data)[1] if change.status.startswith(SCANNED_STATUSES)
    ]


def is_branch(row):
    return bool(row.line.strip(" \t\r\n")) and "->" not in row.line


def human_size(size):
    power = max([1] + [n for n in (2, 3, 4) if size >= 1024**n])
    tenths = -(-size * 10 // 1024**power)
    amount = f"{tenths / 10:.1f}" if tenths < 100 else math.ceil(tenths / 10)
    return f"{amount}{' KMGT'[power]}" if size > 0 else "0"


@expected
def commit_history(data):
    for change in logs(data)[1]:
        time = parse_commit_time(change.commit_date)
        commit_fields = *get_fields(change, "commit_id commit_author commit_date"), time
        yield *get_fields(change, "repo line_no status filepath"), *commit_fields
        if change.status.startswith("R") and change.old_path is not None:
            yield change.repo, change.line_no, "D", change.old_path, *commit_fields


@expected
def commit_files(data):
    sorted_changes = sorted(
        versions(data), key=lambda change: (change.file_pos, change.filepath)
    )
    by_commit = group_by(sorted_changes, "repo commit_id")
    for key, commit in commits(data).items():
        yield *key, commit.commit_author, commit.commit_date, [
            c.filepath for c in by_commit[key]
        ]


@expected
def changed_files(data):
    return [
        get_fields(change, "repo commit_id filepath blob_id status")
        for change in versions(data)
    ]


@expected
def file_versions(data):
    for change in versions(data):
        git_object = get_git_object(data, change)
        key = get_fields(change, "repo commit_id filepath blob_id status")
        yield *key, git_object.state, len(git_object.text) or None


@expected
def branch_counts(data):
    listings = group_by(data.branch_lines, "repo")
    return [(*repo, sum(map(is_branch, rows))) for repo, rows in listings.items()]


@expected
def repo_sizes(data):
    for (repo,), rows in group_by(data.git_objects, "repo").items():
        size = sum(row.size_bytes for row in rows)
        yield repo, len(rows), size, human_size(size)


@expected
def head_snapshot(data):
    for change in live_files(data):
        yield *get_fields(change, "repo filepath commit_id blob_id"), get_git_object(
            data, change
        ).size_bytes


@expected
def file_at_commit(data):
    trees = {}
    for commit, _, _, snapshot in replay_history(data):
        trees[commit.repo, commit.commit_id] = trees[commit.repo, None] = snapshot
    for request in data.detector_hits:
        tree = trees.get((request.repo, request.commit_id))
        if tree and (change := tree.get(request.filepath)):
            text = get_git_object(data, change).text
            digest = sha256(text) if text else None
            yield request.hit_id, "found", change.commit_id, change.blob_id, digest
        else:
            yield request.hit_id, (
                "unknown_commit" if tree is None else "absent"
            ), None, None, None


def make_file_tree_lookup(data):
    """Return a function mapping (repo, commit_id) to a file tree, or None for unknown commits.

    The commit need not be on the mainline. A commit_id of None selects HEAD.
    """
    changes_by_commit = group_by(data.file_changes, "repo commit_id")
    trees = {}
    for commit, _, _, snapshot in replay_history(data):
        trees[commit.repo, commit.commit_id] = trees[commit.repo, None] = snapshot

    @cache
    def get_tree(repo, commit_id):
        chain = []
        while (
            (key := (repo, commit_id)) in commits(data)
            and key not in trees
            and key not in chain
        ):
            chain.append(key)
            commit_id = (commits(data)[key].parent_ids or [None])[0] or "no parent"
        tree = dict(trees.get(key, {}))
        for changes in map(changes_by_commit.__getitem__, reversed(chain)):
            for change in changes:
                if change.status.startswith("R"):
                    tree.pop(change.old_path, None)
            for change in changes:
                tree[change.filepath] = change
                if change.status.startswith("D"):
                    del tree[change.filepath]
        return tree if chain or key in trees else None

    return get_tree


def resolve_detector_hits(data):
    get_tree = make_file_tree_lookup(data)
    for request in data.detector_hits:
        tree = get_tree(request.repo, request.commit_id)
        if tree and (change := tree.get(request.filepath)):
            yield request, ("found", change.commit_id, change.blob_id), get_git_object(
                data, change
            ).text
        else:
            yield request, (
                "unknown_commit" if tree is None else "absent",
                None,
                None,
            ), ""


@expected
def file_at_any_commit(data):
    for request, result, text in resolve_detector_hits(data):
        yield request.hit_id, *result, sha256(text) if text else None


@expected
def reported_leak_followup(data):
    get_tree = make_file_tree_lookup(data)
    branch_lines = group_by(data.branch_lines, "repo")

    def is_exposed_at(record, commit_id):
        value = (
            record.hit["secret"] if record.hit["match"] is None else record.hit["match"]
        )
        change = (get_tree(record.repo, commit_id) or {}).get(record.filepath)
        return bool(value and change and value in get_git_object(data, change).text)

    for record, result, _ in resolve_detector_hits(data):
        branches = (
            row
            for row in branch_lines[record.repo,]
            if row.line.strip() and "->" not in row.line
        )
        exposed_tip_count = sum(
            is_exposed_at(record, row.tip_commit)
            for row in branches
            if row.tip_commit is not None
        )
        yield record.hit_id, *result, is_exposed_at(
            record, record.commit_id
        ), is_exposed_at(record, None), exposed_tip_count


@expected
def added_lines(data):
    for change, line_count, added in iter_additions(data):
        yield *get_fields(change, "repo commit_id filepath"), line_count, len(
            added
        ), added


@expected
def rename_lineage(data):
    predecessors = {}
    for _, changes, previous_tree, _ in replay_history(data):
        for change in changes:
            if not change.status.startswith(("A", "C")):
                source_path = (
                    change.old_path
                    if change.status.startswith("R")
                    else change.filepath
                )
                predecessors[id(change)] = previous_tree.get(source_path)
    for head in live_files(data):
        chain = [head]
        while predecessor := predecessors.get(id(chain[0])):
            chain.insert(0, predecessor)
        paths = [change.filepath for change in chain]
        history = [
            path for n, path in enumerate(paths) if n == 0 or path != paths[n - 1]
        ]
        yield head.repo, head.filepath, paths[0], chain[0].commit_id, len(
            chain
        ), history


@expected
def fork_families(data):
    by_repo = group_by(data.repo_commits, lambda commit: commit.repo)
    commit_ids = {repo: distinct(group, "commit_id") for repo, group in by_repo.items()}
    return [
        (*row[:4], len(commit_ids[row[0]]) - row[4])
        for row in group_by_shared_items(commit_ids)
    ]


@expected
def rescan_savings(data):
    readable_blobs = [
        blob for change in versions(data) if (blob := get_git_object(data, change)).text
    ]
    repo_counts = Counter(
        content for _, content in distinct(readable_blobs, "repo content")
    )
    for (repo,), blobs in group_by(readable_blobs, "repo").items():
        contents = [blob.content for blob in blobs]
        shared = [content for content in set(contents) if repo_counts[content] > 1]
        sizes = [
            (len(subset), sum(map(len, subset)))
            for subset in (contents, set(contents), shared)
        ]
        yield repo, *sum(sizes, ())


@expected
def history_validation(data):
    def is_unknown_commit(row, commit_id):
        return commit_id is not None and (row.repo, commit_id) not in commits(data)

    repo_commits = data.repo_commits
    violations = {
        ("commit_missing", "commit_id"): [
            c for c in data.file_changes if is_unknown_commit(c, c.commit_id)
        ],
        ("parent_missing", "commit_id"): [
            c
            for c in repo_commits
            if any(is_unknown_commit(c, parent) for parent in c.parent_ids)
        ],
        ("date_unreadable", "commit_id"): [
            c for c in repo_commits if not parse_commit_time(c.commit_date)
        ],
        ("object_missing", "commit_id"): [
            c for c in versions(data) if (c.repo, c.blob_id) not in objects(data)
        ],
        ("content_damaged", "blob_id"): [
            o
            for o in data.git_objects
            if o.content is None or len(o.content) != o.size_bytes
        ],
        ("tip_missing", "tip_commit"): [
            b for b in data.branch_lines if is_unknown_commit(b, b.tip_commit)
        ],
    }
    for (violation, example_field), rows in violations.items():
        for (repo,), repo_rows in group_by(rows, "repo").items():
            yield repo, violation, len(repo_rows), *min(
                distinct(repo_rows, example_field)
            )


@expected
def history_merge(data):
    old_commits = set(commits(data))
    new_commits = distinct(logs(data)[0], "repo commit_id")
    old_changes = distinct(data.file_changes, "repo commit_id filepath")
    new_changes = distinct(logs(data)[1], "repo commit_id filepath")
    key_sets = [
        new_commits - old_commits,
        new_commits & old_commits,
        new_changes - old_changes,
    ]
    key_sets += [new_commits | old_commits, new_changes | old_changes]
    counts = [Counter(key[0] for key in keys) for keys in key_sets]
    for (repo,) in distinct(
        data.log_lines + data.repo_commits + data.file_changes, "repo"
    ):
        yield repo, *(count[repo] for count in counts)


@expected
def history_scan(data, mask_repeats=False):
    return [
        (
            *get_fields(
                finding,
                f"{FINDING_KEY} line_num fake entropy score risk confidence suggestion",
            ),
            finding.shareable_context() if mask_repeats else finding.faked_context,
            *get_fields(finding, "commit_author commit_date"),
        )
        for finding in findings(data)
    ]


@expected
def head_scan(data):
    for finding in scan_changes(data, live_files(data)):
        fields = get_fields(
            finding, "repo filepath rule start_pos line_num score risk commit_id"
        )
        yield *fields, "REDACTED", finding.redacted_context


@expected
def diff_scan(data):
    for change, _, added in iter_additions(data):
        for finding in scan_changes(data, [change]):
            match_lines = range(
                finding.line_num, finding.line_num + finding.value[:-1].count("\n") + 1
            )
            if set(match_lines) & set(added):
                columns = "line_num score risk fake commit_author commit_date"
                yield get_fields(finding, f"{FINDING_KEY} {columns}")


@expected
def scan_counts(data):
    by_repo = group_by(versions(data), "repo")
    for repo in distinct(data.repo_commits + data.file_changes, "repo"):
        git_objects = [get_git_object(data, change) for change in by_repo[repo]]
        states = Counter(row.state for row in git_objects)
        state_counts = (
            states[state] for state in ("readable", "empty", "not_blob", "missing")
        )
        hit_counts = [len(row.hits) for row in git_objects]
        yield *repo, len(git_objects), *state_counts, sum(hit_counts), sum(
            map(bool, hit_counts)
        )


@expected
def raw_log_scan(data):
    by_repo = group_by(attempts(data), "repo")
    for repo in distinct(data.log_lines, "repo"):
        repo_findings = scan_changes(data, by_repo[repo])
        readable_count = sum(
            bool(get_git_object(data, change).text) for change in by_repo[repo]
        )
        high_risk_count = sum(finding.risk == "HIGH" for finding in repo_findings)
        yield *repo, len(by_repo[repo]), readable_count, len(
            repo_findings
        ), high_risk_count, len(distinct(repo_findings, "commit_id"))


@expected
def incremental_scan(data):
    known_commits = distinct(data.repo_commits + data.file_changes, "repo commit_id")
    new_changes = [
        change
        for change in attempts(data)
        if (change.repo, change.commit_id) not in known_commits
    ]
    known_values = distinct(findings(data), "repo rule value")
    deduped = [
        group[0] for group in group_by(new_changes, "repo commit_id filepath").values()
    ]
    for finding in scan_changes(data, deduped):
        is_known = (
            get_fields(finding, "repo rule value") in known_values
            if finding.rule_group == "secret"
            else None
        )
        yield *get_fields(
            finding, f"{FINDING_KEY} line_num risk commit_author fake"
        ), is_known


@expected
def rule_change_rescan(data):
    for (repo,), repo_findings in group_by(findings(data), "repo").items():
        before = distinct(
            [f for f in repo_findings if f.rule_group in ("secret", "any")], FINDING_KEY
        )
        after = distinct([f for f in repo_findings if f.rule != "ipv4"], FINDING_KEY)
        yield repo, len(before), len(before - after), len(after - before), len(
            after
        ), not before


@expected
def scan_results(data):
    counts = {row[0]: (row[1], row[6]) for row in scan_counts(data)}
    branches = dict(branch_counts(data))
    sizes = {row[0]: row[3] for row in repo_sizes(data)}
    for ordinal, name, url in (
        get_fields(entry, "ordinal name url") for entry in catalog.entries(data)
    ):
        metrics = *counts.get(name, (0, 0)), branches.get(name), sizes.get(name)
        yield ordinal, name, url, *metrics, "ok" if name in counts else "no_history"


@expected
def rotation_scan_runs(data):
    results = list(scan_results(data))
    for run_no, slot, index, cursor in catalog.iter_rotation_slots(
        results, math.ceil(2 * len(results) / 5), 3
    ):
        yield run_no, slot, *results[index][1:-1], cursor


@expected
def daily_cycle(data):
    entries = catalog.extend_catalog(data, catalog.sample_items(data))
    counts = {row[0]: (row[1], row[6]) for row in scan_counts(data)}
    slots = []
    for run_no, _, index, cursor in catalog.iter_rotation_slots(
        entries, math.ceil(len(entries) / 24), 24
    ):
        file_count, finding_count = counts.get(entries[index].name, (0, 0))
        is_new = entries[index].response_id is not None
        slots.append(
            (run_no, cursor, 1, is_new, file_count > 0, file_count, finding_count)
        )
    daily_totals = [sum(slot[column] for slot in slots) for column in (5, 6)]
    for (run_no, cursor), run_slots in group_by(slots, lambda slot: slot[:2]).items():
        yield run_no, *[
            sum(slot[column] for slot in run_slots) for column in range(2, 7)
        ], cursor, *daily_totals
