"""Reference implementations of bundle parsing and the bundle jobs, using the git CLI."""

import re
import subprocess
from collections import Counter
from functools import cache

from tests.plain.data import Row, group_by
from tests.plain.history import human_size
from tests.plain.text import decode, search


def read_with_git(row, repo_dir):
    """Return a bundle's refs, objects, commits and changes, or None if git cannot walk its history."""

    def run_git(*args, lines=()):
        stdin = "".join(f"{line}\n" for line in lines).encode()
        command = ["git", "-C", str(repo_dir), *args]
        return subprocess.run(
            command, input=stdin, capture_output=True, check=True
        ).stdout

    run_git("init", "--bare")
    (repo_dir / "bundle").write_bytes(row.bundle or b"")
    try:
        ref_lines = run_git("bundle", "unbundle", "bundle").decode().splitlines()
        refs = {line[41:]: line[:40] for line in ref_lines}
        rev_list_args = ["rev-list", "--objects", "--no-object-names", "--stdin"]
        run_git(*rev_list_args, "--filter=blob:none", lines=refs.values())
    except subprocess.CalledProcessError:
        return None
    reachable = (
        run_git(*rev_list_args, "--missing=allow-any", lines=refs.values())
        .decode()
        .split()
    )
    head = [refs["HEAD"]] if "HEAD" in refs else []
    main_line = (
        run_git("rev-list", "--first-parent", "--stdin", lines=head)
        .decode()
        .split()[::-1]
    )

    objects = {}
    remaining = run_git("cat-file", "--batch", "--batch-all-objects")
    while remaining:
        header, _, remaining = remaining.partition(b"\n")
        object_id, object_type, size = header.decode().split()
        objects[object_id], remaining = (
            object_type,
            remaining[: int(size)],
        ), remaining[int(size) + 1 :]

    def list_files(commit_id):
        entries = (
            line.split(b"\t", 1)
            for line in run_git("ls-tree", "-rz", commit_id).split(b"\0")[:-1]
        )
        return {
            decode(path): metadata[-40:].decode()
            for metadata, path in entries
            if metadata[:3] == b"100"
        }

    commits, changes = [], []
    log = (
        run_git("log", "--stdin", "--format=%H|%P|%cI|%an", lines=refs.values())
        if refs
        else b""
    )
    for line in decode(log).split("\n")[:-1]:
        commit_id, parents, date, author = line.split("|", 3)
        main_line_index = main_line.index(commit_id) if commit_id in main_line else None
        commits.append(
            (row.repo, commit_id, main_line_index, parents.split(), author, date)
        )
        diff_args = ["diff-tree", "-r", "-z", "--root", "--no-commit-id"]
        fields = run_git(*diff_args, *parents.split()[:1], commit_id).split(b"\0")[:-1]
        for position, (metadata, path) in enumerate(zip(fields[::2], fields[1::2])):
            *_, blob_id, status = metadata.decode().split()
            blob_id = None if status == "D" else blob_id
            changes.append(
                (row.repo, commit_id, decode(path), position, status, None, blob_id)
            )
    merges = {commit[1] for commit in commits if len(commit[3]) > 1}
    return Row(
        size=len(row.bundle),
        branches={
            name[11:]: tip
            for name, tip in refs.items()
            if name.startswith("refs/heads/")
        },
        objects=objects,
        files=list_files,
        missing=run_git(*rev_list_args, "--missing=print", lines=refs.values()).count(
            b"?"
        ),
        reachable=set(reachable),
        commits=commits,
        changes=changes,
        attempts=[
            change
            for change in changes
            if change[4] in "AM" and change[1] not in merges
        ],
    )


def git_read(mirrors):
    """Yield each repository's read summary, omitting the problem column."""
    for repo, mirror in mirrors.items():
        if mirror is None:
            yield repo, "failed", *[0] * 8
            continue
        objects = (
            mirror.objects[object_id]
            for object_id in mirror.reachable & mirror.objects.keys()
        )
        sizes = [
            len(content) for object_type, content in objects if object_type == "blob"
        ]
        deleted_count = sum(change[4] == "D" for change in mirror.changes)
        commit_counts = len(mirror.commits), sum(
            commit[2] is not None for commit in mirror.commits
        )
        path_counts = (len(mirror.changes) - deleted_count, deleted_count)
        blob_stats = (len(sizes), sum(sizes))
        yield repo, "ok", len(
            mirror.branches
        ), *commit_counts, *path_counts, *blob_stats, mirror.missing


@cache
def lines_of(content):
    return Counter(re.findall(rb"[^\n]*\n|[^\n]+", content))


@cache
def similarity(one, other):
    shared_bytes = sum(
        len(line) * count for line, count in (lines_of(one) & lines_of(other)).items()
    )
    return 100 * shared_bytes // max(len(one), len(other), 1)


def renames(repo, mirror):
    """Detect renames and copies by comparing each added file with every file in the first parent."""

    def read_contents(commit_id):
        files = mirror.files(commit_id).items()
        return {
            path: mirror.objects.get(blob_id, ("", b""))[1] for path, blob_id in files
        }

    grouped_changes = group_by(mirror.changes, lambda change: (change[1], change[4]))
    for _, commit_id, _, parents, *_ in mirror.commits:
        added, removed = (
            {change[2] for change in grouped_changes[commit_id, status]}
            for status in "AD"
        )
        if not (parents and added):
            continue
        old, new, used_sources = (
            read_contents(parents[0]),
            read_contents(commit_id),
            set(),
        )
        for path in sorted(added & new.keys()):
            scored = (
                (
                    old_path not in removed,
                    -similarity(new[path], old[old_path]),
                    old_path,
                )
                for old_path in old
            )
            if candidates := [candidate for candidate in scored if candidate[1] <= -50]:
                source_exists, neg_score, source = min(candidates)
                yield repo, commit_id, path, source, (
                    "C" if source_exists or source in used_sources else "R"
                ), -neg_score
                used_sources.add(source)


def attempted_texts(mirror):
    return [
        decode(mirror.objects.get(change[-1], ("", b""))[1])
        for change in mirror.attempts
    ]


def mirror_scan(data, mirrors):
    urls = {
        row.name: row.url
        for row in sorted(data.target_repos, key=lambda row: -row.ordinal)
    }
    for repo, mirror in mirrors.items():
        if mirror is None:
            yield repo, urls.get(
                repo, "Unknown"
            ), "clone_failed", 0, "Unknown", 0, 0, 0, 0
            continue
        texts = attempted_texts(mirror)
        risks = [
            hit.risk for text in texts for hit in search(text, data.detection_rules)
        ]
        metrics = (
            len(mirror.branches),
            human_size(mirror.size),
            len(texts),
            sum(map(bool, texts)),
        )
        yield repo, urls.get(repo, "Unknown"), "ok", *metrics, len(risks), risks.count(
            "HIGH"
        )


def scan_blind_spots(data, mirrors):
    rules = [rule for rule in data.detection_rules if rule.rule_group == "secret"]

    def count_credentials(text):
        return Counter((hit.rule, hit.fingerprint) for hit in search(text, rules))

    for repo, mirror in ((repo, mirror) for repo, mirror in mirrors.items() if mirror):
        reported = set().union(*map(count_credentials, attempted_texts(mirror)))
        for object_id, (object_type, content) in mirror.objects.items():
            text = {"blob": content, "tree": b""}.get(
                object_type, content.partition(b"\n\n")[2]
            )
            for credential, count in count_credentials(decode(text)).items():
                if credential not in reported:
                    yield repo, *credential, object_id, object_type, object_id in mirror.reachable, count
