"""Tests for ingesting real Git repositories. The access keys they contain are synthetic."""

import os
import random
import subprocess

import pytest

from seepwatch.plans import mirrors, scanning
from seepwatch.sources.git_mirrors import Mirrors, find_mirrors
from seepwatch.sources.tables import Tables
from seepwatch.workflows.mirror_import import import_histories
from tests.awkward_tables import ACCESS_KEYS
from tests.plain import bundles
from tests.support import assert_same_rows, collect_rows, write_tables

SPECIAL_CHARS_PATH = 'é "x"\t.txt'
SETTINGS_CONTENT = (
    "".join(f"setting {n}\n" for n in range(20)) + f"key = {ACCESS_KEYS[0]}\n"
)
GIT_IDENTITY_ENV = {
    "GIT_AUTHOR_NAME": "Zoë | Z",
    "GIT_AUTHOR_EMAIL": "z@host.example",
    "GIT_COMMITTER_NAME": "Z",
    "GIT_COMMITTER_EMAIL": "z@host.example",
    "GIT_COMMITTER_DATE": "2024-01-02T03:04:05+01:00",
    "GIT_CONFIG_GLOBAL": os.devnull,
}


def git(cwd, *arguments):
    command = ["git", "-C", str(cwd), *arguments]
    result = subprocess.run(
        command, env=os.environ | GIT_IDENTITY_ENV, capture_output=True, check=True
    )
    return result.stdout.decode().strip()


@pytest.fixture(scope="module")
def forge(tmp_path_factory):
    """Create a working copy, a bare mirror and a clone of it, and an empty repository.

    Return their root directory and the commit IDs keyed by commit message.
    """
    root = tmp_path_factory.mktemp("forge")
    repo_dir, commit_ids = root / "o/work", {}

    def commit(message, files=()):
        for path, content in dict(files).items():
            (repo_dir / path).write_bytes(content)
            git(repo_dir, "add", path)
        git(repo_dir, "commit", "--allow-empty", "-m", message)
        commit_ids[message] = git(repo_dir, "rev-parse", "HEAD")

    git(root, "init", "-b", "main", "o/work")
    commit(
        "root",
        {
            "old.cfg": SETTINGS_CONTENT.encode(),
            SPECIAL_CHARS_PATH: b"\xff\0\n" * 50_000,
            "empty": b"",
        },
    )
    git(repo_dir, "checkout", "-b", "side")
    commit("side", {"side.txt": b"side\n"})
    git(repo_dir, "checkout", "-b", "unmerged")
    commit("unmerged", {"side.txt": f"{ACCESS_KEYS[1]}\n".encode()})
    git(repo_dir, "checkout", "main")
    git(repo_dir, "mv", "old.cfg", "new.cfg")
    git(repo_dir, "rm", "empty")
    commit("rename")
    git(repo_dir, "merge", "--no-commit", "side")
    git(repo_dir, "update-index", "--add", "--cacheinfo", f"160000,{'1' * 40},sub")
    commit("merge")
    git(root, "clone", "--mirror", "o/work", "o/bare.git")
    git(root, "clone", "o/work", "p/clone")
    git(root, "init", "--bare", "p/void.git")
    return root, commit_ids


@pytest.fixture(scope="module")
def imported(spark, forge, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("imported"))
    return output_dir, mirrors.git_read(spark, str(forge[0]), output_dir=output_dir)


def test_discovers_and_summarizes_all_repository_types(imported):
    assert_same_rows(
        imported[1].drop("outcome", "problem", "blob_bytes"),
        [
            ("o/work", 0, 5, 3, 8, 2, 5, 0),
            ("o/bare", 3, 5, 3, 8, 2, 5, 0),
            ("p/clone", 3, 5, 3, 8, 2, 5, 0),
            ("p/void", 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_imported_commits_and_changes_match_source_repository(spark, forge, imported):
    tables = Tables(spark, imported[0])
    commit_ids = forge[1]
    merge_df = tables.commits.where(
        f"repo = 'o/bare' AND commit_id = '{commit_ids['merge']}'"
    )
    parents = [commit_ids["rename"], commit_ids["side"]]
    date = GIT_IDENTITY_ENV["GIT_COMMITTER_DATE"]
    assert collect_rows(merge_df) == [
        ("o/bare", commit_ids["merge"], 2, parents, "Zoë | Z", date)
    ]
    changes_df = tables.changes.where("repo = 'o/bare'")
    changes_df = changes_df.join(tables.contents, ["repo", "blob_id"], "left")
    assert_same_rows(
        changes_df.select(
            "commit_id", "file_pos", "status", "old_path", "filepath", "content"
        ),
        [
            (commit_ids["root"], 0, "A", None, "empty", b""),
            (commit_ids["root"], 1, "A", None, "old.cfg", SETTINGS_CONTENT.encode()),
            (
                commit_ids["root"],
                2,
                "A",
                None,
                SPECIAL_CHARS_PATH,
                b"\xff\0\n" * 50_000,
            ),
            (commit_ids["side"], 0, "A", None, "side.txt", b"side\n"),
            (
                commit_ids["unmerged"],
                0,
                "M",
                None,
                "side.txt",
                f"{ACCESS_KEYS[1]}\n".encode(),
            ),
            (commit_ids["rename"], 0, "D", None, "empty", None),
            (
                commit_ids["rename"],
                1,
                "R100",
                "old.cfg",
                "new.cfg",
                SETTINGS_CONTENT.encode(),
            ),
            (commit_ids["merge"], 0, "A", None, "side.txt", b"side\n"),
            (commit_ids["merge"], 1, "A", None, "sub", b""),
        ],
    )


def test_import_is_independent_of_chunk_size(spark, forge, imported, tmp_path):
    import_histories(
        Mirrors(find_mirrors(spark, str(forge[0])), chunk_size=2), str(tmp_path)
    )
    for table in ("file_changes", "git_objects"):
        baseline_df, chunked_df = (
            Tables(spark, data_dir)[table] for data_dir in (imported[0], tmp_path)
        )
        assert_same_rows(chunked_df, collect_rows(baseline_df))


def test_new_commits_are_read_as_logs_and_scanned_incrementally(spark, forge, tmp_path):
    root = tmp_path / "root"
    output_dir = str(tmp_path / "tables")
    git(tmp_path, "clone", str(forge[0] / "o/work"), "root/o/r")
    mirrors.git_read(spark, str(root), output_dir=output_dir)
    (root / "o/r" / SPECIAL_CHARS_PATH).write_text(
        f"{ACCESS_KEYS[0]}\n{ACCESS_KEYS[2]}\n"
    )
    git(root / "o/r", "commit", "-am", "later")
    initial_object_count = Tables(spark, output_dir)["git_objects"].count()
    for _ in range(2):
        summary_df = mirrors.git_read_incremental(
            spark, str(root), output_dir=output_dir
        )
        assert collect_rows(summary_df) == [("o/r", "ok", None, 1)]
    assert Tables(spark, output_dir)["git_objects"].count() == initial_object_count + 1
    findings_df = scanning.incremental_scan(spark, output_dir).select(
        "filepath", "line_num", "already_known"
    )
    assert_same_rows(
        findings_df, [(SPECIAL_CHARS_PATH, 1, True), (SPECIAL_CHARS_PATH, 2, False)]
    )


def test_corrupt_mirror_failure_is_isolated(spark, forge, tmp_path):
    for name in ("sound", "corrupt"):
        git(
            tmp_path,
            "clone",
            "--no-hardlinks",
            str(forge[0] / "o/work"),
            f"root/o/{name}",
        )
    tree_id = git(
        tmp_path / "root/o/corrupt", "rev-parse", f"{forge[1]['root']}^{{tree}}"
    )
    object_path = tmp_path / "root/o/corrupt/.git/objects" / tree_id[:2] / tree_id[2:]
    object_path.chmod(0o600)
    object_path.write_bytes(b"deliberately corrupted")
    summary_df = mirrors.git_read(
        spark, str(tmp_path / "root"), output_dir=str(tmp_path / "out")
    )
    expected = [("o/sound", "ok", 5), ("o/corrupt", "failed", 0)]
    assert_same_rows(summary_df.select("repo", "outcome", "commit_count"), expected)


def test_large_bundle_is_imported_as_a_single_history(spark, tmp_path):
    stream = "".join(
        f"commit refs/heads/main\ncommitter Z <> {n} -0330\ndata 0\n"
        f"M 644 inline f\ndata <<END\n{ACCESS_KEYS[0] if n == 7 else n}\nEND\n"
        for n in range(33_000)
    )
    repo_dir = tmp_path / "big"
    output_dir = str(tmp_path / "out")
    git(tmp_path, "init", "--bare", "-b", "main", "big")
    subprocess.run(
        ["git", "fast-import", "--quiet"],
        cwd=repo_dir,
        input=stream.encode(),
        check=True,
    )
    git(repo_dir, "bundle", "create", "all.bundle", "--all")
    data = write_tables(
        tmp_path, repo_bundles=[("o/big", (repo_dir / "all.bundle").read_bytes())]
    )
    counts_df = mirrors.git_read(spark, data.folder, output_dir=output_dir).select(
        "repo", "commit_count", "main_line_count", "paths_set", "branches_count"
    )
    assert collect_rows(counts_df) == [("o/big", 33_000, 33_000, 33_000, 1)]
    log_scan_df = scanning.raw_log_scan(spark, output_dir).select(
        "files_read", "finding_count"
    )
    assert collect_rows(log_scan_df) == [(33_000, 1)]


def write_bundle_table(repo_dir, output_dir):
    git(repo_dir, "bundle", "create", str(output_dir / "all.bundle"), "--all")
    return write_tables(
        output_dir, repo_bundles=[("o/r", (output_dir / "all.bundle").read_bytes())]
    )


def test_tagged_trees_and_blobs_are_reachable(spark, tmp_path):
    repo_dir = tmp_path / "work"
    git(tmp_path, "init", "work")
    for name in ("in_tree", "alone"):
        (repo_dir / name).write_text(name)
    git(repo_dir, "add", "in_tree")
    git(repo_dir, "tag", "-m", "a tree", "tree", git(repo_dir, "write-tree"))
    git(repo_dir, "tag", "blob", git(repo_dir, "hash-object", "-w", "alone"))
    summary_df = mirrors.git_read(spark, write_bundle_table(repo_dir, tmp_path).folder)
    assert collect_rows(summary_df) == [("o/r", "ok", None, 0, 0, 0, 0, 0, 2, 12, 0)]


def test_detects_renames_and_copies_in_randomized_history(spark, tmp_path):
    rng, stream, trees = random.Random(1), [], [{}]
    lines = [
        b"a\n",
        b"bb\n",
        b"\n",
        b"cc\r\n",
        b"\xff\0\n",
        b"a longer line\n",
        b"dd",
        b"eee\n",
    ]
    for commit_num in range(1, 150):
        parent = (
            rng.randrange(max(0, commit_num - 4), commit_num) if commit_num % 60 else 0
        )
        tree = dict(trees[parent])
        merge_line = f"merge :{rng.randrange(commit_num) or 1}\n"
        for _ in range(rng.randrange(6)):
            source = rng.choice([*tree, None])
            content = (
                list(tree[source][1])
                if source
                else rng.choices(lines, k=rng.randrange(9))
            )
            content[: rng.randrange(2)] = rng.choices(lines, k=rng.randrange(2))
            if rng.random() < 0.2:
                rng.shuffle(content)
            if rng.random() < 0.5:
                tree.pop(source, None)
            for path in rng.sample(
                [f"{d}{n}" for d in ("", "d/", "é/😀") for n in range(15)], 2
            ):
                tree[path] = (
                    rng.choice([100644, 100644, 100644, 100755, 120000]),
                    content,
                )
            if rng.random() < 0.6:
                del tree[rng.choice(list(tree))]
        trees.append(tree)
        parent_lines = (
            f"from :{parent}\n{merge_line * (commit_num % 7 == 0)}" if parent else ""
        )
        header = f"commit refs/heads/b{commit_num}\nmark :{commit_num}\ncommitter Z <> {commit_num} +0000\n"
        stream.append(f"{header}data 0\n{parent_lines}deleteall\n".encode())
        for path, (mode, content) in tree.items():
            data = b"".join(content)
            stream.append(
                f"M {mode} inline {path}\ndata {len(data)}\n".encode() + data + b"\n"
            )
    repo_dir = tmp_path / "work"
    git(tmp_path, "init", "--bare", "-b", "b149", "work")
    subprocess.run(
        ["git", "fast-import", "--quiet"],
        cwd=repo_dir,
        input=b"".join(stream),
        check=True,
    )
    data = write_bundle_table(repo_dir, tmp_path)
    (tmp_path / "plain").mkdir()
    mirror = bundles.read_with_git(data.repo_bundles[0], tmp_path / "plain")
    expected = list(bundles.renames("o/r", mirror))
    assert len({(row[4], row[5] == 100) for row in expected}) == 4
    assert_same_rows(
        mirrors.mirror_renames(spark, data.folder, output_dir=str(repo_dir)), expected
    )
    rename_count = sum(row[4] == "R" for row in expected)
    assert Tables(spark, repo_dir).changes.count() == len(mirror.changes) - rename_count
