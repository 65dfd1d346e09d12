"""Tests that all-branch scans match git and scale to many branches. Access keys are synthetic."""

import random

import pytest

from seepwatch.operators import all_branches, ordering
from seepwatch.plans import branches, mirrors
from tests.plain.data import sha256
from tests.support import assert_same_rows, frame, read_folder_text
from tests.test_git_mirrors import git

CLEANED, MERGED, UNMERGED, IN_MERGE = (
    f"AKIA{letter * 4}MADEUP234567" for letter in "CMUI"
)
SETTINGS_CONTENT = "".join(f"setting {n}\n" for n in range(20))


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory):
    """Create and import a repository with stale, merged and unmerged branches.

    Return the working directory, the tables directory and the commit IDs keyed by message.
    """
    root_dir = tmp_path_factory.mktemp("forge")
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    work_dir, commit_ids = root_dir / "o/work", {}

    def commit(message, **files):
        for path, text in files.items():
            (work_dir / path).write_text(text)
        git(work_dir, "add", ".")
        git(work_dir, "commit", "-m", message)
        commit_ids[message] = git(work_dir, "rev-parse", "HEAD")

    git(root_dir, "init", "-b", "main", "o/work")
    commit("root", app=f"{SETTINGS_CONTENT}a {CLEANED}\n", notes=f"see {CLEANED}\n")
    git(work_dir, "branch", "release")
    git(work_dir, "checkout", "-b", "stale")
    git(work_dir, "mv", "app", "moved")
    commit("unmerged", moved=f"{SETTINGS_CONTENT}a {CLEANED}\nb {UNMERGED}\n")
    git(work_dir, "checkout", "main")
    commit("clean", app=SETTINGS_CONTENT, notes="see the vault\n")
    git(work_dir, "checkout", "-b", "feature")
    commit("feature", deploy=f"c {MERGED}\n")
    commit("edit", deploy=f"first\nc {MERGED}\n")
    git(work_dir, "checkout", "main")
    git(work_dir, "merge", "--no-ff", "--no-commit", "feature")
    commit("merge", deploy=f"first\nc {MERGED}\nd {IN_MERGE}\n")
    mirrors_dir = tmp_path_factory.mktemp("mirrors")
    git(mirrors_dir, "clone", "--mirror", str(work_dir), "o/work.git")
    mirrors.git_read(spark, str(mirrors_dir), output_dir=tables_dir)
    return work_dir, tables_dir, commit_ids


def test_branch_credentials_match_git_grep(spark, project, tables_left):
    work_dir, tables_dir, _ = project
    expected = []
    for key in (CLEANED, MERGED, UNMERGED, IN_MERGE):
        matches = git(
            work_dir, "grep", "-l", key, "main", "release", "stale", "feature"
        ).split()
        branch_names, paths = map(set, zip(*(match.split(":") for match in matches)))
        first_branch = f"origin/{min(branch_names)}"
        expected.append(
            (
                sha256(key),
                "main" in branch_names,
                first_branch,
                len(paths),
                len(branch_names),
            )
        )
    assert expected[0][1:] == (False, "origin/release", 3, 2)
    assert_same_rows(
        branches.branch_credentials(spark, tables_dir).drop("repo", "rule"), expected
    )
    assert tables_left() == 1


def test_attributes_secret_to_introducing_commit(spark, project, tmp_path, tables_left):
    _, tables_dir, commit_ids = project
    findings_df = branches.branch_diff_scan(spark, tables_dir, output_dir=str(tmp_path))
    access_keys_df = findings_df.where("rule = 'aws_access_key'")
    assert_same_rows(
        access_keys_df.select("commit_id", "filepath", "line_num", "on_main_line"),
        [
            (commit_ids["root"], "app", 21, True),
            (commit_ids["root"], "notes", 1, True),
            (commit_ids["unmerged"], "moved", 22, False),
            (commit_ids["feature"], "deploy", 1, False),
            (commit_ids["merge"], "deploy", 3, True),
        ],
    )
    assert "MADEUP" not in read_folder_text(tmp_path)
    assert tables_left() == 0


def test_visible_spans_avoid_cross_product_of_files_and_branches(spark):
    count = 3000
    ids_df = spark.range(count)
    root_df = spark.range(1)
    commits_df = ids_df.selectExpr(
        "'r'", "'c' || id", "bigint(NULL)", "array('root')"
    ).union(root_df.selectExpr("'r'", "'root'", "id", "array()"))
    stack_expr = "stack(2, 'root', 'A', 'c' || id, 'M') AS (commit_id, status)"
    changes_df = ids_df.selectExpr(
        "'r' AS repo", "'f' || id AS filepath", stack_expr
    ).selectExpr("*", "string(NULL) AS old_path", "commit_id || filepath AS blob_id")
    tips_df = ids_df.selectExpr(
        "'r' AS repo", "'c' || id AS tip_commit", "lpad(id, 4, 0) AS branch"
    )
    spans_df = all_branches.get_visible_spans(
        commits_df.toDF("repo", "commit_id", "commit_seq", "parent_ids"),
        changes_df,
        tips_df,
    )
    assert spans_df.count() <= 3 * count
    shared = [
        ("root", f"f{n}", True, "0000" if n else "0001", count - 1)
        for n in range(count)
    ]
    edited = [(f"c{n}", f"f{n}", False, f"{n:04}", 1) for n in range(count)]
    assert_same_rows(
        all_branches.get_live_versions(spans_df).drop("repo", "blob_id"),
        shared + edited,
    )


def test_counts_each_mark_once_across_nested_adjacent_and_empty_spans(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "STRETCH_LENGTH", 8)
    rng = random.Random(0)
    starts = [(rng.choice("aaaabbc"), rng.randrange(200)) for _ in range(120)]
    spans = [(key, start, start + rng.randrange(9)) for key, start in starts] + [
        ("d", 5, 5)
    ]
    covered = {key: set() for key in "abcd"}
    for key, start, end in spans:
        covered[key].update(range(start, end))
    spans_df = frame(
        spark, spans + spans[:9], "key string, first_mark bigint, end_mark bigint"
    )
    expected = [(key, len(marks)) for key, marks in covered.items()]
    assert_same_rows(
        all_branches.count_covered_marks(spans_df, ["key"], "marks"), expected
    )
