"""Tests for reading and scanning git bundles, using git as the reference implementation."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from seepwatch import march_2025, storage
from seepwatch.plans import mirrors, publishing, reports, rotation, scanning
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources import bundle_parts
from seepwatch.sources.git_bundles import Bundles, split_bundles
from seepwatch.sources.tables import Tables
from tests.plain import bundles
from tests.plain.text import search
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_files,
    collect_rows,
    fail_on_nth_call,
    read_folder_text,
    write_rows,
)


@pytest.fixture(scope="module")
def by_git(sample, tmp_path_factory):
    mirrors_by_repo = {
        row.repo: bundles.read_with_git(row, tmp_path_factory.mktemp("bundle"))
        for row in sample.repo_bundles
    }
    assert None in mirrors_by_repo.values()
    return mirrors_by_repo


@pytest.fixture(scope="module")
def imported(spark, sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("imported")
    return folder, mirrors.git_read(
        spark, sample.folder, output_dir=str(folder), buckets=4
    )


@pytest.fixture(scope="module")
def small_bundle(sample, by_git):
    valid_rows = (
        row
        for row in sample.repo_bundles
        if by_git[row.repo] and by_git[row.repo].changes
    )
    return min(
        (row.bundle for row in valid_rows), key=lambda bundle: abs(len(bundle) - 5000)
    )


def unpacked(bundle):
    batch = pa.record_batch(
        {"repo": ["o/r"], "bundle": pa.array([bundle], pa.binary())}
    )
    table = pa.Table.from_batches(
        bundle_parts.unpack(bundle_parts.split([batch], 1 << 20))
    )
    problems = table["problem"].drop_null().to_pylist()
    return problems or table.filter(table["reachable"])["object_id"].to_pylist()


def assert_matches_git(by_git, commits_df, changes_df, branch_lines_df, objects_df):
    valid_mirrors = {repo: mirror for repo, mirror in by_git.items() if mirror}
    assert_same_rows(
        commits_df, [row for mirror in valid_mirrors.values() for row in mirror.commits]
    )
    assert_same_rows(
        changes_df, [row for mirror in valid_mirrors.values() for row in mirror.changes]
    )
    assert_same_rows(
        branch_lines_df.drop("line_no"),
        [
            (r, f"  origin/{name}", tip)
            for r in valid_mirrors
            for name, tip in valid_mirrors[r].branches.items()
        ],
    )
    assert_same_rows(
        objects_df.where("object_type = 'blob'").select("repo", "blob_id", "content"),
        [
            (repo, object_id, content)
            for repo, mirror in valid_mirrors.items()
            for object_id, (object_type, content) in mirror.objects.items()
            if object_type == "blob" and object_id in mirror.reachable
        ],
    )


def test_imported_tables_match_git(spark, by_git, imported):
    tables = Tables(spark, imported[0])
    result_df = imported[1]
    assert_same_rows(result_df.drop("problem"), bundles.git_read(by_git))
    assert not result_df.where("missing_blobs > 0").isEmpty()
    stored_dfs = (
        tables.commits,
        tables.changes,
        tables["branch_lines"],
        tables["git_objects"],
    )
    assert_matches_git(by_git, *stored_dfs)


def test_rotation_reports_cause_of_failed_mirror_imports(spark, imported, tmp_path):
    problems = dict(
        collect_rows(imported[1].where("outcome = 'failed'").select("repo", "problem"))
    )
    assert set(problems.values()) == {"no_bundle", "damaged", "incomplete"}
    entries = [
        (n, name, f"https://host.example/{name}") for n, name in enumerate(problems)
    ]
    write_rows(
        tmp_path / "catalog.parquet",
        "target_repos",
        [*entries, (99, "not/imported", "u")],
    )
    options = {
        "catalog_path": str(tmp_path / "catalog.parquet"),
        "slots": len(entries) + 1,
    }
    rotation.scan_next(spark, str(imported[0]), output_dir=str(tmp_path), **options)
    scans_df = BatchTable(spark, str(tmp_path / "scans")).read()
    expected = [(name, "clone_failed", problem) for name, problem in problems.items()]
    expected += [("not/imported", "no_history", None)]
    assert_same_rows(scans_df.select("repo_name", "outcome", "problem"), expected)
    assert "**Cause:** incomplete" in read_folder_text(tmp_path / "reports")


def test_bundles_split_into_many_parts_match_git(spark, sample, by_git):
    bundles_df = Tables(spark, sample.folder)["repo_bundles"]
    parts_df = split_bundles(bundles_df, part_bytes=500).selectExpr(
        "repo", "spark_partition_id() AS task", "trees_apart", "borrowed"
    )
    largest_repo = max(sample.repo_bundles, key=lambda row: len(row.bundle or b"")).repo
    _, partition_ids, trees_apart, borrowed = zip(
        *(row for row in collect_rows(parts_df) if row[0] == largest_repo)
    )
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    assert all(trees_apart) and any(borrowed)
    reader = Bundles(bundles_df, part_bytes=500)
    failed_df = reader.problems().where("problem IS NOT NULL").select("repo")
    assert_same_rows(
        failed_df, [(repo,) for repo, mirror in by_git.items() if not mirror]
    )
    tables = reader.commits(), reader.changes(), reader.branch_lines(), reader.objects()
    assert_matches_git(by_git, *tables)


def test_rename_detection_matches_brute_force_comparison(
    spark, sample, by_git, tmp_path, tables_left
):
    expected = [
        row
        for repo in by_git
        if by_git[repo]
        for row in bundles.renames(repo, by_git[repo])
    ]
    assert any(row[5] < 100 for row in expected)
    assert_same_rows(
        mirrors.mirror_renames(spark, sample.folder, output_dir=str(tmp_path)), expected
    )
    changes = {
        row[:3]: row[4:]
        for mirror in by_git.values()
        if mirror
        for row in mirror.changes
    }
    for repo, commit_id, path, old_path, status, similarity in expected:
        blob_id = changes[repo, commit_id, path][-1]
        changes[repo, commit_id, path] = f"{status}{similarity:03}", old_path, blob_id
        if status == "R":
            del changes[repo, commit_id, old_path]
    written_df = Tables(spark, tmp_path).changes.drop("file_pos")
    assert_same_rows(written_df, [key + values for key, values in changes.items()])
    assert tables_left() == 0


def test_scan_resumed_after_crash_writes_consistent_outputs(
    spark, sample, by_git, tmp_path, monkeypatch
):
    def read_table(name):
        return BatchTable(spark, str(folder / name)).read()

    folder = tmp_path / "mirror_scans"
    fail_on_nth_call(monkeypatch, storage, "create_json", 3)
    with pytest.raises(SimulatedCrash):
        march_2025.mirror_scan(spark, sample.folder, output_dir=str(tmp_path))
    durations = dict(
        collect_rows(read_table("scans").select("repo_name", "scan_duration"))
    )
    rows = sorted(
        collect_rows(
            march_2025.mirror_scan(spark, sample.folder, output_dir=str(tmp_path))
        )
    )
    assert_same_rows([row[:-1] for row in rows], bundles.mirror_scan(sample, by_git))
    assert all(
        row[-1] == float(durations[row[0]]) and (row[-1] > 0 or not row[6])
        for row in rows
    )

    finding_counts = Counter(
        repo for (repo,) in collect_rows(read_table("scan_findings").select("repo"))
    )
    assert finding_counts == {row[0]: row[7] for row in rows if row[7]}
    sections_df = reports.report_read(spark, str(folder / "reports")).drop(
        "folder", "report_date"
    )
    expected = [
        (n, *r[:2], r[5], *r[3:5], durations[r[0]], r[7]) for n, r in enumerate(rows, 1)
    ]
    assert_same_rows(sections_df, expected)
    assert reports.ledger_audit(spark, str(folder / "reports")).isEmpty()
    failed_repos = [row[0] for row in rows if row[2] != "ok"]
    assert collect_rows(read_table("runs").select("succeeded", "failed_repos")) == [
        (False, failed_repos)
    ]

    texts = (
        text
        for mirror in by_git.values()
        if mirror
        for text in bundles.attempted_texts(mirror)
    )
    output_text = read_folder_text(tmp_path)
    hits = (hit for text in texts for hit in search(text, sample.detection_rules))
    assert not [
        hit.rule
        for hit in hits
        if hit.rule_group == "secret" and hit.value in output_text
    ]
    audit_df = publishing.output_audit(spark, sample.folder, audit_dirs=[str(tmp_path)])
    secret_rules = {
        rule.rule for rule in sample.detection_rules if rule.rule_group == "secret"
    }
    assert not secret_rules.intersection(
        rule for (rule,) in collect_rows(audit_df.select("rule"))
    )
    files_before = read_files(tmp_path)
    march_2025.mirror_scan(spark, sample.folder, output_dir=str(tmp_path))
    assert read_files(tmp_path) == files_before


def test_scan_blind_spots_matches_reference(spark, sample, by_git):
    expected = list(bundles.scan_blind_spots(sample, by_git))
    assert {row[4] for row in expected} == {"blob", "commit", "tag"}
    assert_same_rows(mirrors.scan_blind_spots(spark, sample.folder), expected)


@pytest.mark.parametrize(
    "job", [mirrors.git_read, mirrors.mirror_scan, mirrors.scan_blind_spots]
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty.folder).isEmpty()


def test_invalid_bundle_reports_first_applicable_error(small_bundle):
    # Deliberately corrupt a valid bundle.
    signature, body = small_bundle.split(b"\n", 1)
    missing_prereq = b"%s\n-%s base\n%s" % (signature, b"1" * 40, body)
    dangling_ref = b"%s\n%s refs/heads/gone\n%s" % (signature, b"1" * 40, body)
    cases_by_problem = {
        "no_bundle": [None, b"", b"<html>", signature],
        "damaged": [
            signature + b"\n",
            small_bundle[:30],
            small_bundle[:-1],
            missing_prereq[:-1],
        ],
        "incomplete": [missing_prereq, dangling_ref],
    }
    for problem, cases in cases_by_problem.items():
        assert list(map(unpacked, cases)) == [[problem]] * len(cases)


def test_corruption_with_valid_checksum_is_detected_or_harmless(small_bundle):
    pack_start = small_bundle.index(b"\n\nPACK") + 2
    expected_ids = unpacked(small_bundle)
    rng = random.Random(0)
    for _ in range(1000):
        # Deliberately overwrite a random byte, then recompute the checksum.
        pack = bytearray(small_bundle[pack_start:-20])
        pack[rng.randrange(len(pack))] = rng.randrange(256)
        result = unpacked(
            small_bundle[:pack_start] + pack + hashlib.sha1(pack).digest()
        )
        assert result in (["damaged"], ["incomplete"], expected_ids)
