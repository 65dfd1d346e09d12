"""Tests for tables partitioned by repository hash bucket. The access key is synthetic."""

import re

import pytest
from seepwatch.functions.masks import RedactionMask
from seepwatch.sinks.tables import append_by_repo, write_by_repo
from seepwatch.sources.tables import Tables
from seepwatch.workflows.scanners import history_scanner
from tests.awkward_tables import ACCESS_KEYS, RULES
from tests.support import assert_same_rows, frame, collect_rows, write_tables


def make_git_objects_df(ids_df):
    return ids_df.selectExpr(
        "'owner/' || id AS repo",
        "'blob' AS blob_id",
        "'blob' AS object_type",
        "id AS size_bytes",
        "binary(string(id)) AS content",
    )


def test_reading_repo_subset_prunes_bucket_partitions(spark, tmp_path, capsys):
    tables = Tables(spark, tmp_path)
    subset_df = make_git_objects_df(spark.range(0, 100_000, 50))
    write_by_repo(
        make_git_objects_df(spark.range(100_000)),
        tables.path("git_objects"),
        ["blob_id"],
        2048,
    )
    pruned_df = tables.only(subset_df)["git_objects"]
    pruned_df.explain("formatted")
    filter_match = re.search(
        r"PartitionFilters: .*repo_bucket.* INSET ([\d, ]+)", capsys.readouterr().out
    )
    scanned_buckets = set(filter_match[1].split(", "))
    assert len(scanned_buckets) < 0.65 * 2048
    # Corrupt the pruned partitions so the scan fails if it reads any of them.
    for path in tmp_path.glob("git_objects.parquet/repo_bucket=*/*.parquet"):
        if path.parent.name.partition("=")[2] not in scanned_buckets:
            path.write_bytes(b"deliberately corrupted")
    assert_same_rows(pruned_df, collect_rows(subset_df))


def test_append_writes_rows_to_correct_buckets(spark, tmp_path):
    tables = Tables(spark, tmp_path)
    write_by_repo(
        make_git_objects_df(spark.range(0)), tables.path("git_objects"), ["blob_id"], 8
    )
    assert tables.only(make_git_objects_df(spark.range(3)))["git_objects"].isEmpty()
    append_by_repo(
        make_git_objects_df(spark.range(50)), tables.path("git_objects"), ["blob_id"]
    )
    subset_df = make_git_objects_df(spark.range(7, 9))
    assert_same_rows(tables.objects_for(subset_df), collect_rows(subset_df))


def test_few_large_files_take_longer_to_scan_than_many_small_files(spark, tmp_path):
    line = f"some text, and a key: {ACCESS_KEYS[0][:-1]}\n"
    files = [("o/huge", str(n), line * 50_000 + str(n)) for n in range(2)]
    files += [("o/tiny", str(n), str(n)) for n in range(2000)]
    data = write_tables(
        tmp_path,
        detection_rules=RULES,
        repo_commits=[],
        branch_lines=[],
        file_changes=[(repo, "c", name, 0, "A", None, name) for repo, name, _ in files],
        git_objects=[
            (repo, name, "blob", len(text), text.encode()) for repo, name, text in files
        ],
    )
    tables = Tables(spark, data.folder)
    repos_df = frame(spark, [["o/huge"], ["o/tiny"]], "repo string")
    metrics_df = history_scanner(tables, tables.rules, RedactionMask())(
        repos_df
    ).measures
    seconds_by_repo = dict(collect_rows(metrics_df.select("repo", "seconds")))
    assert seconds_by_repo["o/huge"] > 3 * seconds_by_repo["o/tiny"] > 0
