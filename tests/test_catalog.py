"""Tests for catalog job outputs, reporting and round-robin rotation."""

import datetime
import json
import logging

import pytest

from seepwatch.operators.catalog import UNVALIDATED, get_rotation_batch
from seepwatch.plans import catalog
from seepwatch.sources.catalog_files import read_catalog
from tests.plain import EXPECTED
from tests.support import assert_same_rows, read_files, collect_rows, write_tables

NOW = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)


def response(response_id, query, *repo_names):
    items = [{"full_name": name, "clone_url": f"u/{name}"} for name in repo_names]
    return response_id, NOW, query, 200, json.dumps({"items": items})


@pytest.mark.parametrize(
    ("size", "cursor", "slots", "chosen", "next_cursor"),
    [
        (10, 0, 3, [0, 1, 2], 3),
        (10, 8, 3, [8, 9, 0], 1),
        (3, 0, 5, [0, 1, 2, 0, 1], 2),
        (10, 2, 5, [2, 3, 4, 5, 6], 7),
        (3, 7, 1, [1], 2),
        (3, 1, 0, [], None),
        (0, 4, 2, [], None),
    ],
)
def test_rotation_wraps_around(spark, size, cursor, slots, chosen, next_cursor):
    batch_df = get_rotation_batch(
        spark.range(size).toDF("ordinal"), size, cursor, slots
    )
    expected = [(slot, ordinal, next_cursor) for slot, ordinal in enumerate(chosen)]
    assert_same_rows(batch_df.select("slot", "ordinal", "next_cursor"), expected)


def test_curation_follows_language_order_and_overwrites_catalog(spark, tmp_path):
    responses = [
        response(1, "language:go", "g2", "g1", "g3"),
        response(2, "language:c", "c1"),
    ]
    data_dir = write_tables(tmp_path, search_responses=responses).folder
    output_dir = tmp_path / "out"
    catalog.curate_catalog(spark, data_dir, output_dir=str(output_dir))
    stored_df = catalog.curate_catalog(
        spark, data_dir, output_dir=str(output_dir), languages=["c", "go"], size=2
    )
    names = ["c1", "g1", "g2"]
    assert_same_rows(
        stored_df, [(n, name, f"u/{name}") for n, name in enumerate(names)]
    )
    exported = json.loads((output_dir / "catalog.json").read_text())
    assert exported == [{"name": name, "url": f"u/{name}"} for name in names]


def test_discovery_appends_to_json_catalog_and_logs_added_count(
    spark, tmp_path, caplog
):
    existing = [
        {"name": "z", "url": "u/z", "status": "validated"},
        {"name": "y", "url": "u/y"},
    ]
    (tmp_path / "catalog.json").write_text(json.dumps(existing, indent=4))
    data_dir = write_tables(
        tmp_path, search_responses=[response(1, "api", "z", "new", "new")]
    ).folder
    with caplog.at_level(logging.INFO, "seepwatch"):
        catalog.discover_repos(
            spark,
            data_dir,
            output_dir=data_dir,
            catalog_path=f"{data_dir}/catalog.json",
        )
    new_entry = {"name": "new", "url": "u/new", "status": UNVALIDATED}
    assert json.loads((tmp_path / "catalog.json").read_text()) == [*existing, new_entry]
    assert "1 entries added" in caplog.text


def test_treats_missing_catalog_as_empty_and_skips_write_without_new_entries(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, search_responses=[response(1, "other", "a")]
    ).folder
    assert (
        catalog.discover_repos(spark, data_dir, output_dir=f"{data_dir}/out").count()
        == 0
    )
    assert not (tmp_path / "out").exists()
    assert collect_rows(catalog.catalog_merge(spark, data_dir)) == [
        (0, "a", "u/a", UNVALIDATED, True)
    ]


@pytest.mark.parametrize(
    "text", ['[{"name": "a", "url"', '[\n{"name": "a", "url": "u"},\n']
)
def test_truncated_catalog_raises(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_catalog(spark, str(tmp_path / "broken.json")).collect()


@pytest.mark.parametrize("job", [catalog.discover_repos, catalog.catalog_merge])
def test_catalog_writes_are_idempotent(spark, awkward, tmp_path, job):
    job(spark, awkward.folder, output_dir=str(tmp_path))
    files_before = read_files(tmp_path)
    rerun_df = job(spark, awkward.folder, output_dir=str(tmp_path))
    expected = EXPECTED[job.__name__](awkward)
    if job is catalog.catalog_merge:
        expected = [(*row[:-1], False) for row in expected]
    assert_same_rows(rerun_df, expected)
    assert read_files(tmp_path) == files_before


def test_merge_after_discovery_flags_only_inserted_entries_as_new(
    spark, sample, tmp_path
):
    existing_count = catalog.discover_repos(
        spark, sample.folder, output_dir=str(tmp_path)
    ).count()
    merged = collect_rows(
        catalog.catalog_merge(spark, sample.folder, output_dir=str(tmp_path))
    )
    assert len(merged) > existing_count
    assert all(row[-1] == (row[0] >= existing_count) for row in merged)


def test_export_round_trip_preserves_order_across_splits(
    spark, sample, tmp_path, settings
):
    merged = collect_rows(
        catalog.catalog_merge(spark, sample.folder, output_dir=str(tmp_path))
    )
    settings("spark.sql.files.maxPartitionBytes", "9000")
    for output_name in ("catalog.json", "catalog"):
        assert_same_rows(
            read_catalog(spark, str(tmp_path / output_name)),
            [row[:4] for row in merged],
        )


@pytest.mark.parametrize(
    ("last", "is_split"),
    [
        ({"name": "z", "url": '},{"name":"in a string"'}, True),
        (
            {"name": "z", "url": "u", "owners": [{"name": "nested"}, {"name": "too"}]},
            False,
        ),
        ({"url": "u", "name": "keys in another order"}, False),
    ],
)
def test_single_line_catalog_is_split_only_when_safe(
    spark, tmp_path, settings, last, is_split
):
    entries = [*({"name": f"o/{n}", "url": "é{"} for n in range(500)), last]
    path = tmp_path / "compact.json"
    path.write_text(json.dumps(entries, separators=(",", ":"), ensure_ascii=False))
    settings("spark.sql.files.maxPartitionBytes", "1001")
    catalog_df = read_catalog(spark, str(path))
    assert_same_rows(
        catalog_df,
        [(n, entry["name"], entry["url"], None) for n, entry in enumerate(entries)],
    )
    is_whole_file_read = any(
        name.endswith(path.name) for name in catalog_df.inputFiles()
    )
    assert is_whole_file_read != is_split


@pytest.mark.parametrize("indent", [None, 0, 2, 4])
def test_catalog_is_read_in_splits_regardless_of_indentation(
    spark, tmp_path, settings, indent
):
    entries = [{"name": f"o/{n}", "url": "{\n", "more": {"n": n}} for n in range(500)]
    (tmp_path / "indented.json").write_text(json.dumps(entries, indent=indent))
    settings("spark.sql.files.maxPartitionBytes", "3000")
    catalog_df = read_catalog(spark, str(tmp_path / "indented.json"))
    assert_same_rows(catalog_df, [(n, f"o/{n}", "{\n", None) for n in range(500)])
    assert not catalog_df.inputFiles()[0].endswith(".json")


def test_status_updates_are_persisted_and_idempotent(spark, awkward, tmp_path):
    expected = list(EXPECTED["catalog_status_update"](awkward))
    for _ in range(2):
        updated_df = catalog.catalog_status_update(
            spark, awkward.folder, output_dir=str(tmp_path)
        )
        assert_same_rows(updated_df, expected)
        stored_df = read_catalog(spark, str(tmp_path / "catalog")).drop("name")
        assert_same_rows(stored_df, [row[:3] for row in expected])
    assert len(list((tmp_path / "catalog").iterdir())) == 1


def test_reports_each_rejected_response_with_reason(spark, tmp_path):
    failures = [(None, None), (403, "{}"), (200, '{"items": ['), (200, '{"items": 1}')]
    responses = [(n, NOW, "api", *failure) for n, failure in enumerate(failures)] + [
        response(9, "api")
    ]
    data_dir = write_tables(tmp_path, search_responses=responses * 2).folder
    catalog.search_items_read(spark, data_dir, output_dir=data_dir)
    rejected_df = spark.read.parquet(f"{data_dir}/rejected_responses").select(
        "response_id", "problem"
    )
    assert_same_rows(
        rejected_df,
        enumerate(["request_failed", "http_error", "malformed", "no_items"]),
    )
