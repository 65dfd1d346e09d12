"""Tests for table sinks, document sinks and shared storage for intermediate results."""

from types import SimpleNamespace

import pytest

from seepwatch import storage
from seepwatch.sinks import tables
from seepwatch.sinks.documents import write_documents
from seepwatch.sinks.tables import BatchTable, write_table
from tests.support import (
    SimulatedCrash,
    read_files,
    frame,
    collect_rows,
    fail_on_nth_call,
)

FILE_CHUNKS_SCHEMA = "path string, n int, text string"


def make_key_value_df(spark, *rows):
    return frame(spark, rows, "k string, v int")


def test_write_table_overwrites_existing_table(spark, tmp_path):
    write_table(make_key_value_df(spark, ("a", 1), ("b", 1)), str(tmp_path), ["k"])
    assert collect_rows(
        write_table(make_key_value_df(spark, ("a", 2)), str(tmp_path), ["k"])
    ) == [("a", 2)]


def test_write_table_backs_up_existing_contents(spark, tmp_path):
    path = tmp_path / "é 100%" / "findings"
    path.mkdir(parents=True)
    (path / "notes.txt").write_text("mine")
    for value in (1, 2):
        assert collect_rows(
            write_table(make_key_value_df(spark, ("a", value)), str(path))
        ) == [("a", value)]
    backup_dir = path.parent / "_superseded"
    assert len(list(backup_dir.glob("findings-*"))) == 2
    assert list(read_files(backup_dir, "*.txt").values()) == [b"mine"]
    assert read_files(backup_dir, "*.parquet")


def test_replace_accepts_dataframe_derived_from_same_table(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    assert not table.exists()
    table.append(make_key_value_df(spark, ("a", 1)))
    table.append(make_key_value_df(spark, ("a", 1)))
    original_df = table.read()
    table.replace(original_df.selectExpr("k", "v + 1 AS v"), notes={"why": "test"})
    assert (collect_rows(original_df), collect_rows(table.read())) == (
        [("a", 1)] * 2,
        [("a", 2)] * 2,
    )
    assert table.notes() == {"why": "test"}


def test_append_is_atomic_and_retry_is_idempotent(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path))
    fail_on_nth_call(monkeypatch, storage, "create_json", 2)
    table.append(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(SimulatedCrash):
        table.append(make_key_value_df(spark, ("b", 1)))
    assert collect_rows(table.read()) == [("a", 1)]
    table.append(make_key_value_df(spark, ("b", 1)))
    table.append(make_key_value_df(spark, ("b", 1)), batch=1)
    assert sorted(collect_rows(table.read())) == [("a", 1), ("b", 1)]


def test_upserts_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = BatchTable(spark, str(tmp_path))
    expected = {}
    for value, key in enumerate("abacdab"):
        table.upsert(make_key_value_df(spark, (key, -value)), ["k"])
        expected[key] = -value
        assert sorted(collect_rows(table.read())) == sorted(expected.items())


def test_write_documents_orders_chunks_and_preserves_other_files(
    spark, tmp_path, many_partitions
):
    folder = tmp_path / "é 100%"
    folder.mkdir()
    (folder / "kept.md").write_text("kept")
    (folder / "a.gz").write_text("stale")
    chunks = [("a.gz", 2, "😀"), ("a.gz", 1, "x\r\n"), ("deep/er/b.md", 1, "")]
    write_documents(frame(spark, chunks, FILE_CHUNKS_SCHEMA), str(folder), ["n"])
    assert read_files(folder) == {
        "kept.md": b"kept",
        "a.gz": "x\r\n😀".encode(),
        "deep/er/b.md": b"",
    }


def test_chunks_from_multiple_tasks_are_merged_into_one_file(
    spark, tmp_path, settings, many_partitions
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    chunks = [("d/big.md", n, f"{n},") for n in range(999, -1, -1)] + [
        ("small.md", 0, "tiny")
    ]
    write_documents(frame(spark, chunks, FILE_CHUNKS_SCHEMA), str(tmp_path), ["n"])
    expected_content = b"".join(b"%d," % n for n in range(1000))
    assert read_files(tmp_path) == {"d/big.md": expected_content, "small.md": b"tiny"}


def test_materialize_with_cleanup_keeps_only_result_and_existing_tables(
    spark, tables_left
):
    def increment_ids(df):
        return storage.materialize(df.selectExpr("id + 1 AS id"))

    def build_with_nested_cleanup():
        inner_df = storage.materialize_with_cleanup(
            spark, lambda: increment_ids(input_df)
        )
        return storage.replace_materialized(inner_df, increment_ids(inner_df))

    input_df = storage.materialize(spark.range(1))
    assert collect_rows(
        storage.materialize_with_cleanup(spark, build_with_nested_cleanup)
    ) == [(2,)]
    assert collect_rows(input_df) == [(0,)]
    assert tables_left() == 2


def test_temporary_tables_are_cleaned_up_on_error(spark, tables_left):
    with pytest.raises(SimulatedCrash), storage.temporary_tables(spark):
        storage.materialize(spark.range(1))
        raise SimulatedCrash
    assert tables_left() == 0


def test_only_materialized_tables_can_be_released(spark, tmp_path):
    df = storage.materialize(spark.range(1, numPartitions=1))
    (path,) = df.inputFiles()
    assert collect_rows(
        storage.replace_materialized(df, df.selectExpr("id + 1 AS id"))
    ) == [(1,)]
    assert not storage.exists(spark, path)
    with pytest.raises(KeyError):
        storage.release(write_table(spark.range(1), str(tmp_path)))


def test_materialize_writes_to_shared_folder(spark):
    (path,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    shared_dir = storage.qualify_path(spark, storage.shared_folder(spark))
    assert storage.qualify_path(spark, path).startswith(shared_dir)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
