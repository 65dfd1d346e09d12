"""Tests that streaming jobs match batch results regardless of batching, order or restarts."""

import random
import re

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from seepwatch import storage
from seepwatch.plans import streams
from seepwatch.sources.tables import Tables
from seepwatch.streaming import detection, monitoring
from seepwatch.streaming.day_book import DailyScanStore
from tests import awkward_tables
from tests.plain import EXPECTED, catalog, exposure
from tests.plain.data import distinct
from tests.support import (
    assert_same_rows,
    collect_rows,
    fail_on_nth_call,
    read_folder_text,
    write_rows,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    "stream_scan": "git_objects",
    "stream_leak_alerts": "file_changes",
    "stream_new_repos": "search_responses",
    "stream_hit_bursts": "detector_hits",
    "stream_daily_totals": "scan_attempts",
    "stream_repo_status": "scan_attempts",
    "stream_scan_timeouts": "scan_timings",
}


class IncrementalFileSource:
    """Edge-case input tables, with the job's streaming source delivered one file at a time."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.table = STREAM_SOURCE_TABLES[job]
        tables = awkward_tables.build(seed=0)
        self.rows, self.files = tables.pop(self.table), 0
        write_tables(folder / "in", **tables)

    def deliver(self, rows):
        self.files += 1
        write_rows(
            self.folder / f"in/{self.table}.parquet/{self.files}.parquet",
            self.table,
            rows,
        )

    def run(self):
        job = getattr(streams, self.job)
        output = str(self.folder / "out")
        result_df = job(
            self.spark, str(self.folder / "in"), output_dir=output, files_per_batch=1
        )
        return collect_rows(result_df)


def check(job, rows, data):
    """Assert rows match the reference result, allowing any valid row per key in first-seen jobs."""
    if job == "stream_leak_alerts":
        columns = "repo rule fingerprint score risk commit_id filepath"
        candidates = distinct(exposure.secrets(data), columns)
        assert set(rows) <= candidates
        assert sorted(row[:3] for row in rows) == sorted(
            {row[:3] for row in candidates}
        )
    elif job == "stream_new_repos":
        candidates = distinct(catalog.items(data), "url name response_id")
        assert set(rows) <= {
            (url, name, catalog.UNVALIDATED, n) for url, name, n in candidates
        }
        assert sorted(row[0] for row in rows) == sorted(
            row[0] for row in catalog.new_repos(data)
        )
    else:
        assert_same_rows(rows, EXPECTED[job](data))


@pytest.mark.parametrize("job", ["stream_leak_alerts", "stream_new_repos"])
@pytest.mark.parametrize("data_set", ["sample", "empty"])
def test_deduplicates_within_single_batch(spark, request, data_set, job):
    data = request.getfixturevalue(data_set)
    check(job, collect_rows(getattr(streams, job)(spark, data.folder)), data)


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_results_are_unaffected_by_batching_redelivery_and_restarts(
    spark, awkward, tmp_path, job
):
    source = IncrementalFileSource(spark, tmp_path, job)
    source.deliver(source.rows[0::3])
    initial_rows = source.run()
    source.deliver(source.rows[1::3])
    source.deliver(source.rows[2::3] + random.Random(0).sample(source.rows, 40))
    final_rows = source.run()
    check(job, final_rows, awkward)
    if job in ("stream_scan", "stream_leak_alerts", "stream_new_repos"):
        assert set(initial_rows) < set(final_rows)
    assert sorted(source.run(), key=repr) == sorted(final_rows, key=repr)
    output_text = read_folder_text(tmp_path / "out")
    assert not [
        value for value in awkward_tables.RAW_SENSITIVE_VALUES if value in output_text
    ]


@pytest.mark.parametrize(
    "job",
    [
        "stream_new_repos",
        "stream_repo_status",
        "stream_scan_timeouts",
        "stream_daily_totals",
    ],
)
def test_batch_is_reprocessed_after_write_failure(
    spark, awkward, tmp_path, monkeypatch, job
):
    source = IncrementalFileSource(spark, tmp_path, job)
    source.deliver(source.rows[0::2])
    source.deliver(source.rows[1::2])
    fail_on_nth_call(monkeypatch, storage, "create_json", 2)
    with pytest.raises(StreamingQueryException):
        source.run()
    check(job, source.run(), awkward)


@pytest.mark.parametrize("job", ["stream_leak_alerts", "stream_hit_bursts"])
def test_replay_of_uncheckpointed_batch_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, job
):
    create_json = storage.create_json

    def write_then_fail(*args):
        create_json(*args)
        raise OSError("stopped")

    source = IncrementalFileSource(spark, tmp_path, job)
    source.deliver(source.rows[0::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "create_json", write_then_fail)
        source.run()
    source.deliver(source.rows)
    check(job, source.run(), awkward)


def test_restart_without_new_changes_scans_no_git_objects(
    spark, tmp_path, written_plans
):
    source = IncrementalFileSource(spark, tmp_path, "stream_leak_alerts")
    source.deliver(source.rows)
    source.run()
    assert "git_objects" in "".join(written_plans)
    written_plans.clear()
    source.run()
    assert not written_plans


@pytest.mark.parametrize("job", ["stream_repo_status", "stream_scan_timeouts"])
def test_micro_batch_does_not_read_stored_history(spark, tmp_path, written_plans, job):
    source = IncrementalFileSource(spark, tmp_path, job)
    source.deliver(source.rows[1:])
    source.deliver(source.rows[:1])
    source.run()
    assert written_plans
    assert not re.search(
        r"Location: .*/out/(?!scan_timeouts/running)", "".join(written_plans)
    )


def test_pre_shuffle_pruning_keeps_last_success_and_later_failures():
    outcomes = ["timeout", "ok"] * 5000 + ["timeout"] * 2
    rows = [("busy", n // 3, n, outcome, n) for n, outcome in enumerate(outcomes)]
    rows += [("never good", 7, n, "timeout", 0) for n in (-1, -2)]
    random.Random(0).shuffle(rows)
    scans_pdf = pd.DataFrame(
        rows, columns=["repo_url", "micros", "scan_id", "outcome", "finding_count"]
    )
    (pruned_pdf,) = monitoring._since_last_success([scans_pdf])
    assert pruned_pdf[["repo_url", "scan_id", "scan_count"]].values.tolist() == [
        ["busy", 10001, 10002],
        ["busy", 10000, 0],
        ["busy", 9999, 0],
        ["never good", -1, 2],
        ["never good", -2, 0],
    ]


def test_finalized_day_is_read_only_when_late_scan_arrives(
    spark, tmp_path, monkeypatch
):
    def make_scan(scan_id, day, hour):
        micros = (day * 24 + hour) * 3600 * 10**6
        return {"scan_id": scan_id, "scanned_at": micros, "clone_status": "timeout"}

    parts_read = []
    original_part = DailyScanStore._part
    monkeypatch.setattr(
        DailyScanStore,
        "_part",
        lambda *args: parts_read.append(args[1:]) or original_part(*args),
    )
    source = IncrementalFileSource(spark, tmp_path, "stream_daily_totals")
    for rows, expected_parts, expected_counts in (
        ([make_scan(1, 0, 0), make_scan(2, 1, 1)], [], []),
        ([make_scan(3, 0, 23), make_scan(1, 0, 0)], [(0, 0)], []),
        ([make_scan(4, 1, 2)], [(0, 0), (0, 1), (1, 0)], [2]),
        ([make_scan(5, 1, 9)], [(0, 1), (2, 1)], [2]),
        ([make_scan(6, 0, 5), make_scan(3, 0, 23)], [(2, 0)], [3]),
    ):
        parts_read.clear()
        source.deliver(rows)
        assert [row[1] for row in source.run()] == expected_counts
        assert sorted(parts_read) == expected_parts
    assert not (tmp_path / "out/daily_totals/progress/state").exists()


def test_timed_out_scan_is_marked_lost_until_late_end_event_arrives(spark, tmp_path):
    def make_timing_event(scan_id, step, seconds):
        return scan_id, step, seconds * 10**6, 0

    source = IncrementalFileSource(spark, tmp_path, "stream_scan_timeouts")
    states = []
    for rows in (
        [
            make_timing_event(1, "scan_start", 0),
            make_timing_event(2, "clone_start", 3500),
        ],
        [make_timing_event(2, "clone_start", 3501)],
        [make_timing_event(1, "scan_end", 10)],
    ):
        source.deliver(rows)
        states += [row[-1] for row in source.run()]
    assert states == ["running", "lost", "finished"]


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job):
    source = IncrementalFileSource(spark, tmp_path, job)
    (tmp_path / f"in/{source.table}.parquet").mkdir()
    assert source.run() == []


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_hit_bursts(spark, str(tmp_path))


def test_long_running_stream_matches_batch_result(spark, awkward, tmp_path):
    hits_df = Tables(spark, awkward.folder).stream("detector_hits")
    burst_stream = detection.hit_bursts(hits_df, str(tmp_path))
    query = burst_stream.follow("1 second")
    try:
        query.processAllAvailable()
        assert_same_rows(burst_stream.read(), EXPECTED["stream_hit_bursts"](awkward))
    finally:
        query.stop()
