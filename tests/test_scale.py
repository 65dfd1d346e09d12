"""Tests for query plan properties that affect performance on large or skewed data."""

import re

import pytest

from seepwatch.functions.masks import SyntheticMask
from seepwatch.march_2025 import LAST_DAY
from seepwatch.operators import history
from seepwatch.operators.joins import skew_join
from seepwatch.plans import catalog, results, rotation, scanning, streams
from seepwatch.sources.tables import Tables


def get_query_plan(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def no_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_history_scan_runs_udf_once_and_shuffles_no_raw_text(
    spark, sample, capsys, no_broadcasts
):
    tables = Tables(spark, sample.folder)
    findings_df = history.history_scan(
        tables.commits,
        tables.changes,
        tables["git_objects"],
        tables.rules,
        SyntheticMask(),
    )
    plan = get_query_plan(findings_df, capsys)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs
    assert not re.search(r"\b(content|text|hits|value)#", " ".join(shuffle_inputs))


@pytest.mark.parametrize(
    "job",
    [
        rotation.scan_next,
        scanning.raw_log_scan,
        scanning.incremental_scan,
        streams.stream_leak_alerts,
    ],
)
def test_partial_scan_pushes_repo_filter_down_to_parquet(
    spark, sample, tmp_path, written_plans, job
):
    if job is scanning.incremental_scan:
        scanning.rule_change_rescan(spark, sample.folder, output_dir=str(tmp_path))
        written_plans.clear()
    job(spark, sample.folder, output_dir=str(tmp_path))
    scans = re.findall(r"git_objects\.parquet\]\n(.*)", "".join(written_plans))
    assert scans
    assert all(
        re.search(r"PushedFilters: .*(In|EqualTo)\(repo", scan) for scan in scans
    )


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(
    spark, capsys, settings, no_broadcasts
):
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    settings("spark.sql.shuffle.partitions", "100")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = df.groupBy("key").count()
    regular_join_df = df.join(counts_df, "key")
    skew_join_df = skew_join(df, counts_df, "key")
    for joined_df, expect_split in ((regular_join_df, False), (skew_join_df, True)):
        aggregated_df = (
            joined_df.groupBy("key").sum("id", "count").where("`sum(count)` > 1")
        )
        assert len(aggregated_df.collect()) == 1
        assert (
            "skew=true" in get_query_plan(aggregated_df, capsys, "simple")
        ) == expect_split


def test_daily_totals_pushes_date_filter_down_to_parquet(spark, sample, capsys):
    plan = get_query_plan(
        results.daily_totals(spark, sample.folder, as_of=LAST_DAY), capsys
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(scanned_at", plan)
    assert plan.count("parseJson") == 1


def test_ranking_applies_partial_window_group_limit_before_shuffle(
    spark, sample, capsys
):
    plan = get_query_plan(catalog.search_repos(spark, sample.folder), capsys, "simple")
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)
