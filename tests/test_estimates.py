"""Tests that approximate results stay within their error bounds."""

import math

import pytest

from seepwatch.plans import detection, results
from tests import awkward_tables
from tests.plain import text
from tests.plain.data import distinct, group_by, merge_rows
from tests.plain.reports import iter_archived_sections
from tests.plain.results import scans
from tests.support import collect_rows, write_tables


@pytest.fixture(params=["awkward", "sample", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data):
    hits_by_key = {("all", "all"): text.hits(data)}
    hits_by_key |= group_by(text.hits(data), lambda hit: ("rule", hit.rule))
    hits_by_key |= group_by(text.hits(data), lambda hit: ("group", hit.rule_group))
    rows = collect_rows(detection.approx_distinct_exposures(spark, data.folder))
    assert sorted(row[:2] for row in rows) == sorted(hits_by_key)
    for grain, name, hit_count, value_count, repo_count in rows:
        hits = hits_by_key[grain, name]
        assert hit_count == len(hits)
        assert value_count == pytest.approx(len(distinct(hits, "value")), rel=0.05)
        assert repo_count == pytest.approx(len(distinct(hits, "repo")), rel=0.05)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data):
    archived = [
        merge_rows(section, scan_date=key[1])
        for key, section in iter_archived_sections(data)
    ]
    valid_scans = [
        s
        for s in scans(data) + archived
        if s.files_scanned and s.scan_duration is not None
    ]
    scans_by_day = group_by(valid_scans, lambda scan: scan.scan_date)
    rows = collect_rows(results.approx_scan_quantiles(spark, data.folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (day, percentile, len(group))
        for day, group in scans_by_day.items()
        for percentile in (50, 90, 99)
    )
    for day, percentile, count, *estimates in rows:
        for estimate, metric in zip(estimates, ("scan_duration", "files_scanned")):
            ranked = enumerate(
                sorted(getattr(scan, metric) for scan in scans_by_day[day]), 1
            )
            rank_errors = [
                abs(rank - count * percentile / 100)
                for rank, v in ranked
                if v == estimate
            ]
            assert min(rank_errors) <= count / 100 + 1


def test_ten_percent_sample_estimates_exposure_rates_within_error_bound(spark, data):
    population = sum(row.state == "readable" for row in text.objects(data).values())
    rows = collect_rows(detection.sampled_exposure_rate(spark, data.folder))
    assert len(rows) == (len(data.detection_rules) if population else 0)
    for rule, reported_population, size, sample_hits, rate in rows:
        hits = [hit for hit in text.hits(data) if hit.rule == rule]
        true_rate = len(distinct(hits, "repo blob_id")) / population
        assert (reported_population, size, rate) == (
            population,
            math.ceil(population / 10),
            sample_hits / size,
        )
        assert (
            abs(rate - true_rate)
            <= 4 * math.sqrt(true_rate * (1 - true_rate) / size) + 3 / size
        )


def test_sample_size_is_exact_with_duplicate_objects(spark, tmp_path):
    objects = [
        ("r", f"b{n}", "blob", 0, awkward_tables.EMAIL.encode()) for n in range(95)
    ]
    unreadable = [
        ("r", f"s{n}", "commit", 0, awkward_tables.EMAIL.encode()) for n in range(50)
    ]
    data = write_tables(
        tmp_path,
        detection_rules=awkward_tables.RULES,
        git_objects=objects * 2 + unreadable,
    )
    rates_df = detection.sampled_exposure_rate(spark, data.folder)
    assert collect_rows(rates_df.where("sample_hits > 0")) == [
        ("email", 95, 10, 10, 1.0)
    ]
