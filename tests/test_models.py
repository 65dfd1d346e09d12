"""Tests for holdout performance, label leakage, fallback predictions and model persistence."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from seepwatch.models import predictors
from seepwatch.operators.outside_hits import conform_records
from seepwatch.plans import models, triage
from seepwatch.sources.tables import Tables
from tests import awkward_tables
from tests.plain import exposure, history, text
from tests.plain.data import distinct, get_fields, sha256
from tests.plain.results import scans
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    read_folder_text,
    write_tables,
)


def is_held_out(repo):
    return sha256(repo)[0] in "0123"


def auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(differences).mean() + 1) / 2


@pytest.mark.parametrize(
    ("job", "least"),
    [
        (models.false_alarm_model, 0.78),
        (models.leak_risk_model, 0.72),
        (models.scan_timeout_model, 0.85),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(spark, data_root, tmp_path, job, least):
    rows = collect_rows(job(spark, str(data_root / "sf0.1"), output_dir=str(tmp_path)))
    holdout_auc = auc(
        *zip(*[row[-2:] for row in rows if row[-3] and row[-2] is not None])
    )
    assert holdout_auc >= least
    metrics = json.loads((tmp_path / job.__name__ / "quality.json").read_text())
    assert metrics["auc"] == pytest.approx(holdout_auc, abs=0.005)


def test_duration_model_outperforms_median_baseline(spark, sample, tmp_path):
    rows = collect_rows(
        models.scan_duration_model(spark, sample.folder, output_dir=str(tmp_path))
    )
    median = np.median([float(row[2]) for row in rows if not row[1]])
    actual, predicted = np.log1p([(float(row[2]), row[3]) for row in rows if row[1]]).T
    assert abs(actual - predicted).mean() <= 0.6 * abs(actual - np.log1p(median)).mean()

    clone_rows = [("10K", 1), ("2.5G", 1), ("Unknown", None), ("9" * 400 + "T", 0)]
    clones_df = frame(spark, clone_rows, "repo_size string, branches_count bigint")
    model_path = str(tmp_path / "scan_duration_model")
    predicted = collect_rows(predictors.SCAN_SECONDS.predict(clones_df, model_path))
    small, large, unknown, extreme = (row[-1] for row in predicted)
    assert 0 <= small < unknown < large < extreme < np.inf


@pytest.mark.parametrize("data_set", ["awkward", "empty"])
def test_every_row_has_expected_label_and_valid_prediction(spark, request, data_set):
    data = request.getfixturevalue(data_set)
    version_key = "repo commit_id filepath"
    holdout_start = models.HOLDOUT_START_DATE
    leak_keys = distinct(exposure.secrets(data), version_key)
    versions = history.versions(data)
    readable_keys = [
        get_fields(row, version_key)
        for row in versions
        if text.get_git_object(data, row).text
    ]
    labelled_scans = [s for s in scans(data) if s.outcome in ("ok", "scan_timeout")]
    expected = {
        models.false_alarm_model: [
            (r.hit_id, is_held_out(r.repo), r.is_real) for r in data.detector_hits
        ],
        models.leak_risk_model: [
            (*key, is_held_out(key[0]), key in leak_keys) for key in readable_keys
        ],
        models.scan_timeout_model: [
            (s.scan_id, s.scan_date >= holdout_start, s.outcome != "ok")
            for s in labelled_scans
        ],
        models.scan_duration_model: [
            (s.scan_id, s.scan_date >= holdout_start, s.scan_duration)
            for s in labelled_scans
            if s.outcome == "ok" and s.scan_duration > 0
        ],
    }
    for job, expected_rows in expected.items():
        rows = collect_rows(job(spark, data.folder))
        assert_same_rows([row[:-1] for row in rows], expected_rows)
        upper_bound = 1e9 if job is models.scan_duration_model else 1
        assert all(0 <= row[-1] <= upper_bound for row in rows)


def test_holdout_labels_do_not_affect_predictions(spark, sample, tmp_path):
    records = pq.read_table(f"{sample.folder}/detector_hits.parquet").to_pylist()
    flipped = [
        r | {"is_real": not r["is_real"]} if is_held_out(r["repo"]) else r
        for r in records
    ]
    flipped_data = write_tables(tmp_path, detector_hits=flipped[::-1])
    original_scores, flipped_scores = (
        dict(
            collect_rows(
                models.false_alarm_model(spark, data.folder).drop("held_out", "is_real")
            )
        )
        for data in (sample, flipped_data)
    )
    assert original_scores == flipped_scores


@pytest.mark.parametrize(
    ("label", "probability"), [(True, 1.0), (False, 0.0), (None, 0.5)]
)
def test_missing_class_falls_back_to_constant_prediction(
    spark, tmp_path, label, probability
):
    records = [
        (*row[:-1], label) for row in awkward_tables.build(seed=0)["detector_hits"]
    ]
    scored_df = models.false_alarm_model(
        spark, write_tables(tmp_path, detector_hits=records).folder
    )
    assert {row[-1] for row in collect_rows(scored_df)} == {probability}


def test_saved_model_reproduces_scores_and_contains_no_raw_values(
    spark, awkward, tmp_path
):
    scored_df = models.false_alarm_model(
        spark, awkward.folder, output_dir=str(tmp_path)
    )
    records_df = conform_records(
        Tables(spark, awkward.folder)["detector_hits"].distinct()
    )
    rescored_df = predictors.REAL_LEAK.predict(
        records_df, str(tmp_path / "false_alarm_model")
    )
    columns = ["hit_id", "real_probability"]
    assert_same_rows(
        rescored_df.select(*columns), collect_rows(scored_df.select(*columns))
    )
    assert not [
        value
        for value in awkward_tables.RAW_SENSITIVE_VALUES
        if value in read_folder_text(tmp_path)
    ]


def test_false_positive_clusters_identify_distinguishing_features(spark, tmp_path):
    # Synthetic records: false positives are either in fixtures or marked as dummy values.
    templates = [
        ("tests/fixtures/a{}.py", "password = {}", False),
        ("src/b{}.yaml", "password = {}  # Dummy", False),
        ("src/c{}.yaml", "password = {}", True),
        ("tests/d{}.py", "password = {}", True),
    ]
    records = []
    for hit_id in range(160):
        path, context, is_real = templates[hit_id % 4]
        hit = {
            "rule": "password",
            "match": "hunter",
            "context": context.format("hunter"),
        }
        records.append(
            (hit_id, f"o/{hit_id % 7}", None, path.format(hit_id), 0, hit, is_real)
        )
    data_dir = write_tables(tmp_path, detector_hits=records * 2).folder
    clusters_df = triage.false_positive_clusters(
        spark, data_dir, output_dir=f"{data_dir}/out"
    )
    assert sorted(collect_rows(clusters_df.drop("reliability"))) == [
        (0, "*", "**/fixtures/**", "*", 40, 7, 40, 0, True),
        (1, "*", "*", "dummy", 40, 7, 40, 0, True),
    ]
    assert "hunter" not in read_folder_text(tmp_path / "out")


@pytest.mark.parametrize("data_set", ["awkward", "sample", "empty"])
def test_every_false_positive_is_in_exactly_one_cluster(spark, request, data_set):
    data = request.getfixturevalue(data_set)
    sizes = collect_rows(
        triage.false_positive_clusters(spark, data.folder).select("false_alarms")
    )
    assert sum(size for (size,) in sizes) == sum(
        r.is_real is False for r in data.detector_hits
    )
