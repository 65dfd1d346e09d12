"""Tests that triage verdicts reclassify findings as reported or dismissed."""

import datetime

from seepwatch.operators.history import FINDING_KEY
from seepwatch.plans import triage
from tests import awkward_tables
from tests.plain import history
from tests.plain.data import get_fields
from tests.support import assert_same_rows, read_folder_text, write_tables


def test_later_verdict_reclassifies_findings_without_data_loss(
    spark, awkward, tmp_path
):
    findings = history.findings(awkward)
    key_fields = " ".join(FINDING_KEY)
    verdict_key = get_fields(findings[0], "repo filepath value")
    triaged_keys = [
        get_fields(finding, key_fields)
        for finding in findings
        if get_fields(finding, "repo filepath value") == verdict_key
    ]
    tables = awkward_tables.build(seed=0) | {"detector_hits": []}
    output = tmp_path / "out"
    for hit_id, is_real in enumerate([False, True]):
        tables["detector_hits"].append(
            {
                "hit_id": hit_id,
                "repo": verdict_key[0],
                "filepath": verdict_key[1],
                "reported_at": datetime.datetime(2025, 3, 1),
                "hit": {"secret": verdict_key[2]},
                "is_real": is_real,
            }
        )
        data = write_tables(tmp_path / "in", **tables)
        triage.finding_triage(spark, data.folder, output_dir=str(output))
        reported_df, dismissed_df = (
            spark.read.parquet(str(output / name)).select(*FINDING_KEY)
            for name in ("findings_to_report", "dismissed_findings")
        )
        assert_same_rows(dismissed_df, [] if is_real else triaged_keys)
        assert_same_rows(
            reported_df.union(dismissed_df),
            [get_fields(finding, key_fields) for finding in findings],
        )
    sensitive_values = [*awkward_tables.RAW_SENSITIVE_VALUES, findings[0].fingerprint]
    assert not [
        value for value in sensitive_values if value in read_folder_text(output)
    ]
