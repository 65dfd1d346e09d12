"""Tests for the command-line interface."""

import datetime

import pytest

from seepwatch import cli
from seepwatch.plans import reports, scanning
from tests.plain import EXPECTED
from tests.support import assert_same_rows


def test_options_match_job_signatures():
    parse_args = cli.build_parser().parse_args
    scan_args = parse_args(
        "history_scan in --regions us eu --no-force-scan-all --seed 3".split()
    )
    assert (scan_args.job, scan_args.data_dir, scan_args.mode) == (
        scanning.history_scan,
        "in",
        "deep",
    )
    assert (scan_args.regions, scan_args.force_scan_all, scan_args.seed) == (
        ["us", "eu"],
        False,
        3,
    )
    rollup_args = parse_args(["daily_rollup", "in", "--as-of", "2025-01-02"])
    assert (rollup_args.job, rollup_args.as_of) == (
        reports.daily_rollup,
        datetime.date(2025, 1, 2),
    )
    assert parse_args(["scan_next", "in"]).slots == 1


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job in help_text for job in cli.discover_jobs())


def test_writes_job_result_to_parquet(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    result_path = str(tmp_path / "result")
    cli.main(
        ["pii_findings", awkward.folder, "--result", result_path, "--regions", "eu"]
    )
    expected = [row for row in EXPECTED["pii_findings"](awkward) if row[4] != "us"]
    assert_same_rows(spark.read.parquet(result_path), expected)
