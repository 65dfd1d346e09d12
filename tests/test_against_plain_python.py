"""Tests for the plain Python reference implementations that deterministic jobs must match."""

import pytest
from seepwatch.cli import discover_jobs
from tests.plain import EXPECTED


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_reference_output_is_non_empty_for_edge_case_tables(awkward, job):
    assert list(EXPECTED[job](awkward))
