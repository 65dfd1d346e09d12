"""Tests for Arrow-based regex matching and rule validation."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seepwatch.default_rules import DEFAULT_RULES
from seepwatch.functions.matching import locate_matches
from seepwatch.plans import detection, scanning
from seepwatch.rules import InvalidRuleError, Rule, RuleSet
from tests.plain.text import entropy
from tests.support import write_tables

SEARCH_PATTERNS = [
    ("plain", "ab+", 0),
    ("wide", "(?s)é.😀", 0),
    ("echo", "([ab]+)=([ab]+)", 2),
    ("optional", "=(a)?", 1),
    ("edges", r"\b=(b*)\B", 1),
    ("start", r"^(?:x|(a))", 1),
    ("brackets", r"[(\]](?P<name>\(?(a))", 2),
]
BASE_RULE = {
    "rule": "r",
    "rule_group": "secret",
    "base_score": 1.0,
    "confidence": 1.0,
    "suggestion": "",
}


def find_matches_with_re(text):
    for name, pattern, group in SEARCH_PATTERNS:
        for match in re.finditer(pattern, text or "", re.ASCII):
            if match[group]:
                prefix = text[: match.start(group)]
                position = len(prefix) + 1, len(prefix.encode()), prefix.count("\n") + 1
                yield name, *position, match[group], entropy(match[group])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text("aab==(]é😀\n\0 ", max_size=25), max_size=6))
def test_match_positions_agree_with_python_re(texts):
    sliced = pa.array(["ab", *texts, *texts], pa.string())[1:]
    actual = locate_matches(sliced, SEARCH_PATTERNS).to_pylist()
    for text, matches in zip(texts * 2, actual, strict=True):
        expected = sorted(find_matches_with_re(text), key=lambda match: match[1])
        assert [tuple(match.values()) for match in matches] == expected


def test_empty_pattern_list_returns_no_matches():
    assert locate_matches(pa.array(["a", None]), []).to_pylist() == [[], []]


def test_matching_avoids_catastrophic_backtracking():
    assert locate_matches(
        pa.array(["a" * 100_000]), [("r", "(a+)+b", 1)]
    ).to_pylist() == [[]]


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({"pattern": "(unclosed"}, "invalid pattern"),
        ({"pattern": "(?<=a)b"}, "invalid pattern"),
        ({"pattern": ""}, "empty text"),
        ({"pattern": "a*"}, "empty text"),
        ({"pattern": r"\bx?"}, "empty text"),
        ({"pattern": r"x|(?m:^$)"}, "empty text"),
        ({"pattern": "(a)[(]", "value_group": 2}, "no group 2"),
        ({"pattern": "a", "validator": "crc"}, "unknown validator"),
    ],
)
def test_rejects_invalid_rules(fields, complaint):
    with pytest.raises(InvalidRuleError, match=complaint):
        Rule(**BASE_RULE, **fields)


def test_rejects_duplicate_rule_names():
    with pytest.raises(InvalidRuleError, match="twice"):
        RuleSet([Rule(**BASE_RULE, pattern="a"), Rule(**BASE_RULE, pattern="b")])


@pytest.mark.parametrize(
    "job",
    [
        detection.secret_findings,
        detection.pii_findings,
        detection.scrub_objects,
        scanning.history_scan,
        scanning.head_scan,
        scanning.diff_scan,
        scanning.raw_log_scan,
    ],
)
def test_jobs_validate_rules_before_reading_other_tables(spark, tmp_path, job):
    rule = {**BASE_RULE, "pattern": "x*", "value_group": 0, "keywords": []}
    write_tables(tmp_path, detection_rules=[rule])
    for table in ("repo_commits", "file_changes", "git_objects", "log_lines"):
        (tmp_path / f"{table}.parquet").write_text(
            "made up for the test, and not Parquet"
        )
    with pytest.raises(InvalidRuleError):
        job(spark, str(tmp_path))


def test_scan_settings_select_rule_groups():
    def get_rule_groups(**settings):
        return {rule.rule_group for rule in DEFAULT_RULES.for_scan(**settings)}

    assert get_rule_groups() == {"secret", "deep", "any", "us", "eu"}
    assert get_rule_groups(mode="balanced", include_pii=False) == {"secret"}
    assert get_rule_groups(regions=["eu"]) == {"secret", "deep", "any", "eu"}
    with pytest.raises(ValueError, match="unknown mode"):
        get_rule_groups(mode="fast")
