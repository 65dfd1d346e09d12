"""Tests for which inputs affect mask output, and for complete masking of very large texts.

All keys and addresses are synthetic.
"""

import pytest

from seepwatch.default_rules import DEFAULT_RULES
from seepwatch.functions.masks import RedactionMask, SyntheticMask, create_mask, shape
from seepwatch.operators.detection import detect
from seepwatch.operators.masking import SMALL_HIT_COUNT
from seepwatch.plans import detection, scanning
from tests import awkward_tables
from tests.awkward_tables import HEX, KEY_START, RAW_SENSITIVE_VALUES
from tests.plain import EXPECTED
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    frame,
    collect_rows,
    read_folder_text,
    write_tables,
)


def masked(spark, texts, mask):
    hits_df = detect(
        frame(spark, [(text,) for text in texts], "text string"), DEFAULT_RULES, mask
    )
    return collect_rows(hits_df.select("masked_match", "context"))


def test_synthetic_mask_depends_only_on_seed_position_and_shape(spark):
    baseline, same_shape, shifted = masked(
        spark,
        ["to Ab1@cd.example", "to Zy9@xw.invalid", " to Ab1@cd.example"],
        SyntheticMask(),
    )
    assert baseline == same_shape
    assert baseline[0] != shifted[0]
    assert baseline[1] == f"to {baseline[0]}"
    assert masked(spark, ["to Ab1@cd.example"], SyntheticMask()) == [baseline]
    assert masked(spark, ["to Ab1@cd.example"], SyntheticMask(seed=1)) != [baseline]


def test_synthetic_mask_changes_one_character_on_collision_with_input(spark):
    ((synthetic, line),) = masked(
        spark, ["call +1 (555) 555-0100 or .a@b.example"], SyntheticMask()
    )[1:]
    ((remasked, context),) = masked(spark, [line], SyntheticMask())[-1:]
    assert sum(a != b for a, b in zip(synthetic, remasked, strict=True)) == 1
    assert context.endswith(remasked)


def test_synthetic_mask_uses_all_letters_and_digits(spark):
    (synthetic,) = evaluate_expression(
        spark, SyntheticMask().value("x", "1"), ["aA0" * 1000]
    )
    assert len(set(synthetic)) == 62


def test_mask_modes():
    assert create_mask("redact") == RedactionMask()
    with pytest.raises(ValueError, match="unknown mask mode"):
        create_mask("none")


@pytest.mark.parametrize("separator", ["\n", " "])
def test_masks_every_value_in_large_dump(spark, separator):
    dump = separator.join(f"é{n} user{n}@host.example" for n in range(100_000))
    for mask in (SyntheticMask(), RedactionMask()):
        hits = masked(spark, [dump], mask)
        assert len(hits) == 100_000
        assert not any("host.example" in context for _, context in hits)


def test_large_unterminated_key_is_fully_masked(spark):
    texts_df = spark.range(1).selectExpr(
        f"concat('{KEY_START}', repeat('aé😀\\n', 3000000)) AS text"
    )
    hits_df = detect(texts_df, DEFAULT_RULES, SyntheticMask())
    is_masked_expr = (
        f"{shape('masked_match')} = {shape('value')} AND masked_match <> value"
    )
    assert collect_rows(hits_df.selectExpr("match_length", is_masked_expr)) == [
        (len(KEY_START) + 12_000_000, True)
    ]


def test_bulk_search_for_unmasked_values_matches_per_value_search(spark, tmp_path):
    addresses = " ".join(f"user{n}@host.example" for n in range(SMALL_HIT_COUNT))
    content = (
        f'token = "{HEX}" also bare {HEX} {addresses} {KEY_START} {addresses[:-9]} '
    )
    content += "é" * 5000
    data = write_tables(
        tmp_path,
        detection_rules=awkward_tables.RULES,
        git_objects=[("r", "b", "blob", 0, content.encode())],
    )
    assert_same_rows(
        detection.leak_audit(spark, data.folder), EXPECTED["leak_audit"](data)
    )


@pytest.mark.parametrize(
    "job",
    [
        detection.scrub_objects,
        scanning.history_scan,
        scanning.head_scan,
        scanning.diff_scan,
        scanning.raw_log_scan,
        scanning.incremental_scan,
    ],
)
def test_output_contains_no_raw_sensitive_values(spark, awkward, tmp_path, job):
    assert job(spark, awkward.folder, output_dir=str(tmp_path)).count()
    output_text = read_folder_text(tmp_path)
    assert not [value for value in RAW_SENSITIVE_VALUES if value in output_text]


def test_scan_settings_filter_findings(spark, awkward):
    findings_df = scanning.history_scan(
        spark, awkward.folder, mode="balanced", regions=["us"], mask_mode="redact"
    )
    assert collect_rows(findings_df.select("masked_match").distinct()) == [
        ("REDACTED",)
    ]
    excluded_rules = ("high_entropy", "iban", "no_keywords")
    expected = [
        row[:5]
        for row in EXPECTED["history_scan"](awkward)
        if row[3] not in excluded_rules
    ]
    assert_same_rows(findings_df.select(*findings_df.columns[:5]), expected)


def test_keyword_filtered_count_matches_scan_mode_comparison(spark, sample):
    counts = {row[:2]: row[2] for row in EXPECTED["scan_mode_comparison"](sample)}
    filtered_df = detection.secret_findings(spark, sample.folder, force_scan_all=False)
    assert filtered_df.count() == counts["deep", False] < counts["deep", True]
