"""Tests for finding and redacting known sensitive values in outputs. All values are synthetic."""

import json
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seepwatch import march_2025
from seepwatch.functions import rolling
from seepwatch.operators import known_values
from seepwatch.operators.known_values import KnownValues, with_value_signature
from seepwatch.plans import publishing, scanning, streams, triage
from seepwatch.sources import written_files
from seepwatch.sources.tables import SCHEMAS
from tests.awkward_tables import ACCESS_KEYS, EMAIL, HEX, RULES
from tests.plain.text import gated
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    read_folder_text,
    write_tables,
)

DUPLICATE_SECRET_LINE = f'token = "{HEX}"  # was {HEX}\n'


def make_known_values(spark, values):
    return KnownValues(
        with_value_signature(
            frame(spark, [(value,) for value in values], "value string")
        )
    )


def write_input_tables(data_dir, external_hits=(), **tables):
    records = [
        {"hit_id": n, "hit": {"rule": "outside", "match": value}, "is_real": is_real}
        for n, (value, is_real) in enumerate(external_hits)
    ]
    input_tables = {"detection_rules": RULES, "detector_hits": records, **tables}
    return write_tables(data_dir, **dict.fromkeys(SCHEMAS, []) | input_tables).folder


@pytest.mark.parametrize("filter_words", [16, 1 << 20])
def test_redaction_matches_per_value_search(spark, monkeypatch, filter_words):
    monkeypatch.setattr(known_values, "MAX_FILTER_WORDS", filter_words)
    monkeypatch.setattr(rolling, "_SLAB", 700)
    rng = random.Random(filter_words)

    def generate_text(length):
        return "".join(rng.choices("aab\n\0é😀", k=length))

    long_value = generate_text(3000)
    values = {
        "z",
        "aaa",
        long_value,
        long_value[:-1] + "y",
        *(generate_text(rng.randrange(4, 40)) for _ in range(30)),
    }
    fragments = [
        *values,
        *(value[:-1] for value in values),
        *map(generate_text, range(60)),
    ]
    texts = [
        "",
        "aaaaaaa",
        "zz z",
        *("".join(rng.choices(fragments, k=5)) for _ in range(300)),
    ]
    texts_df = frame(spark, [*enumerate(texts), (-1, None)], "id int, text string")
    redacted_df = make_known_values(spark, [*values, "z", "", None]).redact(
        texts_df, ["id"]
    )
    assert_same_rows(
        redacted_df.select("id", "values_found", "span_count", "text"),
        [
            (-1, 0, 0, None),
            *((n, *gated(text, values)) for n, text in enumerate(texts)),
        ],
    )


def test_neither_values_nor_texts_are_shuffled(spark, settings, written_plans):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    matches_df = make_known_values(spark, [HEX]).occurrences(
        frame(spark, [(1, DUPLICATE_SECRET_LINE)], "id int, text string")
    )
    assert collect_rows(matches_df.select("starts")) == [([9, 58],)]
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", "".join(written_plans)
    )
    assert exchange_inputs
    assert not re.search(r"\b(text|value)#", " ".join(exchange_inputs))


def test_redacts_values_from_other_repositories_and_detectors(
    spark, tmp_path, tables_left
):
    objects = [
        ("o/a", "1", "blob", 0, DUPLICATE_SECRET_LINE.encode()),
        ("o/b", "2", "blob", 0, HEX.encode()),
    ] * 2
    external_hits = [("hunter2", None), ("harmless", False), ("ED!", True)]
    report = ("site", "hunter2.md", "hunter2! is harmless")
    data_dir = write_input_tables(
        tmp_path / "in", external_hits, git_objects=objects, report_files=[report]
    )
    publishing.publish_redacted(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/published")).select("origin", "text"),
        [
            ("o/a", 'token = "REDACTED"  # was REDACTED\n'),
            ("o/b", "REDACTED"),
            ("site", "REDACTED! is harmless"),
        ],
    )
    residual_df = spark.read.parquet(str(tmp_path / "out/still_showing"))
    assert collect_rows(residual_df) == [("report", "site", "REDACTED.md", 1, 1)]
    assert tables_left() == 0


def test_audit_scans_all_file_formats(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(written_files, "PIECE_BYTES", 50)
    key = ACCESS_KEYS[0]
    multiline_value = 'two "quoted"\nlines'
    audit_dir = tmp_path / "shared"
    content = f"{key} {EMAIL}".encode()
    data_dir = write_input_tables(
        tmp_path / "in",
        [(multiline_value, True)],
        git_objects=[("o/a", "1", "blob", 0, content)],
    )
    (audit_dir / "_superseded/deep").mkdir(parents=True)
    (audit_dir / "long.md").write_text(f"{key} and " * 40)
    (audit_dir / "clean.md").write_text(key[:-1])
    (audit_dir / f"_superseded/deep/{key}.json").write_text(
        json.dumps({"context": multiline_value})
    )
    columns = {
        "nested": [[{"note": EMAIL}], None, []],
        "halves": [key[:9], key[9:], None],
    }
    pq.write_table(pa.table(columns), audit_dir / "table.parquet", row_group_size=2)
    publishing.publish_redacted(
        spark, data_dir, output_dir=str(tmp_path / "out"), audit_dirs=[str(audit_dir)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/output_audit")).drop("folder"),
        [
            ("long.md", "aws_access_key", 1, 40),
            ("_superseded/deep/REDACTED.json", "outside", 1, 1),
            ("table.parquet", "email", 1, 1),
        ],
    )


def test_audit_ignores_hits_without_a_value(spark, tmp_path):
    record = {"hit_id": 1, "repo": "o/a", "filepath": "f", "hit": {"rule": "outside"}}
    data_dir = write_input_tables(tmp_path / "in", detector_hits=[record])
    (tmp_path / "shared").mkdir()
    (tmp_path / "shared/result.json").write_text('{"rule": null}')
    assert publishing.output_audit(
        spark, data_dir, audit_dirs=[str(tmp_path / "shared")]
    ).isEmpty()


def test_audit_flags_repeated_value_unless_repeats_are_masked(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in",
        target_repos=[(0, "o/a", "https://host.example/o/a")],
        repo_commits=[("o/a", "c", 0, [])],
        file_changes=[("o/a", "c", "f", 0, "A", None, "1")],
        git_objects=[
            ("o/a", name, "blob", 0, DUPLICATE_SECRET_LINE.encode())
            for name in ("1", "d:f")
        ],
        log_lines=[("o/a", 0, "COMMIT|d|Ada|now"), ("o/a", 1, "M\tf")],
    )
    opt_in_jobs = scanning.history_scan, scanning.head_scan, streams.stream_scan
    always_masking_jobs = (
        scanning.raw_log_scan,
        scanning.incremental_scan,
        triage.finding_triage,
    )
    scanning.history_scan(spark, data_dir, output_dir=str(tmp_path / "out/hits_only"))
    for job in (*opt_in_jobs, *always_masking_jobs, march_2025.rotation_scan_runs):
        options = {"mask_repeats": True} if job in opt_in_jobs else {}
        job(spark, data_dir, output_dir=str(tmp_path / "out" / job.__name__), **options)
        output_text = read_folder_text(tmp_path / "out" / job.__name__)
        assert "# was " in output_text and HEX not in output_text
    (record,) = publishing.output_audit(
        spark, data_dir, audit_dirs=[str(tmp_path / "out")]
    ).collect()
    assert record.file.startswith("hits_only/findings/") and record.rule == "hex_token"
