"""Tests that Python worker memory does not grow with batch size. All values are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from seepwatch.functions import batches, rolling
from seepwatch.functions.matching import locate_matches
from seepwatch.plans import scanning
from seepwatch.workflows import findings_store
from tests.awkward_tables import ACCESS_KEYS, RULES
from tests.support import write_tables


def measure_peak_memory(func, texts):
    texts = pa.array(texts)
    func(texts[:1])
    tracemalloc.start()
    try:
        assert len(func(texts)) == len(texts)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_apply_in_slices_preserves_values_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    for texts in (
        [],
        [None],
        ["long enough", None, "", "ab", "cd", "e", "longer than a slice"],
    ):
        assert (
            batches.apply_in_slices(
                lambda batch: batch, pa.array(texts, pa.string())
            ).tolist()
            == texts
        )


def test_matching_and_rolling_hash_memory_does_not_grow_with_batch_size():
    bloom_filter = rolling.BloomFilter(np.zeros(8, np.int64), [8])
    texts = [f"{n} ab {'é' * 500}" for n in range(16_000)]
    for func in (
        lambda batch: locate_matches(batch, [("rule", "ab+", 0)]),
        lambda batch: rolling.marks_of(batch.cast(pa.binary())),
        lambda batch: next(bloom_filter.candidates(iter([batch.cast(pa.binary())]))),
    ):
        assert measure_peak_memory(func, texts) < 1.2 * measure_peak_memory(
            func, texts[:4000]
        )


def test_rule_change_rescan_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    max_bytes = 2 * batches.BATCH_BYTES
    decode = findings_store.scannable_text

    def check_batch_size(record_batches):
        for batch in record_batches:
            if batch.nbytes > max_bytes:
                raise MemoryError(batch.nbytes)
            yield batch

    monkeypatch.setattr(
        findings_store,
        "scannable_text",
        lambda df: decode(df.mapInArrow(check_batch_size, df.schema)),
    )
    content = f"{ACCESS_KEYS[0]}\n{' ' * 1_000_000}".encode()
    tables = write_tables(
        tmp_path,
        detection_rules=RULES,
        repo_commits=[("o/r", "root", 0, [])],
        file_changes=[
            ("o/r", "root", f"f{n}", n, "A", None, f"b{n}") for n in range(40)
        ],
        git_objects=[
            ("o/r", f"b{n}", "blob", len(content), content) for n in range(40)
        ],
    )
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert (
        scanning.rule_change_rescan(spark, tables.folder).first()["findings_after"]
        == 40
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )
