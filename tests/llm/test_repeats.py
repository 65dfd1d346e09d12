"""Tests for byte-level substring deduplication, using a reference that tracks every seen window."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seepwatch.llm import repeats
from seepwatch.llm.prefix_free import ParsedPassages, PrefixFreeParser
from seepwatch.llm.repeats import remove_repeats
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import collect_rows


def brute_force(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def check(spark, texts, window=100):
    docs = documents(spark, list(texts.items())).repartition(3)
    assert sorted(collect_rows(remove_repeats(docs, window))) == list(
        brute_force(texts, window)
    )


@pytest.mark.parametrize(
    ("window", "remembered"),
    [
        *((window, repeats.REMEMBERED) for window in (1, 9, 14, 100)),
        (14, 16),
        (100, 64),
    ],
)
def test_deduplicates_random_substrings_with_small_chunks_and_buckets(
    spark, monkeypatch, many_partitions, window, remembered
):
    monkeypatch.setattr(repeats, "REMEMBERED", remembered)
    monkeypatch.setattr(repeats, "STRETCH_BYTES", 700)
    monkeypatch.setattr(repeats, "BUCKET_ENTRIES", 40)
    rng = random.Random(window)
    source = "".join(rng.choices("ab\0é", k=12 * window))

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(3 * window)]

    ids = rng.sample(range(-500, 500), 200)
    check(
        spark,
        {n: "".join(sample_substring() for _ in range(rng.randrange(6))) for n in ids},
        window,
    )


def test_handles_boilerplate_line_shared_across_documents(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_ENTRIES", 50)
    rng = random.Random(0)
    line = random_text(rng, 40)[:95]
    check(
        spark,
        {n: f"{random_text(rng, 30)}{line}{random_text(rng, 30)}" for n in range(400)},
    )


def get_routed_uses(spark, rows):
    texts_df = (
        documents(spark, rows)
        .coalesce(1)
        .selectExpr("doc_id AS id", "binary(text) AS text")
    )
    return repeats._routed_uses(texts_df, 100)


def test_task_emits_few_rows_per_shuffle_key_for_frequent_passages(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH_BYTES", 2000)
    rng = random.Random(0)
    line = random_text(rng, 40)[:95]
    duplicate = random_text(rng, 80)
    texts = [
        f"{random_text(rng, 30)}{line}{random_text(rng, 30)}" if n % 3 else duplicate
        for n in range(900)
    ]
    assert (
        get_routed_uses(spark, texts)
        .groupBy("trigger", "salt")
        .count()
        .where("count > 3")
        .isEmpty()
    )


def test_task_output_is_independent_of_input_order(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH_BYTES", 700)
    rng = random.Random(0)
    rows = list(enumerate([random_text(rng, 80) for _ in range(10)] * 3))
    assert collect_rows(get_routed_uses(spark, rows)) == collect_rows(
        get_routed_uses(spark, rows[::-1])
    )


def test_handles_window_boundaries_and_periodic_or_long_texts(spark):
    rng = random.Random(1)
    passage = random_text(rng, 60)[:100]
    long_text = random_text(rng, 150_000)
    texts = [
        passage[:50],
        passage[50:],
        passage,
        f"<{passage[:99]}>",
        f"<{passage}>",
        "a" * 100,
    ]
    texts += [
        "a" * 30_000,
        "abc" * 500,
        long_text + long_text[:5000],
        long_text[300_000:300_200],
    ]
    check(spark, dict(enumerate(texts)))


def test_handles_edge_case_rows(spark):
    text = random_text(random.Random(2), 100)
    rows = [
        (1, None),
        (2, ""),
        (None, text),
        (3, text),
        (3, text),
        (4, text),
        (4, "less"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "kept", "passage")
    expected = brute_force({1: None, 2: "", 3: text, 4: text}, 100)
    assert sorted(collect_rows(remove_repeats(docs))) == list(expected)
    check(spark, {})


def test_duplicates_extend_parse_but_not_dictionary():
    passage = random_text(random.Random(3), 60)[:140].encode()
    single, duplicated = (
        ParsedPassages(pa.array([passage] * n), np.full(n, 40), 100) for n in (1, 500)
    )
    assert duplicated.dictionary == single.dictionary
    assert duplicated.parse.tolist() == single.parse.tolist() * 500
    first, *rest = single.dictionary.take(single.parse).to_pylist()
    assert first + b"".join(phrase[4:] for phrase in rest) == passage


def test_trigger_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_routed_uses = repeats._routed_uses
    rng = random.Random(4)
    monkeypatch.setattr(
        repeats,
        "_routed_uses",
        lambda *args: original_routed_uses(*args).withColumn("trigger", lit(0)),
    )
    check(spark, dict(enumerate([random_text(rng, 60) for _ in range(20)] * 2)))


def test_periodic_text_emits_few_rows(spark):
    assert get_routed_uses(spark, ["a" * 100_000, "abcdefg" * 20_000]).count() < 500


PIECES = st.lists(
    st.sampled_from(["a", "b", "the quick ", "brown fox ", "\0\0"]), min_size=60
)


@given(
    st.text("ab", min_size=60, max_size=300) | PIECES.map("".join), st.integers(1, 60)
)
@settings(deadline=None)
def test_phrases_cover_each_window_once_and_suffix_order_groups_equal_windows(
    text, window
):
    data = text.encode()
    has_window = np.ones(len(data) - window + 1, bool)
    phrases = PrefixFreeParser(window, len(data)).parse(
        np.frombuffer(data, np.uint8), has_window
    )
    passages = [
        data[s : s + n + window - 1] for s, n in zip(phrases.starts, phrases.windows)
    ]
    parsed = ParsedPassages(pa.array(passages), phrases.trigger_offsets, window)
    assert (
        len(set(zip(parsed.ranks(), passages)))
        == len(set(parsed.ranks()))
        == len(set(passages))
    )
    rows, offsets, is_group_start = parsed.suffix_order(np.arange(len(passages)))
    starts = (phrases.starts[rows] + offsets).tolist()
    windows = [data[start : start + window] for start in starts]
    assert sorted(starts) == list(range(len(has_window)))
    assert is_group_start.tolist() == [
        a != b for a, b in zip([None, *windows], windows)
    ]
    assert is_group_start.sum() == len(set(windows))
