"""Tests for the corpus pipeline. The toxic text and the secret are synthetic test data."""

import random
import re

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    random_text,
    collect_by_key,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows, frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(0)
BENCHMARK_ITEM = random_text(RNG, 30)
CLEAN_TEXTS = {n: random_text(RNG, 2000) for n in range(10)}
TOXIC, COPY, NEAR_COPY, LEAK, SECRET, NULL, EMPTY = range(10, 17)
TEXTS = CLEAN_TEXTS | {
    TOXIC: f"you 1d10t {random_text(RNG, 50)} moron",
    COPY: CLEAN_TEXTS[3],
    NEAR_COPY: f"{CLEAN_TEXTS[4]} more",
    LEAK: f"{random_text(RNG, 50)} {BENCHMARK_ITEM}",
    SECRET: "the password = hunter2hunter2 stays hidden",
    NULL: None,
    EMPTY: "",
    None: "a row without an id",
}
ROWS = [(n, text, None, "web", len(text or "")) for n, text in TEXTS.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    write_table(path, "labels", frame(spark, [], "doc_id bigint, toxic int"))
    write_table(
        path,
        "benchmark",
        frame(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
    )
    return write_table(
        path, "documents", frame(spark, ROWS + ROWS[:1], DOCUMENTS_SCHEMA)
    )


def test_pipeline_tokenizes_documents_that_pass_all_stages(spark, folder, tables_left):
    result = corpus_pipeline.run(spark, folder)
    assert tables_left() == 1
    expected = [(doc_id, True) for doc_id in (*CLEAN_TEXTS, SECRET, NULL, None)]
    assert_same_rows(result.select("doc_id", "round_trip"), expected)
    redacted_df = documents(spark, [(SECRET, "the password = [REDACTED] stays hidden")])
    tokenized_df = corpus_pipeline.tokenize(spark, redacted_df, folder)
    assert collect_by_key(result)[SECRET] == collect_by_key(tokenized_df)[SECRET]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", {TOXIC}),
        ("near_duplicates", {COPY, NEAR_COPY, EMPTY}),
        ("decontamination", {LEAK}),
        ("secrets", set()),
    ],
)
def test_each_stage_preserves_schema_without_shuffling_text(
    spark, folder, capsys, name, dropped
):
    docs = with_conflicting_columns(
        frame(spark, ROWS, DOCUMENTS_SCHEMA), "document", "score", "secrets", "rejected"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    expected = {
        doc_id: row
        for doc_id, row in collect_by_key(docs).items()
        if doc_id not in dropped
    }
    if name == "secrets":
        expected[SECRET] |= {
            "text": "the password = [REDACTED] stays hidden",
            "n_chars": 38,
        }
    assert result.dtypes == docs.dtypes
    assert collect_by_key(result) == expected
    result.explain()
    assert not re.search(r"Exchange (hash|range)", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("name", "ending"),
    [
        ("toxicity", "you idiot " * 3000),
        ("near_duplicates", "more"),
        ("decontamination", BENCHMARK_ITEM),
    ],
    ids=lambda value: value[:15],
)
def test_filters_long_duplicate_documents_that_differ_only_in_suffix(
    spark, folder, name, ending
):
    long_text = random_text(random.Random(1), 200_000, vocabulary=10**6)
    docs = documents(spark, [(1, long_text), (2, f"{long_text} {ending}")] * 2)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert_same_rows(
        filtered_df, [(1, long_text)] * (1 if name == "near_duplicates" else 2)
    )


def test_redacts_and_tokenizes_long_duplicate_documents_with_conflicting_columns(
    spark, folder
):
    long_text = f"{'acgt' * 100_000} {random_text(random.Random(1), 100_000)} token="
    docs = documents(spark, [(1, f"{long_text}hunter2hunter2")] * 2)
    docs = with_conflicting_columns(
        docs, "redacted", "token_ids", "n_tokens", "round_trip"
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs, folder)
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [(1, f"{long_text}[REDACTED]")] * 2
    )
    tokenized_df = corpus_pipeline.tokenize(spark, redacted_df, folder)
    assert_same_rows(tokenized_df.select("doc_id", "round_trip"), [(1, True)] * 2)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_empty_result(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, frame(spark, [], DOCUMENTS_SCHEMA), folder
    ).isEmpty()
