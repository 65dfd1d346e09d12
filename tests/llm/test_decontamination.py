"""Tests for benchmark contamination detection, using a brute-force sliding-window reference."""

import random

import pytest

from seepwatch.llm import decontamination
from seepwatch.llm.decontamination import find_benchmark_passages
from tests.llm.support import (
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    starts = sorted(n for n in hit_positions if n - 1 not in hit_positions)
    ends = sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions)
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return len(words), len(hit_positions), spans, sorted(matched_ids - {None})


def check(spark, rows, items, window=10, ngram_size=5):
    docs = with_conflicting_columns(documents(spark, rows), "n_words", "seeds", "item")
    result = find_benchmark_passages(
        docs,
        with_conflicting_columns(frame(spark, items, ITEMS_SCHEMA)),
        window,
        ngram_size,
    )
    expected = [(doc_id, *brute_force(text, items, window)) for doc_id, text in rows]
    assert sorted(collect_rows(result), key=repr) == sorted(expected, key=repr)
    return expected


@pytest.mark.parametrize(
    ("window", "gram", "vocabulary"), [(10, 5, 3), (6, 1, 4), (4, 4, 9)]
)
def test_small_vocabulary_matches_brute_force(
    spark, many_partitions, window, gram, vocabulary
):
    rng = random.Random(window)
    items = [(n, random_text(rng, rng.randrange(3, 30), vocabulary)) for n in range(12)]
    rows = [(n, random_text(rng, rng.randrange(80), vocabulary)) for n in range(150)]
    expected = check(spark, rows, items, window, gram)
    assert any(0 < n_hit < n_words for _, n_words, n_hit, *_ in expected)


def test_saturated_bitmap_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(0)
    item = random_text(rng, 600)
    rows = [
        (n, f"{random_text(rng, 20)} {' '.join(item.split()[n : 2 * n])}")
        for n in range(30)
    ]
    check(spark, rows, [(1, item)])


def test_handles_partially_overlapping_items(spark, many_partitions):
    rng = random.Random(1)
    passages = [random_text(rng, 12) for _ in range(6)]
    items = [(n or None, " ".join(rng.sample(passages, 2))) for n in range(20)]
    rows = [(n, " ".join(rng.choices(passages, k=n % 4))) for n in range(40)]
    check(spark, rows, items)


def test_repeated_passage_shared_by_all_items_avoids_join_explosion(spark):
    """Joining every occurrence to every item would produce over two billion rows here."""
    instructions = random_text(random.Random(2), 30)
    items = frame(
        spark, [(n, f"{instructions} q{n}") for n in range(10_000)], ITEMS_SCHEMA
    )
    docs = documents(spark, [f"{instructions} pause " * 10_000, "clean"])
    result = find_benchmark_passages(docs, items).selectExpr(
        "n_hit", "size(spans)", "item_ids"
    )
    assert sorted(collect_rows(result)) == [
        (0, 0, []),
        (300_000, 10_000, list(range(10_000))),
    ]


def test_handles_edge_case_rows(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    items = [
        (2, item),
        (2, item),
        (10, item),
        (3, "Élan"),
        (4, None),
        (5, "?!"),
        (None, "no name"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "no-NAME"),
        (3, "élan Élan"),
        (3, "élan Élan"),
        (3, item.upper().replace(" ", "_\n")),
        (4, "one two three four five six seven eight nine"),
        (5, "x " * 200_000 + item),
    ]
    check(spark, rows, items)
    check(spark, rows[:5], [])
    check(spark, [], items)
