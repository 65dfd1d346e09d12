"""Tests for count automata and collocation mining, using Counter-based reference results."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seepwatch.llm import collocations, prefix_ranges
from seepwatch.llm.automata import Arcs, Automaton, Tree, union
from seepwatch.llm.collocations import find_collocations
from tests.llm.support import ascii_lower, random_text, with_conflicting_columns
from tests.support import assert_same_rows, frame

TEXTS_SCHEMA = "lang string, text string"
SEQUENCES = st.lists(
    st.sampled_from([b"", b"a", b"ab", b"b\0", b"\xff"]), min_size=1, max_size=3
)
COUNTS = st.dictionaries(SEQUENCES.map(tuple), st.sampled_from([1, 2, 300, 2**55 + 1]))


def brute_force(rows, max_words=3, min_count=10, subsumption_percent=50, limit=2000):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[start:] for start in range(size)))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts_by_lang.items():
        total_words = sum(count for ngram, count in freq.items() if len(ngram) == 1)
        frequent = {
            ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram in frequent
            for end in range(len(ngram) + 1)
            for start in range(end)
            if end - start < len(ngram)
            and 100 * freq[ngram] >= subsumption_percent * freq[ngram[start:end]]
        }
        scored = []
        for ngram in frequent - subsumed:
            splits = [
                (k, freq[ngram[:k]], freq[ngram[k:]]) for k in range(1, len(ngram))
            ]
            score, _, *split_counts = min(
                (10**6 * freq[ngram] ** 2 // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (" ".join(ngram), freq[ngram], *split_counts, total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:limit], 1))


def build_tree(counts):
    words = [word for sequence in counts for word in (*sequence, b"", b"")[:3]]
    lengths = np.array(list(map(len, counts)), int)
    weights = np.array(list(counts.values()), int)
    paths, active = [], np.arange(len(counts))
    for depth in range(3):
        continuing = np.flatnonzero(lengths[active] > depth)
        active = active[continuing]
        final_weights = weights[active] * (lengths[active] == depth + 1)
        paths.append(Arcs(continuing * bool(depth), 3 * active + depth, final_weights))
    return Tree.build(pa.array(words, pa.large_binary()), paths)


def round_trip_automaton(tree):
    return Automaton.from_bytes(tree.minimized().to_bytes())


def entries_to_dict(entries):
    result = {}
    for words, *weights in entries:
        rows = zip(*(column.to_pylist() for column in words))
        result.update(zip(rows, zip(*(column.tolist() for column in weights))))
    return result


def get_tree_counts(tree):
    return {
        words: weight
        for words, (weight,) in entries_to_dict(
            round_trip_automaton(tree).entries()
        ).items()
    }


@settings(deadline=None, max_examples=300)
@given(COUNTS, COUNTS, st.lists(SEQUENCES.map(tuple), max_size=5).map(sorted))
def test_automata_behave_like_counters(first, second, bounds):
    left = round_trip_automaton(build_tree(first))
    right = round_trip_automaton(build_tree(second))
    merged = union([left, right])
    total = Counter(first) + Counter(second)
    assert get_tree_counts(merged) == total
    assert get_tree_counts(union([left, right], np.maximum)) == Counter(
        first
    ) | Counter(second)
    assert get_tree_counts(merged.at_least(3)) == {
        words: n for words, n in total.items() if n >= 3
    }
    assert entries_to_dict(left.compose(right)) == {
        w: (first[w], second[w]) for w in first if w in second
    }
    expected_ranges = defaultdict(dict)
    for words, count in total.items():
        expected_ranges[sum(bound <= words for bound in bounds)][words] = count
    assert {
        range_id: get_tree_counts(subtree) for range_id, subtree in merged.split(bounds)
    } == expected_ranges


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(SEQUENCES, max_size=25), min_size=1, max_size=4),
    st.lists(SEQUENCES.map(tuple), max_size=5).map(sorted),
    st.integers(1, 5),
)
def test_pruning_keeps_frequent_sequences_for_any_range_bounds(
    shards, bounds, min_count
):
    total, ranges, actual = Counter(), defaultdict(list), {}
    for shard in shards:
        counts = Counter(
            tuple(words[: n + 1]) for words in shard for n in range(len(words))
        )
        total += counts
        for range_id, subtree in build_tree(counts).split(bounds):
            ranges[range_id].append(round_trip_automaton(subtree))
    for automata in ranges.values():
        actual |= get_tree_counts(union(automata, floor=min_count).at_least(min_count))
    assert actual == {
        words: count for words, count in total.items() if count >= min_count
    }


def test_union_does_not_expand_infrequent_prefixes():
    counts = {(b"rare",): 2, (b"rare", b"x"): 2, (b"common",): 3, (b"common", b"y"): 1}
    merged = union([round_trip_automaton(build_tree(counts))] * 2, floor=5)
    assert get_tree_counts(merged) == {
        (b"rare",): 4,
        (b"common",): 6,
        (b"common", b"y"): 2,
    }


def test_identical_suffixes_share_states():
    letters = [bytes([letter]) for letter in b"abcdef"]
    automaton = round_trip_automaton(
        build_tree({(a, b, c): 1 for a in letters for b in letters for c in letters})
    )
    assert [layer.fan_out.tolist() for layer in automaton.layers] == [[6], [6], [6]]


@pytest.mark.parametrize("max_words, fan_out", [(2, 128), (3, 3), (4, 4)])
def test_multi_stage_range_partitioning_matches_brute_force(
    spark, monkeypatch, max_words, fan_out
):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 4000)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 5000)
    monkeypatch.setattr(prefix_ranges, "FAN_OUT", fan_out)
    rng = random.Random(max_words)
    fragments = [
        "of the",
        "of the",
        "New York City Hall",
        "new york",
        "ha ha ha ha",
        ".",
        "\n",
    ]

    def make_text():
        return " ".join(
            f"{rng.choice(fragments)} {random_text(rng, rng.randrange(4), 30)}"
            for _ in range(9)
        )

    rows = [(rng.choice(["en", "en", "de", None]), make_text()) for _ in range(500)]
    result = find_collocations(frame(spark, rows, TEXTS_SCHEMA), max_words, 3, 40, 150)
    assert_same_rows(result, brute_force(rows, max_words, 3, 40, 150))


def test_handles_edge_case_rows(spark, tables_left):
    rows = [
        (None, None),
        ("en", ""),
        ("xx", " .\t"),
        ("", "a\tb\x0bc d\re"),
        ("yy", "lonely"),
    ] * 10
    rows += [(None, "Ä b, z\0 😀; z\0 ￿"), ("und", "Ä B! z\0 😀? z\0 ￿: ä b")] * 5
    rows += [("en", "la " * 300_000), ("en", f"{'x' * 100_000} y. " * 10)]
    docs = with_conflicting_columns(
        frame(spark, rows, TEXTS_SCHEMA), "phrase", "score", "rank", "a", "n"
    )
    assert_same_rows(find_collocations(docs), brute_force(rows))
    assert tables_left() == 1


def test_ranks_skewed_language_in_balanced_partitions(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(collocations, "HEAT_SIZE", 100)
    rows = [
        ("en" if n % 50 else "de", f"phrase {n}", n % 3, n % 7) for n in range(1000)
    ]
    scored_df = frame(spark, rows, "lang string, phrase string, a bigint, score bigint")
    rows.sort(key=lambda row: (-row[3], -row[2], row[1]))
    expected = [
        (lang, rank, *row[1:])
        for lang in ("de", "en")
        for rank, row in enumerate([row for row in rows if row[0] == lang][:25], 1)
    ]
    assert_same_rows(collocations._top_phrases_per_language(scored_df, 25), expected)
    assert "direct_shuffle_partition_id" in written_plans[0]
    assert "hashpartitioning" not in written_plans[0]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 7
    left = 10**14 + 1
    right = 10**13 + 9
    phrases = frame(
        spark, [("en", "x y", count)], "lang string, phrase string, a bigint"
    )
    parts = [
        ("en", "x", count, left),
        ("en", "y", count, right),
        ("en", "", count, 10**15),
    ]
    parts = frame(
        spark, parts, "lang string, phrase string, longer bigint, count bigint"
    )
    assert collocations._score_phrases(
        phrases, parts, 50
    ).first().score == 10**6 * count * count // (left * right)


@pytest.mark.parametrize("rows", [[], [("en", None)], [("en", "too rare")]])
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    result = find_collocations(frame(spark, rows, TEXTS_SCHEMA))
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert result.isEmpty()
