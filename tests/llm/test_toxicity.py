"""Tests for toxicity scoring and lexicon learning. All insults are synthetic test data."""

import math
import random
import re
import zlib
from statistics import mean

import pyarrow.parquet as pq
import pytest
from seepwatch.llm.toxicity import (
    LENGTH_SMOOTHING,
    STARTER_LEXICON,
    Lexicon,
    normalize_words,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    documents,
    random_text,
    collect_by_key,
    with_conflicting_columns,
    write_table,
)
from tests.support import frame, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    lexicon = Lexicon(
        {"idiot": 1, "loser": 1, "ass": 1, "trash": 1, "shut up": 1}, ["trash can"]
    )
    expected_hits = {
        "You IDIOT.": 1,
        "1d10t and l0s3r and 1oser": 3,
        "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t": 1,
        "id\N{ZERO WIDTH SPACE}iot \N{FULLWIDTH LATIN SMALL LETTER L}oser": 2,
        "a$$ tr@sh @idiot": 3,
        "idiot idiot idiot": 3,
        "shut,\n  up": 1,
        "the class passes 455 idiots": 0,
        "a trash can": 0,
        "trash in a tr4sh-can": 1,
    }
    scored = collect_by_key(
        score_toxicity(documents(spark, expected_hits), lexicon), "text"
    )
    assert {text: row["n_hits"] for text, row in scored.items()} == expected_hits


def test_digit_one_matches_i_or_l_but_letters_are_not_interchangeable(spark):
    expected_hits = {
        "silly little 1diot": 1,
        "s111y 11tt1e 1d1ot": 1,
        "silly little ldiot": 0,
    }
    scored_df = score_toxicity(
        documents(spark, expected_hits), Lexicon({"silly little idiot": 1})
    )
    assert dict(collect_rows(scored_df.select("text", "n_hits"))) == expected_hits


def brute_force(text, lexicon):
    """Return the hit count and density by trying every term at every word position.

    Matches contained in a longer or higher-weighted match are ignored.
    """
    words, matches = normalize_words(text), set()
    for term, weight in {
        **lexicon.weights,
        **dict.fromkeys(lexicon.exceptions, math.inf),
    }.items():
        pattern = re.sub("([il])", r"[\g<1>1]", term).replace("*", r"\w*")
        size = len(term.split())
        for start in range(len(words) - size + 1):
            if re.fullmatch(pattern, " ".join(words[start : start + size])):
                matches.add((start, start + size, weight))
    hit_weights = [
        weight
        for start, end, weight in matches
        if weight < math.inf
        if not any(
            a <= start and end <= b and (b - a, w) > (end - start, weight)
            for a, b, w in matches
        )
    ]
    return len(hit_weights), pytest.approx(
        sum(hit_weights) / (len(words) + LENGTH_SMOOTHING)
    )


def test_scores_match_brute_force_on_random_obfuscated_texts(spark):
    weights = {
        "ill": 1,
        "lil*": 0.5,
        "lilt": 2,
        "ill oil": 4,
        "oil lilt": 8,
        "toil*": 16,
    }
    lexicon = Lexicon(weights, ["oil toil", "toilet"])
    rng = random.Random(4)
    words = "ill 1ll il1 lll lil l1lt 1i1y oil 0i1 OIL \N{CYRILLIC SMALL LETTER O}il toil t01l3t so,"
    texts = [
        " ".join(rng.choices(words.split(), k=rng.randrange(30))) for _ in range(400)
    ]
    scored_df = score_toxicity(documents(spark, texts), lexicon).select(
        "n_hits", "density"
    )
    assert collect_rows(scored_df) == [brute_force(text, lexicon) for text in texts]


def test_word_counts_once_with_highest_matching_weight(spark):
    lexicon = Lexicon({"moro*": 0.25, "moron*": 1, "moronic": 0.5}, ["morocco"])
    scored_df = score_toxicity(
        documents(spark, ["Moronic morose oxymoron, Morocco"]), lexicon
    )
    assert collect_rows(scored_df.select("n_hits", "density")) == [(2, 1.25 / 104)]


def test_scores_reflect_weighted_term_density_over_full_text(spark):
    filler = "plain " * 300_000
    texts = ["you idiot", "what a clown", filler + "idiot", filler + "idiot " * 3000]
    scored = collect_by_key(score_toxicity(documents(spark, texts)))
    assert [scored[n]["rejected"] for n in range(4)] == [True, False, False, True]
    assert scored[1]["density"] == pytest.approx(0.3 / 103)
    assert 0 < scored[2]["score"] < scored[1]["score"] < 0.7 <= scored[0]["score"] <= 1


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "moron"), (3, "moron"), (3, "moron")]
    )
    scored_df = score_toxicity(
        with_conflicting_columns(docs_df, "score", "Density", "rejected")
    )
    assert collect_rows(scored_df.select("doc_id", "n_words", "rejected")) == [
        (1, 0, False),
        (2, 0, False),
        (None, 1, True),
        (3, 1, True),
        (3, 1, True),
    ]
    assert score_toxicity(docs_df.limit(0)).count() == 0
    assert score_toxicity(docs_df, Lexicon({})).where("score <> 0").count() == 0


def make_labelled_rows():
    rng = random.Random(1)
    rows = [(random_text(rng, 120), 0) for _ in range(400)]
    rows += [
        (f"{random_text(rng, 60)} zorp {random_text(rng, 60)} blarg", 1)
        for _ in range(40)
    ]
    rows += [
        (f"{random_text(rng, 60)} garbage {random_text(rng, 60)}", 0) for _ in range(20)
    ]
    return (
        rows
        + [(f"{random_text(rng, 60)} bystander zorp blarg {random_text(rng, 60)}", 1)]
        * 230
    )


def test_learns_discriminative_terms_despite_duplicates(spark):
    rows = make_labelled_rows()
    docs_df = documents(
        spark, [text for text, _ in rows] + [(None, "zorp"), (-1, None)]
    )
    edge_cases = [(None, 1), (-1, 1), (0, None), (1, 0), (10**6, 1)]
    labels_df = frame(
        spark,
        [(n, label) for n, (_, label) in enumerate(rows)] + edge_cases,
        LABELS_SCHEMA,
    )
    lexicon = learn_lexicon(
        with_conflicting_columns(docs_df, "toxic"),
        with_conflicting_columns(labels_df, "text"),
    )
    assert set(lexicon.weights) - set(STARTER_LEXICON.weights) == {"zorp", "blarg"}
    assert "garbage" not in lexicon.weights
    scored = collect_by_key(score_toxicity(docs_df, lexicon))
    assert [scored[n]["rejected"] for n in range(len(rows))] == [
        bool(y) for _, y in rows
    ]


def test_exceeding_max_terms_raises_instead_of_truncating(spark):
    rows = make_labelled_rows()[:460]
    labels_df = frame(
        spark, [(n, label) for n, (_, label) in enumerate(rows)], LABELS_SCHEMA
    )
    with pytest.raises(ValueError, match="max_terms"):
        learn_lexicon(
            documents(spark, [text for text, _ in rows]), labels_df, max_terms=2
        )


def test_near_duplicates_do_not_mask_other_toxic_documents(spark):
    rng = random.Random(3)
    rows = make_labelled_rows()[:460]
    original = [
        *(f"rare{word}" for word in random_text(rng, 120).split()),
        "zorp",
        "blarg",
    ]
    for _ in range(900):
        words = list(original)
        words[rng.randrange(120)] = random_text(rng, 1)
        rows.append((" ".join(words), 1))
    docs_df = documents(spark, [text for text, _ in rows])
    labels_df = frame(
        spark, [(n, label) for n, (_, label) in enumerate(rows)], LABELS_SCHEMA
    )
    scored = collect_by_key(score_toxicity(docs_df, learn_lexicon(docs_df, labels_df)))
    assert [scored[n]["rejected"] for n in range(len(rows))] == [
        bool(y) for _, y in rows
    ]


def test_learns_stem_from_word_forms_that_occur_once(spark):
    rng = random.Random(2)
    texts = [
        f"{random_text(rng, 80)} {f'grum{chr(97 + n)}' if n < 12 else ''}"
        for n in range(200)
    ]
    labels_df = frame(spark, [(n, int(n < 12)) for n in range(200)], LABELS_SCHEMA)
    lexicon = learn_lexicon(documents(spark, texts), labels_df)
    assert score_toxicity(documents(spark, ["quite grumzy"]), lexicon).first().rejected


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)], [(0, 1), (1, 0)]])
def test_returns_starter_lexicon_when_either_class_has_no_words(spark, labels):
    docs_df = documents(spark, ["some words", None])
    assert (
        learn_lexicon(docs_df, frame(spark, labels, LABELS_SCHEMA)) == STARTER_LEXICON
    )
