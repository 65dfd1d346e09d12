"""Tests for URL filter rules and vocabulary matching. All URLs are synthetic test data."""

import itertools
import random
import re
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from seepwatch.llm.url_filter import classify_urls
from seepwatch.llm.url_vocabulary import (
    DEFAULT_VOCABULARY,
    LONG_TERM_LENGTH,
    expand_term_forms,
)
from tests.llm.labelled_urls import SAFE_URLS, UNSAFE_URLS
from tests.llm.support import collect_by_key, write_table
from tests.support import assert_same_rows, frame, collect_rows


def make_pages_df(spark, urls):
    return frame(spark, list(enumerate(urls)), "page_id bigint, url string")


def test_handles_large_rule_table_with_skewed_host(spark):
    host_expr = "if(id % 3 = 0, 'hot', 'h' || id) || '.example'"
    rules_df = spark.range(0, 600_000, 2).selectExpr(
        "'block' AS verdict", f"{host_expr} AS host", "'/' || id || '/' AS path"
    )
    urls_df = spark.range(90_000).selectExpr(
        "id", f"'http://www.' || {host_expr} || '/' || id || '/x' AS url"
    )
    counts_df = (
        classify_urls(urls_df, rules_df).groupBy("verdict", expr("id % 2")).count()
    )
    assert_same_rows(counts_df, [("block", 0, 45_000), ("allow", 1, 45_000)])


def reference_terms(url_part, is_host):
    """Yield matching terms by looking up every substring of every word.

    The rest of the word must also consist of terms. For strict or long terms in a host,
    this is only required on one side of the match.
    """
    vocabulary = DEFAULT_VOCABULARY
    terms = [
        *vocabulary.fillers,
        *vocabulary.soft,
        *vocabulary.strict,
        *vocabulary.innocent,
    ]
    term_by_form = {form: term for term in terms for form in expand_term_forms(term)}

    def can_segment(text):
        return not text or any(
            text.startswith(form) and can_segment(text[len(form) :])
            for form in term_by_form
        )

    for word in re.findall("[a-z]+", url_part):
        for start, end in itertools.combinations(range(len(word) + 1), 2):
            if (
                term := term_by_form.get(word[start:end])
            ) and word not in vocabulary.innocent:
                sides_valid = [can_segment(word[:start]), can_segment(word[end:])]
                is_distinctive = (
                    term in vocabulary.strict or end - start >= LONG_TERM_LENGTH
                )
                if any(sides_valid) if is_host and is_distinctive else all(sides_valid):
                    yield term


def test_term_scoring_matches_brute_force(spark):
    rng = random.Random(1)
    vocabulary = DEFAULT_VOCABULARY
    tokens = "sex sexy es bet s betting casino free the porn q online pills - - . . 7".split()
    url_parts = [
        ["".join(rng.choices(tokens, k=5)) for _ in range(2)] for _ in range(600)
    ]
    results = collect_by_key(
        classify_urls(make_pages_df(spark, map("x://{0[0]}/{0[1]}".format, url_parts))),
        "page_id",
    )
    for n, (host, path) in enumerate(url_parts):
        host_terms = set(reference_terms(host, True))
        terms = sorted(host_terms.union(reference_terms(path, False)))
        strict = [term.split("/")[0] for term in terms if term in vocabulary.strict]
        soft = [term for term in terms if term in vocabulary.soft]
        weight = sum(vocabulary.soft[term] for term in soft) * (
            1 if host_terms & set(soft) else 0.75
        )
        assert (results[n]["strict_terms"], results[n]["soft_weight"]) == (
            strict,
            weight,
        )
        assert (results[n]["verdict"] == "block") == bool(
            strict or len(soft) > 1 and weight >= 1
        )


def test_precision_and_recall_on_labelled_urls(spark):
    classified_df = classify_urls(make_pages_df(spark, UNSAFE_URLS + SAFE_URLS))
    blocked = {
        url
        for url, verdict in collect_rows(classified_df.select("url", "verdict"))
        if verdict == "block"
    }
    assert mean(url in UNSAFE_URLS for url in blocked) >= 0.9
    assert mean(url in blocked for url in UNSAFE_URLS) >= 0.75


def test_blocks_urls_with_one_strict_or_multiple_soft_terms(spark):
    expected = {
        "http://example.com/XXX/1": "block",
        "http://example.com/?q=%70orn": "block",
        "http://freeporn4u.example.com": "block",
        "http://casino-win.example.com": "block",
        "http://buycheappillsonline.example.com": "block",
        "http://example.com/" + "a/" * 500_000 + "warez": "block",
        "http://pornwhatever.example.com": "block",
        "http://casino.example.com/casino/casino": "allow",
        "http://bet.example.com/bets/betting": "allow",
        "http://college.example.edu/adult-education/online": "allow",
        "http://sex-education.example.org/young-adult/dating": "allow",
        "http://parcels.example.com/track/tracker": "allow",
        "http://milford.example.com/pornpimol": "allow",
        "http://example.com/free/online": "allow",
        "http://sussex.example.com/alphabet/specialist": "allow",
        "http://example.com/sextant/better/xxxl": "allow",
    }
    assert (
        dict(
            collect_rows(
                classify_urls(make_pages_df(spark, expected)).select("url", "verdict")
            )
        )
        == expected
    )
