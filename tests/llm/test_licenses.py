"""Tests for license signature matching and overlap resolution."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from seepwatch.llm.license_signatures import SIGNATURES, Signature
from seepwatch.llm.licenses import find_licenses
from tests.llm.support import (
    documents,
    collect_by_key,
    with_conflicting_columns,
    split_words,
    write_table,
)
from tests.support import collect_rows

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice."""
NO_ENDORSEMENT = (
    " 3. The name of the author may not be used to endorse or promote products."
)
ADVERTISING = " All advertising materials must display an acknowledgement."


def test_assigns_most_specific_label_to_each_notice(spark):
    expected = {
        "Released under the MIT License.": ["mit"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2"],
        "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc-sa",
        ],
        "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
        "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        """the GNU General Public License as published by the Free Software Foundation; either
        # version 2 of the License, or (at your option) any later version.""": [
            "gpl-2-or-later"
        ],
        "Dual: MPL-2.0 OR GPLv3": ["gpl-3", "mpl-2"],
        "Tous droits réservés.": ["all-rights-reserved"],
        BSD_2: ["bsd-2-clause"],
        BSD_2 + NO_ENDORSEMENT: ["bsd-3-clause"],
        BSD_2 + ADVERTISING + NO_ENDORSEMENT: ["bsd-4-clause"],
        "Er kommt mit dem Apache 2 Server; submit license plates by noon.": [],
    }
    result = find_licenses(documents(spark, expected))
    assert dict(collect_rows(result.select("text", "labels"))) == expected


def test_labels_every_operand_of_spdx_expression(spark):
    expected = {
        "MIT OR Apache-2.0": ["apache-2", "mit"],
        "Apache-2.0 OR MIT */ and then code": ["apache-2", "mit"],
        "GPL-2.0+": ["gpl-2-or-later"],
        "((GPL-2.0-only WITH Linux-syscall-note) or BSD-3-Clause)": [
            "bsd-3-clause",
            "gpl-2",
            "linux-syscall-note",
        ],
        "Zlib AND (CC-BY-SA-4.0 OR LGPL-2.1-or-later)": [
            "cc-by-sa",
            "lgpl-2.1-or-later",
            "zlib",
        ],
        "MIT-0\nor else": ["mit-0"],
        "\nThis is GPLv3+.": ["gpl-3-or-later"],
    }
    texts = [f"/* é SPDX-License-Identifier: {expression}" for expression in expected]
    rows_by_id = collect_by_key(find_licenses(documents(spark, texts)))
    assert {
        expression: rows_by_id[n]["labels"] for n, expression in enumerate(expected)
    } == expected
    assert [(d["start"], d["end"]) for d in rows_by_id[2]["detections"]] == [(4, 7)]


def brute_force(words):
    """Match all signatures at each word with no keyword prefilter and resolve overlaps pairwise."""
    by_priority = sorted(SIGNATURES, key=lambda signature: -signature.priority)
    matches = []
    for rank, signature in enumerate(by_priority):
        pattern = re.compile(f"(?:{signature.pattern}) ")
        for start in range(len(words)):
            if match := pattern.match(" ".join([*words[start:], ""])):
                matches.append((rank, start, start + match[0].count(" ")))
    detections = []
    for rank, start, end in sorted(matches):
        subsumed = (
            a <= start and end <= b and (a - b, n) < (start - end, rank)
            for n, a, b in matches
        )
        if not any(subsumed) and not any(
            a < end and start < b for a, b, _ in detections
        ):
            detections.append((start, end, by_priority[rank].label))
    return sorted(detections)


def test_random_notices_match_brute_force(spark):
    parts = "gnu general public license|lesser|gnu|version 2|v3|0|or later|mit|license|apache|2|cc by"
    parts += "|nc|sa|creative commons attribution|bsd|3 clause|under the|gpl|all rights reserved"
    rng = random.Random(1)
    texts = [" ".join(rng.choices(parts.split("|"), k=14)) for _ in range(150)]
    rows_by_id = collect_by_key(find_licenses(documents(spark, texts)))
    for n, text in enumerate(texts):
        detections = [
            (d["start"], d["end"], d["label"]) for d in rows_by_id[n]["detections"]
        ]
        assert detections == brute_force(split_words(text))


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    signatures = [
        Signature("low", "b", "a b", 0.1),
        Signature("high", "b", "b c", 0.9),
        Signature("second", "c", "c d", 0.9),
        Signature("wide", "b", "b c e", 0.2),
        Signature("gated", "key", "f", 1.0),
    ]
    expected = {"a b c": ["high"], "b c d": ["high"], "b c e": ["wide"]}
    expected |= {"f": [], "f key": ["gated"]}
    result = find_licenses(documents(spark, expected), signatures=signatures)
    assert dict(collect_rows(result.select("text", "labels"))) == expected


@pytest.mark.parametrize("signature", SIGNATURES, ids=lambda signature: signature.label)
@given(st.data())
@settings(max_examples=8, deadline=None, database=None)
def test_keyword_prefilter_has_no_false_negatives(signature, data):
    alphabet = st.sampled_from(
        sorted(set(re.sub(r"[^\w ]", "", signature.pattern) + "1234 "))
    )
    text = data.draw(
        st.from_regex(signature.pattern, fullmatch=True, alphabet=alphabet)
    )
    assert signature.keyword in text.split()
    assert split_words(text) == text.split(" ")


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "wtfpl"),
        (None, "wtfpl"),
        (3, "x " * 10**6 + "GPLv2"),
    ]
    result = find_licenses(
        with_conflicting_columns(
            documents(spark, rows), "labels", "score", "detections"
        )
    )
    assert collect_rows(
        result.selectExpr("n_words", "detections.start", "labels", "score")
    ) == [
        (0, [], [], 0.0),
        (0, [], [], 0.0),
        (1, [0], ["wtfpl"], 0.6),
        (1, [0], ["wtfpl"], 0.6),
        (10**6 + 1, [10**6], ["gpl-2"], 0.8),
    ]
    assert find_licenses(documents(spark, [])).count() == 0
