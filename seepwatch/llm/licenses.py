"""Detect licenses in text using priority-ordered signature rules."""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seepwatch.llm.frames import annotate, utf8_bytes
from seepwatch.llm.license_expressions import KEYWORDS, find_operands
from seepwatch.llm.license_signatures import SIGNATURES, Signature
from seepwatch.llm.words import split_words

PHRASE_PRIORITY = 0.8
# License expression operands are exact matches, so they take precedence over all signatures.
_OPERAND_RULE, _OPERAND_PRIORITY = -1, 1.0

_RESULT_SCHEMA = """n_words bigint,
    detections array<struct<start bigint, end bigint, label string, priority double,
        is_phrase boolean>>"""

# (start byte offset, end byte offset, rule index)
_Match = tuple[int, int, int]


def find_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] | None = None,
    signatures: Sequence[Signature] = SIGNATURES,
    text_column: str = "text",
) -> DataFrame:
    """Detect licenses and add `n_words`, `detections`, sorted `labels` and `score` (max priority).

    A signature runs only on texts containing its keyword. Matches nested in a longer match are
    dropped, such as `CC BY-NC` in `CC BY-NC-SA`. Remaining overlaps are resolved by highest
    priority, then by signature order. `phrases` maps custom phrases to labels; every occurrence is
    reported with `is_phrase` set, regardless of overlaps. Each operand of an SPDX expression
    matches with the highest priority, and a plus sign after a version means "or later".

    Detections are sorted, with `start` and exclusive `end` as zero-based word offsets (see
    `split_words`). Output columns overwrite columns of the same name; all others are preserved.
    Each row is scanned independently and without truncation, so duplicate rows get identical
    results and empty input yields empty output. Null or empty text has no words and scores 0.
    """
    annotated_df = annotate(
        docs,
        utf8_bytes(text_column),
        _RESULT_SCHEMA,
        lambda: _build_detector(signatures, phrases or {}),
    )
    return annotated_df.withColumns(
        {
            "labels": expr("sort_array(array_distinct(detections.label))"),
            "score": expr("coalesce(array_max(detections.priority), 0D)"),
        }
    )


def _build_detector(
    signatures: Sequence[Signature], phrases: Mapping[str, str]
) -> Callable[[bytes], tuple[int, list]]:
    sorted_signatures = sorted(signatures, key=lambda signature: -signature.priority)
    rules = [
        *sorted_signatures,
        *(_phrase_rule(phrase, label) for phrase, label in phrases.items()),
    ]
    patterns_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        # A lookahead after a space matches whole words only and allows overlapping matches.
        patterns_by_keyword[rule.keyword.encode()].append(
            (rule_index, f" (?=({rule.pattern}) )".encode())
        )
    keywords = KEYWORDS.union(patterns_by_keyword)

    def detect(text: bytes) -> tuple[int, list]:
        words = split_words(text)
        if not (matched_keywords := keywords.intersection(words)):
            return len(words), []
        candidates = [
            entry
            for keyword in matched_keywords
            for entry in patterns_by_keyword[keyword]
        ]
        normalized = b" ".join([b"", *words, b""])
        matches = [
            (*m.span(1), i)
            for i, pattern in candidates
            for m in re.finditer(pattern, normalized)
        ]
        declared_rules = (
            _declared_license_rules(text) if matched_keywords & KEYWORDS else {}
        )
        matches += [(*span, _OPERAND_RULE) for span in declared_rules]
        resolved_matches = _resolve_overlaps(
            [match for match in matches if match[2] < len(sorted_signatures)]
        )
        resolved_matches += [
            match for match in matches if match[2] >= len(sorted_signatures)
        ]
        detections, start_word, prev_start = [], -1, 0
        for start, end, rule_index in sorted(resolved_matches):
            start_word = start_word + normalized.count(b" ", prev_start, start)
            prev_start = start
            end_word = start_word + normalized.count(b" ", start, end) + 1
            rule = (
                declared_rules[start, end]
                if rule_index == _OPERAND_RULE
                else rules[rule_index]
            )
            detections.append(
                (
                    start_word,
                    end_word,
                    rule.label,
                    rule.priority,
                    rule_index >= len(sorted_signatures),
                )
            )
        return len(words), detections

    return detect


def _declared_license_rules(text: bytes) -> dict[tuple[int, int], Signature]:
    """Return a rule per license expression operand, keyed by its span in the normalized text."""

    def normalized_length(segment: bytes) -> int:
        return sum(len(word) + 1 for word in split_words(segment))

    rules_by_span, offset, prev_start = {}, 1, 0
    for start, end, label in find_operands(text):
        offset = offset + normalized_length(text[prev_start:start])
        prev_start = start
        span = offset, offset + normalized_length(text[start:end]) - 1
        rules_by_span[span] = Signature(label, "", "", _OPERAND_PRIORITY)
    return rules_by_span


def _phrase_rule(phrase: str, label: str) -> Signature:
    words = [word.decode() for word in split_words(phrase.encode())]
    return Signature(
        label, max(words, key=len, default=""), " ".join(words), PHRASE_PRIORITY
    )


def _resolve_overlaps(matches: Sequence[_Match]) -> list[_Match]:
    """Drop nested matches, then resolve remaining overlaps in favor of the earlier rule."""
    outermost, max_end = [], 0
    for start, end, rule_index in sorted(
        matches, key=lambda match: (match[0], -match[1], match[2])
    ):
        if end > max_end:
            outermost.append((rule_index, start, end))
            max_end = end
    resolved_matches = []
    coverage_mask = bytearray(max_end)
    for rule_index, start, end in sorted(outermost):
        if coverage_mask.find(1, start, end) < 0:
            coverage_mask[start:end] = b"\1" * (end - start)
            resolved_matches.append((start, end, rule_index))
    return resolved_matches
