"""Secret detection using regex patterns and compression-based novelty scores.

`secret_contexts` extracts candidate strings from contexts where secrets are likely, and `novelty`
scores them. Candidates that a primed Zstandard compressor cannot compress are reported.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from seepwatch.llm import secret_contexts
from seepwatch.llm.common_words import COMMON_WORDS
from seepwatch.llm.frames import annotate, unicode_text
from seepwatch.llm.novelty import NoveltyScorer
from seepwatch.llm.words import TermFinder

KINDS = ("assign", "access", "hex", "private_key", "novel", "copy")
MIN_NOVELTY = 0.9
# Number of characters on each side of a candidate used to prime the compressor.
CONTEXT_WINDOW = 1024

# Patterns reported regardless of novelty. Each rule is a regex, whose last group captures the
# value, and the minimum length of that value.
_ASSIGNMENT_PATTERN = r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
_PATTERN_RULES = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII), 8),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
PATTERN_KINDS = tuple(_PATTERN_RULES)
# Most texts do not match, so RE2 can rule them out in a single fast pass.
_PREFILTER_PATTERN = f"{secret_contexts.SECRET_HINT_PATTERN}|AKIA|[0-9a-f]{{32}}"
_CHARACTER_CLASSES = tuple(map(re.compile, ("[0-9]", "[a-z]", ".[A-Z]")))
_UNQUOTED_IDENTIFIER = re.compile("(?<![\"'])[A-Za-z_.]+")
# Repeated values are located by a prefix of this length, then compared in full.
_PREFIX_LENGTH = 64
_SECRET_SCHEMA = "kind string, start int, end int, novelty double, lead int"


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code point positions, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    novelty: float
    lead: int = 0


def find_secrets(
    docs: DataFrame,
    min_novelty: float = MIN_NOVELTY,
    identifiers: Sequence[str] = COMMON_WORDS,
    text_column: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Add a `secrets` array (`kind`, `start`, `end`, `novelty`, `lead`), sorted by start and kind.

    `start` and `end` (exclusive) are the value's zero-based code point offsets. The full match
    begins `lead` characters earlier, at the variable name for an assignment. The kinds are:

    - `assign`: a value of 8 or more characters assigned to a password, secret, token or API key;
    - `access`: an access key id of 16 or more characters that starts with AKIA;
    - `hex`: 32 or more lowercase hexadecimal digits;
    - `private_key`: a key and its markers, if any line has a novelty of at least `min_novelty`;
    - `novel`: any other string meeting that threshold that mixes cases, or letters and digits, and
      appears in a sensitive context (see `secret_contexts`), at any offset in an assigned value;
    - `copy`: any other occurrence of one of these values in the same text, unless the value is
      just an identifier: assigned without quotes, with no digits and low novelty.

    Spans of different kinds may overlap. Also adds `redacted`: the text with each merged span
    replaced by `mask`, or null if there are no secrets. Both overwrite columns of the same name,
    and other columns are preserved. Each row is scanned independently without truncation, so
    duplicate rows get identical results and empty input gives empty output. A null or empty text
    has no secrets.
    """
    scanner = SecretScanner(NoveltyScorer(identifiers), min_novelty)

    def scan_and_redact(text: str) -> tuple[list[Secret], str | None]:
        secrets = scanner.secrets(text) if text else []
        return secrets, _mask_secrets(text, secrets, mask) if secrets else None

    return annotate(
        docs,
        unicode_text(text_column),
        f"secrets array<struct<{_SECRET_SCHEMA}>>, redacted string",
        lambda: scan_and_redact,
        only_matching=_PREFILTER_PATTERN,
    )


@dataclass(frozen=True)
class SecretScanner:
    """Scans a single text for secrets."""

    meter: NoveltyScorer
    min_novelty: float = MIN_NOVELTY

    def secrets(self, text: str) -> list[Secret]:
        """Return all findings, sorted by start offset and then kind."""
        findings = list(self._by_form(text))
        covered = bytearray(len(text))
        for _, start, end, *_ in findings:
            covered[start:end] = b"\1" * (end - start)
        for candidates in (
            self._private_keys(text),
            self._novel(text),
            self._copies(text, findings),
        ):
            for secret in candidates:
                if covered.find(0, secret.start, secret.end) >= 0:
                    covered[secret.start : secret.end] = b"\1" * (
                        secret.end - secret.start
                    )
                    findings.append(secret)
        return sorted(findings, key=lambda secret: secret.start)

    def _by_form(self, text: str) -> Iterator[Secret]:
        for kind, (pattern, min_length) in _PATTERN_RULES.items():
            for match in pattern.finditer(text):
                start, end = match.span(1)
                if end - start >= min_length:
                    novelty = self._novelty(text, start, end)
                    yield Secret(kind, start, end, novelty, lead=start - match.start())

    def _private_keys(self, text: str) -> Iterator[Secret]:
        for span, lines in secret_contexts.find_private_keys(text):
            scores = map(
                self.meter.novelty, filter(_has_mixed_character_classes, lines)
            )
            if novelty := next(
                (score for score in scores if score >= self.min_novelty), None
            ):
                yield Secret("private_key", *span, novelty)

    def _novel(self, text: str) -> Iterator[Secret]:
        for start, end in secret_contexts.candidates(text):
            if _has_mixed_character_classes(text[start:end]):
                if (novelty := self._novelty(text, start, end)) >= self.min_novelty:
                    yield Secret("novel", start, end, novelty)

    def _copies(self, text: str, secrets: Sequence[Secret]) -> Iterator[Secret]:
        """Yield every occurrence of the given secrets' values, including the originals."""
        scores = {
            text[s.start : s.end]: s.novelty
            for s in secrets
            if not self._is_name(text, s)
        }
        lengths_by_prefix = defaultdict(set)
        for value in scores:
            lengths_by_prefix[value[:_PREFIX_LENGTH]].add(len(value))
        prefix_matches = TermFinder(lengths_by_prefix).find(text)
        for start, _, lengths in sorted(
            prefix_matches, key=lambda match: (match[0], -match[1])
        ):
            for end in sorted((start + length for length in lengths), reverse=True):
                if end <= len(text) and text[start:end] in scores:
                    yield Secret("copy", start, end, scores[text[start:end]])

    def _is_name(self, text: str, secret: Secret) -> bool:
        """Return whether the assigned value is a word or identifier, as in `token: Optional[str]`."""
        is_unquoted = _UNQUOTED_IDENTIFIER.fullmatch(text, secret.start, secret.end)
        return (
            secret.kind == "assign"
            and bool(is_unquoted)
            and secret.novelty < self.min_novelty
        )

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Score a span's novelty against its surrounding context.

        Copies of the value are blanked before the context is truncated, to avoid leaving a partial
        copy at the boundary.
        """
        value = text[start:end]
        window = CONTEXT_WINDOW + end - start
        before = text[max(0, start - window) : start].replace(value, " " * len(value))
        after = text[end : end + window].replace(value, " " * len(value))
        return self.meter.novelty(
            value, f"{after[:CONTEXT_WINDOW]} {before[-CONTEXT_WINDOW:]}"
        )


def _has_mixed_character_classes(value: str) -> bool:
    return sum(bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES) >= 2


def _mask_secrets(text: str, secrets: Sequence[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
