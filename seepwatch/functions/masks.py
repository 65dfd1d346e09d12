"""SQL expressions that mask values, either standalone or within their source text.

`hits` is an array of structs with `value`, `start_pos` (1-based, in characters), `start_byte`
(0-based) and `line_num`. Texts are sliced by byte offset, which takes constant time, so masking
stays linear in the text size regardless of the number of hits.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from seepwatch.functions.sql import let, literal
from seepwatch.functions.text import strip_carriage_return

REDACTED = "REDACTED"
CONTEXT_LENGTH = 200

# Character classes that a synthetic mask replaces, keyed by their symbol in `shape`.
_CHARACTER_CLASSES = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "9": string.digits,
}

# Long values are compared in full only if a prefix of this length matches.
_PROBE_LENGTH = 8

# Mask this many characters at a time to avoid splitting a huge value into one character array.
_CHUNK_SIZE = 4096


def shape(value: str) -> str:
    """Replace each ASCII letter and digit in `value` with its character class symbol."""
    characters = "".join(_CHARACTER_CLASSES.values())
    symbols = "".join(
        symbol * len(alphabet) for symbol, alphabet in _CHARACTER_CLASSES.items()
    )
    return f"translate({value}, '{characters}', '{symbols}')"


def count_line_feeds(text: str) -> str:
    """Count the line feeds in `text`."""
    return f"(octet_length({text}) - octet_length(replace({text}, '\\n', '')))"


def occurrences(text: str, value: str) -> str:
    """Return a hit for each occurrence of a non-empty `value` in `text`, including overlaps."""
    offsets = let(
        {"haystack": f"binary({text})", "needle": f"binary({value})"},
        f"""filter(sequence(0, length(haystack) - length(needle)), i ->
            startswith(needle, substr(haystack, i + 1, least(length(needle), {_PROBE_LENGTH})))
            AND substr(haystack, i + 1, length(needle)) = needle)""",
    )
    return f"""transform(if({value} <> '' AND contains({text}, {value}), {offsets}, array()), i ->
        struct(string(NULL) AS rule, int(NULL) AS start_pos, i AS start_byte,
            int(NULL) AS line_num, {value} AS value, double(NULL) AS entropy))"""


def merge_hit_spans(hits: str) -> str:
    """Merge overlapping or adjacent hits into spans."""
    return _merge_intervals(
        f"""transform({hits}, hit ->
            struct(hit.start_byte AS byte, hit.start_pos AS pos, hit.line_num AS line))""",
        f"""transform({hits}, hit -> struct(
            hit.start_byte + octet_length(hit.value) AS byte,
            hit.line_num + {count_line_feeds("hit.value")} AS line))""",
    )


def merge_byte_ranges(ranges: str) -> str:
    """Merge overlapping or adjacent byte ranges, each with a `start` and `stop`, into spans."""
    endpoints = (
        f"transform({ranges}, it -> struct(it.{field} AS byte))"
        for field in ("start", "stop")
    )
    return _merge_intervals(*endpoints)


def _merge_intervals(starts: str, stops: str) -> str:
    """Merge intervals, given by their endpoints, into spans with `opening` and `closing` fields.

    With starts and ends sorted separately, a span ends exactly where the next start exceeds the
    current end, so no running maximum is needed.
    """
    return let(
        {"starts": f"sort_array({starts})", "stops": f"sort_array({stops})"},
        """zip_with(
            filter(starts, (edge, i) -> i = 0 OR edge.byte > get(stops, i - 1).byte),
            filter(stops, (edge, i) -> i = size(stops) - 1 OR get(starts, i + 1).byte > edge.byte),
            (opening, closing) -> struct(opening AS opening, closing AS closing))""",
    )


def _replace_spans(text: str, spans: str, replace: Callable[[str, str], str]) -> str:
    """Replace each span in `text` with `replace(span_text, start_pos)`."""
    span_text = """string(substr(
        text_bytes, span.opening.byte + 1, span.closing.byte - span.opening.byte))"""
    return let(
        {"text_bytes": f"binary({text})"},
        f"""array_join(zip_with(concat(array(0), {spans}.closing.byte), {spans}, (gap, span) ->
            if(span IS NULL, string(substr(text_bytes, gap + 1)), concat(
                string(substr(text_bytes, gap + 1, span.opening.byte - gap)),
                {replace(span_text, "span.opening.pos")}))), '')""",
    )


def _build_masked_hits(hits: str, masked_match: str, lines: str, repeats: bool) -> str:
    """Pair each `hit` with its mask and its line from `lines`, truncated only after masking."""
    hits = f"filter({hits}, hit -> NOT hit.is_repeat)" if repeats else hits
    line = f"substr(masked_lines[hit.line_num - 1], 1, {CONTEXT_LENGTH + 1})"
    context = f"substr({strip_carriage_return(line)}, 1, {CONTEXT_LENGTH})"
    return let(
        {"masked_lines": lines},
        f"""transform({hits}, hit ->
            struct(hit AS hit, {masked_match} AS masked_match, {context} AS context))""",
    )


def redact(text: str, hits: str) -> str:
    """Replace each group of overlapping or adjacent hits in `text` with a single REDACTED."""
    redacted = let({"spans": merge_hit_spans(hits)}, redact_spans(text, "spans"))
    return f"if(size({hits}) = 0, {text}, {redacted})"


def redact_spans(text: str, spans: str) -> str:
    """Replace each of the already merged `spans` in `text` with REDACTED."""
    return _replace_spans(text, spans, RedactionMask().value)


@dataclass(frozen=True)
class RedactionMask:
    """Replaces every value with the REDACTED placeholder.

    With `repeats`, contexts also mask other occurrences of the text's values that no rule matched.
    """

    repeats: bool = False

    def value(self, value: str, start_pos: str) -> str:
        """Mask a single value."""
        return literal(REDACTED)

    def in_context(self, text: str, hits: str) -> str:
        """Return each `hit` with its `masked_match` and its redacted line as `context`.

        A multiline span collapses into one line, which is repeated for each line removed so that
        the hits' line numbers remain valid.
        """
        lines = let(
            {
                "spans": merge_hit_spans(hits),
                "kept": f"split({_replace_spans(text, 'spans', self.value)}, '\\n')",
                "swallowed": """flatten(transform(
                    filter(spans, span -> span.closing.line > span.opening.line),
                    span -> sequence(span.opening.line + 1, span.closing.line)))""",
                "nums": "array_except(sequence(1, size(kept) + size(swallowed) + 1), swallowed)",
            },
            "flatten(transform(kept, (line, i) -> array_repeat(line, nums[i + 1] - nums[i])))",
        )
        return _build_masked_hits(hits, literal(REDACTED), lines, self.repeats)


@dataclass(frozen=True)
class SyntheticMask:
    """Replaces each value with a format-preserving synthetic value.

    A synthetic character depends on the seed, its class and its position in the text, never on the
    original character, because a hash of a value such as a phone number could be brute-forced.
    This also masks the characters shared by overlapping hits consistently.

    With `repeats`, contexts also mask other occurrences of the text's values that no rule matched.
    """

    seed: int = 0
    repeats: bool = False

    def value(self, value: str, start_pos: str) -> str:
        """Mask a single value, shifting one character if the mask happens to equal the original."""
        shift_positions = f"array({_first_replaced_position(value, start_pos)})"
        return let(
            {"fake": self._fake(value, start_pos)},
            f"if(fake = {value}, {self._fake(value, start_pos, shift_positions)}, fake)",
        )

    def in_context(self, text: str, hits: str) -> str:
        """Return each `hit` with its `masked_match` and its fully masked first line as `context`."""
        prefix = f"substr(hit.value, 1, {_PROBE_LENGTH})"
        collisions = f"""filter({hits}, hit ->
            {self._fake(prefix, "hit.start_pos")} = {prefix}
            AND {self._fake("hit.value", "hit.start_pos")} = hit.value)"""
        shift_positions = f"transform({collisions}, hit -> {_first_replaced_position('hit.value', 'hit.start_pos')})"
        masked_text = _replace_spans(
            text,
            "spans",
            lambda span_text, start: self._fake(span_text, start, "moved"),
        )
        # Masking preserves byte length, so each masked value can be sliced from the masked text.
        masked_match = (
            "string(substr(masked, hit.start_byte + 1, octet_length(hit.value)))"
        )
        return let(
            {
                "spans": merge_hit_spans(hits),
                "moved": shift_positions,
                "masked": f"binary({masked_text})",
            },
            _build_masked_hits(
                hits, masked_match, "split(string(masked), '\\n')", self.repeats
            ),
        )

    def _fake(
        self, value: str, start_pos: str, shift_positions: str | None = None
    ) -> str:
        position = "chunk_start + glyph_no"
        position_hash = (
            f"shiftrightunsigned(xxhash64({literal(self.seed)}, {position}), 2)"
        )
        if shift_positions:
            position_hash += f" + int(array_contains({shift_positions}, {position}))"
        when_clauses = " ".join(
            f"WHEN glyph >= '{alphabet[0]}' AND glyph <= '{alphabet[-1]}' "
            f"THEN chr({ord(alphabet[0])} + ({position_hash}) % {len(alphabet)})"
            for alphabet in _CHARACTER_CLASSES.values()
        )
        masked_chunk = let(
            {"chunk_start": f"int({start_pos} + chunk_no * {_CHUNK_SIZE})"},
            f"""array_join(transform(split(chunk, ''),
                (glyph, glyph_no) -> CASE {when_clauses} ELSE glyph END), '')""",
        )
        chunks = f"regexp_extract_all({value}, '(?s).{{1,{_CHUNK_SIZE}}}+', 0)"
        return (
            f"array_join(transform({chunks}, (chunk, chunk_no) -> {masked_chunk}), '')"
        )


def _first_replaced_position(value: str, start_pos: str) -> str:
    return f"{start_pos} + length(regexp_extract({value}, '^[^A-Za-z0-9]*', 0))"


Mask = RedactionMask | SyntheticMask

# Used for all reports and JSON results, which must never expose a raw value.
SHAREABLE_MASK = SyntheticMask(repeats=True)


def create_mask(mode: str, seed: int = 0, repeats: bool = False) -> Mask:
    """Create the mask for `mode`, either `synthetic` or `redact`."""
    if mode == "synthetic":
        return SyntheticMask(seed, repeats)
    if mode == "redact":
        return RedactionMask(repeats)
    raise ValueError(f"unknown mask mode {mode!r}; use 'synthetic' or 'redact'")
