"""Find contexts in a text that are likely to contain secrets, and extract the candidate strings."""

import re
from collections.abc import Iterator

Span = tuple[int, int]

# Keywords that mark an identifier as sensitive, and qualifiers that can prefix them, as in "apikey".
_KEYWORDS = (
    "pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credential|auth(?:ori[sz]ation)?|bearer"
    "|cookie|session(?:id)?|signature"
)
_QUALIFIERS = (
    "access api app auth client db license master private secret signing ssh".split()
)
# Prefixes of known vendor tokens and JSON Web Tokens.
_TOKEN_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|npm_|pypi-|AIza|eyJ"
)

# RE2 prefilter: a text that does not match this pattern has no sensitive context.
SECRET_HINT_PATTERN = f"(?i:{_KEYWORDS})|{_TOKEN_PREFIXES}|://[^\\s/@]+@"

# The parts of an identifier are delimited by non-letters or case changes.
_QUALIFIED = "|".join(f"(?<={qualifier})" for qualifier in _QUALIFIERS)
_PART_START = f"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z])|(?i:{_QUALIFIED}))"
_PART_END = "(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
_KEYWORD = re.compile(_KEYWORDS.encode())
_NAME = re.compile(
    rf"""{_PART_START}(?i:(?:{_KEYWORDS})s?){_PART_END}[\w.-]*+
    (?: (?P<binder> \\?["'`]?\]?[ \t]*+ [:=>]
                  | \\?["'`]?[(, \t]++ (?=[a-z]?\\?["'`]) )
      | (?P<gap> [ \t]++ (?:(?:is|was)[ \t]++)? ) )?""",
    re.ASCII | re.VERBOSE,
)
_CONTINUATION_SUFFIXES = ("=", ":", "|", ">", "|-", ">-", "\\", "+", '"""', "'''")
_LINE = re.compile(r"([ \t]*+)([^\n]*+)\n?")

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.~!#$%^*-]{10,}[A-Za-z0-9+/_!-]={0,2}"
_UNQUOTED_VALUE = re.compile(_TOKEN_PATTERN)
_QUOTED_VALUE = re.compile(
    r"""(?<=["'])[\w+/.~!#$%^*@&()=?-]{12,}+(?=\\?["'])""", re.ASCII
)
_TOKEN_PREFIX = re.compile(_TOKEN_PREFIXES)
_PREFIXED_TOKEN = re.compile(f"(?<![A-Za-z0-9])(?={_TOKEN_PREFIXES}){_TOKEN_PATTERN}")
_URL_PASSWORD = re.compile(r"://[^\s/:@]*+:([^\s/@]{8,}+)@", re.ASCII)

_KEY_MARKER = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
# For keys with no END marker: match headers and body lines in any quoting, then a short final line.
_LINE_SEPARATOR = r"""(?:\\+[rn]|[\s\\"'`+,.#*>])*+"""
_KEY_LINES = re.compile(
    rf"""(?:{_LINE_SEPARATOR}(?:(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\"']*+|[\w+/=]{{16,}}+))++
    (?:{_LINE_SEPARATOR}[\w+/=]++(?=[\r\n\\"']|$))?""",
    re.ASCII | re.VERBOSE,
)
_KEY_MATERIAL = re.compile(r"\\[rn]|([A-Za-z0-9+/]{16,})")


def candidates(text: str) -> list[Span]:
    """Return candidate secret spans, sorted by start and then longest first. Spans may be nested.

    Candidates are values of sensitive identifiers, vendor tokens and passwords in URLs.
    """
    spans = {match.span(1) for match in _URL_PASSWORD.finditer(text)}
    if first_prefix := _TOKEN_PREFIX.search(text):
        spans.update(
            match.span()
            for match in _PREFIXED_TOKEN.finditer(text, first_prefix.start())
        )
    # Keyword search is much faster on bytes, and one byte per character preserves offsets.
    lowercase_bytes, position = text.encode("ascii", "replace").lower(), 0
    while keyword := _KEYWORD.search(lowercase_bytes, position):
        name = _NAME.match(text, keyword.start())
        position = (name or keyword).end()
        if name and name["binder"]:
            position = _find_value_end(text, name.end())
            for pattern in (_QUOTED_VALUE, _UNQUOTED_VALUE):
                spans.update(
                    match.span()
                    for match in pattern.finditer(text, name.end(), position)
                )
        elif name and name["gap"] and (value := _UNQUOTED_VALUE.match(text, position)):
            spans.add(value.span())
    return sorted(spans, key=lambda span: (span[0], -span[1]))


def _find_value_end(text: str, start: int) -> int:
    """Return the end offset of a value's line, or of its continuation lines if it is incomplete."""
    line = _LINE.match(text, text.rfind("\n", 0, start) + 1)
    indent = len(line[1])
    value = text[start : line.end()].strip()
    has_open_bracket = sum(map(value.count, "([{")) > sum(map(value.count, ")]}"))
    if value and not has_open_bracket and not value.endswith(_CONTINUATION_SUFFIXES):
        return line.end()
    end = _LINE.match(text, line.end()).end()
    while end < len(text):
        line = _LINE.match(text, end)
        if len(line[1]) <= indent and not line[2].startswith(("-", '"', "'")):
            break
        end = line.end()
    return end


def find_private_keys(text: str) -> Iterator[tuple[Span, list[str]]]:
    """Yield each private key's span, including its BEGIN and END markers, and its Base64 segments.

    Any content is allowed between the markers, so a key may be encrypted, a JSON string or
    concatenated literals. A key with no END marker ends at the last line that looks like key data.
    """
    markers = list(_KEY_MARKER.finditer(text))
    for marker, next_marker in zip(markers, [*markers[1:], None]):
        if marker[1] == "BEGIN":
            has_end = next_marker and next_marker[1] == "END"
            end = (
                next_marker
                if has_end
                else _KEY_LINES.match(text, marker.end()) or marker
            ).end()
            segments = _KEY_MATERIAL.findall(text, marker.end(), end)
            yield (marker.start(), end), list(filter(None, segments))
