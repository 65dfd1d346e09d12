"""Match punctuation-sensitive licence signatures: SPDX expressions and versions with a plus sign."""

import re

# A text is searched only if it contains one of these keywords.
KEYWORDS = frozenset(
    b"spdx gpl gplv1 gplv2 gplv3 lgpl lgplv2 lgplv3 agpl agplv1 agplv3 gfdl".split()
)

_START = rb"(?<![a-z0-9\x80-\xff])"
_END = rb"(?![a-z0-9\x80-\xff])"
_OPERAND = rb"[a-z0-9]++(?:[.:-][a-z0-9]++)*+" + _END + rb"\+?"
_OPERATOR = rb"[ \t)]++(?:or|and|with)[ \t(]++(?!later\b)"
_EXPRESSION = re.compile(
    rb"spdx-license-identifier[\"']?:[ \t\"'(]*+(%b(?:%b%b)*+)"
    % (_OPERAND, _OPERATOR, _OPERAND)
)
_OPERANDS = re.compile(rb"(%b)(?:%b)?" % (_OPERAND, _OPERATOR))
_WITH_PLUS = re.compile(_START + rb"([al]?gpl|gfdl)[ -]?v?([1-3](?:\.[0-3])?)\+")
# Labels omit a trailing `.0`, `-only` and the version of a Creative Commons licence.
_IMPLIED_SUFFIX = re.compile(r"\.0(?=-|$)|-only$")
_CREATIVE_COMMONS = re.compile(r"(cc-by(?:-(?:nc|nd|sa))*)-\d.*")


def find_operands(text: bytes) -> list[tuple[int, int, str]]:
    """Return the start, end and label of each matched licence or exception, sorted by position."""
    text = text.lower()
    matches = {
        m.start(): (m.end(), b"%b-%b+" % m.groups()) for m in _WITH_PLUS.finditer(text)
    }
    for expression in _EXPRESSION.finditer(text):
        for operand in _OPERANDS.finditer(text, *expression.span(1)):
            matches[operand.start()] = operand.end(1), operand[1]
    return [
        (start, end, _label(name.decode()))
        for start, (end, name) in sorted(matches.items())
    ]


def _label(identifier: str) -> str:
    return _CREATIVE_COMMONS.sub(
        r"\1", _IMPLIED_SUFFIX.sub("", identifier.replace("+", "-or-later"))
    )
