"""Regex prefiltering with an index of the literals that each pattern requires.

Most rules look for a vendor prefix or a setting name. A single pass finds the texts that contain
these literals, so each rule runs only on its candidates. The literals are derived from the
patterns as in Cox, "Regular Expression Matching with a Trigram Index" (2012), so no match is lost.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# With fewer indexable patterns, running each one directly is faster than the index pass.
MIN_INDEXED_PATTERNS = 16
_MIN_LENGTH, _MAX_CHOICES = 2, 32

# The Kelvin sign case-folds to k and the long s to s, so all rules run on texts containing them.
_FOLDED_TO_ASCII = ("K", "ſ")

_TOKEN = re.compile(
    r"""\\Q(?P<quoted>.*?)(?:\\E|\Z)
    | \[(?P<choices>\w+)\]
    | (?P<other>\\(?:[pPx]\{[^}]*\}|[pP].|x..|\d{1,3}|[A-Za-z])
        | \[\^?\]?(?:\[:\^?\w+:\]|\\.|[^\]])*\] | [.^$])
    | (?P<flags>\(\?[A-Za-z-]*\))
    | (?P<open>\((?:\?P?<[^>]+>|\?[A-Za-z-]*:)?)
    | (?P<close>\))
    | (?P<bar>\|)
    | (?P<optional>[*?]|\{0+(?:,\d*)?\})\??
    | (?P<repeated>\+|\{\d+(?:,\d*)?\})\??
    | \\?(?P<character>.)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)


class _RequiredLiterals(NamedTuple):
    """Literals of a subpattern: each match contains one of `strings`, or equals one if `exactly`."""

    strings: frozenset[str] = frozenset([""])
    exactly: bool = False


def required_literals(pattern: str) -> frozenset[str]:
    """Return lowercase ASCII literals such that every match of a valid RE2 pattern contains one.

    If no literal is guaranteed, the result contains the empty string.
    """
    return _parse_group(_TOKEN.finditer(pattern)).strings


def _parse_group(tokens: Iterator[re.Match]) -> _RequiredLiterals:
    branches = [[]]
    for token in tokens:
        parts = branches[-1]
        match token.lastgroup:
            case "close":
                break
            case "bar":
                branches.append([])
            case "open":
                parts.append(_parse_group(tokens))
            case "character" | "choices":
                parts.append(_char_class_literals(token[token.lastgroup]))
            case "quoted":
                parts.extend(map(_char_class_literals, token["quoted"]))
            case "other":
                parts.append(_RequiredLiterals())
            case "optional":
                parts[-1:] = [_RequiredLiterals()]
            case "repeated":
                parts[-1:] = [
                    (
                        _RequiredLiterals(parts[-1].strings)
                        if parts
                        else _RequiredLiterals()
                    )
                ]
    alternatives = list(map(_sequence_literals, branches))
    strings = frozenset().union(*(alternative.strings for alternative in alternatives))
    return _RequiredLiterals(
        strings, all(alternative.exactly for alternative in alternatives)
    )


def _char_class_literals(characters: str) -> _RequiredLiterals:
    return (
        _RequiredLiterals(frozenset(characters.lower()), True)
        if characters.isascii()
        else _RequiredLiterals()
    )


def _sequence_literals(parts: Sequence[_RequiredLiterals]) -> _RequiredLiterals:
    """Concatenate adjacent exact parts into runs and return the most selective run."""
    runs = [frozenset([""])]
    for part in parts:
        if not part.exactly:
            runs += [part.strings, frozenset([""])]
        elif len(runs[-1]) * len(part.strings) > _MAX_CHOICES:
            runs.append(part.strings)
        else:
            runs[-1] = frozenset(
                prefix + suffix for prefix in runs[-1] for suffix in part.strings
            )
    return _RequiredLiterals(
        max(runs, key=lambda run: (min(map(len, run)), -len(run))), len(runs) == 1
    )


class LiteralIndex:
    """Aho-Corasick prefilter that selects the candidate texts for each pattern."""

    def __init__(self, patterns: Sequence[str]) -> None:
        import ahocorasick

        required = dict(enumerate(map(required_literals, patterns)))
        required = {
            i: literals
            for i, literals in required.items()
            if min(map(len, literals)) >= _MIN_LENGTH
        }
        if len(required) < MIN_INDEXED_PATTERNS:
            required = {}
        casefold_literals = {
            character.encode().decode("latin-1") for character in _FOLDED_TO_ASCII
        }
        literal_ids = {
            literal: i
            for i, literal in enumerate(casefold_literals.union(*required.values()))
        }
        self._needs = {
            i: [literal_ids[literal] for literal in literals | casefold_literals]
            for i, literals in required.items()
        }
        self._automaton = ahocorasick.Automaton()
        for literal, literal_id in literal_ids.items():
            self._automaton.add_word(literal, literal_id)
        self._automaton.make_automaton()

    def candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map pattern indices to candidate text indices. An omitted pattern may match any text.

        `data` holds the concatenated UTF-8 bytes of the texts, which start at `offsets`.
        """
        if not self._needs:
            return {}
        matches = self._automaton.iter(data.tobytes().lower().decode("latin-1"))
        end_offsets, literal_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        pairs = np.unique(
            literal_ids << 32 | np.searchsorted(offsets, end_offsets, side="right") - 1
        )
        split_indices = np.searchsorted(pairs, np.arange(1, len(self._automaton)) << 32)
        posting_lists = np.split(pairs & 0xFFFFFFFF, split_indices)
        return {
            i: np.unique(
                np.concatenate(
                    [posting_lists[literal_id] for literal_id in required_ids]
                )
            )
            for i, required_ids in self._needs.items()
        }
