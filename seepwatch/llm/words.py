"""Word tokenization, word and n-gram hashing, and multi-pattern term matching."""

from collections.abc import Mapping, Sequence
from typing import Any

import ahocorasick
import numpy as np
import xxhash

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a signed hash of each n-gram of `size` words, given the output of `hash_words`."""
    ngram_hashes = hashes
    for offset in range(1, size):
        ngram_hashes = ngram_hashes[:-1] * _NGRAM_HASH_MULTIPLIER + hashes[offset:]
    return ngram_hashes.view(np.int64)


class TermFinder:
    """An Aho-Corasick automaton over terms with associated values."""

    def __init__(self, terms: Mapping[str, Any]) -> None:
        self._automaton = ahocorasick.Automaton()
        for term, value in terms.items():
            self._automaton.add_word(term, (len(term), value))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, Any]]:
        """Return `(start, end, value)` for every match, including overlapping ones."""
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return [
            (last + 1 - length, last + 1, value) for last, (length, value) in matches
        ]
