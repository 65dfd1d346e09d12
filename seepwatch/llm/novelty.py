"""Score string novelty using Zstandard dictionary compression.

Names, placeholders and paths consist of common words and fragments of the surrounding code, so
they compress well when the dictionary contains both. Its entropy tables are trained on identifiers,
so even unknown words compress thanks to typical letter frequencies. Generated secrets do not.
"""

import random
import string
from collections.abc import Sequence

import zstandard

from seepwatch.llm.common_words import COMMON_WORDS

_TRIVIAL_SEQUENCES = (string.digits * 2, string.ascii_lowercase, "qwertyuiop", "x" * 8)
_HEXADECIMAL = (
    frozenset(string.digits + "abcdef-"),
    frozenset(string.digits + "ABCDEF-"),
)
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_TRAINING_NAMES, _TRAINED_BYTES = 4000, 512
# Minimum total number of random characters sampled to calibrate each string length.
_CALIBRATION_CHARACTERS = 1024
_CALIBRATION_CACHE_SIZE = 1 << 14
# Prepend random common letters and several kinds of repeats to every value. This excludes header
# overhead from the value's cost and ensures the entropy tables are used even for short values.
_LETTERS = bytes(random.Random(0).choices(b"eeetttaaooiinnssrrlcdu", k=160))
_PREFIX_PADDING = _LETTERS + _LETTERS[:20] + b"#" * 40 + b"\n"
# Appended to every value because Zstandard does not search the last input bytes for matches.
_SUFFIX_PADDING = b"\n" + _LETTERS[:-17:-1]


class NoveltyScorer:
    """Scores the novelty of a string relative to a vocabulary and its surrounding text."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self._dictionary = _build_identifier_dictionary(words)
        self._calibrations: dict[tuple[str, int], int] = {}

    def novelty(self, value: str, context: str = "") -> float:
        """Return the marginal compressed size of `value` as a fraction of a random baseline.

        The baseline uses strings of the same length and character classes, so scores are
        comparable across lengths. Occurrences of `value` are removed from `context` so that a
        repeated secret is still detected.
        """
        compressor = _build_compressor(
            self._dictionary + context.replace(value, " ").encode()
        )
        baseline_bytes = self._bytes_if_random(_infer_alphabet(value), len(value))
        return max(0.0, min(1.0, _marginal_bytes(compressor, value) / baseline_bytes))

    def _bytes_if_random(self, alphabet: str, length: int) -> int:
        """Return the 10th percentile of the marginal compressed size of random strings."""
        if (alphabet, length) not in self._calibrations:
            if len(self._calibrations) >= _CALIBRATION_CACHE_SIZE:
                self._calibrations.clear()
            rng = random.Random(length)
            compressor = _build_compressor(self._dictionary)
            trials = range(_CALIBRATION_CHARACTERS // length + 1)
            samples = ("".join(rng.choices(alphabet, k=length)) for _ in trials)
            sizes = sorted(_marginal_bytes(compressor, sample) for sample in samples)
            self._calibrations[alphabet, length] = max(1, sizes[len(sizes) // 10])
        return self._calibrations[alphabet, length]


def _case_variants(words: Sequence[str]) -> list[str]:
    snake = "_".join(words)
    camel = "".join(map(str.title, words))
    return [snake.upper(), ".".join(words), "-".join(words).title(), camel, snake]


def _build_identifier_dictionary(words: Sequence[str]) -> bytes:
    """Train entropy tables on identifiers generated from `words`, then append all case variants."""
    rng, words = random.Random(0), (*_TRIVIAL_SEQUENCES, *words)
    identifiers = [
        rng.choices(_case_variants(rng.choices(words, k=3)), weights=(1, 2, 2, 5, 5))[
            0
        ].encode()
        for _ in range(_TRAINING_NAMES)
    ]
    trained_dict = zstandard.train_dictionary(_TRAINED_BYTES, identifiers, k=32, d=8)
    return trained_dict.as_bytes() + " ".join(_case_variants(words)).encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=5,
        window_log=15,
        hash_log=13,
        search_log=5,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


def _marginal_bytes(compressor: zstandard.ZstdCompressor, value: str) -> int:
    with_value, without_value = (
        compressor.compress(_PREFIX_PADDING + payload + _SUFFIX_PADDING)
        for payload in (value.encode(), b"")
    )
    return len(with_value) - len(without_value)


def _infer_alphabet(value: str) -> str:
    """Infer the character set a random generator would use to produce `value`."""
    chars = frozenset(value)
    for hex_chars in _HEXADECIMAL:
        if chars <= hex_chars:
            return "".join(sorted(hex_chars - {"-"}))
    return "".join(
        sorted(
            chars.union(
                *(
                    char_class
                    for char_class in _CLASSES
                    if not chars.isdisjoint(char_class)
                )
            )
        )
    )
