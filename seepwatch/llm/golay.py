"""Fuzzy join keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Two words within distance 2
of each other are both within distance 1 of some third word, and so within distance 4 of that word's
codeword. Each word has either one or six codewords within distance 4, and any two such words share
at least one of them.
"""

import itertools

import numpy as np

MAX_DISTANCE = 2

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0xC75
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# (bit offset, width) of three segments. Flipping two bits leaves at least one segment unchanged.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def build_error_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight at most 4, padded with -1."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in itertools.combinations(range(_WORD_BITS), weight)
        ]
    )
    table = np.full((1 << _CHECK_BITS, 6), -1)
    counts = [0] * (1 << _CHECK_BITS)
    for error, syndrome in zip(errors, _compute_syndromes(errors)):
        table[syndrome, counts[syndrome]] = error
        counts[syndrome] += 1
    return table


def fuzzy_keys(
    fingerprints: np.ndarray, error_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (fingerprint indices, keys). Fingerprints within Hamming distance 2 share a key.

    Each key combines one exact segment with the index of a codeword near the following 23 bits.
    This gives 33 or 34 bits, plus the segment index, and about 16 keys per fingerprint.
    """
    unsigned = fingerprints.view(np.uint64)
    positions, keys = [], []
    for segment_index, (offset, width) in enumerate(_SEGMENTS):
        rotated = (unsigned >> offset | unsigned << (-offset % 64)).view(np.int64)
        segments = rotated & ((1 << width) - 1)
        words = rotated >> width & ((1 << _WORD_BITS) - 1)
        errors = error_table[_compute_syndromes(words)]
        rows, columns = np.nonzero(errors >= 0)
        codeword_indices = (words[rows] ^ errors[rows, columns]) >> _CHECK_BITS
        positions.append(rows)
        keys.append(
            (segments[rows] << _INDEX_BITS | codeword_indices) << 2 | segment_index
        )
    return np.concatenate(positions), np.concatenate(keys)
