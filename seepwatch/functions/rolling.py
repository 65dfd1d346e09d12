"""Rolling hashes and a Bloom filter for finding candidate positions of known values in texts.

Each value has several fingerprints (`marks`): the hashes of its first 1, 2, 4, ... bytes, plus a
hash of the value and its length. A position in a text is pruned as soon as a prefix starting there
has an unknown fingerprint, so the search takes a few steps per byte for any number of values.
"""

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seepwatch.functions.batches import apply_in_slices

CANDIDATES_TYPE = "array<struct<digest binary, length int, starts array<int>>>"
# Each fingerprint sets this many bits in one filter word, at positions taken from its lowest bits.
BITS_PER_FINGERPRINT = 4
WORD_SHIFT = 6 * BITS_PER_FINGERPRINT

# Maximum bytes hashed per fingerprint. Matches are confirmed by the SHA-256 of the full value.
_MAX_WINDOW_BYTES = 1024
_SLAB = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


class _RollingHasher:
    """Computes the Karp-Rabin hash of any window in constant time, over up to `size` bytes."""

    def __init__(self, size: int) -> None:
        self._powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self._inverses = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
        self._sums = np.zeros(size + 1, np.uint64)

    def load(self, data: bytes | memoryview) -> None:
        terms = np.frombuffer(data, np.uint8) * self._powers[: len(data)]
        np.cumsum(terms, out=self._sums[1 : len(data) + 1])

    def marks(
        self, starts: np.ndarray, width: int | np.ndarray, salt: int | np.ndarray
    ):
        hashes = (self._sums[starts + width] - self._sums[starts]) * self._inverses[
            starts
        ]
        mixed = (hashes ^ np.uint64(salt) << np.uint64(32)) * _MIXER
        mixed = (mixed ^ mixed >> np.uint64(32)) * _MIXER
        return (mixed ^ mixed >> np.uint64(29)).view(np.int64)

    def of_prefixes(self, starts: np.ndarray, width: int) -> np.ndarray:
        return self.marks(starts, width, 2 * width)

    def of_values(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return self.marks(starts, np.minimum(length, _MAX_WINDOW_BYTES), 2 * length + 1)


def marks_of(values: pa.Array) -> pa.Array:
    """Return the fingerprints of each binary value. Null and empty values have none."""
    return apply_in_slices(_compute_fingerprints, values)


def _compute_fingerprints(values: pa.Array) -> pa.Array:
    values = [value or b"" for value in values.to_pylist()]
    lengths = np.array(list(map(len, values)), np.int64)
    widths = np.minimum(lengths, _MAX_WINDOW_BYTES)
    starts = np.cumsum(widths) - widths
    hasher = _RollingHasher(widths.sum() + _MAX_WINDOW_BYTES)
    hasher.load(b"".join(value[:_MAX_WINDOW_BYTES] for value in values))
    prefix_widths = [1 << power for power in range(_MAX_WINDOW_BYTES.bit_length())]
    fingerprints = [
        hasher.of_values(starts, lengths),
        *(hasher.of_prefixes(starts, n) for n in prefix_widths),
    ]
    valid_mask = widths[:, None] >= [1, *prefix_widths]
    offsets = pa.array(np.append(0, np.cumsum(valid_mask.sum(axis=1))), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.column_stack(fingerprints)[valid_mask])


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of value fingerprints, with the value lengths. `len(words)` is a power of 2."""

    words: np.ndarray
    lengths: list[int]

    def candidates(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Find all known values in each binary text as `CANDIDATES_TYPE`, with some false positives."""
        hasher = _RollingHasher(_SLAB + _MAX_WINDOW_BYTES)
        for batch in batches:
            yield apply_in_slices(lambda texts: self._candidates(texts, hasher), batch)

    def _candidates(self, chunk: pa.Array, hasher: _RollingHasher) -> pa.Array:
        fields = {
            "digest": pa.binary(),
            "length": pa.int32(),
            "starts": pa.list_(pa.int32()),
        }
        texts = [text or b"" for text in chunk.to_pylist()]
        offsets = np.fromiter(
            itertools.accumulate(map(len, texts), initial=0), np.int64
        )
        data = memoryview(b"".join(texts))
        hits_by_row = [defaultdict(list) for _ in texts]
        for starts, length in self._places(data, hasher):
            rows = np.searchsorted(offsets, starts, side="right") - 1
            in_bounds = starts + length <= offsets[rows + 1]
            for row, start in zip(
                rows[in_bounds].tolist(), starts[in_bounds].tolist(), strict=True
            ):
                digest = hashlib.sha256(data[start : start + length]).digest()
                hits_by_row[row][digest, length].append(start - offsets[row])
        results = [
            [(*key, starts) for key, starts in hits.items()] for hits in hits_by_row
        ]
        return pa.array(results, pa.list_(pa.struct(fields)))

    def _places(
        self, data: memoryview, hasher: _RollingHasher
    ) -> Iterator[tuple[np.ndarray, int]]:
        for offset in range(0, len(data), _SLAB):
            hasher.load(data[offset : offset + _SLAB + _MAX_WINDOW_BYTES])
            starts = np.arange(min(_SLAB, len(data) - offset))
            width = 0
            for length in self.lengths:
                if (
                    new_width := min(1 << length.bit_length() - 1, _MAX_WINDOW_BYTES)
                ) > width:
                    starts = self._known(starts, hasher.of_prefixes(starts, new_width))
                    width = new_width
                if not len(starts):
                    break
                if len(
                    value_starts := self._known(
                        starts, hasher.of_values(starts, length)
                    )
                ):
                    yield offset + value_starts, length

    def _known(self, starts: np.ndarray, marks: np.ndarray) -> np.ndarray:
        words = self.words[marks >> WORD_SHIFT & len(self.words) - 1]
        present = 1
        for shift in range(0, WORD_SHIFT, 6):
            present = present & words >> (marks >> shift & 63)
        return starts[present.astype(bool)]
