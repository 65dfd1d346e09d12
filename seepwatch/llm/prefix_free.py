"""Prefix-free parsing and the suffix ordering derived from it (Boucher et al., 2019).

A trigger is a short string with a small rolling hash. Triggers split a text into phrases that each
end with a trigger, so no phrase suffix is a proper prefix of another. Suffixes of the text can
therefore be sorted by phrase suffix, with ties broken by the remaining parse. This needs only two
suffix arrays: one over the distinct phrases, which are few in repetitive text, and one with an
entry per phrase rather than per byte.

Suffixes are sorted only to a fixed depth, the window size. A window with no trigger falls back to
its minimum-hash substring, so no phrase is longer than a window and identical windows always have
the same phrase boundary. The bytes that the windows cover past that boundary are split on separate
short triggers, which need no lookahead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seepwatch.llm.arrays import (
    expand_indices,
    flatten_bytes,
    sizes_to_offsets,
    flag_run_starts,
    sliding_min,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_POSITION_BITS = 24
# Short triggers are at most this many bytes long; one in sixteen such strings is a trigger.
_SHORT_TRIGGER = 4
_SHORT_MIXER = np.uint32(0x9E3779B1)
_SHORT_LIMIT = 1 << 28


@dataclass(frozen=True)
class Phrases:
    """Runs of consecutive windows whose phrases end at the same trigger occurrence."""

    starts: np.ndarray
    windows: np.ndarray
    trigger_offsets: np.ndarray
    trigger_hashes: np.ndarray


class PrefixFreeParser:
    """Splits chunks of up to `capacity` bytes into phrases."""

    def __init__(self, window: int, capacity: int) -> None:
        if capacity >= 1 << _POSITION_BITS:
            raise ValueError("the window is too long")
        self.window = window
        self.trigger_length = trigger_length(window)
        self._powers, self._inverses = (
            np.cumprod(np.full(capacity + 1, factor, np.uint64))
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def parse(self, data: np.ndarray, has_window: np.ndarray) -> Phrases:
        """Return the phrases for the windows that start where `has_window` is true."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._inverses[: len(data)], out=sums[1:])
        length = self.trigger_length
        hashes = _mix_hashes(
            (sums[length:] - sums[:-length]) * self._powers[length : len(sums)]
        )

        # Expect about one trigger per window. Triggers rank first, with ties going to the leftmost.
        n_candidates = self.window - length + 1
        ranks = hashes >> _POSITION_BITS << _POSITION_BITS
        ranks[hashes <= np.uint64((2**64 - 1) // n_candidates)] = 0
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        triggers = (
            sliding_min(ranks, n_candidates) & ((1 << _POSITION_BITS) - 1)
        ).view(np.int64)

        starts = np.flatnonzero(flag_run_starts(triggers, has_window))
        window_counts = np.diff(starts, append=len(triggers))[has_window[starts]]
        starts = starts[has_window[starts]]
        end_triggers = triggers[starts]
        return Phrases(
            starts,
            window_counts,
            end_triggers - starts,
            hashes[end_triggers].view(np.int64),
        )

    def periodic(self, data: np.ndarray, phrases: Phrases) -> np.ndarray:
        """Flag phrases whose windows all exactly match the windows one short period earlier."""
        order = np.argsort(phrases.trigger_hashes, kind="stable")
        gaps = np.diff((phrases.starts + phrases.trigger_offsets)[order], prepend=0)
        periods = np.empty_like(gaps)
        periods[order] = gaps * (
            ~flag_run_starts(phrases.trigger_hashes[order]) & (gaps < self.window)
        )
        candidates = np.flatnonzero(periods)
        rows, shifts = expand_indices(phrases.windows[candidates])
        positions = phrases.starts[candidates][rows] + shifts
        lags = periods[candidates][rows]
        matches = positions[
            (data[positions] == data[positions - lags]) & ~flag_run_starts(lags)
        ]
        starts = phrases.starts - periods
        stops = phrases.starts + phrases.windows + self.window - 1
        return (
            np.searchsorted(matches, stops) - np.searchsorted(matches, starts)
            == stops - starts
        )


def trigger_length(window: int) -> int:
    """Return a trigger length that makes chance repeats rare while keeping phrases long."""
    return max(1, window // 3)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _MIX_MULTIPLIER


class ParsedPassages:
    """Passages encoded as a sorted dictionary of distinct phrases and a parse of indices into it.

    A passage is the byte range covered by one phrase's windows: that phrase plus the short phrases
    after it. Phrases are compared by their bytes, so results derived from this encoding are exact.
    """

    def __init__(
        self,
        passages: pa.ChunkedArray | pa.Array,
        trigger_offsets: np.ndarray,
        window: int,
    ) -> None:
        data, offsets = flatten_bytes(passages)
        self._window = window
        self._overlap = min(_SHORT_TRIGGER, trigger_length(window))
        self._windows = np.diff(offsets) - window + 1
        starts, ends, self._rows = self._cut(data, offsets, trigger_offsets)
        encoded = copy_byte_slices(data, starts, ends - starts).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        self.dictionary = encoded.dictionary.take(order)
        self.parse = np.argsort(order)[encoded.indices.to_numpy()]
        self._parse_ranks = _suffix_ranks(self.parse, self._rows)

    def ranks(self) -> np.ndarray:
        """Return each passage's rank in the parse's suffix array. Equal passages share a rank."""
        return self._parse_ranks[self._rows[:-1]]

    def suffix_order(
        self, passage_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the windows of the given passages by phrase suffix, then by the remaining parse.

        Returns, in sorted order, each window's passage index, its offset within the passage, and
        whether it differs from the previous window.
        """
        unique_ids, phrases = np.unique(
            self.parse[self._rows[passage_indices]], return_inverse=True
        )
        data, offsets = flatten_bytes(self.dictionary.take(unique_ids))
        next_rows = self._rows[passage_indices] + 1
        parse_order = np.argsort(self._parse_ranks[next_rows])
        parse_ranks = np.argsort(parse_order)
        lcp = self._common_bytes(next_rows[parse_order])

        rows, shifts = expand_indices(self._windows[passage_indices])
        suffix_ranks = _suffix_ranks(data, offsets)[offsets[phrases][rows] + shifts]
        order = np.argsort(suffix_ranks * len(passage_indices) + parse_ranks[rows])
        rows, shifts = rows[order], shifts[order]

        # Adjacent windows with equal phrase suffixes are equal if their parses match to the window end.
        differs = flag_run_starts(suffix_ranks[order])
        tied = np.flatnonzero(~differs)
        match_lengths = _range_min(
            lcp, parse_ranks[rows[tied - 1]], parse_ranks[rows[tied]]
        )
        suffix_lengths = np.diff(offsets)[phrases][rows[tied]] - shifts[tied]
        differs[tied] = suffix_lengths + match_lengths - self._overlap < self._window
        return passage_indices[rows], shifts, differs

    def _cut(
        self, data: np.ndarray, offsets: np.ndarray, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase starts, the phrase ends and the index of each passage's first phrase.

        Each passage has at least two phrases. A phrase overlaps the last bytes of the previous one,
        where its own triggers begin.
        """
        first_ends = offsets[:-1] + trigger_offsets + trigger_length(self._window)
        hashes = data + np.uint32(1)
        for _ in range(1, self._overlap):
            hashes[1:] = (hashes[:-1] << 8) + data[1:]
        splits = np.flatnonzero(hashes * _SHORT_MIXER < _SHORT_LIMIT) + 1
        passage_indices = np.searchsorted(offsets, splits) - 1
        is_interior = (splits > first_ends[passage_indices]) & (
            splits < offsets[passage_indices + 1]
        )
        ends = np.sort(np.concatenate([first_ends, splits[is_interior], offsets[1:]]))
        rows = sizes_to_offsets(
            np.bincount(passage_indices[is_interior], minlength=len(first_ends)) + 2
        )
        starts = np.roll(ends, 1) - self._overlap
        starts[rows[:-1]] = offsets[:-1]
        return starts, ends, rows

    def _common_bytes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of adjacent sorted parse suffixes, in bytes.

        Counts whole matching phrases, then the common prefix of the first mismatched pair.
        """
        data, offsets = flatten_bytes(self.dictionary)
        lengths = np.diff(offsets)
        stops = self._rows[np.searchsorted(self._rows, suffixes, "right")]
        lcp = np.full(len(suffixes) - 1, self._overlap)
        pairs, depth = np.arange(len(lcp)), 0
        while len(pairs):
            left = self.parse[suffixes[pairs] + depth]
            right = self.parse[suffixes[pairs + 1] + depth]
            match_lengths = np.minimum(lengths[left], lengths[right])
            mismatch = left != right
            match_lengths[mismatch] = _common_prefix_lengths(
                data,
                offsets[left[mismatch]],
                offsets[right[mismatch]],
                match_lengths[mismatch],
            )
            lcp[pairs] += match_lengths - self._overlap
            depth += 1
            has_next = suffixes + depth < stops
            pairs = pairs[~mismatch & has_next[pairs] & has_next[pairs + 1]]
        return lcp


def copy_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping byte slices into an Arrow binary array."""
    offsets = sizes_to_offsets(lengths)
    copied = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(copied)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def _common_prefix_lengths(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length for each pair of start offsets, capped at its limit."""
    rows, shifts = expand_indices(limits)
    mismatch = data[left_starts[rows] + shifts] != data[right_starts[rows] + shifts]
    lcp = limits.copy()
    np.minimum.at(lcp, rows[mismatch], shifts[mismatch])
    return lcp


def _suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the sequences' inverse suffix array by prefix doubling. Equal suffixes share a rank."""
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))

    def lead(values: np.ndarray, distance: int) -> np.ndarray:
        return np.where(suffix_lengths > distance, np.roll(values, -distance), 0)

    symbols, keys = symbols.astype(np.int64) + 1, np.zeros(len(symbols), np.int64)
    bits = int(symbols.max()).bit_length()
    depth = 63 // bits
    ranks = np.empty(len(symbols), np.int64)
    for distance in range(depth):
        keys = keys << bits | lead(symbols, distance)
    while True:
        order = np.argsort(keys)
        ranks[order] = np.cumsum(flag_run_starts(keys[order]))
        if depth >= suffix_lengths.max():
            return ranks
        keys = ranks << 32 | lead(ranks, depth)
        depth *= 2


def _range_min(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the minimum of each non-empty range `values[start:stop]`, using a sparse table."""
    table = [values]
    while 1 << len(table) <= len(values):
        table.append(np.minimum(table[-1], np.roll(table[-1], -(1 << len(table) - 1))))
    levels = np.log2(stops - starts).astype(int)
    table = np.stack(table)
    return np.minimum(table[levels, starts], table[levels, stops - (1 << levels)])
