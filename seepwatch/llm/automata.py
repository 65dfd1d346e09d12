"""Weighted acyclic automata that map word sequences to counts, stored as per-layer arrays.

A `Tree` is the trie used during construction, with one state per prefix. Merging equivalent states,
as in Daciuk et al., "Incremental Construction of Minimal Acyclic Finite-State Automata" (2000),
produces the `Automaton` that is serialized and shuffled. In both, a sequence's weight is the weight
of its last arc. Labels index into the sorted `symbols`, so sequences keep their sort order and
comparisons are exact.
"""

import bisect
import io
import itertools
from collections.abc import Iterable, Iterator, Sequence, Sized
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from seepwatch.llm.arrays import (
    expand_indices,
    flatten_bytes,
    sizes_to_offsets,
    flag_run_starts,
)

Words = tuple[bytes, ...]


class Arcs(NamedTuple):
    """The arcs at one trie depth. `source` indexes each arc's parent at the previous depth."""

    source: np.ndarray
    label: np.ndarray
    weight: np.ndarray


class Layer(NamedTuple):
    """One automaton depth: each state's out-degree, and the arcs sorted by state and label."""

    fan_out: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of `states` as (indices into `states`, arc indices)."""
        origins, arc_offsets = expand_indices(self.fan_out[states])
        return origins, sizes_to_offsets(self.fan_out)[states][origins] + arc_offsets


@dataclass(frozen=True)
class Tree:
    """A trie of weighted sequences in sorted order."""

    symbols: pa.Array
    depths: Sequence[Arcs]

    @classmethod
    def build(
        cls, words: pa.Array, paths: Iterable[Arcs], merge: np.ufunc = np.add
    ) -> "Tree":
        """Build a trie from paths whose labels index into `words`.

        The weights of duplicate paths are combined with `merge`. Once sorted, a path only needs new
        arcs from where it diverges from the previous path. This check is vectorized over all paths,
        one depth at a time.
        """
        symbols, labels = _sort_unique_words(words)
        depths, states = [], np.zeros(1, np.int32)
        for arcs in paths:
            arcs = Arcs(states[arcs.source], labels[arcs.label], arcs.weight)
            arcs, states = _merge_arcs(arcs, merge)
            depths.append(arcs)
        return cls(symbols, depths)

    def words(self, depth: int, arc: int) -> Words:
        """Return the word sequence that ends at the given arc."""
        path = []
        for arcs in self.depths[depth::-1]:
            path.append(self.symbols[arcs.label[arc]].as_py())
            arc = arcs.source[arc]
        return tuple(reversed(path))

    def at_least(self, min_weight: int) -> "Tree":
        """Prune sequences below `min_weight`. Any still needed as prefixes get weight zero."""
        masks, parents = [], []
        for arcs in reversed(self.depths):
            masks.insert(0, arcs.weight >= min_weight)
            masks[0][parents] = True
            parents = arcs.source[masks[0]]
        depths, new_indices = [], np.zeros(1, np.int64)
        for arcs, mask in zip(self.depths, masks, strict=True):
            source, label, weights = (values[mask] for values in arcs)
            depths.append(
                Arcs(new_indices[source], label, weights * (weights >= min_weight))
            )
            new_indices = np.cumsum(mask) - 1
        return Tree(self.symbols, depths)

    def split(self, bounds: Sequence[Words]) -> Iterator[tuple[int, "Tree"]]:
        """Split before each of the sorted `bounds` and yield (range index, trie) pairs.

        Ranges with no nonzero weights are skipped. If a bound falls between sequences that share a
        prefix, the later range repeats that prefix with weight zero.
        """
        sizes = [len(arcs.label) for arcs in self.depths]
        split_points = [
            [
                bisect.bisect_left(range(size), bound, key=partial(self.words, depth))
                for depth, size in enumerate(sizes)
            ]
            for bound in bounds
        ]
        for index, limits in enumerate(
            itertools.pairwise([[0] * len(sizes), *split_points, sizes])
        ):
            depths, offset = [], 0
            for arcs, start, end in zip(self.depths, *limits, strict=True):
                # Of the arcs before a split point, only the last can have children after it.
                overlap = int(start > 0 and arcs.source[start - 1] >= offset)
                source, label, weight = (
                    values[start - overlap : end] for values in arcs
                )
                depths.append(
                    Arcs(source - offset, label, np.pad(weight[overlap:], (overlap, 0)))
                )
                offset = start - overlap
            if any(arcs.weight.any() for arcs in depths):
                yield index, Tree(self.symbols, depths)

    def minimized(self) -> "Automaton":
        """Minimize the trie by merging states with identical arcs at each depth, bottom-up."""
        used = np.zeros(len(self.symbols), bool)
        for arcs in self.depths:
            used[arcs.label] = True
        label_map = np.cumsum(used, dtype=np.int32) - 1
        labels = [label_map[arcs.label] for arcs in self.depths]
        layers = []
        targets = np.zeros(len(labels[-1]), np.int64)
        for depth, arcs in reversed(list(enumerate(self.depths))):
            fan_out = np.bincount(
                arcs.source, minlength=len(labels[depth - 1]) if depth else 1
            )
            table = np.column_stack(
                [labels[depth], arcs.weight.astype(np.int64), targets]
            )
            register = binary_array(
                fan_out * 3 * table.itemsize, table
            ).dictionary_encode()
            data, offsets = flatten_bytes(register.dictionary)
            distinct = data.view(np.int64).reshape(-1, 3)
            layers.insert(
                0, Layer(np.diff(offsets) // (3 * table.itemsize), *distinct.T)
            )
            targets = register.indices.to_numpy()
        return Automaton(self.symbols.take(np.flatnonzero(used)), layers)


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton with no equivalent states within a layer."""

    symbols: pa.Array
    layers: Sequence[Layer]

    def to_bytes(self) -> bytes:
        """Serialize and compress, downcasting each array to the smallest dtype that fits."""
        data, offsets = flatten_bytes(self.symbols)
        stream = io.BytesIO()
        for values in (np.diff(offsets), data, *itertools.chain(*self.layers)):
            packed = values.astype(np.min_scalar_type(values.max(initial=0)))
            stream.write(
                bytes([packed.itemsize]) + packed.nbytes.to_bytes(8) + packed.tobytes()
            )
        return zstandard.compress(stream.getvalue(), level=1)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Automaton":
        """Deserialize an automaton written by `to_bytes`."""
        stream = io.BytesIO(zstandard.decompress(payload))
        arrays = []
        while header := stream.read(9):
            dtype = "int64" if header[0] == 8 else f"u{header[0]}"
            arrays.append(np.frombuffer(stream.read(int.from_bytes(header[1:])), dtype))
        layers = [
            Layer(*arrays[start : start + 4]) for start in range(2, len(arrays), 4)
        ]
        return cls(binary_array(*arrays[:2]), layers)

    def entries(self) -> Iterator[tuple[list[pa.Array], np.ndarray]]:
        """Yield (word columns, weights) for each sequence length, omitting zero weights."""
        for words, weights, _ in self.compose(self):
            yield words, weights

    def compose(
        self, other: "Automaton"
    ) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
        """Intersect with `other`, yielding (word columns, weights, other weights) for each length.

        Only sequences with a nonzero weight in both automata are included. The two are traversed in
        lockstep, so only state pairs reachable through a shared prefix are visited.
        """
        label_map = pc.index_in(self.symbols, other.symbols).fill_null(-1).to_numpy()
        left_states = right_states = np.zeros(1, np.int64)
        labels = np.zeros((1, 0), np.int64)
        for left, right in zip(self.layers, other.layers):
            origins, arcs = left.leaving(left_states)
            probe_keys = (
                right_states[origins].astype(np.int64) << 32
                | label_map[left.label[arcs]]
            )
            right_keys = expand_indices(right.fan_out)[0] << 32 | right.label
            matches = np.searchsorted(right_keys, probe_keys)
            found = matches < np.searchsorted(right_keys, probe_keys, side="right")
            arcs, matches = arcs[found], matches[found]
            labels = np.column_stack([labels[origins[found]], left.label[arcs]])
            left_states = left.target[arcs]
            right_states = right.target[matches]
            weights = np.stack([left.weight[arcs], right.weight[matches]]).astype(
                np.int64
            )
            in_both = weights.all(axis=0)
            yield [self.symbols.take(column) for column in labels[in_both].T], *weights[
                :, in_both
            ]


def union(
    automata: Sequence[Automaton], merge: np.ufunc = np.add, floor: int = 1
) -> Tree:
    """Union automata of equal depth into a trie, combining weights with `merge`.

    The automata are traversed in lockstep, stopping at prefixes whose merged weight is below
    `floor`. As long as no sequence's weight exceeds its prefix's, as with counts, every sequence
    that reaches `floor` is retained. Zero-weight prefixes are still expanded, because their weight
    may be stored in another range.
    """
    symbols, labels = _sort_unique_words(
        pa.concat_arrays([fsa.symbols for fsa in automata])
    )
    label_maps = _split_like(labels, [fsa.symbols for fsa in automata])
    # One frontier per automaton: its current states and the merged arcs that led to them.
    depths = []
    frontiers = [(np.zeros(1, np.int32),) * 2] * len(automata)
    for layers in zip(*(fsa.layers for fsa in automata), strict=True):
        arcs, targets = zip(
            *map(_outgoing_arcs, layers, label_maps, frontiers), strict=True
        )
        arcs = Arcs(*map(np.concatenate, zip(*arcs, strict=True)))
        arcs, merged_indices = _merge_arcs(arcs, merge)
        depths.append(arcs)
        should_expand = (arcs.weight == 0) | (arcs.weight >= floor)
        frontiers = [
            (states[should_expand[sources]], sources[should_expand[sources]])
            for states, sources in zip(
                targets, _split_like(merged_indices, targets), strict=True
            )
        ]
    return Tree(symbols, depths)


def _outgoing_arcs(
    layer: Layer, renamed: np.ndarray, reached: tuple
) -> tuple[Arcs, np.ndarray]:
    """Return the arcs leaving the `reached` frontier, relabeled via `renamed`, and their targets."""
    states, sources = reached
    origins, arcs = layer.leaving(states)
    return (
        Arcs(sources[origins], renamed[layer.label[arcs]], layer.weight[arcs]),
        layer.target[arcs],
    )


def _split_like(values: np.ndarray, parts: Sequence[Sized]) -> list[np.ndarray]:
    """Split `values` into consecutive chunks with the same lengths as `parts`."""
    return np.split(values, sizes_to_offsets(list(map(len, parts)))[1:-1])


def _sort_unique_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary and each input word's index in it."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.argsort(order).astype(np.int32)
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _merge_arcs(arcs: Arcs, merge: np.ufunc) -> tuple[Arcs, np.ndarray]:
    """Return the arcs sorted and merged by (source, label), and each input arc's new index."""
    order = np.argsort(arcs.source.astype(np.int64) << 32 | arcs.label)
    source = arcs.source[order]
    label = arcs.label[order]
    is_new = flag_run_starts(source, label)
    merged_indices = np.empty(len(order), np.int32)
    merged_indices[order] = np.cumsum(is_new, dtype=np.int32) - 1
    weights = merge.reduceat(arcs.weight[order], np.flatnonzero(is_new), dtype=np.int64)
    return Arcs(source[is_new], label[is_new], weights), merged_indices


def binary_array(sizes: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated `data` and each value's size in bytes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes)),
        pa.py_buffer(data.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
