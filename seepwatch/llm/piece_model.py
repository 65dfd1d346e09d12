"""Parse a SentencePiece model file into lookup arrays for batch encoding."""

import itertools
import math
import struct
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

NO_PIECE = -1
_NO_PREFIX = -2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DIRECTORY_BITS = 18
_MEMO_BITS = 20

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# SentencePiece's space marker, unknown-piece surface form and unknown-character score penalty.
_SPACE, _UNKNOWN_SURFACE, _UNKNOWN_PENALTY = "▁", " ⁇ ", 10


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return each string's hash after appending one code point. The empty string hashes to 0."""
    return ((hashes ^ hashes >> 32) + code_points + 1) * _HASH_MULTIPLIER


class PieceModel:
    """The vocabulary of a unigram or BPE model with byte fallback and no text normalization."""

    def __init__(self, content: bytes) -> None:
        model = _parse_protobuf_fields(content)
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[n])) for n in (_TRAINER, _NORMALIZER)
        )
        entries = [_parse_protobuf_fields(entry) for entry in model[_PIECES]]
        texts = [entry[_TEXT][0].decode().replace(_SPACE, " ") for entry in entries]
        kinds = [_get_field_value(entry, _KIND, _NORMAL) for entry in entries]
        model_type = _get_field_value(trainer, _MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or _get_field_value(trainer, _SPACE_AS_SUFFIX, False)
            or _get_field_value(normalizer, _CHARACTER_MAP, b"")
            or _get_field_value(normalizer, _SQUEEZE_SPACES, True)
            or not set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or kinds.count(_BYTE) != 256
        ):
            raise ValueError(
                "only lossless unigram and BPE models without user symbols are read"
            )

        self.adds_space = bool(_get_field_value(normalizer, _DUMMY_PREFIX, True))
        self.unknown = kinds.index(_UNKNOWN)
        self.surfaces = list(map(_surface_form, texts, kinds))
        byte_ids = (piece_id for piece_id, kind in enumerate(kinds) if kind == _BYTE)
        self.byte_ids = np.array(
            sorted(byte_ids, key=self.surfaces.__getitem__), np.int32
        )

        ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _NORMAL
        }
        scores = [
            struct.unpack("<f", _get_field_value(entry, _SCORE, bytes(4)))[0]
            for entry in entries
        ]
        scores[self.unknown] = min(scores) - _UNKNOWN_PENALTY
        # Append a sentinel score for NO_PIECE (index -1).
        self.scores = np.array([*scores, -math.inf])
        self.longest = max(map(len, ids))
        self.merges = (
            MergeRules(ids, scores, self.longest) if model_type == _BPE else None
        )
        self._index(self.merges.reachable if self.merges else ids)

        # Text can be split between two bytes if no piece or UTF-8 character spans them.
        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for text in ids for pair in itertools.pairwise(text.encode())
        }
        self.separable[tuple(np.array(list(byte_pairs), int).reshape(-1, 2).T)] = False

    def _index(self, ids: Mapping[str, int]) -> None:
        """Build a sorted hash index of all pieces and their prefixes."""
        prefixes = {
            text[:n]: NO_PIECE for text in ids for n in range(1, len(text))
        } | dict(ids)
        lengths = np.array(list(map(len, prefixes)))
        padded = "".join(text.ljust(self.longest) for text in prefixes).encode(
            "utf-32-le"
        )
        keys = np.zeros(len(prefixes), np.uint64)
        for i, code_points in enumerate(
            np.frombuffer(padded, "<u4").reshape(-1, self.longest).T
        ):
            keys = np.where(i < lengths, extend_hashes(keys, code_points), keys)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._pieces = np.append(np.array(list(prefixes.values()))[order], _NO_PREFIX)
        bucket_starts = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, bucket_starts).astype(np.int32)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hashes matching a piece prefix, and their piece IDs or NO_PIECE."""
        # Bucketing by the high bits of the hash avoids nearly all binary searches.
        slots = self._directory.take((hashes >> (64 - _DIRECTORY_BITS)).view(np.int64))
        collisions = np.flatnonzero(self._keys.take(slots) < hashes)
        slots[collisions] = np.searchsorted(self._keys, hashes[collisions])
        hits = np.flatnonzero(self._keys.take(slots) == hashes)
        return hits, self._pieces.take(slots[hits])


class MergeRules:
    """Determines which pieces can be adjacent in a valid BPE tokenization.

    BPE scores encode merge order, not probabilities, so maximizing their sum does not give the
    model's tokenization. The correct tokenization is the only one in which every adjacent pair,
    when encoded in isolation, yields the same two pieces.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], max_length: int
    ) -> None:
        self._size = len(scores)
        merge_scores = {
            ids[text[:n]] * self._size + ids[text[n:]]: scores[piece_id]
            for text, piece_id in ids.items()
            for n in range(1, len(text))
            if text[:n] in ids and text[n:] in ids
        }
        self._pairs = np.array([*sorted(merge_scores), self._size**2])
        self._pair_scores = np.array(
            [merge_scores.get(key, -math.inf) for key in self._pairs.tolist()], "f4"
        )
        # For each step of merging a piece from its characters, store the first symbol, the last
        # symbol and the score of the next merge.
        self._firsts, self._lasts = np.full(
            (2, self._size, max_length), NO_PIECE, np.int32
        )
        self._next_scores = np.full((self._size, max_length), -math.inf, "f4")
        self.reachable = {
            text: piece_id
            for text, piece_id in ids.items()
            if self._record(text, ids, scores)
        }
        self._memo = None

    def _record(
        self, text: str, ids: Mapping[str, int], scores: Sequence[float]
    ) -> bool:
        """Record each BPE merge step for `text` and return whether the result is a single piece."""
        piece_id, symbols = ids[text], list(text)
        for step in (
            range(len(text)) if all(symbol in ids for symbol in symbols) else ()
        ):
            self._firsts[piece_id, step], self._lasts[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pairs = map("".join, itertools.pairwise(symbols))
            candidates = [
                (-scores[ids[pair]], i) for i, pair in enumerate(pairs) if pair in ids
            ]
            if not candidates:
                break
            cost, i = min(candidates)
            self._next_scores[piece_id, step] = -cost
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return len(symbols) == 1

    def keeps_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair encodes to the same two pieces, using a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (
            pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> (64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                unique_keys << 1 | self._replay(*np.divmod(unique_keys, self._size))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both sides' merges in order; return True where no cross-boundary merge occurs."""
        is_separate = np.ones(len(left), bool)
        rows = np.flatnonzero(
            (self._lasts[left, 0] >= 0) & (self._firsts[right, 0] >= 0)
        )
        left_step, right_step = np.zeros((2, len(rows)), int)
        while len(rows):
            left_index = (left[rows], left_step)
            right_index = (right[rows], right_step)
            pair_keys = (
                self._lasts[left_index].astype(np.int64) * self._size
                + self._firsts[right_index]
            )
            slots = np.searchsorted(self._pairs, pair_keys)
            boundary_scores = np.where(
                self._pairs[slots] == pair_keys, self._pair_scores[slots], -math.inf
            )
            left_scores = self._next_scores[left_index]
            right_scores = self._next_scores[right_index]
            # Break score ties in favor of the leftmost merge.
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[rows[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_scores, right_scores) > -math.inf)
            left_step = (left_step + (left_scores >= right_scores))[is_active]
            right_step = (right_step + (left_scores < right_scores))[is_active]
            rows = rows[is_active]
        return is_separate


def _surface_form(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def _get_field_value(
    fields: Mapping[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = 0
        for shift in itertools.count(0, 7):
            byte = message[offset]
            offset += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value

    fields = defaultdict(list)
    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
