"""Vectorized Viterbi segmentation of words into a model's subword pieces.

Substring hashes are looked up in the model's sorted keys to build a lattice of pieces. Words of
equal length are then decoded as a batch, one character at a time. Long words are split into chunks
that are batched the same way. A chunk depends on the previous one only through the search state at
their boundary, which is first estimated and then refined until all boundary states converge.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from seepwatch.llm.arrays import sizes_to_offsets, flag_run_starts
from seepwatch.llm.piece_model import NO_PIECE, PieceModel, extend_hashes

# Characters per chunk, and warm-up characters before a boundary used to estimate its state.
CHUNK, RUN_UP = 128, 32
_CHUNK_BATCH_SIZE = 1024

# Per-position state: the score and last piece of the best path ending there.
_STATE_DTYPE = np.dtype([("score", "f8"), ("piece", "i4")])


class _ChunkResult(NamedTuple):
    """A chunk's best last piece and backpointer at each character, plus its final state."""

    pieces: np.ndarray
    backpointers: np.ndarray
    state: bytes


def find_best_pieces(
    model: PieceModel, characters: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the best-path piece ending at each character, or `NO_PIECE` if none does.

    Words must be concatenated by ascending length. Ties go to the path with the longest last piece.
    """
    offsets = sizes_to_offsets(lengths)
    num_short = np.searchsorted(lengths, CHUNK, "right")
    best_pieces = np.full(len(characters), NO_PIECE, np.int32)
    if num_short:
        lattice = _build_lattice(
            model, characters[: offsets[num_short]], offsets[1 : num_short + 1] - 1
        )
        for first, stop in itertools.pairwise(
            [*np.flatnonzero(flag_run_starts(lengths[:num_short])), num_short]
        ):
            group = slice(offsets[first], offsets[stop])
            lattices = lattice[group].reshape(stop - first, lengths[first], -1)
            best_pieces[group] = _find_best_paths(model, lattices).ravel()
    long_words = [
        characters[start:end] for start, end in itertools.pairwise(offsets[num_short:])
    ]
    for start, word, results in zip(
        offsets[num_short:], long_words, _search_chunked_words(model, long_words)
    ):
        backpointers = np.concatenate(
            [result.backpointers for result in results]
        ).tolist()
        ends, end = [], len(word) - 1
        while end >= 0:
            ends.append(end)
            end -= backpointers[end]
        best_pieces[start:][ends] = np.concatenate(
            [result.pieces for result in results]
        )[ends]
    return best_pieces


def _build_lattice(
    model: PieceModel, characters: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    """Return the within-word pieces ending at each character, ordered from longest to length 1."""
    has_next = np.ones(len(characters), bool)
    has_next[word_ends] = False
    ends = np.arange(len(characters))
    hashes = np.zeros(len(characters), np.uint64)
    by_length = []
    while len(ends):
        hashes = extend_hashes(hashes, characters[ends])
        matched, pieces = model.probe(hashes)
        by_length.append((ends[matched], pieces))
        active = matched[has_next[ends[matched]]]
        ends, hashes = ends[active] + 1, hashes[active]
    lattice = np.full((len(characters), len(by_length)), NO_PIECE, np.int32)
    for length, (ends, pieces) in enumerate(by_length, 1):
        lattice[ends, -length] = pieces
    lattice[lattice[:, -1] == NO_PIECE, -1] = model.unknown
    return lattice


def _forward_pass(
    model: PieceModel, lattices: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the Viterbi forward pass over equal-length lattices, starting from `states`.

    Returns the scores, last pieces and backpointers for the initial and all subsequent positions.
    """
    (batch_size, length, max_piece_length), num_initial = (
        lattices.shape,
        states.shape[1],
    )
    word_indices = np.arange(batch_size)
    best_scores = np.zeros((batch_size, num_initial + length))
    last_piece, backpointers = np.zeros((2, batch_size, num_initial + length), np.int32)
    best_scores[:, :num_initial], last_piece[:, :num_initial] = (
        states["score"],
        states["piece"],
    )
    for end in range(num_initial, num_initial + length):
        first = max(0, end - max_piece_length)
        pieces = lattices[:, end - num_initial, first - end :]
        path_scores = best_scores[:, first:end] + model.scores[pieces]
        if model.merges:
            rows, starts = np.nonzero(pieces != NO_PIECE)
            is_valid_split = model.merges.keeps_apart(
                last_piece[rows, first + starts], pieces[rows, starts]
            )
            path_scores[rows[~is_valid_split], starts[~is_valid_split]] = -np.inf
        best_index = path_scores.argmax(axis=1)
        best_scores[:, end] = path_scores[word_indices, best_index]
        last_piece[:, end] = pieces[word_indices, best_index]
        backpointers[:, end] = end - first - best_index
    return best_scores, last_piece, backpointers


def _initial_states(model: PieceModel, num_positions: int) -> np.ndarray:
    """Return the states preceding a word, where only its start position is reachable."""
    return np.array(
        [(-np.inf, model.unknown)] * (num_positions - 1) + [(0, model.unknown)],
        _STATE_DTYPE,
    )


def _find_best_paths(model: PieceModel, lattices: np.ndarray) -> np.ndarray:
    """Return the best-path piece ending at each character, for whole words of equal length."""
    batch_size, length, _ = lattices.shape
    _, last_piece, backpointers = _forward_pass(
        model, lattices, _initial_states(model, 1)[None]
    )
    best_pieces = np.full((batch_size, length), NO_PIECE, np.int32)
    word_indices = np.arange(batch_size)
    ends = np.full(batch_size, length)
    while len(word_indices):
        best_pieces[word_indices, ends - 1] = last_piece[word_indices, ends]
        ends = ends - backpointers[word_indices, ends]
        word_indices = word_indices[ends > 0]
        ends = ends[ends > 0]
    return best_pieces


def _search_chunked_words(
    model: PieceModel, words: Sequence[np.ndarray]
) -> list[list[_ChunkResult]]:
    """Return each word's chunk results, each starting from the previous chunk's exact final state.

    Best paths rarely depend on the initial state for long, so most estimates are right first time.
    Periodic runs are the exception, but their chunks and states repeat and are memoized.
    """
    chunks = [_split_into_chunks(word, model.longest) for word in words]
    initial_state = _initial_states(model, model.longest).tobytes()
    tail_offset = -4 * (model.longest + RUN_UP)
    tails = list(
        {(chunk[tail_offset:], initial_state) for chunk in itertools.chain(*chunks)}
    )
    estimates = {
        text: result.state
        for (text, _), result in zip(tails, _search_chunks(model, tails))
    }
    states = [
        [initial_state, *(estimates[chunk[tail_offset:]] for chunk in word)]
        for word in chunks
    ]
    cache: dict[tuple[bytes, bytes], _ChunkResult] = {}
    while True:
        pending = set()
        for word, boundary_states in zip(chunks, states):
            for index, chunk in enumerate(word):
                if result := cache.get((chunk, boundary_states[index])):
                    boundary_states[index + 1] = result.state
                else:
                    pending.add((chunk, boundary_states[index]))
        if not pending:
            return [[cache[key] for key in zip(*pair)] for pair in zip(chunks, states)]
        cache.update(zip(pending, _search_chunks(model, list(pending))))


def _split_into_chunks(word: np.ndarray, overlap: int) -> list[bytes]:
    """Split a word into padded, equal-length chunks with `overlap` code points of left context."""
    padded = np.pad(word, (overlap, -len(word) % CHUNK))
    return [
        padded[n : n + overlap + CHUNK].tobytes() for n in range(0, len(word), CHUNK)
    ]


def _search_chunks(
    model: PieceModel, starts: Sequence[tuple[bytes, bytes]]
) -> Iterator[_ChunkResult]:
    """Search equal-length chunks from their start states. Scores are relative to the final one."""
    overlap = model.longest
    for batch_start in range(0, len(starts), _CHUNK_BATCH_SIZE):
        chunks, states = zip(*starts[batch_start : batch_start + _CHUNK_BATCH_SIZE])
        characters = np.frombuffer(b"".join(chunks), "<u4")
        batch_size = len(chunks)
        length = len(characters) // len(chunks)
        lattice = _build_lattice(
            model, characters, np.arange(1, batch_size + 1) * length - 1
        )
        states = (
            np.frombuffer(b"".join(states), _STATE_DTYPE)
            .reshape(batch_size, overlap)
            .copy()
        )
        best_scores, pieces, backpointers = _forward_pass(
            model, lattice.reshape(batch_size, length, -1)[:, overlap:], states
        )
        states["score"], states["piece"] = (
            best_scores[:, -overlap:] - best_scores[:, -1:],
            pieces[:, -overlap:],
        )
        final_states = map(np.ndarray.tobytes, states)
        yield from map(
            _ChunkResult, pieces[:, overlap:], backpointers[:, overlap:], final_states
        )
