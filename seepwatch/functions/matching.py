"""Two text searches that Spark has no built-in for, implemented as vectorized Arrow UDFs.

Spark can extract regex matches, but not the positions of the matches or their groups. Arrow's RE2
kernels can, and they run in linear time, so catastrophic backtracking cannot stall a task.
"""

import itertools
import re
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from seepwatch.functions.batches import apply_in_slices
from seepwatch.functions.entropy import entropies
from seepwatch.functions.literals import LiteralIndex

_MATCH_SCHEMA = "rule string, start_pos int, start_byte int, line_num int, value string, entropy double"

# Use plain substring search for up to _FEW_VALUES values, and for any longer than _LONGEST_KEY.
_FEW_VALUES, _LONGEST_KEY = 32, 4096

# A rule's name, its pattern and the capture group that holds the value.
SearchSpec = tuple[str, str, int]

# The byte 0xFF never occurs in UTF-8, so it can safely delimit each match.
_MARKER_BYTE = 0xFF
_MARKED_MATCH = b"\xff\\0\xff"

# Matches quoted literals, escapes and character classes (where a parenthesis does not open a
# group), or the start of a capture group.
_PATTERN_TOKEN = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?(?:\[:\^?\w+:\]|\\.|[^\]])*\]|(\((?!\?)|\(\?P?<\w+>)",
    re.DOTALL,
)

# Together, these texts cover every kind of boundary at which an empty match is possible.
_BOUNDARY_TEXTS = ["", "a", " ", "\n", "_0  \n\n_\n _"]


def build_matcher(
    searches: Sequence[SearchSpec], include_repeats: bool = False, timed: bool = False
) -> Callable[[str], Column]:
    """Build a UDF that returns each text's matches ordered by position, and never null.

    If `timed` is set, the UDF returns a struct of the `hits` and the `seconds` spent finding them.
    Each batch is timed as a whole, and the time is allocated to its texts in proportion to size.
    """
    index = LiteralIndex([pattern for _, pattern, _ in searches])

    def find_matches(texts: pa.Array) -> pa.Array:
        start_time = time.perf_counter()
        hits = locate_matches(texts, searches, index, include_repeats)
        if not timed:
            return hits
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        seconds = sizes * ((time.perf_counter() - start_time) / max(sizes.sum(), 1))
        return pa.StructArray.from_arrays(
            [hits, pa.array(seconds)], names=["hits", "seconds"]
        )

    hits_type = f"array<struct<{_MATCH_SCHEMA}{', is_repeat boolean' if include_repeats else ''}>>"
    data_type = f"struct<hits {hits_type}, seconds double>" if timed else hits_type
    # The matches are deterministic. Marking the UDF nondeterministic stops the optimizer from
    # duplicating the search in every filter on its result.
    return arrow_udf(find_matches, data_type).asNondeterministic()


def locate_matches(
    texts: pa.Array,
    searches: Sequence[SearchSpec],
    index: LiteralIndex | None = None,
    include_repeats: bool = False,
) -> pa.Array:
    """Return the leftmost, non-overlapping matches of each search.

    The optional `index` lets each pattern skip texts it cannot match. With `include_repeats`, other
    occurrences of a matched value in the same text are also returned, flagged `is_repeat`.
    """
    texts = texts.cast(pa.large_string())
    return apply_in_slices(
        lambda chunk: _locate_in_slice(chunk, searches, index, include_repeats), texts
    )


def _locate_in_slice(
    texts: pa.Array,
    searches: Sequence[SearchSpec],
    index: LiteralIndex | None,
    include_repeats: bool,
) -> pa.Array:
    """Find the matches in one slice of a batch. Duplicate texts are searched only once."""
    encoded = texts.fill_null("").dictionary_encode()
    texts = encoded.dictionary
    offsets, data = _get_buffers(texts)
    candidates = index.candidates(data, offsets) if index else {}
    search_bounds = [
        _value_bounds(texts, pattern, group, candidates.get(search_id))
        for search_id, (_, pattern, group) in enumerate(searches)
    ]
    search_ids = np.repeat(
        np.arange(len(search_bounds)), [len(part) for part in search_bounds]
    )
    table = np.column_stack(
        [np.concatenate([np.empty((0, 2), np.int64), *search_bounds]), search_ids]
    )
    if include_repeats:
        repeats = np.fromiter(
            _find_repeats(data, offsets, table), np.dtype((np.int64, 3))
        )
        table = np.concatenate([table, repeats])
    order = np.argsort(table[:, 0], kind="stable")
    is_repeat = order >= len(search_ids)
    bounds = table[order, :2]
    search_ids = table[order, 2]

    starts = bounds[:, 0]
    text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]

    def count_before(mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(mask)
        return np.searchsorted(positions, starts) - np.searchsorted(
            positions, text_starts
        )

    continuation_bytes = count_before(data & 0xC0 == 0x80)
    values = _cut(data, bounds)
    fields = {
        "rule": pa.array([name for name, _, _ in searches], pa.string()).take(
            search_ids
        ),
        "start_pos": pa.array(
            starts - text_starts - continuation_bytes + 1, pa.int32()
        ),
        "start_byte": pa.array(starts - text_starts, pa.int32()),
        "line_num": pa.array(count_before(data == ord("\n")) + 1, pa.int32()),
        "value": values,
        "entropy": entropies(values),
        **({"is_repeat": pa.array(is_repeat)} if include_repeats else {}),
    }
    matches = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    list_offsets = pa.array(np.searchsorted(starts, offsets), pa.int32())
    return pa.ListArray.from_arrays(list_offsets, matches).take(encoded.indices)


def validate_pattern(pattern: str, value_group: int) -> None:
    """Raise ValueError if the pattern is invalid, lacks `value_group` or can match empty text."""
    try:
        marked = pc.replace_substring_regex(
            pa.array(_BOUNDARY_TEXTS), pattern, _MARKED_MATCH
        )
    except pa.ArrowInvalid as error:
        raise ValueError(f"invalid pattern: {error}") from None
    if any(
        b"" in text.split(bytes([_MARKER_BYTE]))[1::2]
        for text in marked.view(pa.binary()).tolist()
    ):
        raise ValueError("the pattern can match empty text")
    if not 0 <= value_group <= sum(map(bool, _PATTERN_TOKEN.findall(pattern))):
        raise ValueError(f"the pattern has no group {value_group}")


def _get_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a newly built (unsliced) string array."""
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return offsets, np.frombuffer(data or b"", np.uint8, offsets[-1])


def _cut(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    substrings = [data[start:end].tobytes() for start, end in bounds.tolist()]
    return pa.array(substrings, pa.binary()).view(pa.string())


def _value_bounds(
    texts: pa.LargeStringArray, pattern: str, group: int, candidates: np.ndarray | None
) -> np.ndarray:
    """Return the start and end of each non-empty value, as byte offsets into the data buffer."""
    rows = candidates
    if rows is None:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_numpy()
    if not len(rows):
        return np.empty((0, 2), np.int64)
    offsets, data = _get_buffers(texts)
    marked_offsets, marked_data = _get_buffers(
        pc.replace_substring_regex(texts.take(rows), pattern, _MARKED_MATCH)
    )
    markers = np.flatnonzero(marked_data == _MARKER_BYTE)
    marker_rows = np.searchsorted(marked_offsets, markers, side="right") - 1
    num_prior_markers = np.arange(len(markers)) - np.searchsorted(
        marker_rows, marker_rows
    )
    positions = (
        offsets[rows[marker_rows]]
        + markers
        - marked_offsets[marker_rows]
        - num_prior_markers
    )
    bounds = positions.reshape(-1, 2)
    if group == 0:
        return bounds
    rows = rows[marker_rows[::2]]
    has_context = np.stack(
        [bounds[:, 0] > offsets[rows], bounds[:, 1] < offsets[rows + 1]], axis=1
    )
    return _group_bounds(data, bounds, has_context, _isolate_group(pattern, group))


def _isolate_group(pattern: str, group: int) -> str:
    """Rewrite the pattern so that `group` is named `value` and all others are non-capturing."""
    group_numbers = itertools.count(1)

    def rewrite_token(token: re.Match) -> str:
        if not token[1]:
            return token[0]
        return "(?P<value>" if next(group_numbers) == group else "(?:"

    return _PATTERN_TOKEN.sub(rewrite_token, pattern)


def _group_bounds(
    data: np.ndarray, matches: np.ndarray, has_context: np.ndarray, pattern: str
) -> np.ndarray:
    """Rerun the pattern on each match to locate its `value` group.

    `has_context` flags whether there is text before and after a match. If so, one extra byte is
    included on that side, so that anchors and word boundaries behave as in the original match.
    """
    results = []
    for before, after in itertools.product((0, 1), repeat=2):
        windows = matches[(has_context == (before, after)).all(axis=1)] + (
            -before,
            after,
        )
        anchored = rf"\A\C{{{before}}}(?:{pattern})\C{{{after}}}\z"
        spans = pc.struct_field(
            pc.extract_regex_span(_cut(data, windows), anchored), "value"
        )
        starts, lengths = spans.flatten().to_numpy().reshape(-1, 2).T
        starts = starts + windows[spans.is_valid().to_numpy(zero_copy_only=False), 0]
        results.append(np.stack([starts, starts + lengths], axis=1)[lengths > 0])
    return np.concatenate(results)


def _find_repeats(
    data: np.ndarray, offsets: np.ndarray, matches: np.ndarray
) -> Iterator[tuple]:
    """Yield (start, end, search ID) rows covering other occurrences of each match in its text."""
    matches_by_row = defaultdict(set)
    rows = np.searchsorted(offsets, matches[:, 0], side="right") - 1
    for row, match in zip(rows.tolist(), matches.tolist(), strict=True):
        matches_by_row[row].add(tuple(match))
    for row, row_matches in matches_by_row.items():
        base = int(offsets[row])
        text = data[base : offsets[row + 1]].tobytes().decode("latin-1")
        search_ids = defaultdict(set)
        for start, end, search_id in row_matches:
            search_ids[text[start - base : end - base]].add(search_id)
        for value, starts in find_occurrences(text, search_ids).items():
            last_end = 0
            for start, next_start in zip(starts, [*starts[1:], len(text)], strict=True):
                # Skip overlapping occurrences that are fully covered by their neighbours.
                if next_start > last_end:
                    last_end = start + len(value)
                    yield from {
                        (base + start, base + last_end, i) for i in search_ids[value]
                    } - row_matches


def find_occurrences(text: str, values: Collection[str]) -> dict[str, list[int]]:
    """Map each value found in `text` to its start positions, including overlapping occurrences."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    positions = defaultdict(list)
    for value in values:
        if len(values) > _FEW_VALUES and len(value) <= _LONGEST_KEY:
            automaton.add_word(value, value)
            continue
        start = -1
        while (start := text.find(value, start + 1)) >= 0:
            positions[value].append(start)
    automaton.make_automaton()
    for end_index, value in automaton.iter(text) if len(automaton) else ():
        positions[value].append(end_index + 1 - len(value))
    return positions


def contains_each(text: Column, values: Column) -> Column:
    """Return one boolean per value indicating whether `text` contains it, in a single pass."""
    return arrow_udf(_contains_each_batch, "array<boolean>")(text, values)


def _contains_each_batch(texts: pa.Array, value_lists: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), value_lists.to_pylist(), strict=True)
    flags = [
        None if text is None else _find_values(text, values) for text, values in pairs
    ]
    return pa.array(flags, pa.list_(pa.bool_()))


def _find_values(
    text: str, values: list[str], max_key_length: int = _LONGEST_KEY
) -> list[bool]:
    """Search with Aho-Corasick. The rare values too long for the trie use substring search."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for value in values:
        if len(value) <= max_key_length:
            automaton.add_word(value, value)
    automaton.make_automaton()
    matched = {value for _, value in automaton.iter(text)} if len(automaton) else set()
    return [
        value in (matched if len(value) <= max_key_length else text) for value in values
    ]
