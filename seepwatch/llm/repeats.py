"""Exact substring deduplication of a corpus using suffix arrays.

Identical windows end their phrases with the same trigger (see `prefix_free`), so the corpus suffix
array splits into independent partitions, one per trigger. Spark builds them in three steps:

1. Parse texts map-side and shuffle only their trigger hashes. A trigger that occurs once needs no
   sorting, which rules out most of a typical corpus.
2. Join the remaining phrases to their bytes and group them by trigger into size-bounded buckets.
3. In each bucket, combine the suffix arrays of the dictionary and the parse. In every run of
   identical windows, all but the earliest are duplicates.

Hashes only filter out non-duplicates; matches are always confirmed on bytes. Two kinds of skew would
overload the sort. A hot trigger is spread over several buckets that are sorted separately, and their
earliest windows are then merged. A run with a short period yields a phrase every few bytes, so it is
compared with itself map-side.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from seepwatch.llm.arrays import (
    HashCache,
    expand_indices,
    flatten_bytes,
    sizes_to_offsets,
    flag_run_starts,
)
from seepwatch.llm.frames import (
    annotate,
    column,
    deduplicate_by_id,
    shuffle_files_freed,
    utf8_bytes,
)
from seepwatch.llm.prefix_free import (
    ParsedPassages,
    PrefixFreeParser,
    Phrases,
    copy_byte_slices,
)
from seepwatch.operators.joins import prefilter, skew_join, split_by_keys
from seepwatch.storage import materialize, materialize_with_cleanup

# Number of window starts parsed per chunk, and of phrase occurrences sorted per bucket.
STRETCH_BYTES = 1 << 19
BUCKET_ENTRIES = 1 << 13
# Size of each task's cache of triggers seen in earlier chunks.
REMEMBERED = 1 << 19

# An occurrence with a null `trigger_offset` represents a periodic run.
_OCCURRENCES_SCHEMA = (
    "trigger bigint, salt bigint, id bigint, start int, trigger_offset int, windows int"
)
# Runs with a `passage` hold the earliest windows in their bucket; all other runs hold duplicates.
_RUNS_SCHEMA = "id bigint, start int, windows int, passage binary"


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate substrings and return each document's id, `n_bytes`, `spans` and `kept` bytes.

    A byte is removed if it lies in a substring of `window` bytes that also starts earlier, either in
    a document with a smaller integer id or in the same document. Substrings may overlap but never
    cross documents. `spans` are the maximal removed ranges, with `start` and an exclusive `end`. A
    span boundary can split a multi-byte character, so `kept` is binary. A document that shares no
    trigger is never shuffled.

    Null texts are treated as empty, texts shorter than a window are unchanged, and longer texts are
    parsed in full, one chunk at a time. Rows with a null id are dropped, and rows with the same id
    are deduplicated by keeping the greatest text. Empty input produces empty output. Other columns
    are ignored, regardless of their names.
    """
    if window < 1:
        raise ValueError("the window needs at least one byte")
    texts = docs.select(column(id_column).cast("bigint"), utf8_bytes(text_column))
    texts = deduplicate_by_id(texts.toDF("id", "text"), "id", "text")
    span_expr = f"shiftleft(bigint(start), 32) + start + windows + {window - 1}"
    packed = expr(f"sort_array(collect_list({span_expr})) AS packed")
    spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_runs(texts, window).groupBy("id").agg(packed),
    )
    affected, unaffected = split_by_keys(texts, spans, ["id"])
    deduplicated = annotate(
        affected.join(spans, "id", "left"),
        expr("if(packed IS NULL, NULL, struct(text, packed))"),
        "spans array<struct<start int, end int>>, rest binary",
        lambda: _cut,
    )
    size_expr = "bigint(length(text))"
    return (
        deduplicated.selectExpr("id", size_expr, "spans", "coalesce(rest, text)")
        .union(unaffected.selectExpr("id", size_expr, "array()", "text"))
        .toDF(id_column, "n_bytes", "spans", "kept")
    )


def _find_repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Find runs of consecutive windows that also occur earlier in the corpus."""
    with shuffle_files_freed(texts.sparkSession):
        occurrences = materialize(
            _routed_uses(texts, window)
            .selectExpr("*", "count(*) OVER (PARTITION BY trigger, salt) AS met")
            .where("salt <> 0 OR met > 1")
            .drop("salt", "met")
        )
        entries = occurrences.where("trigger_offset IS NOT NULL")
        hot_triggers = materialize(
            entries.groupBy("trigger").count().where(f"count > {BUCKET_ENTRIES}")
        )
        doc_ids = materialize(entries.select("id").distinct())
        runs = materialize(
            _with_passages(
                _assign_buckets(entries, hot_triggers),
                prefilter(texts, doc_ids, ["id"]),
                window,
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _find_bucket_duplicates(bucket, window), _RUNS_SCHEMA
            )
        )
    periodic_runs = occurrences.where("trigger_offset IS NULL").select(
        "id", "start", "windows"
    )
    duplicates = runs.where("passage IS NULL").drop("passage").union(periodic_runs)
    return (
        duplicates
        if hot_triggers.isEmpty()
        else duplicates.union(_find_cross_bucket_duplicates(runs, window))
    )


def _routed_uses(texts: DataFrame, window: int) -> DataFrame:
    """Return all phrase occurrences with their shuffle keys, `trigger` and `salt`.

    Chunks and salts depend on row order, so each partition is sorted first. This ensures that a
    retried task emits the same rows when part of its output was read and the rest was lost.
    """
    parse = partial(
        _parse_batches,
        window=window,
        stretch_bytes=STRETCH_BYTES,
        remembered=REMEMBERED,
    )
    return texts.sortWithinPartitions("id").mapInArrow(parse, _OCCURRENCES_SCHEMA)


def _parse_batches(
    batches: Iterator[pa.RecordBatch], window: int, stretch_bytes: int, remembered: int
) -> Iterator[pa.RecordBatch]:
    """Parse concatenated texts in chunks that may cross document boundaries."""
    parser = PrefixFreeParser(window, stretch_bytes + window)
    cache = HashCache(remembered, 1)
    for batch in batches:
        (data, offsets), ids = flatten_bytes(batch["text"]), batch["id"].to_numpy()
        # Valid window starts lie between each even-indexed bound and the next bound.
        last_starts = np.maximum(offsets[:-1], offsets[1:] - window + 1)
        bounds = np.stack([offsets[:-1], last_starts], 1).ravel()
        is_valid = np.arange(len(bounds)) % 2 == 0
        for chunk_start in range(0, len(data) - window + 1, stretch_bytes):
            chunk_stop = min(chunk_start + stretch_bytes, len(data) - window + 1)
            has_window = np.repeat(
                is_valid,
                np.diff(bounds.clip(chunk_start, chunk_stop), append=chunk_stop),
            )
            if has_window.any():
                chunk = data[chunk_start : chunk_stop + window - 1]
                phrases = parser.parse(chunk, has_window)
                rows = (
                    np.searchsorted(offsets, chunk_start + phrases.starts, "right") - 1
                )
                starts = chunk_start + phrases.starts - offsets[rows]
                yield _build_occurrence_batch(
                    phrases, ids[rows], starts, parser.periodic(chunk, phrases), cache
                )


def _build_occurrence_batch(
    phrases: Phrases,
    ids: np.ndarray,
    starts: np.ndarray,
    is_periodic: np.ndarray,
    cache: HashCache,
) -> pa.RecordBatch:
    """Build the occurrence rows for a chunk, collapsing each periodic run into one row.

    Two occurrences from a task prove that a trigger repeats. Later ones are salted to avoid skew.
    """
    order = np.argsort(phrases.trigger_hashes, kind="stable")
    triggers, counts = np.unique(phrases.trigger_hashes, return_counts=True)
    is_cached, (prior_counts,) = cache.recall(triggers)
    cache.note(triggers, prior_counts * is_cached + counts)
    groups, ranks = expand_indices(counts)
    is_salted = is_periodic.copy()
    is_salted[order] |= (prior_counts * is_cached)[groups] + ranks >= 2
    occurrences = {
        "trigger": phrases.trigger_hashes,
        "salt": ((ids << 32) + 2 * starts + 1) * is_salted,
        "id": ids,
        "start": starts.astype(np.int32),
        "trigger_offset": pa.array(
            phrases.trigger_offsets, pa.int32(), mask=is_periodic
        ),
    }
    gaps = phrases.starts - sizes_to_offsets(phrases.windows)[:-1]
    run_starts = np.flatnonzero(flag_run_starts(is_periodic, gaps) | ~is_periodic)
    window_counts = np.add.reduceat(phrases.windows, run_starts).astype(np.int32)
    return (
        pa.record_batch(occurrences)
        .take(run_starts)
        .append_column("windows", pa.array(window_counts))
    )


def _assign_buckets(entries: DataFrame, hot_triggers: DataFrame) -> DataFrame:
    """Assign each entry a `bucket` by trigger. Hot triggers are salted and flagged `is_crowded`."""
    salt = f"pmod(xxhash64(id, start), count DIV {BUCKET_ENTRIES} + 1)"
    bucket = f"pmod(xxhash64(trigger, {salt}), {entries.count() // BUCKET_ENTRIES + 1}) AS bucket"
    return skew_join(entries, hot_triggers, "trigger", "left").selectExpr(
        "* EXCEPT (trigger, count)", bucket, "count IS NOT NULL AS is_crowded"
    )


def _with_passages(entries: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add a `passage` column with the bytes covered by each entry's windows."""
    entry_list = collect_list(struct(*entries.drop("id").columns)).alias("places")
    passage_expr = f"substring(text, start + 1, windows + {window - 1}) AS passage"
    return (
        texts.join(entries.groupBy("id").agg(entry_list), "id")
        .selectExpr("id", "text", "inline(places)")
        .selectExpr("* EXCEPT (text)", passage_expr)
    )


def _find_bucket_duplicates(bucket: pa.Table, window: int) -> pa.Table:
    """Return a bucket's runs of duplicate windows, plus the first occurrences for hot triggers."""
    bucket = bucket.sort_by([("id", "ascending"), ("start", "ascending")])
    parsed = ParsedPassages(
        bucket["passage"], bucket["trigger_offset"].to_numpy(), window
    )
    # Passages with the same parse rank have identical windows, so only the first needs sorting.
    distinct_rows = np.unique(parsed.ranks(), return_index=True)[1]
    rows, shifts, differs = parsed.suffix_order(distinct_rows)
    # Positions follow corpus order, with a gap after each passage to keep runs separate.
    positions = rows * (window + 1) + shifts
    is_duplicate = (
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(differs))[
            np.cumsum(differs) - 1
        ]
    )
    data, offsets = flatten_bytes(bucket["passage"])

    def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ordered = np.sort(positions[mask])
        run_starts = np.flatnonzero(flag_run_starts(ordered - np.arange(len(ordered))))
        return *np.divmod(ordered[run_starts], window + 1), np.diff(
            run_starts, append=len(ordered)
        )

    def build_table(
        rows: np.ndarray,
        shifts: np.ndarray,
        window_counts: np.ndarray,
        with_bytes: bool,
    ):
        passages = pa.nulls(len(rows))
        if with_bytes:
            passages = copy_byte_slices(
                data, offsets[rows] + shifts, window_counts + window - 1
            )
        return pa.table(
            {
                "id": bucket["id"].to_numpy()[rows],
                "start": (bucket["start"].to_numpy()[rows] + shifts).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "passage": passages.cast(pa.binary()),
            }
        )

    duplicates = np.delete(np.arange(len(bucket)), distinct_rows)
    return pa.concat_tables(
        [
            build_table(
                duplicates,
                np.zeros_like(duplicates),
                np.diff(offsets)[duplicates] - window + 1,
                with_bytes=False,
            ),
            build_table(*find_runs(is_duplicate), with_bytes=False),
            build_table(
                *find_runs(~is_duplicate & bucket["is_crowded"].to_numpy()[rows]),
                with_bytes=True,
            ),
        ]
    )


def _find_cross_bucket_duplicates(runs: DataFrame, window: int) -> DataFrame:
    """Find windows that are the earliest in their bucket but duplicate an earlier one in another."""
    first_occurrences = (
        runs.where("passage IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, windows - 1)) AS shift")
        .selectExpr(
            "struct(id, start + shift AS start) AS place",
            f"substring(passage, shift + 1, {window}) AS content",
            "xxhash64(content) AS digest",
        )
    )
    duplicate_digests = materialize(
        first_occurrences.groupBy("digest").count().where("count > 1")
    )
    candidates = prefilter(first_occurrences, duplicate_digests, ["digest"])
    earliest = candidates.groupBy("content").agg(F.min("place").alias("earliest"))
    duplicates = skew_join(candidates, earliest, "content").where("place > earliest")
    return duplicates.selectExpr("place.*", "1 AS windows")


def _cut(affected: dict | None) -> tuple[list[tuple[int, int]], bytes | None]:
    """Merge sorted spans, each packed into one integer, and remove them from the text."""
    if affected is None:
        return [], None
    text = affected["text"]
    spans = []
    kept_parts = []
    max_end = 0
    for packed in affected["packed"]:
        start, end = divmod(packed, 1 << 32)
        if spans and start <= max_end:
            start = spans.pop()[0]
        else:
            kept_parts.append(text[max_end:start])
        max_end = max(max_end, end)
        spans.append((start, max_end))
    return spans, b"".join([*kept_parts, text[max_end:]])
