"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a word window is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually share a fingerprint, so each text produces few of them.
Identical windows have identical fingerprints, so joining documents to items on fingerprint has no
false negatives. Each hit is then expanded to the windows that selected it, which are compared word
for word.

Many items may share a passage, such as their instructions. Each occurrence is therefore joined to a
single key for the set of items containing its window, and a document's item ids are looked up once
per set.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from seepwatch.functions.sql import exprs
from seepwatch.llm.arrays import flag_run_starts, sliding_min
from seepwatch.llm.frames import annotate, column, utf8_bytes
from seepwatch.llm.words import hash_ngrams, split_words, hash_words
from seepwatch.operators.joins import skew_join
from seepwatch.storage import materialize

# A bitmap of item fingerprints filters out nearly all non-matching fingerprints before the join.
# It is capped at 32 MB; past that point, only its false positive rate increases.
_BITS_PER_FINGERPRINT = 1 << 12
MAX_FILTER_BITS = 1 << 28

# A seed is a fingerprint plus the text of the consecutive windows that selected it, from `start`.
_SEEDS_SCHEMA = (
    "seeds array<struct<fingerprint bigint, length int, start bigint, passage string>>"
)


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    gram: int = 5,
    *,
    id_column: str = "doc_id",
    item_id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_hit`, `spans` and sorted `item_ids` for each row of `docs`.

    A match is any `window` consecutive words of an item, or the whole item if it is shorter. Texts
    are tokenized with `split_words`. `spans` are the maximal runs of matched words, as zero-based
    half-open intervals, and `n_hit` is their total length.

    Null and empty texts have no words. Rows are processed independently, so ids may be duplicated
    or null. Duplicate items count once; an item with a null id still matches but is omitted from
    `item_ids`. If `items` is empty, nothing matches. Texts are never truncated, and empty `docs`
    gives empty output. Other columns are ignored, regardless of their names.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")

    def winnow_item(text: bytes) -> tuple[list]:
        words = split_words(text)
        return (_winnow(words, [min(window, len(words))], gram),)

    item_texts = items.select(column(item_id_column), utf8_bytes(text_column)).toDF(
        "item", "text"
    )
    item_seeds = materialize(
        annotate(
            item_texts, col("text"), _SEEDS_SCHEMA, lambda: winnow_item
        ).selectExpr("item", "inline(seeds)")
    )
    num_seeds, lengths = item_seeds.selectExpr(
        "count(*)", "collect_set(length)"
    ).first()
    bitmap = _build_bitmap(item_seeds, num_seeds)

    def winnow_document(text: bytes) -> tuple[int, list]:
        words = split_words(text)
        return len(words), _winnow(words, lengths, gram, bitmap)

    texts = docs.select(column(id_column), utf8_bytes(text_column)).toDF("id", "text")
    winnowed = annotate(
        texts, col("text"), f"n_words bigint, {_SEEDS_SCHEMA}", lambda: winnow_document
    )
    winnowed = materialize(
        winnowed.selectExpr(
            "monotonically_increasing_id() AS row", "id", "n_words", "seeds"
        )
    )
    seeds = winnowed.selectExpr("row", "inline(seeds)")
    hits = skew_join(
        seeds, item_seeds.select("fingerprint").distinct(), "fingerprint", "left_semi"
    )
    matches = _match(
        _extend_seeds(hits, "row"),
        _with_item_set_digest(_extend_seeds(item_seeds, "item")),
    )
    return winnowed.join(matches, "row", "left").select(
        col("id").alias(id_column),
        "n_words",
        *exprs(
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        ),
    )


def _winnow(
    words: Sequence[bytes],
    lengths: Sequence[int],
    gram: int,
    bitmap: np.ndarray | None = None,
) -> list[tuple[int, int, int, str]]:
    """Return a text's seeds for each window length, optionally prefiltered by `bitmap`."""
    hashes, seeds = hash_words(words), []
    for length in lengths:
        if not 0 < length <= len(words):
            continue
        gram_size = min(gram, length)
        min_hashes = sliding_min(hash_ngrams(hashes, gram_size), length - gram_size + 1)
        starts = np.flatnonzero(flag_run_starts(min_hashes))
        candidates = range(len(starts))
        if bitmap is not None:
            bits = min_hashes[starts] & (64 * len(bitmap) - 1)
            candidates = np.flatnonzero(bitmap[bits >> 6] >> (bits & 63) & 1)
        for i in candidates:
            start = starts[i]
            stop = starts[i + 1] if i + 1 < len(starts) else len(min_hashes)
            passage = b" ".join(words[start : stop + length - 1]).decode(
                errors="backslashreplace"
            )
            seeds.append((int(min_hashes[start]), length, int(start), passage))
    return seeds


def _build_bitmap(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each fingerprint's low bits."""
    num_bits = min(MAX_FILTER_BITS, _BITS_PER_FINGERPRINT << count.bit_length())
    nonzero_words = (
        seeds.groupBy(expr(f"shiftright(fingerprint & {num_bits - 1}, 6) AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _extend_seeds(seeds: DataFrame, key_column: str) -> DataFrame:
    """Explode each seed into the `words`, `start` and `end` of the windows it covers."""
    windows = """transform(sequence(1, size(passage) - length + 1),
        n -> array_join(slice(passage, n, length), ' '))"""
    return (
        seeds.selectExpr(
            key_column, "start", "length", "split(passage, ' ') AS passage"
        )
        .selectExpr(
            key_column, "start", "length", f"posexplode({windows}) AS (shift, words)"
        )
        .selectExpr(
            key_column,
            "words",
            "start + shift + length AS end",
            "start + shift AS start",
        )
    )


def _with_item_set_digest(item_windows: DataFrame) -> DataFrame:
    """Deduplicate (`words`, `item`) and add `holders`, a 128-bit digest of each window's item set."""
    pairs = item_windows.select("words", "item").distinct()
    digest = (
        "struct(bit_xor(xxhash64(0, item)) AS low, bit_xor(xxhash64(1, item)) AS high)"
    )
    digests = pairs.groupBy("words").agg(expr(f"{digest} AS holders"))
    return materialize(skew_join(pairs, digests, "words"))


def _match(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return `n_hit`, `spans` and `item_ids` for each row that shares a window with an item."""
    occurrences = skew_join(
        windows, item_windows.select("words", "holders").distinct(), "words"
    )
    row_matches = materialize(_aggregate_matches(occurrences))
    items = (
        row_matches.selectExpr("row", "explode(holder_sets) AS holders")
        .transform(
            skew_join, item_windows.select("holders", "item").distinct(), "holders"
        )
        .groupBy("row")
        .agg(expr("sort_array(collect_set(item)) AS item_ids"))
    )
    return row_matches.drop("holder_sets").join(items, "row")


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Merge each row's matched windows into spans and collect its distinct item set digests."""
    prev_max_end = """max(end) OVER (PARTITION BY row ORDER BY start, end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    # A window starting after the max end of all earlier windows (`reach`) begins a new span, and
    # the previous span ends at `reach`.
    span_start = "if(start > reach, struct(start, reach), NULL)"
    spans = """transform(openers, (opener, n) ->
        struct(opener.start AS start, coalesce(get(openers, n + 1).reach, last_end) AS end))"""
    return (
        matches.selectExpr(
            "row", "holders", "start", "end", f"coalesce({prev_max_end}, -1) AS reach"
        )
        .groupBy("row")
        .agg(
            *exprs(
                "sum(greatest(0, end - greatest(start, reach))) AS n_hit",
                f"sort_array(collect_list({span_start})) AS openers",
                "max(end) AS last_end",
                "collect_set(holders) AS holder_sets",
            )
        )
        .selectExpr("row", "n_hit", f"{spans} AS spans", "holder_sets")
    )
