"""Word n-gram (shingle) sets, and counts of the n-grams exclusive to each document.

Nearly all n-grams in a corpus occur once. Counting them as rows would shuffle several times the
corpus size, so they are shuffled as packed arrays of four-byte hashes and document ids. N-grams
exclusive to a document within its chunk are provisionally counted as exclusive, and corrections are
emitted only for those that also occur in other chunks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seepwatch.llm.arrays import flatten_bytes, chunk_by_size, flag_run_starts
from seepwatch.llm.words import hash_ngrams, hash_words

# Bytes of input text per chunk (sorted at once by a task) and per bucket (counted together).
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20

_COUNTS_DTYPE = np.dtype([("id", "i8"), ("size", "i4"), ("own", "i4")])
_PACKED_SCHEMA = (
    "bucket bigint, sole binary, owners binary, repeated binary, tallies binary"
)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of `length` words.

    A shorter text forms a single shingle. Words are split on ASCII whitespace, and only ASCII
    letters are lowercased.
    """
    hashes = hash_words(text.lower().split())
    ngrams = np.sort(hash_ngrams(hashes, min(length, len(hashes))))
    return ngrams[flag_run_starts(ngrams)]


def count_exclusive_shingles(texts: DataFrame, length: int) -> DataFrame:
    """Count the distinct (`size`) and exclusive (`own`) shingles of each `id`'s binary `text`.

    Truncated hashes can collide, so `own` may undercount slightly but never overcounts. An n-gram
    is shuffled once per chunk that contains it, regardless of its frequency.
    """
    total_bytes = texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism, total_bytes // BUCKET_BYTES
    )
    return (
        texts.mapInArrow(
            partial(_partition_shingles, length=length, buckets=buckets), _PACKED_SCHEMA
        )
        .repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: _subtract_shared_ngrams(rows, buckets),
            "home bigint, tallies binary",
        )
        .repartition(buckets, "home")
        .groupBy("home")
        .applyInArrow(_sum_counts, "id bigint, size bigint, own bigint")
    )


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield exclusive n-grams, shared n-grams and partial counts for each chunk and bucket."""
    for batch in batches:
        for chunk in chunk_by_size(
            np.diff(flatten_bytes(batch["text"])[1]), CHUNK_BYTES
        ):
            ids = batch["id"][chunk].to_numpy()
            shingle_sets = [
                shingle_set(text, length) for text in batch["text"][chunk].to_pylist()
            ]
            sizes = np.array([len(ngrams) for ngrams in shingle_sets])
            hashes = np.concatenate(shingle_sets) % (buckets << 32)
            order = np.argsort(hashes)
            sorted_hashes = hashes[order]
            is_run_start = flag_run_starts(sorted_hashes)
            is_exclusive = is_run_start & np.roll(is_run_start, -1)
            # Restore document order within each bucket so that the owner ids compress well.
            indices = (
                np.sort(sorted_hashes[is_exclusive] >> 32 << 32 | order[is_exclusive])
                & 0xFFFFFFFF
            )
            exclusive = hashes[indices]
            owner_ids = np.repeat(ids, sizes)[indices]
            shared = sorted_hashes[is_run_start & ~is_exclusive]
            exclusive_counts = np.bincount(
                np.repeat(np.arange(len(ids)), sizes)[indices], minlength=len(ids)
            )
            counts, count_buckets = _sort_counts_by_bucket(
                np.rec.fromarrays([ids, sizes, exclusive_counts], _COUNTS_DTYPE),
                buckets,
            )
            used_buckets = np.union1d(
                (sorted_hashes >> 32)[flag_run_starts(sorted_hashes >> 32)],
                count_buckets,
            )
            yield pa.record_batch(
                {
                    "bucket": used_buckets,
                    "sole": _pack_buckets(
                        exclusive.astype(np.uint32), exclusive >> 32, used_buckets
                    ),
                    "owners": _pack_buckets(owner_ids, exclusive >> 32, used_buckets),
                    "repeated": _pack_buckets(
                        shared.astype(np.uint32), shared >> 32, used_buckets
                    ),
                    "tallies": _pack_buckets(counts, count_buckets, used_buckets),
                }
            )


def _sort_counts_by_bucket(
    counts: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition counts by id and return them sorted by bucket, along with their bucket ids."""
    bucket_ids = (counts["id"] * 0x2545F4914F6CDD1D >> 32) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    return counts[order], bucket_ids[order]


def _pack_buckets(
    values: np.ndarray, buckets: np.ndarray, used_buckets: np.ndarray
) -> pa.Array:
    """Pack values into one binary entry per used bucket. Both bucket arrays must be ascending."""
    offsets = (
        np.append(np.searchsorted(buckets, used_buckets), len(values)) * values.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(used_buckets), buffers)


def _unpacked(values: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return flatten_bytes(values)[0].view(dtype)


def _subtract_shared_ngrams(rows: pa.Table, buckets: int) -> pa.Table:
    """Return a bucket's partial counts, plus negative corrections for n-grams shared across chunks."""
    owner_ids = _unpacked(rows["owners"], np.int64)
    hashes = np.concatenate(
        [_unpacked(rows[name], np.uint32) for name in ("sole", "repeated")]
    )
    indexed_hashes = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
    is_run_start = flag_run_starts(indexed_hashes >> 32)
    shared_indices = (
        indexed_hashes[~(is_run_start & np.roll(is_run_start, -1))] & 0xFFFFFFFF
    )
    ids, shared_counts = np.unique(
        owner_ids[shared_indices[shared_indices < len(owner_ids)]], return_counts=True
    )
    corrections = np.rec.fromarrays(
        [ids, np.zeros_like(shared_counts), -shared_counts], _COUNTS_DTYPE
    )
    counts, count_buckets = _sort_counts_by_bucket(
        np.concatenate([_unpacked(rows["tallies"], _COUNTS_DTYPE), corrections]),
        buckets,
    )
    used_buckets = np.unique(count_buckets)
    return pa.table(
        {
            "home": used_buckets,
            "tallies": _pack_buckets(counts, count_buckets, used_buckets),
        }
    )


def _sum_counts(rows: pa.Table) -> pa.Table:
    counts = _unpacked(rows["tallies"], _COUNTS_DTYPE)
    table = pa.table(
        {name: counts[name].astype(np.int64) for name in _COUNTS_DTYPE.names}
    )
    sums = table.group_by("id", use_threads=False).aggregate(
        [("size", "sum"), ("own", "sum")]
    )
    return sums.rename_columns({"size_sum": "size", "own_sum": "own"})
