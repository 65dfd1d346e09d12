"""Digests of id lists that may be too large to collect in memory."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs

# Id ranges are sorted and serialized in parallel. Ids in a range differ only in this many low bits.
ID_RANGE_BITS = 16
_ROWS_PER_BATCH = 10_000


def id_list_digests(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return each key with the `sha256` of its integer ids, sorted ascending and comma-separated.

    SHA-256 cannot be parallelized, so a single task streams all of a key's id ranges in order.
    """
    joined_ids = (
        f"array_join(CAST(sort_array(collect_list({id_column})) AS array<string>), ',')"
    )
    id_ranges = df.groupBy(
        *exprs(
            f"struct({', '.join(key_columns)}) AS key",
            f"{id_column} >> {ID_RANGE_BITS} AS stretch",
        )
    ).agg(*exprs(f"binary({joined_ids}) AS ids"))
    return (
        id_ranges.repartition("key")
        .sortWithinPartitions("key", "stretch")
        .mapInArrow(
            _digest_id_ranges,
            id_ranges.selectExpr("key", "string(NULL) AS sha256").schema,
        )
        .select("key.*", "sha256")
    )


def _digest_id_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    rows = (
        row
        for batch in itertools.chain([first_batch], batches)
        for row in batch.to_pylist()
    )
    digests = (
        {"key": key, "sha256": _digest(map(itemgetter("ids"), group))}
        for key, group in itertools.groupby(rows, itemgetter("key"))
    )
    schema = pa.schema([first_batch.field("key"), ("sha256", pa.string())])
    while chunk := list(itertools.islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _digest(id_ranges: Iterator[bytes]) -> str:
    digest = hashlib.sha256(next(id_ranges))
    for id_range in id_ranges:
        digest.update(b"," + id_range)
    return digest.hexdigest()
