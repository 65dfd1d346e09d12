"""Read every file in an output folder as searchable text chunks.

Files are listed and read on the executors with `pyarrow.fs`. Unlike Spark's readers, this includes
hidden and superseded files and does not require table schemas.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage

PIECE_BYTES = 8 * 1024 * 1024
_CHUNKS_PER_TASK = 16
_FILES_PER_BATCH, _ROWS_PER_BATCH = 10_000, 1024
# This byte never occurs in UTF-8, so a match cannot span adjacent table cells.
_CELL_SEPARATOR = b"\xff"

_LISTING_SCHEMA = "path string, size bigint"


def read_text_chunks(spark: SparkSession, folder: str, overlap: int) -> DataFrame:
    """Read each `file` under a folder in chunks: string values for Parquet, raw bytes otherwise.

    A chunk's `text` holds its `own_bytes` plus up to `overlap` bytes of the next chunk.
    """
    uri = storage.arrow_uri(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    files = storage.materialize(
        spark.sql("SELECT '' AS path, bigint(NULL) AS size")
        .mapInArrow(partial(_expand_folders, uri=uri, recursive=False), _LISTING_SCHEMA)
        .repartition(parallelism, "path")
        .mapInArrow(partial(_expand_folders, uri=uri, recursive=True), _LISTING_SCHEMA)
        .where("size > 0 AND NOT endswith(path, '.crc')")
    )
    total_bytes = files.selectExpr("coalesce(sum(size), 0)").first()[0]
    return (
        files.selectExpr("*", f"explode(sequence(0, size - 1, {PIECE_BYTES})) AS start")
        .repartition(
            max(parallelism, total_bytes // (PIECE_BYTES * _CHUNKS_PER_TASK)),
            "path",
            "start",
        )
        .mapInArrow(
            partial(_read, uri=uri, step=PIECE_BYTES, overlap=overlap),
            "file string, own_bytes bigint, text binary",
        )
    )


def _expand_folders(
    batches: Iterable[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row (null `size`) with a listing of its contents."""
    filesystem, root = FileSystem.from_uri(uri)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for folder in batch["path"].filter(batch["size"].is_null()).to_pylist():
            file_infos = iter(
                filesystem.get_file_info(
                    FileSelector(root + folder, recursive=recursive)
                )
            )
            while info_batch := list(itertools.islice(file_infos, _FILES_PER_BATCH)):
                rows = [
                    {"path": info.path.removeprefix(root), "size": info.size}
                    for info in info_batch
                ]
                yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _read(
    batches: Iterable[pa.RecordBatch], uri: str, step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        path = chunk["path"]
        size = chunk["size"]
        start = chunk["start"]
        with filesystem.open_input_file(root + path) as source:
            if path.endswith(".parquet"):
                cells = _read_string_cells(
                    pq.ParquetFile(source), start // step, -(-size // step)
                )
                texts = ((len(text), text) for text in cells)
            else:
                texts = [
                    (step, source.read_at(min(step + overlap, size - start), start))
                ]
            for own_bytes, text in texts:
                yield pa.record_batch(
                    {"file": [path[1:]], "own_bytes": [own_bytes], "text": [text]}
                )


def _read_string_cells(
    parquet_file: pq.ParquetFile, split_index: int, num_splits: int
) -> Iterator[bytes]:
    """Yield the string values from one split's row groups, which are assigned round-robin."""
    for row_group in range(split_index, parquet_file.num_row_groups, num_splits):
        for batch in parquet_file.iter_batches(
            _ROWS_PER_BATCH, [row_group], use_threads=False
        ):
            yield _CELL_SEPARATOR.join(_iter_strings(batch.to_struct_array()))


def _iter_strings(values: pa.Array) -> Iterator[bytes]:
    if pa.types.is_struct(values.type):
        for field in values.flatten():
            yield from _iter_strings(field)
    elif pa.types.is_dictionary(values.type):
        yield from _iter_strings(values.dictionary_decode())
    elif pa.types.is_nested(values.type):
        yield from _iter_strings(values.values)
    elif values.type in (
        pa.string(),
        pa.large_string(),
        pa.binary(),
        pa.large_binary(),
    ):
        yield from pc.drop_null(values).cast(pa.large_binary()).to_pylist()
