"""Write named text files, such as reports and JSON exports, from ordered fragments.

Tasks sort and render the fragments in parallel, each writing a part file to a shared directory.
A single task then assembles each document by copying byte ranges to a temporary file and renaming
it. No document is held in memory, readers never see a partial write, and other files in the output
directory are unaffected.
"""

import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from seepwatch import storage

_COPY_BUFFER_BYTES = 8 * 1024 * 1024
_RANGES_SCHEMA = "path string, task bigint, part string, start bigint, size bigint"


def write_documents(
    fragments: DataFrame,
    folder: str,
    order_by: Sequence[str] = (),
    text_expr: str = "text",
) -> None:
    """Write one file per `path` under `folder`, concatenating its fragments sorted by `order_by`.

    `text_expr` is the column or expression for the text. It is evaluated once, after sorting.
    """
    spark = fragments.sparkSession
    rendered = fragments.orderBy("path", *order_by).selectExpr(
        "path", "spark_partition_id() AS task", f"binary({text_expr}) AS data"
    )
    with storage.scratch_folder(spark) as staging_dir:
        parts = storage.arrow_uri(spark, staging_dir)
        root = storage.arrow_uri(spark, folder)
        ranges = rendered.mapInArrow(partial(_write_part, parts=parts), _RANGES_SCHEMA)
        ranges_by_path = ranges.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        assembled = ranges_by_path.sortWithinPartitions(
            "path", "task", "start"
        ).mapInArrow(partial(_concat_ranges, parts=parts, root=root), "path string")
        assembled.write.format("noop").mode("append").save()


def join_documents(header: DataFrame, sources: Sequence[str], folder: str) -> None:
    """Write the single `header` row's `text`, then the source files, to its `path` in `folder`."""
    spark = header.sparkSession
    root = storage.arrow_uri(spark, folder)
    uris = [storage.arrow_uri(spark, s) for s in sources]

    def concat_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = FileSystem.from_uri(root)
        for row in _rows(batches):
            blocks = (
                block
                for uri in uris
                for block in _read_blocks(*FileSystem.from_uri(uri))
            )
            content = itertools.chain([row["text"].encode()], blocks)
            _write_file_atomically(
                filesystem, posixpath.join(base_dir, row["path"]), content
            )
        yield from ()

    header.mapInArrow(concat_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def _write_part(
    batches: Iterable[pa.RecordBatch], parts: str
) -> Iterator[pa.RecordBatch]:
    """Write a task's fragments to a part file and yield the byte ranges for each document.

    Each task attempt writes its own part file, so retries are safe.
    """
    filesystem, base_dir = FileSystem.from_uri(parts)
    part_path = posixpath.join(base_dir, uuid.uuid4().hex)
    with filesystem.open_output_stream(part_path) as stream:
        for batch in filter(len, batches):
            paths = pc.run_end_encode(batch["path"])
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), paths.run_ends])
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["data"]), b""
            )
            part_metadata = {"task": batch["task"][0].as_py(), "part": part_path}
            ranges = [
                {
                    "path": path,
                    **part_metadata,
                    "start": stream.tell(),
                    "size": stream.write(chunk),
                }
                for path, chunk in zip(
                    paths.values.to_pylist(), chunks.to_pylist(), strict=True
                )
            ]
            yield pa.RecordBatch.from_pylist(ranges)


def _concat_ranges(
    batches: Iterable[pa.RecordBatch], parts: str, root: str
) -> Iterator[pa.RecordBatch]:
    (staging_fs, _), (output_fs, base_dir) = FileSystem.from_uri(
        parts
    ), FileSystem.from_uri(root)
    for path, rows in itertools.groupby(_rows(batches), key=itemgetter("path")):
        ranges = map(itemgetter("part", "start", "size"), rows)
        content = (
            block
            for byte_range in ranges
            for block in _read_blocks(staging_fs, *byte_range)
        )
        _write_file_atomically(output_fs, posixpath.join(base_dir, path), content)
    yield from ()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _read_blocks(
    filesystem: FileSystem, path: str, start: int = 0, size: int | None = None
) -> Iterator[bytes]:
    with filesystem.open_input_file(path) as source:
        end = source.size() if size is None else start + size
        for offset in range(start, end, _COPY_BUFFER_BYTES):
            yield source.read_at(min(_COPY_BUFFER_BYTES, end - offset), offset)


def _write_file_atomically(
    filesystem: FileSystem, path: str, content: Iterable[bytes]
) -> None:
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.writelines(content)
    filesystem.move(temp_path, path)
