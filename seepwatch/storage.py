"""Helpers for shared cluster storage, intermediate tables and small metadata files."""

import contextlib
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Hadoop filesystem schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Storage path of each DataFrame returned by `materialize`.
_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Paths of the tables materialized in the innermost `temporary_tables` block.
_TEMP_TABLES: ContextVar[list[str]] = ContextVar("temporary_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seepwatch-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return the requested output folder, defaulting to a unique path in the shared folder."""
    if requested:
        return str(requested).rstrip("/")
    return f"{shared_folder(spark)}/seepwatch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store it in the shared folder, so it survives executor loss.

    This writes a table because `checkpoint` retains the size estimate of the plan it truncates,
    and iterative self-joins square that estimate on every iteration. A table reports its actual
    size and supports column pruning. It is deleted when it is released or, failing that, when
    the application exits.
    """
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate tables it materialized."""
    path = _new_scratch_path(spark)
    with temporary_tables(spark):
        df = build()
        df.write.parquet(path)
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    table = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED[table] = path
    _TEMP_TABLES.get([]).append(path)
    return table


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, even on failure."""
    paths: list[str] = []
    token = _TEMP_TABLES.set(paths)
    try:
        yield
    finally:
        _TEMP_TABLES.reset(token)
        for path in paths:
            _remove_table(spark, path)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. Call only once nothing downstream needs them."""
    for table in tables:
        _remove_table(table.sparkSession, _MATERIALIZED.pop(table))


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then release `previous_df`."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


@contextlib.contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    path = _new_scratch_path(spark)
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/seepwatch-scratch/{uuid.uuid4().hex}"


def _remove_table(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.cancelDeleteOnExit(hadoop_path)
    filesystem.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, in the format Spark's file sources use."""
    return _resolve_path(spark, path)[1].toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI that tasks can open with `pyarrow.fs`."""
    uri = _resolve_path(spark, path)[1].toUri()
    scheme = _ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing output at `path` into a sibling `_superseded` folder."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return
    name = f"{hadoop_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    _, archive_path = _resolve_path(
        spark, f"{hadoop_path.getParent().toString()}/_superseded/{name}"
    )
    if not (
        filesystem.mkdirs(archive_path.getParent())
        and filesystem.rename(hadoop_path, archive_path)
    ):
        raise OSError(f"could not set {path} aside")


@contextlib.contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path next to `path`, and rename it to `path` once the write succeeds.

    If the write fails, the staged data is deleted and any existing output is left unchanged.
    """
    filesystem, hadoop_path = _resolve_path(spark, path)
    _, staging_path = _resolve_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path.toString()
        archive_existing(spark, path)
        if not filesystem.rename(staging_path, hadoop_path):
            raise OSError(f"could not move the draft to {path}")
    finally:
        filesystem.delete(staging_path, True)


def get_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def get_capped_size(spark: SparkSession, path: str, limit: int) -> int:
    """Return a file or folder's size in bytes, capped at `limit`. Listing stops at the cap."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    files = filesystem.listFiles(hadoop_path, True)
    size = 0
    while size < limit and files.hasNext():
        size += files.next().getLen()
    return min(size, limit)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to `size` bytes from the start of a file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with contextlib.closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size))


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a small JSON file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with contextlib.closing(filesystem.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small JSON file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = filesystem.create(staging_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not filesystem.rename(staging_path, hadoop_path):
        raise OSError(f"could not create {path}")
