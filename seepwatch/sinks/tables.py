"""Parquet sinks: tables that each run overwrites, and tables updated incrementally in batches."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from seepwatch import storage
from seepwatch.operators.ordering import last_per_key
from seepwatch.sources.buckets import (
    BUCKET_COLUMN,
    MAX_BUCKETS,
    bucket_expr,
    write_bucket_count,
    read_bucket_count,
)

# Compact an upserted table after this many incremental batches to keep reads fast.
COMPACT_AFTER = 16

_COMPLETION_MARKER = "_complete.json"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to `path` and return a DataFrame that reads the written table.

    An existing table stays in place until the write completes, and is then archived, not deleted.
    """
    # Rebalancing writes one file per small partition and splits large ones across many tasks.
    balanced = df.hint("rebalance", *partition_by) if partition_by else df
    with storage.drafted(df.sparkSession, path) as staging_path:
        balanced.write.partitionBy(*partition_by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_by_repo(df: DataFrame, path: str, order: Sequence[str], buckets: int) -> None:
    """Like `write_table`, but hash-bucketed by `repo` and sorted by `repo`, then `order`.

    The sort distributes a large repository across many tasks and files.
    """
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(f"a table has 1 to {MAX_BUCKETS} buckets")
    with storage.drafted(df.sparkSession, path) as staging_path:
        _bucketed_writer(df, order, buckets).parquet(staging_path)
        if buckets > 1:
            write_bucket_count(df.sparkSession, staging_path, buckets)


def append_by_repo(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Append rows to a table created by `write_by_repo`."""
    _bucketed_writer(df, order, read_bucket_count(df.sparkSession, path)).mode(
        "append"
    ).parquet(path)


def _bucketed_writer(
    df: DataFrame, order: Sequence[str], buckets: int
) -> DataFrameWriter:
    if buckets == 1:
        return df.orderBy("repo", *order).write
    bucketed = df.selectExpr("*", bucket_expr(buckets))
    return bucketed.orderBy(BUCKET_COLUMN, "repo", *order).write.partitionBy(
        BUCKET_COLUMN
    )


class BatchTable:
    """An incrementally updated table, stored as Parquet directories `batch=0`, `batch=1`, etc.

    Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses
    data. Here each write creates a new directory that is committed by its marker file, so changes
    are atomic for readers. The marker also stores `notes`: metadata, such as a cursor, that must be
    committed together with the rows.

    Only one writer at a time is supported. The table owner must expire superseded batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._listed: list[int] = []

    def batches(self) -> list[int]:
        """Return committed batch IDs in ascending order. Later calls only check for newer ones."""
        if not self._listed:
            markers = storage.glob(
                self.spark, f"{self.path}/batch=*/{_COMPLETION_MARKER}"
            )
            self._listed = sorted(
                int(re.findall(r"/batch=(\d+)/", path)[-1]) for path in markers
            )
        while self._listed and storage.exists(
            self.spark, self._marker_path(self._listed[-1] + 1)
        ):
            self._listed.append(self._listed[-1] + 1)
        return self._listed.copy()

    def exists(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return bool(self.batches())

    def notes(self) -> dict:
        """Return the `notes` metadata of the latest batch."""
        batches = self.batches()
        return self._marker(batches[-1])["notes"] if batches else {}

    def read(self) -> DataFrame:
        """Read the current snapshot, which is unaffected by later writes to the table."""
        batches = self._current_batches()
        if not batches:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._read(batches)

    def read_batches(self, *batches: int) -> DataFrame:
        """Read the given committed batches."""
        return self._read(batches)

    def append(
        self, df: DataFrame, batch: int | None = None, notes: dict | None = None
    ) -> None:
        """Append rows. Reusing the latest `batch` ID overwrites it, so retries are idempotent."""
        self._write(df, batch, notes, builds_on=self._current_batches())

    def append_if_any(self, df: DataFrame) -> DataFrame:
        """Append and return the rows, preserving `notes`. Skip the write if `df` is empty."""
        new_rows = storage.materialize(df)
        if not new_rows.isEmpty():
            self.append(new_rows, notes=self.notes())
        return new_rows

    def insert_missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert and return any rows whose key is not already in the table."""
        if not self.exists():
            self.replace(df)
            return self.read()
        missing = df.join(self.read(), list(key), "left_anti")
        return self.append_if_any(missing.selectExpr(*df.columns))

    def replace(
        self, df: DataFrame, batch: int | None = None, notes: dict | None = None
    ) -> None:
        """Replace the table's contents with `df`, which may be derived from this table."""
        self._write(df, batch, notes)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        batch: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Insert or update rows by `key`. `df` must have one row per key."""
        if len(current_batches := self._current_batches()) <= COMPACT_AFTER:
            self._write(df, batch, notes, builds_on=current_batches, key=key)
            return
        combined = (
            self.read()
            .selectExpr("*", "0 AS age")
            .unionByName(df.selectExpr("*", "1 AS age"))
        )
        self.replace(last_per_key(combined, key, ["age"]).drop("age"), batch, notes)

    def _write(
        self,
        df: DataFrame,
        batch: int | None,
        notes: dict | None,
        builds_on: Sequence[int] = (),
        key: Sequence[str] = (),
    ) -> None:
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        prior_batches, self._listed = [
            batch_id for batch_id in self._listed if batch_id < batch
        ], []
        storage.archive_existing(self.spark, self._folder(batch))
        df.write.parquet(self._folder(batch))
        marker = {
            "since": min(builds_on, default=batch),
            "key": list(key),
            "schema": df.schema.jsonValue(),
            "notes": notes or {},
        }
        storage.create_json(self.spark, self._marker_path(batch), marker)
        self._listed = prior_batches if batch - 1 in prior_batches else []

    def _read(self, batches: Sequence[int]) -> DataFrame:
        marker = self._marker(batches[-1])
        schema = StructType.fromJson(marker["schema"]).add("batch", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, batches))
        if marker["key"] and len(batches) > 1:
            df = last_per_key(df, marker["key"], ["batch"])
        return df.drop("batch")

    def _current_batches(self) -> list[int]:
        """Return the batch IDs in the current snapshot, starting at the last full overwrite."""
        batches = self.batches()
        start_batch = self._marker(batches[-1])["since"] if batches else 0
        return [batch for batch in batches if batch >= start_batch]

    def _marker(self, batch: int) -> dict:
        return storage.read_json(self.spark, self._marker_path(batch))

    def _marker_path(self, batch: int) -> str:
        return f"{self._folder(batch)}/{_COMPLETION_MARKER}"

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"
