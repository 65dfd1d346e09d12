"""A streaming query paired with the output table it maintains."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from seepwatch.functions.sql import exprs
from seepwatch.sinks.tables import BatchTable


@dataclass(frozen=True)
class LiveTable:
    """`writer` has its sink and checkpoint configured; `read` returns the table's current rows."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with a processing-time trigger."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all input available since the last run, then stop and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def maintain_table(
    stream: DataFrame,
    folder: str,
    output_mode: str,
    write_batch: Callable[[BatchTable, DataFrame, int], None],
    schema: StructType | None = None,
) -> LiveTable:
    """Write each micro-batch to the table in `folder` exactly once, using `write_batch`.

    `write_batch` must commit to the table under the same batch ID, as its last write. A micro-batch
    replayed after a restart is then either skipped as already committed or reprocessed in full.
    Pass `schema` if the table's schema differs from the stream's.
    """
    table = BatchTable(stream.sparkSession, f"{folder}/table")

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # Consume the batch anyway: Spark only updates state for rows that are read.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(table, batch_df, batch_id)

    def read() -> DataFrame:
        if table.exists():
            return table.read()
        return stream.sparkSession.createDataFrame([], schema or stream.schema)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch_once)
    return LiveTable(writer.option("checkpointLocation", f"{folder}/progress"), read)


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key, from the first micro-batch that contains it. Requires update mode.

    `dropDuplicates` would send every row of a hot key to one task. Partial aggregation reduces them
    before the shuffle. A key is new if all of its rows have the same micro-batch timestamp.
    """
    value_columns_sql = ", ".join(
        name for name in stream.columns if name not in key_columns
    )
    is_new_expr = "min(batch_time) = max(batch_time) AS is_new"
    return (
        stream.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*key_columns)
        .agg(*exprs(f"min(struct({value_columns_sql})) AS sighting", is_new_expr))
        .where("is_new")
        .selectExpr(*key_columns, "sighting.*")
    )
