"""Track processed scans in a day-partitioned table instead of in streaming state."""

from pyspark.sql import DataFrame, SparkSession

from seepwatch.functions.numbers import SECONDS_TYPE
from seepwatch.functions.sql import exprs, is_one_of
from seepwatch.operators import metrics
from seepwatch.sinks.tables import BatchTable, write_table
from seepwatch.storage import materialize, release

_SECONDS_PER_DAY = 86400


class DailyScanStore:
    """Counts each scan exactly once, even if it arrives late or is redelivered.

    Each scan belongs to one day, so a micro-batch is deduplicated only against the days it covers.
    An open day has one partition per micro-batch that added to it. The day closes when the maximum
    event time is `delay_hours` past its end. Its partitions are then compacted and only read again
    if a late scan arrives for that day. Micro-batch cost therefore scales with the open days only.

    Spark's built-in timers require a watermark, which would drop the late rows that correct totals.
    """

    def __init__(self, spark: SparkSession, folder: str, delay_hours: int) -> None:
        self._spark = spark
        self._delay = delay_hours * 3600
        self._scans = f"{folder}/scans"
        self._totals = BatchTable(spark, f"{folder}/days")

    def enter(self, scans: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently add a micro-batch to the totals, and return the totals for closed days."""
        if batch_id not in self._totals.batches():
            batch_df = materialize(scans.dropDuplicates(["scan_id"]))
            self._count(batch_df, batch_id)
            release(batch_df)
        return self._totals.read().where(
            f"unix_date(scan_date) < {self._notes()['open_from']}"
        )

    def _notes(self) -> dict:
        """Return the first open day and the batch IDs holding each day's scans, using epoch days."""
        return {"open_from": -(1 << 31), "parts": []} | self._totals.notes()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = self._notes()
        batches_by_day = dict(metadata["parts"])
        prev_open_from = metadata["open_from"]
        by_day = batch_df.groupBy(*exprs("unix_date(scan_date)"))
        max_ts_by_day = dict(
            by_day.agg(*exprs("unix_seconds(max(scanned_at))")).collect()
        )
        cutoff_days = (
            (ts - self._delay) // _SECONDS_PER_DAY for ts in max_ts_by_day.values()
        )
        open_from = max([prev_open_from, *cutoff_days])
        closing_days = {
            day for day in batches_by_day if prev_open_from <= day < open_from
        }

        scans = batch_df.selectExpr(
            "*", "unix_date(scan_date) AS day", "true AS is_new"
        )
        days_to_read = closing_days.union(max_ts_by_day)
        if paths := [
            self._part(n, day)
            for day in days_to_read
            for n in batches_by_day.get(day, ())
        ]:
            reader = self._spark.read.schema(scans.schema).option(
                "basePath", self._scans
            )
            stored_scans = reader.parquet(*paths).selectExpr(
                *batch_df.columns, "day", "false AS is_new"
            )
            new_scans = scans.join(stored_scans, "scan_id", "left_anti")
            scans = new_scans.unionByName(
                stored_scans.where(is_one_of("day", closing_days))
            )
        written_scans = write_table(
            scans, f"{self._scans}/batch={batch_id}", partition_by=["day"]
        )
        for (day,) in written_scans.select("day").distinct().collect():
            batches_by_day[day] = (
                [batch_id]
                if day in closing_days
                else [*batches_by_day.get(day, ()), batch_id]
            )

        totals = (
            written_scans.where("is_new")
            .groupBy("scan_date")
            .agg(*exprs(*metrics.total_agg_exprs()))
        )
        if self._totals.exists():
            sum_exprs = [f"sum({name}) AS {name}" for name in metrics.TOTALS[:-1]]
            duration_expr = (
                f"CAST(sum(total_duration) AS {SECONDS_TYPE}) AS total_duration"
            )
            totals = (
                totals.union(self._totals.read())
                .groupBy("scan_date")
                .agg(*exprs(*sum_exprs, duration_expr))
            )
        self._totals.replace(
            totals,
            batch_id,
            {"open_from": open_from, "parts": list(batches_by_day.items())},
        )

    def _part(self, batch_id: int, day: int) -> str:
        return f"{self._scans}/batch={batch_id}/day={day}"
