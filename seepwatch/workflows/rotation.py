"""Round-robin catalog scanning with checkpointed progress and end-of-day reporting."""

import datetime
import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.functions.markdown import CUMULATIVE, DAILY
from seepwatch.functions.sql import literal
from seepwatch.operators import ledger, metrics, reports
from seepwatch.operators.catalog import get_rotation_batch
from seepwatch.operators.joins import skew_join
from seepwatch.sinks.documents import join_documents, write_documents
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources.report_folders import read_ledgers
from seepwatch.workflows.scanners import Scanner

log = logging.getLogger(__name__)

_FINDING_ORDER = ["commit_date", "commit_id", "filepath", "start_pos", "rule"]


@dataclass(frozen=True)
class Progress:
    """Rotation checkpoint. `days` maps each date to its run count, scan count and first pass."""

    cursor: int = 0
    passes: int = 0
    days: dict[str, tuple[int, int, int]] = field(default_factory=dict)

    def runs_on(self, day: datetime.date) -> int:
        """Return the number of runs completed on `day`."""
        return self._made_on(day)[0]

    def scans_on(self, day: datetime.date) -> int:
        """Return the number of slots scanned on `day`."""
        return self._made_on(day)[1]

    def first_pass_on(self, day: datetime.date) -> int:
        """Return the first pass number of `day`, or the next pass number if it has none yet."""
        return self._made_on(day)[2]

    @property
    def scans(self) -> int:
        """The total number of slots scanned across all days."""
        return sum(scans for _, scans, _ in self.days.values())

    def after(
        self, day: datetime.date, runs: int, slots: int, catalog_size: int
    ) -> "Progress":
        """Return the updated progress after one more pass."""
        previous_runs, previous_scans, first_pass = self._made_on(day)
        day_stats = (previous_runs + runs, previous_scans + runs * slots, first_pass)
        cursor = (
            (self.cursor + runs * slots) % catalog_size if catalog_size else self.cursor
        )
        return Progress(cursor, self.passes + 1, {**self.days, str(day): day_stats})

    def _made_on(self, day: datetime.date) -> tuple[int, int, int]:
        return self.days.get(str(day), (0, 0, self.passes))


class Rotation:
    """A scan rotation that stores its results, reports and cursor in one folder.

    A pass executes one or more consecutive runs. It writes findings, then results, then the daily
    report, and finally the run status records, whose commit marker holds the new cursor. A pass
    interrupted before its results are committed is retried from the old cursor; one interrupted
    later is completed by the next call, even on another day. As a result, no slot is skipped or
    duplicated, and committed timings are never remeasured.

    Each pass renders only its own sections. A report concatenates the day's sections byte for byte.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scanner: Scanner, first_cursor: int = 0
    ) -> None:
        self.spark = spark
        self.scanner = scanner
        self.first_cursor = first_cursor
        self.reports_folder = f"{folder}/reports"
        self.sections_folder = f"{folder}/sections"
        self.findings = BatchTable(spark, f"{folder}/scan_findings")
        self.scans = BatchTable(spark, f"{folder}/scans")
        self.runs = BatchTable(spark, f"{folder}/runs")

    def progress(self) -> Progress:
        """Load the saved progress, or return the initial state if there is none."""
        return Progress(**{"cursor": self.first_cursor, **self.runs.notes()})

    def catch_up(
        self,
        catalog: DataFrame,
        day: datetime.date,
        slots: int,
        runs: int,
        runs_per_pass: int | None = None,
    ) -> None:
        """Execute any of the day's first `runs` runs that are still pending.

        A single pass is fastest. Set `runs_per_pass` to checkpoint the cursor more often and lose
        less work on interruption.
        """
        self._finish_pass()
        pass_size = runs_per_pass or max(runs, 1)
        for completed_runs in range(self.progress().runs_on(day), runs, pass_size):
            self.advance(catalog, day, slots, min(pass_size, runs - completed_runs))

    def advance(
        self, catalog: DataFrame, day: datetime.date, slots: int = 1, runs: int = 1
    ) -> None:
        """Execute `runs` more runs of `slots` entries each over a catalog with zero-based ordinals.

        The history is read once per pass, regardless of the number of runs.
        """
        if slots < 1 or runs < 1:
            raise ValueError("slots and runs must be at least 1")
        self._finish_pass()
        progress = self.progress()
        catalog_size = catalog.count()
        runs = runs if catalog_size else 0
        batch = get_rotation_batch(
            catalog, catalog_size, progress.cursor, slots, runs
        ).selectExpr(
            f"turn + {progress.scans} AS scan_id",
            f"{literal(day)} AS scan_date",
            f"turn + {progress.scans_on(day) + 1} AS section_pos",
            f"run_no + {progress.runs_on(day)} AS run_no",
            "slot",
            "ordinal",
            "name AS repo",
            "url AS repo_url",
            "next_cursor",
        )
        metadata = {
            "day": str(day),
            "reached": asdict(progress.after(day, runs, slots, catalog_size)),
        }
        with storage.temporary_tables(self.spark):
            self.scans.append(
                self._scan(batch, progress.passes), progress.passes, notes=metadata
            )
        self._finish_pass()

    def results(self, day: datetime.date) -> DataFrame:
        """Return one row per slot scanned on `day`, with its metrics."""
        progress = self.progress()
        passes = range(
            min(progress.first_pass_on(day), progress.passes - 1), progress.passes
        )
        return self.scans.read_batches(*passes).where(f"scan_date = {literal(day)}")

    def close_day(self, day: datetime.date) -> DataFrame:
        """Write the day's cumulative report, upsert its totals into the ledger and return them."""
        results = self.results(day)
        totals = storage.materialize(metrics.daily_totals(results))
        if self.progress().scans_on(day):
            self._publish(CUMULATIVE, day, results)
            entry = totals.selectExpr("*", "'' AS folder", "scan_date AS report_date")
            updated = ledger.upsert_ledger_day(
                read_ledgers(self.spark, self.reports_folder), entry
            )
            write_documents(storage.materialize(updated), self.reports_folder)
        return totals

    def _scan(self, batch: DataFrame, pass_no: int) -> DataFrame:
        """Scan each repository once, store its findings for each slot and return the results."""
        scan_result = self.scanner(batch)
        slots = batch.selectExpr("repo", "scan_id", "scan_date", "section_pos")
        self.findings.append(skew_join(slots, scan_result.findings, "repo"), pass_no)
        stored_findings = self.findings.read_batches(pass_no)
        results = metrics.scan_results(batch, scan_result.measures, stored_findings)
        return metrics.with_scan_duration(results).withColumnRenamed(
            "repo", "repo_name"
        )

    def _finish_pass(self) -> None:
        """If committed results are ahead of the cursor, report them and then advance the cursor."""
        pass_no = self.progress().passes
        if pass_no not in self.scans.batches():
            return
        metadata = self.scans.notes()
        results = self.scans.read_batches(pass_no)
        day = datetime.date.fromisoformat(metadata["day"])
        findings = self.findings.read_batches(pass_no)
        fragments = reports.build_section_fragments(results, findings, _FINDING_ORDER)
        with_paths = fragments.selectExpr("*", f"'{day}/pass-{pass_no:09}.txt' AS path")
        write_documents(
            with_paths,
            self.sections_folder,
            reports.FRAGMENT_ORDER,
            reports.FRAGMENT_TEXT,
        )
        self._publish(DAILY, day, results)
        statuses = metrics.summarize_runs(results, ["scan_date", "run_no"])
        self.runs.append(statuses, pass_no, notes=metadata["reached"])
        log.info(
            "pass %d is done; the cursor is at %d",
            pass_no,
            metadata["reached"]["cursor"],
        )

    def _publish(self, kind: str, day: datetime.date, results: DataFrame) -> None:
        section_paths = sorted(
            storage.glob(self.spark, f"{self.sections_folder}/{day}/pass-*.txt")
        )
        header = reports.with_report_paths(kind, reports.render_headers(kind, results))
        join_documents(header, section_paths, self.reports_folder)
