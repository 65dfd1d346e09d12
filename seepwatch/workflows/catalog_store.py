"""Persist the catalog in an output folder as a table and a JSON export."""

import logging

from pyspark.sql import DataFrame, SparkSession

from seepwatch.operators.catalog import merge_catalog
from seepwatch.sinks.exports import export_catalog
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources.catalog_files import read_catalog
from seepwatch.storage import materialize

log = logging.getLogger(__name__)


class CatalogStore:
    """The persisted catalog. Reads fall back to `seed_path` until the first write."""

    def __init__(
        self, spark: SparkSession, folder: str, seed_path: str | None = None
    ) -> None:
        self.spark = spark
        self.table = BatchTable(spark, f"{folder}/catalog")
        self.export_path = f"{folder}/catalog.json"
        self.seed_path = seed_path or self.export_path

    def read(self) -> DataFrame:
        """Return the catalog entries, with their position in `ordinal`."""
        if self.table.exists():
            return self.table.read()
        seed = read_catalog(self.spark, self.seed_path)
        # Materialize a JSON seed because the next export may overwrite the same file.
        return materialize(seed) if self.seed_path.endswith(".json") else seed

    def replace(self, entries: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the catalog. The table is written last, so an interrupted run reruns in full."""
        export_catalog(entries, self.export_path)
        self.table.replace(entries, notes=notes)

    def update(self, entries: DataFrame) -> None:
        """Overwrite the catalog with `entries`, unless they are all already stored unchanged."""
        if (
            not self.table.exists()
            or not entries.exceptAll(self.table.read()).isEmpty()
        ):
            self.replace(entries)

    def merge(self, candidates: DataFrame) -> DataFrame:
        """Append candidates missing from the catalog, skipping the write if there are none.

        Returns all entries, with `is_new` marking those added by this call.
        """
        merged = merge_catalog(self.read(), candidates)
        added_count = merged.where("is_new").count()
        log.info("%d entries added to the catalogue", added_count)
        if added_count:
            self.replace(merged.drop("is_new"), notes={"added": added_count})
        return merged
