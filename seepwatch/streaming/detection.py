"""Streaming detection over object content, file changes, search responses and detector records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.types import StructType

from seepwatch.functions.masks import Mask
from seepwatch.functions.sql import exprs
from seepwatch.operators.catalog import UNVALIDATED, new_repos, to_catalog_entries
from seepwatch.operators.credentials import CREDENTIAL_KEY
from seepwatch.operators.detection import (
    OBJECT_KEY,
    collect_masked_hits,
    find_object_credentials,
)
from seepwatch.operators.history import HAS_NEW_CONTENT, ObjectSource
from seepwatch.operators.joins import build_key_filter
from seepwatch.operators.ordering import first_per_key
from seepwatch.rules import RuleSet
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources.search import unpack_responses
from seepwatch.storage import materialize, release
from seepwatch.streaming.live_table import LiveTable, deduplicate_stream, maintain_table

_ALERT_SCHEMA = """repo string, rule string, fingerprint string, score double, risk string,
    commit_id string, filepath string"""


def scan_objects(
    objects: DataFrame, rules: RuleSet, mask: Mask, folder: str
) -> LiveTable:
    """Append masked findings for incoming objects. State holds the keys of objects with hits."""
    objects_with_hits = collect_masked_hits(objects, rules, mask, context=True)
    findings = objects_with_hits.selectExpr(*OBJECT_KEY, "inline(hits)")
    path = f"{folder}/table"
    writer = findings.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/progress"
    )
    reader = objects.sparkSession.read.schema(findings.schema)
    return LiveTable(writer, lambda: reader.parquet(path))


def leak_alerts(
    changes: DataFrame, load_objects: ObjectSource, rules: RuleSet, folder: str
) -> LiveTable:
    """Append one alert per repository and credential, with an example change that contains it.

    Each micro-batch is deduplicated to one change per object to avoid skew from frequently used
    objects, and only those objects are scanned. The alerts table itself tracks existing alerts.
    """
    example_columns = ["commit_id", "filepath"]
    schema = StructType.fromDDL(_ALERT_SCHEMA)

    def append_new_alerts(
        table: BatchTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        versions = materialize(first_per_key(batch_df, OBJECT_KEY, example_columns))
        credentials = find_object_credentials(
            load_objects(versions), rules, "score", "risk"
        )
        leaks = versions.join(credentials, OBJECT_KEY).select(*schema.names)
        alerts = first_per_key(leaks, CREDENTIAL_KEY, example_columns)
        if table.exists():
            existing_alerts = build_key_filter(versions, ["repo"])(table.read())
            alerts = alerts.join(existing_alerts, CREDENTIAL_KEY, "left_anti")
        table.append(alerts, batch_id)
        release(versions)

    content_changes = changes.where(HAS_NEW_CONTENT).selectExpr(
        *OBJECT_KEY, *example_columns
    )
    return maintain_table(content_changes, folder, "append", append_new_alerts, schema)


def discover_new_repos(
    responses: DataFrame, catalog: DataFrame, folder: str
) -> LiveTable:
    """Append each URL missing from the static catalog the first time it appears in a response."""
    search_results = unpack_responses(responses).selectExpr(
        "url", "response_id", "name"
    )
    discovered_repos = new_repos(deduplicate_stream(search_results, ["url"]), catalog)
    entries = to_catalog_entries(discovered_repos, UNVALIDATED, "response_id")
    columns = ["url", "name", "status", "response_id"]
    return maintain_table(
        entries.selectExpr(*columns), folder, "update", BatchTable.append
    )


def hit_bursts(records: DataFrame, folder: str, min_hits: int = 3) -> LiveTable:
    """Upsert each repository's one-hour windows (30-minute slide) with at least `min_hits` hits."""
    bursts = (
        records.selectExpr("hit_id", "repo", "reported_at", "hit.risk")
        .dropDuplicates(["hit_id"])
        .groupBy("repo", window("reported_at", "1 hour", "30 minutes"))
        .agg(*exprs("count(*) AS hit_count", "count_if(risk = 'HIGH') AS high_count"))
        .where(f"hit_count >= {int(min_hits)}")
        .selectExpr("repo", "window.start AS window_start", "hit_count", "high_count")
    )

    def upsert(table: BatchTable, batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, ["repo", "window_start"], batch_id)

    return maintain_table(bursts, folder, "update", upsert)
