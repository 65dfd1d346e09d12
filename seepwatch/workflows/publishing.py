"""Pre-publication redaction and auditing: no text may contain a known sensitive value.

Masking only covers rule matches within a single text. The same value can appear in another text or
repository where no rule matches, and external detectors can report values that no rule covers.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from seepwatch import storage
from seepwatch.functions.batches import small_batches
from seepwatch.functions.masks import redact
from seepwatch.functions.sql import exprs, let, literal
from seepwatch.operators.detection import OBJECT_KEY, find_hits, scannable_text
from seepwatch.operators.joins import deduplicate_large_rows, skew_join
from seepwatch.operators.known_values import KnownValues, with_value_signature
from seepwatch.operators.outside_hits import conform_records
from seepwatch.sinks.tables import write_table
from seepwatch.sources.git_bundles import unpack_bundles
from seepwatch.sources.tables import Tables
from seepwatch.sources.written_files import read_text_chunks

log = logging.getLogger(__name__)

TEXT_KEY = ["kind", "origin", "item"]


def publish(tables: Tables, output_dir: str) -> DataFrame:
    """Redact all known values from reports, results and scrubbed objects and write `published`.

    The table is then read back and rescanned. `still_showing` lists the texts that still contain a
    value, such as one that is a substring of REDACTED or is formed with the text adjacent to it.
    """
    with storage.temporary_tables(tables.spark), small_batches(tables.spark):
        scanned = storage.materialize(
            with_value_signature(_scrub_and_extract_values(tables))
        )
        known_values = KnownValues(
            scanned.unionByName(
                with_value_signature(_get_reported_values(tables)), True
            )
        )
        scrubbed = scanned.where("text IS NOT NULL").selectExpr(
            "'object'", *OBJECT_KEY, "text"
        )
        redacted = known_values.redact(
            _load_reports_and_results(tables).union(scrubbed), TEXT_KEY
        )
        digest_expr = "sha2(text, 256) AS published_sha256"
        published = write_table(
            redacted.selectExpr("*", digest_expr), f"{output_dir}/published"
        )

        leaks = known_values.occurrences(published.select(*TEXT_KEY, "text"))
        leak_counts = leaks.groupBy(*TEXT_KEY).agg(
            *exprs("count(*) AS values_found", "sum(size(starts)) AS occurrences")
        )
        if unsafe_count := leak_counts.count():
            log.warning("%d published texts still show a known value", unsafe_count)
            leak_counts = _redact_columns(leak_counts, known_values, "origin", "item")
        write_table(leak_counts, f"{output_dir}/still_showing")
    return published


def audit_folders(tables: Tables, folders: Sequence[str]) -> DataFrame:
    """Count distinct known values and their occurrences per `file` and `rule` under `folders`.

    Scans every file regardless of its producer, including nested strings in Parquet files. Known
    values come from whichever of the object, bundle and detector tables exist. Their JSON-escaped
    forms are matched too. Values that appear in file names are redacted in the result.
    """
    sources = {
        "git_objects": lambda: _detect_values(tables.contents, tables),
        "repo_bundles": lambda: _detect_values(
            unpack_bundles(tables["repo_bundles"]).selectExpr(
                "'blob' AS object_type", "content"
            ),
            tables,
        ),
        "detector_hits": lambda: _get_reported_values(tables),
    }
    if not (readers := [read for name, read in sources.items() if tables.has(name)]):
        raise FileNotFoundError(
            f"{tables.folder} has no table to take known values from"
        )
    if not folders:
        raise ValueError("name at least one folder to audit")

    def run_audit() -> DataFrame:
        escaped_expr = let(
            {"json": "to_json(array(value))"}, "substr(json, 3, length(json) - 4)"
        )
        values = reduce(DataFrame.union, (read() for read in readers))
        variants = values.where("value IS NOT NULL").selectExpr(
            "rule",
            "unhex(sha2(value, 256)) AS original",
            f"explode(array_distinct(array(value, {escaped_expr}))) AS value",
        )
        signatures = storage.materialize(with_value_signature(variants))
        known_values = KnownValues(signatures)
        texts = (
            read_text_chunks(tables.spark, folder, known_values.longest - 1).selectExpr(
                f"{literal(str(folder))} AS folder", "*"
            )
            for folder in folders
        )
        rules = signatures.select("digest", "original", "rule").distinct()
        records = (
            known_values.occurrences(reduce(DataFrame.union, texts))
            .selectExpr("*", "size(filter(starts, start -> start < own_bytes)) AS seen")
            .where("seen > 0")
            .transform(skew_join, rules, "digest")
            .groupBy("folder", "file", "rule")
            .agg(
                *exprs(
                    "count(DISTINCT original) AS values_found",
                    "sum(seen) AS occurrences",
                )
            )
        )
        return _redact_columns(records, known_values, "file")

    with small_batches(tables.spark):
        return storage.materialize_with_cleanup(tables.spark, run_audit)


def _scrub_and_extract_values(tables: Tables) -> DataFrame:
    """Scan each object once, emitting one row for its scrubbed `text` and one per `value`."""
    objects = tables.deal_out(
        deduplicate_large_rows(tables["git_objects"], OBJECT_KEY), "git_objects"
    )
    texts = scannable_text(objects).where("state = 'readable'")
    rows_expr = f"""concat(
        array(struct({redact("text", "hits")} AS text, string(NULL) AS value)),
        transform(array_distinct(hits.value), it -> struct(string(NULL) AS text, it AS value)))"""
    return find_hits(texts, tables.rules).selectExpr(
        *OBJECT_KEY, f"inline({rows_expr})"
    )


def _detect_values(objects: DataFrame, tables: Tables) -> DataFrame:
    hits = find_hits(scannable_text(objects), tables.rules).selectExpr("inline(hits)")
    return hits.select("rule", "value")


def _get_reported_values(tables: Tables) -> DataFrame:
    undismissed_hits = tables["detector_hits"].where("is_real IS NOT FALSE")
    return conform_records(undismissed_hits).select("rule", "value")


def _load_reports_and_results(tables: Tables) -> DataFrame:
    reports = tables.spread("report_files").selectExpr(
        "'report'", "folder", "file_name", "content"
    )
    outputs = tables["scan_attempts"].select("repo_name", "scan_id", "scanner_output")
    results = (
        tables.deal_out(deduplicate_large_rows(outputs, ["scan_id"]), "scan_attempts")
        .where("scanner_output IS NOT NULL")
        .selectExpr("'result'", "repo_name", "string(scan_id)", "scanner_output")
    )
    return reports.union(results).toDF(*TEXT_KEY, "text")


def _redact_columns(
    records: DataFrame, known_values: KnownValues, *columns: str
) -> DataFrame:
    """Redact known values from the given location columns of the audit records."""
    redacted = storage.materialize(
        records.selectExpr("*", "monotonically_increasing_id() AS number")
    )
    for column in columns:
        texts = known_values.redact(
            redacted.selectExpr("number", f"{column} AS text"), ["number"]
        )
        redacted = redacted.drop(column).join(
            texts.selectExpr("number", f"text AS {column}"), "number"
        )
    return redacted.select(*records.columns)
