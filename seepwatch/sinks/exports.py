"""JSON exports for downstream tools: the catalog and one scan result per repository."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs, literal
from seepwatch.functions.text import escape_path
from seepwatch.operators.joins import skew_join
from seepwatch.sinks.documents import write_documents
from seepwatch.sinks.tables import write_table
from seepwatch.sources.scanner_output import FINDING_FIELDS


def export_catalog(catalog: DataFrame, path: str) -> None:
    """Write the catalog as an ordered JSON array, one entry per line, omitting null fields."""
    directory, _, filename = path.rpartition("/")
    first_ordinal = catalog.selectExpr("min(ordinal)").scalar()
    entries = catalog.withColumn("first_ordinal", first_ordinal).selectExpr(
        "1 AS part",
        "ordinal",
        """concat(if(ordinal = first_ordinal, '', ','), '\\n  ', to_json(struct(name, url, status)))
            AS text""",
    )
    brackets = catalog.sparkSession.sql(
        "SELECT stack(2, 0, '[', 2, '\\n]\\n') AS (part, text)"
    )
    fragments = entries.unionByName(brackets, allowMissingColumns=True)
    fragments_with_path = fragments.selectExpr("*", f"{literal(filename)} AS path")
    write_documents(fragments_with_path, directory or ".", ["part", "ordinal"])


def export_scan_results(
    scans: DataFrame, findings: DataFrame, order_by: Sequence[str], output_dir: str
) -> None:
    """Write `<repo>.json` for each scan, in the format that `parse_attempts` reads.

    `scans` must have `repo`, `files_scanned` and `scan_duration`. Findings are sorted by `order_by`
    and written as separate rows, never collected into an array. Special characters in file names
    are escaped, so the table `<output_dir>_index` maps each repository to its `path`.
    """
    path_expr = f"concat({escape_path('repo')}, '.json') AS path"
    fields = ", ".join(f"{column} AS {key}" for key, column in FINDING_FIELDS.items())
    serialized = findings.selectExpr(
        "repo",
        f"struct({', '.join(order_by)}) AS place",
        f"to_json(struct({fields}), map('ignoreNullFields', 'false')) AS json",
    )
    first_positions = serialized.groupBy("repo").agg(
        *exprs("min(place) AS first_place", path_expr)
    )
    elements = skew_join(serialized, first_positions, "repo").selectExpr(
        "path",
        "1 AS part",
        "place",
        "if(place = first_place, '\\n', ',\\n') || json AS text",
    )
    envelopes = scans.selectExpr(
        path_expr,
        """stack(2,
            0, '{"findings": [',
            2, concat('], "files_scanned": ', files_scanned,
                ', "scan_duration_seconds": ', scan_duration, '}\\n')) AS (part, text)""",
    )
    fragments = elements.unionByName(envelopes, allowMissingColumns=True)
    write_documents(fragments, output_dir, ["part", "place"])
    write_table(scans.selectExpr("repo", path_expr), f"{output_dir}_index")
