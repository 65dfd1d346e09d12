"""Jobs that check outputs for known sensitive values before they are shared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seepwatch.sinks.tables import write_table
from seepwatch.sources.tables import Tables
from seepwatch.storage import output_folder
from seepwatch.workflows import publishing


def publish_redacted(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    audit_dirs: Sequence[str] = (),
) -> DataFrame:
    """Publish reports, scan results and scrubbed objects with every known value redacted.

    Known values are rule matches from any object, plus detector findings that no reviewer
    dismissed. Texts are written to `published`, and any that still contain a value when read back
    are listed in `still_showing`. Output from other jobs in `audit_dirs` is also audited.
    """
    output_path = output_folder(spark, output_dir)
    published = publishing.publish(Tables(spark, data_dir), output_path)
    if audit_dirs:
        output_audit(spark, data_dir, audit_dirs=audit_dirs, output_dir=output_path)
    return published.drop("text")


def output_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    audit_dirs: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """List the reports, results and tables in `audit_dirs` that contain a known raw value.

    Records are written to `output_audit`. They identify files and rules, never a value or its hash.
    """
    records = publishing.audit_folders(Tables(spark, data_dir), audit_dirs)
    return write_table(records, f"{output_folder(spark, output_dir)}/output_audit")
