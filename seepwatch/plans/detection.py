"""Jobs that scan and mask stored objects and plain text, independent of commit history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.functions.masks import RedactionMask, SyntheticMask, shape
from seepwatch.operators import estimates, exposure, masking
from seepwatch.operators.detection import (
    get_distinct_texts,
    find_object_hits,
    profile_texts,
)
from seepwatch.sinks.tables import write_table
from seepwatch.sources.tables import Tables


def scannable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every object and report a reason for each one that cannot be scanned."""
    return profile_texts(Tables(spark, data_dir).contents)


def secret_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "deep",
    force_scan_all: bool = True,
) -> DataFrame:
    """Locate and score the credentials in every stored object."""
    tables = Tables(spark, data_dir)
    rules = tables.rules.for_scan(
        mode, include_pii=False, force_scan_all=force_scan_all
    )
    location_columns = ["rule", "start_pos", "match_length", "line_num"]
    severity_columns = ["entropy", "score", "risk", "confidence", "suggestion"]
    return find_object_hits(
        tables.contents, rules, *location_columns, *severity_columns
    )


def pii_findings(
    spark: SparkSession, data_dir: str, *, regions: Sequence[str] = ("us", "eu")
) -> DataFrame:
    """Locate and score validated PII in every stored object for the given regions."""
    tables = Tables(spark, data_dir)
    columns = ["rule", "start_pos", "rule_group AS region", "match_length", "line_num"]
    rules = tables.rules.personal_data(regions)
    return find_object_hits(tables.contents, rules, *columns, "score", "risk")


def mask_synthetic(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Mask each detected value with a synthetic value that preserves only its format."""
    tables = Tables(spark, data_dir)
    return find_object_hits(
        tables.contents,
        tables.rules,
        "rule",
        "start_pos",
        f"{shape('value')} AS shape",
        f"{SyntheticMask(seed).value('value', 'start_pos')} AS masked_match",
    )


def mask_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a context line for each hit, with that hit and all nearby hits redacted."""
    tables = Tables(spark, data_dir)
    columns = ["rule", "start_pos", "masked_match", "context"]
    return find_object_hits(
        tables.contents, tables.rules, *columns, mask=RedactionMask()
    )


def scrub_objects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a shareable copy of every text with all rule matches redacted."""
    tables = Tables(spark, data_dir)
    scrubbed = masking.scrub(get_distinct_texts(tables["git_objects"]), tables.rules)
    return write_table(
        scrubbed, f"{storage.output_folder(spark, output_dir)}/scrubbed_objects"
    )


def leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values remaining after full redaction and after credential-only redaction."""
    tables = Tables(spark, data_dir)
    return masking.leak_audit(tables.contents, tables.rules)


def scan_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare findings across detector modes, with and without the keyword filter."""
    tables = Tables(spark, data_dir)
    return exposure.scan_mode_comparison(tables.contents, tables.rules)


def personal_data_dumps(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Sequence[str] = ("us", "eu"),
    min_values: int = 5,
) -> DataFrame:
    """Find objects that contain bulk PII, such as exports and logs."""
    tables = Tables(spark, data_dir)
    rules = tables.rules.personal_data(regions)
    return exposure.find_personal_data_dumps(tables.contents, rules, min_values)


def exposure_summary(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Summarize exposure type and severity per document source, with a masked example."""
    tables = Tables(spark, data_dir)
    documents = tables.spread("documents")
    return exposure.summarize_exposure(documents, tables.rules, SyntheticMask(seed))


def approx_distinct_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of exposed values and repositories per rule and rule group."""
    tables = Tables(spark, data_dir)
    return estimates.approx_distinct_exposures(tables.contents, tables.rules)


def sampled_exposure_rate(
    spark: SparkSession, data_dir: str, *, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each rule's hit rate from a random sample before running a full scan."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_exposure_rate(
        tables["git_objects"], tables.rules, one_in, seed
    )
