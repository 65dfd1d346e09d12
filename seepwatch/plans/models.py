"""Jobs that train a model, save it with its holdout metrics, and score every row."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from seepwatch.functions.sql import literal
from seepwatch.models import predictors
from seepwatch.operators.detection import OBJECT_KEY
from seepwatch.operators.history import VERSION_KEY, get_changed_files, scan_objects
from seepwatch.operators.joins import skew_join
from seepwatch.operators.outside_hits import conform_records
from seepwatch.sources.scanner_output import parse_attempts
from seepwatch.sources.tables import Tables
from seepwatch.storage import output_folder

# Hold out 25% of repositories. Split by repository because rows within one are correlated.
_HOLDOUT_REPO_EXPR = "substr(sha2(repo, 256), 1, 1) <= '3' AS held_out"

HOLDOUT_START_DATE = datetime.date(2025, 3, 24)


def false_alarm_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a real-leak classifier on labeled detector records to rank the unlabeled ones."""
    records = conform_records(Tables(spark, data_dir).spread("detector_hits"))
    model_path = f"{output_folder(spark, output_dir)}/false_alarm_model"
    output_columns = ["hit_id", _HOLDOUT_REPO_EXPR, "is_real"]
    return predictors.REAL_LEAK.train(records, output_columns, "is_real", model_path)


def leak_risk_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict from path and size which file versions contain credentials, to scan those first."""
    tables = Tables(spark, data_dir)
    scan_results = scan_objects(
        tables.contents, tables.rules.groups("secret"), "size_bytes"
    )
    readable_objects = scan_results.where(
        "state = 'readable' AND coalesce(hit_no, 0) = 0"
    )
    versions = skew_join(
        get_changed_files(tables.changes, "status"), readable_objects, OBJECT_KEY
    )
    model_path = f"{output_folder(spark, output_dir)}/leak_risk_model"
    output_columns = [
        *VERSION_KEY,
        _HOLDOUT_REPO_EXPR,
        "hit_no IS NOT NULL AS has_secret",
    ]
    return predictors.HOLDS_SECRET.train(
        versions, output_columns, "has_secret", model_path
    )


def scan_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict scan duration from clone size and branch count for batch planning."""
    scans = parse_attempts(Tables(spark, data_dir).spread("scan_attempts"))
    timed_scans = scans.where("outcome = 'ok' AND scan_duration > 0")
    model_path = f"{output_folder(spark, output_dir)}/scan_duration_model"
    output_columns = [
        "scan_id",
        f"scan_date >= {literal(held_out_from)} AS held_out",
        "scan_duration",
    ]
    return predictors.SCAN_SECONDS.train(
        timed_scans, output_columns, "scan_duration", model_path
    )


def scan_timeout_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict which scans will time out so they can be split in advance."""
    scans = parse_attempts(Tables(spark, data_dir).spread("scan_attempts"))
    labeled_scans = scans.where("outcome IN ('ok', 'scan_timeout')")
    model_path = f"{output_folder(spark, output_dir)}/scan_timeout_model"
    holdout_expr = f"scan_date >= {literal(held_out_from)} AS held_out"
    output_columns = ["scan_id", holdout_expr, "outcome = 'scan_timeout' AS timed_out"]
    return predictors.TIMES_OUT.train(
        labeled_scans, output_columns, "timed_out", model_path
    )
