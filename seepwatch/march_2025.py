"""Job wrappers that default to March 2025, the month of the sample tables, instead of today."""

import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from seepwatch.plans import mirrors, reports, rotation

FIRST_DAY = datetime.date(2025, 3, 1)
LAST_DAY = datetime.date(2025, 3, 31)


def daily_rollup(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Run the daily rollup as of March 1, covering the previous day."""
    return reports.daily_rollup(spark, data_dir, **{"as_of": FIRST_DAY, **options})


def cumulative_report(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Write the cumulative reports for February 28 through March 31."""
    dates = {
        "first_as_of": FIRST_DAY,
        "last_as_of": LAST_DAY + datetime.timedelta(days=1),
    }
    return reports.cumulative_report(spark, data_dir, **{**dates, **options})


def rotation_scan_runs(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Run the initial rotation scans for March 31."""
    return rotation.rotation_scan_runs(spark, data_dir, **{"day": LAST_DAY, **options})


def daily_cycle(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Run the daily cycle for March 31."""
    return rotation.daily_cycle(spark, data_dir, **{"day": LAST_DAY, **options})


def mirror_scan(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Scan every bundle with March 31 as the run date."""
    return mirrors.mirror_scan(spark, data_dir, **{"day": LAST_DAY, **options})
