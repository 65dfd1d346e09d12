"""Readers for the corpus tables, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for scanning, repartitioning it if it is too small to use every core."""
    parallelism = spark.sparkContext.defaultParallelism
    min_bytes = parallelism * _MIN_SPLIT_BYTES
    df = read(spark, data_dir, name)
    if (
        storage.get_capped_size(spark, f"{data_dir}/{name}.parquet", min_bytes)
        < min_bytes
    ):
        return df.repartition(parallelism)
    return df
