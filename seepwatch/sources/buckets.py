"""Layout helpers for tables partitioned by a hash bucket of `repo`.

Partition pruning lets a scan read only the buckets of the requested repositories, however many are
requested. The bucket count is stored in a metadata file in the table directory; a table without
that file has a single bucket.
"""

from pyspark.sql import SparkSession

from seepwatch import storage

BUCKET_COLUMN = "repo_bucket"
BYTES_PER_BUCKET = 256 * 1024 * 1024
MAX_BUCKETS = 1 << 16

_METADATA_FILE = "_buckets.json"


def choose_bucket_count(size_bytes: int) -> int:
    """Return a power-of-two bucket count for a table of the given size."""
    return min(1 << (size_bytes // BYTES_PER_BUCKET).bit_length(), MAX_BUCKETS)


def bucket_expr(buckets: int) -> str:
    """Return a SQL expression that computes the hash bucket of `repo`."""
    return f"pmod(xxhash64(repo), {buckets}) AS {BUCKET_COLUMN}"


def read_bucket_count(spark: SparkSession, path: str) -> int:
    """Read the bucket count of the table at `path`, defaulting to 1."""
    metadata_path = f"{path}/{_METADATA_FILE}"
    return (
        storage.read_json(spark, metadata_path)["buckets"]
        if storage.exists(spark, metadata_path)
        else 1
    )


def write_bucket_count(spark: SparkSession, path: str, buckets: int) -> None:
    """Write the bucket count to the metadata file of the table at `path`."""
    storage.create_json(spark, f"{path}/{_METADATA_FILE}", {"buckets": buckets})
