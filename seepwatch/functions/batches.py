"""Byte limits on how much text a Python worker holds and processes at once.

Spark sends thousands of rows per batch, and searching them takes several times their size in memory.
"""

import contextlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_in_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply an element-wise function to `texts` in slices and concatenate the results.

    Texts are never split. A slice holds one text plus fewer than `SLICE_BYTES` additional bytes.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    bounds = itertools.pairwise([0, *split_indices.tolist(), len(texts)])
    return pa.concat_arrays([func(texts[start:end]) for start, end in bounds])


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to `BATCH_BYTES`, for jobs with several workers per task."""
    previous_limit = spark.conf.get(_BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, previous_limit)
