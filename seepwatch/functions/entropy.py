"""Shannon entropy over Arrow batches.

The equivalent Spark expression needs an interpreted lambda and a JVM object per character. It was
slower than the search itself and cannot handle multi-megabyte values such as embedded images.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Process values in groups of about this many characters to limit temporary memory use.
_CHARACTERS_PER_GROUP = 1 << 20
_CODE_POINT_BITS = 21


def entropy(column: str) -> Column:
    """Compute the entropy of a string column by applying `entropies` as an Arrow UDF."""
    return arrow_udf(entropies, "double")(column)


def entropies(values: pa.Array) -> pa.Array:
    """Return each value's entropy in bits per code point, or 0 if it is null or empty.

    Results are rounded half up to four decimal places.
    """
    values = values.fill_null("")
    lengths = pc.utf8_length(values).to_numpy()
    group_starts = np.flatnonzero(
        np.diff(np.cumsum(lengths) // _CHARACTERS_PER_GROUP, prepend=-1)
    )
    entropy_bits = np.zeros(len(values))
    for start, end in itertools.pairwise([*group_starts, len(values)]):
        entropy_bits[start:end] = _bits(
            "".join(values[start:end].tolist()), lengths[start:end]
        )
    return pa.array(np.floor(entropy_bits * 10_000 + 0.5) / 10_000)


def _bits(concatenated: str, lengths: np.ndarray) -> np.ndarray:
    """Compute each value's entropy, counting (value index, code point) pairs in a single sort."""
    pairs = np.repeat(np.arange(len(lengths)) << _CODE_POINT_BITS, lengths)
    pairs |= np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    pairs, counts = np.unique(pairs, return_counts=True)
    value_indices = pairs >> _CODE_POINT_BITS
    probabilities = counts / lengths[value_indices]
    return np.bincount(
        value_indices, -probabilities * np.log2(probabilities), len(lengths)
    )
