"""DataFrame helpers shared by the operators."""

import contextlib
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    max_by,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seepwatch.operators.joins import skew_join, split_by_keys
from seepwatch.storage import materialize

# Larger key sets use a shuffle join, restricted to the rows that might match.
MAX_BROADCAST_KEYS = 1_000_000
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unicode_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, treating nulls as empty."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row despite downstream filters."""
    other_columns = [column(name) for name in df.columns if name.lower() not in names]
    return df.select(*other_columns, inline(array(struct)))


def annotate(
    df: DataFrame,
    value: Column,
    fields: str,
    make_row_fn: Callable[[], Callable[[Any], tuple]],
    only_matching: str | None = None,
) -> DataFrame:
    """Add `fields`, computed from `value` by a function that `make_row_fn` creates once per task.

    If the RE2 pattern `only_matching` is given, non-matching texts are passed as empty strings.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            if only_matching:
                batch = pc.if_else(
                    pc.match_substring_regex(batch, only_matching), batch, ""
                )
            yield pa.array([row_fn(item.as_py()) for item in batch], arrow_type)

    return with_struct_fields(df, compute_fields(value), schema.names)


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `value_column` for each id.

    Duplicates are first detected on the id column alone, to avoid shuffling rows with a unique id.
    """
    df = df.where(column(id_column).isNotNull())
    keyed = _nest_rows_with_key(df, column(id_column))
    duplicate_keys = keyed.groupBy("key").count().where("count > 1").select("key")
    if duplicate_keys.isEmpty():
        return df
    candidates, unique = split_by_keys(keyed, materialize(duplicate_keys), ["key"])
    max_row = max_by("row", F.struct(col("row")[value_column])).alias("row")
    return unique.unionByName(candidates.groupBy("key").agg(max_row)).select("row.*")


def without(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `df` on `key` against the single-column DataFrame `excluded_keys`.

    The keys are counted and broadcast if there are few enough. Otherwise, an approximate prefilter
    lets most non-matching rows skip the shuffle, and the remaining candidates are joined exactly.
    The key must have the same type on both sides.
    """
    keys = materialize(excluded_keys.toDF("unwanted"))
    if keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(keys), key == keys["unwanted"], "left_anti")
    keys = keys.toDF("key")
    candidates, unmatched = split_by_keys(_nest_rows_with_key(df, key), keys, ["key"])
    return unmatched.unionByName(
        skew_join(candidates, keys, "key", "left_anti")
    ).select("row.*")


@contextlib.contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _nest_rows_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Select `key` and nest all input columns in a `row` struct to avoid name collisions."""
    return df.select(key.alias("key"), F.struct(*map(column, df.columns)).alias("row"))
