"""Join utilities for skewed keys and for tables that are too expensive to shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from seepwatch.functions.sql import is_one_of
from seepwatch.storage import materialize

# Maximum number of values of the first key column to push down to the Parquet reader.
MAX_PUSHDOWN_VALUES = 1000
# Maximum number of keys to broadcast as hashes. Larger key sets use a Bloom filter.
MAX_HASHED_KEYS = 500_000
# Each Bloom filter block has eight 64-bit words. This many keys per block gives a 0.4% false
# positive rate. The filter is capped at 256 MB and skipped beyond three times this load.
KEYS_PER_BLOCK = 40
MAX_FILTER_BLOCKS = 1 << 22


def skew_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split skewed keys.

    Spark splits a skewed partition only if both sides were shuffled for the join itself and no
    later step relies on its partitioning. That rules out joining rows to their own aggregate, or
    grouping by the same key afterwards. Adding a hash of the key to the join columns meets both
    conditions, and gives the sort a numeric prefix. The join key types must match on both sides.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    hash_expr = f"xxhash64({', '.join(key_cols)}) AS _route"
    left = left.selectExpr("*", hash_expr)
    right = right.selectExpr("*", hash_expr)
    return left.join(right, ["_route", *key_cols], how).drop("_route")


def prefilter(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus a few false positives; follow with an exact join.

    A semi-join would shuffle all rows, content included, once `keys_df` is too large to broadcast.
    This counts the keys and broadcasts either their hashes or a Bloom filter. Above the filter's
    size limit, no rows are filtered out. Rows with equal keys are kept or dropped together.
    """
    return _build_broadcast_filter(keys_df, key, keys_df.count())(df)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that `prefilter` keeps and those definitely not in `keys_df`.

    Only the first part then needs a shuffle. Both inputs are read once per part, so they must be
    deterministic.
    """
    key_filter = _build_broadcast_filter(keys_df, key, keys_df.count())
    return key_filter(df), key_filter(df, keep_matches=False)


def deduplicate_large_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate large stored rows by `key`, shuffling only the potential duplicates."""
    duplicate_keys = materialize(df.groupBy(*key).count().where("count > 1"))
    candidate_df, unique_df = split_by_keys(df, duplicate_keys, key)
    return unique_df.unionByName(candidate_df.dropDuplicates(list(key)))


def build_key_filter(
    keys_df: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a `prefilter` with predicate pushdown, for selective reads of stored tables.

    If the first key column has few distinct values, they become a predicate that lets Parquet skip
    files and row groups with no match.
    """
    counts = keys_df.where(f"{key[0]} IS NOT NULL").groupBy(key[0]).count()
    counts = dict(counts.limit(MAX_PUSHDOWN_VALUES + 1).collect())
    if len(counts) > MAX_PUSHDOWN_VALUES:
        return _build_broadcast_filter(keys_df, key, keys_df.count())
    pushdown_predicate = expr(is_one_of(key[0], counts))
    if len(key) == 1:
        return lambda df: df.where(pushdown_predicate)
    broadcast_filter = _build_broadcast_filter(keys_df, key, sum(counts.values()))
    return lambda df: broadcast_filter(df.where(pushdown_predicate))


def _build_broadcast_filter(
    keys_df: DataFrame, key: Sequence[str], key_count: int
) -> Callable[..., DataFrame]:
    num_blocks = key_count // KEYS_PER_BLOCK + 1
    if num_blocks > 3 * MAX_FILTER_BLOCKS:
        return lambda df, keep_matches=True: df if keep_matches else df.limit(0)
    hash_expr = f"xxhash64({', '.join(key)})"
    filter_df, condition = (
        keys_df.selectExpr(f"{hash_expr} AS _wanted"),
        "_digest = _wanted",
    )
    if key_count > MAX_HASHED_KEYS:
        num_blocks = min(num_blocks, MAX_FILTER_BLOCKS)
        words = ", ".join(f"bit_or({_bloom_bit_expr('_wanted', n)})" for n in range(8))
        filter_df = filter_df.groupBy(
            expr(f"pmod(_wanted, {num_blocks}) AS _block")
        ).agg(expr(f"array({words}) AS _words"))
        bit_checks = (
            f"(_words[{n}] & {_bloom_bit_expr('_digest', n)}) <> 0" for n in range(8)
        )
        condition = " AND ".join([f"pmod(_digest, {num_blocks}) = _block", *bit_checks])
    return lambda df, keep_matches=True: (
        df.selectExpr("*", f"{hash_expr} AS _digest")
        .join(
            broadcast(filter_df),
            expr(condition),
            "left_semi" if keep_matches else "left_anti",
        )
        .drop("_digest")
    )


def _bloom_bit_expr(hash_col: str, word_index: int) -> str:
    """Return SQL for the single bit that a key sets in the given word of its Bloom filter block."""
    return (
        f"shiftleft(1L, int(shiftright(xxhash64({hash_col}), {6 * word_index}) & 63))"
    )
