"""Skew-resistant row numbering and running aggregates.

A standard window sorts each group in a single task, and one repository, path or day may account
for a third of all rows. These operators process bounded chunks of a group in parallel and
propagate only one summary row from each chunk to the following chunks.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from seepwatch.functions.sql import literal
from seepwatch.storage import materialize

# Number of consecutive sequence numbers per chunk.
STRETCH_LENGTH = 1 << 14


def with_row_index(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a contiguous, zero-based row index. `order` must define a total ordering.

    The sorted rows are materialized so that partitioning stays stable if an executor is lost.
    Only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    # The upper bits hold the partition ID; the lower 33 hold the row number within the partition.
    partition_id = "int(shiftright(_place, 33))"
    local_index = f"(_place & {(1 << 33) - 1})"
    sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    preceding_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    offsets = ", ".join(map(literal, itertools.accumulate(preceding_sizes, initial=0)))
    return sorted_df.selectExpr(
        "* EXCEPT (_place)",
        f"array({offsets})[{partition_id}] + {local_index} AS {output_col}",
    )


@dataclass(frozen=True)
class Timeline:
    """An ordered window that splits each group into chunks for parallel processing.

    `by` and `order` name non-null columns. `stretch` is the chunk ID expression and must be
    non-decreasing along `order`. By default it buckets the first order column, which is assumed
    to be a sequence number. The methods read their input twice, so materialize expensive inputs.
    """

    by: Sequence[str]
    order: Sequence[str]
    stretch: str | None = None

    def running_sum(self, df: DataFrame, value: str, output_col: str) -> DataFrame:
        """Add the running sum of `value`, including the current row."""
        return self.running_sums(df, {output_col: value})

    def running_sums(self, df: DataFrame, values: Mapping[str, str]) -> DataFrame:
        """Add several running sums, keyed by output column name, for the cost of one."""
        sums = {output_col: f"sum({value})" for output_col, value in values.items()}
        frame = self._frame(inclusive=True)
        result_exprs = (
            f"{sum_expr} OVER ({frame}) + coalesce(_carry.{output_col}, 0) AS {output_col}"
            for output_col, sum_expr in sums.items()
        )
        return self._finish(self._with_carry(df, sums, "sum({})"), *result_exprs)

    def carry_forward(
        self, df: DataFrame, value: str, output_col: str, inclusive: bool = True
    ) -> DataFrame:
        """Forward-fill the last non-null `value`, considering the current row if `inclusive`."""
        sort_key = f"if({value} IS NOT NULL, struct({', '.join(self.order)}), NULL)"
        chunked_df = self._with_carry(
            df, {output_col: f"max_by({value}, {sort_key})"}, "last({}, true)"
        )
        local_last = f"last({value}, true) OVER ({self._frame(inclusive)})"
        return self._finish(
            chunked_df, f"coalesce({local_last}, _carry.{output_col}) AS {output_col}"
        )

    def _with_carry(
        self, df: DataFrame, aggs: Mapping[str, str], merge_template: str
    ) -> DataFrame:
        """Add `_carry`, the aggregates over all preceding chunks in each row's group."""
        chunk_expr = self.stretch or f"{self.order[0]} DIV {STRETCH_LENGTH}"
        key = [*self.by, "_stretch"]
        chunked_df = df.selectExpr("*", f"{chunk_expr} AS _stretch")
        preceding_window = f"""OVER (PARTITION BY {", ".join(self.by)} ORDER BY _stretch
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        carry_exprs = (
            f"{merge_template.format(name)} {preceding_window} AS {name}"
            for name in aggs
        )
        carry_df = (
            chunked_df.groupBy(*key)
            .agg(*(expr(agg_expr).alias(name) for name, agg_expr in aggs.items()))
            .selectExpr(*key, f"struct({', '.join(carry_exprs)}) AS _carry")
            .where(" OR ".join(f"_carry.{name} IS NOT NULL" for name in aggs))
        )
        return chunked_df.join(carry_df, key, "left")

    def _frame(self, inclusive: bool) -> str:
        return f"""PARTITION BY {", ".join(self.by)}, _stretch ORDER BY {", ".join(self.order)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {"CURRENT ROW" if inclusive else "1 PRECEDING"}"""

    @staticmethod
    def _finish(chunked_df: DataFrame, *result_exprs: str) -> DataFrame:
        return chunked_df.selectExpr("* EXCEPT (_stretch, _carry)", *result_exprs)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order`. Aggregation shrinks hot keys before the shuffle."""
    return _extreme_per_key(df, key, order, "max")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by `order`. Aggregation shrinks hot keys before the shuffle."""
    return _extreme_per_key(df, key, order, "min")


def _extreme_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    agg_expr = expr(
        f"{agg_func}(struct({', '.join([*order, *other_cols])})) AS _chosen"
    )
    output_cols = [name if name in key else f"_chosen.{name}" for name in df.columns]
    return df.groupBy(*key).agg(agg_expr).selectExpr(*output_cols)
