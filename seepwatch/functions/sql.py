"""Helpers for composing Spark SQL expressions."""

import datetime
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | float | datetime.date) -> str:
    """Render a Python value as a SQL literal, escaped to prevent injection."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def string_array(values: Iterable[str]) -> str:
    """Build an `array<string>` literal that keeps its type even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def is_one_of(expression: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate for `expression`, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept strings."""
    return [expr(expression) for expression in expressions]


def evaluate_once(value: str) -> str:
    """Wrap `value` so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into each downstream filter on it, which would
    repeat an expensive parse or search. The output of a generator is not inlined.
    """
    return f"explode(array({value}))"


def let(bindings: Mapping[str, str], body: str) -> str:
    """Evaluate each binding once, in order, and then `body`, which references them by name.

    The optimizer inlines a column that is referenced once, even into a lambda, where it would be
    recomputed for every element. Lambda variables are not inlined.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
