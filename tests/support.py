"""Test helpers for writing small tables and comparing results."""

import itertools
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seepwatch.sources.tables import SCHEMAS
from tests.plain import Data
from tests.plain.text import FakedTextMatcher


def write_rows(path, table_name, rows):
    """Write dicts or tuples to one Parquet file with the table's schema; missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return Data(folder)


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, keeping timestamps timezone-aware."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result, expected):
    """Assert that a result matches the expected tuples in any order, with float tolerance."""
    actual = result if isinstance(result, list) else collect_rows(result)
    expected = [tuple(row) for row in expected]
    inexact_columns = {
        i
        for row in expected
        for i, value in enumerate(row)
        if isinstance(value, float | FakedTextMatcher)
    }

    def sort_key(row):
        return [
            (value is not None, value)
            for i, value in enumerate(row)
            if i not in inexact_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == tuple(
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        )
    assert len(actual) == len(expected)


def read_files(folder, pattern="*"):
    """Recursively read the non-hidden files in a folder, returning bytes keyed by relative path."""
    paths = (path for path in Path(folder).rglob(pattern) if path.is_file())
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in paths
        if not p.name.startswith(".")
    }


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def fail_on_nth_call(monkeypatch, target, name, call_number):
    """Patch a function so that its nth call (1-based) raises SimulatedCrash instead of running."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def read_folder_text(folder):
    """Concatenate the non-hidden files under a folder into one string, decoding Parquet files."""
    texts = []
    for name, content in read_files(folder).items():
        if name.endswith(".parquet"):
            content = pq.ParquetFile(Path(folder, name)).read().to_pylist()
        texts.append(str(content))
    return "\n".join(texts)


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression for each input value, which is exposed as column `x`."""
    input_df = frame(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in collect_rows(input_df.selectExpr(f"{expression} AS y"))]
