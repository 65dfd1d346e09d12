"""Load a catalog from a JSON file, a batch table or plain Parquet."""

import re

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.functions.json import parse_json_objects, string_struct_type
from seepwatch.functions.sql import literal
from seepwatch.operators.ordering import with_row_index
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources.tables import SCHEMAS

_FIELDS = ["name", "url", "status"]
_FIRST_ENTRY_PATTERN = re.compile(rb'\s*\[\s*?(\n[ \t]*\{|\{\s*"\w+")')


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load a `.json` array or a table with columns `ordinal`, `name`, `url` and `status`.

    A missing catalog is read as empty. A malformed one raises an error, since treating it as empty
    would cause it to be overwritten.
    """
    if not storage.exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["target_repos"])
    if path.endswith(".json"):
        return _read_json_array(spark, path).selectExpr(
            "bigint(ordinal) AS ordinal", *_FIELDS
        )
    if (table := BatchTable(spark, path)).exists():
        return table.read().select("ordinal", *_FIELDS)
    return spark.read.schema(SCHEMAS["target_repos"]).parquet(path)


def _read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array, in parallel if the first entry's prefix works as a record delimiter.

    The prefix must start every entry and appear nowhere else: entries either begin on a new line
    with the same indentation or, in single-line JSON, begin with the same key. Other layouts are
    not splittable and fall back to whole-file parsing. So does a file with a missing bracket, which
    then fails to parse.
    """
    if first_match := _FIRST_ENTRY_PATTERN.match(storage.read_head(spark, path, 1024)):
        delimiter = first_match[1].decode()
        records = spark.read.text(path, lineSep=delimiter).selectExpr(
            "btrim(value, ' \\t\\r\\n') AS record",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
        )
        entry_expr = f"{literal(delimiter)} || left(record, length(record) - 1)"
        entry_columns = [f"{entry_expr} AS entry", "right(record, 1) AS ending"]
        parsed = parse_json_objects(
            records.selectExpr("*", *entry_columns), "entry", dict.fromkeys(_FIELDS)
        )
        (is_splittable,) = parsed.selectExpr(
            """count_if(well_formed AND ending = ']') = 1
            AND count_if(well_formed AND ending = ',') = count(*) - 2"""
        ).first()
        if is_splittable:
            fields = [f"json_{name} AS {name}" for name in _FIELDS]
            entries = parsed.where("well_formed").selectExpr("split", "place", *fields)
            return with_row_index(entries, ["split", "place"], "ordinal")
    array_expr = f"from_json(value, 'array<{string_struct_type(_FIELDS)}>', map('mode', 'FAILFAST'))"
    return (
        spark.read.text(path, wholetext=True)
        .selectExpr(f"posexplode({array_expr}) AS (ordinal, entry)")
        .selectExpr("ordinal", "entry.*")
    )
