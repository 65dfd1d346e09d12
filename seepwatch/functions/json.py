"""Strict parsing of JSON documents that may be malformed or very large."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seepwatch.functions.sql import let, literal, evaluate_once

# The fields to extract. Each is a scalar (None) or an array of objects with the given fields.
JsonSchema = Mapping[str, Sequence[str] | None]

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
# Number of nesting levels parsed at a time when a document is too deep for a single parse.
_MAX_PARSE_DEPTH = 100


def parse_json_objects(df: DataFrame, text: str, schema: JsonSchema) -> DataFrame:
    """Add `json_<field>` columns and `well_formed`, true if `text` is exactly one JSON object.

    Values are read as strings to be validated and cast individually; those that do not match the
    schema are null. Array fields also get `json_<field>_size`, which is cheaper than reading the
    array. For duplicate keys, the last value is used.

    Spark's parser also rejects duplicate keys and very long strings or documents. Rejected rows
    therefore fall back to Python, where only a syntax error marks a document as malformed.
    """
    starts_object = f"{text} RLIKE " + literal(r"\A\s*+\{")
    rejected_text = (
        f"if(_parsed IS NULL AND {starts_object}, make_valid_utf8({text}), NULL)"
    )
    columns = ["_parsed IS NOT NULL OR _reparsed IS NOT NULL AS well_formed"]
    for name, fields in schema.items():
        value = _extract_field(name, _field_type(fields))
        columns.append(f"coalesce({value}, _reparsed.{name}) AS json_{name}")
        if fields is not None:
            sizes = f"array_size({_extract_field(name, 'array<struct<>>')}), array_size(_reparsed.{name})"
            columns.append(f"coalesce({sizes}) AS json_{name}_size")
    return (
        df.selectExpr(
            "*",
            f"{evaluate_once(f'if({starts_object}, {_parse_variant(text)}, NULL)')} AS _parsed",
        )
        .withColumn("_second", _parse_with_python(expr(rejected_text), schema))
        .selectExpr("*", f"{evaluate_once('_second')} AS _reparsed")
        .selectExpr("* EXCEPT (_parsed, _second, _reparsed)", *columns)
    )


def string_struct_type(names: Iterable[str]) -> str:
    """Return the DDL for a struct of string fields, to be validated and cast individually."""
    return f"struct<{', '.join(f'`{name}` string' for name in names)}>"


def _field_type(fields: Sequence[str] | None) -> str:
    return "string" if fields is None else f"array<{string_struct_type(fields)}>"


def _parse_variant(text: str) -> str:
    """Parse `text` as the first element of a variant array; null unless it is exactly one value.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array with its length as a sentinel. The parser finds the sentinel as the
    second element only if nothing but whitespace follows the first value.
    """
    length = f"string(octet_length({text}))"
    return let(
        {
            "framed": f"""try_parse_json(concat('[', {text}, ',{{"length":"', {length}, '"}}]'))"""
        },
        f"if(try_variant_get(framed, '$[1].length', 'string') = {length}, framed, NULL)",
    )


def _extract_field(name: str, data_type: str) -> str:
    return f"try_variant_get(_parsed, '$[0].{name}', {literal(data_type)})"


def _parse_with_python(text: Column, schema: JsonSchema) -> Column:
    spark_type = StructType.fromDDL(
        ", ".join(f"{name} {_field_type(schema[name])}" for name in schema)
    )
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def reparse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_select_fields(_load_json(text), schema) for text in texts.to_pylist()],
            arrow_type,
        )

    return reparse(text)


def _load_json(text: str | None) -> object:
    """Parse a document, keeping numbers as Spark-formatted strings; return None if malformed."""
    try:
        try:
            return text and _decode_json(text)
        except RecursionError:
            return _decode_json(_truncate_deep_nesting(text))
    except ValueError:
        return None


def _decode_json(text: str) -> object:
    def normalize_float(number: str) -> str:
        return number if "e" in number.lower() else number.rstrip("0").removesuffix(".")

    # `int` rejects NaN and Infinity, which are not valid JSON.
    return json.loads(
        text, parse_int=str, parse_float=normalize_float, parse_constant=int
    )


def _truncate_deep_nesting(text: str) -> str:
    """Validate values nested deeper than any schema reads and replace them with null.

    Validation parses `_MAX_PARSE_DEPTH` levels at a time.
    """
    stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            depth += 1
            if depth % _MAX_PARSE_DEPTH == 0:
                stack[-1].append(text[offset : token.start()])
                stack.append([])
                offset = token.start()
        elif token[0] in "]}":
            if depth == 0:
                raise ValueError("a bracket closes nothing")
            if depth % _MAX_PARSE_DEPTH == 0:
                _decode_json("".join([*stack.pop(), text[offset : token.end()]]))
                stack[-1].append(" null ")
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("a bracket is not closed")
    return "".join([*stack[0], text[offset:]])


def _select_fields(value: object, schema: JsonSchema) -> dict | None:
    if not isinstance(value, dict):
        return None
    return {
        name: _convert_field(value.get(name), fields) for name, fields in schema.items()
    }


def _convert_field(value: object, fields: Sequence[str] | None) -> list | bytes | None:
    if fields is not None:
        schema = dict.fromkeys(fields)
        return (
            [_select_fields(element, schema) for element in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(value, str):
        # An unpaired surrogate becomes a question mark, as it does in Spark.
        return value.encode(errors="replace")
    return None if value is None else json.dumps(value).encode()
