"""Edge-case tests for row-level expressions."""

import datetime
import itertools
from decimal import Decimal

import pyarrow as pa
import pytest

from seepwatch.functions import numbers, scoring, text, times
from seepwatch.functions.entropy import entropies
from seepwatch.functions.json import parse_json_objects
from seepwatch.functions.sql import literal
from tests.plain.text import decode
from tests.support import evaluate_expression, frame, collect_rows


def check(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, function("x"), cases, data_type)))
        == cases
    )


def utc_datetime(*fields):
    return datetime.datetime(*fields, tzinfo=datetime.UTC)


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash\\", "${spark.app.name}", "\\u0041 \n\0 %_ 😀", 0.1, -7, True],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_decode_utf8_drops_only_invalid_bytes(spark):
    # Combine the boundary bytes of each UTF-8 sequence length to generate malformed input.
    alphabet = b"A\x80\x8f\x90\x9f\xa0\xbd\xbf\xc1\xc2\xe0\xed\xef\xf0\xf4\xf5"
    samples = [bytes(sample) for sample in itertools.product(alphabet, repeat=4)]
    assert evaluate_expression(spark, text.decode_utf8("x"), samples, "binary") == list(
        map(decode, samples)
    )


def test_unquote_path_unescapes_only_quoted_paths(spark):
    cases = {r'"a\tb\"\\"': 'a\tb"\\', r'"\303\251\377x"': "éx", '""': ""}
    cases |= {'"': '"', r"a\tb": r"a\tb"}
    check(spark, text.unquote_path, cases)


def test_quote_path_round_trips(spark):
    paths = ["plain é", 'a"b', '"q"', "a\\tb", "a\tb\r\n", "end ", "$0"]
    quoted = evaluate_expression(spark, text.quote_path("x"), paths)
    assert quoted[0] == paths[0]
    assert not any(
        path != path.strip() or "\t" in path or "\n" in path for path in quoted
    )
    assert evaluate_expression(spark, text.unquote_path("x"), quoted) == paths


def test_escape_path_produces_safe_reversible_paths(spark):
    unchanged_cases = {"a/b": "a/b", "a..b": "a..b", "é x 100%": "é x 100%"}
    escaped_cases = {
        "o/.github": "o/%.github",
        "o/_docs": "o/%_docs",
        "/a/../": "%/a/%../%",
        "c:": "%c%3A",
    }
    check(spark, text.escape_path, unchanged_cases | escaped_cases)
    names = [
        *unchanged_cases,
        *escaped_cases,
        "%.github",
        "a=/.b",
        "x" * 400,
        "é" * 101,
        "",
    ]
    paths = evaluate_expression(spark, text.escape_path("x"), [*names, "é" * 5000])
    assert evaluate_expression(spark, text.unescape_path("x"), paths[:-1]) == names
    assert all(
        0 < len(segment.encode()) < 210 for path in paths for segment in path.split("/")
    )


def test_sizes_round_up_like_du(spark):
    cases = {
        -1: "0",
        0: "0",
        1: "0.1K",
        1024: "1.0K",
        10_137: "9.9K",
        10_138: "10K",
        10_241: "11K",
    }
    cases |= {
        2**20 - 1: "1024K",
        2**20: "1.0M",
        2**30 + 1: "1.1G",
        2**63 - 1: "8388608T",
    }
    check(spark, numbers.human_size, cases, "bigint")
    check(
        spark,
        numbers.size_in_bytes,
        {"1.5K": 1536.0, "2G": 2.0**31, "Unknown": None, "": None},
    )


def test_invalid_numbers_parse_to_null(spark):
    invalid_cases = dict.fromkeys(["7\n", "-7", "9" * 30, None])
    check(spark, numbers.read_count, {"007": 7} | invalid_cases)
    check(
        spark,
        numbers.read_number,
        {"-1.5e2": -150.0, "NaN": None, "1d": None, "": None},
    )
    seconds = {"1.005": Decimal("1.01"), "2": Decimal("2.00"), "1.": None}
    check(spark, lambda x: numbers.parse_decimal(x, numbers.SECONDS_TYPE), seconds)


def test_commit_time_parsing_is_strict(spark):
    valid = {"2024-02-29T23:59:59-05:30": utc_datetime(2024, 3, 1, 5, 29, 59)}
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T00:00:00+0100",
        "2024-01-01T00:00:00.5Z",
        "0000-01-01T00:00:00Z",
        "d1",
    ]
    check(spark, times.commit_time, valid | dict.fromkeys(invalid))


def test_iso_timestamps_default_to_utc(spark):
    cases = {
        "2025-03-01": utc_datetime(2025, 3, 1),
        "2025-03-01T10:00": utc_datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:01.5+0200": utc_datetime(2025, 3, 1, 8, 0, 1, 500_000),
    }
    check(
        spark,
        times.iso_instant,
        cases | dict.fromkeys(["10:00", "2025", "now", "2025-13-01"]),
    )


def read_json(df, *columns):
    return collect_rows(
        parse_json_objects(df, "x", {"a": None, "b": ["c"]}).selectExpr(*columns)
    )


def test_json_parser_accepts_only_a_single_well_formed_object(spark):
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1}]',
        '[{"a": 1}]',
        "{'a': 1}",
        "",
    ]
    malformed += [
        '{"a": NaN}',
        '{"a": 1, "a": 1',
        'x {"a": 1, "a": 1}',
        '{"a": "\n"}',
        None,
    ]
    cases = {' {"b": [], "a": 1.50}\n': "1.5", '{"a": 1, "a": 2}': "2"} | dict.fromkeys(
        malformed
    )
    df = frame(spark, [(case,) for case in cases], "x string")
    expected = [(value is not None, value) for value in cases.values()]
    assert read_json(df, "well_formed", "json_a") == expected


def test_duplicate_json_key_does_not_affect_other_fields(spark):
    values = ["5.0", "-0.250", "100", "true", "null", '"é\\n"', r'"\ud800"', '"[{}]"']
    bodies = [
        f'"a": {value}, "b": [{{"c": {value}}}, {value}, {{}}]' for value in values
    ]
    bodies += [f'"b": {value}' for value in (*values, "{}", "[]")]
    baseline, with_duplicate_key = (
        read_json(
            frame(spark, [(f"{{{b}{suffix}}}",) for b in bodies], "x string"),
            "* EXCEPT (x)",
        )
        for suffix in ("", ', "z": 1, "z": 1')
    )
    assert baseline == with_duplicate_key


def test_large_json_documents_are_not_truncated(spark):
    long_string = (
        """concat('{"a": "', repeat('x', int(id) + 25000000), '", "b": []}')"""
    )
    element = """concat('{"c": "', repeat('x', 330), '"}')"""
    elements = f"repeat({element} || ',', int(id) * 449999), {element}"
    large_array = f"""concat('{{"a": "", "b": [', {elements}, ']}}')"""
    df = spark.range(2, numPartitions=2).selectExpr(
        f"if(id = 0, {long_string}, {large_array}) AS x"
    )
    sizes = read_json(
        df, "length(json_a)", "json_b_size", "length(get(json_b, 449999).c)"
    )
    assert sizes == [(25_000_000, 0, None), (0, 450_000, 330)]


def test_entropy_counts_code_points():
    cases = {"a": 0.0, None: 0.0, "aA": 1.0, "😀😁😀": 0.9183, "": 0.0, "abcdabcd": 2.0}
    assert entropies(pa.array(cases.keys())).tolist() == list(cases.values())


def test_entropy_rounds_half_up_and_handles_long_values():
    rounding_tie = "a" * 32 + "b" * 16 + "c" * 8 + "d" * 2 + "e" * 2 + "f" * 2 + "gh"
    values = [rounding_tie, "ab" * 2_000_000, "abcd", "é😀xy" * 300_000, rounding_tie]
    assert entropies(pa.array(values)).tolist() == [2.0313, 1.0, 2.0, 2.0, 2.0313]


def test_luhn_mod97_and_octet_validators(spark):
    # The card and account numbers are standard test values, not real accounts.
    cards = {
        "4242424242424242": True,
        "4242424242424241": False,
        "42": False,
        "x" * 16: False,
    }
    check(spark, scoring.passes_luhn, cards)
    accounts = {
        "GB82WEST12345698765432": True,
        "GB82WEST12345698765433": False,
        "é": False,
    }
    check(spark, scoring.passes_mod97, accounts)
    check(
        spark,
        scoring.has_valid_octets,
        {"0.255.010.1": True, "1.256.1.1": False, "1.x": False},
    )
