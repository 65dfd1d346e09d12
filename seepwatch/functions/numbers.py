"""SQL expressions to parse and format numbers. Invalid input returns null instead of raising."""

from seepwatch.functions.sql import let
from seepwatch.functions.text import matches_whole

SECONDS_TYPE = "decimal(18,2)"
DIGITS = "[0-9]+"
DIGITS_WITH_FRACTION = r"[0-9]+(?:\.[0-9]+)?"
_SCIENTIFIC = rf"-?{DIGITS_WITH_FRACTION}(?:[eE][+-]?[0-9]+)?"

# Size suffixes in ascending powers of 1024.
_SIZE_UNITS = "KMGT"


def _read(text: str, pattern: str, data_type: str) -> str:
    return f"try_cast(if({matches_whole(text, pattern)}, {text}, NULL) AS {data_type})"


def read_count(text: str) -> str:
    """Parse an unsigned integer as a bigint."""
    return _read(text, DIGITS, "bigint")


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse an integer with an optional minus sign."""
    return _read(text, f"-?{DIGITS}", data_type)


def parse_decimal(text: str, data_type: str = "double") -> str:
    """Parse an unsigned number with an optional fractional part. Decimal types round half up."""
    return _read(text, DIGITS_WITH_FRACTION, data_type)


def read_number(text: str, data_type: str = "double") -> str:
    """Parse a JSON-style number, which excludes special values such as NaN."""
    return _read(text, _SCIENTIFIC, data_type)


def format_fixed_point(number: str, scale: int) -> str:
    """Format a number with exactly `scale` decimal places, rounded half up."""
    return f"string(try_cast({number} AS decimal(38,{scale})))"


def human_size(size: str) -> str:
    """Format a byte count like `du -h`: rounded up, with one decimal below ten (9.8M, 212K)."""
    exponent = " + ".join(
        f"int({size} >= {1024**n})" for n in range(2, len(_SIZE_UNITS) + 1)
    )
    return let(
        {
            "unit_no": f"1 + {exponent}",
            "unit_bytes": "shiftleft(1L, 10 * unit_no)",
            "tenths": f"(CAST({size} AS decimal(30)) * 10 + unit_bytes - 1) DIV unit_bytes",
        },
        f"""if({size} <= 0, '0', concat(
            if(tenths < 100, concat(tenths DIV 10, '.', tenths % 10), string((tenths + 9) DIV 10)),
            substr('{_SIZE_UNITS}', unit_no, 1)))""",
    )


def size_in_bytes(size: str) -> str:
    """Parse a human-readable size such as 9.8M into a byte count, as a double."""
    amount = parse_decimal(f"substr({size}, 1, length({size}) - 1)")
    return (
        f"({amount} * power(1024, nullif(instr('{_SIZE_UNITS}', right({size}, 1)), 0)))"
    )
