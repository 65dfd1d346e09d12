"""Locale-independent SQL expressions for decoding text and handling lines and paths."""

import string
from collections.abc import Iterable

from seepwatch.functions.sql import let, literal

# Single-letter C escape sequences mapped to their byte values, in hex.
_C_ESCAPES = {
    "a": "07",
    "b": "08",
    "t": "09",
    "n": "0A",
    "v": "0B",
    "f": "0C",
    "r": "0D",
}

# Up to this many distinct new lines, a linear array lookup is faster than sorting.
_DIRECT_LOOKUP_MAX_LINES = 64

# Byte limits for a path segment and a whole path that fit common file systems and object stores.
_LONGEST_STEP, _LONGEST_PATH = 200, 800


def decode_utf8(data: str) -> str:
    """Decode bytes as UTF-8. If invalid, drop the malformed bytes and any replacement characters."""
    text = f"CAST({data} AS string)"
    return f"coalesce(try_validate_utf8({text}), replace(make_valid_utf8({text}), '\\uFFFD', ''))"


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters in `text`."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def matches_whole(text: str, pattern: str) -> str:
    """Check whether all of `text` matches. Unlike `$`, this does not ignore a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def first_capture(text: str, pattern: str, group: int = 1) -> str:
    """Extract a group from the first match. Return null, not an empty string, if none matches."""
    return f"get(regexp_extract_all({text}, {literal(pattern)}, {group}), 0)"


def contains_any(text: str, words: Iterable[str]) -> str:
    """Check whether `text` contains any of `words`, ignoring ASCII case."""
    escaped = [
        "".join(f"\\x{{{ord(character):x}}}" for character in word) for word in words
    ]
    return (
        f"({text} RLIKE {literal('(?i)' + '|'.join(escaped))})" if escaped else "false"
    )


def strip_carriage_return(line: str) -> str:
    """Remove one trailing carriage return from `line`, if present."""
    return f"if(endswith({line}, '\\r'), substr({line}, 1, length({line}) - 1), {line})"


def split_lines(text: str) -> str:
    """Split text into lines without their LF or CRLF endings. Null or empty text has no lines."""
    return let(
        {"pieces": f"split(coalesce({text}, ''), '\\n')"},
        f"""transform(
            slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = '')),
            piece -> {strip_carriage_return("piece")})""",
    )


def flag_added_lines(text: str, previous_text: str) -> str:
    """Flag each line of `text` that does not appear in `previous_text`.

    Small edits use a direct lookup. Larger rewrites sort the lines, with a sentinel numbered 0
    before each new one, so that the cost is never quadratic in the length of the file.
    """
    sort_based_flags = let(
        {
            "ranked": """sort_array(concat(
                transform(new_lines, line -> struct(line AS line, 0 AS num)),
                transform(own_lines, (line, i) -> struct(line AS line, i + 1 AS num))))""",
            "bounds": """filter(sequence(0, size(ranked)),
                i -> NOT get(ranked, i).line <=> get(ranked, i - 1).line)""",
            "judged": """flatten(transform(sequence(1, size(bounds) - 1), run ->
                transform(sequence(bounds[run - 1], bounds[run] - 1), i ->
                    struct(ranked[i].num AS num, ranked[bounds[run - 1]].num = 0 AS added))))""",
        },
        "sort_array(filter(judged, line -> line.num > 0)).added",
    )
    return let(
        {
            "own_lines": split_lines(text),
            "old_lines": split_lines(previous_text),
            "new_lines": "if(size(old_lines) = 0, NULL, array_except(own_lines, old_lines))",
        },
        f"""CASE
            WHEN new_lines IS NULL THEN array_repeat(true, size(own_lines))
            WHEN size(new_lines) <= {_DIRECT_LOOKUP_MAX_LINES}
                THEN transform(own_lines, line -> array_contains(new_lines, line))
            ELSE {sort_based_flags} END""",
    )


def file_name(path: str) -> str:
    """Return the part of a path after its last slash."""
    return f"substring_index({path}, '/', -1)"


def file_extension(path: str) -> str:
    """Return the lowercase text after the file name's last dot, or an empty string if it has none."""
    name = file_name(path)
    return ascii_lower(
        f"if(contains({name}, '.'), substring_index({name}, '.', -1), '')"
    )


def folders(path: str) -> str:
    """Return the distinct directory names in a path."""
    return let(
        {"steps": f"split({path}, '/')"},
        "array_distinct(slice(steps, 1, size(steps) - 1))",
    )


def extract_plain_words(text: str, without: str) -> str:
    """Return the distinct lowercase words in `text` after removing the value `without`.

    Text is split only on whitespace, quotes, brackets and separators, and only tokens of letters
    and underscores are kept, so that no fragment of a key, number or address is taken for a word.
    """
    delimiters = literal(r"""[\s"'`=:,;#|()\[\]{}<>]+""")
    tokens = f"split(coalesce(replace({text}, {without}, ' '), ''), {delimiters})"
    words = f"filter({tokens}, word -> {matches_whole('word', '[A-Za-z_]{2,20}')})"
    return f"array_distinct(transform({words}, word -> {ascii_lower('word')}))"


def quote_path(path: str) -> str:
    """Format a path for log output, adding double quotes and C escapes if it would be ambiguous."""
    special_chars = literal(r'["\\]')
    replacement = literal(r"\\$0")
    escaped = f"regexp_replace({path}, {special_chars}, {replacement})"
    for letter in "tnr":
        escaped = f"replace({escaped}, '\\{letter}', '\\\\{letter}')"
    return f"""if({escaped} = {path} AND NOT endswith({path}, ' '), {path},
        concat('"', {escaped}, '"'))"""


def unquote_path(path: str) -> str:
    """Undo git's quoting of unusual paths: double quotes, C escapes and octal UTF-8 bytes."""
    escape_pairs = ", ".join(
        f"'{letter}', '{byte}'" for letter, byte in _C_ESCAPES.items()
    )
    token_pattern = literal(r"(?s)\\[0-7]{1,3}|\\.?|[^\\]+")
    hex_tokens = f"""transform(
        regexp_extract_all(substr({path}, 2, length({path}) - 2), {token_pattern}, 0),
        token -> CASE
            WHEN NOT startswith(token, '\\\\') OR length(token) = 1 THEN hex(token)
            WHEN token RLIKE '^.[0-7]' THEN right(lpad(conv(substr(token, 2), 8, 16), 3, '0'), 2)
            ELSE coalesce(map({escape_pairs})[substr(token, 2)], hex(substr(token, 2))) END)"""
    is_quoted = (
        f"""startswith({path}, '"') AND endswith({path}, '"') AND length({path}) > 1"""
    )
    decoded = let(
        {"path_bytes": f"unhex(array_join({hex_tokens}, ''))"},
        decode_utf8("path_bytes"),
    )
    return f"if({is_quoted}, {decoded}, {path})"


def escape_path(name: str) -> str:
    """Escape an untrusted name as a relative path that is not hidden and stays in its directory.

    Safe segments are unchanged. Others are URL-encoded and prefixed with `%`, so `o/.github`
    becomes `o/%.github`. Overlong segments are split, with `=` as the continuation marker. A name
    is truncated only if it exceeds the path length limit, and is then suffixed with its digest.
    """
    unsafe_pattern = literal(r"\A(?:[._%]|\z)|[\x00-\x1f\\:]|=\z")
    encoded = (
        f"regexp_replace(url_encode(step), '(.{{{_LONGEST_STEP}}})(?=.)', '$1=/%')"
    )
    segments = f"""transform(split({name}, '/'), step ->
        if(step RLIKE {unsafe_pattern} OR octet_length(step) > {_LONGEST_STEP}, '%' || {encoded}, step))"""
    truncated = f"concat('%', left(url_encode({name}), {_LONGEST_STEP // 2}), '~', sha2({name}, 256))"
    return let(
        {"escaped": f"array_join({segments}, '/')"},
        f"if(octet_length(escaped) > {_LONGEST_PATH}, {truncated}, escaped)",
    )


def unescape_path(path: str) -> str:
    """Recover the original name from a path produced by `escape_path`."""
    segments = f"""transform(split(replace({path}, '=/%', ''), '/'), step ->
        if(startswith(step, '%'), coalesce(try_url_decode(substr(step, 2)), step), step))"""
    return f"if(contains({path}, '%'), array_join({segments}, '/'), {path})"
