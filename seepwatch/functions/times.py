"""Timestamp and UTC date helpers that are independent of the session time zone."""

import datetime

from seepwatch.functions.text import matches_whole

DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME = DATE + r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_ZONED_TIME = _LOCAL_TIME + "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_COMMIT_TIME = DATE + "T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})"


def commit_time(text: str) -> str:
    """Parse a strict ISO 8601 commit timestamp with seconds and an offset; null if invalid."""
    return (
        f"if({matches_whole(text, _COMMIT_TIME)}, try_cast({text} AS timestamp), NULL)"
    )


def iso_instant(text: str) -> str:
    """Parse an ISO 8601 date or datetime as a timestamp, defaulting to UTC; null if invalid."""
    with_offset = f"""CASE
        WHEN {matches_whole(text, _ZONED_TIME)} THEN {text}
        WHEN {matches_whole(text, _LOCAL_TIME)} THEN concat({text}, 'Z')
        WHEN {matches_whole(text, DATE)} THEN concat({text}, 'T00:00Z') END"""
    with_seconds = f"regexp_replace({with_offset}, '^(.{{16}})(?!:)', '$1:00')"
    return f"try_cast({with_seconds} AS timestamp)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def today() -> datetime.date:
    """Return the current UTC date."""
    return datetime.datetime.now(datetime.UTC).date()
