"""In-memory tables and shared helpers for the reference implementations."""

import datetime
import hashlib
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

EXPECTED = {}


def expected(job):
    """Register a function as the reference implementation of the job with the same name."""
    EXPECTED[job.__name__] = job
    return job


class Data:
    """Expose a directory's Parquet tables as attributes, lazily loaded and deduplicated."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, table):
        if table.startswith("_"):
            raise AttributeError(table)
        records = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        rows = [
            Row(**record)
            for record in {repr(record): record for record in records}.values()
        ]
        setattr(self, table, rows)
        return rows


def get_fields(row, columns):
    return tuple(getattr(row, column) for column in columns.split())


def merge_rows(*rows, **fields):
    return Row(
        **{name: value for row in rows for name, value in vars(row).items()} | fields
    )


def group_by(rows, key):
    key = key if callable(key) else (lambda row, columns=key: get_fields(row, columns))
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def distinct(rows, columns):
    return {get_fields(row, columns) for row in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def half_up(number, places=2):
    return Decimal(str(number)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def ratio(numerator, denominator):
    return float(numerator) / float(denominator) if denominator else None


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def typed_or_none(value, *types):
    return value if type(value) in types else None


def parse_commit_time(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", text or "", re.ASCII
    ):
        return None
    return instant(text)


def instant(text):
    try:
        timestamp = datetime.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp.replace(tzinfo=timestamp.tzinfo or datetime.UTC).astimezone(
        datetime.UTC
    )


def group_by_shared_items(items_by_repo):
    """Group repositories into connected components linked by shared items.

    Yield each repository with its component's ID, repository count and item count, followed
    by the number of items it shares with other repositories.
    """
    groups = []
    for repo, items in items_by_repo.items():
        overlapping = [group for group in groups if group[1] & items]
        groups = [group for group in groups if not group[1] & items]
        groups.append(
            (
                {repo}.union(*(g[0] for g in overlapping)),
                items.union(*(g[1] for g in overlapping)),
            )
        )
    for repos, items in groups:
        for repo in repos:
            other_items = set().union(
                *(items_by_repo[other] for other in repos - {repo})
            )
            yield repo, min(repos), len(repos), len(items), len(
                items_by_repo[repo] & other_items
            )
