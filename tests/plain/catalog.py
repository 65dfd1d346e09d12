"""Reference implementations of the repository search and catalog jobs."""

import datetime
import math
from functools import cache

from tests.plain.data import (
    Row,
    expected,
    group_by,
    instant,
    parse_json_object,
    lower,
    get_fields,
    sha256,
    typed_or_none,
)
from tests.plain.results import scans

LANGUAGES = ["python", "javascript", "go", "java", "ruby"]
KEYWORDS = ["api", "backend", "frontend", "cli", "web", "tool", "library"]
UNVALIDATED = "Hasn't yet validated"


@cache
def items(data):
    """Return all valid search result items in fetch order."""
    rows = []
    for response in sorted(
        data.search_responses, key=lambda r: (r.fetched_at, r.response_id)
    ):
        body = parse_json_object(response.body) if response.http_status == 200 else None
        for position, item in enumerate(
            typed_or_none((body or {}).get("items"), list) or []
        ):
            get = (typed_or_none(item, dict) or {}).get
            if get("full_name") is not None and get("clone_url") is not None:
                rows.append(
                    Row(
                        response_id=response.response_id,
                        item_pos=position,
                        search_query=response.search_query,
                        fetched_at=response.fetched_at,
                        name=get("full_name"),
                        url=get("clone_url"),
                        language=get("language"),
                        description=get("description"),
                        stars=typed_or_none(get("stargazers_count"), int),
                        updated_at=instant(get("updated_at")),
                    )
                )
    return rows


def entries(data):
    return sorted(data.target_repos, key=lambda entry: entry.ordinal)


def extend_catalog(data, candidates):
    catalog = [Row(**vars(entry), response_id=None) for entry in entries(data)]
    seen_urls = {entry.url for entry in catalog}
    for item in candidates:
        if item.url not in seen_urls:
            seen_urls.add(item.url)
            catalog.append(Row(**vars(item), status=UNVALIDATED))
    return catalog


def sample_items(data):
    for (query, _), response_items in group_by(
        items(data), "search_query response_id"
    ).items():
        if query in KEYWORDS:
            sampled = sorted(
                response_items,
                key=lambda item: sha256(f"{item.response_id}:{item.url}"),
            )[:20]
            yield from sorted(sampled, key=lambda item: item.item_pos)


def iter_rotation_slots(catalog, batch_size, num_runs):
    """Yield (run number, slot, catalog position, next cursor) for each slot of each run."""
    cursor = 0
    for run_no in range(1, num_runs + 1) if catalog else ():
        next_cursor = (cursor + batch_size) % len(catalog)
        for slot in range(batch_size):
            yield run_no, slot, (cursor + slot) % len(catalog), next_cursor
        cursor = next_cursor


@expected
def search_items_read(data):
    return [tuple(vars(item).values()) for item in items(data)]


@expected
def top_repos_by_language(data):
    for query in (f"language:{language}" for language in LANGUAGES):
        latest_by_url = {
            item.url: item for item in items(data) if item.search_query == query
        }
        ranked = sorted(
            latest_by_url.values(),
            key=lambda i: (i.stars is None, -(i.stars or 0), i.name, i.url),
        )
        for position, item in enumerate(ranked[:100], 1):
            yield query, position, item.name, item.url, item.stars


@expected
def curate_catalog(data):
    return [(n, row[2], row[3]) for n, row in enumerate(top_repos_by_language(data))]


@expected
def search_repos(data):
    def sort_key(item):
        age = -item.updated_at.timestamp() if item.updated_at else math.inf
        return age, item.name, item.url

    latest_items = sorted(
        {item.url: item for item in items(data)}.values(), key=sort_key
    )
    for keyword in KEYWORDS:
        matches = [
            i
            for i in latest_items
            if keyword in lower(i.name) or keyword in lower(i.description or "")
        ]
        for position, item in enumerate(matches[:100], 1):
            yield keyword, position, *get_fields(item, "name url stars updated_at")


@expected
def sample_repos(data):
    return [
        get_fields(item, "response_id item_pos name url") for item in sample_items(data)
    ]


@expected
def discover_repos(data):
    catalog = extend_catalog(data, sample_items(data))
    return [
        (n, *get_fields(entry, "name url status response_id"))
        for n, entry in enumerate(catalog)
    ]


@expected
def catalog_merge(data):
    for position, entry in enumerate(extend_catalog(data, items(data))):
        yield position, *get_fields(
            entry, "name url status"
        ), entry.response_id is not None


@expected
def new_repos(data):
    added = [
        entry
        for entry in extend_catalog(data, items(data))
        if entry.response_id is not None
    ]
    return [
        get_fields(entry, "url name fetched_at response_id item_pos") for entry in added
    ]


@expected
def first_per_url(data):
    first_seen = [group[0] for group in group_by(items(data), "url").values()]
    return [
        get_fields(item, "url name fetched_at response_id item_pos")
        for item in first_seen
    ]


@expected
def repo_project(data):
    return [
        (*get_fields(item, "response_id item_pos name url"), UNVALIDATED)
        for item in items(data)
    ]


@expected
def curated_catalog(data):
    return [(*row, None) for row in curate_catalog(data)]


@expected
def catalog_read(data):
    return [
        (n, *get_fields(entry, "name url status"))
        for n, entry in enumerate(entries(data))
    ]


@expected
def catalog_write(data):
    return catalog_read(data)


@expected
def rotation_batch(data):
    catalog = entries(data)
    for run_no, slot, position, cursor in iter_rotation_slots(
        catalog, math.ceil(len(catalog) / 24), 24
    ):
        yield run_no, slot, position, catalog[position].name, catalog[
            position
        ].url, cursor


@expected
def catalog_duplicates(data):
    by_canonical_url = group_by(
        entries(data), lambda e: lower(e.url).rstrip("/").removesuffix(".git")
    )
    for canonical_url, (original, *duplicates) in by_canonical_url.items():
        for entry in duplicates:
            yield entry.ordinal, entry.url, canonical_url, original.ordinal, entry.url == original.url


@expected
def catalog_status_update(data):
    scans_by_url = group_by(scans(data), "repo_url")
    latest_scan_at = max((scan.scanned_at for scan in scans(data)), default=None)
    for entry in data.target_repos:
        repo_scans = scans_by_url[entry.url,]
        last_success_at = max(
            (scan.scanned_at for scan in repo_scans if scan.outcome == "ok"),
            default=None,
        )
        status = (
            "validated"
            if entry.status == UNVALIDATED and last_success_at
            else entry.status
        )
        if last_success_at:
            coverage = (
                "stale"
                if latest_scan_at - last_success_at > datetime.timedelta(hours=168)
                else "fresh"
            )
        else:
            coverage = "failing" if repo_scans else "never"
        yield entry.ordinal, entry.url, status, len(
            repo_scans
        ), last_success_at, coverage
