"""Parse saved repository search responses."""

from pyspark.sql import DataFrame

from seepwatch.functions.json import parse_json_objects
from seepwatch.functions.numbers import parse_integer
from seepwatch.functions.times import iso_instant

_BODY_FIELDS = {
    "items": [
        "full_name",
        "clone_url",
        "language",
        "description",
        "stargazers_count",
        "updated_at",
    ]
}

# Sort key that orders items by when they were received.
ARRIVAL_ORDER = ["fetched_at", "response_id", "item_pos"]


def search_items(responses: DataFrame) -> DataFrame:
    """Return the items of all responses, deduplicating repeated responses."""
    return unpack_responses(responses).distinct()


def unpack_responses(responses: DataFrame) -> DataFrame:
    """Return one row per item that has a name and a URL, skipping failed and malformed responses."""
    return (
        parse_json_objects(responses.where("http_status = 200"), "body", _BODY_FIELDS)
        .selectExpr("*", "posexplode(json_items) AS (item_pos, item)")
        .where("item.full_name IS NOT NULL AND item.clone_url IS NOT NULL")
        .selectExpr(
            "response_id",
            "item_pos",
            "search_query",
            "fetched_at",
            "item.full_name AS name",
            "item.clone_url AS url",
            "item.language",
            "item.description",
            f"{parse_integer('item.stargazers_count')} AS stars",
            f"{iso_instant('item.updated_at')} AS updated_at",
        )
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that `search_items` skips, with the reason in `problem`."""
    return (
        parse_json_objects(responses, "body", _BODY_FIELDS)
        .selectExpr(
            "response_id",
            "search_query",
            "fetched_at",
            "http_status",
            """CASE
                WHEN http_status IS NULL THEN 'request_failed'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN NOT well_formed THEN 'malformed'
                WHEN json_items_size IS NULL THEN 'no_items' END AS problem""",
        )
        .where("problem IS NOT NULL")
        .distinct()
    )
