"""Detect files that a commit renamed or copied, with or without edits.

Any file in the first parent can be the source of a new file, but parent trees are never
enumerated. Instead, contents are joined on their rarest lines, once regardless of how many commits
contain them. The interval labels from `tour` then identify the paths at which similar content was
live in the parent.
"""

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs, let, evaluate_once
from seepwatch.operators.history import COMMIT_KEY, VERSION_KEY, with_file_positions
from seepwatch.operators.joins import prefilter, skew_join
from seepwatch.operators.locality import (
    dispatch_by_repo_size,
    join_and_transform,
    join_by_repo,
)
from seepwatch.operators.tour import (
    EulerTour,
    get_enclosing_cells,
    split_into_segment_cells,
)
from seepwatch.storage import materialize

MIN_SIMILARITY = 50

_BAG_KEY = ["repo", "bag"]
_SOURCE_KEY = ["repo", "source"]
# Line rows are narrow, so several count as one row when estimating repository size.
_BAG_LOAD = "size(lines) / 8"


def with_line_bags(df: DataFrame) -> DataFrame:
    """Replace binary `content` with `lines` (a hash and byte weight per line) and a `bag` ID.

    `bag` is an order-independent hash of the multiset of lines, or null if there are no lines.
    """
    weight_expr = "length(piece) + int(number < size(pieces) - 1)"
    lines_expr = let(
        {"pieces": "split(decode(content, 'ISO-8859-1'), '\\n')"},
        f"""sort_array(filter(transform(pieces, (piece, number) ->
            struct(xxhash64(piece, {weight_expr}) AS line, {weight_expr} AS weight)), it -> it.weight > 0))""",
    )
    bag_expr = "if(size(lines) > 0, concat_ws(':', xxhash64(lines), xxhash64(1, lines)), NULL) AS bag"
    return df.selectExpr(
        "* EXCEPT (content)", f"{evaluate_once(lines_expr)} AS lines"
    ).selectExpr("*", bag_expr)


def find_renames(
    commits: DataFrame,
    diffs: DataFrame,
    bags: DataFrame,
    min_similarity: int = MIN_SIMILARITY,
) -> DataFrame:
    """Return the key, `old_path`, `status` (R or C) and `similarity` of each rename or copy.

    `diffs` has a `status` of A, M, T or D for each changed path. Its `old_file` and `new_file`
    reference `blob_id` in `bags`, the output of `with_line_bags`. Similarity is the byte size of
    the shared lines as a percentage of the larger file. Sources deleted by the commit rank first,
    with ties broken by highest similarity and then by path. Among files with the same deleted
    source, the first by path is the rename. All other matches are copies.
    """
    if not 0 < min_similarity <= 100:
        raise ValueError("a similarity is 1 to 100 percent")
    bag_ids = bags.selectExpr("repo", "blob_id AS file", "bag")
    changed_files = diffs.selectExpr(
        *VERSION_KEY, "status", "if(status = 'D', old_file, new_file) file"
    )
    changes = materialize(
        join_and_transform(
            changed_files, bag_ids, ["repo", "file"], lambda df: df.drop("file"), "left"
        )
    )
    parents = commits.where("size(parent_ids) > 0").selectExpr(
        *COMMIT_KEY, "parent_ids[0] AS parent"
    )
    deletions = (
        changes.where("status = 'D' AND bag IS NOT NULL")
        .groupBy(*COMMIT_KEY, "bag")
        .agg(*exprs("min(filepath) AS removed_path"))
    )
    targets = materialize(
        skew_join(
            changes.where("status = 'A' AND bag IS NOT NULL"), parents, COMMIT_KEY
        )
        .transform(skew_join, deletions, [*COMMIT_KEY, "bag"], "left")
        .select(*VERSION_KEY, "parent", "bag", "removed_path")
    )
    # A deleted file with the same lines always ranks first, so directory moves skip the search.
    exact_matches = targets.where("removed_path IS NOT NULL").selectExpr(
        *VERSION_KEY,
        "struct(false AS stays, -100 AS unlikeness, removed_path AS old_path) AS best",
    )
    candidates = _find_rename_sources(
        targets.where("removed_path IS NULL"), commits, changes, bags, min_similarity
    )
    best_match_expr = """min(struct(removed_path IS NULL AS stays, -similarity AS unlikeness,
        coalesce(removed_path, live_path) AS old_path))"""
    similarity_matches = (
        skew_join(
            candidates,
            deletions.withColumnRenamed("bag", "source"),
            [*COMMIT_KEY, "source"],
            "left",
        )
        .groupBy(*VERSION_KEY)
        .agg(*exprs(best_match_expr))
    )
    best_matches = materialize(
        exact_matches.union(similarity_matches).select(*VERSION_KEY, "best.*")
    )
    rename_targets = best_matches.groupBy(*COMMIT_KEY, "old_path").agg(
        *exprs("min(filepath) AS heir")
    )
    return skew_join(
        best_matches, rename_targets, [*COMMIT_KEY, "old_path"]
    ).selectExpr(
        *VERSION_KEY,
        "old_path",
        "if(NOT stays AND filepath = heir, 'R', 'C') AS status",
        "-unlikeness AS similarity",
    )


def with_renames(diffs: DataFrame, renames: DataFrame) -> DataFrame:
    """Build the change table, replacing matched additions and deletions with renames and copies."""
    rename_updates = renames.selectExpr(
        *COMMIT_KEY,
        """stack(2,
            filepath, struct(status || lpad(similarity, 3, '0') AS status, old_path), false,
            if(status = 'R', old_path, NULL), NULL, true) AS (filepath, origin, moved_away)""",
    )
    return with_file_positions(
        diffs.join(rename_updates, VERSION_KEY, "left")
        .where("moved_away IS NOT TRUE")
        .selectExpr(
            *VERSION_KEY,
            "coalesce(origin.status, status) AS status",
            "origin.old_path",
            "blob_id",
        )
    )


def _find_rename_sources(
    targets: DataFrame,
    commits: DataFrame,
    changes: DataFrame,
    bags: DataFrame,
    min_similarity: int,
) -> DataFrame:
    """Find similar bags (`source`) in each target's parent commit, each with a `live_path`."""
    parents = targets.selectExpr("repo", "parent AS commit_id").distinct()
    tour = EulerTour(commits, parents)
    events = changes.selectExpr(*VERSION_KEY, "if(status = 'D', NULL, bag) AS bag")
    spans = materialize(
        tour.spans(events).where("bag IS NOT NULL AND end_mark > first_mark")
    )
    marks = tour.entries().selectExpr("repo", "commit_id AS parent", "mark")
    queries = skew_join(targets.drop("removed_path"), marks, ["repo", "parent"])
    # For each bag, compute the mark ranges that bound its queries and its live spans.
    bag_ranges = materialize(
        queries.select(*_BAG_KEY, "mark")
        .unionByName(
            spans.select(*_BAG_KEY, "first_mark", "end_mark"), allowMissingColumns=True
        )
        .groupBy(*_BAG_KEY)
        .agg(
            *exprs(
                "min(mark) AS first_asked",
                "max(mark) AS last_asked",
                "min(first_mark) AS first_mark",
                "max(end_mark) AS end_mark",
            )
        )
    )
    candidates = skew_join(
        queries, _find_similar_bags(bag_ranges, bags, min_similarity), _BAG_KEY
    )
    candidates = materialize(candidates.where("mark >= first_mark AND mark < end_mark"))
    sources = candidates.selectExpr("repo", "source AS bag")
    return _with_live_paths(candidates, prefilter(spans, sources, _BAG_KEY))


def _find_similar_bags(
    bag_ranges: DataFrame, bags: DataFrame, min_similarity: int
) -> DataFrame:
    """Pair each queried bag with every similar `source` that may be live in its query range.

    This is a similarity join with prefix filtering. With lines sorted from rarest to most common,
    the overlap of two bags is bounded by each bag's remaining weight at their first shared line.
    Bags are therefore joined only on lines whose remaining weight can meet the threshold.
    """
    shared_lines = materialize(_find_shared_lines(bag_ranges, bags))
    prefixes = shared_lines.where(f"100 * rest >= {min_similarity} * size")
    pairs = (
        skew_join(
            prefixes.where("first_asked IS NOT NULL").selectExpr(
                "repo", "line", "struct(*) AS new"
            ),
            prefixes.where("first_mark IS NOT NULL").selectExpr(
                "repo", "line", "struct(*) AS old"
            ),
            ["repo", "line"],
        )
        .selectExpr("*", "greatest(new.size, old.size) AS longer")
        .where("new.last_asked >= old.first_mark AND new.first_asked < old.end_mark")
        .where(
            f"new.bag <> old.bag AND 100 * least(new.rest, old.rest) >= {min_similarity} * longer"
        )
        .selectExpr(
            "repo",
            "new.bag",
            "old.bag source",
            "old.first_mark",
            "old.end_mark",
            "longer",
        )
        .distinct()
    )
    weights = shared_lines.groupBy(*_BAG_KEY).agg(
        *exprs("map_from_entries(collect_list(struct(line, weight)))")
    )
    for side in ("bag", "source"):
        side_weights = weights.toDF("repo", side, f"{side}_weights")
        pairs = skew_join(pairs, side_weights.hint("merge"), ["repo", side])
    overlap_expr = """aggregate(map_values(map_zip_with(bag_weights, source_weights,
        (line, one, other) -> nvl2(one + other, least(one, other), 0))), 0L, (n, part) -> n + part)"""
    source_cols = ["source", "first_mark", "end_mark"]
    scored_pairs = pairs.selectExpr(
        *_BAG_KEY,
        *source_cols,
        f"{evaluate_once(f'int(100 * {overlap_expr} DIV longer)')} AS n",
    )
    exact_matches = bag_ranges.selectExpr(
        *_BAG_KEY, "bag AS source", *source_cols[1:], "100 AS similarity"
    )
    return exact_matches.union(scored_pairs.where(f"n >= {min_similarity}"))


def _find_shared_lines(bag_ranges: DataFrame, bags: DataFrame) -> DataFrame:
    """Return each `line` shared by multiple bags in `bag_ranges`, with its `weight` per bag.

    `size` is the bag's total weight. `rest` is the remaining weight: that of this line plus the
    more frequent lines in the bag.
    """
    bag_cols = [*bag_ranges.columns, "size"]
    size_expr = "aggregate(lines, 0L, (n, it) -> n + it.weight) AS size"
    remaining_weight = (
        "sum(weight) OVER (PARTITION BY repo, bag ORDER BY count DESC, line) AS rest"
    )

    def sum_line_weights(df: DataFrame) -> DataFrame:
        lines = df.selectExpr(*bag_cols, "inline(lines)")
        return lines.groupBy(*bag_cols, "line").agg(*exprs("sum(weight) AS weight"))

    def process_small_repos(bag_ranges: DataFrame, bags: DataFrame) -> DataFrame:
        line_weights = sum_line_weights(join_by_repo(bag_ranges, bags, _BAG_KEY))
        with_counts = line_weights.selectExpr(
            "*", "count(*) OVER (PARTITION BY repo, line) AS count"
        )
        return with_counts.where("count > 1").selectExpr("*", remaining_weight)

    def process_large_repos(bag_ranges: DataFrame, bags: DataFrame) -> DataFrame:
        line_weights = sum_line_weights(
            bags.dropDuplicates(_BAG_KEY).join(bag_ranges.hint("merge"), _BAG_KEY)
        )
        line_counts = line_weights.groupBy("repo", "line").count().where("count > 1")
        return skew_join(line_weights, line_counts, ["repo", "line"]).selectExpr(
            "*", remaining_weight
        )

    filtered_bags = prefilter(bags, bag_ranges, _BAG_KEY).selectExpr(
        *_BAG_KEY, "lines", size_expr
    )
    return dispatch_by_repo_size(
        process_small_repos,
        process_large_repos,
        bag_ranges,
        filtered_bags,
        loads=["0", _BAG_LOAD],
    )


def _with_live_paths(candidates: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `live_path` values where `source` is live at `mark`, including the path that sorts first.

    Spans are split into segment tree cells, keeping only the minimum path per cell. Content that
    exists at thousands of paths therefore adds at most one row per tree level.
    """
    cells = (
        split_into_segment_cells(
            spans.selectExpr(
                "repo", "bag AS source", "filepath", "first_mark", "end_mark"
            )
        )
        .groupBy(*_SOURCE_KEY, "level", "cell")
        .agg(*exprs("min(filepath) AS live_path"))
    )
    return skew_join(
        get_enclosing_cells(candidates), cells, [*_SOURCE_KEY, "level", "cell"]
    )
