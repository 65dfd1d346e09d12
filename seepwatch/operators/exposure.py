"""Aggregate exposures by location, time and severity. Results never contain raw values."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from seepwatch.functions import scoring
from seepwatch.functions.masks import Mask
from seepwatch.functions.sql import exprs, is_one_of, literal, evaluate_once
from seepwatch.functions.text import ascii_lower, file_extension
from seepwatch.functions.times import utc_date
from seepwatch.operators.detection import (
    OBJECT_KEY,
    describe_hits,
    detect,
    find_hits,
    find_object_hits,
    rules_with_keyword,
    scannable_text,
)
from seepwatch.operators.history import with_commit_attribution, get_changed_files
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import last_per_key, with_row_index
from seepwatch.rules import CREDENTIAL_GROUPS, MODES, RuleSet
from seepwatch.sources.search import ARRIVAL_ORDER

# Rule groups for each scan mode being compared, from narrowest to broadest.
COMPARED_MODES = {
    **MODES,
    "deep_us": (*CREDENTIAL_GROUPS, "any", "us"),
    "deep_us_eu": (*CREDENTIAL_GROUPS, "any", "us", "eu"),
}


def summarize_exposure(documents: DataFrame, rules: RuleSet, mask: Mask) -> DataFrame:
    """Return hit and document counts, max score and first masked hit per source, rule and risk."""
    group_keys = ["source", "rule", "risk"]
    return (
        detect(documents, rules)
        .selectExpr("*", f"{mask.value('value', 'start_pos')} AS masked")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(*) AS finding_count",
                "count(DISTINCT doc_id) AS doc_count",
                "max(score) AS max_score",
                "min(doc_id) AS example_doc_id",
                "min(struct(doc_id, start_pos, masked)).masked AS masked_example",
            )
        )
    )


def scan_mode_comparison(objects: DataFrame, rules: RuleSet) -> DataFrame:
    """Compare each mode's hit counts with and without the keyword filter, using a single scan."""
    scanned = find_hits(scannable_text(objects), rules)
    hits = (
        describe_hits(
            scanned.selectExpr("*", f"{rules_with_keyword(rules)} AS cued"), rules
        )
        .selectExpr("*", "array_contains(cued, rule) AS cue")
        .selectExpr(*OBJECT_KEY, "hit_no", "rule_group", "risk", "cue")
        .distinct()
    )
    object_aggs, repo_aggs, row_exprs = [], [], []
    for i, (mode, forced) in enumerate(
        itertools.product(COMPARED_MODES, (False, True))
    ):
        predicate = f"{is_one_of('rule_group', COMPARED_MODES[mode])} AND ({literal(forced)} OR cue)"
        object_aggs += [
            f"count_if({predicate}) AS hits_{i}",
            f"count_if({predicate} AND risk = 'HIGH') AS high_{i}",
        ]
        repo_aggs += [
            f"sum(hits_{i}) AS hits_{i}",
            f"sum(high_{i}) AS high_{i}",
            f"count_if(hits_{i} > 0) AS objects_{i}",
        ]
        row_exprs.append(f"""struct(
                '{mode}' AS scan_mode,
                {literal(forced)} AS force_scan_all,
                coalesce(sum(hits_{i}), 0) AS hit_count,
                coalesce(sum(high_{i}), 0) AS high_count,
                coalesce(sum(objects_{i}), 0) AS objects_hit,
                count_if(hits_{i} > 0) AS repos_hit)""")
    return (
        hits.groupBy(*OBJECT_KEY)
        .agg(*exprs(*object_aggs))
        .groupBy("repo")
        .agg(*exprs(*repo_aggs))
        .selectExpr(f"array({', '.join(row_exprs)}) AS settings")
        .selectExpr("inline(settings)")
    )


def find_personal_data_dumps(
    objects: DataFrame, rules: RuleSet, min_values: int = 5
) -> DataFrame:
    """Find objects with at least `min_values` distinct values, without shuffling the values."""
    dedup_key = "concat(length(hit.rule), ':', hit.rule, hit.value)"
    score = scoring.score(rules.lookup("base_score", "hit.rule"), "hit.entropy")
    distinct_count = (
        f"bigint(size(array_distinct(transform(hits, hit -> {dedup_key}))))"
    )
    return (
        find_hits(scannable_text(objects), rules)
        .selectExpr("*", f"{evaluate_once(distinct_count)} AS distinct_values")
        .where(f"distinct_values >= {int(min_values)}")
        .selectExpr(
            *OBJECT_KEY,
            "distinct_values",
            "bigint(size(hits)) AS hit_count",
            "bigint(size(array_distinct(hits.line_num))) AS lines_affected",
            "sort_array(array_distinct(hits.rule)) AS rules_found",
            f"array_max(transform(hits, hit -> {score})) AS max_score",
        )
        .distinct()
    )


def summarize_exposure_by_language(
    counts: DataFrame, search_items: DataFrame
) -> DataFrame:
    """Roll up `scan_counts` by each repository's latest known language and star band."""
    latest_metadata = last_per_key(
        search_items.selectExpr("name AS repo", "language", "stars", *ARRIVAL_ORDER),
        ["repo"],
        ARRIVAL_ORDER,
    )
    star_band = """CASE
        WHEN stars IS NULL THEN 'unknown'
        WHEN stars < 10 THEN 'low'
        WHEN stars < 1000 THEN 'mid'
        ELSE 'high' END"""
    return (
        counts.join(latest_metadata, "repo", "left")
        .selectExpr(
            "* EXCEPT (language)",
            f"coalesce({ascii_lower('language')}, 'unknown') AS language",
            f"explode(array({star_band}, 'all')) AS star_band",
        )
        .groupBy("language", "star_band")
        .agg(
            *exprs(
                "count(*) AS repos",
                "count_if(high_count > 0) AS repos_with_high",
                "sum(files_scanned) AS files_scanned",
                "sum(finding_count) AS finding_count",
            )
        )
        .selectExpr(
            "*",
            "try_divide(1000 * finding_count, files_scanned) AS findings_per_1000_files",
        )
    )


def compute_exposure_trends(
    commits: DataFrame, changes: DataFrame, objects: DataFrame, rules: RuleSet
) -> DataFrame:
    """Count the values committed to a repository for the first time, per rule and month."""
    fingerprints = find_object_hits(objects, rules, "rule", "fingerprint")
    # Window partitions stay small: after aggregation, each rule has one row per calendar month.
    month_window = "OVER (PARTITION BY rule ORDER BY month_start)"
    return (
        with_commit_attribution(
            skew_join(get_changed_files(changes), fingerprints, OBJECT_KEY), commits
        )
        .where("commit_ts IS NOT NULL")
        .groupBy("repo", "rule", "fingerprint")
        .agg(*exprs(f"trunc({utc_date('min(commit_ts)')}, 'month') AS month_start"))
        .groupBy("rule", "month_start")
        .agg(
            *exprs(
                "count(*) AS new_exposures", "count(DISTINCT repo) AS repos_affected"
            )
        )
        .selectExpr(
            "*",
            f"sum(new_exposures) {month_window} AS running_total",
            f"""new_exposures - if(lag(month_start) {month_window} = add_months(month_start, -1),
                lag(new_exposures) {month_window}, 0) AS monthly_change""",
        )
    )


def find_file_type_hotspots(
    changes: DataFrame, objects: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return version and finding counts, leak rate and most frequent rule per file extension."""
    return (
        get_changed_files(changes)
        .transform(
            skew_join,
            find_object_hits(objects, rules, "hit_no", "rule"),
            OBJECT_KEY,
            "left",
        )
        .groupBy(*exprs(f"{file_extension('filepath')} AS extension"), "rule")
        .agg(
            *exprs(
                "count_if(coalesce(hit_no, 0) = 0) AS versions",
                "count_if(hit_no = 0) AS leaking",
                "count(hit_no) AS findings",
            )
        )
        .groupBy("extension")
        .agg(
            *exprs(
                "sum(versions) AS version_count",
                "sum(leaking) AS leaking_versions",
                "sum(leaking) / sum(versions) AS leak_rate",
                "sum(findings) AS finding_count",
                "min(struct(-findings, rule)).rule AS top_rule",
            )
        )
    )


def build_remediation_queue(head_hits: DataFrame) -> DataFrame:
    """Rank repositories by the distinct values still exposed at HEAD.

    `head_hits` has distinct rows of `repo`, `filepath` and an `exposure` struct (rule, group,
    fingerprint, score and risk). Grouping sets aggregate it by value and by file in one pass.
    """
    is_credential = is_one_of("exposure.rule_group", CREDENTIAL_GROUPS)
    repo_totals = (
        head_hits.groupingSets(
            [["repo", "exposure"], ["repo", "filepath"]], "repo", "exposure", "filepath"
        )
        .count()
        .groupBy("repo")
        .agg(
            *exprs(
                f"count_if({is_credential}) AS open_credentials",
                f"count_if(NOT {is_credential}) AS open_personal",
                "count_if(exposure.risk = 'HIGH') AS open_high",
                # Sum as decimals so that totals are independent of row order and ties are stable.
                "double(sum(CAST(exposure.score AS decimal(28,12)))) AS total_score",
                "min(if(filepath IS NULL, NULL, struct(-count, filepath))).filepath AS worst_file",
            )
        )
    )
    ranked = with_row_index(
        repo_totals, [desc("open_high"), desc("total_score"), "repo"], "place"
    )
    return ranked.selectExpr("repo", "place + 1 AS queue_pos", "* EXCEPT (repo, place)")
