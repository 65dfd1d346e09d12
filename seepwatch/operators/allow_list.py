"""Group false positives into families, each defined by an allow-list rule that suppresses it."""

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs
from seepwatch.functions.text import file_extension, folders, extract_plain_words
from seepwatch.operators.joins import skew_join
from seepwatch.operators.outside_hits import conform_records
from seepwatch.storage import materialize

WILDCARD = "*"

_PATTERN_COLUMNS = ["rule", "path_pattern", "context_word"]

# Lower bound of the 95% Wilson score interval for the fraction of matches that are false positives.
# It ranks a pattern that is nearly always correct on many records above one correct on only three.
_RELIABILITY = """
    (matched_false + 1.92 - 1.96 * sqrt(matched_false * (matched_real / matched) + 0.96))
    / (matched + 3.84)"""


def family_members(records: DataFrame, min_repos: int = 3) -> DataFrame:
    """Assign each labelled false positive to the family that best separates it from real leaks.

    A family's pattern consists of a detector rule, a folder or file extension, and a context word
    (excluding the matched value), any of which may be a wildcard. Records are exploded into their
    matching patterns and aggregated, which avoids pairwise comparison. A pattern must match false
    positives in at least `min_repos` repositories, which also keeps private words out of the
    result. Records with no qualifying pattern fall back to the all-wildcard family.
    """
    path_patterns_expr = f"""concat(
        array('{WILDCARD}'),
        transform({folders("filepath")}, folder -> concat('**/', folder, '/**')),
        array_remove(array(concat('*.', {file_extension("filepath")})), '*.'))"""
    features = materialize(
        conform_records(records)
        .where("is_real IS NOT NULL")
        .selectExpr(
            "hit_id",
            "repo",
            "is_real",
            f"array_distinct(array('{WILDCARD}', rule)) AS rules",
            f"{path_patterns_expr} AS paths",
            f"array_prepend({extract_plain_words('context', without='value')}, '{WILDCARD}') AS words",
        )
        .distinct()
    )
    pattern_matches = (
        features.selectExpr("*", "explode(words) AS context_word")
        .selectExpr("*", "explode(paths) AS path_pattern")
        .selectExpr(
            "hit_id", "repo", "is_real", "explode(rules) AS rule", *_PATTERN_COLUMNS[1:]
        )
    )
    wildcard_count_expr = " + ".join(
        f"int({column} = '{WILDCARD}')" for column in _PATTERN_COLUMNS
    )
    pattern_stats = materialize(
        pattern_matches.groupBy(*_PATTERN_COLUMNS)
        .agg(
            *exprs(
                "count(*) AS matched",
                "count_if(NOT is_real) AS matched_false",
                "count_if(is_real) AS matched_real",
                "count(DISTINCT if(is_real, NULL, repo)) AS repos",
            )
        )
        .where(
            f"repos >= {int(min_repos)} OR {wildcard_count_expr} = {len(_PATTERN_COLUMNS)}"
        )
    )
    ranking_expr = f"""struct({_RELIABILITY} AS reliability, {wildcard_count_expr} AS generality,
        {", ".join(_PATTERN_COLUMNS)}, matched_false, matched_real)"""
    return (
        pattern_matches.where("NOT is_real")
        .transform(skew_join, pattern_stats, _PATTERN_COLUMNS)
        .groupBy("hit_id", "repo")
        .agg(*exprs(f"max({ranking_expr}) AS best"))
        .selectExpr("hit_id", "repo", "best.* EXCEPT (generality)")
    )


def summarize_families(members: DataFrame, min_reliability: float = 0.8) -> DataFrame:
    """Return each family's size, its suppression counts, and whether to propose it as a rule."""
    return (
        members.groupBy(
            *_PATTERN_COLUMNS, "matched_false", "matched_real", "reliability"
        )
        .agg(
            *exprs(
                "min(hit_id) AS family_id",
                "count(*) AS false_alarms",
                "count(DISTINCT repo) AS repos",
            )
        )
        .selectExpr(
            "family_id",
            *_PATTERN_COLUMNS,
            "false_alarms",
            "repos",
            "matched_false AS false_alarms_silenced",
            "matched_real AS real_leaks_silenced",
            "round(reliability, 4) AS reliability",
            f"reliability >= {float(min_reliability)} AS proposed",
        )
    )
