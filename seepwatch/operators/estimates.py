"""Approximate aggregations using sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs, literal, string_array
from seepwatch.functions.text import file_name
from seepwatch.operators.detection import OBJECT_KEY, find_object_hits, scannable_text
from seepwatch.operators.history import get_changed_files
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import with_row_index
from seepwatch.rules import RuleSet
from seepwatch.storage import materialize

# 2^15 HyperLogLog registers give a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def approx_distinct_exposures(objects: DataFrame, rules: RuleSet) -> DataFrame:
    """Estimate distinct value and repository counts per rule, per rule group and overall.

    Sketches are built from the hits per rule, then merged for the group and overall rollups.
    """
    rule_sketches = (
        find_object_hits(
            objects, rules, "hit_no", "rule", "rule_group", "xxhash64(value) AS digest"
        )
        .groupBy("rule", "rule_group")
        .agg(
            *exprs(
                "count(*) AS hits",
                f"hll_sketch_agg(digest, {_SKETCH_BITS}) AS value_sketch",
                f"hll_sketch_agg(xxhash64(repo), {_SKETCH_BITS}) AS repo_sketch",
            )
        )
        .selectExpr(
            "*",
            "stack(3, 'rule', rule, 'group', rule_group, 'all', 'all') AS (grain, name)",
        )
    )
    default_total = objects.sparkSession.sql(
        "SELECT 'all' AS grain, 'all' AS name, 0L AS hits"
    )
    return (
        rule_sketches.unionByName(default_total, allowMissingColumns=True)
        .groupBy("grain", "name")
        .agg(
            *exprs(
                "sum(hits) AS hit_count",
                "hll_sketch_estimate(hll_union_agg(value_sketch)) AS approx_values",
                "hll_sketch_estimate(hll_union_agg(repo_sketch)) AS approx_repos",
            )
        )
    )


def approx_scan_quantiles(
    scans: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily percentiles of scan duration and file count, excluding empty scans."""
    percentiles_expr = (
        f"array({', '.join(str(int(percentile)) for percentile in percentiles)})"
    )
    fractions_expr = (
        f"array({', '.join(literal(percentile / 100) for percentile in percentiles)})"
    )
    return (
        scans.where("files_scanned > 0 AND scan_duration IS NOT NULL")
        .groupBy("scan_date")
        .agg(
            *exprs(
                "count(*) AS scan_count",
                f"percentile_approx(scan_duration, {fractions_expr}) AS seconds",
                f"percentile_approx(files_scanned, {fractions_expr}) AS files",
            )
        )
        .selectExpr("*", f"posexplode({percentiles_expr}) AS (pos, percentile)")
        .selectExpr(
            "scan_date",
            "percentile",
            "scan_count",
            "seconds[pos] AS approx_seconds",
            "files[pos] AS approx_files",
        )
    )


def find_frequent_leak_files(
    changes: DataFrame, objects: DataFrame, rules: RuleSet, min_percent: int = 1
) -> DataFrame:
    """Return the file names that account for at least `min_percent` percent of all findings.

    Counts are exact: partial aggregation before the shuffle makes them as cheap here as a
    sketch would be.
    """
    counts = materialize(
        get_changed_files(changes)
        .transform(skew_join, find_object_hits(objects, rules, "hit_no"), OBJECT_KEY)
        .groupBy(*exprs(f"{file_name('filepath')} AS file_name"))
        .agg(*exprs("count(*) AS approx_findings"))
    )
    total = counts.selectExpr("sum(approx_findings)").scalar()
    return counts.withColumn("total_findings", total).where(
        f"100 * approx_findings >= {literal(min_percent)} * total_findings"
    )


def estimate_exposure_rate(
    objects: DataFrame, rules: RuleSet, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each rule's hit rate from a uniform sample of readable objects.

    The sample is the ceil(population / `one_in`) objects with the smallest seeded hashes. Only key
    hashes are ranked to find the cutoff, which is then applied as a filter before scanning.
    """
    hash_expr = (
        f"sha2(concat({literal(seed)}, ':', length(repo), ':', repo, blob_id), 256)"
    )
    readable = scannable_text(objects).where("state = 'readable'")
    ranked = with_row_index(
        readable.selectExpr(f"{hash_expr} AS draw").distinct(), ["draw"], "place"
    )
    population = ranked.count()
    sample_size = -(-population // one_in)
    cutoff = (
        ranked.where(f"place = {sample_size - 1}").first()["draw"]
        if sample_size
        else ""
    )
    hits = find_object_hits(objects.where(f"{hash_expr} <= '{cutoff}'"), rules, "rule")
    rule_names = string_array(rules.names if sample_size else ())
    return (
        hits.selectExpr("rule", "1 AS fired")
        .union(objects.sparkSession.sql(f"SELECT explode({rule_names}), 0"))
        .groupBy("rule")
        .agg(*exprs("sum(fired) AS sample_hits"))
        .selectExpr(
            "rule",
            f"{literal(population)} AS population",
            f"{literal(sample_size)} AS sample_size",
            "sample_hits",
            f"try_divide(sample_hits, {sample_size}) AS estimated_rate",
        )
    )
