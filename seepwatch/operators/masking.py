"""Redact full texts and audit masked output for leaked values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seepwatch.functions.masks import merge_hit_spans, redact
from seepwatch.functions.matching import contains_each
from seepwatch.functions.sql import exprs, is_one_of, evaluate_once, string_array
from seepwatch.operators.detection import OBJECT_KEY, find_hits, scannable_text
from seepwatch.rules import RuleSet

# Up to this many hits per text, searching for each value separately is faster than a bulk search.
SMALL_HIT_COUNT = 200


def scrub(texts: DataFrame, rules: RuleSet) -> DataFrame:
    """Replace `text` with the redacted `scrubbed_text`, and count its hits and merged spans."""
    return find_hits(texts, rules).selectExpr(
        "* EXCEPT (text, hits)",
        "bigint(size(hits)) AS hit_count",
        f"bigint(size({merge_hit_spans('hits')})) AS span_count",
        f"{redact('text', 'hits')} AS scrubbed_text",
    )


def leak_audit(objects: DataFrame, rules: RuleSet) -> DataFrame:
    """Count, per rule, the hits whose raw value still appears in the redacted object.

    Two mask scopes are audited: `all` redacts every hit, and `secret` only hits in that rule group.
    A value can leak even under `all` if it also appears where no rule matches.
    """
    is_secret = is_one_of("hit.rule", rules.groups("secret").names)
    has_few_hits = f"size(hits) <= {SMALL_HIT_COUNT}"
    redacted_df = (
        find_hits(scannable_text(objects), rules)
        .selectExpr(
            "*",
            f"""inline(if(size(hits) = 0, NULL, array(
                struct('all' AS mask_scope, hits AS hidden),
                struct('secret' AS mask_scope, filter(hits, hit -> {is_secret}) AS hidden))))""",
        )
        .selectExpr("*", f"{evaluate_once(redact('text', 'hidden'))} AS output")
        .withColumn(
            "in_bulk",
            contains_each(
                expr(f"if({has_few_hits}, NULL, output)"), expr("hits.value")
            ),
        )
    )
    leak_flags = f"if({has_few_hits}, transform(hits, hit -> contains(output, hit.value)), in_bulk)"
    object_counts = (
        redacted_df.selectExpr(
            *OBJECT_KEY,
            "mask_scope",
            f"""posexplode(zip_with(hits, {leak_flags},
                (hit, flag) -> struct(hit.rule, flag AS survived))) AS (hit_no, verdict)""",
        )
        .selectExpr("* EXCEPT (verdict)", "verdict.*")
        .distinct()
        .groupBy("mask_scope", "rule", *OBJECT_KEY)
        .agg(*exprs("count(*) AS hits", "count_if(survived) AS survivors"))
        .drop(*OBJECT_KEY)
    )
    scopes = objects.sparkSession.sql(
        "SELECT explode(array('all', 'secret')) AS mask_scope"
    )
    return (
        object_counts.union(
            scopes.selectExpr("*", f"explode({string_array(rules.names)})", "0", "0")
        )
        .groupBy("mask_scope", "rule")
        .agg(
            *exprs(
                "sum(hits) AS hits_checked",
                "sum(survivors) AS survivors",
                "count_if(survivors > 0) AS objects_leaking",
            )
        )
    )


def audit_contexts(findings: DataFrame, rules: RuleSet) -> DataFrame:
    """Find and redact each `context` that exposes a value other than its finding's masked match."""
    leaked_hits = "filter(hits, hit -> contains(masked_match, hit.value) IS NOT TRUE)"
    return (
        find_hits(findings.selectExpr("*", "context AS text"), rules)
        .selectExpr("*", f"{evaluate_once(leaked_hits)} AS leaks")
        .where("size(leaks) > 0")
        .selectExpr(
            "scan_id",
            "finding_pos",
            "bigint(size(leaks)) AS foreign_hits",
            "sort_array(array_distinct(leaks.rule)) AS leaked_rules",
            f"{redact('text', 'leaks')} AS repaired_context",
        )
        .distinct()
    )
