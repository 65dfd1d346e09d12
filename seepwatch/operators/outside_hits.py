"""Normalize and compare external detector records, and use their labels for tuning and triage."""

from pyspark.sql import DataFrame

from seepwatch.functions.entropy import entropy
from seepwatch.functions.markdown import NO_SUGGESTION, UNKNOWN
from seepwatch.functions.masks import REDACTED, occurrences, redact
from seepwatch.functions.numbers import parse_decimal
from seepwatch.functions.sql import exprs
from seepwatch.operators.detection import OBJECT_KEY, find_hits, find_object_hits
from seepwatch.operators.history import get_changed_files
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import last_per_key
from seepwatch.rules import RuleSet


def conform_records(records: DataFrame) -> DataFrame:
    """Flatten legacy and current records to one schema. `value` and `context` remain unmasked.

    `entropy` is reported by the detector, while `measured_entropy` is computed from the value.
    """
    flattened = records.selectExpr(
        "* EXCEPT (hit)",
        f"coalesce(hit.rule, hit.type, '{UNKNOWN}') AS rule",
        "nullif(coalesce(hit.match, hit.secret), '') AS value",
        "hit.line_num",
        "hit.entropy",
        "coalesce(hit.score, hit.risk_score) AS score",
        "hit.risk",
        f"{parse_decimal('hit.confidence')} AS confidence",
        "hit.suggestion",
        "hit.context",
    )
    return flattened.withColumn("measured_entropy", entropy("value"))


def normalize_findings(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one masked finding per record, with defaults applied and `problem` set if incomplete.

    Every occurrence of the record's value and every rule match is redacted from the context.
    If the value is missing, the context cannot be redacted safely and is left empty.
    """
    texts = conform_records(records).selectExpr(
        "*", "if(value IS NULL, '', coalesce(context, '')) AS text"
    )
    return (
        find_hits(texts, rules)
        .selectExpr("*", f"concat(hits, {occurrences('text', 'value')}) AS hidden")
        .selectExpr(
            "hit_id",
            "rule",
            "line_num",
            f"if(value IS NULL, NULL, '{REDACTED}') AS masked_match",
            "coalesce(entropy, 0) AS entropy",
            "coalesce(score, 0) AS score",
            "risk",
            "confidence",
            f"coalesce(suggestion, '{NO_SUGGESTION}') AS suggestion",
            f"{redact('text', 'hidden')} AS context",
            """CASE
                WHEN value IS NULL THEN 'no_value'
                WHEN line_num IS NULL THEN 'no_line'
                WHEN risk IS NULL THEN 'no_risk' END AS problem""",
        )
        .distinct()
    )


def compute_detector_agreement(
    records: DataFrame, changes: DataFrame, objects: DataFrame, rules: RuleSet
) -> DataFrame:
    """Count the detections shared by each pair of external and internal rules.

    Detections are matched on repository, path and value fingerprint. If only one detector reports
    a detection, the other detector's rule is null.
    """
    join_key = ["repo", "filepath", "fingerprint"]
    external_hits = (
        conform_records(records)
        .where("value IS NOT NULL")
        .selectExpr("*", "sha2(value, 256) AS fingerprint", "rule AS outside_rule")
        .groupBy(*join_key, "outside_rule")
        .agg(*exprs("bool_or(is_real) AS confirmed"))
    )
    object_hits = find_object_hits(objects, rules, "rule AS own_rule", "fingerprint")
    internal_hits = (
        get_changed_files(changes)
        .transform(skew_join, object_hits, OBJECT_KEY)
        .selectExpr(*join_key, "own_rule")
        .distinct()
    )
    return (
        external_hits.join(internal_hits, join_key, "full")
        .groupBy("outside_rule", "own_rule")
        .agg(*exprs("count(*) AS spot_count", "count_if(confirmed) AS confirmed_count"))
    )


def compute_entropy_threshold_curve(records: DataFrame) -> DataFrame:
    """Compute per-rule precision and recall on labelled records at thresholds 0, 0.5, ... 6 bits."""
    meets_threshold = "half_bits >= step"
    return (
        conform_records(records)
        .where("is_real IS NOT NULL AND value IS NOT NULL")
        .selectExpr(
            "hit_id", "rule", "is_real", "floor(2 * measured_entropy) AS half_bits"
        )
        .distinct()
        .groupBy("rule", "half_bits")
        .agg(*exprs("count(*) AS records", "count_if(is_real) AS real"))
        .selectExpr("*", "explode(sequence(0, 12)) AS step")
        .groupBy("rule", "step")
        .agg(
            *exprs(
                f"sum(if({meets_threshold}, records, 0)) AS flagged",
                f"sum(if({meets_threshold}, real, 0)) AS flagged_real",
                "sum(real) AS all_real",
            )
        )
        .selectExpr(
            "rule",
            "CAST(step / 2 AS decimal(2,1)) AS threshold",
            "flagged",
            "flagged_real",
            "try_divide(flagged_real, flagged) AS precision_rate",
            "try_divide(flagged_real, all_real) AS recall_rate",
        )
    )


def triage_findings(findings: DataFrame, records: DataFrame) -> DataFrame:
    """Add a `triage` status and its `verdict_hit_id` to findings, and drop `fingerprint`.

    Labelled records are matched on repository, path and value, regardless of rule, commit or line.
    The latest label confirms or dismisses a finding. Findings without a label remain open.
    """
    join_key = ["repo", "filepath", "fingerprint"]
    labelled = (
        conform_records(records)
        .where("is_real IS NOT NULL AND value IS NOT NULL")
        .selectExpr("*", "sha2(value, 256) AS fingerprint")
        .select(*join_key, "reported_at", "hit_id", "is_real")
    )
    latest_labels = last_per_key(labelled, join_key, ["reported_at", "hit_id"])
    return skew_join(findings, latest_labels, join_key, "left").selectExpr(
        *findings.drop("fingerprint").columns,
        "CASE is_real WHEN true THEN 'confirmed' WHEN false THEN 'dismissed' ELSE 'open' END"
        " AS triage",
        "hit_id AS verdict_hit_id",
    )
