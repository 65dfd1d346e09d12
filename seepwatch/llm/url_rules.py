"""Longest-match rule lookup by URL host and path, scaling from a few rules to millions."""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, translate

from seepwatch.llm.frames import column
from seepwatch.operators.joins import prefilter, skew_join, split_by_keys
from seepwatch.storage import materialize, materialize_with_cleanup

VERDICTS = ("allow", "block")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` verdict for paths starting with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError("a rule's verdict is allow or block")


class RuleIndex:
    """In-memory rule index. A lookup probes each host suffix once per distinct rule path length."""

    def __init__(self, rules: Sequence[UrlRule]) -> None:
        self._rules: dict[tuple[str, str], tuple[int, int, str, str]] = {}
        path_lengths = defaultdict(set)
        for position, rule in enumerate(rules):
            host, name = rule.host.translate(ASCII_LOWER), rule.host + rule.path
            self._rules.setdefault(
                (host, rule.path), (-len(name), position, name, rule.verdict)
            )
            path_lengths[host].add(len(rule.path))
        self._lengths = {host: tuple(sizes) for host, sizes in path_lengths.items()}
        self._depth = max((host.count(".") + 1 for host in path_lengths), default=0)

    def fitting(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the name and verdict of the longest matching rule, breaking ties by list order."""
        labels = host.rsplit(".", self._depth)
        suffixes = (".".join(labels[start:]) for start in range(len(labels)))
        keys = (
            (suffix, path[:size])
            for suffix in suffixes
            for size in self._lengths.get(suffix, ())
        )
        return min(filter(None, map(self._rules.get, keys)), default=(None,) * 4)[2:]


def build_rule_table(
    spark: SparkSession, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    """Return rules with a `position` tiebreaker. DataFrame input is unordered, so `block` wins."""
    if not isinstance(rules, DataFrame):
        names = ("verdict", "host", "path")
        columns = {name: [getattr(rule, name) for rule in rules] for name in names}
        return spark.createDataFrame(
            pa.table(columns | {"position": range(len(rules))})
        )
    if not rules.where(
        col("verdict").isNull() | ~col("verdict").isin(*VERDICTS)
    ).isEmpty():
        raise ValueError("a rule's verdict is allow or block")
    return rules.where("host IS NOT NULL").selectExpr(
        "verdict",
        "host",
        "coalesce(path, '') AS path",
        "bigint(verdict = 'allow') AS position",
    )


def apply_rule_overrides(
    classified_df: DataFrame, url_keys: DataFrame, rules: DataFrame
) -> DataFrame:
    """Override `rule` and `verdict` in classified rows that match a rule from `build_rule_table`.

    `url_keys` holds only the rows' `host` and `path`. Rows with no matching rule are not shuffled.
    """
    join_keys = ["host", "path"]
    matches = materialize_with_cleanup(
        classified_df.sparkSession, lambda: _match_longest_rule(url_keys, rules)
    )
    packed_df = classified_df.select(
        *join_keys, struct(*map(column, classified_df.columns)).alias("row")
    )
    candidate_df, unmatched_df = split_by_keys(packed_df, matches, join_keys)
    row = col("row").withField("rule", col("best.rule"))
    row = row.withField("verdict", coalesce("best.verdict", "row.verdict"))
    updated_df = skew_join(candidate_df, matches, join_keys, "left").select(
        row.alias("row")
    )
    return unmatched_df.select("row").union(updated_df).select("row.*")


def _match_longest_rule(url_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on host suffix to get the rule path lengths, then on host suffix and path prefix.

    The two-step join avoids a Cartesian product for hosts with many rules and many pages.
    """
    suffix = translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
        "suffix"
    )
    rank = "struct(-length(host || path), position, host || path AS rule, verdict)"
    rules = materialize(
        rules.groupBy(suffix, col("path").alias("prefix")).agg(
            expr(f"min({rank}) AS best")
        )
    )
    path_lengths = materialize(
        rules.selectExpr("suffix", "length(prefix) AS size").distinct()
    )
    max_depth = path_lengths.selectExpr(
        "coalesce(max(regexp_count(suffix, '[.]')), 0) + 1"
    ).first()[0]
    depths = f"sequence(1, least({max_depth}, regexp_count(host, '[.]') + 1))"
    suffixes = url_keys.selectExpr(
        "host",
        "path",
        f"explode(transform({depths}, n -> substring_index(host, '.', -n))) AS suffix",
    )
    probes = skew_join(
        prefilter(suffixes, path_lengths, ["suffix"]), path_lengths, "suffix"
    )
    return (
        skew_join(
            probes.selectExpr("*", "left(path, size) AS prefix"),
            rules,
            ["suffix", "prefix"],
        )
        .groupBy("host", "path")
        .agg(F.min("best").alias("best"))
    )
