"""From stored bytes to located, validated and scored hits.

Texts are searched in the task that reads them. Raw values live only in the columns `content`,
`text`, `hits` and `value`, which callers drop before they write anything.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seepwatch.functions import scoring
from seepwatch.functions.masks import Mask, count_line_feeds
from seepwatch.functions.matching import build_matcher
from seepwatch.functions.sql import is_one_of, let, literal
from seepwatch.functions.text import contains_any, decode_utf8
from seepwatch.rules import RuleSet

OBJECT_KEY = ["repo", "blob_id"]


def scannable_text(objects: DataFrame) -> DataFrame:
    """Add each object's `text` and its `state`: not_blob, missing, empty or readable."""
    return objects.selectExpr(
        "*", f"if(object_type = 'blob', {decode_utf8('content')}, NULL) AS text"
    ).selectExpr(
        "*",
        """CASE
            WHEN object_type <> 'blob' THEN 'not_blob'
            WHEN content IS NULL THEN 'missing'
            WHEN text = '' THEN 'empty'
            ELSE 'readable' END AS state""",
    )


def get_distinct_texts(objects: DataFrame) -> DataFrame:
    """The `text` of each readable object, once. This shuffles content; most jobs avoid it."""
    readable = scannable_text(objects).where("state = 'readable'")
    return readable.selectExpr(*OBJECT_KEY, "text").dropDuplicates(OBJECT_KEY)


def profile_texts(objects: DataFrame) -> DataFrame:
    """One row per object: its state and, if it is readable, its text's length and digest."""
    readable = "state = 'readable'"
    return (
        scannable_text(objects)
        .selectExpr(
            *OBJECT_KEY,
            "state",
            f"if({readable}, bigint(length(text)), NULL) AS n_chars",
            f"if({readable}, bigint(length(content) - octet_length(text)), NULL) AS dropped_bytes",
            f"if({readable}, sha2(text, 256), NULL) AS text_sha256",
        )
        .distinct()
    )


def find_hits(
    texts: DataFrame, rules: RuleSet, repeats: bool = False, timed: bool = False
) -> DataFrame:
    """Add `hits` to any rows with a `text`: the matches that pass their rule's validator.

    A mask with `repeats` needs those listed too. If `timed`, the search's `seconds` are added.
    """
    searches = [(rule.rule, rule.pattern, rule.value_group) for rule in rules]
    matched = texts.withColumn("hits", build_matcher(searches, repeats, timed)("text"))
    if timed:
        matched = matched.selectExpr("* EXCEPT (hits)", "hits.*")
    if rules.keyword_filter:
        allowed = let(
            {"allowed": rules_with_keyword(rules)},
            "filter(hits, hit -> array_contains(allowed, hit.rule))",
        )
        matched = matched.withColumn("hits", expr(allowed))
    checks = [
        f"WHEN {is_one_of('hit.rule', names)} THEN {check}"
        for validator, check in scoring.VALIDATORS.items()
        if (names := [rule.rule for rule in rules if rule.validator == validator])
    ]
    if not checks:
        return matched
    valid = f"filter(hits, hit -> CASE {' '.join(checks)} ELSE true END)"
    return matched.withColumn("hits", expr(valid))


def rules_with_keyword(rules: RuleSet) -> str:
    """An expression for the rules among a row's `hits` that have a keyword in its `text`."""
    tests = [
        f"(name = {literal(rule.rule)} AND {contains_any('text', rule.keywords)})"
        for rule in rules
    ]
    return (
        f"filter(array_distinct(hits.rule), name -> {' OR '.join(['false', *tests])})"
    )


def locate_hits(
    searched: DataFrame, mask: Mask | None = None, keep_clean: bool = False
) -> DataFrame:
    """Give each hit a row that says where it is; with a `mask`, also what may be shown of it.

    `hit_no` counts a text's hits from 0, and `fingerprint` tells equal values. With `keep_clean`,
    a text without hits keeps one row, in which the columns of the hit are null.
    """
    hits = "transform(hits, hit -> struct(hit AS hit))"
    shown = []
    if mask:
        hits = f"if(size(hits) = 0, NULL, {mask.in_context('text', 'hits')})"
        shown = ["found.masked_match", "found.context"]
    explode = "posexplode_outer" if keep_clean else "posexplode"
    return (
        searched.selectExpr(
            "* EXCEPT (text, hits)", f"{explode}({hits}) AS (hit_no, found)"
        )
        .selectExpr("* EXCEPT (found)", "found.hit.*", *shown)
        .selectExpr(
            "*",
            "sha2(value, 256) AS fingerprint",
            "length(value) AS match_length",
            f"{_line_count_expr('value')} AS lines_covered",
        )
    )


def score_hits(hits: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `score` and `risk`, and the rule's `rule_group`, `confidence` and `suggestion`."""
    inherited = ("rule_group", "confidence", "suggestion")
    return hits.selectExpr(
        "*",
        f"{scoring.score(rules.lookup('base_score', 'rule'), 'entropy')} AS score",
        *[
            f"{rules.lookup(attribute, 'rule')} AS {attribute}"
            for attribute in inherited
        ],
    ).selectExpr("*", f"{scoring.risk('score')} AS risk")


def describe_hits(
    searched: DataFrame,
    rules: RuleSet,
    mask: Mask | None = None,
    keep_clean: bool = False,
) -> DataFrame:
    """One located and scored row per hit. Only columns that are selected later get computed."""
    return score_hits(locate_hits(searched, mask, keep_clean), rules)


def detect(
    texts: DataFrame,
    rules: RuleSet,
    mask: Mask | None = None,
    keep_clean: bool = False,
    timed: bool = False,
) -> DataFrame:
    """`find_hits` and then `describe_hits`, for batches and streams alike."""
    searched = find_hits(texts, rules, bool(mask and mask.repeats), timed)
    return describe_hits(searched, rules, mask, keep_clean)


def find_object_hits(
    objects: DataFrame, rules: RuleSet, *columns: str, mask: Mask | None = None
) -> DataFrame:
    """The distinct combinations of an object's key with some columns of `detect`."""
    hits = detect(scannable_text(objects), rules, mask)
    return hits.selectExpr(*OBJECT_KEY, *columns).distinct()


def collect_masked_hits(
    objects: DataFrame, rules: RuleSet, mask: Mask, context: bool
) -> DataFrame:
    """The key of each object that has hits, with all its masked `hits` in one array.

    A hit has `rule`, `start_pos`, `line_num`, `score`, `risk` and `masked_match`, and then either
    its `context` or the number of `lines_covered`.
    """
    found, hit = (
        (mask.in_context("text", "hits"), "found.hit") if context else ("hits", "found")
    )
    score = scoring.score(rules.lookup("base_score", f"{hit}.rule"), f"{hit}.entropy")
    shown = "found.masked_match, found.context"
    if not context:
        masked = mask.value("found.value", "found.start_pos")
        shown = f"{masked} AS masked_match, {_line_count_expr('found.value')} AS lines_covered"
    described = f"""transform({found}, found -> struct({hit}.rule, {hit}.start_pos, {hit}.line_num,
        {score} AS score, {scoring.risk(score)} AS risk, {shown}))"""
    return (
        find_hits(scannable_text(objects), rules, context and mask.repeats)
        .selectExpr(
            *OBJECT_KEY,
            f"explode(if(size(hits) > 0, array({described}), NULL)) AS hits",
        )
        .dropDuplicates(OBJECT_KEY)
    )


def _line_count_expr(value: str) -> str:
    return f"{count_line_feeds(value)} + int(NOT endswith({value}, '\\n'))"


def find_object_credentials(
    objects: DataFrame, rules: RuleSet, *columns: str
) -> DataFrame:
    """The credentials that each object holds: a rule of group `secret` and a fingerprint."""
    return find_object_hits(
        objects, rules.groups("secret"), "rule", "fingerprint", *columns
    )
