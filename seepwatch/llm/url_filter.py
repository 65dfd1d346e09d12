"""Classify pages by URL using explicit rules, falling back to a weighted vocabulary."""

import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract, translate

from seepwatch.llm.frames import annotate, unicode_text
from seepwatch.llm.url_rules import (
    ASCII_LOWER,
    RuleIndex,
    UrlRule,
    apply_rule_overrides,
    build_rule_table,
)
from seepwatch.llm.url_vocabulary import DEFAULT_VOCABULARY, TermCounter, Vocabulary

# Maximum estimated in-memory size of a rule list that is shipped to every task.
MAX_INDEX_BYTES = 64 << 20
_BYTES_PER_RULE = 400

_URL_PARTS = re.compile("://([^/?#]*)([^?#]*)")
_RESULT_SCHEMA = """strict_terms array<string>, soft_terms array<string>, soft_weight double,
    rule string, verdict string"""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    url_column: str = "url",
) -> DataFrame:
    """Add `strict_terms`, `soft_terms`, `soft_weight`, `rule`, `verdict`, `host` and `path`.

    The host is the text between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased.
    The path runs from there to a `?` or `#`. The longest matching rule sets the verdict, with ties
    broken by list order. A small rule list is looked up in memory in each task. A large one is
    joined, as is a DataFrame of `verdict`, `host` and `path`, in which block rules win ties.

    If no rule matches, the vocabulary is used. Its terms match anywhere in the percent-decoded URL
    except inside a longer word: `sex` does not match in `sussex`, but does in `freesex`, which
    consists entirely of terms. In the host, a strict or long term need only start or end a word.

    A null URL, or one without `://`, gets an empty host and path. Existing columns with the output
    names are overwritten; all others are preserved. Rows are classified independently and without
    truncation, so duplicate rows get identical results and empty input gives empty output.
    """
    url = unicode_text(url_column)
    host, path = (regexp_extract(url, _URL_PARTS.pattern, group) for group in (1, 2))
    parts = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    use_join = (
        isinstance(rules, DataFrame) or _estimate_index_bytes(rules) > MAX_INDEX_BYTES
    )
    index = RuleIndex(() if use_join else rules)
    classified_df = annotate(
        pages.withColumns(parts),
        url,
        _RESULT_SCHEMA,
        lambda: _build_url_classifier(index, vocabulary),
    )
    if not use_join:
        return classified_df
    url_keys = pages.withColumns(parts).select(*parts)
    return apply_rule_overrides(
        classified_df, url_keys, build_rule_table(pages.sparkSession, rules)
    )


def _estimate_index_bytes(rules: Sequence[UrlRule]) -> int:
    return sum(_BYTES_PER_RULE + 2 * len(rule.host + rule.path) for rule in rules)


def _build_url_classifier(
    index: RuleIndex, vocabulary: Vocabulary
) -> Callable[[str], tuple]:
    counter = TermCounter(vocabulary)

    def classify_url(url: str) -> tuple:
        parts = _URL_PARTS.search(url)
        host, path = parts.groups() if parts else ("", "")
        rest = f"{url[: parts.start()]} {url[parts.end(1) :]}" if parts else url
        strict, soft, weight = counter.count(host, rest)
        meets_threshold = (
            len(soft) >= vocabulary.min_soft_terms
            and weight >= vocabulary.min_soft_weight
        )
        rule, verdict = index.fitting(host.translate(ASCII_LOWER), path)
        return (
            strict,
            soft,
            weight,
            rule,
            verdict or ("block" if strict or meets_threshold else "allow"),
        )

    return classify_url
