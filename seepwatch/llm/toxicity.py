"""Lexicon-based toxicity scoring, and lexicon training from labelled documents.

Text is normalized to undo obfuscation with homoglyphs and leetspeak. A single Aho-Corasick pass
then matches the lexicon's terms and exception phrases. The weights of the matches not covered by
an exception are summed and divided by the text length.
"""

import math
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from seepwatch.functions.sql import exprs, is_one_of, literal
from seepwatch.llm.frames import annotate, column, unicode_text
from seepwatch.llm.words import TermFinder, hash_ngrams, hash_words
from seepwatch.storage import materialize, temporary_tables

REJECT_SCORE = 0.7
# Added to every word count so that a single mild term does not get a short text rejected.
LENGTH_SMOOTHING = 100

# Training compares two hypotheses per word: it is equally frequent in toxic and clean documents, or
# it is this many times as frequent in toxic ones. The prior strongly favors the first.
_TOXIC_RATE_RATIO = 100
_PRIOR_LOG_ODDS = -7.0
_MIN_WEIGHT = 0.02
# Range of candidate stem lengths, and how many distinct words in toxic documents must share a stem.
_SHORTEST_STEM = 4
_LONGEST_STEM = 8
_LEAST_FORMS = 3
# Size of the bottom-k MinHash sketch of word trigrams used to detect near-duplicate examples.
_SKETCH_SIZE = 8

# Maps Cyrillic and Greek homoglyphs to Latin letters and strips zero-width characters.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХІЈЅаеорсухіјѕԁкмтΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυıɡ",
    "ABEKMHOPCTYXIJSaeopcyxijsdkmtABEZHIKMNOPTYXaeikvoptuig",
    "".join(map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))),
)
_HAS_HOMOGLYPH = re.compile(f"[{''.join(map(chr, _HOMOGLYPHS))}]")
_SUBSTITUTIONS = str.maketrans("0345789@$", "oeastbgas")
_WORD = re.compile(r"[\w$]+(?:@[\w$]+)*")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus exception phrases inside which they are ignored.

    A term ending in `*` is a stem and matches any word with that prefix. `reject_density` is the
    weight per word at which the score reaches `REJECT_SCORE`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    reject_density: float = 0.006


# Common abusive English terms. Use as is, or as the seed for a learned lexicon.
STARTER_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ("kill yourself", "go to hell", "piece of shit", "fuck you"), 1.5
        ),
        **dict.fromkeys(
            ("asshole", "bastard", "bitch", "cretin", "dumbass", "idiot"), 1.0
        ),
        **dict.fromkeys(
            ("idiots", "imbecile", "moron", "morons", "scum", "scumbag"), 1.0
        ),
        **dict.fromkeys(
            ("disgusting", "dumb", "jerk", "loser", "pathetic", "shut up"), 0.5
        ),
        **dict.fromkeys(("stupid", "worthless"), 0.5),
        **dict.fromkeys(("clown", "fool", "garbage", "trash", "ugly"), 0.3),
    },
    exceptions=(
        "bastard file",
        "circus clown",
        "clown fish",
        "dumb terminal",
        "garbage collection",
        "garbage collector",
        "idiot proof",
        "keep it simple stupid",
        "knee jerk",
        "soap scum",
        "take out the trash",
        "trash bin",
        "trash can",
    ),
)


def normalize_words(text: str) -> list[str]:
    """Tokenize into lowercase words, undoing homoglyphs and leetspeak. Numbers are left as is."""
    text = unicodedata.normalize("NFKC", text)
    if _HAS_HOMOGLYPH.search(text):
        text = text.translate(_HOMOGLYPHS)
    return [
        word if word.isalpha() or word.isdigit() else word.translate(_SUBSTITUTIONS)
        for word in _WORD.findall(text.lower().replace("_", " "))
    ]


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_hits`, `density` (weight per word), `score` (0 to 1) and `rejected`.

    Existing columns with these names are overwritten; all others are preserved. Rows are scored
    independently and without truncation, so duplicate rows get identical results and empty input
    gives empty output. Null or empty text scores 0.
    """
    schema = "n_words bigint, n_hits bigint, density double"
    density_df = annotate(
        docs, unicode_text(text_column), schema, lambda: _build_scorer(lexicon)
    )
    score = 1 - F.pow(1 - REJECT_SCORE, col("density") / lexicon.reject_density)
    return density_df.withColumns({"score": score, "rejected": score >= REJECT_SCORE})


def _build_scorer(lexicon: Lexicon) -> Callable[[str], tuple[int, int, float]]:
    # A match suppresses nested matches and lower-weight matches with the same span. Exceptions are
    # therefore added as terms with infinite weight and excluded from the totals.
    weights = {**lexicon.weights, **dict.fromkeys(lexicon.exceptions, math.inf)}
    terms_by_folded_form = defaultdict(list)
    for term, weight in weights.items():
        if normalized := " ".join(normalize_words(term)):
            pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
            terms_by_folded_form[_fold_ambiguous_chars(pattern)].append(
                (pattern, weight)
            )
    finder = TermFinder(terms_by_folded_form)

    def score_text(text: str) -> tuple[int, int, float]:
        words = normalize_words(text)
        padded_text = f" {' '.join(words)} "
        matches = [
            (-start, padded_text.index(" ", end - 1), weight)
            for start, end, terms in finder.find(_fold_ambiguous_chars(padded_text))
            for term, weight in terms
            if _matches_term(padded_text[start:end], term)
        ]
        hit_weights, max_end = [], 0
        for _, end, weight in sorted(matches, reverse=True):
            if end > max_end and weight < math.inf:
                hit_weights.append(weight)
            max_end = max(max_end, end)
        return (
            len(words),
            len(hit_weights),
            sum(hit_weights) / (len(words) + LENGTH_SMOOTHING),
        )

    return score_text


def _fold_ambiguous_chars(text: str) -> str:
    """Map `l` and `1` to `i` for the automaton, since `1` can stand for either letter."""
    return text.replace("l", "i").replace("1", "i")


def _matches_term(candidate: str, term: str) -> bool:
    return candidate == term or all(
        char in (expected, "1") for char, expected in zip(candidate, term)
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = STARTER_LEXICON,
    *,
    rows_per_label: int = 30_000,
    max_terms: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Extend and reweight a lexicon with the words and stems that indicate toxic documents.

    `labels` maps a subset of document ids to 1 (toxic) or 0 (clean). Up to `rows_per_label`
    documents per class are sampled by id hash. All terms that reach the minimum weight are kept.
    Every task must hold them in memory, so learning more than `max_terms` raises an error.
    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. If
    either class has no words, `start` is returned unchanged. Other columns are not read.
    """
    sampled_labels = _sample_per_label(
        labels.select(column(id_column), column(label_column)), rows_per_label
    )
    texts = docs.select(
        column(id_column).alias("id"), unicode_text(text_column).alias("text")
    )
    with temporary_tables(docs.sparkSession):
        examples = _drop_near_duplicates(
            materialize(texts.join(broadcast(sampled_labels), "id"))
        )
        learned = _learn_weights(examples, start, max_terms)
        if not learned:
            return start
        weights = {
            t: w for t, w in {**start.weights, **learned}.items() if w >= _MIN_WEIGHT
        }
        return _calibrate_threshold(replace(start, weights=weights), examples)


def _sample_per_label(labels: DataFrame, rows_per_label: int) -> DataFrame:
    deduplicated_labels = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(expr("max(int(label)) > 0 AS toxic"))
    )
    toxic_df, clean_df = (
        deduplicated_labels.where(condition)
        .orderBy(xxhash64("id"), "id")
        .limit(rows_per_label)
        for condition in ("toxic", "NOT toxic")
    )
    return toxic_df.union(clean_df)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep examples that have the lowest id in their class for at least half their sketch hashes.

    This stops a document with many near-duplicates from dominating the training statistics.
    """

    def compute_sketch(text: str) -> tuple[list[int]]:
        words = [b"", *text.encode().split(), b"", b""]
        return (np.unique(hash_ngrams(hash_words(words), 3))[:_SKETCH_SIZE].tolist(),)

    representatives = (
        annotate(examples, col("text"), "sketch array<bigint>", lambda: compute_sketch)
        .selectExpr("id", "toxic", "size(sketch) AS size", "explode(sketch) AS hash")
        .groupBy("toxic", "hash")
        .agg(expr("min(struct(id, size)) AS holder"))
        .groupBy("holder.id", "holder.size")
        .count()
        .where("2 * count >= size")
    )
    return examples.join(
        broadcast(materialize(representatives.select("id"))), "id", "left_semi"
    )


def _extract_word_contexts(text: str) -> tuple[list[tuple[str, int]]]:
    """Return each distinct word with a hash of the two words surrounding its last occurrence."""
    words = normalize_words(text)
    contexts = dict(zip(words, map(" ".join, zip(["", *words], [*words[1:], ""]))))
    return (
        [(word, zlib.crc32(context.encode())) for word, context in contexts.items()],
    )


def _learn_weights(
    examples: DataFrame, start: Lexicon, max_terms: int
) -> dict[str, float]:
    """Weight each term by its posterior probability of indicating toxicity, times its purity.

    A word counts at most once per document and once per context. Otherwise, every rare word in a
    passage that toxic documents happen to share would look toxic. A stem aggregates the counts of
    all its words, so it covers forms that are too rare to learn individually.
    """
    schema = "uses array<struct<term string, context bigint>>"
    counts = materialize(
        annotate(examples, col("text"), schema, lambda: _extract_word_contexts)
        .selectExpr("toxic", "inline(uses)")
        .distinct()
        .groupBy("term")
        .agg(*exprs("count_if(toxic) AS in_toxic", "count_if(NOT toxic) AS in_clean"))
    )
    toxic_total, clean_total = counts.selectExpr(
        "sum(in_toxic)", "sum(in_clean)"
    ).first()
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    toxic_term_rate = (
        _TOXIC_RATE_RATIO
        * toxic_total
        / (_TOXIC_RATE_RATIO * toxic_total + clean_total)
    )
    is_seed_term = is_one_of("term", start.weights)
    log_odds = f"""if({is_seed_term}, -1, 1) * {literal(_PRIOR_LOG_ODDS)}
        + in_toxic * {literal(math.log(toxic_term_rate / base_rate))}
        + in_clean * {literal(math.log((1 - toxic_term_rate) / (1 - base_rate)))}"""
    purity = f"(in_toxic / (in_toxic + in_clean) - {literal(base_rate)}) / {literal(1 - base_rate)}"
    weights_df = counts.union(_aggregate_stems(counts)).selectExpr(
        "term", f"{purity} / (1 + exp(-({log_odds}))) AS weight"
    )
    learned = (
        weights_df.where(f"{is_seed_term} OR weight >= {_MIN_WEIGHT}")
        .limit(max_terms + 1)
        .collect()
    )
    if len(learned) > max_terms:
        raise ValueError(
            f"over {max_terms} terms mark toxic documents; raise max_terms"
        )
    return dict(sorted(learned))


def _aggregate_stems(counts: DataFrame) -> DataFrame:
    return (
        counts.selectExpr(
            "*", f"explode(sequence({_SHORTEST_STEM}, {_LONGEST_STEM})) AS letters"
        )
        .where("letters <= length(term)")
        .groupBy(expr("left(term, letters) || '*' AS stem"))
        .agg(
            *exprs("sum(in_toxic)", "sum(in_clean)", "count_if(in_toxic > 0) AS forms")
        )
        .where(f"forms >= {_LEAST_FORMS}")
        .drop("forms")
    )


def _calibrate_threshold(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Set `reject_density` a third of the way from the clean p99 density to the toxic median.

    The midpoint would be too high, since unseen toxic documents also use out-of-vocabulary words.
    """
    clean_p99, toxic_median = (
        score_toxicity(examples, lexicon)
        .selectExpr(
            "percentile(density, 0.99) FILTER (WHERE NOT toxic)",
            "median(density) FILTER (WHERE toxic AND n_hits > 0)",
        )
        .first()
    )
    if not toxic_median:
        return lexicon
    return replace(
        lexicon,
        reject_density=min(toxic_median, clean_p99 + (toxic_median - clean_p99) / 3),
    )
