"""Collocation extraction: find phrases whose words occur together far more often than separately.

Each text shard is encoded as an automaton that maps a language and an n-gram to its count. The
automata are partitioned by prefix range and unioned within each range, summing their weights. The
subphrases of all frequent phrases form a second automaton, which is composed with the first to look
up their counts. All counts are exact, and rare n-grams are never materialized as rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from seepwatch.functions.sql import exprs
from seepwatch.llm.arrays import flatten_bytes, chunk_by_size
from seepwatch.llm.automata import Arcs, Automaton, Tree, binary_array
from seepwatch.llm.frames import column, utf8_bytes
from seepwatch.llm.prefix_ranges import PrefixRanges
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import with_row_index
from seepwatch.storage import materialize, materialize_with_cleanup

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
# Bytes of input text per shard automaton, and per prefix range of the n-grams.
SHARD_BYTES = 6 << 20
RANGE_BYTES = 10 << 20
# Range bounds are estimated from this fraction of the texts, or this many bytes if that is larger.
_SAMPLED_SHARE, _SAMPLED_BYTES = 0.01, 2 << 20
_BYTES_PER_ARC = 4

# Lowercases A-Z, and maps segment delimiters to newlines and tabs to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ").lower()
_RANKING = ("-score", "-a", "phrase")
# Approximate maximum number of phrases per hash partition (`heat`) in the local top-k pass.
HEAT_SIZE = 1 << 18


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorb_percent: int = 50,
    per_language: int | None = 2000,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the top phrases per language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    Texts are ASCII-lowercased, split into segments at `.,;:!?` and line breaks, and tokenized on
    spaces and tabs. A phrase is 2 to `max_words` consecutive words within a segment whose count `a`
    is at least `min_count`. `n` is the language's total word count.

    Each two-way split of a phrase scores floor(1,000,000 * a^2 / (l * r)), where `l` and `r` are the
    counts of its left and right parts. The lowest-scoring split is used, or the leftmost on a tie.
    A phrase is dropped if a longer phrase contains it and has at least `absorb_percent` percent of
    its count. Phrases are ranked by descending score, then descending count, then byte order. If
    `per_language` is None, all phrases are returned unranked.

    A null language is treated as `und` and a null text as empty. Texts are never truncated,
    duplicate rows are counted each time, and empty input gives empty output. Other columns are
    ignored.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    language = coalesce(column(language_column).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(language.cast("binary"), utf8_bytes(text_column)).toDF(
        "lang", "text"
    )

    def mine_phrases() -> DataFrame:
        count_shards = partial(_count_shards, max_words=max_words)
        ranges = _build_prefix_ranges(texts, count_shards)
        counts = materialize(ranges.unite(texts, count_shards, np.add, min_count))
        subphrases = ranges.unite(counts, _build_subphrase_trees, np.maximum).toDF(
            "first", "wanted"
        )
        parts = counts.join(subphrases.hint("merge"), "first").mapInArrow(
            _look_up_counts, "lang binary, phrase binary, longer bigint, count bigint"
        )
        phrases = counts.mapInArrow(
            _list_phrases, "lang binary, phrase binary, a bigint"
        )
        return _score_phrases(
            _cast_to_strings(phrases),
            materialize(_cast_to_strings(parts)),
            absorb_percent,
        )

    def rank_phrases() -> DataFrame:
        return _top_phrases_per_language(
            materialize_with_cleanup(docs.sparkSession, mine_phrases), per_language
        )

    return materialize_with_cleanup(
        docs.sparkSession, mine_phrases if per_language is None else rank_phrases
    )


def _build_prefix_ranges(texts: DataFrame, count_shards: partial) -> PrefixRanges:
    total_bytes = texts.selectExpr("coalesce(sum(length(text)), 0) + 1").first()[0]
    num_ranges = max(
        texts.sparkSession.sparkContext.defaultParallelism, total_bytes // RANGE_BYTES
    )
    fraction = min(1.0, max(_SAMPLED_SHARE, _SAMPLED_BYTES / total_bytes))
    estimated_arcs = int(fraction * total_bytes) // _BYTES_PER_ARC
    return PrefixRanges(
        texts.sample(fraction, seed=0), count_shards, num_ranges, estimated_arcs
    )


def _count_shards(batches: Iterable[pa.RecordBatch], max_words: int) -> Iterator[Tree]:
    for batch in batches:
        for shard in chunk_by_size(
            np.diff(flatten_bytes(batch["text"])[1]) + 1, SHARD_BYTES
        ):
            yield _count_ngrams(batch[shard], max_words)


def _count_ngrams(shard: pa.RecordBatch, max_words: int) -> Tree:
    """Build a trie of counts for n-grams of up to `max_words` words, prefixed by language."""
    words, row_indices, has_next = _tokenize(shard["text"].to_pylist())
    words = pa.concat_arrays([words, shard["lang"].cast(words.type)])

    def iter_paths() -> Iterator[Arcs]:
        positions = np.arange(len(row_indices), dtype=np.int32)
        ones = np.broadcast_to(np.int8(1), len(row_indices))
        yield Arcs(
            np.broadcast_to(0, len(row_indices)), len(row_indices) + row_indices, ones
        )
        yield Arcs(positions, positions, ones)
        for _ in range(1, max_words):
            extendable = np.flatnonzero(has_next[positions])
            positions = positions[extendable] + 1
            yield Arcs(extendable, positions, ones[: len(extendable)])

    return Tree.build(words, iter_paths())


def _tokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, each word's text index, and whether another follows it in its segment."""
    data = np.frombuffer(
        b"\n".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    is_break = data == ord("\n")
    in_word = ~is_break & (data != ord(" "))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    words_per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    has_next = np.ones(len(starts) + 1, bool)
    has_next[np.searchsorted(starts, np.flatnonzero(is_break))] = False
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), words_per_text)
    return binary_array(ends - starts, data[in_word]), row_indices, has_next[1:]


def _iter_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (languages, word columns, counts, automaton depth) per range and phrase length."""
    for batch in batches:
        for payload in batch["automaton"]:
            automaton = Automaton.from_bytes(payload.as_py())
            for (language, *words), counts in automaton.entries():
                if len(words) > 1 and len(counts):
                    yield language, words, counts, len(automaton.layers)


def _list_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, words, counts, _ in _iter_phrases(batches):
        yield _rows(language, words, a=counts)


def _build_subphrase_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[Tree]:
    """Yield tries of proper subphrases, each weighted by the max count of a phrase containing it.

    The empty subphrase is included, since looking it up gives the language's total word count.
    """
    for language, words, counts, depth in _iter_phrases(batches):
        num_phrases, num_words = len(counts), len(words)
        # Start one path at each word of each phrase, and stop before it covers the whole phrase.
        starts, phrase_ids = np.divmod(np.arange(num_words * num_phrases), num_phrases)
        paths = [
            Arcs(
                np.zeros_like(phrase_ids),
                num_words * num_phrases + phrase_ids,
                counts[phrase_ids],
            )
        ]
        for offset in range(depth - 2):
            extendable = np.flatnonzero(np.maximum(starts, 1) + offset < num_words)
            starts = starts[extendable]
            phrase_ids = phrase_ids[extendable]
            paths.append(
                Arcs(
                    extendable,
                    (starts + offset) * num_phrases + phrase_ids,
                    counts[phrase_ids],
                )
            )
        yield Tree.build(pa.concat_arrays([*words, language]), paths, np.maximum)


def _look_up_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["wanted"], batch["automaton"], strict=True):
            subphrases, ngrams = (
                Automaton.from_bytes(payload.as_py()) for payload in pair
            )
            for (language, *words), superphrase_counts, counts in subphrases.compose(
                ngrams
            ):
                yield _rows(language, words, longer=superphrase_counts, count=counts)


def _rows(
    language: pa.Array, words: Sequence[pa.Array], **counts: np.ndarray
) -> pa.RecordBatch:
    words = words or [pa.repeat(pa.scalar(b"", language.type), len(language))]
    phrases = pc.binary_join_element_wise(*words, pa.scalar(b" ", language.type))
    return pa.record_batch(
        {
            "lang": language.cast(pa.binary()),
            "phrase": phrases.cast(pa.binary()),
            **counts,
        }
    )


def _cast_to_strings(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast("string") for name in ("lang", "phrase")}
    )


def _score_phrases(
    phrases: DataFrame, parts: DataFrame, absorb_percent: int
) -> DataFrame:
    absorbed = parts.where(f"100 * longer >= {absorb_percent} * count")
    num_spaces = "length(binary(phrase)) - length(binary(replace(phrase, ' ', '')))"
    splits = (
        phrases.join(absorbed, ["lang", "phrase"], "left_anti")
        .selectExpr(
            "*",
            f"{num_spaces} + 1 AS n_words",
            f"explode(sequence(1, {num_spaces})) AS k",
        )
        .selectExpr(
            "*",
            "substring_index(phrase, ' ', k) AS l_part",
            "substring_index(phrase, ' ', k - n_words) AS r_part",
        )
    )
    for side in "lr":
        counts = parts.selectExpr("lang", f"phrase AS {side}_part", f"count AS {side}")
        splits = skew_join(splits, counts.hint("merge"), ["lang", f"{side}_part"])
    casts = {name: f"CAST({name} AS decimal(18))" for name in "alr"}
    score = f"({SCORE_SCALE} * {casts['a']} * {casts['a']}) DIV ({casts['l']} * {casts['r']})"
    min_splits = splits.groupBy("lang", "phrase", "a").agg(
        *exprs(f"min(struct({score} AS score, k, l, r)) AS cut")
    )
    totals = parts.where("phrase = ''").selectExpr("lang", "count AS n")
    return skew_join(min_splits, totals, "lang").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def _top_phrases_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """Take each language's top `limit` phrases per partition, then rank them with a global sort.

    Partitioning hashes both language and phrase, so tasks stay balanced despite language skew.
    """
    num_partitions = (
        scored.count() // HEAT_SIZE
        + scored.sparkSession.sparkContext.defaultParallelism
    )
    local_rank = f"row_number() OVER (PARTITION BY heat, lang ORDER BY {', '.join(_RANKING)}) AS place"
    candidates = (
        scored.selectExpr(
            "*", f"int(pmod(xxhash64(lang, phrase), {num_partitions})) AS heat"
        )
        .repartitionById(num_partitions, col("heat"))
        .selectExpr("*", local_rank)
        .where(f"place <= {limit}")
        .drop("heat", "place")
    )
    indexed = with_row_index(candidates, exprs("lang", *_RANKING), "place")
    language_offsets = indexed.groupBy("lang").agg(F.min("place").alias("first_place"))
    return (
        skew_join(indexed, materialize(language_offsets), "lang")
        .selectExpr("lang", "place - first_place + 1 AS rank", *scored.columns[1:])
        .where(f"rank <= {limit}")
    )
