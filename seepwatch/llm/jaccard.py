"""Exact Jaccard similarity join of documents on their word n-grams.

This follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With
n-grams sorted by ascending frequency, two similar sets must share one of their first few n-grams,
the prefix. Sets are joined on prefix n-grams only. A pair must then pass three filters, each of
which assumes the join key is the pair's first shared n-gram, as it must be for one of its matches:

- length: the smaller set is large enough;
- position: both sets have enough n-grams remaining from the join key onward;
- suffix: when both suffixes are split at the same pivots, few enough buckets differ in size.

Each remaining pair is verified once. N-grams are compared by a 64-bit hash.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline, min_by, struct

from seepwatch.functions.sql import exprs
from seepwatch.llm.arrays import expand_indices, sizes_to_offsets
from seepwatch.llm.frames import (
    annotate,
    column,
    deduplicate_by_id,
    shuffle_files_freed,
    utf8_bytes,
)
from seepwatch.llm.shingles import count_exclusive_shingles, shingle_set
from seepwatch.operators.components import connected_components
from seepwatch.operators.joins import prefilter, skew_join
from seepwatch.storage import materialize, release, materialize_with_cleanup

# Sets that share an n-gram are compared in tiles with about this many sets per side.
TILE_SIDE = 1024

# Suffix hashes are split into 256 buckets by first byte; these words hold each bucket's size parity.
_PARITY_WORDS = [f"odd{i}" for i in range(4)]
_POSTINGS_TYPE = (
    f"array<struct<gram long, rest long, {' long, '.join(_PARITY_WORDS)} long>>"
)


@dataclass(frozen=True)
class SimilarPairs:
    """Similarity join result, in which documents with identical sets share one representative.

    `members` has each document's id, `n_shingles` and `representative` (lowest id with that set).
    `pairs` has representatives `a` < `b` with the sizes of their `intersection` and `union`.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_length: int = 5,
    min_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarPairs:
    """Find all similar pairs of distinct sets; see `jaccard_groups` for criteria and edge cases.

    A cluster of near-duplicates produces a roughly quadratic number of pairs. If only the clusters
    are needed, `jaccard_groups` avoids that cost.
    """
    join = _PrefixJoin(
        _prepare_texts(docs, id_column, text_column), shingle_length, min_percent
    )
    singleton_postings = join.postings.selectExpr("*", "id AS component")
    members = join.members().toDF(id_column, "n_shingles", "representative")
    return SimilarPairs(
        members, join.verified(join.across_components(singleton_postings))
    )


def jaccard_groups(
    docs: DataFrame,
    shingle_length: int = 5,
    min_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's integer id, `n_shingles` and `component_id` (lowest connected id).

    A document's set holds every run of `shingle_length` words, or a single shingle of all its words
    if it has fewer. Two documents share an edge if their intersection is at least `min_percent` of
    their union (inclusive), and groups are the connected components. Sets are first compared with
    the most typical set of each prefix n-gram, which clusters near-duplicates without an all-pairs
    comparison. The remaining pairs are then checked unless they are already connected.

    Null, empty or blank texts have no n-grams and no edges. Texts are never truncated. Rows with a
    null id are dropped, and rows are deduplicated by id, keeping the greatest text. Empty input
    gives an empty result. Other columns are ignored, regardless of their names.
    """

    def build_groups() -> DataFrame:
        join = _PrefixJoin(
            _prepare_texts(docs, id_column, text_column), shingle_length, min_percent
        )
        seed_pairs = materialize(join.with_most_typical())
        seed_components = connected_components(join.verified(seed_pairs))
        labeled_postings = _with_component(join.postings, seed_components, "id")
        remaining_pairs = join.across_components(labeled_postings).join(
            seed_pairs, ["a", "b"], "left_anti"
        )
        edges = (
            join.verified(materialize(remaining_pairs))
            .select("a", "b")
            .union(seed_components)
        )
        labeled_members = _with_component(
            join.members(), connected_components(edges), "representative"
        )
        return labeled_members.drop("representative")

    with shuffle_files_freed(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, build_groups).toDF(
            id_column, "n_shingles", "component_id"
        )


def _prepare_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(column(id_column).cast("bigint"), utf8_bytes(text_column))
    return deduplicate_by_id(texts.toDF("id", "text"), "id", "text")


def _with_component(df: DataFrame, roots: DataFrame, node_column: str) -> DataFrame:
    joined = skew_join(
        df, roots.withColumnRenamed("node", node_column), node_column, "left"
    )
    return joined.selectExpr(*df.columns, f"coalesce(root, {node_column}) AS component")


class _PrefixJoin:
    """Sorted shingle sets of the texts that could match, with an inverted index of their prefixes.

    Each row of `postings` has an `id`, its set's `size`, one `gram`, the number of n-grams from
    that one onward (`rest`) and the size parities of their buckets.
    """

    def __init__(self, texts: DataFrame, shingle_length: int, min_percent: int) -> None:
        if shingle_length < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "an n-gram has at least one word, and a similarity is 1 to 100 percent"
            )
        self._percent = min_percent
        self._sizes = materialize(count_exclusive_shingles(texts, shingle_length))
        # N-grams exclusive to a text sort first. If they fill its prefix, it cannot match any other.
        eligible = self._sizes.where(
            f"size > 0 AND 100 * (size - own) >= {min_percent} * size"
        )
        hashed = materialize(
            _hash_shingles(prefilter(texts, eligible, ["id"]), shingle_length)
        )
        representatives = hashed.groupBy("digest").agg(
            F.min("id").alias("representative")
        )
        self._copies = materialize(
            skew_join(hashed.drop("grams"), representatives, "digest").select(
                "id", "representative"
            )
        )
        distinct_sets = hashed.join(
            self._copies.where("id = representative"), "id", "left_semi"
        )
        self._sets = materialize(_sort_shingles_by_frequency(distinct_sets))
        release(hashed)
        prefix_length = expr(
            f"greatest(0, size(shared) - ({min_percent} * size + 99) DIV 100 + 1)"
        )
        postings = arrow_udf(_prefix_postings, _POSTINGS_TYPE)("shared", prefix_length)
        self.postings = materialize(self._sets.select("id", "size", inline(postings)))

    def members(self) -> DataFrame:
        """Return every `id` with the `size` and `representative` of its set."""
        return self._sizes.join(self._copies, "id", "left").selectExpr(
            "id", "size", "coalesce(representative, id) AS representative"
        )

    def with_most_typical(self) -> DataFrame:
        """Return candidates that pair each n-gram's sets with the one having fewest rarer n-grams."""
        centres = self.postings.groupBy("gram").agg(
            min_by(struct("*"), expr("struct(size - rest, id)")).alias("y")
        )
        return self._candidates(
            skew_join(
                self.postings.selectExpr("gram", "struct(*) AS x"), centres, "gram"
            )
        )

    def across_components(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose postings differ in `component`.

        Members of an n-gram's largest component are never joined with each other.
        """
        gram_stats = (
            postings.groupBy("gram", "component")
            .agg(*exprs("count(*) AS members", "min(size) AS smallest"))
            .groupBy("gram")
            .agg(
                *exprs(
                    "max(struct(members, component)).component AS largest",
                    "min(smallest) AS smallest",
                    f"ceil((sum(members) - max(members)) / {TILE_SIDE}) AS tile_rows",
                    f"ceil(sum(members) / {TILE_SIDE}) AS tile_columns",
                )
            )
            .where("tile_rows > 0")
        )
        eligible = skew_join(postings, gram_stats, "gram").where(
            self._enough("rest", "size + smallest")
        )
        eligible = materialize(eligible)
        posting_struct = f"struct({', '.join(postings.columns)})"
        left_postings = eligible.where("component <> largest").selectExpr(
            "gram",
            "pmod(xxhash64(id), tile_rows) AS tile_row",
            "explode(sequence(0, tile_columns - 1)) AS tile_column",
            f"{posting_struct} AS x",
        )
        right_postings = eligible.selectExpr(
            "gram",
            "explode(sequence(0, tile_rows - 1)) AS tile_row",
            "pmod(xxhash64(id), tile_columns) AS tile_column",
            f"{posting_struct} AS y",
            "largest",
        )
        joined = left_postings.join(
            right_postings.hint("merge"), ["gram", "tile_row", "tile_column"]
        )
        return self._candidates(
            joined.where("y.component = largest OR x.component < y.component")
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their `intersection` and `union` sizes."""
        for side in "ab":
            sets = self._sets.toDF(side, f"{side}_size", f"{side}_shared")
            candidates = skew_join(candidates, sets.hint("merge"), side)
        overlap = "explode(array(bigint(size(array_intersect(a_shared, b_shared)))))"
        return (
            candidates.selectExpr(
                "a", "b", "a_size + b_size AS sizes", f"{overlap} AS intersection"
            )
            .where(self._enough("intersection", "sizes"))
            .selectExpr("a", "b", "intersection", "sizes - intersection AS union")
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs `a` < `b` whose postings `x` and `y` pass all three filters."""
        size_sum = "x.size + y.size"
        hamming_distance = " + ".join(
            f"bit_count(x.{word} ^ y.{word})" for word in _PARITY_WORDS
        )
        length_filter = (
            f"100 * least(x.size, y.size) >= {self._percent} * greatest(x.size, y.size)"
        )
        position_filter = self._enough("least(x.rest, y.rest)", size_sum)
        suffix_filter = self._enough(
            f"(x.rest + y.rest - ({hamming_distance})) DIV 2", size_sum
        )
        return (
            posting_pairs.where(
                f"x.id <> y.id AND {length_filter} AND {position_filter} AND {suffix_filter}"
            )
            .selectExpr("least(x.id, y.id) AS a", "greatest(x.id, y.id) AS b")
            .distinct()
        )

    def _enough(self, intersection: str, size_sum: str) -> str:
        """Build the SQL predicate for the Jaccard threshold from the overlap and summed set sizes."""
        return f"{100 + self._percent} * ({intersection}) >= {self._percent} * ({size_sum})"


def _hash_shingles(texts: DataFrame, shingle_length: int) -> DataFrame:
    def hash_text(text: bytes) -> tuple[bytes, np.ndarray]:
        grams = shingle_set(text, shingle_length)
        return hashlib.sha256(grams).digest(), grams

    schema = "digest binary, grams array<bigint>"
    return annotate(texts, col("text"), schema, lambda: hash_text).drop("text")


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's `size` and the n-grams `shared` with other sets, by ascending frequency."""
    exploded = sets.selectExpr(
        "id", "bigint(size(grams)) AS size", "explode(grams) AS gram"
    )
    gram_counts = exploded.groupBy("gram").count().where("count > 1")
    return (
        skew_join(exploded, gram_counts.hint("merge"), "gram")
        .groupBy("id", "size")
        .agg(expr("sort_array(collect_list(struct(count, gram))).gram AS shared"))
    )


def _prefix_postings(sets: pa.Array, prefix_lengths: pa.Array) -> pa.Array:
    grams = sets.flatten().to_numpy()
    lengths = prefix_lengths.to_numpy()
    offsets = sizes_to_offsets(sets.value_lengths().to_numpy())
    set_idx, positions = expand_indices(lengths)
    starts = offsets[set_idx] + positions
    ends = offsets[set_idx + 1]
    fields = {"gram": grams[starts], "rest": ends - starts}
    word_idx = (grams >> 62 & 3).astype(np.int8)
    bit_masks = 1 << (grams >> 56 & 63)
    for i, name in enumerate(_PARITY_WORDS):
        cumulative_xor = np.bitwise_xor.accumulate(
            np.append(0, bit_masks * (word_idx == i))
        )
        fields[name] = cumulative_xor[starts] ^ cumulative_xor[ends]
    postings = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(lengths), pa.int32()), postings
    )
