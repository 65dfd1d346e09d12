"""Search texts for any number of known raw values, without shuffling the texts or the values.

Values are hashed map-side. Texts are also searched map-side, by checking rolling hashes against a
Bloom filter of the value hashes. Candidate matches are then joined to the values on SHA-256, so
the result is exact and no raw value is shuffled, broadcast or collected. Hashes of short strings
can be brute-forced, though, so call this within `storage.temporary_tables`.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline

from seepwatch.functions.masks import merge_byte_ranges, redact_spans
from seepwatch.functions.rolling import (
    CANDIDATES_TYPE,
    WORD_SHIFT,
    BloomFilter,
    marks_of,
)
from seepwatch.functions.sql import exprs, evaluate_once
from seepwatch.operators.joins import skew_join, split_by_keys
from seepwatch.storage import materialize

# Maximum Bloom filter size in words (64 MB), with a false positive rate under 1%. If the value
# hashes exceed one filter's capacity, the texts are searched once per filter.
MAX_FILTER_WORDS = 1 << 23
MARKS_PER_WORD = 4


def with_value_signature(df: DataFrame) -> DataFrame:
    """Replace the raw `value` with its `digest`, byte `length` and rolling hashes (`marks`)."""
    rolling_hashes = arrow_udf(marks_of, "array<bigint>")(col("value").cast("binary"))
    return df.withColumn("marks", rolling_hashes).selectExpr(
        "* EXCEPT (value)",
        "unhex(sha2(value, 256)) AS digest",
        "octet_length(value) AS length",
    )


class KnownValues:
    """A searchable set of values from `with_value_signature`, excluding null and empty ones."""

    def __init__(self, signatures: DataFrame) -> None:
        non_empty = signatures.where("length > 0").select("digest", "length", "marks")
        self._values = materialize(non_empty.dropDuplicates(["digest"]))
        stats = self._values.selectExpr("sum(size(marks))", "max(length)").first()
        hash_count, self.longest = (stat or 1 for stat in stats)
        self._filters = -(-hash_count // (MARKS_PER_WORD * MAX_FILTER_WORDS))
        self._words = min(1 << hash_count.bit_length(), MAX_FILTER_WORDS)
        self._sieve = lru_cache(1)(self._build_sieve)

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Return one row per value found in each `text`, with its `digest`, `length` and `starts`.

        Positions are zero-based byte offsets. Matches can occur within words, span lines and
        overlap. The other columns of `texts` are preserved.
        """
        results = (
            self._search(texts, filter_index) for filter_index in range(self._filters)
        )
        return reduce(DataFrame.union, results)

    def redact(self, texts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replace each merged span in `text` with REDACTED; add `values_found` and `span_count`.

        `key` must be unique and non-null. Texts without a known value bypass the shuffle.
        """
        ranges = (
            "transform(starts, start -> struct(start AS start, start + length AS stop))"
        )
        matches = materialize(
            self.occurrences(texts.select(*key, "text"))
            .groupBy(*key)
            .agg(
                *exprs(
                    "count(*) AS values_found",
                    f"flatten(collect_list({ranges})) AS ranges",
                )
            )
            .selectExpr(
                "* EXCEPT (ranges)",
                f"{evaluate_once(merge_byte_ranges('ranges'))} AS spans",
            )
        )
        candidate_df, clean_df = split_by_keys(texts, matches, key)
        redacted_df = candidate_df.join(matches, list(key), "left").selectExpr(
            "* EXCEPT (text, spans)",
            f"nvl2(spans, {redact_spans('text', 'spans')}, text) AS text",
            "bigint(array_size(spans)) AS span_count",
        )
        combined_df = clean_df.unionByName(redacted_df, allowMissingColumns=True)
        return combined_df.fillna({"values_found": 0, "span_count": 0})

    def _in_filter(self, filter_index: int) -> DataFrame:
        return self._values.where(
            f"pmod(xxhash64(digest), {self._filters}) = {filter_index}"
        )

    def _build_sieve(self, filter_index: int) -> BloomFilter:
        values = self._in_filter(filter_index)
        bitmask = " | ".join(
            f"shiftleft(1L, int(mark >> {n} & 63))" for n in range(0, WORD_SHIFT, 6)
        )
        nonzero_words = (
            values.selectExpr("explode(marks) AS mark")
            .groupBy(*exprs(f"int(mark >> {WORD_SHIFT} & {self._words - 1}) AS place"))
            .agg(*exprs(f"bit_or({bitmask}) AS bits"))
            .toArrow()
        )
        words = np.zeros(self._words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        # Safe to collect: n distinct lengths require at least n^2 / 2 bytes of values.
        lengths = values.select("length").distinct().toArrow()["length"].to_pylist()
        return BloomFilter(words, sorted(lengths))

    def _search(self, texts: DataFrame, filter_index: int) -> DataFrame:
        bloom_filter = self._sieve(filter_index)
        digests = self._in_filter(filter_index).select("digest")
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(
            (bloom_filter.words, bloom_filter.lengths)
        )

        @arrow_udf(CANDIDATES_TYPE)
        def find_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return BloomFilter(*broadcast_filter.value).candidates(batches)

        candidate_df = texts.select(
            "*", inline(find_candidates(col("text").cast("binary")))
        ).drop("text")
        matches = materialize(skew_join(candidate_df, digests, "digest", "left_semi"))
        broadcast_filter.destroy()
        return matches
