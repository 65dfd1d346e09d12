"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Candidates are
generated by joining on Golay keys, then verified by distance.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seepwatch.llm import golay
from seepwatch.llm.frames import (
    annotate,
    column,
    deduplicate_by_id,
    utf8_bytes,
    without,
)
from seepwatch.operators.components import connected_components
from seepwatch.operators.joins import skew_join
from seepwatch.storage import materialize

SEED = 42
# Buckets with more fingerprints than this are linked without a pairwise self-join.
CROWD = 16
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_length: int) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `shingle_length` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_length, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted)),
            itertools.repeat(SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id` (its component's minimum id).

    Documents are linked transitively when their fingerprints differ in at most `max_distance` bits.
    Null and empty texts have fingerprint 0 and are linked like any others. Rows with a null id are
    excluded, and rows sharing an id are deduplicated to the one with the greatest text. Texts are
    never truncated. Empty input gives empty output, and other columns are ignored regardless of
    their names.

    A distance of two bits is strict: it covers case and whitespace changes, and edits to about 1%
    of the shingles. Use `jaccard.jaccard_groups` to find more heavily edited duplicates.
    """
    if shingle_length < 1 or not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"shingles need a word, and distances go from 0 to {golay.MAX_DISTANCE}"
        )
    texts = docs.select(column(id_column), utf8_bytes(text_column)).toDF("id", "text")
    hashed = annotate(
        deduplicate_by_id(texts, "id", "text"),
        col("text"),
        "fingerprint bigint",
        lambda: lambda text: (fingerprint(text, shingle_length),),
    )
    doc_fingerprints = materialize(hashed.drop("text"))
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    )
    edges = _find_candidate_edges(nodes).where(
        f"bit_count(difference) <= {max_distance}"
    )
    components = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return skew_join(doc_fingerprints, components, "fingerprint").select(
        col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id from each group found by `find_near_duplicate_groups`.

    All columns are preserved. Rows with a null id belong to no group and are kept.
    """
    unique_docs = deduplicate_by_id(docs, id_column, text_column)
    texts = unique_docs.select(column(id_column), column(text_column)).toDF(
        "doc_id", "text"
    )
    duplicates = find_near_duplicate_groups(texts, shingle_length, max_distance).where(
        "doc_id <> component_id"
    )
    deduplicated = without(unique_docs, column(id_column), duplicates.select("doc_id"))
    return deduplicated.union(docs.where(column(id_column).isNull()))


def _find_candidate_edges(nodes: DataFrame) -> DataFrame:
    """Return candidate edges that connect all fingerprints within Hamming distance 2.

    Each edge has endpoints `a` and `b`, and the XOR of their fingerprints as `difference`.
    """
    error_table = golay.build_error_table()

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = golay.fuzzy_keys(
                batch["fingerprint"].to_numpy(), error_table
            )
            yield batch.take(row_indices).append_column("key", pa.array(keys))

    keyed = nodes.mapInArrow(
        add_keys, nodes.selectExpr("*", "bigint(NULL) AS key").schema
    )
    bucket_sizes = keyed.groupBy("key").count().where("count > 1")
    candidates = materialize(skew_join(keyed, bucket_sizes, "key"))
    small_buckets = candidates.where(f"count <= {CROWD}")
    pairs = (
        small_buckets.selectExpr("key", "node AS a", "fingerprint")
        .join(
            small_buckets.selectExpr("key", "node AS b", "fingerprint AS other"), "key"
        )
        .where("a < b")
        .selectExpr("a", "b", "fingerprint ^ other AS difference")
    )
    dense_nodes = (
        candidates.where(f"count > {CROWD}").select("fingerprint", "node").distinct()
    )
    return pairs.union(_link_dense_buckets(dense_nodes))


def _link_dense_buckets(nodes: DataFrame) -> DataFrame:
    """Link nearby fingerprints in time linear in the number of fingerprints.

    Two fingerprints are within two bits if and only if some midpoint is within one bit of both, and
    each midpoint has at most 65 such neighbors. They are linked to the midpoint if it is itself one
    of the fingerprints, and otherwise to the neighbor with the minimum node id.
    """
    bit_masks = ", ".join(f"shiftleft(1L, {bit})" for bit in range(64))
    neighbor_expr = "struct(flip <> 0 AS is_aside, node, fingerprint)"
    edges_expr = """transform(slice(around, 2, 64), other -> struct(
        around[0].node AS a,
        other.node AS b,
        around[0].fingerprint ^ other.fingerprint AS difference))"""
    return (
        nodes.selectExpr("*", f"explode(array(0L, {bit_masks})) AS flip")
        .groupBy(expr("fingerprint ^ flip AS midpoint"))
        .agg(expr(f"sort_array(collect_list({neighbor_expr})) AS around"))
        .selectExpr(f"inline({edges_expr})")
    )
