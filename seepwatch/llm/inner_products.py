"""Exact top-k inner product search with pruning (based on Teflioudi et al. and Li et al.).

Candidates are scanned in descending norm order, so a query terminates once the product of the norms
falls below its k-th best score. Until then, a pair is fully scored only if it passes a cheaper
upper bound check. All vectors are rotated onto the candidates' singular vectors, which concentrates
the inner product in the leading dimensions; Cauchy-Schwarz bounds the rest by the residual norms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import IntegralType

from seepwatch.functions.sql import exprs, literal
from seepwatch.llm.arrays import expand_indices, sizes_to_offsets
from seepwatch.llm.frames import column, deduplicate_by_id
from seepwatch.operators.ordering import with_row_index
from seepwatch.storage import materialize

# Fraction of the candidates' total squared norm captured by the leading dimensions.
_LEADING_ENERGY = 0.8
# Bounds are widened by this fraction of the norm product, well above any rounding error.
_TOLERANCE = 1e-9
_QUERIES_AT_ONCE = 512
_CANDIDATES_AT_ONCE = 1024
_CELLS_AT_ONCE = 1 << 18
# Maximum number of norm bounds. Adjacent blocks share a bound to stay within this limit.
MAX_LENGTH_BOUNDS = 1024


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    exclude_own_id: bool = True,
    block_cells: int = 1 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, candidate id and `score`.

    Ranks start at 1, and ties go to the smaller integer id. Scores are exact integers if both
    inputs hold integers, and doubles otherwise. Queries and candidates are compared in blocks of
    about `block_cells` values. The candidates with the largest norms are scored first, and their
    scores determine which remaining blocks each query must search.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. The result is
    empty if either input is empty. An integer score that overflows 64 bits raises an error.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        df.select(column(id_column).cast("bigint"), column(vector_column)).toDF(
            "id", "vector"
        )
        for df in (queries, candidates)
    ]
    element_types = [df.schema["vector"].dataType.elementType for df in inputs]
    score_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries = materialize(_prepare_vectors(inputs[0], score_type))
    candidates = with_row_index(
        _prepare_vectors(inputs[1], score_type), [desc("norm"), "id"], "place"
    )
    shape_exprs = ["count(*)", "coalesce(max(size(vector)), 0)"]
    query_count, query_width = queries.selectExpr(*shape_exprs).first()
    candidate_count, candidate_width = candidates.selectExpr(*shape_exprs).first()
    width = max(query_width, candidate_width, 1)
    rows_per_block = max(block_cells // width, 1)
    candidates = candidates.selectExpr("*", f"place DIV {rows_per_block} AS block")
    num_query_groups = query_count // rows_per_block + 1
    num_blocks = math.ceil(candidate_count / rows_per_block)
    search = _BlockSearch(k, exclude_own_id, *_compute_rotation(candidates, width))

    def search_blocks(probes: DataFrame, blocks: DataFrame) -> DataFrame:
        tiles = probes.groupBy("party", "block").cogroup(
            blocks.groupBy("party", "block")
        )
        schema = f"query_id bigint, id bigint, score {score_type}"
        return tiles.applyInArrow(
            lambda query_group, block: search.tile(query_group, block), schema
        )

    initial_probes = queries.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_query_groups}) AS party",
        "0L AS block",
        "double('-inf') AS floor",
    )
    first_block = candidates.where(f"place < {rows_per_block}").selectExpr(
        "*", f"explode(sequence(0L, {num_query_groups - 1})) AS party"
    )
    matches = materialize(search_blocks(initial_probes, first_block))
    if num_blocks > 1:
        thresholds = matches.groupBy(col("query_id").alias("id")).agg(
            expr(f"if(count(*) < {k}, double('-inf'), min(score)) AS floor")
        )
        active_queries = _with_block_counts(
            queries.join(thresholds, "id", "left"), candidates, num_blocks
        )
        matches = matches.union(
            search_blocks(*_further_visits(active_queries, candidates, rows_per_block))
        )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank"
    )
    ranked = matches.select(*exprs("query_id", rank_expr), "id", "score")
    return ranked.where(f"rank <= {k}").toDF("query_id", "rank", id_column, "score")


def _prepare_vectors(df: DataFrame, kind: str) -> DataFrame:
    finite = df.where(
        "forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return deduplicate_by_id(finite, "id", "vector").selectExpr(
        "id",
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x))) AS norm",
        f"CAST(vector AS array<{kind}>) AS vector",
    )


def _with_block_counts(
    queries: DataFrame, candidates: DataFrame, blocks: int
) -> DataFrame:
    """Count the `blocks` that could meet each query's threshold; keep queries with more than one."""
    blocks_per_bound = blocks // MAX_LENGTH_BOUNDS + 1
    max_norms = (
        candidates.groupBy(expr(f"block DIV {blocks_per_bound}")).max("norm").collect()
    )
    bounds = ", ".join(literal(norm * (1 + _TOLERANCE)) for _, norm in max_norms)
    # Norms never increase from block to block, so the eligible blocks always form a prefix.
    eligible_bounds = f"filter(CAST(array({bounds}) AS array<double>), bound -> bound * norm >= floor)"
    return (
        queries.selectExpr(
            "* EXCEPT (floor)", "coalesce(floor, double('-inf')) AS floor"
        )
        .selectExpr(
            "*",
            f"least({blocks_per_bound}L * size({eligible_bounds}), {blocks}) AS blocks",
        )
        .where("blocks > 1")
    )


def _further_visits(
    queries: DataFrame, candidates: DataFrame, party_size: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries per remaining eligible `block`, and blocks per query group (`party`).

    Queries with similar block counts are grouped, so low-norm blocks go to few groups, if any.
    """
    indexed = with_row_index(queries, ["blocks", "id"], "seat")
    indexed = indexed.selectExpr("* EXCEPT (seat)", f"seat DIV {party_size} AS party")
    block_expr = "explode(sequence(1L, blocks - 1)) AS block"
    block_counts = materialize(
        indexed.groupBy("party").agg(F.max("blocks").alias("blocks"))
    )
    max_blocks = block_counts.selectExpr("coalesce(max(blocks), 0)").first()[0]
    eligible = candidates.where(f"block > 0 AND block < {max_blocks}")
    probes = indexed.selectExpr("* EXCEPT (blocks)", block_expr)
    return probes, eligible.join(block_counts.selectExpr("party", block_expr), "block")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[expand_indices(pc.list_value_length(vectors).to_numpy())] = values
    return matrix


def _compute_rotation(candidates: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors (via the Gram matrix) and the leading dimension count."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], width).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partials = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, part double"
    )
    sums = partials.groupBy("cell").sum("part").toArrow()
    gram = np.zeros(width * width)
    gram[sums[0].to_numpy()] = sums[1].to_numpy()
    rotation, energy, _ = np.linalg.svd(gram.reshape(width, width), hermitian=True)
    return (
        rotation,
        int(np.searchsorted(np.cumsum(energy), _LEADING_ENERGY * energy.sum())) + 1,
    )


@dataclass(frozen=True)
class _BoundedVectors:
    """Vectors with reduced forms (`outlines`) whose inner products upper-bound the exact ones."""

    ids: np.ndarray
    norms: np.ndarray
    values: np.ndarray
    outlines: np.ndarray


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search over one candidate block for one group of queries."""

    k: int
    exclude_own_id: bool
    rotation: np.ndarray
    leading: int

    def tile(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        """Return each query's top `k` candidates that meet its score threshold (`floor`)."""
        candidates = self._vectors(block.sort_by("place"))
        results = [(*np.empty((2, 0), np.int64), np.empty(0, candidates.values.dtype))]
        for batch in queries.combine_chunks().to_batches(_QUERIES_AT_ONCE):
            thresholds = batch["floor"].to_numpy().copy()
            results.append(self._scan(self._vectors(batch), thresholds, candidates))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
        )

    def _vectors(self, batch: pa.Table | pa.RecordBatch) -> _BoundedVectors:
        values = _to_matrix(batch["vector"], len(self.rotation))
        norms = batch["norm"].to_numpy()
        rotated = values.astype(float) @ self.rotation
        residuals = np.linalg.norm(rotated[:, self.leading :], axis=1)
        reduced = np.column_stack(
            [rotated[:, : self.leading], residuals, norms * _TOLERANCE**0.5]
        )
        return _BoundedVectors(batch["id"].to_numpy(), norms, values, reduced)

    def _scan(
        self,
        queries: _BoundedVectors,
        thresholds: np.ndarray,
        candidates: _BoundedVectors,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, ids = np.empty((2, 0), np.int64)
        scores = np.empty(0, candidates.values.dtype)
        # Start with small steps, because nothing can be pruned until the thresholds increase.
        start, step = 0, 4 * self.k
        while start < len(candidates.ids):
            active = np.flatnonzero(
                queries.norms * candidates.norms[start] * (1 + _TOLERANCE) >= thresholds
            )
            if not len(active):
                break
            bounds = (
                queries.outlines[active] @ candidates.outlines[start : start + step].T
            )
            query_idx, candidate_idx = np.nonzero(bounds >= thresholds[active, None])
            query_idx = active[query_idx]
            candidate_idx = start + candidate_idx
            if self.exclude_own_id:
                ids_differ = queries.ids[query_idx] != candidates.ids[candidate_idx]
                query_idx = query_idx[ids_differ]
                candidate_idx = candidate_idx[ids_differ]
            products = _products(queries, query_idx, candidates, candidate_idx)
            meets_threshold = products >= thresholds[query_idx]

            rows = np.concatenate([rows, query_idx[meets_threshold]])
            ids = np.concatenate([ids, candidates.ids[candidate_idx[meets_threshold]]])
            scores = np.concatenate([scores, products[meets_threshold]])
            order = np.lexsort((ids, -scores, rows))
            ranks = (
                np.arange(len(order)) - sizes_to_offsets(np.bincount(rows))[rows[order]]
            )
            kth = order[ranks == self.k - 1]
            top_k = order[ranks < self.k]
            thresholds[rows[kth]] = scores[kth]
            rows = rows[top_k]
            ids = ids[top_k]
            scores = scores[top_k]
            start = start + step
            step = min(2 * step, _CANDIDATES_AT_ONCE)
        return queries.ids[rows], ids, scores


def _products(
    left: _BoundedVectors,
    left_rows: np.ndarray,
    right: _BoundedVectors,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each pair of rows, preserving the input dtype."""
    products = np.empty(len(left_rows), right.values.dtype)
    bounds = left.norms[left_rows] * right.norms[right_rows]
    may_overflow = products.dtype == np.int64 and bounds.max(initial=0) > 2.0**62
    step = _CELLS_AT_ONCE // left.values.shape[1] + 1
    for start in range(0, len(products), step):
        chunk = slice(start, start + step)
        pairs = left.values[left_rows[chunk]], right.values[right_rows[chunk]]
        if (
            may_overflow
            and np.abs(np.einsum("ij,ij->i", *pairs, dtype=float)).max() >= 2.0**63
        ):
            raise OverflowError("an inner product does not fit into 64 bits")
        products[chunk] = np.einsum("ij,ij->i", *pairs)
    return products
