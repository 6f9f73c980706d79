"""Exact maximum inner product search, pruned by vector norms and by partial inner products in the SVD basis.

Query blocks are cogrouped with candidate shards, both of bounded size. Each task scans its candidates in descending
order of norm. By the Cauchy-Schwarz inequality, a query can stop early once the product of the norms falls below its
k-th best score, and a pair can be pruned if its inner product over the leading singular directions plus the product of
the residual norms does (Li et al., "FEXIPRO", 2017). The remaining pairs are scored exactly on the original vectors.
"""

from __future__ import annotations

import math
import operator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    format_string,
    lit,
    raise_error,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from carequeue.functions.columns import ColumnOrName
from carequeue.llm.rows import deduplicate_by_id
from carequeue.llm.tasks import configure_workers
from carequeue.llm.vectors import as_matrix, is_finite, max_dimension
from carequeue.operators.ranking import top_n_per_key
from carequeue.operators.tiles import assign_tile
from carequeue.session import get_shuffle_partitions

# Fraction of the candidates' total squared norm captured by the leading singular directions.
_LEADING_ENERGY = 0.8
# Number of candidates scanned between updates of the per-query score thresholds.
_STRIDE = 256
_SCORING_BATCH_SIZE = 1 << 12
# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_MARGIN = 1e-9
# Saturation value: with the appropriate sign, it represents any integer that overflows a long.
_LONG_MAX = 2**63 - 1


class _RotatedVectors(NamedTuple):
    """Vector norms (``lengths``) and rows whose inner products upper-bound those of the vectors (``bounds``)."""

    lengths: np.ndarray
    bounds: np.ndarray


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a long, saturating on overflow. Null if not finite."""
    return when(
        is_finite(vector),
        transform(vector, lambda component: floor(component.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 10,
    skip_own_id: bool = True,
    block_queries: int = 4096,
    shard_candidates: int = 16384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``count`` top candidates per query as ``query_id``, ``rank``, the id column and ``score``.

    Ties are broken by the smaller id. Scores are exact integers if both inputs are integral, and doubles otherwise.
    Shorter vectors are zero-padded. Rows with a null id are dropped, as are vectors that are null or contain a null or
    non-finite component. All other vectors are searched regardless of magnitude, and the search fails only if a
    returned score overflows its type. Rows are deduplicated by id, keeping the greatest vector. Extra columns are
    ignored, and the result is empty if either input is.
    """
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    splits = {
        "block": num_blocks,
        "shard": math.ceil(
            max(num_cores / num_blocks, candidates.count() / shard_candidates)
        ),
    }
    num_partitions = min(
        math.prod(splits.values()), get_shuffle_partitions(candidates.sparkSession)
    )

    def replicate_and_group(
        rows: DataFrame, split_key: str, replica_key: str
    ) -> GroupedData:
        vectors = _filter_valid_vectors(
            rows.select(id_column, vector_column), score_type
        )
        replica_id = explode(
            sequence(lit(0).cast("long"), lit(splits[replica_key] - 1))
        )
        keyed = vectors.select(
            "*",
            assign_tile("id", lit(splits[split_key])).alias(split_key),
            replica_id.alias(replica_key),
        )
        return keyed.repartition(num_partitions, *splits).groupBy(*splits)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, count, skip_own_id)

    configure_workers(candidates.sparkSession)
    cogrouped = replicate_and_group(queries, "block", "shard").cogroup(
        replicate_and_group(candidates, "shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        search, f"query_id long, id long, score {score_type}"
    )
    top_k = top_n_per_key(
        shard_results, ["query_id"], [desc("score"), "id"], count, "rank"
    )
    overflow_error = raise_error(
        format_string(f"the score of %d and %d is no {score_type}", "query_id", "id")
    )
    in_range = F.abs("score") < (_LONG_MAX if score_type == "long" else math.inf)
    score = when(in_range, col("score")).otherwise(overflow_error)
    return top_k.select(
        "query_id", "rank", col("id").alias(id_column), score.alias("score")
    )


@np.errstate(over="ignore", invalid="ignore")
def search_shard(
    block: pa.Table, shard: pa.Table, count: int, skip_own_id: bool
) -> pa.Table:
    """Return the top ``count`` candidates in a shard for each query in a block. Both have ``id`` and ``vector``."""
    dimension = max_dimension(block["vector"], shard["vector"])
    queries = as_matrix(block["vector"], dimension)
    candidates = as_matrix(shard["vector"], dimension)
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    query_svd, candidate_svd = _rotate_to_svd_basis(queries, candidates)
    by_norm_desc = np.lexsort((candidate_ids, -candidate_svd.lengths))

    thresholds = np.full(len(queries), -np.inf)
    top_rows = np.empty(0, np.intp)
    top_ids = np.empty(0, np.int64)
    top_scores = np.empty(0, candidates.dtype)
    for start in range(0, len(candidates), _STRIDE):
        batch = by_norm_desc[start : start + _STRIDE]
        # An overflowed bound may be NaN, in which case it must not prune anything.
        active = np.flatnonzero(
            ~(
                query_svd.lengths * candidate_svd.lengths[batch[0]] * (1 + _MARGIN)
                < thresholds
            )
        )
        if not len(active):
            break
        rows, columns = np.nonzero(
            ~(
                query_svd.bounds[active] @ candidate_svd.bounds[batch].T
                < thresholds[active, None]
            )
        )
        rows, columns = active[rows], batch[columns]
        scores = _exact_scores(queries, candidates, rows, columns)
        if scores.dtype == np.int64:
            may_overflow = np.flatnonzero(
                query_svd.lengths[rows] * candidate_svd.lengths[columns] > _LONG_MAX / 2
            )
            scores[may_overflow] = [
                _arbitrary_precision_score(queries[rows[i]], candidates[columns[i]])
                for i in may_overflow
            ]
        else:
            scores[np.isnan(scores)] = math.inf
        eligible = (scores >= thresholds[rows]) & ~(
            skip_own_id & (query_ids[rows] == candidate_ids[columns])
        )

        top_rows = np.append(top_rows, rows[eligible])
        top_ids = np.append(top_ids, candidate_ids[columns[eligible]])
        top_scores = np.append(top_scores, scores[eligible])
        order = np.lexsort((top_ids, -top_scores, top_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            top_rows[order], top_rows[order]
        )
        top_k = order[ranks < count]
        kth_best = order[ranks == count - 1]
        thresholds[top_rows[kth_best]] = top_scores[kth_best]
        top_rows = top_rows[top_k]
        top_ids = top_ids[top_k]
        top_scores = top_scores[top_k]
    return pa.table(
        {"query_id": query_ids[top_rows], "id": top_ids, "score": top_scores}
    )


def _filter_valid_vectors(rows: DataFrame, number: str) -> DataFrame:
    rows = rows.toDF("id", "vector").select(
        col("id").cast("long"), col("vector").cast(f"array<{number}>")
    )
    return deduplicate_by_id(rows, "id", "vector").filter(is_finite("vector"))


def _rotate_to_svd_basis(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[_RotatedVectors, _RotatedVectors]:
    """Rotate both inputs into the basis of the candidates' singular vectors, which preserves inner products."""
    scaled = candidates / (np.abs(candidates).max(initial=0) or 1)
    _, energies, basis = np.linalg.svd(scaled.T @ scaled)
    num_leading = (
        np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum()) + 1
    )

    def rotate(vectors: np.ndarray) -> _RotatedVectors:
        rotated = vectors @ basis.T
        norms = np.linalg.norm(vectors, axis=1)
        residual_norms = np.linalg.norm(rotated[:, num_leading:], axis=1)
        return _RotatedVectors(
            norms,
            np.column_stack(
                [rotated[:, :num_leading], residual_norms, math.sqrt(_MARGIN) * norms]
            ),
        )

    return rotate(queries), rotate(candidates)


def _exact_scores(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), candidates.dtype)
    for start in range(0, len(rows), _SCORING_BATCH_SIZE):
        batch = slice(start, start + _SCORING_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], candidates[columns[batch]]
        )
    return scores


def _arbitrary_precision_score(query: np.ndarray, candidate: np.ndarray) -> int:
    """Compute a score with Python integers to avoid overflow. A saturated component may represent a larger value."""
    left, right = (
        [value << 64 * (abs(value) >= _LONG_MAX) for value in vector.tolist()]
        for vector in (query, candidate)
    )
    return max(-_LONG_MAX, min(_LONG_MAX, sum(map(operator.mul, left, right))))
