"""Near-duplicate detection for embeddings within spherical k-means cells (Abbas et al., "SemDeDup", 2023).

Each vector is assigned to several of its nearest cells, so pairs near a cell boundary are still compared. Identical
vectors are deduplicated first, and large cells are split into tiles, with one matrix product per tile pair. Each tile
pair emits only per-vector link counts and connected components, never the linked pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.llm.rows import deduplicate_by_id, sample_ids, smallest_connected, store
from carequeue.llm.tasks import configure_workers
from carequeue.llm.vectors import as_unit_vectors, as_matrix, is_finite
from carequeue.operators.graphs import with_component
from carequeue.operators.joins import join_summary
from carequeue.operators.tiles import TILE_PAIR_COLUMNS, in_tile_pairs, assign_tile
from carequeue.session import get_shuffle_partitions

_MIN_SAMPLES_PER_CELL = 8
_ROWS_PER_BLOCK = 1024
_PRODUCTS_PER_BLOCK = 1 << 19
# A vector is shuffled once per tile in its cell, so once every task has a tile pair, tiles grow by up to this factor.
_TILE_GROWTH = 64


@dataclass(frozen=True)
class CellIndex:
    """Configuration of the k-means index that determines which vectors are compared.

    Attributes:
        cells: Number of cells. Defaults to the square root of the distinct vector count, capped by the sample size.
        probes: Number of cells each vector is assigned to. Higher values improve recall near the threshold.
        sample_vectors: Maximum number of vectors used to fit the centroids. All vectors are assigned and compared.
        iterations: Number of k-means iterations.
        tile_vectors: Cell size above which a cell is split into tiles. Does not affect the result.
    """

    cells: int | None = None
    probes: int = 5
    sample_vectors: int = 32768
    iterations: int = 10
    tile_vectors: int = 256


def find_semantic_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    index: CellIndex = CellIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors that share a label and a cell and have a double-precision cosine similarity >= ``threshold``.

    Returns one row per id with ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether that is its own id). A vector has no links if its label is null, or if it is null, zero or contains a null
    or non-finite component. Shorter vectors are zero-padded. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the greatest vector and label. Extra columns are ignored, and empty input gives no rows.
    """
    vectors = _prepare_vectors(embeddings, id_column, vector_column, label_column)
    valid = _filter_valid_vectors(vectors)
    distinct = valid.groupBy("label", "vector").agg(
        *alias_columns(first=F.min("id"), copies=F.count("*"))
    )
    distinct = store(distinct, "distinct-vectors")
    tile_links = store(
        _compare_within_cells(_assign_cells(distinct, index), threshold, index),
        "vector-links",
    )
    components = smallest_connected(
        tile_links.select(*alias_columns(a="first", b="root"))
    )
    link_counts = tile_links.groupBy("first").agg(F.sum("links").alias("links"))

    exact_duplicates = valid.join(
        distinct.filter(col("copies") > 1), ["label", "vector"]
    ).select("id", "first", "copies")
    result = (
        vectors.select("id")
        .join(exact_duplicates, "id", "left")
        .withColumn("first", coalesce("first", "id"))
    )
    result = join_summary(
        result, with_component(link_counts, components, "first"), ["first"], "left"
    )
    component = coalesce("component", "first")
    n_links = null_as_zero("links") + null_as_zero(col("copies") - 1)
    return result.select(
        col("id").alias(id_column),
        *alias_columns(
            n_links=n_links, component_id=component, kept=col("id") == component
        ),
    )


def estimate_link_recall(
    embeddings: DataFrame,
    duplicates: DataFrame,
    threshold: float = 0.93,
    sample_vectors: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> float:
    """Estimate the link recall of ``duplicates`` on a sample of up to ``sample_vectors`` vectors.

    True links are counted by brute-force comparison of the sample with every vector. Returns 1 if there are none.
    """
    vectors = _filter_valid_vectors(
        _prepare_vectors(embeddings, id_column, vector_column, label_column)
    )
    vectors = vectors.withColumn("label", xxhash64("label"))
    sample = store(_sample_vectors(vectors, "id", sample_vectors), "recall-sample")
    broadcast_sample = embeddings.sparkSession.sparkContext.broadcast(sample.toArrow())

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_table = broadcast_sample.value
        for block in (
            batch.slice(i, _ROWS_PER_BLOCK)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BLOCK)
        ):
            is_linked = _cosine_similarities(sample_table, block) >= threshold
            is_linked &= (
                sample_table["label"].to_numpy()[:, None] == block["label"].to_numpy()
            )
            is_linked &= (
                sample_table["id"].to_numpy()[:, None] != block["id"].to_numpy()
            )
            yield pa.record_batch({"links": [np.count_nonzero(is_linked)]})

    configure_workers(embeddings.sparkSession)
    true_link_count = (
        vectors.mapInArrow(count_links, "links long").agg(F.sum("links")).first()[0]
    )
    sample_results = duplicates.join(
        sample.select(col("id").alias(id_column)), id_column, "left_semi"
    )
    return (
        sample_results.agg(null_as_zero(F.sum("n_links"))).first()[0] / true_link_count
        if true_link_count
        else 1.0
    )


def fit_centroids(
    unit_vectors: np.ndarray, num_cells: int, iterations: int
) -> np.ndarray:
    """Run spherical k-means on unit vectors. An empty cell keeps its previous centroid."""
    centroids = unit_vectors[
        np.random.default_rng(0).permutation(len(unit_vectors))[:num_cells]
    ]
    for _ in range(iterations if len(unit_vectors) else 0):
        nearest = _find_nearest_cells(unit_vectors, centroids, 1).ravel()
        sums = np.column_stack(
            [np.bincount(nearest, values, len(centroids)) for values in unit_vectors.T]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _prepare_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    columns = alias_columns(
        id=col(id_column).cast("long"),
        vector=vector_column,
        label=label_column or lit("any"),
    )
    return deduplicate_by_id(embeddings.select(*columns), "id", "vector", "label")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite_nonzero = is_finite("vector") & exists(
        "vector", lambda component: component != 0
    )
    return vectors.filter(col("label").isNotNull() & is_finite_nonzero)


def _sample_vectors(vectors: DataFrame, id_column: str, size: int) -> DataFrame:
    return vectors.join(broadcast(sample_ids(vectors, id_column, size)), id_column)


def _assign_cells(distinct: DataFrame, index: CellIndex) -> DataFrame:
    sample = (
        _sample_vectors(
            distinct.select("first", "vector"), "first", index.sample_vectors
        )
        .toArrow()
        .sort_by("first")
    )
    num_cells = (
        index.cells
        or min(math.isqrt(distinct.count()), len(sample) // _MIN_SAMPLES_PER_CELL) + 1
    )
    centroids = fit_centroids(
        as_unit_vectors(sample["vector"]), num_cells, index.iterations
    )
    broadcast_centroids = distinct.sparkSession.sparkContext.broadcast(centroids)

    def assign(vectors: pa.Array) -> pa.Array:
        dim = broadcast_centroids.value.shape[1]
        nearest = _find_nearest_cells(
            as_unit_vectors(vectors, dim)[:, :dim],
            broadcast_centroids.value,
            index.probes,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(nearest) + 1) * nearest.shape[1], nearest.ravel()
        )

    configure_workers(distinct.sparkSession)
    return store(
        distinct.withColumn("cells", arrow_udf(assign, "array<int>")("vector")),
        "vector-cells",
    )


def _find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = np.empty((len(unit_vectors), min(count, len(centroids))), np.int32)
    for start in range(0, len(unit_vectors), _ROWS_PER_BLOCK):
        distances = -unit_vectors[start : start + _ROWS_PER_BLOCK] @ centroids.T
        nearest[start : start + _ROWS_PER_BLOCK] = np.argpartition(
            distances, nearest.shape[1] - 1
        )[:, :count]
    return nearest


def _compare_within_cells(
    assigned: DataFrame, threshold: float, index: CellIndex
) -> DataFrame:
    cell_keys = ["label", "cell"]
    members = assigned.withColumn("cell", explode("cells"))
    cell_sizes = members.groupBy(*cell_keys).count().filter(col("count") > 1)
    max_tiles = col("count") / index.tile_vectors
    num_tasks = get_shuffle_partitions(assigned.sparkSession)
    num_tiles = ceil(
        greatest(
            least(max_tiles, lit(math.isqrt(2 * num_tasks))), max_tiles / _TILE_GROWTH
        )
    )
    cell_sizes = cell_sizes.select(*cell_keys, num_tiles.alias("tiles"))
    members = join_summary(members, cell_sizes, cell_keys).withColumn(
        "tile", assign_tile("first", "tiles")
    )

    def compare(rows: pa.Table) -> pa.Table:
        return _compare_tiles(rows, threshold)

    # Assign a cell's tile pairs to consecutive partitions; hash partitioning would put several in the same one.
    low, high = map(col, TILE_PAIR_COLUMNS)
    task_id = pmod(
        F.hash(*cell_keys) + shiftright(high * (high + 1), 1) + low, lit(num_tasks)
    ).cast("int")
    partitioned = (
        in_tile_pairs(members, "tile", "tiles")
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )
    return partitioned.groupBy("task", *cell_keys, *TILE_PAIR_COLUMNS).applyInArrow(
        compare, "first long, links long, root long"
    )


def _compare_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Return the link count (``links``) and smallest connected id (``root``) of each linked vector in a tile pair."""
    rows = rows.sort_by("first")
    ids = rows["first"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for src, dst in _iter_linked_indices(rows, threshold):
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = _union_components(roots, src, dst)
    return pa.table(
        {
            "first": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "root": ids[roots[link_counts > 0]],
        }
    )


def _iter_linked_indices(
    rows: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the linked row indices of a tile pair in blocks. Pairs sharing several cells count only in the lowest."""
    low, high, cell = (rows[name][0].as_py() for name in (*TILE_PAIR_COLUMNS, "cell"))
    left, right = (
        np.flatnonzero(rows["tile"].to_numpy() == tile) for tile in (low, high)
    )
    unit_vectors = as_unit_vectors(rows["vector"])
    cells = as_matrix(rows["cells"])
    right_transposed = unit_vectors[right].T
    for block in np.array_split(
        left, len(left) * len(right) // _PRODUCTS_PER_BLOCK + 1
    ):
        is_linked = unit_vectors[block] @ right_transposed >= threshold
        src, dst = np.nonzero(
            is_linked if low < high else is_linked & (block[:, None] < right)
        )
        src, dst = block[src], right[dst]
        for probe_cells in cells.T:
            shares_lower_cell = (probe_cells[src] < cell) & (
                probe_cells[src, None] == cells[dst]
            ).any(axis=1)
            src = src[~shares_lower_cell]
            dst = dst[~shares_lower_cell]
        yield src, dst


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components linked by ``src`` and ``dst``, returning the smallest index connected to each node."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _cosine_similarities(left_rows: pa.Table, right_rows: pa.RecordBatch) -> np.ndarray:
    left = as_unit_vectors(left_rows["vector"])
    right = as_unit_vectors(right_rows["vector"])
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim] @ right[:, :dim].T
