from __future__ import annotations

import numpy as np
import pytest

from carequeue.llm.queries import embedding_duplicates
from carequeue.llm.semantic_duplicates import (
    CellIndex,
    fit_centroids,
    estimate_link_recall,
    find_semantic_duplicates,
)
from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    find_connected_components,
    with_conflicting_columns,
    write_table,
)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def expected_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def test_links_and_groups_match_brute_force_when_all_cells_are_probed(session):
    rng = np.random.default_rng(6)
    angles = np.arange(9) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 4)])
    dense_cluster = rng.normal(size=6) + rng.normal(0, 0.3, (120, 6))
    vectors = np.vstack(
        [
            rng.normal(size=(100, 6)),
            chain * 1e30,
            dense_cluster,
            np.tile(dense_cluster[0], (110, 1)),
        ]
    )
    labels = rng.integers(0, 2, len(vectors)) * (np.arange(len(vectors)) > 120)
    adjacency = expected_adjacency_matrix(vectors, labels)
    ids = rng.permutation(len(vectors)).tolist()
    components = find_connected_components(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(adjacency))
    )

    rows = list(zip(ids, vectors.tolist(), labels.tolist()))
    singletons = [
        (-1 - n, vector, 0) for n, vector in enumerate(EDGE_CASE_VECTORS * 2)
    ] + [(n, [1.0], None) for n in (900, 901)]
    embeddings = with_conflicting_columns(
        create_dataframe(
            session,
            EMBEDDINGS_SCHEMA,
            [*rows, *singletons, *rows[:9], (None, *rows[-1][1:])],
        )
    )
    actual_df = find_semantic_duplicates(
        embeddings,
        index=CellIndex(cells=3, probes=3, sample_vectors=50, tile_vectors=40),
    )

    expected = [
        (vec_id, n_links, components[vec_id], components[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(1))
    ]
    assert_same_rows(
        actual_df.collect(),
        expected + [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons],
    )


def test_links_pairs_just_above_threshold_and_none_below(session, tmp_path):
    rng = np.random.default_rng(7)
    base_vectors = l2_normalize(rng.normal(size=(1500, 64)))
    orthogonal = rng.normal(size=(1500, 64))
    orthogonal = l2_normalize(
        orthogonal
        - base_vectors * (orthogonal * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9301, 0.9299], [1000, 500])[:, None]
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    labels = np.tile(np.arange(1500) % 2, 2)
    data_dir = write_table(
        tmp_path,
        "embeddings",
        EMBEDDINGS_SCHEMA,
        zip(range(3000), vectors.tolist(), labels.tolist()),
    )

    duplicates_df = embedding_duplicates(session, data_dir)
    actual = np.array([row.n_links for row in sorted(duplicates_df.collect())])
    expected = expected_adjacency_matrix(vectors, labels).sum(1)
    assert (
        expected.sum() == 2000
        and (actual <= expected).all()
        and actual.sum() >= 0.97 * expected.sum()
    )
    embeddings = session.read.parquet(f"{data_dir}/embeddings.parquet")
    first_half_df = duplicates_df.filter("vec_id < 1500")
    assert estimate_link_recall(
        embeddings, first_half_df, sample_vectors=3000
    ) == pytest.approx(actual.sum() / expected.sum() / 2)


def test_centroids_are_normalized_cluster_means():
    rng = np.random.default_rng(8)
    unit_vectors = l2_normalize(
        np.repeat([[1.0, 0, 0], [0, 1.0, 0]], 200, axis=0)
        + rng.normal(0, 0.05, (400, 3))
    )
    centroids = sorted(fit_centroids(unit_vectors, 2, iterations=10).tolist())
    assert np.array(centroids) == pytest.approx(
        np.array([[0, 1, 0], [1, 0, 0]]), abs=0.02
    )


def test_links_vectors_of_different_dimensions_without_label_column(session):
    embeddings = create_dataframe(
        session,
        EMBEDDINGS_SCHEMA,
        [(1, [2.0], 1), (2, [1.0, 0.1], None), (3, [0.0, 0.0, 1.0], 1)],
    )
    actual_df = find_semantic_duplicates(
        embeddings, index=CellIndex(sample_vectors=1), label_column=None
    )
    assert_same_rows(
        actual_df.collect(), [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_empty_input_returns_no_rows(session):
    assert (
        find_semantic_duplicates(
            create_dataframe(session, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )
