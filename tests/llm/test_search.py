from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from carequeue.llm import search
from carequeue.llm.queries import nearest_vectors
from carequeue.llm.search import quantize, search_shard, top_inner_products
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_data_dir
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    assert_matches_reference_sql,
    with_conflicting_columns,
)


def brute_force_search(
    queries: dict[int, list], candidates: dict[int, list], top_k: int
) -> list[tuple]:
    rows = []
    for query_id, query_vector in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:top_k], 1)
        ]
    return rows


def test_integer_scores_and_ties_match_brute_force(session):
    rng = np.random.default_rng(4)
    # Small components cause frequent ties, one vector makes up a third of the rows, and the largest scores exceed double precision.
    embeddings = [
        *rng.integers(-2, 3, (800, 4)).tolist(),
        *[[1, 2, 0, -1]] * 400,
        [],
        [5],
        [0, 0, 0, 0, 0, 7],
    ]
    embeddings += [[2**31, delta] for delta in range(4)]
    vectors = dict(zip(rng.permutation(len(embeddings)).tolist(), embeddings))
    invalid_rows = [(5000, None), (5010, [1, None]), (None, [9, 9, 9, 9])]
    df = create_dataframe(
        session,
        "vec_id long, embedding array<long>",
        [*vectors.items(), *invalid_rows, (0, vectors[0])],
    )
    df = with_conflicting_columns(df)

    queries_df = df.filter("vec_id % 10 = 0 OR size(embedding) <> 4")
    actual_df = top_inner_products(
        queries_df, df, count=7, block_queries=20, shard_candidates=700
    )
    query_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vec_id % 10 == 0 or len(vector) != 4
    }
    assert_same_rows(actual_df.collect(), brute_force_search(query_vectors, vectors, 7))


@pytest.mark.parametrize(
    ("number", "huge"), [("long", 3_072_000_000), ("long", 2**62), ("double", 1e200)]
)
def test_large_norm_vectors_raise_only_when_a_top_k_score_overflows(
    session, number, huge
):
    vectors = {
        0: [1, 0, 0],
        1: [huge, 0, 0],
        2: [-huge, 1, 0],
        3: [0, 1, huge],
        4: [1, 2, -1],
    }
    vectors = {
        vec_id: list(map(type(huge), vector)) for vec_id, vector in vectors.items()
    }
    df = create_dataframe(
        session, f"vec_id long, embedding array<{number}>", vectors.items()
    )
    assert_same_rows(
        top_inner_products(df, df, count=3).collect(),
        brute_force_search(vectors, vectors, 3),
    )
    with pytest.raises(Exception, match=f"the score of [12] and [12] is no {number}"):
        top_inner_products(df, df, count=4).collect()


def test_bounds_prune_most_pairs_without_changing_the_result(monkeypatch):
    rng = np.random.default_rng(5)
    pair_counts = []
    original_exact_scores = search._exact_scores
    vectors = (
        rng.normal(size=(6000, 6))
        @ rng.normal(size=(6, 24))
        * rng.lognormal(size=(6000, 1))
    )
    table = pa.table({"id": np.arange(len(vectors)), "vector": vectors.tolist()})

    def exact_scores_spy(queries, candidates, rows, columns):
        pair_counts.append(len(rows))
        return original_exact_scores(queries, candidates, rows, columns)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    actual = search_shard(table[:20], table, 5, skip_own_id=True)
    expected = brute_force_search(
        dict(enumerate(vectors[:20].tolist())), dict(enumerate(vectors.tolist())), 5
    )
    assert actual["id"].to_pylist() == [vec_id for _, _, vec_id, _ in expected]
    assert actual["score"].to_pylist() == pytest.approx(
        [score for *_, score in expected]
    )
    assert sum(pair_counts) < 0.1 * 20 * len(vectors)


def test_skips_non_finite_vectors_and_returns_all_candidates_when_fewer_than_k(session):
    embeddings = [[0.5, -0.0001], [-1.0, 0.25], *EDGE_CASE_VECTORS]
    df = create_dataframe(session, EMBEDDINGS_SCHEMA, enumerate(embeddings))
    quantized_df = df.withColumn("embedding", quantize("embedding", 1024))
    valid_vectors = {0: [512, -1], 1: [-1024, 256], 6: [0, 0], 7: []}
    assert_same_rows(
        top_inner_products(quantized_df, quantized_df).collect(),
        brute_force_search(valid_vectors, valid_vectors, 10),
    )
    assert top_inner_products(
        df.filter("vec_id = 1"), df, 1, skip_own_id=False
    ).collect() == [(1, 1, 1, 1.0625)]


def test_empty_queries_or_candidates_return_no_rows(session):
    single_row_df = create_dataframe(session, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    empty_df = create_dataframe(session, EMBEDDINGS_SCHEMA, [])
    assert (
        top_inner_products(single_row_df, empty_df).collect()
        == top_inner_products(empty_df, single_row_df).collect()
        == []
    )


def test_sample_data_matches_reference_sql(session):
    data_dir = get_data_dir("sf0.1")
    assert_matches_reference_sql(
        nearest_vectors(session, data_dir), "nearest_vectors", data_dir, "embeddings"
    )
