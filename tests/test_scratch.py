"""Tests that intermediate results are cleaned up as soon as they are no longer referenced."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from carequeue.operators.graphs import connected_components, page_rank, find_roots
from carequeue.sources.scratch import (
    ScratchScope,
    frees_scratch,
    materialize,
    create_scratch_dir,
)


def is_materialized(df) -> bool:
    return all(Path(file.removeprefix("file://")).exists() for file in df.inputFiles())


def test_scope_frees_only_its_own_unreferenced_results(spark):
    outer_df = materialize(spark.range(1), "earlier")
    with ScratchScope() as scope, ThreadPoolExecutor(1) as pool:
        temp_df, retained_df = (
            materialize(spark.range(2), label) for label in ("used", "needed")
        )
        other_thread_df = pool.submit(materialize, spark.range(3), "other").result()
        output_dir = create_scratch_dir(spark, "output")
        scope.keep_only(retained_df.join(outer_df, "id"))
    assert [
        is_materialized(df) for df in (temp_df, retained_df, outer_df, other_thread_df)
    ] == [False, True, True, True]
    assert Path(output_dir.removeprefix("file:")).exists()


def test_outer_scope_can_free_results_retained_by_inner_scope(spark, scratch_folders):
    @frees_scratch
    def double_ids(df):
        return materialize(materialize(df, "first").selectExpr("2 * id"), "second")

    with ScratchScope() as scope:
        assert double_ids(spark.range(5)).count() == 5 and scratch_folders.left == 1
        scope.keep_only()
    assert scratch_folders.left == 0


def test_scope_cleans_up_on_failure(spark, scratch_folders):
    with pytest.raises(Exception, match="stop"), ScratchScope():
        materialize(
            materialize(spark.range(2), "first").selectExpr(
                "bigint(raise_error('stop')) AS id"
            ),
            "second",
        )
    assert (scratch_folders.made, scratch_folders.left) == (2, 0)


def test_iterative_algorithms_use_bounded_number_of_scratch_dirs(
    spark, scratch_folders
):
    edges_df = spark.range(1, 100).selectExpr("id AS node", "id - 1 AS parent")
    with ScratchScope() as scope:
        assert find_roots(edges_df).filter("root = 0").count() == 99
        scope.keep_only()
    assert (
        page_rank(
            edges_df.limit(6).selectExpr(
                "node AS source", "parent AS target", "1L AS weight"
            )
        ).count()
        == 7
    )
    assert scratch_folders.made > 14 and (
        scratch_folders.most,
        scratch_folders.left,
    ) == (4, 1)
    assert (
        connected_components(edges_df.toDF("a", "b"))
        .select("component")
        .distinct()
        .count()
        == 1
    )
    assert scratch_folders.left == 2
