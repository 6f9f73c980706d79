"""Tests that large joins reduce shuffle volume with Bloom filters and spread skewed keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from carequeue import Warehouse
from carequeue.operators.joins import join_salted_summary, semi_join, unmatched_or_null
from carequeue.operators.sieves import BloomFilter, materialize_with_bloom_filters
from carequeue.plans.worklist import listed_records
from carequeue.session import (
    BLOOM_FILTER_MAX_BYTES,
    BLOOM_FILTER_MIN_TABLE_BYTES,
    apply_defaults,
)
from carequeue.settings import DEFAULTS
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_data_dir
from tests.planning import get_plan_metrics, find_plan_nodes, create_session_with_limits


@pytest.fixture(scope="module")
def sifting(spark):
    return create_session_with_limits(spark, {BLOOM_FILTER_MIN_TABLE_BYTES: 0})


def test_bloom_filter_reduces_semi_join_shuffle_to_near_result_size(spark, sifting):
    def run_semi_join(session):
        facts_df = session.range(200_000).selectExpr("id", "nullif(id % 50000, 7) AS k")
        matched_df = semi_join(
            facts_df, session.range(1000).selectExpr("int(id % 500) AS k"), "k"
        )
        return sorted(matched_df.collect()), max(
            get_plan_metrics(matched_df, "Exchange", "shuffleRecordsWritten")
        )

    (expected, baseline_shuffle_rows), (actual, filtered_shuffle_rows) = run_semi_join(
        create_session_with_limits(spark, {})
    ), run_semi_join(sifting)
    assert actual == expected and len(actual) == 1996
    assert baseline_shuffle_rows > 199_000 and filtered_shuffle_rows < 2500


def test_bloom_filters_reduce_worklist_shuffle_bytes_without_changing_results(
    spark, sifting
):
    def run_worklist(session):
        worklist_df = listed_records(
            Warehouse.from_folder(session, get_data_dir("sf0.1")), DEFAULTS
        )
        return sorted(map(repr, worklist_df.collect())), sum(
            get_plan_metrics(worklist_df, "Exchange", "dataSize")
        )

    (expected, baseline_bytes), (actual, filtered_bytes) = run_worklist(
        create_session_with_limits(spark, {})
    ), run_worklist(sifting)
    assert actual == expected and filtered_bytes < baseline_bytes / 2


@pytest.mark.parametrize(
    ("most_bytes", "most_passing"), [(1 << 20, 0.003), (6000, 0.25), (1000, 1), (0, 1)]
)
def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, most_bytes, most_passing
):
    session = create_session_with_limits(
        spark, {BLOOM_FILTER_MIN_TABLE_BYTES: 0, BLOOM_FILTER_MAX_BYTES: most_bytes}
    )
    filtered_df = BloomFilter(session.range(10_000)).sift(session.range(110_000), "id")
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(10_000)) and len(ids) - 10_000 <= most_passing * 100_000
    assert (
        64 * sum(get_plan_metrics(filtered_df, "BroadcastExchange", "numOutputRows"))
        <= most_bytes
    )


def test_semi_join_handles_composite_keys_mismatched_types_and_empty_right_side(
    sifting,
):
    left_df = create_dataframe(
        sifting,
        "a string, b int",
        [("1", 1), ("1", 1), ("01", 2), ("1", None), (None, 1), ("2", 1)],
    )
    right_df = create_dataframe(
        sifting, "a string, b long", [("1", 1), ("1", None), (None, 1), ("01", 3)]
    )
    assert_same_rows(semi_join(left_df, right_df, "a", "b").collect(), [("1", 1)] * 2)
    assert (
        semi_join(left_df, create_dataframe(sifting, "a long", [(1,)]), "a").count()
        == 4
    )
    assert semi_join(left_df, right_df.limit(0), "a").isEmpty()


@pytest.mark.parametrize(
    ("keys", "of_a", "of_both"),
    [
        ([], [], []),
        ([(None, None)], [], []),
        ([("1", 1), ("1", 1), ("2", None)], [("1", 1), ("2", None)], [("1", 1)]),
    ],
)
def test_materialize_with_bloom_filters_handles_null_duplicate_and_empty_keys(
    sifting, keys, of_a, of_both
):
    df = create_dataframe(
        sifting, "a string, b int", [("1", 1), ("2", None), (None, None)] * 2
    )
    materialized_df, (filter_a, filter_ab) = materialize_with_bloom_filters(
        create_dataframe(sifting, "a string, b int", keys), "ab", ["a"], ["a", "b"]
    )
    assert_same_rows(materialized_df.collect(), keys)
    assert_same_rows(filter_a.sift(df, "a").collect(), of_a * 2)
    assert_same_rows(filter_ab.sift(df, "a", "b").collect(), of_both * 2)


def test_bloom_filter_has_no_false_negatives_when_key_count_is_underestimated(sifting):
    assert (
        BloomFilter(sifting.range(5000), estimate=100)
        .sift(sifting.range(5000), "id")
        .count()
        == 5000
    )


def test_null_probe_matches_of_skewed_key_are_spread_across_partitions(spark):
    session = create_session_with_limits(spark, {})
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    apply_defaults(session)
    left_df = session.range(2000).toDF("k")
    right_df = session.range(60_000).selectExpr(
        "if(id < 1000, id, 0) AS k", "id", "if(id < 500, 1, NULL) AS probe"
    )

    joined_df = join_salted_summary(left_df, right_df, "k", "probe")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )
    result_df = unmatched_or_null(left_df, right_df, "k", "probe").by_match
    assert len(result_df.collect()) == 59_000 + 500 + 1000 and find_plan_nodes(
        result_df, "SortMergeJoin(skew=true)"
    )
