"""Compare the operators with brute-force implementations, using both the default and large-group plans."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from carequeue.linkage.patients import similar_patient_records
from carequeue.operators.graphs import connected_components, page_rank, find_roots
from carequeue.operators.intervals import (
    aggregate_active_spans,
    merge_spans,
    find_overlaps,
)
from carequeue.operators.joins import join_summary, semi_join, unmatched_or_null
from carequeue.operators.key_ranges import compute_key_ranges, lookup_by_keys
from carequeue.operators.ranking import (
    with_row_number,
    rank_by_count,
    with_previous_row,
)
from carequeue.operators.sampling import stratified_sample
from carequeue.operators.similarity import find_similar_texts
from carequeue.operators.summaries import summarize_distribution, rollup_levels
from carequeue.operators.tiles import tiled_join
from tests.brute_force import edit_distance, compute_exact_page_rank
from tests.building import parse_timestamp, create_dataframe, write_source_tables
from tests.comparing import assert_same_rows


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def descending_nulls_last(value: int | None) -> float:
    return math.inf if value is None else -value


def test_with_row_number_handles_null_keys_and_duplicates(either, chance):
    rows = [
        (chance.choice([None, 1, 1, 2]), chance.choice([None, *range(9)]))
        for _ in range(150)
    ] + [(1, 4)] * 80
    rows += [(3, 1), (3, 2)]
    numbered_df = with_row_number(
        create_dataframe(either, "k int, v int", rows),
        ["k"],
        [desc_nulls_last("v")],
        "n",
    )
    expected = [
        (key, value, row_number)
        for key in {key for key, _ in rows}
        for row_number, value in enumerate(
            sorted((v for k, v in rows if k == key), key=descending_nulls_last), start=1
        )
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_with_previous_row_crosses_slice_boundaries(either, chance):
    rows = [
        (chance.choice([1, 1, 1, 2, 10 + n]), n, chance.choice([None, "x"]))
        for n in range(120)
    ]
    lagged_df = with_previous_row(
        create_dataframe(either, "k int, n int, v string", rows),
        ["k"],
        ["n"],
        ["v"],
        "before",
    )
    expected = [
        (*row, previous and previous[1:])
        for key in {row[0] for row in rows}
        for previous, row in pairwise([None, *(row for row in rows if row[0] == key)])
    ]
    assert_same_rows(lagged_df.collect(), expected)


def test_rank_by_count_gives_ties_the_same_rank(spark):
    ranked_df = rank_by_count(
        create_dataframe(spark, "n int", [(5,), (5,), (3,), (0,), (0,)]), "n", "rank"
    )
    assert_same_rows(ranked_df.collect(), [(5, 1), (5, 1), (3, 3), (0, 4), (0, 4)])


def test_semi_join_does_not_duplicate_rows_or_match_nulls(spark):
    left_df = create_dataframe(spark, "k int", [(1,), (1,), (2,), (None,)])
    right_df = create_dataframe(spark, "k int", [(1,), (1,), (None,)])
    assert_same_rows(semi_join(left_df, right_df, "k").collect(), [(1,), (1,)])


def test_unmatched_or_null_differs_from_anti_join(spark):
    left_df = create_dataframe(spark, "k int", [(1,), (2,), (3,), (None,)])
    right_rows = [(2, 20, 0), (3, 30, 0), (3, 31, None), (3, 31, None), (None, 9, 0)]
    right_df = create_dataframe(spark, "k int, id int, probe int", right_rows)
    result = unmatched_or_null(left_df, right_df, "k", "probe")
    assert_same_rows(
        result.by_match.collect(), [(1, None, None), (3, 31, None), (None, None, None)]
    )
    assert_same_rows(result.once.collect(), [(1,), (3,), (None,)])


def test_join_summary_splits_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    skewed_df = session.range(60_000, numPartitions=6).selectExpr(
        "if(id % 10 > 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    summary_df = skewed_df.groupBy("k").count()

    def uses_skew_join(joined_df) -> bool:
        assert len(joined_df.collect()) == 60_000
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(join_summary(skewed_df, summary_df, ["k"]))
    assert not uses_skew_join(skewed_df.join(summary_df, "k"))


def test_rollup_distinguishes_null_groups_from_totals(spark):
    df = create_dataframe(
        spark,
        "a string, b string, v int",
        [("x", "p", 1), ("x", None, 2), (None, None, 4)],
    )
    rollup_df = rollup_levels(df, {"upper": "a", "lower": "b"}, v=F.sum("v"))
    lower_rows = [
        ("lower", "x", "p", 1),
        ("lower", "x", None, 2),
        ("lower", None, None, 4),
    ]
    upper_rows = [("upper", "x", None, 3), ("upper", None, None, 4)]
    assert_same_rows(
        rollup_df.collect(), [*lower_rows, *upper_rows, ("total", None, None, 7)]
    )


def test_quantiles_are_exact(spark, chance):
    groups = {
        size: sorted(chance.randint(-5, 20) for _ in range(size))
        for size in (1, 2, 10, 11, 100)
    }
    df = create_dataframe(
        spark,
        "k int, v int",
        [(key, value) for key, values in groups.items() for value in values],
    )
    actual = summarize_distribution(
        df, ["k"], "v", median=Fraction(1, 2), p90=Fraction(9, 10)
    ).collect()
    expected = [
        (n, n, sum(v) / n, v[-1], v[(n + 1) // 2 - 1], v[(9 * n + 9) // 10 - 1])
        for n, v in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(either):
    sizes = {None: 41, 1: 1, 2: 20, 3: 3000}
    rows = [
        (key, 10_000 * (key or 0) + n)
        for key, size in sizes.items()
        for n in range(size)
    ]
    sample = stratified_sample(
        create_dataframe(either, "k int, id bigint", rows), ["k"], ["id"], 20, seed=1
    ).collect()
    for key, size in sizes.items():
        stratum = [row for row in sample if row.k == key]
        assert sorted(row.draw for row in stratum) == list(
            range(1, math.ceil(size / 20) + 1)
        )
        assert len({row.id for row in stratum}) == len(stratum)
        assert sum(row.weight for row in stratum) == pytest.approx(size)
    reordered_df = create_dataframe(either, "k int, id bigint", rows[::-1]).repartition(
        3
    )
    assert_same_rows(
        stratified_sample(reordered_df, ["k"], ["id"], 20, seed=1).collect(), sample
    )
    assert set(
        stratified_sample(reordered_df, ["k"], ["id"], 20, seed=2).collect()
    ) != set(sample)


def test_stratified_sample_is_uniform_across_positions(spark):
    df = spark.range(40_000).selectExpr("id DIV 10 AS k", "id")
    position_counts = Counter(
        row.id % 10
        for row in stratified_sample(df, ["k"], ["id"], 10, seed=0).collect()
    )
    assert len(position_counts) == 10 and all(
        abs(count - 400) < 80 for count in position_counts.values()
    )


def generate_random_spans(rng: random.Random) -> list[tuple]:
    starts = (date(2023, 11, 1) + timedelta(rng.randrange(200)) for _ in range(90))
    spans = ((day, day + timedelta(rng.choice([0, 1, 5, 45]))) for day in starts)
    return [(rng.randrange(3), rng.randrange(5), *span) for span in spans]


def get_dates_in_range(start: date, end: date) -> set[date]:
    return {start + timedelta(n) for n in range((end - start).days + 1)}


def test_merged_spans_and_overlaps_cover_expected_dates(spark, chance):
    spans = generate_random_spans(chance)
    covered_days = defaultdict(set)
    for key, label, start, end in spans:
        covered_days[key, label] |= get_dates_in_range(start, end)
    merged_df = merge_spans(
        create_dataframe(
            spark, "k int, label int, first_day date, last_day date", spans
        ),
        ["k", "label"],
    )

    merged_spans = merged_df.collect()
    actual = [
        (key, label, day)
        for key, label, start, end in merged_spans
        for day in get_dates_in_range(start, end)
    ]
    assert_same_rows(
        actual, [(*group, day) for group, days in covered_days.items() for day in days]
    )
    assert all(
        end + timedelta(1) not in covered_days[key, label]
        for key, label, _, end in merged_spans
    )

    overlap_days = [
        (*row[:3], day)
        for row in find_overlaps(merged_df, ["k"], "label").collect()
        for day in get_dates_in_range(*row[3:])
    ]
    group_pairs = [
        (a, b) for a, b in combinations(sorted(covered_days), 2) if a[0] == b[0]
    ]
    assert_same_rows(
        overlap_days,
        [
            (*a, b[1], day)
            for a, b in group_pairs
            for day in covered_days[a] & covered_days[b]
        ],
    )


def test_aggregate_active_spans_matches_brute_force(spark, chance):
    spans = generate_random_spans(chance)
    points = [
        (key, date(2023, 10, 25) + timedelta(n)) for key in range(4) for n in range(270)
    ]
    result_df = aggregate_active_spans(
        create_dataframe(spark, "k int, day date", points + points),
        create_dataframe(
            spark, "k int, amount int, first_day date, last_day date", spans
        ),
        ["k"],
        "day",
        amount=F.sum,
    )
    active_amounts = {
        (key, day): [
            n for k, n, start, end in spans if k == key and start <= day <= end
        ]
        for key, day in points
    }
    assert_same_rows(
        result_df.collect(),
        [
            (*point, sum(amounts))
            for point, amounts in active_amounts.items()
            if amounts
        ],
    )


def test_find_similar_texts_returns_all_pairs_within_edit_distance(either, chance):
    def generate_word(max_length: int) -> str:
        return "".join(chance.choices("abé😀", k=chance.randint(0, max_length)))

    rows = {(1, generate_word(7)) for _ in range(250)} | {
        (2, f"mary {generate_word(4)}") for _ in range(120)
    }
    rows |= {(3, "x" * 300 + generate_word(2) + "y" * 300) for _ in range(4)}
    pairs = (
        (a[0], a[1], b[1]) for a, b in combinations(sorted(rows), 2) if a[0] == b[0]
    )
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair[1:])) <= 2
    ]
    assert_same_rows(
        find_similar_texts(
            create_dataframe(either, "k int, t string", [*rows, *rows]), "k", "t"
        ).collect(),
        expected,
    )


def test_connected_components_on_long_path_star_and_cycle(spark):
    expected = [set(range(200)), set(range(1000, 1300)), {-3, -2, -1}]
    edges = [
        *pairwise(range(200)),
        *((1150, leaf) for leaf in expected[1]),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    actual = defaultdict(set)
    for node, component in connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges)
    ).collect():
        actual[component].add(node)
    assert sorted(actual.values(), key=len) == sorted(expected, key=len)
    assert all(component in nodes for component, nodes in actual.items())


def test_find_roots_on_deep_chain(spark):
    edges = [*((n + 1, n) for n in range(300)), (1001, 1000), (1002, 1000)]
    roots_df = find_roots(create_dataframe(spark, "node bigint, parent bigint", edges))
    assert_same_rows(
        roots_df.collect(),
        [*((n, 0, n) for n in range(1, 301)), (1001, 1000, 1), (1002, 1000, 1)],
    )


def test_page_rank_with_sink_and_source_nodes(spark, chance):
    edges = {
        (chance.randrange(25), chance.randrange(5, 40)): chance.choice([1, 1, 50])
        for _ in range(90)
    }
    edges_df = create_dataframe(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, edges[edge]) for edge in edges],
    )
    assert {
        row.node: row.score for row in page_rank(edges_df).collect()
    } == pytest.approx(compute_exact_page_rank(edges), rel=1e-3)


def test_key_ranges_cover_all_keys_and_exclude_largest_gaps(spark, chance):
    keys = [
        -(2**63),
        2**63 - 1,
        None,
        *(chance.randrange(-(2**62), 2**62) for _ in range(300)),
    ]
    ranges = compute_key_ranges(create_dataframe(spark, "k long", zip(keys)), "k")
    assert (
        len(ranges) == 64
        and ranges[0] == (keys[0], keys[0])
        and ranges[-1] == (keys[1], keys[1])
    )
    source_df = create_dataframe(spark, "k long", zip([*keys, 5]))
    assert_same_rows(
        lookup_by_keys(
            source_df, create_dataframe(spark, "k long", zip(keys)), "k"
        ).collect(),
        zip(set(keys) - {None}),
    )
    assert (
        lookup_by_keys(
            source_df, create_dataframe(spark, "k long", [(None,)]), "k"
        ).collect()
        == []
    )


def test_tiled_join_matches_inner_join(either, chance):
    left, right = (
        [(chance.choice([None, 1, 1, 1, 2, n]), n % 9) for n in range(size)]
        for size in (40, 25)
    )
    joined_df = tiled_join(
        create_dataframe(either, "k int, a int", left),
        create_dataframe(either, "k int, b int", right),
        ["k"],
    )
    assert_same_rows(
        joined_df.collect(),
        [(k, a, b) for k, a in left for key, b in right if k == key is not None],
    )


def test_skewed_group_generates_all_pairs_across_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic placeholder identity for unidentified patients.
    placeholder = dict(
        pat_first_name="Jane",
        pat_last_name="Doe",
        birth_date=parse_timestamp("1900-01-01"),
    )
    data_dir = write_source_tables(
        tmp_path,
        {
            "patient": [
                dict(pat_id=patient_id, **placeholder) for patient_id in range(2000)
            ]
        },
    )
    policies = [
        (1, policy_id, date(2024, 1, 1), date(2024, 2, 1)) for policy_id in range(2000)
    ]
    spans_df = create_dataframe(
        session, "k int, label int, first_day date, last_day date", policies
    )
    for pairs_df in (
        similar_patient_records(session, data_dir),
        find_overlaps(spans_df, ["k"], "label"),
    ):
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 1_999_000
            and len(partition_sizes) > 4
            and max(partition_sizes) < 800_000
        )
