"""Skew-safe ranking and window operations that avoid sorting a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from carequeue.functions.columns import ColumnOrName, null_as_zero
from carequeue.operators.joins import join_summary
from carequeue.session import MAX_GROUP_ROWS, get_shuffle_partitions
from carequeue.sources.scratch import ScratchScope, materialize

_SLICE_COLUMN = "_slice"
# Expected number of rows sampled from a group at the size limit when estimating group sizes.
_SAMPLE_ROWS_AT_LIMIT = 100
# Slices are hash-partitioned across tasks, and a few per task are enough to balance the load.
_SLICES_PER_TASK = 4


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``row_number_col``.

    For ``n`` up to 1,000, Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(row_number_col, row_number).filter(col(row_number_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_number_col: str,
    part_of: DataFrame | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Null is treated as a regular key value.

    ``rows`` is scanned more than once, so it should be a table or a materialized result. If it is a subset of the table
    ``part_of``, skew is detected on that table instead, and ``rows`` is scanned only once if there is none. Skew
    detection is skipped if ``largest_group``, the row count of the largest group, is given and within the limit.
    """
    within_limit = largest_group is not None and largest_group <= MAX_GROUP_ROWS.of(
        rows.sparkSession
    )
    regular_df, sliced_df = (
        (rows, None)
        if within_limit
        else _slice_large_groups(rows, keys, order, part_of)
    )
    numbered_df = regular_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"),
    )
    if sliced_df is None:
        return numbered_df

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_sizes = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(count("*").alias("_size"))
    offsets = slice_sizes.select(
        *keys,
        _SLICE_COLUMN,
        null_as_zero(F.sum("_size").over(preceding_slices)).alias("_offset"),
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    )
    sliced_df = join_summary(
        sliced_df, offsets, [*keys, _SLICE_COLUMN], match_nulls=True
    )
    return numbered_df.unionByName(
        sliced_df.withColumn(row_number_col, col("_offset") + slice_row_number).drop(
            _SLICE_COLUMN, "_offset"
        )
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of the previous row's ``order`` and ``value_cols`` columns, or null for a group's first row.

    ``order`` is ascending and must be unique within a group. ``rows`` is scanned more than once.
    """
    row_struct = struct(*order, *value_cols)
    regular_df, sliced_df = _slice_large_groups(rows, keys, order)
    lagged_df = regular_df.withColumn(
        output_col, lag(row_struct).over(Window.partitionBy(*keys).orderBy(*order))
    )
    if sliced_df is None:
        return lagged_df

    last_rows = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        F.max(row_struct).alias("_last")
    )
    previous_slice_last = lag("_last").over(
        Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    )
    boundary_rows = last_rows.select(
        *keys, _SLICE_COLUMN, previous_slice_last.alias("_before")
    )
    slice_lag = lag(row_struct).over(
        Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    )
    sliced_df = join_summary(
        sliced_df, boundary_rows, [*keys, _SLICE_COLUMN], match_nulls=True
    )
    return lagged_df.unionByName(
        sliced_df.withColumn(output_col, coalesce(slice_lag, "_before")).drop(
            _SLICE_COLUMN, "_before"
        )
    )


def rank_by_count(rows: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank rows by descending ``count_col``. The rank is 1 plus the number of rows with a greater count, so ties share it.

    Only the distinct counts are sorted, and counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    higher_counts = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tie_counts = rows.groupBy(count_col).agg(count("*").alias("_ties"))
    ranks = tie_counts.select(
        count_col,
        (null_as_zero(F.sum("_ties").over(higher_counts)) + 1)
        .cast("int")
        .alias(rank_col),
    )
    return join_summary(rows, ranks, [count_col])


def distinct_sorted(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate and sort, nulls first, in a single shuffle. Range partitioning colocates duplicate rows."""
    return rows.repartitionByRange(*order).distinct().orderBy(*order)


def _slice_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    part_of: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and large groups. The second result is None if there are no large groups.

    Large groups are range-partitioned into ordered slices that are small enough for one task to sort. Group sizes are
    estimated from a sample, which is sufficient because both code paths give the same result.
    """
    max_group_rows = MAX_GROUP_ROWS.of(rows.sparkSession)
    sample_fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_group_rows)
    source_df = rows if part_of is None else part_of
    group_sizes = (
        source_df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / sample_fraction).alias("_size"))
    )
    skewed_keys = group_sizes.filter(col("_size") > max_group_rows)
    skewed_row_count = skewed_keys.agg(F.sum("_size")).first()[0]
    if not skewed_row_count:
        return rows, None

    # A unique row ID acts as a tiebreaker, so even identical rows can be split across slices. Row IDs and slice IDs
    # are both materialized before use, because they are nondeterministic across task retries.
    skewed_keys = materialize(skewed_keys.drop("_size"), "large-groups")
    skewed_df = join_summary(rows, skewed_keys, keys, "left_semi", match_nulls=True)
    num_slices = min(
        math.ceil(2 * skewed_row_count / max_group_rows),
        _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
    )
    with ScratchScope() as scope:
        skewed_df = materialize(
            skewed_df.withColumn("_serial", monotonically_increasing_id()),
            "large-group-rows",
        )
        partitioned_df = skewed_df.repartitionByRange(
            num_slices, *keys, *order, "_serial"
        )
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()).drop(
                "_serial"
            ),
            "large-group-slices",
        )
        scope.keep_only(sliced_df)
    return (
        join_summary(rows, skewed_keys, keys, "left_anti", match_nulls=True),
        sliced_df,
    )
