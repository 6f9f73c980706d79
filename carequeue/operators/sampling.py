"""Exact-size random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from carequeue.functions.columns import alias_columns
from carequeue.operators.joins import join_summary
from carequeue.sources.scratch import materialize

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    sampling_interval: int,
    seed: int,
) -> DataFrame:
    """Sample one in every ``sampling_interval`` rows from each group, rounding the sample size up.

    Adds ``draw`` (the row number within the group's sample), ``group_size`` and ``weight`` (the number of rows that a
    sampled row represents). The rows with the lowest hashes of their unique ``id_cols`` are selected, so the sample is
    independent of row order and task retries. Rows are first counted per hash bucket to find the few buckets that
    contain selected rows, and only those buckets are sorted, each independently.
    """
    df = materialize(df, "sample-frame").withColumn(
        "_lot", xxhash64(lit(seed), *id_cols)
    )
    df = df.withColumn("_bucket", shiftright("_lot", 64 - _BUCKET_BITS))

    group_window = Window.partitionBy(*keys)
    bucket_sizes = df.groupBy(*keys, "_bucket").agg(count("*").alias("_size"))
    bucket_offset = F.sum("_size").over(group_window.orderBy("_bucket")) - col("_size")
    buckets = bucket_sizes.select(
        *keys,
        "_bucket",
        *alias_columns(
            _before=bucket_offset, group_size=F.sum("_size").over(group_window)
        ),
    )
    sample_size = ceil(col("group_size") / sampling_interval)

    candidates = join_summary(
        df,
        buckets.filter(col("_before") < sample_size),
        [*keys, "_bucket"],
        match_nulls=True,
    )
    sample_rank = col("_before") + row_number().over(
        Window.partitionBy(*keys, "_bucket").orderBy("_lot", *id_cols)
    )
    sampled_df = candidates.withColumn("draw", sample_rank).filter(
        col("draw") <= sample_size
    )
    return sampled_df.withColumn("weight", col("group_size") / sample_size).drop(
        "_lot", "_bucket", "_before"
    )
