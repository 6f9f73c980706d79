"""Aggregations that need more than a single ``groupBy``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from carequeue.functions.columns import ColumnOrName, alias_columns

TOTAL_LEVEL = "total"


def rollup_levels(
    rows: DataFrame, hierarchy: Mapping[str, str], **measures: Column
) -> DataFrame:
    """Aggregate measures at every level of ``hierarchy``, which maps level names to columns from the top down.

    The ``level`` column distinguishes null group keys from rollup nulls. A ``total`` row is always returned, even for
    empty input. This relies on a placeholder row of nulls, so the measures must ignore nulls.
    """
    placeholder_df = rows.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    padded_df = rows.withColumn("_real", lit(True)).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    level = lit([*reversed(hierarchy), TOTAL_LEVEL])[bit_count(grouping_id())]
    rollup_df = padded_df.rollup(*hierarchy.values()).agg(
        *alias_columns(level=level, _real=bool_or("_real"), **measures)
    )
    return rollup_df.filter(col("_real") | (col("level") == TOTAL_LEVEL)).select(
        "level", *hierarchy.values(), *measures
    )


def summarize_distribution(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Compute the ``count``, ``mean``, ``max`` and exact quantiles of a non-null column per group.

    Quantiles use the nearest-rank method: quantile q of n values is the value at 1-based position ceil(q * n). Only a
    histogram is sorted, so this suits low-cardinality values such as day counts.
    """
    group_window = Window.partitionBy(*keys)
    histogram = rows.groupBy(*keys, value).agg(count("*").alias("_rows"))
    histogram = histogram.withColumns(
        {
            "_up_to": F.sum("_rows").over(group_window.orderBy(value)),
            "_all": F.sum("_rows").over(group_window),
        }
    )

    def quantile(q: Fraction) -> Column:
        return F.min(
            when(col("_up_to") * q.denominator >= col("_all") * q.numerator, col(value))
        )

    return histogram.groupBy(*keys).agg(
        *alias_columns(
            count=F.sum("_rows"),
            mean=F.sum(col("_rows") * col(value)) / F.sum("_rows"),
            max=F.max(value),
        ),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
    )


def explode_rows(*row_specs: Mapping[str, ColumnOrName]) -> Column:
    """Build a ``select`` expression that explodes each row into one row per spec. All specs must have the same keys."""
    return inline(array(*(struct(*alias_columns(**spec)) for spec in row_specs)))
