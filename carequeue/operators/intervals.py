"""Date interval operators. By default, a span runs from ``first_day`` to ``last_day``, both inclusive and non-null.

Spans are pre-aggregated to one row per key and day before sorting, so the rows a task handles for one key are bounded
by the number of calendar days rather than by the key's row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, last_day, least, trunc, when

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import days_between
from carequeue.operators.joins import join_summary, get_distinct_keys, span_contains
from carequeue.operators.tiles import tiled_join
from carequeue.sources.scratch import materialize


def length_in_days() -> Column:
    return days_between("first_day", "last_day") + 1


def with_period_start(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    reach: Column | int,
) -> DataFrame:
    """Add ``period_start``, the start of the contiguous period that each span belongs to (gaps and islands).

    A span continues a period if it starts at most ``reach`` after the end of any earlier span. Each key's spans are
    sorted in a single task, so they must already be aggregated to a bounded number of rows.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    cutoff = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + reach
    )
    flagged = spans.withColumn(
        "_opening", when(cutoff.isNull() | (col(start_col) > cutoff), col(start_col))
    )
    return flagged.withColumn("period_start", F.max("_opening").over(window)).drop(
        "_opening"
    )


def aggregate_spans_by_start(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest ``last_day`` and the ``period_start`` per key and ``first_day``.

    Spans on adjacent days belong to the same period.
    """
    longest_spans = spans.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    return with_period_start(longest_spans, keys, "first_day", "last_day", reach=1)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping, nested and adjacent spans into disjoint ones."""
    periods = (
        aggregate_spans_by_start(spans, keys)
        .groupBy(*keys, "period_start")
        .agg(F.max("last_day").alias("last_day"))
    )
    return periods.withColumnRenamed("period_start", "first_day")


def find_overlaps(spans: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Return the intersection of each pair of overlapping spans with the same key.

    The smaller label is returned as ``<label_col>_a`` and the greater as ``<label_col>_b``. Spans with the same key and
    label must be disjoint. Two spans overlap if and only if one starts within the other, so each span is joined to the
    start dates it contains, and non-overlapping pairs are never generated.
    """
    starts = spans.select(
        *keys, *alias_columns(_start="first_day", _end="last_day", _label=label_col)
    )
    contains_start = span_contains("first_day", "last_day", "_start")
    contained_starts = materialize(
        join_summary(
            spans,
            get_distinct_keys(starts, *keys, "_start"),
            keys,
            where=contains_start,
        ),
        "span-stops",
    )
    is_canonical_pair = (col("first_day") < col("_start")) | (
        col(label_col) < col("_label")
    )
    return (
        tiled_join(contained_starts, starts, [*keys, "_start"])
        .filter(is_canonical_pair)
        .select(
            *keys,
            least(label_col, "_label").alias(f"{label_col}_a"),
            greatest(label_col, "_label").alias(f"{label_col}_b"),
            *alias_columns(first_day="_start", last_day=least("last_day", "_end")),
        )
    )


def aggregate_active_spans(
    days: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    day_col: str,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Aggregate the spans active on each key and ``day_col`` date in ``days``, omitting dates with no active span.

    Each keyword maps a span column to a function that supports partial aggregation, such as ``min`` or ``sum``. Spans
    are split at month boundaries and identical segments are pre-aggregated. A month has at most 496 distinct segments,
    which bounds the comparisons per date regardless of how many spans the key has.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    days = get_distinct_keys(days, *keys, day_col).withColumn(
        "_month", trunc(day_col, "month")
    )
    month_end = last_day("_month")
    overlaps_month = (col("first_day") <= month_end) & (
        col("last_day") >= col("_month")
    )
    segments = (
        join_summary(
            spans, get_distinct_keys(days, *keys, "_month"), keys, where=overlaps_month
        )
        .withColumns(
            {
                "first_day": greatest("first_day", "_month"),
                "last_day": least("last_day", month_end),
            }
        )
        .groupBy(*keys, "_month", "first_day", "last_day")
        .agg(*agg_exprs)
    )
    active_segments = days.join(segments, [*keys, "_month"]).filter(
        span_contains("first_day", "last_day", day_col)
    )
    return active_segments.groupBy(*keys, day_col).agg(*agg_exprs)
