"""Joins with semantics or skew handling beyond a plain ``DataFrame.join``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from carequeue.functions.columns import (
    ColumnOrName,
    column,
    null_as_false,
    alias_columns,
)
from carequeue.operators.filters import all_of
from carequeue.operators.sieves import BloomFilter, should_use_bloom_filter
from carequeue.session import MAX_BROADCAST_BYTES
from carequeue.sources.scratch import materialize


class JoinResult(NamedTuple):
    """Rows retained by a join. ``once`` has each left row once; ``by_match`` has a row per match with right columns."""

    once: DataFrame
    by_match: DataFrame


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table's on-disk size is within the broadcast threshold, or false if the size is unknown."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join to a summary that was just grouped, ranked or joined on the same keys, preserving skew join optimization.

    Spark would otherwise run the join in the summary's final stage, where adaptive query execution (AQE) cannot split
    skewed partitions, so all rows for a hot key would land in one task. Joining on computed copies of the keys forces a
    separate shuffle of the summary, which lets AQE split them.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    summary = summary.withColumns(
        {alias: greatest(key, key) for key, alias in key_aliases.items()}
    ).drop(*keys)
    equals = Column.eqNullSafe if match_nulls else Column.__eq__
    condition = all_of(
        equals(col(key), col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(
        summary, condition if where is None else condition & where, how
    ).drop(*key_aliases.values())


def get_distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct join keys, excluding any that contain a null since those can never match."""
    return (
        df.select(*keys).filter(all_of(col(key).isNotNull() for key in keys)).distinct()
    )


def semi_join(
    left: DataFrame,
    right: DataFrame,
    *keys: str,
    unique: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Keep the rows of ``left`` whose key appears in ``right``, regardless of duplicates in ``right``.

    Large tables, and smaller ones with ``wide`` rows, are pre-filtered with a Bloom filter so that few non-matching
    rows are shuffled. If the key is ``unique`` in ``left``, no skew handling is needed, which saves a shuffle.
    """
    right_keys = get_distinct_keys(right, *keys)
    if should_use_bloom_filter(left, wide):
        bloom_filter = BloomFilter(right_keys, wide)
        left = bloom_filter.sift(left, *keys)
        right_keys = bloom_filter.keys
    return (
        left.join(right_keys, list(keys), "left_semi")
        if unique
        else join_summary(left, right_keys, keys, "left_semi")
    )


def pad_missing_children(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return the child rows plus a null-padded row for each parent that has no children.

    An inner join with the result is equivalent to a left join with ``children``. Unlike the left join, it can be split
    across tasks when the children are skewed toward one parent.
    """
    childless = parents.select(key).join(
        get_distinct_keys(children, key), key, "left_anti"
    )
    return children.unionByName(childless, allowMissingColumns=True)


def unmatched_or_null(
    left: DataFrame, right: DataFrame, key: str, nullable_col: str
) -> JoinResult:
    """Keep each left row once if it has no match, and once per distinct match whose ``nullable_col`` is null.

    Unlike an anti join, a null match keeps the row even if it also has non-null matches. ``left`` must have one row per
    key. Both sides are read and shuffled once, and the result is materialized. Unlike a left join, every stage can be
    split across tasks when a hot key has many matches.
    """
    joined = materialize(
        join_salted_summary(left, right, key, nullable_col), "unmatched-or-null"
    )
    left_rows = joined.filter(col("_match").isNull())
    null_matches = joined.filter(col("_match").isNotNull()).select(key, "_match.*")
    matched = (
        left_rows.filter("_has_null").select(*left.columns).join(null_matches, key)
    )
    unmatched = left_rows.filter(~col("_has_null")).select(*left.columns)
    return JoinResult(
        left_rows.select(*left.columns),
        matched.unionByName(unmatched, allowMissingColumns=True),
    )


def join_salted_summary(
    left: DataFrame, right: DataFrame, key: str, nullable_col: str
) -> DataFrame:
    """Return the left rows that ``unmatched_or_null`` keeps, plus one row per distinct null ``_match``.

    The summary of ``right`` has one unsalted row per key, which joins to the left row and supplies ``_has_null``. Each
    null match also serves as its own salt, so a hot key's matches spread across tasks and pass through the full outer
    join unmatched.
    """
    match = struct(*right.drop(key).columns)
    is_null = col(nullable_col).isNull()
    null_salt = lit(None).cast(right.drop(key).schema.toNullable())
    salts = explode(when(is_null, array(null_salt, match)).otherwise(array(null_salt)))
    salted = right.filter(col(key).isNotNull()).select(
        key, *alias_columns(_is_null=is_null, _salt=salts)
    )

    def salted_key(salt: ColumnOrName) -> Column:
        return struct(key, *alias_columns(salt=salt)).alias("_salted")

    summary = salted.groupBy(key, salted_key("_salt")).agg(
        bool_or("_is_null").alias("_has_null")
    )
    unsalted = left.select("*", salted_key(null_salt), lit(True).alias("_is_row"))
    is_unmatched_or_null = col("_is_row") & coalesce("_has_null", lit(True))
    joined = unsalted.join(summary, [key, "_salted"], "full").filter(
        is_unmatched_or_null | col("_salted.salt").isNotNull()
    )
    return joined.select(
        *left.columns,
        *alias_columns(_has_null=null_as_false("_has_null"), _match="_salted.salt"),
    )


def span_contains(
    start: ColumnOrName, end: ColumnOrName, timestamp: ColumnOrName
) -> Column:
    """Check that a timestamp is within an inclusive span. A null end is open-ended; a null start never matches."""
    start = column(start)
    end = column(end)
    timestamp = column(timestamp)
    return (start <= timestamp) & (end.isNull() | (end >= timestamp))


def join_effective_span(
    df: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Left join each row to the span with the same key that is in effect at the row's timestamp."""
    return join_summary(
        df, spans, keys, "left", where=span_contains(start_col, end_col, timestamp_col)
    )
