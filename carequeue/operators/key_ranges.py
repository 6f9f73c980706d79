"""Look up a small set of integer keys in a large table without a full scan.

Parquet stores min/max statistics for every row group and page. When a table is sorted by its key, a range filter on
that key lets Spark skip the row groups and pages that cannot match.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, xxhash64

from carequeue.operators.joins import semi_join

_MAX_RANGES = 64
_NUM_BUCKETS = 4096


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort rows by key for writing. Rows for a hot key can still be split across files."""
    return df.repartitionByRange(key, xxhash64(*df.columns)).sortWithinPartitions(key)


def lookup_by_keys(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    unique: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``batch``. Cache ``batch`` first, as it is read several times.

    ``unique`` and ``wide`` describe ``table``; see ``semi_join``.
    """
    return semi_join(
        table.filter(build_key_range_filter(batch, key)),
        batch,
        key,
        unique=unique,
        wide=wide,
    )


def compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a bounded number of ranges that cover all keys in the batch, split at the widest gaps between keys."""
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = shiftright(key, ((max_key - min_key) // _NUM_BUCKETS).bit_length())
    bounds = sorted(
        row[1:]
        for row in batch.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    split_points = heapq.nlargest(
        _MAX_RANGES - 1,
        range(1, len(bounds)),
        key=lambda i: bounds[i][0] - bounds[i - 1][1],
    )
    return [
        (bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise([0, *sorted(split_points), len(bounds)])
    ]


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches every key in the batch and as few other keys as possible."""
    predicates = (
        f"(`{key}` >= {low} AND `{key}` <= {high})"
        for low, high in compute_key_ranges(batch, key)
    )
    return expr(" OR ".join(predicates) or "false")
