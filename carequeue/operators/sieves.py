"""Bloom filters that use one side's join keys to drop non-matching rows from the other side before the shuffle.

The filter is a table of blocks of eight 64-bit words. Each key hashes to one block and sets one bit in each of its words
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). It is built with an aggregation and
applied with a broadcast join. Its size is capped by a setting, regardless of the number of keys.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, LongType

from carequeue.operators.filters import all_of
from carequeue.session import BLOOM_FILTER_MAX_BYTES, BLOOM_FILTER_MIN_TABLE_BYTES
from carequeue.sources.scratch import materialize

log = logging.getLogger(__name__)

_WORD_COLUMNS = [f"_sieve_word_{word_index}" for word_index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
# The false positive rate is about 0.1% at the target bits per key, and would exceed 50% below the minimum.
_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 16, 3
# A Bloom filter's cost is independent of row width, so the size of a table with wide rows is scaled by this factor.
_WIDE_ROW_WEIGHT = 32


def should_use_bloom_filter(df: DataFrame, wide: bool = False) -> bool:
    """Return whether the source tables of ``df`` are large enough for the shuffle savings to justify a Bloom filter."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )
    return source_bytes * (
        _WIDE_ROW_WEIGHT if wide else 1
    ) > BLOOM_FILTER_MIN_TABLE_BYTES.of(df.sparkSession)


class BloomFilter:
    """A lazily built Bloom filter that keeps every row whose key is in ``keys``, plus a few false positives.

    With ``wide``, the filter is applied to much smaller tables. Given an ``estimate`` of the distinct key count, it is
    built without materializing and counting the keys. An underestimate only raises the false positive rate.
    """

    def __init__(
        self, keys: DataFrame, wide: bool = False, estimate: int | None = None
    ) -> None:
        self._keys = keys
        self._wide = wide
        self._estimate = estimate

    @cached_property
    def keys(self) -> DataFrame:
        """The distinct non-null keys, materialized so that a subsequent exact join can reuse them."""
        return materialize(self._distinct_keys(), "sieve-keys")

    def sift(self, df: DataFrame, *keys: str) -> DataFrame:
        """Apply the filter to ``df``. This is a no-op if it is small, the key types differ or the filter is saturated."""
        if not should_use_bloom_filter(df, self._wide) or _get_hash_key_types(
            df.select(*keys)
        ) != _get_hash_key_types(self._keys):
            return df
        if not self._size:
            return df
        block_index, bitmasks = self._place(keys)
        all_bits_set = all_of(
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, bitmasks)
        )
        return df.join(
            broadcast(self._blocks),
            (block_index == col("_sieve_block")) & all_bits_set,
            "left_semi",
        )

    def _distinct_keys(self) -> DataFrame:
        all_non_null = all_of(col(key).isNotNull() for key in self._keys.columns)
        return self._keys.filter(all_non_null).distinct()

    @cached_property
    def _size(self) -> int:
        """The number of blocks, or 0 if the false positive rate would be too high even at the maximum size."""
        key_count = self.keys.count() if self._estimate is None else self._estimate
        max_blocks = (
            8 * BLOOM_FILTER_MAX_BYTES.of(self._keys.sparkSession) // _BLOCK_BITS
        )
        if max_blocks * _BLOCK_BITS < key_count * _LEAST_BITS_PER_KEY:
            log.info(
                "%d keys are too many for %s, so all rows are shuffled",
                key_count,
                BLOOM_FILTER_MAX_BYTES.key,
            )
            return 0
        return min(max_blocks, math.ceil((key_count + 1) * _BITS_PER_KEY / _BLOCK_BITS))

    @cached_property
    def _blocks(self) -> DataFrame:
        keys_df = self.keys if self._estimate is None else self._distinct_keys()
        block_index, bitmasks = self._place(keys_df.columns)
        # Repartition before aggregating, because keys are much cheaper to shuffle than partially aggregated blocks.
        by_block = (
            keys_df.withColumn("_sieve_block", block_index)
            .repartition("_sieve_block")
            .groupBy("_sieve_block")
        )
        return materialize(
            by_block.agg(
                *(
                    bit_or(mask).alias(word)
                    for word, mask in zip(_WORD_COLUMNS, bitmasks)
                )
            ),
            "sieve",
        )

    def _place(self, keys: list[str] | tuple[str, ...]) -> tuple[Column, list[Column]]:
        """Return a key's block index and its bitmask for each word of the block."""
        typed_keys = [
            col(key).cast(data_type)
            for key, data_type in zip(keys, _get_hash_key_types(self._keys))
        ]
        word_hashes = (
            shiftright(xxhash64(lit("bits"), *typed_keys), 6 * i)
            for i in range(len(_WORD_COLUMNS))
        )
        bitmasks = [
            call_function(
                "shiftleft", lit(1).cast("long"), word_hash.bitwiseAND(63).cast("int")
            )
            for word_hash in word_hashes
        ]
        return pmod(xxhash64(*typed_keys), lit(self._size)), bitmasks


def materialize_with_bloom_filters(
    df: DataFrame, label: str, *key_sets: Sequence[str]
) -> tuple[DataFrame, list[BloomFilter]]:
    """Materialize ``df`` and return it with a wide-row Bloom filter per key set, sized from metrics of the write."""
    observation = Observation()
    estimates = (
        approx_count_distinct(struct(*keys)).alias(" ".join(keys)) for keys in key_sets
    )
    materialized_df = materialize(df.observe(observation, *estimates), label)
    return materialized_df, [
        BloomFilter(
            materialized_df.select(*keys),
            wide=True,
            estimate=observation.get[" ".join(keys)],
        )
        for keys in key_sets
    ]


def _get_hash_key_types(keys: DataFrame) -> list[DataType]:
    """Return the key types for hashing. Integral types are widened to long, because a value's hash depends on its type."""
    return [
        LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        for field in keys.schema
    ]
