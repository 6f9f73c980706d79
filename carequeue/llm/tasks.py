"""Helpers for running vectorized Arrow and NumPy code in Spark tasks, on size-bounded chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from carequeue.session import apply_defaults, get_shuffle_partitions

# Approximate number of text bytes processed at a time. A single text that exceeds this is not split.
CHUNK_BYTES = 4 << 20
# Each shard gets its own task, up to this many shards per shuffle partition.
_SHARDS_PER_PARTITION = 4
# Size Arrow batches to fit in one chunk, so neither the Python worker nor its executor buffers more than that.
_WORKER_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES * 15 // 16)
}

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and add this library's location on the driver to the workers' ``PYTHONPATH``."""
    apply_defaults(spark, _WORKER_DEFAULTS)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of equal values."""
    return pairwise([*np.flatnonzero(is_run_start(values)).tolist(), len(values)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Uses a plain sort, several times faster than ``numpy.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice texts into consecutive chunks of similar size, each within ``max_bytes`` excluding its last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    num_chunks = offsets[-1] // max_bytes + 1
    return (
        slice(start, end)
        for start, end in iter_runs(offsets[:-1] * num_chunks // (offsets[-1] + 1))
    )


def _group_batches(batches: Iterable[Batch], max_bytes: int) -> Iterator[list[Batch]]:
    """Yield groups of consecutive batches that are estimated to fit in ``max_bytes``, with at least one batch each."""
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes + batch.nbytes > max_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to all rows, in chunks bounded by the byte size of the ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, _group_batches(batches, max_bytes)):
            yield from (
                func(batch[chunk])
                for chunk in iter_chunk_slices(batch["text"], max_bytes)
            )
        _release_memory()

    configure_workers(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_shards(
    df: DataFrame,
    shard_column: str,
    num_shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each shard. Shards are numbered from 0 and distributed evenly across tasks."""

    def process_shard(table: pa.Table) -> pa.Table:
        result = func(table)
        _release_memory()
        return result

    configure_workers(df.sparkSession)
    num_tasks = min(
        num_shards, _SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return (
        df.repartitionById(num_tasks, shard_column)
        .groupBy(shard_column)
        .applyInArrow(process_shard, schema)
    )


def with_text_metric(
    df: DataFrame,
    output_column: str,
    text_column: str,
    metric_fn: Callable[[pa.Array], np.ndarray],
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace ``output_column`` with one number per text, calling ``metric_fn`` on size-bounded chunks."""

    def compute_metric(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(pa.concat_arrays, _group_batches(batches, max_bytes)):
            yield from (
                pa.array(metric_fn(texts[chunk]), pa.float64())
                for chunk in iter_chunk_slices(texts, max_bytes)
            )
        _release_memory()

    configure_workers(df.sparkSession)
    return df.withColumn(
        output_column, arrow_udf(compute_metric, "double")(text_column)
    )
