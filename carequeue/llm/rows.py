"""Shared helpers for deduplicating and sampling operator inputs and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    struct,
    to_json,
    xxhash64,
)

from carequeue.functions.columns import alias_columns
from carequeue.operators.graphs import connected_components
from carequeue.operators.joins import join_summary
from carequeue.operators.ranking import first_per_key
from carequeue.session import apply_defaults
from carequeue.sources.scratch import frees_scratch, materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each session's original shuffle cleanup setting, stored once per active write so the list acts as a reference count.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = Lock()


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and let Spark clean up its upstream shuffle files.

    Losing an executor then recomputes at most one step, and local disks hold shuffle files for one step at a time.
    """
    apply_defaults(df.sparkSession)
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup until the last active write ends. It cannot stay on, as rerun plans need their files."""
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _saved_settings[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def deduplicate_by_id(
    df: DataFrame, id_column: str, *content_columns: str
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_columns`` values.

    Ties go to the row whose remaining columns are greatest when serialized as JSON. The ids are checked first, so the
    content is shuffled only if there are duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    duplicate_ids_df = (
        df.groupBy(col(id_column).alias("id")).count().filter(col("count") > 1)
    )
    tiebreaker = to_json(
        struct(*(f"`{name}`" for name in df.columns if name not in content_columns))
    )
    return (
        first_per_key(df, [id_column], [*map(desc, content_columns), tiebreaker.desc()])
        if duplicate_ids_df.count()
        else df
    )


def is_sample_candidate(hash_value: Column, size: int, total: int | Column) -> Column:
    """Return whether a hash is low enough to plausibly rank among the ``size`` smallest of ``total`` hashes.

    This prefilter sends only about twice the sample size to the final task, regardless of row and partition counts.
    """
    return (hash_value / 2.0**64 + 0.5) * total <= 2 * size + 100


def sample_ids(df: DataFrame, id_column: str, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` distinct ids by hash, so the result is independent of row order and task retries."""
    ids_df = df.select(id_column).dropna().distinct()
    id_hash = xxhash64(lit(seed), id_column)
    return (
        ids_df.filter(is_sample_candidate(id_hash, size, ids_df.count()))
        .orderBy(id_hash, id_column)
        .limit(size)
    )


def get_sample_texts(
    documents: DataFrame, sample: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the distinct ``label`` and full ``text`` pairs for a sample, treating null text as empty.

    The sample holds a bounded number of ids, each with a ``label``, and is broadcast to avoid shuffling the corpus.
    The pairs are deduplicated so that a heavily repeated text cannot dominate model training.
    """
    texts_df = documents.select(
        *alias_columns(id=id_column, text=coalesce(text_column, lit("")))
    )
    labels_df = broadcast(sample.select(*alias_columns(id=id_column, label="label")))
    return store(
        texts_df.join(labels_df, "id").select("label", "text").distinct(),
        "sample-texts",
    )


@frees_scratch
def smallest_connected(edges: DataFrame) -> DataFrame:
    """Map each ``node`` linked to another by an edge (``a``, ``b``) to the smallest node in its ``component``."""
    components_df = connected_components(edges)
    min_nodes_df = components_df.groupBy("component").agg(
        F.min("node").alias("_smallest")
    )
    relabeled_df = join_summary(components_df, min_nodes_df, ["component"]).select(
        "node", col("_smallest").alias("component")
    )
    return store(relabeled_df, "smallest-connected")
