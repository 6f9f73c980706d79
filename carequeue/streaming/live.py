"""Streaming sources and idempotent sinks for incrementally maintained tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from carequeue.operators.ranking import first_per_key
from carequeue.session import STREAM_DEFAULTS, apply_defaults
from carequeue.sources.folders import Folder
from carequeue.sources.schemas import SCHEMAS
from carequeue.sources.scratch import ScratchScope
from carequeue.sources.tables import MergedTable, StoredTable, create_empty_df

BEFORE_FIRST_BATCH = -1


def read_source_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table from the Parquet files in a folder and its subfolders, using its declared schema."""
    # With the default maxFileAge, Spark would skip a late file that is more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def _is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Check the batch against the table's last committed batch ID, since Spark replays an interrupted batch."""
    last_batch_id = table.notes.get("batch_id", BEFORE_FIRST_BATCH)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"the stream is at batch {batch_id} but its table at {last_batch_id}; start over in a new folder"
        )
    return batch_id > last_batch_id or not table.exists()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it when the block exits."""
    rows.persist().count()
    try:
        yield rows
    finally:
        rows.unpersist()


def register_stream_config(spark: SparkSession, folder: str, **config: object) -> None:
    """Record a live table's config on first use and reject a different one later, which would mix their results."""
    directory = Folder(spark, folder)
    filename = "made-with.json"
    if not directory.exists(filename):
        directory.write_json(filename, config)
    if (stored_config := directory.read_json(filename)) != config:
        raise ValueError(
            f"the table in {folder} was made with {stored_config}; keep to that or start over in a new folder"
        )


class AppendSink:
    """A sink that appends each batch exactly once. Rows can be looked up by the ``ordered_by`` sort key."""

    def __init__(
        self, spark: SparkSession, folder: str, ordered_by: str | None = None
    ) -> None:
        self._table = MergedTable(
            spark, f"{folder}/table", lambda rows: rows, ordered_by=ordered_by
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if _is_new_batch(self._table.stored, batch_id):
            self._table.merge(rows, batch_id=batch_id)


class UpsertSink:
    """A sink that upserts or deletes rows by key, applying each batch exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        ordered_by: str | None = None,
    ) -> None:
        keep_latest = partial(first_per_key, keys=keys, order=[desc("_batch")])
        self._table = MergedTable(
            spark, f"{folder}/table", keep_latest, ordered_by=ordered_by
        )

    @property
    def notes(self) -> dict[str, Any]:
        return self._table.stored.notes

    def exists(self) -> bool:
        return self._table.stored.exists()

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        return self._table.read(prefilter).filter("_present").drop("_present", "_batch")

    def upsert(
        self, rows: DataFrame, batch_id: int, present: str | None = None
    ) -> None:
        """Upsert the rows, one per key. If ``present`` names a column, keys for which it is false are deleted."""
        if _is_new_batch(self._table.stored, batch_id):
            self._table.merge(self._marked(rows, batch_id, present), batch_id=batch_id)

    def start_afresh(self, rows: DataFrame, batch_id: int, **notes: Any) -> None:
        """Overwrite the table with ``rows``, as its snapshot after the given batch."""
        self._table.start_afresh(
            self._marked(rows, batch_id), batch_id=batch_id, **notes
        )

    @staticmethod
    def _marked(
        rows: DataFrame, batch_id: int, present: str | None = None
    ) -> DataFrame:
        rows = (
            rows.withColumnRenamed(present, "_present")
            if present
            else rows.withColumn("_present", lit(True))
        )
        return rows.withColumn("_batch", lit(batch_id).cast("long"))


@dataclass(frozen=True)
class LiveTable:
    """A stream of ``changes``, with callbacks to ``apply`` a micro-batch to a stored table and ``read`` that table.

    The table and the stream's checkpoint are both stored in ``folder``. Restarting with the same folder resumes from
    the checkpoint without losing or duplicating rows.
    """

    changes: DataFrame
    output_mode: str
    apply: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or process available data and stop."""
        apply_defaults(self.changes.sparkSession, STREAM_DEFAULTS)
        return (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._apply_computed)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table."""
        self.start().awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            # No data has arrived yet, so apply an empty batch to initialize the table's schema.
            self.apply(
                create_empty_df(self.changes.sparkSession, self.changes.schema),
                BEFORE_FIRST_BATCH,
            )
            return self.read()

    def _apply_computed(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits streaming state only when a batch is fully evaluated, so materialize it even if the sink skips it.
        with cached(batch), ScratchScope() as scope:
            self.apply(batch, batch_id)
            scope.keep_only()
