"""Parquet tables with atomic commits, which stay readable if a job fails mid-write.

Spark's overwrite mode deletes the old files before the new ones are complete. Here, data is always written to a new
subdirectory, and a small versioned manifest then lists the subdirectories that make up the table. If two jobs modify a
table concurrently, the second one to commit fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carequeue.functions.columns import ColumnOrName, column
from carequeue.operators.key_ranges import sort_by_key
from carequeue.sources.folders import Folder, VersionLog

Record = dict[str, Any]

# Name of the single partition of an unpartitioned table.
UNPARTITIONED = "all"


class PendingWrite(NamedTuple):
    """Uncommitted data in a table's ``subfolder``. ``before`` is the manifest that the write is based on."""

    before: Record
    subfolder: str
    schema: StructType
    row_count: int


class StoredTable:
    """A table whose data and writer-supplied metadata (``notes``) are committed together atomically.

    Set ``divided_by`` to partition the files by a column, so that filters on it benefit from partition pruning.
    """

    def __init__(
        self, spark: SparkSession, path: str, divided_by: str | None = None
    ) -> None:
        self.spark = spark
        self._divided_by = [divided_by] if divided_by else []
        self._folder = Folder(spark, path)
        self._versions = VersionLog(self._folder, parts={}, notes={}, schema=None)

    @property
    def notes(self) -> dict[str, Any]:
        return self._versions.latest()["notes"]

    @property
    def partitions(self) -> list[str]:
        """The values of the non-empty partitions, as strings."""
        return list(self._versions.latest()["parts"])

    @property
    def paths(self) -> list[str]:
        """The paths of the current data. A path is never reused for different data."""
        return [
            self._folder / path for path in self._versions.latest()["parts"].values()
        ]

    def exists(self) -> bool:
        return self._versions.latest()["schema"] is not None

    def row_count(self) -> int:
        """Return the row count, scanning the table only if no count was recorded at write time."""
        recorded_count = self._versions.latest().get("row_count")
        return self.read().count() if recorded_count is None else recorded_count

    def read(self, *partitions: object) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later commits don't affect the result."""
        manifest = self._versions.latest()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"no table is stored in {self._folder.path}")
        selected_partitions = set(map(str, partitions)) or manifest["parts"]
        paths = [
            self._folder / path
            for name, path in manifest["parts"].items()
            if name in selected_partitions
        ]
        # Without this option, Spark refuses to read partitioned data from more than one base directory.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        return reader.schema(StructType.fromJson(manifest["schema"])).parquet(*paths)

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        manifest = self._versions.latest()
        self._publish(manifest, rows.schema, {UNPARTITIONED: self._write(rows)}, notes)
        return self.read()

    def draft(self, rows: DataFrame) -> PendingWrite:
        """Write ``rows``, counting them during the write. Readers don't see them until ``publish`` is called."""
        manifest = self._versions.latest()
        observation = Observation()
        subfolder = self._write(rows.observe(observation, count("*").alias("rows")))
        return PendingWrite(manifest, subfolder, rows.schema, observation.get["rows"])

    def publish(self, draft: PendingWrite, **notes: Any) -> DataFrame:
        """Commit a pending write as a full overwrite, record its ``row_count``, and return the stored data."""
        self._publish(
            draft.before,
            draft.schema,
            {UNPARTITIONED: draft.subfolder},
            notes,
            row_count=draft.row_count,
        )
        return self.read()

    def replace_partitions(
        self,
        rows: DataFrame | Sequence[DataFrame],
        partition_col: ColumnOrName,
        values: Iterable[object],
        **notes: Any,
    ) -> None:
        """Overwrite the partitions where ``partition_col`` is in ``values``, leaving the others unchanged.

        Values must be dates, numbers or plain words. A value with no matching rows ends up empty. Multiple DataFrames
        are written to separate subdirectories, so one can be deleted while another is still in use.
        """
        manifest = self._versions.latest()
        dfs = [rows] if isinstance(rows, DataFrame) else rows
        replaced_values = set(map(str, values))
        prefix = "partition="
        parts = {
            value: path
            for value, path in manifest["parts"].items()
            if value not in replaced_values
        }
        for df in dfs:
            subfolder = self._write(
                df.withColumn("partition", column(partition_col)), "partition"
            )
            partition_dirs = (
                name for name in self._folder.names(subfolder) if prefix in name
            )
            parts |= {
                name.removeprefix(prefix): f"{subfolder}/{name}"
                for name in partition_dirs
            }
        self._publish(manifest, dfs[0].schema, parts, {**manifest["notes"], **notes})

    def replace_with_partition(
        self, rows: DataFrame, value: object, replaced: Iterable[str], **notes: Any
    ) -> None:
        """Write ``rows`` as the partition ``value``, preserving their order, and drop the ``replaced`` partitions."""
        manifest = self._versions.latest()
        retained = {
            name: path
            for name, path in manifest["parts"].items()
            if name not in set(replaced)
        }
        self._publish(
            manifest,
            rows.schema,
            {**retained, str(value): self._write(rows)},
            {**manifest["notes"], **notes},
        )

    def annotate(self, **notes: Any) -> None:
        """Update the table's metadata without changing its data."""
        manifest = self._versions.latest()
        self._publish(
            manifest,
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            {**manifest["notes"], **notes},
        )

    def drop(self, keep_files: bool = False) -> None:
        """Drop the table and, unless ``keep_files`` is set, delete all of its files that this process wrote."""
        self._publish(self._versions.latest(), None, {}, {})
        if not keep_files:
            self.tidy(of_any_object=True)

    def tidy(self, of_any_object: bool = False) -> None:
        """Delete unreferenced files written by this instance or, with ``of_any_object``, by any in this process."""
        self._folder.remove_own(self._subfolders_in_use(), of_any_object)

    def leftovers(self) -> list[str]:
        """List unreferenced data directories. Those written by other processes are left to the site's retention job."""
        unreferenced = set(self._folder.names()) - self._subfolders_in_use()
        return [
            self._folder / name
            for name in sorted(unreferenced)
            if name.startswith("rows-")
        ]

    def _subfolders_in_use(self) -> frozenset[str]:
        return frozenset(
            path.partition("/")[0] for path in self._versions.latest()["parts"].values()
        )

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        subfolder = self._folder.make_subfolder("rows")
        rows.write.mode("append").partitionBy(*partition_by, *self._divided_by).parquet(
            self._folder / subfolder
        )
        return subfolder

    def _publish(
        self,
        manifest: Record,
        schema: StructType | None,
        parts: Record,
        notes: Record,
        **stats: Any,
    ) -> None:
        self._versions.publish(
            manifest,
            parts=parts,
            notes=notes,
            **stats,
            schema=schema and schema.jsonValue(),
        )


class MergedTable:
    """A merge-on-read table with one row per key, which upserts batches without a full rewrite.

    ``combine`` reduces rows to one per key and must give the same result however the rows are batched. Each batch is
    stored alongside the earlier ones and combined with them at read time. Tiered compaction keeps reads cheap: every
    ``fan_in`` batches are compacted into one, every ``fan_in`` of those again, and so on, so a row is rewritten only a
    few times. With ``ordered_by``, rows are stored sorted by that key, which makes selective reads on it cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
        ordered_by: str | None = None,
    ) -> None:
        self.stored = StoredTable(spark, path)
        self._combine = combine
        self._fan_in = fan_in
        self._ordered_by = ordered_by

    def merge(self, batch: DataFrame, /, **notes: Any) -> None:
        """Upsert a batch, which must have at most one row per key."""
        batch_id, compaction_span = self.stored.notes.get("merges", 0) + 1, 1
        while batch_id % (compaction_span * self._fan_in) == 0:
            compaction_span *= self._fan_in
        if to_compact := [
            part
            for part in self.stored.partitions
            if int(part) > batch_id - compaction_span
        ]:
            # Delete unreferenced files before compaction, not after, so readers of the current version can finish.
            self.stored.tidy()
            batch = self._combine(self.stored.read(*to_compact).unionByName(batch))
        self._write(batch, batch_id, to_compact, notes)

    def start_afresh(self, rows: DataFrame, /, **notes: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, 0, self.stored.partitions, notes)

    def _write(
        self, rows: DataFrame, batch_id: int, replaced: list[str], notes: Record
    ) -> None:
        rows = sort_by_key(rows, self._ordered_by) if self._ordered_by else rows
        self.stored.replace_with_partition(
            rows, batch_id, replaced, merges=batch_id, **notes
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table, applying the optional ``key_filter`` before rows are combined."""
        df = self.stored.read()
        return self._combine(key_filter(df) if key_filter else df)


def store(rows: DataFrame, path: str, **notes: Any) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``rows`` and return the stored data."""
    return StoredTable(rows.sparkSession, path).replace(rows, **notes)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet()


def create_small_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver-side values, sent as data so they don't appear in plans or event logs."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
