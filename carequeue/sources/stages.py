"""Named intermediate results, available to downstream steps and ad hoc SQL queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from carequeue.sources.scratch import create_scratch_dir
from carequeue.sources.tables import StoredTable

log = logging.getLogger(__name__)

# Subdirectory of a staged extract's folder that holds its stages.
STAGES_FOLDER = "stages"


class StageStore:
    """Persist the stages of one run, each as a stored table and a temporary view of the same name.

    Every stage is tagged with the ``stamp`` of the run that wrote it. A run restarted with the same folder and stamp
    reuses its completed stages. A stage with any other stamp is stale, and partial writes are never visible.

    The data of a replaced or dropped stage is deleted if this process wrote it, in any attempt. Data written by another
    process is never deleted, but is logged for the site's retention job. Sites that need to audit earlier stages can
    set ``keep_superseded``. Every version is recorded with its stamp and row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        stamp: Mapping[str, str] | None = None,
        keep_superseded: bool = False,
    ) -> None:
        self.spark = spark
        self._keep_superseded = keep_superseded
        self._folder = folder or create_scratch_dir(spark, "stages")
        self._stamp = dict(stamp or {})
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str) -> StoredTable:
        if name not in self._tables:
            self._tables[name] = StoredTable(self.spark, f"{self._folder}/{name}")
        return self._tables[name]

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the named stage, overwriting any existing one, and return the stored data."""
        table = self.table(name)
        stored_df = _register_temp_view(
            name, table.publish(table.draft(df), **self._stamp)
        )
        self._free(name)
        return stored_df

    def ensure(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named stage, building and storing it unless this run has already completed it."""
        table = self.table(name)
        if table.exists() and table.notes == self._stamp:
            return _register_temp_view(name, table.read())
        return self.put(name, build())

    def drop_all(self) -> None:
        """Drop every stage that this run has used."""
        for name, table in self._tables.items():
            self.spark.catalog.dropTempView(name)
            table.drop(keep_files=self._keep_superseded)
            self._free(name)

    def _free(self, name: str) -> None:
        if self._keep_superseded:
            return
        self.table(name).tidy(of_any_object=True)
        for path in self.table(name).leftovers():
            log.warning("%s was left by another process and can be removed", path)


def _register_temp_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
