"""Current appointments table, upserted from batches that may contain duplicates, corrections and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carequeue.plans.appointments import current_versions
from carequeue.sources.schemas import SCHEMAS
from carequeue.sources.scratch import create_scratch_dir
from carequeue.sources.tables import MergedTable
from carequeue.sources.warehouse import Source, open_warehouse


class AppointmentTable:
    """Stores the latest version of each appointment. Merges are idempotent and independent of batch order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(spark, path, combine=current_versions)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, batch_df: DataFrame) -> None:
        self._table.merge(
            current_versions(batch_df.select(*SCHEMAS["sched_appt"].names))
        )


def merge_appointments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the source's appointments into the current appointments table at ``output``, and return the table."""
    table = AppointmentTable(spark, output or create_scratch_dir(spark, "appointments"))
    table.merge(open_warehouse(spark, source).table("sched_appt"))
    return table.read()
