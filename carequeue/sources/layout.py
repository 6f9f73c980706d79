"""Storage layout for a site's copy of the source tables, designed to minimize scans and size estimation.

Referrals age out, orders expire and coverage ends, so most historical rows are irrelevant to a run. These tables are
partitioned by the month of the relevant date, which lets a run prune partitions older than its look-back window. Tables
that get ranked are stored with the size of their largest group, which a run would otherwise have to estimate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, year

from carequeue.functions.columns import null_as_zero
from carequeue.sources.tables import UNPARTITIONED, StoredTable

# The two partitions of a table, and the lineage columns that trace a rejected record to its source.
LOADED = "loaded"
REJECTED = "rejected"
EVIDENCE = ("source_file", "raw_record")
MONTH_COLUMN = "stored_month"
# The date column that determines when each table's rows age out.
PARTITION_DATE_COLUMNS = {
    "referral": "entry_date",
    "order_proc": "standing_exp_date",
    "coverage_member": "mem_eff_to_date",
}
# The grouping keys within which each table's rows are ranked.
RANKING_KEYS = {
    "coverage_member": ("pat_id", "coverage_id"),
    "proc_history": ("proc_id",),
}

# Keep mistyped years from creating partitions: earlier dates go to the first month, later ones to the null partition.
_FIRST_MONTH, _LAST_MONTH = 199001, 209912


def month_partition_filter(start_date: date) -> Column:
    """Return a partition filter that keeps at least every row that is undated or dated on or after ``start_date``."""
    return col(MONTH_COLUMN).isNull() | (
        col(MONTH_COLUMN) >= 100 * start_date.year + start_date.month
    )


class SourceTable(StoredTable):
    """A stored source table. Its metadata records whether it is partitioned ``by_month`` and its ``largest_group`` size."""

    def __init__(self, spark: SparkSession, path: str, name: str) -> None:
        super().__init__(
            spark,
            path,
            divided_by=MONTH_COLUMN if name in PARTITION_DATE_COLUMNS else None,
        )
        self._name = name

    def store(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Rows with a ``raw_record`` failed to parse and go to the rejected partition."""
        is_rejected = (
            col("raw_record").isNotNull() if "raw_record" in df.columns else lit(False)
        )
        load_status = when(is_rejected, REJECTED).otherwise(LOADED)
        if date_column := PARTITION_DATE_COLUMNS.get(self._name):
            month = 100 * year(date_column) + F.month(date_column)
            df = df.withColumn(
                MONTH_COLUMN,
                when(month <= _LAST_MONTH, greatest(month, lit(_FIRST_MONTH))),
            )
            # Rebalance so that a small month is written as one file, while a large one is still split across tasks.
            df = df.hint("rebalance", MONTH_COLUMN)
        self.replace_partitions(
            df,
            load_status,
            self.partitions,
            by_month=bool(date_column),
            largest_group=None,
        )
        if keys := RANKING_KEYS.get(self._name):
            self.annotate(
                largest_group=self.loaded()
                .groupBy(*keys)
                .count()
                .agg(null_as_zero(F.max("count")))
                .first()[0]
            )

    def loaded(self) -> DataFrame:
        """Return all rows except the rejected ones."""
        return self.read(LOADED, UNPARTITIONED).drop(*EVIDENCE)
