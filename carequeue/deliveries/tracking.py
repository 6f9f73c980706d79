"""Persistent tracking of every referral-order pair that has appeared in a worklist delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from carequeue.functions.columns import alias_columns
from carequeue.plans.unscheduled import PAIR_KEYS, unscheduled_orders
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import create_scratch_dir
from carequeue.sources.tables import StoredTable
from carequeue.sources.warehouse import Source


class TrackingTable:
    """One row per pair, with first and last seen dates, a delivery count and whether it is in the latest delivery.

    Deliveries may arrive out of order. Merging a run date that has already been merged is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, delivery: DataFrame, run_date: date) -> None:
        """Upsert the worklist for one run date. ``delivery`` must have one row per pair."""
        merged_dates = self._table.notes.get("run_dates", [])
        if str(run_date) in merged_dates:
            return
        run_dates = sorted([*merged_dates, str(run_date)])
        tracking_columns = alias_columns(
            first_seen=lit(run_date), last_seen=lit(run_date), times_seen=lit(1)
        )
        df = delivery.select(*PAIR_KEYS, "patient_id", "order_age", *tracking_columns)
        if self._table.exists():
            df = df.unionByName(self.read().drop("active"))
        tracked = df.groupBy(*PAIR_KEYS).agg(
            *alias_columns(
                patient_id=max_by("patient_id", "last_seen"),
                order_age=max_by("order_age", "last_seen"),
                first_seen=F.min("first_seen"),
                last_seen=F.max("last_seen"),
                times_seen=F.sum("times_seen").cast("int"),
                active=F.max("last_seen") == date.fromisoformat(run_dates[-1]),
            )
        )
        self._table.tidy()
        self._table.replace(tracked, run_dates=run_dates)


def track_worklist(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the run date's worklist into the tracking table at ``output``, and return the updated table."""
    tracking = TrackingTable(spark, output or create_scratch_dir(spark, "tracking"))
    tracking.merge(unscheduled_orders(spark, source, settings), settings.run_date)
    return tracking.read()
