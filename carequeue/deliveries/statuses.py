"""Persistent referral status history (SCD Type 2). The sources store only the current status."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    nullif,
)

from carequeue.functions.columns import alias_columns
from carequeue.operators.intervals import with_period_start
from carequeue.operators.summaries import explode_rows
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import ScratchScope, materialize, create_scratch_dir
from carequeue.sources.tables import UNPARTITIONED, StoredTable
from carequeue.sources.warehouse import Source, open_warehouse

STATUS_COLUMNS = ["rfl_status_c", "sched_status_c"]

_STATE_COLUMNS = ["referral_id", *STATUS_COLUMNS]
_OPEN_END_DATE = date.max


class StatusHistory:
    """SCD Type 2 table with one row per referral and run of consecutive snapshots with equal statuses (null-safe).

    ``valid_from`` is the date of the run's first snapshot. ``valid_to`` is the date of the first snapshot after the run,
    or null if there is none. Snapshots may arrive out of order, and reloading a date replaces its earlier snapshot.

    Periods are partitioned by end date. A snapshot cannot affect a period that ended before its date, so the latest
    snapshot rewrites only the open periods, while a late-arriving one also rewrites those closed since its date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, snapshots: DataFrame, dates: Collection[date]) -> None:
        """Merge the snapshots for the given dates. Each referral must appear at most once per ``snapshot_date``.

        The dates are passed separately because an empty snapshot must still close all open periods.
        """
        if not dates:
            return
        all_dates = sorted(
            {*map(date.fromisoformat, self._table.notes.get("dates", [])), *dates}
        )
        next_date = dict(zip(all_dates, [*all_dates[1:], _OPEN_END_DATE]))
        valid_to_map = create_map(
            *(lit(day) for start in set(dates) for day in (start, next_date[start]))
        )
        intervals = snapshots.select(
            *_STATE_COLUMNS,
            *alias_columns(
                valid_from="snapshot_date", valid_to=valid_to_map[col("snapshot_date")]
            ),
        )
        intervals = intervals.dropna(subset="valid_to")

        affected_partitions = [
            *all_dates[all_dates.index(min(dates)) :],
            _OPEN_END_DATE,
            UNPARTITIONED,
        ]
        # Existing history remains valid for the date ranges that the incoming snapshots do not cover.
        unchanged_ranges = [
            list(days)
            for is_incoming, days in groupby(all_dates, dates.__contains__)
            if not is_incoming
        ]
        if unchanged_ranges:
            bounds = explode_rows(
                *(
                    {"start": lit(days[0]), "end": lit(next_date[days[-1]])}
                    for days in unchanged_ranges
                )
            )
            clipped_bounds = alias_columns(
                valid_from=greatest("valid_from", "start"),
                valid_to=least("valid_to", "end"),
            )
            existing = (
                self._table.read(*affected_partitions)
                .select("*", bounds)
                .select(*_STATE_COLUMNS, *clipped_bounds)
            )
            intervals = intervals.unionByName(
                existing.filter(col("valid_from") < col("valid_to"))
            )

        periods = with_period_start(
            intervals, _STATE_COLUMNS, "valid_from", "valid_to", reach=0
        ).groupBy(*_STATE_COLUMNS, "period_start")
        validity = alias_columns(
            valid_from=F.min("valid_from"),
            valid_to=nullif(F.max("valid_to"), lit(_OPEN_END_DATE)),
        )
        history = periods.agg(*validity).select(
            "referral_id", "valid_from", "valid_to", *STATUS_COLUMNS
        )
        self._table.tidy()
        with ScratchScope() as scope:
            history, is_open = (
                materialize(history, "changed-periods"),
                col("valid_to").isNull(),
            )
            batches = [history.filter(is_open), history.filter(~is_open)]
            partition_key = coalesce("valid_to", lit(_OPEN_END_DATE))
            self._table.replace_partitions(
                batches,
                partition_key,
                affected_partitions,
                dates=list(map(str, all_dates)),
            )
            scope.keep_only()


def record_referral_statuses(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Merge the current referral statuses into the history at ``output`` as of the run date, and return the history."""
    history = StatusHistory(
        spark, output or create_scratch_dir(spark, "status-history")
    )
    referrals = open_warehouse(spark, source).table("referral")
    history.merge(
        referrals.withColumn("snapshot_date", lit(settings.run_date)),
        [settings.run_date],
    )
    return history.read()
