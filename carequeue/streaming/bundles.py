"""Sessionize each patient's closely spaced referrals into bundles that can be booked in a single call."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import hours_interval, whole_units_between
from carequeue.operators.intervals import with_period_start
from carequeue.operators.key_ranges import lookup_by_keys
from carequeue.streaming.live import LiveTable, UpsertSink, register_stream_config

_BUNDLE_KEYS = ["patient_id", "first_entry"]


def _bundle_aggregates() -> dict[str, Column]:
    return {
        "first_entry": F.min("first_entry"),
        "last_entry": F.max("last_entry"),
        "referrals": F.sum("referrals"),
        "first_referral_id": F.min("first_referral_id"),
    }


def _preaggregate_by_window(referrals: DataFrame, gap_hours: int) -> DataFrame:
    """Pre-aggregate each patient's referrals into tumbling windows of ``gap_hours``.

    Referrals in the same window always belong to the same bundle. This bounds the rows left to sort by the number of
    windows, however many referrals a patient has.
    """
    origin = lit("0001-01-01").cast("timestamp_ntz")
    bucketed = referrals.dropna(subset=["pat_id", "entry_date"]).select(
        *alias_columns(
            patient_id="pat_id",
            slot=whole_units_between(origin, "entry_date", timedelta(hours=gap_hours)),
            first_entry="entry_date",
            last_entry="entry_date",
            referrals=lit(1),
            first_referral_id="referral_id",
        )
    )
    return (
        bucketed.groupBy("patient_id", "slot")
        .agg(*alias_columns(**_bundle_aggregates()))
        .drop("slot")
    )


def live_bundles(referrals: DataFrame, folder: str, gap_hours: int = 72) -> LiveTable:
    """Maintain each patient's bundles of referrals at most ``gap_hours`` apart, including bundles that are still open.

    Spark's session windows either drop rows behind a watermark or rewrite all sessions in every batch. Instead, each
    batch is merged with the stored bundles of its patients, so a late referral can still merge two bundles. Bundles
    are stored sorted by patient, so a batch reads only its own key ranges.
    """
    register_stream_config(referrals.sparkSession, folder, gap_hours=gap_hours)
    sink = UpsertSink(
        referrals.sparkSession, folder, _BUNDLE_KEYS, ordered_by="patient_id"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        intervals = _preaggregate_by_window(batch, gap_hours)
        if sink.exists():
            patients = batch.select(col("pat_id").alias("patient_id"))
            intervals = sink.read(
                lambda stored: lookup_by_keys(stored, patients, "patient_id")
            ).unionByName(intervals)
        intervals = with_period_start(
            intervals,
            ["patient_id"],
            "first_entry",
            "last_entry",
            hours_interval(gap_hours),
        )

        # Write every interval's key: the first in each bundle holds the aggregates, and the rest become tombstones.
        window = Window.partitionBy("patient_id", "period_start")
        totals = {
            name: agg.over(window)
            for name, agg in _bundle_aggregates().items()
            if name not in _BUNDLE_KEYS
        }
        is_first = col("first_entry") == col("period_start")
        sink.upsert(
            intervals.select(
                *_BUNDLE_KEYS, *alias_columns(**totals, opens=is_first)
            ).distinct(),
            batch_id,
            present="opens",
        )

    return LiveTable(referrals, "append", merge_batch, sink.read, folder)
