"""Join the appointment and referral streams to report timely bookings and alert on overdue referrals."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.functions.dates import hours_interval, whole_units_between
from carequeue.operators.key_ranges import build_key_range_filter
from carequeue.plans.appointments import booked_at
from carequeue.streaming.live import (
    AppendSink,
    LiveTable,
    UpsertSink,
    register_stream_config,
)


def _select_bookings(appointments: DataFrame) -> DataFrame:
    return appointments.select(
        "referral_id",
        *alias_columns(appointment_id="pat_enc_csn_id", booked_at=booked_at()),
    ).dropna()


def _join_timely_bookings(
    referrals: DataFrame, bookings: DataFrame, within_hours: int
) -> DataFrame:
    """Join referral events to the bookings made within ``within_hours`` of entry. Inputs may mix both event types."""
    referrals = referrals.select("referral_id", "patient_id", "entry_date")
    bookings = bookings.select("referral_id", "appointment_id", "booked_at")
    is_timely = col("booked_at").between(
        col("entry_date"), col("entry_date") + hours_interval(within_hours)
    )
    minutes = whole_units_between(
        "entry_date", "booked_at", timedelta(minutes=1)
    ).alias("minutes_to_book")
    return (
        referrals.join(bookings, "referral_id")
        .filter(is_timely)
        .select(*bookings.columns, "patient_id", minutes)
    )


def live_bookings(
    referrals: DataFrame, appointments: DataFrame, folder: str, within_hours: int = 720
) -> LiveTable:
    """Emit each booking made within ``within_hours`` of its referral's entry exactly once, regardless of arrival order.

    Bookings are deduplicated in streaming state. Events are then stored sorted by referral, so a batch reads only its
    own key ranges: new bookings are joined to all referrals, and new referrals to bookings from earlier batches. A
    stream-stream join would permanently assign all bookings of a referral to a single task.
    """
    spark = referrals.sparkSession
    register_stream_config(spark, folder, within_hours=within_hours)
    event_sink = AppendSink(spark, f"{folder}/arrivals", ordered_by="referral_id")
    sink = AppendSink(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        event_sink.append(
            batch.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        events = event_sink.read().filter(build_key_range_filter(batch, "referral_id"))
        new_booking_matches = _join_timely_bookings(events, batch, within_hours)
        new_referral_matches = _join_timely_bookings(
            batch, events.filter(col("batch_id") < batch_id), within_hours
        )
        sink.append(new_booking_matches.unionByName(new_referral_matches), batch_id)

    referral_events = referrals.select(
        "referral_id", "entry_date", *alias_columns(patient_id="pat_id")
    )
    changes = referral_events.unionByName(
        _select_bookings(appointments).dropDuplicates(), allowMissingColumns=True
    )
    return LiveTable(changes, "append", process_batch, sink.read, folder)


def live_overdue_referrals(
    referrals: DataFrame,
    appointments: DataFrame,
    folder: str,
    within_hours: int = 336,
    clock: Callable[[], datetime] = datetime.now,
) -> LiveTable:
    """Maintain alerts for referrals that were neither booked nor closed by their deadline.

    Both streams are aggregated into one state row per referral. The table stores every referral not resolved in time,
    and reads return those whose deadline has passed according to ``clock``. An alert therefore fires without any new
    input, and a timely booking retracts it no matter how late that booking arrives.
    """
    register_stream_config(referrals.sparkSession, folder, within_hours=within_hours)
    deadline = col("entry_date") + hours_interval(within_hours)
    columns = dict(
        patient_id="pat_id",
        department_id="refd_to_dept_id",
        deadline=deadline,
        closed_at="close_date",
    )
    events = referrals.select("referral_id", *alias_columns(**columns))
    events = events.unionByName(
        _select_bookings(appointments).drop("appointment_id"), allowMissingColumns=True
    )
    state = events.groupBy("referral_id").agg(
        *(F.max(name).alias(name) for name in columns),
        F.min("booked_at").alias("booked_late_at"),
    )
    is_resolved = null_as_false(least("closed_at", "booked_late_at") <= col("deadline"))
    changes = (
        state.filter(col("deadline").isNotNull())
        .withColumn("is_open", ~is_resolved)
        .drop("closed_at")
    )
    sink = UpsertSink(referrals.sparkSession, folder, ["referral_id"])

    def read_alerts() -> DataFrame:
        return sink.read().filter(
            col("deadline") < lit(clock().isoformat()).cast("timestamp_ntz")
        )

    return LiveTable(
        changes,
        "update",
        lambda batch, batch_id: sink.upsert(batch, batch_id, "is_open"),
        read_alerts,
        folder,
    )
