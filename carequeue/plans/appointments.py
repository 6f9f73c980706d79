"""Appointment queries. The source keeps every delivered version, and a row is *dated* if it has a contact date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_and,
    bool_or,
    col,
    desc_nulls_last,
    when,
)

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.functions.dates import day, days_between
from carequeue.operators.joins import (
    JoinResult,
    get_distinct_keys,
    semi_join,
    unmatched_or_null,
)
from carequeue.operators.ranking import first_per_key
from carequeue.plans import records
from carequeue.sources.warehouse import Warehouse

SCHEDULED = 1
COMPLETED = 2
CANCELLED = 3
NO_SHOW = 4

# An appointment's current version is the first when sorted by these columns in descending order.
VERSION_ORDER = (
    "update_dttm",
    "appt_status_c",
    "contact_date",
    "referral_id",
    "pat_id",
    "department_id",
    "appt_made_dttm",
)


def has_contact_date() -> Column:
    return col("contact_date").isNotNull()


def is_scheduled_or_completed() -> Column:
    return has_contact_date() & col("appt_status_c").isin(SCHEDULED, COMPLETED)


def is_cancelled_or_no_show() -> Column:
    return has_contact_date() & col("appt_status_c").isin(CANCELLED, NO_SHOW)


def booked_at() -> Column:
    """Return the booking timestamp, or null if the row has no contact date."""
    return when(has_contact_date(), col("appt_made_dttm"))


def current_versions(appointments: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each appointment, keeping all columns."""
    return first_per_key(
        appointments,
        ["pat_enc_csn_id"],
        [desc_nulls_last(name) for name in VERSION_ORDER],
    )


def get_active_appointments(db: Warehouse) -> DataFrame:
    """Return appointments whose current version is dated and either scheduled or completed."""
    return current_versions(db.table("sched_appt")).filter(is_scheduled_or_completed())


def summarize_bookings(appointments: DataFrame) -> DataFrame:
    """Aggregate all appointment versions to one row per referral that has appointments.

    ``has_dated`` and ``all_dated`` indicate whether any or all rows are dated, ``first_booked_at`` is the earliest
    booking time of a dated row, and ``seen`` indicates whether any row is completed.
    """
    return (
        appointments.filter(col("referral_id").isNotNull())
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                has_dated=bool_or(has_contact_date()),
                all_dated=bool_and(has_contact_date()),
                first_booked_at=F.min(booked_at()),
                seen=bool_or(null_as_false(col("appt_status_c") == COMPLETED)),
            )
        )
    )


def referrals_with_bookings(db: Warehouse) -> DataFrame:
    """Return all referrals with the ``summarize_bookings`` columns and ``days_to_book`` from entry to first booking."""
    df = records.referrals(db).join(
        summarize_bookings(db.table("sched_appt")), "referral_id", "left"
    )
    return df.withColumns(
        {
            "has_dated": null_as_false("has_dated"),
            "seen": null_as_false("seen"),
            "days_to_book": days_between("entry_date", "first_booked_at"),
        }
    )


def referral_waits(db: Warehouse) -> DataFrame:
    """Return referrals with an active appointment on or after their entry date, with ``wait_days`` to the earliest."""
    visits = get_active_appointments(db).withColumn("visit_day", day("contact_date"))
    referrals = records.referrals(db)
    wait_days = days_between("entry_date", "visit_day")
    return (
        referrals.join(
            get_distinct_keys(visits, "referral_id", "visit_day"), "referral_id"
        )
        .filter(wait_days >= 0)
        .groupBy("referral_id")
        .agg(
            *(any_value(name).alias(name) for name in referrals.columns[1:]),
            F.min(wait_days).alias("wait_days"),
        )
    )


def filter_awaiting_scheduling(db: Warehouse, referrals: DataFrame) -> DataFrame:
    """Keep referrals with no appointment rows or at least one undated row, regardless of appointment status."""
    booking_summary = summarize_bookings(db.table("sched_appt")).select(
        "referral_id", "all_dated"
    )
    return (
        referrals.join(booking_summary, "referral_id", "left")
        .filter(~null_as_false("all_dated"))
        .drop("all_dated")
    )


def get_appointments_with_status(db: Warehouse) -> DataFrame:
    """Return every appointment row with all source columns and the decoded status name."""
    appointments = db.table("sched_appt", extra_columns=True).drop("appointment_status")
    return db.decode(appointments, appointment_status="appt_status_c").select(
        *(f"`{name}`" for name in appointments.columns), "appointment_status"
    )


def join_undated_appointments(
    referrals: DataFrame, appointments: DataFrame
) -> JoinResult:
    """Return the referrals awaiting scheduling, both on their own and joined to each of their undated appointments.

    See ``filter_awaiting_scheduling`` for the rule and ``get_appointments_with_status`` for the ``appointments`` input.
    """
    output_cols = alias_columns(
        appointment_id="pat_enc_csn_id", appointment_date="contact_date"
    )
    appointments = appointments.select(
        "referral_id", "appointment_status", *output_cols
    )
    return unmatched_or_null(referrals, appointments, "referral_id", "appointment_date")


def get_cohort_appointments(db: Warehouse, cohort: DataFrame) -> DataFrame:
    """Return every appointment row, of any status or version, whose ``referral_id`` is in ``cohort``."""
    return semi_join(get_appointments_with_status(db), cohort, "referral_id", wide=True)
