"""Patient outreach reports: contact lists, preferred channels and prioritized call queues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    least,
    lit,
    transform,
    when,
)

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.functions.dates import day, days_between, shift_days
from carequeue.functions.text import is_yes, unless_blank
from carequeue.operators.ranking import top_n_per_key
from carequeue.operators.sampling import stratified_sample
from carequeue.plans import records
from carequeue.plans.appointments import (
    CANCELLED,
    NO_SHOW,
    current_versions,
    is_cancelled_or_no_show,
)
from carequeue.plans.cohort import mobile_numbers
from carequeue.plans.screening import eligible_referrals
from carequeue.plans.unscheduled import PAIR_KEYS, get_unscheduled_pairs
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.warehouse import Source, open_warehouse


def contact_by_channel(settings: Settings) -> dict[str, Column]:
    """Map each channel, in priority order, to the patient's phone number or email (null if missing or not opted in)."""
    mobile = array_min(transform(mobile_numbers(settings), unless_blank))
    return {
        "sms": when(is_yes("send_sms_yn", settings.ignore_case), mobile),
        "email": when(
            is_yes("notif_pat_email_yn", settings.ignore_case),
            unless_blank("email_address"),
        ),
        "call": coalesce(
            mobile, unless_blank("home_phone"), unless_blank("work_phone")
        ),
    }


def patient_outreach_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bundle each patient's unscheduled orders into one contact, on the best channel that the patient allows."""
    db = open_warehouse(spark, source)
    aggregations = {
        "referrals": count_distinct("referral_id"),
        "order_count": count_distinct("order_id"),
        "max_age": F.max("order_age"),
    }
    patient_backlog = (
        get_unscheduled_pairs(db, settings)
        .groupBy("patient_id")
        .agg(*alias_columns(**aggregations))
    )
    patients = db.decode(
        patient_backlog.join(records.patients(db), "patient_id", "left"),
        language="language_c",
    )

    contacts = contact_by_channel(settings)
    channel = coalesce(
        *(when(contact.isNotNull(), name) for name, contact in contacts.items()),
        lit("none"),
    )
    return patients.select(
        "patient_id",
        *aggregations,
        "language",
        *alias_columns(channel=channel, contact=coalesce(*contacts.values())),
    )


def department_call_queues(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, length: int = 25
) -> DataFrame:
    """Return the top ``length`` unscheduled referrals per department, ranked by the age of their oldest order."""
    referrals = (
        get_unscheduled_pairs(open_warehouse(spark, source), settings)
        .groupBy("referral_id", "patient_id", "department_id")
        .agg(*alias_columns(order_count=count("*"), max_age=F.max("order_age")))
    )
    sort_order = [desc_nulls_last("max_age"), "referral_id"]
    queues = top_n_per_key(
        referrals, ["department_id"], sort_order, length, "queue_position"
    )
    return queues.select(
        "department_id",
        "queue_position",
        "referral_id",
        "patient_id",
        "order_count",
        "max_age",
    )


def expiring_orders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    within_days: int = 30,
) -> DataFrame:
    """Find unscheduled pairs about to drop off the worklist because the order expires or the referral ages out."""
    order_expiry = day("standing_exp_date")
    referral_expiry = shift_days("entry_date", settings.referral_lookback_days)
    last_day = least(order_expiry, referral_expiry)
    expiry_columns = alias_columns(
        last_listed_day=last_day,
        days_left=days_between(settings.run_date, last_day),
        cause=when(order_expiry == last_day, "order_expires").otherwise(
            "referral_ages_out"
        ),
    )
    pairs = get_unscheduled_pairs(open_warehouse(spark, source), settings)
    return pairs.select(
        *PAIR_KEYS, "patient_id", "department_id", *expiry_columns
    ).filter(col("days_left") <= within_days)


def cancelled_only_referrals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find eligible referrals whose appointments were all cancellations or no-shows.

    They still need booking, but the worklist excludes them because their appointments have dates.
    """
    db = open_warehouse(spark, source)
    status = col("appt_status_c")
    aggregations = {
        "cancellations": count_if(status == CANCELLED),
        "no_shows": count_if(status == NO_SHOW),
        "last_appointment_day": F.max(day("contact_date")),
    }
    cancelled_or_no_show_only = (
        current_versions(db.table("sched_appt"))
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                all_fell_through=bool_and(null_as_false(is_cancelled_or_no_show())),
                **aggregations,
            )
        )
        .filter("all_fell_through")
    )
    days_since = days_between("last_appointment_day", settings.run_date)
    referrals = eligible_referrals(db, settings).join(
        cancelled_or_no_show_only, "referral_id"
    )
    return referrals.select(
        "referral_id", "patient_id", *aggregations, days_since.alias("days_since")
    )


def worklist_review_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of unscheduled pairs, stratified by department, for manual chart review."""
    pairs = get_unscheduled_pairs(open_warehouse(spark, source), settings).select(
        "department_id", *PAIR_KEYS
    )
    sampled = stratified_sample(pairs, ["department_id"], PAIR_KEYS, one_in, seed)
    return sampled.select(
        "department_id", col("draw").cast("int"), *PAIR_KEYS, "group_size", "weight"
    )
