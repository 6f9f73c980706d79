"""No-show prediction. A missed appointment keeps its referral off the worklist even though the patient wasn't seen."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, log, when

from carequeue.functions.dates import day, days_between
from carequeue.models import features, training
from carequeue.operators.joins import join_summary
from carequeue.plans.appointments import (
    COMPLETED,
    NO_SHOW,
    current_versions,
    has_contact_date,
)
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

# Smoothing constant: a patient's attendance history gets half weight at this many appointments.
_VISITS_FOR_HALF_WEIGHT = 3


def attendance_examples(db: Warehouse, history_cutoff: date) -> DataFrame:
    """Return every dated appointment with its ``no_show`` label and the features a saved no-show model needs.

    The label is null unless the appointment was completed or missed. A patient's attendance history only covers
    appointments before ``history_cutoff`` and always excludes the current appointment.
    """
    status = col("appt_status_c")
    appointments = current_versions(db.table("sched_appt")).filter(has_contact_date())
    appointments = appointments.withColumnsRenamed(
        {"pat_enc_csn_id": "appointment_id", "pat_id": "patient_id"}
    )
    appointments = appointments.withColumn(
        "no_show", when(status.isin(COMPLETED, NO_SHOW), status == NO_SHOW)
    )
    appointments = materialize(appointments, "dated-appointments")

    is_before_cutoff = day("contact_date") < history_cutoff
    outcome_flags = {
        name: (is_before_cutoff & col("no_show").eqNullSafe(outcome)).cast("int")
        for name, outcome in {"missed": True, "kept": False}.items()
    }
    history = appointments.groupBy("patient_id").agg(
        *(F.sum(flag).alias(name) for name, flag in outcome_flags.items())
    )
    missed_count, attended_count = (
        col(name) - flag for name, flag in outcome_flags.items()
    )
    smoothed_total = missed_count + attended_count + _VISITS_FOR_HALF_WEIGHT
    lead_days = days_between("appt_made_dttm", "contact_date")

    referrals = db.table("referral").select(
        "referral_id", *features.referral_features()
    )
    examples = features.with_patient(
        db, appointments.join(referrals, "referral_id", "left")
    )
    feature_exprs = {
        "lead_time": when(lead_days > 0, log(lead_days / 14)),
        "missed_before": 4 * missed_count / smoothed_total,
        "kept_before": attended_count / smoothed_total,
        "weekday": dayofweek(day("contact_date")).cast("string"),
        **features.categories("department_id"),
        **features.referral_features(),
        **features.patient_features("contact_date"),
    }
    examples = join_summary(examples, history, ["patient_id"], "left")
    return examples.select(
        "appointment_id",
        "contact_date",
        "no_show",
        *training.feature_columns(feature_exprs),
    )


def no_show_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Train a no-show classifier and score the completed and missed appointments of the last six months."""
    holdout_start = training.get_holdout_start_date(settings)
    examples = attendance_examples(open_warehouse(spark, source), holdout_start).dropna(
        subset="no_show"
    )
    examples = materialize(examples, "attendance-examples")
    is_train = day("contact_date") < holdout_start
    store = training.ModelStore(spark, output)
    model = store.save(
        training.fit_classifier(examples.filter(is_train), col("no_show"))
    )
    scored = training.with_score(model, examples.filter(~is_train))
    store.publish(training.evaluate_classifier(scored, "no_show"))
    return scored.select("appointment_id", "no_show", "score")
