"""Models that predict, at referral entry, whether a referral will be booked and how long the patient will wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, lit, log1p, median

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.functions.dates import day, days_between
from carequeue.models import features, training
from carequeue.plans.appointments import referral_waits, referrals_with_bookings
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

BOOKING_DAYS = 30


def entry_features() -> features.Features:
    return {
        **features.categories("department_id"),
        **features.referral_features(),
        **features.patient_features("entry_date"),
    }


def booking_examples(db: Warehouse) -> DataFrame:
    """Return every referral with its ``booked_30`` label and the features a saved booking model needs."""
    referrals = features.with_patient(
        db, features.with_link_counts(db, referrals_with_bookings(db))
    )
    return referrals.select(
        "referral_id",
        *alias_columns(
            entry_day=day("entry_date"),
            booked_30=null_as_false(col("days_to_book") <= BOOKING_DAYS),
        ),
        *training.feature_columns({**entry_features(), **features.link_features()}),
    )


def booking_propensity_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Score the last six months' referrals by their probability of being booked within 30 days of entry.

    The training period ends a month before the holdout period, so its labels were known by then. Referrals less than
    30 days old are scored but excluded from the evaluation metrics.
    """
    examples = materialize(
        booking_examples(open_warehouse(spark, source)), "booking-examples"
    )
    train_df = examples.filter(
        col("entry_day") < training.get_holdout_start_date(settings, months=7)
    )
    store = training.ModelStore(spark, output)
    model = store.save(training.fit_classifier(train_df, col("booked_30")))

    scored = training.with_score(
        model,
        examples.filter(col("entry_day") >= training.get_holdout_start_date(settings)),
    )
    eval_df = scored.filter(
        days_between("entry_day", settings.run_date) >= BOOKING_DAYS
    )
    store.publish(training.evaluate_classifier(eval_df, "booked_30"))
    return scored.select("referral_id", "booked_30", "score")


def wait_examples(db: Warehouse, referrals: DataFrame) -> DataFrame:
    """Add the features a saved wait-time model needs to the given ``records.referrals`` rows."""
    return features.with_patient(db, referrals).select(
        *referrals.columns, *training.feature_columns(entry_features())
    )


def appointment_wait_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict the days to first appointment for the last six months' referrals that have an appointment.

    Wait times are long-tailed, so the model fits a log-transformed target and predicts the typical wait, not the mean.
    """
    db = open_warehouse(spark, source)
    examples = materialize(wait_examples(db, referral_waits(db)), "wait-examples")
    is_train = day("entry_date") < training.get_holdout_start_date(settings)
    store = training.ModelStore(spark, output)
    model = store.save(
        training.fit_regressor(examples.filter(is_train), log1p("wait_days"))
    )

    predicted_days = greatest(expm1("prediction"), lit(0.0)).alias("predicted_days")
    scored = model.transform(examples.filter(~is_train)).select(
        "referral_id", "wait_days", predicted_days
    )
    median_wait = examples.filter(is_train).select(median("wait_days")).scalar()
    errors = scored.select(
        *alias_columns(
            model=F.abs(col("wait_days") - col("predicted_days")),
            usual=F.abs(col("wait_days") - median_wait),
        )
    )
    metrics = errors.agg(
        *alias_columns(
            held_out_rows=count("*"),
            mean_absolute_error=avg("model"),
            error_of_median_wait=avg("usual"),
        )
    )
    store.publish(metrics)
    return scored
