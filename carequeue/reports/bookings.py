"""Reports on referral booking rates, wait times and demographic breakdowns."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    product,
    trunc,
    try_divide,
    when,
)

from carequeue.deliveries.history import build_worklists_as_of
from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.functions.dates import day, days_between, last_month_ends
from carequeue.operators.joins import get_distinct_keys
from carequeue.operators.summaries import summarize_distribution
from carequeue.plans import records
from carequeue.plans.appointments import (
    CANCELLED,
    booked_at,
    current_versions,
    is_cancelled_or_no_show,
    is_scheduled_or_completed,
    referral_waits,
    referrals_with_bookings,
)
from carequeue.plans.cohort import primary_race_codes
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.warehouse import Source, open_warehouse

# Maps each demographic dimension used to compare booking rates to its code column.
_DEMOGRAPHIC_COLUMNS = {
    "language": "language_c",
    "ethnicity": "ethnic_group_c",
    "gender": "sex_c",
    "state": "state_c",
    "race": "patient_race_c",
}


def referral_conversion_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Count referrals booked (within 7, 30 and 90 days, and overall) and seen, by entry month and referral class."""
    referrals = referrals_with_bookings(open_warehouse(spark, source)).filter(
        col("entry_date").isNotNull()
    )
    return referrals.groupBy(
        trunc(day("entry_date"), "month").alias("entry_month"), "rfl_class_c"
    ).agg(
        count("*").alias("referrals"),
        *(
            count_if(col("days_to_book") <= days).alias(f"booked_{days}")
            for days in (7, 30, 90)
        ),
        count("days_to_book").alias("booked"),
        count_if("seen").alias("seen"),
        (count("days_to_book") / count("*")).alias("booking_rate"),
    )


def appointment_wait_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of the wait from referral to first appointment, by department and entry quarter."""
    waits = referral_waits(open_warehouse(spark, source))
    waits = waits.withColumn("entry_quarter", trunc(day("entry_date"), "quarter"))
    group_keys = ["department_id", "entry_quarter"]
    wait_stats = summarize_distribution(
        waits, group_keys, "wait_days", median=Fraction(1, 2), p90=Fraction(9, 10)
    )
    return wait_stats.select(
        *group_keys,
        *alias_columns(
            referrals="count",
            mean_wait="mean",
            median_wait="median",
            p90_wait="p90",
            max_wait="max",
        ),
    )


def booking_survival_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of referrals still unbooked, by referral class and days waited.

    Referrals with no booking by the run date are right-censored at that date.
    """
    is_booked = null_as_false(day("first_booked_at") <= settings.run_date)
    observed_days = when(is_booked, greatest("days_to_book", lit(0))).otherwise(
        days_between("entry_date", settings.run_date)
    )
    durations = (
        referrals_with_bookings(open_warehouse(spark, source))
        .filter(day("entry_date") <= settings.run_date)
        .groupBy("rfl_class_c", observed_days.alias("wait_days"))
        .agg(*alias_columns(leaving=count("*"), booked=count_if(is_booked)))
    )
    class_window = Window.partitionBy("rfl_class_c")
    at_risk = F.sum("leaving").over(class_window.orderBy(desc("wait_days")))
    risk_table = durations.select(
        "rfl_class_c", "wait_days", at_risk.alias("at_risk"), "booked"
    ).filter(col("booked") > 0)
    survival_probability = product(1 - col("booked") / col("at_risk")).over(
        class_window.orderBy("wait_days")
    )
    return risk_table.withColumn("unbooked_share", survival_probability)


def worklist_recovery_rate(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    within_days: int = 30,
    months: int = 11,
) -> DataFrame:
    """Compute the share of referrals on each month-end worklist booked in the next ``within_days`` days, by department.

    Only month ends whose follow-up period has elapsed by the run date are included.
    """
    db = open_warehouse(spark, source)
    run_dates = last_month_ends(settings.run_date - timedelta(days=within_days), months)
    worklist_referrals = (
        build_worklists_as_of(db, settings, run_dates)
        .select("referral_id", "run_date", "department_id")
        .distinct()
    )

    bookings = db.table("sched_appt").withColumn("run_date", explode(lit(run_dates)))
    follow_up_bookings = bookings.filter(
        days_between("run_date", booked_at()).between(1, within_days)
    )
    recoveries = get_distinct_keys(
        follow_up_bookings, "referral_id", "run_date"
    ).withColumn("is_recovered", lit(True))

    recovered_count = count("is_recovered")
    return (
        worklist_referrals.join(recoveries, ["referral_id", "run_date"], "left")
        .groupBy("run_date", "department_id")
        .agg(
            *alias_columns(
                listed=count("*"),
                recovered=recovered_count,
                recovery_rate=recovered_count / count("*"),
            )
        )
    )


def booking_rate_by_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Compare referral booking rates across patient language, ethnicity, gender, state and race."""
    db = open_warehouse(spark, source)
    patients = (
        referrals_with_bookings(db)
        .groupBy("patient_id")
        .agg(
            *alias_columns(referrals=count("*"), with_appointment=count_if("has_dated"))
        )
        .join(
            records.patients(db).withColumn(
                "patient_race_c", array_min(primary_race_codes())
            ),
            "patient_id",
        )
    )
    group_counts = (
        db.decode(patients, **_DEMOGRAPHIC_COLUMNS)
        .unpivot(
            ["referrals", "with_appointment"],
            list(_DEMOGRAPHIC_COLUMNS),
            "dimension",
            "group_name",
        )
        .groupBy("dimension", "group_name")
        .agg(
            *alias_columns(
                referrals=F.sum("referrals"),
                patients=count("*"),
                with_appointment=F.sum("with_appointment"),
            )
        )
    )
    dimension_window = Window.partitionBy("dimension")
    rate = col("with_appointment") / col("referrals")
    overall_rate = F.sum("with_appointment").over(dimension_window) / F.sum(
        "referrals"
    ).over(dimension_window)
    return group_counts.select(
        "*",
        *alias_columns(booking_rate=rate, rate_ratio=try_divide(rate, overall_rate)),
    )


def rebooking_after_missed_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Count referrals with a scheduled or completed appointment after their first cancellation or no-show, by department.

    These referrals never return to the worklist, so this shows which departments follow up on their own. The failure
    time is the visit time for a no-show, and the update time for a cancellation (falling back to the visit time if
    null). A referral is ``rebooked`` if a scheduled or completed appointment was booked at or after its first failure.
    Otherwise it is ``booked_ahead`` if one booked earlier, or at an unknown time, takes place after the failure.
    """
    db = open_warehouse(spark, source)
    failed_at = coalesce(
        when(col("appt_status_c") == CANCELLED, col("update_dttm")), "contact_date"
    )
    bookings = (
        current_versions(db.table("sched_appt"))
        .groupBy("referral_id")
        .agg(
            F.min(when(is_cancelled_or_no_show(), failed_at)).alias("first_failure"),
            F.max(when(is_scheduled_or_completed(), col("appt_made_dttm"))).alias(
                "last_booking"
            ),
            F.max(when(is_scheduled_or_completed(), col("contact_date"))).alias(
                "last_visit"
            ),
        )
        .dropna(subset="first_failure")
    )
    is_rebooked = null_as_false(col("last_booking") >= col("first_failure"))
    return (
        records.referrals(db)
        .join(bookings, "referral_id")
        .groupBy("department_id")
        .agg(
            count("*").alias("referrals"),
            count_if(is_rebooked).alias("rebooked"),
            count_if(~is_rebooked & (col("last_visit") > col("first_failure"))).alias(
                "booked_ahead"
            ),
            (count_if(is_rebooked) / count("*")).alias("rebooking_rate"),
        )
    )
