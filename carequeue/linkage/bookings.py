"""Matching of referrals to appointments that were booked without a referral link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import day, days_between
from carequeue.operators.joins import join_summary, semi_join
from carequeue.operators.ranking import with_row_number
from carequeue.plans.appointments import get_active_appointments
from carequeue.plans.unscheduled import get_unscheduled_pairs
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

_MATCH_KEYS = ["patient_id", "department_id"]


def unlinked_booking_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match worklist referrals to visits booked without a known referral, so that those patients aren't called.

    A scheduled or completed visit is eligible for a referral with the same patient and department that was entered on
    or before the visit date. Referrals are matched greedily, oldest first, to the earliest unmatched eligible visit,
    with ties broken by the smaller id. ``candidates`` counts all eligible visits for the referral.

    No iteration is needed: the n-th referral matches the n-th visit, offset by the number of visits that predate every
    referral still unmatched. That offset is computed from daily running counts.
    """
    db = open_warehouse(spark, source)
    worklist = get_unscheduled_pairs(db, settings).select(
        "referral_id", *_MATCH_KEYS, day("entry_date").alias("day")
    )
    referrals = materialize(worklist.dropna().distinct(), "listed-referrals")
    visits = materialize(_get_unlinked_visits(db, referrals), "unlinked-visits")

    def sum_prior_days(count_column: str) -> Column:
        return F.sum(count_column).over(running_window) - col(count_column)

    partition_window = Window.partitionBy(*_MATCH_KEYS)
    running_window = partition_window.orderBy("day")
    daily_counts = (
        referrals.unionByName(visits, allowMissingColumns=True)
        .groupBy(*_MATCH_KEYS, "day")
        .agg(
            *alias_columns(entries=count("referral_id"), visits=count("appointment_id"))
        )
        .withColumn("surplus", sum_prior_days("visits") - sum_prior_days("entries"))
        .withColumn(
            "candidates",
            F.sum("visits").over(partition_window) - sum_prior_days("visits"),
        )
        .select(
            *_MATCH_KEYS,
            "day",
            "candidates",
            F.max("surplus").over(running_window).alias("skipped"),
        )
    )
    ranked_referrals = join_summary(
        with_row_number(referrals, _MATCH_KEYS, ["day", "referral_id"], "turn"),
        daily_counts,
        [*_MATCH_KEYS, "day"],
    )
    ranked_visits = with_row_number(
        visits, _MATCH_KEYS, ["day", "appointment_id"], "place"
    ).withColumnRenamed("day", "appointment_day")
    matches = ranked_referrals.withColumn("place", col("turn") + col("skipped")).join(
        ranked_visits, [*_MATCH_KEYS, "place"]
    )
    wait_days = days_between("day", "appointment_day").alias("days_after_entry")
    return matches.select(
        "referral_id",
        *_MATCH_KEYS,
        "appointment_id",
        "appointment_day",
        wait_days,
        "candidates",
    )


def _get_unlinked_visits(db: Warehouse, referrals: DataFrame) -> DataFrame:
    columns = alias_columns(
        appointment_id="pat_enc_csn_id", patient_id="pat_id", day=day("contact_date")
    )
    visits = semi_join(
        get_active_appointments(db).select("referral_id", "department_id", *columns),
        referrals,
        *_MATCH_KEYS,
    )
    return visits.join(db.table("referral"), "referral_id", "left_anti").drop(
        "referral_id"
    )
