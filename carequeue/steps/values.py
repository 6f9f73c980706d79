"""Steps that compute derived columns and return them alongside their source columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import day, shift_days
from carequeue.functions.text import text_in
from carequeue.plans import records
from carequeue.plans.diagnoses import enrich_diagnosis
from carequeue.plans.screening import get_referrals_with_status
from carequeue.plans.unscheduled import order_age
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.warehouse import Source, open_warehouse


def referral_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's entry and close timestamps truncated to dates."""
    referrals = records.referrals(open_warehouse(spark, source))
    date_columns = alias_columns(
        entry_day=day("entry_date"), close_day=day("close_date")
    )
    return referrals.select("referral_id", "entry_date", *date_columns)


def referrals_against_run_date(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the run date to each referral and flag those entered after it."""
    run_date = day(settings.run_date)
    run_columns = alias_columns(
        run_date=run_date, entered_later=day("entry_date") > run_date
    )
    return records.referrals(open_warehouse(spark, source)).select(
        "referral_id", "entry_date", *run_columns
    )


def referral_lookback_ends(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last run date whose lookback window includes each referral.

    The window is measured in days, not calendar years.
    """
    last_day = shift_days("entry_date", settings.referral_lookback_days).alias(
        "last_recent_day"
    )
    return records.referrals(open_warehouse(spark, source)).select(
        "referral_id", "entry_date", last_day
    )


def order_ages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's age in calendar days as of the run date."""
    orders = records.orders(open_warehouse(spark, source))
    return orders.select(
        "order_id", "order_date", order_age(settings).alias("order_age")
    )


def diagnosis_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ICD-10 code list of each recorded diagnosis, falling back to the ICD-9 list when it is null."""
    db = open_warehouse(spark, source)
    return enrich_diagnosis(db, db.table("pat_enc_dx")).select(
        "pat_enc_csn_id", "dx_id", "dx_code"
    )


def scheduling_status_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag referrals whose scheduling status is on the exclusion list, both case-sensitively and case-insensitively."""
    statuses = settings.excluded_scheduling_statuses
    matches = alias_columns(
        excluded=text_in("scheduling_status", statuses),
        excluded_ignoring_case=text_in("scheduling_status", statuses, ignore_case=True),
    )
    return get_referrals_with_status(open_warehouse(spark, source)).select(
        "referral_id", "scheduling_status", *matches
    )
