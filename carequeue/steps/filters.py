"""Filter steps. Each returns the rows that pass one rule, along with the column that the rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carequeue.operators.filters import not_in
from carequeue.plans import records
from carequeue.plans.coverage import recent_spans
from carequeue.plans.diagnoses import get_primary_diagnoses
from carequeue.plans.screening import (
    get_min_entry_date,
    get_min_expiry_date,
    eligible_referrals,
    order_rules,
    referral_rules,
    get_referrals_with_status,
    get_orders_for_screening,
)
from carequeue.settings import DEFAULTS, OPTIONAL_ORDER_TYPE_NAMES, Settings
from carequeue.sources.warehouse import Source, open_warehouse


def recent_referrals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return referrals entered within the lookback period or after the run date."""
    referrals = records.referrals(
        open_warehouse(spark, source), get_min_entry_date(settings)
    )
    return referrals.filter(referral_rules(settings)["recent"]).select(
        "referral_id", "entry_date"
    )


def living_patients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return patients whose living status is neither null nor deceased."""
    patients = records.patients(open_warehouse(spark, source))
    return patients.filter(referral_rules(settings)["living"]).select(
        "patient_id", "pat_living_stat_c"
    )


def unhandled_referrals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return referrals whose scheduling status name is neither null nor excluded."""
    referrals = get_referrals_with_status(open_warehouse(spark, source))
    return referrals.filter(referral_rules(settings)["status_open"]).select(
        "referral_id", "scheduling_status"
    )


def orders_of_included_types(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orders whose type is neither null nor excluded."""
    db = open_warehouse(spark, source)
    orders = db.decode(records.orders(db), order_type="order_type_c")
    return orders.filter(order_rules(settings)["type_ok"]).select(
        "order_id", "order_type_c"
    )


def orders_of_included_classes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orders whose class is neither null nor excluded. Classes are strings, so '01' does not match '1'."""
    orders = records.orders(open_warehouse(spark, source))
    return orders.filter(order_rules(settings)["class_ok"]).select(
        "order_id", "order_class_c"
    )


def orders_of_included_categories(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orders whose procedure exists and has a category that is neither null nor excluded."""
    orders = get_orders_for_screening(open_warehouse(spark, source), settings).filter(
        order_rules(settings)["category_ok"]
    )
    return orders.select("order_id", "procedure_id", "procedure_category")


def unexpired_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orders that have no expiry date or are still valid on the run date."""
    orders = records.orders(
        open_warehouse(spark, source), get_min_expiry_date(settings)
    )
    return orders.filter(order_rules(settings)["unexpired"]).select(
        "order_id", "standing_exp_date"
    )


def orders_without_optional_types(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orders whose type name is neither null nor excluded by the site (default: commonly excluded types)."""
    db = open_warehouse(spark, source)
    orders = db.decode(records.orders(db), order_type="order_type_c").select(
        "order_id", "order_type"
    )
    excluded_types = settings.excluded_order_type_names or OPTIONAL_ORDER_TYPE_NAMES
    return orders.filter(not_in("order_type", excluded_types, settings.ignore_case))


def diagnoses_flagged_primary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return diagnoses flagged as primary."""
    return get_primary_diagnoses(open_warehouse(spark, source), settings)


def open_or_recent_spans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return membership spans that are open or ended within the lookback period."""
    return recent_spans(open_warehouse(spark, source), settings)


def referrals_passing_all_rules(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return referrals that pass every enabled rule."""
    referrals = eligible_referrals(open_warehouse(spark, source), settings)
    return referrals.select(
        "referral_id", "entry_date", "pat_living_stat_c", "scheduling_status"
    )
