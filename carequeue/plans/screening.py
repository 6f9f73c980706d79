"""Screening rules that determine which referrals are eligible for outreach and which orders are in scope."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carequeue.functions.dates import DateLike, days_before
from carequeue.operators.filters import (
    Rules,
    apply_rules,
    not_in,
    not_expired,
    rule_flags,
    disable_rules,
    within_lookback,
)
from carequeue.plans import records
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse


def referral_rules(settings: Settings, run_date: DateLike | None = None) -> Rules:
    """Build the referral eligibility rules.

    A referral with an unknown patient or scheduling status fails, so that nobody is contacted based on missing data.
    ``run_date`` overrides ``settings.run_date`` and may be a column.
    """
    run_date = settings.run_date if run_date is None else run_date
    rules = {
        "recent": within_lookback(
            "entry_date", run_date, settings.referral_lookback_days
        ),
        "living": col("pat_living_stat_c") != settings.deceased_code,
        "status_open": not_in(
            "scheduling_status",
            settings.excluded_scheduling_statuses,
            settings.ignore_case,
        ),
    }
    return disable_rules(rules, settings.switched_off)


def order_rules(settings: Settings, run_date: DateLike | None = None) -> Rules:
    """Build the order scope rules. Order age and status are ignored; an unknown type, class or procedure fails."""
    run_date = settings.run_date if run_date is None else run_date
    rules = {
        "type_ok": not_in("order_type_c", settings.excluded_order_types)
        & not_in(
            "order_type", settings.excluded_order_type_names, settings.ignore_case
        ),
        "class_ok": not_in(
            "order_class_c", settings.excluded_order_classes, settings.ignore_case
        ),
        "category_ok": not_in(
            "procedure_category",
            settings.excluded_procedure_categories,
            settings.ignore_case,
        ),
        "unexpired": not_expired("standing_exp_date", run_date),
    }
    return disable_rules(rules, settings.switched_off)


def get_min_entry_date(settings: Settings) -> date | None:
    """Return the earliest referral entry date that passes the ``recent`` rule, or None if the rule is disabled."""
    earliest = days_before(settings.run_date, settings.referral_lookback_days)
    return None if "recent" in settings.switched_off else earliest


def get_min_expiry_date(settings: Settings) -> date | None:
    """Return the earliest order expiry date that passes the ``unexpired`` rule, or None if the rule is disabled."""
    return None if "unexpired" in settings.switched_off else settings.run_date


def get_referrals_with_status(db: Warehouse, since: date | None = None) -> DataFrame:
    return db.decode(records.referrals(db, since), scheduling_status="sched_status_c")


def get_referrals_for_screening(db: Warehouse) -> DataFrame:
    """Return all referrals, joined to their patients, with the columns required by ``referral_rules``."""
    return get_referrals_with_status(db).join(
        records.patients(db), "patient_id", "left"
    )


def get_orders_for_screening(
    db: Warehouse, settings: Settings, since: date | None = None
) -> DataFrame:
    """Return all orders with the columns required by ``order_rules``."""
    orders = db.master(
        records.orders(db, since), "procedure_id", procedure_category="proc_cat_id"
    )
    return (
        db.decode(orders, order_type="order_type_c")
        if settings.excluded_order_type_names
        else orders
    )


def open_referrals(db: Warehouse, settings: Settings) -> DataFrame:
    """Return referrals that pass the ``recent`` and ``status_open`` rules, without applying ``living``."""
    rules = referral_rules(settings)
    return get_referrals_with_status(db, get_min_entry_date(settings)).filter(
        rules["recent"] & rules["status_open"]
    )


def with_living_patient(db: Warehouse, settings: Settings, df: DataFrame) -> DataFrame:
    """Join the patient columns and keep rows that pass the ``living`` rule."""
    return df.join(records.patients(db), "patient_id", "left").filter(
        referral_rules(settings)["living"]
    )


def eligible_referrals(db: Warehouse, settings: Settings) -> DataFrame:
    """Return referrals that pass all ``referral_rules``, joined to their patients."""
    return with_living_patient(db, settings, open_referrals(db, settings))


def orders_in_scope(db: Warehouse, settings: Settings) -> DataFrame:
    """Return orders that pass all ``order_rules``."""
    return apply_rules(
        get_orders_for_screening(db, settings, get_min_expiry_date(settings)),
        order_rules(settings),
    )


def referral_screening(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report a pass/fail flag per rule for every referral, to explain why it is or isn't eligible."""
    referrals = get_referrals_for_screening(open_warehouse(spark, source))
    return referrals.select(
        "referral_id", *rule_flags(referral_rules(settings), overall="eligible")
    )


def order_screening(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report a pass/fail flag per rule for every order, to explain why it is or isn't in scope."""
    orders = get_orders_for_screening(open_warehouse(spark, source), settings)
    return orders.select(
        "order_id", *rule_flags(order_rules(settings), overall="in_scope")
    )
