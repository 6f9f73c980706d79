"""The unenriched worklist, with one row per referral-order pair. Used as the base for counts, queues and histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from carequeue.functions.dates import days_between
from carequeue.plans import records
from carequeue.plans.appointments import filter_awaiting_scheduling
from carequeue.plans.narrowing import prefilter_warehouse
from carequeue.plans.screening import (
    eligible_referrals,
    open_referrals,
    orders_in_scope,
)
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

PAIR_KEYS = ["referral_id", "order_id"]
LIST_COLUMNS = [*PAIR_KEYS, "patient_id", "department_id", "order_date", "order_age"]


def order_age(settings: Settings) -> Column:
    """Return the number of days from the order date to the run date, negative for future-dated orders."""
    return days_between("order_date", settings.run_date)


def with_scoped_orders(
    db: Warehouse, settings: Settings, referrals: DataFrame
) -> DataFrame:
    """Join referrals to their in-scope orders and add ``order_age``."""
    pairs = referrals.join(records.linked_pairs(db), "referral_id").join(
        orders_in_scope(db, settings), "order_id"
    )
    return pairs.withColumn("order_age", order_age(settings))


def get_unscheduled_pairs(db: Warehouse, settings: Settings) -> DataFrame:
    """Return one row per unscheduled pair, with all referral, patient and order columns. Spark prunes unused ones."""
    db = prefilter_warehouse(db, settings, open_referrals(db, settings))
    return with_scoped_orders(
        db, settings, filter_awaiting_scheduling(db, eligible_referrals(db, settings))
    )


def unscheduled_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct pairs of eligible referral and in-scope order that are awaiting scheduling."""
    return get_unscheduled_pairs(open_warehouse(spark, source), settings).select(
        *LIST_COLUMNS
    )
