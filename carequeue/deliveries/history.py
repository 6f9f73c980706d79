"""The list of unscheduled orders as it stood on earlier days, and what changed between two of them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.functions.dates import DateLike, day, days_between, last_month_ends
from carequeue.operators.joins import join_summary
from carequeue.plans.appointments import has_contact_date
from carequeue.plans.screening import eligible_referrals, order_rules, referral_rules
from carequeue.plans.unscheduled import PAIR_KEYS, with_scoped_orders
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import create_scratch_dir
from carequeue.sources.tables import StoredTable, store
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse


def _get_candidate_pairs(
    db: Warehouse, settings: Settings, start_date: date
) -> DataFrame:
    """Return the referral-order pairs that may be listed on or after ``start_date``, with their first booking dates.

    Over time, pairs can only age out of the lookback period or expire, so the rules for ``start_date`` are the least
    restrictive. An appointment with no booking timestamp is treated as having always existed.
    """
    settings = replace(settings, run_date=start_date)
    booked_date = coalesce(day("appt_made_dttm"), lit(start_date))
    bookings = db.table("sched_appt").groupBy("referral_id")
    bookings = bookings.agg(
        *alias_columns(
            any_since=F.min(booked_date),
            undated_since=F.min(when(~has_contact_date(), booked_date)),
        )
    )
    pairs = with_scoped_orders(db, settings, eligible_referrals(db, settings))
    return join_summary(pairs, bookings, ["referral_id"], "left")


def _is_listed(settings: Settings, run_date: DateLike) -> Column:
    """Return whether a candidate pair is listed as of ``run_date``, ignoring referrals and appointments created later."""
    as_of_date = day(run_date)
    is_unscheduled = ~null_as_false(col("any_since") <= as_of_date) | (
        col("undated_since") <= as_of_date
    )
    is_current = (
        referral_rules(settings, run_date)["recent"]
        & order_rules(settings, run_date)["unexpired"]
    )
    return null_as_false(
        (day("entry_date") <= as_of_date) & is_current & is_unscheduled
    )


def build_worklists_as_of(
    db: Warehouse, settings: Settings, run_dates: Sequence[date]
) -> DataFrame:
    """Return the worklist pairs as of each run date in a single pass. Statuses use current, not historical, values."""
    candidates = _get_candidate_pairs(db, settings, min(run_dates)).withColumn(
        "run_date", explode(lit(sorted(set(run_dates))))
    )
    listed_pairs = candidates.filter(_is_listed(settings, "run_date"))
    return listed_pairs.withColumn("order_age", days_between("order_date", "run_date"))


def worklist_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill the date-partitioned worklist history for ``run_dates``, defaulting to the last twelve month ends.

    Other partitions of the table at ``output`` are left unchanged. Returns the full table.
    """
    run_dates = run_dates or last_month_ends(settings.run_date, 12)
    snapshots = build_worklists_as_of(
        open_warehouse(spark, source), settings, run_dates
    )
    history = StoredTable(spark, output or create_scratch_dir(spark, "history"))
    history.replace_partitions(
        snapshots.select("run_date", *PAIR_KEYS, "patient_id", "order_age"),
        "run_date",
        run_dates,
    )
    return history.read()


def worklist_changes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write the worklist's additions and removals, with removal reasons, by default since the previous month end."""
    until = settings.run_date
    since = since or last_month_ends(until - timedelta(days=1), 1)[0]
    if since > until:
        raise ValueError(
            f"changes since {since} cannot be given for the earlier run date {until}"
        )
    was_listed = _is_listed(settings, since)
    is_listed = _is_listed(settings, until)
    change_kind = (
        when(is_listed, "added")
        .when(~referral_rules(settings)["recent"], "aged_out")
        .when(~order_rules(settings)["unexpired"], "expired")
        .otherwise("scheduled")
    )
    changed_pairs = _get_candidate_pairs(
        open_warehouse(spark, source), settings, since
    ).filter(was_listed != is_listed)
    changes = changed_pairs.select(
        *PAIR_KEYS, "patient_id", change_kind.alias("change_kind")
    )
    return store(changes, output or create_scratch_dir(spark, "changes"))
