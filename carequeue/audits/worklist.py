"""Audits for misleading worklist output: missing insurance, join fan-out, site mismatches and omitted referrals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import day, days_between, shift_days
from carequeue.functions.text import text_in
from carequeue.operators.filters import apply_rules
from carequeue.operators.intervals import merge_spans
from carequeue.operators.joins import join_summary, get_distinct_keys, span_contains
from carequeue.plans import layouts, records
from carequeue.plans.appointments import get_active_appointments
from carequeue.plans.cohort import enrich_patient
from carequeue.plans.coverage import (
    MEMBERSHIP_KEYS,
    get_top_ranked_spans,
    resolve_insurance_on_order_date,
    is_recent_span,
)
from carequeue.plans.diagnoses import enrich_diagnosis
from carequeue.plans.orders import with_ordering_provider
from carequeue.plans.screening import (
    orders_in_scope,
    referral_rules,
    get_referrals_for_screening,
)
from carequeue.plans.unscheduled import PAIR_KEYS, get_unscheduled_pairs
from carequeue.plans.worklist import listed_records
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

# Possible outcomes of matching an order to one of its referral's coverages, ranked from best to worst.
_FINDINGS = ["shown", "lower_rank", "ended_long_ago", "outside_spans", "not_a_member"]

# Scheduling statuses indicating that a referral has appointments within the system.
_BOOKED_STATUSES = ("All Visits Complete", "All Visits Scheduled")

# Attributes that can fan a referral-order pair out to multiple rows, mapped to their worklist columns.
_FANOUT_ATTRIBUTES = {
    "phones": ["patient_mobile_phone"],
    "races": ["patient_primary_race"],
    "specialties": ["ordering_provider_specialty"],
    "diagnoses": ["dx_code", "dx_description"],
    "appointments": ["appointment_id", "appointment_status"],
    "insurances": layouts.INSURANCE_COLUMNS,
}


def _finding_rank(name: str) -> Column:
    return lit(_FINDINGS.index(name))


def _membership_findings(db: Warehouse, settings: Settings) -> DataFrame:
    """Return the order date ranges (``first_day`` to ``last_day``) of each ``finding``, per patient and policy.

    A finding with null bounds applies to any date.
    """
    spans = records.read_membership_spans(db)
    recency_finding = when(
        is_recent_span(settings), _finding_rank("lower_rank")
    ).otherwise(_finding_rank("ended_long_ago"))
    findings = get_top_ranked_spans(db, settings).withColumn(
        "finding", _finding_rank("shown")
    )
    findings = findings.unionByName(spans.withColumn("finding", recency_finding))

    # Orders are treated as placed at midnight, so a span that starts later in the day only covers them from the next day.
    start = col("span_start")
    first_day = when(start > day(start), shift_days(start, 1)).otherwise(day(start))
    findings = findings.withColumns(
        {"first_day": first_day, "last_day": coalesce(day("span_end"), lit(date.max))}
    )
    merged_spans = merge_spans(
        findings.filter(col("first_day") <= col("last_day")),
        [*MEMBERSHIP_KEYS, "finding"],
    )
    members = get_distinct_keys(spans, *MEMBERSHIP_KEYS).withColumn(
        "finding", _finding_rank("outside_spans")
    )
    return merged_spans.unionByName(members, allowMissingColumns=True)


def missed_coverage_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether the worklist shows insurance for each referral-order pair, and the reason if it doesn't.

    The most important verdict is ``lower_rank``: the patient was insured on the order date, but not by the top-ranked span.
    """
    db = open_warehouse(spark, source)
    pairs = materialize(
        get_unscheduled_pairs(db, settings).select(
            *PAIR_KEYS, "patient_id", "order_date"
        ),
        "pairs",
    )
    join_keys = ["referral_id", "order_date"]
    coverages = get_distinct_keys(
        records.read_first_coverage_links(db), "referral_id", "coverage_id"
    )
    candidates = (
        pairs.select(*join_keys, "patient_id").distinct().join(coverages, "referral_id")
    )

    in_date_range = col("first_day").isNull() | span_contains(
        "first_day", "last_day", "order_date"
    )
    findings = join_summary(
        candidates,
        _membership_findings(db, settings),
        MEMBERSHIP_KEYS,
        "left",
        where=in_date_range,
    )
    best_findings = findings.groupBy(*join_keys).agg(
        coalesce(F.min("finding"), _finding_rank("not_a_member")).alias("finding")
    )
    verdict = (
        when(col("finding").isNull(), "no_coverage_link")
        .when(col("order_date").isNull(), "no_order_date")
        .otherwise(lit(_FINDINGS)[col("finding")])
    )
    return join_summary(
        pairs, best_findings, join_keys, "left", match_nulls=True
    ).select(*PAIR_KEYS, verdict.alias("verdict"))


def worklist_fanout_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find referral-order pairs with multiple worklist rows, and count the distinct values of each fan-out attribute."""
    db = open_warehouse(spark, source)
    df = with_ordering_provider(
        db, enrich_patient(db, settings, listed_records(db, settings))
    )
    df = resolve_insurance_on_order_date(db, enrich_diagnosis(db, df))
    df = df.withColumn("insurance_1_member_name", col("insurance_1_policy_holder"))
    attributes = (
        struct(*columns).alias(attribute)
        for attribute, columns in _FANOUT_ATTRIBUTES.items()
    )
    df = materialize(
        df.select(*PAIR_KEYS, *attributes).distinct(), "worklist-attributes"
    )

    multi_row_pairs = (
        df.groupBy(*PAIR_KEYS)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )
    distinct_counts = (
        count_distinct(attribute).alias(attribute) for attribute in _FANOUT_ATTRIBUTES
    )
    return (
        join_summary(df, multi_row_pairs, PAIR_KEYS)
        .groupBy(*PAIR_KEYS, "row_count")
        .agg(*distinct_counts)
    )


def referring_site_conflicts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the orders for which the worklist would show one site's name with another site's address."""
    db = open_warehouse(spark, source)
    site_cols = ["name_location_id", "address_location_id"]
    orders = orders_in_scope(db, settings).join(
        records.read_encounters(db), "encounter_csn_id"
    )
    orders = db.master(orders, "encounter_department_id", name_location_id="rev_loc_id")
    orders = db.master(orders, "pat_loc_id", address_location_id="rev_loc_id")
    measures = dict(
        order_count=count("*"),
        first_order_day=F.min("order_date"),
        last_order_day=F.max("order_date"),
    )
    conflicts = (
        orders.filter(col(site_cols[0]) != col(site_cols[1]))
        .groupBy(*site_cols)
        .agg(*alias_columns(**measures))
    )
    conflicts = db.master(conflicts, "name_location_id", name_location="name")
    conflicts = db.master(conflicts, "address_location_id", address_location="name")
    return conflicts.select(*site_cols, "name_location", "address_location", *measures)


def stale_scheduling_statuses(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find referrals excluded from the worklist by a scheduling status that incorrectly marks them as booked.

    These are recent referrals for living patients that have no active or completed appointment.
    """
    db = open_warehouse(spark, source)
    has_booked_status = text_in(
        "scheduling_status", _BOOKED_STATUSES, settings.ignore_case
    )
    rules = referral_rules(settings)
    excluded = apply_rules(
        get_referrals_for_screening(db),
        {**rules, "status_open": has_booked_status & ~rules["status_open"]},
    )
    unbooked = excluded.join(
        get_distinct_keys(get_active_appointments(db), "referral_id"),
        "referral_id",
        "left_anti",
    )
    age_days = days_between("entry_date", settings.run_date).alias("days_since_entry")
    return unbooked.select(
        "referral_id", "patient_id", "department_id", "scheduling_status", age_days
    )
