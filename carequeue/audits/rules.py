"""Impact analysis for the extract's filter rules and for alternative settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from carequeue.functions.columns import null_as_false, alias_columns, null_as_zero
from carequeue.operators.filters import all_of, disable_rules
from carequeue.operators.joins import join_summary
from carequeue.operators.summaries import explode_rows
from carequeue.plans import records
from carequeue.plans.appointments import filter_awaiting_scheduling, summarize_bookings
from carequeue.plans.diagnoses import (
    enrich_diagnosis,
    get_primary_diagnoses,
    with_encounter_diagnoses,
)
from carequeue.plans.screening import (
    order_rules,
    orders_in_scope,
    referral_rules,
    get_orders_for_screening,
    get_referrals_for_screening,
)
from carequeue.plans.unscheduled import PAIR_KEYS, get_unscheduled_pairs
from carequeue.settings import DEFAULTS, OPTIONAL_ORDER_TYPE_NAMES, Settings
from carequeue.sources.warehouse import Source, open_warehouse


def _aggregate_totals(referrals: DataFrame, metrics: list[str]) -> DataFrame:
    """Aggregate per-referral metric columns into a single row of totals.

    Each metric yields its sum, ``<metric>_amount``, and the counts ``<metric>_referrals`` and ``<metric>_patients``
    where it is positive. All metrics share one shuffle, whereas distinct counts would each need a copy of the rows.
    """
    patient_totals = referrals.groupBy("patient_id").agg(
        *(F.sum(metric).alias(f"{metric}_amount") for metric in metrics),
        *(count_if(col(metric) > 0).alias(f"{metric}_referrals") for metric in metrics),
    )
    has_patient_id = col("patient_id").isNotNull()
    return patient_totals.agg(
        *(null_as_zero(F.sum(name)).alias(name) for name in patient_totals.columns[1:]),
        *(
            count_if(has_patient_id & (col(f"{metric}_amount") > 0)).alias(
                f"{metric}_patients"
            )
            for metric in metrics
        ),
    )


def worklist_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the worklist with its source by counting the referrals remaining after each successive rule."""
    db = open_warehouse(spark, source)
    scoped_orders = orders_in_scope(db, settings).select(
        "order_id", lit(True).alias("in_scope")
    )
    linked_orders = records.order_links(db).join(scoped_orders, "order_id", "left")
    linked_orders = linked_orders.groupBy("referral_id").agg(
        count("in_scope").alias("orders_in_scope")
    )
    referrals = (
        get_referrals_for_screening(db)
        .join(linked_orders, "referral_id", "left")
        .join(summarize_bookings(db.table("sched_appt")), "referral_id", "left")
    )
    predicates = {
        "all": lit(True),
        **referral_rules(settings),
        "has_order_link": col("orders_in_scope").isNotNull(),
        "order_in_scope": col("orders_in_scope") > 0,
        "unscheduled": ~null_as_false("all_dated"),
    }
    rules = list(predicates)
    flags_df = referrals.select(
        "patient_id",
        *(
            null_as_false(predicate).alias(rule)
            for rule, predicate in predicates.items()
        ),
    )
    cumulative_flags = {
        rule: all_of(map(col, rules[:step])).cast("int")
        for step, rule in enumerate(rules, start=1)
    }
    report_rows = (
        {
            "step": lit(step),
            "rule": lit(rule),
            "referrals": f"{rule}_referrals",
            "patients": f"{rule}_patients",
            "removed": col(f"{previous_rule}_referrals") - col(f"{rule}_referrals"),
        }
        for step, (previous_rule, rule) in enumerate(
            zip([rules[0], *rules], rules), start=1
        )
    )
    return _aggregate_totals(
        flags_df.select("patient_id", *alias_columns(**cumulative_flags)), rules
    ).select(explode_rows(*report_rows))


def filter_switch_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the worklist size with each screening rule disabled, and with all of them disabled, in a single pass."""
    db = open_warehouse(spark, source)
    referral_filters = referral_rules(settings)
    order_filters = order_rules(settings)
    referrals = get_referrals_for_screening(db).select(
        "referral_id", "patient_id", *alias_columns(**referral_filters)
    )
    orders = get_orders_for_screening(db, settings).select(
        "order_id", *alias_columns(**order_filters)
    )
    pairs = join_summary(
        records.linked_pairs(db),
        filter_awaiting_scheduling(db, referrals),
        ["referral_id"],
    )
    pairs = pairs.join(orders, "order_id")

    flags = {rule: col(rule) for rule in (*referral_filters, *order_filters)}
    scenarios = {"none": [], **{rule: [rule] for rule in flags}, "all": list(flags)}
    pairs_per_referral = pairs.groupBy("referral_id", "patient_id").agg(
        *(
            count_if(all_of(disable_rules(flags, rules).values())).alias(scenario)
            for scenario, rules in scenarios.items()
        )
    )
    report_rows = (
        {
            "switched_off": lit(scenario),
            "pairs": f"{scenario}_amount",
            "referrals": f"{scenario}_referrals",
            "patients": f"{scenario}_patients",
            "extra_pairs": col(f"{scenario}_amount") - col("none_amount"),
        }
        for scenario in scenarios
    )
    return _aggregate_totals(pairs_per_referral, list(scenarios)).select(
        explode_rows(*report_rows)
    )


def order_type_name_filter(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """List the orders that remain in scope when order types are also excluded by name.

    Uses ``settings.excluded_order_type_names``, or ``OPTIONAL_ORDER_TYPE_NAMES`` if no settings are given.
    """
    settings = settings or replace(
        DEFAULTS, excluded_order_type_names=OPTIONAL_ORDER_TYPE_NAMES
    )
    db = open_warehouse(spark, source)
    orders = db.decode(orders_in_scope(db, settings), order_type="order_type_c")
    return orders.select("order_id", "order_type_c", "order_type")


def case_blind_worklist(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the worklist's referral-order pairs and their diagnoses using case-insensitive text filters."""
    db = open_warehouse(spark, source)
    settings = replace(settings, ignore_case=True)
    df = with_encounter_diagnoses(
        db, get_unscheduled_pairs(db, settings), get_primary_diagnoses(db, settings)
    )
    return (
        enrich_diagnosis(db, df)
        .select(*PAIR_KEYS, "scheduling_status", "dx_code", "dx_description")
        .distinct()
    )
