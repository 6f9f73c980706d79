"""Reports on referral and order volumes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.functions.dates import day
from carequeue.operators.joins import get_distinct_keys
from carequeue.operators.summaries import summarize_distribution, rollup_levels
from carequeue.plans import records
from carequeue.plans.diagnoses import get_primary_diagnoses
from carequeue.plans.screening import orders_in_scope
from carequeue.plans.unscheduled import order_age
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize_with_metrics, create_scratch_dir
from carequeue.sources.tables import store
from carequeue.sources.warehouse import Source, open_warehouse

# A sketch of 2**14 registers takes about 16 KB at most and has a standard error of 0.8%.
_SKETCH_BITS = 14


def patient_summaries(referrals: DataFrame) -> DataFrame:
    """Compute the referral count and a HyperLogLog sketch of patient IDs for each department and month."""
    grouped = referrals.groupBy(
        "department_id", trunc(day("entry_date"), "month").alias("entry_month")
    )
    return grouped.agg(
        *alias_columns(
            referrals=count("*"), sketch=hll_sketch_agg("patient_id", _SKETCH_BITS)
        )
    )


def combine_patient_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up summaries into referral counts and estimated distinct patients by month, by department and in total."""
    return rollup_levels(
        summaries,
        {"department": "department_id", "month": "entry_month"},
        referrals=null_as_zero(F.sum("referrals")),
        patients=hll_sketch_estimate(
            hll_union_agg("sketch", allowDifferentLgConfigK=True)
        ),
    )


def approx_referred_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct referred patients, storing mergeable sketches that can be rolled up to a coarser grain."""
    summaries = patient_summaries(records.referrals(open_warehouse(spark, source)))
    return combine_patient_summaries(
        store(summaries, output or create_scratch_dir(spark, "patient-summaries"))
    )


def approx_order_age_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the p50, p90 and p99 ages of in-scope orders, by order type.

    Ages are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    orders = orders_in_scope(open_warehouse(spark, source), settings).filter(
        col("order_date").isNotNull()
    )
    quantiles = {
        "p50_age": Fraction(50, 100),
        "p90_age": Fraction(90, 100),
        "p99_age": Fraction(99, 100),
    }
    age_stats = summarize_distribution(
        orders.withColumn("age", order_age(settings)),
        ["order_type_c"],
        "age",
        **quantiles,
    )
    return age_stats.select(
        "order_type_c", col("count").alias("order_count"), *quantiles
    )


def frequent_procedure_diagnoses(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    one_in: int = 1000,
) -> DataFrame:
    """Find procedure and primary diagnosis combinations that account for at least ``1 / one_in`` of all occurrences.

    Counts are exact. Orders are pre-aggregated by encounter and procedure before the join to diagnoses, so a long stay
    contributes only one row per distinct procedure to the join.
    """
    db = open_warehouse(spark, source)
    grouped_orders = (
        records.orders(db)
        .filter(col("procedure_id").isNotNull())
        .groupBy("encounter_csn_id", "procedure_id")
    )
    combinations = (
        grouped_orders.count()
        .join(
            get_distinct_keys(
                get_primary_diagnoses(db, settings), "encounter_csn_id", "dx_id"
            ),
            "encounter_csn_id",
        )
        .groupBy("procedure_id", "dx_id")
        .agg(F.sum("count").alias("occurrences"))
    )
    combinations, metrics = materialize_with_metrics(
        combinations, "combinations", total=F.sum("occurrences")
    )
    combinations = combinations.withColumn(
        "total_occurrences", lit(metrics["total"]).cast("long")
    )
    return combinations.filter(col("occurrences") * one_in >= col("total_occurrences"))
