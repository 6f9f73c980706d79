"""Steps that rank, select the top row per group, deduplicate and sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carequeue.operators.joins import get_distinct_keys, semi_join
from carequeue.operators.ranking import distinct_sorted, with_row_number
from carequeue.plans import records
from carequeue.plans.cohort import cohort_rows
from carequeue.plans.coverage import get_top_ranked_spans, rank_spans, recent_spans
from carequeue.plans.procedures import latest_version_order
from carequeue.plans.screening import orders_in_scope
from carequeue.plans.unscheduled import PAIR_KEYS, get_unscheduled_pairs
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.warehouse import Source, open_warehouse


def procedures_in_scope(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct procedure ids of in-scope orders."""
    return get_distinct_keys(
        orders_in_scope(open_warehouse(spark, source), settings), "procedure_id"
    )


def distinct_cohort_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the cohort on all columns, treating nulls as equal."""
    return cohort_rows(open_warehouse(spark, source), settings).distinct()


def ranked_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all spans per patient and policy: open spans first, then by end date and filing order."""
    db = open_warehouse(spark, source)
    return rank_spans(db, records.read_membership_spans(db))


def ranked_recent_spans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the recent spans. Duplicate spans get different row numbers, so the output is already distinct."""
    db = open_warehouse(spark, source)
    return rank_spans(db, recent_spans(db, settings))


def first_span_of_each_membership(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top-ranked span per patient and policy, which is the only one the worklist considers."""
    return get_top_ranked_spans(open_warehouse(spark, source), settings)


def ranked_procedure_versions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the billing codes of each procedure that has an in-scope order, latest first and null dates last."""
    db = open_warehouse(spark, source)
    procedure_ids = orders_in_scope(db, settings).select(
        col("procedure_id").alias("proc_id")
    )
    max_group_size = db.largest_group("proc_history")
    ranked_df = with_row_number(
        db.table("proc_history"),
        ["proc_id"],
        latest_version_order(),
        "rn",
        largest_group=max_group_size,
    )
    return semi_join(ranked_df, procedure_ids, "proc_id")


def superseded_procedure_versions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the superseded billing codes (rank greater than 1), which the worklist doesn't show."""
    return ranked_procedure_versions(spark, source, settings).filter(col("rn") > 1)


def listed_orders_by_account(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sort the unscheduled referral-order pairs in worklist order: by account (nulls first), then by patient."""
    db = open_warehouse(spark, source)
    columns = ["account_number", "patient_id", *PAIR_KEYS]
    pairs = get_unscheduled_pairs(db, settings).join(
        records.read_encounters(db), "encounter_csn_id", "left"
    )
    return distinct_sorted(pairs.select(*columns), columns)
