"""Insurance coverage queries: policies, their payors and plans, and patient membership spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last, when

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.functions.dates import days_before
from carequeue.operators.filters import open_or_recent
from carequeue.operators.joins import join_summary, semi_join, span_contains
from carequeue.operators.ranking import first_per_key, with_row_number
from carequeue.plans import layouts, records
from carequeue.settings import Settings
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

MEMBERSHIP_KEYS = ["patient_id", "coverage_id"]
PAYOR_PLAN_VIEW = "coverage_payor_plan"

# Pass-through span and policy columns, mapped from source name to worklist name.
_POLICY_COLUMNS = {
    "subscr_name": "insurance_1_policy_holder",
    "subscr_num": "insurance_1_member_id",
    "group_num": "insurance_1_group_number",
    "span_start": "insurance_1_effective_date",
    "span_end": "insurance_1_expiration_date",
}

# Claims address columns, mapped from worklist name to the name in the plan's master record.
_PLAN_ADDRESS_COLUMNS = {
    "insurance_1_address1": "address_line_1",
    "insurance_1_address2": "address_line_2",
    "insurance_1_city": "city",
    "plan_state_c": "state_c",
    "insurance_1_zip": "zip",
    "insurance_1_phone": "phone",
    "insurance_1_fax": "fax_num",
}


def span_order() -> list[Column]:
    """Return the sort order for a patient's spans on one policy: open spans first, then by ascending end date.

    Spans are ranked before the order date is checked, so the worklist shows no insurance if the top-ranked span does
    not cover that date, even when another span does. The ``missed_coverage_audit`` job finds those orders.
    """
    return [
        asc_nulls_first("span_end"),
        desc_nulls_last("filing_order"),
        asc_nulls_first("span_start"),
    ]


def is_recent_span(settings: Settings) -> Column:
    return open_or_recent(
        "span_end", settings.run_date, settings.coverage_lookback_days
    )


def recent_spans(db: Warehouse, settings: Settings) -> DataFrame:
    """Return the spans that are open or ended within the lookback period."""
    cutoff_date = days_before(settings.run_date, settings.coverage_lookback_days)
    return records.read_membership_spans(db, cutoff_date).filter(
        is_recent_span(settings)
    )


def rank_spans(
    db: Warehouse, spans: DataFrame, part_of: DataFrame | None = None
) -> DataFrame:
    """Add row number ``rn`` per patient and policy to a subset of the warehouse's spans. Duplicates get distinct numbers."""
    ranked_spans = with_row_number(
        spans,
        MEMBERSHIP_KEYS,
        span_order(),
        "rn",
        part_of,
        db.largest_group("coverage_member"),
    )
    return ranked_spans.withColumn("rn", col("rn").cast("int"))


def get_top_ranked_spans(db: Warehouse, settings: Settings) -> DataFrame:
    """Return the top-ranked recent span per patient and policy, which is the only one the worklist considers."""
    return first_per_key(recent_spans(db, settings), MEMBERSHIP_KEYS, span_order())


def with_payor_and_plan(db: Warehouse, df: DataFrame) -> DataFrame:
    """Add a policy's payor and plan names. The plan address is null unless the plan belongs to that payor."""
    df = db.master(df, "payor_id", payor_name="name")
    df = db.master(
        df,
        "benefit_plan_id",
        benefit_plan_name="name",
        plan_payor_id="payor_id",
        **_PLAN_ADDRESS_COLUMNS,
    )
    payor_matches = null_as_false(col("plan_payor_id") == col("payor_id"))
    return df.withColumns(
        {
            "plan_matches_payor": payor_matches,
            **{name: when(payor_matches, col(name)) for name in _PLAN_ADDRESS_COLUMNS},
        }
    )


def enrich_insurance(db: Warehouse, df: DataFrame) -> DataFrame:
    """Map span and policy columns to the worklist schema."""
    df = db.decode(
        with_payor_and_plan(db, df), insurance_1_state=("plan_state_c", "state_c")
    )
    column_mapping = {
        "benefit_plan_name": "insurance_1_code",
        "payor_name": "insurance_1_payor_name",
        **_POLICY_COLUMNS,
    }
    return df.withColumnsRenamed(column_mapping)


def get_referral_policies(
    db: Warehouse, settings: Settings, referrals: DataFrame
) -> DataFrame:
    """Return the patient's top-ranked span and the policy for each first coverage of a referral, by ``referral_id``.

    A referral's coverages with no matching span collapse into one row of nulls, so they cannot fan out its orders.
    """
    referral_coverages = referrals.join(
        records.read_first_coverage_links(db), "referral_id"
    )
    spans = get_top_ranked_spans(db, settings).withColumn(
        "spanned_coverage_id", col("coverage_id")
    )
    referral_spans = join_summary(referral_coverages, spans, MEMBERSHIP_KEYS, "left")
    referral_spans = referral_spans.select(
        "referral_id",
        "span_start",
        "span_end",
        *alias_columns(coverage_id="spanned_coverage_id"),
    )
    return referral_spans.distinct().join(db.table("coverage"), "coverage_id", "left")


def resolve_insurance_on_order_date(db: Warehouse, df: DataFrame) -> DataFrame:
    """Enrich rows joined to ``get_referral_policies``, nulling out policies that were not in force on ``order_date``."""
    is_in_force = span_contains("span_start", "span_end", "order_date")
    policy_columns = ("payor_id", "benefit_plan_id", *_POLICY_COLUMNS)
    return enrich_insurance(
        db,
        df.withColumns({name: when(is_in_force, col(name)) for name in policy_columns}),
    )


def get_cohort_coverage(
    db: Warehouse, settings: Settings, cohort: DataFrame
) -> DataFrame:
    """Return the ranked recent spans for all members of the policies whose ``coverage_id`` is in ``cohort``."""
    spans = recent_spans(db, settings)
    ranked_spans = rank_spans(
        db, semi_join(spans, cohort, "coverage_id"), part_of=spans
    )
    policies = db.table("coverage")
    df = enrich_insurance(
        db.serving(policies), ranked_spans.join(policies, "coverage_id", "left")
    )
    return df.select("*", *alias_columns(pat_coverage_id="coverage_id")).selectExpr(
        *layouts.RANKED_COVERAGE_COLUMNS
    )


def coverage_payor_plan_view(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the temp view ``coverage_payor_plan``, which lists every policy with its payor and plan."""
    db = open_warehouse(spark, source)
    policies = with_payor_and_plan(
        db.serving(db.table("coverage")), db.table("coverage")
    )
    policies.select(
        "coverage_id",
        "payor_id",
        "benefit_plan_id",
        "payor_name",
        "benefit_plan_name",
        "plan_matches_payor",
    ).createOrReplaceTempView(PAYOR_PLAN_VIEW)
    return spark.table(PAYOR_PLAN_VIEW)
