"""Build the worklist: every referred order awaiting scheduling, with the details a scheduler needs to book it.

A referral-order pair can have multiple rows: one for each combination of mobile number, primary race, provider
specialty, primary diagnosis, undated appointment and insurance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carequeue.functions.dates import day
from carequeue.operators.ranking import distinct_sorted
from carequeue.plans import layouts, records
from carequeue.plans.appointments import (
    get_appointments_with_status,
    join_undated_appointments,
)
from carequeue.plans.cohort import enrich_patient, enrich_referral
from carequeue.plans.coverage import (
    resolve_insurance_on_order_date,
    get_referral_policies,
)
from carequeue.plans.diagnoses import (
    enrich_diagnosis,
    get_primary_diagnoses,
    with_encounter_diagnoses,
)
from carequeue.plans.narrowing import prefilter_warehouse
from carequeue.plans.orders import enrich_order
from carequeue.plans.procedures import get_latest_procedure_codes
from carequeue.plans.screening import (
    open_referrals,
    orders_in_scope,
    with_living_patient,
)
from carequeue.plans.unscheduled import order_age
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

# Consumers rely on the first two sort keys. The rest avoid skew by letting one account or patient span partitions.
SORT_ORDER = [
    "account_number",
    "patient_id",
    "referral_id",
    "order_id",
    "appointment_id",
]

_DATE_ONLY_COLUMNS = (
    "encounter_contact_date",
    "referral_entry_date",
    "referral_close_date",
    "order_entry_date",
)


def to_worklist_layout(
    df: DataFrame, settings: Settings, columns: Sequence[str] = layouts.WORKLIST_COLUMNS
) -> DataFrame:
    """Project enriched rows to the worklist columns, or a subset of them, computing derived columns as needed."""
    derived = {
        "order_age": order_age(settings),
        "order_procedure": col("procedure_code"),
        "insurance_1_member_name": col("insurance_1_policy_holder"),
        **{name: day(name) for name in _DATE_ONLY_COLUMNS},
    }
    return df.withColumns(
        {name: value for name, value in derived.items() if name in columns}
    ).selectExpr(*columns)


def listed_records(db: Warehouse, settings: Settings) -> DataFrame:
    """Return the worklist rows before enrichment: source columns only, unsorted and possibly with duplicates.

    Referrals awaiting scheduling are materialized first, so that orders and insurance are looked up only for them.
    The wide patient table is joined last, so that the other shuffles carry mostly IDs and codes.
    """
    unscheduled, requests = join_undated_appointments(
        open_referrals(db, settings), get_appointments_with_status(db)
    )
    db = prefilter_warehouse(db, settings, unscheduled)
    df = (
        records.linked_pairs(db)
        .join(requests, "referral_id")
        .join(get_referral_policies(db, settings, unscheduled), "referral_id", "left")
        .join(orders_in_scope(db, settings), "order_id")
    )
    df = with_encounter_diagnoses(db, df, get_primary_diagnoses(db, settings))
    return with_living_patient(db, settings, df)


def enrich_records(db: Warehouse, settings: Settings, df: DataFrame) -> DataFrame:
    """Enrich the output of ``listed_records`` with name and address lookups and project it to the worklist columns."""
    df = enrich_patient(db, settings, df)
    df = enrich_order(db, settings, df)
    df = enrich_referral(db, df)
    df = enrich_diagnosis(db, df)
    df = resolve_insurance_on_order_date(db, df)
    df = df.join(
        db.broadcast_if_small("proc_history", get_latest_procedure_codes(db)),
        "procedure_id",
        "left",
    )
    return to_worklist_layout(df, settings)


def referral_worklist(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the referred orders awaiting scheduling, with contact, clinical, insurance and site details.

    Rows are range-partitioned on the sort keys before enrichment. This co-locates duplicates, so neither deduplication
    nor sorting has to shuffle all 105 columns. A large master file is first filtered to the referenced records. If a
    lookup is still too large to broadcast, its shuffle would lose the partitioning, so rows are partitioned after
    enrichment instead.
    """
    db = open_warehouse(spark, source)
    df = listed_records(db, settings)
    df = df if db.master_file.is_small else materialize(df, "listed-records")
    db = db.serving(df)
    enriched = enrich_records(db, settings, df.repartitionByRange(*SORT_ORDER))
    if db.shuffled_lookups:
        return distinct_sorted(enrich_records(db, settings, df), SORT_ORDER)
    return enriched.distinct().orderBy(*SORT_ORDER)
