"""Join steps. They show where rows fan out or get dropped, and where a lookup has no match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, explode_outer

from carequeue.operators.joins import join_effective_span, join_summary, semi_join
from carequeue.plans import records
from carequeue.plans.appointments import (
    current_versions,
    get_appointments_with_status,
    join_undated_appointments,
)
from carequeue.plans.cohort import (
    get_cohort_order_ids,
    mobile_numbers,
    primary_race_codes,
)
from carequeue.plans.coverage import MEMBERSHIP_KEYS, get_top_ranked_spans
from carequeue.plans.diagnoses import (
    enrich_diagnosis,
    get_primary_diagnoses,
    with_encounter_diagnoses,
)
from carequeue.plans.orders import with_ordering_site
from carequeue.plans.procedures import get_latest_procedure_codes
from carequeue.plans.screening import orders_in_scope
from carequeue.plans.unscheduled import PAIR_KEYS
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.warehouse import Source, open_warehouse


def referrals_with_order_links(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join referrals to their order links, dropping referrals that have none."""
    db = open_warehouse(spark, source)
    return (
        records.referrals(db)
        .join(records.order_links(db), "referral_id")
        .select(*PAIR_KEYS, "patient_id")
    )


def diagnoses_of_known_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Add the encounter's referral id to each diagnosis, dropping diagnoses with no matching encounter."""
    db = open_warehouse(spark, source)
    return db.table("pat_enc_dx").join(
        db.table("pat_enc").select("pat_enc_csn_id", "referral_id"), "pat_enc_csn_id"
    )


def referral_code_names(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each referral's codes to names. A null or unknown code gets a null name."""
    db = open_warehouse(spark, source)
    codes = {
        "referral_status": "rfl_status_c",
        "scheduling_status": "sched_status_c",
        "referral_class": "rfl_class_c",
    }
    return db.decode(records.referrals(db), **codes).select("referral_id", *codes)


def orders_with_procedure_and_account(spark: SparkSession, source: Source) -> DataFrame:
    """Left join orders to their procedure and encounter. A lookup with no match leaves its columns null."""
    db = open_warehouse(spark, source)
    orders = records.orders(db).select("order_id", "procedure_id", "encounter_csn_id")
    db = db.serving(orders)
    orders = orders.join(records.read_encounters(db), "encounter_csn_id", "left")
    orders = db.master(orders, "procedure_id", order_name="name")
    return orders.select(
        "order_id", "order_name", "account_number", "encounter_contact_date"
    )


def appointments_with_encounter(spark: SparkSession, source: Source) -> DataFrame:
    """Left join appointments to encounters on contact serial number. Only attended appointments have an encounter."""
    db = open_warehouse(spark, source)
    appointments = current_versions(db.table("sched_appt")).select(
        "pat_enc_csn_id", "appt_status_c"
    )
    encounters = db.table("pat_enc").select(
        "pat_enc_csn_id", "hsp_account_id", "adt_pat_class_c"
    )
    return appointments.join(encounters, "pat_enc_csn_id", "left")


def referrals_with_first_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Add each referral's line 1 coverages and patient races. A missing line 1 gives null, even if line 2 is set."""
    db = open_warehouse(spark, source)
    races = records.patients(db).select(
        "patient_id", explode(primary_race_codes()).alias("patient_race_c")
    )
    referrals = records.with_first_coverages(db, records.referrals(db))
    return referrals.join(races, "patient_id", "left").select(
        "referral_id", "coverage_id", "patient_race_c"
    )


def patients_with_mobile_phone(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per patient and preferred mobile number, with null for patients who have none."""
    phone = explode_outer(mobile_numbers(settings)).alias("patient_mobile_phone")
    return records.patients(open_warehouse(spark, source)).select("patient_id", phone)


def orders_with_departments(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each order's three department names: patient location, ordering department and encounter department."""
    db = open_warehouse(spark, source)
    join_keys = {
        "department_name": "pat_loc_id",
        "ordering_department_name": "authrzing_dept_id",
        "encounter_department": "encounter_department_id",
    }
    orders = records.orders(db).select(
        "order_id", "pat_loc_id", "authrzing_dept_id", "encounter_csn_id"
    )
    db = db.serving(orders, records.read_encounters(db))
    orders = orders.join(records.read_encounters(db), "encounter_csn_id", "left")
    for output_col, join_key in join_keys.items():
        orders = db.master(orders, join_key, **{output_col: "name"})
    return orders.select("order_id", *join_keys)


def orders_with_site_hierarchy(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each order's department to its location, campus and region. Unresolved levels are null."""
    db = open_warehouse(spark, source)
    orders = records.orders(db).select("order_id", "pat_loc_id")
    orders = with_ordering_site(db.serving(orders), settings, orders)
    return orders.select("order_id", "department_name", "location", "campus", "region")


def policies_with_plan_contact(spark: SparkSession, source: Source) -> DataFrame:
    """Add the plan's city and phone to each policy, joining on the composite key of payor and plan."""
    db = open_warehouse(spark, source)
    policies = db.table("coverage")
    plans = db.serving(policies).master_records(
        "benefit_plan_id", payor_id="payor_id", city="city", phone="phone"
    )
    return policies.join(plans, ["payor_id", "benefit_plan_id"], "left").select(
        "coverage_id", "city", "phone"
    )


def encounters_with_orders_in_scope(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Semi join encounters to in-scope orders, returning each matching encounter once."""
    db = open_warehouse(spark, source)
    encounters = semi_join(
        records.read_encounters(db),
        orders_in_scope(db, settings),
        "encounter_csn_id",
        unique=True,
    )
    return encounters.select(
        "encounter_csn_id", "account_number", "encounter_contact_date"
    )


def orders_of_the_cohort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Semi join in-scope orders to the order links of eligible referrals, returning each matching order once."""
    db = open_warehouse(spark, source)
    orders = semi_join(
        orders_in_scope(db, settings),
        get_cohort_order_ids(db, settings),
        "order_id",
        unique=True,
    )
    return orders.select("order_id", "procedure_id", "order_date")


def orders_with_clinical_codes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join in-scope orders to their billing code (at most one) and primary diagnoses (one row each)."""
    db = open_warehouse(spark, source)
    diagnoses = get_primary_diagnoses(db, settings)
    orders = with_encounter_diagnoses(db, orders_in_scope(db, settings), diagnoses)
    orders = orders.join(
        db.broadcast_if_small("proc_history", get_latest_procedure_codes(db)),
        "procedure_id",
        "left",
    )
    return enrich_diagnosis(db.serving(diagnoses), orders).select(
        "order_id", "dx_id", "dx_code", "cpt_code"
    )


def referrals_awaiting_scheduling(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the referrals without any appointment row, and give a row for each undated appointment of the others."""
    db = open_warehouse(spark, source)
    referrals = join_undated_appointments(
        records.referrals(db), get_appointments_with_status(db)
    ).by_match
    return referrals.select("referral_id", "appointment_id", "appointment_status")


def orders_with_effective_span(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the patient's top-ranked span to each referred order and first coverage, if it contains the order date."""
    db = open_warehouse(spark, source)
    referrals = records.referrals(db).join(
        records.read_first_coverage_links(db).distinct(), "referral_id"
    )
    orders = join_summary(records.read_linked_orders(db), referrals, ["referral_id"])
    orders = join_effective_span(
        orders,
        get_top_ranked_spans(db, settings),
        MEMBERSHIP_KEYS,
        "order_date",
        "span_start",
        "span_end",
    )
    return orders.select(
        *PAIR_KEYS, "coverage_id", "order_date", "span_start", "span_end"
    )
