"""The extract's referral cohort: patient demographics, contact details, and the referred-to provider and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer

from carequeue.functions.dates import day
from carequeue.functions.lists import first_line, filter_field_values
from carequeue.operators.joins import semi_join
from carequeue.operators.sieves import (
    BloomFilter,
    should_use_bloom_filter,
    materialize_with_bloom_filters,
)
from carequeue.plans import layouts, records
from carequeue.plans.screening import (
    eligible_referrals,
    open_referrals,
    with_living_patient,
)
from carequeue.settings import Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Warehouse

# Pass-through patient columns, mapped from source name to worklist name.
PATIENT_COLUMNS = {
    "pat_mrn_id": "patient_mrn",
    "pat_first_name": "patient_first_name",
    "pat_last_name": "patient_last_name",
    "pat_middle_name": "patient_middle_name",
    "add_line_1": "patient_address1",
    "add_line_2": "patient_address2",
    "city": "patient_city",
    "zip": "patient_zip",
    "ssn": "patient_ssn",
    "home_phone": "patient_home_phone",
    "work_phone": "patient_work_phone",
    "email_address": "patient_email",
    "pat_living_stat_c": "patient_deceased_flag",
    "send_sms_yn": "patient_opt_out_sms",
    "notif_pat_email_yn": "patient_opt_out_email",
}


def mobile_numbers(settings: Settings) -> Column:
    """Return an array of the patient's preferred mobile numbers."""
    return filter_field_values(
        "contacts",
        "other_communic_num",
        other_communic_c=settings.mobile_contact_type,
        contact_priority=settings.mobile_contact_priority,
    )


def primary_race_codes() -> Column:
    """Return an array of the patient's race codes on line 1."""
    return first_line("races", "patient_race_c")


def enrich_patient(db: Warehouse, settings: Settings, df: DataFrame) -> DataFrame:
    """Map patient columns to the worklist schema, exploding to one row per primary race and mobile number."""
    df = df.withColumn("patient_race_c", explode_outer(primary_race_codes()))
    df = df.withColumn("patient_mobile_phone", explode_outer(mobile_numbers(settings)))
    df = db.master(df, "cur_prim_loc_id", specialty="specialty")
    df = db.decode(
        df,
        patient_suffix="pat_name_suffix_c",
        patient_state="state_c",
        patient_gender="sex_c",
        patient_ethnicity="ethnic_group_c",
        patient_marital_status="marital_status_c",
        patient_language="language_c",
        patient_primary_race="patient_race_c",
    )
    return df.withColumn("patient_birth_date", day("birth_date")).withColumnsRenamed(
        PATIENT_COLUMNS
    )


def enrich_referral(db: Warehouse, df: DataFrame) -> DataFrame:
    """Map referral columns to the worklist schema, decoding codes and looking up the referred-to provider and site."""
    df = db.master(
        df,
        "referral_prov_id",
        referred_to_provider_name="name",
        referred_to_provider_npi="npi",
    )
    df = db.master(df, "department_id", referred_to_department="name")
    df = db.master(
        df,
        "refd_to_loc_pos_id",
        referred_to_location="name",
        referred_to_location_address="address_line_1",
        referred_to_location_city="city",
        referred_to_state_c="state_c",
        referred_to_location_zip="zip",
        referred_to_location_area_code="area_code",
        referred_to_location_phone_number="phone",
    )
    df = db.decode(
        df,
        referral_status="rfl_status_c",
        referral_status_detail="ref_status_c",
        referral_class="rfl_class_c",
        clinical_category="rfl_type_c",
        referred_to_reason="rsn_for_rfl_c",
        referred_to_location_state=("referred_to_state_c", "state_c"),
    )
    return df.withColumnsRenamed(
        {"entry_date": "referral_entry_date", "close_date": "referral_close_date"}
    )


def get_cohort_referral_ids(db: Warehouse, settings: Settings) -> DataFrame:
    """Return the cohort's distinct referral IDs: eligible referrals that have an order link."""
    eligible_ids = eligible_referrals(db, settings).select("referral_id")
    return semi_join(eligible_ids, records.order_links(db), "referral_id", unique=True)


def get_cohort_order_ids(db: Warehouse, settings: Settings) -> DataFrame:
    """Return the order IDs referenced by the cohort, without building the full cohort."""
    return (
        records.order_links(db)
        .join(eligible_referrals(db, settings), "referral_id", "left_semi")
        .select("order_id")
    )


def get_cohort_coverage_ids(db: Warehouse, settings: Settings) -> DataFrame:
    """Return the coverage IDs referenced by the cohort, without building the full cohort."""
    links = semi_join(
        records.read_first_coverage_links(db),
        get_cohort_referral_ids(db, settings),
        "referral_id",
    )
    return links.select("coverage_id")


def is_cohort_link() -> Column:
    """Match the links used by the cohort: order links, and coverage links on line 1."""
    return (col("kind") == records.ORDER_LINK) | (
        (col("kind") == records.COVERAGE_LINK) & (col("line") == 1)
    )


def _prefilter_cohort_sources(
    db: Warehouse, referrals: DataFrame
) -> tuple[Warehouse, DataFrame]:
    """Return the warehouse with its large tables prefiltered by ``referrals``, and the referrals to use with it.

    The cohort scans referrals and links three times each. It needs only a small subset of a long history, so that
    subset is materialized.
    """
    if should_use_bloom_filter(referrals, wide=True):
        referrals, [patient_filter] = materialize_with_bloom_filters(
            referrals, "open-referrals", ["patient_id"]
        )
        links = semi_join(
            db.table("referral_link").filter(is_cohort_link()),
            referrals,
            "referral_id",
            wide=True,
        )
        db = db.replacing(referral_link=materialize(links, "open-links"))
    else:
        patient_filter = BloomFilter(referrals.select("patient_id"), wide=True)
    return db.sifting(patient_filter, patient="pat_id"), referrals


def cohort_rows(db: Warehouse, settings: Settings, narrowed: bool = False) -> DataFrame:
    """Build the cohort: one row per order link and first coverage of each eligible referral, with patient details.

    Set ``narrowed`` to skip prefiltering when the warehouse is already limited to rows referenced by open referrals.
    """
    referrals = open_referrals(db, settings)
    policies = db.table("coverage").select("coverage_id", "payor_id")
    if not narrowed:
        db, referrals = _prefilter_cohort_sources(db, referrals)
    db = db.serving(referrals, policies, records.patients(db))
    df = records.with_first_coverages(db, referrals)
    df = df.join(policies, "coverage_id", "left").join(
        records.order_links(db), "referral_id"
    )
    df = db.master(
        with_living_patient(db, settings, df), "payor_id", primary_payor="name"
    )
    return enrich_referral(db, enrich_patient(db, settings, df)).selectExpr(
        *layouts.REFERRAL_COHORT_COLUMNS
    )
