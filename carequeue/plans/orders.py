"""Enrich orders with procedure, provider, encounter and site details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer

from carequeue.functions.lists import first_line
from carequeue.operators.joins import semi_join
from carequeue.plans import layouts, records
from carequeue.plans.cohort import get_cohort_order_ids
from carequeue.plans.screening import orders_in_scope
from carequeue.settings import Settings
from carequeue.sources.warehouse import Warehouse


def with_ordering_site(db: Warehouse, settings: Settings, df: DataFrame) -> DataFrame:
    """Add the patient's department and its location, campus and region. A failed lookup nulls all later levels."""
    df = db.master(
        df, "pat_loc_id", department_name="name", ordering_location_id="rev_loc_id"
    )
    df = db.master(
        df,
        "ordering_location_id",
        location="name",
        region_code=settings.region_group,
        campus_code=settings.campus_group,
        referred_from_location_address1="address_line_1",
        referred_from_location_address2="address_line_2",
        referred_from_location_city="city",
        referred_from_state_c="state_c",
        referred_from_location_zip="zip",
    )
    return db.decode(
        df,
        region=("region_code", settings.region_group),
        campus=("campus_code", settings.campus_group),
        referred_from_location_state=("referred_from_state_c", "state_c"),
    )


def with_encounter_site(db: Warehouse, df: DataFrame) -> DataFrame:
    """Add the encounter's department and its location.

    The referring site's name, phone and fax come from the encounter site, but its address comes from the ordering site.
    The two sites can differ; the ``referring_site_conflicts`` job counts these mismatches.
    """
    df = db.master(
        df,
        "encounter_department_id",
        encounter_department="name",
        encounter_location_id="rev_loc_id",
    )
    return db.master(
        df,
        "encounter_location_id",
        referred_from_location="name",
        referred_from_location_phone_number="emerg_phone",
        referred_from_location_fax_number="fax_num",
    )


def with_ordering_provider(db: Warehouse, df: DataFrame) -> DataFrame:
    """Add the authorizing provider and department, exploding to one row per provider specialty on line 1."""
    df = db.master(df, "authrzing_dept_id", ordering_department_name="name")
    df = db.master(
        df,
        "authrzing_prov_id",
        order_provider_name="name",
        order_provider_npi="npi",
        first_specialties=first_line("specialties", "specialty"),
    )
    return df.withColumn(
        "ordering_provider_specialty", explode_outer("first_specialties")
    )


def enrich_order(db: Warehouse, settings: Settings, df: DataFrame) -> DataFrame:
    """Map the source columns of screened orders and their encounters to worklist columns."""
    df = with_ordering_provider(db, df)
    df = db.master(
        df,
        "procedure_id",
        order_name="name",
        order_mnemonic="order_display_name",
        procedure_code="proc_code",
    )
    df = db.decode(
        with_encounter_site(db, with_ordering_site(db, settings, df)),
        order_type="order_type_c",
        order_status="order_status_c",
        order_result_status="order_result_status_c",
        financial_class="fin_class_c",
        appointment_request_status="appt_req_status_c",
        patient_class="adt_pat_class_c",
    )
    renames = {
        "order_inst": "order_entry_date",
        "standing_exp_date": "order_expiration_date",
        "description": "order_description",
    }
    return df.withColumnsRenamed(renames)


def build_scoped_orders(db: Warehouse, settings: Settings) -> DataFrame:
    """Return enriched in-scope orders, limited to the cohort's if ``settings.referred_orders_only`` is set."""
    orders = orders_in_scope(db, settings)
    if settings.referred_orders_only:
        orders = semi_join(
            orders, get_cohort_order_ids(db, settings), "order_id", unique=True
        )
    encounters = records.read_encounters(db)
    df = orders.join(encounters, "encounter_csn_id", "left")
    return enrich_order(db.serving(orders, encounters), settings, df).selectExpr(
        *layouts.SCOPED_ORDER_COLUMNS
    )
