"""Primary diagnosis queries. An encounter may have zero or more primary diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from carequeue.functions.text import is_yes
from carequeue.operators.joins import join_summary, semi_join
from carequeue.plans import records
from carequeue.settings import Settings
from carequeue.sources.warehouse import Warehouse


def get_primary_diagnoses(db: Warehouse, settings: Settings) -> DataFrame:
    """Return the encounter and diagnosis IDs of rows flagged as primary, including duplicates."""
    primary_diagnoses = db.table("pat_enc_dx").filter(
        is_yes("primary_dx_yn", settings.ignore_case)
    )
    return primary_diagnoses.select(
        col("pat_enc_csn_id").alias("encounter_csn_id"), "dx_id"
    )


def enrich_diagnosis(db: Warehouse, df: DataFrame) -> DataFrame:
    """Add the name and ICD-10 codes for ``dx_id``. Fall back to ICD-9 if the ICD-10 list is null, but not if it is empty."""
    icd_codes = coalesce("current_icd10_list", "current_icd9_list")
    return db.master(df, "dx_id", dx_code=icd_codes, dx_description="name")


def with_encounter_diagnoses(
    db: Warehouse, orders: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Add each order's encounter, with a row for each of its distinct ``diagnoses``. An unknown encounter has none."""
    encounters = records.read_encounters(db).withColumn("is_on_record", lit(True))
    diagnoses = diagnoses.distinct().withColumnRenamed(
        "encounter_csn_id", "diagnosed_csn_id"
    )
    join_condition = (col("encounter_csn_id") == col("diagnosed_csn_id")) & col(
        "is_on_record"
    )
    df = orders.join(encounters, "encounter_csn_id", "left").join(
        diagnoses, join_condition, "left"
    )
    return df.drop("is_on_record", "diagnosed_csn_id")


def get_order_diagnoses(
    db: Warehouse, settings: Settings, orders: DataFrame
) -> DataFrame:
    """Return the primary diagnoses, including duplicates, of encounters whose ``encounter_csn_id`` is in ``orders``."""
    encounters = semi_join(
        records.read_encounters(db), orders, "encounter_csn_id", unique=True
    )
    primary_diagnoses = get_primary_diagnoses(db, settings)
    df = enrich_diagnosis(
        db.serving(primary_diagnoses),
        join_summary(primary_diagnoses, encounters, ["encounter_csn_id"]),
    )
    return df.select(
        "encounter_csn_id", "encounter_referral_id", "dx_code", "dx_description"
    )
