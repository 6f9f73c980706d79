"""Source table readers that rename columns to avoid ambiguity in joins.

Functions that accept ``since`` may prune rows that aged out, expired or ended before that date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import day
from carequeue.operators.joins import get_distinct_keys, pad_missing_children
from carequeue.sources.warehouse import Warehouse

ORDER_LINK, COVERAGE_LINK = "order", "coverage"


def patients(db: Warehouse) -> DataFrame:
    return db.table("patient").withColumnRenamed("pat_id", "patient_id")


def referrals(db: Warehouse, since: date | None = None) -> DataFrame:
    """Read referrals. ``department_id`` is the referred-to department."""
    renames = {"pat_id": "patient_id", "refd_to_dept_id": "department_id"}
    return db.table("referral", since=since).withColumnsRenamed(renames)


def orders(db: Warehouse, since: date | None = None) -> DataFrame:
    """Read orders, truncating ``order_date`` to a date. ``order_patient_id`` may differ from the referral's patient."""
    renames = {
        "order_proc_id": "order_id",
        "pat_enc_csn_id": "encounter_csn_id",
        "pat_id": "order_patient_id",
        "proc_id": "procedure_id",
        "ordering_date": "order_date",
    }
    df = db.table("order_proc", since=since)
    return df.withColumn("ordering_date", day("ordering_date")).withColumnsRenamed(
        renames
    )


def read_encounters(db: Warehouse) -> DataFrame:
    return db.table("pat_enc").select(
        "adt_pat_class_c",
        *alias_columns(
            encounter_csn_id="pat_enc_csn_id",
            account_number="hsp_account_id",
            encounter_department_id="department_id",
            encounter_referral_id="referral_id",
            encounter_contact_date="contact_date",
        ),
    )


def read_membership_spans(db: Warehouse, since: date | None = None) -> DataFrame:
    """Read patients' coverage membership spans. ``span_end`` is inclusive, and null for open-ended spans."""
    renames = {
        "pat_id": "patient_id",
        "mem_eff_from_date": "span_start",
        "mem_eff_to_date": "span_end",
    }
    return db.table("coverage_member", since=since).withColumnsRenamed(renames)


def order_links(db: Warehouse) -> DataFrame:
    """Read raw referral-to-order links, which may contain duplicates or reference no order."""
    return (
        db.table("referral_link")
        .filter(col("kind") == ORDER_LINK)
        .select("referral_id", "order_id")
    )


def linked_pairs(db: Warehouse) -> DataFrame:
    """Return the distinct linked referral-order pairs."""
    return get_distinct_keys(order_links(db), "referral_id", "order_id")


def read_linked_orders(db: Warehouse) -> DataFrame:
    """Read orders, with one row per order and linked ``referral_id``."""
    return linked_pairs(db).join(orders(db), "order_id")


def read_first_coverage_links(db: Warehouse) -> DataFrame:
    """Read each referral's line 1 coverage links. There may be zero or many, with no fallback to line 2."""
    links = db.table("referral_link").filter(
        (col("kind") == COVERAGE_LINK) & (col("line") == 1)
    )
    return links.select("referral_id", col("cvg_id").alias("coverage_id"))


def with_first_coverages(db: Warehouse, df: DataFrame) -> DataFrame:
    """Join referrals to ``read_first_coverage_links``. Unmatched referrals are kept with a null ``coverage_id``."""
    return df.join(
        pad_missing_children(read_first_coverage_links(db), df, "referral_id"),
        "referral_id",
    )
