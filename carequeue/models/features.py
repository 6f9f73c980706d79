"""Patient and referral features that are available at referral entry. A null value is treated as an absent feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from carequeue.functions.columns import null_as_false, null_as_zero
from carequeue.functions.dates import days_between
from carequeue.functions.text import is_yes
from carequeue.plans import records
from carequeue.sources.warehouse import Warehouse

Features = dict[str, Column]


def categories(*names: str) -> Features:
    """Cast codes and ids to categorical features. Missing values are often informative, so null is its own category."""
    return {name: coalesce(col(name).cast("string"), lit("none")) for name in names}


def with_patient(db: Warehouse, df: DataFrame) -> DataFrame:
    return df.join(records.patients(db), "patient_id", "left")


def patient_features(as_of_column: str) -> Features:
    """Return patient features. Age is centred and scaled to about the same magnitude as a categorical feature."""
    age_years = days_between("birth_date", as_of_column) / 365.25
    return {
        "age": when(age_years.between(0, 120), (age_years - 50) / 20),
        "allows_sms": null_as_false(is_yes("send_sms_yn")),
        "allows_email": null_as_false(is_yes("notif_pat_email_yn")),
        **categories("language_c"),
    }


def referral_features() -> Features:
    """Return referral features. Statuses and close date are excluded, as their current values would leak the label."""
    return categories("rfl_class_c", "rfl_type_c", "rsn_for_rfl_c")


def with_link_counts(db: Warehouse, referrals: DataFrame) -> DataFrame:
    kinds = (records.ORDER_LINK, records.COVERAGE_LINK)
    counts = (count_if(col("kind") == kind).alias(f"{kind}_links") for kind in kinds)
    return referrals.join(
        db.table("referral_link").groupBy("referral_id").agg(*counts),
        "referral_id",
        "left",
    )


def link_features() -> Features:
    return {
        "has_order": null_as_zero("order_links") > 0,
        "has_coverage": null_as_zero("coverage_links") > 0,
    }
