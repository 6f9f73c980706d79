"""Audits for orders with no referral, potential duplicate orders and billing code changes since the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lead, lit

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.functions.dates import day, days_between
from carequeue.operators.joins import join_effective_span
from carequeue.operators.ranking import first_per_key, with_previous_row
from carequeue.plans import records
from carequeue.plans.procedures import get_latest_procedure_codes, latest_version_order
from carequeue.plans.screening import orders_in_scope
from carequeue.plans.unscheduled import order_age
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.warehouse import Source, open_warehouse


def unreferred_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find in-scope orders with no referral. ``dangling_link`` flags those linked to a missing referral."""
    db = open_warehouse(spark, source)
    known_referrals = records.referrals(db).select(
        "referral_id", lit(True).alias("is_known")
    )
    links = records.order_links(db).join(known_referrals, "referral_id", "left")
    link_counts = links.groupBy("order_id").agg(
        count("is_known").alias("known_referrals")
    )
    orders = (
        orders_in_scope(db, settings)
        .join(link_counts, "order_id", "left")
        .filter(~null_as_false(col("known_referrals") > 0))
    )
    return orders.select(
        "order_id",
        *alias_columns(
            patient_id="order_patient_id",
            procedure_id="procedure_id",
            department_id="authrzing_dept_id",
            order_age=order_age(settings),
            dangling_link=col("known_referrals").isNotNull(),
        ),
    )


def repeat_orders(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Find repeat orders for the same patient and procedure within ``within_days`` days, to prevent double booking."""
    orders = records.orders(open_warehouse(spark, source)).withColumnRenamed(
        "order_patient_id", "patient_id"
    )
    partition_cols = ["patient_id", "procedure_id"]
    sort_cols = ["order_date", "order_id"]
    orders = orders.select(*partition_cols, *sort_cols, "encounter_csn_id").dropna(
        subset=[*partition_cols, "order_date"]
    )
    order_gaps = with_previous_row(
        orders, partition_cols, sort_cols, ["encounter_csn_id"], "previous"
    ).select(
        "order_id",
        col("previous.order_id").alias("previous_order_id"),
        *partition_cols,
        days_between("previous.order_date", "order_date").alias("days_apart"),
        null_as_false(
            col("previous.encounter_csn_id") == col("encounter_csn_id")
        ).alias("same_encounter"),
    )
    return order_gaps.filter(col("days_apart") <= within_days)


def procedure_code_at_order_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's billing code as of its order date, alongside the latest code shown on the worklist.

    The history is converted to non-overlapping periods, so each order matches at most one version and isn't shuffled.
    """
    db = open_warehouse(spark, source)
    history = (
        db.table("proc_history")
        .withColumn("first_day", day("contact_date"))
        .dropna(subset="first_day")
    )
    next_start_date = lead("first_day").over(
        Window.partitionBy("proc_id").orderBy("first_day")
    )
    periods = first_per_key(
        history, ["proc_id", "first_day"], latest_version_order()
    ).select(
        "first_day",
        "cpt_code",
        *alias_columns(
            procedure_id="proc_id",
            version_date="contact_date",
            last_day=next_start_date - 1,
        ),
    )
    latest_codes = get_latest_procedure_codes(db).select(
        "procedure_id", col("cpt_code").alias("latest_cpt_code")
    )

    orders = records.orders(db).join(
        db.broadcast_if_small("proc_history", latest_codes), "procedure_id", "left"
    )
    periods = db.broadcast_if_small("proc_history", periods)
    orders = join_effective_span(
        orders, periods, ["procedure_id"], "order_date", "first_day", "last_day"
    )
    code_changed = ~col("cpt_code").eqNullSafe(col("latest_cpt_code"))
    codes = orders.select(
        "order_id", "procedure_id", "version_date", "cpt_code", "latest_cpt_code"
    )
    return codes.withColumn("differs", code_changed)
