"""Episodes of care: referral chains in which an order placed at one referral's visit leads to the next referral."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.operators.graphs import find_roots
from carequeue.operators.joins import join_summary
from carequeue.plans import records
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse


def find_parent_referrals(db: Warehouse) -> DataFrame:
    """Return the ``parent_id`` of each referral that has a parent: the referral under which its orders were placed.

    A parent must have an earlier entry date, which prevents cycles. If several qualify, the smallest id is used.
    """
    entry_dates = records.referrals(db).select("referral_id", "entry_date")
    parent_encounters = records.read_encounters(db).select(
        "encounter_csn_id", col("encounter_referral_id").alias("parent_id")
    )
    parent_encounters = parent_encounters.join(
        entry_dates.toDF("parent_id", "parent_entry_date"), "parent_id"
    )
    return (
        records.read_linked_orders(db)
        .join(parent_encounters, "encounter_csn_id")
        .join(entry_dates, "referral_id")
        .filter(col("parent_entry_date") < col("entry_date"))
        .groupBy("referral_id")
        .agg(F.min("parent_id").alias("parent_id"))
    )


def referral_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each referral through its originating visits to the root referral of its episode."""
    db = open_warehouse(spark, source)
    parents = materialize(find_parent_referrals(db), "parents")
    roots = find_roots(parents.toDF("node", "parent")).toDF(
        "referral_id", "root_id", "depth"
    )
    descendant_counts = roots.groupBy("root_id").agg(count("*").alias("descendants"))

    referrals = (
        records.referrals(db)
        .join(parents, "referral_id", "left")
        .join(roots, "referral_id", "left")
    )
    referrals = referrals.withColumn("root_id", coalesce("root_id", "referral_id"))
    return join_summary(referrals, descendant_counts, ["root_id"], "left").select(
        "referral_id",
        "parent_id",
        "root_id",
        *alias_columns(
            depth=null_as_zero("depth").cast("int"),
            chain_size=null_as_zero("descendants") + 1,
        ),
    )
