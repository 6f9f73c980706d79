"""Reports on referral flows between providers and between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.operators.graphs import page_rank
from carequeue.operators.joins import get_distinct_keys
from carequeue.operators.ranking import rank_by_count
from carequeue.plans import records
from carequeue.plans.appointments import referrals_with_bookings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

OUTGOING_CLASS = 2


def _get_ordering_providers(db: Warehouse) -> DataFrame:
    """Return one row per referral and ``provider_id`` that authorized one of its orders."""
    orders = records.read_linked_orders(db).withColumnRenamed(
        "authrzing_prov_id", "provider_id"
    )
    return get_distinct_keys(orders, "referral_id", "provider_id")


def referral_leakage_by_provider(spark: SparkSession, source: Source) -> DataFrame:
    """Rank ordering providers by how many of their referrals leave the health system or never get an appointment."""
    db = open_warehouse(spark, source)
    is_outgoing = null_as_false(col("rfl_class_c") == OUTGOING_CLASS)
    aggregations = {
        "referrals": count("*"),
        "outgoing": count_if(is_outgoing),
        "undated": count_if(~is_outgoing & ~col("has_dated")),
    }
    providers = (
        _get_ordering_providers(db)
        .join(referrals_with_bookings(db), "referral_id")
        .groupBy("provider_id")
    )
    providers = materialize(providers.agg(*alias_columns(**aggregations)), "providers")
    ranked = rank_by_count(
        providers.withColumn("lost", col("outgoing") + col("undated")),
        "lost",
        "leakage_rank",
    )
    leakage_rate = (col("lost") / col("referrals")).alias("leakage_rate")
    ranked = db.master(ranked, "provider_id", provider_name="name")
    return ranked.select(
        "provider_id", "provider_name", *aggregations, leakage_rate, "leakage_rank"
    )


def referral_flow_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count the referrals from each ordering site to each receiving site, and how many got an appointment."""
    db = open_warehouse(spark, source)
    origins = db.master(
        records.read_linked_orders(db), "pat_loc_id", from_location_id="rev_loc_id"
    )
    flows = (
        origins.select("referral_id", "from_location_id")
        .distinct()
        .join(referrals_with_bookings(db), "referral_id")
        .groupBy("from_location_id", col("refd_to_loc_pos_id").alias("to_location_id"))
        .agg(
            *alias_columns(referrals=count("*"), with_appointment=count_if("has_dated"))
        )
    )
    origin_total = F.sum("referrals").over(Window.partitionBy("from_location_id"))
    return flows.withColumn("origin_share", col("referrals") / origin_total)


def provider_referral_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score providers by PageRank in the referral graph, to identify whose capacity the health system depends on."""
    db = open_warehouse(spark, source)
    edges = (
        _get_ordering_providers(db)
        .join(records.referrals(db), "referral_id")
        .filter(col("provider_id") != col("referral_prov_id"))
        .groupBy(*alias_columns(source="provider_id", target="referral_prov_id"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "provider_id")
