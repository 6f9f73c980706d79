"""Prefilter large source tables to the rows related to a small set of referrals, before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carequeue.operators.sieves import BloomFilter, should_use_bloom_filter
from carequeue.plans import records
from carequeue.plans.screening import orders_in_scope
from carequeue.settings import Settings
from carequeue.sources.warehouse import Warehouse


def prefilter_warehouse(
    db: Warehouse, settings: Settings, referrals: DataFrame
) -> Warehouse:
    """Apply Bloom filters that drop most rows unrelated to ``referrals``, unless the orders table is small.

    Each table is filtered lazily, on first use, by the keys remaining in the upstream table. This scans a few narrow
    columns twice, including those of ``referrals``, so it should be materialized or read directly from its table.
    """
    if not should_use_bloom_filter(db.table("order_proc")):
        return db
    db = db.sifting(
        BloomFilter(referrals.select("referral_id")),
        referral_link="referral_id",
        sched_appt="referral_id",
    )
    db = db.sifting(
        BloomFilter(referrals.select("patient_id")),
        patient="pat_id",
        coverage_member="pat_id",
    )
    db = db.sifting(
        BloomFilter(records.read_first_coverage_links(db).select("coverage_id")),
        coverage="coverage_id",
    )
    db = db.sifting(
        BloomFilter(records.order_links(db).select("order_id")),
        order_proc="order_proc_id",
    )
    encounter_filter = BloomFilter(
        orders_in_scope(db, settings).select("encounter_csn_id")
    )
    return db.sifting(
        encounter_filter, pat_enc="pat_enc_csn_id", pat_enc_dx="pat_enc_csn_id"
    )
