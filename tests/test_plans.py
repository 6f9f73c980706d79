"""Tests for the physical plans produced when tables are too large to broadcast."""

from __future__ import annotations

import re

import pytest

from carequeue import Warehouse
from carequeue.jobs import all_jobs
from carequeue.operators.joins import join_salted_summary
from carequeue.plans.appointments import get_appointments_with_status
from carequeue.plans.cohort import cohort_rows
from carequeue.plans.screening import open_referrals
from carequeue.session import (
    MAX_BROADCAST_BYTES,
    MAX_INLINE_CODES,
    BLOOM_FILTER_MAX_BYTES,
    BLOOM_FILTER_MIN_TABLE_BYTES,
)
from carequeue.settings import DEFAULTS
from tests.comparing import get_data_dir
from tests.planning import get_executed_plan, create_session_with_limits


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


def plan(session, job: str) -> str:
    return get_executed_plan(all_jobs()[job](session, get_data_dir("sf0.001")))


def find_source_scans(plan_text: str) -> list[tuple[str, str]]:
    """Return a (table name, plan line) pair for each source table scan."""
    return [
        (match[1], line)
        for line in plan_text.splitlines()
        if (match := re.search(r"FileScan.*/(\w+)\.parquet", line))
    ]


@pytest.fixture(scope="module")
def worklist(large) -> str:
    return plan(large, "referral_worklist")


def test_worklist_scans_wide_tables_once(worklist):
    tables = [table for table, _ in find_source_scans(worklist)]
    assert [
        tables.count(table)
        for table in ("order_proc", "patient", "pat_enc", "pat_enc_dx", "coverage")
    ] == [1] * 5


def test_worklist_computes_waiting_referrals_once(large, worklist):
    db = Warehouse.from_folder(large, get_data_dir("sf0.001"))
    waiting_df = join_salted_summary(
        open_referrals(db, DEFAULTS),
        get_appointments_with_status(db),
        "referral_id",
        "contact_date",
    )
    waiting_plan = get_executed_plan(waiting_df)
    assert [table for table, _ in find_source_scans(waiting_plan)] == [
        "referral",
        "sched_appt",
    ]
    assert not {"referral", "sched_appt"} & dict(find_source_scans(worklist)).keys()
    assert waiting_plan.count(" Exchange ") == 2 and worklist.count(" Exchange ") <= 24


def test_cohort_pushes_entry_date_filter_to_referral_scans(large):
    cohort_df = cohort_rows(
        Warehouse.from_folder(large, get_data_dir("sf0.001")), DEFAULTS
    )
    scans = [
        line
        for table, line in find_source_scans(get_executed_plan(cohort_df))
        if table == "referral"
    ]
    assert scans and all("GreaterThanOrEqual(entry_date" in line for line in scans)


def test_semi_join_on_unique_key_shuffles_each_side_once(large):
    assert plan(large, "encounters_with_orders_in_scope").count(" Exchange ") == 2


def test_worklist_has_no_shuffle_after_lookup_joins(worklist):
    last_shuffle_index = worklist.index(" Exchange ")
    assert worklist[last_shuffle_index:].startswith(" Exchange rangepartitioning")
    assert worklist[:last_shuffle_index].count("BroadcastHashJoin") > 10


def test_scans_use_predicate_pushdown_and_column_pruning(large):
    scans = dict(find_source_scans(plan(large, "unscheduled_orders")))
    assert "GreaterThanOrEqual(entry_date,2023-07-01" in scans["referral"]
    assert "Not(In(order_type_c" in scans["order_proc"]
    assert "GreaterThanOrEqual(standing_exp_date" in scans["order_proc"]
    assert "description" not in scans["order_proc"]
    assert "Not(EqualTo(pat_living_stat_c,2))" in scans["patient"]
    assert scans["patient"].endswith("struct<pat_id:bigint,pat_living_stat_c:int>")


def test_billing_code_lookup_does_not_shuffle_orders(large):
    plan_text = plan(large, "procedure_code_at_order_date")
    assert "Exchange" not in plan_text[: plan_text.index("order_proc.parquet")]


def test_no_broadcast_when_size_limits_are_exceeded(spark):
    session = create_session_with_limits(
        spark,
        {
            MAX_BROADCAST_BYTES: 0,
            MAX_INLINE_CODES: 0,
            BLOOM_FILTER_MIN_TABLE_BYTES: 0,
            BLOOM_FILTER_MAX_BYTES: 0,
        },
    )
    assert "Broadcast" not in plan(session, "referral_worklist")


@pytest.mark.parametrize(
    "job",
    [
        "referral_worklist",
        "orders_with_effective_span",
        "procedure_code_at_order_date",
        "primary_coverage_on_order_date",
        "overlapping_primary_coverages",
        "missed_coverage_audit",
        "similar_patient_records",
        "daily_backlog_history",
        "worklist_recovery_rate",
        "filter_switch_impact",
    ],
)
def test_range_and_scenario_jobs_avoid_cross_joins_and_python_udfs(large, job):
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan(large, job))
