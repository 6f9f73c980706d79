"""Tests that the staged extract shuffles only the wide rows that end up in its output."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from carequeue import Warehouse
from carequeue.plans.appointments import get_cohort_appointments
from carequeue.plans.cohort import cohort_rows
from carequeue.plans.staged import StagedExtract, Stages, assemble_worklist
from carequeue.session import BLOOM_FILTER_MIN_TABLE_BYTES
from carequeue.settings import DEFAULTS
from carequeue.sql_text import load_statement
from tests.building import Tables, parse_timestamp, write_source_tables
from tests.comparing import assert_matches_sql
from tests.planning import find_plan_nodes, create_session_with_limits

RECORDS, RECENT, WAITING = 2000, 400, 40
LONG_AGO = parse_timestamp("2015-01-01")
MAY = parse_timestamp("2024-05-01")
JUNE = parse_timestamp("2024-06-01")


def history() -> Tables:
    """Generate patients with one referral, order and encounter each. Few referrals are recent; fewer are unscheduled."""
    ids = range(RECORDS)
    base_order = dict(
        proc_id=1, order_type_c=9999, order_class_c="Clinic", ordering_date=JUNE
    )
    return {
        "patient": [
            dict(pat_id=n, pat_last_name=f"Patient {n}", pat_living_stat_c=1)
            for n in ids
        ],
        "referral": [
            dict(
                referral_id=n,
                pat_id=n,
                sched_status_c=1,
                entry_date=MAY if n < RECENT else LONG_AGO,
            )
            for n in ids
        ],
        "referral_link": [
            *(dict(referral_id=n, kind="order", line=1, order_id=n) for n in ids),
            *(dict(referral_id=n, kind="coverage", line=1, cvg_id=n) for n in ids),
        ],
        "order_proc": [
            dict(
                base_order, order_proc_id=n, pat_enc_csn_id=n, description=f"Order {n}"
            )
            for n in ids
        ],
        "pat_enc": [dict(pat_enc_csn_id=n, hsp_account_id=n) for n in ids],
        "pat_enc_dx": [dict(pat_enc_csn_id=n, dx_id=2, primary_dx_yn="Y") for n in ids],
        "sched_appt": [
            dict(
                pat_enc_csn_id=n,
                referral_id=n,
                contact_date=None if n < WAITING else JUNE,
            )
            for n in ids
        ],
        "coverage": [dict(coverage_id=n, subscr_name=f"Holder {n}") for n in ids],
        "coverage_member": [
            dict(coverage_id=n, pat_id=n, mem_eff_from_date=MAY) for n in ids
        ],
        "master_file": [
            dict(record_id=1, kind="procedure", proc_cat_id="Imaging"),
            dict(record_id=2, kind="diagnosis", name="Cough"),
        ],
        "code_name": [dict(code_set="sched_status_c", code=1, name="Waiting")],
    }


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse whose tables are all below the Bloom filter size threshold, unless their rows are wide."""
    session = create_session_with_limits(
        spark, {BLOOM_FILTER_MIN_TABLE_BYTES: 256 * 1024}
    )
    return Warehouse.from_folder(
        session, write_source_tables(tmp_path_factory.mktemp("history"), history())
    )


@pytest.fixture(scope="module")
def stages(db, tmp_path_factory) -> Stages:
    return StagedExtract(
        db, DEFAULTS, str(tmp_path_factory.mktemp("extract"))
    ).all_stages()


def get_shuffle_row_counts(df: DataFrame, *columns: str) -> list[int]:
    """Return the row count of each shuffle that includes all of `columns`. `df` must already have been collected."""
    exchanges = (
        node
        for node in find_plan_nodes(df, "Exchange")
        if set(columns) <= set(node.schema().fieldNames())
    )
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


def test_shuffles_only_cohort_patients(db):
    cohort_df = cohort_rows(db, DEFAULTS)
    assert len(cohort_df.collect()) == RECENT
    assert (
        RECENT <= sum(get_shuffle_row_counts(cohort_df, "pat_last_name")) < 1.1 * RECENT
    )


def test_shuffles_only_cohort_appointments(db, stages):
    appointments_df = get_cohort_appointments(db, stages.referral_cohort)
    assert len(appointments_df.collect()) == RECENT
    assert (
        RECENT
        <= sum(get_shuffle_row_counts(appointments_df, "appt_made_dttm"))
        < 1.1 * RECENT
    )


def test_assemble_worklist_prefilters_details_and_shuffles_full_rows_once(stages):
    worklist_df = assemble_worklist(stages, DEFAULTS)
    assert len(worklist_df.collect()) == WAITING
    assert get_shuffle_row_counts(
        worklist_df, "patient_last_name", "order_description"
    ) == [WAITING]
    for column in (
        "patient_last_name",
        "order_description",
        "insurance_1_policy_holder",
        "dx_description",
    ):
        assert max(get_shuffle_row_counts(worklist_df, column)) < 1.5 * WAITING


def test_assemble_worklist_applies_bloom_filter_without_materializing_or_counting_keys(
    stages, monkeypatch, scratch_folders
):
    monkeypatch.setattr(
        type(stages.referral_cohort),
        "count",
        lambda _: pytest.fail("keys were read to count them"),
    )
    assert len(assemble_worklist(stages, DEFAULTS).collect()) == WAITING
    scratch_prefixes = {
        path.name.rpartition("-")[0] for path in scratch_folders.shared.iterdir()
    }
    assert (
        "carequeue-sieve" in scratch_prefixes
        and "carequeue-sieve-keys" not in scratch_prefixes
    )


def test_duplicate_and_null_join_keys_get_correct_insurance_and_diagnoses(
    db, tmp_path, scratch_folders
):
    tables = history()
    orders = tables["order_proc"]
    links = tables["referral_link"]
    orders += [
        dict(orders[0], ordering_date=LONG_AGO, description="Before the span"),
        dict(orders[1], pat_enc_csn_id=None, description="Without a visit"),
        dict(orders[2], ordering_date=None, description="Without a date"),
        orders[3],
    ]
    links += [
        links[4],
        dict(links[5], order_id=None),
        dict(referral_id=6, kind="coverage", line=1, cvg_id=7),
    ]
    tables["referral"].append(dict(tables["referral"][8], pat_id=9))
    data_dir = write_source_tables(tmp_path / "tables", tables)

    extract = StagedExtract(
        Warehouse.from_folder(db.spark, data_dir), DEFAULTS, str(tmp_path / "extract")
    )
    extract.finish()

    assert (
        assert_matches_sql(
            extract.worklist.read(), load_statement("referral_worklist"), data_dir
        )
        == WAITING + 5
    )
    assert scratch_folders.most > 0 and scratch_folders.left == 0
