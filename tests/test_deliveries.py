"""Tests for resumable runs, incrementally updated tables and pseudonymized releases."""

from __future__ import annotations

import hmac
import random
from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit, raise_error

from carequeue import Warehouse
from carequeue.deliveries.appointments import AppointmentTable
from carequeue.deliveries.history import worklist_backfill, worklist_changes
from carequeue.deliveries.release import SECRET_SETTING, pseudonymized_backlog_release
from carequeue.deliveries.statuses import StatusHistory
from carequeue.deliveries.tracking import TrackingTable
from carequeue.plans.staged import STAGE_NAMES, StagedExtract, staged_extract
from carequeue.settings import DEFAULTS
from carequeue.sources.tables import StoredTable
from carequeue.sql_text import load_statement
from carequeue.steps.ordering import listed_orders_by_account
from tests.awkward import generate_edge_case_tables
from tests.building import create_dataframe, write_rows
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    run_query,
)

APRIL = date(2024, 4, 30)
MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 30)


def test_resumed_extract_matches_uninterrupted_run_despite_stale_stages(
    spark, awkward, tmp_path, caplog, as_new_process
):
    db = Warehouse.from_folder(spark, awkward)
    output_dir = str(tmp_path)
    StagedExtract(
        db, replace(DEFAULTS, run_date=date(2023, 12, 31)), output_dir
    ).all_stages()
    StagedExtract(db, DEFAULTS, output_dir).cohort()
    cohort_dirs = set(tmp_path.glob("stages/referral_cohort/rows-*"))

    as_new_process()
    report = staged_extract(spark, awkward, output=output_dir).collect()

    table_names = [*STAGE_NAMES, "referral_worklist"]
    assert_same_rows(
        report,
        [
            (name, JUNE, len(run_query(awkward, load_statement(name))))
            for name in table_names
        ],
    )
    worklist_df = StoredTable(spark, f"{output_dir}/referral_worklist").read()
    assert_matches_sql(worklist_df, load_statement("referral_worklist"), awkward)
    assert set(tmp_path.glob("stages/referral_cohort/rows-*")) == cohort_dirs
    assert all(str(path) in caplog.text for path in cohort_dirs)
    assert len(list(tmp_path.glob("stages/referral_cohort/_versions/*.json"))) == len(
        ["stale", "resumed", "dropped"]
    )
    for name in STAGE_NAMES:
        assert not StoredTable(
            spark, f"{output_dir}/stages/{name}"
        ).exists() and not spark.catalog.tableExists(name)


def test_resumed_extract_deletes_only_stage_data_written_by_its_process(
    spark, awkward, tmp_path
):
    db = Warehouse.from_folder(spark, awkward)
    output_dir = str(tmp_path)
    StagedExtract(db, replace(DEFAULTS, run_date=MAY), output_dir).cohort()
    StagedExtract(db, DEFAULTS, output_dir).orders()
    other_process_file = (
        tmp_path / "stages/referral_cohort/rows-of-somebody-else/kept.parquet"
    )
    write_rows(other_process_file, "referral", [])

    staged_extract(spark, awkward, output=output_dir)

    assert list(tmp_path.glob("stages/**/*.parquet")) == [other_process_file]
    files = sorted(tmp_path.glob("referral_worklist/rows-*/*.parquet"))
    assert_sorted_by_account(
        [row for file in files for row in pq.read_table(file).to_pylist()]
    )


def assert_sorted_by_account(rows: list) -> None:
    keys = [
        [
            -1 if row[name] is None else row[name]
            for name in ("account_number", "patient_id")
        ]
        for row in rows
    ]
    assert keys == sorted(keys) and keys[0][0] == -1 and keys[-1][0] > 0


def test_listed_orders_are_sorted_by_account_and_patient_with_nulls_first(
    either, awkward
):
    assert_sorted_by_account(listed_orders_by_account(either, awkward).collect())


def test_status_history_opens_closes_and_corrects_periods_from_out_of_order_snapshots(
    spark, tmp_path
):
    def merge_snapshot(
        snapshot_date: date, *rows: tuple, should_fail: bool = False
    ) -> list:
        snapshot_df = create_dataframe(
            spark, "referral_id bigint, rfl_status_c int, sched_status_c int", rows
        )
        snapshot_df = snapshot_df.withColumn(
            "snapshot_date",
            raise_error("stop").cast("date") if should_fail else lit(snapshot_date),
        )
        StatusHistory(spark, str(tmp_path)).merge(snapshot_df, [snapshot_date])
        return StatusHistory(spark, str(tmp_path)).read().collect()

    merge_snapshot(JUNE, (1, 2, None), (2, 2, 1))
    baseline_periods = [
        (1, APRIL, None, 2, None),
        (2, APRIL, None, 2, 1),
        (3, APRIL, JUNE, 6, 6),
    ]
    assert_same_rows(
        merge_snapshot(APRIL, (1, 2, None), (2, 2, 1), (3, 6, 6)), baseline_periods
    )
    with pytest.raises(Exception, match="stop"):
        merge_snapshot(MAY, (1, 2, 5), should_fail=True)
    assert_same_rows(
        StatusHistory(spark, str(tmp_path)).read().collect(), baseline_periods
    )

    changed_periods = [
        (1, APRIL, MAY, 2, None),
        (1, MAY, JUNE, 2, 5),
        (1, JUNE, None, 2, None),
    ]
    missing_referral_periods = [
        (2, APRIL, MAY, 2, 1),
        (2, JUNE, None, 2, 1),
        (3, APRIL, MAY, 6, 6),
    ]
    assert_same_rows(
        merge_snapshot(MAY, (1, 2, 5)), changed_periods + missing_referral_periods
    )
    assert_same_rows(
        merge_snapshot(MAY, (1, 2, None), (2, 2, 1), (3, 6, 6)), baseline_periods
    )


def test_status_history_rewrites_only_periods_closed_on_or_after_snapshot_date(
    spark, tmp_path
):
    history = StatusHistory(spark, str(tmp_path))
    dates = [date(2024, month, 1) for month in range(1, 6)]

    def merge_and_get_closed_files(snapshot_date: date, status: int) -> set[str]:
        schema = (
            "referral_id long, rfl_status_c int, sched_status_c int, snapshot_date date"
        )
        history.merge(
            create_dataframe(
                spark, schema, [(1, status, 1, snapshot_date), (2, 0, 0, snapshot_date)]
            ),
            [snapshot_date],
        )
        return {
            file
            for file, in history.read()
            .filter("valid_to IS NOT NULL")
            .select(input_file_name())
            .collect()
        }

    closed_files = [
        merge_and_get_closed_files(snapshot_date, snapshot_date.month)
        for snapshot_date in dates
    ]
    assert all(earlier < later for earlier, later in pairwise(closed_files))
    assert len(list(tmp_path.glob(f"rows-*/partition={date.max}"))) == 2
    assert (
        merge_and_get_closed_files(dates[3], status=3) & closed_files[-1]
        == closed_files[2]
    )
    periods = [
        (dates[0], dates[1], 1),
        (dates[1], dates[2], 2),
        (dates[2], dates[4], 3),
        (dates[4], None, 5),
    ]
    assert_same_rows(
        history.read().collect(),
        [(2, dates[0], None, 0, 0), *((1, *period, 1) for period in periods)],
    )


def test_release_query_plans_do_not_leak_secret_or_padded_hmac_keys(spark, awkward):
    # Dummy secret for testing only.
    session = spark.newSession()
    secret = b"known to the test only"
    session.conf.set(SECRET_SETTING, secret.decode())
    session.conf.set("spark.sql.ui.explainMode", "extended")
    pseudonymized_backlog_release(session, awkward)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = session._jsparkSession.sharedState().statusStore().executionsList()
    executions = [executions.apply(i) for i in range(executions.size())]
    logged_text = " ".join(
        f"{execution.physicalPlanDescription()} {execution.modifiedConfigs()}"
        for execution in executions
    ).lower()
    key_variants = [
        bytes(byte ^ padding for byte in secret) for padding in (0, 0x36, 0x5C)
    ]
    assert "sha2" in logged_text and not any(
        key.hex() in logged_text or key.decode().lower() in logged_text
        for key in key_variants
    )


def test_release_uses_hmac_tokens_and_suppresses_quasi_identifiers_shared_by_under_five_patients(
    spark, tmp_path
):
    # Dummy secret for testing only.
    source_dir = get_data_dir("sf0.1")
    session = spark.newSession()
    secret = "known to the test only"
    session.conf.set(SECRET_SETTING, secret)
    worklist_query = """-- uses: unscheduled_orders
        SELECT patient_id, referral_id, order_id, department_id, proc_id, year(order_date), name,
            if(birth_date IS NULL, NULL, least(greatest(2024 - year(birth_date), 0), 90) // 10 * 10),
            nullif(regexp_extract(zip, '^[0-9]{3}'), '')
        FROM unscheduled_orders
        JOIN order_proc ON order_proc_id = order_id
        JOIN patient ON patient.pat_id = patient_id
        LEFT JOIN code_name ON code_set = 'sex_c' AND code = sex_c"""
    rows = run_query(source_dir, worklist_query)
    group_sizes = Counter({row[0]: row[6:] for row in rows}.values())
    no_zip_group_sizes = Counter(
        quasi_ids[:2]
        for quasi_ids in group_sizes.elements()
        if group_sizes[quasi_ids] < 5
    )

    def build_expected_row(row: tuple) -> tuple:
        messages = (
            f"{kind}:{entity_id}"
            for kind, entity_id in zip(("patient", "referral", "order"), row)
        )
        tokens = [
            hmac.digest(secret.encode(), message.encode(), "sha256").hex()
            for message in messages
        ]
        num_disclosed = (
            3
            if group_sizes[row[6:]] >= 5
            else 2 if no_zip_group_sizes[row[6:8]] >= 5 else 0
        )
        return (
            *tokens,
            *row[3 : 6 + num_disclosed],
            *[None] * (3 - num_disclosed),
            {3: "full", 2: "no_zip", 0: "none"}[num_disclosed],
        )

    release_rows = pseudonymized_backlog_release(
        session, source_dir, output=str(tmp_path)
    ).collect()
    assert_same_rows(release_rows, map(build_expected_row, rows))
    assert {row.detail for row in release_rows} == {"full", "no_zip", "none"}
    assert not any(
        secret.encode() in file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    )


def test_releases_without_secret_have_disjoint_tokens(spark, awkward):
    first, second = (
        {
            row.order_token
            for row in pseudonymized_backlog_release(spark, awkward).collect()
        }
        for _ in "12"
    )
    assert len(first) == len(second) > 0 and not first & second


def test_backfill_overwrites_only_requested_run_date(spark, awkward, empty, tmp_path):
    def run_backfill(source: str, *run_dates: date) -> list:
        return worklist_backfill(
            spark, source, output=str(tmp_path), run_dates=run_dates
        ).collect()

    history = run_backfill(awkward)
    without_may = [row for row in history if row.run_date != MAY]
    assert len(without_may) < len(history)
    assert_same_rows(run_backfill(empty, MAY), without_may)
    assert_same_rows(run_backfill(awkward, MAY), history)


def test_applying_changes_to_earlier_worklist_yields_later_worklist(spark, awkward):
    since = date(2023, 11, 15)
    history = worklist_backfill(spark, awkward, run_dates=[since, JUNE]).collect()
    earlier, later = (
        {row[1:3] for row in history if row.run_date == run_date}
        for run_date in (since, JUNE)
    )
    changes = {
        row[:2]: row.change_kind
        for row in worklist_changes(spark, awkward, since=since).collect()
    }
    assert earlier ^ changes.keys() == later
    assert {
        pair for pair, kind in changes.items() if kind == "added"
    } == later - earlier
    assert set(changes.values()) == {"added", "aged_out", "expired", "scheduled"}


DELIVERY_SCHEMA = (
    "referral_id bigint, order_id bigint, patient_id bigint, order_age int"
)
DELIVERIES = {
    APRIL: [(1, 1, 7, 0), (2, 2, 8, 5)],
    MAY: [(2, 2, 8, 36)],
    JUNE: [(1, 1, None, None), (3, 3, 9, 1)],
}


@pytest.mark.parametrize("days", [[APRIL, MAY, JUNE, JUNE], [JUNE, APRIL, MAY, APRIL]])
def test_tracking_merge_is_idempotent_and_order_independent(spark, tmp_path, days):
    for day in days:
        TrackingTable(spark, str(tmp_path)).merge(
            create_dataframe(spark, DELIVERY_SCHEMA, DELIVERIES[day]), day
        )
    expected = [
        (1, 1, None, None, APRIL, JUNE, 2, True),
        (2, 2, 8, 36, APRIL, MAY, 2, False),
        (3, 3, 9, 1, JUNE, JUNE, 1, True),
    ]
    assert_same_rows(TrackingTable(spark, str(tmp_path)).read().collect(), expected)


def test_failed_tracking_merge_can_be_retried(spark, tmp_path):
    table = TrackingTable(spark, str(tmp_path))
    may_df = create_dataframe(spark, DELIVERY_SCHEMA, DELIVERIES[MAY])
    table.merge(create_dataframe(spark, DELIVERY_SCHEMA, DELIVERIES[APRIL]), APRIL)
    rows_before = table.read().collect()
    with pytest.raises(Exception, match="stop"):
        table.merge(
            may_df.withColumn("order_age", raise_error("stop").cast("int")), MAY
        )
    assert_same_rows(table.read().collect(), rows_before)
    table.merge(may_df, MAY)
    tracked_df = table.read().select("referral_id", "times_seen", "active")
    assert_same_rows(tracked_df.collect(), [(1, 1, False), (2, 2, True)])


def test_appointment_merge_is_independent_of_batching_order_and_replays(
    spark, awkward, tmp_path
):
    rows = generate_edge_case_tables()["sched_appt"]
    random.Random(3).shuffle(rows)
    for batch_id, batch in enumerate(
        [rows[:50], [], rows[200:], rows[50:200], rows[:50]]
    ):
        write_rows(tmp_path / f"{batch_id}.parquet", "sched_appt", batch)
        AppointmentTable(spark, f"{tmp_path}/table").merge(
            spark.read.parquet(f"{tmp_path}/{batch_id}.parquet")
        )
    assert_matches_sql(
        AppointmentTable(spark, f"{tmp_path}/table").read(),
        load_statement("current_versions"),
        awkward,
    )
