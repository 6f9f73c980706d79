"""Tests that live tables converge to the batch result despite out-of-order input and stream restarts."""

from __future__ import annotations

import os
import random
import shutil
import time
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from carequeue import Warehouse
from carequeue.plans.unscheduled import unscheduled_orders
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.schemas import ID, INT, SCHEMAS, TEXT
from carequeue.sql_text import load_statement
from carequeue.streaming.bookings import live_bookings, live_overdue_referrals
from carequeue.streaming.bundles import live_bundles
from carequeue.streaming.extract import (
    live_cohort,
    live_order_volume,
    live_unscheduled_orders,
)
from carequeue.streaming.live import AppendSink, LiveTable, read_source_stream
from tests.awkward import generate_edge_case_tables
from tests.building import parse_timestamp, write_rows
from tests.comparing import assert_same_rows, run_query

NOW = parse_timestamp("2024-07-01")
TABLES = generate_edge_case_tables()
STREAMED_TABLES = ("referral", "sched_appt", "order_proc")


def get_booking_times(referral: dict) -> set[tuple]:
    appointments = (
        row
        for row in TABLES["sched_appt"]
        if row["referral_id"] == referral["referral_id"]
    )
    dated_appointments = (
        row for row in appointments if row["contact_date"] and row["appt_made_dttm"]
    )
    return {
        (row["pat_enc_csn_id"], row["appt_made_dttm"]) for row in dated_appointments
    }


def get_referrals_by_entry_date() -> list[dict]:
    return sorted(
        (row for row in TABLES["referral"] if row["entry_date"]),
        key=lambda row: row["entry_date"],
    )


def expected_volume(folder: str) -> list[tuple]:
    in_scope_ids = {
        row[0] for row in run_query(folder, load_statement("orders_in_scope"))
    }
    groups = defaultdict(dict)
    for order in TABLES["order_proc"]:
        if ordered_at := order["order_inst"]:
            groups[ordered_at.date(), order["authrzing_dept_id"]][
                order["order_proc_id"]
            ] = ordered_at
    return [
        (*key, len(orders), len(orders.keys() & in_scope_ids), max(orders.values()))
        for key, orders in groups.items()
    ]


def expected_bookings(_: str) -> list[tuple]:
    return [
        (
            referral["referral_id"],
            appointment_id,
            booked_at,
            referral["pat_id"],
            wait // timedelta(minutes=1),
        )
        for referral in get_referrals_by_entry_date()
        for appointment_id, booked_at in get_booking_times(referral)
        if timedelta(0)
        <= (wait := booked_at - referral["entry_date"])
        <= timedelta(days=30)
    ]


def expected_alerts(_: str) -> list[tuple]:
    alerts = []
    for referral in get_referrals_by_entry_date():
        deadline = referral["entry_date"] + timedelta(days=14)
        first_booked_at = min(
            (booked_at for _, booked_at in get_booking_times(referral)), default=None
        )
        if all(
            ts is None or ts > deadline
            for ts in (NOW, first_booked_at, referral["close_date"])
        ):
            alerts.append(
                (
                    referral["referral_id"],
                    referral["pat_id"],
                    referral["refd_to_dept_id"],
                    deadline,
                    first_booked_at,
                )
            )
    return alerts


def expected_bundles(_: str) -> list[tuple]:
    bundles_by_patient = defaultdict(list)
    for referral in get_referrals_by_entry_date():
        bundles = bundles_by_patient[referral["pat_id"]]
        if not bundles or referral["entry_date"] - bundles[-1][-1][
            "entry_date"
        ] > timedelta(hours=72):
            bundles.append([])
        bundles[-1].append(referral)
    return [
        (
            patient_id,
            rows[0]["entry_date"],
            rows[-1]["entry_date"],
            len(rows),
            min(row["referral_id"] for row in rows),
        )
        for patient_id, bundles in bundles_by_patient.items()
        for rows in bundles
        if patient_id is not None
    ]


LIVE_TABLES = {
    "cohort": (
        lambda feeds, db, folder: live_cohort(feeds["referral"], db, DEFAULTS, folder),
        lambda folder: run_query(folder, load_statement("referral_cohort")),
    ),
    "unscheduled orders": (
        lambda feeds, db, folder: live_unscheduled_orders(
            feeds["sched_appt"], db, DEFAULTS, folder
        ),
        lambda folder: run_query(folder, load_statement("unscheduled_orders")),
    ),
    "order volume": (
        lambda feeds, db, folder: live_order_volume(
            feeds["order_proc"], db, DEFAULTS, folder
        ),
        expected_volume,
    ),
    "bookings": (
        lambda feeds, _, folder: live_bookings(
            feeds["referral"], feeds["sched_appt"], folder
        ),
        expected_bookings,
    ),
    "alerts": (
        lambda feeds, _, folder: live_overdue_referrals(
            feeds["referral"], feeds["sched_appt"], folder, clock=lambda: NOW
        ),
        expected_alerts,
    ),
    "bundles": (
        lambda feeds, _, folder: live_bundles(feeds["referral"], folder),
        expected_bundles,
    ),
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


@pytest.fixture
def feeds(session, tmp_path) -> dict:
    for table in STREAMED_TABLES:
        (tmp_path / table).mkdir()
    return {
        table: read_source_stream(session, table, str(tmp_path / table))
        for table in STREAMED_TABLES
    }


def simulate_crash_in_next_batch(table: LiveTable, after_storing: bool) -> None:
    def failing_apply(batch_df, batch_id):
        if after_storing:
            table.apply(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(table, apply=failing_apply).catch_up()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_processes_rows_exactly_once_across_restarts(
    session, awkward, feeds, tmp_path, name
):
    build_table, get_expected_rows = LIVE_TABLES[name]
    shuffled = {
        table: random.Random(5).sample(TABLES[table], len(TABLES[table]))
        for table in STREAMED_TABLES
    }

    def write_batch_and_restart(batch_index: int) -> LiveTable:
        for table, rows in shuffled.items():
            write_rows(
                tmp_path / table / f"{batch_index}.parquet", table, rows[batch_index::3]
            )
        return build_table(
            feeds, Warehouse.from_folder(session, awkward), f"{tmp_path}/live"
        )

    simulate_crash_in_next_batch(write_batch_and_restart(0), after_storing=False)
    write_batch_and_restart(0).catch_up()
    simulate_crash_in_next_batch(write_batch_and_restart(1), after_storing=True)
    rows = write_batch_and_restart(2).catch_up().collect()
    assert rows
    assert_same_rows(rows, get_expected_rows(awkward))


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_table_is_readable_before_any_input_arrives(
    session, empty, feeds, tmp_path, name
):
    df = LIVE_TABLES[name][0](
        feeds, Warehouse.from_folder(session, empty), f"{tmp_path}/live"
    ).catch_up()
    assert df.columns and df.collect() == []


def test_alert_is_raised_after_deadline_then_updated_then_retracted(feeds, tmp_path):
    def get_alerts(now: str) -> list:
        table = live_overdue_referrals(
            feeds["referral"],
            feeds["sched_appt"],
            f"{tmp_path}/live",
            clock=lambda: parse_timestamp(now),
        )
        return [row.booked_late_at for row in table.catch_up().collect()]

    def write_booking(day: str) -> None:
        row = dict(
            pat_enc_csn_id=1,
            referral_id=1,
            appt_made_dttm=parse_timestamp(day),
            contact_date=parse_timestamp("2024-08-01"),
        )
        write_rows(tmp_path / "sched_appt" / f"{day}.parquet", "sched_appt", [row])

    write_rows(
        tmp_path / "referral/0.parquet",
        "referral",
        [dict(referral_id=1, entry_date=parse_timestamp("2024-06-01"))],
    )
    assert get_alerts("2024-06-15") == []
    assert get_alerts("2024-06-15 00:01") == [None]
    write_booking("2024-06-20")
    assert get_alerts("2024-06-21") == [parse_timestamp("2024-06-20")]
    write_booking("2024-06-15")
    assert get_alerts("2024-06-22") == []


def test_late_arriving_referral_merges_two_bundles(feeds, tmp_path):
    def ingest_and_get_bundles(*days: int) -> list:
        rows = [
            dict(
                referral_id=day, pat_id=1, entry_date=parse_timestamp(f"2024-06-0{day}")
            )
            for day in days
        ]
        write_rows(tmp_path / "referral" / f"{days[0]}.parquet", "referral", rows)
        return live_bundles(feeds["referral"], f"{tmp_path}/live").catch_up().collect()

    assert len(ingest_and_get_bundles(1, 7)) == 2
    assert ingest_and_get_bundles(4) == [
        (1, parse_timestamp("2024-06-01"), parse_timestamp("2024-06-07"), 3, 1)
    ]


def test_ingests_file_with_old_modification_time(feeds, tmp_path):
    for patient_id, age_in_days in enumerate([0, 90]):
        path = tmp_path / "referral" / f"{patient_id}.parquet"
        write_rows(
            path,
            "referral",
            [dict(referral_id=patient_id, pat_id=patient_id, entry_date=NOW)],
        )
        os.utime(path, (time.time(), time.time() - age_in_days * 86_400))
        assert (
            live_bundles(feeds["referral"], f"{tmp_path}/live").catch_up().count()
            == patient_id + 1
        )


def test_sink_rejects_stream_with_lost_checkpoint(session, tmp_path):
    sink = AppendSink(session, str(tmp_path))
    for batch_id in (0, 1, 1):
        sink.append(session.range(1), batch_id)
    assert sink.read().count() == 2
    with pytest.raises(RuntimeError, match="start over"):
        sink.append(session.range(1), 0)


def test_unscheduled_orders_are_rebuilt_for_new_run_date_without_stream_replay(
    session, awkward, feeds, tmp_path
):
    def write_batch_and_restart(settings: Settings, batch_index: int) -> LiveTable:
        write_rows(
            tmp_path / f"sched_appt/{batch_index}.parquet",
            "sched_appt",
            TABLES["sched_appt"][batch_index::3],
        )
        return live_unscheduled_orders(
            feeds["sched_appt"], db, settings, f"{tmp_path}/live"
        )

    db = Warehouse.from_folder(session, awkward)
    new_settings = replace(DEFAULTS, run_date=date(2024, 9, 30))
    write_batch_and_restart(DEFAULTS, 0).catch_up()
    simulate_crash_in_next_batch(
        write_batch_and_restart(DEFAULTS, 1), after_storing=True
    )
    expected = unscheduled_orders(session, db, new_settings).collect()
    assert 0 < len(expected) < unscheduled_orders(session, db).count()
    assert_same_rows(
        write_batch_and_restart(new_settings, 2).catch_up().collect(), expected
    )


def test_other_live_tables_reject_changed_settings(session, empty, feeds, tmp_path):
    db = Warehouse.from_folder(session, empty)
    referrals = feeds["referral"]
    appointments = feeds["sched_appt"]
    builders = [
        lambda n, folder: live_cohort(
            referrals, db, replace(DEFAULTS, run_date=date(2024, 7, n)), folder
        ),
        lambda n, folder: live_order_volume(
            feeds["order_proc"], db, replace(DEFAULTS, deceased_code=n), folder
        ),
        lambda n, folder: live_bookings(
            referrals, appointments, folder, within_hours=n
        ),
        lambda n, folder: live_overdue_referrals(
            referrals, appointments, folder, within_hours=n
        ),
        lambda n, folder: live_bundles(referrals, folder, gap_hours=n),
    ]
    for i, build_table in enumerate(builders):
        build_table(1, f"{tmp_path}/{i}")
        with pytest.raises(ValueError, match="start over"):
            build_table(2, f"{tmp_path}/{i}")


STORED_ROW_COUNT = 400_000


@pytest.fixture(scope="module")
def large(session, tmp_path_factory) -> str:
    """Write large tables, not sorted by key, in which each referral has its own patient, order and coverage."""
    folder = tmp_path_factory.mktemp("large")
    permuted_id = col("id") * 7919 % STORED_ROW_COUNT
    overrides = {
        "kind": "order",
        "proc_id": 1,
        "entry_date": "2024-06-01",
        "order_type_c": 5,
    }
    for table in ("referral", "referral_link", "patient", "order_proc", "coverage"):
        values = {
            field.name: {ID: permuted_id, INT: 1, TEXT: "5"}.get(field.dataType)
            for field in SCHEMAS[table]
        } | overrides
        columns = (
            lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in SCHEMAS[table]
        )
        session.range(STORED_ROW_COUNT).select(*columns).write.parquet(
            f"{folder}/{table}.parquet"
        )
    write_rows(
        folder / "master_file.parquet",
        "master_file",
        [dict(record_id=1, proc_cat_id="1")],
    )
    write_rows(
        folder / "code_name.parquet",
        "code_name",
        [dict(code_set="sched_status_c", code=1, name="Ready")],
    )
    return str(folder)


def measure_bytes_read(spark, action: Callable[[], object]) -> int:
    fs_stats = (
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        .getGlobalStorageStatistics()
        .get("file")
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    # Disable vectored I/O because its reads are not counted in bytesRead.
    hadoop_conf.set("parquet.hadoop.vectored.io.enabled", "false")
    bytes_before = fs_stats.getLong("bytesRead")
    action()
    hadoop_conf.unset("parquet.hadoop.vectored.io.enabled")
    return fs_stats.getLong("bytesRead") - bytes_before


STORE_PATHS = {
    "cohort": "lookups/*",
    "unscheduled orders": "candidates",
    "bookings": "arrivals/table",
    "bundles": "table",
}


@pytest.mark.parametrize("name", STORE_PATHS)
def test_small_batch_avoids_full_scan_of_large_store(
    session, large, feeds, tmp_path, name
):
    if name in ("bookings", "bundles"):
        shutil.copytree(f"{large}/referral.parquet", tmp_path / "referral/all")
    table = LIVE_TABLES[name][0](
        feeds, Warehouse.from_folder(session, large), f"{tmp_path}/live"
    )
    initial_count = table.catch_up().count()

    booking_dates = dict(appt_made_dttm=parse_timestamp("2024-06-02"), contact_date=NOW)
    write_rows(
        tmp_path / "sched_appt/new.parquet",
        "sched_appt",
        [dict(pat_enc_csn_id=1, referral_id=77, **booking_dates)],
    )
    if name != "bookings":
        referral = dict(
            referral_id=77, pat_id=123_456, sched_status_c=1, entry_date=NOW
        )
        write_rows(tmp_path / "referral/new.parquet", "referral", [referral])
    stored_dfs = [
        session.read.parquet(str(path))
        for path in tmp_path.glob(f"live/{STORE_PATHS[name]}/rows-*")
    ]
    full_scan_bytes = sum(
        measure_bytes_read(session, df.write.format("noop").mode("append").save)
        for df in stored_dfs
    )
    assert measure_bytes_read(session, table.catch_up) < full_scan_bytes / 4
    assert abs(table.read().count() - initial_count) == 1
