"""Tests that the batch and streaming cohorts read only the rows referenced by open referrals, and only once."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from carequeue import Warehouse
from carequeue.plans.cohort import cohort_rows
from carequeue.plans.staged import StagedExtract
from carequeue.session import BLOOM_FILTER_MIN_TABLE_BYTES
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.tables import StoredTable
from carequeue.sql_text import load_statement
from carequeue.streaming import extract
from carequeue.streaming.live import read_source_stream
from tests.building import parse_timestamp, write_source_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.planning import get_executed_plan, create_session_with_limits

LONG_AGO = parse_timestamp("2015-01-01")
MAY = parse_timestamp("2024-05-01")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write synthetic source tables and return their directory.

    Referral 1 is duplicated, 2 has no coverage, 3 to 5 have no living patient, and 6 to 8 are not open.
    """
    referrals = [
        (1, 1, 1, MAY),
        (1, 2, 1, MAY),
        (2, 2, 1, MAY),
        (3, 3, 1, MAY),
        (4, 4, 1, MAY),
        (5, None, 1, MAY),
    ]
    referrals += [
        (6, 6, 1, LONG_AGO),
        (7, 7, 2, MAY),
        (8, 8, None, MAY),
        (None, 1, 1, MAY),
    ]
    tables = {
        "referral": [
            dict(zip(("referral_id", "pat_id", "sched_status_c", "entry_date"), row))
            for row in referrals
        ],
        "patient": [
            dict(pat_id=n, pat_living_stat_c={3: 2, 4: None}.get(n, 1))
            for n in (1, 2, 2, 3, 4, 6, 7, 8)
        ],
        "referral_link": [
            *(
                dict(referral_id=n, kind="order", order_id=n)
                for n in (None, 1, *range(1, 9))
            ),
            *(
                dict(referral_id=n, kind="coverage", line=1, cvg_id=n)
                for n in (1, 1, 6, 7)
            ),
            dict(referral_id=1, kind="coverage", line=1),
            dict(referral_id=2, kind="order"),
            *(
                dict(referral_id=2, kind="coverage", line=line, cvg_id=2)
                for line in (2, None)
            ),
            dict(referral_id=2, line=1, order_id=9, cvg_id=2),
        ],
        "coverage": [dict(coverage_id=n, payor_id=1) for n in (1, 1, 2, 6, 7)],
        "master_file": [dict(record_id=1, kind="payor", name="Payor")],
        "code_name": [
            dict(code_set="sched_status_c", code=1, name="Waiting"),
            dict(code_set="sched_status_c", code=2, name="Do Not Schedule"),
        ],
    }
    return write_source_tables(tmp_path_factory.mktemp("referrals"), tables)


def run_streaming_cohort(
    spark: SparkSession, source_dir: str, store_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    db = Warehouse.from_folder(spark, source_dir)
    db.table("referral").write.parquet(f"{store_dir}/feed")
    return extract.live_cohort(
        read_source_stream(spark, "referral", f"{store_dir}/feed"),
        db,
        settings,
        store_dir,
    ).catch_up()


def test_micro_batch_looks_up_only_rows_needed_by_open_referrals(
    either, folder, tmp_path, monkeypatch
):
    keys_by_table = {}

    def spy_cohort_rows(
        db: Warehouse, settings: Settings, **options: bool
    ) -> DataFrame:
        for table in ("referral_link", "patient", "coverage"):
            keys_by_table[table] = {row[0] for row in db.table(table).collect()}
        return cohort_rows(db, settings, **options)

    monkeypatch.setattr(extract, "cohort_rows", spy_cohort_rows)
    assert (
        assert_matches_sql(
            run_streaming_cohort(either, folder, str(tmp_path)),
            load_statement("referral_cohort"),
            folder,
        )
        == 34
    )
    assert keys_by_table == {
        "referral_link": {1, 2, 3, 4, 5},
        "patient": {1, 2},
        "coverage": {1},
    }
    assert (
        StoredTable(either, f"{tmp_path}/lookups/referral_link")
        .read()
        .filter("cvg_id = 2")
        .isEmpty()
    )


def test_streaming_cohort_includes_all_patients_when_living_rule_is_disabled(
    spark, folder, tmp_path
):
    settings = replace(DEFAULTS, switched_off=("living",))
    rows = run_streaming_cohort(spark, folder, str(tmp_path), settings).collect()
    assert_same_rows(
        rows, cohort_rows(Warehouse.from_folder(spark, folder), settings).collect()
    )
    assert {(row.referral_id, row.patient_deceased_flag) for row in rows} >= {
        (3, 2),
        (4, None),
        (5, None),
    }


def test_code_names_are_reloaded_only_when_replaced(spark, folder, monkeypatch):
    def get_status_names(db: Warehouse) -> set[str | None]:
        return {
            row.status
            for row in db.decode(
                db.table("referral"), status="sched_status_c"
            ).collect()
        }

    db = Warehouse.from_folder(spark, folder)
    assert get_status_names(db) == {"Waiting", "Do Not Schedule", None}
    assert get_status_names(
        db.replacing(code_name=db.table("code_name").filter("code = 1"))
    ) == {"Waiting", None}
    monkeypatch.setattr(
        Warehouse, "code_names", lambda _: pytest.fail("the code names were read again")
    )
    assert get_status_names(
        db.replacing(referral=db.table("referral").filter("referral_id = 7"))
    ) == {"Do Not Schedule"}


def test_large_cohort_scans_referrals_and_links_once_and_removes_temp_data(
    spark, folder, tmp_path, monkeypatch, scratch_folders
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    db = Warehouse.from_folder(
        create_session_with_limits(spark, {BLOOM_FILTER_MIN_TABLE_BYTES: 0}), folder
    )
    cohort_df = StagedExtract(db, DEFAULTS, str(tmp_path)).cohort()

    assert (
        assert_matches_sql(cohort_df, load_statement("referral_cohort"), folder) == 34
    )
    assert [
        "".join(plans).count(f"/{table}.parquet")
        for table in ("referral", "referral_link")
    ] == [1, 1]
    assert scratch_folders.most > 0 and scratch_folders.left == 0
