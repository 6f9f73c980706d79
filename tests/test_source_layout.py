"""Tests for monthly partition pruning and largest-group statistics on stored source tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from carequeue import Warehouse
from carequeue.jobs import all_jobs
from carequeue.plans.coverage import recent_spans
from carequeue.plans.screening import open_referrals, orders_in_scope
from carequeue.session import MAX_GROUP_ROWS
from carequeue.settings import DEFAULTS
from carequeue.sources.arranging import arrange_sources
from carequeue.sources.csv_dumps import load_csv_dump, open_loads
from carequeue.sources.export import export
from carequeue.sources.layout import SourceTable
from carequeue.sql_text import load_statement
from carequeue.steps.filters import recent_referrals
from tests.building import parse_timestamp, write_source_tables
from tests.comparing import assert_matches_sql, get_data_dir
from tests.planning import find_plan_nodes, create_session_with_limits


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("arranged"))
    arrange_sources(spark, get_data_dir("sf0.01"), store_dir)
    return store_dir


def count_partitions_read(df, table: str) -> int:
    df = df.select("*")
    df.collect()
    (scan,) = (
        node
        for node in find_plan_nodes(df, "Scan")
        if f"/{table}/" in node.relation().location().toString()
    )
    return scan.metrics().apply("numPartitions").value()


@pytest.mark.parametrize(
    ("table", "screened", "first_month"),
    [
        ("referral", open_referrals, 202307),
        ("order_proc", orders_in_scope, 202406),
        ("coverage_member", recent_spans, 202307),
    ],
)
def test_scans_only_null_partition_and_months_from_cutoff(
    spark, store, table, screened, first_month
):
    db = Warehouse.from_store(spark, store)
    months = [
        month
        for month, in db.as_stored(table).select("stored_month").distinct().collect()
    ]
    expected_months = [
        month for month in months if month is None or month >= first_month
    ]
    assert (
        count_partitions_read(screened(db, DEFAULTS), table)
        == len(expected_months)
        < len(months)
    )


def test_worklist_from_store_matches_sql_on_raw_sources(spark, store):
    worklist_df = all_jobs()["referral_worklist"](
        spark, Warehouse.from_store(spark, store)
    )
    assert assert_matches_sql(
        worklist_df, load_statement("referral_worklist"), get_data_dir("sf0.01")
    )


@pytest.mark.parametrize(
    "choices",
    [
        {"run_date": date(2024, 2, 14)},
        {"switched_off": ("recent", "unexpired")},
        {"referral_lookback_days": 900_000},
    ],
)
def test_partition_pruning_preserves_results_with_custom_settings(
    spark, store, choices
):
    job = all_jobs()["unscheduled_orders"]
    settings = replace(DEFAULTS, **choices)
    expected = sorted(job(spark, get_data_dir("sf0.01"), settings).collect())
    assert (
        sorted(job(spark, Warehouse.from_store(spark, store), settings).collect())
        == expected
        != []
    )


def test_load_partitions_by_month_without_separate_partitions_for_outlier_years(
    spark, tmp_path
):
    days = [
        "1024-07-01",
        "1901-01-01",
        "2023-06-30 23:59",
        "2023-07-01",
        "2099-12-31",
        "2204-01-01",
        "9999-12-31",
    ]
    rows = [
        dict(referral_id=i, entry_date=day and parse_timestamp(day))
        for i, day in enumerate([*days, None])
    ]
    referrals_df = Warehouse.from_folder(
        spark, write_source_tables(tmp_path, {"referral": rows})
    ).table("referral")
    export(referrals_df, f"{tmp_path}/dump", "csv")
    load_csv_dump(spark, "referral", f"{tmp_path}/dump", f"{tmp_path}/loads/referral")
    recent_df = recent_referrals(spark, open_loads(spark, f"{tmp_path}/loads"))
    assert sorted(row.referral_id for row in recent_df.collect()) == [3, 4, 5, 6]
    assert (
        count_partitions_read(recent_df, "referral"),
        len(list(tmp_path.rglob("stored_month=*"))),
    ) == (3, 5)


@pytest.mark.parametrize("job", ["ranked_coverage", "ranked_procedure_versions"])
def test_samples_groups_only_if_largest_group_stat_exceeds_limit(
    spark, store, monkeypatch, job
):
    sample_calls = []
    original_sample = type(spark.range(0)).sample

    def spy_sample(df, *args, **kwargs):
        sample_calls.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(0)), "sample", spy_sample)
    for limit, expected_calls in ((MAX_GROUP_ROWS.default, 0), (3, 1)):
        session = create_session_with_limits(spark, {MAX_GROUP_ROWS: limit})
        ranked_df = all_jobs()[job](session, Warehouse.from_store(session, store))
        assert_matches_sql(ranked_df, load_statement(job), get_data_dir("sf0.01"))
        assert len(sample_calls) == expected_calls


def test_table_metadata_stays_in_sync_with_data(spark, store, tmp_path):
    db = Warehouse.from_store(spark, store)
    history_df = db.table("proc_history")
    table = SourceTable(spark, str(tmp_path), "proc_history")
    for df in (history_df.union(history_df), history_df.limit(0)):
        table.store(df)
        assert (
            table.notes["largest_group"]
            == db.largest_group("proc_history") * df.count() // history_df.count()
        )
    assert db.replacing(proc_history=history_df).largest_group("proc_history") is None
    assert db.version == Warehouse.from_store(spark, store).version
