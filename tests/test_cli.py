from __future__ import annotations

import pytest

from carequeue.cli import main
from carequeue.jobs import all_jobs
from carequeue.sources.tables import StoredTable
from carequeue.sql_text import load_statement
from tests.awkward import generate_edge_case_tables
from tests.building import write_rows
from tests.comparing import assert_matches_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_exports_job_output_for_run_date(spark, awkward, tmp_path):
    main(
        [
            "run",
            "unscheduled_orders",
            "--source",
            awkward,
            "--run-date",
            "2024-06-30",
            "--export",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        load_statement("unscheduled_orders"),
        awkward,
    )


def test_run_passes_settings_and_store_options_to_job(spark, awkward, tmp_path, capsys):
    settings_path = tmp_path / "site.toml"
    settings_path.write_text('switched_off = ["recent", "living", "status_open"]\n')
    options = [
        "--source",
        awkward,
        "--settings",
        str(settings_path),
        "--store",
        str(tmp_path),
    ]
    main(["run", "store_eligible_referrals", *options])
    referral_count = len(generate_edge_case_tables()["referral"])
    assert (
        capsys.readouterr().out == f"store_eligible_referrals: {referral_count} rows\n"
    )
    assert (
        StoredTable(spark, f"{tmp_path}/eligible_referrals").read().count()
        == referral_count
    )


def test_run_rejects_store_option_for_job_without_persisted_output(awkward, tmp_path):
    with pytest.raises(SystemExit, match="--export"):
        main(["run", "backlog_aging", "--source", awkward, "--store", str(tmp_path)])


def test_stream_updates_streaming_table(spark, awkward, tmp_path):
    write_rows(
        tmp_path / "feeds/referral/0.parquet",
        "referral",
        generate_edge_case_tables()["referral"],
    )
    path_options = [
        "--source",
        awkward,
        "--feeds",
        f"{tmp_path}/feeds",
        "--store",
        f"{tmp_path}/live",
    ]
    main(
        [
            "stream",
            "cohort",
            "--run-date",
            "2024-06-30",
            *path_options,
            "--export",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        load_statement("referral_cohort"),
        awkward,
    )


def test_loaded_csv_dump_can_be_used_as_source(spark, tmp_path, capsys):
    (tmp_path / "dump.csv").write_text(
        "pat_enc_csn_id,dx_id,primary_dx_yn\n1,1,Y\n2,1,N\nx,1,Y\n"
    )
    main(
        [
            "load-csv",
            "pat_enc_dx",
            f"{tmp_path}/dump.csv",
            "--store",
            f"{tmp_path}/loads",
        ]
    )
    main(
        [
            "run",
            "diagnoses_flagged_primary",
            "--source",
            f"{tmp_path}/loads",
            "--source-kind",
            "csv-loads",
        ]
    )
    assert (
        capsys.readouterr().out
        == "pat_enc_dx: 2 records loaded, 1 rejected\ndiagnoses_flagged_primary: 1 rows\n"
    )
