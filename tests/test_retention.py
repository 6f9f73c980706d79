"""Tests for the retention report, which lists the contents of a stage store."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from carequeue.cli import main
from carequeue.sources.export import publish_delivery
from carequeue.sources.retention import retention_report
from carequeue.sources.stages import StageStore
from tests.comparing import assert_same_rows

APRIL = date(2024, 4, 30)
MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 30)


@pytest.fixture
def run(spark, tmp_path):
    return lambda run_date, **options: StageStore(
        spark, str(tmp_path), {"run_date": str(run_date)}, **options
    )


@pytest.fixture
def report(spark, tmp_path):
    return lambda: retention_report(spark, str(tmp_path))


def content(directory: Path) -> dict:
    return {
        path: (path.stat().st_mtime_ns, path.is_file() and path.read_bytes())
        for path in directory.rglob("*")
    }


def test_lists_versions_from_all_processes_without_modifying_store(
    spark, tmp_path, run, report, as_new_process
):
    for run_date, row_count in ((APRIL, 4), (MAY, 0), (JUNE, 6)):
        run(run_date).put("cohort", spark.range(row_count))
        as_new_process()
    run(APRIL).put("orders", spark.range(9).orderBy("id"))
    for stage in ("orders", "visits"):
        with pytest.raises(Exception, match="stop"):
            run(JUNE).put(
                stage,
                spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id"),
            )
    untracked_files = [
        "notes.txt",
        "old/list.csv",
        "cohort/rows-backup/list.csv",
        "cohort/_versions/notes.json",
    ]
    untracked_files.append(
        f"{Path(run(APRIL).table('orders').paths[0]).relative_to(tmp_path)}/copy.csv"
    )
    for name in untracked_files:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("written by no run")

    snapshot = content(tmp_path)
    rows = report().collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            ("cohort", APRIL, "superseded", 4, MAY),
            ("cohort", MAY, "superseded", 0, JUNE),
            ("cohort", JUNE, "current", 6, None),
            ("orders", APRIL, "current", 9, None),
            ("orders", None, "unfinished", None, None),
            ("visits", None, "unfinished", None, None),
            *[(None, None, "unknown", None, None)] * len(untracked_files),
        ],
    )
    data_files = [
        *tmp_path.rglob("*.parquet"),
        *(tmp_path / name for name in untracked_files),
    ]
    assert all(
        any(file.is_relative_to(row.path) for row in rows) for file in data_files
    )
    assert (
        len({row.path for row in rows}) == len(rows) and content(tmp_path) == snapshot
    )


def test_omits_cleaned_up_versions_and_reports_missing_ones(spark, run, report):
    for run_date in (APRIL, MAY):
        run(run_date).put("cohort", spark.range(2))
    (current,) = report().collect()
    shutil.rmtree(current.path)
    assert report().collect() == [("cohort", MAY, "missing", 2, None, current.path)]


def test_retained_dropped_stage_is_superseded_with_no_successor(
    spark, tmp_path, run, report, capsys
):
    store = run(APRIL, keep_superseded=True)
    store.put("cohort", spark.range(2))
    store.drop_all()
    assert report().drop("path").collect() == [("cohort", APRIL, "superseded", 2, None)]
    main(["retention", str(tmp_path)])
    assert "cohort\t2024-04-30\tsuperseded\t2\t\t" in capsys.readouterr().out


def test_delivery_inside_stage_store_is_reported_as_unknown(spark, tmp_path, report):
    delivery_path = publish_delivery(spark.range(2), f"{tmp_path}/outbox")
    assert report().collect() == [(None, None, "unknown", None, None, delivery_path)]


def test_empty_store_returns_no_rows_and_missing_path_raises(spark, tmp_path, report):
    assert report().collect() == []
    with pytest.raises(FileNotFoundError):
        retention_report(spark, f"{tmp_path}/elsewhere")
