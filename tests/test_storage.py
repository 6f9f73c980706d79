"""Tests for stored tables, stages and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carequeue.sources.folders import Folder
from carequeue.sources.scratch import SHARED_FOLDER_SETTING, materialize, shared_folder
from carequeue.sources.stages import StageStore
from carequeue.sources.tables import MergedTable, StoredTable
from tests.building import create_dataframe
from tests.comparing import assert_same_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def create_failing_dataframe(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(3), made="first")
    with pytest.raises(Exception, match="stop"):
        StoredTable(spark, str(tmp_path)).replace(
            create_failing_dataframe(spark), made="second"
        )
    table = StoredTable(spark, str(tmp_path))
    assert (ids(table.read()), table.notes, len(table.leftovers())) == (
        [0, 1, 2],
        {"made": "first"},
        1,
    )


def test_previous_snapshot_stays_readable_after_replace(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path))
    reader = StoredTable(spark, str(tmp_path))
    previous_df = writer.replace(spark.range(2))
    writer.replace(spark.range(5, 7))
    assert (ids(previous_df), ids(reader.read())) == ([0, 1], [5, 6])


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path, monkeypatch):
    def simulate_concurrent_write(folder: Folder, label: str) -> str:
        monkeypatch.undo()
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))
        return folder.make_subfolder(label)

    monkeypatch.setattr(Folder, "make_subfolder", simulate_concurrent_write)
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path)).replace(spark.range(5))
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0]


def test_replace_partitions_clears_partitions_with_no_new_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace_partitions(spark.range(9), col("id") % 3, [0, 1, 2])
    table.replace_partitions(spark.range(10, 11), col("id") % 3, [1, 2])
    assert (ids(table.read()), ids(table.read(1)), ids(table.read(2))) == (
        [0, 3, 6, 10],
        [10],
        [],
    )


def test_drop_deletes_only_files_written_by_current_process(
    spark, tmp_path, as_new_process
):
    (tmp_path / "notes.txt").write_text("not the table's")
    previous_df = StoredTable(spark, str(tmp_path)).replace(spark.range(2))
    as_new_process()
    StoredTable(spark, str(tmp_path)).replace(spark.range(4))
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.drop()
    assert not table.exists()
    assert (
        ids(previous_df),
        len(table.leftovers()),
        (tmp_path / "notes.txt").exists(),
    ) == ([0, 1], 1, True)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_write_json_rejects_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("record.json", {"by": "fïrst"})
    with pytest.raises(FileExistsError):
        folder.write_json("record.json", {"by": "second"})
    assert folder.read_json("record.json") == {"by": "fïrst"}


def test_tiered_compaction_preserves_merged_rows(spark, tmp_path):
    table = MergedTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("k").agg(F.max("v").alias("v")),
        fan_in=2,
    )
    for batch_id in range(7):
        table.merge(
            create_dataframe(
                spark, "k int, v int", [(-1, batch_id % 4), (batch_id, 0)]
            ),
            batch=batch_id,
        )
    assert_same_rows(
        table.read().collect(), [(-1, 3), *((batch_id, 0) for batch_id in range(7))]
    )
    assert (table.stored.partitions, table.stored.notes["batch"]) == (
        ["4", "6", "7"],
        6,
    )


def test_stage_is_reused_only_when_run_metadata_matches(spark, tmp_path):
    def run_stage(day: str, df):
        return ids(
            StageStore(spark, str(tmp_path), {"day": day}).ensure("numbers", lambda: df)
        )

    assert run_stage("Monday", spark.range(1)) == [0]
    assert run_stage("Monday", spark.range(2)) == [0]
    with pytest.raises(Exception, match="stop"):
        run_stage("Tuesday", create_failing_dataframe(spark))
    assert (
        run_stage("Tuesday", spark.range(3)) == ids(spark.table("numbers")) == [0, 1, 2]
    )
    assert len({file.parent for file in tmp_path.glob("numbers/rows-*/*.parquet")}) == 1


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def create_mock_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    assert (
        shared_folder(
            create_mock_session(master, {SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(create_mock_session(master, {}))


def test_local_mode_creates_and_reuses_default_shared_folder():
    session = create_mock_session("local[2]", {})
    assert Path(shared_folder(session)).is_dir() and shared_folder(
        session
    ) == shared_folder(session)
