"""Tests that the staged extract avoids redundant reads."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from carequeue import Warehouse
from carequeue.plans import staged
from carequeue.plans.staged import STAGE_NAMES, StagedExtract
from carequeue.settings import DEFAULTS
from carequeue.sources.tables import StoredTable, store
from carequeue.sql_text import load_statement
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, run_query


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_report_gets_row_counts_without_scanning_data(
    spark, request, monkeypatch, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    files_read = []

    def spy_store(df: DataFrame, path: str) -> DataFrame:
        files_read.extend(df.inputFiles())
        return store(df, path)

    monkeypatch.setattr(staged, "store", spy_store)
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda _: pytest.fail("rows were read to count them"),
    )
    report_df = StagedExtract(
        Warehouse.from_folder(spark, data_dir), DEFAULTS, str(tmp_path)
    ).finish()

    expected = {
        name: len(run_query(data_dir, load_statement(name)))
        for name in (*STAGE_NAMES, "referral_worklist")
    }
    assert_same_rows(
        report_df.collect(),
        [(name, DEFAULTS.run_date, count) for name, count in expected.items()],
    )
    assert report_df.dtypes == [
        ("stage", "string"),
        ("run_date", "date"),
        ("row_count", "bigint"),
    ]
    assert files_read == []


def test_row_count_falls_back_to_counting_when_not_in_metadata(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    df = create_dataframe(spark, "id long", [(1,), (1,), (None,)])
    table.publish(table.draft(df.limit(1)))
    assert table.row_count() == 1
    table.replace(df)
    assert table.row_count() == 3
