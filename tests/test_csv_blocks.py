"""Tests that CSV parsing returns the same records regardless of block boundaries. All data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from carequeue.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from carequeue.sources.csv_dumps import load_csv_dump
from carequeue.sources.csv_records import CsvFiles
from carequeue.sources.schemas import SourceError
from tests.comparing import assert_same_rows
from tests.planning import get_plan_metrics, create_session_with_limits

HEADER = "primary_dx_yn,dx_id,pat_enc_csn_id"
CSV_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "é😀",
    "\ufeff",
    "\uffff",
    "\nY,1,1\n",
    "\n" * 30,
]


def create_small_block_session(spark, limits=None):
    session = create_session_with_limits(spark, {MAX_GROUP_ROWS: 7, **(limits or {})})
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    return session


def escape_csv_field(text: str | None) -> str:
    if text is None:
        return ""
    return (
        text
        if text and not set(text) & set(',"\r\n')
        else '"' + text.replace('"', '""') + '"'
    )


@pytest.mark.parametrize(
    ("name", "line_end", "limits"),
    [
        ("a.csv", "\n", {}),
        ("a.csv", "\r\n", {MAX_BROADCAST_BYTES: 0}),
        ("a.gz", "\n", {}),
    ],
)
def test_records_spanning_blocks_round_trip(
    spark, tmp_path, scratch_folders, name, line_end, limits
):
    rng = random.Random(len(name + line_end))

    def generate_field() -> str | None:
        return (
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        )

    rows = [(generate_field(), i, generate_field()) for i in range(600)]
    content = line_end.join(
        [
            "code_set,code,name",
            *(f"{escape_csv_field(a)},{n},{escape_csv_field(b)}" for a, n, b in rows),
        ]
    )
    assert len(list(csv.reader(io.StringIO(content, newline="")))) == 1 + len(rows)
    (tmp_path / name).write_bytes(
        gzip.compress(content.encode()) if name.endswith("gz") else content.encode()
    )

    result = load_csv_dump(
        create_small_block_session(spark, limits),
        "code_name",
        f"{tmp_path}/{name}",
        f"{tmp_path}/out",
    )
    assert sorted(map(tuple, result.loaded.collect()), key=lambda row: row[1]) == rows
    assert (
        result.rejected.isEmpty() and scratch_folders.made and not scratch_folders.left
    )


def test_single_file_is_split_evenly_across_partitions(spark, tmp_path):
    session = create_small_block_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *(f'"a\nb",1,{i}' for i in range(2000))])
    )
    records_df = CsvFiles(session, str(tmp_path)).records()
    partition_sizes = [
        row[1] for row in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 2000 / 6


def test_only_blocks_with_multiline_records_are_shuffled(spark, tmp_path):
    input_records = [
        '"a\nb",1,900' if i == 900 else f'"a,b",1,{i}' for i in range(2000)
    ]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *input_records]))
    records_df = (
        CsvFiles(create_small_block_session(spark), str(tmp_path))
        .records()
        .select("record")
    )
    assert_same_rows(records_df.collect(), [(record,) for record in input_records])
    assert (
        2
        <= sum(get_plan_metrics(records_df, "Exchange", "shuffleRecordsWritten"))
        <= 14
    )


def test_unclosed_quote_spanning_blocks_raises_and_removes_temp_data(
    spark, tmp_path, scratch_folders
):
    # Deliberately malformed: two quoted fields are left unclosed, so the total quote count is even.
    malformed_flags = {5: '"urgent', 1500: '"later'}
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [HEADER, *(f"{malformed_flags.get(n, 'Y')},1,{n}" for n in range(2000))]
        )
    )
    with pytest.raises(SourceError, match="a.csv has a stray quote"):
        load_csv_dump(
            create_small_block_session(spark),
            "pat_enc_dx",
            f"{tmp_path}/a.csv",
            f"{tmp_path}/out",
        )
    assert not scratch_folders.left


def test_blank_lines_empty_files_and_header_only_files_yield_no_records(
    spark, tmp_path
):
    (tmp_path / "dump").mkdir()
    for name, content in {
        "empty": "",
        "bare": HEADER,
        "gaps": f"{HEADER}\r\n\r\nY,2,1\r\n\r\n",
    }.items():
        (tmp_path / f"dump/{name}.csv").write_bytes(content.encode())
    result = load_csv_dump(spark, "pat_enc_dx", f"{tmp_path}/dump", f"{tmp_path}/out")
    assert (result.loaded.collect(), result.rejected.collect()) == ([(1, 2, "Y")], [])
