"""Tests for reading, validating, loading and exporting tables."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from carequeue import Warehouse
from carequeue.deliveries.export import export_worklist
from carequeue.plans import layouts
from carequeue.plans.screening import referral_screening
from carequeue.sources.csv_dumps import load_csv_dump, read_load_result
from carequeue.sources.export import (
    FORMATS,
    get_latest_delivery_path,
    publish_delivery,
    export,
    read_export,
)
from carequeue.sources.schemas import SourceError
from carequeue.sql_text import load_statement
from carequeue.steps.reading import appointments_with_status
from tests.building import parse_timestamp, create_dataframe, write_source_tables
from tests.comparing import assert_matches_sql, assert_same_rows

SCREENING_TABLES = ("patient", "referral", "code_name")

# Synthetic strings that naive CSV handling drops or misparses.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "\\N",
    '"',
    '""',
    '\\"',
    "a\\",
    " a ",
    "a,b",
    "#a",
]
EDGE_CASE_TEXTS += ["a\nb", "a\rb", "a\r\nb"]
EDGE_CASE_TEXTS += [
    "a\r",
    "\n",
    "\ta",
    "Ørn 😀",
    "\ufeffa",
    "01",
    'long, "quoted"\n' * 2000,
]


def test_reads_tables_from_orc_files(spark, awkward, tmp_path):
    for table in SCREENING_TABLES:
        Warehouse.from_folder(spark, awkward).table(table).write.orc(
            f"{tmp_path}/{table}.orc"
        )
    screened_df = referral_screening(
        spark, Warehouse.from_folder(spark, str(tmp_path), "orc")
    )
    assert_matches_sql(screened_df, load_statement("referral_screening"), awkward)


def test_reads_catalog_tables_with_uppercase_and_extra_columns(spark, awkward):
    spark.sql("CREATE DATABASE reporting")
    for table in SCREENING_TABLES:
        df = (
            Warehouse.from_folder(spark, awkward)
            .table(table)
            .withColumn("patient_id", lit("unrelated"))
        )
        df.toDF(*map(str.upper, df.columns)).write.saveAsTable(f"reporting.{table}")
    screened_df = referral_screening(spark, Warehouse.from_catalog(spark, "reporting"))
    assert_matches_sql(screened_df, load_statement("referral_screening"), awkward)


@pytest.mark.parametrize("further_codes", [0, 100, 6000])
def test_decode_deduplicates_codes_regardless_of_lookup_table_size(
    either, tmp_path, further_codes
):
    names = [
        (1, "Open"),
        (1, "Closed"),
        (1, None),
        (1, "Closed"),
        *((code + 2, "x") for code in range(further_codes)),
    ]
    tables = {
        "code_name": [
            dict(code_set="status", code=code, name=name)
            for code, name in [*names, (None, "y")]
        ]
    }
    db = Warehouse.from_folder(either, write_source_tables(tmp_path, tables))
    decoded_df = db.decode(
        create_dataframe(either, "status int", [(1,), (None,)]), name="status"
    )
    assert_same_rows(decoded_df.collect(), [(1, "Closed"), (None, None)])


def test_job_fails_fast_on_missing_column(spark, awkward):
    db = Warehouse.from_folder(spark, awkward)
    with pytest.raises(SourceError, match="referral.close_date is missing"):
        referral_screening(
            spark, db.replacing(referral=db.table("referral").drop("close_date"))
        )


def test_warehouse_version_changes_when_tables_change(spark, tmp_path):
    def get_version() -> str:
        return Warehouse.from_folder(spark, str(tmp_path)).version

    write_source_tables(tmp_path, {})
    initial_version = get_version()
    assert get_version() == initial_version
    write_source_tables(tmp_path, {"patient": [{"pat_id": 1}]})
    assert get_version() != initial_version


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_and_rejects_overwrite(spark, tmp_path, file_format):
    timestamps = [
        parse_timestamp("2024-03-10 02:30:00.000001"),
        parse_timestamp("1900-01-01"),
        None,
    ]
    rows = [
        (text, ts, ts and ts.date(), text)
        for text in EDGE_CASE_TEXTS
        for ts in timestamps
    ]
    df = create_dataframe(
        spark, "first string, moment timestamp_ntz, day date, last string", rows
    )
    export(df, f"{tmp_path}/out", file_format)
    assert_same_rows(
        read_export(spark, f"{tmp_path}/out", df.schema, file_format).collect(), rows
    )
    with pytest.raises(AnalysisException):
        export(df, f"{tmp_path}/out", file_format)


def test_delivery_becomes_latest_only_after_successful_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_delivery_path(spark, str(tmp_path))
    first_path = publish_delivery(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        publish_delivery(
            spark.range(1).select(raise_error("stop").cast("long")), str(tmp_path)
        )
    assert get_latest_delivery_path(spark, str(tmp_path)) == first_path
    publish_delivery(spark.range(2), str(tmp_path))
    assert [
        spark.read.parquet(path).count()
        for path in (first_path, get_latest_delivery_path(spark, str(tmp_path)))
    ] == [1, 2]


def test_exported_worklist_is_sorted_and_readable_as_standard_csv(
    spark, awkward, tmp_path
):
    row_count = export_worklist(spark, awkward, output=f"{tmp_path}/out").count()
    rows = []
    for path in sorted(
        Path(get_latest_delivery_path(spark, f"{tmp_path}/out")).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    accounts = [int(row["account_number"] or -1) for row in rows]
    assert (len(rows), list(rows[0]), accounts) == (
        row_count,
        layouts.WORKLIST_COLUMNS,
        sorted(accounts),
    )


def dump(folder, **files: str) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, line_end):
    # Deliberately malformed records: a non-numeric value, a numeric overflow, too few fields and too many fields.
    malformed = ['"two\nlines",,n/a,3', "Y,,99999999999999999999,4", "Y,,5", "Y,,6,6,6"]
    lines = [
        "PRIMARY_DX_YN,remark,dx_id,pat_enc_csn_id",
        "Y ,any,1,1",
        *malformed,
        '"",,,2',
        "",
    ]
    result = load_csv_dump(
        spark,
        "pat_enc_dx",
        dump(tmp_path / "dump", only=line_end.join(lines)),
        f"{tmp_path}/out",
    )
    assert_same_rows(result.loaded.collect(), [(1, 1, "Y "), (2, None, "")])
    rejected = result.rejected.collect()
    assert sorted(row.raw_record.rstrip("\r\n") for row in rejected) == sorted(
        malformed
    )
    assert all(row.source_file.endswith("only.csv") for row in rejected)


@pytest.mark.parametrize("later", ["Y", '""', '"a, b"', '"urgent'])
def test_unclosed_quote_fails_load_and_reports_file_name(spark, tmp_path, later):
    # The second record deliberately has an unclosed quote. A later quote must not mask the error.
    flags = {1: '"urgent', 50: later}
    lines = [
        "pat_enc_csn_id,dx_id,primary_dx_yn",
        *(f"{i},1,{flags.get(i, 'Y')}" for i in range(100)),
    ]
    dump_dir = dump(
        tmp_path / "dump", sound="\n".join(lines[:2]), stray="\n".join(lines)
    )
    with pytest.raises(SourceError, match="^[^;]*stray.csv has a stray quote$"):
        load_csv_dump(spark, "pat_enc_dx", dump_dir, f"{tmp_path}/out")


def test_valid_quoting_passes_validation_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    rows = [
        (i, 1, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, '\n"\n', ',"\n",', '"\n""\n"'])
    ]
    export(
        create_dataframe(
            session, "pat_enc_csn_id long, dx_id long, primary_dx_yn string", rows
        ),
        f"{tmp_path}/dump",
        "csv",
    )
    (tmp_path / "dump/inches.csv").write_text(
        'pat_enc_csn_id,dx_id,primary_dx_yn\n98,1,5" needle\n99,1,"a"\n'
    )
    result = load_csv_dump(session, "pat_enc_dx", f"{tmp_path}/dump", f"{tmp_path}/out")
    assert_same_rows(
        result.loaded.collect(), [*rows, (98, 1, '5" needle'), (99, 1, "a")]
    )


def test_rejects_oversized_header(spark, tmp_path):
    dump_dir = dump(
        tmp_path / "dump", wide=f"pat_enc_csn_id,dx_id,primary_dx_yn,{'x' * 70_000}\n"
    )
    with pytest.raises(SourceError, match="header of .*wide.csv is longer"):
        load_csv_dump(spark, "pat_enc_dx", dump_dir, f"{tmp_path}/out")


def test_loads_files_with_mixed_column_order_line_endings_and_compression(
    spark, tmp_path
):
    windows_csv = '\ufeffdx_id,pat_enc_csn_id,"primary_dx_yn"\r\n2,1,"a\r\nb\nc\rd"\r\n'
    dump_dir = dump(tmp_path / "a dump", windows=windows_csv)
    (tmp_path / "a dump/packed.csv.gz").write_bytes(
        gzip.compress(b"pat_enc_csn_id,dx_id,primary_dx_yn\n3,4,Y\n")
    )
    result = load_csv_dump(spark, "pat_enc_dx", dump_dir, f"{tmp_path}/out")
    assert_same_rows(result.loaded.collect(), [(1, 2, "a\r\nb\nc\rd"), (3, 4, "Y")])


def test_load_overwrites_previous_load_unless_header_is_invalid(spark, tmp_path):
    header = "pat_enc_csn_id,dx_id,primary_dx_yn\n"
    output_dir = f"{tmp_path}/out"
    load_csv_dump(
        spark,
        "pat_enc_dx",
        dump(tmp_path / "first", a=f"{header}1,1,Y\nx,1,Y\n"),
        output_dir,
    )
    load_csv_dump(
        spark, "pat_enc_dx", dump(tmp_path / "second", a=f"{header}2,2,Y\n"), output_dir
    )
    missing_column_csv = "pat_enc_csn_id,primary_dx_yn\n3,Y\n"
    for name, files in {
        "all": dict(a=missing_column_csv),
        "one": dict(a=header + "4,4,Y\n" * 9, b=missing_column_csv),
    }.items():
        with pytest.raises(SourceError, match="dx_id"):
            load_csv_dump(
                spark, "pat_enc_dx", dump(tmp_path / name, **files), output_dir
            )
    result = read_load_result(spark, output_dir)
    assert (result.loaded.collect(), result.rejected.collect()) == ([(2, 2, "Y")], [])
