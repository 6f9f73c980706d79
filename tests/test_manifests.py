"""Tests that manifest verification distinguishes intact deliveries from corrupted ones. All data is synthetic."""

from __future__ import annotations

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import add_months, lit, to_date

from carequeue.cli import main
from carequeue.sources.export import FORMATS, publish_delivery, export
from carequeue.sources.manifests import MANIFEST_FILENAME, DeliveryError
from carequeue.sources.receipt import verify_delivery
from tests.building import parse_timestamp, create_dataframe
from tests.comparing import assert_same_rows

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
SCHEMA = "month date, given string, family string, seen timestamp_ntz"
ROWS = [
    (MAY, "Ann", None, parse_timestamp("2024-03-10 02:30:00.000001")),
    (MAY, "", 'O"Neil,\n', None),
    (JUNE, "Bob", "Example", None),
    (JUNE, "Bob", "Example", None),
    (None, None, None, None),
]


@pytest.fixture
def arrive(spark, tmp_path_factory):
    """Return a factory that builds a delivery directory with the given data and the manifest generated for ROWS."""

    def create_delivery(received_df, file_format: str = "parquet") -> Path:
        base_dir = tmp_path_factory.mktemp("delivery")
        export(
            create_dataframe(spark, SCHEMA, ROWS),
            f"{base_dir}/sent",
            file_format,
            "month",
        )
        export(received_df.coalesce(1), f"{base_dir}/changed", file_format, "month")
        shutil.copytree(
            base_dir / "changed",
            base_dir / "arrived",
            ignore=shutil.ignore_patterns("*manifest*", "*.crc"),
        )
        shutil.copy(base_dir / "sent" / MANIFEST_FILENAME, base_dir / "arrived")
        return base_dir / "arrived"

    return create_delivery


@pytest.mark.parametrize("file_format", FORMATS)
def test_verification_ignores_row_order_and_file_layout_but_checks_columns(
    spark, arrive, file_format
):
    df = create_dataframe(spark, SCHEMA, ROWS[::-1])
    report_df = verify_delivery(spark, str(arrive(df, file_format)))
    assert_same_rows(
        report_df.collect(),
        [(MAY, 2, 2, "intact"), (JUNE, 2, 2, "intact"), (None, 1, 1, "intact")],
    )
    with pytest.raises(DeliveryError, match="surname"):
        verify_delivery(
            spark, str(arrive(df.withColumnRenamed("family", "surname"), file_format))
        )


@pytest.mark.parametrize(
    ("may", "verdict"),
    [
        ([], "missing"),
        ([ROWS[0]], "wrong_count"),
        ([ROWS[0], ROWS[0]], "altered"),
        ([(MAY, None, "Ann", ROWS[0][3]), ROWS[1]], "altered"),
        ([(MAY, "Ann", None, parse_timestamp("2024-03-10 02:30")), ROWS[1]], "altered"),
        ([ROWS[0], (MAY, None, *ROWS[1][2:])], "altered"),
        ([ROWS[0], (MAY, "O", '"Neil,\n', None)], "altered"),
        ([(MAY, "", *ROWS[0][2:]), (MAY, "Ann", *ROWS[1][2:])], "altered"),
    ],
)
def test_corruption_is_reported_only_for_affected_partition(
    spark, arrive, may, verdict
):
    report_df = verify_delivery(
        spark, str(arrive(create_dataframe(spark, SCHEMA, [*may, *ROWS[2:]])))
    )
    assert_same_rows(
        report_df.collect(),
        [(MAY, 2, len(may), verdict), (JUNE, 2, 2, "intact"), (None, 1, 1, "intact")],
    )


def test_rejects_schema_mismatch_extra_partitions_corrupt_files_and_missing_manifest(
    spark, arrive
):
    df = create_dataframe(spark, SCHEMA, ROWS)
    truncated_dir, no_manifest_dir, nested_dir = (arrive(df) for _ in range(3))
    shutil.copytree(
        nested_dir / "month=2024-05-01", nested_dir / "month=2024-06-01/old"
    )
    file = next(truncated_dir.glob("month=2024-05-01/*.parquet"))
    file.write_bytes(file.read_bytes()[:-20])
    (no_manifest_dir / MANIFEST_FILENAME).unlink()
    deliveries_by_error = {
        "seen:date": arrive(df.withColumn("seen", to_date("seen"))),
        "note:string": arrive(df.withColumn("note", lit(""))),
        "2024-07-01 is no part": arrive(df.withColumn("month", add_months("month", 1))),
        "old is no part": nested_dir,
        "cannot be read": truncated_dir,
        "no manifest": no_manifest_dir,
    }
    for expected_error, delivery_dir in deliveries_by_error.items():
        with pytest.raises(DeliveryError, match=expected_error):
            verify_delivery(spark, str(delivery_dir))


@pytest.mark.parametrize("file_format", FORMATS)
def test_sorted_delivery_metadata_detects_missing_file_without_leaking_values(
    spark, tmp_path, file_format
):
    df = spark.range(1000).selectExpr("id", "'Example' AS family")
    df = df.repartitionByRange(4, "id").sortWithinPartitions("id")
    delivery_dir = Path(publish_delivery(df, str(tmp_path), file_format))
    metadata_json = (tmp_path / "_versions/0000000001.json").read_text()
    metadata = json.loads(metadata_json)
    assert (metadata["rows"], metadata["schema"]) == (
        1000,
        df.schema.jsonValue(),
    ) and "Example" not in metadata_json
    assert (
        metadata.items()
        > json.loads((delivery_dir / MANIFEST_FILENAME).read_text()).items()
    )

    main(["verify", str(delivery_dir)])
    next(delivery_dir.glob("part-*")).unlink()
    assert verify_delivery(spark, str(delivery_dir)).first().verdict == "wrong_count"
    with pytest.raises(SystemExit, match="not as it was sent"):
        main(["verify", str(delivery_dir)])


@pytest.mark.parametrize("file_format", FORMATS)
def test_empty_delivery_passes_verification(spark, tmp_path, file_format):
    for partition_column, expected in ((None, [(0, 0, "intact")]), ("month", [])):
        delivery_dir = publish_delivery(
            create_dataframe(spark, SCHEMA, []),
            str(tmp_path),
            file_format,
            partition_column,
        )
        assert_same_rows(verify_delivery(spark, delivery_dir).collect(), expected)
