"""Verify a received copy of a delivery using only its files and its manifest."""

from __future__ import annotations

import re
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from carequeue.sources.export import create_export_reader
from carequeue.sources.folders import Folder
from carequeue.sources.manifests import (
    MANIFEST_FILENAME,
    DeliveryError,
    Manifest,
    PartitionStats,
    compute_partition_stats,
)
from carequeue.sources.tables import create_small_df

INTACT = "intact"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark errors that indicate corrupt files, a schema mismatch or incompatible schemas across files.
_READ_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE_SCHEMAS|MALFORMED_RECORD|Malformed ORC"
)


def verify_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per partition in the manifest: its value (if any), ``rows_sent``, ``rows_found`` and ``verdict``.

    The verdict is ``missing`` if no rows are found, ``wrong_count`` if the row counts differ, ``altered`` if only the
    checksums differ, and ``intact`` otherwise. Row order and file layout don't matter. Raises ``DeliveryError`` if the
    copy has no manifest, mismatched columns or types, unreadable files or unexpected partitions.
    """
    folder = Folder(spark, path)
    if not folder.exists(MANIFEST_FILENAME):
        raise DeliveryError(f"{path} has no manifest")
    manifest = Manifest.from_json(folder.read_json(MANIFEST_FILENAME))
    try:
        received_stats = (
            _compute_received_stats(spark, path, manifest)
            if _has_data_files(folder, manifest)
            else {}
        )
    except (Py4JJavaError, PySparkException) as error:
        if not _READ_ERROR_PATTERN.search(str(error)):
            raise
        # Suppress the original exception, because Spark's message may contain record data.
        raise DeliveryError(
            f"{path} has files that cannot be read with the columns and types sent"
        ) from None

    partitions = [
        (value, expected, received_stats.get(value, PartitionStats()))
        for value, expected in manifest.parts.items()
    ]
    report_rows = [
        (value, expected.rows, actual.rows, _get_verdict(expected, actual))
        for value, expected, actual in partitions
    ]
    report_df = create_small_df(
        spark,
        "part string, rows_sent bigint, rows_found bigint, verdict string",
        report_rows,
    )
    if not (partition_column := manifest.part_column):
        return report_df.drop("part")
    return report_df.withColumn(
        "part", col("part").cast(manifest.schema[partition_column].dataType)
    ).withColumnRenamed("part", partition_column)


def _get_verdict(expected: PartitionStats, actual: PartitionStats) -> str:
    if actual == expected:
        return INTACT
    if not actual.rows:
        return "missing"
    return "altered" if actual.rows == expected.rows else "wrong_count"


def _has_data_files(folder: Folder, manifest: Manifest) -> bool:
    """Return whether any data files exist. Raises ``DeliveryError`` for unexpected partitions or nested folders."""

    def list_visible(subfolder: str = "") -> list[str]:
        return [
            name
            for name in folder.names(subfolder)
            if "=" in name or not name.startswith(("_", "."))
        ]

    def raise_on_unexpected(unexpected_paths: list[str]) -> None:
        if unexpected_paths:
            raise DeliveryError(
                f"{folder / unexpected_paths[0].lstrip('/')} is no part of the delivery"
            )

    partitions = [""]
    if manifest.part_column:
        expected_partitions = {
            f"{manifest.part_column}={_NULL_PARTITION if value is None else value}"
            for value in manifest.parts
        }
        partitions = list_visible()
        raise_on_unexpected(
            [name for name in partitions if unquote(name) not in expected_partitions]
        )
    raise_on_unexpected(
        [
            f"{partition}/{name}"
            for partition in partitions
            for name in sorted(
                {*list_visible(partition)} & {*folder.subfolders(partition)}
            )
        ]
    )
    return any(map(list_visible, partitions))


def _compute_received_stats(
    spark: SparkSession, path: str, manifest: Manifest
) -> dict[str | None, PartitionStats]:
    def describe_columns(schema: StructType) -> list[str]:
        fields = [field for field in schema if field.name != manifest.part_column]
        is_typed = manifest.file_format in ("parquet", "orc")
        return (
            [field.simpleString() for field in fields]
            if is_typed
            else sorted(field.name for field in fields)
        )

    actual_columns = describe_columns(
        create_export_reader(spark, manifest.file_format)
        .option("mergeSchema", True)
        .load(path)
        .schema
    )
    # JSON files without rows have no columns to infer.
    if actual_columns and actual_columns != describe_columns(manifest.schema):
        mismatched_columns = sorted(
            set(actual_columns) ^ set(describe_columns(manifest.schema))
        )
        raise DeliveryError(
            f"{path} has other columns than were sent: {', '.join(mismatched_columns) or 'their order differs'}"
        )
    strict_reader = create_export_reader(spark, manifest.file_format).options(
        mode="FAILFAST", enforceSchema=False
    )
    return compute_partition_stats(
        strict_reader.schema(manifest.schema).load(path),
        manifest.schema,
        manifest.part_column,
    )
