"""Export results as files for downstream consumers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.types import StructType

from carequeue.sources.folders import Folder, VersionLog
from carequeue.sources.manifests import (
    MANIFEST_FILENAME,
    DeliveryError,
    Manifest,
    PartitionStats,
    stats_aggregates,
    compute_partition_stats,
)

FORMATS = ("parquet", "orc", "json", "csv")

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Lossless CSV dialect: quotes are doubled, whitespace is preserved, an empty field is null and "" is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "timestampNTZFormat": _TIMESTAMP_FORMAT},
    "json": {"timestampNTZFormat": _TIMESTAMP_FORMAT, "ignoreNullFields": False},
}


def export(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_column: str | None = None,
) -> Manifest:
    """Write a DataFrame and its manifest to a new folder. An existing export is never overwritten.

    Sort order is preserved when the files are read in name order. The row count and checksum are collected during the
    write, without an extra pass. With a date or numeric ``partition_column``, each value gets its own subfolder.
    Partition stats are then computed from the written files, and must add up to the totals observed during the write.
    """
    if file_format not in FORMATS:
        raise ValueError(f"cannot export as {file_format!r}; choose one of {FORMATS}")
    spark = df.sparkSession
    schema = df.schema
    observation = Observation()
    writer = df.observe(observation, *stats_aggregates(schema.fields)).write.options(
        **_WRITE_OPTIONS.get(file_format, {})
    )
    writer.save(path, file_format, partitionBy=partition_column)
    written_stats = PartitionStats(
        observation.get["rows"], int(observation.get["checksum"])
    )

    partition_stats = {None: written_stats}
    if partition_column:
        partition_stats = compute_partition_stats(
            read_export(spark, path, schema, file_format), schema, partition_column
        )
    manifest = Manifest(file_format, schema, partition_column, partition_stats)
    if manifest.total != written_stats:
        raise DeliveryError(
            f"the files in {path} don't hold the rows that were written"
        )
    Folder(spark, path).write_json(MANIFEST_FILENAME, manifest.as_json())
    return manifest


def publish_delivery(
    df: DataFrame,
    base_path: str,
    file_format: str = "parquet",
    partition_column: str | None = None,
) -> str:
    """Export a DataFrame as the next delivery under ``base_path`` and return the delivery's path.

    A delivery becomes current only once it is complete, so a failed one is safe to retry. Consumers can read the
    ``subfolder`` name and a copy of the manifest from the latest file in ``<base_path>/_versions``.
    """
    folder = Folder(df.sparkSession, base_path)
    version_log = VersionLog(folder)
    subfolder = f"delivery-{uuid4().hex}"
    previous_record = version_log.latest()
    manifest = export(df, folder / subfolder, file_format, partition_column)
    version_log.publish(previous_record, subfolder=subfolder, **manifest.as_json())
    return folder / subfolder


def get_latest_delivery_path(spark: SparkSession, base_path: str) -> str:
    """Return the path of the latest complete delivery under ``base_path``."""
    folder = Folder(spark, base_path)
    if subfolder := VersionLog(folder).latest().get("subfolder"):
        return folder / subfolder
    raise FileNotFoundError(f"nothing has been delivered to {base_path}")


def generate_sentinel() -> str:
    """Return a random sentinel value that does not occur in any file."""
    return uuid4().hex


def csv_read_options() -> dict[str, str | bool]:
    """Return the reader options for the CSV dialect that ``export`` writes."""
    # Spark reads any field that equals nullValue as null, even if it is quoted. With an unused sentinel, only unquoted
    # empty fields become null.
    return {**_CSV_OPTIONS, "multiLine": True, "nullValue": generate_sentinel()}


def create_export_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    return spark.read.format(file_format).options(
        **csv_read_options() if file_format == "csv" else {}
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read exported files back into a DataFrame of the original rows."""
    return create_export_reader(spark, file_format).schema(schema).load(path)
