"""File exports of the worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from carequeue.plans.worklist import referral_worklist
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.export import publish_delivery, read_export
from carequeue.sources.receipt import verify_delivery
from carequeue.sources.scratch import create_scratch_dir
from carequeue.sources.warehouse import Source


def export_worklist(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the sorted worklist to ``output``, and read it back as a downstream consumer would."""
    worklist = referral_worklist(spark, source, settings)
    delivery_path = publish_delivery(
        worklist, output or create_scratch_dir(spark, "export"), file_format
    )
    return read_export(spark, delivery_path, worklist.schema, file_format)


def export_by_entry_month(
    worklist: DataFrame, output_path: str, file_format: str = "parquet"
) -> str:
    """Export a worklist partitioned by referral ``entry_month``, and return the delivery directory."""
    with_entry_month = worklist.withColumn(
        "entry_month", trunc("referral_entry_date", "month")
    )
    return publish_delivery(with_entry_month, output_path, file_format, "entry_month")


def export_worklist_by_month(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the worklist to ``output`` partitioned by month, and verify it as a downstream consumer would."""
    worklist = referral_worklist(spark, source, settings)
    output_path = output or create_scratch_dir(spark, "export")
    return verify_delivery(
        spark, export_by_entry_month(worklist, output_path, file_format)
    )
