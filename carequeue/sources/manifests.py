"""Delivery manifests: row counts and checksums that a consumer can recompute to verify a delivery.

A checksum is the sum of the row hashes, so it is independent of row order and file layout, and partition checksums add
up to the total. It detects accidental corruption, not tampering by someone who can rewrite the manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json, xxhash64
from pyspark.sql.types import AtomicType, StructField, StructType

from carequeue.functions.columns import alias_columns, null_as_zero

MANIFEST_FILENAME = "_manifest.json"

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class DeliveryError(ValueError):
    """Raised when files do not match the expected delivery."""


class PartitionStats(NamedTuple):
    rows: int = 0
    checksum: int = 0


@dataclass(frozen=True)
class Manifest:
    """A delivery's schema and partition stats, keyed by partition value as a string. Contains no other row data.

    A delivery without a ``part_column`` has a single partition, keyed by None.
    """

    file_format: str
    schema: StructType
    part_column: str | None
    parts: dict[str | None, PartitionStats]

    @property
    def total(self) -> PartitionStats:
        return PartitionStats(*map(sum, zip(*self.parts.values())))

    def as_json(self) -> dict[str, Any]:
        """Serialize the manifest. Checksums are written as strings, since many JSON parsers round large numbers."""

        def serialize_stats(stats: PartitionStats) -> dict[str, Any]:
            return {"rows": stats.rows, "checksum": str(stats.checksum)}

        partitions = [
            {"value": value, **serialize_stats(stats)}
            for value, stats in self.parts.items()
        ]
        layout = {
            "part_column": self.part_column,
            "parts": partitions,
            "schema": self.schema.jsonValue(),
        }
        return {"format": self.file_format, **serialize_stats(self.total), **layout}

    @classmethod
    def from_json(cls, content: dict[str, Any]) -> Manifest:
        partition_stats = {
            entry["value"]: PartitionStats(entry["rows"], int(entry["checksum"]))
            for entry in content["parts"]
        }
        return cls(
            content["format"],
            StructType.fromJson(content["schema"]),
            content["part_column"],
            partition_stats,
        )


def stats_aggregates(fields: Sequence[StructField]) -> list[Column]:
    """Return the ``rows`` and ``checksum`` aggregates. The hash skips nulls, so null flags are hashed as well."""
    hash_inputs = []
    for field in fields:
        column = col(f"`{field.name}`")
        hash_inputs += [
            column.isNull(),
            (
                column
                if isinstance(field.dataType, AtomicType)
                else to_json(column, _LOSSLESS_JSON_OPTIONS)
            ),
        ]
    return alias_columns(
        rows=F.count("*"),
        checksum=null_as_zero(F.sum(xxhash64(*hash_inputs).cast("decimal(38)"))),
    )


def compute_partition_stats(
    df: DataFrame, schema: StructType, partition_column: str | None
) -> dict[str | None, PartitionStats]:
    """Return the row count and checksum of each non-empty partition."""
    partition_value = (col(partition_column) if partition_column else lit(None)).cast(
        "string"
    )
    stats_rows = (
        df.groupBy(partition_value.alias("_part"))
        .agg(*stats_aggregates(schema.fields))
        .collect()
    )
    return {
        value: PartitionStats(count, int(checksum))
        for value, count, checksum in sorted(stats_rows, key=str)
    }
