"""Helpers for building small test tables from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carequeue.sources.schemas import SCHEMAS

Tables = Mapping[str, list[dict]]

parse_timestamp = datetime.fromisoformat


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of a source table to a single Parquet file. Omitted columns are null."""
    assert all(row.keys() <= set(SCHEMAS[table].names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_source_tables(folder: Path, tables: Tables) -> str:
    """Write all source tables and return the folder path. Tables missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def create_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
