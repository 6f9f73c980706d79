"""Copy the source tables into a month-partitioned layout that speeds up repeated runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from carequeue.functions.columns import alias_columns
from carequeue.sources.layout import PARTITION_DATE_COLUMNS, MONTH_COLUMN, SourceTable
from carequeue.sources.schemas import SCHEMAS
from carequeue.sources.scratch import create_scratch_dir
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse


def arrange_sources(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all tables to ``output`` for ``Warehouse.from_store``, and return the row count of each month partition.

    ``stored_month`` has the format yyyyMM (e.g. 202406), and is null for undated rows and for tables with no partition
    date column. ``largest_group`` is populated for ranked tables only.
    """
    db = open_warehouse(spark, source)
    output = output or create_scratch_dir(spark, "arranged")
    tables = {name: db.table(name) for name in SCHEMAS}
    for name, df in tables.items():
        SourceTable(spark, f"{output}/{name}", name).store(df)
    partitioned_db = Warehouse.from_store(spark, output)

    def select_partition_info(name: str) -> DataFrame:
        month = (
            col(MONTH_COLUMN)
            if name in PARTITION_DATE_COLUMNS
            else lit(None).cast("int")
        )
        max_group_size = lit(partitioned_db.largest_group(name)).cast("long")
        columns = alias_columns(
            table_name=lit(name), stored_month=month, largest_group=max_group_size
        )
        return partitioned_db.as_stored(name).select(*columns)

    df = reduce(DataFrame.union, map(select_partition_info, SCHEMAS))
    return df.groupBy(*df.columns).agg(count("*").alias("row_count"))
