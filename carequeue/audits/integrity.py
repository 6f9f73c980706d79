"""Source integrity checks for issues that silently cause dropped worklist rows, null columns or patient mismatches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from carequeue.functions.columns import null_as_false, alias_columns, null_as_zero
from carequeue.operators.summaries import explode_rows
from carequeue.plans import records
from carequeue.sources.schemas import INT, SCHEMAS, get_key_column
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

_TABLES_WITH_CODES = ("patient", "referral", "order_proc", "pat_enc", "sched_appt")
_COLUMNS_WITHOUT_CODE_SET = {"pat_living_stat_c"}

# Foreign keys that the extract joins on, grouped by referenced table.
FOREIGN_KEYS = {
    "patient": ("referral.pat_id", "order_proc.pat_id", "coverage_member.pat_id"),
    "referral": ("referral_link.referral_id", "sched_appt.referral_id"),
    "order_proc": ("referral_link.order_id",),
    "pat_enc": ("order_proc.pat_enc_csn_id", "pat_enc_dx.pat_enc_csn_id"),
    "coverage": ("referral_link.cvg_id", "coverage_member.coverage_id"),
    "master_file": ("order_proc.proc_id", "pat_enc_dx.dx_id"),
}

# Foreign keys that are populated for only one link type.
_LINK_TYPES = {
    "referral_link.order_id": records.ORDER_LINK,
    "referral_link.cvg_id": records.COVERAGE_LINK,
}


def code_usage_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every code in use with its name and row count, to help find unknown codes and tune the exclusion lists."""
    db = open_warehouse(spark, source)

    def unpivot_codes(table: str) -> DataFrame:
        code_columns = {
            field.name
            for field in SCHEMAS[table]
            if field.name.endswith("_c") and field.dataType == INT
        }
        return db.table(table).unpivot(
            [], sorted(code_columns - _COLUMNS_WITHOUT_CODE_SET), "code_set", "code"
        )

    usage = (
        reduce(DataFrame.unionByName, map(unpivot_codes, _TABLES_WITH_CODES))
        .groupBy("code_set", "code")
        .count()
    )
    code_names = db.broadcast_if_small(
        "code_name", db.table("code_name").withColumn("known", lit(True))
    )
    usage = usage.join(code_names, ["code_set", "code"], "left")
    return usage.select(
        "code_set",
        "code",
        "name",
        *alias_columns(known=null_as_false("known"), row_count="count"),
    )


def _select_ids(db: Warehouse, qualified_column: str, key_index: int) -> DataFrame:
    table, column_name = qualified_column.split(".")
    df = db.table(table)
    if qualified_column in _LINK_TYPES:
        df = df.filter(col("kind") == _LINK_TYPES[qualified_column])
    return df.select(*alias_columns(id=column_name, side=lit(key_index)))


def _count_orphan_keys(db: Warehouse, parent_table: str) -> DataFrame:
    """Count null and orphaned foreign keys to one table, using a union and aggregation instead of joins."""
    key_columns = (
        f"{parent_table}.{get_key_column(parent_table)}",
        *FOREIGN_KEYS[parent_table],
    )
    ids = reduce(
        DataFrame.unionByName,
        (_select_ids(db, name, i) for i, name in enumerate(key_columns)),
    )
    count_exprs = (
        count_if(col("side") == i).alias(f"uses_{i}") for i in range(len(key_columns))
    )
    id_counts = ids.groupBy("id").agg(*count_exprs)
    is_orphan = col("id").isNotNull() & (col("uses_0") == 0)

    def build_report_row(key_index: int) -> dict[str, Column]:
        row_count = col(f"uses_{key_index}")
        return {
            "source_column": lit(key_columns[key_index]),
            "row_count": null_as_zero(F.sum(row_count)),
            "null_rows": null_as_zero(F.sum(when(col("id").isNull(), row_count))),
            "orphan_rows": null_as_zero(F.sum(when(is_orphan, row_count))),
            "orphan_values": count_if(is_orphan & (row_count > 0)),
        }

    return id_counts.select(
        explode_rows(*map(build_report_row, range(1, len(key_columns))))
    )


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned rows for each foreign key that the extract joins on."""
    db = open_warehouse(spark, source)
    return reduce(
        DataFrame.unionByName,
        (_count_orphan_keys(db, parent_table) for parent_table in FOREIGN_KEYS),
    )


def linked_patient_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders, appointments and encounters that are linked to another patient's referral."""
    db = open_warehouse(spark, source)

    def select_links(
        df: DataFrame, kind: str, id_col: str, patient_col: str
    ) -> DataFrame:
        return df.select(
            "referral_id",
            *alias_columns(
                record_kind=lit(kind), record_id=id_col, record_patient_id=patient_col
            ),
        )

    linked_records = (
        select_links(
            records.read_linked_orders(db), "order", "order_id", "order_patient_id"
        )
        .unionByName(
            select_links(
                db.table("sched_appt"), "appointment", "pat_enc_csn_id", "pat_id"
            )
        )
        .unionByName(
            select_links(db.table("pat_enc"), "encounter", "pat_enc_csn_id", "pat_id")
        )
    )
    referral_patients = records.referrals(db).select(
        "referral_id", col("patient_id").alias("referral_patient_id")
    )
    is_mismatch = col("record_patient_id") != col("referral_patient_id")
    return (
        linked_records.join(referral_patients, "referral_id")
        .filter(is_mismatch)
        .distinct()
    )
