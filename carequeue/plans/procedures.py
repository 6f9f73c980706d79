"""Procedure billing codes. Codes change over time, and the history table has one row per version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last

from carequeue.functions.columns import alias_columns
from carequeue.operators.joins import semi_join
from carequeue.operators.ranking import top_n_per_key
from carequeue.sources.warehouse import Warehouse


def latest_version_order() -> list[Column]:
    """Return the sort order for procedure versions: latest first, with ties broken by content for determinism."""
    return [
        desc_nulls_last("contact_date"),
        *map(asc_nulls_first, ("cpt_code", "description", "name_history")),
    ]


def get_latest_procedure_codes(db: Warehouse) -> DataFrame:
    """Return the latest version row for each procedure, even if it is future-dated or has a null code."""
    latest = top_n_per_key(
        db.table("proc_history"), ["proc_id"], latest_version_order(), 1, "rn"
    )
    return latest.select(
        *alias_columns(
            procedure_id="proc_id",
            max_procedure_contact_date="contact_date",
            cpt_code="cpt_code",
            cpt_procedure_description="description",
            cpt_description="name_history",
        ),
        "rn",
    )


def get_order_procedure_codes(db: Warehouse, orders: DataFrame) -> DataFrame:
    """Return the latest version of each procedure whose ``procedure_id`` appears in ``orders``."""
    return semi_join(
        get_latest_procedure_codes(db), orders, "procedure_id", unique=True
    )
