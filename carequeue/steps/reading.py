"""Steps that read, persist and format tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carequeue.plans import layouts, records
from carequeue.plans.appointments import get_appointments_with_status
from carequeue.plans.cohort import PATIENT_COLUMNS
from carequeue.plans.coverage import coverage_payor_plan_view
from carequeue.plans.orders import build_scoped_orders
from carequeue.plans.screening import eligible_referrals, orders_in_scope
from carequeue.plans.staged import build_run_fingerprint
from carequeue.plans.worklist import to_worklist_layout
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.stages import StageStore
from carequeue.sources.warehouse import Source, open_warehouse


def source_table(
    spark: SparkSession, source: Source, table: str = "referral"
) -> DataFrame:
    """Read a source table as the extract does: validated and projected to its declared columns."""
    return open_warehouse(spark, source).table(table)


def memberships_with_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Add the payor and plan names to each membership span by joining the published view."""
    db = open_warehouse(spark, source)
    spans = records.read_membership_spans(db)
    enriched_spans = spans.join(
        coverage_payor_plan_view(spark, db), "coverage_id", "left"
    )
    return enriched_spans.select(*spans.columns, "payor_name", "benefit_plan_name")


def store_eligible_referrals(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Store the eligible referrals as the stage ``eligible_referrals``, and read them by that name."""
    referrals = eligible_referrals(open_warehouse(spark, source), settings)
    StageStore(spark, output).put(
        "eligible_referrals",
        referrals.select("referral_id", "patient_id", "entry_date"),
    )
    return spark.table("eligible_referrals")


def refresh_orders_in_scope(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Return the ``orders_in_scope`` stage, rebuilding it if the settings or sources have changed."""
    db = open_warehouse(spark, source)
    stages = StageStore(spark, output, build_run_fingerprint(db, settings))
    orders = orders_in_scope(db, settings).select("order_id", "standing_exp_date")
    return stages.ensure("orders_in_scope", lambda: orders)


def patient_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient columns that pass through to the worklist, renamed to their worklist names."""
    patients = records.patients(open_warehouse(spark, source))
    return patients.select("patient_id", *PATIENT_COLUMNS).withColumnsRenamed(
        PATIENT_COLUMNS
    )


def appointments_with_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return every appointment row with all source columns and its status name."""
    return get_appointments_with_status(open_warehouse(spark, source))


def orders_in_worklist_layout(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all in-scope orders, on the worklist or not, using the worklist's columns and ordering."""
    order_columns = {*layouts.SCOPED_ORDER_COLUMNS, "order_procedure", "order_age"}
    columns = [name for name in layouts.WORKLIST_COLUMNS if name in order_columns]
    return to_worklist_layout(
        build_scoped_orders(open_warehouse(spark, source), settings), settings, columns
    )
