"""Run the extract as six persisted stages, for sites that inspect intermediate results or resume interrupted runs.

Each stage is also a standalone job that writes its result under the job name in the ``output`` folder, or in scratch
space if none is given. ``referral_worklist`` produces the same worklist faster, without these stages.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carequeue.operators.joins import (
    join_effective_span,
    join_summary,
    get_distinct_keys,
    semi_join,
)
from carequeue.operators.ranking import distinct_sorted
from carequeue.operators.sieves import materialize_with_bloom_filters
from carequeue.plans import layouts
from carequeue.plans.appointments import (
    get_cohort_appointments,
    join_undated_appointments,
)
from carequeue.plans.cohort import (
    get_cohort_coverage_ids,
    get_cohort_referral_ids,
    cohort_rows,
)
from carequeue.plans.coverage import MEMBERSHIP_KEYS, get_cohort_coverage
from carequeue.plans.diagnoses import get_order_diagnoses
from carequeue.plans.orders import build_scoped_orders
from carequeue.plans.procedures import get_order_procedure_codes
from carequeue.plans.screening import orders_in_scope
from carequeue.plans.unscheduled import PAIR_KEYS
from carequeue.plans.worklist import SORT_ORDER, to_worklist_layout
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import frees_scratch, create_scratch_dir
from carequeue.sources.stages import STAGES_FOLDER, StageStore
from carequeue.sources.tables import StoredTable, create_small_df, store
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse


@dataclass(frozen=True)
class Stages:
    referral_cohort: DataFrame
    scoped_orders: DataFrame
    referral_appointments: DataFrame
    primary_diagnoses: DataFrame
    latest_procedure_codes: DataFrame
    ranked_coverage: DataFrame


STAGE_NAMES = tuple(stage.name for stage in fields(Stages))

# Join keys: the cohort and order output columns that determine a row's insurance, appointments and diagnoses.
_REFERRAL_KEYS = ["referral_id", "order_id", "patient_id"]
_ORDER_KEYS = ["order_id", "order_date", "encounter_csn_id"]

_REPORT_SCHEMA = "stage string, run_date date, row_count bigint"


def assemble_worklist(stages: Stages, settings: Settings) -> DataFrame:
    """Join the stages into the worklist.

    The row set is computed from IDs and dates alone. The wide cohort and order rows are Bloom-filtered to those keys
    and joined last, so that only the final sort shuffles full-width worklist rows.

    Each referral-order pair is deduplicated on the worklist columns before the appointment and diagnosis joins fan it
    out. In particular, all of its coverages without an effective span collapse into one row.
    """
    unscheduled = join_undated_appointments(
        get_distinct_keys(stages.referral_cohort, "referral_id"),
        stages.referral_appointments,
    )
    links = semi_join(
        stages.referral_cohort.select(*_REFERRAL_KEYS, "coverage_id"),
        unscheduled.once,
        "referral_id",
    )
    pairs = links.join(stages.scoped_orders.select(*_ORDER_KEYS), "order_id")
    pairs, bloom_filters = materialize_with_bloom_filters(
        pairs,
        "listed-pairs",
        MEMBERSHIP_KEYS,
        ["encounter_csn_id"],
        ["order_id"],
        PAIR_KEYS,
    )
    membership_filter, encounter_filter, order_filter, pair_filter = bloom_filters

    spans = membership_filter.sift(
        stages.ranked_coverage.filter(col("rn") == 1), *MEMBERSHIP_KEYS
    )
    diagnoses = _select_worklist_columns(
        encounter_filter.sift(stages.primary_diagnoses, "encounter_csn_id")
    ).distinct()
    orders = _select_worklist_columns(
        order_filter.sift(stages.scoped_orders, "order_id")
    )
    # The cohort duplicates a pair's details for each coverage, so the join key doesn't need to include the coverage.
    referrals = _select_worklist_columns(
        pair_filter.sift(stages.referral_cohort, *PAIR_KEYS)
    ).distinct()

    date_cols = (
        "order_date",
        "insurance_1_effective_date",
        "insurance_1_expiration_date",
    )
    df = _select_worklist_columns(
        join_effective_span(pairs, spans, MEMBERSHIP_KEYS, *date_cols)
    ).distinct()
    df = join_summary(df, unscheduled.by_match, ["referral_id"]).join(
        diagnoses, "encounter_csn_id", "left"
    )
    df = join_summary(df, orders, _ORDER_KEYS, match_nulls=True)
    df = join_summary(df, referrals, _REFERRAL_KEYS, match_nulls=True)
    df = df.join(stages.latest_procedure_codes, "procedure_id", "left")
    return distinct_sorted(to_worklist_layout(df, settings), SORT_ORDER)


def _select_worklist_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *(name for name in rows.columns if name in layouts.WORKLIST_COLUMNS)
    )


def build_run_fingerprint(db: Warehouse, settings: Settings) -> dict[str, str]:
    """Return the run date, settings fingerprint and source version that a persisted stage must match to be reused."""
    return {
        "run_date": str(settings.run_date),
        "settings": settings.fingerprint(),
        "sources": db.version,
    }


class StagedExtract:
    """A resumable run of the extract in ``folder``. To resume, recreate it with the same arguments and call ``finish``.

    Persisted stages are reused only if they were built with the same settings from unchanged sources.
    """

    def __init__(
        self,
        db: Warehouse,
        settings: Settings,
        folder: str,
        keep_superseded: bool = False,
    ) -> None:
        self._db = db
        self._settings = settings
        self._folder = folder
        self._stamp = build_run_fingerprint(db, settings)
        self.stages = StageStore(
            db.spark, f"{folder}/{STAGES_FOLDER}", self._stamp, keep_superseded
        )
        self.worklist = StoredTable(db.spark, f"{folder}/referral_worklist")

    @frees_scratch
    def cohort(self) -> DataFrame:
        return self.stages.ensure(
            "referral_cohort", lambda: cohort_rows(self._db, self._settings)
        )

    def orders(self) -> DataFrame:
        return self.stages.ensure(
            "scoped_orders", lambda: build_scoped_orders(self._db, self._settings)
        )

    def all_stages(self) -> Stages:
        """Return all stages, building and persisting any that this run is missing."""
        db = self._db
        settings = self._settings
        ensure = self.stages.ensure
        cohort, orders = self.cohort(), self.orders()
        return Stages(
            cohort,
            orders,
            ensure(
                "referral_appointments", lambda: get_cohort_appointments(db, cohort)
            ),
            ensure(
                "primary_diagnoses", lambda: get_order_diagnoses(db, settings, orders)
            ),
            ensure(
                "latest_procedure_codes", lambda: get_order_procedure_codes(db, orders)
            ),
            ensure(
                "ranked_coverage", lambda: get_cohort_coverage(db, settings, cohort)
            ),
        )

    @frees_scratch
    def finish(self) -> DataFrame:
        """Publish the worklist, drop the stages, and report the run date and row count of each of these tables."""
        self.worklist.publish(
            self.worklist.draft(assemble_worklist(self.all_stages(), self._settings)),
            **self._stamp,
        )
        tables = {
            **{name: self.stages.table(name) for name in STAGE_NAMES},
            "referral_worklist": self.worklist,
        }
        report_rows = (_build_report_row(name, table) for name, table in tables.items())
        report = store(
            create_small_df(self._db.spark, _REPORT_SCHEMA, report_rows),
            f"{self._folder}/report",
        )
        self.stages.drop_all()
        return report


def _build_report_row(name: str, table: StoredTable) -> tuple[str, date, int]:
    return name, date.fromisoformat(table.notes["run_date"]), table.row_count()


def staged_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run or resume the staged extract in ``output`` and report the row count of each stage."""
    return StagedExtract(
        open_warehouse(spark, source),
        settings,
        output or create_scratch_dir(spark, "extract"),
    ).finish()


def _open_stage_store(
    spark: SparkSession, settings: Settings, output: str | None
) -> StageStore:
    return StageStore(spark, output, {"run_date": str(settings.run_date)})


@frees_scratch
def referral_cohort(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stage the eligible referrals with their order links, patient, first coverage and destination."""
    df = cohort_rows(open_warehouse(spark, source), settings)
    return _open_stage_store(spark, settings, output).put("referral_cohort", df)


def scoped_orders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stage the in-scope orders with their procedure, provider, encounter and sites."""
    df = build_scoped_orders(open_warehouse(spark, source), settings)
    return _open_stage_store(spark, settings, output).put("scoped_orders", df)


def referred_scoped_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the order stage limited to the cohort's orders, which is smaller and produces the same worklist."""
    return build_scoped_orders(
        open_warehouse(spark, source), replace(settings, referred_orders_only=True)
    )


def referral_appointments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stage all appointment rows for the cohort's referrals."""
    db = open_warehouse(spark, source)
    df = get_cohort_appointments(db, get_cohort_referral_ids(db, settings))
    return _open_stage_store(spark, settings, output).put("referral_appointments", df)


def primary_diagnoses(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stage the primary diagnoses of encounters that have an in-scope order."""
    db = open_warehouse(spark, source)
    df = get_order_diagnoses(db, settings, orders_in_scope(db, settings))
    return _open_stage_store(spark, settings, output).put("primary_diagnoses", df)


def latest_procedure_codes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stage the latest billing code of each procedure that has an in-scope order."""
    db = open_warehouse(spark, source)
    df = get_order_procedure_codes(db, orders_in_scope(db, settings))
    return _open_stage_store(spark, settings, output).put("latest_procedure_codes", df)


def ranked_coverage(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stage and rank the open or recently ended membership spans of the cohort's coverages."""
    db = open_warehouse(spark, source)
    df = get_cohort_coverage(db, settings, get_cohort_coverage_ids(db, settings))
    return _open_stage_store(spark, settings, output).put("ranked_coverage", df)
