"""Extract tables that are updated incrementally between full runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import day
from carequeue.operators.filters import all_of
from carequeue.operators.joins import join_summary
from carequeue.operators.key_ranges import (
    sort_by_key,
    build_key_range_filter,
    lookup_by_keys,
)
from carequeue.plans.appointments import summarize_bookings
from carequeue.plans.cohort import cohort_rows, is_cohort_link
from carequeue.plans.screening import (
    eligible_referrals,
    open_referrals,
    order_rules,
    referral_rules,
    get_orders_for_screening,
)
from carequeue.plans.staged import build_run_fingerprint
from carequeue.plans.unscheduled import LIST_COLUMNS, PAIR_KEYS, with_scoped_orders
from carequeue.settings import Settings
from carequeue.sources.schemas import get_key_column
from carequeue.sources.tables import StoredTable
from carequeue.sources.warehouse import Warehouse
from carequeue.streaming.live import (
    BEFORE_FIRST_BATCH,
    AppendSink,
    LiveTable,
    UpsertSink,
    cached,
    register_stream_config,
)


def _check_run_config(db: Warehouse, settings: Settings, folder: str) -> None:
    register_stream_config(
        db.spark,
        folder,
        run_date=str(settings.run_date),
        settings=settings.fingerprint(),
    )


def _cache_sorted_by_key(
    rows: DataFrame, key: str, path: str, **stamp: str
) -> DataFrame:
    """Materialize the rows sorted by ``key``, rewriting them only when the ``stamp`` fingerprint changes."""
    table = StoredTable(rows.sparkSession, path)
    if not table.exists() or table.notes != stamp:
        table.replace(sort_by_key(rows, key), **stamp)
        table.tidy(of_any_object=True)
    return table.read()


def live_cohort(
    referrals: DataFrame, db: Warehouse, settings: Settings, folder: str
) -> LiveTable:
    """Maintain the cohort table by screening, enriching and appending referrals as they arrive.

    Links, patients and coverages are materialized sorted by key once per source version, so a batch reads little more
    than the rows its open referrals reference. Links and patients that cannot qualify for the cohort are filtered out.
    Restarting with different settings, including the run date, raises an error.
    """
    _check_run_config(db, settings, folder)
    sink = AppendSink(db.spark, folder)
    lookup_sources = {
        "referral_link": db.table("referral_link").filter(is_cohort_link()),
        "patient": db.table("patient").filter(referral_rules(settings)["living"]),
        "coverage": db.table("coverage"),
    }
    lookups = {
        table: _cache_sorted_by_key(
            rows, get_key_column(table), f"{folder}/lookups/{table}", sources=db.version
        )
        for table, rows in lookup_sources.items()
    }

    def lookup_rows(
        table: str, rows: DataFrame, unique: bool = False, wide: bool = False
    ) -> DataFrame:
        # Rebalancing gives Spark the size of the filtered result, so it can broadcast it or split skewed joins.
        return lookup_by_keys(
            lookups[table], rows, get_key_column(table), unique, wide
        ).hint("rebalance")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch_db = db.replacing(referral=batch)
        screened = open_referrals(batch_db, settings).withColumnRenamed(
            "patient_id", "pat_id"
        )
        with cached(lookup_rows("referral_link", screened)) as links:
            pruned_db = batch_db.replacing(
                referral_link=links,
                patient=lookup_rows("patient", screened, unique=True, wide=True),
                coverage=lookup_rows(
                    "coverage",
                    links.withColumnRenamed("cvg_id", "coverage_id"),
                    unique=True,
                ),
            )
            sink.append(cohort_rows(pruned_db, settings, narrowed=True), batch_id)

    return LiveTable(referrals, "append", append_batch, sink.read, folder)


def live_unscheduled_orders(
    appointments: DataFrame, db: Warehouse, settings: Settings, folder: str
) -> LiveTable:
    """The list of unscheduled orders, as appointment rows arrive.

    It starts with every eligible, in-scope pair. A dated row takes a referral's pairs off unless it has an undated one,
    and an undated row brings them back. A batch reads only the pairs near its own referrals.

    Which referrals are settled is kept apart from the list. A restart with other settings or changed sources can thus
    rebuild the list from that, without replaying the feed.
    """
    sink = UpsertSink(db.spark, folder, PAIR_KEYS)
    scheduled_sink = UpsertSink(db.spark, f"{folder}/settled", ["referral_id"])
    fingerprint = build_run_fingerprint(db, settings)
    pairs = with_scoped_orders(db, settings, eligible_referrals(db, settings)).select(
        *LIST_COLUMNS
    )
    candidates = _cache_sorted_by_key(
        pairs, "referral_id", f"{folder}/candidates", **fingerprint
    )
    if sink.notes.get("stamp") != fingerprint:
        unscheduled = candidates
        if scheduled_sink.exists():
            unscheduled = join_summary(
                candidates, scheduled_sink.read(), ["referral_id"], "left_anti"
            )
        sink.start_afresh(
            unscheduled,
            scheduled_sink.notes.get("batch_id", BEFORE_FIRST_BATCH),
            stamp=fingerprint,
        )

    def upsert_batch(referrals: DataFrame, batch_id: int) -> None:
        scheduled_sink.upsert(referrals, batch_id, present="all_dated")
        changed = join_summary(
            candidates.filter(build_key_range_filter(referrals, "referral_id")),
            referrals,
            ["referral_id"],
        )
        sink.upsert(
            changed.select(*LIST_COLUMNS, (~col("all_dated")).alias("listed")),
            batch_id,
            present="listed",
        )

    changes = summarize_bookings(appointments).select("referral_id", "all_dated")
    return LiveTable(changes, "update", upsert_batch, sink.read, folder)


def live_order_volume(
    orders: DataFrame, db: Warehouse, settings: Settings, folder: str
) -> LiveTable:
    """Maintain total and in-scope order counts per ordering department and entry date.

    Restarting with different settings, including the run date, raises an error.
    """
    _check_run_config(db, settings, folder)
    counts = (
        get_orders_for_screening(db.replacing(order_proc=orders), settings)
        .filter(col("order_inst").isNotNull())
        .groupBy(
            *alias_columns(
                order_day=day("order_inst"), department_id="authrzing_dept_id"
            )
        )
        .agg(
            *alias_columns(
                order_count=count("*"),
                in_scope_count=count_if(all_of(order_rules(settings).values())),
                last_entered=F.max("order_inst"),
            )
        )
    )
    sink = UpsertSink(db.spark, folder, ["order_day", "department_id"])
    return LiveTable(counts, "update", sink.upsert, sink.read, folder)
