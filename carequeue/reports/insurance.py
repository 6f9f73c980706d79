"""Insurance coverage reports based on each patient's full span history. Timestamps are truncated to dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    lag,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.functions.dates import day, days_between
from carequeue.operators.intervals import (
    aggregate_active_spans,
    length_in_days,
    merge_spans,
    find_overlaps,
    aggregate_spans_by_start,
)
from carequeue.operators.joins import join_summary, span_contains
from carequeue.plans import records
from carequeue.plans.appointments import get_active_appointments
from carequeue.plans.coverage import MEMBERSHIP_KEYS
from carequeue.session import MAX_DIRECT_JOIN_MATCHES
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize, materialize_with_metrics
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

_PATIENT_KEYS = ["patient_id"]


def get_insured_spans(db: Warehouse, end_date: date = date.max) -> DataFrame:
    """Return non-empty spans with a patient ID as inclusive ``first_day``/``last_day`` ranges, clipped to ``end_date``."""
    date_columns = alias_columns(
        first_day=day("span_start"), last_day=least(day("span_end"), lit(end_date))
    )
    spans = records.read_membership_spans(db).select(
        *MEMBERSHIP_KEYS, "filing_order", *date_columns
    )
    return spans.filter(
        col("patient_id").isNotNull() & (col("first_day") <= col("last_day"))
    )


def continuous_coverage_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each patient's spans into continuous coverage periods up to the run date, and compute the gaps between them."""
    spans = get_insured_spans(open_warehouse(spark, source), settings.run_date)
    period_lookup = aggregate_spans_by_start(spans, _PATIENT_KEYS).drop("last_day")
    periods = (
        join_summary(spans, period_lookup, [*_PATIENT_KEYS, "first_day"])
        .groupBy(*_PATIENT_KEYS, col("period_start").alias("first_day"))
        .agg(
            *alias_columns(
                last_day=F.max("last_day"), coverages=count_distinct("coverage_id")
            )
        )
    )
    previous_end = lag("last_day").over(
        Window.partitionBy(*_PATIENT_KEYS).orderBy("first_day")
    )
    return periods.select(
        *_PATIENT_KEYS,
        *alias_columns(
            period_start="first_day",
            period_end="last_day",
            insured_days=length_in_days(),
        ),
        "coverages",
        (days_between(previous_end, "first_day") - 1).alias("gap_days"),
    )


def overlapping_primary_coverages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of primary coverages (filing order 1) that overlap for the same patient."""
    primary_spans = get_insured_spans(
        open_warehouse(spark, source), settings.run_date
    ).filter(col("filing_order") == 1)
    overlaps = find_overlaps(
        materialize(merge_spans(primary_spans, MEMBERSHIP_KEYS), "primary-periods"),
        _PATIENT_KEYS,
        "coverage_id",
    )
    return overlaps.groupBy(*_PATIENT_KEYS, "coverage_id_a", "coverage_id_b").agg(
        *alias_columns(
            first_day=F.min("first_day"),
            last_day=F.max("last_day"),
            shared_days=F.sum(length_in_days()),
        )
    )


def _billing_priority() -> Column:
    """Build a sort key whose minimum is billed first: filing order (nulls last), then latest start, then coverage ID."""
    return struct(
        *alias_columns(
            unordered=col("filing_order").isNull(),
            filing_order="filing_order",
            age=-unix_date("first_day"),
        ),
        "coverage_id",
        "payor_id",
    )


def with_active_coverage(db: Warehouse, df: DataFrame, date_col: str) -> DataFrame:
    """Add the count of ``active_coverages`` for ``patient_id`` on ``date_col``, and the coverage to bill first.

    Most patients have few spans, which are collected into one small array so that ``df`` is shuffled only once.
    Skewed patients, those with many spans, are aggregated per day instead.
    """
    spans = get_insured_spans(db)
    span_counts = spans.groupBy(*_PATIENT_KEYS).count()
    skewed_keys = span_counts.filter(
        col("count") > MAX_DIRECT_JOIN_MATCHES.of(db.spark)
    ).select(*_PATIENT_KEYS)
    skewed_keys, metrics = materialize_with_metrics(
        skewed_keys, "patients-with-many-spans", patients=count("*")
    )

    spans = spans.join(
        db.table("coverage").select("coverage_id", "payor_id"), "coverage_id", "left"
    )
    spans = spans.select(
        *MEMBERSHIP_KEYS, "first_day", "last_day", _billing_priority().alias("choice")
    )
    if metrics["patients"]:
        non_skewed = _join_coverage_via_span_arrays(
            *(
                side.join(skewed_keys, _PATIENT_KEYS, "left_anti")
                for side in (df, spans)
            ),
            date_col,
        )
        skewed = _join_coverage_via_daily_summary(
            *(
                side.join(skewed_keys, _PATIENT_KEYS, "left_semi")
                for side in (df, spans)
            ),
            date_col,
        )
        joined = non_skewed.unionByName(skewed)
    else:
        joined = _join_coverage_via_span_arrays(df, spans, date_col)
    coverage_columns = (
        col(f"choice.{name}") for name in ("coverage_id", "filing_order", "payor_id")
    )
    return joined.select(
        *df.columns,
        null_as_zero("policies").cast("long").alias("active_coverages"),
        *coverage_columns,
    )


def _join_coverage_via_span_arrays(
    df: DataFrame, spans: DataFrame, date_col: str
) -> DataFrame:
    span_arrays = spans.groupBy(*_PATIENT_KEYS).agg(
        collect_list(struct("first_day", "last_day", "choice")).alias("spans")
    )
    active_coverages = F.filter(
        "spans",
        lambda span: span_contains(span["first_day"], span["last_day"], date_col),
    )["choice"]
    joined = join_summary(df, span_arrays, _PATIENT_KEYS, "left").select(
        *df.columns, active_coverages.alias("choices")
    )
    coverage_count = array_size(array_distinct("choices.coverage_id"))
    return joined.select(
        *df.columns,
        *alias_columns(policies=coverage_count, choice=array_min("choices")),
    )


def _join_coverage_via_daily_summary(
    df: DataFrame, spans: DataFrame, date_col: str
) -> DataFrame:
    df = materialize(df, "rows-of-busy-patients")
    spans = materialize(spans, "spans-of-busy-patients")
    merged_spans = merge_spans(spans, MEMBERSHIP_KEYS).withColumn("policies", lit(1))
    spans = spans.unionByName(merged_spans, allowMissingColumns=True)
    daily_summary = aggregate_active_spans(
        df, spans, _PATIENT_KEYS, date_col, policies=F.sum, choice=F.min
    )
    return join_summary(df, daily_summary, [*_PATIENT_KEYS, date_col], "left")


def primary_coverage_on_order_date(spark: SparkSession, source: Source) -> DataFrame:
    """Find the coverage to bill first for each order, among the patient's coverages active on the order date."""
    db = open_warehouse(spark, source)
    orders = records.orders(db).select(
        "order_id", "order_date", col("order_patient_id").alias("patient_id")
    )
    return with_active_coverage(db, orders, "order_date").drop(
        "order_date", "patient_id"
    )


def uninsured_upcoming_appointments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find appointments after the run date with no active coverage on their date, so staff can follow up in advance.

    ``finding`` is ``uninsured``, or ``unknown_patient`` if the appointment has no patient ID.
    """
    db = open_warehouse(spark, source)
    upcoming = get_active_appointments(db).filter(
        day("contact_date") > settings.run_date
    )
    columns = alias_columns(
        appointment_id="pat_enc_csn_id",
        patient_id="pat_id",
        appointment_day=day("contact_date"),
    )
    upcoming = upcoming.select(*columns, "referral_id", "department_id")
    with_coverage = with_active_coverage(db, upcoming, "appointment_day")
    finding = when(col("patient_id").isNull(), "unknown_patient").otherwise("uninsured")
    return with_coverage.filter(col("active_coverages") == 0).select(
        *upcoming.columns, finding.alias("finding")
    )
