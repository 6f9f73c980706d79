"""Size and age of the unscheduled backlog, by department, site, diagnosis and payor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import day, days_between
from carequeue.functions.text import split_codes
from carequeue.operators.joins import get_distinct_keys
from carequeue.operators.summaries import explode_rows, rollup_levels
from carequeue.plans import records
from carequeue.plans.appointments import referrals_with_bookings
from carequeue.plans.coverage import (
    resolve_insurance_on_order_date,
    get_referral_policies,
)
from carequeue.plans.diagnoses import (
    enrich_diagnosis,
    get_primary_diagnoses,
    with_encounter_diagnoses,
)
from carequeue.plans.orders import with_ordering_site
from carequeue.plans.screening import open_referrals
from carequeue.plans.unscheduled import get_unscheduled_pairs
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, open_warehouse


def backlog_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each department's unscheduled referral-order pairs by order age bucket."""
    db = open_warehouse(spark, source)
    age = col("order_age")
    measures = {
        "pairs": count("*"),
        "referrals": count_distinct("referral_id"),
        "patients": count_distinct("patient_id"),
        "age_future": count_if(age < 0),
        "age_0_30": count_if(age.between(0, 30)),
        "age_31_90": count_if(age.between(31, 90)),
        "age_91_180": count_if(age.between(91, 180)),
        "age_over_180": count_if(age > 180),
        "age_unknown": count_if(age.isNull()),
        "mean_age": avg(age),
        "max_age": F.max(age),
    }
    departments = (
        get_unscheduled_pairs(db, settings)
        .groupBy("department_id")
        .agg(*alias_columns(**measures))
    )
    departments = db.master(departments, "department_id", department_name="name")
    return departments.select("department_id", "department_name", *measures)


def backlog_facility_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up the backlog over the ordering site hierarchy: location, campus, region and system total."""
    db = open_warehouse(spark, source)
    hierarchy = {"region": "region", "campus": "campus", "location": "location"}
    site_db = db.serving(db.table("order_proc").select("pat_loc_id"))
    pairs = with_ordering_site(site_db, settings, get_unscheduled_pairs(db, settings))
    return rollup_levels(
        pairs.select(*hierarchy.values(), "order_id", "patient_id", "order_age"),
        hierarchy,
        pairs=count("order_id"),
        order_count=count_distinct("order_id"),
        patients=count_distinct("patient_id"),
        mean_age=avg("order_age"),
    )


def backlog_by_diagnosis_code(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count unscheduled orders and patients per individual primary diagnosis code, or under null if they have none."""
    db = open_warehouse(spark, source)
    codes = enrich_diagnosis(db, get_primary_diagnoses(db, settings)).select(
        "encounter_csn_id", explode(split_codes("dx_code")).alias("diagnosis_code")
    )
    return (
        with_encounter_diagnoses(db, get_unscheduled_pairs(db, settings), codes)
        .groupBy("diagnosis_code")
        .agg(
            *alias_columns(
                order_count=count_distinct("order_id"),
                patients=count_distinct("patient_id"),
                orders_over_90=count_distinct(
                    when(col("order_age") > 90, col("order_id"))
                ),
            )
        )
    )


def backlog_by_payor(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count unscheduled orders and patients by financial class and by the payor shown on the worklist.

    An order with multiple payors is counted under each, so the shares can sum to more than 1.
    """
    db = open_warehouse(spark, source)
    policies = get_referral_policies(db, settings, open_referrals(db, settings))
    df = get_unscheduled_pairs(db, settings).join(policies, "referral_id", "left")
    df = resolve_insurance_on_order_date(db, df)
    df = db.decode(df, financial_class="fin_class_c").withColumnRenamed(
        "insurance_1_payor_name", "payor_name"
    )

    group_cols = ["financial_class", "payor_name"]
    measures = alias_columns(
        is_total=grouping_id() > 0,
        order_count=count_distinct("order_id"),
        patients=count_distinct("patient_id"),
    )
    groups = materialize(
        df.groupingSets([group_cols, []], *group_cols).agg(*measures), "payor-groups"
    )
    total_orders = groups.filter("is_total").select("order_count").scalar()
    share = col("order_count") / total_orders
    return groups.filter(~col("is_total")).select(
        *group_cols, "order_count", "patients", share.alias("order_share")
    )


def daily_backlog_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count referrals awaiting a booking per department for each day of the lookback period.

    A referral is in the backlog from entry until it is booked or closed. The count is a running sum of +1 start events
    and -1 end events, so the cost doesn't grow with the length of the wait.
    """
    db = open_warehouse(spark, source)
    first_day = settings.run_date - timedelta(days=settings.referral_lookback_days)
    start = day("entry_date")
    end = least(day("first_booked_at"), day("close_date"))
    one, zero = lit(1), lit(0)

    wait_intervals = referrals_with_bookings(db).filter(
        start.isNotNull() & (end.isNull() | (end > start))
    )
    boundary_events = explode_rows(
        {"backlog_day": start, "started": one, "ended": zero},
        {"backlog_day": end, "started": zero, "ended": one},
    )
    events = wait_intervals.select("department_id", boundary_events).filter(
        col("backlog_day") <= settings.run_date
    )
    date_spine = explode(sequence(lit(first_day), lit(settings.run_date)))
    departments = records.referrals(db).select("department_id").distinct()
    calendar = departments.select(
        "department_id",
        *alias_columns(backlog_day=date_spine, started=zero, ended=zero),
    )

    daily = events.unionByName(calendar).groupBy("department_id", "backlog_day")
    daily = daily.agg(*alias_columns(started=F.sum("started"), ended=F.sum("ended")))
    backlog = F.sum(col("started") - col("ended")).over(
        Window.partitionBy("department_id").orderBy("backlog_day")
    )
    daily = daily.select(
        "department_id", "backlog_day", backlog.alias("waiting"), "started", "ended"
    )
    return daily.filter(col("backlog_day") >= first_day)


def backlog_in_weeks_of_work(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, weeks: int = 13
) -> DataFrame:
    """Compare each department's unscheduled referral count with its recent weekly rates of new referrals and bookings.

    ``weeks_of_work`` is the time needed to clear the backlog at that booking rate, or null if nothing was booked.
    """
    db = open_warehouse(spark, source)

    def weekly_rate(date_col: str) -> Column:
        return (
            count_if(
                days_between(date_col, settings.run_date).between(0, 7 * weeks - 1)
            )
            / weeks
        )

    rates = {
        "weekly_entries": weekly_rate("entry_date"),
        "weekly_bookings": weekly_rate("first_booked_at"),
    }
    backlog = get_distinct_keys(
        get_unscheduled_pairs(db, settings), "referral_id"
    ).withColumn("is_listed", lit(True))
    departments = (
        referrals_with_bookings(db)
        .join(backlog, "referral_id", "left")
        .groupBy("department_id")
        .agg(*alias_columns(listed=count("is_listed"), **rates))
    )
    weeks_of_work = try_divide("listed", "weekly_bookings")
    return departments.filter(col("listed") > 0).withColumn(
        "weeks_of_work", weeks_of_work
    )
