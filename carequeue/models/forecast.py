"""Referral volume forecasts per receiving site, used to staff each site's scheduling team."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.functions.dates import day, days_between
from carequeue.models import training
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize, materialize_with_metrics
from carequeue.sources.warehouse import Source, open_warehouse

# Weekly exponential decay factors. The system-wide total is stable enough to track recent weeks closely, while a
# single site's share of it needs a longer history.
_TOTAL_DECAY = 0.7
_SHARE_DECAY = 0.95
# Referral volume at which a site's own day-of-week pattern gets the same weight as the system-wide pattern.
_PATTERN_SMOOTHING = 500


def forecast_days(daily_counts: DataFrame, start: date, weeks: int) -> DataFrame:
    """Forecast each ``location_id`` from ``start`` onward, using its earlier ``actual`` counts per ``forecast_day``.

    Each forecast is the product of the system-wide weekly total, the site's share of that total and the weekday's share
    of the site's weekly volume.
    """
    days_back = days_between("forecast_day", start)
    weeks_back = floor((days_back - 1) / 7)

    def decayed_sum(decay: float) -> Column:
        return F.sum(col("actual") * F.pow(lit(decay), weeks_back))

    by_weekday = daily_counts.filter(days_back > 0).groupBy(
        "location_id", pmod(-days_back, lit(7)).alias("weekday")
    )
    by_weekday, system_totals = materialize_with_metrics(
        by_weekday.agg(
            *alias_columns(
                recent=decayed_sum(_TOTAL_DECAY),
                volume=decayed_sum(_SHARE_DECAY),
                weeks=F.max(weeks_back) + 1,
            )
        ),
        "weekday-volumes",
        weekly_total=F.sum("recent")
        * (1 - _TOTAL_DECAY)
        / (1 - F.pow(lit(_TOTAL_DECAY), F.max("weeks"))),
        volume=F.sum("volume"),
    )
    site_volumes = by_weekday.groupBy("location_id").agg(
        F.sum("volume").alias("site_volume")
    )
    grid = site_volumes.withColumn("weekday", explode(sequence(lit(0), lit(6))))
    grid = grid.join(by_weekday, ["location_id", "weekday"], "left")

    weekly_total, system_volume = (
        lit(system_totals[name]).cast("double") for name in ("weekly_total", "volume")
    )
    system_day_share = try_divide(
        F.sum(null_as_zero("volume")).over(Window.partitionBy("weekday")), system_volume
    )
    day_share = (null_as_zero("volume") + _PATTERN_SMOOTHING * system_day_share) / (
        col("site_volume") + _PATTERN_SMOOTHING
    )
    forecast = null_as_zero(
        weekly_total * try_divide("site_volume", system_volume) * day_share
    )

    first_date = date_add(lit(start), col("weekday"))
    dates = explode(
        sequence(
            first_date, date_add(first_date, 7 * (weeks - 1)), expr("INTERVAL 7 DAYS")
        )
    )
    return grid.withColumn("forecast", forecast).select(
        "location_id", dates.alias("forecast_day"), "forecast"
    )


def referral_volume_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Forecast each receiving site's daily referrals for the ``weeks`` weeks ending on the run date, alongside actuals.

    Only referrals entered before that period are used for fitting. A future run date gives a forward-looking forecast
    rather than a backtest.
    """
    start = settings.run_date - timedelta(weeks=weeks) + timedelta(days=1)
    referrals = open_warehouse(spark, source).table("referral")
    entries = referrals.select(
        *alias_columns(location_id="refd_to_loc_pos_id", forecast_day=day("entry_date"))
    ).dropna()
    daily_counts = materialize(
        entries.groupBy(*entries.columns).agg(count("*").alias("actual")),
        "daily-referrals",
    )

    comparison = forecast_days(daily_counts, start, weeks).join(
        daily_counts, entries.columns, "left"
    )
    comparison = materialize(
        comparison.select(
            *entries.columns, null_as_zero("actual").alias("actual"), "forecast"
        ),
        "forecast",
    )
    rmse = sqrt(avg(F.pow(col("forecast") - col("actual"), 2)))
    metric_exprs = alias_columns(
        held_out_rows=count("*"),
        root_mean_squared_error=rmse,
        mean_actual=avg("actual"),
    )
    metrics = comparison.agg(*metric_exprs)
    training.ModelStore(spark, output).publish(metrics)
    return comparison
