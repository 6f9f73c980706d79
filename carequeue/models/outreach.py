"""Uplift model that estimates which referrals benefit most from a call or a text message.

The source data has no outreach log, only each referral's current scheduling status, and staff chose whom to contact.
The gains are therefore observational differences between similar contacted and uncontacted referrals. They are useful
for prioritizing work but do not establish causality.

A single baseline model predicts each referral's booking probability, regardless of contact. A channel's *effect* in a
segment is the mean residual of the referrals contacted on that channel minus the mean residual of the uncontacted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from carequeue.functions.columns import null_as_false, alias_columns, null_as_zero
from carequeue.functions.dates import day, days_between
from carequeue.functions.text import text_in
from carequeue.models import features, training
from carequeue.models.bookings import BOOKING_DAYS, entry_features
from carequeue.operators.joins import join_summary, semi_join
from carequeue.operators.ranking import first_per_key, with_row_number
from carequeue.operators.summaries import explode_rows
from carequeue.plans.appointments import referrals_with_bookings
from carequeue.plans.screening import referral_rules
from carequeue.plans.unscheduled import get_unscheduled_pairs
from carequeue.reports.outreach import contact_by_channel
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

NO_CONTACT = "none"

# Scheduling statuses that indicate which channel a patient was contacted on.
CONTACT_STATUSES = {
    "call": ("Called 1x", "Called 2x", "Called 3x"),
    "sms": ("1st Txt Msg", "2nd Txt Msg"),
}

# Categorical features that may moderate the treatment effect. Age and "no moderator" are also candidates.
_MODERATORS = ("allows_sms", "language_c", "rfl_class_c", "rsn_for_rfl_c")
_SEGMENT_KEYS = ["moderator", "segment"]
# Confidence interval half-width in standard errors, wide enough for multiple comparisons across dozens of segments.
_STANDARD_ERRORS = 3
# Minimum sample size for each of the treatment and control groups. Below this, the standard error is unreliable.
_MIN_REFERRALS = 30


def outreach_examples(db: Warehouse, settings: Settings) -> DataFrame:
    """Return every referral with its features, per-channel reachability flags and ``contact`` channel.

    ``contact`` is null when the status has advanced and no longer shows whether the patient was contacted.
    """
    referrals = db.decode(
        features.with_patient(db, referrals_with_bookings(db)),
        scheduling_status="sched_status_c",
    )
    channel_cases = (
        when(text_in("scheduling_status", statuses, ignore_case=True), channel)
        for channel, statuses in CONTACT_STATUSES.items()
    )
    contact = coalesce(
        *channel_cases, when(referral_rules(settings)["status_open"], NO_CONTACT)
    )
    contact_details = contact_by_channel(settings)
    return referrals.select(
        "referral_id",
        "patient_id",
        "department_id",
        *alias_columns(
            entry_day=day("entry_date"), booked="has_dated", contact=contact
        ),
        *(
            contact_details[channel].isNotNull().alias(f"can_{channel}")
            for channel in CONTACT_STATUSES
        ),
        *training.feature_columns(entry_features()),
    )


def _explode_segments(examples: DataFrame) -> DataFrame:
    """Explode each example into one row per ``moderator``, with the ``segment`` it belongs to."""
    moderators = {"nothing": lit(""), "age": floor("feature_age")}
    moderators |= {name: col(f"feature_{name}") for name in _MODERATORS}
    segment_rows = (
        {"moderator": lit(name), "segment": concat_ws("", value)}
        for name, value in moderators.items()
    )
    return examples.select("*", explode_rows(*segment_rows))


def _with_known_contact(scored: DataFrame) -> DataFrame:
    """Filter to examples with a known contact, adding the residual ``excess`` (outcome minus score) and a ``weight``.

    Booking usually advances the status, so few booked referrals still have a known contact. Inverse probability
    weighting by outcome corrects the resulting selection bias.
    """
    weights = scored.groupBy("booked").agg(
        try_divide(count("*"), count("contact")).alias("weight")
    )
    weighted = scored.dropna(subset="contact").join(broadcast(weights), "booked")
    return weighted.withColumn("excess", col("booked").cast("double") - col("score"))


def _treatment_effect(is_treated: Column, in_sample: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the treated-minus-control difference in mean residual and its standard error."""

    def mean_and_variance(in_group: Column) -> tuple[Column, Column]:
        weight = when(in_sample & in_group, col("weight"))
        residual = col("excess")
        mean = F.sum(weight * residual) / F.sum(weight)
        moments = [F.sum(weight * weight * residual**power) for power in range(3)]
        variance = (
            moments[2] - 2 * mean * moments[1] + mean * mean * moments[0]
        ) / F.sum(weight) ** 2
        return mean, when(count(weight) >= _MIN_REFERRALS, F.abs(variance))

    (treated_mean, treated_var), (control_mean, control_var) = map(
        mean_and_variance, (is_treated, col("contact") == NO_CONTACT)
    )
    return treated_mean - control_mean, sqrt(treated_var + control_var)


def estimate_effects(examples: DataFrame) -> DataFrame:
    """Estimate the ``gain``, confidence bounds and mean control residual per ``channel`` and segment.

    Two-fold cross-validation selects the best moderator for each channel, and only its segments are returned. Their
    effects are shrunk toward zero according to how well the two folds agree.
    """
    is_treated = col("contact") == col("channel")
    in_first_fold = xxhash64("referral_id") < 0
    effect, std_error = _treatment_effect(is_treated, lit(True))
    effect_a, effect_b = (
        _treatment_effect(is_treated, fold)[0]
        for fold in (in_first_fold, ~in_first_fold)
    )
    control_weight = when(~is_treated, col("weight"))
    segments = (
        _explode_segments(examples)
        .withColumn("channel", explode(lit(list(CONTACT_STATUSES))))
        .filter(is_treated | (col("contact") == NO_CONTACT))
        .groupBy("channel", *_SEGMENT_KEYS)
        .agg(
            *alias_columns(
                effect=effect,
                error=std_error,
                unaided_excess=F.sum(control_weight * col("excess"))
                / F.sum(control_weight),
            ),
            *alias_columns(
                agreed=F.sum("weight") * effect_a * effect_b,
                claimed=F.sum("weight") * (effect_a**2 + effect_b**2) / 2,
            ),
        )
        .dropna()
    )
    moderator_window = Window.partitionBy("channel", "moderator")
    cross_products, mean_squares = (
        F.sum(name).over(moderator_window) for name in ("agreed", "claimed")
    )
    gain = greatest(try_divide(cross_products, mean_squares), lit(0.0)) * col("effect")
    candidates = materialize(
        segments.withColumns(
            {"merit": 2 * cross_products - mean_squares, "gain": gain}
        ),
        "segment-effects",
    )
    best_moderators = first_per_key(
        candidates, ["channel"], [desc("merit"), "moderator"]
    )
    margin = _STANDARD_ERRORS * col("error")
    bounds = alias_columns(low=col("gain") - margin, high=col("gain") + margin)
    selected = candidates.join(best_moderators, ["channel", "moderator"], "left_semi")
    return selected.select("channel", *_SEGMENT_KEYS, "gain", *bounds, "unaided_excess")


def recommend_channel(effects: DataFrame, scored: DataFrame) -> DataFrame:
    """Add each reachable channel's gain and bounds, plus the ``channel`` with the highest significant ``gain``."""
    is_reachable = coalesce(
        *(when(col("channel") == name, col(f"can_{name}")) for name in CONTACT_STATUSES)
    )
    estimates = {
        f"{channel}_{suffix}": F.max(
            when(is_reachable & (col("channel") == channel), col(source_col))
        )
        for channel in CONTACT_STATUSES
        for suffix, source_col in (
            ("gain", "gain"),
            ("gain_low", "low"),
            ("gain_high", "high"),
        )
    }
    best = F.max(
        when(is_reachable & null_as_false(col("low") > 0), struct("gain", "channel"))
    )
    gains = join_summary(_explode_segments(scored), effects, _SEGMENT_KEYS).groupBy(
        "referral_id"
    )
    gains = gains.agg(
        *alias_columns(**estimates, best=best, unaided_excess=avg("unaided_excess"))
    )
    baseline_prob = least(
        greatest(col("score") + null_as_zero("unaided_excess"), lit(0.0)), lit(1.0)
    )
    return scored.join(gains, "referral_id", "left").select(
        *scored.columns,
        baseline_prob.alias("chance_without_contact"),
        *estimates,
        *alias_columns(
            channel=coalesce("best.channel", lit(NO_CONTACT)),
            gain=null_as_zero("best.gain"),
        ),
        greatest(*(f"{channel}_gain" for channel in CONTACT_STATUSES)).alias(
            "estimated_gain"
        ),
        greatest(*(f"can_{channel}" for channel in CONTACT_STATUSES)).alias(
            "reachable"
        ),
    )


def outreach_gain_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Rank unscheduled referrals by the estimated uplift in booking probability from a call or a text message.

    A channel has no estimate if it cannot reach the patient or has too few samples. ``channel`` is ``none`` and
    ``gain`` is 0 unless some channel's confidence interval lies entirely above zero. Referrals are ranked by
    ``estimated_gain``, the highest point estimate regardless of significance, with unreachable patients last. Ties are
    broken by lowest booking probability without contact. The quality report gives the uplift of the recommendations
    over the holdout period.
    """
    db = open_warehouse(spark, source)
    examples = materialize(outreach_examples(db, settings), "outreach-examples")
    is_outcome_known = days_between("entry_day", settings.run_date) >= BOOKING_DAYS
    is_train = col("entry_day") < training.get_holdout_start_date(settings)
    store = training.ModelStore(spark, output)
    model = store.save(
        training.fit_classifier(examples.filter(is_train), col("booked"))
    )
    scored = materialize(training.with_score(model, examples), "booking-chances")
    effects = store.save_weights(
        estimate_effects(_with_known_contact(scored.filter(is_train)))
    )

    holdout = recommend_channel(
        effects, _with_known_contact(scored.filter(is_outcome_known & ~is_train))
    )
    is_recommended = col("channel") != NO_CONTACT
    uplift, std_error = _treatment_effect(
        col("contact") == col("channel"), is_recommended
    )
    counts = alias_columns(
        held_out_rows=count("*"), advised_rows=count_if(is_recommended)
    )
    store.publish(
        holdout.agg(
            *counts, *alias_columns(uplift=uplift, uplift_standard_error=std_error)
        )
    )

    unscheduled = semi_join(
        scored, get_unscheduled_pairs(db, settings), "referral_id", unique=True
    )
    recommendations = recommend_channel(
        effects, materialize(unscheduled, "waiting-referrals")
    )
    output_cols = [
        "referral_id",
        "patient_id",
        "department_id",
        *recommendations.columns[len(scored.columns) :],
    ]
    queue = materialize(
        recommendations.select(*output_cols, lit(1).alias("queue")), "gains"
    )
    order_by = [
        desc("reachable"),
        desc(null_as_zero("estimated_gain")),
        "chance_without_contact",
        "referral_id",
    ]
    return with_row_number(queue, ["queue"], order_by, "gain_rank").drop("queue")
