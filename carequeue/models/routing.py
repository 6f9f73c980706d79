"""Suggest destination departments for a referral based on historical referrals with the same features.

Each feature is a ``feature``, ``value`` pair: the referral type, an ordered procedure or an ordering department. Each
pair gives a smoothed probability per department, and a department's score is the log of the product of those
probabilities. The model is stored as a table of the log terms, so its size is not limited.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    count_if,
    desc,
    lead,
    lit,
    log1p,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from carequeue.functions.columns import ColumnOrName, column, alias_columns
from carequeue.functions.dates import day
from carequeue.models import training
from carequeue.operators.joins import get_distinct_keys
from carequeue.operators.ranking import top_n_per_key
from carequeue.operators.summaries import explode_rows
from carequeue.plans import records
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, Warehouse, open_warehouse

NUM_CHOICES = 3

_FEATURE_KEYS = ["feature", "value"]
# Constant feature on every referral. It ranks all departments by referral share, so every referral gets suggestions.
_ANY_REFERRAL = "any"
# Additive smoothing: after this many observations, a feature value carries as much weight as the uniform prior.
_SMOOTHING = 10
# Boosts are fixed-point integers (millionths), so summation order cannot affect how departments are ranked.
_FIXED_POINT_SCALE = 10**6
_INITIAL_SEARCH_DEPTH = 8


def routing_examples(db: Warehouse) -> DataFrame:
    """Return one row per referral and distinct feature-value pair."""

    def explode_features(**features: ColumnOrName) -> Column:
        return explode_rows(
            *(
                {"feature": lit(name), "value": column(col).cast("long")}
                for name, col in features.items()
            )
        )

    referrals = records.referrals(db).withColumn("entry_day", day("entry_date"))
    base_cols = ["referral_id", "department_id", "entry_day"]
    referral_features = referrals.select(
        *base_cols, explode_features(type="rfl_type_c", **{_ANY_REFERRAL: lit(0)})
    ).dropna(subset="value")
    order_features = explode_features(
        procedure="procedure_id", origin="authrzing_dept_id"
    )
    orders = records.read_linked_orders(db).select("referral_id", order_features)
    return referral_features.unionByName(
        referrals.select(*base_cols).join(
            get_distinct_keys(orders, *orders.columns), "referral_id"
        )
    )


def fit_routing_weights(examples: DataFrame) -> DataFrame:
    """Compute the ``boost`` for each co-occurring feature value and department, relative to an unseen department.

    ``place`` ranks a feature value's departments by boost, and ``next_boost`` is an upper bound for all lower ranks.
    """
    counts = materialize(
        examples.dropna(subset="department_id")
        .groupBy(*_FEATURE_KEYS, "department_id")
        .count(),
        "clue-counts",
    )
    is_prior = F.col("feature") == _ANY_REFERRAL
    num_departments, num_routed = (
        counts.filter(is_prior).agg(F.count("*"), F.sum("count")).first()
    )
    boost = when(is_prior, F.col("count") / num_routed).otherwise(
        log1p(F.col("count") * num_departments / _SMOOTHING)
    )
    window = Window.partitionBy(*_FEATURE_KEYS).orderBy(desc("boost"), "department_id")
    rank_cols = alias_columns(
        place=row_number().over(window),
        next_boost=lead("boost", default=0).over(window),
    )
    return counts.select(
        *_FEATURE_KEYS, "department_id", ceil(boost * _FIXED_POINT_SCALE).alias("boost")
    ).select("*", *rank_cols)


def score_leading_departments(
    weights: DataFrame, features: DataFrame, depth: int
) -> DataFrame:
    """Compute each ``profile``'s total ``score`` for the departments in the top ``depth`` of any of its features."""
    candidates = (
        features.join(weights.filter(F.col("place") <= depth), _FEATURE_KEYS)
        .select("profile", "department_id")
        .distinct()
    )
    boosts = candidates.join(features, "profile").join(
        weights, [*_FEATURE_KEYS, "department_id"]
    )
    return boosts.groupBy("profile", "department_id").agg(F.sum("boost").alias("score"))


def _get_top_departments(weights: DataFrame, features: DataFrame) -> DataFrame:
    """Return the exact top-k departments per profile, using the threshold algorithm of Fagin, Lotem and Naor (2001).

    A department that no feature ranks within the search depth scores at most the sum of the features' next boosts. A
    profile is resolved once its top-k scores exceed that threshold. Unresolved profiles are retried at twice the depth.
    """
    resolved = []
    for depth in (_INITIAL_SEARCH_DEPTH << iteration for iteration in count()):
        scores = score_leading_departments(weights, features, depth)
        top_k = top_n_per_key(
            scores, ["profile"], [desc("score"), "department_id"], NUM_CHOICES, "choice"
        )
        top_k = materialize(top_k, "best-departments")
        bounds = (
            features.join(weights.filter(F.col("place") == depth), _FEATURE_KEYS)
            .groupBy("profile")
            .sum("next_boost")
        )
        kth_best = top_k.filter(F.col("choice") == NUM_CHOICES).join(
            bounds.toDF("profile", "bound"), "profile"
        )
        features = materialize(
            features.join(
                kth_best.filter(F.col("score") <= F.col("bound")),
                "profile",
                "left_semi",
            ),
            "clues",
        )
        resolved.append(top_k.join(features, "profile", "left_anti"))
        if features.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved)


def suggest_departments(weights: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the top departments for each referral in ``routing_examples``, scoring each distinct feature set once."""
    profile_hash = struct(
        *(bit_xor(xxhash64(lit(seed), *_FEATURE_KEYS)) for seed in range(2))
    )
    referrals = examples.groupBy("referral_id").agg(
        *alias_columns(
            actual_department_id=F.max("department_id"), profile=profile_hash
        )
    )
    referrals = materialize(referrals, "profiles")
    features = materialize(
        examples.join(referrals, "referral_id")
        .select("profile", *_FEATURE_KEYS)
        .distinct(),
        "clues",
    )
    suggestions = referrals.join(_get_top_departments(weights, features), "profile")
    choice_cols = alias_columns(
        choice="choice", suggested_department_id="department_id"
    )
    return suggestions.select("referral_id", *choice_cols, "actual_department_id")


def referral_destination_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Train on earlier referrals and suggest three departments for each referral from the last six months."""
    examples = materialize(
        routing_examples(open_warehouse(spark, source)), "routing-examples"
    )
    is_train = F.col("entry_day") < training.get_holdout_start_date(settings)
    store = training.ModelStore(spark, output)
    weights = store.save_weights(fit_routing_weights(examples.filter(is_train)))
    suggestions = materialize(
        suggest_departments(weights, examples.filter(~is_train)), "suggestions"
    )

    num_routed = count_if(F.col("choice") == 1)
    num_hits = count_if(
        F.col("suggested_department_id") == F.col("actual_department_id")
    )
    labeled = suggestions.dropna(subset="actual_department_id")
    store.publish(
        labeled.agg(
            *alias_columns(
                held_out_rows=num_routed,
                share_suggested=try_divide(num_hits, num_routed),
            )
        )
    )
    return suggestions
