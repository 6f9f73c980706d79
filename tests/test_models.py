"""Tests for model accuracy on the holdout period and for data leakage from that period."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from datetime import date, timedelta
from itertools import product
from statistics import mean, median

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, pmod, when, year

from carequeue import Warehouse
from carequeue.models import routing, training
from carequeue.models.attendance import attendance_examples, no_show_model
from carequeue.models.bookings import (
    appointment_wait_model,
    booking_examples,
    booking_propensity_model,
)
from carequeue.models.forecast import referral_volume_forecast
from carequeue.models.outreach import outreach_gain_model
from carequeue.models.routing import (
    referral_destination_model,
    routing_examples,
    score_leading_departments,
    suggest_departments,
)
from carequeue.models.training import ModelStore, with_score
from carequeue.sources.stages import StageStore
from tests.brute_force import area_under_roc
from tests.building import parse_timestamp, write_source_tables
from tests.comparing import assert_same_rows, get_data_dir, run_query

MODELS = [
    booking_propensity_model,
    no_show_model,
    appointment_wait_model,
    referral_volume_forecast,
    referral_destination_model,
    outreach_gain_model,
]


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module", autouse=True)
def predictions(pool, spark, folder, awkward, empty) -> Callable[[Callable, str], list]:
    """Fit every model on every dataset concurrently and return a function that fetches a run's predictions."""

    def predict(model: Callable, data_dir: str) -> list:
        return model(spark, data_dir).collect()

    futures = {
        args: pool.submit(predict, *args)
        for args in product(MODELS, (folder, awkward, empty))
    }
    return lambda model, data_dir: futures[model, data_dir].result()


def test_booking_scores_are_accurate_and_match_saved_model(spark, folder, tmp_path):
    labels_sql = """-- uses: referrals_with_bookings
        SELECT referral_id, coalesce(first_booked_at::DATE <= entry_date::DATE + 30, false), entry_date < '2024-06-01'
        FROM referrals_with_bookings WHERE entry_date >= '2024-01-01'"""
    expected = run_query(folder, labels_sql)
    rows = booking_propensity_model(spark, folder, output=str(tmp_path)).collect()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in expected])

    mature_ids = {referral_id for referral_id, _, is_mature in expected if is_mature}
    labeled_scores = [row[1:] for row in rows if row.referral_id in mature_ids]
    assert area_under_roc(labeled_scores) >= 0.68
    assert abs(mean(score - booked for booked, score in labeled_scores)) <= 0.07

    store = ModelStore(spark, str(tmp_path))
    assert store.quality()["area_under_roc"] == pytest.approx(
        area_under_roc(labeled_scores), abs=0.002
    )
    rescored_df = with_score(
        store.model(), booking_examples(Warehouse.from_folder(spark, folder))
    )
    rescored_df = rescored_df.filter("entry_day >= '2024-01-01'").select(
        "referral_id", "booked_30", "score"
    )
    assert_same_rows(rescored_df.collect(), rows)


def test_no_show_scores_meet_auc_and_calibration_thresholds(predictions, folder):
    labels_sql = """-- uses: current_versions
        SELECT pat_enc_csn_id, appt_status_c = 4
        FROM current_versions WHERE appt_status_c IN (2, 4) AND contact_date >= '2024-01-01'"""
    rows = predictions(no_show_model, folder)
    assert_same_rows([row[:2] for row in rows], run_query(folder, labels_sql))
    assert area_under_roc([row[1:] for row in rows]) >= 0.67
    assert abs(mean(row.score - row.no_show for row in rows)) <= 0.05


def test_holdout_labels_do_not_leak_into_no_show_features(spark, awkward):
    db = Warehouse.from_folder(spark, awkward)
    status = col("appt_status_c")
    original_df = (
        db.table("sched_appt")
        .filter(status.isin(2, 4))
        .dropDuplicates(["pat_enc_csn_id"])
    )
    flipped_df = original_df.withColumn(
        "appt_status_c",
        when(year("contact_date") >= 2024, 6 - status).otherwise(status),
    )
    feature_dfs = [
        attendance_examples(db.replacing(sched_appt=df), date(2024, 1, 1))
        for df in (original_df, flipped_df)
    ]
    assert_same_rows(*(df.drop("no_show").collect() for df in feature_dfs))


def test_wait_predictions_beat_median_baseline(predictions, folder):
    waits_sql = """-- uses: referral_waits
        SELECT referral_id, wait_days FROM referral_waits WHERE entry_date {} '2024-01-01'"""
    median_wait = median(wait for _, wait in run_query(folder, waits_sql.format("<")))
    rows = predictions(appointment_wait_model, folder)
    assert_same_rows(
        [row[:2] for row in rows], run_query(folder, waits_sql.format(">="))
    )
    errors = [
        (abs(row.wait_days - row.predicted_days), abs(row.wait_days - median_wait))
        for row in rows
    ]
    assert sum(error for error, _ in errors) <= 0.85 * sum(error for _, error in errors)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, predictions, folder
):
    counts_sql = """
        SELECT refd_to_loc_pos_id, entry_date::DATE, count(*) FROM referral WHERE entry_date NOT NULL GROUP BY ALL"""
    daily_counts = defaultdict(
        int, {(site, day): count for site, day, count in run_query(folder, counts_sql)}
    )
    sites = {
        site
        for site, day in daily_counts
        if site is not None and day < date(2024, 6, 3)
    }
    days = [date(2024, 6, 3) + timedelta(n) for n in range(28)]

    rows = predictions(referral_volume_forecast, folder)
    assert_same_rows(
        [row[:3] for row in rows],
        [(site, day, daily_counts[site, day]) for site in sites for day in days],
    )
    baseline = [
        daily_counts[
            row.location_id, date(2024, 5, 27) + timedelta(row.forecast_day.weekday())
        ]
        for row in rows
    ]
    actuals = [row.actual for row in rows]
    assert math.dist([row.forecast for row in rows], actuals) <= 0.95 * math.dist(
        baseline, actuals
    )

    db = Warehouse.from_folder(spark, folder)
    train_df = db.table("referral").filter("entry_date < '2024-06-03'")
    train_only_forecast_df = referral_volume_forecast(
        spark, db.replacing(referral=train_df)
    )
    assert {
        row[:2]: row.forecast for row in train_only_forecast_df.collect()
    } == pytest.approx({row[:2]: row.forecast for row in rows})


def test_department_suggestions_meet_top_3_accuracy_threshold(predictions, folder):
    holdout = run_query(
        folder,
        "SELECT referral_id, refd_to_dept_id FROM referral WHERE entry_date >= '2024-01-01'",
    )
    train_departments = set(
        run_query(
            folder,
            "SELECT refd_to_dept_id FROM referral WHERE entry_date < '2024-01-01'",
        )
    ) - {(None,)}
    rows = predictions(referral_destination_model, folder)
    expected = [
        (referral_id, choice, department)
        for referral_id, department in holdout
        for choice in (1, 2, 3)
    ]
    assert_same_rows(
        [(row.referral_id, row.choice, row.actual_department_id) for row in rows],
        expected,
    )
    suggested = {(row.referral_id, row.suggested_department_id) for row in rows}
    assert (
        len(suggested) == len(rows)
        and {(department,) for _, department in suggested} <= train_departments
    )
    assert mean(pair in suggested for pair in holdout if pair[1] is not None) >= 0.45


@pytest.mark.parametrize("is_sample", [False, True])
def test_department_suggestions_match_brute_force_scoring(
    spark, awkward, tmp_path, is_sample
):
    data_dir = get_data_dir("sf0.01") if is_sample else awkward
    referral_destination_model(spark, data_dir, output=str(tmp_path))
    weights_df = ModelStore(spark, str(tmp_path)).weights()
    examples_df = routing_examples(Warehouse.from_folder(spark, data_dir))
    boosts = {
        (row.feature, row.value, row.department_id): row.boost
        for row in weights_df.collect()
    }
    departments_sql = "SELECT DISTINCT refd_to_dept_id FROM referral WHERE entry_date < '2024-01-01' AND refd_to_dept_id NOT NULL"
    departments = [department for department, in run_query(data_dir, departments_sql)]
    features = defaultdict(list)
    for row in examples_df.collect():
        features[row.referral_id].append((row.feature, row.value))

    def get_top_departments(referral_id: int) -> list[int]:
        def score(department: int) -> int:
            return sum(
                boosts.get((*feature, department), 0)
                for feature in features[referral_id]
            )

        return sorted(
            departments, key=lambda department: (-score(department), department)
        )[:3]

    expected = [
        (referral_id, *choice)
        for referral_id in features
        for choice in enumerate(get_top_departments(referral_id), 1)
    ]
    assert_same_rows(
        [row[:3] for row in suggest_departments(weights_df, examples_df).collect()],
        expected,
    )


def test_routing_prunes_most_candidate_departments(spark, folder, monkeypatch):
    session, scored_pairs = spark.newSession(), set()

    def score_and_record(weights, features, depth):
        scores_df = score_leading_departments(weights, features, depth)
        if features.sparkSession is session:
            scored_pairs.update(row[:2] for row in scores_df.collect())
        return scores_df

    monkeypatch.setattr(routing, "score_leading_departments", score_and_record)
    referral_destination_model(session, folder)
    profiles, departments = map(set, zip(*scored_pairs))
    assert len(scored_pairs) <= 0.25 * len(profiles) * len(departments)


def test_outreach_ranks_each_worklist_referral_once(predictions, folder):
    expected = run_query(
        folder,
        "-- uses: unscheduled_orders\nSELECT DISTINCT referral_id FROM unscheduled_orders",
    )
    assert_same_rows(
        [row[:1] for row in predictions(outreach_gain_model, folder)], expected
    )


def test_outreach_ranks_by_estimated_gain_with_unreachable_patients_last(
    predictions, folder
):
    rows = sorted(
        predictions(outreach_gain_model, folder), key=lambda row: row.gain_rank
    )
    sort_keys = [(row.reachable, row.estimated_gain or 0) for row in rows]
    assert (
        sort_keys == sorted(sort_keys, reverse=True)
        and sort_keys[0] > (True, 0)
        and not rows[-1].reachable
    )


def test_outreach_recovers_uplift_per_channel(spark, tmp_path):
    # Synthetic history with a 30% baseline booking rate, rising to 70% when a patient who opted in to SMS gets a text
    # or any other patient gets a call.
    contacts = [
        dict(other_communic_c=1, contact_priority=1, other_communic_num="555-0101")
    ]
    status_names = {1: "Ready", 2: "Called 1x", 3: "1st Txt Msg"}
    tables = defaultdict(
        list,
        patient=[
            dict(pat_id=n, pat_living_stat_c=1, send_sms_yn="NY"[n], contacts=contacts)
            for n in (0, 1)
        ],
        order_proc=[
            dict(order_proc_id=1, proc_id=1, order_type_c=5, order_class_c="5")
        ],
        master_file=[dict(record_id=1, kind="procedure", proc_cat_id="1")],
        code_name=[
            dict(code_set="sched_status_c", code=code, name=name)
            for code, name in status_names.items()
        ],
    )
    for referral_id in range(3000):
        patient_id = referral_id % 2
        status = referral_id // 2 % 3 + 1
        entry_date = parse_timestamp(
            "2023-10-01" if referral_id < 2400 else "2024-02-01"
        )
        tables["referral"].append(
            dict(
                referral_id=referral_id,
                pat_id=patient_id,
                sched_status_c=status,
                entry_date=entry_date,
            )
        )
        tables["referral_link"].append(
            dict(referral_id=referral_id, kind="order", order_id=1)
        )
        if referral_id // 6 % 10 < (7 if status == 2 + patient_id else 3):
            tables["sched_appt"].append(
                dict(
                    pat_enc_csn_id=referral_id,
                    referral_id=referral_id,
                    contact_date=entry_date,
                )
            )

    ranked_df = outreach_gain_model(
        spark, write_source_tables(tmp_path, tables), output=f"{tmp_path}/model"
    )
    rows = ranked_df.orderBy("gain_rank").collect()
    assert [row.gain_rank for row in rows] == list(range(1, 701))
    assert [row.gain for row in rows] == sorted(
        (row.gain for row in rows), reverse=True
    )
    recommendations = {
        (row.patient_id, row.channel, row.sms_gain is None) for row in rows
    }
    assert recommendations == {(0, "call", True), (1, "sms", False)}
    assert all(
        abs(row.gain - 0.4) < 0.08 and abs(row.chance_without_contact - 0.3) < 0.05
        for row in rows
    )
    assert all(
        0 < row[f"{row.channel}_gain_low"] < 0.4 < row[f"{row.channel}_gain_high"]
        for row in rows
    )
    assert ModelStore(spark, f"{tmp_path}/model").quality()["uplift"] == pytest.approx(
        0.4, abs=0.03
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_outreach_rarely_recommends_contact_for_placebo_treatment(spark, folder, seed):
    db = Warehouse.from_folder(spark, folder)
    codes_sql = "SELECT min(code) FROM code_name WHERE code_set = 'sched_status_c' AND name IN {} GROUP BY name"
    codes = [
        code
        for code, in run_query(folder, codes_sql.format(("Called 1x", "1st Txt Msg")))
    ]
    random_status = get(lit(codes), pmod(F.hash("referral_id", lit(seed)), lit(8)))
    referrals_df = db.table("referral").withColumn(
        "sched_status_c", coalesce(random_status, lit(1))
    )
    rows = outreach_gain_model(spark, db.replacing(referral=referrals_df)).collect()
    assert (
        mean(row.call_gain is not None for row in rows) > 0.5
        and mean(row.channel != "none" for row in rows) < 0.02
    )


def test_classifier_fits_one_weight_per_category_and_reports_non_convergence(
    spark, tmp_path, monkeypatch
):
    examples_df = spark.range(60_000).select(
        (col("id") % 20_000).cast("string").alias("feature_code")
    )
    label = F.hash("feature_code") > 0
    model = training.fit_classifier(examples_df, label)
    assert (
        with_score(model, examples_df).filter((col("score") > 0.5) != label).isEmpty()
    )

    def is_reported_converged() -> bool:
        store = ModelStore(spark, str(tmp_path))
        store.save(model)
        store.publish(spark.range(1))
        return store.quality()["converged"]

    assert is_reported_converged()
    monkeypatch.setattr(
        LogisticRegressionModel, "getMaxIter", lambda self: self.summary.totalIterations
    )
    assert not is_reported_converged()


def test_newly_fitted_model_scores_in_session_with_stored_stage(spark, tmp_path):
    session = spark.newSession()
    examples_df = StageStore(session, str(tmp_path)).put(
        "examples", session.range(-20, 20).toDF("feature_number")
    )
    model = training.fit_classifier(examples_df, col("feature_number") >= 0)
    scores = [score for _, score in sorted(with_score(model, examples_df).collect())]
    assert (
        scores == sorted(scores)
        and scores[0] < 0.5 < scores[-1]
        and model.stages[-1].hasSummary
    )


@pytest.mark.parametrize("model", MODELS)
def test_null_and_unseen_inputs_produce_valid_predictions(predictions, awkward, model):
    upper_bounds = {
        "score": 1,
        "gain": 1,
        "predicted_days": 1e6,
        "forecast": 1e6,
        "suggested_department_id": 1e6,
    }
    rows = predictions(model, awkward)
    [prediction_col] = upper_bounds.keys() & rows[0].asDict().keys()
    assert all(0 <= row[prediction_col] <= upper_bounds[prediction_col] for row in rows)


@pytest.mark.parametrize("model", MODELS)
def test_empty_tables_produce_no_predictions(predictions, empty, model):
    assert predictions(model, empty) == []
