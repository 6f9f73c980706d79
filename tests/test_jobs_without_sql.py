"""Tests for jobs that use iterative convergence, approximation or sampling, or cannot be expressed in DuckDB."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from carequeue.linkage.patients import similar_patient_records
from carequeue.reports.network import provider_referral_rank
from carequeue.reports.outreach import worklist_review_sample
from carequeue.reports.volumes import (
    approx_referred_patients,
    combine_patient_summaries,
    patient_summaries,
)
from carequeue.sources.tables import StoredTable
from tests.brute_force import edit_distance, compute_exact_page_rank
from tests.comparing import assert_same_rows, get_data_dir, run_query


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_data_dir("sf0.01")


def test_similar_patient_records_match_brute_force(either, folder, awkward):
    patients_by_birth_date = defaultdict(list)
    patients_query = "SELECT pat_id, birth_date::DATE, pat_first_name, pat_last_name, zip FROM patient ORDER BY 1"
    for pat_id, birth_date, *names, zip_code in run_query(folder, patients_query):
        names = [(name or "").strip(" ").lower() for name in names]
        if birth_date and all(names):
            patients_by_birth_date[birth_date].append(
                (pat_id, " ".join(names), zip_code)
            )
    expected = [
        (
            id_a,
            id_b,
            birth_date,
            distance,
            None not in (zip_a, zip_b) and zip_a[:5] == zip_b[:5],
        )
        for birth_date, group in patients_by_birth_date.items()
        for (id_a, name_a, zip_a), (id_b, name_b, zip_b) in combinations(group, 2)
        if (distance := edit_distance(name_a, name_b)) <= 2
    ]
    assert {pair[3] for pair in expected} >= (
        {0, 1, 2} if folder == awkward else {0, 1}
    )
    assert_same_rows(similar_patient_records(either, folder).collect(), expected)


def test_provider_scores_approximate_exact_page_rank(spark, folder):
    edges_query = """-- uses: linked_pairs
        SELECT authrzing_prov_id, referral_prov_id, count(DISTINCT referral_id)
        FROM referral JOIN linked_pairs USING (referral_id) JOIN order_proc ON order_proc_id = order_id
        WHERE authrzing_prov_id <> referral_prov_id GROUP BY ALL"""
    weights, sent, received = {}, Counter(), Counter()
    for source, target, weight in run_query(folder, edges_query):
        weights[source, target] = weight
        sent[source] += weight
        received[target] += weight
    providers = provider_referral_rank(spark, folder).collect()
    assert {row.provider_id: row.score for row in providers} == pytest.approx(
        compute_exact_page_rank(weights), rel=1e-3
    )
    assert all(
        (row.sent, row.received) == (sent[row.provider_id], received[row.provider_id])
        for row in providers
    )
    assert sum(row.score for row in providers) == pytest.approx(1)


def test_approx_patient_counts_are_within_tolerance_and_match_stored_sketches(
    spark, folder, tmp_path
):
    exact_counts_query = """
        SELECT ['month', 'department', '', 'total'][grouping(department, month) + 1], department, month, count(*),
            count(DISTINCT pat_id)
        FROM (
            SELECT pat_id, refd_to_dept_id AS department, date_trunc('month', entry_date)::DATE AS month FROM referral
        )
        GROUP BY ROLLUP (department, month)"""
    estimates = approx_referred_patients(spark, folder, str(tmp_path)).collect()
    expected = {row[:4]: row[4] for row in run_query(folder, exact_counts_query)}
    assert {row[:4]: row[4] for row in estimates} == pytest.approx(
        expected, rel=0.03, abs=1
    )
    assert_same_rows(
        combine_patient_summaries(StoredTable(spark, str(tmp_path)).read()).collect(),
        estimates,
    )


def test_patient_sketch_size_is_bounded(spark):
    columns = [
        "id AS patient_id",
        "1 AS department_id",
        "DATE '2024-01-05' AS entry_date",
    ]
    referrals_df = spark.range(2_000_000).selectExpr(*columns)
    summaries_df = patient_summaries(referrals_df)
    assert len(summaries_df.first().sketch) < 17_000
    assert combine_patient_summaries(summaries_df).first().patients == pytest.approx(
        2_000_000, rel=0.03
    )


def test_review_sample_selects_five_percent_of_worklist_pairs_per_department(
    spark, folder
):
    worklist_query = "-- uses: unscheduled_orders\nSELECT department_id, referral_id, order_id FROM unscheduled_orders"
    pairs = set(run_query(folder, worklist_query))
    department_sizes = Counter(department for department, *_ in pairs)
    sample = worklist_review_sample(spark, folder).collect()
    assert len(
        {(row.department_id, row.referral_id, row.order_id) for row in sample} & pairs
    ) == len(sample)
    expected = [
        (department, draw + 1, size, size / math.ceil(size / 20))
        for department, size in department_sizes.items()
        for draw in range(math.ceil(size / 20))
    ]
    assert_same_rows(
        [(row.department_id, row.draw, row.group_size, row.weight) for row in sample],
        expected,
    )


@pytest.mark.parametrize(
    "job", [similar_patient_records, provider_referral_rank, worklist_review_sample]
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_empty_input_returns_zero_patient_total(spark, empty):
    assert_same_rows(
        approx_referred_patients(spark, empty).collect(), [("total", None, None, 0, 0)]
    )
