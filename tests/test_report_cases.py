"""Tests for audits and reports on synthetic cases small enough to verify by hand."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest

from carequeue.audits.parity import differences
from carequeue.audits.worklist import stale_scheduling_statuses
from carequeue.linkage.bookings import unlinked_booking_matches
from carequeue.linkage.patients import listed_duplicate_patients
from carequeue.plans.appointments import CANCELLED, COMPLETED, NO_SHOW, SCHEDULED
from carequeue.reports.backlog import backlog_in_weeks_of_work
from carequeue.reports.bookings import rebooking_after_missed_visits
from carequeue.reports.insurance import uninsured_upcoming_appointments
from carequeue.settings import DEFAULTS
from carequeue.sources.schemas import SourceError
from carequeue.steps.filters import orders_without_optional_types
from tests.building import parse_timestamp, create_dataframe, write_source_tables
from tests.comparing import assert_same_rows

READY, ALL_SCHEDULED = 1, 2


def referral(
    number: int,
    patient: int = 1,
    department: int = 1,
    entered: str = "2024-06-01",
    status: int = READY,
):
    return dict(
        referral_id=number,
        pat_id=patient,
        refd_to_dept_id=department,
        entry_date=parse_timestamp(entered),
        sched_status_c=status,
    )


def make_visit(
    number: int,
    referral_id: int | None,
    status: int,
    contact_date: str,
    made: str = "",
    updated: str = "",
    **extra_fields,
) -> dict:
    date_strings = dict(
        contact_date=contact_date, appt_made_dttm=made, update_dttm=updated
    )
    timestamps = {
        name: parse_timestamp(f"2024-{day}")
        for name, day in date_strings.items()
        if day
    }
    return dict(
        pat_enc_csn_id=number,
        referral_id=referral_id,
        appt_status_c=status,
        **timestamps,
        **extra_fields,
    )


def site(output_dir, referrals: list[dict] = (), **overrides: list[dict]) -> str:
    """Write source tables in which each referral has one in-scope order and, by default, a living patient."""
    status_names = {READY: "Ready", ALL_SCHEDULED: "All Visits Scheduled"}
    default_tables = {
        "referral": list(referrals),
        "referral_link": [
            dict(referral_id=row["referral_id"], kind="order", order_id=1)
            for row in referrals
        ],
        "patient": [
            dict(pat_id=patient_id, pat_living_stat_c=1) for patient_id in range(5)
        ],
        "order_proc": [
            dict(order_proc_id=1, proc_id=1, order_type_c=5, order_class_c="5")
        ],
        "master_file": [dict(record_id=1, kind="procedure", proc_cat_id="1")],
        "code_name": [
            dict(code_set="sched_status_c", code=code, name=name)
            for code, name in status_names.items()
        ],
    }
    return write_source_tables(output_dir, default_tables | overrides)


def test_rebooking_counts_only_bookings_made_after_no_show_or_cancellation(
    spark, tmp_path
):
    visits = [
        # Two series booked in advance: one with a no-show on the last visit, the other on the first.
        make_visit(1, 1, COMPLETED, "02-01", made="01-02"),
        make_visit(2, 1, NO_SHOW, "03-01", made="01-01"),
        make_visit(3, 2, NO_SHOW, "02-01", made="01-01"),
        make_visit(4, 2, SCHEDULED, "03-01", made="01-02"),
        # Cancelled well in advance and immediately rebooked for an earlier date.
        make_visit(5, 3, SCHEDULED, "04-01", made="01-01", updated="01-01"),
        make_visit(5, 3, CANCELLED, "04-01", made="01-01", updated="01-10"),
        make_visit(6, 3, COMPLETED, "02-01", made="01-10"),
        # No-shows with a null booking timestamp, one of which is rebooked.
        make_visit(7, 4, NO_SHOW, "02-01"),
        make_visit(8, 5, NO_SHOW, "02-01"),
        make_visit(9, 5, SCHEDULED, "08-01", made="02-02"),
        make_visit(10, 6, COMPLETED, "02-01", made="01-01"),
    ]
    data_dir = site(
        tmp_path,
        [
            referral(referral_id, department=min(referral_id, 4))
            for referral_id in range(1, 7)
        ],
        sched_appt=visits,
    )
    expected = [
        (1, 1, 0, 0, 0.0),
        (2, 1, 0, 1, 0.0),
        (3, 1, 1, 0, 1.0),
        (4, 2, 1, 0, 0.5),
    ]
    assert_same_rows(rebooking_after_missed_visits(spark, data_dir).collect(), expected)


def test_upcoming_visit_is_uninsured_from_day_after_coverage_ends(spark, tmp_path):
    visit_dates = {1: "07-31 15:00", 2: "08-01", 3: "06-30"}
    visits = [
        make_visit(visit_id, None, SCHEDULED, day, pat_id=1 + visit_id // 3)
        for visit_id, day in visit_dates.items()
    ]
    visits += [
        make_visit(4, None, CANCELLED, "08-01", pat_id=1),
        make_visit(5, None, SCHEDULED, "08-01"),
    ]
    coverage = dict(
        coverage_id=1,
        pat_id=1,
        mem_eff_from_date=parse_timestamp("2024-01-01"),
        mem_eff_to_date=parse_timestamp("2024-07-31"),
    )
    result_df = uninsured_upcoming_appointments(
        spark, site(tmp_path, sched_appt=visits, coverage_member=[coverage])
    )
    assert_same_rows(
        result_df.select("appointment_id", "finding").collect(),
        [(2, "uninsured"), (5, "unknown_patient")],
    )


def test_status_is_stale_without_matching_current_appointment_version(spark, tmp_path):
    referrals = [
        referral(referral_id, status=ALL_SCHEDULED) for referral_id in (1, 2, 3)
    ]
    referrals += [
        referral(4),
        referral(5, entered="2023-06-30", status=ALL_SCHEDULED),
        referral(6, 9, status=2),
    ]
    visits = [
        make_visit(1, 1, SCHEDULED, "08-01"),
        make_visit(2, 2, SCHEDULED, "08-01", updated="06-02"),
    ]
    visits += [make_visit(2, 2, CANCELLED, "08-01", updated="06-03")]
    result_df = stale_scheduling_statuses(
        spark, site(tmp_path, referrals, sched_appt=visits)
    )
    assert_same_rows(
        result_df.collect(),
        [(referral_id, 1, 1, "All Visits Scheduled", 29) for referral_id in (2, 3)],
    )


def test_worklist_order_is_flagged_when_duplicate_patient_record_is_deceased(
    spark, tmp_path
):
    records = [
        ("900-00-0001", 1),
        ("900 00 0001", 2),
        ("900-00-0002", 1),
        ("900000002", 1),
        *[("000-00-0000", 1)] * 2,
    ]
    patients = [
        dict(pat_id=n, ssn=ssn, pat_living_stat_c=status)
        for n, (ssn, status) in enumerate(records, 1)
    ]
    data_dir = site(tmp_path, [referral(n, n) for n in (1, 2, 4, 5)], patient=patients)
    expected = [(1, 1, 1, 1, 2, True), (4, 1, 4, 3, 2, False)]
    assert_same_rows(listed_duplicate_patients(spark, data_dir).collect(), expected)


def test_weeks_of_work_is_backlog_divided_by_recent_booking_rate(spark, tmp_path):
    referrals = [
        *map(referral, (1, 2, 3, 4)),
        referral(5, entered="2024-06-17"),
        referral(6, department=2),
    ]
    visits = [
        make_visit(1, 1, SCHEDULED, "08-01", made="06-17"),
        make_visit(2, 2, SCHEDULED, "08-01", made="06-16"),
    ]
    result_df = backlog_in_weeks_of_work(
        spark, site(tmp_path, referrals, sched_appt=visits), weeks=2
    )
    assert_same_rows(
        result_df.collect(), [(1, 3, 0.5, 0.5, 6.0), (2, 1, 0.0, 0.0, None)]
    )


def test_order_type_filter_uses_configured_exclusions(spark, tmp_path):
    code_names = [
        dict(code_set="order_type_c", code=code, name=name)
        for code, name in enumerate(["Audiology", "Imaging"])
    ]
    orders = [dict(order_proc_id=code, order_type_c=code) for code in range(3)]
    data_dir = site(tmp_path, order_proc=orders, code_name=code_names)
    assert orders_without_optional_types(spark, data_dir).collect() == [(1, "Imaging")]
    settings = replace(DEFAULTS, excluded_order_type_names=("Imaging",))
    assert orders_without_optional_types(spark, data_dir, settings).collect() == [
        (0, "Audiology")
    ]


def test_unlinked_booking_matches_equal_sequential_greedy_assignment(either, tmp_path):
    rng = random.Random(3)

    def generate_event() -> tuple:
        day = date(2024, 3, 1) + timedelta(rng.randrange(12))
        return rng.choice([0, 0, 1, 2, 3]), rng.choice([1, 1, 2, None]), day

    entries, bookings = (
        {n: generate_event() for n in range(size)} for size in (110, 90)
    )
    referrals = [
        referral(n, *join_key, f"{day} {23 - n % 24:02}:00")
        for n, (*join_key, day) in entries.items()
    ]
    visits = [
        make_visit(
            n + 100 * variant,
            referral_id,
            status,
            f"{day:%m-%d} {23 - n % 24:02}:00",
            pat_id=patient,
            department_id=department,
        )
        for n, (patient, department, day) in bookings.items()
        for variant, (referral_id, status) in enumerate(
            [([None, 999][n % 2], SCHEDULED), (None, CANCELLED), (500, COMPLETED)]
        )
    ]
    data_dir = site(tmp_path, [*referrals, referral(500)], sched_appt=visits * 2)

    expected, assigned = [], set()
    for referral_id, (*join_key, entry_date) in sorted(
        entries.items(), key=lambda entry: (entry[1][2], entry[0])
    ):
        candidates = {
            (day, n)
            for n, (*booking_key, day) in bookings.items()
            if booking_key == join_key and join_key[1] and day >= entry_date
        }
        if candidates - assigned:
            assigned.add(earliest := min(candidates - assigned))
            expected.append(
                (
                    referral_id,
                    *join_key,
                    earliest[1],
                    earliest[0],
                    (earliest[0] - entry_date).days,
                    len(candidates),
                )
            )
    assert_same_rows(unlinked_booking_matches(either, data_dir).collect(), expected)


EXTRACT_SCHEMA = "referral_id long, order_id long, phone string, seen timestamp_ntz"


def test_extract_diff_reports_every_difference_type(spark):
    early = parse_timestamp("2024-06-01")
    late = parse_timestamp("2024-06-01 00:00:00.000001")
    unchanged = [(1, 1, "a", None), (1, 1, None, early)]
    old = [
        *unchanged,
        (2, 1),
        (4, 1, "a ", early),
        (5, None, None),
        (6, 1, "a", early),
        (6, 1, "b", late),
        (7, 1),
        (7, 1),
    ]
    new = [
        (3, 1),
        (4, 1, "a", late),
        (5, None, ""),
        (6, 1, "a", late),
        (6, 1, "b", early),
        (7, 1),
        *unchanged[::-1],
    ]
    old = create_dataframe(spark, EXTRACT_SCHEMA, old)
    new = create_dataframe(spark, EXTRACT_SCHEMA, new)
    expected = [
        (2, 1, None, "only_old", 1, 0),
        (3, 1, None, "only_new", 0, 1),
        (4, 1, "phone", "values", 1, 1),
        (4, 1, "seen", "values", 1, 1),
        (5, None, "phone", "values", 1, 1),
        (6, 1, None, "rows", 2, 2),
        (7, 1, None, "rows", 2, 1),
    ]
    assert_same_rows(
        differences(old.select(*old.columns[::-1]), new).collect(), expected
    )


def test_extract_diff_raises_on_schema_mismatch(spark):
    with pytest.raises(
        SourceError,
        match="phone is bigint in the old extract, string in the new; seen is missing",
    ):
        differences(
            create_dataframe(spark, "referral_id long, order_id long, phone long", []),
            create_dataframe(spark, EXTRACT_SCHEMA, []),
        )
