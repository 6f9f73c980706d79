"""Test the worklist against hand-computed cases, to catch logic errors shared by the code and the reference SQL.

Each case varies one aspect of a baseline referral. All cases share the same tables, each with its own ID range.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from carequeue import Warehouse, referral_worklist
from carequeue.plans import layouts
from carequeue.plans.staged import StagedExtract
from carequeue.plans.unscheduled import unscheduled_orders
from carequeue.settings import DEFAULTS, OPTIONAL_ORDER_TYPE_NAMES
from carequeue.sources.schemas import ID, MOMENT, SCHEMAS
from tests.building import parse_timestamp, write_source_tables
from tests.comparing import assert_same_rows

(
    PROCEDURE,
    DIAGNOSIS,
    OTHER_DIAGNOSIS,
    PROVIDER,
    PAYOR,
    PLAN,
    WARD,
    CLINIC,
    MAIN_SITE,
    ANNEX,
) = range(1, 11)
IDS_PER_CASE = 100

# A synthetic patient with one referral, order, encounter, diagnosis, billing code and open policy, and no appointment.
DEFAULT_ROWS = {
    "patient": dict(
        pat_id=1,
        pat_living_stat_c=1,
        send_sms_yn="Y",
        races=[dict(line=1, patient_race_c=1)],
        contacts=[
            dict(other_communic_c=1, contact_priority=1, other_communic_num="555-0101")
        ],
    ),
    "referral": dict(
        referral_id=1, pat_id=1, sched_status_c=1, entry_date="2024-06-01 09:00"
    ),
    "order_link": dict(referral_id=1, kind="order", line=1, order_id=1),
    "coverage_link": dict(referral_id=1, kind="coverage", line=1, cvg_id=1),
    "order": dict(
        order_proc_id=1,
        pat_enc_csn_id=1,
        pat_id=1,
        proc_id=PROCEDURE,
        authrzing_prov_id=PROVIDER,
        pat_loc_id=WARD,
        order_type_c=5,
        order_class_c="5",
        ordering_date="2024-06-10 15:00",
    ),
    "encounter": dict(pat_enc_csn_id=1, hsp_account_id=1, department_id=WARD),
    "dx": dict(pat_enc_csn_id=1, dx_id=DIAGNOSIS, primary_dx_yn="Y"),
    "appointment": dict(pat_enc_csn_id=50, referral_id=1, appt_status_c=3),
    "policy": dict(
        coverage_id=1, payor_id=PAYOR, benefit_plan_id=PLAN, subscr_name="Holder"
    ),
    "span": dict(coverage_id=1, pat_id=1, mem_eff_from_date="2024-01-01"),
    "version": dict(proc_id=PROCEDURE, contact_date="2023-01-01", cpt_code="C23"),
    "procedure": dict(
        record_id=PROCEDURE, kind="procedure", proc_cat_id="1", proc_code="P1"
    ),
    "diagnosis": dict(
        record_id=DIAGNOSIS,
        kind="diagnosis",
        current_icd10_list="A10",
        current_icd9_list="009",
    ),
    "other_diagnosis": dict(
        record_id=OTHER_DIAGNOSIS, kind="diagnosis", current_icd10_list="B10"
    ),
    "provider": dict(
        record_id=PROVIDER,
        kind="provider",
        specialties=[dict(line=1, specialty="Heart")],
    ),
    "payor": dict(record_id=PAYOR, kind="payor", name="Mutual"),
    "plan": dict(
        record_id=PLAN, kind="plan", name="Gold", payor_id=PAYOR, city="Claimton"
    ),
    "ward": dict(record_id=WARD, kind="department", rev_loc_id=MAIN_SITE),
    "clinic": dict(record_id=CLINIC, kind="department", rev_loc_id=ANNEX),
    "site": dict(
        record_id=MAIN_SITE,
        kind="location",
        name="Main",
        city="Mainton",
        rpt_grp_six=1,
        rpt_grp_seven=1,
    ),
    "annex": dict(record_id=ANNEX, kind="location", name="Annex", city="Annexton"),
}
TABLE_BY_ROW_TYPE = {
    "patient": "patient",
    "referral": "referral",
    "order_link": "referral_link",
    "coverage_link": "referral_link",
    "order": "order_proc",
    "encounter": "pat_enc",
    "dx": "pat_enc_dx",
    "appointment": "sched_appt",
    "policy": "coverage",
    "span": "coverage_member",
    "version": "proc_history",
}
STATUSES = [
    "Ready",
    "Called 1x",
    "Appointment Canceled",
    "Called 1x  ",
    "CALLED 1X",
    None,
]
CODE_NAMES = {
    "sched_status_c": dict(enumerate(STATUSES, start=1)),
    "order_type_c": {5: "Imaging", 8: "Audiology"},
    "appt_status_c": {3: "Cancelled"},
    "patient_race_c": {1: "First", 2: "Second"},
    "rpt_grp_six": {1: "North"},
    "rpt_grp_seven": {1: "Hill"},
}


def span(start: str | None, end: str | None) -> dict:
    return dict(mem_eff_from_date=start, mem_eff_to_date=end)


def phone(priority: int, number: str) -> dict:
    return dict(
        other_communic_c=1, contact_priority=priority, other_communic_num=number
    )


LISTED, UNLISTED = [{}], []
INSURED = [dict(insurance_1_payor_name="Mutual")]
UNINSURED = [dict.fromkeys(layouts.INSURANCE_COLUMNS)]
CONTACT_DATE_FIELDS = dict(contact_date="2024-06-20")

# Each case is (overrides, expected rows). An override is a dict applied to the default row, or a list with one per row.
CASES = {
    "plain": (
        {},
        [
            dict(
                order_age=20,
                order_date=date(2024, 6, 10),
                referral_entry_date=date(2024, 6, 1),
                patient_opt_out_sms="Y",
                patient_deceased_flag=1,
                patient_mobile_phone="555-0101",
                order_procedure="P1",
                insurance_1_code="Gold",
                insurance_1_member_name="Holder",
                insurance_1_city="Claimton",
                region="North",
                campus="Hill",
            )
        ],
    ),
    "entered on the cut-off day": (
        dict(referral=dict(entry_date="2023-07-01")),
        LISTED,
    ),
    "entered in the future": (dict(referral=dict(entry_date="2025-01-01")), LISTED),
    "entered just before the cut-off": (
        dict(referral=dict(entry_date="2023-06-30 23:59")),
        UNLISTED,
    ),
    "no entry date": (dict(referral=dict(entry_date=None)), UNLISTED),
    "deceased": (dict(patient=dict(pat_living_stat_c=2)), UNLISTED),
    "no living status": (dict(patient=dict(pat_living_stat_c=None)), UNLISTED),
    "no patient": (dict(patient=[]), UNLISTED),
    "already called": (dict(referral=dict(sched_status_c=2)), UNLISTED),
    "status padded": (dict(referral=dict(sched_status_c=4)), UNLISTED),
    "status in capitals": (dict(referral=dict(sched_status_c=5)), LISTED),
    "status without a name": (dict(referral=dict(sched_status_c=6)), UNLISTED),
    "unknown status": (dict(referral=dict(sched_status_c=99)), UNLISTED),
    "no status": (dict(referral=dict(sched_status_c=None)), UNLISTED),
    "status says cancelled": (dict(referral=dict(sched_status_c=3)), LISTED),
    "closed": (dict(referral=dict(close_date="2024-06-02")), LISTED),
    "no order link": (dict(order_link=[]), UNLISTED),
    "repeated links": (dict(order_link=[{}, {}], coverage_link=[{}, {}]), LISTED),
    "two orders": (
        dict(order_link=[{}, dict(order_id=2)], order=[{}, dict(order_proc_id=2)]),
        [{}, {}],
    ),
    "order of another patient": (dict(order=dict(pat_id=2)), LISTED),
    "lab order": (dict(order=dict(order_type_c=7)), UNLISTED),
    "no order type": (dict(order=dict(order_type_c=None)), UNLISTED),
    "audiology": (dict(order=dict(order_type_c=8)), LISTED),
    "excluded class": (dict(order=dict(order_class_c="1 ")), UNLISTED),
    "class with a leading zero": (dict(order=dict(order_class_c="01")), LISTED),
    "no class": (dict(order=dict(order_class_c=None)), UNLISTED),
    "excluded category": (dict(procedure=dict(proc_cat_id="93")), UNLISTED),
    "no category": (dict(procedure=dict(proc_cat_id=None)), UNLISTED),
    "unknown procedure": (dict(procedure=[]), UNLISTED),
    "expires on the run date": (
        dict(order=dict(standing_exp_date="2024-06-30")),
        LISTED,
    ),
    "expired the night before": (
        dict(order=dict(standing_exp_date="2024-06-29 23:59")),
        UNLISTED,
    ),
    "future order": (
        dict(order=dict(ordering_date="2024-07-02")),
        [dict(order_age=-2)],
    ),
    "dated cancellation": (dict(appointment=CONTACT_DATE_FIELDS), UNLISTED),
    "dated and undated appointment": (
        dict(appointment=[CONTACT_DATE_FIELDS, dict(pat_enc_csn_id=51)]),
        [
            dict(
                appointment_id=51, appointment_date=None, appointment_status="Cancelled"
            )
        ],
    ),
    "two undated appointments": (
        dict(appointment=[{}, dict(pat_enc_csn_id=51)]),
        [dict(appointment_id=50), dict(appointment_id=51)],
    ),
    "two diagnoses": (
        dict(dx=[{}, dict(dx_id=OTHER_DIAGNOSIS)]),
        [dict(dx_code="A10"), dict(dx_code="B10")],
    ),
    "two diagnoses that read alike": (
        dict(
            dx=[{}, dict(dx_id=OTHER_DIAGNOSIS)],
            other_diagnosis=dict(current_icd10_list="A10"),
        ),
        [dict(dx_code="A10")],
    ),
    "repeated diagnosis": (dict(dx=[{}, {}]), [dict(dx_code="A10")]),
    "no primary diagnosis": (dict(dx=dict(primary_dx_yn="N")), [dict(dx_code=None)]),
    "unknown encounter": (
        dict(encounter=[]),
        [dict(dx_code=None, encounter_csn_id=1, account_number=None)],
    ),
    "no newer code": (
        dict(diagnosis=dict(current_icd10_list=None)),
        [dict(dx_code="009")],
    ),
    "empty newer code": (
        dict(diagnosis=dict(current_icd10_list="")),
        [dict(dx_code="")],
    ),
    "future billing code": (
        dict(
            version=[
                {},
                dict(contact_date="2025-01-01", cpt_code="C25"),
                dict(contact_date=None, cpt_code="C00"),
            ]
        ),
        [dict(cpt_code="C25")],
    ),
    "only second lines": (
        dict(
            coverage_link=dict(line=2),
            patient=dict(races=[dict(line=2, patient_race_c=2)]),
            provider=dict(specialties=[dict(line=2, specialty="Heart")]),
        ),
        [
            dict(
                insurance_1_code=None,
                patient_primary_race=None,
                ordering_provider_specialty=None,
            )
        ],
    ),
    "second-choice phone": (
        dict(patient=dict(contacts=[phone(2, "555-0102")])),
        [dict(patient_mobile_phone=None)],
    ),
    "two phones": (
        dict(patient=dict(contacts=[phone(1, "555-0101"), phone(1, "555-0102")])),
        [dict(patient_mobile_phone="555-0101"), dict(patient_mobile_phone="555-0102")],
    ),
    "insured for the order's midnight only": (
        dict(span=span("2024-06-10", "2024-06-10")),
        INSURED,
    ),
    "insured from that morning": (dict(span=span("2024-06-10 08:00", None)), UNINSURED),
    "span without a start": (dict(span=span(None, None)), UNINSURED),
    "earlier span ranks first": (
        dict(span=[span("2023-01-01", "2023-12-31"), span("2024-01-01", "2024-12-31")]),
        UNINSURED,
    ),
    "open span ranks first": (
        dict(span=[span("2024-01-01", "2024-06-15"), span("2024-06-16", None)]),
        UNINSURED,
    ),
    "old span isn't ranked": (
        dict(span=[span("2022-01-01", "2022-12-31"), span("2024-01-01", "2024-12-31")]),
        INSURED,
    ),
    "policy of another patient": (dict(span=dict(pat_id=2)), UNINSURED),
    "own and foreign policy on line 1": (
        dict(coverage_link=[{}, dict(cvg_id=2), dict(cvg_id=3)]),
        [dict(insurance_1_code="Gold"), dict(insurance_1_code=None)],
    ),
    "plan of another payor": (
        dict(plan=dict(payor_id=99)),
        [dict(insurance_1_code="Gold", insurance_1_city=None)],
    ),
    "encounter at another site": (
        dict(encounter=dict(department_id=CLINIC)),
        [
            dict(
                referred_from_location="Annex",
                referred_from_location_city="Mainton",
                location="Main",
            )
        ],
    ),
}


def stored(table: str, row: dict, id_offset: int) -> dict:
    converters = {ID: lambda local_id: id_offset + local_id, MOMENT: parse_timestamp}
    non_null = {name: value for name, value in row.items() if value is not None}
    types = {field.name: field.dataType for field in SCHEMAS[table]}
    return {
        name: converters[types[name]](value) if types[name] in converters else value
        for name, value in non_null.items()
    }


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory) -> Warehouse:
    tables = defaultdict(list)
    for case_index, (overrides, _) in enumerate(CASES.values()):
        for row_type, default_row in DEFAULT_ROWS.items():
            table = TABLE_BY_ROW_TYPE.get(row_type, "master_file")
            variants = overrides.get(row_type, [] if row_type == "appointment" else {})
            for variant in variants if isinstance(variants, list) else [variants]:
                tables[table].append(
                    stored(table, default_row | variant, case_index * IDS_PER_CASE)
                )
    for code_set, names in CODE_NAMES.items():
        tables["code_name"] += [
            dict(code_set=code_set, code=code, name=name)
            for code, name in names.items()
        ]
    return Warehouse.from_folder(
        spark, write_source_tables(tmp_path_factory.mktemp("cases"), tables)
    )


@pytest.fixture(scope="module")
def worklist(spark, db) -> list:
    return referral_worklist(spark, db).collect()


def case_of(row) -> str:
    return list(CASES)[row.referral_id // IDS_PER_CASE]


@pytest.mark.parametrize("case", CASES)
def test_case_returns_expected_rows(worklist, case):
    _, expected = CASES[case]
    columns = list(expected[0]) if expected else []

    def get_normalized_value(row, column):
        return (
            row[column] % IDS_PER_CASE
            if column in ("appointment_id", "encounter_csn_id")
            else row[column]
        )

    actual = [
        [get_normalized_value(row, column) for column in columns]
        for row in worklist
        if case_of(row) == case
    ]
    assert_same_rows(actual, (row.values() for row in expected))


def test_rows_are_sorted_by_account_then_patient_with_nulls_first(either, awkward):
    keys = [
        (row.account_number, row.patient_id)
        for row in referral_worklist(either, awkward).collect()
    ]
    assert keys[0][0] is None
    assert keys == sorted(
        keys, key=lambda key: (key[0] is not None, key[0] or 0, key[1])
    )


def test_worklist_has_105_unique_columns(worklist):
    assert len(set(worklist[0].asDict())) == len(worklist[0]) == 105


def test_staged_extract_matches_worklist_with_referred_orders_only(
    db, worklist, tmp_path
):
    extract = StagedExtract(
        db, replace(DEFAULTS, referred_orders_only=True), str(tmp_path)
    )
    extract.finish()
    assert_same_rows(extract.worklist.read().collect(), worklist)


@pytest.mark.parametrize(
    ("change", "gained", "lost"),
    [
        (
            dict(excluded_order_type_names=OPTIONAL_ORDER_TYPE_NAMES),
            set(),
            {"audiology"},
        ),
        (dict(ignore_case=True), set(), {"status in capitals"}),
        (
            dict(switched_off=["living"]),
            {"deceased", "no living status", "no patient"},
            set(),
        ),
        (
            dict(switched_off=["category_ok"]),
            {"excluded category", "no category", "unknown procedure"},
            set(),
        ),
        (dict(excluded_order_types=[]), {"lab order", "no order type"}, set()),
        (dict(referral_lookback_days=366), {"entered just before the cut-off"}, set()),
        (
            dict(run_date=date(2024, 7, 1)),
            set(),
            {"entered on the cut-off day", "expires on the run date"},
        ),
    ],
)
def test_settings_change_row_filters(spark, db, worklist, change, gained, lost):
    before = set(map(case_of, worklist))
    after = set(
        map(
            case_of,
            unscheduled_orders(spark, db, replace(DEFAULTS, **change)).collect(),
        )
    )
    assert (after - before, before - after) == (gained, lost)


def test_settings_change_column_values(spark, db):
    settings = replace(
        DEFAULTS,
        campus_group="rpt_grp_six",
        mobile_contact_priority=2,
        coverage_lookback_days=100,
    )
    rows_by_case = {
        case_of(row): row for row in referral_worklist(spark, db, settings).collect()
    }
    assert rows_by_case["plain"].campus == "North"
    assert rows_by_case["second-choice phone"].patient_mobile_phone == "555-0102"
    assert rows_by_case["earlier span ranks first"].insurance_1_payor_name == "Mutual"


def test_many_coverages_and_appointments_per_referral_do_not_cause_join_explosion(
    spark, db, tmp_path
):
    ids_df = spark.range(10**6, 10**6 + 20_000)
    extra_rows = {
        "referral_link": ids_df.selectExpr(
            "1L AS referral_id", "'coverage' AS kind", "1 AS line", "id AS cvg_id"
        ),
        "sched_appt": ids_df.selectExpr("id AS pat_enc_csn_id", "1L AS referral_id"),
    }
    skewed_tables = {
        table: db.table(table).unionByName(df, allowMissingColumns=True)
        for table, df in extra_rows.items()
    }
    extract = StagedExtract(db.replacing(**skewed_tables), DEFAULTS, str(tmp_path))
    extract.finish()
    for worklist_df in (
        referral_worklist(spark, db.replacing(**skewed_tables)),
        extract.worklist.read(),
    ):
        assert worklist_df.filter("referral_id = 1").count() == 2 * 20_000
