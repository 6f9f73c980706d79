"""Required schemas of the twelve source tables. Additional columns are allowed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MOMENT = TimestampNTZType()


class SourceError(ValueError):
    """Raised when a source is missing or does not match its declared schema or layout."""


def _record(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The first column of each table is its primary key, or the foreign key to its parent record.
SCHEMAS = {
    "patient": _record(
        pat_id=ID,
        pat_mrn_id=TEXT,
        pat_first_name=TEXT,
        pat_last_name=TEXT,
        pat_middle_name=TEXT,
        pat_name_suffix_c=INT,
        add_line_1=TEXT,
        add_line_2=TEXT,
        city=TEXT,
        state_c=INT,
        zip=TEXT,
        birth_date=MOMENT,
        ssn=TEXT,
        home_phone=TEXT,
        work_phone=TEXT,
        email_address=TEXT,
        sex_c=INT,
        ethnic_group_c=INT,
        marital_status_c=INT,
        language_c=INT,
        cur_prim_loc_id=ID,
        pat_living_stat_c=INT,
        send_sms_yn=TEXT,
        notif_pat_email_yn=TEXT,
        races=ArrayType(_record(line=INT, patient_race_c=INT)),
        contacts=ArrayType(
            _record(other_communic_c=INT, contact_priority=INT, other_communic_num=TEXT)
        ),
    ),
    "referral": _record(
        referral_id=ID,
        pat_id=ID,
        referral_prov_id=ID,
        refd_to_dept_id=ID,
        refd_to_loc_pos_id=ID,
        rfl_status_c=INT,
        sched_status_c=INT,
        rsn_for_rfl_c=INT,
        rfl_class_c=INT,
        rfl_type_c=INT,
        ref_status_c=INT,
        entry_date=MOMENT,
        close_date=MOMENT,
    ),
    "referral_link": _record(
        referral_id=ID, kind=TEXT, line=INT, order_id=ID, cvg_id=ID
    ),
    "order_proc": _record(
        order_proc_id=ID,
        pat_enc_csn_id=ID,
        pat_id=ID,
        proc_id=ID,
        authrzing_prov_id=ID,
        authrzing_dept_id=ID,
        pat_loc_id=ID,
        order_type_c=INT,
        order_class_c=TEXT,
        order_status_c=INT,
        order_result_status_c=INT,
        fin_class_c=INT,
        appt_req_status_c=INT,
        ordering_date=MOMENT,
        order_inst=MOMENT,
        standing_exp_date=MOMENT,
        description=TEXT,
    ),
    "pat_enc": _record(
        pat_enc_csn_id=ID,
        pat_id=ID,
        hsp_account_id=ID,
        department_id=ID,
        referral_id=ID,
        adt_pat_class_c=INT,
        contact_date=MOMENT,
    ),
    "pat_enc_dx": _record(pat_enc_csn_id=ID, dx_id=ID, primary_dx_yn=TEXT),
    "sched_appt": _record(
        pat_enc_csn_id=ID,
        referral_id=ID,
        pat_id=ID,
        department_id=ID,
        appt_made_dttm=MOMENT,
        contact_date=MOMENT,
        appt_status_c=INT,
        update_dttm=MOMENT,
    ),
    "coverage": _record(
        coverage_id=ID,
        payor_id=ID,
        benefit_plan_id=ID,
        subscr_name=TEXT,
        subscr_num=TEXT,
        group_num=TEXT,
    ),
    "coverage_member": _record(
        coverage_id=ID,
        pat_id=ID,
        mem_eff_from_date=MOMENT,
        mem_eff_to_date=MOMENT,
        filing_order=INT,
    ),
    "master_file": _record(
        record_id=ID,
        kind=TEXT,
        name=TEXT,
        address_line_1=TEXT,
        address_line_2=TEXT,
        city=TEXT,
        state_c=INT,
        zip=TEXT,
        phone=TEXT,
        fax_num=TEXT,
        area_code=TEXT,
        emerg_phone=TEXT,
        rpt_grp_six=INT,
        rpt_grp_seven=INT,
        rev_loc_id=ID,
        specialty=TEXT,
        npi=TEXT,
        specialties=ArrayType(_record(line=INT, specialty=TEXT)),
        payor_id=ID,
        proc_code=TEXT,
        order_display_name=TEXT,
        proc_cat_id=TEXT,
        current_icd10_list=TEXT,
        current_icd9_list=TEXT,
    ),
    "proc_history": _record(
        proc_id=ID,
        contact_date=MOMENT,
        cpt_code=TEXT,
        description=TEXT,
        name_history=TEXT,
    ),
    "code_name": _record(code_set=TEXT, code=INT, name=TEXT),
}


def get_key_column(table: str) -> str:
    """Return the key column that other tables use to reference this table."""
    return SCHEMAS[table].names[0]


def find_missing_columns(table: str, columns: Iterable[str]) -> list[str]:
    """Return an error message for each required column missing from ``columns``. Matching is case-insensitive."""
    actual_columns = {name.lower() for name in columns}
    return [
        f"{table}.{name} is missing"
        for name in SCHEMAS[table].names
        if name not in actual_columns
    ]


def find_type_mismatches(table: str, schema: StructType) -> list[str]:
    """Return an error message for each required column whose type in ``schema`` differs from the declared type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    return [
        f"{table}.{name} is {actual_types[name]}, not {expected}"
        for name, expected in expected_types.items()
        if actual_types.get(name, expected) != expected
    ]


def raise_on_errors(errors: list[str]) -> None:
    """Raise a single ``SourceError`` listing all errors, if any, so that the source can be fixed in one pass."""
    if errors:
        raise SourceError("; ".join(errors))
