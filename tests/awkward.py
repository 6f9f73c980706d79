"""Edge-case source tables that satisfy only their key constraints: low-cardinality IDs that collide, boundary values,
nulls, duplicate rows, and a hot key that accounts for a third of each foreign key. All data is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql.types import ArrayType, StructField

from carequeue.sources.schemas import INT, MOMENT, SCHEMAS
from tests.building import Tables, parse_timestamp

_TABLE_SIZES = {
    "patient": 60,
    "referral": 260,
    "referral_link": 800,
    "order_proc": 420,
    "pat_enc": 160,
    "pat_enc_dx": 300,
    "sched_appt": 330,
    "coverage": 8,
    "coverage_member": 330,
    "master_file": 14,
    "proc_history": 70,
}
_UNIQUE_KEY_TABLES = (
    "patient",
    "referral",
    "order_proc",
    "pat_enc",
    "coverage",
    "master_file",
)
_FOREIGN_KEYS = {
    "pat_id": "patient",
    "referral_id": "referral",
    "order_id": "order_proc",
    "pat_enc_csn_id": "pat_enc",
    "cvg_id": "coverage",
    "coverage_id": "coverage",
}

# Cutoff dates, month ends, a leap day and both daylight saving time transitions.
_DAYS = "2022-12-31 2023-07-01 2023-07-20 2023-11-05 2024-01-01 2024-02-29 2024-03-10 2024-05-31 2024-06-17 2024-06-30"
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(hours=2, minutes=30),
    timedelta(hours=8),
    timedelta(microseconds=-1),
]

_FLAGS = ["Y", "Y", "Y ", "y", " Y", "N", ""]
_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "b",
    "Ørn",
    "NULL",
    'say "hi", \\ then\r\n\tgo',
    "😀",
    "\uffee",
]
_STATUSES = [
    "Ready",
    "",
    "Called 1x  ",
    "CALLED 2X",
    " Called 3x",
    "1st Txt Msg",
    None,
    "All Visits Scheduled",
]
_CODE_LISTS = ["A1", "a1, B2 ,A1", "", ",", " c3", None, None]
_VALUES_BY_COLUMN = {
    "kind": ["order", "coverage"],
    "line": [1, 1, 1, 2],
    "other_communic_c": [1, 1, 2],
    "contact_priority": [1, 1, 2],
    "filing_order": [1, 1, 2],
    "pat_living_stat_c": [1, 1, 1, 1, 1, 1, 2, 3],
    "sched_status_c": [1, 1, 1, 1, 1, 1, *range(2, 10)],
    "appt_status_c": [1, 2, 2, 3, 3, 4, 4, 6, 9],
    "order_type_c": [1, 1, 2, 4, 5, 5, 8, 9, 9, 7],
    "order_class_c": ["5", "5", "5", "01", "", "EXT", " 1", "7", "1 "],
    "proc_cat_id": ["1", "1", "2", "3", "093", "", " 93", "93 "],
    "ssn": [
        "000-00-0000",
        "",
        "unknown",
        "12345678",
        *(f"900{sep}00{sep}00{n}" for n in range(10, 40) for sep in "- "),
    ],
    "pat_first_name": ["Ann", " ANN ", "Anne", "Änn", "Jo", ""],
    "pat_last_name": ["Lee", "Lea", "Le", "Øy", " "],
    "zip": ["01234", "01234-5", "012", ""],
    "send_sms_yn": _FLAGS,
    "notif_pat_email_yn": _FLAGS,
    "primary_dx_yn": _FLAGS,
    "current_icd10_list": _CODE_LISTS,
    "current_icd9_list": _CODE_LISTS,
}


def _random_timestamp(rng: random.Random, name: str) -> datetime:
    if name == "birth_date":
        return parse_timestamp("1980-01-02") + rng.choice(_TIME_OFFSETS)
    days = _DAYS.split()
    day = parse_timestamp(
        rng.choice(days + days[-1:] * (15 if name == "standing_exp_date" else 0))
    )
    return (
        day
        + timedelta(days=rng.choice([0, 0, 0, -1, 1, 3, 14, 30, 31]))
        + rng.choice(_TIME_OFFSETS)
    )


def _random_value(
    rng: random.Random, field: StructField, null_rate: float = 0.06
) -> object:
    name = field.name
    if rng.random() < (
        0.3
        if name in ("standing_exp_date", "mem_eff_to_date", "close_date")
        else null_rate
    ):
        return None
    if name in _VALUES_BY_COLUMN:
        return rng.choice(_VALUES_BY_COLUMN[name])
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        return [
            {child.name: _random_value(rng, child) for child in element_type}
            for _ in range(rng.randrange(3))
        ]
    if field.dataType == MOMENT:
        return _random_timestamp(rng, name)
    if field.dataType == INT:
        return rng.choice([1, 2, 3, 9])
    if field.dataType.typeName() == "string":
        return rng.choice(_TEXTS)
    return rng.randint(0, _TABLE_SIZES[_FOREIGN_KEYS.get(name, "master_file")])


def generate_edge_case_tables(seed: int = 1) -> Tables:
    rng, tables = random.Random(seed), {}
    for table, size in _TABLE_SIZES.items():
        key, *other_fields = SCHEMAS[table]
        rows = []
        for index in range(size):
            row = {
                field.name: _random_value(
                    rng, field, 0 if field.name == "kind" else 0.06
                )
                for field in other_fields
            }
            row[key.name] = (
                index if table in _UNIQUE_KEY_TABLES else _random_value(rng, key, 0)
            )
            if table != "patient" and rng.random() < 1 / 3:
                row.update(
                    {
                        name: 0
                        for name in ("pat_id", "proc_id", "refd_to_dept_id")
                        if name in row
                    }
                )
            rows.append(row)
        tables[table] = (
            rows
            if table in _UNIQUE_KEY_TABLES
            else rows + rng.sample(rows, size // 8) + rows[:1] * 15
        )

    tables["patient"][0]["pat_living_stat_c"] = 1
    tables["master_file"][0]["proc_cat_id"] = "1"
    code_columns = {
        field.name
        for schema in SCHEMAS.values()
        for field in schema
        if field.dataType == INT
    }
    names = {
        code_set: rng.choices([*_TEXTS, None], k=6)
        for code_set in sorted({*code_columns, "patient_race_c"})
    }
    names |= {
        "sched_status_c": _STATUSES,
        "order_type_c": ["Imaging", "Audiology ", "Lab", "audiology", None],
    }
    tables["code_name"] = [
        {"code_set": code_set, "code": code, "name": name}
        for code_set, code_names in names.items()
        for code, name in enumerate(code_names, start=1)
    ]
    return tables
