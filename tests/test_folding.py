"""Tests for mapping source relations to warehouse tables, using a synthetic site where every master record has ID 1."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carequeue.cli import main
from carequeue.plans.cohort import cohort_rows
from carequeue.settings import DEFAULTS
from carequeue.sources.folding import (
    IDS_PER_KIND,
    TableMapping,
    build_warehouse_from_relations,
    open_folded,
)
from carequeue.sources.schemas import SourceError
from tests.building import parse_timestamp
from tests.comparing import assert_same_rows

RELATIONS = {
    "people": dict(no=[7, 8], name=["Ann", "Bo"]),
    "people_more": dict(person=[7], alive=[1]),
    "phones": dict(person=[7, 7], rank=[2, 1], number=["555-0102", "555-0101"]),
    "requests": dict(
        no=[3, 4],
        person=[7, 8],
        doctor=[1, 1],
        unit=[1, 1],
        place=[1, 1],
        day=[parse_timestamp("2024-06-01")] * 2,
    ),
    "request_orders": dict(request=[3, 4], item=[30, 40]),
    "cover": dict(request=[3], policy=[5]),
    "policies": dict(no=[5], insurer=[1]),
    "members": dict(policy=[5, 5], person=[7, 8]),
    "filing": dict(of_policy=[5, 6], of_person=[7, 8], turn=[2, 1]),
    "doctors": dict(no=[1], name=["Dr One"]),
    "units": dict(no=[1], name=["Unit One"]),
    "places": dict(no=[1], name=["Place One"]),
    "insurers": dict(no=["1"], name=["Insurer One"]),
    "statuses": dict(no=[1], name=["Ready"]),
}

MAPPING = """
referral_link = [
    { relation = "request_orders", columns = { referral_id = "request", kind = "'order'", order_id = "item" } },
    { relation = "cover", columns = { referral_id = "request", kind = "'coverage'", cvg_id = "policy", line = "1" } },
]
master_file = [
    { relation = "doctors", columns = { record_id = "no", kind = "'provider'", name = "name" } },
    { relation = "units", columns = { record_id = "no", kind = "'department'", name = "name" } },
    { relation = "places", columns = { record_id = "no", kind = "'location'", name = "name" } },
    { relation = "insurers", columns = { record_id = "no", kind = "'payor'", name = "name" } },
]
coverage = [{ relation = "policies", columns = { coverage_id = "no", payor_id = "insurer" } }]
code_name = [{ relation = "statuses", columns = { code_set = "'sched_status_c'", code = "no", name = "name" } }]

[[patient]]
relation = "people"
columns = { pat_id = "no", pat_first_name = "name" }

[[patient.attach]]
relation = "people_more"
on = { no = "person" }
columns = { pat_living_stat_c = "alive" }

[[patient.attach]]
relation = "phones"
on = { no = "person" }
into = "contacts"
columns = { other_communic_num = "number", other_communic_c = "1", contact_priority = "rank" }

[[coverage_member]]
relation = "members"
columns = { coverage_id = "policy", pat_id = "person" }

[[coverage_member.attach]]
relation = "filing"
on = { policy = "of_policy", person = "of_person" }
columns = { filing_order = "turn" }

[[referral]]
relation = "requests"

[referral.columns]
referral_id = "no"
pat_id = "person"
referral_prov_id = "doctor"
refd_to_dept_id = "unit"
refd_to_loc_pos_id = "place"
sched_status_c = "1"
entry_date = "day"
"""


def test_maps_relations_to_warehouse_without_id_collisions_across_kinds(
    spark, tmp_path
):
    for name, columns in RELATIONS.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    (tmp_path / "site.toml").write_text(MAPPING)
    main(
        [
            "fold",
            f"{tmp_path}/site.toml",
            "--source",
            str(tmp_path),
            "--store",
            f"{tmp_path}/folded",
        ]
    )

    db = open_folded(spark, f"{tmp_path}/folded")
    assert all("/stored_month=" in file for file in db.table("referral").inputFiles())
    [row] = cohort_rows(db, DEFAULTS).collect()
    assert (row.order_id, row.patient_first_name, row.patient_mobile_phone) == (
        30,
        "Ann",
        "555-0101",
    )
    assert (row.referred_to_provider_name, row.referred_to_department) == (
        "Dr One",
        "Unit One",
    )
    assert (row.referred_to_location, row.primary_payor) == ("Place One", "Insurer One")
    assert_same_rows(
        db.table("coverage_member").collect(),
        [(5, 7, None, None, 2), (5, 8, None, None, None)],
    )
    assert {
        record.record_id % IDS_PER_KIND for record in db.table("master_file").collect()
    } == {1}


@pytest.mark.parametrize(
    ("table", "column"), [("patients", "pat_id"), ("patient", "patient_id")]
)
def test_invalid_mapping_raises_before_any_write(spark, tmp_path, table, column):
    mapping = {
        "coverage": [TableMapping("any", {"coverage_id": "id"})],
        table: [TableMapping("any", {column: "id"})],
    }
    with pytest.raises(SourceError, match=table):
        build_warehouse_from_relations(
            spark, lambda _: spark.range(1), mapping, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("record_id", "kind"), [(IDS_PER_KIND, "payor"), (-1, "payor"), (1, "ward")]
)
def test_rejects_master_id_that_could_collide(spark, tmp_path, record_id, kind):
    mapping = {
        "master_file": [
            TableMapping("any", {"record_id": str(record_id), "kind": f"'{kind}'"})
        ]
    }
    with pytest.raises(Exception, match="up to 15 digits"):
        build_warehouse_from_relations(
            spark, lambda _: spark.range(1), mapping, str(tmp_path)
        )
