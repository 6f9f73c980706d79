"""Name lookups avoid a shuffle even when the full master file exceeds the broadcast threshold."""

from __future__ import annotations

import re
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sequence, sha2, when

from carequeue.jobs import all_jobs
from carequeue.session import MAX_BROADCAST_BYTES
from carequeue.sources.masters import LOCATION_ROLES, ROLES, MasterFile
from carequeue.sources.schemas import SCHEMAS
from carequeue.sql_text import load_statement
from tests.building import create_dataframe, write_source_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_data_dir
from tests.planning import get_executed_plan, create_session_with_limits

LIMIT = 400_000


def write_modified_master_file(spark, output_dir, transform) -> str:
    sample_dir = get_data_dir("sf0.01")
    for table in SCHEMAS.keys() - {"master_file"}:
        shutil.copyfile(
            f"{sample_dir}/{table}.parquet", output_dir / f"{table}.parquet"
        )
    transform(spark.read.parquet(f"{sample_dir}/master_file.parquet")).write.parquet(
        f"{output_dir}/master_file.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def many_providers(spark, tmp_path_factory) -> str:
    """Sample data directory with the master file padded with synthetic providers that have no referrals."""
    providers_df = spark.range(-60_000, 0).selectExpr(
        "id AS record_id", "'provider' AS kind", "md5(string(id)) AS name"
    )
    data_dir = tmp_path_factory.mktemp("providers")
    return write_modified_master_file(
        spark,
        data_dir,
        lambda df: df.unionByName(providers_df, allowMissingColumns=True),
    )


def get_shuffle_join_roles(plan: str) -> set[str]:
    return set(re.findall(r"(?:SortMerge|ShuffledHash)Join \[(\w+)#", plan)) & {
        *ROLES,
        *LOCATION_ROLES.values(),
    }


@pytest.mark.parametrize(
    "job",
    [
        "referral_worklist",
        "orders_with_procedure_and_account",
        "orders_with_departments",
        "orders_with_site_hierarchy",
        "referred_scoped_orders",
        "distinct_cohort_rows",
    ],
)
def test_lookups_are_broadcast_when_master_file_exceeds_limit(
    spark, many_providers, job
):
    session = create_session_with_limits(spark, {MAX_BROADCAST_BYTES: LIMIT})
    assert not MasterFile(
        session.read.parquet(f"{many_providers}/master_file.parquet")
    ).is_small
    result_df = all_jobs()[job](session, many_providers)
    assert not get_shuffle_join_roles(get_executed_plan(result_df))
    assert get_executed_plan(result_df).count("rangepartitioning") == (
        job == "referral_worklist"
    )
    assert assert_matches_sql(result_df, load_statement(job), many_providers)


def test_only_oversized_lookup_is_shuffled_and_joined_before_sort(spark, tmp_path):
    digests = F.transform(
        sequence(lit(1), lit(40)),
        lambda salt: sha2(concat_ws("", "record_id", salt), 512),
    )
    name_col = when(col("kind") == "diagnosis", array_join(digests, "")).otherwise(
        col("name")
    )
    data_dir = write_modified_master_file(
        spark, tmp_path, lambda df: df.withColumn("name", name_col)
    )
    worklist_df = all_jobs()["referral_worklist"](
        create_session_with_limits(spark, {MAX_BROADCAST_BYTES: LIMIT}), data_dir
    )
    plan = get_executed_plan(worklist_df)
    assert (
        get_shuffle_join_roles(plan) == {"dx_id"}
        and plan.count("rangepartitioning") == 1
    )
    assert plan[plan.index(" Exchange ") :].startswith(" Exchange rangepartitioning")
    assert assert_matches_sql(
        worklist_df, load_statement("referral_worklist"), data_dir
    )


def test_lookup_resolves_ids_of_any_kind_and_is_sized_by_selected_columns(
    spark, tmp_path
):
    records = [
        dict(record_id=1, kind="payor", name="Of another kind", rev_loc_id=3),
        dict(
            record_id=2,
            kind="department",
            name="Not in use",
            rev_loc_id=4,
            proc_cat_id="7",
        ),
        dict(record_id=3, kind="location", name="x" * 500, city="Springfield"),
        dict(record_id=4, kind="location", name="Not in use either"),
    ]
    session = create_session_with_limits(spark, {MAX_BROADCAST_BYTES: 100})
    data_dir = write_source_tables(tmp_path, {"master_file": records})
    orders_df = create_dataframe(
        session, "pat_loc_id long", [(1,), (1,), (9,), (None,)]
    )
    master_file = MasterFile(
        session.read.parquet(f"{data_dir}/master_file.parquet")
    ).serving(orders_df)
    cases = {
        ("pat_loc_id", "name"): ([(1, "Of another kind")], True),
        ("ordering_location_id", "city"): ([(3, "Springfield")], True),
        ("ordering_location_id", "name"): ([(3, "x" * 500)], False),
        ("procedure_id", "proc_cat_id"): ([(2, "7")], True),
    }
    for (role, column), (expected, should_broadcast) in cases.items():
        lookup_df, can_broadcast = master_file.lookup(role, {"value": column})
        assert_same_rows(lookup_df.collect(), expected)
        assert can_broadcast == should_broadcast
