"""Patient entity resolution and household grouping, used to avoid duplicate outreach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    repeat,
    struct,
    to_json,
    when,
)

from carequeue.functions.columns import null_as_false, alias_columns, null_as_zero
from carequeue.functions.dates import day
from carequeue.functions.text import folded
from carequeue.operators.filters import all_of
from carequeue.operators.graphs import (
    connected_components,
    edges_by_shared_key,
    with_component,
)
from carequeue.operators.joins import join_summary, get_distinct_keys
from carequeue.operators.similarity import find_similar_texts
from carequeue.operators.tiles import tiled_join
from carequeue.plans.coverage import recent_spans
from carequeue.plans.unscheduled import PAIR_KEYS, get_unscheduled_pairs
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.scratch import materialize
from carequeue.sources.warehouse import Source, open_warehouse


def _build_match_key(**fields: Column) -> Column:
    """Build a composite string key that is equal if and only if all fields match, or null if any field is null."""
    return when(
        all_of(field.isNotNull() for field in fields.values()),
        to_json(struct(*alias_columns(**fields))),
    )


def _build_match_keys() -> Column:
    digits = regexp_replace("ssn", "[^0-9]", "")
    is_valid_ssn = (length(digits) == 9) & (digits != repeat(F.left(digits, lit(1)), 9))
    birth_date = day("birth_date")
    return array(
        _build_match_key(ssn=when(is_valid_ssn, digits)),
        _build_match_key(born=birth_date, email=folded("email_address")),
        _build_match_key(
            born=birth_date,
            first=folded("pat_first_name"),
            last=folded("pat_last_name"),
        ),
    )


def patient_identity_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster each person's records under their smallest id, flagging the cluster if any record is marked deceased.

    Records are linked transitively by a non-placeholder social security number, or by date of birth combined with
    either email address or full name.
    """
    patients = open_warehouse(spark, source).table("patient")
    match_keys = patients.select(
        "pat_id", explode(_build_match_keys()).alias("identity")
    ).dropna()
    components = connected_components(
        edges_by_shared_key(materialize(match_keys, "identities"), "pat_id", "identity")
    )

    members = with_component(
        patients.select("pat_id", "pat_living_stat_c"), components, "pat_id"
    )
    aggregations = {
        "person_id": F.min("pat_id"),
        "record_count": count("*"),
        "any_deceased": bool_or(
            null_as_false(col("pat_living_stat_c") == settings.deceased_code)
        ),
    }
    clusters = members.groupBy("component").agg(*alias_columns(**aggregations))
    return join_summary(members, clusters, ["component"]).select(
        "pat_id", *aggregations
    )


def listed_duplicate_patients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find worklist orders whose patient has duplicate records, and flag those where any record is marked deceased."""
    db = open_warehouse(spark, source)
    clusters = patient_identity_clusters(spark, db, settings).withColumnRenamed(
        "pat_id", "patient_id"
    )
    pairs = get_unscheduled_pairs(db, settings).join(
        clusters.filter(col("record_count") > 1), "patient_id"
    )
    return pairs.select(*PAIR_KEYS, *clusters.columns)


def coverage_households(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group patients into households, linked transitively by shared policies that are open or recently ended."""
    db = open_warehouse(spark, source)
    patients = db.table("patient").select("pat_id")
    spans = recent_spans(db, settings).withColumnRenamed("patient_id", "pat_id")
    insured = materialize(
        get_distinct_keys(spans, "pat_id", "coverage_id").join(patients, "pat_id"),
        "insured",
    )
    components = connected_components(
        edges_by_shared_key(insured, "pat_id", "coverage_id")
    )

    # All members of a policy are in the same component, so any one member identifies the policy's household.
    policies = with_component(
        insured.groupBy("coverage_id").agg(F.min("pat_id").alias("pat_id")),
        components,
        "pat_id",
    )
    members = with_component(patients, components, "pat_id")
    households = (
        members.groupBy("component")
        .agg(*alias_columns(household_id=F.min("pat_id"), members=count("*")))
        .join(policies.groupBy("component").count(), "component", "left")
    )
    members = join_summary(members, households, ["component"])
    return members.select(
        "pat_id", "household_id", "members", null_as_zero("count").alias("coverages")
    )


def similar_patient_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find candidate duplicate pairs: records with the same date of birth and a name edit distance of at most 2."""
    name = concat(folded("pat_first_name"), lit(" "), folded("pat_last_name"))
    patients = open_warehouse(spark, source).table("patient")
    patients = patients.select(
        "pat_id",
        *alias_columns(
            birth_day=day("birth_date"), name=name, zip=F.left("zip", lit(5))
        ),
    )
    patients = materialize(
        patients.dropna(subset=["birth_day", "name"]), "named-patients"
    )

    duplicate_names = (
        patients.groupBy("birth_day", "name").count().filter(col("count") > 1)
    )
    exact_matches = duplicate_names.select(
        "birth_day", *alias_columns(text_a="name", text_b="name", distance=lit(0))
    )
    name_pairs = find_similar_texts(patients, "birth_day", "name").unionByName(
        exact_matches
    )
    left, right = (
        patients.withColumnsRenamed(
            {"pat_id": f"id_{side}", "name": f"text_{side}", "zip": f"zip_{side}"}
        )
        for side in ("a", "b")
    )
    left_candidates = materialize(
        name_pairs.join(left, ["birth_day", "text_a"]), "patients-with-near-names"
    )
    pairs = tiled_join(left_candidates, right, ["birth_day", "text_b"])
    return pairs.filter((col("distance") > 0) | (col("id_a") < col("id_b"))).select(
        *alias_columns(
            pat_id_a=least("id_a", "id_b"),
            pat_id_b=greatest("id_a", "id_b"),
            birth_day="birth_day",
            name_distance="distance",
            same_zip=null_as_false(col("zip_a") == col("zip_b")),
        )
    )
