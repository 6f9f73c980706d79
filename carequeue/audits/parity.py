"""Parity check between the worklist and the extract from a site's legacy tool, run before retiring that tool."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    least,
    lit,
    posexplode,
    sha2,
    to_json,
    unhex,
    when,
)

from carequeue.functions.columns import alias_columns
from carequeue.operators.joins import join_summary
from carequeue.plans.unscheduled import PAIR_KEYS
from carequeue.plans.worklist import referral_worklist
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.schemas import raise_on_errors
from carequeue.sources.scratch import materialize, create_scratch_dir
from carequeue.sources.tables import store
from carequeue.sources.warehouse import Source


def check_parity(
    spark: SparkSession,
    old_extract: str,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write and return the ``differences`` between the Parquet files at ``old_extract`` and the source's worklist."""
    report = differences(
        spark.read.parquet(old_extract), referral_worklist(spark, source, settings)
    )
    return store(report, output or create_scratch_dir(spark, "parity"))


def differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the referral-order pairs whose rows differ, with ``old_rows`` and ``new_rows`` counts but no row values.

    ``difference`` is ``only_old`` or ``only_new`` for a pair found on one side; ``values`` for each ``column_name``
    whose distinct values differ; or ``rows`` if the same values are combined or duplicated differently. The comparison
    is exact for strings, null-safe, and ignores row and column order. Raises if column names or types don't match.
    """
    old_types = dict(old_df.dtypes)
    new_types = dict(new_df.dtypes)
    types = (
        (name, old_types.get(name, "missing"), new_types.get(name, "missing"))
        for name in old_types | new_types
    )
    raise_on_errors(
        [
            f"{name} is {old} in the old extract, {new} in the new"
            for name, old, new in types
            if old != new
        ]
    )
    values = array(*(col(name).cast("string") for name in new_df.columns)).alias(
        "values"
    )
    tagged_dfs = old_df.withColumn("is_old", lit(True)), materialize(
        new_df, "new-extract"
    ).withColumn("is_old", lit(False))
    rows = DataFrame.unionByName(*tagged_dfs).select(*PAIR_KEYS, "is_old", values)

    # Compare row hashes first, so that only mismatched pairs are exploded for the column-level comparison.
    row_counts = {"old_rows": count_if("is_old"), "new_rows": count_if(~col("is_old"))}
    hash_counts = (
        rows.groupBy(*PAIR_KEYS, _hash_values(col("values")))
        .agg(*alias_columns(**row_counts))
        .groupBy(*PAIR_KEYS)
    )
    is_same = bool_and(col("old_rows") == col("new_rows"))
    pairs = hash_counts.agg(
        *(F.sum(name).alias(name) for name in row_counts), is_same.alias("same")
    )
    pairs = materialize(pairs.filter(~col("same")), "differing-pairs")

    common_pairs = pairs.filter(least(*row_counts) > 0).select(*PAIR_KEYS)
    column_diffs = (
        join_summary(rows, common_pairs, PAIR_KEYS, "left_semi", match_nulls=True)
        .select(*PAIR_KEYS, "is_old", posexplode("values").alias("place", "value"))
        .groupBy(*PAIR_KEYS, "place", "value")
        .agg((F.min("is_old") == F.max("is_old")).alias("one_sided"))
        .filter("one_sided")
        .select(*PAIR_KEYS, lit(new_df.columns)[col("place")].alias("column_name"))
        .distinct()
    )
    diff_type = (
        when(col("new_rows") == 0, "only_old")
        .when(col("old_rows") == 0, "only_new")
        .when(col("column_name").isNull(), "rows")
        .otherwise("values")
    )
    report = join_summary(pairs, column_diffs, PAIR_KEYS, "left", match_nulls=True)
    return report.select(
        *PAIR_KEYS, "column_name", diff_type.alias("difference"), *row_counts
    )


def _hash_values(values: Column) -> Column:
    return unhex(sha2(to_json(values), 256))
