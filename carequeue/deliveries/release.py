"""Pseudonymized backlog export for analysts who are not authorized to see patient identities."""

from __future__ import annotations

import hashlib
import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_distinct,
    lit,
    regexp_substr,
    sha2,
    unhex,
    when,
    year,
)

from carequeue.functions.columns import alias_columns
from carequeue.operators.joins import join_summary
from carequeue.plans.unscheduled import get_unscheduled_pairs
from carequeue.settings import DEFAULTS, Settings
from carequeue.sources.export import publish_delivery, read_export
from carequeue.sources.scratch import frees_scratch, materialize, create_scratch_dir
from carequeue.sources.tables import create_small_df
from carequeue.sources.warehouse import Source, open_warehouse

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.carequeue.release.secret"

_QUASI_IDENTIFIERS = ["gender", "age_band", "zip3"]
_MAX_AGE_BAND = 90
# The block size of SHA-256, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES, _PADDING = 64, (0x36, 0x5C)


def derive_hmac_keys(spark: SparkSession, secret: str) -> Column:
    """Return the ``inner`` and ``outer`` HMAC keys as a scalar subquery, as literals would leak into the query plan."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    keys = tuple(bytes(byte ^ padding for byte in key) for padding in _PADDING)
    return create_small_df(
        spark, "keys struct<inner: binary, outer: binary>", [(keys,)]
    ).scalar()


def pseudonymize_id(id_type: str, id_column: str, keys: Column) -> Column:
    """Return the hex HMAC-SHA256 of ``<id_type>:<id>``, keyed by ``derive_hmac_keys``. Null ids also get a token."""
    message = concat_ws(":", lit(id_type), id_column).cast("binary")
    return sha2(
        concat(keys["outer"], unhex(sha2(concat(keys["inner"], message), 256))), 256
    )


@frees_scratch
def pseudonymized_backlog_release(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    least_patients: int = 5,
) -> DataFrame:
    """Deliver the unscheduled orders with tokens for ids, and without the traits that too few patients share.

    Tokens are stable for as long as the Spark setting ``spark.carequeue.release.secret`` is. Without it a random secret
    is used and forgotten. ``detail`` is ``full`` if ``least_patients`` listed patients share gender, age band and the
    start of the ZIP code, ``no_zip`` if that many of the others share the first two, and otherwise ``none``.
    """
    if not (secret := spark.conf.get(SECRET_SETTING, None)):
        log.warning(
            "%s is not set, so the tokens of this release will match those of no other",
            SECRET_SETTING,
        )
        secret = secrets.token_hex()
    db = open_warehouse(spark, source)
    age = settings.run_date.year - year("birth_date")
    demographics = alias_columns(
        gender="gender",
        age_band=when(age < 0, 0)
        .when(age > _MAX_AGE_BAND, _MAX_AGE_BAND)
        .otherwise(age - age % 10),
        zip3=regexp_substr("zip", lit("^[0-9]{3}")),
    )
    keys = derive_hmac_keys(spark, secret)
    tokens = (
        pseudonymize_id(id_type, f"{id_type}_id", keys).alias(f"{id_type}_token")
        for id_type in ("patient", "referral", "order")
    )
    pairs = db.decode(get_unscheduled_pairs(db, settings), gender="sex_c")
    pairs = pairs.select(
        *tokens,
        "department_id",
        "procedure_id",
        year("order_date").alias("order_year"),
        *demographics,
    )
    pairs = materialize(pairs, "tokenized-pairs")

    meets_threshold = col("patients") >= least_patients
    remaining_patients = F.sum(when(~meets_threshold, col("patients"))).over(
        Window.partitionBy("gender", "age_band")
    )
    detail = (
        when(meets_threshold, "full")
        .when(remaining_patients >= least_patients, "no_zip")
        .otherwise("none")
    )
    group_sizes = pairs.groupBy(*_QUASI_IDENTIFIERS).agg(
        count_distinct("patient_token").alias("patients")
    )
    with_detail = join_summary(
        pairs,
        group_sizes.select(*_QUASI_IDENTIFIERS, detail.alias("detail")),
        _QUASI_IDENTIFIERS,
        match_nulls=True,
    )
    allowed_levels = {
        "gender": ["full", "no_zip"],
        "age_band": ["full", "no_zip"],
        "zip3": ["full"],
    }
    release = with_detail.withColumns(
        {
            name: when(col("detail").isin(levels), col(name))
            for name, levels in allowed_levels.items()
        }
    )
    return read_export(
        spark,
        publish_delivery(release, output or create_scratch_dir(spark, "release")),
        release.schema,
    )
